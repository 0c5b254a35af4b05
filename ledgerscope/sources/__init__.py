"""Table readers, declared schemas and writers for published results."""
