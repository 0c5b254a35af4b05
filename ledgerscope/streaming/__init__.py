"""Structured Streaming jobs and versioned snapshot tables for merges."""
