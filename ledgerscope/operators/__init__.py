"""DataFrame-to-DataFrame operators for each analytics domain."""
