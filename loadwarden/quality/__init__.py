"""Data quality checks, source profiling and comparisons between loads."""
