"""Column expressions used across the library; all are built-in Spark functions."""
