"""Column expressions used across the operators; all are built-in Spark expressions."""
