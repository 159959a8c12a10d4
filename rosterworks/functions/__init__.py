"""Column expressions for scalar values, using only built-in Spark functions."""
