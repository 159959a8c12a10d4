"""Structured Streaming jobs over incoming CSV files and the roster change feed."""
