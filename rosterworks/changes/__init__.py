"""Batch jobs over the roster change feed: merges, history and diffs."""
