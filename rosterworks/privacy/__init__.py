"""Data privacy jobs: anonymized exports and erasure of deleted records."""
