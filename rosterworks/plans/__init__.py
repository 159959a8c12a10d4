"""Refresh pipeline jobs: ingest source data, build the warehouse and publish the exports."""
