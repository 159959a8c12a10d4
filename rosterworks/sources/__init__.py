"""Readers and writers for input tables, CSV imports and exports, and persisted tables."""
