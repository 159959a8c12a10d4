"""Workforce analytics on Apache Spark: from raw HR rosters to attrition reporting."""

__version__ = "0.1.0"
