"""Data quality checks for the roster, including issues masked by lenient cleaning."""
