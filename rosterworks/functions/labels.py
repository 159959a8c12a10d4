"""Rules for mapping free text to labels."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from rosterworks.schema import NO_MANAGER, UNKNOWN

_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def trim_to_null(text: Column | str) -> Column:
    """Trim leading and trailing spaces, returning null if the result is empty."""
    return F.nullif(F.trim(text), F.lit(""))


def first_matching_label(column: str, patterns: Mapping[str, str]) -> Column:
    """Return the first label whose regex matches the column (case-insensitive), or null."""
    text = F.col(column)
    return F.coalesce(
        *[
            F.when(text.rlike(f"(?i){pattern}"), label)
            for label, pattern in patterns.items()
        ]
    )


def normalize_text(text: Column | str, ignoring: str = " \t\u00a0.") -> Column:
    """Normalize text for comparison: lowercase A-Z and remove the characters in ``ignoring``."""
    return F.translate(text, _UPPER_CASE + ignoring, _UPPER_CASE.lower())


def is_known_label(column: str) -> Column:
    """Check that a label is not null, empty or 'Unknown'."""
    return F.coalesce(~F.col(column).isin("", UNKNOWN), F.lit(False))


def has_manager() -> Column:
    """Check that ``manager_name`` is not a placeholder, so it can be used to group teams."""
    return ~F.col("manager_name").isin(NO_MANAGER, UNKNOWN)
