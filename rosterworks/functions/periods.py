"""Calendar month and numeric binning expressions, all independent of the session time zone."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_label(date_col: Column) -> Column:
    """Format a date or a timestamp without time zone as ``yyyy-MM``."""
    return F.substring(date_col.cast("string"), 1, 7)


def month_number(date_value: Column | date) -> Column:
    """Return the number of months since January of year 0, for use in range window frames."""
    date_value = F.lit(date_value).cast("date")
    return F.year(date_value) * 12 + F.month(date_value) - 1


def month_start(month_no: Column) -> Column:
    """Return the first day of the month for a ``month_number`` value."""
    return F.make_date((month_no / 12).cast("int"), month_no % 12 + 1, F.lit(1))


def bin_label(
    value: Column, upper_bounds: Mapping[str, int], lower_bound: int = 0
) -> Column:
    """Return the label of the first bin whose inclusive upper bound is at least the value.

    Values below ``lower_bound`` or above the last upper bound return null.
    """
    label = F.when(value < lower_bound, None)
    for name, upper_bound in upper_bounds.items():
        label = label.when(value <= upper_bound, name)
    return label
