"""Rate, mean and clamping expressions, safe from division by zero with or without ANSI mode."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def clamp(value: Column | str, lower_bound: float, upper_bound: float) -> Column:
    """Clamp a value to a range. Null maps to the upper bound."""
    return F.greatest(F.least(value, F.lit(upper_bound)), F.lit(lower_bound))


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the ratio as a percentage, or null if the denominator is zero."""
    return F.try_divide(numerator, denominator) * 100


def percent_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the ratio as a percentage, or 0 if the denominator is zero or either input is null."""
    return F.coalesce(percent(numerator, denominator), F.lit(0.0))


def sum_or_zero(value: Column | str) -> Column:
    """Aggregate: return the sum, or 0 if there are no non-null values."""
    return F.coalesce(F.sum(value), F.lit(0))


def decimal_mean(value: Column | str) -> Column:
    """Aggregate: return the mean of monetary amounts as a double, using an exact decimal sum.

    ``avg`` rounds to ten decimal places, and summing doubles loses precision on one huge outlier.
    """
    return F.try_divide(F.sum(value).cast("double"), F.count(value))


def score_mean(column: str) -> Column:
    """Aggregate: average small decimals as doubles, which is much faster and precise enough."""
    return F.avg(F.col(column).cast("double"))
