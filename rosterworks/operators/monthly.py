"""Monthly attrition time series.

Each employee is counted in their termination month, or otherwise in their hire month, so
``employees_start`` is not an opening headcount; see ``reports.headcount`` for actual movement.
Window partitions here hold at most one row per month of the reporting calendar.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ROLLING_ROWS = 3


def monthly_counts(employees: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count distinct employee ids and leaver rows per event month, excluding null event dates."""
    return (
        employees.filter("event_date IS NOT NULL")
        .groupBy(*by, "event_year", "event_month")
        .agg(
            F.count_distinct("employee_id").alias("employees_start"),
            F.sum("is_terminated").alias("employees_left"),
        )
    )


def add_attrition_rate(
    counts: DataFrame,
    leavers_col: str = "employees_left",
    total_col: str = "employees_start",
) -> DataFrame:
    """Add ``attrition_rate`` and ``attrition_percent``, both 0 where there are no employees."""
    rate = F.when(F.col(total_col) > 0, F.try_divide(leavers_col, total_col)).otherwise(
        0.0
    )
    return counts.withColumns({"attrition_rate": rate, "attrition_percent": rate * 100})


def add_rolling_mean(
    series: DataFrame, by: Sequence[str] = (), rows: int = ROLLING_ROWS
) -> DataFrame:
    """Add the mean attrition percentage over the last ``rows`` rows. Month gaps are not filled."""
    window = Window.partitionBy(*by).orderBy("event_month").rowsBetween(1 - rows, 0)
    return series.withColumn(
        "attrition_rolling3m_pct", F.avg("attrition_percent").over(window)
    )


def attrition_series(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add the attrition rate and its rolling mean to the output of ``monthly_counts``."""
    return add_rolling_mean(add_attrition_rate(counts), by)


def monthly_attrition(employees: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the monthly attrition series, overall or grouped by the ``by`` columns."""
    return attrition_series(monthly_counts(employees, by), by)
