"""Forecast monthly exits per department from headcount, hiring and baseline turnover."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rosterworks.functions.periods import month_label, month_number, month_start
from rosterworks.reports.headcount import monthly_headcount
from rosterworks.sources.scratch import materialize

# Lookback window before the forecast origin, in months.
HISTORY_MONTHS = 36
# Outlier threshold for mass-exit months, in Poisson standard deviations above the median.
MASS_EXIT_DEVIATIONS = 5


def department_months(spells: DataFrame, as_of: date) -> DataFrame:
    """Materialize monthly headcount movements per department for forecasting and backtesting."""
    return materialize(monthly_headcount(spells, as_of, by=["department"]))


def forecast_exits(
    history: DataFrame,
    origin: date,
    horizon_months: int = 12,
    history_months: int = HISTORY_MONTHS,
) -> DataFrame:
    """Forecast monthly exits from ``origin`` using the preceding ``department_months`` rows.

    ``origin`` must be the first day of a month. Assumes each department's recent hiring and exit
    rates continue. Mass-exit months, such as site closures, are excluded from the exit rate.
    """
    if origin.day != 1:
        raise ValueError(f"the origin must be the first day of a month, not {origin}")
    first_month = month_number(origin)
    recent = history.filter(
        F.col("month_no").between(first_month - history_months, first_month - 1)
    )
    median_exits = F.median("exits").over(Window.partitionBy("department"))
    is_inlier = F.col("exits") <= median_exits + MASS_EXIT_DEVIATIONS * F.sqrt(
        median_exits + 1
    )
    dept_stats = (
        recent.withColumn("weight", is_inlier.cast("int"))
        .groupBy("department")
        .agg(
            F.expr(
                "try_divide(sum(weight * exits), sum(weight * (opening + hires))) AS rate"
            ),
            F.avg("hires").alias("hires"),
            F.max_by("closing", "month_no").alias("headcount"),
        )
    )
    exit_rate = F.zeroifnull("rate")
    hires = F.col("hires")
    month_offset = F.col("ahead")
    # Exits start at exit_rate * (headcount + hires) and converge geometrically to monthly hires.
    retention = (1 - exit_rate) ** month_offset
    forecast = exit_rate * (F.col("headcount") + hires) * retention + hires * (
        1 - retention
    )
    return dept_stats.withColumn(
        "ahead", F.explode(F.lit(list(range(horizon_months))))
    ).select(
        "department",
        month_label(month_start(first_month + month_offset)).alias("month"),
        forecast.alias("forecast_exits"),
    )


def back_test(
    history: DataFrame,
    origin: date,
    horizon_months: int = 12,
    history_months: int = HISTORY_MONTHS,
) -> DataFrame:
    """Join the forecast to actual exits. ``actual_exits`` is null for future months."""
    actual = history.select(
        "department",
        month_label(month_start(F.col("month_no"))).alias("month"),
        F.col("exits").alias("actual_exits"),
    )
    forecast = forecast_exits(history, origin, horizon_months, history_months)
    joined = forecast.join(actual, ["department", "month"], "left")
    return joined.select("department", "month", "actual_exits", "forecast_exits")


def summarize_back_test_error(results: DataFrame) -> DataFrame:
    """Return ``back_test`` totals and the total absolute error relative to actual exits (WAPE)."""
    return results.filter("actual_exits IS NOT NULL").selectExpr(
        "sum(actual_exits) AS actual_exits",
        "sum(forecast_exits) AS forecast_exits",
        "try_divide(sum(abs(forecast_exits - actual_exits)), sum(actual_exits)) AS relative_error",
    )
