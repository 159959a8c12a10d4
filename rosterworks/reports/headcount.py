"""Headcount and attrition time series."""

import math
from collections.abc import Sequence
from datetime import date, timedelta
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rosterworks.functions.periods import month_label, month_number, month_start
from rosterworks.functions.ratios import percent, percent_or_zero
from rosterworks.operators.features import REPORTING_CALENDAR, add_tenure_bucket
from rosterworks.operators.monthly import monthly_attrition

# This many spells yield at most 1.8 million snapshots per year, which a task can sort in memory.
SPELLS_PER_TASK = 150_000


def build_date_dimension(employees: DataFrame) -> DataFrame:
    """Build a daily date dimension for the full years spanned by hire and termination dates."""
    date_cols = ("date_of_hire", "date_of_termination")
    years = F.sequence(
        F.year(F.min(F.least(*date_cols))), F.year(F.max(F.greatest(*date_cols)))
    )
    days = (
        employees.agg(years.alias("years"))
        .selectExpr("explode(years) AS year")
        .selectExpr(
            "explode(sequence(make_date(year, 1, 1), make_date(year, 12, 31))) AS day"
        )
    )
    day = F.col("day")
    return days.select(
        day.alias("calendar_date"),
        (F.year(day) * 10_000 + F.month(day) * 100 + F.day(day)).alias("date_key"),
        F.year(day).alias("calendar_year"),
        F.quarter(day).alias("calendar_quarter"),
        month_label(day).alias("month"),
        (F.weekday(day) + 1).alias("iso_weekday"),
        (day == F.last_day(day)).alias("is_month_end"),
    )


def build_month_end_snapshots(
    spells: DataFrame, as_of: date, spells_per_task: int = SPELLS_PER_TASK
) -> DataFrame:
    """Build one row per spell and month end before ``as_of`` on which the employee was active.

    Each partition holds a single year, so the output can be written by month without a shuffle.
    """
    month_ranges = spells.select(
        "empid",
        "department",
        "date_of_hire",
        month_number(F.col("date_of_hire")).alias("first"),
        (month_number(F.coalesce("exit_date", F.lit(as_of))) - 1).alias("last"),
    )
    month_end = F.last_day(month_start(F.col("month_no")))
    # One row per month of the reporting calendar, so the date arithmetic is done once per month.
    calendar = (
        spells.sparkSession.range(
            REPORTING_CALENDAR[0].year * 12, (as_of.year + 1) * 12
        )
        .selectExpr("int(id) AS month_no")
        .withColumns({"month_end": month_end, "month": month_label(month_end)})
    )
    exploded_years = F.expr("explode(sequence(int(first / 12), int(last / 12)))")
    months_in_year = F.expr(
        "sequence(greatest(first, year * 12), least(last, year * 12 + 11))"
    )
    return (
        month_ranges.filter("first <= last")
        .withColumn("year", exploded_years)
        .transform(_repartition_by_year, spells_per_task)
        .withColumn("month_no", F.explode(months_in_year))
        .join(F.broadcast(calendar), "month_no")
        .withColumn("tenure_days", F.datediff("month_end", "date_of_hire"))
        .select("empid", "month", "department", "tenure_days")
        .transform(add_tenure_bucket)
    )


def _repartition_by_year(spell_years: DataFrame, rows_per_task: int) -> DataFrame:
    """Allocate partitions to each ``year`` by row count, sorting by id for better compression."""
    # Safe to collect: at most one row per year of the reporting calendar.
    year_counts = sorted(spell_years.groupBy("year").count().collect(), reverse=True)
    if not year_counts:
        return spell_years
    partition_counts = {
        year: math.ceil(row_count / rows_per_task) for year, row_count in year_counts
    }
    offsets = dict(
        zip(partition_counts, accumulate(partition_counts.values(), initial=0))
    )
    map_entries = ", ".join(
        f"{year}, array({offsets[year]}, {partition_counts[year]})"
        for year in partition_counts
    )
    offset_and_count = F.expr(f"map({map_entries})[year]")
    partition_id = offset_and_count[0] + F.pmod(F.hash("empid"), offset_and_count[1])
    return spell_years.repartitionById(
        sum(partition_counts.values()), partition_id
    ).sortWithinPartitions("empid")


def headcount_movements(spells: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Unpivot each spell's hire and exit, if any, into ``(day, hires, exits)`` rows."""
    unpivot_expr = (
        "stack(2, date_of_hire, 1, 0, exit_date, 0, 1) AS (day, hires, exits)"
    )
    return spells.selectExpr(*passthrough_cols, unpivot_expr).filter("day IS NOT NULL")


def monthly_headcount(
    spells: DataFrame, cutoff_date: date, by: Sequence[str] = ()
) -> DataFrame:
    """Compute monthly hires, exits, and opening and closing headcount before ``cutoff_date``.

    Every ``month_no`` from a group's first hire onwards has a row, even if it has no movements.
    """
    month = F.col("month_no")
    hires = F.col("hires")
    exits = F.col("exits")
    month_window = Window.partitionBy(*by).orderBy("month_no")
    monthly_movements = (
        headcount_movements(spells, *by)
        .filter(F.col("day") < cutoff_date)
        .groupBy(*by, month_number(F.col("day")).alias("month_no"))
        .agg(F.sum(hires).alias("hires"), F.sum(exits).alias("exits"))
    )
    fill_end_month = F.coalesce(
        F.lead(month).over(month_window) - 1,
        month_number(cutoff_date - timedelta(days=1)),
    )
    has_movements = F.col("offset") == 0
    return (
        monthly_movements.withColumns(
            {
                "closing": F.sum(hires - exits).over(month_window),
                "quiet": fill_end_month - month,
            }
        )
        .withColumn("offset", F.explode(F.sequence(F.lit(0), "quiet")))
        .select(
            *by,
            (month + F.col("offset")).alias("month_no"),
            F.when(has_movements, hires).otherwise(0).alias("hires"),
            F.when(has_movements, exits).otherwise(0).alias("exits"),
            "closing",
        )
        .withColumn("opening", F.col("closing") - hires + exits)
    )


def headcount_rollforward(spells: DataFrame, as_of: date) -> DataFrame:
    """Build the monthly headcount roll-forward, with monthly and trailing 12-month turnover."""
    mean_headcount = (F.col("opening") + F.col("closing")) / 2
    trailing_12m_window = Window.orderBy("month_no").rowsBetween(-11, 0)
    turnover_12m = percent_or_zero(
        F.sum("exits").over(trailing_12m_window),
        F.avg(mean_headcount).over(trailing_12m_window),
    )
    return monthly_headcount(spells, as_of).select(
        month_label(month_start(F.col("month_no"))).alias("month"),
        "opening",
        "hires",
        "exits",
        "closing",
        percent_or_zero("exits", mean_headcount).alias("turnover_pct"),
        turnover_12m.alias("turnover_12m_pct"),
    )


def department_monthly_attrition(employees: DataFrame) -> DataFrame:
    """Compute monthly attrition per department, with a pooled rate over three calendar months."""
    month = month_number(F.col("event_month"))
    trailing_3m_window = (
        Window.partitionBy("department").orderBy(month).rangeBetween(-2, 0)
    )
    pooled_pct = percent(
        F.sum("employees_left").over(trailing_3m_window),
        F.sum("employees_start").over(trailing_3m_window),
    )
    return (
        monthly_attrition(employees, by=["department"])
        .withColumn("attrition_calendar3m_pct", pooled_pct)
        .drop("event_year", "attrition_rate")
    )


def attrition_spikes(
    spells: DataFrame,
    lookback_months: int = 12,
    z_threshold: int = 3,
    min_exits: int = 5,
) -> DataFrame:
    """Find months in which a department's exits are high outliers against its rolling baseline."""
    counts = (
        spells.filter("exit_date IS NOT NULL")
        .groupBy("department", month_number(F.col("exit_date")).alias("month_no"))
        .agg(F.count("*").alias("exits"))
    )
    baseline_window = (
        Window.partitionBy("department")
        .orderBy("month_no")
        .rangeBetween(-lookback_months, -1)
    )
    exits = F.col("exits").cast("decimal(14,0)")
    total = F.zeroifnull(F.sum(exits).over(baseline_window))
    # Both sides of the comparison are scaled by the month count and squared to avoid rounding.
    scaled_stats = counts.withColumns(
        {
            "total": total,
            "excess": exits * lookback_months - total,
            "spread": F.zeroifnull(F.sum(exits * exits).over(baseline_window))
            * lookback_months
            - total * total,
        }
    )
    excess = F.col("excess")
    scaled_variance = F.col("spread")
    is_spike = (
        (exits >= min_exits)
        & (excess > 0)
        & (excess * excess > scaled_variance * z_threshold**2)
    )
    return scaled_stats.filter(is_spike).select(
        "department",
        month_label(month_start(F.col("month_no"))).alias("month"),
        "exits",
        (F.col("total").cast("double") / lookback_months).alias("baseline_mean"),
        (F.sqrt(scaled_variance) / lookback_months).alias("baseline_sd"),
    )
