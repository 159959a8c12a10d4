"""Derive event features (one dated event per employee) and employment spells for reports."""

from collections.abc import Iterable, Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterworks.functions.periods import bin_label, month_label
from rosterworks.operators.cleaning import DATE_COLUMNS, add_tenure, clean_records

# Date range supported by nanosecond timestamps, and therefore by the tools that read our exports.
# It also caps every time series at about 7,000 months or 214,000 days, regardless of roster size.
REPORTING_CALENDAR = (date(1677, 9, 22), date(2262, 4, 11))

# Inclusive upper bound of each tenure bucket, in days.
TENURE_BUCKETS = {
    "<6 months": 180,
    "6-12 months": 365,
    "1-3 years": 1095,
    "3+ years": 99999,
}


def coerce_dates(
    rows: DataFrame,
    columns: Iterable[str] = DATE_COLUMNS,
    calendar: tuple[date, date] = REPORTING_CALENDAR,
) -> DataFrame:
    """Blank dates outside the calendar, such as two-digit years and the filler 9999-12-31."""
    min_date, max_date = calendar
    range_sql = f"BETWEEN DATE '{min_date}' AND DATE '{max_date}'"
    return rows.withColumns(
        {
            name: F.expr(f"CASE WHEN `{name}` {range_sql} THEN `{name}` END")
            for name in columns
        }
    )


def add_event_date(rows: DataFrame) -> DataFrame:
    """Add ``event_date``: the termination date, falling back to the hire date."""
    return rows.withColumn(
        "event_date", F.coalesce("date_of_termination", "date_of_hire")
    )


def add_event_period(rows: DataFrame) -> DataFrame:
    """Add ``event_year`` and ``event_month`` (yyyy-MM)."""
    event_date = F.col("event_date")
    return rows.withColumns(
        {"event_year": F.year(event_date), "event_month": month_label(event_date)}
    )


def measure_tenure_at_event(rows: DataFrame) -> DataFrame:
    """Set ``tenure_days`` to the days from hire to event (0 if there is no termination date)."""
    return rows.withColumn("tenure_days", F.datediff("event_date", "date_of_hire"))


def tenure_bucket(
    days_column: str, buckets: Mapping[str, int] = TENURE_BUCKETS
) -> Column:
    """Return the bucket label for a tenure in days, or null if the tenure is negative."""
    return bin_label(F.col(days_column), buckets)


def add_tenure_bucket(
    rows: DataFrame, buckets: Mapping[str, int] = TENURE_BUCKETS
) -> DataFrame:
    """Add ``tenure_bucket`` from ``tenure_days``."""
    return rows.withColumn("tenure_bucket", tenure_bucket("tenure_days", buckets))


def add_is_terminated(rows: DataFrame) -> DataFrame:
    """Add ``is_terminated``: the attrition flag cast to 1 or 0 for aggregation."""
    return rows.withColumn("is_terminated", F.col("attrition_flag").cast("int"))


def add_event_features(fact: DataFrame) -> DataFrame:
    """Add all event features to cleaned records, leaving ``tenure_years`` unchanged."""
    return (
        fact.transform(coerce_dates)
        .transform(add_event_date)
        .transform(add_event_period)
        .transform(measure_tenure_at_event)
        .transform(add_tenure_bucket)
        .transform(add_is_terminated)
    )


def employees_from_fact(fact: DataFrame) -> DataFrame:
    """Build the report input from a stored fact table, keeping its tenure as ``service_days``.

    Nothing is reparsed. The fact table lacks the raw ``empid`` that per-record reports require.
    """
    return add_event_features(fact.withColumnRenamed("tenure_days", "service_days"))


def prepare_employees(raw: DataFrame, as_of: date) -> DataFrame:
    """Build the report input from the raw roster, with the wide table's values and labels.

    Row numbers and dimension ids are omitted, so no shuffle or join is needed and Spark
    parses only the columns that a report uses. ``empid`` is left unchanged.
    """
    return employees_from_fact(add_tenure(clean_records(raw), as_of))


def employment_spells(employees: DataFrame, as_of: date) -> DataFrame:
    """Filter to employees hired before ``as_of`` and not terminated before their hire date.

    Adds ``exit_date`` (the termination date if before ``as_of``, regardless of the attrition
    flag) and ``duration_days`` (from hire to exit, or to ``as_of`` if there is no exit).
    """
    start = F.col("date_of_hire")
    end = F.col("date_of_termination")
    cutoff = F.lit(as_of)
    return employees.filter(
        (start < cutoff) & (end.isNull() | (end >= start))
    ).withColumns(
        {
            "exit_date": F.when(end < cutoff, end),
            "duration_days": F.datediff(F.least(end, cutoff), start),
        }
    )
