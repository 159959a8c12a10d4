"""Audits for records and keys that pass cleaning but need review."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterworks.functions.ratios import percent, sum_or_zero
from rosterworks.operators import cleaning
from rosterworks.operators.constraints import find_key_violations
from rosterworks.operators.dimensions import explode_labels, member_key
from rosterworks.operators.features import REPORTING_CALENDAR
from rosterworks.operators.publishing import REQUIRED_COLUMNS, is_complete, is_known
from rosterworks.scaling.groups import stack
from rosterworks.schema import DIMENSIONS

# Inclusive bounds; values outside them are considered invalid.
PLAUSIBLE_SALARY = (10_000, 1_000_000)
PLAUSIBLE_AGE_AT_HIRE = (14, 100)
MAX_DAYS_LATE = 30


def key_check(raw_df: DataFrame, fact: DataFrame | None = None) -> DataFrame:
    """Find null and duplicate keys in the raw table, the fact table and the four dimensions.

    A single scan of the roster covers every key except ``id``. Ids are generated as 1 to N, so they
    can only be invalid in a stored ``fact`` and are checked there.
    """
    record_keys = {name: {"value": F.col(name)} for name in ("empid", "employee_id")}
    labels = {dim.key_column: {"value": F.col(dim.fact_label)} for dim in DIMENSIONS}
    is_label = F.col("key_name").isin(*labels)
    is_violation = "n_rows > 1 OR value IS NULL"
    violations_df = (
        cleaning.clean_labels(raw_df)
        .select(stack("key_name", record_keys | labels))
        .groupBy("key_name", "value")
        .agg(F.count("*").alias("n_rows"))
        .filter(is_label | F.expr(is_violation))
        # Each distinct label is one dimension row, keyed by its hash, however many records use it.
        .withColumn("n_rows", F.when(is_label, 1).otherwise(F.col("n_rows")))
        .withColumn(
            "value", F.when(is_label, member_key("value")).otherwise(F.col("value"))
        )
        .groupBy("key_name", "value")
        .agg(F.sum("n_rows").alias("n_rows"))
        .filter(is_violation)
        .withColumnRenamed("value", "key_value")
    )
    return (
        violations_df
        if fact is None
        else violations_df.unionByName(find_key_violations({"id": fact}))
    )


def reporting_exclusions(employees_df: DataFrame) -> DataFrame:
    """Return the records excluded from dashboards, each with its missing required columns."""
    missing_columns = [
        F.when(~is_known(employees_df, name), name) for name in REQUIRED_COLUMNS
    ]
    return employees_df.select(
        "empid",
        F.concat_ws(",", *missing_columns).alias("missing_columns"),
        "department",
        "is_terminated",
        F.isnotnull("event_date").alias("in_monthly"),
    ).filter("missing_columns <> ''")


def star_orphans(employees_df: DataFrame) -> DataFrame:
    """Count orphaned fact rows and unused members for each dimension of the star schema.

    Each label maps to exactly one id, so counting by label avoids both id assignment and a join.
    """
    label_counts_df = (
        employees_df.select(
            explode_labels(), is_complete(employees_df).alias("is_reported")
        )
        .groupBy("dimension", "label")
        .agg(F.count_if("is_reported").alias("uses"))
    )
    # Zero-count placeholders guarantee one output row per dimension, even for an empty roster.
    placeholders_df = employees_df.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit([dim.name for dim in DIMENSIONS])), F.lit(None), F.lit(0)
    )
    is_used = F.col("uses") > 0
    is_member = is_known(label_counts_df, "label")
    return (
        label_counts_df.union(placeholders_df)
        .groupBy("dimension")
        .agg(
            F.sum("uses").alias("fact_rows"),
            sum_or_zero(F.when(~is_member, F.col("uses"))).alias("orphan_rows"),
            F.count_if(is_used & ~is_member).alias("orphan_ids"),
            F.count_if(is_member).alias("members"),
            F.count_if(is_member & ~is_used).alias("unused_members"),
        )
    )


def attrition_signal_conflicts(cleaned_df: DataFrame) -> DataFrame:
    """Count each combination of the three attrition signals per department and flag conflicts."""
    signals = cleaning.attrition_signals()
    counts_df = (
        cleaned_df.withColumns(signals)
        .groupBy("department", *signals)
        .agg(F.count("*").alias("records"))
    )
    # Window partitions stay small: a department has at most eight combinations.
    department_total = F.sum("records").over(Window.partitionBy("department"))
    return counts_df.withColumns(
        {
            "share_pct": percent("records", department_total),
            "conflicting": F.least(*signals) != F.greatest(*signals),
        }
    )


def implausible_records(raw_df: DataFrame, as_of: date) -> DataFrame:
    """Return one row per record and violated rule. Missing values are not violations."""

    def any_out_of_range(columns: Iterable[str], bounds: tuple) -> Column:
        values = [F.col(name) for name in columns] + [F.lit(None)]
        return (F.least(*values) < bounds[0]) | (F.greatest(*values) > bounds[1])

    rules = {
        "exit_before_hire": F.col("date_of_termination") < F.col("date_of_hire"),
        "future_date": F.greatest(*cleaning.DATE_COLUMNS) > as_of,
        "date_out_of_range": any_out_of_range(
            cleaning.DATE_COLUMNS, REPORTING_CALENDAR
        ),
        "age_at_hire": any_out_of_range(["age_at_hire"], PLAUSIBLE_AGE_AT_HIRE),
        "salary": any_out_of_range(["salary"], PLAUSIBLE_SALARY),
        "score": any_out_of_range(cleaning.SCORE_COLUMNS, cleaning.SCORE_SCALE),
        "count": (F.least(*cleaning.COUNT_COLUMNS.values()) < 0)
        | (F.col("dayslatelast30") > MAX_DAYS_LATE),
    }
    parsed_df = cleaning.add_age_at_hire(
        cleaning.clean_numbers(cleaning.clean_dates(raw_df))
    )
    violations = F.array(
        *[F.when(is_violated, name) for name, is_violated in rules.items()]
    )
    return parsed_df.select("empid", F.explode(violations).alias("rule")).filter(
        "rule IS NOT NULL"
    )
