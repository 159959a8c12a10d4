"""Data profiling for the raw columns and their parse outcomes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterworks.functions.labels import trim_to_null
from rosterworks.functions.parsing import (
    DATE_FORMATS,
    NON_NUMERIC_PATTERN,
    parse_date_as,
    parse_number,
)
from rosterworks.functions.ratios import sum_or_zero
from rosterworks.operators.cleaning import DATE_COLUMNS, NUMBER_COLUMNS
from rosterworks.scaling.groups import frequency_sort_key

RAW_DATE_COLUMNS = (*DATE_COLUMNS.values(), "lastperformancereview_date")
RAW_NUMBER_COLUMNS = tuple(NUMBER_COLUMNS.values())


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``n_rows`` per ``column_name`` and ``value`` (cast to string) in a single scan."""
    stack_args = ", ".join(f"'{name}', string(`{name}`)" for name in columns)
    return (
        df.selectExpr(f"stack({len(columns)}, {stack_args}) AS (column_name, value)")
        .groupBy("column_name", "value")
        .agg(F.count("*").alias("n_rows"))
    )


def column_profile(df: DataFrame) -> DataFrame:
    """Profile each column: null, blank, padded and distinct counts, maximum length and mode."""
    value, trimmed = F.col("value"), F.trim("value")

    def count_rows_where(condition: Column) -> Column:
        return sum_or_zero(F.when(condition, F.col("n_rows")))

    most_frequent = F.min(
        F.when(value.isNotNull(), frequency_sort_key("n_rows", "value"))
    )
    # Zero-count placeholders guarantee one output row per column, even for an empty table.
    placeholders_df = df.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(df.columns)), F.lit(None), F.lit(0)
    )
    return (
        value_counts(df, df.columns)
        .union(placeholders_df)
        .groupBy("column_name")
        .agg(
            count_rows_where(value.isNull()).alias("null_count"),
            count_rows_where(trimmed == "").alias("blank_count"),
            count_rows_where((trimmed != "") & (trimmed != value)).alias(
                "padded_count"
            ),
            F.count(value).alias("distinct_count"),
            F.max(F.length(value)).alias("max_length"),
            most_frequent["value"].alias("top_value"),
            F.zeroifnull(most_frequent["n_rows"]).alias("top_count"),
        )
    )


def audit_parse_outcomes(
    raw_df: DataFrame,
    date_columns: Sequence[str] = RAW_DATE_COLUMNS,
    number_columns: Sequence[str] = RAW_NUMBER_COLUMNS,
) -> DataFrame:
    """Count parse outcomes per column, with an example value for each.

    Any value can be 'missing' or 'unreadable'. Otherwise, a date is labelled with its matching
    format, or 'ambiguous' if day and month could be swapped. A number is 'plain', or 'stripped' if
    non-numeric characters were removed. Each distinct value is parsed once.
    """
    parsed_dates = {name: parse_date_as("value", name) for name in DATE_FORMATS}
    date_outcome = F.coalesce(
        F.when(parsed_dates["month_first"] != parsed_dates["day_first"], "ambiguous"),
        *[
            F.when(parsed_date.isNotNull(), name)
            for name, parsed_date in parsed_dates.items()
        ],
    )
    number_outcome = F.when(
        parse_number("value").isNotNull(),
        F.when(F.trim("value").rlike(NON_NUMERIC_PATTERN), "stripped").otherwise(
            "plain"
        ),
    )
    outcome = (
        F.when(trim_to_null("value").isNull(), "missing")
        .when(F.col("column_name").isin(*date_columns), date_outcome)
        .otherwise(number_outcome)
    )
    return (
        value_counts(raw_df, [*date_columns, *number_columns])
        .groupBy(
            "column_name", F.coalesce(outcome, F.lit("unreadable")).alias("outcome")
        )
        .agg(F.sum("n_rows").alias("n_rows"), F.min("value").alias("example"))
    )
