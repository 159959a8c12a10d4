"""Prepare dashboard tables by removing incomplete rows, placeholder members and 'Unknown's."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterworks.schema import TEXT, UNKNOWN

# Columns that must be populated for a row to be reported. Dimension ids are never null.
REQUIRED_COLUMNS = (
    "employee_id",
    "racedesc",
    "gender",
    "salary",
    "date_of_hire",
    "performance_category",
)

# Label columns dropped from the reporting fact because the dimension tables hold them.
LABEL_COLUMNS = (
    "department",
    "position",
    "department_name",
    "position_title",
    "manager_name",
    "race_name",
)


def is_known(df: DataFrame, column: str) -> Column:
    """Return a predicate that the column is neither null nor 'Unknown'. Empty strings pass."""
    not_null = F.isnotnull(column)
    return (
        not_null & (F.col(column) != UNKNOWN)
        if df.schema[column].dataType == TEXT
        else not_null
    )


def sentinel_to_null(df: DataFrame, sentinel: str = UNKNOWN) -> DataFrame:
    """Replace exact matches of the sentinel with null in all string columns."""
    return df.replace(sentinel, None)


def is_complete(df: DataFrame, required: Iterable[str] = REQUIRED_COLUMNS) -> Column:
    """Return a predicate that all required columns are known, skipping any not in ``df``."""
    condition = F.lit(True)
    for column in required:
        if column in df.columns:
            condition &= is_known(df, column)
    return condition


def keep_complete_rows(
    df: DataFrame, required: Iterable[str] = REQUIRED_COLUMNS
) -> DataFrame:
    """Filter to rows that satisfy ``is_complete``."""
    return df.filter(is_complete(df, required))


def drop_label_columns(
    df: DataFrame, columns: Iterable[str] = LABEL_COLUMNS
) -> DataFrame:
    """Drop the label columns that dimension ids replace, if present."""
    return df.drop(*columns)


def clean_dimension(members: DataFrame) -> DataFrame:
    """Drop the null and 'Unknown' members. Ids are not reassigned, so gaps remain."""
    return keep_complete_rows(members, members.columns)


def reporting_fact(wide_df: DataFrame) -> DataFrame:
    """Build the dashboard fact from the wide table's complete rows, with ids instead of labels."""
    return sentinel_to_null(drop_label_columns(keep_complete_rows(wide_df)))


def build_monthly_fact(monthly_df: DataFrame) -> DataFrame:
    """Format the monthly series for dashboards, keyed by ``month``. Drops rows with nulls."""
    return (
        monthly_df.drop("event_year").withColumnRenamed("event_month", "month").dropna()
    )
