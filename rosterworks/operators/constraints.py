"""Table constraints. Parquet enforces none, so they are jobs that find what breaks them."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class ConstraintError(RuntimeError):
    """A table is unfit for the steps that follow."""


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """All rows of several tables with the same column names."""
    return reduce(DataFrame.unionByName, tables)


def find_key_violations(tables_by_key: Mapping[str, DataFrame]) -> DataFrame:
    """List each key column's null and repeated values as ``(key_name, key_value, n_rows)``."""
    return union_all(
        table.groupBy(key)
        .agg(F.count("*").alias("n_rows"))
        .filter((F.col("n_rows") > 1) | F.isnull(key))
        .select(
            F.lit(key).alias("key_name"),
            F.col(key).cast("string").alias("key_value"),
            "n_rows",
        )
        for key, table in tables_by_key.items()
    )


def require_key(table: DataFrame, key: str) -> DataFrame:
    """Return the table, or raise if the key column has a null or repeated value."""
    count, example = (
        find_key_violations({key: table})
        .selectExpr("count(*)", "min(key_value)")
        .first()
    )
    if count:
        raise ConstraintError(
            f"{key} has {count} null or repeated values, such as {example!r}"
        )
    return table


def require_non_empty(table: DataFrame, name: str) -> DataFrame:
    """Return the table, or raise if it is empty, before an empty result replaces a good one."""
    if table.isEmpty():
        raise ConstraintError(f"{name} is missing or has no rows")
    return table
