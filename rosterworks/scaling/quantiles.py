"""Exact ranks and medians from a distributed histogram.

Spark's exact ``percentile`` holds all distinct values of a group in one task's memory.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterworks.scaling.joins import lookup_join
from rosterworks.scaling.ordering import SlicedWindow, sum_preceding
from rosterworks.sources.scratch import materialize


def rank_values(
    df: DataFrame, group_by: Sequence[str], value_col: str, *agg_exprs: Column
) -> DataFrame:
    """Return one row per group and distinct value, with any extra aggregates in ``agg_exprs``.

    ``n_rows`` counts the rows with that value, ``rows_below`` counts the rows with a strictly
    lower value, and ``group_rows`` counts all rows in the group.
    """
    counts = df.groupBy(*group_by, value_col).agg(
        F.count("*").alias("n_rows"), *agg_exprs
    )
    # High-precision decimals are slow to compare, so sort as doubles and break ties on the decimal.
    histogram = materialize(
        counts.withColumn("_nearest", F.col(value_col).cast("double"))
    )
    window = SlicedWindow(histogram, group_by, ["_nearest", value_col])
    ranked = window.add(histogram, rows_below=sum_preceding(F.col("n_rows"))).drop(
        "_nearest"
    )
    group_sizes = histogram.groupBy(*group_by).agg(F.sum("n_rows").alias("group_rows"))
    if not group_by:
        return ranked.withColumn("group_rows", group_sizes.scalar())
    return lookup_join(ranked, materialize(group_sizes), group_by)


def median_of_ranked(value_col: str) -> Column:
    """Aggregate ``rank_values`` output to the mean of the two middle values, as a double."""
    twice_rows_below = F.col("rows_below") * 2
    group_size = F.col("group_rows")
    lower = F.max(F.when(twice_rows_below < group_size, F.col(value_col)))
    upper = F.max(F.when(twice_rows_below <= group_size, F.col(value_col)))
    return (lower + upper).cast("double") / 2
