"""Skew-tolerant aggregations that avoid shuffling an entire group to one task."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterworks.functions.ratios import percent
from rosterworks.scaling.joins import join_null_safe
from rosterworks.session import shuffle_partitions

_SALT = "_group_salt"


def with_group_aggregates(
    rows: DataFrame,
    group_by: Sequence[str],
    salt_by: Sequence[str],
    agg_func: Callable[[Column | str], Column],
    **values: Column | str,
) -> DataFrame:
    """Add the group-level sum, minimum or maximum of each of ``values`` to every row.

    Equivalent to a window partitioned by ``group_by``, but each group is first salted and
    pre-aggregated, so the window sees one row per salt. The salt is a hash of the ``salt_by``
    columns, which should distinguish the rows within a group.
    """
    num_salts = shuffle_partitions(rows.sparkSession)
    salted = rows.withColumn(_SALT, F.pmod(F.xxhash64(*salt_by), num_salts))
    group_window = Window.partitionBy(*group_by)
    aggregates = (
        salted.groupBy(*group_by, _SALT)
        .agg(*[agg_func(value).alias(name) for name, value in values.items()])
        .withColumns({name: agg_func(name).over(group_window) for name in values})
    )
    return join_null_safe(salted, aggregates, [*group_by, _SALT]).drop(_SALT)


def count_with_share(
    rows: DataFrame, group_by: Sequence[str], count_by: Sequence[str], count_col: str
) -> DataFrame:
    """Count rows per group and ``count_by`` value, with each count's ``share_pct`` of its group."""
    counts = rows.groupBy(*group_by, *count_by).agg(F.count("*").alias(count_col))
    return with_group_aggregates(
        counts, group_by, count_by, F.sum, _total=count_col
    ).select(*counts.columns, percent(count_col, "_total").alias("share_pct"))


def frequency_sort_key(count_col: str, value_col: str) -> Column:
    """Build a struct that sorts by descending count, breaking ties by ascending value."""
    return F.struct((-F.col(count_col)).alias("_rank"), value_col, count_col)


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate to the highest version per key, with partial aggregation before the shuffle."""
    value_cols = [name for name in rows.columns if name not in keys]
    latest = F.max_by(F.struct(*value_cols), F.struct(*version_cols))
    return rows.groupBy(*keys).agg(latest.alias("_latest")).select(*keys, "_latest.*")


def stack(label_col: str, cases: Mapping[str | int, Mapping[str, Column]]) -> Column:
    """Build a generator that unpivots in one scan: one row per case, named in ``label_col``."""
    return F.inline(
        F.array(
            *[
                F.struct(
                    F.lit(label).alias(label_col),
                    *[col.alias(name) for name, col in cols.items()],
                )
                for label, cols in cases.items()
            ]
        )
    )
