"""Null-safe joins, with salting to distribute hot keys across tasks."""

import math
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from rosterworks.session import shuffle_partitions

# Column names shared by both sides, or a mapping from left column names to right column names.
JoinKeys = Sequence[str] | Mapping[str, str]

# Keys outside the top N each hold a small share of the rows; adaptive execution splits those.
MAX_HOT_KEYS = 500
# A hot key's salt buckets are this many times smaller than a task, so they distribute evenly.
PIECES_PER_TASK = 32

_SALT = "_salt"


def join_null_safe(
    left: DataFrame, right: DataFrame, on: JoinKeys, how: str = "left"
) -> DataFrame:
    """Perform a null-safe equi-join, keeping only the left copy of identically named join keys."""
    keys = _as_mapping(on)
    aliases = {
        name: f"_right_{name}"
        for name, right_name in keys.items()
        if name == right_name
    }
    condition = " AND ".join(
        f"`{name}` <=> `{aliases.get(name, keys[name])}`" for name in keys
    )
    joined = left.join(right.withColumnsRenamed(aliases), F.expr(condition), how)
    return joined.drop(*aliases.values())


def lookup_join(
    df: DataFrame,
    table: DataFrame,
    on: JoinKeys,
    how: str = "left",
    counted_in: str | None = None,
) -> DataFrame:
    """Perform a null-safe many-to-one join to a lookup table that may grow with the input.

    No broadcast is forced. If ``table`` is within the session's broadcast threshold, Spark
    broadcasts it and ``df`` is not shuffled. Above the threshold, hot keys in ``df`` are salted
    and only their matching rows in ``table`` are replicated.

    Detecting hot keys requires a scan of ``df``, so it should be cheap to read. If ``table``
    already holds the row count of ``df`` per key, pass that column's name as ``counted_in`` to
    skip the scan. The column is dropped from the result.
    """
    keys = _as_mapping(on)
    if how not in ("left", "inner", "semi", "anti"):
        raise ValueError(f"a lookup can't be a {how} join")
    for name, right_name in keys.items():
        if (
            df.schema[name].dataType.simpleString()
            != table.schema[right_name].dataType.simpleString()
        ):
            raise TypeError(
                f"{name} and {right_name} differ in type, and so would their hashes"
            )

    counts = table
    table = table.drop(*filter(None, [counted_in]))
    if within_broadcast_limit(table):
        return join_null_safe(df, table, keys, how)
    total_rows, top_keys = (
        _top_keys_from_counts(counts, keys.values(), counted_in)
        if counted_in
        else _top_keys_from_sketch(df, keys)
    )
    rows_per_task = total_rows / shuffle_partitions(df.sparkSession)
    salt_counts = {
        hash_value: math.ceil(count / rows_per_task * PIECES_PER_TASK)
        for hash_value, count in top_keys
        if count > rows_per_task / 2
    }
    if not salt_counts:
        return join_null_safe(df, table, keys, how)

    def num_salts(key_cols: Iterable[str]) -> Column:
        entries = ", ".join(
            f"{hash_value}L, {count}L" for hash_value, count in salt_counts.items()
        )
        salt_count = F.expr(f"map({entries})")[key_hash(key_cols)]
        return F.when(hash_is_in(key_cols, salt_counts), salt_count).otherwise(1)

    # Hashing the input partition ID distributes even exact duplicates. Unlike a random number or
    # a row's position, it is stable across task retries.
    salt_hash = F.xxhash64(F.spark_partition_id(), *df.drop(*keys).columns[:1])
    salted = df.withColumn(_SALT, F.pmod(salt_hash, num_salts(keys)))
    replicated = table.withColumn(
        _SALT, F.explode(F.sequence(F.lit(0), num_salts(keys.values()) - 1))
    )
    return join_null_safe(salted, replicated, {**keys, _SALT: _SALT}, how).drop(_SALT)


def within_broadcast_limit(table: DataFrame) -> bool:
    """Return True if the table's estimated size is within the auto-broadcast join threshold."""
    threshold = (
        table.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    size_bytes = table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(str(size_bytes)) <= threshold


def key_hash(keys: Iterable[str]) -> Column:
    """Return a 64-bit hash of zero or more key columns."""
    return F.expr(_hash_sql(keys))


def hash_is_in(keys: Iterable[str], hashes: Iterable[int]) -> Column:
    """Return a predicate for rows whose ``key_hash`` is in ``hashes``."""
    return F.expr(
        f"{_hash_sql(keys)} IN ({', '.join(f'{value}L' for value in hashes)})"
    )


def _hash_sql(keys: Iterable[str]) -> str:
    return "xxhash64(0" + "".join(f", `{name}`" for name in keys) + ")"


def _as_mapping(on: JoinKeys) -> dict[str, str]:
    return dict(on) if isinstance(on, Mapping) else {name: name for name in on}


def _top_keys_from_sketch(df: DataFrame, keys: Iterable[str]) -> tuple[int, list[Row]]:
    """Return the total row count and the top key hashes with counts, using a small top-k sketch."""
    return df.selectExpr(
        "count(*)",
        f"approx_top_k({_hash_sql(keys)}, {MAX_HOT_KEYS}, {4 * MAX_HOT_KEYS})",
    ).first()


def _top_keys_from_counts(
    counts: DataFrame, keys: Iterable[str], col: str
) -> tuple[int, list[Row]]:
    """Return the total row count and the top key hashes with counts, using per-key counts."""
    total_rows = counts.select(F.zeroifnull(F.sum(col))).first()[0]
    key_counts = counts.select(key_hash(keys), F.zeroifnull(col).alias(col)).orderBy(
        F.desc(col)
    )
    return total_rows, key_counts.take(MAX_HOT_KEYS)
