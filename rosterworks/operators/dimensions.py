"""Star schema dimensions: members, hash keys, integer ids and joins to the fact table.

Members are held in long format as ``(dimension, label)``, so one job handles all dimensions.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterworks.scaling.groups import stack
from rosterworks.scaling.joins import JoinKeys, lookup_join
from rosterworks.scaling.ordering import number_rows
from rosterworks.schema import DIMENSIONS, Dimension


def explode_labels(dimensions: Iterable[Dimension] = DIMENSIONS) -> Column:
    """Return a generator column that unpivots cleaned records into ``(dimension, label)`` rows."""
    return stack(
        "dimension", {dim.name: {"label": F.col(dim.fact_label)} for dim in dimensions}
    )


def distinct_labels(
    fact: DataFrame, dimensions: Iterable[Dimension] = DIMENSIONS
) -> DataFrame:
    """Return each dimension's distinct members, including null, empty string and 'Unknown'."""
    return fact.select(explode_labels(dimensions)).distinct()


def label_counts(
    fact: DataFrame, dimensions: Iterable[Dimension] = DIMENSIONS
) -> DataFrame:
    """Count rows per member as ``n_rows``, which downstream joins use to detect hot keys."""
    labels = fact.select(explode_labels(dimensions))
    return labels.groupBy("dimension", "label").agg(F.count("*").alias("n_rows"))


def member_key(label_column: str) -> Column:
    """Return the MD5 of a label. Null is hashed as an empty string, so the two share a key."""
    return F.md5(F.coalesce(label_column, F.lit("")))


def hash_dimension(fact: DataFrame, dimension: Dimension) -> DataFrame:
    """Build a dimension's warehouse table of hash keys and labels."""
    return as_key_table(distinct_labels(fact, [dimension]), dimension)


def as_key_table(members: DataFrame, dimension: Dimension) -> DataFrame:
    """Build the same table as ``hash_dimension`` from precomputed members."""
    return members.filter(F.col("dimension") == dimension.name).select(
        member_key("label").alias(dimension.key_column),
        F.col("label").alias(dimension.stored_label),
    )


def assign_member_ids(members: DataFrame) -> DataFrame:
    """Add a deterministic ``member_id``: 1 to K per dimension, ordered by label, nulls last."""
    with_null_flag = members.withColumn("_is_null", F.isnull("label"))
    numbered = number_rows(
        with_null_flag, "member_id", ["_is_null", "label"], restart_for="dimension"
    )
    return numbered.select(*members.columns, F.col("member_id").cast("int"))


def as_id_table(
    members: DataFrame, dimension: Dimension, *extra_columns: str
) -> DataFrame:
    """Select one dimension's labels and ids, aliased to the column names that dashboards use."""
    return members.select(
        F.col("label").alias(dimension.published_label),
        F.col("member_id").alias(dimension.id_column),
        *extra_columns,
    )


def attach_ids(fact: DataFrame, id_tables: Mapping[Dimension, DataFrame]) -> DataFrame:
    """Add each dimension's published label and id using a null-safe join on the fact's label."""
    for dimension, id_table in id_tables.items():
        fact = _join_dimension(
            fact, id_table, {dimension.fact_label: dimension.published_label}
        )
    return fact


def attach_labels(
    fact: DataFrame, id_tables: Mapping[Dimension, DataFrame]
) -> DataFrame:
    """Left join each dimension on id to add its label. Unmatched rows get a null label."""
    for dimension, id_table in id_tables.items():
        fact = _join_dimension(fact, id_table, [dimension.id_column])
    return fact


def _join_dimension(fact: DataFrame, id_table: DataFrame, on: JoinKeys) -> DataFrame:
    """Join a dimension. Its ``n_rows``, if any, avoids a hot-key scan of the fact and its joins."""
    return lookup_join(
        fact,
        id_table,
        on,
        counted_in="n_rows" if "n_rows" in id_table.columns else None,
    )
