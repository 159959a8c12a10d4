"""Read tables from a relational database. The JDBC driver must be on the classpath."""

from collections.abc import Mapping, Sequence
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def read_database_table(
    spark: SparkSession,
    url: str,
    table: str,
    schema: StructType,
    range_predicates: Sequence[str] | None = None,
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a JDBC table and conform it to ``schema``, with one partition per range predicate.

    Use ``build_range_predicates`` to generate the predicates, and pass credentials in
    ``properties``. Connection and read errors propagate to the caller.
    """
    predicates = list(range_predicates) if range_predicates else None
    df = spark.read.jdbc(
        url, table, predicates=predicates, properties=dict(properties or {})
    )
    return df.select(*schema.names).to(schema)


def build_range_predicates(key: str, boundaries: Sequence[str]) -> list[str]:
    """Build JDBC predicates that range-partition a string key at the given boundaries.

    Spark natively partitions only on numeric and date keys. ``boundaries`` must be ascending in
    the database's collation. Each row matches exactly one predicate.
    """
    if not boundaries:
        return ["1 = 1"]
    literals = ["'" + bound.replace("'", "''") + "'" for bound in boundaries]
    inner_ranges = [
        f"{key} >= {low} AND {key} < {high}" for low, high in pairwise(literals)
    ]
    return [
        f"{key} IS NULL OR {key} < {literals[0]}",
        *inner_ranges,
        f"{key} >= {literals[-1]}",
    ]
