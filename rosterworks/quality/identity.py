"""Entity resolution: link a person's records across rehires, moves, name changes and duplicates."""

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterworks.functions.labels import normalize_text, trim_to_null
from rosterworks.operators.cleaning import clean_dates
from rosterworks.scaling.graphs import connected_components
from rosterworks.scaling.groups import with_group_aggregates
from rosterworks.scaling.joins import lookup_join
from rosterworks.sources.scratch import materialize

IDENTITY_FIELDS = ("name", "date_of_birth", "date_of_hire", "zip")
MIN_MATCHING_FIELDS = 3

_KEY = ("key_high", "key_low")


def cluster_person_records(raw_df: DataFrame) -> DataFrame:
    """Assign each record a ``person_id`` (its cluster's smallest ``empid``) and ``records`` count.

    Two records are linked if they match on three of name, birth date, hire date and postal code,
    or if their ids are equal after trimming. Each connected component represents one person.
    """
    components_df = connected_components(_build_match_edges(raw_df))
    sizes_df = components_df.groupBy("component").agg(
        (F.count("*") + 1).alias("records")
    )
    roots_df = sizes_df.withColumn("node", F.col("component"))
    clusters_df = lookup_join(components_df, sizes_df, ["component"]).unionByName(
        roots_df
    )
    return raw_df.join(clusters_df, F.col("empid") == F.col("node"), "left").select(
        "empid",
        F.coalesce("component", "empid").alias("person_id"),
        F.coalesce("records", F.lit(1)).alias("records"),
    )


def _build_match_edges(raw_df: DataFrame) -> DataFrame:
    """Link records that share a match key to the smallest id among them: n - 1 edges, not n^2."""
    identities_df = materialize(
        clean_dates(raw_df).select(
            F.col("empid").alias("node"),
            trim_to_null(normalize_text("employee_name", ignoring=" ")).alias("name"),
            "date_of_birth",
            "date_of_hire",
            trim_to_null("zip").alias("zip"),
        )
    ).withColumn("trimmed_id", F.trim("node"))
    rules = [*combinations(IDENTITY_FIELDS, MIN_MATCHING_FIELDS), ("trimmed_id",)]
    keyed_df = identities_df.select(
        "node", F.inline(F.array(*map(_match_key, rules)))
    ).dropna()
    # Nearly all keys are unique. Counting first finds the duplicates without shuffling any ids.
    duplicate_keys_df = materialize(
        keyed_df.groupBy(*_KEY).count().filter("count > 1").select(*_KEY)
    )
    matched_df = materialize(lookup_join(keyed_df, duplicate_keys_df, _KEY, "semi"))
    edges_df = with_group_aggregates(matched_df, _KEY, ["node"], F.min, peer="node")
    return edges_df.filter("node <> peer").select("node", "peer")


def _match_key(rule: tuple[str, ...]) -> Column:
    """Hash a rule's fields to 128 bits, making collisions negligible; null if any field is null."""
    hashes = [
        F.xxhash64(F.lit(f"{key_column} {rule}"), *rule).alias(key_column)
        for key_column in _KEY
    ]
    is_complete = F.expr(" AND ".join(f"{name} IS NOT NULL" for name in rule))
    return F.when(is_complete, F.struct(*hashes))
