"""Reporting hierarchies of arbitrary depth, where ``managerid`` references the parent record.

Only managers are traversed. The remaining records (about 11 in 12) are handled in a single step.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterworks.functions.labels import trim_to_null
from rosterworks.functions.ratios import percent
from rosterworks.scaling.graphs import find_roots, sum_subtrees
from rosterworks.scaling.joins import lookup_join
from rosterworks.sources.scratch import materialize


def resolve_reporting_chains(roster: DataFrame) -> DataFrame:
    """Resolve each record's reporting chain to its root.

    ``status`` is 'rooted' if the root has no manager, 'broken' if its manager does not exist,
    and 'loop' if the chain contains a cycle, in which case ``top_empid`` and ``depth`` are null.
    """
    edges = _build_manager_edges(roster)
    manager_ids = (
        edges.filter("parent IS NOT NULL").selectExpr("parent AS node").distinct()
    )
    roots = find_roots(materialize(edges.join(manager_ids, "node", "semi")))
    chains = lookup_join(
        edges, roots.withColumnRenamed("node", "boss"), {"parent": "boss"}
    )
    is_root = F.isnull("boss")
    unmatched_manager = F.when(is_root, F.col("parent")).otherwise(F.col("top_parent"))
    status = (
        F.when(~is_root & F.isnull("top"), "loop")
        .when(unmatched_manager.isNull(), "rooted")
        .otherwise("broken")
    )
    return chains.select(
        F.col("node").alias("empid"),
        status.alias("status"),
        F.when(is_root, F.col("node")).otherwise(F.col("top")).alias("top_empid"),
        F.when(is_root, 0).otherwise(F.col("depth") + 1).cast("int").alias("depth"),
    )


def org_rollup_attrition(employees: DataFrame) -> DataFrame:
    """Compute the size, depth and attrition of each manager's subtree, excluding cycles."""
    team_counts = (
        employees.groupBy(trim_to_null("managerid").alias("node"))
        .agg(
            F.count("*").alias("total_reports"), F.sum("is_terminated").alias("leavers")
        )
        .withColumn("direct_reports", F.col("total_reports"))
    )
    managers = materialize(_build_manager_edges(employees).join(team_counts, "node"))
    subtree_totals = sum_subtrees(managers, ["total_reports", "leavers"])
    return subtree_totals.join(
        managers.select("node", "direct_reports"), "node"
    ).select(
        F.col("node").alias("empid"),
        "direct_reports",
        "total_reports",
        (F.col("height") + 1).cast("int").alias("levels_below"),
        "leavers",
        percent("leavers", "total_reports").alias("attrition_percent"),
    )


def _build_manager_edges(roster: DataFrame) -> DataFrame:
    return roster.select(
        F.col("empid").alias("node"), trim_to_null("managerid").alias("parent")
    )
