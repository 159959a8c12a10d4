"""Tree and graph traversals that run in a logarithmic number of iterations.

Each iteration runs a few joins over about one row per node and is checkpointed to a table, so
lineage stays short and losing an executor recomputes only part of one iteration. No iteration
enumerates all of a node's ancestors or peers.
"""

from collections.abc import Callable, Sequence
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterworks.scaling.joins import lookup_join
from rosterworks.sources.scratch import IterationCheckpointer


def find_roots(edges: DataFrame) -> DataFrame:
    """Follow ``(node, parent)`` edges to each node's root, whose parent is null or doesn't exist.

    Returns ``node``, ``top`` (the root), ``depth`` and ``top_parent`` (the root's dangling parent
    reference, if any). The last three are null for nodes in or below a cycle.
    """
    valid_parents = edges.select(
        F.col("node").alias("parent"), F.lit(True).alias("is_open")
    )
    initial_state = lookup_join(edges, valid_parents, ["parent"]).selectExpr(
        "node",
        "if(is_open, parent, node) AS top",
        "if(is_open, 1L, 0L) AS depth",
        "if(is_open, NULL, parent) AS top_parent",
        "is_open IS NOT NULL AS is_open",
    )

    def jump(state: DataFrame, _: int) -> DataFrame:
        active = state.filter("is_open").selectExpr(
            "node AS origin", "top AS node", "depth AS gone"
        )
        advanced = lookup_join(active, state, ["node"]).selectExpr(
            "origin AS node", "top", "gone + depth AS depth", "top_parent", "is_open"
        )
        return state.filter("NOT is_open").unionByName(advanced)

    result = _run_pointer_jumping(initial_state, jump, F.col("is_open"))
    root_cols = ("top", "depth", "top_parent")
    return result.selectExpr(
        "node", *[f"if(is_open, NULL, {col}) AS {col}" for col in root_cols]
    )


def sum_subtrees(nodes: DataFrame, sum_cols: Sequence[str]) -> DataFrame:
    """Sum ``sum_cols`` over each node and its descendants, given ``(node, parent, *sum_cols)``.

    Also returns ``height``, the longest distance from the node down to a leaf. Nodes in or below a
    cycle are excluded.
    """

    def jump(state: DataFrame, stride: int) -> DataFrame:
        # Each node holds the sums for the top `stride` levels of its subtree, and `parent` points
        # exactly `stride` levels up, so propagating the sums to it doubles the levels covered.
        active = state.filter("parent IS NOT NULL")
        propagated = active.withColumns(
            {
                "node": F.col("parent"),
                "parent": F.lit(None),
                "height": F.col("height") + stride,
            }
        )
        lookup = state.selectExpr("node AS parent", "parent AS next_parent")
        advanced = lookup_join(active, lookup, ["parent"]).withColumn(
            "parent", F.col("next_parent")
        )
        updated_nodes = state.filter("parent IS NULL").unionByName(
            advanced.drop("next_parent")
        )
        return (
            updated_nodes.withColumn("is_node", F.lit(True))
            .unionByName(propagated, allowMissingColumns=True)
            .groupBy("node")
            .agg(
                *[F.max(col).alias(col) for col in ("parent", "height", "is_node")],
                *[F.sum(col).alias(col) for col in sum_cols],
            )
            .filter("is_node")
            .drop("is_node")
        )

    initial_state = nodes.select(
        "node", "parent", F.lit(0).cast("long").alias("height"), *sum_cols
    )
    result = _run_pointer_jumping(initial_state, jump, F.col("parent").isNotNull())
    return result.filter("parent IS NULL").drop("parent")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component``, identified by the component's smallest node.

    ``edges`` has columns ``node`` and ``peer``, where ``peer < node``. Each component's smallest
    node is omitted from the output. Uses the alternating large-star/small-star algorithm from
    Kiveris et al., "Connected Components in MapReduce and Beyond" (2014).
    """
    checkpointer = IterationCheckpointer()
    edges = checkpointer.store(edges.distinct())
    while not _is_star_forest(edges):
        large_star_edges = checkpointer.store(
            lookup_join(edges, _min_neighbors(edges, "peer"), ["peer"]).select(
                "node", F.coalesce("smallest", "peer").alias("peer")
            )
        )
        edges = checkpointer.store(
            lookup_join(
                large_star_edges, _min_neighbors(large_star_edges, "node"), ["node"]
            )
            .selectExpr("if(peer = smallest, node, peer) AS node", "smallest AS peer")
            .distinct()
        )
    return edges.withColumnRenamed("peer", "component")


def _run_pointer_jumping(
    initial_state: DataFrame,
    jump: Callable[[DataFrame, int], DataFrame],
    is_active: Column,
) -> DataFrame:
    """Apply ``jump`` with strides 1, 2, 4, ... until no more rows can be resolved.

    Any rows still active at that point lead into a cycle.
    """
    checkpointer = IterationCheckpointer()
    state = checkpointer.store(initial_state)
    prev_active_count = None
    for iteration in count():
        active_count = state.filter(is_active).count()
        if active_count in (0, prev_active_count):
            break
        state = checkpointer.store(jump(state, 2**iteration))
        prev_active_count = active_count
    return state


def _min_neighbors(edges: DataFrame, join_key: str) -> DataFrame:
    return edges.groupBy(F.col("node").alias(join_key)).agg(
        F.min("peer").alias("smallest")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if every node with a smaller peer appears in exactly one edge."""
    endpoints = edges.select(
        F.posexplode(F.array("peer", "node")).alias("is_larger", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("is_larger").alias("is_larger"), F.count("*").alias("n")
    )
    return degrees.filter("is_larger = 1 AND n > 1").count() == 0
