"""Tests that the skew-resistant operators match their naive equivalents."""

import random
import statistics
from collections import defaultdict

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from rosterworks.scaling import graphs, ordering
from rosterworks.scaling.groups import latest_per_key, with_group_aggregates
from rosterworks.scaling.joins import join_null_safe, lookup_join
from rosterworks.scaling.quantiles import median_of_ranked, rank_values
from tests.support import LARGE_CLUSTER_SETTINGS, frame, collect_sorted_rows, settings

FIXED_PARTITIONS = {**LARGE_CLUSTER_SETTINGS, "spark.sql.adaptive.enabled": "false"}


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame where 50% of the rows share a hot key and 10% have a null key."""
    return spark.range(0, 4_000, numPartitions=8).selectExpr(
        "id",
        "CASE WHEN id % 2 = 0 THEN 'hot' WHEN id % 10 <> 1 THEN string(id % 301) END AS team",
        "int(pmod(hash(id), 500)) AS amount",
    )


def largest_partition_fraction(df) -> float:
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_salted_lookup_join_matches_unsalted_join(spark, skewed, how):
    lookup_df = frame(
        spark, [("hot", 1), (None, 2), ("7", 3), ("unused", 4)], "team string, code int"
    )
    expected = collect_sorted_rows(join_null_safe(skewed, lookup_df, ["team"], how))
    with settings(spark, LARGE_CLUSTER_SETTINGS):
        assert (
            collect_sorted_rows(lookup_join(skewed, lookup_df, ["team"], how))
            == expected
        )


def test_lookup_join_distributes_hot_key_across_partitions(spark, skewed):
    lookup_df = frame(spark, [("hot", 1)], "team string, code int")
    with settings(spark, FIXED_PARTITIONS):
        assert (
            largest_partition_fraction(join_null_safe(skewed, lookup_df, ["team"]))
            > 0.5
        )
        assert (
            largest_partition_fraction(lookup_join(skewed, lookup_df, ["team"])) < 0.2
        )


def test_lookup_join_rejects_mismatched_key_types_and_full_join(spark, skewed):
    with pytest.raises(TypeError):
        lookup_join(skewed, frame(spark, [(1,)], "id int"), ["id"])
    with pytest.raises(ValueError):
        lookup_join(skewed, frame(spark, [(1,)], "id long"), ["id"], "full")


def test_group_aggregates_match_window_and_reduce_skew(spark, skewed):
    expected_df = skewed.withColumn(
        "total", F.sum("amount").over(Window.partitionBy("team"))
    )
    with settings(spark, FIXED_PARTITIONS):
        result_df = with_group_aggregates(
            skewed, ["team"], ["id"], F.sum, total="amount"
        )
        assert collect_sorted_rows(result_df) == collect_sorted_rows(expected_df)
        assert largest_partition_fraction(result_df.filter("total >= 0")) < 0.35


def test_latest_per_key(spark):
    rows = [
        ("a", 1, 9, "old"),
        ("a", 2, 1, "tie"),
        ("a", 2, 2, None),
        ("b", None, None, "only"),
    ]
    df = frame(spark, rows, "key string, day int, number int, value string")
    assert (
        collect_sorted_rows(latest_per_key(df, ["key"], ["day", "number"])) == rows[2:]
    )


def test_sliced_window_matches_native_window_and_reduces_skew(spark, skewed):
    amount = F.col("amount")
    window_spec = Window.partitionBy("team").orderBy("id")
    # Slice boundaries come from the unfiltered data, so this filter leaves some slices empty.
    filtered_df = skewed.filter("id NOT BETWEEN 1000 AND 1800")
    running_total, prev_amount, next_amount = (
        func(amount).over(window_spec) for func in (F.sum, F.lag, F.lead)
    )
    expected_df = filtered_df.select(
        "*", running_total - amount, prev_amount, next_amount
    )
    with settings(spark, FIXED_PARTITIONS):
        result_df = ordering.SlicedWindow(skewed, ["team"], ["id"]).add(
            filtered_df,
            total=ordering.sum_preceding(amount),
            before=ordering.lag(amount),
            after=ordering.lead(amount),
        )
        assert collect_sorted_rows(result_df) == collect_sorted_rows(expected_df)
        assert largest_partition_fraction(result_df.filter("total >= 0")) < 0.35


def test_thousands_of_range_slices_are_ordered_and_balanced(spark):
    keys_df = spark.range(300_000).selectExpr("md5(string(id)) AS key")
    slices = ordering.RangeSlices(keys_df, [], ["key"], per_task=500)
    by_slice = slices.assign(keys_df, "slice").groupBy("slice")
    slice_stats = collect_sorted_rows(
        by_slice.agg(F.min("key"), F.max("key"), F.count("*"))
    )
    assert [row[0] for row in slice_stats] == list(range(len(slices)))
    assert all(prev[2] < curr[1] for prev, curr in zip(slice_stats, slice_stats[1:]))
    assert max(row[3] for row in slice_stats) < 3 * 300_000 / len(slices)


def test_row_numbers_are_consecutive_and_independent_of_partitioning(skewed):
    keys_df = skewed.selectExpr("string(id) AS key")
    expected = [
        (key, row_number)
        for row_number, (key,) in enumerate(collect_sorted_rows(keys_df), start=1)
    ]
    for input_df in (keys_df, keys_df.repartition(13), keys_df.coalesce(1)):
        numbered_df = ordering.number_rows(input_df, "n", ["key"])
        assert collect_sorted_rows(numbered_df) == expected
        assert largest_partition_fraction(numbered_df) < 0.25


def test_row_numbers_are_stable_after_filters_and_joins(skewed):
    numbered_df = ordering.number_rows(skewed.repartition(5), "n", ["id"]).filter(
        "id % 7 = 3"
    )
    offset_counts_df = (
        numbered_df.join(skewed.select("id"), "id")
        .groupBy(F.col("n") - F.col("id"))
        .count()
    )
    assert collect_sorted_rows(offset_counts_df) == [(1, 571)]


def test_row_numbers_restart_per_section(skewed):
    df = skewed.selectExpr("id", "array('é', 'a', 'a', 'Z')[id % 4] AS section")
    expected_df = df.selectExpr(
        "*", "row_number() OVER (PARTITION BY section ORDER BY id)"
    )
    assert collect_sorted_rows(
        ordering.number_rows(df, "n", ["id"], "section")
    ) == collect_sorted_rows(expected_df)


@pytest.mark.parametrize("size", [0, 1, 2])
def test_number_rows_handles_empty_and_tiny_inputs(spark, size):
    numbered_df = ordering.number_rows(spark.range(size), "n", ["id"])
    assert collect_sorted_rows(numbered_df) == [(i, i + 1) for i in range(size)]


def test_medians_are_exact(skewed):
    amounts = defaultdict(list)
    for row in skewed.collect():
        amounts[row.team].append(row.amount)
    ranked_df = rank_values(skewed, ["team"], "amount")
    medians_df = ranked_df.groupBy("team").agg(median_of_ranked("amount"))
    assert dict(medians_df.collect()) == {
        team: statistics.median(amounts[team]) for team in amounts
    }


@pytest.fixture(scope="module")
def parents() -> dict:
    """Return a node-to-parent mapping that covers graph edge cases.

    Includes a 300-node chain, cycles of length 1, 2 and 16, an orphan, and random descendants.
    """
    rng = random.Random(0)
    edges = {
        0: None,
        **{node: node - 1 for node in range(1, 300)},
        300: 300,
        301: 302,
        302: 301,
    }
    edges |= {303 + offset: 303 + (offset + 1) % 16 for offset in range(16)} | {319: -1}
    return edges | {
        node: rng.choice([5, rng.randrange(280, node)]) for node in range(320, 900)
    }


def get_ancestor_path(parents: dict, node: int) -> list | None:
    path = [node]
    while parents[path[-1]] in parents:
        path.append(parents[path[-1]])
        if len(path) > len(parents):
            return None
    return path


def test_find_roots(spark, parents):
    expected = []
    for node in parents:
        path = get_ancestor_path(parents, node)
        root_info = (
            (path[-1], len(path) - 1, parents[path[-1]]) if path else (None, None, None)
        )
        expected.append((node, *root_info))
    edges_df = frame(spark, parents.items(), "node int, parent int")
    assert collect_sorted_rows(graphs.find_roots(edges_df)) == expected


def test_sum_subtrees(spark, parents):
    heights, sums = defaultdict(int), defaultdict(int)
    for node in parents:
        for distance, ancestor in enumerate(get_ancestor_path(parents, node) or []):
            heights[ancestor] = max(heights[ancestor], distance)
            sums[ancestor] += node
    nodes_df = frame(spark, parents.items(), "node long, parent long").selectExpr(
        "*", "node AS load"
    )
    result = collect_sorted_rows(
        graphs.sum_subtrees(nodes_df, ["load"]), "node", "height", "load"
    )
    assert result == sorted((node, heights[node], sums[node]) for node in sums)


def test_connected_components(spark):
    rng = random.Random(0)
    chain = rng.sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *[rng.sample(range(200, 700), 2) for _ in range(300)],
    ]
    components = {node: {node} for node in range(700)}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    edges_df = frame(
        spark, [(max(edge), min(edge)) for edge in edges], "node int, peer int"
    )
    expected = [
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    ]
    assert collect_sorted_rows(graphs.connected_components(edges_df)) == expected


def test_number_rows_increases_parallelism_with_too_few_shuffle_partitions(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        numbered_df = ordering.number_rows(spark.range(1_000_000), "number", ["id"])
        assert largest_partition_fraction(numbered_df) < 0.4
        assert numbered_df.filter("number = id + 1").count() == 1_000_000
