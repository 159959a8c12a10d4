"""Tests for the largest differencing method, shard balance, group co-location and slot numbering."""

import random
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from rosterworks.llm import corpus, queries
from rosterworks.llm.sharding import assign_shards, largest_differencing
from tests.llm.support import EDGE_CASE_TEXTS, documents
from tests.support import LARGE_CLUSTER_SETTINGS, frame, collect_sorted_rows, settings


def compute_shard_loads(sizes, shards) -> list[int]:
    loads = Counter()
    for size, shard in zip(sizes, shards):
        loads[shard] += size
    return sorted(loads.values())


def assert_contiguous_slots(rows) -> None:
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


@pytest.mark.parametrize("shards, loads", [(1, [30]), (2, [14, 16]), (3, [8, 11, 11])])
def test_differencing_matches_textbook_example(shards, loads):
    sizes = [8, 7, 6, 5, 4]
    assert (
        compute_shard_loads(sizes, largest_differencing(sizes, [0] * shards)) == loads
    )


def test_differencing_accounts_for_initial_loads():
    assert largest_differencing([5, 3], [2, 5, 0]) == [2, 0]


def test_differencing_balances_better_than_greedy_assignment():
    rng = random.Random(0)
    sizes = [rng.randrange(10**9) for _ in range(2000)]
    greedy_loads = [0] * 8
    for size in sorted(sizes, reverse=True):
        greedy_loads[greedy_loads.index(min(greedy_loads))] += size
    loads = compute_shard_loads(sizes, largest_differencing(sizes, [0] * 8))
    assert 100 * (loads[-1] - loads[0]) < max(greedy_loads) - min(greedy_loads)


@pytest.mark.parametrize("copies", [400, 4000])
def test_multiple_blocks_compensate_for_skewed_group(spark, copies):
    rng = random.Random(1)
    rows = [(n, n, int(rng.lognormvariate(6, 1)) + 1) for n in range(8000)]
    rows += [(8000 + n, None, 1000) for n in range(copies)]
    df = frame(spark, rows, "doc_id long, `group` long, size long")
    options = {"size": F.col("size"), "group": F.col("group"), "groups_per_block": 300}
    with settings(spark, LARGE_CLUSTER_SETTINGS):
        result = assign_shards(df, 8, **options).collect()
    loads = compute_shard_loads(*zip(*[(row.size, row.shard) for row in result]))
    if 1000 * copies > sum(loads) / 8:
        assert loads.pop() == 1000 * copies
    assert loads[-1] - loads[0] < 0.0005 * loads[0]
    assert len({row.shard for row in result if row.group is None}) == 1
    assert_contiguous_slots(result)
    assert collect_sorted_rows(
        assign_shards(df.repartition(5), 8, **options)
    ) == sorted(map(tuple, result))


def test_handles_edge_cases_and_column_name_conflicts(spark):
    df = documents(spark, [*EDGE_CASE_TEXTS, None, "long " * 500_000])
    df = df.union(df).selectExpr(
        "nullif(doc_id, 3) AS doc_id", "text", "'x' AS shard", "1 row"
    )
    result = assign_shards(df, 16)
    assert result.columns == ["doc_id", "text", "row", "shard", "slot"]
    rows = result.collect()
    assert len(rows) == 18 and len({(row.text, row.shard) for row in rows}) == 7
    assert len({row.shard for row in rows}) == 7
    assert_contiguous_slots(rows)
    assert assign_shards(df.filter("false"), 8).collect() == []


def test_query_on_sample_data(spark, sample_dir):
    texts = dict(
        corpus.read_documents(spark, sample_dir).select("doc_id", "text").collect()
    )
    rows = queries.shard_plan(spark, sample_dir).collect()
    expected = {
        n: (len(text.encode()) + 1, zlib.crc32(text.encode()))
        for n, text in texts.items()
    }
    assert {row.doc_id: (row.size, row.text_crc32) for row in rows} == expected
    assert len({(texts[row.doc_id], row.shard) for row in rows}) == len(
        set(texts.values())
    )
    loads = compute_shard_loads(*zip(*[(row.size, row.shard) for row in rows]))
    assert len(loads) == 8 and loads[-1] - loads[0] <= 8
    assert_contiguous_slots(rows)
