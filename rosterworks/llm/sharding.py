"""Assign indivisible groups of rows to size-balanced shards using Karmarkar-Karp differencing.

The algorithm starts with one partial partition per group. It repeatedly merges the two with the
largest spread, pairing the largest subset of one with the smallest of the other, until a single
partition remains.

Each task runs the algorithm on a bounded block of groups. Blocks are assigned in three tiers:

1. The largest groups form a single block, because no other block could offset one of them.
2. Most groups are split into blocks of similarly sized groups, which run in parallel. Each block
   offsets its share of the first tier's imbalance by treating it as an extra partial partition.
3. A reserved block starts from the actual shard loads and corrects the remaining imbalance.
"""

import heapq
import math
from collections.abc import Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterworks.llm.columns import fingerprint, pack, unpack
from rosterworks.llm.storage import stored
from rosterworks.llm.workers import ship_library
from rosterworks.scaling.joins import lookup_join
from rosterworks.scaling.ordering import number_rows

GROUPS_PER_BLOCK = 16_384
# A block needs many groups per shard to balance the shards.
MIN_GROUPS_PER_SHARD = 32
# Rows that include their text are large, so a small number is enough to justify a task.
ROWS_PER_TASK = 5_000


def text_size() -> Column:
    """Return the UTF-8 byte length of ``text`` (0 if null), plus 1 for the trailing separator."""
    return F.zeroifnull(F.octet_length("text")).cast("long") + 1


def assign_shards(
    rows: DataFrame,
    n_shards: int,
    size: Column | None = None,
    group: Column | None = None,
    order: Column | None = None,
    groups_per_block: int = GROUPS_PER_BLOCK,
) -> DataFrame:
    """Add ``shard`` and ``slot``, a consecutive row number within the shard. Both are zero-based.

    Rows with the same ``group`` share a shard, and total ``size`` per shard is balanced subject to
    that constraint. By default, rows are grouped by identical text, sized by ``text_size`` and
    ordered by ``doc_id``. Shard assignment is independent of input order and partitioning.

    Null is a regular group key, and a size that is null or below 1 counts as 1. Rows that tie on
    ``order`` get adjacent slots. A group larger than the average shard size gets a dedicated shard.
    If there are fewer groups than shards, some shards stay empty.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    ship_library(rows.sparkSession)
    packed = pack(
        rows,
        order=F.col("doc_id") if order is None else order,
        group=fingerprint(F.col("text")) if group is None else group,
        size=F.greatest(text_size() if size is None else size.cast("long"), F.lit(1)),
    ).select("order", "group", "size", "row")
    groups = stored(
        packed.groupBy("group").agg(
            F.sum("size").alias("size"), F.count("*").alias("n_rows")
        )
    )
    lookup = _assign_groups_to_shards(
        groups, n_shards, max(groups_per_block, MIN_GROUPS_PER_SHARD * n_shards)
    )
    sharded = lookup_join(
        packed.drop("size"), lookup.drop("size"), ["group"], counted_in="n_rows"
    )
    materialized = stored(sharded.select("row", "order", F.col("shard").cast("string")))
    numbered = number_rows(
        materialized,
        "slot",
        ["order"],
        restart_for="shard",
        rows_per_task=ROWS_PER_TASK,
    )
    zero_based_cols = {"shard": F.col("shard").cast("int"), "slot": F.col("slot") - 1}
    return unpack(numbered.withColumns(zero_based_cols), "shard", "slot")


def largest_differencing(sizes: Sequence[int], loads: Sequence[int]) -> list[int]:
    """Return a shard index for each item in ``sizes``, given the shards' existing ``loads``."""
    n_shards = len(loads)
    # A subset is (total size, smallest member index). The first indices represent the shards.
    parents = list(range(n_shards + len(sizes)))

    def to_heap_entry(
        subsets: list[tuple[int, int]],
    ) -> tuple[int, list[tuple[int, int]]]:
        subsets.sort(reverse=True)
        min_sum = subsets[-1][0] if len(subsets) == n_shards else 0
        return min_sum - subsets[0][0], subsets

    partitions = [
        to_heap_entry([(size, member)]) for member, size in enumerate(sizes, n_shards)
    ]
    partitions.append(
        to_heap_entry([(load, shard) for shard, load in enumerate(loads)])
    )
    heapq.heapify(partitions)
    while len(partitions) > 1:
        (_, a), (_, b) = heapq.heappop(partitions), heapq.heappop(partitions)
        # Empty subsets are implicit. They match the other side's largest, which stay unchanged.
        n_unpaired_a = n_shards - len(b)
        n_unpaired_b = n_shards - len(a)
        subsets = a[:n_unpaired_a] + b[:n_unpaired_b]
        for (sum_a, root_a), (sum_b, root_b) in zip(
            a[n_unpaired_a:], b[n_unpaired_b:][::-1]
        ):
            parents[max(root_a, root_b)] = min(root_a, root_b)
            subsets.append((sum_a + sum_b, min(root_a, root_b)))
        heapq.heappush(partitions, to_heap_entry(subsets))
    for member, parent in enumerate(parents):
        parents[member] = parents[parent]
    return parents[n_shards:]


def _assign_groups_to_shards(
    groups: DataFrame, n_shards: int, groups_per_block: int
) -> DataFrame:
    """Add ``shard`` to the groups, tier by tier. Only shard loads are collected to the driver."""
    loads, assigned_tiers = [0] * n_shards, []
    for blocks, total_size in _split_into_tiers(groups, groups_per_block):
        if assigned_tiers:
            for shard, size in (
                assigned_tiers[-1].groupBy("shard").sum("size").collect()
            ):
                loads[shard] += size
        assigned_tiers.append(
            stored(_difference_blocks(blocks, tuple(loads), total_size))
        )
    return reduce(DataFrame.unionByName, assigned_tiers)


def _split_into_tiers(
    groups: DataFrame, groups_per_block: int
) -> list[tuple[DataFrame, int]]:
    """Return each tier's groups with ``block``, and the total size used to prorate imbalance."""
    size_bucket = F.length(F.bin("size"))
    # One row per power of two, so at most 63 rows are collected.
    buckets = sorted(
        groups.groupBy(size_bucket).agg(F.count("*"), F.sum("size")).collect()
    )
    remaining_capacity = groups_per_block
    while buckets and buckets[-1][1] <= remaining_capacity:
        remaining_capacity -= buckets.pop()[1]
    single_block = groups.withColumn("block", F.lit(0))
    if not buckets:
        return [(single_block, 0)]

    bit_lengths, counts, sizes = zip(*buckets)
    is_large = size_bucket > max(bit_lengths)
    blocks_per_bucket = F.map_from_arrays(
        F.lit(list(bit_lengths)),
        F.lit([math.ceil(count / groups_per_block) for count in counts]),
    )
    block_key = F.struct(
        size_bucket, F.pmod(F.xxhash64("group"), blocks_per_bucket[size_bucket])
    )
    is_reserved = (
        F.pmod(F.hash("group"), math.ceil(sum(counts) / groups_per_block)) == 0
    )
    return [
        (single_block.filter(is_large), 0),
        (
            groups.filter(~is_large & ~is_reserved).withColumn("block", block_key),
            sum(sizes),
        ),
        (single_block.filter(~is_large & is_reserved), 0),
    ]


def _difference_blocks(
    blocks: DataFrame, loads: Sequence[int], total_size: int
) -> DataFrame:
    def assign_block(block: pa.Table) -> pa.Table:
        block = block.sort_by("tie_break").drop_columns(["block", "tie_break"])
        sizes = block["size"].to_pylist()
        prorated_loads = [
            load * sum(sizes) // max(total_size, sum(sizes)) for load in loads
        ]
        shard_ids = largest_differencing(sizes, prorated_loads)
        return block.append_column("shard", pa.array(shard_ids, pa.int32()))

    schema = blocks.drop("block").withColumn("shard", F.lit(None).cast("int")).schema
    with_tie_break = blocks.withColumn("tie_break", F.xxhash64("group"))
    return with_tie_break.groupBy("block").applyInArrow(assign_block, schema)
