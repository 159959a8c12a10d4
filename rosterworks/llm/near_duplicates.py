"""Cluster near-duplicate documents using ProbMinHash, LSH banding and exact verification.

Two texts share an edge if their signatures match in a whole band and their exact similarity meets
the threshold. A cluster is a connected component of that graph. A bucket's candidate pairs are
never fully materialized:

1. Exact duplicates are reduced to one text, and only texts that share a bucket become candidates.
2. Buckets are split into tiles of bounded size. A task compares the texts in a tile and returns
   only a spanning forest. Each band splits differently, so even a very large group of near
   duplicates ends up connected, at a cost linear in its size.
3. A bucket with several tiles may still contain several clusters. Texts outside its largest cluster
   are then compared with all of its texts, again in tiles, so splitting loses no edges. Texts with
   too many unique shingles to match any other are pruned first, which empties the buckets caused by
   shared boilerplate.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterworks.llm.arrays import hash_rows
from rosterworks.llm.columns import (
    document_key,
    fingerprint,
    pack,
    unpack,
    sanitize_text,
)
from rosterworks.llm.shingles import Shingles
from rosterworks.llm.storage import stored
from rosterworks.llm.workers import map_text, text_chunks
from rosterworks.scaling.graphs import connected_components
from rosterworks.scaling.joins import lookup_join

EDGES_PER_TASK = 1_000_000
# Floating-point tolerance, so a similarity equal to the threshold passes despite rounding.
_EPSILON = 1e-9


@dataclass(frozen=True)
class DedupConfig:
    """Near-duplicate matching parameters and limits on how much a task compares at once.

    With the default bands, a pair exactly at the threshold shares a bucket with probability
    99.995%, and a pair with similarity 0.9 is missed with probability 2e-10.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 25
    band_size: int = 5
    block_texts: int = 256
    block_bytes: int = 2 * 1024**2

    def buckets(self, texts: pa.Array) -> dict[str, pa.Array]:
        signatures = Shingles.of(texts, self.shingle_words).signatures(
            self.bands * self.band_size
        )
        band_ids = np.tile(np.arange(self.bands), len(texts))
        keys = hash_rows([band_ids, *signatures.reshape(-1, self.band_size).T])
        offsets = np.arange(len(texts) + 1) * self.bands
        return {"buckets": pa.ListArray.from_arrays(offsets, keys.view(np.int64))}

    def load(self) -> Column:
        """Return the fraction of a block's capacity that a text uses."""
        return F.greatest(
            F.octet_length("text") / self.block_bytes, F.lit(1 / self.block_texts)
        )

    def spanning_links(self, tile: pa.Table) -> pa.Table:
        """Return a spanning forest of the verified edges between the tile's clusters."""
        shingles = Shingles.of(tile["text"].combine_chunks(), self.shingle_words)
        min_similarity = self.threshold - _EPSILON
        is_candidate = np.triu(shingles.similarity_bounds() >= min_similarity, 1)
        labels = tile["label"].to_numpy().copy()
        edges = []
        for i in np.flatnonzero(is_candidate.any(axis=1)):
            for j in np.flatnonzero(is_candidate[i] & (labels != labels[i])):
                max_label, min_label = sorted((labels[i], labels[j]), reverse=True)
                if (
                    max_label != min_label
                    and shingles.similarity(i, j) >= min_similarity
                ):
                    edges.append((max_label, min_label))
                    labels[labels == max_label] = min_label
        return pa.table(
            list(np.array(edges, np.int64).reshape(-1, 2).T), ["node", "peer"]
        )


def near_duplicate_classes(
    documents: DataFrame, config: DedupConfig = DedupConfig()
) -> DataFrame:
    """Return ``doc_id`` and ``class_id``, the smallest id in its cluster, for each input row.

    Words are split on ASCII whitespace, and ASCII letters match case-insensitively. A text shorter
    than a shingle matches only texts with the same words, so null, empty and blank texts form one
    cluster. Texts are compared in full, regardless of length. Rows that share an id count as one
    document, rows without an id are identified by ``document_key``, and other columns are ignored.
    """
    return _assign_classes(documents, config).select("doc_id", "class_id")


def drop_near_duplicates(
    documents: DataFrame, config: DedupConfig = DedupConfig()
) -> DataFrame:
    """Keep the row with the smallest id in each cluster, breaking ties by the smallest text."""
    roots = stored(
        _assign_classes(documents, config).filter("node = class_id").select("node")
    )
    root_rows = _filter_by_nodes(pack(documents, node=document_key()), roots)
    first_row = F.min_by("row", F.coalesce(F.col("row")["text"], F.lit("")))
    return unpack(root_rows.groupBy("node").agg(first_row.alias("row")))


def _assign_classes(documents: DataFrame, config: DedupConfig) -> DataFrame:
    buckets = map_text(
        documents.sparkSession, "buckets array<long>", lambda: config.buckets
    )
    sketches = stored(
        documents.select(
            "doc_id",
            document_key().alias("node"),
            fingerprint(sanitize_text()).alias("content"),
            config.load().alias("load"),
            buckets["buckets"].alias("buckets"),
        )
    )
    unique_sketches = stored(
        sketches.groupBy("content").agg(
            F.min("node").alias("node"),
            F.count("*").alias("copies"),
            *[F.first(name).alias(name) for name in ("load", "buckets")],
        )
    )
    members = stored(_find_candidate_buckets(unique_sketches))
    texts = documents.select(
        document_key().alias("node"), sanitize_text().alias("text")
    )
    texts = stored(_filter_by_nodes(texts, members).distinct())
    edges = _connected_components(
        _verify_candidates(_tiles_within_blocks(members), texts, config)
    )
    unresolved = stored(
        _filter_mixed_buckets(
            _add_component_labels(members.filter("blocks > 1"), edges)
        )
    )
    if not unresolved.isEmpty():
        candidates = unresolved.join(
            _find_unmatchable_members(unresolved, texts, config), "node", "anti"
        )
        cross_edges = _verify_candidates(
            _tiles_across_blocks(stored(candidates)), texts, config
        )
        edges = _connected_components(edges.unionByName(cross_edges))
    clusters = _add_component_labels(unique_sketches, edges).filter(
        "copies > 1 OR label < node"
    )
    label_lookup = stored(clusters.select("content", "copies", "label"))
    return lookup_join(sketches, label_lookup, ["content"], counted_in="copies").select(
        "doc_id", "node", F.coalesce("label", "node").alias("class_id")
    )


def _find_candidate_buckets(unique_sketches: DataFrame) -> DataFrame:
    """Return ``(node, load, bucket, blocks)`` for buckets that contain more than one text."""
    members = unique_sketches.select(
        "node", "load", F.explode("buckets").alias("bucket")
    )
    candidate_buckets = stored(
        members.groupBy("bucket")
        .agg(F.count("*").alias("texts"), F.ceil(F.sum("load")).alias("blocks"))
        .filter("texts > 1")
    )
    return lookup_join(
        members, candidate_buckets, ["bucket"], "inner", counted_in="texts"
    )


def _filter_by_nodes(df: DataFrame, nodes: DataFrame) -> DataFrame:
    """Semi-join on ``node``. Both sides grow with the corpus, so neither is ever broadcast."""
    return df.join(nodes.select("node").distinct().hint("merge"), "node", "semi")


def _add_component_labels(df: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``label``: the smallest node known to be in the same component as the row's node."""
    joined = df.join(edges, "node", "left")
    return joined.withColumn("label", F.coalesce("peer", "node")).drop("peer")


def _tiles_within_blocks(members: DataFrame) -> DataFrame:
    """Build one tile per block, replicating a large bucket's hub text to all of its blocks.

    The hub is the text that shares the most buckets with the most other texts. Near duplicates that
    are closer to their original than to each other are then connected immediately, and need no
    pairwise comparison.
    """
    centrality = F.sum("blocks").over(Window.partitionBy("node"))
    hubs = (
        members.filter("blocks > 1")
        .withColumn("typical", centrality)
        .groupBy("bucket", "blocks")
        .agg(F.max_by("node", F.struct("typical", "node")).alias("node"))
        .selectExpr("bucket", "explode(sequence(0, blocks - 1)) AS block", "node")
    )
    blocks = members.selectExpr(
        "bucket", "pmod(xxhash64(bucket, node), blocks) AS block", "node"
    )
    return blocks.union(hubs).selectExpr(
        "struct(bucket, block) AS tile", "node", "node AS label"
    )


def _filter_mixed_buckets(members: DataFrame) -> DataFrame:
    """Return members of buckets with multiple labels, flagging those with the most frequent one."""
    members = stored(members)
    mixed_buckets = stored(
        members.groupBy("bucket", "label")
        .count()
        .groupBy("bucket")
        .agg(
            F.max_by("label", F.struct("count", "label")).alias("main_label"),
            F.count("*").alias("labels"),
            F.sum("count").alias("texts"),
        )
        .filter("labels > 1")
    )
    return lookup_join(
        members, mixed_buckets, ["bucket"], "inner", counted_in="texts"
    ).selectExpr("node", "load", "bucket", "label", "label = main_label AS is_main")


def _find_unmatchable_members(
    members: DataFrame, texts: DataFrame, config: DedupConfig
) -> DataFrame:
    """Find members whose shared-shingle fraction, which caps similarity, is below the threshold."""

    def compute_shares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in (
                batch[chunk_slice] for chunk_slice in text_chunks(batch["text"])
            ):
                shingles = Shingles.of(chunk["text"], config.shingle_words)
                hashes, first_idx, doc_freqs = np.unique(
                    shingles.hashes, True, return_counts=True
                )
                text_idx = shingles.owners[first_idx]
                share = shingles.weights[first_idx] / shingles.totals[text_idx]
                columns = [
                    hashes.view(np.int64),
                    doc_freqs,
                    chunk["node"].take(text_idx),
                    share,
                ]
                yield pa.record_batch(
                    columns, names=["shingle", "holders", "node", "share"]
                )

    return (
        _filter_by_nodes(texts, members)
        .mapInArrow(
            compute_shares, "shingle long, holders long, node long, share double"
        )
        .groupBy("shingle")
        .agg(
            F.sum("holders").alias("holders"),
            *[F.min(c).alias(c) for c in ("node", "share")],
        )
        .filter("holders = 1")
        .groupBy("node")
        .agg(F.sum("share").alias("own_share"))
        .filter(1 - F.col("own_share") < config.threshold - _EPSILON)
    )


def _tiles_across_blocks(members: DataFrame) -> DataFrame:
    """Build one tile per pair of blocks in a bucket, unless both belong to its largest cluster."""
    bucket_sizes = stored(
        members.groupBy("bucket")
        .agg(
            F.count("*").alias("texts"),
            F.expr("ceil(sum(if(is_main, 0, load))) AS other_blocks"),
            F.expr("ceil(sum(if(is_main, load, 0))) AS main_blocks"),
        )
        .filter("other_blocks > 0")
    )
    salt = F.xxhash64("bucket", "node")
    n_other = F.col("other_blocks")
    n_main = F.col("main_blocks")
    is_main = F.col("is_main")
    block = F.when(is_main, n_other + F.pmod(salt, n_main)).otherwise(
        F.pmod(salt, n_other)
    )
    n_partners = F.when(is_main, n_other).otherwise(n_other + n_main)
    tile = F.struct("bucket", F.least(block, "partner"), F.greatest(block, "partner"))
    return (
        lookup_join(members, bucket_sizes, ["bucket"], "inner", counted_in="texts")
        .withColumn("partner", F.explode(F.sequence(F.lit(0), n_partners - 1)))
        .select(tile.alias("tile"), "node", "label")
    )


def _verify_candidates(
    tiles: DataFrame, texts: DataFrame, config: DedupConfig
) -> DataFrame:
    """Return the verified edges in each tile, deduplicating identical tiles across bands."""
    members = stored(
        tiles.groupBy("tile")
        .agg(F.array_sort(F.collect_set(F.struct("node", "label"))).alias("members"))
        .filter(F.size("members") > 1)
        .select("members")
        .distinct()
        .select(F.xxhash64("members").alias("tile"), F.inline("members"))
    )
    by_tile = lookup_join(members, texts, ["node"], "inner").groupBy("tile")
    return by_tile.applyInArrow(
        lambda tile: config.spanning_links(tile), "node long, peer long"
    )


def _connected_components(edges: DataFrame) -> DataFrame:
    """Return edges from each node to the smallest node in its component.

    Each task first contracts a bounded subset of the edges, so few global iterations are needed.
    """
    edges = stored(edges)
    n_partitions = max(1, math.ceil(edges.count() / EDGES_PER_TASK))
    star_edges = edges.coalesce(n_partitions).mapInArrow(_contract_edges, edges.schema)
    return connected_components(star_edges).withColumnRenamed("component", "peer")


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if not (batches := list(batches)):
        return
    edges = pa.Table.from_batches(batches)
    nodes, endpoints = np.unique(np.concatenate(edges.columns), return_inverse=True)
    roots = np.arange(len(nodes))
    endpoints = endpoints.reshape(2, -1)
    while (endpoints[0] != endpoints[1]).any():
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
    is_leaf = nodes[roots] != nodes
    yield pa.record_batch(
        [nodes[is_leaf], nodes[roots][is_leaf]], names=["node", "peer"]
    )
