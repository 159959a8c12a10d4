"""An interpolated modified Kneser-Ney n-gram model (Chen and Goodman, 1998), trained with Spark.

Training first counts the words and assigns IDs by frequency. It then counts the highest-order
n-grams and derives each lower order from the one above. Every shuffle is keyed by the hash of the
full n-gram and follows a map-side aggregation, so frequent words and phrases do not create hot
keys. Nothing is pruned or quantized.

Reducers write their n-grams as sorted hash arrays. Scoring is a shuffle-free scan in which each
worker memory-maps those files. Only the discounts and a few totals are collected to the driver.

Texts are split on ASCII whitespace, with A-Z lowercased and an end-of-sequence (EOS) token added.
Start tokens pad the contexts of the first words. All unknown words map to one additional token.
"""

import json
import math
from collections.abc import Callable, Iterator
from dataclasses import asdict, dataclass, replace
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterworks.llm.arrays import expand_ranges, hash_rows, sizes_to_offsets
from rosterworks.llm.columns import sanitize_text, expand_struct
from rosterworks.llm.hash_arrays import HashArrays, MappedArrays
from rosterworks.llm.ngrams import BLOCK_FIELDS, NGrams
from rosterworks.llm.storage import new_file, open_file, shuffle_cleanup, stored
from rosterworks.llm.words import WHITESPACE, Words
from rosterworks.llm.workers import ChunkFunction, map_text, ship_library, text_chunks
from rosterworks.scaling.ordering import number_rows
from rosterworks.sources.files import Folder
from rosterworks.sources.scratch import temporary_steps

TOKENS_PER_SHARD = 1_000_000
# Maximum number of blocks a task partitions its n-grams into. With more shards than this, n-grams
# are shuffled in multiple stages so that blocks stay large regardless of corpus size.
FAN_OUT = 4096
# Discounts for counts of 1, 2 and 3+, used when an order has too few n-grams to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

# ID 0 is reserved for unknown words. Vocabulary IDs begin after the start token's ID.
_START_ID = 1
_END_HASH = np.uint64(0)
# Below the highest order, each n-gram stores its count plus four statistics about its extensions:
# the number with count 1, count 2 and count 3+, and the sum of the 3+ counts.
_COUNTS_WITH_FOLLOWERS = 5
_SCORE_FIELDS = (
    "n_tokens long, n_known long, score double, perplexity double, unigram_score double"
)


@dataclass(frozen=True)
class KneserNeyModel:
    """A trained model stored in a directory accessible to all executors."""

    location: str
    order: int
    tokens_per_shard: int
    train_tokens: int
    vocabulary_size: int
    # Counts of counts per order: n-grams with count 1, 2, 3, 4 and 5+, then the sum of all counts.
    count_profiles: tuple[tuple[int, ...], ...] = ()

    @classmethod
    def train(
        cls,
        documents: DataFrame,
        location: str,
        order: int = 3,
        tokens_per_shard: int = TOKENS_PER_SHARD,
        fan_out: int = FAN_OUT,
    ) -> "KneserNeyModel":
        """Count all n-grams in the full texts and save the model. Fails if a model already exists.

        A null or empty text is a single EOS token, and rows are not deduplicated. With no training
        data, every token is unknown and has probability 1. Only the ``text`` column is read.
        """
        spark = documents.sparkSession
        if order < 1 or fan_out < 2:
            raise ValueError("the order must be at least 1, and the fan-out at least 2")
        location = Folder(spark, location).full_path()
        if Folder(spark, f"{location}/model.json").exists():
            raise FileExistsError(f"{location} holds a model already")
        ship_library(spark)
        texts = documents.select(sanitize_text().alias("text"))
        counts = texts.mapInArrow(_count_words, "word long, count long").groupBy("word")
        with shuffle_cleanup(spark):
            with temporary_steps():
                counts = stored(counts.agg(F.sum("count").alias("count")))
                n_tokens, vocab_size = counts.select(
                    F.zeroifnull(F.sum("count")), F.count("*")
                ).first()
                model = cls(location, order, tokens_per_shard, n_tokens, vocab_size)
                model._store_vocabulary(counts)
            model._store_ngrams(texts, fan_out)
        model = replace(model, count_profiles=model._profile_counts(spark))
        with new_file(f"{location}/model.json") as stream:
            stream.write(json.dumps(asdict(model)).encode())
        return model

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> "KneserNeyModel":
        location = Folder(spark, location).full_path()
        with open_file(f"{location}/model.json") as file:
            metadata = json.loads(file.read())
        profiles = tuple(map(tuple, metadata["count_profiles"]))
        return cls(**metadata | {"location": location, "count_profiles": profiles})

    def discounts(self, order: int) -> tuple[float, ...]:
        """Return the discounts for counts of 1, 2 and 3+ at the given order."""
        n = self.count_profiles[order - 1]
        if not all(n[:3]):
            return FALLBACK_DISCOUNTS
        y = n[0] / (n[0] + 2 * n[1])
        estimates = tuple(c - (c + 1) * y * n[c] / n[c - 1] for c in (1, 2, 3))
        return estimates if min(estimates) > 0 else FALLBACK_DISCOUNTS

    def score(self, documents: DataFrame, unigram_smoothing: float = 0.1) -> DataFrame:
        """Add ``n_tokens``, ``n_known``, ``score``, ``perplexity`` and ``unigram_score``.

        ``score`` is the log10 probability of the full text. ``unigram_score`` is the same under a
        unigram model with ``unigram_smoothing`` added to every count, a baseline that shows how
        much word order contributes. A null or empty text is a single EOS token.
        """

        def init_task() -> ChunkFunction:
            vocabulary = MappedArrays(self._vocabulary())
            tables = [
                MappedArrays(self._table(order)) for order in range(1, self.order + 1)
            ]
            smoothed_total = self.train_tokens + unigram_smoothing * (
                self.vocabulary_size + 1
            )

            def score_chunk(texts: pa.Array) -> dict[str, np.ndarray]:
                tokens = _Tokens.of(texts, vocabulary, self.order)
                n_tokens = np.bincount(tokens.owners)
                score = np.bincount(
                    tokens.owners, np.log10(self._probabilities(tokens, tables))
                )
                unigram_probs = (tokens.counts + unigram_smoothing) / smoothed_total
                return {
                    "n_tokens": n_tokens,
                    "n_known": np.bincount(
                        tokens.owners[tokens.counts > 0], minlength=len(texts)
                    ),
                    "score": score,
                    "perplexity": 10 ** (-score / n_tokens),
                    "unigram_score": np.bincount(
                        tokens.owners, np.log10(unigram_probs)
                    ),
                }

            return score_chunk

        return expand_struct(
            documents, map_text(documents.sparkSession, _SCORE_FIELDS, init_task)
        )

    def _probabilities(
        self, tokens: "_Tokens", tables: list[MappedArrays]
    ) -> np.ndarray:
        """Interpolate token probabilities, weighting each lower order by the discounted mass."""
        probability = np.full(len(tokens.places), 1 / (self.vocabulary_size + 1))
        n1, n2, *n3_plus, total = self.count_profiles[0]
        context_stats = n1, n2, sum(n3_plus), total - n1 - 2 * n2
        for order, table in enumerate(tables, 1):
            discounts = np.array([0, *self.discounts(order)])
            n1, n2, n3_plus, sum3_plus = context_stats
            total = n1 + 2 * n2 + sum3_plus
            backoff_mass = (
                discounts[1] * n1 + discounts[2] * n2 + discounts[3] * n3_plus
            )
            ngram_stats, column_by_pos = tokens.find_ngrams(table, order)
            counts = ngram_stats[0].take(column_by_pos[tokens.places])
            context_stats = ngram_stats[1:].take(
                column_by_pos[tokens.places - 1], axis=1
            )
            mass = (
                counts
                - discounts.take(counts, mode="clip")
                + backoff_mass * probability
            )
            np.divide(mass, total, out=probability, where=total > 0)
        return probability

    def _vocabulary(self) -> HashArrays:
        n_shards = max(1, math.ceil(self.vocabulary_size / self.tokens_per_shard))
        return HashArrays(f"{self.location}/words", n_shards, n_counts=2, is_wide=True)

    def _table(self, order: int) -> HashArrays:
        n_shards = max(1, math.ceil(self.train_tokens / self.tokens_per_shard))
        n_counts = 1 if order == self.order else _COUNTS_WITH_FOLLOWERS
        return HashArrays(f"{self.location}/order-{order}", n_shards, n_counts)

    def _store_vocabulary(self, counts: DataFrame) -> None:
        table = self._vocabulary()

        def write_shard(key: tuple, words: pa.Table) -> pa.Table:
            _, hashes, *values = (
                column.to_numpy() for column in words.drop_null().columns
            )
            table.write_shard(key[0].as_py(), hashes.view(np.uint64), values)
            return pa.table({"shard": key})

        ranked_df = number_rows(
            counts.withColumn("rarity", -F.col("count")), "id", ["rarity", "word"]
        )
        shard = F.shiftrightunsigned("word", 32) % table.shards
        vocab_df = ranked_df.select(
            shard.alias("shard"), "word", F.col("id") + _START_ID, "count"
        )
        _force_evaluation(_reduce_by_shard(vocab_df, table, write_shard, "shard long"))

    def _store_ngrams(self, texts: DataFrame, fan_out: int) -> None:
        # Number of shards per block at each shuffle stage, from coarsest to finest.
        strides = [1]
        while strides[0] * fan_out < self._table(1).shards:
            strides.insert(0, strides[0] * fan_out)

        def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            vocabulary = MappedArrays(self._vocabulary())
            chunks = (
                _Tokens.of(texts, vocabulary, self.order)
                for texts in _iter_text_chunks(batches)
            )
            for ngrams in NGrams.summed_in_runs(
                tokens.ngrams(self.order) for tokens in chunks
            ):
                yield ngrams.to_blocks(self._table(self.order), strides[0])

        blocks = texts.mapInArrow(count_ngrams, BLOCK_FIELDS)
        for order in range(self.order, 0, -1):
            for coarse_stride, fine_stride in pairwise(strides):
                salted_df = blocks.withColumn(
                    "piece", F.spark_partition_id() % coarse_stride
                )
                splitter = self._splitter(order, fine_stride)
                blocks = salted_df.groupBy("shard", "piece").applyInArrow(
                    splitter, BLOCK_FIELDS
                )
            reducer = self._reducer(order, strides[0])
            blocks = _reduce_by_shard(blocks, self._table(order), reducer, BLOCK_FIELDS)
        _force_evaluation(blocks)

    def _splitter(self, order: int, stride: int) -> Callable:
        """Build a UDF that partially aggregates a shard group and splits it into smaller groups."""
        table = self._table(order)

        def split_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for ngrams in NGrams.summed_in_runs(
                NGrams.from_blocks(batches, order, table.n_counts)
            ):
                yield ngrams.to_blocks(table, stride)

        return split_blocks

    def _reducer(self, order: int, stride: int) -> Callable:
        """Build a UDF that aggregates and writes one shard, then emits the next lower order."""
        table = self._table(order)

        def reduce_shard(
            key: tuple, batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            partial_counts = NGrams.from_blocks(batches, order, table.n_counts)
            ngrams = NGrams.total(partial_counts, order, table.n_counts)
            table.write_shard(key[0].as_py(), hash_rows(ngrams.words), ngrams.counts)
            if order > 1:
                yield _lower_order_ngrams(ngrams).to_blocks(
                    self._table(order - 1), stride
                )

        return reduce_shard

    def _profile_counts(self, spark: SparkSession) -> tuple[tuple[int, ...], ...]:
        def profile_shards(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for shard in (
                shard for batch in batches for shard in batch["id"].to_pylist()
            ):
                for order in range(1, self.order + 1):
                    _, _, codes, counts, *_ = self._table(order).map_shard(shard)
                    columns = [
                        np.full(len(counts), order),
                        counts.astype(int),
                        np.bincount(codes),
                    ]
                    yield pa.record_batch(columns, names=["order", "count", "ngrams"])

        predicates = ["count = 1", "count = 2", "count = 3", "count = 4", "count > 4"]
        agg_exprs = [
            *[f"sum(if({pred}, ngrams, 0))" for pred in predicates],
            "sum(count * ngrams)",
        ]
        rows = (
            spark.range(self._table(1).shards)
            .mapInArrow(profile_shards, "order long, count long, ngrams long")
            .groupBy("order")
            .agg(*map(F.expr, agg_exprs))
            .collect()
        )
        profiles = {order: tuple(profile) for order, *profile in rows}
        return tuple(
            profiles.get(order, (0,) * len(agg_exprs))
            for order in range(1, self.order + 1)
        )


@dataclass(frozen=True)
class _Tokens:
    """Token IDs and positions for a batch of texts, each left-padded with start tokens."""

    distinct_ids: np.ndarray
    # Index into distinct_ids for each position.
    sequence: np.ndarray
    # Per token: its position, its text index, and its count in the training data.
    places: np.ndarray
    owners: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, vocabulary: MappedArrays, order: int) -> "_Tokens":
        words = Words.split(texts, WHITESPACE)
        ids, counts = vocabulary.find(np.append(words.vocabulary_hashes(), _END_HASH))
        tokens = np.insert(words.ids, words.bounds[1:], len(words.vocabulary))
        offsets = sizes_to_offsets(words.counts + order)
        text_indices, positions = expand_ranges(offsets[:-1] + order - 1, offsets[1:])
        sequence = np.full(offsets[-1], len(ids))
        sequence[positions] = tokens
        ids = np.append(ids, _START_ID).astype(np.min_scalar_type(ids.max()))
        return cls(ids, sequence, positions, text_indices, counts[tokens])

    @cached_property
    def ids(self) -> np.ndarray:
        return self.distinct_ids[self.sequence]

    def find_ngrams(
        self, table: MappedArrays, order: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a count matrix and, per position, the column of the n-gram ending there."""
        if order == 1:
            return table.find(hash_rows([self.distinct_ids])), self.sequence
        shifted = (np.roll(self.ids, lag) for lag in reversed(range(order)))
        return table.find(hash_rows(shifted)), np.arange(len(self.ids))

    def ngrams(self, order: int) -> NGrams:
        """Return the n-gram ending at each token, with a count of 1."""
        words = [self.ids[self.places - lag] for lag in reversed(range(order))]
        return NGrams(np.array(words), np.ones((1, len(self.places)), np.uint8))


def _iter_text_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Array]:
    return (
        batch["text"][span] for batch in batches for span in text_chunks(batch["text"])
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for texts in _iter_text_chunks(batches):
        words = Words.split(texts, WHITESPACE)
        hashes = np.append(words.vocabulary_hashes(), _END_HASH)
        counts = np.append(np.bincount(words.ids), len(texts))
        yield pa.record_batch([hashes.view(np.int64), counts], names=["word", "count"])


def _lower_order_ngrams(ngrams: NGrams) -> NGrams:
    """Derive the next lower order: suffix continuation counts and prefix extension statistics."""
    observed = ngrams.take(np.flatnonzero(ngrams.counts[0]))
    count = observed.counts[0]
    suffix_stats = np.zeros((_COUNTS_WITH_FOLLOWERS, len(observed)), np.uint8)
    suffix_stats[0] = 1
    prefix_stats = np.array(
        [0 * count, count == 1, count == 2, count > 2, count * (count > 2)]
    )
    return NGrams.summed(
        [
            NGrams(observed.words[1:], suffix_stats),
            NGrams(observed.words[:-1], prefix_stats),
        ]
    )


def _reduce_by_shard(
    df: DataFrame, table: HashArrays, reducer: Callable, schema: str
) -> DataFrame:
    """Apply ``reducer`` to each shard. Null placeholder rows ensure empty shards are written."""
    shards_df = df.sparkSession.range(table.shards, numPartitions=1).toDF("shard")
    df = df.unionByName(shards_df, allowMissingColumns=True)
    return df.groupBy("shard").applyInArrow(reducer, schema)


def _force_evaluation(df: DataFrame) -> None:
    df.write.format("noop").mode("append").save()
