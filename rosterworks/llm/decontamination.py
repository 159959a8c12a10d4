"""Detect benchmark contamination in training documents using suffix arrays over the training text.

Each task splits its documents into shards of a few megabytes and builds a word-level suffix array
for each. Every suffix of every benchmark item is then searched for in every shard, which yields the
longest exact matches and their positions. Words are compared by value, not by hash.

The corpus is read once and never shuffled. The benchmark is neither collected nor broadcast: tasks
stream it in blocks from shared storage, so it can be arbitrarily large. A benchmark of only a few
blocks is cached in memory per task to avoid rereading it for every shard.
"""

from collections.abc import Iterator
from itertools import islice
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterworks.llm.arrays import run_start_mask
from rosterworks.llm.columns import pack, unpack, sanitize_text, expand_struct
from rosterworks.llm.storage import open_file, stored
from rosterworks.llm.suffix_array import NO_MATCH, SuffixArray
from rosterworks.llm.words import NOT_ALPHANUMERIC, Words
from rosterworks.llm.workers import ChunkFunction, map_text, text_chunks

WINDOW_WORDS = 10
# Each block holds about 4 MB of text.
MAX_CACHED_BLOCKS = 8

_ITEMS_PER_READ = 4096
_FIELDS = (
    "n_words long, n_hit long, "
    "matches array<struct<item_id: string, length: long, text_start: long, item_start: long>>"
)


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    kept_blocks: int = MAX_CACHED_BLOCKS,
) -> DataFrame:
    """Add ``n_words``, ``n_hit`` and ``matches`` by matching an ``(item_id, text)`` benchmark.

    Words are runs of ASCII letters, digits and any non-ASCII characters, with A-Z lowercased.
    A match is at least ``window`` consecutive words of an item, or all words of a shorter item.
    ``n_hit`` counts the document's words covered by any match. ``matches`` holds the longest match
    per item as ``(item_id, length, text_start, item_start)``, with zero-based word offsets and the
    ID cast to string. Ties go to the earliest match, and matches are sorted by text position.

    Null and empty texts have no words and match nothing, in either input. Items with a null ID are
    matched normally, duplicate items count once, and an empty benchmark produces no matches.
    ``kept_blocks`` limits how many benchmark blocks a task caches and does not affect the result.
    """
    if window < 1:
        raise ValueError("a window has at least one word")
    items = benchmark.select(
        F.col("item_id").cast("string"), sanitize_text().alias("text")
    ).distinct()
    files = [unquote(file) for file in stored(items).inputFiles()]

    def init_task() -> ChunkFunction:
        return BenchmarkSearch(files, window, kept_blocks).findings

    return expand_struct(
        documents, map_text(documents.sparkSession, _FIELDS, init_task)
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Return the documents with no ``find_contamination`` matches, keeping the input columns."""
    annotated_df = find_contamination(
        pack(documents, text=F.col("text")), benchmark, window
    )
    return unpack(annotated_df.filter("n_hit = 0"))


def longest_matches(annotated_df: DataFrame) -> DataFrame:
    """Return the longest match and ``n_documents`` for each item matched by ``find_contamination``.

    Ties go to the smallest ``doc_id``.
    """
    sort_key = F.struct(
        -F.col("length"), "doc_id", "text_start", "item_start", "length"
    )
    return (
        annotated_df.select("doc_id", F.inline("matches"))
        .groupBy("item_id")
        .agg(
            F.count_distinct("doc_id").alias("n_documents"),
            F.min(sort_key).alias("best"),
        )
        .select("item_id", "n_documents", "best.*")
        .select(
            "item_id", "n_documents", "length", "doc_id", "text_start", "item_start"
        )
    )


class _WordSequence:
    """The concatenated words of a batch of texts, with a separator position after each text."""

    def __init__(self, texts: pa.Array):
        self.words = Words.split(texts, NOT_ALPHANUMERIC)
        self.starts = self.words.bounds[:-1] + np.arange(len(texts))

    def symbols(self, word_ids: np.ndarray, separators: np.ndarray | int) -> np.ndarray:
        return np.insert(word_ids.astype(np.int64), self.words.bounds[1:], separators)

    def locate(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Map each position to its text index and its word offset within that text."""
        text_indices = np.searchsorted(self.starts, positions, "right") - 1
        return text_indices, positions - self.starts[text_indices]


class BenchmarkSearch:
    """Searches each of a task's shards for the benchmark items in the given files."""

    def __init__(self, files: list[str], window: int, kept_blocks: int):
        self._files, self._window = files, window
        first_blocks = list(islice(self._read(), kept_blocks + 1))
        self._kept = first_blocks if len(first_blocks) <= kept_blocks else None

    def findings(self, texts: pa.Array) -> dict[str, object]:
        shard = _Shard(texts)
        for item_ids, items in self._read() if self._kept is None else self._kept:
            shard.search(item_ids, items, self._window)
        return shard.findings()

    def _read(self) -> Iterator[tuple[pa.Array, _WordSequence]]:
        return (
            (block["item_id"], _WordSequence(block["text"]))
            for block in _read_benchmark_blocks(self._files)
        )


class _Shard:
    """A suffix array over a batch of documents, with the matches accumulated so far."""

    def __init__(self, texts: pa.Array):
        self._texts = _WordSequence(texts)
        separators = len(self._texts.words.vocabulary) + np.arange(len(texts))
        self._suffixes = SuffixArray(
            self._texts.symbols(self._texts.words.ids, separators)
        )
        # End offset of the longest match starting at each position.
        self._reach = np.zeros(len(self._suffixes.symbols), np.int64)
        self._matches: list[list[tuple]] = [[] for _ in range(len(texts))]

    def search(self, item_ids: pa.Array, items: _WordSequence, window: int) -> None:
        shard_word_ids = pc.index_in(
            items.words.vocabulary, self._texts.words.vocabulary
        )
        query = items.symbols(
            shard_word_ids.fill_null(NO_MATCH).to_numpy()[items.words.ids], NO_MATCH
        )
        min_lengths = np.repeat(
            np.minimum(items.words.counts, window), items.words.counts + 1
        )
        best: dict[tuple[int, int], tuple[int, int, int]] = {}
        for length, item_pos, text_pos in self._suffixes.matches(query, min_lengths):
            self._reach[text_pos] = np.maximum(self._reach[text_pos], text_pos + length)
            (text_idx, text_start), (item_idx, item_start) = (
                self._texts.locate(text_pos),
                items.locate(item_pos),
            )
            candidates = np.array([text_idx, item_idx, text_start, item_start])
            candidates = candidates[:, np.lexsort(candidates[::-1])]
            earliest = candidates[
                :, run_start_mask(candidates[0] * len(item_ids) + candidates[1])
            ]
            for text_idx, item_idx, *starts in earliest.T.tolist():
                match = (-length, *starts)
                best[text_idx, item_idx] = min(
                    match, best.get((text_idx, item_idx), match)
                )
        for (text_idx, item_idx), (negated_length, *starts) in best.items():
            self._matches[text_idx].append(
                (item_ids[item_idx].as_py(), -negated_length, *starts)
            )

    def findings(self) -> dict[str, object]:
        is_hit = np.maximum.accumulate(self._reach) > np.arange(len(self._reach))
        return {
            "n_words": self._texts.words.counts,
            "n_hit": np.add.reduceat(is_hit, self._texts.starts, dtype=np.int64),
            "matches": [
                sorted(matches, key=_match_sort_key) for matches in self._matches
            ],
        }


def _match_sort_key(match: tuple) -> tuple:
    item_id, length, text_start, item_start = match
    return text_start, -length, item_id or "", item_start


def _read_benchmark_blocks(files: list[str]) -> Iterator[pa.RecordBatch]:
    """Yield benchmark items in blocks of bounded text size, coalescing small files."""
    buffer = []
    for path in files:
        with open_file(path) as file:
            for batch in pq.ParquetFile(file).iter_batches(
                _ITEMS_PER_READ, use_threads=False
            ):
                buffer = [pa.concat_batches([*buffer, batch])]
                *full_blocks, remainder = (
                    buffer[0][span] for span in text_chunks(buffer[0]["text"])
                )
                yield from full_blocks
                buffer = [remainder]
    yield from buffer
