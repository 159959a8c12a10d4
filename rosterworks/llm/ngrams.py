"""N-gram counts stored as columns of word ids, with a compact block encoding for Spark shuffles."""

import io
import struct
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import zstandard

from rosterworks.llm.arrays import hash_rows, sizes_to_offsets, run_start_mask
from rosterworks.llm.hash_arrays import HashArrays

BLOCK_FIELDS = "shard long, block binary"
BLOCK_SCHEMA = pa.schema({"shard": pa.int64(), "block": pa.binary()})

# Number of n-grams to aggregate and split into blocks at a time. Larger chunks would compress
# slightly better but use more worker memory.
_ROWS_PER_CHUNK = 1_200_000
_BLOCK_HEADER = struct.Struct("<IBB")
# Byte values are skewed but sequences rarely repeat: entropy coding helps, short matches don't.
_COMPRESSION = {"strategy": zstandard.STRATEGY_FAST, "min_match": 7, "hash_log": 6}


@dataclass(frozen=True)
class NGrams:
    """N-grams stored one per column. ``words`` has a row per position, ``counts`` per count type."""

    words: np.ndarray
    counts: np.ndarray

    def __len__(self) -> int:
        return self.words.shape[1]

    def take(self, indices: np.ndarray) -> "NGrams":
        return NGrams(
            self.words.take(indices, axis=1), self.counts.take(indices, axis=1)
        )

    @classmethod
    def summed(cls, parts: list["NGrams"]) -> "NGrams":
        """Merge the parts, summing the counts of each distinct n-gram."""
        words = np.concatenate([part.words for part in parts], axis=1)
        order, bounds = _group_by_hash(hash_rows(words))
        sums = []
        for rows in zip(*[part.counts for part in parts]):
            row = np.diff(
                sizes_to_offsets(np.concatenate(rows).take(order)).take(bounds)
            )
            sums.append(row.astype(np.min_scalar_type(row.max(initial=0))))
        return cls(words.take(order[bounds[:-1]], axis=1), np.array(sums))

    @classmethod
    def summed_in_runs(cls, parts: Iterable["NGrams"]) -> Iterator["NGrams"]:
        """Yield partial aggregates of bounded size from a stream of any length."""
        buffer = []
        for part in parts:
            buffer.append(part)
            if sum(map(len, buffer)) >= _ROWS_PER_CHUNK:
                partial_sum, buffer = cls.summed(buffer), []
                yield partial_sum
        if buffer:
            yield cls.summed(buffer)

    @classmethod
    def total(cls, parts: Iterable["NGrams"], order: int, n_counts: int) -> "NGrams":
        """Aggregate a stream, holding only the distinct n-grams and one chunk in memory."""
        total = cls(np.zeros((order, 0), np.uint8), np.zeros((n_counts, 0), np.uint8))
        for partial_sum in cls.summed_in_runs(parts):
            total = cls.summed([total, partial_sum]) if len(total) else partial_sum
        return total

    @classmethod
    def from_blocks(
        cls, batches: Iterable[pa.RecordBatch], order: int, n_counts: int
    ) -> Iterator["NGrams"]:
        """Decode the n-grams in each row produced by ``to_blocks``, skipping null blocks."""
        decompressor = zstandard.ZstdDecompressor()
        for block in (
            block.as_py() for batch in batches for block in batch["block"].drop_null()
        ):
            size, id_bytes, count_bytes = _BLOCK_HEADER.unpack_from(block)
            planes = io.BytesIO(decompressor.decompress(block[_BLOCK_HEADER.size :]))
            words = np.array(
                [
                    _decode_varint_planes(planes, size, f"u{id_bytes}")
                    for _ in range(order)
                ]
            )
            counts = np.array(
                [
                    _decode_varint_planes(planes, size, f"u{count_bytes}")
                    for _ in range(n_counts)
                ]
            )
            np.cumsum(words[0], out=words[0])
            yield cls(words, counts)

    def to_blocks(self, table: HashArrays, stride: int = 1) -> pa.RecordBatch:
        """Encode one ``(shard, block)`` row per non-empty shard or range of ``stride`` shards."""
        first = self.words[0].astype(np.uint64)
        second = self.words[:2][-1].astype(np.uint32)
        sorted_ngrams = self.take(np.argsort(first << np.uint64(32) | second))
        parameters = zstandard.ZstdCompressionParameters(**_COMPRESSION)
        compressor = zstandard.ZstdCompressor(compression_params=parameters)
        rows = [
            {"shard": shard, "block": sorted_ngrams.take(indices)._pack(compressor)}
            for shard, indices in table.by_shard(hash_rows(sorted_ngrams.words), stride)
        ]
        return pa.RecordBatch.from_pylist(rows, BLOCK_SCHEMA)

    def _pack(self, compressor: zstandard.ZstdCompressor) -> bytes:
        """Delta-encode the first word ids and compress each byte plane of each row separately.

        Frequent words have small ids, so an n-gram takes about four bytes, a tenth of a Spark row.
        """
        deltas = np.diff(self.words[0], prepend=self.words.dtype.type(0))
        planes = [
            plane
            for row in (deltas, *self.words[1:], *self.counts)
            for plane in _encode_varint_planes(row)
        ]
        stream = compressor.compressobj(sum(map(len, planes)))
        buffers = [
            _BLOCK_HEADER.pack(len(self), self.words.itemsize, self.counts.itemsize)
        ]
        for plane in planes:
            buffers += [
                stream.compress(plane),
                stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK),
            ]
        return b"".join([*buffers, stream.flush()])


def _group_by_hash(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort the hashes, and the boundaries of each run of equal hashes."""
    order = np.argsort(hashes)
    return order, np.flatnonzero(np.append(run_start_mask(hashes[order]), True))


def _encode_varint_planes(values: np.ndarray) -> Iterator[bytes]:
    """Yield varint byte planes: the low 7 bits of all values, then the next 7 where needed."""
    while len(values):
        has_more = values > 0x7F
        yield (
            (values & 0x7F).astype(np.uint8) | has_more.view(np.uint8) << 7
        ).tobytes()
        values = values[has_more] >> 7


def _decode_varint_planes(planes: BinaryIO, size: int, dtype: str) -> np.ndarray:
    plane = np.frombuffer(planes.read(size), np.uint8)
    values = (plane & 0x7F).astype(dtype)
    continuation_idx = np.flatnonzero(plane > 0x7F)
    if len(continuation_idx):
        values[continuation_idx] |= (
            _decode_varint_planes(planes, len(continuation_idx), dtype) << 7
        )
    return values
