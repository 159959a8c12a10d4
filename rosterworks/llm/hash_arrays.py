"""Hash-to-counts lookup tables, stored as sorted arrays in files that workers memory-map.

A table is sharded by hash, and each shard is written by one task. Hashes are sorted within a shard.
A directory encodes their top 16 bits, and the count rows are dictionary-encoded because few of them
are distinct (Pauls and Klein, "Faster and Smaller N-Gram Language Models", 2011).

A narrow table stores 32 more bits of each hash, for about six bytes per entry in total. At a
million entries per shard, its false positive rate is about one in 300 million. A wide table stores
full hashes.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa

from rosterworks.llm.arrays import (
    hash_rows,
    lower_bounds,
    sizes_to_offsets,
    run_start_mask,
)
from rosterworks.llm.storage import memory_map, new_file

# Linux limits a process to 65,530 memory mappings by default.
MAX_MAPPED_SHARDS = 8192

_DIRECTORY_BITS = 16
_DIRECTORY_SHIFT = np.uint64(64 - _DIRECTORY_BITS)
_NARROW_HASH_MASK = np.uint64(0xFFFF_0000_FFFF_FFFF)


@dataclass(frozen=True)
class HashArrays:
    """The storage location and layout of a lookup table."""

    folder: str
    shards: int
    n_counts: int
    is_wide: bool = False

    def by_shard(
        self, hashes: np.ndarray, stride: int = 1
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each shard, or group of ``stride`` shards, with its hashes' sorted indices."""
        shards = (hashes >> np.uint64(32)).astype(np.uint32) % self.shards // stride
        shards = shards.astype(np.min_scalar_type(self.shards // stride))
        order = np.argsort(shards, kind="stable")
        for start, end in pairwise(
            [*np.flatnonzero(run_start_mask(shards[order])), len(order)]
        ):
            yield int(shards[order[start]]), order[start:end]

    def write_shard(
        self, shard: int, hashes: np.ndarray, counts: Sequence[np.ndarray]
    ) -> None:
        """Write distinct hashes and their counts to a shard. The write is idempotent."""
        order = np.argsort(hashes if self.is_wide else hashes & _NARROW_HASH_MASK)
        prefixes = (hashes >> _DIRECTORY_SHIFT).astype(np.int64)
        directory = sizes_to_offsets(
            np.bincount(prefixes, minlength=1 << _DIRECTORY_BITS)
        )
        encoded = pa.array(hash_rows(counts)).dictionary_encode()
        codes = encoded.indices.to_numpy()
        row_by_code = np.zeros(len(encoded.dictionary), np.int64)
        row_by_code[codes] = np.arange(len(codes))
        arrays = {
            "directory": _downcast(directory),
            "hashes": hashes[order].astype(np.uint64 if self.is_wide else np.uint32),
            "codes": _downcast(codes[order]),
            **{
                f"count_{n}": _downcast(column[row_by_code])
                for n, column in enumerate(counts)
            },
        }
        batch = pa.record_batch(
            {
                name: pa.LargeListArray.from_arrays([0, len(a)], a)
                for name, a in arrays.items()
            }
        )
        with new_file(self._file(shard)) as stream, pa.ipc.new_file(
            stream, batch.schema
        ) as writer:
            writer.write_batch(batch)

    def map_shard(self, shard: int) -> list[np.ndarray]:
        batch = pa.ipc.open_file(memory_map(self._file(shard))).get_batch(0)
        return [column.values.to_numpy() for column in batch.columns]

    def _file(self, shard: int) -> str:
        return f"{self.folder}/{shard:08}.arrow"


class MappedArrays:
    """A per-task table reader that memory-maps each shard on first access."""

    def __init__(self, table: HashArrays):
        self._table = table
        self._mapped = lru_cache(MAX_MAPPED_SHARDS)(table.map_shard)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Return one row per count field and one column per hash, with zeros for missing hashes."""
        result = np.zeros((self._table.n_counts, len(hashes)), np.int64)
        for shard, indices in self._table.by_shard(hashes):
            directory, stored_hashes, codes, *counts = self._mapped(shard)
            if not len(stored_hashes):
                continue
            prefixes = (hashes[indices] >> _DIRECTORY_SHIFT).astype(np.int64)
            lookup_keys = hashes[indices].astype(stored_hashes.dtype)
            ends = directory[prefixes + 1]
            rows = lower_bounds(
                stored_hashes.take, directory[prefixes], ends, lookup_keys
            )
            is_match = (rows < ends) & (
                stored_hashes.take(rows, mode="clip") == lookup_keys
            )
            indices = indices[is_match]
            matched_codes = codes[rows[is_match]]
            for result_row, column in zip(result, counts):
                result_row[indices] = column[matched_codes]
        return result


def _downcast(values: np.ndarray) -> np.ndarray:
    return values.astype(np.min_scalar_type(values.max(initial=0)))
