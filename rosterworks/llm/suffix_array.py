"""A word-level suffix array for one shard of texts, with vectorized search over query suffixes."""

from collections.abc import Iterator
from functools import partial

import numpy as np

from rosterworks.llm.arrays import (
    chunk_by_size,
    expand_ranges,
    lower_bounds,
    run_start_mask,
)

# Query sentinel that never matches. Marks an out-of-vocabulary word or the end of a text.
NO_MATCH = -1

_MATCHES_PER_BATCH = 1 << 19


class SuffixArray:
    """A suffix array over non-negative symbols. Each text must end with a unique terminator."""

    def __init__(self, symbols: np.ndarray):
        """Build the array by prefix doubling. Each pass sorts only suffixes that are still tied."""
        order = np.argsort(symbols)
        ranks = np.zeros(len(symbols), np.int64)
        rows = np.arange(len(symbols))
        keys = symbols[order]
        prefix_len = 1
        while len(rows):
            is_run_start = run_start_mask(keys)
            ranks[order[rows]] = np.maximum.accumulate(rows * is_run_start)
            rows = rows[~(is_run_start & np.append(is_run_start[1:], True))]
            tied = order[rows]
            keys = ranks[tied] * len(symbols) + ranks[tied + prefix_len]
            key_order = np.argsort(keys)
            order[rows], keys, prefix_len = (
                tied[key_order],
                keys[key_order],
                2 * prefix_len,
            )
        self.symbols = symbols
        self.order = order

    def matches(
        self, query: np.ndarray, min_lengths: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield batches of ``(length, query offsets, symbol offsets)``, shortest matches first.

        The batches include every maximal match of at least ``min_lengths[i]`` symbols, where ``i``
        is its query offset, and possibly suffixes of those. The query must end with NO_MATCH.

        Each query suffix narrows its range of the suffix array by one binary search per symbol.
        Rows that drop out of the range at a given depth match for exactly that length.
        """
        starts = np.flatnonzero(query != NO_MATCH)
        low = np.zeros_like(starts)
        high = np.full_like(starts, len(self.order))
        depth = 0
        while len(starts):
            targets = query[starts + depth]
            symbol_at = partial(self._symbol_at, depth)
            next_low = lower_bounds(symbol_at, low, high, targets)
            next_high = lower_bounds(symbol_at, next_low, high, targets + 1)
            meets_min_length = min_lengths[starts] <= depth
            for begin, end in ((low, next_low), (next_high, high)):
                ended = np.flatnonzero(meets_min_length & (begin < end))
                for chunk in chunk_by_size(
                    end[ended] - begin[ended], _MATCHES_PER_BATCH
                ):
                    range_ids, rows = expand_ranges(
                        begin[ended[chunk]], end[ended[chunk]]
                    )
                    yield depth, starts[ended[chunk]][range_ids], self.order[rows]
            # Prune suffixes that only occur as the tail of the previous one: they add no matches.
            is_subsumed = (np.diff(starts) == 1) & (
                (next_high - next_low)[:-1] == (high - low)[1:]
            )
            is_active = (next_low < next_high) & ~np.append(False, is_subsumed)
            starts = starts[is_active]
            low = next_low[is_active]
            high = next_high[is_active]
            depth += 1

    def _symbol_at(self, depth: int, rows: np.ndarray) -> np.ndarray:
        return self.symbols.take(self.order[rows] + depth, mode="clip")
