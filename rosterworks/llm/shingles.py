"""Weighted word shingles, with ProbMinHash signatures and exact similarity.

A shingle's weight is its occurrence count in the text. The similarity of two texts is the
probability Jaccard index of those weights (Moulton and Jiang, 2018), which reduces to the standard
Jaccard index if no shingle repeats. Signatures follow Ertl, "ProbMinHash" (2020).
"""

from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa

from rosterworks.llm.arrays import (
    GOLDEN_GAMMA,
    expand_ranges,
    hash_rows,
    mix64,
    sizes_to_offsets,
    run_start_mask,
)
from rosterworks.llm.words import WHITESPACE, Words

# Approximate limit on the number of values in an intermediate array.
_VALUES_PER_BATCH = 1 << 19


@dataclass(frozen=True)
class Shingles:
    """Weighted shingles for a batch of texts.

    The sorted, distinct hashes of text ``t`` are ``hashes[bounds[t] : bounds[t + 1]]``.
    """

    hashes: np.ndarray
    weights: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, length: int) -> "Shingles":
        """Build all shingles of ``length`` words. A shorter or empty text yields one shingle."""
        words = Words.split(texts, WHITESPACE)
        padded_bounds = sizes_to_offsets(np.maximum(words.counts, length))
        padded = np.zeros(padded_bounds[-1], np.uint64)
        _, word_positions = expand_ranges(
            padded_bounds[:-1], padded_bounds[:-1] + words.counts
        )
        padded[word_positions] = words.vocabulary_hashes()[words.ids]
        _, starts = expand_ranges(padded_bounds[:-1], padded_bounds[1:] - length + 1)
        hashes = hash_rows(padded[starts + shift] for shift in range(length))
        bounds = sizes_to_offsets(np.diff(padded_bounds) - length + 1)
        for start, end in pairwise(bounds):
            hashes[start:end].sort()
        is_run_start = run_start_mask(hashes)
        is_run_start[bounds[:-1]] = True
        run_starts = np.flatnonzero(is_run_start)
        weights = np.diff(run_starts, append=len(hashes))
        return cls(hashes[run_starts], weights, np.searchsorted(run_starts, bounds))

    def __len__(self) -> int:
        return len(self.bounds) - 1

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that each shingle belongs to."""
        return np.repeat(np.arange(len(self)), np.diff(self.bounds))

    @cached_property
    def totals(self) -> np.ndarray:
        """The total shingle weight of each text."""
        return np.add.reduceat(self.weights, self.bounds[:-1])

    def signatures(self, size: int) -> np.ndarray:
        """Compute a ProbMinHash signature with ``size`` components for each text.

        The probability that two texts match on a component equals their similarity.

        Each shingle seeds a Poisson process whose rate is its weight. Every arrival is assigned to
        a random component, which keeps the shingle with the earliest arrival. Sampling stops for a
        shingle once its arrival time passes every component's minimum for that text, so a long text
        needs about one arrival per shingle instead of ``size``.
        """
        min_times = np.full(len(self) * size, np.inf)
        components = np.zeros(len(self) * size, np.uint64)
        hashes = self.hashes
        rates = self.weights
        text_ids = self.owners
        last_times, n_drawn = np.zeros(len(hashes)), 0
        while len(hashes):
            # Grow the batch size, because short texts need many arrivals per shingle.
            batch_size = max(1, min(n_drawn // 2, _VALUES_PER_BATCH // len(hashes)))
            steps = (
                np.arange(n_drawn, n_drawn + batch_size, dtype=np.uint64) * GOLDEN_GAMMA
            )
            draws = mix64(hashes + steps[:, None])
            uniform = ((draws >> np.uint64(24)).astype(np.int64) + 0.5) * 2.0**-40
            times = last_times - np.cumsum(np.log(uniform), axis=0) / rates
            slots = text_ids * size + ((draws.astype(np.int64) & 0xFFFFFF) * size >> 24)
            np.minimum.at(min_times, slots.ravel(), times.ravel())
            min_idx = np.flatnonzero(min_times[slots] == times)
            components[slots.ravel()[min_idx]] = hashes[min_idx % len(hashes)]
            active = np.flatnonzero(
                times[-1] < min_times.reshape(-1, size).max(axis=1)[text_ids]
            )
            hashes = hashes[active]
            rates = rates[active]
            text_ids = text_ids[active]
            last_times = times[-1][active]
            n_drawn = n_drawn + batch_size
        return components.reshape(-1, size)

    def similarity(self, x_id: int, y_id: int) -> float:
        """Return the exact probability Jaccard index of the texts at the two given indices.

        This is the sum over shared shingles i of 1 / sum over all j of max(x_j / x_i, y_j / y_i).
        When sorted by x / y, the max switches terms only once, so cumulative sums cover every i.
        """
        x_slice, y_slice = (
            slice(*self.bounds[text_id : text_id + 2]) for text_id in (x_id, y_id)
        )
        _, x_idx, y_idx = np.intersect1d(
            self.hashes[x_slice], self.hashes[y_slice], True, True
        )
        x = self.weights[x_slice][x_idx]
        y = self.weights[y_slice][y_idx]
        order = np.argsort(x / y)
        x, y = x[order], y[order]
        x_suffix_sum = self.totals[x_id] - np.cumsum(x)
        y_prefix_sum = self.totals[y_id] - y.sum() + np.cumsum(y)
        return float(np.sum(1 / (x_suffix_sum / x + y_prefix_sum / y)))

    def similarity_bounds(self) -> np.ndarray:
        """Return a matrix of upper bounds on pairwise similarity.

        For two texts with total weight T and n shared shingles of combined weight S, the bound is
        (S - n) / (T - n). It is exact if no shared shingle repeats. All bounds are computed with
        two matrix products over the shingles that occur in more than one text.
        """
        order = np.argsort(self.hashes)
        is_run_start = run_start_mask(self.hashes[order])
        is_shared = ~(is_run_start & np.append(is_run_start[1:], True))
        order = order[is_shared]
        columns = np.cumsum(is_run_start[is_shared]) - 1
        n_shared, weight = np.zeros((2, len(self), len(self)))
        batch_width = max(1, _VALUES_PER_BATCH // len(self))
        batch_starts = np.flatnonzero(run_start_mask(columns // batch_width))
        for start, end in pairwise([*batch_starts, len(columns)]):
            shingle_idx = order[start:end]
            column_idx = columns[start:end] - columns[start]
            batch_weights = np.zeros((len(self), column_idx[-1] + 1))
            batch_weights[self.owners[shingle_idx], column_idx] = self.weights[
                shingle_idx
            ]
            indicator = np.sign(batch_weights)
            n_shared += indicator @ indicator.T
            weight += batch_weights @ indicator.T
        return (weight + weight.T - n_shared) / (
            np.add.outer(self.totals, self.totals) - n_shared
        )
