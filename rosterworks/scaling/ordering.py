"""Row numbers, running totals and lag/lead for groups too large for one task.

A Spark window sorts each group in a single task. This module range-partitions large groups into
slices at sampled boundaries, sorts each slice independently, and uses one summary row per slice to
carry results across boundaries. Sampling affects only the balance of the slices, never the result.

``repartitionByRange`` resamples on every action, so its output would have to be materialized before
it could be both counted and numbered. With fixed boundaries, a row's slice depends only on its key,
which avoids that write and keeps task retries deterministic.
"""

import json
import math
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import accumulate, pairwise

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType

from rosterworks.scaling.joins import hash_is_in, join_null_safe, key_hash
from rosterworks.session import MIN_ROWS_PER_TASK, choose_partition_count

MAX_SLICES = 32_768
# Upper bound on the mean slice size, regardless of the session's shuffle partition count.
MAX_ROWS_PER_SLICE = 250_000
SAMPLES_PER_SLICE = 24

_SLICE = "_slice"
# The low bits of `monotonically_increasing_id` hold the row offset within a partition.
_ROW_OFFSET_MASK = (1 << 33) - 1


class RangeSlices:
    """Range partitioner that splits rows into balanced, ordered slices, ``per_task`` per task.

    Boundaries are sampled from ``reference_df``. Only groups that fill at least one whole slice
    are split.
    """

    def __init__(
        self,
        reference_df: DataFrame,
        group_by: Sequence[str],
        order_by: Sequence[str],
        per_task: int = 1,
        rows_per_task: int = MIN_ROWS_PER_TASK,
    ):
        keys_df = reference_df.select(*group_by, *order_by)
        num_rows = keys_df.count()
        min_slices = per_task * choose_partition_count(
            reference_df.sparkSession, num_rows, rows_per_task
        )
        num_slices = min(
            MAX_SLICES, max(min_slices, math.ceil(num_rows / MAX_ROWS_PER_SLICE))
        )
        sample_size = num_slices * SAMPLES_PER_SLICE
        sample = (
            keys_df.sample(sample_size / max(num_rows, sample_size), seed=0)
            .orderBy(*keys_df.columns)
            .limit(2 * sample_size)
            .select(
                F.to_json(F.struct("*")).alias("key"), key_hash(group_by).alias("group")
            )
            .collect()
        )
        candidates = sample[:: len(sample) // num_slices + 1]
        self._cuts = [
            bound for prev, bound in pairwise(candidates) if bound.group == prev.group
        ]
        self._group_by = group_by
        self._key_type = keys_df.schema

    def __len__(self) -> int:
        return len(self._cuts) + 1

    def assign(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add each row's slice index: the number of boundaries at or before its key."""
        key = F.struct(*self._key_type.names)
        index = F.col(output_col)
        df = df.withColumn(output_col, F.lit(0))
        # Binary search: each level determines one bit of the index, most significant first.
        for bit in reversed(range(len(self._cuts).bit_length())):
            level_json = ",".join(
                bound.key for bound in self._cuts[2**bit - 1 :: 2 ** (bit + 1)]
            )
            bound = F.get(
                _json_literal(f"[{level_json}]", ArrayType(self._key_type)), index
            )
            df = df.withColumn(
                output_col, index * 2 + F.when(bound <= key, 1).otherwise(0)
            )
        return df

    def is_in_cut_group(self) -> Column:
        return hash_is_in(self._group_by, {bound.group for bound in self._cuts})


def number_rows(
    df: DataFrame,
    output_col: str,
    order_by: Sequence[str],
    restart_for: str | None = None,
    rows_per_task: int = MIN_ROWS_PER_TASK,
) -> DataFrame:
    """Assign consecutive row numbers from 1 in ascending order, with a single shuffle.

    The key columns are scanned first to choose slice boundaries, so ``df`` must be deterministic.
    Numbering restarts for each value of ``restart_for``, which must name a non-null,
    low-cardinality string column. Lower ``rows_per_task`` for wide rows.
    """
    sort_cols = [restart_for, *order_by] if restart_for else list(order_by)
    group_key = F.col(restart_for) if restart_for else F.lit("")
    slices = RangeSlices(df, [], sort_cols, rows_per_task=rows_per_task)
    sliced = slices.assign(df, _SLICE)

    slice_sizes = [0] * len(slices)
    group_sizes = Counter()
    for index, group, size in sliced.groupBy(_SLICE, group_key).count().collect():
        slice_sizes[index] += size
        group_sizes[group] += size
    groups = sorted(group_sizes)
    group_offsets = dict(
        zip(groups, accumulate(map(group_sizes.get, groups), initial=0))
    )
    slice_starts = list(accumulate(slice_sizes, initial=1))

    row_number = (
        F.get(_json_literal(json.dumps(slice_starts), "array<bigint>"), _SLICE)
        + F.monotonically_increasing_id().bitwiseAND(_ROW_OFFSET_MASK)
        - _json_literal(json.dumps(group_offsets), "map<string, bigint>")[group_key]
    )
    partitioned = sliced.repartitionById(len(slices), _SLICE).sortWithinPartitions(
        *sort_cols
    )
    return partitioned.withColumn(output_col, row_number).drop(_SLICE)


@dataclass(frozen=True)
class WindowCalculation:
    """An ordered window calculation that can be evaluated per slice and combined across slices."""

    value: Column
    along: Callable[[Column, WindowSpec], Column]
    summarize: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]


def sum_preceding(value: Column) -> WindowCalculation:
    """Sum ``value`` over the preceding rows in the group, giving 0 for the first row."""
    return WindowCalculation(
        value,
        along=lambda v, window: F.sum(v).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        summarize=lambda v, _: F.sum(v),
        combine=lambda local, carry: F.zeroifnull(local) + F.zeroifnull(carry),
    )


def lag(value: Column) -> WindowCalculation:
    """Get the previous row's value, or null for the first row. ``value`` must be non-null."""
    return WindowCalculation(
        value, lambda v, window: F.lag(v).over(window), F.max_by, F.coalesce
    )


def lead(value: Column) -> WindowCalculation:
    """Get the next row's value, or null for the last row. ``value`` must be non-null."""
    return WindowCalculation(
        value, lambda v, window: F.lead(v).over(window), F.min_by, F.coalesce
    )


class SlicedWindow:
    """An ascending per-group window, sliced according to the key distribution of ``reference_df``.

    Falls back to a regular window if no group is large enough to split.
    """

    def __init__(
        self, reference_df: DataFrame, group_by: Sequence[str], order_by: Sequence[str]
    ):
        # A window hash-partitions the slices, so each task needs several to balance the load.
        self._slices = RangeSlices(reference_df, group_by, order_by, per_task=4)
        self._group_by = list(group_by)
        self._order_by = list(order_by)

    def add(self, df: DataFrame, **columns: WindowCalculation) -> DataFrame:
        """Add one column per window calculation."""
        sliced = self._slices.assign(df, _SLICE)
        slice_window = Window.partitionBy(*self._group_by, _SLICE).orderBy(
            *self._order_by
        )
        result = sliced.withColumns(
            {
                name: calc.along(calc.value, slice_window)
                for name, calc in columns.items()
            }
        )
        carry_cols = {name: f"_carried_{name}" for name in columns}
        if len(self._slices) > 1:
            # Safe to broadcast: one row per slice of each split group, at most 2 * MAX_SLICES.
            carry_df = F.broadcast(
                self._carries(sliced, columns).withColumnsRenamed(carry_cols)
            )
            result = join_null_safe(result, carry_df, [*self._group_by, _SLICE])
        else:
            result = result.withColumns(dict.fromkeys(carry_cols.values(), F.lit(None)))
        combined = {
            name: calc.combine(F.col(name), F.col(carry_cols[name]))
            for name, calc in columns.items()
        }
        return result.withColumns(combined).drop(_SLICE, *carry_cols.values())

    def _carries(
        self, sliced: DataFrame, columns: dict[str, WindowCalculation]
    ) -> DataFrame:
        """Compute the values carried into each slice of a split group from its other slices."""
        sort_key = F.struct(*self._order_by)
        summaries = (
            sliced.filter(self._slices.is_in_cut_group())
            .groupBy(*self._group_by, _SLICE)
            .agg(
                *[
                    calc.summarize(calc.value, sort_key).alias(name)
                    for name, calc in columns.items()
                ]
            )
        )
        group_window = Window.partitionBy(*self._group_by).orderBy(_SLICE)
        return summaries.withColumns(
            {
                name: calc.along(F.col(name), group_window)
                for name, calc in columns.items()
            }
        )


def _json_literal(json_text: str, data_type: DataType | str) -> Column:
    """Build a large literal from a JSON string, which Spark parses once at planning time."""
    return F.from_json(F.lit(json_text), data_type)
