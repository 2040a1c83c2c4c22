"""Window functions for skewed groups that are too large for a single task.

A regular window processes each group in one task. Here, large groups are range-partitioned into
slices at sampled boundaries, and the window runs within each slice. State needed from the group's
other slices (such as row counts or last values) is aggregated separately and broadcast, with at
most two rows per boundary. The result does not depend on the choice of boundaries.
"""

import json
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    isnotnull,
    last,
    lit,
    max_by,
    min_by,
    struct,
    to_json,
    when,
    xxhash64,
    zeroifnull,
)

from loadbay.functions import ColumnOrName
from loadbay.operators.buckets import with_bucket
from loadbay.operators.sizing import shuffle_partitions

BOUNDARIES_PER_PARTITION = 16

# Caps the size of the collected sample and of the broadcast slice summaries.
MAX_BOUNDARIES = 30_000

# Groups with fewer sampled rows than this fit in one task and are not split.
MIN_BOUNDARIES_PER_GROUP = 8

_MICROSECOND_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


@dataclass(frozen=True)
class SlicedWindowFunction:
    """A window function decomposed into steps that can be evaluated across slices.

    Attributes:
        within: Evaluates the function over a window within the row's slice.
        summary: Builds the partial aggregate for a slice, given the sort key.
        across: Evaluates the function over a window of the group's slice summaries.
        combine: Merges the ``within`` and ``across`` values into the final result.
    """

    within: Callable[[WindowSpec], Column]
    summary: Callable[[Column], Column]
    across: Callable[[str, WindowSpec], Column]
    combine: Callable[[Column, Column], Column] = coalesce


def row_number() -> SlicedWindowFunction:
    """Return the 1-based row number within the group, as a bigint."""
    return SlicedWindowFunction(
        within=lambda window: F.row_number().over(window).cast("bigint"),
        summary=lambda _: count("*"),
        across=lambda count_col, window: F.sum(count_col).over(
            _preceding_frame(window)
        ),
        combine=lambda row_num, offset: row_num + coalesce(offset, lit(0)),
    )


def sum_preceding(value: ColumnOrName) -> SlicedWindowFunction:
    """Return the sum of ``value`` over the group's preceding rows, or 0 for the first row."""
    return SlicedWindowFunction(
        within=lambda window: zeroifnull(F.sum(value).over(_preceding_frame(window))),
        summary=lambda _: F.sum(value),
        across=lambda sum_col, window: F.sum(sum_col).over(_preceding_frame(window)),
        combine=lambda partial_sum, offset: partial_sum + zeroifnull(offset),
    )


def previous(value: ColumnOrName) -> SlicedWindowFunction:
    """Return the last non-null ``value`` in the group's preceding rows."""
    return SlicedWindowFunction(
        within=lambda window: last(value, ignorenulls=True).over(
            _preceding_frame(window)
        ),
        summary=lambda sort_key: max_by(value, when(isnotnull(value), sort_key)),
        across=lambda last_col, window: last(last_col, ignorenulls=True).over(
            _preceding_frame(window)
        ),
    )


def lead(value: ColumnOrName) -> SlicedWindowFunction:
    """Return ``value`` from the group's next row. ``value`` must not be null."""
    return SlicedWindowFunction(
        within=lambda window: F.lead(value).over(window),
        summary=lambda sort_key: min_by(value, sort_key),
        across=lambda first_col, window: F.lead(first_col).over(window),
    )


class SlicedWindow:
    """A skew-aware ``Window.partitionBy(*keys).orderBy(*order_by)``; ``keys`` may be empty.

    Slice boundaries are sampled from ``reference_df``, which should be cheap to read and have a
    distribution similar to the window's input. The boundaries are then fixed, so retried tasks
    produce the same slices. ``order_by`` must be unique within each group.
    """

    def __init__(
        self, reference_df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ):
        self._keys = list(keys)
        self._order_by = list(order_by)
        self._group = xxhash64(lit(0), *keys)
        self._position = struct(*keys, *order_by)
        samples = (
            _sample(reference_df.select(*keys, *order_by))
            .orderBy(*keys, *order_by)
            .select(
                self._group, to_json(self._position, _MICROSECOND_TIMESTAMP_OPTIONS)
            )
            .take(MAX_BOUNDARIES)
        )
        counts = Counter(group for group, _ in samples)
        self._large_groups = {
            group for group in counts if counts[group] >= MIN_BOUNDARIES_PER_GROUP
        }
        self._cuts = [
            json.loads(boundary)
            for group, boundary in samples
            if group in self._large_groups
        ]

    def apply(
        self,
        rows: DataFrame,
        summary_source_df: DataFrame | None = None,
        /,
        **functions: SlicedWindowFunction,
    ) -> DataFrame:
        """Add one column for each window function in ``functions``.

        Large groups are read a second time to compute slice summaries. Pass ``summary_source_df``
        to use a cheaper DataFrame that produces the same summaries.
        """
        sliced_df = self._sliced(rows)
        partition_cols = [*self._keys, "_slice"] if self._cuts else self._keys
        window = Window.partitionBy(*partition_cols).orderBy(*self._order_by)
        result_df = sliced_df.withColumns(
            {name: f.within(window) for name, f in functions.items()}
        )
        if self._cuts:
            sliced_source_df = (
                sliced_df
                if summary_source_df is None
                else self._sliced(summary_source_df)
            )
            cross_slice_df = broadcast(self._across_slices(sliced_source_df, functions))
            result_df = result_df.join(
                cross_slice_df, struct(*partition_cols) == col("_part"), "left"
            ).withColumns(
                {
                    name: function.combine(col(name), col(f"_across.{name}"))
                    for name, function in functions.items()
                }
            )
        return result_df.select(*rows.columns, *functions)

    def _sliced(self, rows: DataFrame) -> DataFrame:
        return with_bucket(rows, "_slice", self._position, self._cuts)

    def _across_slices(
        self, sliced_df: DataFrame, functions: dict[str, SlicedWindowFunction]
    ) -> DataFrame:
        sort_key = struct(*self._order_by)
        window = Window.partitionBy(*self._keys).orderBy("_slice")
        summary_exprs = [
            function.summary(sort_key).alias(name)
            for name, function in functions.items()
        ]
        cross_slice_exprs = [
            function.across(name, window).alias(name)
            for name, function in functions.items()
        ]
        partition_key = struct(*self._keys, "_slice")
        return (
            sliced_df.filter(self._group.isin(self._large_groups))
            .groupBy(*self._keys, "_slice")
            .agg(*summary_exprs)
            .select(
                partition_key.alias("_part"),
                struct(*cross_slice_exprs).alias("_across"),
            )
        )


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _sample(rows: DataFrame) -> DataFrame:
    sample_size = min(
        BOUNDARIES_PER_PARTITION * shuffle_partitions(rows), MAX_BOUNDARIES // 2
    )
    return rows.sample(sample_size / max(rows.count(), sample_size), seed=0)
