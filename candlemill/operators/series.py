"""Skew-resistant window computations over a symbol's full history.

A window partitioned by symbol alone would send a hot symbol's entire history to one executor.
Instead, the history is split into time slices, windows run within each slice, and state from
earlier slices is carried forward as a single summary row. Slices depend only on each row's own
timestamp, so a task retried after executor loss receives the same rows.
"""

import operator
from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    greatest,
    inline,
    isnotnull,
    last,
    least,
    lit,
    max_by,
    struct,
)

from candlemill.functions.periods import DAY, HOUR, as_column, floor_time

SLICE = "slice_start"


@dataclass(frozen=True)
class Lookback:
    """An aggregate over all preceding rows of a series."""

    value: Column
    running: Callable[[Column], Column]
    """The window aggregate, applied over preceding rows and again over preceding slices."""
    summary: Callable[[Column, Column], Column]
    """The equivalent grouped aggregate, which takes the value and the ordering column."""
    combine: Callable[[Column, Column], Column]
    """Merges the results from the current slice and preceding slices; either may be null."""


def previous_value(value: Column | str) -> Lookback:
    """Build a lookback for the previous ``value``, which must be non-null; null on the first row."""
    return Lookback(as_column(value), last, max_by, coalesce)


def sum_before(value: Column | str) -> Lookback:
    """Build a lookback for the sum over all preceding rows; zero on the first row."""
    return Lookback(
        as_column(value),
        F.sum,
        lambda values, _: F.sum(values),
        lambda in_slice, carried: coalesce(in_slice, lit(0))
        + coalesce(carried, lit(0)),
    )


def count_before() -> Lookback:
    """Build a lookback for the row's zero-based index in its series."""
    return sum_before(lit(1))


def max_before(value: Column | str) -> Lookback:
    """Build a lookback for the maximum over all preceding rows; null on the first row."""
    return Lookback(as_column(value), F.max, lambda values, _: F.max(values), greatest)


def min_before(value: Column | str) -> Lookback:
    """Build a lookback for the minimum over all preceding rows; null on the first row."""
    return Lookback(as_column(value), F.min, lambda values, _: F.min(values), least)


def preceding_frame(window: WindowSpec) -> WindowSpec:
    """Set the window frame to all rows before the current row."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


def cumulative_frame(window: WindowSpec) -> WindowSpec:
    """Set the window frame to all rows up to and including the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


@dataclass(frozen=True)
class Series:
    """A time series partitioned by ``keys`` and ordered by ``time``, which must be unique per key."""

    time: str
    slice_length: timedelta
    keys: tuple[str, ...] = ("symbol",)

    @property
    def slice_key(self) -> list[str]:
        return [*self.keys, SLICE]

    @property
    def within_slice(self) -> WindowSpec:
        """Window over the rows of one slice, ordered by time."""
        return Window.partitionBy(*self.slice_key).orderBy(self.time)

    @property
    def across_slices(self) -> WindowSpec:
        """Window over the summaries of one series (one row per slice), ordered by slice start."""
        return Window.partitionBy(*self.keys).orderBy(SLICE)

    @property
    def whole_slice(self) -> WindowSpec:
        """Unbounded window frame over one slice, sharing its sort with ``within_slice``."""
        return self.within_slice.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )

    def sliced(self, df: DataFrame) -> DataFrame:
        """Add the slice start column and drop rows with a null key or time."""
        # A downstream join would push these null filters to only one of its sides, preventing the
        # two sides from reusing the same shuffle.
        has_slice_key = reduce(operator.and_, map(isnotnull, self.slice_key))
        return df.withColumn(SLICE, floor_time(self.time, self.slice_length)).filter(
            has_slice_key
        )

    def packed(self, df: DataFrame, *value_cols: str) -> DataFrame:
        """Collect the time and ``value_cols`` into one unordered ``ticks`` array per slice.

        Array size is bounded by slice size, and the shuffle moves one record per task and slice.
        """
        ticks = collect_list(struct(self.time, *value_cols)).alias("ticks")
        return self.sliced(df).groupBy(SLICE, *self.keys).agg(ticks)

    def shuffled(self, df: DataFrame) -> DataFrame:
        """Apply ``sliced`` and repartition by slice key, in one shuffle that all consumers reuse.

        Non-key columns are wrapped in one column, or Spark would shuffle once per projection.
        """
        values = struct(*(name for name in df.columns if name not in self.slice_key))
        wrapped = self.sliced(df).select(*self.slice_key, array(values).alias("values"))
        return wrapped.repartition(*self.slice_key).select(
            *self.slice_key, inline("values")
        )

    def in_slice_order(self, sliced: DataFrame) -> DataFrame:
        """Sort partitions by slice key and time; ``starts_slice`` flags each slice's first row.

        This prepares for Arrow batch processing, and shuffles only if not yet partitioned by slice.
        """
        flagged = sliced.withColumn(
            "starts_slice", F.row_number().over(self.within_slice) == 1
        )
        return flagged.sortWithinPartitions(*self.slice_key, self.time)

    def look_back(self, df: DataFrame, **lookbacks: Lookback) -> DataFrame:
        """Slice ``df`` and add one column per lookback. The input is read and shuffled once."""
        sliced = self.shuffled(df)
        preceding_rows = preceding_frame(self.within_slice)
        preceding_slices = preceding_frame(self.across_slices)
        summary_aggs = []
        carry_cols = {}
        in_slice_cols = {}
        combined_cols = {}
        for name, lookback in lookbacks.items():
            carry_name = f"{name}_carried"
            summary_aggs.append(
                lookback.summary(lookback.value, col(self.time)).alias(carry_name)
            )
            carry_cols[carry_name] = lookback.running(col(carry_name)).over(
                preceding_slices
            )
            in_slice_cols[name] = lookback.running(lookback.value).over(preceding_rows)
            combined_cols[name] = lookback.combine(col(name), col(carry_name))
        carried_state = (
            sliced.groupBy(self.slice_key).agg(*summary_aggs).withColumns(carry_cols)
        )
        joined = sliced.withColumns(in_slice_cols).join(carried_state, self.slice_key)
        return joined.withColumns(combined_cols).drop(*carry_cols)

    def look_around(
        self,
        df: DataFrame,
        before: int,
        after: int,
        build_columns: Callable[[WindowSpec], dict[str, Column]],
    ) -> DataFrame:
        """Add window columns spanning at most ``before`` preceding and ``after`` following rows.

        Most frames fit within a single slice. The rest are computed from the rows near slice
        boundaries, of which there are at most ``2 * (before + after)`` per slice.
        """
        slice_window = self.within_slice
        row_number = F.row_number().over(slice_window)
        slice_size = count("*").over(self.whole_slice)
        position_cols = {
            "rows_behind": row_number - 1,
            "rows_ahead": slice_size - row_number,
        }
        sliced = self.sliced(df).withColumns(position_cols)
        is_interior = (col("rows_behind") >= before) & (col("rows_ahead") >= after)

        has_interior = col("rows_behind") + col("rows_ahead") >= before + after
        interior_rows = (
            sliced.filter(has_interior)
            .withColumns(build_columns(slice_window))
            .filter(is_interior)
        )
        boundary_context = sliced.filter(
            least("rows_behind", "rows_ahead") < before + after
        )
        boundary_window = Window.partitionBy(*self.keys).orderBy(self.time)
        boundary_rows = boundary_context.withColumns(
            build_columns(boundary_window)
        ).filter(~is_interior)
        return interior_rows.unionByName(boundary_rows).drop(SLICE, *position_cols)


# The tables' unique keys bound the slice size even for a hot symbol: an hour holds at most 3.6
# million ticks at millisecond precision, and a week 10,080 minute bars.
TICK_SERIES = Series("tx_time", HOUR)
BAR_SERIES = Series("batch_time", 7 * DAY)
