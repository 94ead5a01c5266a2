"""Merge bars that cover different ticks of the same period.

A merge takes the earliest open, latest close, maximum high and minimum low. With deterministic
tie-breaking on equal timestamps it is associative, commutative and idempotent, so partial bars can
be merged in any order or grouping, and replaying a bar is safe.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    greatest,
    isnull,
    least,
    struct,
    when,
)

from candlemill.schemas import BAR_KEY, BAR_VALUE_COLUMNS, TIMED_BAR

INSERT = "insert"
UPDATE = "update"
UNCHANGED = "unchanged"


def bar_merge_aggs(
    open_tiebreakers: Mapping[str, Column],
    close_tiebreakers: Mapping[str, Column],
    over: WindowSpec | None = None,
) -> list[Column]:
    """Return aggregates that merge bars in a group or the window ``over``, preferring non-null times.

    Timestamp ties are resolved by the lowest ``open_tiebreakers`` and highest ``close_tiebreakers``,
    compared in the order given. The selected tiebreaker values are also returned, aliased by key.
    """

    def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
        return [column.alias(name) for name, column in columns.items()]

    aggregates = [
        F.min(
            struct(
                isnull("open_time"),
                "open_time",
                *alias_columns(open_tiebreakers),
                "open",
            )
        ),
        F.max("high"),
        F.min("low"),
        F.max(struct("close_time", *alias_columns(close_tiebreakers), "close")),
    ]
    first, high, low, last = (
        agg if over is None else agg.over(over) for agg in aggregates
    )
    return [
        first["open"].alias("open"),
        high.alias("high"),
        low.alias("low"),
        last["close"].alias("close"),
        first["open_time"].alias("open_time"),
        last["close_time"].alias("close_time"),
        *(first[name].alias(name) for name in open_tiebreakers),
        *(last[name].alias(name) for name in close_tiebreakers),
    ]


def feed_bar_merge_aggs(over: WindowSpec | None = None) -> list[Column]:
    """Return ``bar_merge_aggs`` for feed bars, with ``open_seq`` and ``close_seq`` as tiebreakers."""
    return bar_merge_aggs(
        {"open_seq": col("open_seq")}, {"close_seq": col("close_seq")}, over
    )


def fold_partials(partials: DataFrame) -> DataFrame:
    """Merge a log of partial bars into one bar per key and count its contributing ``batches``.

    Ties are resolved by the lowest ``batch_id`` for the open and the highest for the close.
    """
    batch_id = col("batch_id")
    merge_aggs = bar_merge_aggs({"open_batch": batch_id}, {"close_batch": batch_id})
    merged = partials.groupBy(BAR_KEY).agg(
        *merge_aggs, count_distinct(batch_id).alias("batches")
    )
    return merged.select(*BAR_KEY, *BAR_VALUE_COLUMNS, "batches")


def build_sliding_bars(minute_bars: DataFrame, minutes: int) -> DataFrame:
    """Aggregate a feed's minute bars into overlapping windows that slide by one minute."""
    window = F.window("batch_time", f"{minutes} minutes", "1 minute")
    by_window = minute_bars.groupBy("symbol", window["start"].alias("window_start"))
    return by_window.agg(
        *feed_bar_merge_aggs(), F.sum("tick_count").alias("tick_count")
    )


def merge_bars(
    new_bars: DataFrame, stored_bars: DataFrame, keep_untouched: bool = False
) -> DataFrame:
    """Merge new bars into stored bars, preferring new bars on ties. Keys must be unique on each side.

    ``action`` is insert, update or unchanged. Stored bars with no matching new bar are returned
    only if ``keep_untouched`` is set. Extra columns in ``stored_bars`` are passed through.
    """
    extra_columns = [
        name for name in stored_bars.columns if name not in TIMED_BAR.names
    ]
    joined = _as_struct(new_bars, "new").join(
        _as_struct(stored_bars, "stored", *extra_columns),
        BAR_KEY,
        "full" if keep_untouched else "left",
    )
    new, stored = col("new"), col("stored")
    first = when(new.isNull() | (stored.open_time < new.open_time), stored).otherwise(
        new
    )
    last = when(new.isNull() | (stored.close_time > new.close_time), stored).otherwise(
        new
    )
    merged = struct(
        first.open.alias("open"),
        greatest(stored.high, new.high).alias("high"),
        least(stored.low, new.low).alias("low"),
        last.close.alias("close"),
        first.open_time.alias("open_time"),
        last.close_time.alias("close_time"),
    )
    action = change_action(stored, col("merged"))
    return joined.withColumn("merged", merged).select(
        *BAR_KEY, "merged.*", action, *extra_columns
    )


def repair_bars(live_bars: DataFrame, late_bars: DataFrame) -> DataFrame:
    """Merge bars built from late ticks into the live feed bars and return those that changed.

    ``late_count`` is the number of late ticks in a bar, and ``action`` is insert or update.
    """
    affected_bars = live_bars.join(late_bars, BAR_KEY, "semi").withColumn(
        "before", struct(*BAR_VALUE_COLUMNS)
    )
    repaired = (
        affected_bars.unionByName(late_bars, allowMissingColumns=True)
        .groupBy(BAR_KEY)
        .agg(
            *feed_bar_merge_aggs(),
            F.sum("tick_count").alias("late_count"),
            F.max("before").alias("before"),
        )
    )
    action = change_action(col("before"), struct(*BAR_VALUE_COLUMNS))
    return (
        repaired.select("*", action).filter(col("action") != UNCHANGED).drop("before")
    )


def change_action(before: Column, after: Column) -> Column:
    """Classify a struct change as insert, update or unchanged. Null and NaN fields equal themselves."""
    action = (
        when(before.isNull(), INSERT).when(before == after, UNCHANGED).otherwise(UPDATE)
    )
    return action.alias("action")


def _as_struct(bars: DataFrame, name: str, *extra_columns: str) -> DataFrame:
    return bars.select(*BAR_KEY, struct(*BAR_VALUE_COLUMNS).alias(name), *extra_columns)
