"""Trading bursts: one bar per session of a symbol's ticks, split on inactivity gaps.

Spark's session windows emit a session only after it has ended. A live view also needs the open
sessions, so those are stored in a dedicated partition that every micro-batch overwrites.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, unix_micros
from pyspark.sql.streaming import StreamingQuery

from candlemill.functions.periods import MINUTE, micros, micros_between
from candlemill.operators.bars import build_feed_bars
from candlemill.operators.feed import BAR_TTL, MILLIS, FeedFormat
from candlemill.operators.merge import feed_bar_merge_aggs
from candlemill.operators.series import preceding_frame, cumulative_frame
from candlemill.sources import catalog
from candlemill.sources.partitions import OpenOrByDay
from candlemill.sources.published import open_target_table
from candlemill.streaming.runtime import DEFAULT_INTERVAL, Interval
from candlemill.streaming.steps import (
    ARRIVAL_CLOCK_METADATA_KEY,
    FeedBatch,
    start_steps,
)


def start_burst_job(
    lines: DataFrame,
    *,
    bursts: str,
    checkpoint: str,
    interval: Interval = DEFAULT_INTERVAL,
    silence: timedelta = MINUTE,
    lifetime: timedelta = BAR_TTL,
    feed_format: FeedFormat = MILLIS,
) -> StreamingQuery:
    """Maintain a table of trading bursts, each ended by a gap longer than ``silence``.

    Late ticks are ignored. An out-of-order tick can merge two bursts.
    """
    table = open_target_table(lines.sparkSession, bursts, catalog.BURSTS).create()

    def update_bursts(batch: FeedBatch) -> None:
        clock = batch.arrival_clock(table)
        if clock is None:
            return
        # A gap within a period of length ``silence`` cannot end a burst, so pre-aggregate ticks
        # into bars of that length before shuffling by symbol.
        partial_bars = build_feed_bars(batch.on_time, silence).drop("batch_time")
        open_bursts = table.read([OpenOrByDay.OPEN], tie_breakers=True).drop("is_open")
        is_open = unix_micros("close_time") >= clock - micros(lifetime + silence)
        merged_bursts = sessionize_bars(
            partial_bars.unionByName(open_bursts), silence
        ).withColumn("is_open", is_open)
        table.replace_partitions(
            [OpenOrByDay.OPEN],
            merged_bursts,
            batch.id,
            {ARRIVAL_CLOCK_METADATA_KEY: clock},
        )

    return start_steps(
        lines, [update_bursts], checkpoint, interval, feed_format, lifetime
    )


def sessionize_bars(bars: DataFrame, max_gap: timedelta) -> DataFrame:
    """Merge each symbol's feed bars that overlap or are at most ``max_gap`` apart."""
    symbol_window = Window.partitionBy("symbol").orderBy("open_time", "open_seq")
    gap = micros_between(
        F.max("close_time").over(preceding_frame(symbol_window)), "open_time"
    )
    return (
        bars.withColumn("follows_silence", gap > micros(max_gap))
        .withColumn(
            "burst", count_if("follows_silence").over(cumulative_frame(symbol_window))
        )
        .groupBy("symbol", "burst")
        .agg(*feed_bar_merge_aggs(), F.sum("tick_count").alias("tick_count"))
        .drop("burst")
    )
