"""Stateful aggregations of a parsed feed, as streaming DataFrames for any sink.

Watermarks follow the *arrival clock*, the maximum ``received_at`` seen so far. Tick event times
are unsuitable: one tick dated next year would expire every open bar, and a feed of only pings would
never close one. Lines must therefore be read in arrival order, as they are from a live feed, or lag
the clock by no more than the aggregation's watermark delay, ``disorder``.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, window

from candlemill.functions.periods import (
    DAY,
    HOUR,
    MICROSECOND,
    MINUTE,
    SECOND,
    floor_time,
    shift_time,
    whole_minutes,
)
from candlemill.operators.bars import bar_key, sequenced_ohlc_aggs, tick_count
from candlemill.operators.feed import (
    BAR_TTL,
    bar_expiry,
    delay_ms,
    is_feed_line,
    line_count_aggs,
)
from candlemill.operators.sketches import quantile_aggs

NO_WATERMARK_DELAY = timedelta()
DELAY_QUANTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}

# Spark's watermark starts at 1970 and drops anything earlier, so watermarked columns are shifted
# forward by this offset, which exceeds the time from year 1 to the Unix epoch.
_EVENT_TIME_OFFSET = 720_000 * DAY


def tumbling_bars(
    parsed: DataFrame,
    length: timedelta = MINUTE,
    lifetime: timedelta = BAR_TTL,
    disorder: timedelta = NO_WATERMARK_DELAY,
) -> DataFrame:
    """Aggregate on-time ticks into bars spanning whole minutes, with their ``tick_count``.

    Update mode emits a bar's full value in every micro-batch that updates it. Append mode emits it
    once, when its last minute has expired. Both modes evict its state on expiry, after waiting an
    additional ``disorder`` for lines that arrived on time but are read out of order.
    """
    open_duration = (whole_minutes(length) - 1) * MINUTE + lifetime
    # Lag the clock by one microsecond so that a tick arriving exactly at expiry still counts.
    watermarked_df = parsed.withColumn(
        "clock", shift_time("received_at", _EVENT_TIME_OFFSET - MICROSECOND)
    )
    watermarked_df = watermarked_df.withWatermark("clock", _format_interval(disorder))
    # A single predicate on the clock column is not pushed down below the watermark, so late and
    # invalid lines advance the watermark before they are dropped.
    is_on_time = col("clock") < coalesce(
        bar_expiry(_EVENT_TIME_OFFSET + lifetime), "clock"
    )
    # Spark evicts state by the grouping column that has the watermarked column's metadata.
    return (
        watermarked_df.filter(is_on_time)
        .select(*bar_key(length), "tx_time", "price", "line_no")
        .withColumn(
            "expires_at", shift_time("batch_time", _EVENT_TIME_OFFSET + open_duration)
        )
        .withMetadata("expires_at", watermarked_df.schema["clock"].metadata)
        .groupBy("symbol", "batch_time", "expires_at")
        .agg(*sequenced_ohlc_aggs(), tick_count())
        .drop("expires_at")
    )


def sessionize_ticks(
    parsed: DataFrame, gap_duration: timedelta, disorder: timedelta
) -> DataFrame:
    """Group each symbol's ticks into sessions that close after ``gap_duration`` of inactivity.

    Intended for append mode. Gaps are measured between arrival times truncated to the minute, so
    partial aggregation reduces a hot symbol to one row per minute before sessions are merged.
    """
    # Spark merges adjacent sessions, but a gap of exactly ``gap_duration`` must end the session.
    session_window = F.session_window(
        "minute", _format_interval(whole_minutes(gap_duration) * MINUTE - SECOND)
    )
    # Invalid lines have no symbol. They advance the watermark and are dropped as empty sessions.
    return (
        parsed.withColumn(
            "minute", shift_time(floor_time("received_at", MINUTE), _EVENT_TIME_OFFSET)
        )
        .withWatermark("minute", _format_interval(disorder))
        .groupBy("symbol", session_window)
        .agg(
            F.min("received_at").alias("first_arrival"),
            F.max("received_at").alias("last_arrival"),
            count("tx_time").alias("tick_count"),
        )
        .filter(col("tick_count") > 0)
        .drop("session_window")
    )


def compute_feed_throughput(
    parsed: DataFrame,
    disorder: timedelta | None,
    length: timedelta = 30 * SECOND,
    lifetime: timedelta = BAR_TTL,
) -> DataFrame:
    """Compute line counts and lines per second for each non-empty arrival window."""
    counts = _group_by_arrival_window(
        parsed.filter(is_feed_line()), length, disorder
    ).agg(*line_count_aggs(lifetime))
    rate = (col("line_count") / length.total_seconds()).alias("lines_per_second")
    return counts.select(
        _get_window_start(length).alias("interval_start"), "*", rate
    ).drop("window")


def compute_delay_quantiles(
    parsed: DataFrame, disorder: timedelta | None, rank_error: float = 0.0005
) -> DataFrame:
    """Compute the ``DELAY_QUANTILES`` of the ticks that arrived in each hour."""
    delays = parsed.filter(isnotnull("tx_time")).select("received_at", delay_ms())
    hourly_stats = _group_by_arrival_window(delays, HOUR, disorder).agg(
        tick_count(), *quantile_aggs("delay_ms", DELAY_QUANTILES, rank_error)
    )
    return hourly_stats.select(_get_window_start(HOUR).alias("hour_start"), "*").drop(
        "window"
    )


def _group_by_arrival_window(
    lines: DataFrame, length: timedelta, disorder: timedelta | None
) -> GroupedData:
    """Group lines by tumbling arrival window. If ``disorder`` is None, state is never evicted."""
    lines = lines.withColumn(
        "clock",
        shift_time("received_at", _EVENT_TIME_OFFSET - _EVENT_TIME_OFFSET % length),
    )
    if disorder is not None:
        lines = lines.withWatermark("clock", _format_interval(disorder))
    return lines.groupBy(window("clock", _format_interval(length)))


def _get_window_start(length: timedelta) -> Column:
    """Return the start of a ``_group_by_arrival_window`` window, without the event-time offset."""
    return shift_time("window.start", _EVENT_TIME_OFFSET % length - _EVENT_TIME_OFFSET)


def _format_interval(length: timedelta) -> str:
    return f"{length.total_seconds():f} seconds"
