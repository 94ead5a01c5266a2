"""Jobs that monitor feed health.

Throughput and delay metrics need one state row per window, so they can afford a long watermark
delay (``disorder``). With None they wait indefinitely, which suits recordings with unordered files.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from candlemill.functions.periods import DAY, MINUTE
from candlemill.operators.feed import BAR_TTL, MILLIS, FeedFormat, parse_lines
from candlemill.sources import catalog
from candlemill.streaming.runtime import DEFAULT_INTERVAL, Interval, start_upserts
from candlemill.streaming.windows import (
    NO_WATERMARK_DELAY,
    sessionize_ticks,
    compute_delay_quantiles,
    compute_feed_throughput,
)


def start_throughput_job(
    lines: DataFrame,
    *,
    metrics: str,
    checkpoint: str,
    interval: Interval = DEFAULT_INTERVAL,
    disorder: timedelta | None = DAY,
    lifetime: timedelta = BAR_TTL,
    feed_format: FeedFormat = MILLIS,
) -> StreamingQuery:
    """Track line, tick, reject and late-tick counts and throughput per 30-second arrival window."""
    updates = compute_feed_throughput(
        parse_lines(lines, feed_format), disorder, lifetime=lifetime
    )
    return start_upserts(
        updates, metrics, catalog.THROUGHPUT, checkpoint, interval, "update"
    )


def start_delay_job(
    lines: DataFrame,
    *,
    metrics: str,
    checkpoint: str,
    interval: Interval = DEFAULT_INTERVAL,
    disorder: timedelta | None = DAY,
    feed_format: FeedFormat = MILLIS,
) -> StreamingQuery:
    """Maintain a table of hourly tick delay quantiles, for tuning the bar TTL."""
    updates = compute_delay_quantiles(parse_lines(lines, feed_format), disorder)
    return start_upserts(
        updates, metrics, catalog.DELAYS, checkpoint, interval, "update"
    )


def start_silence_job(
    lines: DataFrame,
    *,
    silences: str,
    checkpoint: str,
    interval: Interval = DEFAULT_INTERVAL,
    silence: timedelta = 30 * MINUTE,
    least_ticks: int = 10,
    disorder: timedelta = NO_WATERMARK_DELAY,
    feed_format: FeedFormat = MILLIS,
) -> StreamingQuery:
    """Append a row when a symbol goes inactive after a session of at least ``least_ticks`` ticks.

    This detects trading halts and symbols dropped by the feed while the rest of it looks healthy.
    """
    sessions = sessionize_ticks(parse_lines(lines, feed_format), silence, disorder)
    qualifying_sessions = sessions.filter(col("tick_count") >= least_ticks)
    return start_upserts(
        qualifying_sessions, silences, catalog.SILENCES, checkpoint, interval
    )
