"""Jobs that hold open bars in Spark's state store and evict them when they expire."""

import logging
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import unix_micros
from pyspark.sql.streaming import StreamingQuery

from candlemill.functions.periods import MINUTE, SECOND, micros
from candlemill.operators.bars import build_feed_bars
from candlemill.operators.feed import (
    BAR_TTL,
    MILLIS,
    FeedFormat,
    bar_expiry,
    parse_lines,
)
from candlemill.sources import catalog
from candlemill.sources.published import open_target_table
from candlemill.streaming.intake import make_archive_step, make_quarantine_step
from candlemill.streaming.runtime import Interval, start_upserts
from candlemill.streaming.steps import (
    ARRIVAL_CLOCK_METADATA_KEY,
    FeedBatch,
    Step,
    start_steps,
)
from candlemill.streaming.windows import NO_WATERMARK_DELAY, tumbling_bars

log = logging.getLogger(__name__)

EXPIRED_BAR_TICKS_METADATA_KEY = "stragglers"
STATE_INTERVAL = 20 * SECOND


def start_state_job(
    lines: DataFrame,
    *,
    bars: str,
    archive: str,
    quarantine: str,
    checkpoint: str,
    interval: Interval = STATE_INTERVAL,
    lifetime: timedelta = BAR_TTL,
    disorder: timedelta = NO_WATERMARK_DELAY,
    feed_format: FeedFormat = MILLIS,
) -> StreamingQuery:
    """Archive a feed's ticks and upsert the full value of every minute bar that a batch updates.

    Late ticks are archived but do not update bars. Their count is logged per batch and totaled by
    ``intake.get_feed_counts``. ``disorder`` is the watermark delay for lines read out of arrival
    order. An on-time tick that is read after its bar was evicted is merged into the stored bar.
    """
    spark = lines.sparkSession
    steps = [
        _make_open_bars_step(spark, bars, disorder),
        make_archive_step(spark, archive),
        make_quarantine_step(spark, quarantine),
    ]
    aggregate_bars = partial(tumbling_bars, lifetime=lifetime, disorder=disorder)
    return start_steps(
        lines, steps, checkpoint, interval, feed_format, lifetime, aggregate_bars
    )


def _make_open_bars_step(spark: SparkSession, bars: str, disorder: timedelta) -> Step:
    """Build a step that upserts updated bars and merges in on-time ticks for evicted bars."""
    table = open_target_table(spark, bars, catalog.MINUTE_BARS).create()

    def upsert_bars(batch: FeedBatch) -> None:
        metadata = table.version().notes
        updates = batch.updates
        expired_count = 0
        arrival_clock = metadata.get(ARRIVAL_CLOCK_METADATA_KEY)
        if (
            arrival_clock is not None
            and batch.counts.tick_count
            and batch.first_arrival < arrival_clock
        ):
            is_evicted = unix_micros(
                bar_expiry(batch.lifetime)
            ) < arrival_clock - micros(disorder)
            expired_bar_ticks = batch.on_time.filter(is_evicted)
            if expired_count := expired_bar_ticks.count():
                log.warning(
                    "batch %d: %d ticks were read after their bar",
                    batch.id.number,
                    expired_count,
                )
                updates = updates.unionByName(build_feed_bars(expired_bar_ticks))
        total = metadata.get(EXPIRED_BAR_TICKS_METADATA_KEY, 0) + expired_count
        metadata = {
            ARRIVAL_CLOCK_METADATA_KEY: batch.arrival_clock(table),
            EXPIRED_BAR_TICKS_METADATA_KEY: total,
        }
        table.upsert(updates, batch.id, metadata, repeats_keys=expired_count > 0)

    return upsert_bars


def start_closed_bars_job(
    lines: DataFrame,
    *,
    bars: str,
    checkpoint: str,
    interval: Interval = STATE_INTERVAL,
    lifetime: timedelta = BAR_TTL,
    disorder: timedelta = NO_WATERMARK_DELAY,
    feed_format: FeedFormat = MILLIS,
) -> StreamingQuery:
    """Append each minute bar to a table exactly once, after it is finalized.

    Lines must be read at most ``disorder`` out of order; ``await_jobs`` reports any that aren't.
    """
    closed_bars = tumbling_bars(
        parse_lines(lines, feed_format), MINUTE, lifetime, disorder
    )
    return start_upserts(
        closed_bars, bars, catalog.CLOSED_BARS, checkpoint, interval, "append"
    )
