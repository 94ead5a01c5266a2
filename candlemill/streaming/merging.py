"""Jobs that handle out-of-order input by merging each micro-batch's bars into a table.

They are stateless and never read the target's existing data: each batch writes bars for its own
rows, and the table merges them with the stored bars.
"""

from collections.abc import Callable
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from candlemill.functions.periods import MINUTE, whole_minutes
from candlemill.operators.bars import bar_key, build_feed_bars
from candlemill.operators.feed import (
    BAR_TTL,
    MILLIS,
    FeedFormat,
    is_late,
    parse_ticks,
    filter_valid_ticks,
)
from candlemill.operators.merge import bar_merge_aggs, build_sliding_bars
from candlemill.session import cached, run_concurrently
from candlemill.sources import catalog
from candlemill.sources.published import open_target_table
from candlemill.sources.versions import MicroBatch
from candlemill.streaming.intake import make_archive_step, make_quarantine_step
from candlemill.streaming.runtime import DEFAULT_INTERVAL, Interval, start_foreach_batch
from candlemill.streaming.steps import FeedBatch, Step, start_steps


def make_merge_step(spark: SparkSession, bars: str, late_too: bool = True) -> Step:
    """Create a step that aggregates a batch's ticks into minute bars and upserts them."""
    table = open_target_table(spark, bars, catalog.MINUTE_BARS).create()

    def upsert_bars(batch: FeedBatch) -> None:
        ticks = filter_valid_ticks(batch.parsed) if late_too else batch.on_time
        if batch.counts.tick_count:
            table.upsert(build_feed_bars(ticks), batch.id)

    return upsert_bars


def start_merge_job(
    lines: DataFrame,
    *,
    bars: str,
    archive: str,
    quarantine: str,
    checkpoint: str,
    interval: Interval = DEFAULT_INTERVAL,
    feed_format: FeedFormat = MILLIS,
) -> StreamingQuery:
    """Archive a feed's ticks, including late ones, and merge their minute bars into a bar table."""
    spark = lines.sparkSession
    steps = [
        make_merge_step(spark, bars),
        make_archive_step(spark, archive),
        make_quarantine_step(spark, quarantine),
    ]
    return start_steps(lines, steps, checkpoint, interval, feed_format)


def start_counted_bars_job(
    lines: DataFrame,
    after_write: Callable[[MicroBatch], None] | None = None,
    *,
    bars: str,
    checkpoint: str,
    interval: Interval = DEFAULT_INTERVAL,
    feed_format: FeedFormat = MILLIS,
) -> StreamingQuery:
    """Maintain minute bars with tick counts that stay exact when a micro-batch is replayed.

    Unlike prices, counts are additive, so a duplicate write would inflate them. The table therefore
    commits the batch ID together with its rows and skips batches it has already committed.
    ``after_write`` is called once a batch is visible and before Spark checkpoints its progress.
    """
    table = open_target_table(lines.sparkSession, bars, catalog.COUNTED_BARS).create()

    def upsert_bars(ticks: DataFrame, batch: MicroBatch) -> None:
        table.upsert(build_feed_bars(ticks), batch)
        if after_write:
            after_write(batch)

    return start_foreach_batch(
        parse_ticks(lines, feed_format), upsert_bars, checkpoint, interval
    )


def start_sliding_bars_job(
    lines: DataFrame,
    *,
    bars: str,
    checkpoint: str,
    interval: Interval = DEFAULT_INTERVAL,
    length: timedelta = 5 * MINUTE,
    lifetime: timedelta = BAR_TTL,
    feed_format: FeedFormat = MILLIS,
) -> StreamingQuery:
    """Maintain a table of sliding-window bars with a one-minute slide, including incomplete bars.

    Late ticks are ignored. Ticks are pre-aggregated into minute bars, so bars rather than ticks
    are replicated across the overlapping windows.
    """
    window_minutes = whole_minutes(length)
    table = open_target_table(lines.sparkSession, bars, catalog.SLIDING_BARS).create()

    def upsert_bars(ticks: DataFrame, batch: MicroBatch) -> None:
        table.upsert(build_sliding_bars(build_feed_bars(ticks), window_minutes), batch)

    on_time_ticks = parse_ticks(lines, feed_format).filter(~is_late(lifetime))
    return start_foreach_batch(on_time_ticks, upsert_bars, checkpoint, interval)


def start_roll_up_job(
    partials: DataFrame,
    *,
    hours: str,
    days: str,
    checkpoint: str,
    interval: Interval = DEFAULT_INTERVAL,
) -> StreamingQuery:
    """Incrementally roll up a stream of partial minute bars into hourly and daily bars."""
    spark = partials.sparkSession
    tables = {
        period: open_target_table(spark, path, catalog.INCREMENTAL_COARSE_BARS).create()
        for period, path in (("hour", hours), ("day", days))
    }

    def roll_up(batch_df: DataFrame, batch: MicroBatch) -> None:
        with cached(batch_df):
            upserts = (
                partial(table.upsert, _merge_partial_bars(batch_df, period), batch)
                for period, table in tables.items()
            )
            run_concurrently(spark, *upserts)

    return start_foreach_batch(partials, roll_up, checkpoint, interval)


def _merge_partial_bars(partials: DataFrame, period: str) -> DataFrame:
    """Merge partial bars per period, breaking timestamp ties by ``batch_id`` and then by minute."""
    batch_id = col("batch_id")
    minute = col("minute")
    aggs = bar_merge_aggs(
        {"open_batch": batch_id, "open_minute": minute},
        {"close_batch": batch_id, "close_minute": minute},
    )
    minute_bars = partials.withColumnRenamed("batch_time", "minute")
    return minute_bars.groupBy(bar_key(period, "minute")).agg(*aggs)
