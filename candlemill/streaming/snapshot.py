"""A rolling snapshot of the latest minute bars, small enough for a dashboard to read in full."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, lit, timestamp_micros
from pyspark.sql.streaming import StreamingQuery

from candlemill.functions.periods import MINUTE, period_start
from candlemill.operators.bars import SNAPSHOT_TTL, build_feed_bars, filter_live_bars
from candlemill.operators.feed import MILLIS, FeedFormat, filter_valid_ticks
from candlemill.operators.merge import feed_bar_merge_aggs
from candlemill.schemas import BAR_KEY
from candlemill.sources import catalog
from candlemill.sources.published import open_target_table
from candlemill.streaming.intake import make_quarantine_step
from candlemill.streaming.runtime import DEFAULT_INTERVAL, Interval
from candlemill.streaming.steps import (
    ARRIVAL_CLOCK_METADATA_KEY,
    FeedBatch,
    Step,
    start_steps,
)

PREVIEW_ROWS = 20


def make_snapshot_step(
    spark: SparkSession,
    snapshot: str,
    lifetime: timedelta = SNAPSHOT_TTL,
    preview_rows: int = PREVIEW_ROWS,
) -> Step:
    """Build a step that overwrites the snapshot table with the live bars.

    A bar is live if it started less than ``lifetime`` before the latest arrival. Live bars are
    retained even if a batch has no ticks for them, and a failed write leaves the previous
    snapshot in place. The latest ``preview_rows`` bars are printed.
    """
    table = open_target_table(spark, snapshot, catalog.SNAPSHOT).create()

    def overwrite_snapshot(batch: FeedBatch) -> None:
        arrival_clock = batch.arrival_clock(table)
        if arrival_clock is None:
            return
        as_of = timestamp_micros(lit(arrival_clock))
        ticks = filter_valid_ticks(batch.parsed).withColumn(
            "batch_time", period_start("tx_time", MINUTE)
        )
        retained_bars = filter_live_bars(table.read(tie_breakers=True), as_of, lifetime)
        new_bars = build_feed_bars(filter_live_bars(ticks, as_of, lifetime)).select(
            retained_bars.columns
        )
        bars = (
            new_bars.union(retained_bars).groupBy(BAR_KEY).agg(*feed_bar_merge_aggs())
        )
        table.overwrite(bars, batch.id, {ARRIVAL_CLOCK_METADATA_KEY: arrival_clock})
        if preview_rows:
            table.read().orderBy(desc("batch_time"), "symbol").show(
                preview_rows, truncate=23
            )

    return overwrite_snapshot


def start_snapshot_job(
    lines: DataFrame,
    *,
    snapshot: str,
    quarantine: str,
    checkpoint: str,
    interval: Interval = DEFAULT_INTERVAL,
    lifetime: timedelta = SNAPSHOT_TTL,
    feed_format: FeedFormat = MILLIS,
    preview_rows: int = PREVIEW_ROWS,
) -> StreamingQuery:
    """Overwrite the snapshot of live minute bars after every micro-batch and print a preview."""
    spark = lines.sparkSession
    steps = [
        make_snapshot_step(spark, snapshot, lifetime, preview_rows),
        make_quarantine_step(spark, quarantine),
    ]
    return start_steps(lines, steps, checkpoint, interval, feed_format)
