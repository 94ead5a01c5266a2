"""Feed ingestion into the tick archive, quarantine and late-tick tables."""

from dataclasses import asdict
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from candlemill.operators.feed import (
    BAR_TTL,
    MILLIS,
    FeedFormat,
    filter_late_ticks,
    parse_lines,
    filter_rejected_lines,
    filter_valid_ticks,
)
from candlemill.sources import catalog
from candlemill.sources.published import open_target_table
from candlemill.streaming.runtime import DEFAULT_INTERVAL, Interval, start_upserts
from candlemill.streaming.steps import FeedBatch, FeedCounts, Step, start_steps

_COUNTS_METADATA_KEY = "feed_counts"


def get_feed_counts(spark: SparkSession, archive: str) -> FeedCounts:
    """Return a tick archive's cumulative feed line counts, which stay exact across restarts."""
    metadata = open_target_table(spark, archive, catalog.TICK_ARCHIVE).version().notes
    return FeedCounts(**metadata.get(_COUNTS_METADATA_KEY, {}))


def make_archive_step(spark: SparkSession, archive: str) -> Step:
    """Create a step that appends a batch's ticks to the archive without a shuffle.

    Ticks are deduplicated on read by symbol and time, keeping the highest line number.
    """
    table = open_target_table(spark, archive, catalog.TICK_ARCHIVE).create()

    def archive_ticks(batch: FeedBatch) -> None:
        if batch.counts.line_count:
            metadata = {
                _COUNTS_METADATA_KEY: asdict(
                    get_feed_counts(spark, archive) + batch.counts
                )
            }
            table.upsert(
                filter_valid_ticks(batch.parsed), batch.id, metadata, repeats_keys=True
            )

    return archive_ticks


def make_quarantine_step(spark: SparkSession, quarantine: str) -> Step:
    """Create a step that quarantines a batch's invalid lines with their rejection reasons."""
    table = open_target_table(spark, quarantine, catalog.QUARANTINE).create()

    def quarantine_lines(batch: FeedBatch) -> None:
        if batch.counts.reject_count:
            table.upsert(filter_rejected_lines(batch.parsed), batch.id)

    return quarantine_lines


def make_late_tick_step(spark: SparkSession, late: str) -> Step:
    """Create a step that writes a batch's late ticks to a separate table."""
    table = open_target_table(spark, late, catalog.LATE_TICKS).create()

    def write_late_ticks(batch: FeedBatch) -> None:
        if batch.counts.late_count:
            table.upsert(filter_late_ticks(batch.parsed, batch.lifetime), batch.id)

    return write_late_ticks


def start_archive_job(
    lines: DataFrame,
    *,
    archive: str,
    quarantine: str,
    checkpoint: str,
    interval: Interval = DEFAULT_INTERVAL,
    lifetime: timedelta = BAR_TTL,
    feed_format: FeedFormat = MILLIS,
) -> StreamingQuery:
    """Archive a feed's ticks, deduplicating resent lines and quarantining invalid ones."""
    spark = lines.sparkSession
    steps = [make_archive_step(spark, archive), make_quarantine_step(spark, quarantine)]
    return start_steps(lines, steps, checkpoint, interval, feed_format, lifetime)


def start_late_tick_job(
    lines: DataFrame,
    *,
    late: str,
    checkpoint: str,
    interval: Interval = DEFAULT_INTERVAL,
    lifetime: timedelta = BAR_TTL,
    feed_format: FeedFormat = MILLIS,
) -> StreamingQuery:
    """Append ticks that arrived after their bar expired to a table, for a later backfill."""
    late_ticks = filter_late_ticks(parse_lines(lines, feed_format), lifetime)
    return start_upserts(late_ticks, late, catalog.LATE_TICKS, checkpoint, interval)
