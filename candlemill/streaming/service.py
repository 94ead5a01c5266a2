"""Long-running service that runs the bar jobs on a live feed."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from candlemill.operators.feed import BAR_TTL, MILLIS, FeedFormat
from candlemill.sources.external import child_target
from candlemill.sources.live import with_heartbeats
from candlemill.streaming.intake import (
    make_archive_step,
    make_late_tick_step,
    make_quarantine_step,
)
from candlemill.streaming.merging import make_merge_step
from candlemill.streaming.runtime import Interval
from candlemill.streaming.snapshot import PREVIEW_ROWS, make_snapshot_step
from candlemill.streaming.stateful import STATE_INTERVAL
from candlemill.streaming.steps import start_steps


def start_live_service(
    lines: DataFrame,
    *,
    root: str,
    checkpoint: str,
    interval: Interval = STATE_INTERVAL,
    lifetime: timedelta = BAR_TTL,
    feed_format: FeedFormat = MILLIS,
    preview_rows: int = PREVIEW_ROWS,
) -> StreamingQuery:
    """Start a query that maintains the output tables of a live feed using wall-clock time.

    The tables are written under ``root`` as ``bars``, ``snapshot``, ``archive``, ``late`` and
    ``quarantine``. Heartbeats expire the snapshot's bars on time even while the feed is idle.

    Each tick is merged into its bar or routed to ``late`` based on arrival time, not processing
    time. The service holds no in-memory state, so a backlog, a slow upload or a lagging partition
    causes no data loss, regardless of batch size.
    """
    spark = lines.sparkSession
    steps = [
        make_merge_step(spark, child_target(root, "bars"), late_too=False),
        make_late_tick_step(spark, child_target(root, "late")),
        make_archive_step(spark, child_target(root, "archive")),
        make_quarantine_step(spark, child_target(root, "quarantine")),
        make_snapshot_step(
            spark, child_target(root, "snapshot"), preview_rows=preview_rows
        ),
    ]
    return start_steps(
        with_heartbeats(lines), steps, checkpoint, interval, feed_format, lifetime
    )
