"""Multi-step feed jobs: each micro-batch is parsed once and passed to all steps concurrently.

Each step writes to one table and uses the batch id as an idempotency key. If a job fails partway
through a batch, the replay completes the remaining steps without repeating committed writes.
"""

import logging
from collections.abc import Callable, Sequence
from dataclasses import astuple, dataclass
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, struct, unix_micros, when
from pyspark.sql.streaming import StreamingQuery

from candlemill.operators.feed import (
    BAR_TTL,
    FeedFormat,
    is_late,
    line_count_aggs,
    parse_lines,
)
from candlemill.session import cached, run_concurrently
from candlemill.sources.table import Table
from candlemill.sources.versions import MicroBatch
from candlemill.streaming.runtime import Interval, start_foreach_batch

log = logging.getLogger(__name__)

ARRIVAL_CLOCK_METADATA_KEY = "arrival_clock"


@dataclass(frozen=True)
class FeedCounts:
    """Counts of received lines, valid ticks, rejected lines and late ticks."""

    line_count: int = 0
    tick_count: int = 0
    reject_count: int = 0
    late_count: int = 0

    def __add__(self, other: "FeedCounts") -> "FeedCounts":
        return FeedCounts(*map(sum, zip(astuple(self), astuple(other))))


@dataclass(frozen=True)
class FeedBatch:
    """One micro-batch of a feed, parsed and cached."""

    id: MicroBatch
    parsed: DataFrame
    lifetime: timedelta
    """How long after the start of its minute a tick may arrive without counting as late."""
    counts: FeedCounts
    first_arrival: int | None
    last_arrival: int | None
    """Both arrival times are in microseconds since the epoch, or None if the batch is empty."""
    updates: DataFrame | None
    """Rows updated in this batch by the job's stateful aggregation, or None if it has none."""

    @property
    def on_time(self) -> DataFrame:
        """The ticks that arrived on time."""
        return self.parsed.filter(~is_late(self.lifetime))

    def arrival_clock(self, table: Table) -> int | None:
        """Return the latest arrival in this batch or the table's ``ARRIVAL_CLOCK_METADATA_KEY``."""
        timestamps = (
            table.version().notes.get(ARRIVAL_CLOCK_METADATA_KEY),
            self.last_arrival,
        )
        return max((ts for ts in timestamps if ts is not None), default=None)


Step = Callable[[FeedBatch], None]


def start_steps(
    lines: DataFrame,
    steps: Sequence[Step],
    checkpoint: str,
    interval: Interval,
    feed_format: FeedFormat,
    lifetime: timedelta = BAR_TTL,
    aggregate: Callable[[DataFrame], DataFrame] | None = None,
) -> StreamingQuery:
    """Run ``steps`` on every micro-batch of feed lines, and log each batch's counts.

    ``aggregate`` builds a stateful aggregation of the parsed stream. It runs in the same query, so
    the steps receive its updates together with exactly the lines that it has just processed.
    """
    arrival_bounds = (unix_micros(agg_fn("received_at")) for agg_fn in (F.min, F.max))
    summary_aggs = [*arrival_bounds, *line_count_aggs(lifetime)]

    def process_batch(batch_df: DataFrame, batch_id: MicroBatch) -> None:
        with cached(batch_df):
            first_arrival, last_arrival, *counts = batch_df.agg(*summary_aggs).first()
            parsed, updates = batch_df, None
            if aggregate:
                parsed = batch_df.filter(isnull("update")).drop("update")
                updates = batch_df.filter(isnotnull("update")).select("update.*")
            batch = FeedBatch(
                batch_id,
                parsed,
                lifetime,
                FeedCounts(*counts),
                first_arrival,
                last_arrival,
                updates,
            )
            log.info("batch %d: %s", batch_id.number, batch.counts)
            run_concurrently(
                lines.sparkSession, *(partial(step, batch) for step in steps)
            )

    # Keep the raw text only for invalid lines; otherwise it would take up most of the cache.
    raw_line_if_invalid = when(isnull("tx_time"), col("raw_line"))
    stream = parse_lines(lines, feed_format).withColumn("raw_line", raw_line_if_invalid)
    if aggregate:
        update_stream = aggregate(stream).select(struct("*").alias("update"))
        stream = stream.unionByName(update_stream, allowMissingColumns=True)
    return start_foreach_batch(
        stream, process_batch, checkpoint, interval, "update" if aggregate else "append"
    )
