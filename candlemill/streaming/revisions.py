"""A change log of minute bars for live charts."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    lit,
    row_number,
    timestamp_micros,
    unix_micros,
)
from pyspark.sql.streaming import StreamingQuery

from candlemill.functions.periods import MINUTE, floor_time, utc_date
from candlemill.operators.bars import bar_key, sequenced_ohlc_aggs
from candlemill.operators.feed import BAR_TTL, MILLIS, FeedFormat, is_late, parse_ticks
from candlemill.operators.merge import feed_bar_merge_aggs
from candlemill.operators.series import cumulative_frame
from candlemill.schemas import BAR_KEY
from candlemill.session import cached
from candlemill.sources import catalog
from candlemill.sources.published import open_target_table
from candlemill.sources.versions import MicroBatch
from candlemill.streaming.runtime import Interval, start_foreach_batch
from candlemill.streaming.stateful import STATE_INTERVAL


def start_revision_job(
    lines: DataFrame,
    *,
    revisions: str,
    checkpoint: str,
    interval: Interval = STATE_INTERVAL,
    revise_every: timedelta = STATE_INTERVAL,
    lifetime: timedelta = BAR_TTL,
    feed_format: FeedFormat = MILLIS,
) -> StreamingQuery:
    """Append a bar snapshot to the change log for each arrival window in which the bar got a tick.

    Windows are ``revise_every`` long and based on ``received_at``, not micro-batch boundaries. If a
    batch ends mid-window, the next batch appends that revision again and readers see the later one.
    """
    changelog = open_target_table(
        lines.sparkSession, revisions, catalog.BAR_REVISIONS
    ).create()

    def append_revisions(ticks: DataFrame, batch: MicroBatch) -> None:
        interval_start = floor_time("received_at", revise_every).alias("interval_start")
        with cached(
            ticks.groupBy(*bar_key(MINUTE), interval_start).agg(*sequenced_ohlc_aggs())
        ) as partial_bars:
            days, earliest_micros = partial_bars.agg(
                collect_set(utc_date("batch_time")).cast("array<string>"),
                unix_micros(F.min("batch_time")),
            ).first()
            if days:
                is_recent = col("batch_time") >= timestamp_micros(lit(earliest_micros))
                existing_revisions = changelog.read(days, tie_breakers=True).filter(
                    is_recent
                )
                changelog.upsert(
                    compute_new_revisions(partial_bars, existing_revisions), batch
                )

    on_time_ticks = parse_ticks(lines, feed_format).filter(~is_late(lifetime))
    return start_foreach_batch(on_time_ticks, append_revisions, checkpoint, interval)


def compute_new_revisions(
    partial_bars: DataFrame, existing_revisions: DataFrame
) -> DataFrame:
    """Return the revisions added or updated by new partial bars, one per arrival window."""
    revision_key = [*BAR_KEY, "interval_start"]
    bar_window = Window.partitionBy(BAR_KEY).orderBy("interval_start")
    return (
        partial_bars.withColumn("is_new", lit(True))
        .unionByName(
            existing_revisions.select(partial_bars.columns).withColumn(
                "is_new", lit(False)
            )
        )
        .repartition(*BAR_KEY)
        .groupBy(revision_key)
        .agg(*feed_bar_merge_aggs(), F.max("is_new").alias("is_new"))
        .select(
            *revision_key,
            row_number().over(bar_window).alias("revision"),
            *feed_bar_merge_aggs(over=cumulative_frame(bar_window)),
            F.max("is_new").over(cumulative_frame(bar_window)).alias("is_new"),
        )
        .filter("is_new")
        .drop("is_new")
    )
