"""Jobs that maintain the minute bar table. They read only the date partitions they modify."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, timestamp_micros, unix_micros

from candlemill.functions.periods import DAY
from candlemill.functions.prices import is_finite
from candlemill.operators.bars import (
    SNAPSHOT_TTL,
    build_feed_bars,
    build_timed_bars,
    filter_live_bars,
)
from candlemill.operators.merge import UNCHANGED, fold_partials, merge_bars, repair_bars
from candlemill.schemas import PARTIAL_BAR, TIMED_BAR, TRADE
from candlemill.session import run_concurrently
from candlemill.sources import catalog
from candlemill.sources.catalog import Source, read_source
from candlemill.sources.published import open_target_table
from candlemill.sources.scratch import materialize

LOG_ENTRIES_PROPERTY = "log_entries"


def merge_partial_bars(spark: SparkSession, *, log: Source, bars: str) -> DataFrame:
    """Merge the partial bars at ``log`` into the bar table, writing only the bars that change.

    Returns every affected bar with its ``action``: insert, update or unchanged.
    """
    table = open_target_table(spark, bars, catalog.MINUTE_BARS).create()
    partials_df = read_source(spark, log, PARTIAL_BAR)
    # Merged bars keep the stored tie breakers, so ties resolve in favor of the later write.
    stored_df = table.read(table.partitions_of(partials_df), tie_breakers=True)
    merged_df = materialize(
        merge_bars(fold_partials(partials_df), stored_df), "touched-bars"
    )
    table.upsert(merged_df.filter(col("action") != UNCHANGED))
    return merged_df.select(*TIMED_BAR.names, "action")


def compact_log(spark: SparkSession, *, log: str, bars: str) -> dict:
    """Merge the partial bar log and the stored bars into a single new version of the bar table.

    The merged log range is recorded in the version metadata and returned, so the log's owner knows
    how far it can be truncated. Unaffected date partitions are not rewritten.
    """
    table = open_target_table(spark, bars, catalog.MINUTE_BARS).create()
    partials_df = read_source(spark, log, PARTIAL_BAR)
    stats_df = partials_df.agg(
        F.min("batch_id").alias("first_batch_id"),
        F.max("batch_id").alias("last_batch_id"),
        count("*").alias("rows"),
    )
    days, stats = run_concurrently(
        spark, lambda: table.partitions_of(partials_df), stats_df.first
    )
    log_metadata = {"log": log, **stats.asDict()}
    stored_df = table.read(days, tie_breakers=True)
    merged_df = merge_bars(fold_partials(partials_df), stored_df, keep_untouched=True)
    table.replace_partitions(
        days, merged_df, notes={LOG_ENTRIES_PROPERTY: log_metadata}
    )
    return log_metadata


def backfill_bars(
    spark: SparkSession, *, ticks: Source, bars: str, first_day: date, last_day: date
) -> None:
    """Rebuild the bars for an inclusive range of UTC dates from ticks.

    Partitions are replaced atomically. Existing bars are deleted even if no ticks replace them.
    """
    if last_day < first_day:
        raise ValueError("the range of days is empty")
    days = [
        (first_day + n * DAY).isoformat()
        for n in range((last_day - first_day).days + 1)
    ]
    valid_df = read_source(spark, ticks, TRADE, days).filter(is_finite("price"))
    open_target_table(spark, bars, catalog.MINUTE_BARS).replace_partitions(
        days, build_timed_bars(valid_df)
    )


def repair_late_ticks(
    spark: SparkSession, *, late: str, bars: str, since: date | None = None
) -> DataFrame:
    """Merge late-arriving ticks into the streaming job's bars and return the changed bars.

    Ticks dated before ``since`` are skipped. The job is idempotent.
    """
    late_table = open_target_table(spark, late, catalog.LATE_TICKS).require()
    bar_table = open_target_table(spark, bars, catalog.MINUTE_BARS).require()
    days = late_table.partitions_between(since)
    stored_df = bar_table.read(days, tie_breakers=True)
    repaired_df = materialize(
        repair_bars(stored_df, build_feed_bars(late_table.read(days))), "repaired"
    )
    bar_table.upsert(repaired_df)
    return repaired_df.select(*TIMED_BAR.names, "late_count", "action")


def cut_snapshot(
    spark: SparkSession,
    *,
    bars: Source,
    snapshot: str,
    as_of: datetime | None = None,
    lifetime: timedelta = SNAPSHOT_TTL,
) -> DataFrame:
    """Write and return a snapshot of the bars that are within their TTL at ``as_of``.

    ``as_of`` must be timezone-aware and defaults to the start of the latest bar.
    """
    stored_df = read_source(spark, bars, TIMED_BAR)
    if as_of is None:
        latest_micros = stored_df.agg(unix_micros(F.max("batch_time"))).first()[0]
        snapshot_time = timestamp_micros(lit(latest_micros).cast("long"))
    elif as_of.tzinfo is None:
        raise ValueError("as_of needs a time zone")
    else:
        snapshot_time = lit(as_of)
    table = open_target_table(spark, snapshot, catalog.SNAPSHOT)
    table.overwrite(filter_live_bars(stored_df, snapshot_time, lifetime))
    return table.read()
