"""Jobs that load the tick table and enforce its retention policy."""

import logging
import time
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit, struct, when

from candlemill.functions.periods import DAY, utc_date
from candlemill.operators.bars import build_timed_bars
from candlemill.operators.merge import change_action
from candlemill.operators.ticks import collect_tick_dates, has_key, deduplicate_ticks
from candlemill.schemas import TICK, TICK_KEY, TICK_LOAD, TRADE
from candlemill.session import run_concurrently
from candlemill.sources import catalog
from candlemill.sources.catalog import Source, read_source
from candlemill.sources.published import open_target_table
from candlemill.sources.table import Table

log = logging.getLogger(__name__)

_RETIREMENTS_PROPERTY = "retirements"
_LAST_RETIREMENT_PROPERTY = "last_retirement"
_RETENTION_CUTOFF_PROPERTY = "retired_before"


@dataclass(frozen=True)
class LoadReport:
    """Record counts and throughput of a bulk load, excluding superseded and retried records."""

    records_written: int
    records_rejected: int
    seconds: float
    records_per_second: float


def preview_load(spark: SparkSession, *, source: Source, ticks: Source) -> DataFrame:
    """Dry-run a load of the records at ``source`` into the tick table.

    Returns each loaded key with its ``stored_price``, new ``price`` and ``action``: insert,
    update or unchanged.
    """
    load_df = read_source(spark, source, TICK_LOAD)
    stored_df = read_source(
        spark, ticks, TRADE, collect_tick_dates(load_df.filter(has_key()))
    )
    before_df = stored_df.select(*TICK_KEY, struct("price").alias("before"))
    action = change_action(col("before"), struct("price"))
    return (
        deduplicate_ticks(load_df, "load_seq")
        .join(before_df, TICK_KEY, "left")
        .select(*TICK_KEY, col("before.price").alias("stored_price"), "price", action)
    )


def load_ticks(
    spark: SparkSession, *, source: Source, target: str, rejects: str
) -> LoadReport:
    """Upsert the load records at ``source`` into the tick table, creating it if it is missing.

    For each symbol and timestamp, the record with the highest ``load_seq`` sets the price; existing
    ticks keep their other columns. Records are written to ``rejects`` instead if their ``key`` is
    incomplete or their date is ``retired``, since new ticks cannot be deduplicated against those
    already aggregated into bars. The load is atomic and idempotent.
    """
    start_time = time.perf_counter()
    table = open_target_table(spark, target, catalog.TICKS).create()
    load_df = read_source(spark, source, TICK_LOAD)
    cutoff = _get_retention_cutoff(table)
    is_retired = utc_date("tx_time") < lit(cutoff) if cutoff else lit(False)
    flagged_df = load_df.withColumn(
        "reason", when(~has_key(), "key").when(is_retired, "retired")
    )
    valid_df = deduplicate_ticks(load_df.filter(~is_retired), "load_seq").to(TICK)
    rejected_df = flagged_df.filter(isnotnull("reason")).distinct()
    written, rejected = run_concurrently(
        spark,
        lambda: _upsert_and_count(table, valid_df),
        lambda: _upsert_and_count(
            open_target_table(spark, rejects, catalog.REJECTED_LOADS), rejected_df
        ),
    )
    seconds = time.perf_counter() - start_time
    report = LoadReport(
        written, rejected, round(seconds, 3), round(written / seconds, 1)
    )
    log.info("loaded ticks into %s: %s", target, report)
    return report


def settle_archive(
    spark: SparkSession, *, archive: str, ticks: str, since: date | None = None
) -> int:
    """Upsert ticks archived by the streaming jobs into the tick table and return the row count.

    The feed price takes precedence; existing ticks keep their other columns. Dates before ``since``
    or the retention cutoff are skipped and remain in the archive. The job is idempotent.
    """
    archive_table = open_target_table(spark, archive, catalog.TICK_ARCHIVE).require()
    table = open_target_table(spark, ticks, catalog.TICKS)
    first_day = max(filter(None, (since, _get_retention_cutoff(table))), default=None)
    return _upsert_and_count(
        table, archive_table.read(archive_table.partitions_between(first_day)).to(TICK)
    )


def retire_ticks(
    spark: SparkSession, *, ticks: str, archive: str, keep_days: int = 30
) -> list[str]:
    """Downsample expired ticks to minute bars at ``archive`` and drop them from the tick table.

    Retains the latest day and the ``keep_days`` before it. The retention cutoff is recorded in the
    table metadata so later upserts cannot reinsert aggregated ticks. Returns the retired dates.
    """
    tick_table = open_target_table(spark, ticks, catalog.TICKS).require()
    bar_table = open_target_table(spark, archive, catalog.COUNTED_BARS).create()
    tick_version = tick_table.version()
    run_number = tick_version.notes.get(_RETIREMENTS_PROPERTY, 0) + 1
    current_run = {"ticks": tick_table.root.absolute(), "retirement": run_number}

    # Bars are committed before their ticks are dropped. If a run failed between the two steps,
    # roll back its bars first to avoid double-counting the ticks.
    last_retirement = bar_table.version().notes.get(_LAST_RETIREMENT_PROPERTY)
    if last_retirement and last_retirement["run"] == current_run:
        bar_table.roll_back(last_retirement["from_version"])

    days = [date.fromisoformat(partition) for partition in tick_version.partitions]
    expired_days = [
        day.isoformat() for day in days if days[-1] - day > timedelta(days=keep_days)
    ]
    if expired_days:
        run_metadata = {"run": current_run, "from_version": bar_table.version().number}
        bars_df = build_timed_bars(tick_table.read(expired_days))
        bar_table.upsert(bars_df, notes={_LAST_RETIREMENT_PROPERTY: run_metadata})
        cutoff = max(
            date.fromisoformat(expired_days[-1]) + DAY,
            _get_retention_cutoff(tick_table) or date.min,
        )
        properties = {
            _RETIREMENTS_PROPERTY: run_number,
            _RETENTION_CUTOFF_PROPERTY: cutoff.isoformat(),
        }
        tick_table.replace_partitions(expired_days, None, notes=properties)
    log.info("retired %d days of %s", len(expired_days), ticks)
    return expired_days


def _get_retention_cutoff(ticks: Table) -> date | None:
    """Return the day after the last retired date, or None if nothing has been retired."""
    cutoff = ticks.version().notes.get(_RETENTION_CUTOFF_PROPERTY)
    return date.fromisoformat(cutoff) if cutoff else None


def _upsert_and_count(table: Table, df: DataFrame) -> int:
    return table.read_layer(table.upsert(df)).count()
