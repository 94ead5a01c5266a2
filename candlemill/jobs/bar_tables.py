"""Jobs that build the minute, hour and day bar tables and keep them in sync with the ticks."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from candlemill.functions.periods import period_start
from candlemill.functions.prices import has_finite_prices
from candlemill.operators.bars import bar_key, build_bars, union_with_label, roll_up
from candlemill.operators.ticks import has_key
from candlemill.schemas import TIMED_BAR, TRADE
from candlemill.session import run_concurrently
from candlemill.sources import catalog
from candlemill.sources.catalog import Source, read_source
from candlemill.sources.external import child_target
from candlemill.sources.published import open_target_table
from candlemill.sources.scratch import materialize
from candlemill.sources.table import Table

WRITE_MODES = ("error", "overwrite", "upsert")

_BUILD_STARTED_PROPERTY = "build_begun"
_TABLE_KINDS = {
    "minute": catalog.FINE_BARS,
    "hour": catalog.COARSE_BARS,
    "day": catalog.COARSE_BARS,
}


def bar_tables(spark: SparkSession, target: str) -> dict[str, Table]:
    """Return the minute, hour and day tables under ``target``, in that order."""
    return {
        name: open_target_table(spark, child_target(target, name), kind)
        for name, kind in _TABLE_KINDS.items()
    }


def read_bar_tables(spark: SparkSession, target: str) -> DataFrame:
    """Return the union of all three tables, with a leading ``granularity`` column."""
    return union_with_label(
        {period: table.read() for period, table in bar_tables(spark, target).items()}
    )


def build_bar_tables(
    spark: SparkSession,
    *,
    source: Source,
    target: str,
    mode: str = "error",
    since: date | None = None,
) -> None:
    """Build minute, hour and day bars from the ticks at ``source`` into tables under ``target``.

    Mode ``error`` fails if the target contains bars, ``overwrite`` replaces all bars, and
    ``upsert`` replaces only the minutes present in the source and their rollups. ``since`` skips
    earlier dates, for nightly upserts. Ticks are read once: hour bars are rolled up from minute
    bars, and day bars from hour bars. An interrupted build can be rerun in any mode.
    """
    if mode not in WRITE_MODES:
        raise ValueError(f"unknown mode {mode!r}; choose from {WRITE_MODES}")
    if mode == "overwrite" and since:
        raise ValueError(
            "overwriting would drop the bars of earlier days; use mode 'upsert'"
        )
    minute_table, hour_table, day_table = (
        table.create() for table in bar_tables(spark, target).values()
    )
    # The day table is written last, so a started build with no day bars was interrupted.
    interrupted = (
        _BUILD_STARTED_PROPERTY in minute_table.version().notes
        and not day_table.version().layers
    )
    has_data = any(
        table.version().layers for table in (minute_table, hour_table, day_table)
    )
    if mode == "error" and has_data and not interrupted:
        raise FileExistsError(
            f"{target} already holds bars; use mode 'overwrite' or 'upsert'"
        )
    write = Table.upsert if mode == "upsert" else Table.overwrite
    ticks = read_source(spark, source, TRADE, since=since)
    dates = write(
        minute_table, build_bars(ticks, "minute"), notes={_BUILD_STARTED_PROPERTY: True}
    ).partitions
    hour_layer = write(hour_table, roll_up(minute_table.read(dates), "hour"))
    write(day_table, roll_up(hour_table.read_layer(hour_layer), "day"))


def refresh_bar_tables(
    spark: SparkSession, *, load: Source, ticks: Source, target: str
) -> DataFrame:
    """Incrementally rebuild and return the bars under ``target`` that are affected by a load.

    The records at ``load`` must already be in ``ticks``. A price correction can lower a bar's high,
    which a merge cannot do, so affected minute bars are rebuilt from ticks, and affected hour and
    day bars from minute bars. Only date partitions present in the load are read.
    """
    tables = {
        period: table.require() for period, table in bar_tables(spark, target).items()
    }
    load_df = read_source(spark, load, TRADE).filter(has_key())
    affected_keys_df = materialize(
        load_df.select(bar_key("minute")).distinct(), "touched-minutes"
    )
    dates = tables["minute"].partitions_of(affected_keys_df)

    def filter_affected(period: str, df: DataFrame, time_col: str) -> DataFrame:
        keys_df = affected_keys_df.select(bar_key(period, "batch_time")).toDF(
            "symbol", "touched"
        )
        keyed_df = df.withColumn("touched", period_start(time_col, period))
        return keyed_df.join(keys_df, keys_df.columns, "semi")

    def upsert_bars(period: str, bars_df: DataFrame) -> DataFrame:
        return tables[period].read_layer(tables[period].upsert(bars_df))

    ticks_df = filter_affected(
        "minute", read_source(spark, ticks, TRADE, dates), "tx_time"
    )
    minutes_df = upsert_bars("minute", build_bars(ticks_df, "minute"))
    all_minutes_df = tables["minute"].read(dates)
    hours_df, days_df = run_concurrently(
        spark,
        lambda: upsert_bars(
            "hour",
            filter_affected("hour", roll_up(all_minutes_df, "hour"), "batch_time"),
        ),
        lambda: upsert_bars(
            "day", filter_affected("day", roll_up(all_minutes_df, "day"), "batch_time")
        ),
    )
    return union_with_label({"minute": minutes_df, "hour": hours_df, "day": days_df})


def roll_up_stored_bars(
    spark: SparkSession, *, source: Source, target: str
) -> DataFrame:
    """Roll up minute bars into hour and day tables under ``target`` and return their rows.

    Minute bars with a null or non-finite price are excluded; ``minute_bars`` counts the rest.
    """
    targets = (child_target(target, period) for period in ("hour", "day"))
    hour_table, day_table = (
        open_target_table(spark, child, catalog.ROLLED_UP_BARS) for child in targets
    )
    minutes_df = read_source(spark, source, TIMED_BAR).filter(has_finite_prices())
    hour_table.overwrite(roll_up(minutes_df, "hour", count("*").alias("minute_bars")))
    day_table.overwrite(
        roll_up(hour_table.read(), "day", F.sum("minute_bars").alias("minute_bars"))
    )
    return union_with_label({"hour": hour_table.read(), "day": day_table.read()})
