"""Jobs that create, read and compact tables of any kind."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from candlemill.sources.catalog import (
    TABLE_KINDS,
    Source,
    open_table,
    read_source,
    get_time_column,
)
from candlemill.sources.published import open_target_table, table_path


def create_table(
    spark: SparkSession, *, table: str, kind: str, adopt: str | None = None
) -> None:
    """Create a table if it does not exist, optionally from the Parquet files at ``adopt``."""
    if kind not in TABLE_KINDS:
        raise ValueError(f"unknown kind {kind!r}; choose from {sorted(TABLE_KINDS)}")
    target_table = open_target_table(spark, table, TABLE_KINDS[kind]).create()
    if adopt:
        target_table.adopt(adopt)


def read_table(
    spark: SparkSession,
    *,
    table: Source,
    symbols: list[str] | None = None,
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """Read bars or ticks for ``symbols`` from ``start`` (inclusive) to ``end`` (exclusive).

    Each filter is optional, and timestamps must be timezone-aware. Date partitions outside the
    range are pruned, and filters are pushed down so the scan can skip row groups using statistics.
    """
    if any(bound and bound.tzinfo is None for bound in (start, end)):
        raise ValueError("start and end need a time zone")
    since, until = (bound and bound.astimezone(UTC).date() for bound in (start, end))
    df = read_source(spark, table, since=since, until=until)
    if symbols is not None:
        df = df.filter(col("symbol").isin(symbols))
    if start:
        df = df.filter(get_time_column(df) >= lit(start))
    return df.filter(get_time_column(df) < lit(end)) if end else df


def compact_table(spark: SparkSession, *, table: str) -> dict[str, list[str]]:
    """Compact partitions that span multiple layers so that reads avoid a shuffle.

    Safe to run while a stream writes to the table. Returns the compacted partitions and the
    directories that the latest version no longer references. These are not deleted, since
    concurrent readers and writers may still be using them.
    """
    target_table = open_table(spark, table_path(spark, table))
    return {
        "compacted": target_table.compact(),
        "unused_folders": target_table.unused_folders(),
    }
