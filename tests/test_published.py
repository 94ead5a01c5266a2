"""Tests for publishing to external targets, reading other formats, and symbol and time lookups."""

from datetime import datetime
from pathlib import Path

import pyarrow.dataset as ds
import pytest
from pyspark.errors import StreamingQueryException

from candlemill.jobs.bar_tables import build_bar_tables
from candlemill.jobs.tables import compact_table, read_table
from candlemill.schemas import BAR, PARTIAL_BAR, TICK, TIMED_BAR
from candlemill.sources import catalog
from candlemill.sources.external import External, child_target
from candlemill.sources.published import open_target_table
from candlemill.sources.table import Table
from candlemill.streaming.merging import start_merge_job
from candlemill.streaming.publishing import start_publish_job
from tests.compare import assert_rows, assert_table_rows
from tests.rows import ManualFeed, at, bar, make_df, make_ticks_df


def test_external_identifiers_preserve_options():
    identifier = "format:orc?path=/a%26b&compression=zstd"
    assert External.parse(identifier) == External(
        "format", "orc", {"path": "/a&b", "compression": "zstd"}
    )
    assert (
        child_target(identifier, "day") == "format:orc?path=/a%26b/day&compression=zstd"
    )
    assert child_target("table:market.bars", "day") == "table:market.bars_day"
    assert External.parse("hdfs:///table:x") is None


def test_build_bar_tables_reads_orc_and_writes_plain_parquet(spark, paths):
    make_ticks_df(spark, ("A", "10:00", 1.0), ("A", "11:00", 2.0)).write.orc(
        paths.ticks
    )
    target = f"format:parquet?path={paths.bars}"
    build_bar_tables(
        spark, source=make_ticks_df(spark, ("OLD", "2020-01-01", 1.0)), target=target
    )
    build_bar_tables(
        spark, source=f"format:orc?path={paths.ticks}", target=target, mode="overwrite"
    )
    day_bars = ds.dataset(f"{paths.bars}/day").to_table()
    assert day_bars.column_names == BAR.names
    assert_table_rows(day_bars, [("A", at("00:00"), 1.0, 2.0, 1.0, 2.0)])


def test_streaming_merge_updates_catalog_table(spark, feed, paths):
    feed.deliver(("10:00:31", "A", 5, "10:00:30"))
    feed.deliver(
        ("10:00:32", "A", 8, "10:00:10"), ("10:00:32", "B", 1, "2024-04-01 10:00")
    )
    feed.run(
        start_merge_job,
        bars="table:merged",
        **paths("archive", "quarantine", "checkpoint"),
    )
    assert compact_table(spark, table="table:merged")["compacted"] == ["2024-04-02"]
    assert_rows(
        spark.sql("SELECT symbol, open, close FROM merged"),
        [("A", 8.0, 5.0), ("B", 1.0, 1.0)],
    )


def test_publish_job_is_idempotent_after_crash(spark, tmp_path, paths, crashes):
    def make_tied_bar(price: float) -> tuple:
        return bar("A", "10:05", (price,) * 4, "10:05:01", "10:05:02")

    log = ManualFeed(spark, tmp_path / "log", PARTIAL_BAR)
    targets = ["table:shown", f"format:orc?path={paths.files}"]
    job_args = {
        "bars": make_df(spark, TIMED_BAR, [make_tied_bar(5.0)]),
        "targets": targets,
        **paths("checkpoint"),
    }
    log.deliver_rows([(7, *make_tied_bar(7.0))])
    log.run(start_publish_job, **job_args)
    log.deliver_rows([(2, *make_tied_bar(2.0)), (7, *make_tied_bar(7.0))])
    crashes.after_write_shows(
        open_target_table(spark, targets[1], catalog.MINUTE_BARS).root.path
    )
    with pytest.raises(StreamingQueryException, match="planned crash"):
        log.run(start_publish_job, **job_args)
    log.run(start_publish_job, **job_args)
    merged_bar = bar("A", "10:05", (2.0, 7.0, 2.0, 7.0), "10:05:01", "10:05:02")
    for published_df in (spark.table("shown"), spark.read.orc(paths.files)):
        assert_rows(published_df.select(TIMED_BAR.names), [merged_bar])


def test_open_target_table_rejects_existing_unmanaged_data(spark, paths):
    make_ticks_df(spark, ("A", "10:00", 1.0)).write.parquet(paths.theirs)
    files_before = sorted(Path(paths.theirs).iterdir())
    with pytest.raises(FileExistsError):
        open_target_table(spark, f"format:parquet?path={paths.theirs}", catalog.TICKS)
    assert sorted(Path(paths.theirs).iterdir()) == files_before


def test_read_table_prunes_date_partitions_and_excludes_end_time(spark, paths):
    timestamps = ["2024-04-01 23:59", "00:00", "12:00", "2024-04-04 00:00"]
    ticks_df = make_ticks_df(
        spark, *((symbol, ts, 1.0) for symbol in "Aa" for ts in timestamps)
    )
    Table(spark, paths.ticks, catalog.TICKS).upsert(ticks_df.to(TICK))
    morning_df = read_table(
        spark, table=paths.ticks, symbols=["A"], start=at("00:00"), end=at("12:00")
    )
    assert_rows(morning_df.select("symbol", "tx_time"), [("A", at("00:00"))])
    assert all("2024-04-02" in file for file in morning_df.inputFiles())
    assert read_table(spark, table=paths.ticks, start=at("12:00")).count() == 4
    assert read_table(spark, table=paths.ticks, symbols=[]).isEmpty()
    with pytest.raises(ValueError, match="time zone"):
        read_table(spark, table=paths.ticks, end=datetime(2024, 4, 2))
