"""Tests for live sources, replays and the wall-clock live service, using synthetic feed lines."""

import os
import time
from collections.abc import Callable
from datetime import UTC, datetime, timedelta
from itertools import pairwise
from pathlib import Path

import pytest
from pyspark.sql.streaming import StreamingQuery

from candlemill.functions.periods import SECOND
from candlemill.operators.feed import MILLIS
from candlemill.plans.streams import ON_TIME_BARS_SQL, live_socket_bars_job
from candlemill.schemas import FEED_LINE
from candlemill.session import session_setting
from candlemill.sources import live
from candlemill.sources.catalog import open_table
from candlemill.sources.inputs import input_path, read_input, stream_input, stream_rows
from candlemill.sources.replay import Replay
from candlemill.streaming.intake import get_feed_counts, start_archive_job
from candlemill.streaming.runtime import CATCH_UP, await_jobs, start_foreach_batch
from candlemill.streaming.service import start_live_service
from candlemill.streaming.snapshot import make_snapshot_step
from candlemill.streaming.spool import read_spool_stream, start_spool
from candlemill.streaming.steps import FeedCounts, start_steps
from tests.compare import assert_rows, assert_same_table, run_sql
from tests.rows import at, make_df, read_input_rows, format_feed_line, stored

TIMEOUT_SECONDS = 120


def collect_micro_batches(stream, checkpoint: str) -> list[list[dict]]:
    batches = []

    def collect_batch(batch_df, _) -> None:
        batches.append(batch_df.toArrow().to_pylist())

    await_jobs(start_foreach_batch(stream, collect_batch, checkpoint, CATCH_UP))
    return batches


def run_until(query: StreamingQuery, condition: Callable[[], bool]) -> None:
    deadline = time.monotonic() + TIMEOUT_SECONDS
    await_jobs(query, until=lambda: condition() or time.monotonic() > deadline)
    assert condition()


def upload(directory: str, filename: str, mtime: datetime, *lines: str) -> None:
    Path(directory).mkdir(exist_ok=True)
    Path(directory, filename).write_text("\n".join(lines))
    os.utime(Path(directory, filename), (0, mtime.timestamp()))


def spool_and_read_stream(spark, paths):
    """Spool the files currently in ``paths.wire`` and return the spool as a streaming DataFrame."""
    text_stream = live.stream_text_files(spark, paths.wire)
    await_jobs(start_spool(text_stream, paths.spool, paths.spool_progress, CATCH_UP))
    return read_spool_stream(spark, paths.spool)


def test_stream_input_raises_on_missing_path(spark, paths):
    with pytest.raises(FileNotFoundError):
        stream_input(spark, paths.nowhere, "feed_lines")


def test_stream_input_reads_partitioned_data(spark, paths):
    lines_df = make_df(spark, FEED_LINE, [(1, at("10:00"), "#ping")])
    writer = lines_df.withColumn("receiver", lines_df.line_no).write.partitionBy(
        "receiver"
    )
    writer.parquet(input_path(paths.data, "feed_lines"))
    stream = stream_input(spark, paths.data, "feed_lines")
    assert collect_micro_batches(stream, paths.checkpoint) == [
        lines_df.toArrow().to_pylist()
    ]


def test_stream_rows_does_not_skip_files_with_old_mtime(spark, feed, paths):
    stream = stream_rows(spark, FEED_LINE, str(feed.folder))
    feed.deliver(("10:00", "new"))
    collect_micro_batches(stream, paths.checkpoint)
    feed.deliver(("10:00", "restored from a backup"))
    os.utime(feed.folder / "2.parquet", (0, at("2024-01-01").timestamp()))
    assert len(collect_micro_batches(stream, paths.checkpoint)) == 1


def test_replay_emits_each_line_exactly_once_in_arrival_order(
    spark, paths, awkward_dir
):
    with Replay(read_input(spark, awkward_dir, "feed_lines"), least_parts=12) as replay:
        batches = [
            batch
            for stream in replay
            for batch in collect_micro_batches(stream, paths.checkpoint)
        ]
    arrival_times = [[row["received_at"] for row in batch] for batch in batches]
    assert len(batches) == 12
    assert all(max(earlier) < min(later) for earlier, later in pairwise(arrival_times))
    replayed = sum(batches, [])
    recorded = read_input_rows(awkward_dir, "feed_lines")
    assert {row["line_no"]: row for row in replayed} == {
        row["line_no"]: row for row in recorded
    }
    assert len(replayed) == len(recorded)


def test_replay_keeps_lines_with_same_arrival_time_in_one_batch(spark, paths):
    lines_df = make_df(
        spark, FEED_LINE, [(line_no, at("10:00"), "") for line_no in range(5)]
    )
    with Replay(lines_df, least_parts=3) as replay:
        sizes = [
            len(batch)
            for stream in replay
            for batch in collect_micro_batches(stream, paths.checkpoint)
        ]
    assert sizes == [5]


def test_spool_numbers_lines_in_order_across_input_splits(spark, paths):
    lines = [f"line {line_no}" for line_no in range(500)]
    upload(paths.wire, "z.txt", at("10:00"), *lines[:300])
    upload(paths.wire, "a.txt", at("10:01"), *lines[300:])
    with session_setting(spark, "spark.sql.files.maxPartitionBytes", 1_000):
        (rows,) = collect_micro_batches(
            spool_and_read_stream(spark, paths), paths.checkpoint
        )
    assert sorted((row["line_no"], row["raw_line"]) for row in rows) == list(
        enumerate(lines)
    )


@pytest.mark.parametrize(
    "restart", [False, True], ids=["one batch", "across a restart"]
)
def test_files_with_same_mtime_preserve_order_and_all_rejects(spark, paths, restart):
    for filename, price, archive_now in (("a.txt", 1, restart), ("b.txt", 2, True)):
        upload(
            paths.wire,
            filename,
            at("10:00:01"),
            format_feed_line("A", price, "10:00"),
            "#ping",
        )
        if archive_now:
            job_args = paths("archive", "quarantine", "checkpoint")
            await_jobs(
                start_archive_job(
                    spool_and_read_stream(spark, paths), **job_args, interval=CATCH_UP
                )
            )
    assert_rows(stored(spark, paths.archive), [("A", at("10:00"), 2.0)])
    assert_rows(stored(spark, paths.quarantine).select("line_no"), [(1,), (3,)])


def test_spool_does_not_duplicate_replayed_batch(spark, paths):
    upload(paths.wire, "a.txt", at("10:00"), "once")
    spool_and_read_stream(spark, paths)
    for commit_file in Path(paths.spool_progress, "commits").iterdir():
        commit_file.unlink()
    (rows,) = collect_micro_batches(
        spool_and_read_stream(spark, paths), paths.checkpoint
    )
    assert [row["raw_line"] for row in rows] == ["once"]


def test_kafka_records_are_numbered_in_offset_order_within_partition(spark):
    values = {(1, 0): b"b", (0, 1): "é".encode(), (0, 0): None}
    records = [(*position, at("10:00"), value) for position, value in values.items()]
    schema = "partition int, offset long, timestamp timestamp, value binary"
    lines_df = live.kafka_records_to_lines(spark.createDataFrame(records, schema))
    assert lines_df.dtypes == make_df(spark, FEED_LINE, []).dtypes
    assert [row.raw_line for row in lines_df.orderBy("line_no").collect()] == [
        None,
        "b",
        "é",
    ]


def test_live_service_populates_all_tables_until_stopped(spark, paths):
    now = datetime.now(UTC)
    lines = [
        format_feed_line("NOW", 1, now),
        format_feed_line("LATE", 2, now - timedelta(hours=1)),
        "#ping",
    ]
    upload(paths.wire, "first.txt", now, *lines)
    stream = spool_and_read_stream(spark, paths)
    query = start_live_service(
        stream, **paths("root", "checkpoint"), interval=SECOND, preview_rows=0
    )
    symbols = {
        "bars": ["NOW"],
        "snapshot": ["NOW"],
        "late": ["LATE"],
        "archive": ["NOW", "LATE"],
    }
    tables = {
        name: open_table(spark, f"{paths.root}/{name}")
        for name in [*symbols, "quarantine"]
    }
    run_until(query, lambda: all(table.version().layers for table in tables.values()))

    assert not query.isActive
    for name, expected in symbols.items():
        assert_rows(
            tables[name].read().select("symbol"), [(symbol,) for symbol in expected]
        )
    assert_rows(tables["quarantine"].read().select("raw_line"), [("#ping",)])


@pytest.mark.parametrize("plan", [live_socket_bars_job])
def test_live_service_processes_backlog_without_losing_bars(data_dir, plan, result):
    sql = f"SELECT *, batch_time > now() - INTERVAL 2 MINUTE AS is_live FROM ({ON_TIME_BARS_SQL})"
    assert_same_table(result, run_sql(data_dir, sql))


def test_heartbeats_expire_bars_while_feed_is_idle(spark, feed, paths):
    steps = [make_snapshot_step(spark, paths.snapshot, preview_rows=0)]
    feed.deliver(("10:00:01", "A", 1, "10:00:00"))
    await_jobs(start_steps(feed.stream, steps, paths.checkpoint, CATCH_UP, MILLIS))
    assert stored(spark, paths.snapshot).count() == 1

    Path(paths.silence).mkdir()
    idle_stream = live.with_heartbeats(read_spool_stream(spark, paths.silence))
    query = start_steps(idle_stream, steps, paths.idle_checkpoint, SECOND, MILLIS)
    run_until(query, lambda: not open_table(spark, paths.snapshot).version().layers)


def test_on_time_tick_is_aggregated_despite_processing_delay(spark, paths):
    now = datetime.now(UTC)
    job_args = paths("root", "checkpoint") | {"preview_rows": 0}
    for symbol, ts in (("A", now), ("B", now), ("SLOW", now - timedelta(minutes=6))):
        upload(paths.wire, f"{symbol}.txt", ts, format_feed_line(symbol, 1, ts))
        await_jobs(
            start_live_service(
                spool_and_read_stream(spark, paths), **job_args, interval=CATCH_UP
            )
        )
    assert_rows(
        stored(spark, f"{paths.root}/bars").select("symbol"),
        [("A",), ("B",), ("SLOW",)],
    )
    assert get_feed_counts(spark, f"{paths.root}/archive") == FeedCounts(3, 3, 0, 0)


def test_live_service_processes_backlog_in_multiple_stateless_batches(
    spark, feed, paths
):
    for second in range(4):
        feed.deliver((f"10:00:1{second}", "A", second, f"10:00:0{second}"))
    query = feed.run(start_live_service, **paths("root", "checkpoint"), preview_rows=0)
    assert len(query.recentProgress) == 4
    assert not query.lastProgress.stateOperators
    assert_rows(
        stored(spark, f"{paths.root}/bars").select("open", "close"), [(0.0, 3.0)]
    )
