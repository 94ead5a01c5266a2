"""Tests for the CLI commands and their shared scratch directory."""

import json
from datetime import timedelta
from pathlib import Path
from types import SimpleNamespace

import pytest

from candlemill import cli
from candlemill.plans.bars import BATCH_BARS_SQL
from candlemill.plans.ticks import MAX_DRAWDOWN_SQL
from candlemill.schemas import BAR
from candlemill.sources import live
from candlemill.sources.exports import read_csv_export
from candlemill.sources.inputs import input_path
from candlemill.sources.scratch import (
    SHARED_FOLDER_SETTING,
    materialize,
    get_shared_folder,
)
from tests.compare import assert_matches_sql, assert_rows
from tests.rows import at, stored


@pytest.fixture
def run(spark, capsys):
    def run_command(*args: str, **options: str) -> str:
        flags = (
            f"--{name.replace('_', '-')}={value}" for name, value in options.items()
        )
        cli.main([*args, *flags], spark)
        return capsys.readouterr().out

    return run_command


def test_every_command_prints_help(capsys):
    parser = cli.build_parser()
    for command in [*cli.BATCH_JOBS, *cli.FEED_JOBS, *cli.PARTIAL_BAR_JOBS, "plan"]:
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([command, "--help"])
        assert f"candlemill {command}" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("command", "seconds"),
    [
        ("stream-merge --bars=b --archive=a", 30),
        ("stream-snapshot --snapshot=s", 30),
        ("stream-state --bars=b --archive=a", 20),
    ],
)
def test_streaming_jobs_have_default_intervals(command, seconds):
    argv = f"{command} --source=s --quarantine=q --checkpoint=c".split()
    assert cli.build_parser().parse_args(argv).interval == timedelta(seconds=seconds)


def test_builds_daily_bars_from_tick_files_and_exports_csv(
    spark, run, paths, awkward_dir
):
    run(
        "create-table",
        table=paths.ticks,
        kind="ticks",
        adopt=input_path(awkward_dir, "ticks"),
    )
    run("build-bars", source=paths.ticks, target=paths.bars)
    stdout = run("export-csv", table=f"{paths.bars}/day", folder=paths.export)
    assert json.loads(stdout) == paths.export
    daily_bars_sql = f"SELECT * EXCLUDE (granularity) FROM ({BATCH_BARS_SQL}) WHERE granularity = 'day'"
    assert_matches_sql(
        read_csv_export(spark, paths.export, BAR), awkward_dir, daily_bars_sql
    )


def test_ingests_text_files_into_tick_table(spark, run, paths):
    Path(paths.source).mkdir()
    # Synthetic lines with the same tick key, so the second overwrites the first.
    text = "A,1,2024-04-02 10:00:00.7\nA,2,2024-04-02 10:00:00.70"
    Path(paths.source, "feed.txt").write_text(text)
    path_options = paths("source", "bars", "archive", "quarantine", "checkpoint")
    run(
        "stream-merge",
        "--text",
        **path_options,
        interval="catch-up",
        feed_format="decimal",
    )
    assert_rows(stored(spark, paths.bars).select("open", "close"), [(1.0, 2.0)])
    assert json.loads(run("compact-table", table=paths.archive))["compacted"] == [
        "2024-04-02"
    ]
    assert (
        json.loads(run("settle-feed", **paths("archive", "ticks"), since="2024-04-03"))
        == 0
    )
    assert (
        json.loads(run("settle-feed", **paths("archive", "ticks"), since="2024-04-02"))
        == 1
    )
    run("read-table", table=paths.ticks, output=paths.output)
    assert_rows(
        spark.read.parquet(paths.output), [("A", at("10:00:00.700"), 2.0, None, None)]
    )


def test_socket_source_is_spooled_and_streamed(spark, run, paths, monkeypatch):
    # Stub the socket with a file of synthetic lines to avoid opening a port.
    Path(paths.wire).mkdir()
    Path(paths.wire, "sent.txt").write_text(
        "A,1,2024-04-02 10:00:00.7\nA,2,2024-04-02 10:00:00.7"
    )
    streams_by_address = {
        ("feed.example", 9999): live.stamp_arrival_time(
            spark.readStream.text(paths.wire)
        )
    }
    monkeypatch.setattr(
        live, "socket_text", lambda _, *address: streams_by_address[address]
    )
    path_options = paths("source", "archive", "quarantine", "checkpoint")
    run(
        "stream-archive",
        socket="feed.example:9999",
        **path_options,
        interval="catch-up",
    )
    assert_rows(stored(spark, paths.archive), [("A", at("10:00:00.007"), 2.0)])
    assert "|     A|" in run("read-table", "--symbols", "A", "B", table=paths.archive)


def test_live_and_batch_bars_match_after_end_of_day_jobs(spark, run, feed, paths):
    feed.deliver(("10:00:31", "A", 5, "10:00:30"), ("10:09:00", "A", 8, "10:00:10"))
    run(
        "stream-live",
        source=feed.folder,
        **paths("root", "checkpoint"),
        interval="catch-up",
    )
    live_bars_path = f"{paths.root}/bars"
    today = "2024-04-02"
    assert_rows(stored(spark, live_bars_path).select("open"), [(5.0,)])

    run("repair-bars", late=f"{paths.root}/late", bars=live_bars_path, since=today)
    run("settle-feed", archive=f"{paths.root}/archive", ticks=paths.ticks, since=today)
    run("build-bars", source=paths.ticks, target=paths.bars, mode="upsert", since=today)
    run("retire-ticks", ticks=paths.ticks, archive=paths.retired)
    run("compact-table", table=live_bars_path)
    expected_bar = ("A", at("10:00"), 8.0, 8.0, 5.0, 5.0)
    for table in (live_bars_path, f"{paths.bars}/minute"):
        assert_rows(stored(spark, table).select(BAR.names), [expected_bar])


def test_plan_writes_to_catalog_and_cleans_up_its_scratch_files(
    spark, run, awkward_dir
):
    scratch_dir = get_shared_folder(spark) / "candlemill"
    existing_df = materialize(spark.range(3), "made-before")
    entries_before = scratch_dir.names("drawdown")
    run("plan", "max_drawdown", awkward_dir, output="table:drawdowns")
    assert_matches_sql(spark.table("drawdowns"), awkward_dir, MAX_DRAWDOWN_SQL)
    assert scratch_dir.names("drawdown") == entries_before
    assert existing_df.count() == 3


def test_materialize_writes_to_configured_shared_folder(spark):
    (file,) = materialize(spark.range(1, numPartitions=1), "example").inputFiles()
    assert spark.conf.get(SHARED_FOLDER_SETTING) in file


def test_cluster_requires_shared_folder_setting():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
