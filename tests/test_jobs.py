"""Tests for the tables that batch jobs write, including crash recovery and idempotent reruns."""

from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from candlemill.jobs import bar_store, bar_tables, screening, text_files, tick_store
from candlemill.plans.bars import BATCH_BARS_SQL
from candlemill.plans.feed import QUARANTINED_LINES_SQL, TICK_LINES_SQL
from candlemill.plans.stored_bars import COMPACTED_BARS_SQL
from candlemill.plans.ticks import LOADED_TICKS_SQL, RETIRED_BARS_SQL
from candlemill.schemas import BAR_CSV_LINE, TICK, TICK_LOAD, TIMED_BAR
from candlemill.sources import catalog
from candlemill.sources.catalog import open_table
from candlemill.sources.inputs import input_path
from candlemill.sources.table import Table
from tests.compare import assert_matches_sql, assert_rows, assert_same_rows, run_sql
from tests.crashes import InjectedCrash
from tests.rows import NAN, at, bar, make_df, read_input_rows, stored, make_ticks_df


@pytest.fixture
def tick_table(spark, paths, awkward_dir) -> str:
    Table(spark, paths.ticks, catalog.TICKS).adopt(input_path(awkward_dir, "ticks"))
    return paths.ticks


@pytest.fixture
def bar_table(spark, paths, awkward_dir) -> str:
    Table(spark, paths.bars, catalog.MINUTE_BARS).adopt(
        input_path(awkward_dir, "stored_bars")
    )
    return paths.bars


def test_build_bar_tables_rejects_non_empty_target_unless_overwriting(
    spark, paths, awkward_dir
):
    stale_df = make_ticks_df(spark, ("GONE", "2020-01-01", 1.0))
    bar_tables.build_bar_tables(spark, source=stale_df, target=paths.bars)
    job_args = {"source": input_path(awkward_dir, "ticks"), "target": paths.bars}
    with pytest.raises(FileExistsError):
        bar_tables.build_bar_tables(spark, **job_args)
    with pytest.raises(ValueError, match="unknown mode"):
        bar_tables.build_bar_tables(spark, **job_args, mode="append")
    with pytest.raises(ValueError, match="earlier days"):
        bar_tables.build_bar_tables(
            spark, **job_args, mode="overwrite", since=date(2024, 4, 2)
        )
    assert bar_tables.read_bar_tables(spark, paths.bars).count() == 3
    bar_tables.build_bar_tables(spark, **job_args, mode="overwrite")
    assert_matches_sql(
        bar_tables.read_bar_tables(spark, paths.bars), awkward_dir, BATCH_BARS_SQL
    )


@pytest.mark.parametrize("dies_at", ["hour", "day"])
def test_interrupted_build_can_be_retried_in_default_mode(
    spark, paths, crashes, dies_at
):
    job_args = {
        "source": make_ticks_df(spark, ("A", "10:00", 1.0)),
        "target": paths.bars,
    }
    bar_tables.bar_tables(spark, paths.bars)[dies_at].create()
    crashes.before_write_shows(f"{paths.bars}/{dies_at}")
    with pytest.raises(InjectedCrash):
        bar_tables.build_bar_tables(spark, **job_args)
    bar_tables.build_bar_tables(spark, **job_args)
    assert bar_tables.read_bar_tables(spark, paths.bars).count() == 3


def test_upserted_minute_bars_roll_up_into_hour_and_day_bars(spark, paths):
    initial_df = make_ticks_df(
        spark, ("A", "2024-04-01 10:00", 9.0), ("A", "10:00", 5.0)
    )
    updates_df = make_ticks_df(
        spark, ("A", "2024-04-01 10:00", 1.0), ("A", "10:30", 7.0)
    )
    bar_tables.build_bar_tables(spark, source=initial_df, target=paths.bars)
    upsert_args = {"mode": "upsert", "since": date(2024, 4, 2)}
    bar_tables.build_bar_tables(
        spark, source=updates_df, target=paths.bars, **upsert_args
    )
    for period, start in (("hour", "10:00"), ("day", "00:00")):
        assert_rows(
            stored(spark, f"{paths.bars}/{period}"),
            [
                ("A", at(f"2024-04-01 {start}"), *[9.0] * 4),
                ("A", at(start), 5.0, 7.0, 5.0, 7.0),
            ],
        )


def test_load_ticks_is_idempotent_after_crash(
    spark, paths, awkward_dir, tick_table, crashes
):
    source = input_path(awkward_dir, "tick_loads")
    job_args = {"source": source, "target": tick_table, "rejects": paths.rejects}
    crashes.after_write_shows(tick_table)
    with pytest.raises(InjectedCrash):
        tick_store.load_ticks(spark, **job_args)
    report = tick_store.load_ticks(spark, **job_args)
    assert_matches_sql(stored(spark, tick_table), awkward_dir, LOADED_TICKS_SQL)

    records = read_input_rows(awkward_dir, "tick_loads")
    valid_rows = [
        record for record in records if record["symbol"] and record["tx_time"]
    ]
    rejected_seqs = {row["load_seq"] for row in records} - {
        row["load_seq"] for row in valid_rows
    }
    assert_rows(
        stored(spark, paths.rejects).select("load_seq"),
        [(seq,) for seq in rejected_seqs],
    )
    assert report.records_written == len(
        {(row["symbol"], row["tx_time"]) for row in valid_rows}
    )
    assert report.records_rejected == len(rejected_seqs)
    assert report.records_per_second > 0


def test_jobs_raise_on_missing_table_path(spark, paths):
    Table(spark, paths.late, catalog.LATE_TICKS).create()
    ticks_df = make_ticks_df(spark, ("A", "10:00", 1.0))
    args_by_job = {
        tick_store.retire_ticks: {"ticks": paths.typo, "archive": paths.archive},
        tick_store.settle_archive: {"archive": paths.typo, "ticks": paths.ticks},
        bar_store.repair_late_ticks: {"late": paths.late, "bars": paths.typo},
        bar_tables.refresh_bar_tables: {
            "load": ticks_df,
            "ticks": ticks_df,
            "target": paths.typo,
        },
    }
    for job, job_args in args_by_job.items():
        with pytest.raises(FileNotFoundError, match="typo"):
            job(spark, **job_args)


def test_load_ticks_creates_missing_table(spark, paths):
    load_df = make_df(
        spark, TICK_LOAD, [(2, "A", NAN, at("10:00")), (1, "A", 1.0, at("10:00"))]
    )
    tick_store.load_ticks(spark, source=load_df, **paths("target", "rejects"))
    assert_rows(stored(spark, paths.target), [("A", at("10:00"), NAN, None, None)])


def test_incremental_refresh_matches_full_rebuild(
    spark, paths, awkward_dir, tick_table, crashes
):
    load_path = input_path(awkward_dir, "tick_loads")
    bar_tables.build_bar_tables(spark, source=tick_table, target=paths.refreshed)
    tick_store.load_ticks(
        spark, source=load_path, target=tick_table, rejects=paths.rejects
    )
    job_args = {"load": load_path, "ticks": tick_table, "target": paths.refreshed}
    crashes.before_write_shows(f"{paths.refreshed}/day")
    with pytest.raises(InjectedCrash):
        bar_tables.refresh_bar_tables(spark, **job_args)
    bar_tables.refresh_bar_tables(spark, **job_args)
    bar_tables.build_bar_tables(spark, source=tick_table, target=paths.rebuilt)
    assert_same_rows(
        bar_tables.read_bar_tables(spark, paths.refreshed),
        bar_tables.read_bar_tables(spark, paths.rebuilt),
    )


def test_retire_ticks_recovers_from_crash_between_writes_without_loss_or_duplicates(
    spark, paths, awkward_dir, tick_table, crashes
):
    job_args = {"ticks": tick_table, "archive": paths.archive}
    initial_count = stored(spark, tick_table).count()
    crashes.before_write_shows(tick_table)
    with pytest.raises(InjectedCrash):
        tick_store.retire_ticks(spark, **job_args)
    assert stored(spark, tick_table).count() == initial_count

    assert tick_store.retire_ticks(spark, **job_args)
    assert tick_store.retire_ticks(spark, **job_args) == []
    assert_matches_sql(stored(spark, paths.archive), awkward_dir, RETIRED_BARS_SQL)
    retired_count = stored(spark, paths.archive).agg(F.sum("tick_count")).first()[0]
    assert retired_count + stored(spark, tick_table).count() == initial_count


def test_late_ticks_for_retired_day_merge_into_archived_bars(spark, paths):
    table = Table(spark, paths.ticks, catalog.TICKS)
    for ts, price in (("2024-01-02 10:00:30", 5.0), ("2024-01-02 10:00:10", 8.0)):
        table.upsert(
            make_ticks_df(spark, ("A", ts, price), ("A", "10:00", 1.0)).to(TICK)
        )
        assert tick_store.retire_ticks(spark, **paths("ticks", "archive")) == [
            "2024-01-02"
        ]
    bars_df = stored(spark, paths.archive).select("open", "close", "tick_count")
    assert_rows(bars_df, [(8.0, 5.0, 2)])


def test_retired_tick_is_not_reingested_by_load_or_settle(spark, paths):
    old_ts = at("2024-01-02 10:00")
    new_ts = at("10:00")
    load_df = make_df(spark, TICK_LOAD, [(1, "A", 5.0, old_ts), (2, "A", 1.0, new_ts)])
    Table(spark, paths.feed, catalog.TICK_ARCHIVE).upsert(load_df)
    for _ in range(2):
        tick_store.load_ticks(
            spark, source=load_df, target=paths.ticks, rejects=paths.rejects
        )
        tick_store.settle_archive(spark, archive=paths.feed, ticks=paths.ticks)
        tick_store.retire_ticks(spark, **paths("ticks", "archive"))
    assert_rows(
        stored(spark, paths.archive).select("batch_time", "tick_count"), [(old_ts, 1)]
    )
    assert_rows(stored(spark, paths.rejects), [(1, "A", 5.0, old_ts, "retired")])


def test_merge_partial_bars_is_idempotent(spark, awkward_dir, bar_table):
    job_args = {"log": input_path(awkward_dir, "partial_bars"), "bars": bar_table}
    bar_store.merge_partial_bars(spark, **job_args)
    rerun_df = bar_store.merge_partial_bars(spark, **job_args)
    assert_rows(rerun_df.select("action").distinct(), [("unchanged",)])
    assert_matches_sql(stored(spark, bar_table), awkward_dir, COMPACTED_BARS_SQL)


def test_compact_log_is_atomic_and_idempotent(spark, awkward_dir, bar_table, crashes):
    job_args = {"log": input_path(awkward_dir, "partial_bars"), "bars": bar_table}
    crashes.before_write_shows(bar_table)
    with pytest.raises(InjectedCrash):
        bar_store.compact_log(spark, **job_args)
    assert_matches_sql(stored(spark, bar_table), awkward_dir, "FROM stored_bars")

    bar_store.compact_log(spark, **job_args)
    bar_store.compact_log(spark, **job_args)
    assert_matches_sql(stored(spark, bar_table), awkward_dir, COMPACTED_BARS_SQL)
    ids = [row["batch_id"] for row in read_input_rows(awkward_dir, "partial_bars")]
    log_stats = {
        "first_batch_id": min(ids),
        "last_batch_id": max(ids),
        "rows": len(ids),
    }
    properties = open_table(spark, bar_table).version().notes
    assert properties[bar_store.LOG_ENTRIES_PROPERTY] == {
        "log": job_args["log"],
        **log_stats,
    }


def test_backfill_fully_overwrites_only_requested_days(spark, paths, crashes):
    old_bars = [
        bar("OLD", f"2024-04-0{day} 23:59", (1.0,) * 4, None, None)
        for day in (1, 2, 3, 4)
    ]
    Table(spark, paths.bars, catalog.MINUTE_BARS).upsert(
        make_df(spark, TIMED_BAR, old_bars)
    )
    ticks_df = make_ticks_df(
        spark, ("A", "00:00", 2.0), ("A", "00:00:01", NAN), ("A", "2024-04-04", 3.0)
    )
    job_args = {"ticks": ticks_df, "bars": paths.bars, "first_day": date(2024, 4, 2)}
    crashes.after_write_shows(paths.bars)
    with pytest.raises(InjectedCrash):
        bar_store.backfill_bars(spark, **job_args, last_day=date(2024, 4, 3))
    bar_store.backfill_bars(spark, **job_args, last_day=date(2024, 4, 3))
    rebuilt_bar = bar("A", "00:00", (2.0,) * 4, "00:00", "00:00")
    assert_rows(stored(spark, paths.bars), [old_bars[0], rebuilt_bar, old_bars[3]])
    with pytest.raises(ValueError, match="empty"):
        bar_store.backfill_bars(spark, **job_args, last_day=date(2024, 4, 1))


def test_snapshot_accepts_only_timezone_aware_as_of(spark, paths):
    rows = [
        bar("A", minute, (1.0,) * 4, None, None)
        for minute in ("10:03", "10:04", "10:09")
    ]
    job_args = {"bars": make_df(spark, TIMED_BAR, rows), "snapshot": paths.snapshot}
    assert_rows(bar_store.cut_snapshot(spark, **job_args, as_of=at("10:05")), rows[1:])
    bar_store.cut_snapshot(spark, **job_args)
    assert_rows(stored(spark, paths.snapshot), rows[2:])
    with pytest.raises(ValueError, match="time zone"):
        bar_store.cut_snapshot(spark, **job_args, as_of=datetime(2024, 4, 2, 10, 5))


def test_quarantine_lines_is_idempotent_and_counts_by_reason(spark, paths, awkward_dir):
    job_args = {
        "lines": input_path(awkward_dir, "feed_lines"),
        "quarantine": paths.quarantine,
    }
    screening.quarantine_lines(spark, **job_args)
    counts = screening.quarantine_lines(spark, **job_args)
    assert_matches_sql(
        stored(spark, paths.quarantine), awkward_dir, QUARANTINED_LINES_SQL
    )
    assert counts == dict(
        stored(spark, paths.quarantine).groupBy("reason").count().collect()
    )
    assert list(counts) == ["field_count", "price", "symbol", "time"]


def test_spikes_are_quarantined_with_reference_price(spark, paths):
    prices = {"10:58": 10.0, "10:59": 11.0, "11:00": 110.0, "12:00": 10.5}
    ticks_df = make_ticks_df(spark, *(("A", ts, price) for ts, price in prices.items()))
    bars_df = screening.despike_ticks(spark, ticks=ticks_df, spikes=paths.spikes)
    assert_rows(stored(spark, paths.spikes), [("A", at("11:00"), 110.0, 10.75)])
    assert_rows(
        bars_df.filter("spike_count > 0"), [("A", at("11:00"), *[None] * 4, 0, 1)]
    )


def test_feed_text_is_written_in_time_order(spark, paths, awkward_dir):
    ticks_path = input_path(awkward_dir, "ticks")
    report = text_files.export_feed_text(spark, ticks=ticks_path, folder=paths.folder)
    expected = run_sql(awkward_dir, TICK_LINES_SQL)["raw_line"].to_pylist()
    files = [
        file.read_text().splitlines() for file in Path(report["path"]).glob("part-*")
    ]
    assert sorted(line for lines in files for line in lines) == sorted(expected)
    assert report["ticks_left_out"] == len(read_input_rows(awkward_dir, "ticks")) - len(
        expected
    )
    for lines in files:
        timestamp_parts = (line.split(",")[2].split(".") for line in lines)
        timestamps = [(second, int(millis)) for second, millis in timestamp_parts]
        assert timestamps == sorted(timestamps)


def test_restore_bars_skips_headers_and_records_reject_reasons(spark, paths):
    minute = "2024-04-02 10:00:00.000+0000"
    # Synthetic CSV lines; those with a reject reason are intentionally malformed.
    reason_by_line = {
        f"A,{minute},1,1,1,1,,": None,
        ",".join(TIMED_BAR.names): None,
        f'"A",{minute},2,,"2",2e0,,{minute}': None,
        f'A"B,{minute},1,1,1,1,,': "format",
        f"A,{minute},1,1,1,1,": "format",
        None: "format",
        f'"",{minute},1,1,1,1,,': "key",
        f"A,{minute},1,NaN,1,1,,": "price",
        "A,2024-02-30 10:00:00.000+0000,1,1,1,1,,": "time",
    }
    lines_df = make_df(spark, BAR_CSV_LINE, list(enumerate(reason_by_line)))
    restored_df = text_files.restore_bars(
        spark, lines=lines_df, **paths("bars", "rejects")
    )
    assert_rows(restored_df, [bar("A", "10:00", (2.0, None, 2.0, 2.0), None, "10:00")])
    expected_rejects = [
        (n, *entry) for n, entry in enumerate(reason_by_line.items()) if entry[1]
    ]
    assert_rows(stored(spark, paths.rejects), expected_rejects)
