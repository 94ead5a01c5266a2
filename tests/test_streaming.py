"""Tests for streaming jobs across micro-batches, restarts and crashes, using synthetic feeds."""

from collections.abc import Callable

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import StreamingQuery

from candlemill.functions.periods import MINUTE
from candlemill.jobs.bar_store import repair_late_ticks
from candlemill.plans.streams import COUNTED_FEED_BARS_SQL
from candlemill.schemas import PARTIAL_BAR, PRICE_COLUMNS, TIMED_BAR
from candlemill.sources import catalog
from candlemill.sources.catalog import open_table
from candlemill.sources.inputs import read_input
from candlemill.sources.table import Table
from candlemill.streaming import (
    bursts,
    intake,
    merging,
    metrics,
    quotes,
    revisions,
    stateful,
)
from candlemill.streaming.drill import run_recovery_drill
from candlemill.streaming.runtime import CATCH_UP, await_jobs
from candlemill.streaming.snapshot import start_snapshot_job
from candlemill.streaming.steps import FeedCounts
from tests.compare import assert_matches_sql, assert_rows
from tests.rows import ManualFeed, at, bar, make_df, stored, make_ticks_df


def run_expecting_crash(feed: ManualFeed, start: Callable, **options) -> None:
    with pytest.raises(StreamingQueryException, match="planned crash"):
        feed.run(start, **options)


def count_state_rows(query: StreamingQuery) -> int:
    return query.lastProgress.stateOperators[0].numRowsTotal


def test_merge_job_merges_arbitrarily_late_ticks_into_stored_bars(
    spark, feed, paths, crashes
):
    inactive_bar = bar("QUIET", "10:00", (1.0, None, 1.0, 1.0), None, None)
    existing_bar = bar("A", "10:00", (4.0, 9.0, 4.0, 6.0), "10:00:10", "10:00:50")
    Table(spark, paths.bars, catalog.MINUTE_BARS).upsert(
        make_df(spark, TIMED_BAR, [inactive_bar, existing_bar])
    )
    options = paths("bars", "archive", "quarantine", "checkpoint")
    feed.deliver(("10:00:11", "A", 5, "10:00:10"))
    feed.deliver(("10:00:12", "#ping"))
    feed.deliver()
    feed.run(merging.start_merge_job, **options)

    feed.deliver(
        ("2024-04-09 10:00", "A", 3, "10:00:10"), ("2024-04-09 10:00", "A,12f,never")
    )
    crashes.before_write_shows(paths.bars)
    run_expecting_crash(feed, merging.start_merge_job, **options)
    feed.run(merging.start_merge_job, **options)

    merged_bar = bar("A", "10:00", (5.0, 9.0, 3.0, 6.0), "10:00:10", "10:00:50")
    assert_rows(stored(spark, paths.bars), [inactive_bar, merged_bar])
    assert_rows(stored(spark, paths.archive), [("A", at("10:00:10"), 3.0)])
    rejected_df = stored(spark, paths.quarantine).select("raw_line", "reason")
    assert_rows(rejected_df, [("#ping", "field_count"), ("A,12f,never", "price")])
    assert intake.get_feed_counts(spark, paths.archive) == FeedCounts(4, 2, 2, 1)


def test_archive_deduplicates_by_line_number_not_arrival_time(spark, feed, paths):
    feed.deliver_rows([(9, at("10:00:01"), "A,2,2024-04-02 10:00:00.7")])
    feed.deliver_rows([(3, at("11:00:00"), "A,1,2024-04-02 10:00:00.007")])
    feed.run(intake.start_archive_job, **paths("archive", "quarantine", "checkpoint"))
    assert_rows(stored(spark, paths.archive), [("A", at("10:00:00.007"), 2.0)])


def test_snapshot_retains_inactive_bars_until_expiry(
    spark, feed, paths, crashes, capsys
):
    options = paths("snapshot", "quarantine", "checkpoint")
    feed.deliver(
        ("10:00:31", "QUIET", 1, "10:00:30"), ("10:01:31", "BUSY", 5, "10:01:30")
    )
    feed.deliver(("10:01:59.999", "BUSY", 8, "10:01:10"))
    feed.run(start_snapshot_job, **options)
    inactive_bar = bar("QUIET", "10:00", (1.0,) * 4, "10:00:30", "10:00:30")
    active_bar = bar("BUSY", "10:01", (8.0, 8.0, 5.0, 5.0), "10:01:10", "10:01:30")
    assert capsys.readouterr().out.count("QUIET") == 2

    feed.deliver(("10:02:00", "#ping"))
    crashes.before_write_shows(paths.snapshot)
    run_expecting_crash(feed, start_snapshot_job, **options)
    assert_rows(stored(spark, paths.snapshot), [inactive_bar, active_bar])

    feed.deliver(("10:01:00", "QUIET", 2, "10:00:40"))
    feed.run(start_snapshot_job, **options)
    assert_rows(stored(spark, paths.snapshot), [active_bar])
    assert stored(spark, paths.quarantine).count() == 1


def test_state_job_writes_full_bars_and_evicts_expired_state(
    spark, feed, paths, crashes
):
    options = paths("bars", "archive", "quarantine", "checkpoint")
    feed.deliver(("10:00:31", "A", 5, "10:00:30"))
    feed.run(stateful.start_state_job, **options)

    feed.deliver(("10:01:00", "A", 4, "10:00:40"))
    crashes.after_write_shows(paths.bars)
    run_expecting_crash(feed, stateful.start_state_job, **options)

    feed.deliver(("10:03:00", "#ping"))
    feed.deliver(
        ("10:03:00", "A", 8, "10:00:10"), ("10:03:00.001", "A", 99, "10:00:20")
    )
    feed.deliver(("10:03:01", "#ping"))
    bar_query = feed.run(stateful.start_state_job, **options)

    expected_bar = bar("A", "10:00", (8.0, 8.0, 4.0, 4.0), "10:00:10", "10:00:40")
    table = open_table(spark, paths.bars)
    assert_rows(table.read(), [expected_bar])
    assert_rows(table.read_layer(table.version().layers[-1]), [expected_bar])
    assert count_state_rows(bar_query) == 0
    assert stored(spark, paths.archive).count() == 4
    assert intake.get_feed_counts(spark, paths.archive) == FeedCounts(6, 4, 2, 1)


def test_bar_state_is_retained_for_out_of_order_lines(spark, feed, paths):
    options = paths("bars", "archive", "quarantine", "checkpoint")
    feed.deliver(("10:00:31", "A", 5, "10:00:30"), ("10:03:50", "#ping"))
    feed.deliver(("10:04:00", "#ping"))
    feed.deliver(("10:03:00", "A", 8, "10:00:10"))
    feed.run(stateful.start_state_job, **options, disorder=MINUTE)
    assert (
        open_table(spark, paths.bars)
        .version()
        .notes[stateful.EXPIRED_BAR_TICKS_METADATA_KEY]
        == 0
    )
    assert_rows(stored(spark, paths.bars).select("open", "close"), [(8.0, 5.0)])


def deliver_expired_bar_tick(feed: ManualFeed) -> None:
    feed.deliver(("10:00:31", "A", 5, "10:00:30"), ("10:06:00", "#ping"))
    feed.deliver(("10:07:00", "#ping"))
    feed.deliver(("10:00:11", "A", 8, "10:00:10"))


def test_tick_for_expired_bar_is_counted_and_merged(spark, feed, paths):
    deliver_expired_bar_tick(feed)
    feed.run(
        stateful.start_state_job, **paths("bars", "archive", "quarantine", "checkpoint")
    )
    assert_rows(stored(spark, paths.bars).select("open", "close"), [(8.0, 5.0)])
    assert (
        open_table(spark, paths.bars)
        .version()
        .notes[stateful.EXPIRED_BAR_TICKS_METADATA_KEY]
        == 1
    )


def test_tick_for_closed_bar_is_reported_as_dropped(feed, paths, caplog):
    deliver_expired_bar_tick(feed)
    job = stateful.start_closed_bars_job(
        feed.stream, **paths("bars", "checkpoint"), interval=CATCH_UP
    )
    assert await_jobs(job) == 1
    assert "dropped 1 rows" in caplog.text


@pytest.mark.parametrize(
    ("start", "tables", "options", "rows"),
    [
        (stateful.start_state_job, ["bars", "archive", "quarantine"], {}, 3),
        (stateful.start_closed_bars_job, ["bars"], {}, 2),
        (metrics.start_silence_job, ["silences"], {"least_ticks": 1}, 2),
        (metrics.start_throughput_job, ["metrics"], {}, 3),
    ],
)
def test_jobs_handle_arrival_times_before_unix_epoch(
    spark, feed, paths, start, tables, options, rows
):
    for timestamp in ("1969-07-20 18:00", "1969-07-20 19:00", "1969-07-20 20:00"):
        feed.deliver((timestamp, "A", 1, timestamp))
    feed.run(start, **paths(*tables, "checkpoint"), **options)
    assert stored(spark, getattr(paths, tables[0])).count() == rows


def test_bar_closes_on_arrival_time_of_any_line_not_trade_time(spark, feed, paths):
    options = paths("bars", "checkpoint")
    feed.deliver(
        ("10:00:31", "A", 5, "10:00:30"), ("10:03:00", "AHEAD", 1, "2099-01-01")
    )
    feed.run(stateful.start_closed_bars_job, **options)
    assert stored(spark, paths.bars).isEmpty()

    feed.deliver(("10:03:00", "A", 8, "10:00:10"), ("10:03:00.001", None))
    feed.deliver(("10:04:00", "A", 99, "10:00:20"))
    query = feed.run(stateful.start_closed_bars_job, **options)
    closed_bar = bar("A", "10:00", (8.0, 8.0, 5.0, 5.0), "10:00:10", "10:00:30")
    assert_rows(stored(spark, paths.bars), [closed_bar])
    assert count_state_rows(query) == 1


def test_late_ticks_are_stored_exactly_once_and_repair_live_bars(
    spark, feed, paths, crashes
):
    feed.deliver(("10:00:31", "A", 5, "10:00:30"), ("10:00:31", "B", 1, "10:00:30"))
    feed.run(intake.start_late_tick_job, **paths("late", "checkpoint"))
    feed.deliver(*(("10:05", symbol, 1, "10:00:30") for symbol in "ABC"))
    crashes.after_write_shows(paths.late)
    run_expecting_crash(feed, intake.start_late_tick_job, **paths("late", "checkpoint"))
    feed.run(intake.start_late_tick_job, **paths("late", "checkpoint"))
    feed.run(
        stateful.start_state_job,
        **paths("bars", "archive", "quarantine"),
        checkpoint=paths.own,
    )

    repaired_df = repair_late_ticks(spark, **paths("late", "bars"))
    expected_changes = [("A", 1, "update"), ("C", 1, "insert")]
    assert_rows(repaired_df.select("symbol", "late_count", "action"), expected_changes)
    bars_df = stored(spark, paths.bars).select("symbol", "open", "close")
    assert_rows(bars_df, [("A", 5.0, 1.0), ("B", 1.0, 1.0), ("C", 1.0, 1.0)])
    assert repair_late_ticks(spark, **paths("late", "bars")).isEmpty()


def test_recovery_drill_crashes_and_counts_each_line_exactly_once(
    spark, paths, awkward_dir
):
    lines_df = read_input(spark, awkward_dir, "feed_lines")
    assert run_recovery_drill(lines_df, **paths("bars", "checkpoint")) == [1]
    assert_matches_sql(stored(spark, paths.bars), awkward_dir, COUNTED_FEED_BARS_SQL)


def test_sliding_bars_aggregate_ticks_across_batches(spark, feed, paths):
    feed.deliver(("10:01:01", "A", 2, "10:01:00"))
    feed.deliver(("10:01:02", "A", 1, "10:00:59"), ("10:09:00", "A", 99, "10:01:30"))
    feed.run(merging.start_sliding_bars_job, **paths("bars", "checkpoint"))
    two_tick_bars = [
        (at(start), 1.0, 2.0, 2) for start in ("09:57", "09:58", "09:59", "10:00")
    ]
    assert_rows(
        stored(spark, paths.bars).select("window_start", "open", "close", "tick_count"),
        [(at("09:56"), 1.0, 1.0, 1), *two_tick_bars, (at("10:01"), 2.0, 2.0, 1)],
    )


def test_roll_up_breaks_ties_by_batch_id_regardless_of_arrival_order(
    spark, tmp_path, paths
):
    partial_bar_feed = ManualFeed(spark, tmp_path / "log", PARTIAL_BAR)
    options = paths("hours", "days", "checkpoint")
    for batch_id, price in ((7, 7.0), (2, 2.0), (7, 7.0)):
        partial_bar_feed.deliver_rows(
            [(batch_id, *bar("A", "10:05", (price,) * 4, "10:05:01", "10:05:02"))]
        )
        partial_bar_feed.run(merging.start_roll_up_job, **options)
    for path, start in ((paths.hours, "10:00"), (paths.days, "00:00")):
        expected_bar = bar("A", start, (2.0, 7.0, 2.0, 7.0), "10:05:01", "10:05:02")
        assert_rows(stored(spark, path), [expected_bar])


def test_revision_spanning_restart_is_logged_once(spark, feed, paths, crashes):
    options = paths("revisions", "checkpoint")
    feed.deliver(("10:00:05", "A", 5, "10:00:04"))
    feed.run(revisions.start_revision_job, **options)
    feed.deliver(("10:00:19", "A", 7, "10:00:18"), ("10:00:20", "A", 6, "10:00:10"))
    crashes.after_write_shows(paths.revisions)
    run_expecting_crash(feed, revisions.start_revision_job, **options)
    feed.deliver(("10:02:00", "A", 1, "10:00:01"), ("10:04:00", "A", 99, "10:00:02"))
    feed.run(revisions.start_revision_job, **options)
    assert_rows(
        stored(spark, paths.revisions).select(
            "interval_start", "revision", *PRICE_COLUMNS
        ),
        [
            (at("10:00:00"), 1, 5.0, 7.0, 5.0, 7.0),
            (at("10:00:20"), 2, 5.0, 7.0, 5.0, 7.0),
            (at("10:02:00"), 3, 1.0, 7.0, 1.0, 7.0),
        ],
    )


def test_out_of_order_tick_merges_two_bursts(spark, feed, paths):
    def read_bursts():
        return stored(spark, paths.bursts).select(
            "open_time", "close_time", "tick_count"
        )

    first_time = at("10:00:00")
    last_time = at("10:02:00")
    feed.deliver(
        ("10:00:00", "A", 1, first_time),
        ("10:02:00", "A", 3, last_time),
        ("10:04:00", "#ping"),
    )
    feed.run(bursts.start_burst_job, **paths("bursts", "checkpoint"))
    assert_rows(read_bursts(), [(first_time, first_time, 1), (last_time, last_time, 1)])

    next_burst_time = at("10:03:00.001")
    feed.deliver(
        ("10:04:00", "A", 2, "10:01:00"), ("10:04:00", "A", 4, next_burst_time)
    )
    feed.deliver(("11:00:00", "#ping"))
    feed.run(bursts.start_burst_job, **paths("bursts", "checkpoint"))
    assert_rows(
        read_bursts(),
        [(first_time, last_time, 3), (next_burst_time, next_burst_time, 1)],
    )
    assert open_table(spark, paths.bursts).version().partitions == ["2024-04-02"]


def test_stale_tick_does_not_overwrite_quote(spark, feed, paths):
    history_df = make_ticks_df(
        spark, ("A", "2024-04-01 23:59:59", 8.0), ("A", "2024-04-02 00:00", 9.0)
    )
    options = {"history": history_df, **paths("board", "checkpoint")}
    feed.deliver(("10:00:10", "A", 10, "10:00:09"))
    feed.run(quotes.start_quote_job, **options)
    feed.deliver(("10:00:11", "A", 99, "10:00:08"), ("10:00:11", "NEW", 1, "10:00:08"))
    feed.run(quotes.start_quote_job, **options)
    assert_rows(
        stored(spark, paths.board),
        [
            ("A", at("10:00:09"), 10.0, 8.0, 0.25),
            ("NEW", at("10:00:08"), 1.0, None, None),
        ],
    )


def test_historical_closes_are_read_only_when_needed(spark):
    history_df = make_ticks_df(
        spark, *(("A", f"2024-04-0{day} 10:00", float(day)) for day in (1, 2, 3))
    )
    closes_df = quotes.get_close_validity_ranges(history_df)
    latest_df = closes_df.filter("replaced_on IS NULL")
    assert (
        quotes.select_relevant_closes(
            make_ticks_df(spark, ("A", "2024-04-04", 1.0)), latest_df, closes_df
        )
        is latest_df
    )
    relevant_df = quotes.select_relevant_closes(
        make_ticks_df(spark, ("A", "2024-04-03", 1.0)), latest_df, closes_df
    )
    assert_rows(relevant_df.select("previous_close"), [(2.0,), (3.0,)])


def test_price_jump_alert_uses_pre_restart_price_and_fires_once(
    spark, feed, paths, crashes
):
    options = paths("alerts", "checkpoint")
    feed.deliver(("10:00:10", "A", 100, "10:00:09"))
    feed.run(quotes.start_alert_job, **options)
    feed.deliver(
        ("10:00:11", "A", 1, "10:00:09"),
        ("10:00:12", "A", 0, "10:00:59"),
        ("10:00:13", "A", 125, "10:00:12"),
        ("10:00:13", "A", 1, "10:00:11"),
    )
    crashes.after_write_shows(paths.alerts)
    run_expecting_crash(feed, quotes.start_alert_job, **options)
    feed.deliver(("10:00:14", "A", 126, "10:00:13"), ("10:00:15", "A", 63, "10:00:14"))
    feed.run(quotes.start_alert_job, **options)
    alerts_df = stored(spark, paths.alerts).select(
        "line_no", "previous_price", "price_change"
    )
    assert_rows(alerts_df, [(4, 100.0, 0.25), (7, 126.0, -0.5)])


def test_replay_metrics_include_all_lines_regardless_of_file_order(spark, feed, paths):
    for day in ("2024-04-09", "2024-04-10", "2024-04-02", "2024-04-09"):
        feed.deliver((f"{day} 10:00:01", "A", 1, f"{day} 10:00:00"))
    feed.run(metrics.start_delay_job, **paths("metrics", "checkpoint"), disorder=None)
    counts = {"2024-04-02": 1, "2024-04-09": 2, "2024-04-10": 1}
    expected = [
        (at(f"{day} 10:00"), count, *[1_000] * 3) for day, count in counts.items()
    ]
    assert_rows(stored(spark, paths.metrics), expected)


def test_metrics_table_is_updated_after_every_batch(spark, feed, paths):
    options = paths("metrics", "checkpoint")
    feed.deliver(("10:00:00", "A", 1, "10:00:00"))
    feed.run(metrics.start_throughput_job, **options)
    assert_rows(stored(spark, paths.metrics), [(at("10:00:00"), 1, 1, 0, 0, 1 / 30)])
    feed.deliver(("10:00:29", None), ("10:00:29", "A", 1, "09:00:00"), ("10:00:30", ""))
    feed.run(metrics.start_throughput_job, **options)
    assert_rows(
        stored(spark, paths.metrics),
        [(at("10:00:00"), 3, 2, 1, 1, 0.1), (at("10:00:30"), 1, 0, 1, 0, 1 / 30)],
    )


def test_inactivity_is_reported_once_when_threshold_is_reached(spark, feed, paths):
    options = {"least_ticks": 2, **paths("silences", "checkpoint")}
    for arrival_time in ("10:00:10", "10:00:20", "10:00:30"):
        feed.deliver((arrival_time, "A", 1, arrival_time))
    feed.deliver(("10:00:40", "RARE", 1, "10:00:40"), ("10:29:59", "#ping"))
    feed.run(metrics.start_silence_job, **options)
    assert stored(spark, paths.silences).isEmpty()

    feed.deliver(("10:30:00", "A", 1, "10:30:00"), ("10:30:00", "A", 1, "10:30:00"))
    feed.run(metrics.start_silence_job, **options)
    assert_rows(
        stored(spark, paths.silences), [("A", at("10:00:10"), at("10:00:30"), 3)]
    )
