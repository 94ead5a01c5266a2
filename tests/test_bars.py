"""Tests for bar aggregation and merge semantics."""

from datetime import timedelta

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from candlemill.functions.periods import HOUR, MINUTE, floor_time
from candlemill.operators import bars, merge
from candlemill.schemas import (
    BAR,
    BAR_KEY,
    LONG,
    PARTIAL_BAR,
    TIMED_BAR,
    TRADE,
    build_schema,
)
from candlemill.sources.inputs import read_input
from tests.compare import assert_rows, assert_same_rows
from tests.rows import INF, NAN, at, bar, make_df, make_ticks_df

# Generates (offset in seconds, price, IDs of the micro-batches that contain the tick).
DELIVERED_TICK_STRATEGY = st.tuples(
    st.sampled_from([0, 1, 59, 60, 61]),
    st.integers(-3, 3).map(float),
    st.sets(st.integers(0, 3), min_size=1),
)


def test_open_and_close_use_event_time_not_row_order(spark):
    ticks_df = make_ticks_df(
        spark, ("A", "10:00:30", 5.0), ("A", "10:00:59", 6.0), ("A", "10:00:05", 7.0)
    )
    assert_rows(
        bars.build_bars(ticks_df, "minute"), [("A", at("10:00"), 7.0, 7.0, 5.0, 6.0, 3)]
    )


def test_non_finite_prices_are_null_in_plain_bars_and_skipped_in_timed_bars(spark):
    ticks_df = make_ticks_df(
        spark, ("A", "10:00:01", NAN), ("A", "10:00:02", -1.0), ("A", "10:00:03", INF)
    )
    assert_rows(
        bars.build_bars(ticks_df, "minute"),
        [("A", at("10:00"), None, -1.0, -1.0, None, 3)],
    )
    timed_bar = bar("A", "10:00", (-1.0,) * 4, "10:00:02", "10:00:02")
    assert_rows(bars.build_timed_bars(ticks_df), [(*timed_bar, 3)])


def test_builds_bars_for_custom_periods(spark):
    ticks_df = make_ticks_df(
        spark, ("A", "05:59", 1.0), ("A", "06:00", 2.0), ("A", "13:59", 3.0)
    )
    periods = {"shift": lambda time_col: floor_time(time_col, 8 * HOUR, 6 * HOUR)}
    assert_rows(
        bars.build_bars_for_periods(ticks_df, periods),
        [
            ("shift", "A", at("2024-04-01 22:00"), 1.0, 1.0, 1.0, 1.0, 1),
            ("shift", "A", at("06:00"), 2.0, 3.0, 2.0, 3.0, 2),
        ],
    )


def test_roll_up_matches_bars_built_from_ticks(spark, awkward_dir):
    ticks_df = read_input(spark, awkward_dir, "ticks")
    rolled_up_df = bars.roll_up(
        bars.roll_up(bars.build_bars(ticks_df, "minute"), "hour"), "day"
    )
    assert_same_rows(
        rolled_up_df, bars.build_bars(ticks_df.repartition(5), "day").select(BAR.names)
    )


def test_bars_expire_exactly_at_ttl_across_hour_boundary(spark):
    minutes = ["09:58", "09:59", "10:00", "10:07"]
    stored_df = make_df(spark, BAR, [("A", at(minute)) for minute in minutes])
    live_df = bars.filter_live_bars(stored_df, lit(at("10:01")), 3 * MINUTE)
    assert_rows(live_df.select("batch_time"), [(at(minute),) for minute in minutes[1:]])


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(st.lists(DELIVERED_TICK_STRATEGY, min_size=8, max_size=30))
def test_feed_bars_are_invariant_to_batching_and_duplicates(spark, delivered_ticks):
    rows = [
        ("A", at("10:00") + timedelta(seconds=second), price, line_no, batch_id)
        for line_no, (second, price, batch_ids) in enumerate(delivered_ticks)
        for batch_id in batch_ids
    ]
    ticks_df = make_df(spark, build_schema(TRADE, line_no=LONG, batch=LONG), rows)
    partials_df = ticks_df.groupBy("batch", *bars.bar_key(MINUTE)).agg(
        *bars.sequenced_ohlc_aggs()
    )
    merged_df = partials_df.groupBy(BAR_KEY).agg(*merge.feed_bar_merge_aggs())

    expected = []
    for minute in {tx_time.replace(second=0) for _, tx_time, *_ in rows}:
        minute_ticks = sorted(
            {(t, n, p) for _, t, p, n, _ in rows if t.replace(second=0) == minute}
        )
        times, _, prices = zip(*minute_ticks)
        ohlc = prices[0], max(prices), min(prices), prices[-1]
        expected.append(("A", minute, *ohlc, times[0], times[-1]))
    assert_rows(merged_df.select(TIMED_BAR.names), expected)


def test_fold_partials_breaks_ties_by_batch_and_deduplicates_replays(spark):
    earlier = (3, *bar("A", "10:00", (1.0, 5.0, 1.0, 2.0), "10:00:01", "10:00:09"))
    later = (8, *bar("A", "10:00", (3.0, NAN, 0.5, 4.0), "10:00:01", "10:00:09"))
    merged_df = merge.fold_partials(
        make_df(spark, PARTIAL_BAR, [later, earlier, later])
    )
    assert_rows(
        merged_df,
        [(*bar("A", "10:00", (1.0, NAN, 0.5, 4.0), "10:00:01", "10:00:09"), 2)],
    )


def test_merge_labels_bars_as_insert_update_or_unchanged(spark):
    def make_bar(symbol, prices, open_time="10:00:10", close_time="10:00:20"):
        return bar(symbol, "10:00", prices, open_time, close_time)

    new_prices = (5.0, 6.0, 4.0, 5.5)
    stored_bars = [
        make_bar("SAME", new_prices),
        make_bar("TIED", (1.0, 9.0, 1.0, 1.0)),
        make_bar("WIDER", (None, None, 4.5, 4.75), "10:00:09", "10:00:21"),
        make_bar("TIMELESS", (1.0, NAN, 1.0, 1.0), None, None),
        make_bar("QUIET", (1.0, None, 1.0, 1.0), None),
    ]
    new_bars = [
        make_bar(symbol, new_prices)
        for symbol in ("SAME", "TIED", "WIDER", "TIMELESS", "NEW")
    ]
    expected = [
        (*make_bar("SAME", new_prices), "unchanged"),
        (*make_bar("TIED", (5.0, 9.0, 1.0, 5.5)), "update"),
        (*make_bar("WIDER", (None, 6.0, 4.0, 4.75), "10:00:09", "10:00:21"), "update"),
        (*make_bar("TIMELESS", (5.0, NAN, 1.0, 5.5)), "update"),
        (*make_bar("NEW", new_prices), "insert"),
    ]
    merge_inputs = make_df(spark, TIMED_BAR, new_bars), make_df(
        spark, TIMED_BAR, stored_bars
    )
    assert_rows(merge.merge_bars(*merge_inputs), expected)
    all_bars_df = merge.merge_bars(*merge_inputs, keep_untouched=True)
    assert_rows(all_bars_df, [*expected, (*stored_bars[-1], "unchanged")])
