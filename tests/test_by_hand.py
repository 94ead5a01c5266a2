"""Edge-case tests for the analytics operators, with manually calculated expected values."""

import math
from datetime import date

import pytest
from pyspark.sql import DataFrame

from candlemill.functions.periods import HOUR, MINUTE, SECOND
from candlemill.jobs.tick_store import preview_load
from candlemill.operators import bars, indicators, quality, returns, ticks, valuation
from candlemill.operators.activity_bars import bars_by_tick_count, bars_by_volume
from candlemill.operators.market_days import classify_days
from candlemill.operators.risk import compute_historical_risk
from candlemill.operators.spellings import find_symbol_variants
from candlemill.operators.splits import adjust_for_splits
from candlemill.schemas import (
    BAR,
    CORPORATE_ACTION,
    FEED_LINE,
    LONG,
    TICK,
    TICK_LOAD,
    TIMESTAMP,
    TIMED_BAR,
    TRADE,
    build_schema,
)
from tests.compare import assert_rows
from tests.rows import NAN, at, bar, make_df, make_ticks_df

TODAY = date(2024, 4, 2)


def make_minute_bars_df(spark, *prices: float | tuple) -> DataFrame:
    """Create consecutive minute bars, each from an OHLC tuple or one price for all four fields."""
    ohlc_rows = (
        price if isinstance(price, tuple) else (float(price),) * 4 for price in prices
    )
    return make_df(
        spark,
        BAR,
        [("A", at("10:00") + i * MINUTE, *ohlc) for i, ohlc in enumerate(ohlc_rows)],
    )


def make_ticks_with_volume_df(spark, *rows: tuple) -> DataFrame:
    """Create ticks one second apart from ``(price, volume, matched_by)`` tuples."""
    return make_df(
        spark,
        TICK,
        [("A", at("10:00") + i * SECOND, *row) for i, row in enumerate(rows)],
    )


def make_feed_ticks_df(spark, *rows: tuple[str, str, float, str]) -> DataFrame:
    """Create ticks with line numbers from ``(symbol, tx_time, price, received_at)`` tuples."""
    tick_rows = [
        (row[0], at(row[1]), row[2], i, at(row[3])) for i, row in enumerate(rows)
    ]
    return make_df(
        spark, build_schema(TRADE, line_no=LONG, received_at=TIMESTAMP), tick_rows
    )


def days(spark, **closes: list[float]) -> DataFrame:
    rows = (
        (symbol, f"2024-04-0{day}", price)
        for symbol, prices in closes.items()
        for day, price in enumerate(prices, 1)
    )
    return returns.compute_daily_returns(make_ticks_df(spark, *rows))


def collect_column_by_batch_time(df: DataFrame, column: str) -> list:
    return df.toArrow().sort_by("batch_time")[column].to_pylist()


def test_bollinger_bands_start_at_bar_20_with_zero_width_for_constant_closes(spark):
    bands_df = indicators.compute_bollinger_bands(
        make_minute_bars_df(spark, *[0.1] * 20, 2.1)
    )
    assert collect_column_by_batch_time(bands_df, "average")[18:] == [
        None,
        0.1,
        pytest.approx(0.2),
    ]
    assert collect_column_by_batch_time(bands_df, "upper_band")[18:] == [
        None,
        0.1,
        pytest.approx(0.2 + 2 * 0.19**0.5),
    ]


def test_macd_seeds_emas_with_first_close_and_applies_smoothing_factors(spark):
    macd_df = indicators.compute_macd(make_minute_bars_df(spark, 100, 451))
    expected = {
        "ema_12": [100, 154],
        "ema_26": [100, 126],
        "macd": [0, 28],
        "macd_signal": [0, 5.6],
    }
    for column, values in expected.items():
        assert collect_column_by_batch_time(macd_df, column) == pytest.approx(values)


def test_rsi_and_atr_start_at_bar_15(spark):
    closes = [10, 13, 12, 15, 14, 17, 16, 19, 18, 21, 20, 23, 22, 25, 24, 37]
    result_df = indicators.compute_rsi_and_atr(make_minute_bars_df(spark, *closes))
    assert collect_column_by_batch_time(result_df, "rsi")[13:] == pytest.approx(
        [None, 75, 250 / 3]
    )
    assert collect_column_by_batch_time(result_df, "atr")[13:] == pytest.approx(
        [None, 2, 39 / 14]
    )


def test_heikin_ashi_opens_at_midpoint_of_previous_candle(spark):
    result_df = indicators.compute_heikin_ashi(
        make_minute_bars_df(spark, (10.0, 16.0, 8.0, 14.0), (20.0, 24.0, 20.0, 24.0))
    )
    assert_rows(
        result_df.drop("symbol", "batch_time"),
        [(12.0, 16.0, 8.0, 12.0), (12.0, 24.0, 12.0, 22.0)],
    )


def test_tick_count_bars_skip_nan_prices_and_keep_partial_last_bar(spark):
    result_df = bars_by_tick_count(
        make_ticks_with_volume_df(spark, (1.0,), (NAN,), (3.0,), (2.0,)), size=2
    )
    assert_rows(
        result_df.select("bar_no", "open", "close", "tick_count"),
        [(0, 1.0, 3.0, 2), (1, 2.0, 2.0, 1)],
    )


def test_volume_bars_skip_bar_numbers_after_large_trade(spark):
    result_df = bars_by_volume(
        make_ticks_with_volume_df(spark, (1.0, 9), (2.0, 21), (3.0, 0), (4.0, 1)),
        size=10,
    )
    assert_rows(
        result_df.select("bar_no", "close", "volume"), [(0, 2.0, 30), (3, 4.0, 1)]
    )


def test_vwap_and_order_flow_use_only_positive_volumes(spark):
    ticks_df = make_ticks_with_volume_df(
        spark, (10.0, 1, " Buy "), (20.0, 3, "sell"), (99.0, -5, "buy"), (5.0, 4, None)
    )
    assert_rows(
        bars.build_volume_bars(ticks_df).select("high", "volume", "vwap"),
        [(99.0, 8, 11.25)],
    )
    assert_rows(
        bars.build_order_flow_bars(ticks_df), [("A", at("10:00"), 1, 3, 4, -0.5)]
    )


def test_gaps_are_forward_filled_with_previous_close(spark):
    result_df = bars.fill_gaps(make_minute_bars_df(spark, (1.0, 3.0, 1.0, 2.0), NAN, 5))
    assert collect_column_by_batch_time(result_df, "high") == [3.0, 2.0, 5.0]
    assert collect_column_by_batch_time(result_df, "is_filled") == [False, True, False]


def test_reports_every_bar_violation(spark):
    rows = [
        bar("SOUND", "10:00", (1.0, 2.0, 1.0, 2.0), "10:00", "10:00:59.999"),
        bar("A", "10:00", (3.0, 2.0, 0.0, 1.0), "10:01", "10:00"),
        bar("B", "10:00:01", (NAN, 2.0, 1.0, 1.0), None, "10:00:02"),
    ]
    expected_a = [
        ("A", violation)
        for violation in ("non_positive", "price_order", "time_order", "outside_minute")
    ]
    expected_b = [
        ("B", violation) for violation in ("missing_price", "missing_time", "unaligned")
    ]
    assert_rows(
        quality.find_bar_violations(make_df(spark, TIMED_BAR, rows)).drop("batch_time"),
        expected_a + expected_b,
    )


def test_tick_quality_counts_issues_and_measures_gaps_across_hours(spark):
    rows = [
        ("A", at("09:29"), None, 1),
        ("A", at("09:30"), NAN, 0),
        ("A", at("11:30"), 0.0, None),
    ]
    assert_rows(
        quality.compute_tick_quality(make_df(spark, TICK, rows)),
        [("A", TODAY, 3, 1, 1, 1, 2, 1, 7200.0)],
    )


def test_reconciles_and_overlays_history_with_feed(spark):
    history_df = make_ticks_df(
        spark, ("A", "10:00", 1.0), ("A", "10:01", 2.0), ("A", "10:02", 3.0)
    )
    feed_prices = {"10:00": 1.0, "10:01": 9.0, "10:03": 4.0}
    feed_df = make_feed_ticks_df(
        spark,
        *(("A", tx_time, price, tx_time) for tx_time, price in feed_prices.items()),
    )
    assert_rows(quality.reconcile(history_df, feed_df), [("A", TODAY, 1, 1, 1, 1)])
    overlaid_df = ticks.overlay_feed(
        history_df.union(make_ticks_df(spark, ("A", "2024-04-01", 7.0))), feed_df
    )
    expected = [(1.0, True), (9.0, True), (3.0, False), (4.0, True), (7.0, False)]
    assert_rows(overlaid_df.select("price", "from_feed"), expected)


def test_counts_resends_and_evaluates_ttl_candidates(spark):
    rows = [
        ("10:00", 1.0, "10:01"),
        ("10:00", 2.0, "10:01:02"),
        ("10:05", 1.0, "10:07"),
    ]
    feed_df = make_feed_ticks_df(spark, *(("A", *row) for row in rows))
    assert_rows(quality.count_resends(feed_df), [("A", TODAY, 2, 1, 1, 2_000)])
    assert_rows(
        quality.evaluate_ttl_candidates(feed_df, [1, 2]),
        [(1, 2, 2 / 3, 1, 1), (2, 0, 0.0, 0, 0)],
    )


def test_gap_of_exactly_one_minute_is_not_an_outage(spark):
    arrivals = ["10:00", "10:01", "10:02:01", "10:02:30.999", "10:02:31"]
    lines_df = make_df(
        spark, FEED_LINE, [(i, at(arrival)) for i, arrival in enumerate(arrivals)]
    )
    assert_rows(
        quality.find_outages(lines_df), [(at("10:01"), at("10:02:01"), 61.0, True, 2)]
    )


def test_realized_volatility_uses_period_closes(spark):
    prices = {"10:00": 8.0, "10:04": 1.0, "10:05": 2.0, "11:00": 1.0}
    result_df = returns.realized_volatility(
        make_ticks_df(spark, *(("A", *tick) for tick in prices.items()))
    )
    assert_rows(result_df, [("A", TODAY, 2, math.sqrt(2) * math.log(2), math.log(8))])


def test_daily_top_movers_and_market_breadth(spark):
    returns_df = days(spark, B=[1.0, 2.0], A=[2.0, 4.0], C=[2.0, 1.0], FLAT=[1.0, 1.0])
    movers_df = returns.find_top_movers(returns_df, count=1).select(
        "side", "symbol", "day_return"
    )
    assert_rows(movers_df, [("gain", "A", 1.0), ("loss", "C", -0.5)])
    assert_rows(
        returns.compute_market_breadth(returns_df), [(TODAY, 2, 1, 1, 0.375, 137.5)]
    )


def test_beta_is_two_for_symbol_with_twice_the_market_return(spark):
    returns_df = days(spark, A=[1.0, 2.0, 1.0], FLAT=[1.0] * 3, NEW=[1.0])
    assert_rows(
        returns.compute_alpha_beta(returns_df, least_days=2),
        [("A", 2, 0.0, 2.0), ("FLAT", 2, 0.0, 0.0)],
    )


def test_twap_carries_price_forward_until_next_tick(spark):
    result_df = valuation.compute_twap(
        make_ticks_df(spark, ("A", "10:30", 4.0), ("A", "12:15", 8.0))
    )
    assert_rows(
        result_df, [("A", at("10:00"), 4.0, 1800.0), ("A", at("12:00"), 7.0, 3600.0)]
    )


def test_price_sampling_includes_tick_exactly_at_mark_time(spark):
    result_df = valuation.sample_prices_at_marks(
        make_ticks_df(spark, ("A", "16:00", 1.0), ("A", "16:00:00.001", 2.0))
    )
    assert_rows(
        result_df.select("mark_time", "price"), [(at("16:00"), 1.0), (at("16:30"), 2.0)]
    )


def test_reports_overwrites_and_previews_load_actions(spark):
    writes = [
        (1, "A", 1.0),
        (2, "A", None),
        (3, "B", NAN),
        (3, "B", NAN),
        (4, "B", NAN),
        (5, "C", 1.0),
    ]
    load_df = make_df(spark, TICK_LOAD, [(*write, at("10:00")) for write in writes])
    overwrites_df = ticks.describe_overwrites(load_df).select(
        "symbol", "writes", "conflicting"
    )
    assert_rows(overwrites_df, [("A", 2, True), ("B", 2, False), ("C", 1, False)])
    history_df = make_ticks_df(spark, ("A", "10:00", 1.0), ("B", "10:00", NAN))
    actions_df = preview_load(spark, source=load_df, ticks=history_df).select(
        "symbol", "action"
    )
    assert_rows(actions_df, [("A", "update"), ("B", "unchanged"), ("C", "insert")])


def test_most_frequent_symbol_variant_is_canonical(spark):
    history_df = make_ticks_df(
        spark, ("ab", "10:00", 1.0), ("AB", "10:00", 1.0), ("C", "10:00", 1.0)
    )
    feed_df = make_ticks_df(spark, ("ab", "10:01", 1.0), (" AB", "10:01", 1.0))
    assert_rows(
        find_symbol_variants(history_df, feed_df),
        [("AB", "ab", 1, 0), (" AB", "ab", 0, 1)],
    )


def test_weekday_without_trading_session_is_classified_as_closed(spark):
    history_df = make_ticks_df(
        spark, ("A", "2024-03-29 10:00", 1.0), ("A", "10:00", 1.0)
    )
    kinds = [
        row.kind for row in classify_days(history_df).orderBy("trade_date").collect()
    ]
    assert kinds == ["trading", "weekend", "weekend", "closed", "trading"]


def test_splits_adjust_earlier_bars_unless_withdrawn_or_future_dated(spark):
    bars_df = make_df(
        spark, BAR, [("A", at(f"2024-04-0{day}"), *[60.0] * 4) for day in (1, 2, 4)]
    )
    split_notices = [(2, 2.0), (3, 3.0), (3, NAN), (4, 5.0), (4, 1.0), (5, 7.0)]
    rows = [
        (i, "A", date(2024, 4, day), ratio)
        for i, (day, ratio) in enumerate(split_notices)
    ]
    adjusted_df = adjust_for_splits(bars_df, make_df(spark, CORPORATE_ACTION, rows))
    assert collect_column_by_batch_time(adjusted_df, "close") == [10.0, 20.0, 60.0]


def test_value_at_risk_uses_two_tail_losses_at_21_observations(spark):
    closes = [64.0, 32.0, 24.0, *[24.0] * 18, 12.0, 3.0]
    risk_df = compute_historical_risk(
        make_df(
            spark,
            TRADE,
            [("A", at("00:00") + i * HOUR, price) for i, price in enumerate(closes)],
        )
    )
    assert collect_column_by_batch_time(risk_df, "value_at_risk")[19:] == [
        None,
        0.5,
        0.5,
    ]
    assert collect_column_by_batch_time(risk_df, "breached")[19:] == [None, False, True]
