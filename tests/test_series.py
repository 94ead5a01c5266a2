"""Tests that time series operators match brute-force results regardless of slice boundaries."""

import math
import random
import statistics
from datetime import timedelta
from operator import itemgetter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline

from candlemill.functions.periods import DAY, HOUR, MINUTE, SECOND
from candlemill.operators import range_bars as ranging
from candlemill.operators.range_bars import build_range_bars
from candlemill.operators.recurrence import DecayingSum, with_decaying_sums
from candlemill.operators.series import Series, max_before, previous_value, count_before
from candlemill.operators.spikes import despike
from candlemill.operators.ticks import clamped_level
from candlemill.operators.valuation import compute_max_drawdowns
from candlemill.plans.bars import range_bars
from candlemill.schemas import TICK_KEY, TRADE
from candlemill.session import session_setting
from tests.compare import assert_rows, assert_table_rows
from tests.rows import at, make_df, group_rows, read_input_rows, make_ticks_df


def generate_ticks() -> list[dict]:
    """Generate ticks for four symbols: a random walk, a slow rise, a flat price and one trade."""
    rng, ticks = random.Random(3), []
    price_steps = {
        "WALK": [-0.5, -0.25, 0, 0.25, 0.5],
        "CREEP": [0, 1 / 64],
        "FLAT": [0],
        "ONCE": [0],
    }
    for (symbol, steps), count in zip(price_steps.items(), (600, 400, 40, 1)):
        time, price = at("23:30"), 100.0
        for _ in range(count):
            time += timedelta(seconds=rng.choice([1, 1, 1, 2, 5, 200]))
            price += rng.choice(steps)
            spike_factor = (
                rng.choice([0.125, 8])
                if symbol == "WALK" and rng.random() < 0.01
                else 1
            )
            ticks.append(
                {"symbol": symbol, "tx_time": time, "price": price * spike_factor}
            )
    rng.shuffle(ticks)
    return ticks


def get_price_histories(ticks: list[dict]) -> list[tuple[str, tuple, tuple]]:
    """Return ``(symbol, times, prices)`` for each symbol, with ticks in time order."""
    by_symbol = group_rows(
        sorted(ticks, key=itemgetter("tx_time")), itemgetter("symbol")
    )
    get_time_and_price = itemgetter("tx_time", "price")
    return [
        (symbol, *zip(*map(get_time_and_price, rows)))
        for symbol, rows in by_symbol.items()
    ]


def brute_force_range_bars(ticks: list[dict]) -> list[tuple]:
    rows = []
    for symbol, times, prices in get_price_histories(ticks):
        start, bar_no = 0, 0
        for end in range(len(prices)):
            bar_prices = prices[start : end + 1]
            is_complete = max(bar_prices) - min(bar_prices) >= bar_prices[0] / 100
            if is_complete or end == len(prices) - 1:
                ohlc = bar_prices[0], max(bar_prices), min(bar_prices), bar_prices[-1]
                rows.append(
                    (
                        symbol,
                        bar_no,
                        *ohlc,
                        times[start],
                        times[end],
                        len(bar_prices),
                        is_complete,
                    )
                )
                start, bar_no = end + 1, bar_no + 1
    return rows


TICKS = generate_ticks()


@pytest.fixture
def ticks(spark):
    """Yield ``TICKS`` as a DataFrame, with Arrow batches small enough to split most slices."""
    df = make_df(spark, TRADE, [tuple(tick.values()) for tick in TICKS])
    with session_setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", 37):
        yield df


@pytest.fixture(
    params=[3 * SECOND, 20 * MINUTE, 999 * DAY], ids=["tiny", "medium", "uncut"]
)
def series(request) -> Series:
    return Series("tx_time", request.param)


def test_look_back_includes_all_preceding_rows(ticks, series):
    actual_df = series.look_back(
        ticks,
        place=count_before(),
        last=previous_value("price"),
        peak=max_before("price"),
    )
    expected = [
        (symbol, time, i, prices[i - 1] if i else None, max(prices[:i], default=None))
        for symbol, times, prices in get_price_histories(TICKS)
        for i, time in enumerate(times)
    ]
    assert_rows(actual_df.select(*TICK_KEY, "place", "last", "peak"), expected)


def test_look_around_spans_slice_boundaries(ticks, series):
    actual_df = series.look_around(
        ticks,
        3,
        2,
        lambda window: {"total": F.sum("price").over(window.rowsBetween(-3, 2))},
    )
    expected = [
        (symbol, time, prices[i], sum(prices[max(i - 3, 0) : i + 3]))
        for symbol, times, prices in get_price_histories(TICKS)
        for i, time in enumerate(times)
    ]
    assert_rows(actual_df, expected)


def test_decaying_sums_include_full_history(ticks, series):
    sums = {
        "slow": DecayingSum(col("price"), 0.999),
        "fast": DecayingSum(col("price"), 0.25),
    }
    actual = (
        with_decaying_sums(series.sliced(ticks), series, **sums).toArrow().to_pylist()
    )
    assert len(actual) == len(TICKS)
    for rows in group_rows(
        sorted(actual, key=itemgetter("tx_time")), itemgetter("symbol")
    ).values():
        slow = fast = 0.0
        for row in rows:
            slow = 0.999 * slow + row["price"]
            fast = 0.25 * fast + row["price"]
            assert (row["slow"], row["fast"]) == pytest.approx((slow, fast), rel=1e-12)


def test_clamped_level_discards_steps_below_floor(ticks, series):
    expected = []
    for symbol, times, prices in get_price_histories(TICKS):
        level = 3
        for time, previous_price, price in zip(times, (prices[0], *prices), prices):
            step = (price > previous_price) - (price < previous_price)
            level = max(level + step, 1)
            expected.append((symbol, time, step, level))
    assert any(
        row[2:] == (-1, 1) == next_row[2:]
        for row, next_row in zip(expected, expected[1:])
    )
    assert_rows(clamped_level(ticks, start=3, series=series), expected)


def test_slice_pruning_preserves_max_drawdown(ticks, series):
    expected = []
    for symbol, times, prices in get_price_histories(TICKS):
        drawdowns = [1 - price / max(prices[: i + 1]) for i, price in enumerate(prices)]
        trough = drawdowns.index(max(drawdowns))
        peak = prices.index(max(prices[: trough + 1]))
        expected.append(
            (
                symbol,
                drawdowns[trough],
                times[peak],
                prices[peak],
                times[trough],
                prices[trough],
            )
        )
    assert_rows(compute_max_drawdowns(ticks, series), expected)


@pytest.mark.parametrize("period", [3 * SECOND, HOUR, DAY], ids=["tiny", "hour", "day"])
def test_spike_detection_spans_bar_boundaries(ticks, period):
    expected = []
    for symbol, times, prices in get_price_histories(TICKS):
        for i, price in enumerate(prices):
            rolling_median = statistics.median(prices[max(i - 5, 0) : i + 6])
            if not 0.8 <= price / rolling_median <= 1.2:
                expected.append((symbol, times[i], price, rolling_median))
    assert expected
    assert_rows(despike(ticks, period).select("symbol", inline("spikes")), expected)


def test_despiked_daily_bar_opens_with_first_non_spike_tick(spark):
    prices = {"09:00": 90.0, "10:00": 10.0, "11:00": 11.0, "12:00": 10.5, "13:00": 1.0}
    bars_df = despike(
        make_ticks_df(spark, *(("A", *tick) for tick in prices.items())), DAY
    )
    assert_rows(
        bars_df.drop("spikes"), [("A", at("00:00"), 10.0, 11.0, 10.0, 10.5, 3, 2)]
    )


def test_range_bars_limit_records_per_task_for_slowly_rising_symbol(spark, monkeypatch):
    rising_ticks = [
        ("UP", at("10:00") + i * SECOND, 100 + i / 2048) for i in range(6_000)
    ]
    original_run_leg = ranging._run_leg

    def run_with_size_check(slices, percent):
        if sum(slices["size"].to_pylist()) > 1_500 + 60:
            raise OverflowError("a leg is too long")
        return original_run_leg(slices, percent)

    monkeypatch.setattr(ranging, "_run_leg", run_with_size_check)
    options = {"series": Series("tx_time", MINUTE), "leg_records": 1_500}
    actual_df = build_range_bars(make_df(spark, TRADE, rising_ticks), **options)
    assert_rows(
        actual_df,
        brute_force_range_bars([dict(zip(TRADE.names, tick)) for tick in rising_ticks]),
    )


def test_range_bars_span_slice_boundaries(ticks, series):
    assert_rows(build_range_bars(ticks, series=series), brute_force_range_bars(TICKS))


@pytest.mark.parametrize("plan", [range_bars])
def test_range_bars_match_brute_force_on_full_tables(data_dir, plan, result):
    valid_ticks = [
        row
        for row in read_input_rows(data_dir, "ticks")
        if 0 < (row["price"] or 0) < math.inf
    ]
    assert_table_rows(result, brute_force_range_bars(valid_ticks))
