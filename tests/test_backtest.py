"""Test the breakout backtest against a reference loop that tracks the position bar by bar."""

import random
from operator import itemgetter

import pytest

from candlemill.functions.periods import MINUTE
from candlemill.operators.breakouts import breakout_trades
from candlemill.operators.series import Series
from candlemill.plans.common import OHLC_SQL, POSITIVE_TICKS_SQL
from candlemill.plans.market import backtest_breakout_job
from candlemill.schemas import BAR
from tests.compare import assert_rows, assert_table_rows, run_sql
from tests.rows import at, make_df, group_rows


def brute_force_trades(
    bars: list[dict], entry_bars: int, exit_bars: int
) -> list[tuple]:
    trades = []
    sorted_bars = sorted(bars, key=itemgetter("batch_time"))
    for symbol, symbol_bars in group_rows(sorted_bars, itemgetter("symbol")).items():
        fills = []
        for i, (bar, next_bar) in enumerate(zip(symbol_bars, symbol_bars[1:])):
            if len(fills) % 2:
                has_signal = all(
                    bar["close"] < prev["low"]
                    for prev in symbol_bars[max(i - exit_bars, 0) : i]
                )
            else:
                has_signal = i >= entry_bars and all(
                    bar["close"] > prev["high"]
                    for prev in symbol_bars[i - entry_bars : i]
                )
            fills += [(next_bar["batch_time"], next_bar["open"])] * has_signal
        equity = 1.0
        for entry_fill, exit_fill in zip(
            fills[::2], [*fills[1::2], (None, symbol_bars[-1]["close"])]
        ):
            equity *= exit_fill[1] / entry_fill[1]
            trades.append((symbol, *entry_fill, *exit_fill, equity))
    return trades


@pytest.mark.parametrize("plan", [backtest_breakout_job])
def test_backtest_job_matches_brute_force(data_dir, plan, result):
    sql = f"""
        SELECT symbol, date_trunc('minute', tx_time) AS batch_time, {OHLC_SQL}
        FROM {POSITIVE_TICKS_SQL} GROUP BY ALL"""
    assert_table_rows(
        result, brute_force_trades(run_sql(data_dir, sql).to_pylist(), 20, 10)
    )


@pytest.mark.parametrize(("entry_bars", "exit_bars"), [(3, 1), (1, 4)])
def test_positions_are_held_across_time_slices(spark, entry_bars, exit_bars):
    rng, rows = random.Random(2), []
    for symbol in "ABCDEFGH":
        for i in range(60):
            open_price, close_price = (float(rng.randint(10, 20)) for _ in range(2))
            low, high = sorted((open_price, close_price))
            rows.append(
                (symbol, at("10:00") + i * MINUTE, open_price, high, low, close_price)
            )
    expected = brute_force_trades(
        [dict(zip(BAR.names, row)) for row in rows], entry_bars, exit_bars
    )
    assert {exit_time is None for _, _, _, exit_time, _, _ in expected} == {False, True}
    result_df = breakout_trades(
        make_df(spark, BAR, rows),
        entry_bars,
        exit_bars,
        Series("batch_time", 7 * MINUTE),
    )
    assert_rows(result_df, expected)
