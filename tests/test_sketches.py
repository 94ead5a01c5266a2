"""Tests that sketch estimates match exact results within their error bounds."""

import math
from collections.abc import Mapping

import pyarrow as pa
import pytest

from candlemill.operators.sketches import (
    PRICE_QUANTILES,
    active_symbols,
    compute_price_quantiles,
)
from candlemill.plans import market, streams
from candlemill.plans.common import FEED_SQL
from candlemill.streaming.windows import DELAY_QUANTILES
from tests.compare import run_sql


def index_rows_by_key(table: pa.Table, *key_columns: str) -> dict[tuple, dict]:
    rows_by_key = {
        tuple(row[name] for name in key_columns): row for row in table.to_pylist()
    }
    assert len(rows_by_key) == table.num_rows
    return rows_by_key


def assert_quantiles(
    row: Mapping, values: list, quantiles: dict[str, float], rank_error: float
) -> None:
    assert row["tick_count"] == len(values)
    for name, quantile in quantiles.items():
        min_rank = max(math.floor((quantile - rank_error) * len(values)), 1)
        assert (
            row[name]
            in sorted(values)[
                min_rank - 1 : math.ceil((quantile + rank_error) * len(values))
            ]
        )


@pytest.mark.parametrize("plan", [market.approx_active_symbols])
def test_distinct_symbol_counts_are_within_tolerance(data_dir, plan, result):
    sql = """
        SELECT granularity, date_trunc(granularity, tx_time) AS period_start,
            count(*) AS ticks, count(DISTINCT symbol) AS symbols
        FROM ticks, unnest(['hour', 'day', 'week']) AS periods(granularity) GROUP BY ALL"""
    key_columns = "granularity", "period_start"
    estimated = index_rows_by_key(result, *key_columns)
    exact = index_rows_by_key(run_sql(data_dir, sql), *key_columns)
    assert estimated.keys() == exact.keys()
    for period, row in estimated.items():
        assert row["tick_count"] == exact[period]["ticks"]
        assert row["active_symbols"] == pytest.approx(
            exact[period]["symbols"], rel=0.05, abs=2
        )
        assert row["active_symbols"] >= 1


@pytest.mark.parametrize("plan", [market.approx_price_quantiles])
def test_price_quantiles_are_within_tolerance(data_dir, plan, result):
    sql = """
        SELECT symbol, tx_time::DATE AS trade_date, list(price) AS prices
        FROM ticks WHERE isfinite(price) GROUP BY ALL"""
    key_columns = "symbol", "trade_date"
    estimated = index_rows_by_key(result, *key_columns)
    exact = index_rows_by_key(run_sql(data_dir, sql), *key_columns)
    assert estimated.keys() == exact.keys()
    for symbol_day, row in estimated.items():
        assert_quantiles(row, exact[symbol_day]["prices"], PRICE_QUANTILES, 0.01)


@pytest.mark.parametrize("plan", [streams.stream_delay_quantiles])
def test_delay_quantiles_are_within_tolerance(data_dir, plan, result):
    sql = f"""
        WITH {FEED_SQL} SELECT date_trunc('hour', received_at) AS hour_start,
            list(epoch_us(received_at) - epoch_us(tx_time)) AS micros
        FROM feed GROUP BY ALL"""
    estimated = index_rows_by_key(result, "hour_start")
    exact = index_rows_by_key(run_sql(data_dir, sql), "hour_start")
    assert estimated.keys() == exact.keys()
    for hour, row in estimated.items():
        delays_ms = [micros // 1_000 for micros in exact[hour]["micros"]]
        assert_quantiles(row, delays_ms, DELAY_QUANTILES, 0.005)


def test_estimates_are_within_tolerance_after_sketch_compression(spark):
    row_count = 100_003
    ticks_df = spark.range(row_count, numPartitions=8).selectExpr(
        "string(id) AS symbol",
        "timestamp_millis(id * 100) AS tx_time",
        f"double(id * 7919 % {row_count}) AS price",
    )
    (daily_counts,) = active_symbols(ticks_df, ["day"]).collect()
    assert daily_counts.active_symbols == pytest.approx(row_count, rel=0.05)
    (row,) = compute_price_quantiles(
        ticks_df.selectExpr("'A' AS symbol", "tx_time", "price")
    ).collect()
    assert_quantiles(row, list(range(row_count)), PRICE_QUANTILES, 0.01)
