"""Tests that compare the models with exact computations and with baselines on held-out data."""

from datetime import date, timedelta

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when, xxhash64

from candlemill.models.activity_clusters import cluster_profiles
from candlemill.models.direction import predict_direction
from candlemill.models.factors import compute_principal_factors
from candlemill.models.range_forecast import forecast_ranges
from candlemill.models.unusual_days import rank_unusual_days
from candlemill.operators.returns import compute_daily_returns
from candlemill.plans import models
from candlemill.plans.common import FINITE_BARS_SQL, POSITIVE_TICKS_SQL, in_session_sql
from candlemill.plans.market import DAILY_RETURNS_SQL
from candlemill.schemas import BAR_KEY, DATE, DOUBLE, LONG, STRING, TRADE, build_schema
from candlemill.sources.inputs import read_input
from tests.compare import assert_same_table, run_sql
from tests.rows import at, make_df

DIRECTION_EXAMPLES = f"""(
    SELECT symbol, batch_time, lead(close) OVER history > close AS went_up,
        lead(batch_time) OVER history AS next_time,
        date_trunc('day', max(batch_time) OVER ()) - INTERVAL 6 DAY AS cutoff
    FROM {FINITE_BARS_SQL} WINDOW history AS (PARTITION BY symbol ORDER BY batch_time)
    QUALIFY next_time IS NOT NULL
)"""
RANGE_EXAMPLES = f"""(
    SELECT *, trade_date > max(trade_date) OVER () - 14 AS held_out
    FROM (
        SELECT symbol, tx_time::DATE AS trade_date, ln(max(price) / min(price)) AS log_range
        FROM {POSITIVE_TICKS_SQL} GROUP BY ALL
    ) QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY trade_date) > 5
)"""


def query_scalar(data_dir: str, sql: str) -> float:
    return run_sql(data_dir, sql)[0][0].as_py()


@pytest.mark.parametrize("plan", [models.next_bar_direction])
def test_direction_model_scores_every_bar_in_holdout_week(data_dir, plan, result):
    sql = f"SELECT symbol, batch_time, went_up FROM {DIRECTION_EXAMPLES} WHERE batch_time >= cutoff"
    assert_same_table(result.drop_columns("probability"), run_sql(data_dir, sql))
    assert all(
        0 <= probability <= 1 for probability in result["probability"].to_pylist()
    )


def test_direction_model_beats_baseline_without_lookahead(spark, sample_dir):
    bars_df = read_input(spark, sample_dir, "stored_bars")
    scored = predict_direction(bars_df)
    pdf = scored.rows.toArrow().to_pandas().set_index(BAR_KEY)
    sql = f"SELECT avg(went_up::INT) FROM {DIRECTION_EXAMPLES} WHERE next_time < cutoff"
    base_rate = query_scalar(sample_dir, sql)
    errors = [
        ((pred - pdf.went_up) ** 2).mean() for pred in (pdf.probability, base_rate)
    ]
    assert [scored.model_error, scored.baseline_error] == pytest.approx(errors)
    assert scored.model_error < scored.baseline_error

    cutoff = (
        pdf.index.get_level_values("batch_time").max().replace(hour=12).to_pydatetime()
    )
    truncated_df = predict_direction(bars_df.filter(col("batch_time") < cutoff)).rows
    truncated_pdf = truncated_df.toArrow().to_pandas().set_index(BAR_KEY)
    assert 0 < len(truncated_pdf) < len(pdf)
    np.testing.assert_allclose(
        truncated_pdf.probability, pdf.probability[truncated_pdf.index], rtol=1e-6
    )


@pytest.mark.parametrize("plan", [models.daily_range_forecast])
def test_range_forecast_covers_every_day_in_two_week_holdout(data_dir, plan, result):
    sql = f"SELECT symbol, trade_date, log_range FROM {RANGE_EXAMPLES} WHERE held_out"
    assert_same_table(result.drop_columns("forecast"), run_sql(data_dir, sql))
    assert all(0 <= forecast < np.inf for forecast in result["forecast"].to_pylist())


def test_range_forecast_beats_baseline_without_same_day_leakage(spark, sample_dir):
    daily_df = compute_daily_returns(read_input(spark, sample_dir, "ticks"))
    key = ["symbol", "trade_date"]
    scored = forecast_ranges(daily_df)
    pdf = scored.rows.toArrow().to_pandas().sort_values(key)
    sql = f"SELECT median(log_range) FROM {RANGE_EXAMPLES} WHERE NOT held_out"
    median = query_scalar(sample_dir, sql)
    mae, baseline_mae = (
        (pred - pdf.log_range).abs().mean() for pred in (pdf.forecast, median)
    )
    assert (scored.model_error, scored.baseline_error) == pytest.approx(
        (mae, baseline_mae), rel=1e-3
    )
    assert mae < baseline_mae

    is_last_day = col("trade_date") == pdf.trade_date.max()
    overrides = {
        name: when(is_last_day, 9).otherwise(daily_df[name])
        for name in daily_df.columns[2:]
    }
    rerun_pdf = (
        forecast_ranges(daily_df.withColumns(overrides))
        .rows.toArrow()
        .to_pandas()
        .sort_values(key)
    )
    np.testing.assert_allclose(rerun_pdf.forecast, pdf.forecast, rtol=1e-9)


def test_range_forecast_beats_baseline_with_frequent_spikes(spark, sample_dir):
    daily_df = compute_daily_returns(read_input(spark, sample_dir, "ticks"))
    has_spike = xxhash64("symbol", "trade_date") % 7 == 0
    spiked_df = daily_df.withColumn(
        "log_range", when(has_spike, 2.3).otherwise(daily_df.log_range)
    )
    scored = forecast_ranges(spiked_df)
    assert scored.model_error < scored.baseline_error


def test_range_forecast_learns_alternating_pattern_from_ten_training_rows(spark):
    mondays = [
        ("A", date(2024, 1, 1) + timedelta(weeks=n), (0.01, 0.09)[n % 2])
        for n in range(17)
    ]
    scored = forecast_ranges(
        make_df(
            spark,
            build_schema(symbol=STRING, trade_date=DATE, log_range=DOUBLE),
            mondays,
        )
    )
    assert scored.rows.count() == 2
    assert scored.model_error < 0.001


@pytest.mark.parametrize("plan", [models.activity_profile_clusters])
def test_profiles_are_assigned_to_nearest_of_four_centroids(
    data_dir, sample_dir, plan, result
):
    sql = f"""
        SELECT symbol, hour(tx_time - INTERVAL 570 MINUTE) AS hour, count(*) AS ticks
        FROM ticks WHERE {in_session_sql("tx_time")} GROUP BY ALL"""
    counts = (
        run_sql(data_dir, sql)
        .to_pandas()
        .pivot(index="symbol", columns="hour")
        .fillna(0)
    )
    counts = counts[counts.sum(axis=1) >= 50]
    pdf = result.to_pandas().set_index("symbol").sort_index()
    assert pdf.tick_count.to_dict() == counts.sum(axis=1).to_dict()
    if pdf.empty:
        return
    profiles = counts.div(pdf.tick_count, axis=0).to_numpy()
    labels = pdf.cluster_id.to_numpy()
    assert set(labels) == {0, 1, 2, 3}
    centroids = np.array(
        [profiles[labels == cluster].mean(axis=0) for cluster in range(4)]
    )
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    np.testing.assert_allclose(pdf.distance, distances.min(axis=1), atol=1e-12)
    if data_dir == sample_dir:
        assert (pdf.distance**2).sum() <= 0.6 * (
            (profiles - profiles.mean(axis=0)) ** 2
        ).sum()


@pytest.mark.parametrize("shares", [[0.5], [0.5, 0.25], [0.5, 0.500001, 0.501, 1.0]])
def test_cluster_count_matches_distinct_profile_count(spark, shares):
    schema = build_schema(
        symbol=STRING, tick_count=LONG, **{f"share_{n}": DOUBLE for n in range(7)}
    )
    first_hour_shares = enumerate([0.5] * 30 + shares)
    profiles = [
        (f"S{n}", 50, share, *[(1 - share) / 6] * 6) for n, share in first_hour_shares
    ]
    rows = cluster_profiles(make_df(spark, schema, profiles)).collect()
    assert {row.cluster_id for row in rows} == set(range(len(shares)))
    assert max(row.distance for row in rows) < 1e-12


@pytest.mark.parametrize("plan", [models.return_factors])
def test_factors_match_exact_svd(data_dir, plan, result):
    daily_pdf = run_sql(data_dir, DAILY_RETURNS_SQL).to_pandas()
    returns = daily_pdf.pivot(index="trade_date", columns="symbol", values="day_return")
    clipped = returns.dropna(axis=1, thresh=10).clip(-0.2, 0.2)
    assert result.num_rows == 3 * len(clipped.columns)
    if clipped.empty:
        return
    _, singular_values, components = np.linalg.svd((clipped - clipped.mean()).fillna(0))
    for factor, pdf in result.to_pandas().set_index("symbol").groupby("factor"):
        loadings = pdf.loading[clipped.columns].to_numpy()
        expected = components[factor - 1]
        np.testing.assert_allclose(
            loadings * np.sign(loadings @ expected), expected, atol=1e-8
        )
        explained_variance_ratio = (
            singular_values[factor - 1] ** 2 / (singular_values**2).sum()
        )
        np.testing.assert_allclose(pdf.variance_share, explained_variance_ratio)


def test_factors_match_exact_svd_when_input_needs_multiple_passes(spark):
    returns = np.random.default_rng(1).normal(0, 0.01, (6_100, 80))
    day, symbol = np.indices(returns.shape).reshape(2, -1)
    columns = {"trade_date": day.astype("datetime64[D]"), "day_return": returns.ravel()}
    daily_df = spark.createDataFrame(
        pa.table({"symbol": (symbol + 100).astype(str)} | columns)
    )
    actual = (
        compute_principal_factors(daily_df)
        .toArrow()
        .sort_by([("factor", "ascending"), ("symbol", "ascending")])
    )
    expected = np.linalg.svd(returns - returns.mean(axis=0), full_matrices=False)[2][:3]
    np.testing.assert_allclose(
        np.abs(actual["loading"]), np.abs(expected.ravel()), atol=1e-6
    )


@pytest.mark.parametrize("plan", [models.unusual_trading_days])
def test_every_day_is_ranked_for_symbols_with_enough_history(data_dir, plan, result):
    sql = f"""
        SELECT symbol, trade_date FROM ({DAILY_RETURNS_SQL})
        QUALIFY count(*) OVER (PARTITION BY symbol) >= 10"""
    assert_same_table(result.select(["symbol", "trade_date"]), run_sql(data_dir, sql))
    for _, pdf in result.to_pandas().sort_values("place").groupby("symbol"):
        assert list(pdf.place) == list(range(1, len(pdf) + 1))
        assert np.isfinite(pdf.score).all() and pdf.score.is_monotonic_decreasing


def test_only_injected_anomalies_are_flagged_with_correct_cause(spark):
    ticks = []
    for day in range(30):
        price = (150.0 if day >= 10 else 100.0) + day % 3 / 10
        prices = [price, price * (1.4 if day == 15 else 1.005)] + [price] * (
            90 if day == 20 else 8
        )
        start = at("2024-03-01 10:00") + timedelta(days=day)
        ticks += [("A", start + timedelta(seconds=n), p) for n, p in enumerate(prices)]
    unusual_df = rank_unusual_days(
        compute_daily_returns(make_df(spark, TRADE, ticks))
    ).filter("is_unusual")
    assert dict(unusual_df.select("main_cause", "trade_date").collect()) == {
        "return": date(2024, 3, 11),
        "range": date(2024, 3, 16),
        "activity": date(2024, 3, 21),
    }
    assert unusual_df.count() == 3
