"""Tests for physical plan properties that affect scaling but are invisible in small results."""

import re

import pytest

from candlemill.jobs.tick_store import preview_load
from candlemill.operators.bars import build_bars
from candlemill.operators.spikes import despike
from candlemill.operators.ticks import clamped_level
from candlemill.plans import bars, feed, indicators, market, stored_bars, ticks
from candlemill.plans.registry import all_plans
from candlemill.schemas import TICK_LOAD, TRADE
from candlemill.session import session_setting
from candlemill.sources.catalog import read_source
from candlemill.sources.inputs import input_path, read_input
from tests.compare import get_physical_plan
from tests.rows import at, make_df


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"\bExchange ", plan))


@pytest.mark.parametrize("plan", all_plans().values())
def test_plans_avoid_cross_joins_and_row_wise_python_udfs(plan, physical_plan):
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", physical_plan
    )


@pytest.mark.parametrize("operator", [despike, clamped_level])
def test_two_pass_operators_reuse_scan_and_shuffle(spark, awkward_dir, operator):
    df = operator(read_source(spark, input_path(awkward_dir, "ticks"), TRADE))
    df.toArrow()
    final_plan = get_physical_plan(df).partition("Initial Plan")[0]
    assert "ReusedExchange" in final_plan
    assert final_plan.count("FileScan") == 1


@pytest.mark.parametrize(
    "build",
    [
        bars.tick_count_bars,
        bars.equal_volume_bars,
        indicators.ema_macd,
        indicators.heikin_ashi_bars,
    ],
)
def test_look_back_scans_input_once(spark, awkward_dir, build):
    df = build(spark, awkward_dir)
    df.toArrow()
    assert get_physical_plan(df).partition("Initial Plan")[0].count("FileScan") == 1


def test_build_bars_prunes_columns_and_pre_aggregates_before_single_shuffle(
    spark, sample_dir
):
    plan = get_physical_plan(
        build_bars(read_input(spark, sample_dir, "ticks"), "minute")
    )
    assert "ReadSchema: struct<symbol:string,tx_time:timestamp,price:double>" in plan
    assert "partial_min_by" in plan.partition("Exchange")[2]
    assert count_shuffles(plan) == 1
    assert "Sort" not in plan


@pytest.mark.parametrize("build", [bars.custom_bucket_bars, bars.local_day_bars])
def test_multi_period_bars_scan_once_and_aggregate_before_explode(
    spark, sample_dir, build
):
    plan = get_physical_plan(build(spark, sample_dir))
    after_explode, _, before_explode = plan.partition("Generate")
    assert (
        plan.count("FileScan"),
        count_shuffles(before_explode),
        count_shuffles(after_explode),
    ) == (1, 1, 1)
    assert "partial_min_by" in before_explode


def test_feed_parsing_uses_one_regex_match_and_no_shuffle(spark, sample_dir):
    plan = get_physical_plan(feed.parse_feed_lines(spark, sample_dir))
    assert (plan.count("RLIKE"), count_shuffles(plan)) == (1, 0)


def test_preview_load_pushes_down_date_filters(spark, sample_dir):
    load_df = make_df(
        spark,
        TICK_LOAD,
        [(1, "A", 1.0, at("2024-02-06")), (2, "A", 1.0, at("2024-03-06"))],
    )
    preview_df = preview_load(
        spark, source=load_df, ticks=input_path(sample_dir, "ticks")
    )
    with session_setting(spark, "spark.sql.maxMetadataStringLength", 1_000):
        pushed_filters = get_physical_plan(preview_df).partition("PushedFilters")[2]
    assert re.search(
        r"Or\(And\(GreaterThanOrEqual\(tx_time.*LessThan\(tx_time,2024-03-07",
        pushed_filters,
    )


def test_symbol_sketches_are_built_before_first_shuffle(spark, sample_dir):
    plan = get_physical_plan(market.approx_active_symbols(spark, sample_dir))
    assert "partial_hll_sketch_agg" in plan.rpartition("Exchange")[2]


def test_price_filters_are_pushed_down(spark, sample_dir):
    pushed_filters = get_physical_plan(
        ticks.latest_prices(spark, sample_dir)
    ).partition("PushedFilters")[2]
    assert "IsNotNull(price)" in pushed_filters
    assert "LessThan(price,Infinity)" in pushed_filters


@pytest.mark.parametrize("build", [stored_bars.recent_bars, market.top_movers])
def test_rankings_apply_window_group_limit_before_shuffle(spark, sample_dir, build):
    assert re.search(
        r"WindowGroupLimit .* Partial", get_physical_plan(build(spark, sample_dir))
    )


@pytest.mark.parametrize(
    "build",
    [
        bars.tick_count_bars,
        bars.equal_volume_bars,
        ticks.clamped_running_level,
        ticks.max_drawdown,
        ticks.time_weighted_price,
    ],
)
def test_tick_windows_are_partitioned_by_time_slice(spark, awkward_dir, build):
    windows = re.findall(
        r"Window .*, \[(.*?)\], \[(.*?)\]\n",
        get_physical_plan(build(spark, awkward_dir)),
    )
    tick_partition_specs = [spec for spec, order_by in windows if "tx_time" in order_by]
    assert tick_partition_specs
    assert all("slice_start" in spec for spec in tick_partition_specs)
