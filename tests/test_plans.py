"""Tests that every plan expressible in SQL returns exactly the rows of its reference query."""

import pytest

from candlemill.plans import (
    bars,
    feed,
    indicators,
    market,
    quality,
    stored_bars,
    streams,
    ticks,
)
from tests.compare import assert_same_table, run_sql

EXPECTED_SQL_BY_PLAN = {
    bars.batch_bars_job: bars.BATCH_BARS_SQL,
    bars.refresh_bars_after_load: bars.REFRESHED_BARS_SQL,
    bars.custom_bucket_bars: bars.CUSTOM_BUCKET_BARS_SQL,
    bars.session_hour_bars: bars.SESSION_HOUR_BARS_SQL,
    bars.local_day_bars: bars.LOCAL_DAY_BARS_SQL,
    bars.volume_price_bars: bars.VOLUME_PRICE_BARS_SQL,
    bars.order_flow_bars: bars.ORDER_FLOW_BARS_SQL,
    bars.tick_count_bars: bars.TICK_COUNT_BARS_SQL,
    bars.equal_volume_bars: bars.EQUAL_VOLUME_BARS_SQL,
    bars.despiked_bars: bars.DESPIKED_BARS_SQL,
    bars.history_plus_live_bars: bars.HISTORY_PLUS_LIVE_BARS_SQL,
    feed.parse_feed_lines: feed.FEED_TICKS_SQL,
    feed.parse_feed_decimal_fraction: feed.DECIMAL_FEED_TICKS_SQL,
    feed.quarantine_feed_lines: feed.QUARANTINED_LINES_SQL,
    feed.encode_tick_lines: feed.TICK_LINES_SQL,
    indicators.moving_average_bands: indicators.MOVING_AVERAGE_BANDS_SQL,
    indicators.ema_macd: indicators.EMA_MACD_SQL,
    indicators.relative_strength_true_range: indicators.STRENGTH_AND_RANGE_SQL,
    indicators.heikin_ashi_bars: indicators.HEIKIN_ASHI_SQL,
    market.daily_returns: market.DAILY_RETURNS_SQL,
    market.daily_volatility: market.DAILY_VOLATILITY_SQL,
    market.top_movers: market.TOP_MOVERS_SQL,
    market.market_breadth_index: market.MARKET_BREADTH_SQL,
    market.market_beta: market.MARKET_BETA_SQL,
    market.correlated_peers: market.CORRELATED_PEERS_SQL,
    market.comoving_groups: market.COMOVING_GROUPS_SQL,
    market.approx_busiest_symbols: market.BUSIEST_SYMBOLS_SQL,
    market.value_at_risk: market.VALUE_AT_RISK_SQL,
    quality.reconcile_batch_and_feed: quality.RECONCILIATION_SQL,
    quality.audit_stored_bars: quality.BAR_FAULTS_SQL,
    quality.tick_quality_report: quality.TICK_QUALITY_SQL,
    quality.trading_calendar: quality.TRADING_CALENDAR_SQL,
    quality.bar_lifetime_costs: quality.LIFETIME_COSTS_SQL,
    quality.feed_resends: quality.FEED_RESENDS_SQL,
    quality.misspelled_symbols: quality.RARE_SPELLINGS_SQL,
    quality.feed_outages: quality.FEED_OUTAGES_SQL,
    stored_bars.fold_partial_bars: stored_bars.MERGED_PARTIAL_BARS_SQL,
    stored_bars.merge_touched_bars: stored_bars.TOUCHED_BARS_SQL,
    stored_bars.compact_bar_log: stored_bars.COMPACTED_BARS_SQL,
    stored_bars.expire_bars: stored_bars.LIVE_STORED_BARS_SQL,
    stored_bars.roll_up_minute_bars: stored_bars.ROLLED_UP_BARS_SQL,
    stored_bars.backfill_stored_bars: stored_bars.BACKFILLED_BARS_SQL,
    stored_bars.repair_late_bars: stored_bars.REPAIRED_BARS_SQL,
    stored_bars.export_bars_csv_job: stored_bars.ALL_STORED_BARS_SQL,
    stored_bars.restore_bars_from_csv: stored_bars.RESTORED_BARS_SQL,
    stored_bars.gap_filled_bars: stored_bars.GAP_FILLED_BARS_SQL,
    stored_bars.recent_bars: stored_bars.RECENT_BARS_SQL,
    stored_bars.read_bar_range: stored_bars.REQUESTED_BARS_SQL,
    stored_bars.split_adjusted_bars: stored_bars.ADJUSTED_BARS_SQL,
    streams.publish_bars_job: streams.PUBLISHED_BARS_SQL,
    streams.stream_merge_job: streams.FEED_MERGED_BARS_SQL,
    streams.stream_snapshot_job: streams.LAST_SNAPSHOT_SQL,
    streams.stream_state_job: streams.ON_TIME_BARS_SQL,
    streams.stream_tick_archive: streams.TICK_ARCHIVE_SQL,
    streams.settle_feed_into_history: streams.SETTLED_TICKS_SQL,
    streams.stream_closed_bars: streams.CLOSED_BARS_SQL,
    streams.stream_bar_revisions: streams.BAR_REVISIONS_SQL,
    streams.stream_late_ticks: streams.LATE_TICKS_SQL,
    streams.stream_feed_throughput: streams.FEED_THROUGHPUT_SQL,
    streams.stream_silent_symbols: streams.SILENCES_SQL,
    streams.stream_crash_recovery: streams.COUNTED_FEED_BARS_SQL,
    streams.stream_hour_day_bars: streams.HOUR_AND_DAY_BARS_SQL,
    streams.stream_latest_prices: streams.QUOTE_BOARD_SQL,
    streams.stream_sliding_bars: streams.SLIDING_BARS_SQL,
    streams.stream_trading_bursts: streams.TRADING_BURSTS_SQL,
    streams.stream_price_jump_alerts: streams.PRICE_JUMP_ALERTS_SQL,
    ticks.load_ticks_job: ticks.LOADED_TICKS_SQL,
    ticks.dedup_tick_loads: ticks.DEDUPLICATED_LOADS_SQL,
    ticks.preview_tick_load: ticks.LOAD_PREVIEW_SQL,
    ticks.export_ticks_csv_job: ticks.ALL_TICKS_SQL,
    ticks.retire_old_ticks: ticks.RETIRED_BARS_SQL,
    ticks.session_ticks: ticks.SESSION_TICKS_SQL,
    ticks.latest_prices: ticks.LATEST_PRICES_SQL,
    ticks.clamped_running_level: ticks.CLAMPED_LEVEL_SQL,
    ticks.time_weighted_price: ticks.TIME_WEIGHTED_PRICE_SQL,
    ticks.price_marks: ticks.PRICE_MARKS_SQL,
    ticks.max_drawdown: ticks.MAX_DRAWDOWN_SQL,
}


@pytest.mark.parametrize("plan", EXPECTED_SQL_BY_PLAN)
def test_plan_matches_reference_sql(data_dir, plan, result):
    assert_same_table(result, run_sql(data_dir, EXPECTED_SQL_BY_PLAN[plan]))
