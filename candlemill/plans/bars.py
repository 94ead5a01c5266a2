"""Plans that aggregate historical ticks into OHLC bars."""

from pyspark.sql import DataFrame, SparkSession

from candlemill.jobs.bar_tables import (
    build_bar_tables,
    read_bar_tables,
    refresh_bar_tables,
)
from candlemill.jobs.screening import despike_ticks
from candlemill.jobs.tick_store import load_ticks
from candlemill.operators import bars
from candlemill.operators.activity_bars import bars_by_tick_count, bars_by_volume
from candlemill.operators.feed import parse_ticks
from candlemill.operators.range_bars import build_range_bars
from candlemill.plans.common import (
    FEED_SQL,
    FINITE_TICKS_SQL,
    NULLED_TICKS_SQL,
    OHLC_SQL,
    POSITIVE_TICKS_SQL,
    TIMES_SQL,
    make_scratch_paths,
    in_session_sql,
    create_tick_table,
)
from candlemill.session import run_concurrently
from candlemill.sources.inputs import input_path, read_input


def batch_bars_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the day, hour and minute bar tables from the ticks, and read them back."""
    paths = make_scratch_paths(spark, "target")
    build_bar_tables(spark, source=input_path(data_dir, "ticks"), **paths)
    return read_bar_tables(spark, paths["target"])


BATCH_BARS_SQL = f"""
SELECT granularity, symbol, date_trunc(granularity, tx_time) AS batch_time, {OHLC_SQL}
FROM {NULLED_TICKS_SQL}, (VALUES ('day'), ('hour'), ('minute')) AS periods(granularity)
GROUP BY ALL
"""


def refresh_bars_after_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the three bar tables, upsert new and corrected ticks, and rebuild the affected bars."""
    bars_path, rejects_path = make_scratch_paths(spark, "bars", "rejects").values()
    load_path = input_path(data_dir, "tick_loads")

    def create_and_load_tick_table() -> str:
        ticks_path = create_tick_table(spark, data_dir)
        load_ticks(spark, source=load_path, target=ticks_path, rejects=rejects_path)
        return ticks_path

    ticks_path, _ = run_concurrently(
        spark,
        create_and_load_tick_table,
        lambda: build_bar_tables(
            spark, source=input_path(data_dir, "ticks"), target=bars_path
        ),
    )
    return refresh_bar_tables(spark, load=load_path, ticks=ticks_path, target=bars_path)


REFRESHED_BARS_SQL = f"""
WITH loaded AS (
    SELECT symbol, tx_time, last(price ORDER BY load_seq) AS price, true AS touched
    FROM tick_loads WHERE symbol <> '' AND tx_time IS NOT NULL GROUP BY symbol, tx_time
), afterwards AS (
    SELECT * FROM loaded
    UNION ALL
    SELECT symbol, tx_time, price, false FROM ticks ANTI JOIN loaded USING (symbol, tx_time)
)
SELECT granularity, symbol, date_trunc(granularity, tx_time) AS batch_time, {OHLC_SQL}
FROM (SELECT * REPLACE (if(isfinite(price), price, NULL) AS price) FROM afterwards),
    (VALUES ('day'), ('hour'), ('minute')) AS periods(granularity)
GROUP BY ALL HAVING bool_or(touched)
"""


def custom_bucket_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build 5-minute, 15-minute, weekly and monthly bars."""
    periods = {name: name for name in ("5min", "15min", "week", "month")}
    return bars.build_bars_for_periods(read_input(spark, data_dir, "ticks"), periods)


CUSTOM_BUCKET_BARS_SQL = f"""
SELECT granularity, symbol,
    CASE granularity
        WHEN '5min' THEN time_bucket(INTERVAL 5 MINUTE, tx_time)
        WHEN '15min' THEN time_bucket(INTERVAL 15 MINUTE, tx_time)
        WHEN 'week' THEN date_trunc('week', tx_time)
        ELSE date_trunc('month', tx_time) END AS batch_time,
    {OHLC_SQL}, count(*) AS tick_count
FROM {NULLED_TICKS_SQL}, (VALUES ('5min'), ('15min'), ('week'), ('month')) AS periods(granularity)
GROUP BY ALL
"""


def session_hour_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build hourly bars for the regular trading session, aligned to the 09:30 open."""
    return bars.build_session_bars(read_input(spark, data_dir, "ticks"))


SESSION_HOUR_BARS_SQL = f"""
SELECT symbol, date_trunc('hour', tx_time - INTERVAL 30 MINUTE) + INTERVAL 30 MINUTE AS batch_time,
    {OHLC_SQL}, count(*) AS tick_count
FROM {NULLED_TICKS_SQL} WHERE {in_session_sql("tx_time")} GROUP BY ALL
"""


def local_day_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build daily bars by local date in the New York and Sydney time zones."""
    time_zones = ["America/New_York", "Australia/Sydney"]
    return bars.build_local_day_bars(read_input(spark, data_dir, "ticks"), time_zones)


LOCAL_DAY_BARS_SQL = f"""
SELECT time_zone, symbol, local_date, timezone(time_zone, local_date::TIMESTAMP) AS batch_time,
    {OHLC_SQL}
FROM (
    SELECT *, timezone(time_zone, tx_time::TIMESTAMPTZ)::DATE AS local_date
    FROM {NULLED_TICKS_SQL},
        (VALUES ('America/New_York'), ('Australia/Sydney')) AS zones(time_zone)
) GROUP BY ALL
"""


def volume_price_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build hourly bars with traded volume and volume-weighted average price (VWAP)."""
    return bars.build_volume_bars(read_input(spark, data_dir, "ticks"))


VOLUME_PRICE_BARS_SQL = f"""
SELECT symbol, date_trunc('hour', tx_time) AS batch_time, {OHLC_SQL}, count(*) AS tick_count,
    coalesce(sum(traded), 0)::BIGINT AS volume, sum(price * traded) / sum(traded) AS vwap
FROM (SELECT *, if(volume > 0, volume, NULL) AS traded FROM {POSITIVE_TICKS_SQL}) GROUP BY ALL
"""


def order_flow_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly buy, sell and unclassified volume and order flow imbalance per symbol."""
    return bars.build_order_flow_bars(read_input(spark, data_dir, "ticks"))


ORDER_FLOW_BARS_SQL = """
SELECT *, (buy_volume - sell_volume) / nullif(buy_volume + sell_volume, 0) AS imbalance
FROM (
    SELECT symbol, date_trunc('hour', tx_time) AS batch_time,
        coalesce(sum(volume) FILTER (side = 'buy'), 0)::BIGINT AS buy_volume,
        coalesce(sum(volume) FILTER (side = 'sell'), 0)::BIGINT AS sell_volume,
        coalesce(sum(volume) FILTER (side NOT IN ('buy', 'sell')), 0)::BIGINT AS other_volume
    FROM (SELECT *, lower(trim(coalesce(matched_by, ''), ' ')) AS side FROM ticks WHERE volume > 0)
    GROUP BY ALL
)
"""


def tick_count_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build 50-tick bars, so that more active periods produce more bars."""
    return bars_by_tick_count(read_input(spark, data_dir, "ticks"))


TICK_COUNT_BARS_SQL = f"""
SELECT symbol, bar_no, {OHLC_SQL}, {TIMES_SQL}, count(*) AS tick_count
FROM (
    SELECT *, (row_number() OVER (PARTITION BY symbol ORDER BY tx_time) - 1) // 50 AS bar_no
    FROM {FINITE_TICKS_SQL}
) GROUP BY ALL
"""


def equal_volume_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build volume bars of approximately 10,000 traded units each."""
    return bars_by_volume(read_input(spark, data_dir, "ticks"))


EQUAL_VOLUME_BARS_SQL = f"""
SELECT symbol, (before // 10000)::BIGINT AS bar_no, {OHLC_SQL}, {TIMES_SQL},
    sum(volume)::BIGINT AS volume
FROM (
    SELECT *, sum(volume) OVER (PARTITION BY symbol ORDER BY tx_time) - volume AS before
    FROM {FINITE_TICKS_SQL} WHERE volume > 0
) GROUP BY ALL
"""


def range_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build range bars that close when the high-low range reaches 1%."""
    return build_range_bars(read_input(spark, data_dir, "ticks"))


def despiked_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build hourly bars excluding price outliers, which are written to a separate table."""
    return despike_ticks(
        spark,
        ticks=input_path(data_dir, "ticks"),
        **make_scratch_paths(spark, "spikes"),
    )


DESPIKED_BARS_SQL = f"""
WITH nearby AS (
    SELECT *, list_sort(list(price) OVER (
        PARTITION BY symbol ORDER BY tx_time ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING)) AS prices
    FROM {POSITIVE_TICKS_SQL}
), marked AS (
    SELECT *, price / ((prices[(len(prices) + 1) // 2] + prices[len(prices) // 2 + 1]) / 2)
        BETWEEN 0.8::DOUBLE AND 1.2::DOUBLE AS sound
    FROM nearby
)
SELECT symbol, date_trunc('hour', tx_time) AS batch_time,
    first(price ORDER BY tx_time) FILTER (sound) AS open, max(price) FILTER (sound) AS high,
    min(price) FILTER (sound) AS low, last(price ORDER BY tx_time) FILTER (sound) AS close,
    count(*) FILTER (sound) AS tick_count, count(*) FILTER (NOT sound) AS spike_count
FROM marked GROUP BY ALL
"""


def history_plus_live_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build hourly bars from the deduplicated union of historical and live feed ticks."""
    feed_df = parse_ticks(read_input(spark, data_dir, "feed_lines"))
    return bars.build_overlaid_bars(read_input(spark, data_dir, "ticks"), feed_df)


HISTORY_PLUS_LIVE_BARS_SQL = f"""
WITH {FEED_SQL}, kept AS (
    SELECT * FROM (
        SELECT symbol, tx_time, price, line_no FROM feed
        UNION ALL SELECT symbol, tx_time, price, NULL FROM {FINITE_TICKS_SQL}
    ) QUALIFY row_number() OVER (PARTITION BY symbol, tx_time ORDER BY line_no DESC NULLS LAST) = 1
)
SELECT symbol, date_trunc('hour', tx_time) AS batch_time, {OHLC_SQL},
    count(*) AS tick_count, count(line_no) AS feed_count
FROM kept GROUP BY ALL
"""
