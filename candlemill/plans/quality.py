"""Data quality checks for the ticks, stored bars and feed."""

from pyspark.sql import DataFrame, SparkSession

from candlemill.operators import quality
from candlemill.operators.feed import parse_ticks
from candlemill.operators.market_days import classify_days
from candlemill.operators.spellings import find_symbol_variants
from candlemill.plans.common import (
    FEED_OHLC_SQL,
    FEED_SQL,
    FINITE_TICKS_SQL,
    OHLC_SQL,
    in_session_sql,
)
from candlemill.sources.inputs import read_input


def reconcile_batch_and_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile minute bars from the tick history and the feed, per symbol and day."""
    feed_df = parse_ticks(read_input(spark, data_dir, "feed_lines"))
    return quality.reconcile(read_input(spark, data_dir, "ticks"), feed_df)


RECONCILIATION_SQL = f"""
WITH {FEED_SQL}, f AS (
    SELECT symbol, batch_time, {FEED_OHLC_SQL} FROM feed GROUP BY ALL
), b AS (
    SELECT symbol, date_trunc('minute', tx_time) AS batch_time, {OHLC_SQL}
    FROM {FINITE_TICKS_SQL} GROUP BY ALL
), compared AS (
    SELECT symbol, batch_time::DATE AS trade_date, CASE
        WHEN f.open IS NULL THEN 'batch' WHEN b.open IS NULL THEN 'feed'
        WHEN (f.open, f.high, f.low, f.close) = (b.open, b.high, b.low, b.close) THEN 'equal'
        ELSE 'different' END AS outcome
    FROM f FULL JOIN b USING (symbol, batch_time)
)
SELECT symbol, trade_date,
    count(*) FILTER (outcome = 'equal') AS equal_bars,
    count(*) FILTER (outcome = 'different') AS different_bars,
    count(*) FILTER (outcome = 'batch') AS batch_only,
    count(*) FILTER (outcome = 'feed') AS feed_only
FROM compared GROUP BY ALL
"""


def audit_stored_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the stored minute bars and return one row per rule violation."""
    return quality.find_bar_violations(read_input(spark, data_dir, "stored_bars"))


BAR_FAULTS_SQL = """
WITH bars AS (
    SELECT *, [p FOR p IN [open, high, low, close] IF isfinite(p)] AS finite,
        [epoch_us(t) - epoch_us(batch_time) FOR t IN [open_time, close_time]] AS offsets
    FROM stored_bars
), checked AS (
    SELECT symbol, batch_time, unnest([
        if(len(finite) < 4, 'missing_price', NULL),
        if(list_min(finite) <= 0, 'non_positive', NULL),
        if(len(finite) = 4 AND (open < low OR close < low OR open > high OR close > high),
            'price_order', NULL),
        if(list_count(offsets) < 2, 'missing_time', NULL),
        if(open_time > close_time, 'time_order', NULL),
        if(list_min(offsets) < 0 OR list_max(offsets) >= 60000000, 'outside_minute', NULL),
        if(batch_time <> date_trunc('minute', batch_time), 'unaligned', NULL)
    ]) AS fault FROM bars
)
SELECT * FROM checked WHERE fault IS NOT NULL
"""


def tick_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report invalid prices and volumes, off-session ticks and longest gap per symbol and day."""
    return quality.compute_tick_quality(read_input(spark, data_dir, "ticks"))


TICK_QUALITY_SQL = f"""
SELECT symbol, tx_time::DATE AS trade_date, count(*) AS tick_count,
    count(*) FILTER (price IS NULL) AS null_prices,
    count(*) FILTER (NOT isfinite(price)) AS non_finite_prices,
    count(*) FILTER (isfinite(price) AND price <= 0) AS non_positive_prices,
    count(*) FILTER (volume IS NULL OR volume <= 0) AS unusable_volumes,
    count(*) FILTER (NOT {in_session_sql("tx_time")}) AS off_session,
    max(epoch_us(tx_time) - epoch_us(before)) / 1e6 AS longest_gap_seconds
FROM (
    SELECT *, lag(tx_time) OVER (PARTITION BY symbol, tx_time::DATE ORDER BY tx_time) AS before
    FROM ticks
) GROUP BY ALL
"""


def trading_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each date as trading, weekend or closed to detect holidays and missed loads."""
    return classify_days(read_input(spark, data_dir, "ticks"))


TRADING_CALENDAR_SQL = f"""
WITH days AS (
    SELECT unnest(generate_series(min(tx_time)::DATE, max(tx_time)::DATE, INTERVAL 1 DAY))::DATE
        AS trade_date
    FROM ticks
), counted AS (
    SELECT trade_date, count(tx_time) AS tick_count,
        count(*) FILTER ({in_session_sql("tx_time")}) AS session_ticks
    FROM days LEFT JOIN ticks ON tx_time::DATE = trade_date GROUP BY trade_date
), compared AS (
    SELECT *, quantile_disc(session_ticks, 0.5) FILTER (isodow(trade_date) <= 5)
        OVER (ORDER BY trade_date ROWS BETWEEN 14 PRECEDING AND 14 FOLLOWING) AS usual_ticks
    FROM counted
)
SELECT *, CASE WHEN isodow(trade_date) > 5 THEN 'weekend'
    WHEN 10 * session_ticks > usual_ticks THEN 'trading' ELSE 'closed' END AS kind
FROM compared
"""


def bar_lifetime_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ticks and bars the streaming job would miss for each candidate bar TTL."""
    return quality.evaluate_ttl_candidates(
        parse_ticks(read_input(spark, data_dir, "feed_lines"))
    )


LIFETIME_COSTS_SQL = f"""
WITH {FEED_SQL}, bars AS (
    SELECT lifetime_minutes, count(*) AS size,
        count(*) FILTER (received_at > batch_time + to_minutes(lifetime_minutes)) AS missed
    FROM feed, unnest([1, 2, 3, 5, 10, 60, 1440]) AS lifetimes(lifetime_minutes)
    GROUP BY lifetime_minutes, symbol, batch_time
)
SELECT lifetime_minutes, sum(missed)::BIGINT AS late_ticks, sum(missed) / sum(size) AS late_share,
    count(*) FILTER (missed BETWEEN 1 AND size - 1) AS incomplete_bars,
    count(*) FILTER (missed = size) AS missing_bars
FROM bars GROUP BY ALL
"""


def feed_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate ticks, maximum resend delay and price conflicts per symbol and day."""
    return quality.count_resends(parse_ticks(read_input(spark, data_dir, "feed_lines")))


FEED_RESENDS_SQL = f"""
WITH {FEED_SQL}, sent AS (
    SELECT *, row_number() OVER tick > 1 AS again, price <> first(price) OVER tick AS differs,
        epoch_us(received_at) - epoch_us(first(received_at) OVER tick) AS waited
    FROM feed WINDOW tick AS (PARTITION BY symbol, tx_time ORDER BY received_at, line_no)
)
SELECT symbol, tx_time::DATE AS trade_date, count(DISTINCT tx_time) AS tick_count,
    count(*) FILTER (again) AS resent_lines,
    count(DISTINCT tx_time) FILTER (differs) AS conflicting_ticks,
    max(waited // 1000) FILTER (again) AS longest_resend_ms
FROM sent GROUP BY ALL
"""


def misspelled_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find symbols that differ from a more frequent one only in case, padding or Unicode form."""
    feed_df = parse_ticks(read_input(spark, data_dir, "feed_lines"))
    return find_symbol_variants(read_input(spark, data_dir, "ticks"), feed_df)


RARE_SPELLINGS_SQL = f"""
WITH {FEED_SQL}
SELECT symbol, first(symbol) OVER (
        PARTITION BY lower(nfc_normalize(trim(symbol, ' '))) ORDER BY count(*) DESC, symbol
    ) AS usual_symbol, count(*) - count(line_no) AS history_ticks, count(line_no) AS feed_ticks
FROM (SELECT symbol, line_no FROM feed UNION ALL SELECT symbol, NULL FROM ticks)
GROUP BY symbol QUALIFY symbol <> usual_symbol
"""


def feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find feed-wide outages and count the backlog of lines received after each."""
    return quality.find_outages(read_input(spark, data_dir, "feed_lines"))


FEED_OUTAGES_SQL = f"""
WITH gaps AS (
    SELECT lag(received_at) OVER (ORDER BY received_at) AS gap_start, received_at AS gap_end
    FROM feed_lines QUALIFY gap_end > gap_start + INTERVAL 60 SECOND
)
SELECT gap_start, gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 AS gap_seconds,
    gap_start::DATE = gap_end::DATE AND {in_session_sql("gap_start")}
        AND {in_session_sql("gap_end")} AS in_session,
    count(*) AS backlog_lines
FROM gaps JOIN feed_lines ON received_at >= gap_end AND received_at < gap_end + INTERVAL 30 SECOND
GROUP BY ALL
"""
