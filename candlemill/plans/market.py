"""Plans for daily returns and market-wide analytics."""

from pyspark.sql import DataFrame, SparkSession

from candlemill.jobs.backtest import backtest_breakouts
from candlemill.operators import correlation, returns, risk, sketches
from candlemill.plans.common import (
    OHLC_SQL,
    POSITIVE_TICKS_SQL,
    make_scratch_paths,
    read_daily_returns,
)
from candlemill.sources.inputs import input_path, read_input

_DAYS_SQL = f"""
days AS (
    SELECT symbol, trade_date, open, close,
        lag(close) OVER (PARTITION BY symbol ORDER BY trade_date) AS previous_close,
        close / previous_close - 1 AS day_return, open / previous_close - 1 AS overnight_gap
    FROM (
        SELECT symbol, tx_time::DATE AS trade_date, {OHLC_SQL}
        FROM {POSITIVE_TICKS_SQL} GROUP BY ALL
    )
), moves AS (SELECT * FROM days WHERE day_return IS NOT NULL)"""

_PAIRS_SQL = """
pairs AS (
    SELECT a.symbol, b.symbol AS peer, round(corr(a.day_return, b.day_return), 9) AS correlation,
        count(*) AS common_days
    FROM moves AS a JOIN moves AS b ON a.trade_date = b.trade_date AND a.symbol <> b.symbol
    GROUP BY a.symbol, b.symbol
    HAVING count(*) >= 15 AND min(a.day_return) < max(a.day_return)
        AND min(b.day_return) < max(b.day_return)
)"""


def daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's daily return and overnight gap."""
    return read_daily_returns(spark, data_dir).select(
        "symbol",
        "trade_date",
        "open",
        "close",
        "previous_close",
        "day_return",
        "overnight_gap",
    )


DAILY_RETURNS_SQL = f"WITH {_DAYS_SQL} SELECT * FROM days"


def daily_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's daily realized volatility and log range from 5-minute bars."""
    return returns.realized_volatility(read_input(spark, data_dir, "ticks"))


DAILY_VOLATILITY_SQL = f"""
WITH bars AS (
    SELECT symbol, tx_time::DATE AS trade_date, time_bucket(INTERVAL 5 MINUTE, tx_time) AS start,
        {OHLC_SQL}
    FROM {POSITIVE_TICKS_SQL} GROUP BY ALL
)
SELECT symbol, trade_date, count(change) AS return_count,
    sqrt(sum(change * change)) AS realized_volatility, ln(max(high) / min(low)) AS log_range
FROM (
    SELECT *, ln(close / lag(close) OVER (PARTITION BY symbol, trade_date ORDER BY start)) AS change
    FROM bars
) GROUP BY ALL
"""


def top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 gainers and top 10 losers for each day."""
    return returns.find_top_movers(read_daily_returns(spark, data_dir))


TOP_MOVERS_SQL = f"""
WITH {_DAYS_SQL}
SELECT trade_date, if(day_return > 0, 'gain', 'loss') AS side,
    (row_number() OVER (
        PARTITION BY trade_date, side ORDER BY abs(day_return) DESC, symbol))::INT AS place,
    symbol, close, day_return
FROM moves WHERE day_return <> 0 QUALIFY place <= 10
"""


def market_breadth_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily advance/decline counts and an equal-weighted index."""
    return returns.compute_market_breadth(read_daily_returns(spark, data_dir))


MARKET_BREADTH_SQL = f"""
WITH {_DAYS_SQL}
SELECT trade_date, count(*) FILTER (close > previous_close) AS advancers,
    count(*) FILTER (close < previous_close) AS decliners,
    count(*) FILTER (close = previous_close) AS unchanged, avg(day_return) AS mean_return,
    100 * product(1 + avg(day_return)) OVER (ORDER BY trade_date) AS index_level
FROM moves GROUP BY trade_date
"""


def market_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each symbol's alpha and beta by regressing its daily returns on market returns."""
    return returns.compute_alpha_beta(read_daily_returns(spark, data_dir))


MARKET_BETA_SQL = f"""
WITH {_DAYS_SQL}
SELECT symbol, count(*) AS day_count,
    if(min(market) < max(market), regr_intercept(day_return, market), NULL) AS alpha,
    if(min(market) < max(market), regr_slope(day_return, market), NULL) AS beta
FROM (SELECT *, avg(day_return) OVER (PARTITION BY trade_date) AS market FROM moves)
GROUP BY symbol HAVING count(*) >= 10
"""


def correlated_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each symbol's top five peers by daily return correlation."""
    return correlation.find_correlated_peers(read_daily_returns(spark, data_dir))


CORRELATED_PEERS_SQL = f"""
WITH {_DAYS_SQL}, {_PAIRS_SQL}
SELECT symbol,
    (row_number() OVER (PARTITION BY symbol ORDER BY correlation DESC, peer))::INT AS place,
    peer, correlation, common_days
FROM pairs QUALIFY place <= 5
"""


def comoving_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of symbols linked by strongly correlated daily returns."""
    return correlation.find_correlated_groups(read_daily_returns(spark, data_dir))


COMOVING_GROUPS_SQL = f"""
WITH RECURSIVE {_DAYS_SQL}, {_PAIRS_SQL},
links AS MATERIALIZED (SELECT * FROM pairs WHERE correlation >= 0.7::DOUBLE),
reached(symbol, member) AS (
    SELECT symbol, symbol FROM days
    UNION SELECT reached.symbol, peer FROM reached JOIN links ON links.symbol = member
)
SELECT symbol, min(member) AS group_symbol, count(*) AS group_size FROM reached GROUP BY symbol
"""


def approx_active_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct symbols traded per hour, day and week."""
    return sketches.active_symbols(read_input(spark, data_dir, "ticks"))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each symbol's daily price quantiles, giving a range that is robust to outliers."""
    return sketches.compute_price_quantiles(read_input(spark, data_dir, "ticks"))


def approx_busiest_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the symbols estimated to account for at least 1% of a day's ticks."""
    return sketches.find_most_active_symbols(read_input(spark, data_dir, "ticks"))


BUSIEST_SYMBOLS_SQL = """
SELECT trade_date, symbol, (sum(count(*)) OVER (PARTITION BY trade_date))::BIGINT AS day_ticks,
    count(*) AS estimated_ticks
FROM (SELECT symbol, tx_time::DATE AS trade_date FROM ticks)
GROUP BY trade_date, symbol QUALIFY 100 * estimated_ticks >= day_ticks
"""


def value_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each symbol's hourly loss with its 95% value at risk and expected shortfall."""
    return risk.compute_historical_risk(read_input(spark, data_dir, "ticks"))


VALUE_AT_RISK_SQL = f"""
WITH losses AS (
    SELECT symbol, batch_time, 1 - close / lag(close) OVER hours AS loss
    FROM (
        SELECT symbol, date_trunc('hour', tx_time) AS batch_time, {OHLC_SQL}
        FROM {POSITIVE_TICKS_SQL} GROUP BY ALL
    ) WINDOW hours AS (PARTITION BY symbol ORDER BY batch_time) QUALIFY loss IS NOT NULL
), tails AS (
    SELECT *, if(len(past) >= 20, list_reverse_sort(past)[:(len(past) + 19) // 20], NULL) AS worst
    FROM (
        SELECT *, list(loss) OVER (
            PARTITION BY symbol ORDER BY batch_time ROWS BETWEEN 100 PRECEDING AND 1 PRECEDING
        ) AS past FROM losses
    )
)
SELECT symbol, batch_time, loss, worst[-1] AS value_at_risk, list_avg(worst) AS expected_shortfall,
    loss > worst[-1] AS breached
FROM tails
"""


def backtest_breakout_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest buying 20-bar highs and selling 10-bar lows, and return the trades and equity."""
    ticks_path = input_path(data_dir, "ticks")
    return backtest_breakouts(
        spark, source=ticks_path, **make_scratch_paths(spark, "target")
    )
