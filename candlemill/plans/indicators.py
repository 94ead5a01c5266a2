"""Technical indicators on the stored minute bars."""

from pyspark.sql import DataFrame, SparkSession

from candlemill.operators import indicators
from candlemill.plans.common import FINITE_BARS_SQL
from candlemill.sources.inputs import read_input


def moving_average_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 20-bar moving average and Bollinger Bands for each minute bar."""
    return indicators.compute_bollinger_bands(
        read_input(spark, data_dir, "stored_bars")
    )


MOVING_AVERAGE_BANDS_SQL = """
SELECT symbol, batch_time, close, average,
    average + 2 * deviation AS upper_band, average - 2 * deviation AS lower_band
FROM (
    SELECT *, if(count(*) OVER recent = 20, avg(close) OVER recent, NULL) AS average,
        stddev_pop(close) OVER recent AS deviation
    FROM stored_bars WHERE isfinite(close)
    WINDOW recent AS (PARTITION BY symbol ORDER BY batch_time ROWS 19 PRECEDING)
)
"""


def ema_macd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exponential moving averages, MACD and its signal line over the full history."""
    return indicators.compute_macd(read_input(spark, data_dir, "stored_bars"))


EMA_MACD_SQL = """
WITH RECURSIVE bars AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY batch_time) AS place
    FROM stored_bars WHERE isfinite(close)
), averages(symbol, batch_time, place, fast, slow, signal) AS (
    SELECT symbol, batch_time, place, close, close, 0::DOUBLE FROM bars WHERE place = 1
    UNION ALL
    SELECT b.symbol, b.batch_time, b.place,
        fast + 2 / 13 * (close - fast) AS next_fast, slow + 2 / 27 * (close - slow) AS next_slow,
        signal + 2 / 10 * (next_fast - next_slow - signal)
    FROM averages AS a JOIN bars AS b ON b.symbol = a.symbol AND b.place = a.place + 1
)
SELECT symbol, batch_time, fast AS ema_12, slow AS ema_26, fast - slow AS macd,
    signal AS macd_signal
FROM averages
"""


def relative_strength_true_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 14-bar relative strength index and average true range for each minute bar."""
    return indicators.compute_rsi_and_atr(read_input(spark, data_dir, "stored_bars"))


STRENGTH_AND_RANGE_SQL = f"""
WITH RECURSIVE bars AS MATERIALIZED (
    SELECT *, greatest(close - before, 0) AS up, greatest(before - close, 0) AS down,
        greatest(high - low, abs(high - before), abs(low - before)) AS span
    FROM (
        SELECT *, row_number() OVER history AS place, lag(close) OVER history AS before
        FROM {FINITE_BARS_SQL} WINDOW history AS (PARTITION BY symbol ORDER BY batch_time)
    )
), smoothed(symbol, place, gain, loss, atr) AS (
    SELECT symbol, max(place), avg(up), avg(down), avg(span)
    FROM bars WHERE place BETWEEN 2 AND 15 GROUP BY symbol HAVING count(*) = 14
    UNION ALL
    SELECT b.symbol, b.place, (13 * gain + up) / 14, (13 * loss + down) / 14, (13 * atr + span) / 14
    FROM smoothed AS s JOIN bars AS b ON b.symbol = s.symbol AND b.place = s.place + 1
)
SELECT symbol, batch_time, 100 * gain / nullif(gain + loss, 0) AS rsi, atr
FROM bars LEFT JOIN smoothed USING (symbol, place)
"""


def heikin_ashi_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Heikin-Ashi candles, each opening at the midpoint of the previous candle's body."""
    return indicators.compute_heikin_ashi(read_input(spark, data_dir, "stored_bars"))


HEIKIN_ASHI_SQL = f"""
WITH RECURSIVE bars AS MATERIALIZED (
    SELECT *, (open + high + low + close) / 4 AS ha_close,
        row_number() OVER (PARTITION BY symbol ORDER BY batch_time) AS place
    FROM {FINITE_BARS_SQL}
), candles AS (
    SELECT *, (open + close) / 2 AS ha_open FROM bars WHERE place = 1
    UNION ALL
    SELECT b.*, (c.ha_open + c.ha_close) / 2
    FROM candles AS c JOIN bars AS b ON b.symbol = c.symbol AND b.place = c.place + 1
)
SELECT symbol, batch_time, ha_open, greatest(high, ha_open, ha_close) AS ha_high,
    least(low, ha_open, ha_close) AS ha_low, ha_close
FROM candles
"""
