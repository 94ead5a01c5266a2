"""Plans for loading, exporting, archiving and querying the tick history."""

from pyspark.sql import DataFrame, SparkSession

from candlemill.jobs.text_files import export_table
from candlemill.jobs.tick_store import load_ticks, preview_load, retire_ticks
from candlemill.operators import ticks, valuation
from candlemill.plans.common import (
    FINITE_TICKS_SQL,
    OHLC_SQL,
    POSITIVE_TICKS_SQL,
    TIMES_SQL,
    make_scratch_paths,
    in_session_sql,
    create_tick_table,
)
from candlemill.schemas import TICK
from candlemill.sources.catalog import open_table
from candlemill.sources.exports import read_csv_export
from candlemill.sources.inputs import input_path, read_input


def load_ticks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bulk-load records into the tick table (last write wins) and return the updated table."""
    target_path = create_tick_table(spark, data_dir)
    source_path = input_path(data_dir, "tick_loads")
    load_ticks(
        spark,
        source=source_path,
        target=target_path,
        **make_scratch_paths(spark, "rejects"),
    )
    return open_table(spark, target_path).read()


LOADED_TICKS_SQL = """
WITH loaded AS (
    SELECT symbol, tx_time, last(price ORDER BY load_seq) AS price
    FROM tick_loads WHERE symbol <> '' AND tx_time IS NOT NULL GROUP BY ALL
)
SELECT symbol, tx_time, if(loaded.symbol IS NULL, ticks.price, loaded.price) AS price,
    volume, matched_by
FROM ticks FULL JOIN loaded USING (symbol, tx_time)
"""


def dedup_tick_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate a tick load by symbol and time, reporting which keys were overwritten."""
    return ticks.describe_overwrites(read_input(spark, data_dir, "tick_loads"))


DEDUPLICATED_LOADS_SQL = """
SELECT symbol, tx_time, last(price ORDER BY load_seq) AS price, max(load_seq) AS load_seq,
    count(DISTINCT load_seq) AS writes, count(DISTINCT [price]) > 1 AS conflicting
FROM tick_loads WHERE symbol <> '' AND tx_time IS NOT NULL GROUP BY symbol, tx_time
"""


def preview_tick_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run a load, returning its inserts, updates and unchanged rows with old and new prices."""
    source_path = input_path(data_dir, "tick_loads")
    history_path = input_path(data_dir, "ticks")
    return preview_load(spark, source=source_path, ticks=history_path)


LOAD_PREVIEW_SQL = f"""
SELECT symbol, tx_time, ticks.price AS stored_price, loaded.price, CASE
    WHEN ticks.symbol IS NULL THEN 'insert'
    WHEN ticks.price IS DISTINCT FROM loaded.price THEN 'update' ELSE 'unchanged' END AS action
FROM ({DEDUPLICATED_LOADS_SQL}) AS loaded LEFT JOIN ticks USING (symbol, tx_time)
"""


def export_ticks_csv_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the ticks as CSV files with a header and read the export back."""
    paths = make_scratch_paths(spark, "folder")
    export_table(spark, table=input_path(data_dir, "ticks"), **paths)
    return read_csv_export(spark, paths["folder"], TICK)


ALL_TICKS_SQL = "SELECT symbol, tx_time, price, volume, matched_by FROM ticks"


def retire_old_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample ticks older than 30 days to minute bars, delete the ticks and return the bars."""
    paths = make_scratch_paths(spark, "archive")
    retire_ticks(spark, ticks=create_tick_table(spark, data_dir), **paths)
    return open_table(spark, paths["archive"]).read()


RETIRED_BARS_SQL = f"""
WITH retired AS (
    SELECT *, date_trunc('minute', tx_time) AS batch_time FROM ticks
    WHERE tx_time < (SELECT date_trunc('day', max(tx_time)) - INTERVAL 30 DAY FROM ticks)
), priced AS (
    SELECT symbol, batch_time, {OHLC_SQL}, {TIMES_SQL}
    FROM retired WHERE isfinite(price) GROUP BY ALL
)
SELECT symbol, batch_time, open, high, low, close, open_time, close_time, tick_count
FROM (SELECT symbol, batch_time, count(*) AS tick_count FROM retired GROUP BY ALL)
LEFT JOIN priced USING (symbol, batch_time)
"""


def session_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ticks that fall within regular trading sessions."""
    return ticks.filter_session_ticks(read_input(spark, data_dir, "ticks"))


SESSION_TICKS_SQL = f"{ALL_TICKS_SQL} WHERE {in_session_sql('tx_time')}"


def latest_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest known price for each symbol."""
    return ticks.get_latest_prices(read_input(spark, data_dir, "ticks"))


LATEST_PRICES_SQL = f"""
SELECT symbol, tx_time, price FROM {FINITE_TICKS_SQL}
QUALIFY tx_time = max(tx_time) OVER (PARTITION BY symbol)
"""


def clamped_running_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's running total of upticks and downticks, starting at 10, floored at 1."""
    return ticks.clamped_level(read_input(spark, data_dir, "ticks"))


CLAMPED_LEVEL_SQL = f"""
WITH steps AS (
    SELECT symbol, tx_time,
        coalesce(sign(price - lag(price) OVER (PARTITION BY symbol ORDER BY tx_time)), 0) AS step
    FROM {FINITE_TICKS_SQL}
), walk AS (
    SELECT *, 10 + sum(step) OVER (PARTITION BY symbol ORDER BY tx_time) AS free FROM steps
)
SELECT symbol, tx_time, step::INT AS step,
    (free + greatest(0, max(1 - free) OVER (PARTITION BY symbol ORDER BY tx_time)))::BIGINT AS level
FROM walk
"""


def time_weighted_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly time-weighted average price (TWAP) for each symbol."""
    return valuation.compute_twap(read_input(spark, data_dir, "ticks"))


TIME_WEIGHTED_PRICE_SQL = f"""
WITH standing AS (
    SELECT *, lead(tx_time) OVER (PARTITION BY symbol ORDER BY tx_time) AS replaced
    FROM {POSITIVE_TICKS_SQL}
), shares AS (
    SELECT symbol, batch_time, price,
        epoch_us(least(replaced, batch_time + INTERVAL 1 HOUR))
            - epoch_us(greatest(tx_time, batch_time)) AS stood
    FROM (SELECT DISTINCT symbol, date_trunc('hour', tx_time) AS batch_time FROM standing)
    JOIN standing USING (symbol)
)
SELECT symbol, batch_time, sum(price * stood) / sum(stood) AS twap,
    sum(stood) / 1e6 AS covered_seconds
FROM shares WHERE stood > 0 GROUP BY ALL
"""


def price_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's last known price as of every half-hour mark of the trading session."""
    return valuation.sample_prices_at_marks(read_input(spark, data_dir, "ticks"))


PRICE_MARKS_SQL = f"""
WITH priced AS {FINITE_TICKS_SQL}, marks AS (
    SELECT symbol, midnight + to_minutes(570 + 30 * step) AS mark_time
    FROM (SELECT DISTINCT date_trunc('day', tx_time) AS midnight FROM priced),
        (SELECT DISTINCT symbol FROM priced), range(15) AS steps(step)
    WHERE isodow(midnight) <= 5
)
SELECT marks.symbol, mark_time, tx_time, price
FROM marks ASOF JOIN priced ON marks.symbol = priced.symbol AND mark_time >= tx_time
"""


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's maximum peak-to-trough drawdown over its full history."""
    return valuation.compute_max_drawdowns(read_input(spark, data_dir, "ticks"))


MAX_DRAWDOWN_SQL = f"""
WITH peaks AS (
    SELECT *, max(price) OVER (PARTITION BY symbol ORDER BY tx_time) AS peak_price
    FROM {POSITIVE_TICKS_SQL}
)
SELECT symbol, 1 - price / peak_price AS drawdown,
    min(tx_time) OVER (PARTITION BY symbol, peak_price) AS peak_time, peak_price,
    tx_time AS trough_time, price AS trough_price
FROM peaks QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY drawdown DESC, tx_time) = 1
"""
