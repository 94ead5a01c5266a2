"""Shared plan helpers: scratch tables and SQL fragments for the DuckDB reference queries.

The SQL assumes a DuckDB session in UTC. It is deliberately naive, using full-history windows,
self-joins and recursive CTEs, so that it validates the Spark code without sharing its algorithms.
"""

from pyspark.sql import DataFrame, SparkSession

from candlemill.operators.returns import compute_daily_returns
from candlemill.sources import catalog
from candlemill.sources.inputs import input_path, read_input
from candlemill.sources.scratch import create_scratch_folder
from candlemill.sources.table import Table, TableKind


def make_scratch_paths(spark: SparkSession, *names: str) -> dict[str, str]:
    """A path for each name, in a new folder under ``spark.checkpoint.dir``."""
    folder = create_scratch_folder(spark, "plan")
    return {name: (folder / name).path for name in names}


def create_tick_table(spark: SparkSession, data_dir: str) -> str:
    """Create a tick table from the input ticks and return its path. The input is never modified."""
    return _create_table_from_input(spark, data_dir, "ticks", catalog.TICKS)


def create_stored_bar_table(spark: SparkSession, data_dir: str) -> str:
    """Create a bar table from the stored bars and return its path. The input is never modified."""
    return _create_table_from_input(spark, data_dir, "stored_bars", catalog.MINUTE_BARS)


def _create_table_from_input(
    spark: SparkSession, data_dir: str, name: str, kind: TableKind
) -> str:
    path = make_scratch_paths(spark, name)[name]
    Table(spark, path, kind).adopt(input_path(data_dir, name))
    return path


def read_daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the tick history and compute the return and price range per symbol and day."""
    return compute_daily_returns(read_input(spark, data_dir, "ticks"))


def in_session_sql(time_col: str) -> str:
    """Return a SQL predicate that tests whether ``time_col`` is within regular trading hours."""
    return f"(isodow({time_col}) <= 5 AND strftime({time_col}, '%H:%M') BETWEEN '09:30' AND '16:29')"


def parsed_lines_sql(max_fraction_digits: int, fraction_micros_sql: str) -> str:
    """Return the CTEs ``parsed`` (all lines, with a reject ``reason``) and ``feed`` (valid only)."""
    return rf"""
    fields AS (
        SELECT *, string_split(raw_line, ',') AS field FROM feed_lines
    ), typed AS (
        SELECT *, field[1] AS symbol, field[3][21:] AS fraction,
            CASE WHEN regexp_full_match(field[2], ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                THEN try_cast(trim(field[2]) AS DOUBLE) END AS price,
            CASE WHEN field[3][:4] <> '0000' AND regexp_full_match(
                    field[3], '\d{{4}}-\d\d-\d\d \d\d:\d\d:\d\d\.\d{{1,{max_fraction_digits}}}')
                THEN try_strptime(field[3][:19], '%Y-%m-%d %H:%M:%S')
                    + to_microseconds({fraction_micros_sql}) END::TIMESTAMPTZ AS tx_time
        FROM fields
    ), parsed AS (
        SELECT *, CASE WHEN coalesce(len(field), 0) <> 3 THEN 'field_count'
            WHEN symbol = '' THEN 'symbol'
            WHEN price IS NULL OR NOT isfinite(price) THEN 'price'
            WHEN tx_time IS NULL THEN 'time' END AS reason,
            date_trunc('minute', tx_time) AS batch_time,
            received_at > batch_time + INTERVAL 3 MINUTE AS late
        FROM typed
    ), feed AS (
        SELECT line_no, received_at, symbol, tx_time, price, batch_time, late
        FROM parsed WHERE reason IS NULL
    )"""


FEED_SQL = parsed_lines_sql(3, "try_cast(fraction AS BIGINT) * 1000")

FINITE_TICKS_SQL = "(SELECT * FROM ticks WHERE isfinite(price))"
POSITIVE_TICKS_SQL = "(SELECT * FROM ticks WHERE isfinite(price) AND price > 0)"
NULLED_TICKS_SQL = (
    "(SELECT symbol, tx_time, if(isfinite(price), price, NULL) AS price FROM ticks)"
)
FINITE_BARS_SQL = """(
    SELECT * FROM stored_bars
    WHERE isfinite(open) AND isfinite(high) AND isfinite(low) AND isfinite(close)
)"""

OHLC_SQL = """
    first(price ORDER BY tx_time) AS open, max(price) AS high,
    min(price) AS low, last(price ORDER BY tx_time) AS close"""
FEED_OHLC_SQL = OHLC_SQL.replace("ORDER BY tx_time", "ORDER BY tx_time, line_no")
TIMES_SQL = "min(tx_time) AS open_time, max(tx_time) AS close_time"
