"""Batch plans for parsing and exporting the text feed."""

from pyspark.sql import DataFrame, SparkSession

from candlemill.jobs.screening import quarantine_lines
from candlemill.jobs.text_files import export_feed_text
from candlemill.operators.feed import DECIMAL, encode_ticks, parse_ticks
from candlemill.plans.common import FEED_SQL, make_scratch_paths, parsed_lines_sql
from candlemill.sources.catalog import open_table
from candlemill.sources.inputs import input_path, read_input


def parse_feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse ticks from a feed whose timestamps end in an unpadded millisecond count."""
    return parse_ticks(read_input(spark, data_dir, "feed_lines")).drop("received_at")


FEED_TICKS_SQL = f"WITH {FEED_SQL} SELECT line_no, symbol, tx_time, price FROM feed"


def parse_feed_decimal_fraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse ticks from a feed whose timestamps use standard fractional seconds."""
    return parse_ticks(read_input(spark, data_dir, "feed_lines"), DECIMAL).drop(
        "received_at"
    )


DECIMAL_FEED_TICKS_SQL = f"""
WITH {parsed_lines_sql(6, "try_cast(rpad(fraction, 6, '0') AS BIGINT)")}
SELECT line_no, symbol, tx_time, price FROM feed
"""


def quarantine_feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write invalid feed lines and their reject reasons to a quarantine table, and read it back."""
    paths = make_scratch_paths(spark, "quarantine")
    quarantine_lines(spark, lines=input_path(data_dir, "feed_lines"), **paths)
    return open_table(spark, paths["quarantine"]).read()


QUARANTINED_LINES_SQL = f"""
WITH {FEED_SQL} SELECT line_no, received_at, raw_line, reason FROM parsed WHERE reason IS NOT NULL
"""


def encode_tick_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the stored ticks as feed text in time order, and return each tick's key and line."""
    export_feed_text(
        spark,
        ticks=input_path(data_dir, "ticks"),
        **make_scratch_paths(spark, "folder"),
    )
    return encode_ticks(read_input(spark, data_dir, "ticks"))


TICK_LINES_SQL = r"""
WITH shortest AS (
    SELECT *, abs(price)::VARCHAR AS number,
        replace(split_part(number, 'e', 1), '.', '') AS digits,
        try_cast(split_part(number, 'e', 2) AS INT) AS exponent
    FROM ticks WHERE isfinite(price) AND regexp_full_match(symbol, '[^,\r\n]+')
)
SELECT symbol, tx_time,
    symbol || if(price < 0, ',-', ',') || CASE
        WHEN exponent IS NULL THEN regexp_replace(number, '\.0$', '')
        WHEN exponent < 0 THEN '0.' || repeat('0', -exponent - 1) || digits
        ELSE rpad(digits, exponent + 1, '0') END
    || strftime(tx_time, ',%Y-%m-%d %H:%M:%S.') || millisecond(tx_time) % 1000 AS raw_line
FROM shortest
"""
