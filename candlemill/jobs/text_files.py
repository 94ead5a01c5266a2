"""Jobs that export tables to text files for other programs and restore tables from them."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, when

from candlemill.operators.bar_csv import get_latest_bars, parse_bar_lines
from candlemill.operators.feed import MILLIS, FeedFormat, encode_ticks, is_encodable
from candlemill.schemas import BAR_CSV_LINE, TRADE
from candlemill.session import cached, run_concurrently
from candlemill.sources import catalog
from candlemill.sources.catalog import Source, read_source
from candlemill.sources.exports import export_csv, publish_export
from candlemill.sources.published import open_target_table

log = logging.getLogger(__name__)


def export_table(spark: SparkSession, *, table: Source, folder: str) -> str:
    """Export a table or plain Parquet dataset losslessly as CSV files with a header.

    Replaces any previous export in ``folder``. Returns the output path.
    """
    return export_csv(read_source(spark, table), folder)


def export_feed_text(
    spark: SparkSession, *, ticks: Source, folder: str, feed_format: FeedFormat = MILLIS
) -> dict:
    """Export ticks as feed lines for replay, sorted by time within each file without a shuffle.

    Returns the output path and the number of ticks skipped because the format cannot encode them.
    """
    ticks_df = read_source(spark, ticks, TRADE)
    # Sort before encoding, since the encoded lines are several times larger than the ticks.
    lines = encode_ticks(ticks_df.sortWithinPartitions("tx_time"), feed_format).select(
        "raw_line"
    )
    path, skipped_count = run_concurrently(
        spark,
        lambda: publish_export(spark, folder, lines.write.text),
        ticks_df.filter(~is_encodable()).count,
    )
    log.info("wrote %s, leaving out %d ticks", path, skipped_count)
    return {"path": path, "ticks_left_out": skipped_count}


def restore_bars(
    spark: SparkSession, *, lines: Source, bars: str, rejects: str
) -> DataFrame:
    """Restore a bar table from numbered lines of overlapping CSV exports and return its rows.

    Keeps the last valid line per key. Header lines are skipped at any position, and other invalid
    lines are written to the table at ``rejects`` with their line number and rejection reason.
    """
    table = open_target_table(spark, bars, catalog.MINUTE_BARS)
    rejects_table = open_target_table(spark, rejects, catalog.MALFORMED_CSV_LINES)
    is_malformed = isnotnull("reason")
    parsed_df = parse_bar_lines(read_source(spark, lines, BAR_CSV_LINE))
    with cached(
        parsed_df.withColumn("raw_line", when(is_malformed, col("raw_line")))
    ) as cached_df:
        run_concurrently(
            spark,
            lambda: table.overwrite(get_latest_bars(cached_df)),
            lambda: rejects_table.overwrite(cached_df.filter(is_malformed)),
        )
    return table.read()
