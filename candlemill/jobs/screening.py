"""Data quality jobs that quarantine invalid lines and price spikes."""

import logging
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline

from candlemill.functions.periods import HOUR
from candlemill.operators.feed import (
    MILLIS,
    FeedFormat,
    parse_lines,
    filter_rejected_lines,
)
from candlemill.operators.spikes import despike
from candlemill.schemas import FEED_LINE, TRADE
from candlemill.sources import catalog
from candlemill.sources.catalog import Source, read_source
from candlemill.sources.published import open_target_table
from candlemill.sources.scratch import materialize

log = logging.getLogger(__name__)


def quarantine_lines(
    spark: SparkSession,
    *,
    lines: Source,
    quarantine: str,
    feed_format: FeedFormat = MILLIS
) -> dict[str, int]:
    """Upsert a recorded feed's invalid lines into the quarantine table; return counts by reason."""
    table = open_target_table(spark, quarantine, catalog.QUARANTINE)
    parsed_df = parse_lines(read_source(spark, lines, FEED_LINE), feed_format)
    quarantined_df = table.read_layer(table.upsert(filter_rejected_lines(parsed_df)))
    counts = dict(sorted(quarantined_df.groupBy("reason").count().collect()))
    log.info("lines added to %s: %s", quarantine, counts)
    return counts


def despike_ticks(
    spark: SparkSession, *, ticks: Source, spikes: str, period: timedelta = HOUR
) -> DataFrame:
    """Write outlier ticks to the table at ``spikes`` and return bars built without them."""
    bars_df = materialize(despike(read_source(spark, ticks, TRADE), period), "despiked")
    open_target_table(spark, spikes, catalog.SPIKES).overwrite(
        bars_df.select("symbol", inline("spikes"))
    )
    return bars_df.drop("spikes")
