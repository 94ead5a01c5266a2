"""Publish minute bars for external consumers and keep them up to date."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from candlemill.operators.merge import bar_merge_aggs
from candlemill.schemas import BAR_KEY, TIMED_BAR
from candlemill.session import cached, run_concurrently
from candlemill.sources import catalog
from candlemill.sources.catalog import Source, read_source
from candlemill.sources.published import open_target_table
from candlemill.sources.versions import MicroBatch
from candlemill.streaming.runtime import DEFAULT_INTERVAL, Interval, start_foreach_batch

# A fixed batch ID makes the initial load of stored bars idempotent across job restarts.
_INITIAL_LOAD_BATCH = MicroBatch("stored bars", 0)


def start_publish_job(
    partials: DataFrame,
    *,
    bars: Source,
    targets: list[str],
    checkpoint: str,
    interval: Interval = DEFAULT_INTERVAL,
) -> StreamingQuery:
    """Load the stored bars into each target, then upsert a stream of partial bars into them all.

    A target is ``table:NAME`` or ``format:NAME?path=FOLDER``. It has one row per symbol and minute
    after every batch, and only the days affected by a batch are rewritten.
    """
    spark = partials.sparkSession
    tables = [
        open_target_table(spark, target, catalog.MINUTE_BARS).create()
        for target in targets
    ]

    def upsert_to_targets(df: DataFrame, batch: MicroBatch) -> None:
        run_concurrently(spark, *(partial(table.upsert, df, batch) for table in tables))

    def merge_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        aggs = bar_merge_aggs(
            {"open_seq": col("batch_id")}, {"close_seq": col("batch_id")}
        )
        with cached(batch_df.groupBy(BAR_KEY).agg(*aggs)) as merged_bars:
            upsert_to_targets(merged_bars, batch)

    upsert_to_targets(read_source(spark, bars, TIMED_BAR), _INITIAL_LOAD_BATCH)
    return start_foreach_batch(partials, merge_batch, checkpoint, interval)
