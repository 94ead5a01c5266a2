"""Helpers for starting and awaiting streaming queries.

Every job takes a ``checkpoint`` directory to resume from and a trigger ``interval`` between
micro-batches. An interval of ``CATCH_UP`` processes all available data and then stops.
"""

import logging
from collections.abc import Callable
from datetime import timedelta
from itertools import count
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from candlemill.functions.periods import MILLISECOND, SECOND
from candlemill.session import session_setting
from candlemill.sources.files import Location
from candlemill.sources.published import open_target_table
from candlemill.sources.table import TableKind
from candlemill.sources.versions import MicroBatch

log = logging.getLogger(__name__)

Interval = timedelta | None

CATCH_UP: Interval = None
DEFAULT_INTERVAL = 30 * SECOND

_POLL_SECONDS = 0.1
_POLLS_PER_REPORT = 100
_NO_DATA_BATCHES_CONF = "spark.sql.streaming.noDataMicroBatches.enabled"
_CACHE_COMPRESSION_CONF = "spark.sql.inMemoryColumnarStorage.compressed"


def start_foreach_batch(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, MicroBatch], None],
    checkpoint: str,
    interval: Interval,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call ``process_batch`` for each micro-batch. The last batch may be replayed after a crash."""
    spark = stream.sparkSession
    stream_id = _get_stream_id(Location(spark, checkpoint))
    writer = stream.writeStream.outputMode(output_mode).option(
        "checkpointLocation", checkpoint
    )
    if interval is CATCH_UP:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(
            processingTime=f"{interval // MILLISECOND} milliseconds"
        )
    writer = writer.foreachBatch(
        lambda batch_df, batch_id: process_batch(
            batch_df, MicroBatch(stream_id, batch_id)
        )
    )
    # The query captures the session configuration when it starts.
    with (
        # No-data batches can only produce output in append mode. In other modes they just evict
        # state, which the next batch does anyway.
        session_setting(spark, _NO_DATA_BATCHES_CONF, output_mode == "append"),
        # Batches are cached too briefly to benefit from compression.
        session_setting(spark, _CACHE_COMPRESSION_CONF, False),
    ):
        return writer.start()


def start_upserts(
    stream: DataFrame,
    path: str,
    kind: TableKind,
    checkpoint: str,
    interval: Interval,
    output_mode: str = "append",
) -> StreamingQuery:
    """Upsert each micro-batch of a stream into a table exactly once."""
    table = open_target_table(stream.sparkSession, path, kind).create()

    def upsert_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        if table.version().holds(batch):
            # Spark rebuilds a replayed batch's state only when its output is consumed.
            batch_df.write.format("noop").mode("append").save()
        else:
            table.upsert(batch_df, batch)

    return start_foreach_batch(stream, upsert_batch, checkpoint, interval, output_mode)


def await_jobs(
    *queries: StreamingQuery, until: Callable[[], bool] = lambda: False
) -> int:
    """Wait until all queries terminate or ``until`` returns True. If one fails, stop all and raise.

    Logs and returns the number of rows dropped by the watermark. Spark counts these after partial
    aggregation in each task, so the number of dropped input lines can be higher.
    """
    dropped_by_batch: dict[tuple[str, int], int] = {}

    def log_dropped_rows() -> None:
        for progress in (
            progress for query in queries for progress in query.recentProgress
        ):
            num_dropped = sum(
                operator.numRowsDroppedByWatermark
                for operator in progress.stateOperators
            )
            if num_dropped and (progress.id, progress.batchId) not in dropped_by_batch:
                dropped_by_batch[progress.id, progress.batchId] = num_dropped
                log.warning(
                    "batch %d dropped %d rows; raise disorder",
                    progress.batchId,
                    num_dropped,
                )

    try:
        for poll_count in count(1):
            if (
                all([query.awaitTermination(_POLL_SECONDS) for query in queries])
                or until()
            ):
                break
            if poll_count % _POLLS_PER_REPORT == 0:
                log_dropped_rows()
    finally:
        for query in queries:
            query.stop()
    log_dropped_rows()
    return sum(dropped_by_batch.values())


def _get_stream_id(checkpoint: Location) -> str:
    """Get or create a stream ID that lasts as long as the checkpoint and its batch numbering."""
    id_file = checkpoint / "stream-id"
    if not id_file.exists():
        id_file.publish_text(uuid4().hex)
    return id_file.read_text()
