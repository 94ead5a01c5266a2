"""Assign line numbers to a text feed once, for all downstream jobs.

Tick deduplication keeps the latest line, so every line needs a unique sequence number in arrival
order. Raw text has none, and file timestamps can tie. The spool numbers the lines as it writes them
to Parquet, ordered by file timestamp, then file name, then position within the file.
"""

import time

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, monotonically_increasing_id
from pyspark.sql.streaming import StreamingQuery

from candlemill.functions.periods import SECOND
from candlemill.operators.series import cumulative_frame
from candlemill.schemas import FEED_LINE
from candlemill.sources.files import Location
from candlemill.sources.inputs import file_stream_reader
from candlemill.sources.versions import MicroBatch
from candlemill.streaming.runtime import Interval, start_foreach_batch

SPOOL_INTERVAL = 2 * SECOND

_SPLIT_KEY_COLUMNS = ["received_at", "file", "split"]


def start_spool(
    text_stream: DataFrame,
    spool_dir: str,
    checkpoint: str,
    interval: Interval = SPOOL_INTERVAL,
) -> StreamingQuery:
    """Write a ``live.stream_text_files`` or ``live.socket_text`` stream as numbered feed lines.

    Each micro-batch is committed atomically as a subdirectory named with the next line number and
    the batch id. Numbering therefore resumes after a restart, and replayed batches are skipped.
    """
    spool = Location(text_stream.sparkSession, spool_dir)
    spool.make_folder()

    def append_batch(lines: DataFrame, batch: MicroBatch) -> None:
        latest_dir = spool.last_match("lines-*")
        batch_suffix = f"-{batch.stream}-{batch.number}"
        if latest_dir and latest_dir.name.endswith(batch_suffix):
            return
        numbered_df, next_line_no = _assign_line_numbers(
            lines, int(latest_dir.name.split("-")[1]) if latest_dir else 0
        )
        staging_dir = spool.new_child("_draft")
        try:
            numbered_df.repartitionByRange("line_no").write.parquet(staging_dir.path)
            now_ms = time.time_ns() // 1_000_000
            for i, name in enumerate(staging_dir.names("part-")):
                (staging_dir / name).set_time(now_ms + i)
            staging_dir.move_to(spool / f"lines-{next_line_no:019d}{batch_suffix}")
        finally:
            staging_dir.remove()

    return start_foreach_batch(text_stream, append_batch, checkpoint, interval)


def read_spool_stream(spark: SparkSession, spool_dir: str) -> DataFrame:
    """Stream a spool in arrival order, in batches sized to the cluster."""
    return (
        file_stream_reader(spark)
        .schema(FEED_LINE)
        .parquet(spool_dir, recursiveFileLookup=True)
    )


def _assign_line_numbers(lines: DataFrame, first_line_no: int) -> tuple[DataFrame, int]:
    """Return the lines numbered from ``first_line_no``, and the next available line number.

    The next line number advances even if the batch is empty. Each file split is read in order by
    a single task, so only a cumulative sum of the split sizes is needed.
    """
    indexed_df = lines.withColumn("place", monotonically_increasing_id())
    split_sizes = indexed_df.groupBy(_SPLIT_KEY_COLUMNS).agg(
        count("*").alias("size"), F.max("place").alias("last")
    )
    end_offset = first_line_no + F.sum("size").over(
        cumulative_frame(Window.orderBy(_SPLIT_KEY_COLUMNS))
    )
    split_offsets = split_sizes.withColumn("end", end_offset).toArrow()
    joined_df = indexed_df.join(
        lines.sparkSession.createDataFrame(split_offsets), _SPLIT_KEY_COLUMNS
    )
    numbered_df = joined_df.withColumn(
        "line_no", col("end") - 1 - (col("last") - col("place"))
    )
    return numbered_df.select(FEED_LINE.names), max(
        split_offsets["end"].to_pylist(), default=first_line_no + 1
    )
