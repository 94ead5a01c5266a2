"""Live feed sources and their conversion to the ``(line_no, received_at, raw_line)`` schema.

Line numbers and arrival times are assigned by the broker or the text spool, not by the consuming
job. This ensures that all jobs on a feed agree on which ticks are late, and that a backlog keeps
its arrival times after a restart.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp, lit

from candlemill.functions.periods import SECOND, shift_time
from candlemill.sources.inputs import file_stream_reader

# Heartbeats lag the wall clock by this much so that they don't overtake in-flight lines.
HEARTBEAT_LAG = 10 * SECOND

_MAX_KAFKA_PARTITIONS = 1 << 16
_RECORDS_PER_CORE = 2_000_000


def socket_text(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Stream spool input from a TCP socket, using the micro-batch start as the arrival time."""
    lines = (
        spark.readStream.format("socket")
        .options(host=host, port=port, numPartitions=1)
        .load()
    )
    return stamp_arrival_time(lines)


def stamp_arrival_time(lines: DataFrame) -> DataFrame:
    """Convert a single-partition ``value`` stream to spool input stamped with processing time."""
    metadata_cols = {
        "received_at": current_timestamp(),
        "file": lit(""),
        "split": lit(0),
    }
    return lines.withColumnRenamed("value", "raw_line").withColumns(metadata_cols)


def stream_text_files(spark: SparkSession, folder: str) -> DataFrame:
    """Stream spool input from atomically written text files, using mtime as the arrival time."""
    lines = file_stream_reader(spark).text(folder)
    return lines.select(
        col("value").alias("raw_line"),
        col("_metadata.file_modification_time").alias("received_at"),
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("split"),
    )


def stream_kafka_lines(
    spark: SparkSession, servers: str, topic: str, **options: str
) -> DataFrame:
    """Stream feed lines from a Kafka topic. Requires Spark's Kafka connector on the classpath."""
    default_options = {
        "kafka.bootstrap.servers": servers,
        "subscribe": topic,
        # Split partitions skewed by a high-volume symbol across several tasks.
        "minPartitions": spark.sparkContext.defaultParallelism,
        "maxOffsetsPerTrigger": spark.sparkContext.defaultParallelism
        * _RECORDS_PER_CORE,
    }
    return kafka_records_to_lines(
        spark.readStream.format("kafka").options(**default_options | options).load()
    )


def kafka_records_to_lines(records: DataFrame) -> DataFrame:
    """Convert Kafka records to feed lines. Key the topic by symbol and use broker timestamps."""
    return records.select(
        (col("offset") * _MAX_KAFKA_PARTITIONS + col("partition")).alias("line_no"),
        col("timestamp").alias("received_at"),
        col("value").cast("string").alias("raw_line"),
    )


def with_heartbeats(lines: DataFrame, lag: timedelta = HEARTBEAT_LAG) -> DataFrame:
    """Add a timestamp-only heartbeat row to every micro-batch, even if the feed is idle."""
    rate_reader = lines.sparkSession.readStream.format("rate-micro-batch")
    rate_df = rate_reader.options(rowsPerBatch=1, numPartitions=1).load()
    heartbeats = rate_df.select(
        shift_time(current_timestamp(), -lag).alias("received_at")
    )
    return lines.unionByName(heartbeats, allowMissingColumns=True)
