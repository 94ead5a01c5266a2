"""Batch and streaming readers for input tables with declared schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from candlemill import schemas
from candlemill.sources.external import External
from candlemill.sources.files import Location

INPUT_SCHEMAS = {
    "ticks": schemas.TICK,
    "tick_loads": schemas.TICK_LOAD,
    "feed_lines": schemas.FEED_LINE,
    "stored_bars": schemas.TIMED_BAR,
    "partial_bars": schemas.PARTIAL_BAR,
    "bar_csv_lines": schemas.BAR_CSV_LINE,
    "unadjusted_bars": schemas.BAR,
    "corporate_actions": schemas.CORPORATE_ACTION,
}

_BYTES_PER_CORE = 128 << 20
# By default Spark silently skips a new file that is a week older than the newest it has seen.
_MAX_FILE_AGE = "36500d"


def input_path(data_dir: str, name: str) -> str:
    """Return the path of the input table ``name`` under ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table listed in ``INPUT_SCHEMAS`` from ``data_dir``."""
    schema = INPUT_SCHEMAS[name]
    # Drop any extra columns added by partition discovery.
    return (
        spark.read.schema(schema)
        .parquet(input_path(data_dir, name))
        .select(schema.names)
    )


def stream_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream a table listed in ``INPUT_SCHEMAS``. File order is not guaranteed."""
    return stream_rows(spark, INPUT_SCHEMAS[name], input_path(data_dir, name))


def stream_rows(spark: SparkSession, schema: StructType, path: str) -> DataFrame:
    """Stream from Parquet files (oldest first) or from an ``External`` URI."""
    if external := External.parse(path):
        return external.load(file_stream_reader(spark), schema).select(schema.names)
    source = Location(spark, path)
    if not source.exists():
        raise FileNotFoundError(f"nothing to follow at {path}")
    reader = file_stream_reader(spark).schema(schema)
    # Spark cannot stream from a single file path, so use a glob that matches only that file.
    parent, slash, name = source.path.rpartition("/")
    pattern = f"{parent}{slash}{{{name}}}" if source.is_file() else path
    return reader.parquet(pattern).select(schema.names)


def file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Return a streaming reader that limits micro-batch size based on cluster parallelism."""
    max_bytes = spark.sparkContext.defaultParallelism * _BYTES_PER_CORE
    return spark.readStream.options(
        maxFileAge=_MAX_FILE_AGE, maxBytesPerTrigger=max_bytes
    )
