"""Intermediate tables for multi-pass operators."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from candlemill.sources.files import OwnPath
from candlemill.sources.scratch import create_scratch_folder

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Workspace:
    """Materializes DataFrames to shared cluster storage so that they survive executor loss.

    Use as a context manager. A table's shuffle files are cleaned up as soon as it is written,
    so only one pass's shuffle data is on disk at a time.
    """

    _PARQUET_OPTIONS: Mapping[str, str] = {}

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._passing: list[OwnPath] = []

    def __enter__(self) -> "Workspace":
        self._freed_before = self._spark.conf.get(_SHUFFLE_CLEANUP_CONF)
        self._spark.conf.set(_SHUFFLE_CLEANUP_CONF, True)
        return self

    def __exit__(self, *_: object) -> None:
        self._spark.conf.set(_SHUFFLE_CLEANUP_CONF, self._freed_before)
        for folder in self._passing:
            folder.remove()

    def store(self, df: DataFrame, name: str) -> DataFrame:
        """Materialize ``df`` to a temporary table that is deleted when the context exits."""
        self._passing.append(create_scratch_folder(self._spark, name))
        return self._write(df, self._passing[-1])

    def keep(self, df: DataFrame, name: str) -> DataFrame:
        """Materialize ``df`` to a table that remains available after the context exits."""
        return self._write(df, create_scratch_folder(self._spark, name))

    def _write(self, df: DataFrame, folder: OwnPath) -> DataFrame:
        df.write.options(**self._PARQUET_OPTIONS).parquet(
            folder.path, compression="zstd"
        )
        return self._spark.read.schema(df.schema).parquet(folder.path)


class HashWorkspace(Workspace):
    """Workspace for tables that hold mostly hashes and ids and are always scanned in full.

    Parquet dictionary encoding and statistics do not help such tables, so both are disabled.
    """

    _PARQUET_OPTIONS: Mapping[str, str] = {
        "parquet.enable.dictionary": "false",
        "parquet.column.statistics.enabled": "false",
        "parquet.size.statistics.enabled": "false",
        "parquet.compression.codec.zstd.level": "1",
    }
