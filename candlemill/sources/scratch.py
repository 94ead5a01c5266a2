"""Shared scratch storage for intermediate results that must survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from candlemill.sources.files import Location, OwnPath

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_open_scopes: list[list[OwnPath]] = []


def get_shared_folder(spark: SparkSession) -> Location:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    path = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not path:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="candlemill-"))
        path = sc.getCheckpointDir()
    return Location(spark, path)


def create_scratch_folder(spark: SparkSession, prefix: str) -> OwnPath:
    """Return a unique scratch path under the shared folder."""
    folder = (get_shared_folder(spark) / "candlemill").new_child(prefix)
    if _open_scopes:
        _open_scopes[-1].append(folder)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch folders this process created inside the ``with`` block.

    Results are read lazily from those folders, so consume them inside the block.
    """
    _open_scopes.append([])
    try:
        yield
    finally:
        for folder in _open_scopes.pop():
            folder.remove()


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write ``df`` to Parquet in the shared folder and read it back, so it is computed only once.

    This truncates the lineage and gives the planner accurate size statistics: later joins broadcast
    the result if it is under ``spark.sql.autoBroadcastJoinThreshold`` and shuffle it otherwise.
    """
    path = create_scratch_folder(df.sparkSession, prefix).path
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
