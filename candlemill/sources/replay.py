"""Replay a recorded feed as a stream in arrival order.

Jobs that expire state by arrival time require this order, which stored feed files don't guarantee.
A replay partitions the lines into consecutive arrival-time ranges without a shuffle, then moves
one partition at a time into the stream's input folder.
"""

import math
from collections.abc import Iterator

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, unix_seconds

from candlemill.functions.periods import MINUTE, floor_time
from candlemill.sources.scratch import create_scratch_folder

# Each partition becomes one micro-batch, so this bounds the work and new state per task.
_MAX_LINES_PER_CORE = 2_000_000
_MIN_LINES_PER_FILE = 20_000


class Replay:
    """Context manager that stages a feed in the shared folder and deletes it on exit.

    The feed is split into ``least_parts`` partitions, or more if they would be too large for the
    cluster. Lines that arrived in the same minute stay together, so a short feed may have fewer.
    """

    def __init__(self, lines: DataFrame, least_parts: int = 2) -> None:
        spark = lines.sparkSession
        self._folder = create_scratch_folder(spark, "replay")
        self._staged, self._inbox = self._folder / "staged", self._folder / "inbox"

        arrival_minute = unix_seconds(floor_time("received_at", MINUTE)).cast("double")
        arrivals_df = lines.withColumn("arrival", arrival_minute)
        histogram = arrivals_df.groupBy("arrival").count().toArrow().sort_by("arrival")
        counts = histogram["count"].to_numpy()
        num_lines = int(counts.sum())
        num_cores = spark.sparkContext.defaultParallelism
        num_parts = max(
            least_parts, math.ceil(num_lines / (num_cores * _MAX_LINES_PER_CORE))
        )
        lines_per_file = max(
            _MIN_LINES_PER_FILE, math.ceil(num_lines / (num_parts * num_cores))
        )
        split_indices = counts.cumsum().searchsorted(
            np.arange(1, num_parts) * num_lines / num_parts, "right"
        )
        splits = (
            np.unique(histogram["arrival"].to_numpy()[split_indices]).tolist()
            if num_lines
            else [0.0]
        )
        writer = _with_arrival_bucket(arrivals_df, splits).write.option(
            "maxRecordsPerFile", lines_per_file
        )
        writer.partitionBy("part").parquet(self._staged.path)

        part_ids = (name.removeprefix("part=") for name in self._staged.names("part="))
        self._waiting = sorted(part_ids, key=int)
        self._inbox.make_folder()
        reader = spark.readStream.schema(lines.schema).option(
            "recursiveFileLookup", True
        )
        self._stream = reader.parquet(self._inbox.path)

    def __enter__(self) -> "Replay":
        return self

    def __exit__(self, *_) -> None:
        self._folder.remove()

    def __iter__(self) -> Iterator[DataFrame]:
        """Yield the stream after releasing each partition. Process it fully before advancing."""
        yield self.release(1)
        while self._waiting:
            yield self.release(1)

    def release(self, num_parts: int | None = None) -> DataFrame:
        """Release the next ``num_parts`` partitions (all by default) and return the stream."""
        for part_id in self._waiting[:num_parts]:
            (self._staged / f"part={part_id}").move_to(self._inbox / part_id)
        del self._waiting[:num_parts]
        return self._stream


def _with_arrival_bucket(df: DataFrame, splits: list[float]) -> DataFrame:
    """Replace ``arrival`` with ``part``, its bucket index according to ``splits``."""
    bucketizer = Bucketizer(
        splits=[-math.inf, *splits, math.inf], inputCol="arrival", outputCol="part"
    )
    return (
        bucketizer.transform(df)
        .withColumn("part", col("part").cast("int"))
        .drop("arrival")
    )
