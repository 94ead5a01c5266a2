"""SparkSession creation and helpers for configuration, caching and concurrent actions."""

import threading
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

# These settings do not affect query results.
DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # The Spark UI has no access control by default, so it is opt-in.
    "spark.ui.enabled": "false",
    # Capturing the Python call site of each column expression would slow down every micro-batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Unlike the legacy INT96 default, this type has statistics, so time filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

_SETTINGS_LOCK = threading.RLock()


def build_session(
    name: str = "candlemill",
    master: str | None = None,
    settings: dict[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession. Omit ``master`` when running under ``spark-submit``."""
    builder = SparkSession.builder.appName(name).config(
        map=DEFAULT_SETTINGS | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def session_setting(
    spark: SparkSession, key: str, value: str | int | bool
) -> Iterator[None]:
    """Temporarily override a session setting. Holds a lock, so keep the ``with`` block short."""
    with _SETTINGS_LOCK:
        previous_value = spark.conf.get(key, None)
        spark.conf.set(key, value)
        try:
            yield
        finally:
            if previous_value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, previous_value)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse across actions in a ``with`` block, then unpersist it."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results in order.

    Waits for all actions to finish before raising the first exception, if any.
    """
    with ThreadPoolExecutor(max_workers=len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
