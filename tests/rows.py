"""Helpers for building small test inputs. All test symbols, prices and feed lines are synthetic."""

import os
import time
from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from candlemill.schemas import FEED_LINE, TRADE
from candlemill.sources.catalog import open_table
from candlemill.sources.inputs import INPUT_SCHEMAS, input_path
from candlemill.streaming.runtime import CATCH_UP, await_jobs

NAN, INF = float("nan"), float("inf")


def at(moment: str) -> datetime:
    """Parse a UTC timestamp. The date defaults to Tuesday, 2 April 2024."""
    text = moment if "-" in moment else f"2024-04-02 {moment}"
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def make_arrow_table(schema: StructType, rows: list[tuple]) -> pa.Table:
    records = [dict(zip(schema.names, row)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(spark: SparkSession, schema: StructType, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from ``rows``, filling missing trailing values with null."""
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def make_ticks_df(
    spark: SparkSession, *rows: tuple[str, str, float | None]
) -> DataFrame:
    """Create a DataFrame of ticks from ``(symbol, tx_time, price)`` tuples."""
    return make_df(
        spark, TRADE, [(symbol, at(tx_time), price) for symbol, tx_time, price in rows]
    )


def bar(
    symbol: str,
    minute: str,
    prices: tuple,
    open_time: str | None,
    close_time: str | None,
) -> tuple:
    """Build a bar row with its open and close times."""
    return (
        symbol,
        at(minute),
        *prices,
        open_time and at(open_time),
        close_time and at(close_time),
    )


def write_inputs(folder: Path, **tables: list[tuple]) -> str:
    """Write each input table to ``folder`` as three Parquet files. Omitted tables are empty."""
    for name, schema in INPUT_SCHEMAS.items():
        table_dir = Path(input_path(str(folder), name))
        table_dir.mkdir()
        for part in range(3):
            rows = tables.get(name, [])[part::3]
            pq.write_table(
                make_arrow_table(schema, rows), table_dir / f"part-{part}.parquet"
            )
    return str(folder)


def read_input_rows(data_dir: str, name: str) -> list[dict]:
    """Read an input table as a list of dicts for brute-force checks."""
    return pq.read_table(input_path(data_dir, name)).to_pylist()


def group_rows(
    rows: Iterable[dict], key: Callable[[dict], Hashable]
) -> dict[Hashable, list[dict]]:
    """Group rows by key, preserving their order within each group."""
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return dict(groups)


def stored(spark: SparkSession, path: str) -> DataFrame:
    return open_table(spark, path).read()


class TempPaths:
    """Named paths in a test directory: ``paths.bars`` or ``**paths("bars", "checkpoint")``."""

    def __init__(self, folder: Path) -> None:
        self._folder = folder

    def __getattr__(self, name: str) -> str:
        return str(self._folder / name)

    def __call__(self, *names: str) -> dict[str, str]:
        return {name: getattr(self, name) for name in names}


class ManualFeed:
    """File-based streaming source that produces one micro-batch per delivery."""

    def __init__(
        self, spark: SparkSession, folder: Path, schema: StructType = FEED_LINE
    ) -> None:
        folder.mkdir()
        self.folder = folder
        self._schema = schema
        self._deliveries = 0
        self._lines = 0
        reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1)
        self.stream = reader.parquet(str(folder))

    def deliver_rows(self, rows: list[tuple]) -> None:
        self._deliveries += 1
        path = self.folder / f"{self._deliveries}.parquet"
        pq.write_table(make_arrow_table(self._schema, rows), path)
        os.utime(path, (time.time(), time.time() + self._deliveries))

    def deliver(self, *lines: tuple) -> None:
        """Write one micro-batch of ``(arrival, text)`` or ``(arrival, symbol, price, tx_time)``."""
        rows = []
        for arrival, *fields in lines:
            self._lines += 1
            rows.append(
                (
                    self._lines,
                    at(arrival),
                    format_feed_line(*fields) if fields[1:] else fields[0],
                )
            )
        self.deliver_rows(rows)

    def run(self, start: Callable[..., StreamingQuery], **options) -> StreamingQuery:
        """Start a streaming query and wait for it to process all available data and stop."""
        query = start(self.stream, interval=CATCH_UP, **options)
        await_jobs(query)
        return query


def format_feed_line(symbol: str, price: object, moment: str | datetime) -> str:
    """Format a tick as a feed line with unpadded milliseconds."""
    instant = at(moment) if isinstance(moment, str) else moment
    return f"{symbol},{price},{instant:%Y-%m-%d %H:%M:%S}.{instant.microsecond // 1000}"
