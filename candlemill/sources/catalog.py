"""Table definitions used by the jobs: schemas, keys, partitioning and upsert rules."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    max_by,
    struct,
    when,
)
from pyspark.sql.types import BooleanType, StructType

from candlemill import schemas
from candlemill.functions.periods import DAY, is_on_days, shift_time, utc_midnight
from candlemill.operators.merge import bar_merge_aggs
from candlemill.operators.ticks import latest_value_aggs
from candlemill.schemas import (
    BAR_KEY,
    DOUBLE,
    INT,
    LONG,
    STRING,
    TICK_KEY,
    TIMESTAMP,
    build_schema,
)
from candlemill.sources.external import External
from candlemill.sources.files import Location
from candlemill.sources.partitions import UNPARTITIONED, ByDay, ByMonth, OpenOrByDay
from candlemill.sources.table import WRITE_NO, Table, TableKind
from candlemill.sources.versions import read_version

# Input to a batch job: a candlemill table path, a plain Parquet path, an ``External`` URI,
# or a DataFrame.
Source = str | DataFrame

TABLE_KINDS: dict[str, TableKind] = {}

_SEQUENCE_SCHEMA = build_schema(open_seq=LONG, close_seq=LONG)


def open_table(spark: SparkSession, path: str) -> Table:
    """Open an existing table, resolving its kind from the version metadata."""
    kind = read_version(Location(spark, path)).kind
    if kind is None:
        raise FileNotFoundError(f"no table at {path}")
    return Table(spark, path, TABLE_KINDS[kind])


def read_source(
    spark: SparkSession,
    source: Source,
    schema: StructType | None = None,
    days: list[str] | None = None,
    since: date | None = None,
    until: date | None = None,
) -> DataFrame:
    """Read a source, selecting and casting the columns of ``schema`` if one is given.

    Ticks and bars can be filtered by a list of UTC ``days`` and the inclusive dates ``since`` and
    ``until``. These prune table partitions and are pushed down to any scan as range predicates.
    """
    if isinstance(source, DataFrame):
        df = source
    elif external := External.parse(source):
        df = external.read(spark, schema)
    elif read_version(Location(spark, source)).kind:
        table = open_table(spark, source)
        partitions_for_days = table.kind.partitioning.covering
        partitions = (
            table.partitions_between(since, until)
            if days is None
            else partitions_for_days(days)
        )
        df = table.read(partitions)
    else:
        df = (spark.read.schema(schema) if schema else spark.read).parquet(source)
    df = _cast_to_schema(df, schema) if schema else df
    if days is not None:
        df = df.filter(is_on_days(get_time_column(df), days))
    if since:
        df = df.filter(get_time_column(df) >= utc_midnight(lit(since)))
    return (
        df.filter(get_time_column(df) < shift_time(utc_midnight(lit(until)), DAY))
        if until
        else df
    )


def get_time_column(df: DataFrame) -> Column:
    """Return ``tx_time`` or ``batch_time``, falling back to the first timestamp column."""
    time_cols = [field.name for field in df.schema if field.dataType == TIMESTAMP]
    if not time_cols:
        raise ValueError(f"none of {df.columns} is a time")
    return col(
        next(
            (name for name in ("tx_time", "batch_time") if name in time_cols),
            time_cols[0],
        )
    )


def _cast_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    # Cast only mismatched columns: even a no-op cast prevents shuffle reuse.
    mismatched_fields = [
        field for field in schema if df.schema[field.name].dataType != field.dataType
    ]
    casts = {
        field.name: df[field.name].cast(field.dataType) for field in mismatched_fields
    }
    return df.withColumns(casts).select(schema.names)


def _register_kind(name: str, **kwargs) -> TableKind:
    TABLE_KINDS[name] = TableKind(name, **kwargs)
    return TABLE_KINDS[name]


def _keep_latest_by(*order_cols: str) -> Callable[[TableKind], list[Column]]:
    def build_aggs(kind: TableKind) -> list[Column]:
        value_cols = [name for name in kind.stored.names if name not in kind.key]
        return latest_value_aggs(
            value_cols, struct(*order_cols) if len(order_cols) > 1 else order_cols[0]
        )

    return build_aggs


_last_write_wins = _keep_latest_by(WRITE_NO)


def _keep_distinct(_: TableKind) -> list[Column]:
    return [count("*")]


def _keep_latest_line(_: TableKind) -> list[Column]:
    """Keep the tick with the highest ``line_no``. Imported ticks have none and rank lowest."""
    return latest_value_aggs(["price", "line_no"], coalesce("line_no", lit(-(2**63))))


def _upsert_tick(_: TableKind) -> list[Column]:
    """Take the price from the latest write and the latest non-null value of each other column."""
    non_null_aggs = (
        max_by(name, when(isnotnull(name), col(WRITE_NO))).alias(name)
        for name in ("volume", "matched_by")
    )
    return [*latest_value_aggs(["price"], WRITE_NO), *non_null_aggs]


def _merge_bars(_: TableKind) -> list[Column]:
    """Merge bars, breaking ties by line number (preferring non-null), then by latest write."""
    write_no = col(WRITE_NO)
    return bar_merge_aggs(
        {
            "unnumbered": isnull("open_seq"),
            "open_seq": col("open_seq"),
            "open_write": -write_no,
        },
        {"close_seq": col("close_seq"), "close_write": write_no},
    )


def _merge_and_count_bars(kind: TableKind) -> list[Column]:
    return [*_merge_bars(kind), F.sum("tick_count").alias("tick_count")]


def _merge_logged_bars(_: TableKind) -> list[Column]:
    return bar_merge_aggs(
        {name: col(name) for name in ("open_batch", "open_minute")},
        {name: col(name) for name in ("close_batch", "close_minute")},
    )


# Ticks

TICKS = _register_kind(
    "ticks",
    schema=schemas.TICK,
    key=TICK_KEY,
    partitioning=ByDay("tx_time"),
    fold=_upsert_tick,
)
TICK_ARCHIVE = _register_kind(
    "archived ticks",
    schema=schemas.TRADE,
    key=TICK_KEY,
    partitioning=ByDay("tx_time"),
    fold=_keep_latest_line,
    tie_breakers=build_schema(line_no=LONG),
)
LATE_TICKS = _register_kind(
    "late ticks",
    schema=build_schema(
        build_schema(line_no=LONG), schemas.TRADE, batch_time=TIMESTAMP, delay_ms=LONG
    ),
    key=["line_no"],
    partitioning=ByDay("batch_time"),
    fold=None,
)
SPIKES = _register_kind(
    "spikes",
    schema=build_schema(schemas.TRADE, reference=DOUBLE),
    key=TICK_KEY,
    partitioning=ByMonth("tx_time"),
    fold=_last_write_wins,
)

# Fully recomputed bars: an upsert replaces the stored bar.

FINE_BARS = _register_kind(
    "fine bars",
    schema=schemas.BAR,
    key=BAR_KEY,
    partitioning=ByDay("batch_time"),
    fold=_last_write_wins,
)
COARSE_BARS = _register_kind(
    "coarse bars",
    schema=schemas.BAR,
    key=BAR_KEY,
    partitioning=ByMonth("batch_time"),
    fold=_last_write_wins,
)
ROLLED_UP_BARS = _register_kind(
    "rolled-up bars",
    schema=build_schema(schemas.TIMED_BAR, minute_bars=LONG),
    key=BAR_KEY,
    partitioning=ByMonth("batch_time"),
    fold=_last_write_wins,
)
SNAPSHOT = _register_kind(
    "live bars",
    schema=schemas.TIMED_BAR,
    key=BAR_KEY,
    partitioning=UNPARTITIONED,
    fold=_last_write_wins,
    tie_breakers=_SEQUENCE_SCHEMA,
)
BAR_REVISIONS = _register_kind(
    "bar revisions",
    schema=build_schema(
        build_schema(
            symbol=STRING, batch_time=TIMESTAMP, interval_start=TIMESTAMP, revision=INT
        ),
        schemas.OHLC,
        open_time=TIMESTAMP,
        close_time=TIMESTAMP,
    ),
    key=[*BAR_KEY, "interval_start"],
    partitioning=ByDay("batch_time"),
    fold=_last_write_wins,
    tie_breakers=_SEQUENCE_SCHEMA,
)

# Incrementally updated bars: an upsert merges with the stored bar.

MINUTE_BARS = _register_kind(
    "minute bars",
    schema=schemas.TIMED_BAR,
    key=BAR_KEY,
    partitioning=ByDay("batch_time"),
    fold=_merge_bars,
    tie_breakers=_SEQUENCE_SCHEMA,
)
COUNTED_BARS = _register_kind(
    "counted minute bars",
    schema=build_schema(schemas.TIMED_BAR, tick_count=LONG),
    key=BAR_KEY,
    partitioning=ByDay("batch_time"),
    fold=_merge_and_count_bars,
    tie_breakers=_SEQUENCE_SCHEMA,
)
SLIDING_BARS = _register_kind(
    "sliding bars",
    schema=build_schema(
        build_schema(symbol=STRING, window_start=TIMESTAMP),
        schemas.OHLC,
        tick_count=LONG,
    ),
    key=["symbol", "window_start"],
    partitioning=ByDay("window_start"),
    fold=_merge_and_count_bars,
    tie_breakers=build_schema(
        _SEQUENCE_SCHEMA, open_time=TIMESTAMP, close_time=TIMESTAMP
    ),
)
INCREMENTAL_COARSE_BARS = _register_kind(
    "growing coarse bars",
    schema=schemas.TIMED_BAR,
    key=BAR_KEY,
    partitioning=ByMonth("batch_time"),
    fold=_merge_logged_bars,
    tie_breakers=build_schema(
        open_batch=LONG, open_minute=TIMESTAMP, close_batch=LONG, close_minute=TIMESTAMP
    ),
)

# Write-once bars.

CLOSED_BARS = _register_kind(
    "closed minute bars",
    schema=schemas.TIMED_BAR,
    key=BAR_KEY,
    partitioning=ByDay("batch_time"),
    fold=None,
)
BURSTS = _register_kind(
    "trading bursts",
    schema=build_schema(
        build_schema(symbol=STRING, open_time=TIMESTAMP, close_time=TIMESTAMP),
        schemas.OHLC,
        tick_count=LONG,
    ),
    key=["symbol", "open_time"],
    partitioning=OpenOrByDay("open_time"),
    fold=None,
    tie_breakers=build_schema(_SEQUENCE_SCHEMA, is_open=BooleanType()),
)

# Quotes, alerts and trades

QUOTE_BOARD = _register_kind(
    "quotes",
    schema=build_schema(schemas.TRADE, previous_close=DOUBLE, price_change=DOUBLE),
    key=["symbol"],
    partitioning=UNPARTITIONED,
    fold=_keep_latest_by("tx_time", "line_no"),
    tie_breakers=build_schema(line_no=LONG),
)
LATEST_PRICES = _register_kind(
    "newest prices",
    schema=schemas.TRADE,
    key=["symbol"],
    partitioning=UNPARTITIONED,
    fold=_last_write_wins,
)
ALERTS = _register_kind(
    "price alerts",
    schema=build_schema(
        build_schema(line_no=LONG),
        schemas.TRADE,
        previous_price=DOUBLE,
        price_change=DOUBLE,
    ),
    key=["line_no"],
    partitioning=ByMonth("tx_time"),
    fold=None,
)
BACKTEST_TRADES = _register_kind(
    "backtest trades",
    schema=build_schema(
        symbol=STRING,
        entry_time=TIMESTAMP,
        entry_price=DOUBLE,
        exit_time=TIMESTAMP,
        exit_price=DOUBLE,
        equity=DOUBLE,
    ),
    key=["symbol", "entry_time"],
    partitioning=ByMonth("entry_time"),
    fold=None,
)

# Feed metrics

THROUGHPUT = _register_kind(
    "feed throughput",
    schema=build_schema(
        interval_start=TIMESTAMP,
        line_count=LONG,
        tick_count=LONG,
        reject_count=LONG,
        late_count=LONG,
        lines_per_second=DOUBLE,
    ),
    key=["interval_start"],
    partitioning=ByMonth("interval_start"),
    fold=_last_write_wins,
)
DELAYS = _register_kind(
    "feed delays",
    schema=build_schema(
        hour_start=TIMESTAMP, tick_count=LONG, p50_ms=LONG, p95_ms=LONG, p99_ms=LONG
    ),
    key=["hour_start"],
    partitioning=ByMonth("hour_start"),
    fold=_last_write_wins,
)
SILENCES = _register_kind(
    "silences",
    schema=build_schema(
        symbol=STRING, first_arrival=TIMESTAMP, last_arrival=TIMESTAMP, tick_count=LONG
    ),
    key=["symbol", "last_arrival"],
    partitioning=ByMonth("last_arrival"),
    fold=None,
)

# Rejected input. All columns form the key, so reprocessing the same input is idempotent.

_QUARANTINED_LINE = build_schema(schemas.FEED_LINE, reason=STRING)
_REJECTED_LOAD = build_schema(schemas.TICK_LOAD, reason=STRING)
_MALFORMED_CSV_LINE = build_schema(schemas.BAR_CSV_LINE, reason=STRING)

QUARANTINE = _register_kind(
    "quarantined lines",
    schema=_QUARANTINED_LINE,
    key=_QUARANTINED_LINE.names,
    partitioning=ByMonth("received_at"),
    fold=_keep_distinct,
)
REJECTED_LOADS = _register_kind(
    "rejected load records",
    schema=_REJECTED_LOAD,
    key=_REJECTED_LOAD.names,
    partitioning=UNPARTITIONED,
    fold=_keep_distinct,
)
MALFORMED_CSV_LINES = _register_kind(
    "damaged CSV lines",
    schema=_MALFORMED_CSV_LINE,
    key=_MALFORMED_CSV_LINE.names,
    partitioning=UNPARTITIONED,
    fold=_keep_distinct,
)
