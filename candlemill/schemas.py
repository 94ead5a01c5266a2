"""Explicit schemas. Schema inference is never used, so empty inputs need no special handling."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampType()


def build_schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas`` followed by ``columns``."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


TRADE = build_schema(symbol=STRING, tx_time=TIMESTAMP, price=DOUBLE)
TICK = build_schema(TRADE, volume=INT, matched_by=STRING)
TICK_LOAD = build_schema(load_seq=LONG, symbol=STRING, price=DOUBLE, tx_time=TIMESTAMP)
FEED_LINE = build_schema(line_no=LONG, received_at=TIMESTAMP, raw_line=STRING)

OHLC = build_schema(open=DOUBLE, high=DOUBLE, low=DOUBLE, close=DOUBLE)
BAR = build_schema(build_schema(symbol=STRING, batch_time=TIMESTAMP), OHLC)
TIMED_BAR = build_schema(BAR, open_time=TIMESTAMP, close_time=TIMESTAMP)
PARTIAL_BAR = build_schema(build_schema(batch_id=LONG), TIMED_BAR)
BAR_CSV_LINE = build_schema(row_no=LONG, raw_line=STRING)
CORPORATE_ACTION = build_schema(
    action_id=LONG, symbol=STRING, effective_date=DATE, ratio=DOUBLE
)

TICK_KEY = ["symbol", "tx_time"]
BAR_KEY = ["symbol", "batch_time"]
PRICE_COLUMNS = OHLC.names
BAR_VALUE_COLUMNS = [*PRICE_COLUMNS, "open_time", "close_time"]
