"""Parse and encode the text feed: one unquoted ``symbol,price,yyyy-MM-dd HH:mm:ss.n`` tick per line.

All functions use native column expressions, so they work in both batch and streaming queries.
Malformed lines never raise an error.
"""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    count_if,
    inline,
    isnotnull,
    lit,
    lpad,
    pmod,
    size,
    split,
    struct,
    substring_index,
    unix_micros,
    unix_millis,
    when,
)

from candlemill.functions import text
from candlemill.functions.periods import (
    MINUTE,
    millis_between,
    period_start,
    shift_time,
)
from candlemill.functions.prices import is_finite
from candlemill.operators.ticks import has_key

# How long a minute bar accepts ticks, measured from the start of the bar.
BAR_TTL = 3 * MINUTE

_PRICE_PATTERN = f" *+{text.DECIMAL_PATTERN} *+"


@dataclass(frozen=True)
class FeedFormat:
    """The fractional-second format of a feed's timestamps."""

    most_digits: int
    read_fraction: Callable[[Column], Column]
    write_fraction: Callable[[str], Column]

    @property
    def line_pattern(self) -> str:
        time_pattern = rf"{text.DATE_TIME_PATTERN}\.[0-9]{{1,{self.most_digits}}}"
        return f"[^,]++,{_PRICE_PATTERN},{time_pattern}"


def _unpadded_millis(time: str) -> Column:
    return pmod(unix_millis(time), lit(1_000)).cast("string")


def _padded_micros(time: str) -> Column:
    return lpad(pmod(unix_micros(time), lit(1_000_000)).cast("string"), 6, "0")


# ``.7`` is 7 ms in the first format and 700 ms in the second; mixing them up reorders ticks.
MILLIS = FeedFormat(3, text.counted_millis, _unpadded_millis)
DECIMAL = FeedFormat(6, text.decimal_fraction, _padded_micros)
FEED_FORMATS = {"millis": MILLIS, "decimal": DECIMAL}


def parse_lines(lines: DataFrame, feed_format: FeedFormat = MILLIS) -> DataFrame:
    """Parse ``raw_line`` and add ``symbol``, ``tx_time``, ``price`` and ``reason`` columns.

    Valid lines have a null ``reason``. Invalid lines have null tick columns, and ``reason`` names
    the first failed check: ``field_count``, ``symbol``, ``price`` or ``time``.
    """
    line = col("raw_line")
    symbol = substring_index(line, ",", 1)
    price = substring_index(substring_index(line, ",", 2), ",", -1)
    time = substring_index(line, ",", -1)
    is_well_formed = text.fully_matches(line, feed_format.line_pattern)
    # Failed casts are slow, so only cast lines that match the pattern.
    checked = with_columns_evaluated_once(lines, time_text=when(is_well_formed, time))
    fraction = feed_format.read_fraction(substring_index("time_text", ".", -1))
    parsed = with_columns_evaluated_once(
        checked,
        time_value=text.parse_utc_timestamp(col("time_text"), fraction),
        price_value=when(isnotnull("time_text"), price.try_cast("double")),
    )
    is_valid = col("time_value").isNotNull() & is_finite("price_value")
    reason = (
        when(is_valid, None)
        .when(line.isNull() | (size(split(line, ",")) != 3), "field_count")
        .when(symbol == "", "symbol")
        .when(
            text.fully_matches(price, _PRICE_PATTERN)
            & is_finite(price.try_cast("double")),
            "time",
        )
        .otherwise("price")
    )
    return parsed.select(
        *lines.columns,
        when(is_valid, symbol).alias("symbol"),
        when(is_valid, col("time_value")).alias("tx_time"),
        when(is_valid, col("price_value")).alias("price"),
        reason.alias("reason"),
    )


def with_columns_evaluated_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns through a single-row generator so they are evaluated only once.

    Spark would inline a plain projection into every downstream filter that references it.
    """
    fields = (column.alias(name) for name, column in columns.items())
    return rows.select("*", inline(array(struct(*fields))))


def is_feed_line() -> Column:
    """Return true for feed lines and false for live-capture heartbeats, which only have a timestamp."""
    return col("line_no").isNotNull()


def filter_valid_ticks(parsed: DataFrame) -> DataFrame:
    """Return the valid ticks from parsed lines."""
    return parsed.filter(col("tx_time").isNotNull()).drop("raw_line", "reason")


def filter_rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return the lines that failed parsing, with their rejection reason."""
    return parsed.filter(col("tx_time").isNull() & is_feed_line()).drop(
        "symbol", "tx_time", "price"
    )


def parse_ticks(lines: DataFrame, feed_format: FeedFormat = MILLIS) -> DataFrame:
    """Parse valid lines into ticks, keeping duplicates and passing through the other columns."""
    return filter_valid_ticks(parse_lines(lines, feed_format))


def bar_expiry(lifetime: timedelta = BAR_TTL) -> Column:
    """Return the latest arrival time at which a tick is still included in its minute bar."""
    return shift_time(period_start("tx_time", MINUTE), lifetime)


def is_late(lifetime: timedelta = BAR_TTL) -> Column:
    """Return whether a tick arrived after its bar expired.

    The result depends only on the row itself, so micro-batch boundaries do not affect it.
    """
    return col("received_at") > bar_expiry(lifetime)


def delay_ms() -> Column:
    """Return a tick's arrival delay in milliseconds; negative if the sender's clock is ahead."""
    return millis_between("tx_time", "received_at").alias("delay_ms")


def filter_late_ticks(parsed: DataFrame, lifetime: timedelta = BAR_TTL) -> DataFrame:
    """Return ticks that arrived after their bar expired, with the bar start time and arrival delay."""
    bar_start = period_start("tx_time", MINUTE).alias("batch_time")
    late_ticks = parsed.filter(is_late(lifetime))
    return late_ticks.select(
        "line_no", "symbol", "tx_time", "price", bar_start, delay_ms()
    )


def line_count_aggs(lifetime: timedelta = BAR_TTL) -> list[Column]:
    """Return aggregate expressions that count total, valid, rejected and late lines."""
    return [
        count_if(is_feed_line()).alias("line_count"),
        count("tx_time").alias("tick_count"),
        count_if(is_feed_line() & col("tx_time").isNull()).alias("reject_count"),
        count_if(is_late(lifetime)).alias("late_count"),
    ]


def is_encodable() -> Column:
    """Return whether a tick can be encoded as a feed line; never null."""
    symbol = col("symbol")
    has_separator = symbol.contains(",") | symbol.contains("\r") | symbol.contains("\n")
    return is_finite("price") & has_key() & ~has_separator


def encode_ticks(ticks: DataFrame, feed_format: FeedFormat = MILLIS) -> DataFrame:
    """Return ``symbol``, ``tx_time`` and the encoded ``raw_line`` for each encodable tick."""
    encodable = ticks.filter(is_encodable()).withColumn(
        "digits", text.shortest_decimal("price")
    )
    time = concat_ws(
        ".", text.format_seconds("tx_time"), feed_format.write_fraction("tx_time")
    )
    line = concat_ws(",", "symbol", text.to_plain_decimal("digits"), time)
    return encodable.select("symbol", "tx_time", line.alias("raw_line"))
