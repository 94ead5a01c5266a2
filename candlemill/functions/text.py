"""Strict parsing and formatting of prices and timestamps.

Spark's built-in casts are lenient: they accept ``12f``, ``NaN``, a ``T`` between date and time, and
whitespace. Strings are therefore validated against a regex before they are cast.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    format_string,
    length,
    lit,
    octet_length,
    overlay,
    repeat,
    rpad,
    substring,
    substring_index,
    timestamp_add,
    timestamp_micros,
    translate,
    unix_date,
    unix_seconds,
    when,
)

from candlemill.functions.periods import (
    DAY,
    HOUR,
    MILLISECOND,
    MINUTE,
    SECOND,
    as_column,
    micros,
)

# Possessive quantifiers prevent backtracking on long digit sequences in malformed lines.
DECIMAL_PATTERN = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"
DATE_TIME_PATTERN = (
    r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
)
# 1-based position of the fractional seconds in ``yyyy-MM-dd HH:mm:ss.f``.
FRACTION_POSITION = 21

# Distinct decimals with up to this many significant digits never parse to the same normal double.
_SAFE_DIGITS = 15
# This many significant digits are enough to round-trip any double.
_ROUND_TRIP_DIGITS = 17


def fully_matches(text: Column | str, pattern: str) -> Column:
    """Check whether the entire string matches. Unlike ``$``, this rejects a trailing newline."""
    return as_column(text).rlike(rf"\A(?:{pattern})\z")


def parse_utc_timestamp(text: Column, fraction_micros: Column) -> Column:
    """Parse a string starting with ``DATE_TIME_PATTERN`` as UTC. Invalid dates return null."""
    days = unix_date(substring(text, 1, 10).try_cast("date")).cast("long")
    hours, minutes, seconds = (
        substring(text, pos, 2).try_cast("long") for pos in (12, 15, 18)
    )
    return timestamp_micros(
        days * micros(DAY)
        + hours * micros(HOUR)
        + minutes * micros(MINUTE)
        + seconds * micros(SECOND)
        + fraction_micros
    )


def counted_millis(digits: Column) -> Column:
    """Convert a millisecond count to microseconds: ``7`` and ``007`` both mean 7 ms."""
    return digits.try_cast("long") * micros(MILLISECOND)


def decimal_fraction(digits: Column) -> Column:
    """Convert fractional-second digits to microseconds: ``7`` means 700 ms."""
    return rpad(digits, 6, "0").try_cast("long")


def format_seconds(time: Column | str) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss`` in UTC."""
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    return timestamp_add("second", unix_seconds(time), epoch).cast("string")


def shortest_decimal(price: Column | str) -> Column:
    """Format a finite double with the fewest significant digits that round-trip.

    The result may use scientific notation. Before Java 19 the JVM sometimes prints an extra digit,
    so unless the default string is short and has no exponent, each precision is tried in turn.
    """
    # Adding zero normalizes -0.0 to 0.0.
    price = as_column(price) + 0.0
    default = price.cast("string")
    shortest = when(
        (octet_length(default) <= _SAFE_DIGITS) & ~default.contains("E"), default
    )
    for precision in range(_ROUND_TRIP_DIGITS):
        candidate = format_string(f"%#.{precision}E", price)
        shortest = shortest.when(candidate.try_cast("double") == price, candidate)
    return shortest.otherwise(default)


def to_plain_decimal(number: Column | str) -> Column:
    """Convert ``shortest_decimal`` output to plain notation. Integers have no decimal point."""
    number = as_column(number)
    sign = when(number.startswith("-"), "-").otherwise("")
    digits = translate(substring_index(number, "E", 1), "-.", "")
    integer_digits = substring_index(number, "E", -1).try_cast("int") + 1
    leading_zeros = repeat(lit("0"), -integer_digits)
    expanded = (
        when(integer_digits <= 0, concat(lit("0."), leading_zeros, digits))
        .when(integer_digits >= length(digits), rpad(digits, integer_digits, lit("0")))
        .otherwise(overlay(digits, lit("."), integer_digits + 1, 0))
    )
    return (
        when(number.contains("E"), concat(sign, expanded))
        .when(number.endswith(".0"), substring_index(number, ".", 1))
        .otherwise(number)
    )
