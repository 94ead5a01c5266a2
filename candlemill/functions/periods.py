"""Cutting time into periods, and the trading calendar.

Everything here is arithmetic on the UTC instant, so neither the machine's nor the session's time
zone can change a result.
"""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    col,
    date_from_unix_date,
    floor,
    from_utc_timestamp,
    lit,
    pmod,
    timestamp_micros,
    to_utc_timestamp,
    trunc,
    unix_date,
    unix_micros,
    unix_seconds,
    weekday,
)

MICROSECOND = timedelta(microseconds=1)
MILLISECOND = timedelta(milliseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

_EPOCH_TO_FIRST_MONDAY = 4 * DAY

# A name from NAMED_PERIODS, a fixed length, or a rule from a time to its period's start.
Period = str | timedelta | Callable[[Column], Column]


def as_column(column: Column | str) -> Column:
    """A column, given either itself or its name."""
    return col(column) if isinstance(column, str) else column


def micros(length: timedelta) -> int:
    """A length of time in microseconds."""
    return length // MICROSECOND


def whole_minutes(length: timedelta) -> int:
    """A length of time that must be one or more whole minutes, in minutes."""
    if length < MINUTE or length % MINUTE:
        raise ValueError(f"{length} is not a whole number of minutes")
    return length // MINUTE


def shift_time(time: Column | str, by: timedelta) -> Column:
    """``time`` moved by an exact length, whatever daylight saving does in between."""
    return timestamp_micros(unix_micros(time) + micros(by))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """``end`` minus ``start`` in microseconds."""
    return unix_micros(end) - unix_micros(start)


def millis_between(start: Column | str, end: Column | str) -> Column:
    """``end`` minus ``start`` in whole milliseconds, rounded down."""
    return floor_div(micros_between(start, end), micros(MILLISECOND))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """``end`` minus ``start`` in seconds, with the fraction."""
    return micros_between(start, end) / micros(SECOND)


def floor_div(value: Column, divisor: int) -> Column:
    """Integer division that rounds down and never passes through floating point."""
    return call_function("div", value - pmod(value, lit(divisor)), lit(divisor))


def floor_time(
    time: Column | str, length: timedelta, origin: timedelta = timedelta()
) -> Column:
    """Start of the period holding ``time``, with periods counted from the epoch plus ``origin``."""
    instant = unix_micros(time)
    return timestamp_micros(
        instant - pmod(instant - micros(origin), lit(micros(length)))
    )


def time_of_day(time: Column | str) -> Column:
    """Microseconds since UTC midnight."""
    return pmod(unix_micros(time), lit(micros(DAY)))


def utc_date(time: Column | str) -> Column:
    """The UTC calendar date of an instant."""
    return date_from_unix_date(floor(unix_seconds(time) / (DAY // SECOND)).cast("int"))


def utc_midnight(date: Column | str) -> Column:
    """The instant at which a date begins in UTC."""
    return timestamp_micros(unix_date(date).cast("long") * micros(DAY))


def is_on_days(time: Column | str, days: Iterable[str]) -> Column:
    """Whether ``time`` falls on one of some UTC days, given as ISO dates.

    Each run of days becomes a pair of plain bounds, since only those reach a Parquet scan.
    """
    numbers = {
        (datetime.fromisoformat(day) - datetime(1970, 1, 1)).days for day in days
    }
    starts = sorted(number for number in numbers if number - 1 not in numbers)
    ends = sorted(number + 1 for number in numbers if number + 1 not in numbers)

    def midnight(number: int) -> Column:
        return timestamp_micros(lit(number * micros(DAY)))

    def any_of(runs: list[tuple[int, int]]) -> Column:
        if len(runs) > 1:
            return any_of(runs[: len(runs) // 2]) | any_of(runs[len(runs) // 2 :])
        return (as_column(time) >= midnight(runs[0][0])) & (
            as_column(time) < midnight(runs[0][1])
        )

    return any_of(list(zip(starts, ends))) if numbers else lit(False)


def local_date(time: Column | str, zone: str) -> Column:
    """The calendar date of an instant in a named time zone."""
    return utc_date(from_utc_timestamp(time, zone))


def local_midnight(date: Column | str, zone: Column | str) -> Column:
    """The instant at which a date begins in a named time zone."""
    return to_utc_timestamp(utc_midnight(date), zone)


NAMED_PERIODS: dict[str, Period] = {
    "minute": MINUTE,
    "5min": 5 * MINUTE,
    "15min": 15 * MINUTE,
    "hour": HOUR,
    "day": DAY,
    "week": lambda time: floor_time(time, 7 * DAY, _EPOCH_TO_FIRST_MONDAY),
    "month": lambda time: utc_midnight(trunc(utc_date(time), "month")),
}


def period_start(time: Column | str, period: Period) -> Column:
    """Start of the period that holds ``time``."""
    if isinstance(period, str):
        if period not in NAMED_PERIODS:
            raise ValueError(
                f"unknown period {period!r}; choose from {list(NAMED_PERIODS)}"
            )
        period = NAMED_PERIODS[period]
    return (
        floor_time(time, period)
        if isinstance(period, timedelta)
        else period(as_column(time))
    )


def is_weekday(date: Column | str) -> Column:
    """Whether a date falls on Monday to Friday."""
    return weekday(date) < 5


@dataclass(frozen=True)
class TradingSession:
    """Opening hours on Monday to Friday, as offsets from UTC midnight; the close is excluded."""

    opens: timedelta = timedelta(hours=9, minutes=30)
    closes: timedelta = timedelta(hours=16, minutes=30)

    def __post_init__(self) -> None:
        if not timedelta() <= self.opens < self.closes < DAY:
            raise ValueError("a session must open and then close within one UTC day")

    @property
    def length(self) -> timedelta:
        return self.closes - self.opens

    def contains(self, time: Column | str) -> Column:
        """Whether the market is open at ``time``."""
        in_hours = time_of_day(time).between(
            micros(self.opens), micros(self.closes) - 1
        )
        return in_hours & is_weekday(utc_date(time))

    def hour_start(self, time: Column | str) -> Column:
        """Start of the hour that holds ``time``, counting hours from the opening."""
        return floor_time(time, HOUR, self.opens)

    def elapsed(self, time: Column | str) -> Column:
        """Microseconds since the day's opening; negative before it."""
        return time_of_day(time) - micros(self.opens)


REGULAR_SESSION = TradingSession()
