"""Tests for period boundaries, time zone handling and trading sessions."""

from datetime import date, timedelta

import pytest
from pyspark.sql.functions import lit

from candlemill.functions import periods
from candlemill.functions.periods import HOUR, REGULAR_SESSION, TradingSession
from tests.compare import assert_rows
from tests.rows import at, make_ticks_df


def make_timestamps_df(spark, *timestamps: str):
    return make_ticks_df(spark, *(("A", ts, 1.0) for ts in timestamps)).select(
        "tx_time"
    )


def test_named_periods_start_on_utc_boundaries(spark):
    df = make_timestamps_df(
        spark, "2024-03-03 23:59:59.999999", "2024-04-01", "1969-12-31 10:17:05"
    )
    starts = (
        periods.period_start("tx_time", name).alias(name)
        for name in periods.NAMED_PERIODS
    )
    expected = [
        [f"2024-03-03 23:{minute}" for minute in ("59", "55", "45", "00")]
        + ["2024-03-03", "2024-02-26", "2024-03-01"],
        ["2024-04-01"] * 7,
        [f"1969-12-31 10:{minute}" for minute in ("17", "15", "15", "00")]
        + ["1969-12-31", "1969-12-29", "1969-12-01"],
    ]
    assert_rows(df.select(*starts), [tuple(map(at, row)) for row in expected])


def test_period_start_rejects_unknown_period(spark):
    with pytest.raises(ValueError, match="fortnight"):
        periods.period_start("tx_time", "fortnight")


def test_session_includes_open_and_excludes_close_and_weekends(spark):
    inside = ["2024-04-05 09:30:00", "2024-04-05 16:29:59.999999"]
    outside = [
        "2024-04-05 09:29:59.999999",
        "2024-04-05 16:30:00",
        "2024-04-06 10:00:00",
    ]
    filtered_df = make_timestamps_df(spark, *inside, *outside).filter(
        REGULAR_SESSION.contains("tx_time")
    )
    assert_rows(filtered_df, [(at(ts),) for ts in inside])


def test_session_cannot_span_midnight():
    with pytest.raises(ValueError):
        TradingSession(opens=16 * HOUR, closes=9 * HOUR)


def test_local_days_follow_daylight_saving(spark):
    zone = "America/New_York"
    day = periods.local_date("tx_time", zone)
    df = make_timestamps_df(spark, "2024-03-11 03:59:59", "2024-03-11 04:00:00")
    assert_rows(
        df.select(day.alias("day"), periods.local_midnight(day, zone).alias("start")),
        [
            (date(2024, 3, 10), at("2024-03-10 05:00")),
            (date(2024, 3, 11), at("2024-03-11 04:00")),
        ],
    )


def test_one_day_shift_is_24_hours_across_dst_transition(spark):
    shifted_df = make_timestamps_df(spark, "2024-03-09 12:00").select(
        periods.shift_time("tx_time", timedelta(days=1))
    )
    assert_rows(shifted_df, [(at("2024-03-10 12:00"),)])


def test_date_range_bounds_are_inclusive(spark):
    inside = ["2024-03-09", "2024-03-10 23:59:59.999999"]
    df = make_timestamps_df(spark, *inside, "2024-03-08 23:59:59.999999", "2024-03-11")
    filtered_df = df.filter(periods.is_on_days("tx_time", ["2024-03-09", "2024-03-10"]))
    assert_rows(filtered_df, [(at(ts),) for ts in inside])


def test_floor_div_rounds_down_and_is_exact_beyond_double_precision(spark):
    values = [-1_001, -1_000, -1, 0, 999, 2**62 - 1]
    result_df = spark.range(1).select(
        *(periods.floor_div(lit(value), 1_000) for value in values)
    )
    assert list(result_df.first()) == [value // 1_000 for value in values]
