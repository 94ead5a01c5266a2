"""Tests for feed parsing and encoding. Malformed lines are synthetic and deliberately corrupted."""

import math
import random
import struct
from datetime import timedelta
from decimal import Decimal

import pytest
from pyspark.sql.functions import split

from candlemill.operators import feed
from candlemill.schemas import FEED_LINE, TRADE
from tests.compare import assert_rows
from tests.rows import INF, NAN, at, make_df, format_feed_line, make_ticks_df

TIME = "2024-04-02 10:17:05.7"
EXPECTED_REJECTION_REASONS = {
    f"A,1,{TIME}": None,
    f" a , -1.5e1 ,{TIME}": None,
    f"A,.5,{TIME}": None,
    "A,0,2024-02-29 00:00:00.000": None,
    None: "field_count",
    "": "field_count",
    "A,1": "field_count",
    f"A,1,{TIME},": "field_count",
    f'"A,B",1,{TIME}': "field_count",
    ",,": "symbol",
    f",12f,{TIME}": "symbol",
    f"A,,{TIME}": "price",
    f"A,12f,{TIME}": "price",
    f"A,NaN,{TIME}": "price",
    f"A,1e999,{TIME}": "price",
    f"A,0x10,{TIME}": "price",
    f"A,\t1,{TIME}": "price",
    f"A,１,{TIME}": "price",
    f"A,{'1' * 50_000}x,{TIME}": "price",
    "A,1e999,never": "price",
    "A,1,2024-04-02 10:17:05": "time",
    "A,1,2024-04-02 10:17:05.0007": "time",
    "A,1,2023-02-29 10:17:05.7": "time",
    "A,1,2024-13-01 10:17:05.7": "time",
    "A,1,2024-04-02 24:00:00.0": "time",
    "A,1,2024-04-02T10:17:05.7": "time",
    f"A,1,{TIME}\n": "time",
    f"A,1, {TIME}": "time",
}


def make_feed_lines_df(spark, raw_lines):
    return make_df(
        spark, FEED_LINE, [(i, at("10:18"), line) for i, line in enumerate(raw_lines)]
    )


def generate_edge_case_prices() -> list[float]:
    rng = random.Random(7)
    random_doubles = (struct.unpack("d", rng.randbytes(8))[0] for _ in range(300))
    typical_prices = (
        round(rng.uniform(0, 10 ** rng.randint(0, 9)), 2) for _ in range(300)
    )
    edge_cases = [
        101.0,
        0.001,
        0.0001,
        1e7,
        2e23,
        1e22,
        0.1 + 0.2,
        -48.15,
        5e-324,
        1.797e308,
    ]
    return [*edge_cases, *typical_prices, *filter(math.isfinite, random_doubles)]


def test_each_line_is_valid_or_rejected_with_first_matching_reason(spark):
    parsed_df = feed.parse_lines(make_feed_lines_df(spark, EXPECTED_REJECTION_REASONS))
    assert (
        dict(parsed_df.select("raw_line", "reason").collect())
        == EXPECTED_REJECTION_REASONS
    )
    valid_line_nos = {
        i
        for i, reason in enumerate(EXPECTED_REJECTION_REASONS.values())
        if reason is None
    }
    assert {
        tick.line_no for tick in feed.filter_valid_ticks(parsed_df).collect()
    } == valid_line_nos
    rejected_line_nos = {
        row.line_no for row in feed.filter_rejected_lines(parsed_df).collect()
    }
    assert (
        rejected_line_nos
        == set(range(len(EXPECTED_REJECTION_REASONS))) - valid_line_nos
    )


@pytest.mark.parametrize(
    ("feed_format", "micros"),
    [
        (feed.MILLIS, [7_000, 70_000, 7_000, 123_000]),
        (feed.DECIMAL, [700_000, 700_000, 7_000, 123_000, 7_417]),
    ],
    ids=["millis", "decimal"],
)
def test_parses_fractional_seconds_according_to_feed_format(spark, feed_format, micros):
    raw_lines = [
        f"A,1,2024-04-02 10:17:05.{digits}"
        for digits in ("7", "70", "007", "123", "007417")
    ]
    ticks_df = feed.parse_ticks(
        make_feed_lines_df(spark, raw_lines), feed_format
    ).select("line_no", "tx_time")
    assert_rows(
        ticks_df,
        [
            (i, at(f"10:17:05.{microsecond:06d}"))
            for i, microsecond in enumerate(micros)
        ],
    )


def test_tick_is_late_only_strictly_after_expiry(spark):
    raw_line = format_feed_line("A", 1, "10:00:59.999")
    rows = [(1, at("10:03:00"), raw_line), (2, at("10:03:00.000001"), raw_line)]
    late_df = feed.filter_late_ticks(feed.parse_lines(make_df(spark, FEED_LINE, rows)))
    assert_rows(late_df, [(2, "A", at("10:00:59.999"), 1.0, at("10:00"), 120_001)])


def test_encoding_omits_trailing_decimal_point_and_millisecond_padding(spark):
    ticks_df = make_ticks_df(
        spark, ("A", "10:17:05.007999", 101.0), (' "é" ', "1969-12-31 23:59:59", -0.0)
    )
    assert_rows(
        feed.encode_ticks(ticks_df).select("raw_line"),
        [("A,101,2024-04-02 10:17:05.7",), (' "é" ,0,1969-12-31 23:59:59.0',)],
    )


def test_drops_unencodable_ticks(spark):
    bad_symbols = [(symbol, "10:00", 1.0) for symbol in (None, "", "A,B", "A\r", "\nA")]
    bad_prices = [("A", "10:00", price) for price in (None, NAN, INF, -INF)]
    ticks_df = make_ticks_df(spark, *bad_symbols, *bad_prices)
    assert feed.encode_ticks(ticks_df).isEmpty()
    assert ticks_df.filter(~feed.is_encodable()).count() == 9


def test_encodes_prices_as_shortest_decimal_without_exponent(spark):
    prices = generate_edge_case_prices()
    lines_df = feed.encode_ticks(
        make_ticks_df(spark, *((repr(price), "10:00", price) for price in prices))
    )
    encoded_prices = lines_df.select("symbol", split("raw_line", ",")[1]).collect()
    assert dict(encoded_prices) == {
        repr(p): f"{Decimal(repr(p)).normalize():f}" for p in prices
    }


@pytest.mark.parametrize(
    ("feed_format", "step"),
    [(feed.MILLIS, 7_000), (feed.DECIMAL, 7_001)],
    ids=["millis", "decimal"],
)
def test_encode_and_parse_round_trip_preserves_ticks(spark, feed_format, step):
    ticks = [
        (
            "É ",
            at("1969-12-31") + timedelta(hours=800 * i, microseconds=step * i),
            price,
        )
        for i, price in enumerate(generate_edge_case_prices())
    ]
    lines_df = feed.encode_ticks(make_df(spark, TRADE, ticks), feed_format).select(
        "raw_line"
    )
    assert_rows(feed.parse_ticks(lines_df, feed_format), ticks)
