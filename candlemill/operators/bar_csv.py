"""Strict parsing of CSV exports of a bar table.

Spark's CSV reader tolerates malformed quotes and parses numbers and timestamps leniently. A restore
must be exact, so lines are validated with regular expressions instead.
"""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    get,
    isnotnull,
    isnull,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substring,
    when,
)

from candlemill.functions import text
from candlemill.functions.prices import finite_or_null
from candlemill.operators.feed import with_columns_evaluated_once
from candlemill.operators.ticks import latest_value_aggs
from candlemill.schemas import BAR_KEY, BAR_VALUE_COLUMNS, PRICE_COLUMNS, TIMED_BAR

_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_LINE_PATTERN = rf"{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{len(TIMED_BAR) - 1}}}"
_HEADER_PATTERN = ",".join(f'(?:{name}|"{name}")' for name in TIMED_BAR.names)
_TIME_PATTERN = rf"{text.DATE_TIME_PATTERN}\.[0-9]{{3}}\+0000"
_TIME_COLUMNS = ["batch_time", "open_time", "close_time"]


def parse_bar_lines(lines: DataFrame) -> DataFrame:
    """Parse each non-header ``raw_line``, adding the bar columns and a rejection ``reason``.

    The reason is null for a valid line, otherwise ``format``, ``key``, ``price`` or ``time``.
    """
    line = col("raw_line")
    data_lines = lines.filter(
        line.isNull() | ~text.fully_matches(line, _HEADER_PATTERN)
    )
    regex_fields = regexp_extract_all(
        concat(line, lit(",")), lit(f"({_FIELD_PATTERN}),")
    )
    fields = when(line.contains('"'), regex_fields).otherwise(split(line, ","))
    split_df = with_columns_evaluated_once(
        data_lines, fields=when(text.fully_matches(line, _LINE_PATTERN), fields)
    )
    text_columns = {
        f"{name}_text": _unquote(get("fields", index))
        for index, name in enumerate(TIMED_BAR.names)
    }
    typed_df = with_columns_evaluated_once(
        with_columns_evaluated_once(split_df, **text_columns),
        symbol=col("symbol_text"),
        **{name: _parse_price(col(f"{name}_text")) for name in PRICE_COLUMNS},
        **{name: _parse_timestamp(col(f"{name}_text")) for name in _TIME_COLUMNS},
    )
    reason = (
        when(isnull("fields"), "format")
        .when(isnull("symbol_text") | isnull("batch_time_text"), "key")
        .when(_has_parse_error(PRICE_COLUMNS), "price")
        .when(_has_parse_error(_TIME_COLUMNS), "time")
    )
    return typed_df.select(*lines.columns, *TIMED_BAR.names, reason.alias("reason"))


def get_latest_bars(parsed_df: DataFrame) -> DataFrame:
    """Deduplicate parsed lines by bar key, keeping the valid line with the highest ``row_no``."""
    valid_df = parsed_df.filter(isnull("reason"))
    return valid_df.groupBy(BAR_KEY).agg(
        *latest_value_aggs(BAR_VALUE_COLUMNS, "row_no")
    )


def _unquote(field: Column) -> Column:
    unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return (
        when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )


def _parse_price(field: Column) -> Column:
    number = finite_or_null(field.try_cast("double"))
    return when(text.fully_matches(field, text.DECIMAL_PATTERN), number)


def _parse_timestamp(field: Column) -> Column:
    fraction = text.counted_millis(substring(field, text.FRACTION_POSITION, 3))
    return when(
        text.fully_matches(field, _TIME_PATTERN),
        text.parse_utc_timestamp(field, fraction),
    )


def _has_parse_error(names: list[str]) -> Column:
    return reduce(
        operator.or_, (isnotnull(f"{name}_text") & isnull(name) for name in names)
    )
