"""Helpers for operators implemented entirely as Spark column expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    concat_ws,
    get,
    lit,
    log2,
    sequence,
    size,
    transform,
)

SPANS_TYPE = "array<struct<kind: string, start: long, end: long, base: boolean>>"


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once.

    Spark does not eliminate common subexpressions inside lambda functions, so a plain column would
    be re-evaluated for every reference and every element.
    """
    return transform(array(value), lambda x: func(x))[0]


def array_sum(values: Column) -> Column:
    """Return the sum of a numeric array."""
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def count_if(values: Column, predicate: Callable) -> Column:
    """Count array elements matching ``predicate(element)`` or ``predicate(element, index)``."""
    return size(F.filter(values, predicate))


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Return the cumulative sums or maxima of an array of counts.

    Uses a prefix scan with doubling offsets, since appending to an array one element at a time
    would take quadratic time.
    """

    def combine_shifted(acc: Column, exponent: Column) -> Column:
        def get_lagged(index: Column) -> Column:
            return coalesce(get(acc, index - F.pow(2, exponent).cast("int")), lit(0))

        return transform(acc, lambda x, index: combine(x, get_lagged(index)))

    def get_exponents(items: Column) -> Column:
        return sequence(lit(0), log2(size(items) + 1).cast("int"))

    return let(
        values, lambda items: aggregate(get_exponents(items), items, combine_shifted)
    )


def format_spans(spans: Column) -> Column:
    """Format a ``SPANS_TYPE`` array as comma-separated ``kind:start:end`` entries."""
    formatted = transform(
        spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
    )
    return array_join(formatted, ",")
