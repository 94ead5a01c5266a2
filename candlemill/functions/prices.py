"""Column expressions for validating and comparing prices."""

import math
import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import when

from candlemill.functions.periods import as_column
from candlemill.schemas import PRICE_COLUMNS


def is_finite(price: Column | str) -> Column:
    """Check that a price is not null, NaN or infinite.

    Spark orders NaN above infinity, so plain comparisons suffice and can be pushed down to Parquet.
    """
    price = as_column(price)
    return price.isNotNull() & (price > -math.inf) & (price < math.inf)


def is_positive(price: Column | str) -> Column:
    """Check whether a price is finite and greater than zero. Never returns null."""
    price = as_column(price)
    return price.isNotNull() & (price > 0) & (price < math.inf)


def finite_or_null(price: Column | str) -> Column:
    """Replace NaN and infinite prices with null."""
    return when(F.abs(price) < math.inf, as_column(price))


def has_finite_prices() -> Column:
    """Check whether all four OHLC prices of a bar are finite. Never returns null."""
    return reduce(operator.and_, map(is_finite, PRICE_COLUMNS))


def relative_change(price: Column | str, base: Column | str) -> Column:
    """Return the relative change, ``price / base - 1``."""
    return as_column(price) / as_column(base) - 1
