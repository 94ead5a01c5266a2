"""OHLC bars with price spikes, such as mistyped prices, filtered out.

Each tick is compared with a centred rolling median. A bar's ticks are collected into one row and
padded with a few prices from adjacent bars. Those prices are almost always within tolerance of each
other, in which case no tick can be a spike and the median computation is skipped.
"""

import math
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    col,
    collect_list,
    concat,
    flatten,
    get,
    greatest,
    lit,
    shiftright,
    size,
    sort_array,
    transform,
    try_element_at,
    when,
)

from candlemill.functions.periods import HOUR, MICROSECOND, micros
from candlemill.functions.prices import is_positive
from candlemill.operators.bars import bar_key, rollup_ohlc_aggs
from candlemill.operators.series import SLICE, TICK_SERIES, Series


def despike(
    ticks: DataFrame, period: timedelta = HOUR, reach: int = 5, tolerance: float = 0.2
) -> DataFrame:
    """Build bars from positive prices, excluding outliers and listing them in ``spikes``.

    A spike deviates by more than ``tolerance`` from its ``reference``, the median of itself and up
    to ``reach`` ticks on either side. A bar containing only spikes has null prices.
    """
    if period > TICK_SERIES.slice_length:
        subperiod = (
            math.gcd(micros(period), micros(TICK_SERIES.slice_length)) * MICROSECOND
        )
        return _roll_up_despiked(despike(ticks, subperiod, reach, tolerance), period)
    series = Series("tx_time", period)
    bars = series.packed(ticks.filter(is_positive("price")), "price")
    bars = _with_neighbours(
        bars.withColumn("ticks", sort_array("ticks")), series, reach
    )

    def exceeds_tolerance(price: Column, reference: Column) -> Column:
        return ~(price / reference).between(1 - tolerance, 1 + tolerance)

    def is_spike(tick: Column) -> Column:
        return exceeds_tolerance(tick.price, tick.reference)

    def with_reference(tick: Column, index: Column) -> Column:
        centre = col("borrowed") + index + 1
        start = greatest(centre - reach, lit(1))
        window_prices = F.slice("nearby", start, centre + reach - start + 1)
        return tick.withField("reference", _median(window_prices))

    low = array_min("nearby")
    high = array_max("nearby")
    may_have_spikes = exceeds_tolerance(high, low) | exceeds_tolerance(low, high)
    candidates = transform(
        when(may_have_spikes, col("ticks")).otherwise(array()), with_reference
    )
    valid_prices = F.filter("judged", lambda tick: ~is_spike(tick))["price"]
    return (
        bars.withColumn("judged", candidates)
        .withColumn("spikes", F.filter("judged", is_spike))
        .withColumn(
            "sound",
            when(size("judged") > 0, valid_prices).otherwise(col("ticks.price")),
        )
        .select(
            "symbol",
            col(SLICE).alias("batch_time"),
            try_element_at("sound", lit(1)).alias("open"),
            array_max("sound").alias("high"),
            array_min("sound").alias("low"),
            try_element_at("sound", lit(-1)).alias("close"),
            size("sound").cast("long").alias("tick_count"),
            size("spikes").cast("long").alias("spike_count"),
            "spikes",
        )
    )


def _roll_up_despiked(bars: DataFrame, period: timedelta) -> DataFrame:
    """Roll up despiked bars to a longer period, so no row has to hold all of that period's ticks."""
    count_aggs = (F.sum(name).alias(name) for name in ("tick_count", "spike_count"))
    spikes = sort_array(flatten(collect_list("spikes"))).alias("spikes")
    with_sort_key = bars.withColumn(
        "priced", when(col("tick_count") > 0, col("batch_time"))
    )
    by_period = with_sort_key.groupBy(bar_key(period, "batch_time"))
    return by_period.agg(*rollup_ohlc_aggs("priced", "priced"), *count_aggs, spikes)


def _with_neighbours(bars: DataFrame, series: Series, reach: int) -> DataFrame:
    """Add ``nearby``, a bar's prices padded with adjacent ones, and ``borrowed``, the prefix size."""

    def take_head(prices: Column) -> Column:
        return F.slice(prices, 1, reach)

    def take_tail(prices: Column) -> Column:
        return F.slice(prices, greatest(size(prices) - reach + 1, lit(1)), reach)

    # Every bar has at least one tick, so ``reach`` bars contain at least ``reach`` ticks.
    prices = col("ticks.price")
    across_slices = series.across_slices
    before = flatten(collect_list("tail").over(across_slices.rowsBetween(-reach, -1)))
    after = flatten(collect_list("head").over(across_slices.rowsBetween(1, reach)))
    join_keys = series.slice_key
    boundary_prices = bars.select(
        *join_keys, take_head(prices).alias("head"), take_tail(prices).alias("tail")
    )
    neighbours = boundary_prices.select(
        *join_keys, before.alias("before"), after.alias("after")
    ).select(
        *join_keys,
        take_tail(col("before")).alias("before"),
        take_head(col("after")).alias("after")
    )
    return bars.join(neighbours, join_keys).withColumns(
        {"nearby": concat("before", prices, "after"), "borrowed": size("before")}
    )


def _median(values: Column) -> Column:
    def median_of_sorted(sorted_values: Column) -> Column:
        count = size(sorted_values)
        lower, upper = (
            get(sorted_values, shiftright(n, 1)) for n in (count - 1, count)
        )
        return when(lower == upper, lower).otherwise((lower + upper) / 2)

    # Inside a lambda, Spark would repeat the sort for every reference unless bound to an argument.
    return transform(array(sort_array(values)), median_of_sorted)[0]
