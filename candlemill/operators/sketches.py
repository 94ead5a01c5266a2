"""Sketches and summaries of the tick history whose shuffle size is independent of tick count."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    struct,
    xxhash64,
)

from candlemill.functions.periods import HOUR, floor_time, period_start, utc_date
from candlemill.functions.prices import is_finite
from candlemill.operators.bars import tick_count

PRICE_QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}


def quantile_aggs(
    value: Column | str, quantiles: Mapping[str, float], rank_error: float
) -> list[Column]:
    """Build approximate quantile aggregates from one mergeable sketch, without interpolation."""
    sketch = percentile_approx(value, list(quantiles.values()), round(1 / rank_error))
    return [sketch[index].alias(name) for index, name in enumerate(quantiles)]


def compute_price_quantiles(ticks: DataFrame, rank_error: float = 0.002) -> DataFrame:
    """Compute approximate ``PRICE_QUANTILES`` of the finite prices per symbol and day."""
    return (
        ticks.filter(is_finite("price"))
        .groupBy("symbol", utc_date("tx_time").alias("trade_date"))
        .agg(tick_count(), *quantile_aggs("price", PRICE_QUANTILES, rank_error))
    )


def active_symbols(
    ticks: DataFrame,
    periods: Sequence[str] = ("hour", "day", "week"),
    precision: int = 14,
) -> DataFrame:
    """Compute the exact tick count and approximate distinct symbol count per period.

    Hourly HyperLogLog sketches with ``2 ** precision`` registers are merged into longer periods,
    which must span whole hours. The default precision gives a standard error of 0.8 percent.
    """
    # Symbols are hashed because the sketch would skip an empty string.
    sketch = hll_sketch_agg(xxhash64("symbol"), precision).alias("sketch")
    by_hour = ticks.groupBy(floor_time("tx_time", HOUR).alias("hour"))
    hourly_sketches = by_hour.agg(count("*").alias("ticks"), sketch)
    period_keys = (
        struct(
            lit(name).alias("granularity"),
            period_start("hour", name).alias("period_start"),
        )
        for name in periods
    )
    return (
        hourly_sketches.select("ticks", "sketch", inline(array(*period_keys)))
        .groupBy("granularity", "period_start")
        .agg(
            F.sum("ticks").alias("tick_count"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("active_symbols"),
        )
    )


def find_most_active_symbols(ticks: DataFrame, min_percent: float = 1.0) -> DataFrame:
    """Return, for each day, the symbols that account for at least ``min_percent`` of its ticks.

    Each task shuffles one partial count per symbol and day, which for any real market is as small
    as a heavy-hitters sketch. No sketch is used, so ``estimated_ticks`` is in fact exact.
    """
    counts = ticks.groupBy(utc_date("tx_time").alias("trade_date"), "symbol").agg(
        count("*").alias("estimated_ticks")
    )
    # One row per day, so it is safe to broadcast.
    daily_totals = counts.groupBy("trade_date").agg(
        F.sum("estimated_ticks").alias("day_ticks")
    )
    return (
        counts.join(broadcast(daily_totals), "trade_date")
        .filter(col("estimated_ticks") * 100 >= col("day_ticks") * min_percent)
        .select("trade_date", "symbol", "day_ticks", "estimated_ticks")
    )
