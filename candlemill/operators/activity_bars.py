"""Bars sampled by trading activity (tick count or volume) instead of time."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from candlemill.functions.periods import floor_div
from candlemill.functions.prices import is_finite
from candlemill.operators.bars import tick_count, timed_ohlc_aggs
from candlemill.operators.series import TICK_SERIES, Series, sum_before
from candlemill.schemas import TRADE


def bars_by_tick_count(
    ticks: DataFrame, size: int = 50, series: Series = TICK_SERIES
) -> DataFrame:
    """Build zero-indexed bars of ``size`` finite-price ticks; a symbol's last may be partial."""
    return _bars_by_amount(
        ticks.select(TRADE.names), lit(1), size, tick_count(), series
    )


def bars_by_volume(
    ticks: DataFrame, size: int = 10_000, series: Series = TICK_SERIES
) -> DataFrame:
    """Build bars of about ``size`` volume. Large ticks aren't split, so ``bar_no`` can skip."""
    traded = ticks.filter(col("volume") > 0).select(*TRADE.names, "volume")
    return _bars_by_amount(
        traded, col("volume"), size, F.sum("volume").alias("volume"), series
    )


def _bars_by_amount(
    ticks: DataFrame, amount: Column, size: int, total_agg: Column, series: Series
) -> DataFrame:
    if size < 1:
        raise ValueError("a bar's size must be positive")
    with_running_total = series.look_back(
        ticks.filter(is_finite("price")), before=sum_before(amount)
    )
    bar_no = floor_div(col("before"), size).alias("bar_no")
    return with_running_total.groupBy("symbol", bar_no).agg(
        *timed_ohlc_aggs(), total_agg
    )
