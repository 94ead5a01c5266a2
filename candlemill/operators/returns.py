"""Daily returns and the metrics derived from them.

Ticks are first aggregated to one row per symbol and day, so window partition sizes depend on the
date range rather than on a symbol's tick volume.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count_if,
    lag,
    log,
    product,
    regr_intercept,
    regr_slope,
    row_number,
    sqrt,
    when,
)

from candlemill.functions.periods import MINUTE, utc_date
from candlemill.functions.prices import is_positive, relative_change
from candlemill.operators.bars import bar_key, ohlc_aggs, tick_count
from candlemill.operators.series import cumulative_frame


def symbol_days_window() -> WindowSpec:
    """Return a window partitioned by symbol and ordered by trade date."""
    return Window.partitionBy("symbol").orderBy("trade_date")


def compute_daily_returns(ticks: DataFrame) -> DataFrame:
    """Aggregate positive prices into one bar per symbol and UTC day, with its return and range.

    ``previous_close`` is the close of the symbol's previous trading day. It is null on the first
    day, as are ``day_return`` and ``overnight_gap``.
    """
    return (
        ticks.filter(is_positive("price"))
        .groupBy("symbol", utc_date("tx_time").alias("trade_date"))
        .agg(*ohlc_aggs(), tick_count())
        .withColumn("previous_close", lag("close").over(symbol_days_window()))
        .withColumns(
            {
                "day_return": relative_change("close", "previous_close"),
                "overnight_gap": relative_change("open", "previous_close"),
                "log_range": log(col("high") / col("low")),
            }
        )
    )


def drop_null_returns(days: DataFrame) -> DataFrame:
    """Drop rows with a null ``day_return``."""
    return days.filter(col("day_return").isNotNull())


def realized_volatility(ticks: DataFrame, period: timedelta = 5 * MINUTE) -> DataFrame:
    """Compute the root sum of squared log returns between period closes, per symbol and day."""
    intraday_window = Window.partitionBy("symbol", "trade_date").orderBy("batch_time")
    return (
        ticks.filter(is_positive("price"))
        .groupBy(bar_key(period))
        .agg(*ohlc_aggs())
        .withColumn("trade_date", utc_date("batch_time"))
        .withColumn("ratio", col("close") / lag("close").over(intraday_window))
        .groupBy("symbol", "trade_date")
        .agg(
            F.count("ratio").alias("return_count"),
            sqrt(F.sum(F.pow(log("ratio"), 2))).alias("realized_volatility"),
            log(F.max("high") / F.min("low")).alias("log_range"),
        )
    )


def find_top_movers(days: DataFrame, count: int = 10) -> DataFrame:
    """Return each day's top ``count`` gainers and losers, breaking ties by symbol.

    Spark applies the limit in every task before the shuffle, so no task receives a full day.
    """
    side = when(col("day_return") > 0, "gain").otherwise("loss")
    rank_window = Window.partitionBy("trade_date", "side").orderBy(
        F.abs("day_return").desc(), "symbol"
    )
    return (
        days.filter(col("day_return") != 0)
        .withColumn("side", side)
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= count)
        .select("trade_date", "side", "place", "symbol", "close", "day_return")
    )


def compute_market_breadth(days: DataFrame, base_level: float = 100.0) -> DataFrame:
    """Compute daily advancer, decliner and unchanged counts, and an equal-weighted index."""
    close = col("close")
    previous_close = col("previous_close")
    by_date = drop_null_returns(days).groupBy("trade_date")
    # The unpartitioned window is safe: the index compounds over only one row per day.
    growth = product(1 + col("mean_return")).over(
        cumulative_frame(Window.orderBy("trade_date"))
    )
    return by_date.agg(
        count_if(close > previous_close).alias("advancers"),
        count_if(close < previous_close).alias("decliners"),
        count_if(close == previous_close).alias("unchanged"),
        avg("day_return").alias("mean_return"),
    ).withColumn("index_level", base_level * growth)


def compute_alpha_beta(days: DataFrame, least_days: int = 10) -> DataFrame:
    """Fit a least-squares regression of each symbol's returns on the mean return of all symbols.

    ``alpha`` and ``beta`` are null if the market return is constant over the symbol's trading days.
    """
    returns = drop_null_returns(days)
    # One row per day, so it is safe to broadcast.
    market_returns = broadcast(
        returns.groupBy("trade_date").agg(avg("day_return").alias("market"))
    )
    has_variance = F.min("market") < F.max("market")
    return (
        returns.join(market_returns, "trade_date")
        .groupBy("symbol")
        .agg(
            F.count("*").alias("day_count"),
            when(has_variance, regr_intercept("day_return", "market")).alias("alpha"),
            when(has_variance, regr_slope("day_return", "market")).alias("beta"),
        )
        .filter(col("day_count") >= least_days)
    )
