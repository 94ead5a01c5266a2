"""Infer the trading calendar from tick activity."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count_if,
    date_add,
    datediff,
    explode,
    get,
    lead,
    lit,
    sequence,
    shiftright,
    size,
    sort_array,
    when,
)

from candlemill.functions.periods import (
    REGULAR_SESSION,
    TradingSession,
    is_weekday,
    utc_date,
)
from candlemill.operators.bars import tick_count


def classify_days(
    ticks: DataFrame,
    min_tick_ratio: float = 0.1,
    radius_days: int = 14,
    session: TradingSession = REGULAR_SESSION,
) -> DataFrame:
    """Classify each UTC date from the first tick to the last as trading, weekend or closed.

    A weekday is closed if its session tick count is at most ``min_tick_ratio`` times ``usual_ticks``,
    the median over weekdays within ``radius_days`` days. This indicates a holiday or a missing load.
    """
    # An unpartitioned window is safe here: one row per day fits in a single task.
    date_window = Window.orderBy("trade_date")
    daily_counts = ticks.groupBy(utc_date("tx_time").alias("trade_date")).agg(
        tick_count(), count_if(session.contains("tx_time")).alias("session_ticks")
    )
    days_to_next = coalesce(
        datediff(lead("trade_date").over(date_window), "trade_date"), lit(1)
    )
    filled_counts = (
        when(col("step") == 0, col(name)).otherwise(0).alias(name)
        for name in ("tick_count", "session_ticks")
    )
    date_spine = (
        daily_counts.withColumn("days", days_to_next)
        .withColumn("step", explode(sequence(lit(0), col("days") - 1)))
        .select(date_add("trade_date", "step").alias("trade_date"), *filled_counts)
    )

    weekday_counts = collect_list(when(is_weekday("trade_date"), col("session_ticks")))
    sorted_counts = sort_array(
        weekday_counts.over(date_window.rowsBetween(-radius_days, radius_days))
    )
    kind = (
        when(~is_weekday("trade_date"), "weekend")
        .when(col("session_ticks") > min_tick_ratio * col("usual_ticks"), "trading")
        .otherwise("closed")
    )
    median = get(sorted_counts, shiftright(size(sorted_counts) - 1, 1))
    return date_spine.withColumn("usual_ticks", median).withColumn("kind", kind)
