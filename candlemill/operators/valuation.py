"""Time-weighted average prices, as-of price sampling and maximum drawdowns."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    explode,
    greatest,
    isnull,
    lag,
    lead,
    least,
    lit,
    max_by,
    min_by,
    sequence,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from candlemill.functions.periods import (
    HOUR,
    MINUTE,
    REGULAR_SESSION,
    TradingSession,
    floor_div,
    is_weekday,
    micros,
    seconds_between,
    shift_time,
    utc_date,
    utc_midnight,
)
from candlemill.functions.prices import is_finite, is_positive
from candlemill.operators.series import (
    SLICE,
    TICK_SERIES,
    Series,
    preceding_frame,
    max_before,
    cumulative_frame,
)
from candlemill.operators.ticks import latest_value_aggs
from candlemill.schemas import TRADE
from candlemill.sources.scratch import materialize


def compute_twap(ticks: DataFrame, period: timedelta = HOUR) -> DataFrame:
    """Compute the time-weighted average price (TWAP) for each symbol and period with ticks.

    A price is valid until the symbol's next tick, so the last price of an earlier period is carried
    forward to the current period's first tick.
    """
    series = Series("tx_time", period)
    valid_until = coalesce(
        lead("tx_time").over(series.within_slice), shift_time(SLICE, period)
    )
    summaries = (
        series.sliced(ticks.filter(is_positive("price")))
        .withColumn("stood", seconds_between("tx_time", valid_until))
        .groupBy(series.slice_key)
        .agg(
            F.sum(col("price") * col("stood")).alias("weighted"),
            F.min("tx_time").alias("first_time"),
            max_by("price", "tx_time").alias("last_price"),
        )
        .withColumn("carried", lag("last_price").over(series.across_slices))
    )
    weighted_carry = coalesce(
        col("carried") * seconds_between(SLICE, "first_time"), lit(0.0)
    )
    coverage_start = when(isnull("carried"), col("first_time")).otherwise(col(SLICE))
    covered_seconds = seconds_between(coverage_start, shift_time(SLICE, period))
    return summaries.select(
        "symbol",
        col(SLICE).alias("batch_time"),
        ((col("weighted") + weighted_carry) / covered_seconds).alias("twap"),
        covered_seconds.alias("covered_seconds"),
    )


def sample_prices_at_marks(
    ticks: DataFrame,
    interval: timedelta = 30 * MINUTE,
    session: TradingSession = REGULAR_SESSION,
) -> DataFrame:
    """Return each symbol's latest tick as of each mark from session open to close, inclusive.

    Marks are generated for every weekday with at least one trade. Instead of using a range join,
    this numbers the marks, keeps each symbol's last tick at or before each mark, and forward-fills
    it until the next mark with a newer tick.
    """
    marks_per_day = session.length // interval + 1
    next_mark = -floor_div(-session.elapsed("tx_time"), micros(interval))
    mark_of_day = least(greatest(next_mark, lit(0)), lit(marks_per_day))
    last_ticks = materialize(
        ticks.filter(is_finite("price"))
        .groupBy(
            "symbol", utc_date("tx_time").alias("day"), mark_of_day.alias("mark_of_day")
        )
        .agg(*latest_value_aggs(["tx_time", "price"], "tx_time")),
        "last-ticks",
    )

    # The calendar has one row per day, so it is safe to sort in one partition and to broadcast.
    mark_count = when(is_weekday("day"), marks_per_day).otherwise(0)
    calendar = (
        last_ticks.select("day", mark_count.alias("marks"))
        .distinct()
        .withColumn(
            "day_end", F.sum("marks").over(cumulative_frame(Window.orderBy("day")))
        )
        .withColumn("day_begin", col("day_end") - col("marks"))
        .withColumn("all_marks", F.sum("marks").over(Window.partitionBy()))
    )
    session_opens = calendar.filter(col("marks") > 0).select(
        "day_begin", shift_time(utc_midnight("day"), session.opens).alias("opening")
    )

    next_tick_mark = lead("first_mark").over(
        Window.partitionBy("symbol").orderBy("tx_time")
    )
    offset_micros = (col("mark") - col("day_begin")) * micros(interval)
    return (
        last_ticks.join(broadcast(calendar), "day")
        .withColumn("first_mark", col("day_begin") + least("mark_of_day", "marks"))
        .withColumn("last_mark", coalesce(next_tick_mark, "all_marks") - 1)
        .filter(col("first_mark") <= col("last_mark"))
        .select(
            *TRADE.names, explode(sequence("first_mark", "last_mark")).alias("mark")
        )
        .withColumn("day_begin", col("mark") - col("mark") % marks_per_day)
        .join(broadcast(session_opens), "day_begin")
        .withColumn(
            "mark_time", timestamp_micros(unix_micros("opening") + offset_micros)
        )
        .select("symbol", "mark_time", "tx_time", "price")
    )


def compute_max_drawdowns(ticks: DataFrame, series: Series = TICK_SERIES) -> DataFrame:
    """Compute each symbol's maximum peak-to-trough drawdown, keeping the earliest on ties.

    A slice's summary prices give upper and lower bounds on its maximum drawdown. Only slices that
    can reach the symbol's highest lower bound, plus their prior peaks' slices, are sorted and
    scanned tick by tick.
    """
    price, time = col("price"), col("tx_time")
    sliced = series.sliced(ticks.filter(is_positive(price)).select(TRADE.names))
    summaries = sliced.groupBy(series.slice_key).agg(
        min_by(price, time).alias("open"),
        F.max(price).alias("high"),
        F.min(price).alias("low"),
    )
    # Negate timestamps so that the max struct is the earliest occurrence of the highest price.
    slice_peak = struct(col("high"), (-unix_micros(SLICE)).alias("when"))
    symbol_window = Window.partitionBy("symbol")
    lower_bound = 1 - col("low") / greatest("peak.high", "open")
    upper_bound = 1 - col("low") / greatest("peak.high", "high")
    max_lower_bound = F.max(
        struct(lower_bound.alias("fall"), slice_peak["when"].alias("when"))
    )
    is_candidate = struct(
        upper_bound.alias("fall"), slice_peak["when"].alias("when")
    ) >= col("best")
    peak_slice = coalesce(timestamp_micros(-col("peak.when")), SLICE)
    slices_to_scan = materialize(
        summaries.withColumn(
            "peak", F.max(slice_peak).over(preceding_frame(series.across_slices))
        )
        .withColumn("best", max_lower_bound.over(symbol_window))
        .filter(is_candidate)
        .select("symbol", explode(array(SLICE, peak_slice)).alias(SLICE))
        .distinct(),
        "drawdown-slices",
    )
    return _aggregate_max_drawdowns(
        sliced.join(slices_to_scan, series.slice_key, "semi"), series
    )


def _aggregate_max_drawdowns(ticks: DataFrame, series: Series) -> DataFrame:
    tick = struct("price", (-unix_micros("tx_time")).alias("when"))
    drawdowns = (
        series.look_back(ticks, peak=max_before(tick))
        .withColumn("peak", greatest("peak", tick))
        .withColumn("drawdown", 1 - col("price") / col("peak.price"))
    )
    max_drawdown = F.max(
        struct("drawdown", tick["when"].alias("when"), "price", "peak")
    )
    return drawdowns.groupBy("symbol").agg(
        max_drawdown["drawdown"].alias("drawdown"),
        timestamp_micros(-max_drawdown["peak"]["when"]).alias("peak_time"),
        max_drawdown["peak"]["price"].alias("peak_price"),
        timestamp_micros(-max_drawdown["when"]).alias("trough_time"),
        max_drawdown["price"].alias("trough_price"),
    )
