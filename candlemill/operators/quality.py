"""Data quality checks for ticks, bars and feeds."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    inline,
    lag,
    least,
    lit,
    struct,
    when,
)

from candlemill.functions.periods import (
    DAY,
    MICROSECOND,
    MINUTE,
    REGULAR_SESSION,
    SECOND,
    TradingSession,
    floor_time,
    micros,
    micros_between,
    millis_between,
    seconds_between,
    shift_time,
    utc_date,
)
from candlemill.functions.prices import has_finite_prices, is_finite
from candlemill.operators.bars import bar_key, build_bars, build_feed_bars, tick_count
from candlemill.operators.feed import is_late
from candlemill.operators.series import SLICE, TICK_SERIES, Series, previous_value
from candlemill.schemas import BAR_KEY, PRICE_COLUMNS, TICK_KEY
from candlemill.sources.scratch import materialize

CANDIDATE_TTL_MINUTES = (1, 2, 3, 5, 10, 60, 1_440)


def find_bar_violations(bars: DataFrame) -> DataFrame:
    """Return one row per minute bar and violated rule. Valid bars produce no rows."""
    open_price, high, low, close = map(col, PRICE_COLUMNS)
    open_time, close_time, bar_start = map(
        col, ("open_time", "close_time", "batch_time")
    )

    def is_outside_minute(time: Column) -> Column:
        return (time < bar_start) | (time >= shift_time(bar_start, MINUTE))

    out_of_range = (least(open_price, close) < low) | (
        greatest(open_price, close) > high
    )
    checks = {
        "missing_price": ~has_finite_prices(),
        "non_positive": least(
            *(when(is_finite(name), col(name)) for name in PRICE_COLUMNS)
        )
        <= 0,
        "price_order": has_finite_prices() & out_of_range,
        "missing_time": open_time.isNull() | close_time.isNull(),
        "time_order": open_time > close_time,
        "outside_minute": is_outside_minute(open_time) | is_outside_minute(close_time),
        "unaligned": bar_start != floor_time(bar_start, MINUTE),
    }
    violation = explode(
        array(*(when(is_violated, name) for name, is_violated in checks.items()))
    )
    return bars.select(*BAR_KEY, violation.alias("fault")).filter(
        col("fault").isNotNull()
    )


def compute_tick_quality(
    ticks: DataFrame, session: TradingSession = REGULAR_SESSION
) -> DataFrame:
    """Compute quality issue counts and the longest gap between ticks, per symbol and day."""
    price = col("price")
    count_conditions = {
        "tick_count": lit(True),
        "null_prices": price.isNull(),
        "non_finite_prices": price.isNotNull() & ~is_finite(price),
        "non_positive_prices": is_finite(price) & (price <= 0),
        "unusable_volumes": coalesce("volume", lit(0)) <= 0,
        "off_session": ~session.contains("tx_time"),
    }
    gap = seconds_between(lag("tx_time").over(TICK_SERIES.within_slice), "tx_time")
    slice_stats = (
        TICK_SERIES.sliced(ticks)
        .withColumn("gap", gap)
        .groupBy(TICK_SERIES.slice_key)
        .agg(
            *(
                count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            ),
            F.max("gap").alias("gap"),
            F.min("tx_time").alias("first_time"),
            F.max("tx_time").alias("last_time"),
        )
        .withColumn("trade_date", utc_date(SLICE))
    )
    day_window = Window.partitionBy("symbol", "trade_date").orderBy(SLICE)
    return (
        slice_stats.withColumn(
            "gap_before",
            seconds_between(lag("last_time").over(day_window), "first_time"),
        )
        .groupBy("symbol", "trade_date")
        .agg(
            *(F.sum(name).alias(name) for name in count_conditions),
            F.max(greatest("gap", "gap_before")).alias("longest_gap_seconds"),
        )
    )


def reconcile(stored_ticks: DataFrame, feed_ticks: DataFrame) -> DataFrame:
    """Count matching, differing and missing minute bars between stored and feed ticks, per symbol and day."""
    prices = struct(*PRICE_COLUMNS)
    batch_bars = build_bars(stored_ticks.filter(is_finite("price")), MINUTE)
    joined = batch_bars.select(*BAR_KEY, prices.alias("batch")).join(
        build_feed_bars(feed_ticks).select(*BAR_KEY, prices.alias("feed")),
        BAR_KEY,
        "full",
    )
    return joined.groupBy("symbol", utc_date("batch_time").alias("trade_date")).agg(
        count_if(joined.batch == joined.feed).alias("equal_bars"),
        count_if(joined.batch != joined.feed).alias("different_bars"),
        count_if(joined.feed.isNull()).alias("batch_only"),
        count_if(joined.batch.isNull()).alias("feed_only"),
    )


def count_resends(feed_ticks: DataFrame) -> DataFrame:
    """Count resent lines and ticks with conflicting prices, per symbol and day.

    ``longest_resend_ms`` is the longest time between a tick's first and last arrival, which is how
    long a consumer must retain deduplication state. It is null if there were no resends.
    """
    resend_stats = feed_ticks.groupBy(TICK_KEY).agg(
        (count("*") - 1).alias("resends"),
        (F.min("price") != F.max("price")).alias("conflicts"),
        millis_between(F.min("received_at"), F.max("received_at")).alias("wait_ms"),
    )
    return resend_stats.groupBy("symbol", utc_date("tx_time").alias("trade_date")).agg(
        tick_count(),
        F.sum("resends").alias("resent_lines"),
        count_if("conflicts").alias("conflicting_ticks"),
        F.max(when(col("resends") > 0, col("wait_ms"))).alias("longest_resend_ms"),
    )


def evaluate_ttl_candidates(
    feed_ticks: DataFrame, ttl_minutes: Sequence[int] = CANDIDATE_TTL_MINUTES
) -> DataFrame:
    """Measure how much late data a live job would leave for repair under each candidate bar TTL.

    ``late_ticks`` counts ticks arriving after their bar expires; ``late_share`` is their fraction of
    all ticks. ``incomplete_bars`` would lack some of their ticks and ``missing_bars`` all of them.
    """
    late_counts = (
        struct(
            lit(ttl).alias("lifetime_minutes"),
            count_if(is_late(ttl * MINUTE)).alias("late"),
        )
        for ttl in dict.fromkeys(ttl_minutes)
    )
    late_count = col("late")
    total_count = col("tick_count")
    return (
        feed_ticks.groupBy(bar_key(MINUTE))
        .agg(tick_count(), array(*late_counts).alias("late_counts"))
        .select("tick_count", inline("late_counts"))
        .groupBy("lifetime_minutes")
        .agg(
            F.sum(late_count).alias("late_ticks"),
            (F.sum(late_count) / F.sum(total_count)).alias("late_share"),
            count_if((late_count > 0) & (late_count < total_count)).alias(
                "incomplete_bars"
            ),
            count_if(late_count == total_count).alias("missing_bars"),
        )
    )


def find_outages(
    lines: DataFrame,
    gap_threshold: timedelta = MINUTE,
    backlog_window: timedelta = 30 * SECOND,
    session: TradingSession = REGULAR_SESSION,
) -> DataFrame:
    """Find arrival gaps longer than ``gap_threshold`` and count the backlog lines after each.

    Such a gap cannot fit inside a bucket of length ``gap_threshold``, so the first and last arrival
    per bucket are enough to find every gap without sorting the lines.
    """
    buckets = lines.groupBy(
        floor_time("received_at", gap_threshold).alias("bucket")
    ).agg(
        F.min("received_at").alias("gap_end"),
        F.max("received_at").alias("last_arrival"),
    )
    gaps = (
        Series("bucket", DAY, keys=())
        .look_back(buckets, gap_start=previous_value("last_arrival"))
        .filter(micros_between("gap_start", "gap_end") > micros(gap_threshold))
    )
    backlog_end = shift_time("gap_end", backlog_window - MICROSECOND)
    backlog_buckets = array_distinct(
        array(*(floor_time(t, backlog_window) for t in ("gap_end", backlog_end)))
    )
    bucketed_gaps = materialize(
        gaps.select("gap_start", "gap_end", explode(backlog_buckets).alias("bucket")),
        "outages",
    )
    arrivals = lines.select(
        "received_at", floor_time("received_at", backlog_window).alias("bucket")
    )
    same_day = utc_date("gap_start") == utc_date("gap_end")
    in_session = same_day & session.contains("gap_start") & session.contains("gap_end")
    return (
        arrivals.join(bucketed_gaps, "bucket")
        .filter(col("received_at").between(col("gap_end"), backlog_end))
        .groupBy("gap_start", "gap_end")
        .agg(
            seconds_between("gap_start", "gap_end").alias("gap_seconds"),
            in_session.alias("in_session"),
            count("*").alias("backlog_lines"),
        )
    )
