"""Fixed-period OHLC bars, aggregated from ticks or finer-grained bars.

Open and close are selected by timestamp within the aggregation, never by row order. No sort is
needed, and partial aggregation reduces a hot symbol to one row per period in each task before the
shuffle.
"""

from collections.abc import Mapping, Sequence
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    inline,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    sequence,
    struct,
    timestamp_micros,
    try_divide,
    unix_micros,
    when,
)

from candlemill.functions.periods import (
    MINUTE,
    REGULAR_SESSION,
    Period,
    TradingSession,
    floor_div,
    local_date,
    local_midnight,
    micros,
    micros_between,
    period_start,
    shift_time,
    utc_date,
)
from candlemill.functions.prices import (
    finite_or_null,
    has_finite_prices,
    is_finite,
    is_positive,
)
from candlemill.functions.text import fully_matches
from candlemill.operators.ticks import overlay_feed
from candlemill.schemas import BAR, PRICE_COLUMNS

# How long a bar is retained in the live snapshot, measured from its start time.
SNAPSHOT_TTL = 2 * MINUTE


def ohlc_aggs(
    price: Column | str = "price", time: Column | str = "tx_time"
) -> list[Column]:
    """Return OHLC aggregate expressions for ticks with unique timestamps."""
    return [
        min_by(price, time).alias("open"),
        F.max(price).alias("high"),
        F.min(price).alias("low"),
        max_by(price, time).alias("close"),
    ]


def timed_ohlc_aggs(
    price: Column | str = "price", time: Column | str = "tx_time"
) -> list[Column]:
    """Return ``ohlc_aggs`` plus the timestamps of the first and last ticks."""
    return [
        *ohlc_aggs(price, time),
        F.min(time).alias("open_time"),
        F.max(time).alias("close_time"),
    ]


def sequenced_ohlc_aggs(sequence_col: str = "line_no") -> list[Column]:
    """Return aggregates like ``timed_ohlc_aggs``, breaking timestamp ties by ``sequence_col``.

    The first and last ticks' sequence numbers are kept as ``open_seq`` and ``close_seq``, so bars
    built from different parts of a feed can later be merged as if they had been built together.
    """
    tick = struct("tx_time", sequence_col, "price")
    first, last = F.min(tick), F.max(tick)
    return [
        first["price"].alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        last["price"].alias("close"),
        first["tx_time"].alias("open_time"),
        last["tx_time"].alias("close_time"),
        first[sequence_col].alias("open_seq"),
        last[sequence_col].alias("close_seq"),
    ]


def tick_count() -> Column:
    """Return the aggregate expression that counts the ticks in a bar."""
    return F.count("*").alias("tick_count")


def bar_key(period: Period, time_col: str = "tx_time") -> list[Column]:
    """Return the grouping key of a row's bar: ``symbol`` and ``batch_time``."""
    return [col("symbol"), period_start(time_col, period).alias("batch_time")]


def build_bars(ticks: DataFrame, period: Period) -> DataFrame:
    """Build one bar per symbol and period, with its ``tick_count``.

    All ticks are included. NaN and infinite prices are treated as null, so a bar whose first tick
    has no valid price has a null open, while high and low ignore such ticks.
    """
    return ticks.groupBy(bar_key(period)).agg(
        *ohlc_aggs(finite_or_null("price")), tick_count()
    )


def build_timed_bars(ticks: DataFrame, period: Period = "minute") -> DataFrame:
    """Build bars with open and close times from the ticks that have a finite price.

    ``tick_count`` counts all ticks; a period with no finite price has null prices and times.
    """
    valid_price_time = when(is_finite("price"), col("tx_time"))
    aggs = timed_ohlc_aggs(finite_or_null("price"), valid_price_time)
    return ticks.groupBy(bar_key(period)).agg(*aggs, tick_count())


def build_feed_bars(ticks: DataFrame, period: Period = "minute") -> DataFrame:
    """Build mergeable bars from parsed feed ticks, ordering ticks by time and then ``line_no``."""
    return ticks.groupBy(bar_key(period)).agg(*sequenced_ohlc_aggs(), tick_count())


def union_with_label(
    dfs: Mapping[str, DataFrame], label_col: str = "granularity"
) -> DataFrame:
    """Union DataFrames with the same schema, prepending a column with each row's source name."""
    labeled_dfs = (
        df.select(lit(name).alias(label_col), "*") for name, df in dfs.items()
    )
    return reduce(DataFrame.unionByName, labeled_dfs)


def build_bars_for_periods(
    ticks: DataFrame, periods: Mapping[str, Period]
) -> DataFrame:
    """Compute ``build_bars`` for several periods in a single pass. The periods need not nest."""
    period_starts = {
        name: period_start("tx_time", period) for name, period in periods.items()
    }
    return _build_bars_for_buckets(ticks, period_starts, "granularity", "batch_time")


def _build_bars_for_buckets(
    ticks: DataFrame, buckets: Mapping[str, Column], label_col: str, bucket_col: str
) -> DataFrame:
    """Build bars for each named bucketing expression.

    Ticks are pre-aggregated by all bucket columns together, so only partial bars are replicated.
    """
    aliases = {name: f"bucket_{index}" for index, name in enumerate(buckets)}
    by_buckets = ticks.groupBy(
        "symbol", *(buckets[name].alias(aliases[name]) for name in buckets)
    )
    bucket_structs = (
        struct(lit(name).alias(label_col), col(alias).alias(bucket_col))
        for name, alias in aliases.items()
    )
    return (
        by_buckets.agg(*timed_ohlc_aggs(finite_or_null("price")), tick_count())
        .select("*", inline(array(*bucket_structs)))
        .groupBy(label_col, "symbol", bucket_col)
        .agg(
            *rollup_ohlc_aggs("open_time", "close_time"),
            F.sum("tick_count").alias("tick_count"),
        )
    )


def rollup_ohlc_aggs(open_time_col: str, close_time_col: str) -> list[Column]:
    """Return OHLC aggregate expressions for bars with unique open times and unique close times."""
    return [
        min_by("open", open_time_col).alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        max_by("close", close_time_col).alias("close"),
    ]


def build_session_bars(
    ticks: DataFrame, session: TradingSession = REGULAR_SESSION
) -> DataFrame:
    """Build hourly bars from the ticks within the session, aligned to the session open."""
    return build_bars(ticks.filter(session.contains("tx_time")), session.hour_start)


def build_local_day_bars(ticks: DataFrame, zones: Sequence[str]) -> DataFrame:
    """Build daily bars by local date in each time zone; ``batch_time`` follows daylight saving."""
    dates = {zone: local_date("tx_time", zone) for zone in zones}
    midnight = local_midnight("local_date", col("time_zone")).alias("batch_time")
    bars = _build_bars_for_buckets(ticks, dates, "time_zone", "local_date")
    return bars.select("time_zone", "symbol", "local_date", midnight, *PRICE_COLUMNS)


def build_volume_bars(ticks: DataFrame, period: Period = "hour") -> DataFrame:
    """Build bars from positive prices, with volume and volume-weighted average price (VWAP)."""
    positive_volume = when(col("volume") > 0, col("volume"))
    return (
        ticks.filter(is_positive("price"))
        .groupBy(bar_key(period))
        .agg(
            *ohlc_aggs(),
            tick_count(),
            coalesce(F.sum(positive_volume), lit(0)).alias("volume"),
            (F.sum(col("price") * positive_volume) / F.sum(positive_volume)).alias(
                "vwap"
            ),
        )
    )


def build_order_flow_bars(ticks: DataFrame, period: Period = "hour") -> DataFrame:
    """Aggregate buy, sell and other volume per symbol and period.

    ``imbalance`` ranges from -1 (only sells) to 1 (only buys) and is null if there are neither.
    Only positive volumes count, and ``matched_by`` is matched ignoring case and surrounding spaces.
    """

    def sum_side_volume(side: str) -> Column:
        is_side = fully_matches("matched_by", f"(?i) *+{side} *+")
        return F.sum(when(is_side, col("volume")).otherwise(0))

    buy_volume = sum_side_volume("buy")
    sell_volume = sum_side_volume("sell")
    return (
        ticks.filter(col("volume") > 0)
        .groupBy(bar_key(period))
        .agg(
            buy_volume.alias("buy_volume"),
            sell_volume.alias("sell_volume"),
            (F.sum("volume") - buy_volume - sell_volume).alias("other_volume"),
            try_divide(buy_volume - sell_volume, buy_volume + sell_volume).alias(
                "imbalance"
            ),
        )
    )


def build_overlaid_bars(
    history: DataFrame, feed: DataFrame, period: Period = "hour"
) -> DataFrame:
    """Build bars from ``overlay_feed`` output, with the number of ticks that came from the feed."""
    by_bar = overlay_feed(history, feed).groupBy(bar_key(period))
    return by_bar.agg(
        *ohlc_aggs(), tick_count(), count_if("from_feed").alias("feed_count")
    )


def roll_up(bars: DataFrame, period: Period, *extra_aggs: Column) -> DataFrame:
    """Roll up non-overlapping bars to a coarser period; equivalent to aggregating their ticks."""
    finer_bars = bars.withColumnRenamed("batch_time", "finer_time")
    time_aggs = [
        agg_func(name, "finer_time").alias(name)
        for name, agg_func in (("open_time", min_by), ("close_time", max_by))
        if name in bars.columns
    ]
    by_period = finer_bars.groupBy(bar_key(period, "finer_time"))
    return by_period.agg(
        *rollup_ohlc_aggs("finer_time", "finer_time"), *time_aggs, *extra_aggs
    )


def filter_live_bars(
    bars: DataFrame, as_of: Column, lifetime: timedelta = SNAPSHOT_TTL
) -> DataFrame:
    """Keep the bars that start later than ``as_of`` minus ``lifetime``."""
    return bars.filter(col("batch_time") > shift_time(as_of, -lifetime))


def get_recent_bars(bars: DataFrame, count: int = 60) -> DataFrame:
    """Return each symbol's latest ``count`` bars with finite prices, numbered by ``recency``.

    Spark applies the rank limit in each task before the shuffle, so a symbol's full history is
    never shuffled to a single partition.
    """
    recency_window = Window.partitionBy("symbol").orderBy(desc("batch_time"))
    return (
        bars.filter(has_finite_prices())
        .select(*BAR.names, row_number().over(recency_window).alias("recency"))
        .filter(col("recency") <= count)
    )


def fill_gaps(bars: DataFrame) -> DataFrame:
    """Forward-fill missing minutes between each symbol's first and last bar of the day.

    A minute without trades repeats the last close and has ``is_filled`` set. Bars that have an
    invalid price or aren't minute-aligned are dropped, so a window holds at most 1,440 rows.
    """
    is_aligned = col("batch_time") == period_start("batch_time", MINUTE)
    day_window = Window.partitionBy("symbol", utc_date("batch_time")).orderBy(
        "batch_time"
    )
    micros_to_next = micros_between("batch_time", lead("batch_time").over(day_window))
    is_filled = col("step") > 0
    minute = timestamp_micros(unix_micros("batch_time") + col("step") * micros(MINUTE))
    return (
        bars.filter(has_finite_prices() & is_aligned)
        .withColumn(
            "minutes", coalesce(floor_div(micros_to_next, micros(MINUTE)), lit(1))
        )
        .withColumn("step", explode(sequence(lit(0), col("minutes") - 1)))
        .select(
            "symbol",
            minute.alias("batch_time"),
            *(
                when(is_filled, col("close")).otherwise(col(name)).alias(name)
                for name in PRICE_COLUMNS
            ),
            is_filled.alias("is_filled"),
        )
    )
