"""Tick-level transformations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    lag,
    least,
    lit,
    max_by,
    min_by,
    signum,
)

from candlemill.functions.periods import (
    REGULAR_SESSION,
    TradingSession,
    is_on_days,
    utc_date,
)
from candlemill.functions.prices import is_finite
from candlemill.operators.series import (
    TICK_SERIES,
    Series,
    preceding_frame,
    cumulative_frame,
)
from candlemill.schemas import TICK_KEY, TRADE
from candlemill.sources.scratch import materialize


def latest_value_aggs(columns: list[str], order_col: Column | str) -> list[Column]:
    """Build aggregates for ``columns`` of the row with the highest ``order_col``, nulls included."""
    return [max_by(name, order_col).alias(name) for name in columns]


def has_key() -> Column:
    """Check that a record has a non-empty symbol and a timestamp. The result is never null."""
    return (
        col("symbol").isNotNull() & (col("symbol") != "") & col("tx_time").isNotNull()
    )


def collect_tick_dates(ticks: DataFrame) -> list[str]:
    """Collect the distinct UTC dates of the ticks as ISO strings."""
    days = ticks.select(utc_date("tx_time").alias("day")).distinct()
    return [day for (day,) in days.select(col("day").cast("string")).collect()]


def deduplicate_ticks(ticks: DataFrame, sequence_col: str) -> DataFrame:
    """Keep the tick with the highest ``sequence_col`` per symbol and time, regardless of price."""
    by_key = ticks.filter(has_key()).groupBy(TICK_KEY)
    return by_key.agg(*latest_value_aggs(["price", sequence_col], sequence_col))


def describe_overwrites(loads: DataFrame) -> DataFrame:
    """Deduplicate like ``deduplicate_ticks``, adding a ``writes`` count and a price conflict flag.

    Exact duplicates from retries count once. Null counts as a distinct price, and NaN equals NaN.
    """
    writes = loads.filter(has_key()).select(*TRADE.names, "load_seq").distinct()
    is_partially_null = count("price").between(1, count("*") - 1)
    return writes.groupBy(TICK_KEY).agg(
        *latest_value_aggs(["price", "load_seq"], "load_seq"),
        count("*").alias("writes"),
        (is_partially_null | ~F.min("price").eqNullSafe(F.max("price"))).alias(
            "conflicting"
        ),
    )


def filter_session_ticks(
    ticks: DataFrame, session: TradingSession = REGULAR_SESSION
) -> DataFrame:
    """Keep only the ticks within the trading session."""
    return ticks.filter(session.contains("tx_time"))


def get_latest_prices(ticks: DataFrame) -> DataFrame:
    """Return the time and price of each symbol's latest tick with a finite price."""
    by_symbol = ticks.filter(is_finite("price")).groupBy("symbol")
    return by_symbol.agg(*latest_value_aggs(["tx_time", "price"], "tx_time"))


def overlay_feed(history: DataFrame, feed: DataFrame) -> DataFrame:
    """Upsert the feed into the history by symbol and time, flagging feed rows with ``from_feed``.

    The last feed line for a key takes precedence; history is used only for keys missing from the
    feed. Only history dates that also appear in the feed are shuffled.
    """
    stored = history.filter(is_finite("price")).select(
        *TICK_KEY, col("price").alias("stored")
    )
    feed = materialize(feed.select(*TRADE.names, "line_no"), "feed-ticks")
    is_feed_date = is_on_days("tx_time", collect_tick_dates(feed))
    combined = stored.filter(is_feed_date).unionByName(feed, allowMissingColumns=True)
    merged = combined.groupBy(TICK_KEY).agg(
        coalesce(max_by("price", "line_no"), F.max("stored")).alias("price"),
        (count("line_no") > 0).alias("from_feed"),
    )
    return merged.union(
        stored.filter(~is_feed_date).withColumn("from_feed", lit(False))
    )


def clamped_level(
    ticks: DataFrame, start: int = 10, floor: int = 1, series: Series = TICK_SERIES
) -> DataFrame:
    """Compute a running total of upticks (+1) and downticks (-1), clamped below at ``floor``.

    Clamping at every step looks sequential but has a closed form. With ``walk`` as the unclamped
    cumulative sum of steps, the level is ``walk + max(start, floor - running_min(walk))``. Each
    slice computes its own sum; its first step and offset come from earlier slices' summaries.
    """
    within_slice = series.within_slice
    across_slices = series.across_slices
    running_sums = (
        series.sliced(ticks.filter(is_finite("price")).select(TRADE.names))
        .withColumn("step", _direction(lag("price").over(within_slice), col("price")))
        .withColumn(
            "walk", coalesce(F.sum("step").over(cumulative_frame(within_slice)), lit(0))
        )
    )
    summaries = running_sums.groupBy(series.slice_key).agg(
        min_by("price", "tx_time").alias("first_price"),
        max_by("price", "tx_time").alias("last_price"),
        max_by("walk", "tx_time").alias("net"),
        F.min("walk").alias("dip"),
    )
    entry_step = _direction(lag("last_price").over(across_slices), col("first_price"))
    slice_end_total = F.sum(col("entry_step") + col("net")).over(
        cumulative_frame(across_slices)
    )
    carried_state = (
        summaries.withColumn("entry_step", coalesce(entry_step, lit(0)))
        .withColumn("offset", slice_end_total - col("net"))
        .withColumn(
            "earlier_dip",
            F.min(col("offset") + col("dip")).over(preceding_frame(across_slices)),
        )
        .select(*series.slice_key, "entry_step", "offset", "earlier_dip")
    )
    running_min = least("earlier_dip", col("offset") + col("dip"))
    level = col("offset") + col("walk") + greatest(lit(start), floor - running_min)
    return (
        running_sums.withColumn(
            "dip", F.min("walk").over(cumulative_frame(within_slice))
        )
        .join(carried_state, series.slice_key)
        .select(
            *TICK_KEY,
            coalesce("step", "entry_step").alias("step"),
            level.alias("level"),
        )
    )


def _direction(previous: Column, current: Column) -> Column:
    return signum(current - previous).cast("int")
