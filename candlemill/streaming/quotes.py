"""Jobs that track each symbol's latest price: a quote board and price jump alerts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    lead,
    struct,
    timestamp_micros,
    unix_micros,
)
from pyspark.sql.streaming import StreamingQuery

from candlemill.functions.periods import HOUR, utc_date
from candlemill.functions.prices import relative_change
from candlemill.operators.feed import MILLIS, FeedFormat, parse_ticks
from candlemill.operators.returns import symbol_days_window, compute_daily_returns
from candlemill.operators.series import Series, min_before
from candlemill.operators.ticks import get_latest_prices
from candlemill.schemas import TICK_KEY, TRADE
from candlemill.session import cached
from candlemill.sources import catalog
from candlemill.sources.published import open_target_table
from candlemill.sources.scratch import materialize
from candlemill.sources.versions import MicroBatch
from candlemill.streaming.runtime import DEFAULT_INTERVAL, Interval, start_foreach_batch

_REVERSE_TIME_SERIES = Series("countdown", HOUR)


def start_quote_job(
    lines: DataFrame,
    *,
    history: catalog.Source,
    board: str,
    checkpoint: str,
    interval: Interval = DEFAULT_INTERVAL,
    feed_format: FeedFormat = MILLIS,
) -> StreamingQuery:
    """Maintain a quote board of each symbol's latest price and its change from the previous close.

    The previous close is the last positive price before the tick's day in a snapshot of ``history``
    taken at job start. A late-arriving older tick never overwrites a newer one.
    """
    spark = lines.sparkSession
    table = open_target_table(spark, board, catalog.QUOTE_BOARD).create()
    closes = materialize(
        get_close_validity_ranges(catalog.read_source(spark, history, TRADE)), "closes"
    )
    last_closes = materialize(closes.filter(isnull("replaced_on")), "last-closes")

    def upsert_quotes(ticks: DataFrame, batch: MicroBatch) -> None:
        latest_tick = F.max(struct("tx_time", "line_no", "price")).alias("tick")
        with cached(
            ticks.groupBy("symbol").agg(latest_tick).select("symbol", "tick.*")
        ) as quotes:
            table.upsert(
                add_price_changes(
                    quotes, select_relevant_closes(quotes, last_closes, closes)
                ),
                batch,
            )

    return start_foreach_batch(
        parse_ticks(lines, feed_format), upsert_quotes, checkpoint, interval
    )


def get_close_validity_ranges(ticks: DataFrame) -> DataFrame:
    """Return daily closes, each valid as the previous close over ``(closed_on, replaced_on]``."""
    return compute_daily_returns(ticks).select(
        col("symbol").alias("closed_symbol"),
        col("close").alias("previous_close"),
        col("trade_date").alias("closed_on"),
        lead("trade_date").over(symbol_days_window()).alias("replaced_on"),
    )


def select_relevant_closes(
    quotes: DataFrame, last_closes: DataFrame, closes: DataFrame
) -> DataFrame:
    """Return each symbol's last close, plus older ``closes`` as far back as the quotes require."""
    quote_date = utc_date("tx_time")
    same_symbol = col("symbol") == col("closed_symbol")
    historical_quotes = quotes.join(
        last_closes, same_symbol & (quote_date <= col("closed_on"))
    )
    if earliest_date := historical_quotes.agg(F.min(quote_date)).first()[0]:
        return last_closes.union(closes.filter(col("replaced_on") >= earliest_date))
    return last_closes


def add_price_changes(quotes: DataFrame, closes: DataFrame) -> DataFrame:
    """Join each quote to the previous close valid on its date and add the relative price change."""
    quote_date = utc_date("tx_time")
    in_validity_range = (col("closed_on") < quote_date) & (
        quote_date <= coalesce("replaced_on", quote_date)
    )
    return quotes.join(
        closes, (col("symbol") == col("closed_symbol")) & in_validity_range, "left"
    ).select(
        *quotes.columns,
        "previous_close",
        relative_change("price", "previous_close").alias("price_change"),
    )


def start_alert_job(
    lines: DataFrame,
    *,
    alerts: str,
    checkpoint: str,
    interval: Interval = DEFAULT_INTERVAL,
    threshold: float = 0.05,
    feed_format: FeedFormat = MILLIS,
) -> StreamingQuery:
    """Append an alert whenever a symbol's latest price changes by more than ``threshold``.

    The latest prices are stored in a table under the checkpoint directory. Per-key streaming state
    would cause skew by routing all ticks of a high-volume symbol through one task.
    """
    spark = lines.sparkSession
    alerts_table = open_target_table(spark, alerts, catalog.ALERTS).create()
    prices_table = open_target_table(
        spark, f"{checkpoint}/newest-prices", catalog.LATEST_PRICES
    ).create()

    def process_batch(ticks: DataFrame, batch: MicroBatch) -> None:
        # Stored prices have a null arrival time, so they sort before all ticks in the batch.
        combined_ticks = ticks.unionByName(
            prices_table.read(), allowMissingColumns=True
        )
        with cached(deduplicate_ticks(combined_ticks)) as deduped_ticks:
            # Write alerts first: until they are committed, a replay must see the old prices.
            alerts_table.upsert(
                compute_in_order_tick_changes(deduped_ticks).filter(
                    F.abs("price_change") > threshold
                ),
                batch,
            )
            prices_table.overwrite(get_latest_prices(deduped_ticks), batch)

    positive_price_ticks = parse_ticks(lines, feed_format).filter(col("price") > 0)
    return start_foreach_batch(
        positive_price_ticks, process_batch, checkpoint, interval
    )


def deduplicate_ticks(ticks: DataFrame) -> DataFrame:
    """Keep the first tick to arrive per symbol and time. Later ones never count as in order."""
    first_arrival = F.min(struct("received_at", "line_no", "price")).alias("first")
    return ticks.groupBy(TICK_KEY).agg(first_arrival).select(*TICK_KEY, "first.*")


def compute_in_order_tick_changes(deduped_ticks: DataFrame) -> DataFrame:
    """Compute the price change between each symbol's consecutive in-order ticks.

    A tick is in order if it arrived before all newer ticks; the first of those to arrive is the
    next in-order tick. The output of ``deduplicate_ticks`` is therefore scanned by descending event
    time, which limits each time bucket to one tick per timestamp. Bucketing by arrival time would
    put the whole backlog after an outage into one bucket.
    """
    tick = struct("received_at", "line_no", "tx_time", "price")
    reversed_ticks = deduped_ticks.withColumn(
        "countdown", timestamp_micros(-unix_micros("tx_time"))
    )
    return (
        _REVERSE_TIME_SERIES.look_back(reversed_ticks, successor=min_before(tick))
        .filter(tick < col("successor"))
        .select("symbol", "successor.*", col("price").alias("previous_price"))
        .withColumn("price_change", relative_change("price", "previous_price"))
    )
