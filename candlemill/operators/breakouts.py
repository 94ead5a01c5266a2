"""A trading strategy that buys breakouts and sells breakdowns.

The position depends only on the latest signal, so no state has to be carried from bar to bar. Each
time slice computes its signals independently, and a trade opens or closes wherever a signal differs
from the previous one.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    product,
    when,
)

from candlemill.operators.series import (
    BAR_SERIES,
    Series,
    previous_value,
    cumulative_frame,
)
from candlemill.schemas import BAR_KEY


def breakout_trades(
    bars: DataFrame,
    entry_bars: int = 20,
    exit_bars: int = 10,
    series: Series = BAR_SERIES,
) -> DataFrame:
    """Return the strategy's trades, with the symbol's ``equity`` (initially 1) after each one.

    A close above the highest high of the previous ``entry_bars`` signals a buy; a close below the
    lowest low of the previous ``exit_bars`` signals a sell. Orders fill at the next bar's open with
    no transaction costs. A position left open has no ``exit_time`` and is valued at the last close.
    """
    if min(entry_bars, exit_bars) < 1:
        raise ValueError("both look-backs need at least one bar")

    def build_window_columns(window: WindowSpec) -> dict[str, Column]:
        highest_high = F.max("high").over(window.rowsBetween(-entry_bars, -1))
        return {
            "ceiling": when(
                lag("high", entry_bars).over(window).isNotNull(), highest_high
            ),
            "floor": F.min("low").over(window.rowsBetween(-exit_bars, -1)),
            "fill_time": lead("batch_time").over(window),
            "fill_price": coalesce(lead("open").over(window), "close"),
        }

    # Treat the last bar as a sell signal to mark an open position to market and suppress a buy.
    is_sell = isnull("fill_time") | (col("close") < col("floor"))
    is_buy = (
        when(is_sell, False).when(col("close") > col("ceiling"), True).alias("buys")
    )
    windowed_bars = series.look_around(
        bars, max(entry_bars, exit_bars), 1, build_window_columns
    )
    signals = windowed_bars.select(*BAR_KEY, is_buy, "fill_time", "fill_price").filter(
        isnotnull("buys")
    )
    signal_changed = col("buys") != coalesce("held", lit(False))
    fills = series.look_back(signals, held=previous_value("buys")).filter(
        signal_changed
    )

    symbol_window = Window.partitionBy("symbol").orderBy("batch_time")
    entries = {"entry_time": col("fill_time"), "entry_price": col("fill_price")}
    exits = {
        f"exit_{name}": lead(f"fill_{name}").over(symbol_window)
        for name in ("time", "price")
    }
    equity = product(col("exit_price") / col("entry_price")).over(
        cumulative_frame(symbol_window)
    )
    trades = fills.withColumns(entries | exits).filter("buys")
    return trades.select("symbol", *entries, *exits, equity.alias("equity"))
