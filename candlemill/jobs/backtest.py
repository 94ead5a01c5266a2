"""Backtest a trading strategy on historical ticks."""

from pyspark.sql import DataFrame, SparkSession

from candlemill.functions.prices import is_positive
from candlemill.operators.bars import build_bars
from candlemill.operators.breakouts import breakout_trades
from candlemill.schemas import TRADE
from candlemill.sources import catalog
from candlemill.sources.catalog import Source, read_source
from candlemill.sources.published import open_target_table


def backtest_breakouts(
    spark: SparkSession,
    *,
    source: Source,
    target: str,
    entry_bars: int = 20,
    exit_bars: int = 10
) -> DataFrame:
    """Backtest buying breakouts and selling breakdowns on minute bars; write and return trades."""
    bars_df = build_bars(
        read_source(spark, source, TRADE).filter(is_positive("price")), "minute"
    )
    table = open_target_table(spark, target, catalog.BACKTEST_TRADES)
    table.overwrite(breakout_trades(bars_df, entry_bars, exit_bars))
    return table.read()
