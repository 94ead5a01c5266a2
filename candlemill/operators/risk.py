"""Hourly historical value at risk (VaR) and expected shortfall per symbol."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    ceil,
    col,
    collect_list,
    isnotnull,
    lag,
    lit,
    max_by,
    size,
    sort_array,
    when,
)

from candlemill.functions.prices import is_positive
from candlemill.operators.bars import bar_key
from candlemill.schemas import BAR_KEY


def compute_historical_risk(
    ticks: DataFrame, lookback: int = 100, tail_divisor: int = 20
) -> DataFrame:
    """Compute each hour's ``loss``, with the VaR and expected shortfall from prior hours.

    These are the minimum and mean of the worst ``1 / tail_divisor`` of up to ``lookback`` prior
    losses, and are null until there are ``tail_divisor`` prior losses. Ticks are first aggregated
    to hourly closes, so window partition sizes depend on the time range rather than on tick volume.
    """
    window = Window.partitionBy("symbol").orderBy("batch_time")
    prior_losses = sort_array(
        collect_list("loss").over(window.rowsBetween(-lookback, -1)), asc=False
    )
    tail_losses = F.slice(
        "earlier", 1, ceil(size("earlier") / tail_divisor).cast("int")
    )
    tail_sum = aggregate("worst", lit(0.0), lambda acc, loss: acc + loss)
    return (
        ticks.filter(is_positive("price"))
        .groupBy(bar_key("hour"))
        .agg(max_by("price", "tx_time").alias("close"))
        .withColumn("loss", 1 - col("close") / lag("close").over(window))
        .filter(isnotnull("loss"))
        .withColumn("earlier", prior_losses)
        .withColumn("worst", when(size("earlier") >= tail_divisor, tail_losses))
        .select(
            *BAR_KEY,
            "loss",
            array_min("worst").alias("value_at_risk"),
            (tail_sum / size("worst")).alias("expected_shortfall"),
            (col("loss") > array_min("worst")).alias("breached"),
        )
    )
