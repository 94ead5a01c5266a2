"""Price adjustment for stock splits, so that a split doesn't appear as a price drop."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    collect_list,
    lit,
    max_by,
    sort_array,
    struct,
    try_divide,
    unix_date,
    when,
)

from candlemill.functions.periods import utc_date
from candlemill.functions.prices import is_positive
from candlemill.schemas import BAR_KEY, PRICE_COLUMNS


def get_effective_splits(notices: DataFrame) -> DataFrame:
    """Return the ``ratio`` of the latest valid notice per symbol and ``effective_date``."""
    valid_notices = notices.dropna(subset=["symbol", "effective_date"]).filter(
        is_positive("ratio")
    )
    latest_ratio = max_by("ratio", "action_id").alias("ratio")
    return valid_notices.groupBy("symbol", "effective_date").agg(latest_ratio)


def adjust_for_splits(bars: DataFrame, notices: DataFrame) -> DataFrame:
    """Divide daily bar prices by ``split_factor``, the product of all later split ratios.

    A split takes effect on its effective date; splits dated after the latest bar are ignored.
    Splits are collected into one small array per symbol, so bars are joined once without fan-out.
    """
    as_of_day = lit(bars.agg(unix_date(utc_date(F.max("batch_time")))).first()[0]).cast(
        "int"
    )
    effective_splits = get_effective_splits(notices).filter(
        unix_date("effective_date") <= as_of_day
    )
    splits_agg = sort_array(collect_list(struct("effective_date", "ratio"))).alias(
        "splits"
    )

    def multiply_if_later(acc: Column, split: Column) -> Column:
        is_later = split.effective_date > utc_date("batch_time")
        return when(is_later, acc * split.ratio).otherwise(acc)

    factor = coalesce(aggregate("splits", lit(1.0), multiply_if_later), lit(1.0))
    adjusted_prices = (
        try_divide(name, "split_factor").alias(name) for name in PRICE_COLUMNS
    )
    joined = bars.join(
        effective_splits.groupBy("symbol").agg(splits_agg), "symbol", "left"
    )
    return joined.withColumn("split_factor", factor).select(
        *BAR_KEY, *adjusted_prices, "split_factor"
    )
