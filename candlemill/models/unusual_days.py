"""Detection of each symbol's anomalous trading days, ranked for review.

Each metric gets a robust z-score based on its median and median absolute deviation (MAD). Unlike
the mean and standard deviation, these are not distorted by the outliers being detected.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    greatest,
    lit,
    log,
    median,
    row_number,
    sqrt,
    struct,
)

# Converts a median absolute deviation to the standard deviation of a normal distribution.
_MAD_TO_STDDEV = 1.4826
# Lower bounds on the scale, so that a nearly constant symbol isn't flagged for a one-cent move.
_MIN_SCALE = {"return": 0.002, "range": 0.002, "activity": 0.1}


def rank_unusual_days(
    days: DataFrame, min_days: int = 10, threshold: float = 5.0
) -> DataFrame:
    """Score each ``compute_daily_returns`` row for symbols with at least ``min_days`` days.

    ``return_z``, ``range_z`` and ``activity_z`` are the robust z-scores of the log return, log
    range and log tick count. ``score`` is their Euclidean norm, ``main_cause`` names the one with
    the largest magnitude, and ``place`` is the day's rank within its symbol.
    """
    metrics = {
        "return": log("close") - log("previous_close"),
        "range": log("high") - log("low"),
        "activity": log("tick_count"),
    }
    # There is one row per symbol and day, so the number of days bounds each window partition.
    symbol_window = Window.partitionBy("symbol")
    deviations = {
        f"{name}_z": value - median(value).over(symbol_window)
        for name, value in metrics.items()
    }
    z_scores = {}
    for name, min_scale in _MIN_SCALE.items():
        scale = _MAD_TO_STDDEV * median(F.abs(f"{name}_z")).over(symbol_window)
        z_scores[f"{name}_z"] = col(f"{name}_z") / greatest(scale, lit(min_scale))

    abs_z_scores = {name: coalesce(F.abs(f"{name}_z"), lit(0.0)) for name in metrics}
    causes = (struct(z, lit(name).alias("name")) for name, z in abs_z_scores.items())
    return (
        days.withColumns(deviations | {"day_count": count("*").over(symbol_window)})
        .filter(col("day_count") >= min_days)
        .withColumns(z_scores)
        .withColumn("score", sqrt(sum(z * z for z in abs_z_scores.values())))
        .select(
            "symbol",
            "trade_date",
            "day_return",
            "log_range",
            "tick_count",
            *z_scores,
            "score",
            greatest(*causes)["name"].alias("main_cause"),
            (col("score") >= threshold).alias("is_unusual"),
            row_number()
            .over(symbol_window.orderBy(desc("score"), "trade_date"))
            .alias("place"),
        )
    )
