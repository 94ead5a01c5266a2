"""Plans that train models on the ticks and stored bars."""

from pyspark.sql import DataFrame, SparkSession

from candlemill.models.activity_clusters import (
    build_activity_profiles,
    cluster_profiles,
)
from candlemill.models.direction import predict_direction
from candlemill.models.factors import compute_principal_factors
from candlemill.models.range_forecast import forecast_ranges
from candlemill.models.unusual_days import rank_unusual_days
from candlemill.plans.common import read_daily_returns
from candlemill.sources.inputs import read_input


def next_bar_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that the next bar closes higher, for each bar in the last week."""
    return predict_direction(read_input(spark, data_dir, "stored_bars")).rows


def daily_range_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last two weeks' daily ranges with forecasts based on earlier days."""
    return forecast_ranges(read_daily_returns(spark, data_dir)).rows


def activity_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group symbols into four clusters by intraday trading activity."""
    return cluster_profiles(
        build_activity_profiles(read_input(spark, data_dir, "ticks"))
    )


def return_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the top three principal components of daily returns and each symbol's loadings."""
    return compute_principal_factors(read_daily_returns(spark, data_dir))


def unusual_trading_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each symbol's trading days by how anomalous they are relative to its baseline."""
    return rank_unusual_days(read_daily_returns(spark, data_dir))
