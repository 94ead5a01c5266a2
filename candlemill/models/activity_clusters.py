"""K-means clustering of symbols by their hourly trading activity within the session."""

import math
from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, broadcast, col, count, count_if, lit, sqrt

from candlemill.functions.periods import (
    HOUR,
    REGULAR_SESSION,
    TradingSession,
    floor_div,
    micros,
)
from candlemill.operators.bars import tick_count
from candlemill.operators.ticks import filter_session_ticks
from candlemill.session import run_concurrently
from candlemill.sources.scratch import materialize


def build_activity_profiles(
    ticks: DataFrame, min_ticks: int = 50, session: TradingSession = REGULAR_SESSION
) -> DataFrame:
    """Return the hourly share of session ticks for each symbol with at least ``min_ticks``."""
    share_cols = (
        (count_if(col("hour") == hour) / count("*")).alias(f"share_{hour}")
        for hour in range(math.ceil(session.length / HOUR))
    )
    return (
        filter_session_ticks(ticks, session)
        .withColumn("hour", floor_div(session.elapsed("tx_time"), micros(HOUR)))
        .groupBy("symbol")
        .agg(tick_count(), *share_cols)
        .filter(col("tick_count") >= min_ticks)
    )


def cluster_profiles(
    profiles: DataFrame, num_clusters: int = 4, num_runs: int = 4
) -> DataFrame:
    """Assign each ``build_activity_profiles`` row a ``cluster_id`` and distance to its centroid.

    K-means can converge to a poor local optimum, so the best of ``num_runs`` seeded runs is used.
    """
    share_cols = [name for name in profiles.columns if name.startswith("share_")]
    features = array_to_vector(array(share_cols))
    features_df = materialize(profiles, "profiles").withColumn("features", features)
    if features_df.isEmpty():
        placeholder_cols = {"cluster_id": lit(0), "distance": lit(0.0)}
        return features_df.select("symbol", "tick_count").withColumns(placeholder_cols)
    assignments = _fit_best_model(features_df, num_clusters, num_runs).transform(
        features_df
    )
    # One row per cluster, so it is safe to broadcast.
    centroids = assignments.groupBy("cluster_id").agg(
        *(avg(c).alias(f"mean_{c}") for c in share_cols)
    )
    distance = sqrt(sum(F.pow(col(c) - col(f"mean_{c}"), 2) for c in share_cols))
    with_centroids = assignments.join(broadcast(centroids), "cluster_id")
    return with_centroids.select(
        "symbol", "tick_count", "cluster_id", distance.alias("distance")
    )


def _fit_best_model(
    features_df: DataFrame, num_clusters: int, num_runs: int
) -> KMeansModel:
    def fit(seed: int) -> tuple[int, float, KMeansModel]:
        # One initialization step per cluster finds them all even if most profiles are identical.
        kmeans = KMeans(
            k=num_clusters, initSteps=num_clusters, seed=seed, maxIter=200, tol=1e-7
        )
        # The block solver fails when there are fewer distinct profiles than clusters.
        model = kmeans.setSolver("row").setPredictionCol("cluster_id").fit(features_df)
        num_empty = num_clusters - sum(size > 0 for size in model.summary.clusterSizes)
        return num_empty, model.summary.trainingCost, model

    results = run_concurrently(
        features_df.sparkSession, *(partial(fit, seed) for seed in range(num_runs))
    )
    return min(results, key=lambda result: result[:2])[2]
