"""Logistic regression for the probability that a symbol's next minute bar closes higher.

Because of bid-ask bounce, a bar that closed at its low tends to be followed by a rise. All features
are signs or ratios, so they are independent of price level and robust to outlier bars. They also
have low cardinality, so the model trains on distinct examples weighted by count, not on every bar.
"""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    exp,
    isnotnull,
    lag,
    lead,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)

from candlemill.functions.periods import DAY, floor_time, shift_time
from candlemill.functions.prices import has_finite_prices
from candlemill.models.scoring import ScoringResult, linear_combination, score
from candlemill.operators.series import BAR_SERIES
from candlemill.schemas import BAR, BAR_KEY
from candlemill.sources.scratch import materialize

_NUM_LAGS = 4
_REGULARIZATION = 1e-3


def predict_direction(bars: DataFrame, holdout_days: int = 7) -> ScoringResult:
    """Score the bars in the last ``holdout_days`` UTC days with a model trained on earlier bars.

    The metric is mean squared error. The baseline predicts the training set's positive label rate.
    """
    examples = materialize(_build_examples(bars), "direction-examples")
    last_day = floor_time(F.max("batch_time"), DAY)
    holdout_start = unix_micros(shift_time(last_day, (1 - holdout_days) * DAY))
    cutoff_micros = bars.filter(has_finite_prices()).agg(holdout_start).first()[0]
    cutoff = timestamp_micros(lit(cutoff_micros).cast("long"))

    features = [col(name) for name in examples.columns if name.startswith("feature_")]
    label = col("went_up").cast("double").alias("label")
    example_counts = (
        examples.filter(col("next_time") < cutoff).groupBy(label, *features).count()
    )
    train_df = materialize(example_counts, "direction-patterns")
    positive_rate = train_df.agg(
        F.sum(col("label") * col("count")) / F.sum("count")
    ).first()[0]
    baseline = 0.5 if positive_rate is None else positive_rate
    probability = lit(baseline)
    if positive_rate is not None and 0 < positive_rate < 1:
        regression = LogisticRegression(
            weightCol="count", regParam=_REGULARIZATION, tol=1e-4
        )
        model = regression.fit(
            train_df.withColumn("features", array_to_vector(array(*features)))
        )
        probability = 1 / (1 + exp(-linear_combination(features, model)))

    holdout_df = examples.filter(col("batch_time") >= cutoff)
    predictions = holdout_df.select(
        *BAR_KEY, "went_up", probability.alias("probability")
    )
    return score(
        predictions, "went_up", "probability", baseline, lambda error: error * error
    )


def _build_examples(bars: DataFrame) -> DataFrame:
    """Build a labeled example for each bar that has a next bar, with no look-ahead in features."""

    def build_lag_lead_columns(window: WindowSpec) -> dict[str, Column]:
        lags = {
            f"close_{n}": lag("close", n).over(window) for n in range(1, _NUM_LAGS + 1)
        }
        return lags | {
            "next_close": lead("close").over(window),
            "next_time": lead("batch_time").over(window),
        }

    closes = [col("close"), *(col(f"close_{n}") for n in range(1, _NUM_LAGS + 1))]
    directions = [
        _compare(current, previous) for current, previous in zip(closes, closes[1:])
    ]
    features = [
        *directions,
        sum(map(F.abs, directions)) / _NUM_LAGS,
        _compare(col("close"), col("open")),
        _compare(col("close") - col("low"), col("high") - col("close")),
        _compare(col("high"), col("low")),
    ]
    valid_bars = bars.filter(has_finite_prices()).select(BAR.names)
    return (
        BAR_SERIES.look_around(valid_bars, _NUM_LAGS, 1, build_lag_lead_columns)
        .filter(isnotnull("next_time"))
        .select(
            *BAR_KEY,
            "next_time",
            (col("next_close") > col("close")).alias("went_up"),
            *(feature.alias(f"feature_{i}") for i, feature in enumerate(features)),
        )
    )


def _compare(left: Column, right: Column) -> Column:
    return when(left > right, 1.0).when(left < right, -1.0).otherwise(0.0)
