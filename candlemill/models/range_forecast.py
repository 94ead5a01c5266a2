"""Linear regression forecast of each symbol's daily high-low range from its previous days.

Ranges are skewed, and a single bad price can produce an extreme outlier. They are therefore clipped
at a multiple of the training set's upper quartile, which is robust even if many days are affected.
The model is fitted on square roots, whose mean is near the median that minimizes absolute error.
"""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    get,
    greatest,
    least,
    lit,
    percentile,
    row_number,
    shiftright,
    size,
    sort_array,
    sqrt,
    unix_date,
)

from candlemill.functions.periods import is_weekday
from candlemill.functions.prices import finite_or_null
from candlemill.models.scoring import ScoringResult, linear_combination, score
from candlemill.operators.returns import symbol_days_window
from candlemill.sources.scratch import materialize

# Window sizes, in days, of the median range features. Weekdays and weekends use separate windows.
_LOOKBACKS = (1, 5, 20)
_CLIP_MULTIPLE = 4
_REGULARIZATION = 1e-4


def forecast_ranges(
    days: DataFrame, holdout_days: int = 14, min_history: int = 5
) -> ScoringResult:
    """Forecast the last ``holdout_days`` of ``compute_daily_returns`` output, training on the rest.

    A day is eligible once its symbol has ``min_history`` previous days. The metric is mean absolute
    error, and the baseline is the training set's median range. If no training row has a nonzero
    range, there is nothing to fit and the forecast falls back to the symbol's recent median range.
    """
    history = materialize(_with_features(days), "range-history")
    last_day = lit(history.agg(unix_date(F.max("trade_date"))).first()[0]).cast("int")
    is_holdout = unix_date("trade_date") > last_day - holdout_days
    examples = history.filter(col("earlier_days") >= min_history)
    training = examples.filter(~is_holdout)

    # Rounding limits cardinality. Unlike a quantile sketch, it gives deterministic results.
    quantiles = percentile(F.round(finite_or_null("log_range"), 5), [0.5, 0.75, 1.0])
    median, upper_quartile, max_range = training.agg(quantiles).first()[0] or (
        0.0,
        0.0,
        0.0,
    )
    clip_limit = _CLIP_MULTIPLE * (upper_quartile or max_range or 1.0)

    def clipped_sqrt(name: str) -> Column:
        return sqrt(least(col(name), lit(clip_limit)))

    features = [clipped_sqrt(f"median_{lookback}") for lookback in _LOOKBACKS]
    estimate = features[-1]
    if max_range:
        features.append(is_weekday("trade_date").cast("double"))
        labeled_df = training.select(
            clipped_sqrt("log_range").alias("label"),
            array_to_vector(array(*features)).alias("features"),
        )
        model = LinearRegression(regParam=_REGULARIZATION, solver="normal").fit(
            labeled_df
        )
        estimate = greatest(linear_combination(features, model), lit(0.0))

    forecast = (estimate * estimate).alias("forecast")
    predictions = examples.filter(is_holdout).select(
        "symbol", "trade_date", "log_range", forecast
    )
    return score(predictions, "log_range", "forecast", median, F.abs)


def _with_features(days: DataFrame) -> DataFrame:
    day_type_window = Window.partitionBy("symbol", is_weekday("trade_date")).orderBy(
        "trade_date"
    )

    def median_range(window: WindowSpec) -> Column:
        ranges = sort_array(collect_list("log_range").over(window))
        return coalesce(get(ranges, shiftright(size(ranges) - 1, 1)), lit(0.0))

    return days.select(
        "symbol",
        "trade_date",
        "log_range",
        (row_number().over(symbol_days_window()) - 1).alias("earlier_days"),
        *(
            median_range(day_type_window.rowsBetween(-n, -1)).alias(f"median_{n}")
            for n in _LOOKBACKS
        ),
    )
