"""Model evaluation against a constant baseline on held-out rows."""

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, lit

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ScoringResult:
    """Held-out rows with their predictions and mean errors (None if there are no rows)."""

    rows: DataFrame
    model_error: float | None
    baseline_error: float | None


def score(
    predictions: DataFrame,
    label_col: str,
    prediction_col: str,
    baseline: float,
    loss: Callable[[Column], Column],
) -> ScoringResult:
    """Compute and log the mean ``loss`` of the predictions and of the constant ``baseline``."""
    label = col(label_col).cast("double")
    errors = predictions.agg(
        avg(loss(col(prediction_col) - label)), avg(loss(baseline - label))
    ).first()
    log.info(
        "%s of %s: model error %s, baseline error %s",
        prediction_col,
        label_col,
        *errors
    )
    return ScoringResult(predictions, *errors)


def linear_combination(features: list[Column], model) -> Column:
    """Return a fitted linear model's margin as a native column expression."""
    terms = (
        feature * float(weight) for feature, weight in zip(features, model.coefficients)
    )
    return sum(terms, lit(model.intercept))
