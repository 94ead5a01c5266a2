"""Common factors of daily returns, computed by principal component analysis (PCA).

A block Krylov method finds the top eigenvectors of the day-by-day Gram matrix of returns. In each
iteration, Spark multiplies a block of trial vectors by the returns matrix and its transpose, in
batches of symbols, and the residuals become the next trial vectors. Neither the day-by-day nor the
symbol-by-symbol matrix is ever materialized.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    explode,
    greatest,
    inline,
    least,
    lit,
    size,
    struct,
    transform,
    unix_date,
    when,
)

from candlemill.operators.arrow_tasks import to_dense_matrix, register_pickle_by_value
from candlemill.operators.returns import drop_null_returns
from candlemill.sources.scratch import materialize

_LOADINGS_SCHEMA = "symbol string, factor int, loading double, variance_share double"
# Anything below this share of the total variance is floating-point noise.
_MIN_VARIANCE_SHARE = 1e-12
_TOLERANCE = 1e-10
_TRIAL_VECTORS_PER_PASS = 64
_MAX_BASIS_VECTORS = 4 * _TRIAL_VECTORS_PER_PASS
_SYMBOLS_PER_BATCH = 256


def compute_principal_factors(
    days: DataFrame, count: int = 3, min_days: int = 10, clip_limit: float = 0.2
) -> DataFrame:
    """Return each symbol's ``loading`` on the top ``count`` factors, with their ``variance_share``.

    Returns are clipped to plus or minus ``clip_limit`` and centred per symbol; missing days are
    filled with zero. Factors with no variance are dropped.
    """
    returns_df = materialize(
        _centred_returns(days, min_days, clip_limit), "centred-returns"
    )
    day_rows = returns_df.select(explode("cells.day")).distinct().collect()
    all_days = np.array(sorted(day for (day,) in day_rows))
    total_variance = (
        returns_df.select(inline("cells")).agg(F.sum(F.pow("value", 2))).first()[0]
        or 0.0
    )

    variances, eigenvectors = _top_eigenpairs(returns_df, all_days, count)
    has_variance = variances > _MIN_VARIANCE_SHARE * total_variance
    weights = eigenvectors[:, has_variance] / np.sqrt(variances[has_variance])
    project = partial(
        _compute_loadings,
        days=all_days,
        weights=weights,
        shares=variances[has_variance] / total_variance,
    )
    return returns_df.mapInArrow(project, _LOADINGS_SCHEMA)


def _centred_returns(days: DataFrame, min_days: int, clip_limit: float) -> DataFrame:
    clipped = least(greatest("day_return", lit(-clip_limit)), lit(clip_limit))
    # Use the exact value as the mean of a constant series, so rounding error adds no variance.
    mean = when(F.min(clipped) == F.max(clipped), F.min(clipped)).otherwise(
        avg(clipped)
    )
    cell = struct(unix_date("trade_date").alias("day"), clipped.alias("value"))
    centred = transform("cells", lambda x: x.withField("value", x.value - col("mean")))
    return (
        drop_null_returns(days)
        .groupBy("symbol")
        .agg(collect_list(cell).alias("cells"), mean.alias("mean"))
        .filter(size("cells") >= min_days)
        .select("symbol", centred.alias("cells"))
    )


def _top_eigenpairs(
    returns_df: DataFrame, days: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top ``count`` eigenvalues and eigenvectors of the day-by-day Gram matrix."""
    basis = gram_products = np.zeros((len(days), 0))
    eigenvalues = np.zeros(0)
    trial_vectors = np.random.default_rng(0).normal(
        size=(len(days), max(_TRIAL_VECTORS_PER_PASS, 2 * count))
    )
    while basis.shape[1] < len(days):
        new_vectors = np.linalg.qr(np.hstack([basis, trial_vectors]))[0][
            :, basis.shape[1] :
        ]
        basis = np.hstack([basis, new_vectors])
        gram_products = np.hstack(
            [gram_products, _multiply_by_gram(returns_df, days, new_vectors)]
        )
        eigenvalues, rotation = np.linalg.eigh(basis.T @ gram_products)
        top_indices = np.argsort(-eigenvalues)[: max(_MAX_BASIS_VECTORS, 2 * count)]
        eigenvalues = eigenvalues[top_indices]
        rotation = rotation[:, top_indices]
        basis = basis @ rotation
        gram_products = gram_products @ rotation
        trial_vectors = (gram_products - basis * eigenvalues)[
            :, : trial_vectors.shape[1]
        ]
        if np.linalg.norm(trial_vectors[:, :count]) <= _TOLERANCE * eigenvalues[0]:
            break
    return eigenvalues[:count], basis[:, :count]


def _multiply_by_gram(
    returns_df: DataFrame, days: np.ndarray, vectors: np.ndarray
) -> np.ndarray:
    def multiply_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        product = np.zeros_like(vectors)
        for _, returns in _iter_dense_returns(batches, days):
            product += returns.T @ (returns @ vectors)
        yield pa.record_batch(
            {"entry": np.arange(product.size), "value": product.ravel()}
        )

    partial_products = returns_df.select("cells").mapInArrow(
        multiply_partition, "entry long, value double"
    )
    total = (
        partial_products.groupBy("entry")
        .agg(F.sum("value").alias("value"))
        .toArrow()
        .sort_by("entry")
    )
    return total["value"].to_numpy().reshape(vectors.shape)


def _iter_dense_returns(
    batches: Iterable[pa.RecordBatch], days: np.ndarray
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for offset in range(0, len(batch), _SYMBOLS_PER_BATCH):
            chunk = batch.slice(offset, _SYMBOLS_PER_BATCH)
            yield chunk, to_dense_matrix(chunk.column("cells"), days, 0.0)


def _compute_loadings(
    batches: Iterable[pa.RecordBatch],
    days: np.ndarray,
    weights: np.ndarray,
    shares: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    for batch, returns in _iter_dense_returns(batches, days):
        loadings = returns @ weights
        for factor, share in enumerate(shares):
            yield pa.record_batch(
                {
                    "symbol": batch.column("symbol"),
                    "factor": np.full(batch.num_rows, factor + 1, dtype=np.int32),
                    "loading": loadings[:, factor],
                    "variance_share": np.full(batch.num_rows, share),
                }
            )


register_pickle_by_value(__name__)
