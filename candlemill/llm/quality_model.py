"""Document quality scoring with regularized quadratic discriminant analysis.

Each class is modelled as a Gaussian over transformed text features, with its covariance shrunk
towards the pooled covariance and a diagonal (Friedman, "Regularized discriminant analysis", 1989).
The fit uses every labelled row, since it only needs sums of products, which Spark aggregates.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, posexplode

from candlemill.llm.batches import (
    Texts,
    add_text_columns,
    byte_lookup_table,
    list_array,
)
from candlemill.llm.hashing import distinct_per_text, hash_words

_CHAR_CLASSES = {
    "capitals": byte_lookup_table(range(0x41, 0x5B)),
    "symbols": byte_lookup_table(b"#*$%&<>~^"),
    "bars": byte_lookup_table(b"|"),
    "exclamations": byte_lookup_table(b"!?"),
    "stops": byte_lookup_table(b".,;:"),
    "line_breaks": byte_lookup_table(b"\n"),
}
FEATURE_NAMES = [
    "words",
    "word_length",
    "short_words",
    "doubled_words",
    "repeated_words",
    *_CHAR_CLASSES,
]

# Pseudocount added to the word count to smooth the rates of very short texts.
_PRIOR_WORDS = 4
_MIN_VARIANCE = 1e-6


def extract_text_features(texts: Texts) -> np.ndarray:
    """Return a row of ``FEATURE_NAMES`` per text: log sizes and square roots of per-word rates."""
    starts, ends = texts.words()
    hashes = hash_words(texts, starts, ends)
    word_counts = texts.count(starts)
    text_idx = np.searchsorted(texts.bounds, starts, "right") - 1
    repeats_previous = (hashes[1:] == hashes[:-1]) & (text_idx[1:] == text_idx[:-1])
    char_idx = np.flatnonzero(
        np.logical_or.reduce(list(_CHAR_CLASSES.values())).take(texts.data)
    )
    counts = [
        texts.count(starts[ends - starts <= 3]),
        texts.count(starts[1:][repeats_previous]),
        word_counts - distinct_per_text(hashes, word_counts)[1],
        *(
            texts.count(char_idx[in_class[texts.data[char_idx]]])
            for in_class in _CHAR_CLASSES.values()
        ),
    ]
    word_bytes = np.bincount(text_idx, ends - starts, len(texts)) + 5 * _PRIOR_WORDS
    log_sizes = [
        np.log1p(word_counts),
        np.log(word_bytes / (word_counts + _PRIOR_WORDS)),
    ]
    return np.column_stack(
        [
            *log_sizes,
            *(np.sqrt(count / (word_counts + _PRIOR_WORDS)) for count in counts),
        ]
    )


@dataclass(frozen=True)
class Discriminant:
    """The means, inverse Cholesky factors and log-density constants for labels 0 and 1."""

    means: np.ndarray
    whiteners: np.ndarray
    constants: np.ndarray

    @classmethod
    def from_moments(
        cls, moments: np.ndarray, pooling: float, ridge: float
    ) -> "Discriminant":
        """Fit the model from each label's sum of the outer products of ``(1, features...)``."""
        counts = moments[:, 0, 0]
        means, scatters = zip(*map(_mean_and_scatter, moments))
        overall_mean, total_scatter = _mean_and_scatter(moments.sum(axis=0))
        num_rows = max(counts.sum(), 1)
        regularizer = np.diag(ridge * np.diag(total_scatter) / num_rows + _MIN_VARIANCE)
        class_covs = np.array(scatters) / np.maximum(counts, 1)[:, None, None]
        if not counts.all():
            means = [overall_mean] * 2
            class_covs = np.zeros_like(class_covs)
        factors = np.linalg.cholesky(
            (1 - pooling) * class_covs
            + pooling * sum(scatters) / num_rows
            + regularizer
        )
        half_log_dets = np.log(np.diagonal(factors, axis1=1, axis2=2)).sum(axis=1)
        return cls(
            np.array(means), np.linalg.inv(factors), np.log1p(counts) - half_log_dets
        )

    def score(self, features: np.ndarray) -> np.ndarray:
        """Return the probability of label 1, from the difference of the two log-densities."""
        whitened = np.einsum(
            "lij,lnj->lni", self.whiteners, features - self.means[:, None]
        )
        log_poor, log_good = self.constants[:, None] - (whitened**2).sum(axis=2) / 2
        return np.exp(-np.logaddexp(0, log_poor - log_good))


def fit_quality_model(
    docs: DataFrame, labels_df: DataFrame, pooling: float = 0.1, ridge: float = 0.01
) -> Discriminant:
    """Fit on the documents labelled 0 or 1 in ``labels_df``, a table of ``(doc_id, quality)``.

    ``pooling`` is the weight of the pooled covariance, and ``ridge`` is the fraction of each
    feature's variance added to the diagonal. Null ids and other labels are ignored, and a document
    with both labels counts as poor (0). Unless both labels occur, every text is scored with the
    smoothed proportion of label 1.
    """
    dim = len(FEATURE_NAMES) + 1

    def featurize(texts: Texts) -> list[pa.Array]:
        features = np.insert(extract_text_features(texts), 0, 1, axis=1)
        return [list_array(features.ravel(), np.arange(len(texts) + 1) * dim)]

    labels_by_doc = labels_df.filter(col("quality").isin(0, 1)).groupBy("doc_id")
    deduped_labels_df = labels_by_doc.agg(
        F.min("quality").cast("long").alias("quality")
    )
    texts_df = docs.select("doc_id", "text")
    features_df = add_text_columns(
        texts_df, featurize, "values array<double>", keep_text=False
    )
    exploded_df = features_df.join(deduped_labels_df, "doc_id").select(
        "*", posexplode("values")
    )
    product_sums = array(*(F.sum(col("col") * col("values")[j]) for j in range(dim)))
    moments = np.zeros((2, dim, dim))
    for label, i, sums in (
        exploded_df.groupBy("quality", "pos").agg(product_sums).collect()
    ):
        moments[label, i] = sums
    return Discriminant.from_moments(moments, pooling, ridge)


def score_quality(
    docs: DataFrame, model: Discriminant, output_col: str = "score"
) -> DataFrame:
    """Add ``output_col`` with the probability of good quality, without a shuffle.

    The score depends only on the full text. A null text is scored as an empty string.
    """
    return add_text_columns(
        docs,
        lambda texts: [pa.array(model.score(extract_text_features(texts)))],
        f"`{output_col}` double",
    )


def _mean_and_scatter(moments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    mean = moments[0, 1:] / max(moments[0, 0], 1)
    return mean, moments[1:, 1:] - moments[0, 0] * np.outer(mean, mean)
