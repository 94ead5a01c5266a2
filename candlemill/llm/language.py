"""Language identification with a small byte-level convolutional network.

Filters of several widths are convolved over a window of UTF-8 bytes, followed by max pooling, ReLU
and a softmax over the languages (after Kim, 2014). Each text is split into fixed-size windows, and
its probabilities are the mean of the window probabilities, weighted by byte count.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_distinct,
    desc,
    greatest,
    isnotnull,
    length,
    lit,
    pmod,
    shiftrightunsigned,
    substring,
    xxhash64,
)

from candlemill.llm.batches import (
    Texts,
    add_text_columns,
    parent_indices,
    concat_ranges,
    sanitized_text,
)
from candlemill.llm.learning import optimize_adam, softmax, scatter_add

UNDETERMINED = "und"
WINDOW_SIZE = 64

_FILTER_WIDTHS = (2, 3, 5)
_NUM_FILTERS = 16
_PAD_ID = 256
_BATCH_SIZE = 128
_OVERSAMPLE_MARGIN = 32


@dataclass(frozen=True)
class ByteCNN:
    """A byte-level CNN language classifier.

    ``filters[k][offset, byte]`` holds a byte's contribution to each filter of the k-th width.
    """

    languages: list[str]
    filters: list[np.ndarray]
    output: np.ndarray
    bias: np.ndarray

    def responses(self, windows: np.ndarray) -> list[np.ndarray]:
        """Return one feature map per filter width, indexed by position, window and filter."""
        feature_maps = []
        for kernel in self.filters:
            feature_maps.append(kernel[0].take(windows[:WINDOW_SIZE], axis=0))
            for offset in range(1, len(kernel)):
                feature_maps[-1] += kernel[offset].take(
                    windows[offset : offset + WINDOW_SIZE], axis=0
                )
        return feature_maps

    def classify(self, feature_maps: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Return the max-pooled activations and language probabilities of each window."""
        pooled = np.maximum(
            np.hstack([feature_map.max(axis=0) for feature_map in feature_maps]), 0
        )
        return pooled, softmax(np.einsum("wf,fl->wl", pooled, self.output) + self.bias)

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return the mean cross-entropy gradients for the filters, output weights and bias."""
        feature_maps = self.responses(windows)
        pooled, error = self.classify(feature_maps)
        window_idx = np.arange(len(labels))
        error[window_idx, labels] -= 1
        error /= len(labels)
        pooled_grads = np.hsplit(
            error @ self.output.T * (pooled > 0), len(feature_maps)
        )
        filter_grads = []
        for kernel, feature_map, grad in zip(self.filters, feature_maps, pooled_grads):
            # Max pooling passes the gradient only to the bytes at each filter's maximum.
            max_pos = feature_map.argmax(axis=0)
            inputs = (
                windows[max_pos + offset, window_idx[:, None]]
                for offset in range(len(kernel))
            )
            filter_grads.append(
                np.array([scatter_add(byte, grad, _PAD_ID + 1) for byte in inputs])
            )
        return [*filter_grads, pooled.T @ error, error.sum(axis=0)]

    def probabilities(self, texts: Texts) -> np.ndarray:
        """Return a row of probabilities per text, using all its bytes. Empty texts get zeros."""
        window_counts = -(-texts.lengths // WINDOW_SIZE)
        text_idx = parent_indices(window_counts)
        starts = texts.bounds[text_idx] + WINDOW_SIZE * concat_ranges(
            np.zeros_like(window_counts), window_counts
        )
        remaining = texts.bounds[text_idx + 1] - starts
        window_probs = np.zeros((len(text_idx), len(self.languages)))
        for i in range(0, len(text_idx), _BATCH_SIZE):
            batch = slice(i, i + _BATCH_SIZE)
            windows = _build_windows(texts, starts[batch], remaining[batch])
            _, window_probs[batch] = self.classify(self.responses(windows))
        weights = np.minimum(remaining, WINDOW_SIZE) / texts.lengths[text_idx]
        return scatter_add(
            text_idx[:, None], window_probs * weights[:, None], len(texts)
        )


def fit_language_classifier(
    labelled_df: DataFrame,
    rows_per_language: int = 1000,
    max_rows: int = 50_000,
    steps: int = 400,
    seed: int = 0,
    excerpt_chars: int = 256,
) -> ByteCNN:
    """Train the classifier on a bounded sample of ``(text, lang)`` rows.

    The sample is deduplicated and balanced across languages, with up to ``rows_per_language`` texts
    per language and ``max_rows`` in total. Rows and their excerpts of up to ``excerpt_chars``
    characters are selected by text hash, so the model doesn't depend on the partitioning. Rows with
    a null language or no letters are ignored; if no rows remain, the model predicts
    ``UNDETERMINED`` for every text.
    """
    sample = _sample_training_data(
        labelled_df, rows_per_language, max_rows, excerpt_chars, seed
    )
    languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    rng = np.random.default_rng(seed)
    texts = Texts(sample["text"])

    def init_weights(*shape: int) -> np.ndarray:
        return rng.normal(0, 0.1, shape).astype(np.float32)

    filters = [
        init_weights(width, _PAD_ID + 1, _NUM_FILTERS) for width in _FILTER_WIDTHS
    ]
    output = init_weights(len(_FILTER_WIDTHS) * _NUM_FILTERS, len(languages))
    bias = init_weights(len(languages))
    model = ByteCNN(languages.tolist(), filters, output, bias)

    def compute_gradients() -> list[np.ndarray]:
        # Randomize the window lengths so that training covers the padding seen with short texts.
        rows = rng.integers(len(texts), size=_BATCH_SIZE)
        lengths = np.minimum(
            rng.integers(4, WINDOW_SIZE + 16, _BATCH_SIZE), texts.lengths[rows]
        )
        starts = texts.bounds[rows] + rng.integers(texts.lengths[rows] - lengths + 1)
        return model.gradients(_build_windows(texts, starts, lengths), labels[rows])

    optimize_adam(
        [*filters, output, bias],
        compute_gradients,
        steps if len(languages) > 1 else 0,
        rate=0.03,
    )
    return model


def identify_languages(docs: DataFrame, model: ByteCNN) -> DataFrame:
    """Add ``lang_pred`` and its probability ``score``, using the full text and no shuffle.

    Null texts and texts without letters get ``UNDETERMINED`` and a score of zero. Ties resolve to
    the language that sorts first.
    """
    languages = pa.array([UNDETERMINED, *model.languages])

    def predict(texts: Texts, has_letter: pa.Array) -> list[pa.Array]:
        probs = np.zeros((len(texts), len(languages)))
        if model.languages:
            probs[:, 1:] = model.probabilities(texts) * np.array(has_letter)[:, None]
        return [
            languages.take(probs.argmax(axis=1)),
            pa.array(probs.max(axis=1).clip(0, 1)),
        ]

    flagged_df = docs.withColumn("_lettered", _has_letter())
    schema = "lang_pred string, score double"
    return add_text_columns(flagged_df, predict, schema, using=["_lettered"]).drop(
        "_lettered"
    )


def _has_letter() -> Column:
    return sanitized_text().rlike(r"\p{L}")


def _build_windows(texts: Texts, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return a padded column of bytes per window, with lookahead for the widest filter."""
    offsets = np.arange(WINDOW_SIZE + max(_FILTER_WIDTHS) - 1)[:, None]
    data = texts.data.take(starts + offsets, mode="clip").astype(np.intp)
    return np.where(offsets < lengths, data, _PAD_ID)


def _sample_training_data(
    labelled_df: DataFrame,
    rows_per_language: int,
    max_rows: int,
    excerpt_chars: int,
    seed: int,
) -> pa.Table:
    valid_df = labelled_df.select(
        col("lang").cast("string"), sanitized_text().alias("text")
    )
    valid_df = valid_df.filter(isnotnull("lang"))
    hashed_df = valid_df.withColumn(
        "lot", shiftrightunsigned(xxhash64(lit(seed), "text"), 1)
    )
    # Downsample large languages during the scan to about twice the target size, plus a margin so
    # that sampling variance doesn't leave a small sample short.
    counts_df = (
        hashed_df.filter(_has_letter())
        .groupBy("lang")
        .agg(count_distinct("lot").alias("count"))
    )
    top_languages_df = broadcast(counts_df.orderBy(desc("count")).limit(max_rows))
    oversample_size = 2 * rows_per_language + _OVERSAMPLE_MARGIN
    is_sampled = col("lot") / 2.0**63 * coalesce("count", lit(0)) <= oversample_size
    max_offset = greatest(length("text") - excerpt_chars, lit(0))
    excerpt = substring(
        "text", pmod("lot", max_offset + 1).cast("int") + 1, excerpt_chars
    )
    row_number = F.row_number().over(Window.partitionBy("lang").orderBy("lot", "text"))
    return (
        hashed_df.join(top_languages_df, "lang", "left")
        .filter(is_sampled & _has_letter())
        .select("lang", "lot", excerpt.alias("text"))
        .distinct()
        .withColumn("place", row_number)
        .filter(col("place") <= rows_per_language)
        .orderBy("place", "lang")
        .limit(max_rows)
        .toArrow()
    )
