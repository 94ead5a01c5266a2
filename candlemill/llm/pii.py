"""PII detection and masking with regular expressions and a conditional random field (CRF).

The patterns find unambiguous matches. The CRF labels every token of every line from the shapes of
the surrounding tokens, and catches what the patterns miss: national phone numbers, mistyped card
numbers, spelled-out email addresses, ID numbers, and names following a title.
"""

import re
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, isnotnull, xxhash64

from candlemill.llm.batches import (
    Texts,
    add_text_columns,
    lengths_to_offsets,
    sanitized_text,
)
from candlemill.llm.crf import PackedSequences
from candlemill.llm.expressions import SPANS_TYPE
from candlemill.llm.learning import optimize_adam, scatter_add
from candlemill.llm.word_shapes import Tokens

_CONTEXT_OFFSETS = (-2, -1, 0, 1, 2)
_TOKENS_PER_CHUNK = 1024
_SPAN_TYPE = pa.struct(
    {"kind": pa.string(), "start": pa.int64(), "end": pa.int64(), "base": pa.bool_()}
)


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    base: bool


def _extract_digits(text: str) -> list[int]:
    return [int(char) for char in text if char.isdigit()]


def _is_ip_address(text: str) -> bool:
    octets = (octet.lstrip("0") for octet in text.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card_number(text: str) -> bool:
    digits = _extract_digits(text)
    luhn_sum = sum(digits[-1::-2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
    )
    return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0


# The regex and match validator for each kind of PII. The optional domain and the lookbehind keep
# a search from restarting inside a long run of characters, which would take quadratic time.
PATTERNS = {
    "email": (
        r"[A-Za-z0-9._%+-]+(?:@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?",
        lambda text: "@" in text,
    ),
    "ip": (r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", _is_ip_address),
    "card": (r"[0-9](?:[ -]?[0-9])++", _is_card_number),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 10 <= len(_extract_digits(text)) <= 15,
    ),
}


@dataclass(frozen=True)
class Tagger:
    """A trained CRF with BIO labels: 0 is outside, 2k + 1 begins kind k and 2k + 2 continues it.

    ``weights[position, feature, label]`` scores a feature of the token at that context position.
    Feature 0 represents a line boundary.
    """

    kinds: list[str]
    features: dict[str, int]
    weights: np.ndarray
    transitions: np.ndarray

    def feature_numbers(self, tokens: Tokens) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of token type ids and feature ids, skipping unknown features."""
        pairs = (
            (type_id, name)
            for type_id, names in enumerate(tokens.features)
            for name in names
        )
        id_pairs = [
            (type_id, self.features[name])
            for type_id, name in pairs
            if name in self.features
        ]
        return tuple(np.array([*id_pairs, (len(tokens.features), 0)]).T)

    def emissions(
        self, context: list[np.ndarray], type_ids: np.ndarray, feature_ids: np.ndarray
    ) -> np.ndarray:
        """Return emission scores per token and label, given the token types in ``context``."""
        tables = (
            scatter_add(type_ids[:, None], weights[feature_ids], type_ids[-1] + 1)
            for weights in self.weights
        )
        return sum(
            table.astype(np.float32).take(idx, axis=0)
            for table, idx in zip(tables, context)
        )

    def spans(self, texts: Texts) -> Iterator[tuple[int, Span]]:
        """Yield ``(text index, span)`` pairs in order, using Viterbi decoding."""
        tokens = Tokens.of(texts)
        scores = self.emissions(
            [*map(tokens.types_at, _CONTEXT_OFFSETS)], *self.feature_numbers(tokens)
        )
        sequences = PackedSequences(_split_long_lines(tokens.line_lengths, scores))
        labels = sequences.viterbi(scores, self.transitions.astype(np.float32))

        is_continuation = np.zeros(len(labels) + 1, bool)
        is_continuation[1:-1] = labels[1:] == (labels[:-1] + 1) // 2 * 2
        is_continuation[lengths_to_offsets(tokens.line_lengths)] = False
        is_start, is_end = (
            (labels > 0) & ~mask for mask in (is_continuation[:-1], is_continuation[1:])
        )
        text_idx = np.searchsorted(texts.bounds, tokens.starts[is_start], "right") - 1
        starts, ends, text_offsets = _to_code_point_offsets(
            texts, tokens.starts[is_start], tokens.ends[is_end]
        )
        for i, label, start, end in zip(text_idx, labels[is_start], starts, ends):
            kind = self.kinds[(label - 1) // 2]
            yield i, Span(
                kind, int(start - text_offsets[i]), int(end - text_offsets[i]), False
            )


def fit_tagger(
    labelled_df: DataFrame,
    max_rows: int = 5000,
    steps: int = 100,
    l2_penalty: float = 0.3,
) -> Tagger:
    """Train the CRF by maximum likelihood on a small table of short ``text`` values and ``spans``.

    A span has a ``kind``, and a ``start`` and exclusive ``end`` in code points. Up to ``max_rows``
    rows are sampled by hash. Null or incomplete spans are ignored; with no valid spans, the tagger
    detects nothing. ``l2_penalty`` is the L2 regularization strength.
    """
    valid_spans = F.filter(
        "spans", lambda span: isnotnull(span.kind) & (span.start < span.end)
    )
    training_df = labelled_df.select(
        sanitized_text().alias("text"), coalesce(valid_spans, array()).alias("spans")
    )
    sample = training_df.orderBy(xxhash64("text", "spans")).limit(max_rows).toArrow()
    texts = Texts(sample["text"])
    spans_by_text = sample["spans"].to_pylist()
    tokens = Tokens.of(texts)
    kinds = sorted({span["kind"] for spans in spans_by_text for span in spans})
    feature_names = sorted({name for names in tokens.features for name in names})
    num_labels = 2 * len(kinds) + 1
    weights = np.zeros((len(_CONTEXT_OFFSETS), len(feature_names) + 1, num_labels))
    transitions = np.zeros((num_labels, num_labels))
    tagger = Tagger(
        kinds,
        {name: i for i, name in enumerate(feature_names, 1)},
        weights,
        transitions,
    )

    sequences = PackedSequences(tokens.line_lengths)
    context = [*map(tokens.types_at, _CONTEXT_OFFSETS)]
    type_ids, feature_ids = tagger.feature_numbers(tokens)
    labels = _encode_labels(texts, tokens, spans_by_text, kinds)
    observed = np.zeros_like(transitions)
    non_initial_idx = np.setdiff1d(
        np.arange(len(labels)), lengths_to_offsets(tokens.line_lengths)
    )
    np.add.at(observed, (labels[non_initial_idx - 1], labels[non_initial_idx]), 1)

    def compute_gradients() -> list[np.ndarray]:
        scores = tagger.emissions(context, type_ids, feature_ids).astype(float)
        error, expected = sequences.marginals(scores, transitions)
        error[np.arange(len(labels)), labels] -= 1
        type_grads = (
            scatter_add(idx[:, None], error, type_ids[-1] + 1) for idx in context
        )
        feature_grads = [
            scatter_add(feature_ids[:, None], grad[type_ids], len(feature_names) + 1)
            for grad in type_grads
        ]
        return [
            np.array(feature_grads) + l2_penalty * weights,
            expected - observed + l2_penalty * transitions,
        ]

    optimize_adam(
        [weights, transitions], compute_gradients, steps if kinds else 0, rate=0.3
    )
    return tagger


def find_pii(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Add a ``spans`` column of detected PII, using the full text and no shuffle.

    A span has a ``kind``, ``start`` and exclusive ``end`` in code points, and ``base``, which is
    true for a ``PATTERNS`` match. Tagger spans are included unless a pattern match contains them.
    Spans are sorted by start, then by kind in ``PATTERNS`` order, with other kinds last. A null or
    empty text has no spans.
    """

    def find_spans(texts: Texts) -> list[pa.Array]:
        return [pa.array(_find_all_spans(texts, tagger), pa.list_(_SPAN_TYPE))]

    return add_text_columns(docs, find_spans, f"spans {SPANS_TYPE}")


def mask_pii(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Replace each ``find_pii`` span in ``text`` with a placeholder for its kind, e.g. ``[EMAIL]``.

    Overlapping spans are merged and take the kind of the first. Null texts become empty strings;
    no rows are dropped.
    """

    def mask_texts(texts: Texts) -> list[pa.Array]:
        indexed_spans = enumerate(_find_all_spans(texts, tagger))
        return [
            pa.array(
                [_mask_spans(texts[i].decode(), spans) for i, spans in indexed_spans],
                pa.string(),
            )
        ]

    return add_text_columns(docs, mask_texts, "text string")


def _split_long_lines(lengths: np.ndarray, scores: np.ndarray) -> np.ndarray:
    """Split long lines into chunks and return the chunk lengths.

    Each block of ``_TOKENS_PER_CHUNK`` tokens is split at the token most clearly outside a span.
    The chunks can then be decoded as a batch instead of one token at a time.
    """
    boundaries = [lengths_to_offsets(lengths)]
    is_long = lengths > _TOKENS_PER_CHUNK
    for start, num_blocks in zip(
        boundaries[0][:-1][is_long], lengths[is_long] // _TOKENS_PER_CHUNK
    ):
        line_scores = scores[start : start + num_blocks * _TOKENS_PER_CHUNK]
        margins = (
            line_scores[:, 0] - line_scores[:, 1:].max(axis=1, initial=-np.inf)
        ).reshape(num_blocks, -1)
        boundaries.append(
            start + np.arange(num_blocks) * _TOKENS_PER_CHUNK + margins.argmax(axis=1)
        )
    return np.diff(np.unique(np.concatenate(boundaries)))


def _find_all_spans(texts: Texts, tagger: Tagger) -> list[list[Span]]:
    spans_by_text: list[list[Span]] = [[] for _ in range(len(texts))]
    # Every pattern requires a digit or "@", so skip the regex search for texts with neither.
    candidate_positions = np.flatnonzero(
        (texts.data - np.uint8(48) < 10) | (texts.data == ord("@"))
    )
    for i in np.flatnonzero(texts.count(candidate_positions)):
        spans_by_text[i] += _find_pattern_spans(texts[i].decode())
    for i, span in tagger.spans(texts):
        spans_by_text[i].append(span)
    return [
        sorted(_drop_contained_spans(spans), key=_span_sort_key)
        for spans in spans_by_text
    ]


def _span_sort_key(span: Span) -> tuple[int, int]:
    return span.start, [*PATTERNS, span.kind].index(span.kind)


def _find_pattern_spans(text: str) -> Iterator[Span]:
    for kind, (pattern, is_valid) in PATTERNS.items():
        matches = re.finditer(pattern, text)
        yield from (
            Span(kind, *match.span(), True) for match in matches if is_valid(match[0])
        )


def _drop_contained_spans(spans: list[Span]) -> list[Span]:
    """Drop tagger spans that are fully contained in a pattern match."""
    spans = sorted(spans, key=lambda span: (span.start, not span.base))
    max_ends = accumulate((span.end if span.base else 0 for span in spans), max)
    return [
        span
        for span, max_end in zip(spans, max_ends)
        if span.base or span.end > max_end
    ]


def _mask_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join(parts) + text[cursor:]


def _to_code_point_offsets(
    texts: Texts, starts: np.ndarray, ends: np.ndarray
) -> list[np.ndarray]:
    """Convert the given byte offsets and the text bounds to code point offsets within the batch."""
    continuation_bytes = np.flatnonzero(texts.data & 0xC0 == 0x80)
    return [
        offsets - np.searchsorted(continuation_bytes, offsets)
        for offsets in (starts, ends, texts.bounds)
    ]


def _encode_labels(
    texts: Texts, tokens: Tokens, spans_by_text: list[list], kinds: list[str]
) -> np.ndarray:
    starts, ends, text_offsets = _to_code_point_offsets(
        texts, tokens.starts, tokens.ends
    )
    labels = np.zeros(len(starts), np.int64)
    for text_start, text_end, spans in zip(
        text_offsets, text_offsets[1:], spans_by_text
    ):
        for span in spans:
            first_token = bisect_right(ends, text_start + max(span["start"], 0))
            span_labels = labels[
                first_token : bisect_right(
                    starts, min(text_start + span["end"], text_end) - 1
                )
            ]
            span_labels[:] = 2 * kinds.index(span["kind"]) + 2
            span_labels[:1] -= 1
    return labels
