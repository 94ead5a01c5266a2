"""Detect credentials with regex patterns and randomness tests, using only Spark SQL functions.

Every long run of characters from an encoding's alphabet is a candidate and is scored by the tests
in ``randomness``. The Benjamini-Hochberg procedure then rejects candidates that are significantly
non-random, and the rest are reported. The procedure runs over the whole corpus, stratified by
encoding and length bucket, because the power of the tests grows with length.
"""

import operator

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    arrays_zip,
    ceil,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    flatten,
    floor,
    get,
    greatest,
    inline,
    length,
    lit,
    log2,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from candlemill.llm.batches import sanitized_text
from candlemill.llm.expressions import SPANS_TYPE, let, running
from candlemill.llm.randomness import detect_encoding, randomness_p_value

# An assignment is reported if its value (group 2) has at least ``_MIN_VALUE_LENGTH`` characters.
PATTERNS = {
    "assign": r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)""",
    "access": "AKIA[A-Z0-9]{14,}",
    "hex": "[0-9a-f]{16,}",
}
KINDS = [*PATTERNS, "random"]

_MIN_VALUE_LENGTH = 12
_ENCODED_CHAR_PATTERN = "[A-Za-z0-9+/_-]"
_SINGLE_ALPHABETS = ["[A-Za-z0-9]", "[A-Za-z0-9+/]", "[A-Za-z0-9_-]"]
# P-values are rounded up into this many bins to bound the input size of Benjamini-Hochberg.
_P_VALUE_BINS = 10_000


def find_secrets(docs: DataFrame, min_length: int = 16, fdr: float = 0.01) -> DataFrame:
    """Add a ``spans`` column with the secrets in each text, sorted by start, then ``KINDS`` order.

    Each span has a ``kind``, ``start`` and exclusive ``end`` offsets in code points, and a ``base``
    flag that is true for ``PATTERNS`` matches. Spans of kind ``random`` are candidates of at least
    ``min_length`` characters that are not contained in another span. A run that fits one alphabet
    is tested whole; one that mixes alphabets, as a path may, is split into its maximal base62,
    base64 and base64url runs. ``fdr`` is the false discovery rate: the expected fraction of
    rejected candidates that are actually random. Null or empty text has no spans.
    """
    thresholds = _compute_rejection_thresholds(docs, min_length, fdr)

    def looks_random(token: Column) -> Column:
        return let(
            _score_candidate(token),
            lambda score: score.step > _stratum_threshold(thresholds, score.stratum),
        )

    def find_spans(text: Column) -> Column:
        matches = {
            kind: _find_matches(text, pattern) for kind, pattern in PATTERNS.items()
        }
        matches["assign"] = F.filter(matches["assign"], _has_long_value)
        candidates = _find_candidates(text, min_length)
        matches["random"] = F.filter(
            candidates, lambda candidate: looks_random(candidate.token)
        )
        return sort_array(
            concat(*(_to_sortable_spans(matches[kind], kind) for kind in KINDS))
        )

    spans = let(let(sanitized_text(), find_spans), _drop_contained_spans)
    output_spans = transform(
        spans, lambda span: struct(span.kind, span.start, span.end, span.base)
    )
    return docs.withColumn("spans", output_spans.cast(SPANS_TYPE))


def _find_matches(text: Column, pattern: str) -> Column:
    """Return the ``token`` and ``end`` offset of each non-overlapping match, left to right."""

    def add_end_offsets(tokens: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(tokens))
        deltas = zip_with(gaps, tokens, lambda gap, token: length(gap) + length(token))
        matches = arrays_zip(
            tokens.alias("token"), running(deltas, operator.add).alias("end")
        )
        return when(size(tokens) > 0, matches).otherwise(array())

    return let(regexp_extract_all(text, lit(pattern), 0), add_end_offsets)


def _long_run_pattern(alphabet: str, min_length: int) -> str:
    # The lookbehind avoids retrying the match at every position inside a run that is too short.
    return f"(?<!{alphabet}){alphabet}{{{min_length},}}"


def _find_candidates(text: Column, min_length: int) -> Column:
    """Return each candidate's ``token`` and ``end``. Candidates split from one run may overlap."""

    def split_run(run: Column) -> Column:
        def find_subruns(start: Column) -> Column:
            matches = (
                _find_matches(run.token, _long_run_pattern(alphabet, min_length))
                for alphabet in _SINGLE_ALPHABETS
            )
            return transform(
                concat(*matches),
                lambda match: match.withField("end", start + match.end),
            )

        is_single_alphabet = detect_encoding(run.token).isNotNull()
        return when(is_single_alphabet, array(run)).otherwise(
            let(run.end - length(run.token), find_subruns)
        )

    return flatten(
        transform(
            _find_matches(text, _long_run_pattern(_ENCODED_CHAR_PATTERN, min_length)),
            split_run,
        )
    )


def _has_long_value(match: Column) -> Column:
    return (
        length(regexp_extract(match.token, PATTERNS["assign"], 2)) >= _MIN_VALUE_LENGTH
    )


def _to_sortable_spans(matches: Column, kind: str) -> Column:
    """Convert matches of one kind to span structs whose field order defines the sort order."""

    def to_span(match: Column) -> Column:
        start = (match.end - length(match.token)).alias("start")
        metadata = {"rank": KINDS.index(kind), "kind": kind, "base": kind in PATTERNS}
        literals = (lit(value).alias(name) for name, value in metadata.items())
        return struct(
            start,
            *literals,
            (-match.end).alias("longest_first"),
            match.end.alias("end"),
        )

    return transform(matches, to_span)


def _drop_contained_spans(spans: Column) -> Column:
    """Drop ``random`` spans that are contained in another span."""
    previous_ends = array_prepend(transform(spans, lambda span: span.end), 0)
    return let(
        running(previous_ends, greatest),
        lambda max_ends: F.filter(
            spans, lambda span, i: span.base | (span.end > get(max_ends, i))
        ),
    )


def _score_candidate(token: Column) -> Column:
    """Return a struct of the candidate's ``stratum`` and p-value bin (``step``)."""

    def build_score(encoding: Column) -> Column:
        stratum = concat_ws(":", encoding, floor(log2(length(token))))
        p_value_bin = ceil(randomness_p_value(token, encoding) * _P_VALUE_BINS)
        return struct(stratum.alias("stratum"), p_value_bin.alias("step"))

    return let(detect_encoding(token), build_score)


def _compute_rejection_thresholds(
    docs: DataFrame, min_length: int, fdr: float
) -> dict[str, int]:
    """Collect the highest rejected p-value bin per stratum. There are at most about 200 strata."""
    tokens = docs.select(explode(_find_candidates(sanitized_text(), min_length).token))
    scores = tokens.select(inline(array(_score_candidate(col("col")))))
    counts = scores.groupBy("stratum", "step").count()
    window = Window.partitionBy("stratum")
    cdf = F.sum("count").over(window.orderBy("step")) / F.sum("count").over(window)
    rejected = counts.withColumn("bar", fdr * _P_VALUE_BINS * cdf).filter("step <= bar")
    return dict(rejected.groupBy("stratum").agg(F.max("step")).collect())


def _stratum_threshold(thresholds: dict[str, int], stratum: Column) -> Column:
    """Look up the threshold. Bin 1 is always rejected: rounding hides how small its values are."""
    cases = (
        when(stratum == name, max(threshold, 1))
        for name, threshold in thresholds.items()
    )
    return coalesce(*cases, lit(1))
