"""Rule-based quality filtering as a short-circuit cascade, using only Spark SQL functions.

A document is rejected by the first rule it fails, and later rules are skipped. The rules are
therefore profiled on a sample and ordered by rejections per second. The order affects only the
cost: a document is kept if it passes every rule.
"""

import time
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_remove,
    coalesce,
    col,
    concat_ws,
    count_if,
    explode,
    flatten,
    get,
    greatest,
    length,
    lit,
    octet_length,
    regexp_count,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from candlemill.llm.batches import sanitized_text
from candlemill.llm.expressions import let
from candlemill.session import cached

METRIC_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

# A rule takes the text and its ``METRIC_COLUMNS`` struct, and returns true if the document fails.
Rule = Callable[[Column, Column], Column]

_WHITESPACE_CHARS = r"\x20\x09-\x0D"
_MIN_SECONDS = 1e-4


def _count_matches(text: Column, pattern: str) -> Column:
    return regexp_count(text, lit(pattern)).cast("long")


BASE_RULES: dict[str, Rule] = {
    "few_words": lambda _, m: m.n_words < 50,
    "repeated_words": lambda _, m: 100 * m.n_repeat_words > 50 * m.n_words,
}
# Most thresholds are those published for the Gopher corpus (Rae et al., 2021, appendix A).
RULES: dict[str, Rule] = BASE_RULES | {
    "word_length": lambda _, m: ~m.word_chars.between(3 * m.n_words, 10 * m.n_words),
    "symbols": lambda _, m: 10 * m.n_symbols > m.n_words,
    "repeated_lines": lambda text, m: 10 * m.n_dup_lines > 3 * size(_lines(text)),
    "ellipses": lambda text, m: 10 * _count_matches(text, r"\.\.\.|…") > m.n_words,
    "exclamations": lambda text, m: 5 * _count_matches(text, "[!?]{2,}") > m.n_words,
    "capitals": lambda text, m: 2 * _count_matches(text, r"\p{Lu}{2,}") > m.n_words,
    "letterless_words": lambda text, m: (
        5
        * _count_matches(
            text,
            rf"(?<![^{_WHITESPACE_CHARS}])[^{_WHITESPACE_CHARS}\p{{L}}]++(?![^{_WHITESPACE_CHARS}])",
        )
        > m.n_words
    ),
}


@dataclass(frozen=True)
class RuleEstimate:
    """A rule's runtime on the sample and its rejection rate among rows that pass earlier rules."""

    name: str
    seconds: float
    rejects: float


def apply_rules(
    docs: DataFrame, rules: Mapping[str, Rule] = RULES, sample_rows: int = 1000
) -> DataFrame:
    """Add the ``METRIC_COLUMNS``, ``base_failed``, ``kept`` and ``rejected_by``, without a shuffle.

    Words are split on ASCII whitespace, and ``word_chars`` counts their code points.
    ``n_dup_lines`` counts non-blank lines that duplicate an earlier line, and ``n_repeat_words``
    counts words covered by a repeated trigram. ``base_failed`` is the result of ``BASE_RULES``,
    which always apply. ``rejected_by`` names the first failed rule, so it depends on the rule
    order, which is estimated on about ``sample_rows`` rows. Null or empty text has zero for every
    metric and is rejected.
    """
    rules = {**rules, **BASE_RULES}
    rule_order = [estimate.name for estimate in order_rules(docs, rules, sample_rows)]
    text = sanitized_text()
    metrics = col("_measures")
    first_failed = coalesce(
        *(when(rules[name](text, metrics), name) for name in rule_order)
    )
    too_short, too_repetitive = (rule(text, metrics) for rule in BASE_RULES.values())
    columns = {name: metrics[name] for name in METRIC_COLUMNS}
    columns |= {"base_failed": too_short | too_repetitive, "rejected_by": first_failed}
    evaluated_df = _with_metrics(docs).withColumns(columns).drop("_measures")
    return evaluated_df.withColumn("kept", col("rejected_by").isNull())


def order_rules(
    docs: DataFrame, rules: Mapping[str, Rule], sample_rows: int
) -> list[RuleEstimate]:
    """Order rules greedily by rejections per second on the sample rows that pass earlier rules."""
    fraction = min(1.0, sample_rows / max(docs.count(), 1))
    sampled_texts = (
        docs.select("text")
        .sample(fraction, seed=0)
        .withColumn("text", sanitized_text())
    )
    predicates = [rule(col("text"), col("_measures")) for rule in rules.values()]
    # Use one partition so timings reflect the rule's cost rather than task scheduling overhead.
    with cached(_with_metrics(sampled_texts).repartition(1)) as sample_df:
        outcomes = sample_df.groupBy(array(*predicates)).count().collect()
        baseline = min(
            _time_rule(sample_df, octet_length("text") > 0) for _ in range(2)
        )
        seconds = [
            max(_time_rule(sample_df, predicate) - baseline, _MIN_SECONDS)
            for predicate in predicates
        ]

    estimates, remaining = [], dict(enumerate(rules))
    while remaining:
        rejections = {
            i: sum(count for fails, count in outcomes if fails[i]) for i in remaining
        }
        best = max(remaining, key=lambda i: (rejections[i] / seconds[i], -seconds[i]))
        input_count = max(sum(count for _, count in outcomes), 1)
        estimates.append(
            RuleEstimate(
                remaining.pop(best), seconds[best], rejections[best] / input_count
            )
        )
        outcomes = [(fails, count) for fails, count in outcomes if not fails[best]]
    return estimates


def _time_rule(sample_df: DataFrame, predicate: Column) -> float:
    count_df = sample_df.select(count_if(predicate))
    start_time = time.perf_counter()
    count_df.collect()
    return time.perf_counter() - start_time


def _with_metrics(docs: DataFrame) -> DataFrame:
    """Add the ``_measures`` struct, using ``explode`` so later filters do not recompute it."""

    def build_metrics_struct(text: Column, words: Column) -> Column:
        values = [
            size(words),
            length(array_join(words, "")),
            octet_length(text) - octet_length(regexp_replace(text, "[#*$%&|<>]+", "")),
            let(_lines(text), lambda lines: size(lines) - size(array_distinct(lines))),
            _count_repeated_words(words),
        ]
        return struct(
            *(
                value.cast("long").alias(name)
                for name, value in zip(METRIC_COLUMNS, values)
            )
        )

    def compute_metrics(text: Column) -> Column:
        words = array_remove(split(text, f"[{_WHITESPACE_CHARS}]"), "")
        return let(words, lambda x: build_metrics_struct(text, x))

    return docs.withColumn(
        "_measures", explode(array(let(sanitized_text(), compute_metrics)))
    )


def _lines(text: Column) -> Column:
    return F.filter(
        split(text, "\n"), lambda line: line.rlike(f"[^{_WHITESPACE_CHARS}]")
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated trigrams, sorting to make duplicates adjacent."""

    def build_trigram(word: Column, index: Column) -> Column:
        trigram_text = concat_ws(
            " ", word, get(words, index + 1), get(words, index + 2)
        )
        return struct(trigram_text.alias("words"), index.alias("at"))

    def find_duplicates(trigrams: Column) -> Column:
        def is_duplicate(trigram: Column, index: Column) -> Column:
            prev_words, next_words = (
                get(trigrams, index + offset).words for offset in (-1, 1)
            )
            return (trigram.words == prev_words) | (trigram.words == next_words)

        return F.filter(trigrams, is_duplicate)

    start_words = F.slice(words, 1, greatest(size(words) - 2, lit(0)))
    duplicates = let(sort_array(transform(start_words, build_trigram)), find_duplicates)
    positions = flatten(
        transform(duplicates, lambda x: array(x.at, x.at + 1, x.at + 2))
    )
    return size(array_distinct(positions))
