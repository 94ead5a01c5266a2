"""Tests for CRF- and regex-based PII detection. All names and numbers are synthetic."""

import random
from itertools import product

import numpy as np
import pytest

from candlemill.llm.crf import PackedSequences
from candlemill.llm.pii import find_pii, fit_tagger, mask_pii
from candlemill.llm.pii_examples import LABELLED_SCHEMA, generate_examples
from candlemill.llm.queries import fit_default_tagger
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_column_by_doc_id,
    make_documents_df,
    generate_text,
)


@pytest.fixture(scope="module")
def tagger(spark):
    return fit_default_tagger(spark)


def test_viterbi_and_forward_backward_match_brute_force():
    rng = np.random.default_rng(0)
    lengths = np.array([3, 1, 5, 2, 5])
    emissions = rng.normal(size=(lengths.sum(), 3))
    transitions = rng.normal(size=(3, 3))
    best_labels = []
    marginals = []
    transition_counts = np.zeros((3, 3))
    for seq_emissions in np.split(emissions, lengths.cumsum()[:-1]):
        paths = np.array(list(product(range(3), repeat=len(seq_emissions))))
        scores = seq_emissions[range(len(seq_emissions)), paths].sum(1) + transitions[
            paths[:, :-1],
            paths[:, 1:],
        ].sum(1)
        path_probs = np.exp(scores) / np.exp(scores).sum()
        best_labels += paths[scores.argmax()].tolist()
        marginals += [np.bincount(labels, path_probs) for labels in paths.T]
        np.add.at(transition_counts, (paths[:, :-1], paths[:, 1:]), path_probs[:, None])
    assert (
        PackedSequences(lengths).viterbi(emissions, transitions).tolist() == best_labels
    )
    for actual, expected in zip(
        PackedSequences(lengths).marginals(emissions, transitions),
        (marginals, transition_counts),
    ):
        np.testing.assert_allclose(actual, expected)


def test_base_spans_match_reference_patterns(spark, tagger):
    parts = [
        *"a.@+- (é😀",
        "b@c.de",
        "1.2.3",
        "256",
        "0001",
        "4111 1111 1111 1111",
        "+1 555 010 0199",
    ]
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(parts, k=12)) for _ in range(1_000)),
    ]
    texts.append(f"{generate_text(50_000, 1)} 10.0.0.1")
    spans_by_doc = collect_column_by_doc_id(
        find_pii(make_documents_df(spark, texts), tagger), "spans"
    )
    base_spans = [
        [tuple(span.values())[:3] for span in spans if span["base"]]
        for spans in spans_by_doc
    ]
    assert base_spans == [
        brute_force.find_pattern_spans(text, brute_force.PII_PATTERNS) for text in texts
    ]
    assert not any(spans_by_doc[: len(EDGE_CASE_TEXTS)])


def test_detects_held_out_spans_with_high_recall_and_precision(spark, tagger):
    held_out_df = generate_examples(spark, seed=1).withColumnRenamed("spans", "truth")
    rows = list(enumerate(find_pii(held_out_df, tagger).collect()))
    predicted, expected = (
        {(n, *span[:3]) for n, row in rows for span in row[column]}
        for column in ("spans", "truth")
    )
    assert len(predicted & expected) > 0.97 * len(expected)
    assert len(predicted & expected) > 0.95 * len(predicted)


def test_crf_masks_pii_missed_by_patterns_and_preserves_other_numbers(spark, tagger):
    expected_by_text = {
        "Ask Dr. Zoë Example, or call (555) 010-0199.": "Ask Dr. [NAME], or call [PHONE].",
        "é 4111111111111112 and jo@example.com": "é [CARD] and [EMAIL]",
        "write to jo at example dot com today": "write to [EMAIL] today",
        "or (555) 010-0199 " * 3_000: "or [PHONE] " * 3_000,
    }
    clean_texts = [
        "On 2024-01-02 at 10:30, 1,200,000 people ran version 1.2.3",
        generate_text(5_000, 1),
        "x" * 10**6 + "@",
    ]
    actual = collect_column_by_doc_id(
        mask_pii(make_documents_df(spark, [*expected_by_text, *clean_texts]), tagger),
        "text",
    )
    assert actual == [*expected_by_text.values(), *clean_texts]


@pytest.mark.parametrize(
    "rows", [[], [(None, None), ("a b", [None, (None, 0, 1), ("name", 1, None)])]]
)
def test_falls_back_to_patterns_without_valid_labels(spark, rows):
    untrained_tagger = fit_tagger(spark.createDataFrame(rows, LABELLED_SCHEMA))
    docs_df = make_documents_df(
        spark, ["Dr. Example 10.0.0.1"] * 2 + [None], doc_id=[None] * 3
    )
    assert sorted(
        collect_column_by_doc_id(mask_pii(docs_df, untrained_tagger), "text")
    ) == ["", *["Dr. Example [IP]"] * 2]
