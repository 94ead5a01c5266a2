"""Tests for secret detection by regex patterns and randomness tests. All credentials are synthetic."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import col

from candlemill.llm.randomness import ALPHABETS, detect_encoding, randomness_p_value
from candlemill.llm.secret_scan import find_secrets
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_column_by_doc_id,
    make_documents_df,
    generate_text,
)

NON_RANDOM_STRINGS = [
    "internationalizationcommittee",
    "0123456789ABCDEF0123456789ABCDEF",
    "some_rather_long_variable_name_2",
    "/usr/local/share/applications/x11",
    "Ab1Ab1Ab1Ab1Ab1Ab1Ab1Ab1Ab1",
    "3141592653589793238462643383279",
    "-" * 80,
]


def keys(encoding: str, length: int, count: int) -> list[str]:
    rng = random.Random(length)
    return ["".join(rng.choices(ALPHABETS[encoding], k=length)) for _ in range(count)]


def test_base_spans_match_reference_patterns(spark):
    parts = [
        *" =:'\"é😀\n",
        "Token",
        "API_KEY=",
        "ſecret=",
        "passwd: ",
        "AKIA",
        "EXAMPLE7",
        "0badc0de",
    ]
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(parts + parts[-3:] * 3, k=14)) for _ in range(800)),
    ]
    texts.append(" é ".join(keys("hex", 16, 5_000)) + generate_text(50_000, 1))
    spans_by_doc = collect_column_by_doc_id(
        find_secrets(make_documents_df(spark, texts)), "spans"
    )
    base_spans = [
        [tuple(span.values())[:3] for span in spans if span["base"]]
        for spans in spans_by_doc
    ]
    assert base_spans == [
        brute_force.find_pattern_spans(text, brute_force.SECRET_PATTERNS)
        for text in texts
    ]
    assert {span[0] for spans in base_spans for span in spans} == set(
        brute_force.SECRET_PATTERNS
    )


def test_randomness_check_flags_random_keys_but_not_structured_strings(spark):
    secrets = [
        key
        for encoding in list(ALPHABETS)[1:]
        for length in (24, 40, 200)
        for key in keys(encoding, length, 20)
    ]
    texts = [f"é {token} x" for token in [*NON_RANDOM_STRINGS * 10, *secrets]]
    spans_by_doc = collect_column_by_doc_id(
        find_secrets(make_documents_df(spark, texts)), "spans"
    )
    non_random_spans = spans_by_doc[: -len(secrets)]
    secret_spans = spans_by_doc[-len(secrets) :]
    assert [span["kind"] for spans in non_random_spans for span in spans] == [
        "hex"
    ] * 10
    expected_spans = (
        [{"kind": "random", "start": 2, "end": 2 + len(key), "base": False}]
        for key in secrets
    )
    assert (
        np.mean(
            [
                actual == expected
                for actual, expected in zip(secret_spans, expected_spans)
            ]
        )
        > 0.95
    )


@pytest.mark.parametrize(("encoding", "length"), [("base16", 40), ("base64", 300)])
def test_p_values_of_random_strings_are_approximately_uniform(spark, encoding, length):
    tokens_df = make_documents_df(spark, keys(encoding, length, 600))
    token_col = col("text")
    p_values = collect_column_by_doc_id(
        tokens_df.withColumn(
            "p", randomness_p_value(token_col, detect_encoding(token_col))
        ),
        "p",
    )
    assert np.quantile(p_values, [0.1, 0.5, 0.9]) == pytest.approx(
        [0.1, 0.5, 0.9], abs=0.08
    )


def test_detects_very_long_key_in_duplicate_rows_with_null_ids(spark):
    docs_df = make_documents_df(
        spark, keys("base64url", 300_000, 1) * 2, doc_id=[None] * 2
    )
    assert [
        [span["end"] for span in spans]
        for spans in collect_column_by_doc_id(find_secrets(docs_df), "spans")
    ] == [[300_000]] * 2


def test_detects_short_keys_and_keys_in_mixed_alphabet_paths(spark):
    # The keys and URLs are synthetic.
    cases = [
        ("é example.com/web_hooks/{} x", keys("base62", 32, 40)),
        (
            "é example.com/some_rather_long_name_{}/and/a/rather/long/path",
            keys("base62", 24, 40),
        ),
        ("é /keys/old_{} x", keys("base64", 60, 40)),
        ("é {} x", keys("base16", 16, 40)),
        ("é {} x", keys("base32", 19, 40)),
    ]
    text_key_pairs = [
        (template.format(key), key)
        for template, case_keys in cases
        for key in case_keys
    ]
    texts = [
        *(text for text, _ in text_key_pairs),
        "/usr/local/share/applications/some_rather_long_name",
    ]
    *spans_by_doc, clean_path_spans = collect_column_by_doc_id(
        find_secrets(make_documents_df(spark, texts)), "spans"
    )
    match_counts = [
        sum(key in text[span["start"] : span["end"]] for span in spans)
        for (text, key), spans in zip(text_key_pairs, spans_by_doc)
    ]
    assert (
        min(np.count_nonzero(np.reshape(match_counts, (5, 40)), axis=1).tolist()) >= 38
    )
    assert max(match_counts[:40]) == 1
    assert clean_path_spans == []
