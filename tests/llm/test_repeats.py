"""Tests that prefix doubling over sampled suffixes finds exactly the repeated byte windows."""

import random

import pytest

import corpus_pipeline
from candlemill.llm import repeats
from candlemill.llm.repeats import find_repeats, remove_repeats
from candlemill.llm.workspace import Workspace
from tests.compare import assert_rows
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_column_by_doc_id,
    make_documents_df,
    generate_text,
)


def generate_texts_with_repeats(length: int, rng: random.Random) -> list[str]:
    """Generate texts from shared passages and periodic runs with lengths around the threshold."""
    passages = [
        generate_text(length, 1),
        "".join(rng.choices("ab", k=4 * length)),
        "é漢" * length,
    ]

    def generate_segment() -> str:
        size = rng.choice([length - 1, length, length + 1, rng.randint(1, 3 * length)])
        periodic = (
            generate_text(2, rng.randrange(10**6))[: rng.randint(1, 9)] * size
        )[:size]
        start = rng.choice([0, rng.randrange(length)])
        shared = rng.choice(passages)[start : start + size]
        return rng.choice(
            [shared, shared, periodic, generate_text(size // 6, rng.randrange(10**6))]
        )

    return [
        "".join(generate_segment() for _ in range(rng.randint(1, 4))) for _ in range(60)
    ]


def assert_matches_brute_force(spark, texts: list[str], length: int) -> None:
    spans_by_doc = collect_column_by_doc_id(
        find_repeats(make_documents_df(spark, texts), length), "repeats"
    )
    actual = [[tuple(span.values()) for span in spans] for spans in spans_by_doc]
    assert actual == brute_force.find_repeated_spans(texts, length)


def spy_on_row_counts(monkeypatch, target: object, name: str) -> list[int]:
    """Patch a function and return a list that records the row count of each DataFrame it returns."""
    row_counts, original = [], getattr(target, name)

    def spy(*args):
        df = original(*args)
        row_counts.append(df.count())
        return df

    monkeypatch.setattr(target, name, spy)
    return row_counts


@pytest.mark.parametrize("length", [16, 61, 400])
def test_repeated_spans_match_brute_force(spark, length):
    rng = random.Random(length)
    texts = [
        *generate_texts_with_repeats(length, rng),
        *EDGE_CASE_TEXTS,
        "z" * 20_000,
        generate_text(30_000, 2) + generate_text(200, 2),
    ]
    for seed, size in enumerate(range(length - 30, length + 3), start=100):
        shared = generate_text(length, seed)[: max(size, 1)]
        texts += [
            f"{generate_text(seed, -seed)}<{shared}>",
            f"[{shared}]{generate_text(9, seed * seed)}",
        ]
    texts += [
        generate_text(length, 7)[: length - 1],
        generate_text(length, 7)[length - 1 : length + 5],
        generate_text(length, 7),
    ]
    spans_by_doc = collect_column_by_doc_id(
        find_repeats(make_documents_df(spark, texts), length), "repeats"
    )
    assert [
        [tuple(span.values()) for span in spans] for spans in spans_by_doc
    ] == brute_force.find_repeated_spans(texts, length)


def test_does_not_materialize_a_row_per_unique_fingerprint_or_window(
    spark, monkeypatch
):
    stored_row_counts = spy_on_row_counts(monkeypatch, Workspace, "store")
    unique_window_row_counts = spy_on_row_counts(monkeypatch, repeats, "_lone_windows")
    texts = [
        f"{generate_text(3_000, n)}<{generate_text(80, 100 + n // 2)}>{generate_text(60, 200 + n)}"
        for n in range(20)
    ]
    assert_matches_brute_force(spark, texts, 400)
    assert max(stored_row_counts) < 1_000
    assert 0 < max(unique_window_row_counts) < 1_000


def test_spans_are_byte_exact_for_passage_repeated_in_many_contexts(spark):
    rng = random.Random(1)
    passage = generate_text(100, 1)[:380]
    contexts = ("".join(rng.choices("abc", k=30)) for _ in range(3_000))
    assert_matches_brute_force(
        spark,
        [prefix + passage + suffix for prefix, suffix in zip(contexts, contexts)],
        400,
    )


def test_matches_brute_force_with_tag_collisions_and_hash_joins_disabled(
    spark, monkeypatch
):
    monkeypatch.setattr(repeats, "_tag", lambda tag=repeats._tag: tag() % 2)
    monkeypatch.setattr(repeats, "_MOST_HASHED_ROWS", 0)
    assert_matches_brute_force(
        spark,
        [*generate_texts_with_repeats(61, random.Random(2)), *EDGE_CASE_TEXTS],
        61,
    )


def test_remove_repeats_returns_valid_utf8_with_null_and_duplicate_ids(spark):
    shared = generate_text(100, 1)
    duplicate = generate_text(100, 2)
    texts = [
        f"one {shared}é!",
        f"two,{shared}è?",
        duplicate,
        duplicate,
        generate_text(100, 3),
        None,
    ]
    docs_df = make_documents_df(spark, texts, doc_id=[None, None, 5, 5, 5, 6])
    expected = [
        (None, "one !"),
        (None, "two,?"),
        (5, ""),
        (5, ""),
        (5, texts[4]),
        (6, ""),
    ]
    assert_rows(remove_repeats(docs_df).select("doc_id", "text"), expected)


def test_pipeline_removes_repeats_of_at_least_51_words_or_400_bytes(spark):
    letters = "\n".join(random.Random(1).choices("abcdefgh", k=51))
    long_passages = [generate_text(51, 1), letters, "é" * 200]
    short_passages = [
        generate_text(50, 2),
        generate_text(100, 3).replace(" ", "-")[:399],
    ]
    assert [len(passage.encode()) for passage in long_passages] == [323, 101, 400]
    texts = [
        template.format(passage)
        for passage in long_passages + short_passages
        for template in ("a <{}> b", "c [{}] d")
    ]
    deduplicated_df = corpus_pipeline.cut_repeats(
        spark, make_documents_df(spark, [*texts, generate_text(51, 4), None]), ""
    )
    assert collect_column_by_doc_id(deduplicated_df, "text") == [
        *["a <> b", "c [] d"] * 3,
        *texts[6:],
        generate_text(51, 4),
        None,
    ]
