"""Tests that passage sampling finds exactly the documents that share a word n-gram."""

import random

import pytest

from candlemill.llm import queries
from candlemill.llm.shared_passages import (
    document_hash,
    find_documents_sharing_passages,
)
from tests.compare import assert_rows
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df, generate_text, words


def generate_texts_with_shared_passages(width: int, rng: random.Random) -> list[str]:
    """Generate a few texts quoting one (often periodic) source at lengths around the threshold."""
    source_words = (
        words(rng.choice([1, 2, 7, 20, *[4 * width] * 4]), rng.randrange(10**9))
        * 4
        * width
    )

    def generate_document() -> str:
        size = rng.choice([width - 1, width, width + 1, rng.randint(1, 3 * width)])
        prefix, suffix = (
            words(rng.choice([0, 3, width]), rng.randrange(10**9)) for _ in range(2)
        )
        doc_words = [
            *prefix,
            *source_words[rng.choice([0, 0, 1, width]) :][:size],
            *suffix,
        ]
        return rng.choice([" ", "\n", " \t"]).join(doc_words * rng.randint(1, 2))

    return [generate_document() for _ in range(rng.randint(1, 4))]


@pytest.mark.parametrize("width", [8, 51])
def test_flagged_documents_match_brute_force(spark, width):
    rng = random.Random(width)
    texts = [
        text
        for _ in range(200)
        for text in generate_texts_with_shared_passages(width, rng)
    ] + EDGE_CASE_TEXTS
    endings = ["word", "Word", "word\0", "understands", "understandé", "overstands"]
    texts += [f"{generate_text(width - 1, 1)} {ending}" for ending in endings]

    docs_df = make_documents_df(spark, texts)
    doc_hashes_df = docs_df.select("doc_id", document_hash().alias("document"))
    flagged_df = find_documents_sharing_passages(docs_df, width).join(
        doc_hashes_df, "document"
    )
    expected_flags = enumerate(brute_force.shares_passage(texts, width))
    assert_rows(
        flagged_df.select("doc_id"),
        [(doc_id,) for doc_id, is_flagged in expected_flags if is_flagged],
    )


def test_reports_passages_below_removal_threshold_with_null_and_duplicate_ids(
    spark, tmp_path
):
    long_passage = generate_text(51, 1)
    short_passage = generate_text(50, 2)
    duplicate = generate_text(51, 3)
    assert len(long_passage.encode()) == 323
    texts = [
        f"a {long_passage} b",
        f"c {long_passage} d",
        long_passage,
        f"e {short_passage} f",
        short_passage,
        duplicate,
        duplicate,
        None,
    ]
    doc_ids = [None, None, 1, 1, 2, 3, 3, 4]
    make_documents_df(spark, texts, doc_id=doc_ids).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    report_df = queries.repeated_substrings(spark, str(tmp_path))
    expected = list(zip(doc_ids, [True] * 3 + [False] * 5, [0] * 8))
    assert_rows(report_df.select("doc_id", "shares_passage", "n_removed"), expected)
