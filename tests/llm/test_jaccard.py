"""Tests that the grouped prefix join finds the same connected components as all-pairs comparison."""

import random
from fractions import Fraction

import pytest

from candlemill.llm import jaccard
from candlemill.llm.jaccard import drop_near_duplicates, near_duplicate_components
from candlemill.llm.shingle_order import build_shingle_profiles
from tests.compare import assert_rows
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df, generate_text, words


def apply_random_edits(
    original: list[str], num_edits: int, rng: random.Random
) -> list[str]:
    edited = list(original)
    for _ in range(num_edits):
        index = rng.randrange(len(edited))
        edited[index : index + 1] = rng.choice(
            [[], ["the"], [f"typo{rng.random()}"], [edited[index]] * 2]
        )
    return edited


def assert_matches_brute_force(
    spark, texts: list[str | None], width: int = 5, threshold: str = "0.75"
) -> None:
    components_df = near_duplicate_components(
        make_documents_df(spark, texts), width, float(threshold)
    )
    expected = brute_force.find_connected_components(
        dict(enumerate(texts)), width, threshold
    )
    assert_rows(
        components_df, [(doc_id, *values) for doc_id, values in expected.items()]
    )


def test_matches_brute_force_on_clusters_chains_and_threshold_pairs(spark, monkeypatch):
    monkeypatch.setattr("candlemill.llm.shingle_order._SHARD_BYTES", 40_000)
    rng, chain = random.Random(1), [words(80, 1)]
    for _ in range(30):
        chain.append(apply_random_edits(chain[-1], 2, rng))
    cluster = [
        apply_random_edits(words(100, 2), rng.randint(0, 5), rng) for _ in range(150)
    ]
    threshold_pairs = [
        words(104, 3)[:79],
        words(104, 3),
        words(104, 4)[:78],
        words(104, 4),
    ]
    long_near_duplicates = [
        words(60_000, 5),
        apply_random_edits(words(60_000, 5), 500, rng),
    ]
    texts = [
        " ".join(doc_words)
        for doc_words in chain + cluster + threshold_pairs + long_near_duplicates
    ]
    texts += [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "A b", "a\tB\n", "a b c", "É", "é"]
    rng.shuffle(texts)
    assert_matches_brute_force(spark, texts)


@pytest.mark.parametrize(("width", "threshold"), [(1, "0.7"), (2, "0.3")])
def test_matches_brute_force_with_small_vocabulary_and_many_candidates(
    spark, width, threshold
):
    rng = random.Random(width)
    texts = [
        " ".join(rng.choices("abcdefghijklmnopqrs", k=rng.randint(3, 12)))
        for _ in range(300)
    ]
    assert_matches_brute_force(spark, texts, width, threshold)


def test_large_cluster_avoids_all_pairs_verification(spark, monkeypatch):
    original_verify = jaccard._verified
    pair_counts = []
    rng = random.Random(3)

    def verify_spy(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_verify(pairs_df, *args)

    monkeypatch.setattr(jaccard, "_verified", verify_spy)
    texts = [" ".join(apply_random_edits(words(150, 1), 2, rng)) for _ in range(1_500)]
    components_df = near_duplicate_components(make_documents_df(spark, texts))
    assert_rows(components_df.select("component_id").distinct(), [(0,)])
    assert sum(pair_counts) < 10 * len(texts)


def test_keeps_one_row_per_component_with_null_and_duplicate_ids(spark):
    rows = [(None, 1), (7, 1), (7, 1), (9, 1), (7, 2), (None, 3), (None, 3)]
    texts = [*(generate_text(20, seed) for _, seed in rows), None, None]
    docs_df = make_documents_df(
        spark, texts, doc_id=[*(doc_id for doc_id, _ in rows), 1, 2]
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = [(7, texts[1]), (7, texts[4]), (None, texts[5]), (1, None), (2, None)]
    assert_rows(deduplicated_df.select("doc_id", "text"), expected)


def test_duplicate_rows_are_shingled_once_and_all_reported(spark):
    docs_df = make_documents_df(
        spark,
        [generate_text(20, 1)] * 501 + [generate_text(20, 2)],
        doc_id=[None] * 500 + [3, None],
    )
    assert build_shingle_profiles(docs_df, 5, Fraction(3, 4)).count() == 3
    expected = [(None, 16, 3)] * 500 + [(3, 16, 3), (None, 16, None)]
    assert_rows(near_duplicate_components(docs_df), expected)
