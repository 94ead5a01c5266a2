"""Tests that term-at-a-time top-k search matches brute-force scoring of all pairs."""

import math
import random

import pytest

from candlemill.llm.search import top_k
from tests.compare import assert_rows

SCHEMA = "vec_id long, embedding array<double>, score string, shard string"


def brute_force_top_k(rows: list[tuple], queries: list[tuple], k: int) -> list[tuple]:
    def quantize_valid_vectors(vectors: list[tuple]) -> list[tuple]:
        non_null = (
            (vec_id, vector)
            for vec_id, vector in vectors
            if vec_id is not None and vector is not None
        )
        finite = (
            (vec_id, vector)
            for vec_id, vector in non_null
            if all(x is not None and math.isfinite(x) for x in vector)
        )
        return [
            (vec_id, [math.floor(1024 * x) for x in vector])
            for vec_id, vector in finite
        ]

    def score(left: list[int], right: list[int]) -> int:
        return min(max(sum(a * b for a, b in zip(left, right)), -(2**63)), 2**63 - 1)

    results = []
    for query_id, query in dict(quantize_valid_vectors(queries)).items():
        ranked = sorted(
            (-score(query, vector), vec_id)
            for vec_id, vector in quantize_valid_vectors(rows)
            if vec_id != query_id
        )
        results += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], 1)
        ]
    return results


def assert_matches_brute_force(
    spark, rows: list[tuple], queries: list[tuple], k: int, **size_options: int
) -> None:
    input_dfs = (
        spark.createDataFrame([(*row, "x", "x") for row in dataset], SCHEMA)
        for dataset in (rows, queries)
    )
    assert_rows(
        top_k(*input_dfs, k, **size_options), brute_force_top_k(rows, queries, k)
    )


@pytest.mark.parametrize(
    ("density", "size"), [(1, 1), (0.1, 1), (1, 1e5)], ids=["dense", "sparse", "large"]
)
def test_matches_brute_force_across_shards_and_blocks_with_ties(spark, density, size):
    rng = random.Random(1)
    values = [size * x for x in (-0.5, -0.0004, 0.25, 0.3)]
    rows = [
        (n, [rng.choice(values) * (rng.random() < density) for _ in range(6)])
        for n in range(-50, 250)
    ]
    assert_matches_brute_force(spark, rows, rows[::7], 5, shard_rows=40, block_rows=10)


def test_handles_edge_case_vectors_and_fewer_than_k_rows(spark):
    vectors = [
        None,
        [],
        [None, 1.0],
        [math.nan],
        [-math.inf],
        [0.0],
        [1.0],
        [1.0, 2.0],
        [1e30],
        [-1e30],
    ]
    rows = [*enumerate(vectors), (None, [1.0]), (7, [1.0, 2.0])]
    assert_matches_brute_force(spark, rows, rows, 10)
