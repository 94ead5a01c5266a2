"""Exact top-k inner product search using term-at-a-time scoring.

Each dimension is a term whose posting list holds the rows with a nonzero weight in it. For each
query term, the posting list is multiplied by the query weight and added to a dense score array.
Vectors are hash-partitioned into shards and queries into blocks of bounded size. Each task computes
the top k for one (shard, block) pair, and Spark merges the per-shard results. Nothing is broadcast.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from candlemill.llm.batches import parent_indices, concat_ranges, run_starts
from candlemill.operators.arrow_tasks import column_to_numpy

_MAX_SCORE_CELLS = 1 << 18
_INT64_INFO = np.iinfo(np.int64)
_HIT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.int64()}
)

# Inverted index: term -> (row indices, weights).
Postings = dict[int, tuple[np.ndarray | slice, np.ndarray]]


def top_k(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    scale: float = 1024,
    shard_rows: int = 16_384,
    block_rows: int = 4096,
) -> DataFrame:
    """Return each query's top ``k`` hits: ``query_id``, 1-based ``rank``, ``vec_id``, ``score``.

    Both inputs need ``vec_id`` and ``embedding`` columns. Each component x is quantized to
    ``floor(scale * x)``, so scores are exact integers, clamped to the int64 range. Ties are broken
    by ascending id, and a query never matches its own id. Shorter vectors are zero-padded.

    Rows with a null id, a null vector, or a null or non-finite component are ignored. Duplicate
    rows in ``vectors`` produce separate hits. Queries are deduplicated by id, keeping the
    lexicographically smallest vector.
    """
    unique_queries = (
        _filter_valid_vectors(queries)
        .groupBy("vec_id")
        .agg(F.min("embedding").alias("embedding"))
    )
    num_blocks = max(math.ceil(queries.count() / block_rows), 1)
    parallelism = vectors.sparkSession.sparkContext.defaultParallelism
    num_shards = max(
        math.ceil(vectors.count() / shard_rows), math.ceil(parallelism / num_blocks)
    )
    vectors_df = _filter_valid_vectors(vectors).withColumn(
        "shard", _hash_partition_id(num_shards)
    )
    vectors_df = vectors_df.withColumn("block", _explode_partition_ids(num_blocks))
    queries_df = unique_queries.withColumn(
        "block", _hash_partition_id(num_blocks)
    ).withColumn("shard", _explode_partition_ids(num_shards))

    def search_partition(shard: pa.Table, block: pa.Table) -> pa.Table:
        batches = (
            _search_shard(shard.sort_by("vec_id"), block, k, scale)
            if shard and block
            else []
        )
        return pa.Table.from_batches(batches, _HIT_SCHEMA)

    cogrouped = vectors_df.groupBy("shard", "block").cogroup(
        queries_df.groupBy("shard", "block")
    )
    hits = cogrouped.applyInArrow(
        search_partition, "query_id long, vec_id long, score long"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    df = vectors.select(col("vec_id").cast("long"), "embedding")
    is_finite = forall("embedding", lambda x: F.abs(x.cast("double")) < math.inf)
    return df.filter(col("vec_id").isNotNull() & is_finite)


def _hash_partition_id(num_partitions: int) -> Column:
    return pmod(xxhash64("vec_id", "embedding"), lit(num_partitions)).cast("int")


def _explode_partition_ids(num_partitions: int) -> Column:
    return explode(sequence(lit(0), lit(num_partitions - 1)))


def _search_shard(
    shard: pa.Table, block: pa.Table, k: int, scale: float
) -> Iterator[pa.RecordBatch]:
    """Yield the top-k hits from a shard sorted by id, batching queries to limit memory use."""
    vec_ids = column_to_numpy(shard, "vec_id")
    entries = _nonzero_entries(shard, scale)
    dtype = _choose_score_dtype(entries, _nonzero_entries(block, scale))
    shard_postings = _build_postings(*entries, len(shard), dtype)
    batch_size = max(_MAX_SCORE_CELLS // len(shard), 1)
    for queries in (
        block.slice(offset, batch_size) for offset in range(0, len(block), batch_size)
    ):
        scores = np.zeros((len(queries), len(shard)), dtype)
        query_postings = _build_postings(
            *_nonzero_entries(queries, scale), len(queries), dtype
        )
        for term in query_postings.keys() & shard_postings.keys():
            (query_idx, query_weights), (vec_idx, vec_weights) = (
                query_postings[term],
                shard_postings[term],
            )
            both_sparse = isinstance(query_idx, np.ndarray) and isinstance(
                vec_idx, np.ndarray
            )
            scores[query_idx[:, None] if both_sparse else query_idx, vec_idx] += (
                query_weights[:, None] * vec_weights
            )
        if dtype is object:
            scores = scores.clip(_INT64_INFO.min, _INT64_INFO.max).astype(np.int64)
        yield _select_top_k(scores, column_to_numpy(queries, "vec_id"), vec_ids, k)


def _nonzero_entries(
    vectors: pa.Table, scale: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row, term and weight of every component that is nonzero after quantization."""
    embeddings = vectors["embedding"].combine_chunks()
    lengths = embeddings.value_lengths().to_numpy()
    weights = np.nan_to_num(
        np.floor(embeddings.flatten().to_numpy().astype(np.float64) * scale)
    )
    nonzero = weights != 0
    return (
        parent_indices(lengths)[nonzero],
        concat_ranges(np.zeros_like(lengths), lengths)[nonzero],
        weights[nonzero],
    )


def _choose_score_dtype(
    vec_entries: tuple[np.ndarray, ...], query_entries: tuple[np.ndarray, ...]
) -> type:
    """Return the narrowest integer dtype that cannot overflow, falling back to Python ints."""
    query_idx, _, weights = query_entries
    bound = np.abs(vec_entries[2]).max(initial=1) * np.bincount(
        query_idx, np.abs(weights)
    ).max(initial=1)
    return np.int32 if bound < 2**30 else np.int64 if bound < 2**62 else object


def _build_postings(
    row_idx: np.ndarray,
    terms: np.ndarray,
    weights: np.ndarray,
    num_rows: int,
    dtype: type,
) -> Postings:
    """Build an inverted index. Long posting lists are stored densely for faster accumulation."""
    order = np.argsort(terms, kind="stable")
    weights = (
        np.array(list(map(int, weights)), object)
        if dtype is object
        else weights.astype(dtype)
    )
    starts, postings = run_starts(terms[order]), {}
    for term, entry_idx in zip(
        terms[order[starts]].tolist(), np.split(order, starts[1:])
    ):
        postings[term] = row_idx[entry_idx], weights[entry_idx]
        if 4 * len(entry_idx) > num_rows:
            dense = np.zeros(num_rows, dtype)
            dense[row_idx[entry_idx]] = weights[entry_idx]
            postings[term] = slice(None), dense
    return postings


def _select_top_k(
    scores: np.ndarray, query_ids: np.ndarray, vec_ids: np.ndarray, k: int
) -> pa.RecordBatch:
    """Select each query's top k by partial sort, excluding self-matches and breaking ties by id."""
    is_self_match = query_ids[:, None] == vec_ids
    scores[is_self_match] = np.iinfo(scores.dtype).min
    kth = max(len(vec_ids) - k, 0)
    threshold = np.partition(scores, kth, axis=1)[:, kth, None]
    query_idx, vec_idx = np.nonzero((scores >= threshold) & ~is_self_match)
    order = np.lexsort((~scores[query_idx, vec_idx], query_idx))
    top_idx = order[np.arange(len(order)) - np.searchsorted(query_idx, query_idx) < k]
    query_idx = query_idx[top_idx]
    vec_idx = vec_idx[top_idx]
    return pa.record_batch(
        [
            query_ids[query_idx],
            vec_ids[vec_idx],
            scores[query_idx, vec_idx].astype(np.int64),
        ],
        _HIT_SCHEMA,
    )
