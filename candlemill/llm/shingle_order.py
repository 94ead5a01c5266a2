"""Sort each document's shingles by their frequency across the corpus.

Documents are hash-partitioned into shards of a few megabytes. Each shard pre-aggregates its
shingles into (short hash tag, count) pairs, which are shuffled to buckets and summed. Totals of two
or more are sent back to the shards. This avoids skew: even a shingle in a third of all documents
costs one entry per shard. Tag collisions only overestimate frequencies, consistently across shards.
"""

import math
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, pmod, xxhash64
from pyspark.sql.types import StructType

from candlemill.llm.batches import (
    Texts,
    binary_array,
    lengths_to_offsets,
    document_key,
    list_array,
    parent_indices,
    run_starts,
    slices,
    unpack_binary_array,
)
from candlemill.llm.hashing import build_shingle_sets
from candlemill.operators.arrow_tasks import column_to_numpy

_SHARD_BYTES = 4 << 20
_SHARDS_PER_BUCKET = 2
_TAG_BITS = np.uint64(32)
_BLOCK_SCHEMA = "shard long, bucket long, tags binary, counts binary"
_PROFILE_SCHEMA = "size long, digest binary, shared array<long>, typicality double"


def build_shingle_profiles(
    docs: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Return one row per distinct ``document`` key with the ``size`` of its shingle set.

    A document that shares at least a ``threshold`` fraction of its shingles with the rest of the
    corpus also gets a ``digest`` of the set, its ``shared`` shingles in ascending frequency order,
    and a ``typicality`` score (mean log frequency). No other document can have a near-duplicate.
    """
    docs = docs.select(document_key().alias("document"), col("text").cast("string"))
    doc_counts = docs.groupBy("document", octet_length("text").alias("bytes")).count()
    total_bytes, max_copies = (
        value or 0 for value in doc_counts.agg(F.sum("bytes"), F.max("count")).first()
    )
    # Duplicate rows would skew one shard. Deduplicate only if needed, since it shuffles the texts.
    docs = docs.dropDuplicates(["document"]) if max_copies > 1 else docs
    num_shards = max(
        math.ceil(total_bytes / _SHARD_BYTES),
        docs.sparkSession.sparkContext.defaultParallelism,
    )
    num_buckets = np.uint64(math.ceil(num_shards / _SHARDS_PER_BUCKET))

    def count_shingles(shard: pa.Table) -> pa.Table:
        chunks = (
            build_shingle_sets(texts, width)[0] for _, texts in _slice_shard(shard)
        )
        keys, counts = np.unique(
            _shingle_keys(np.concatenate(list(chunks)), num_buckets), return_counts=True
        )
        shard_ids = np.full(len(keys), shard["shard"][0].as_py())
        return _pack_blocks(
            shard_ids, (keys >> _TAG_BITS).astype(np.int64), keys, counts
        )

    def profile_shard(shard: pa.Table, count_blocks: pa.Table) -> pa.Table:
        _, keys, totals = _unpack_blocks(count_blocks.sort_by("bucket"))
        # Append a sentinel larger than any key so that searchsorted stays in bounds.
        keys = np.append(keys, ~np.uint64(0))
        totals = np.append(totals, 1)
        chunks = []
        for batch, texts in _slice_shard(shard):
            shingles, sizes = build_shingle_sets(texts, width)
            lookup_keys = _shingle_keys(shingles, num_buckets)
            key_idx = np.searchsorted(keys, lookup_keys)
            frequencies = np.where(keys[key_idx] == lookup_keys, totals[key_idx], 1)
            columns = _build_profile_columns(shingles, sizes, frequencies, threshold)
            chunks.append(pa.table({"document": batch["document"]} | columns))
        return pa.concat_tables(chunks)

    sharded = docs.withColumn("shard", pmod(xxhash64("document"), lit(num_shards)))
    by_shard = sharded.repartition("shard").groupBy("shard")
    global_counts = (
        by_shard.applyInArrow(count_shingles, _BLOCK_SCHEMA)
        .groupBy("bucket")
        .applyInArrow(_aggregate_bucket_counts, _BLOCK_SCHEMA)
    )
    schema = StructType([docs.schema["document"], *StructType.fromDDL(_PROFILE_SCHEMA)])
    return by_shard.cogroup(global_counts.groupBy("shard")).applyInArrow(
        profile_shard, schema
    )


def _slice_shard(shard: pa.Table) -> list[tuple[pa.Table, Texts]]:
    return [
        (batch, Texts(batch["text"]))
        for batch in slices(shard, Texts(shard["text"]).lengths)
    ]


def _shingle_keys(shingles: np.ndarray, num_buckets: np.uint64) -> np.ndarray:
    """Return a key per shingle, with its bucket in the high 32 bits and its tag in the low 32."""
    return (
        shingles & np.uint64(0xFFFFFFFF)
    ) % num_buckets << _TAG_BITS | shingles >> _TAG_BITS


def _aggregate_bucket_counts(bucket: pa.Table) -> pa.Table:
    """Sum a bucket's counts by tag and return the totals for each shard's non-unique tags."""
    shard_ids, keys, counts = _unpack_blocks(bucket)
    _, tag_idx = np.unique(keys.astype(np.uint32), return_inverse=True)
    totals = np.bincount(tag_idx, counts)[tag_idx]
    is_shared = totals > 1
    bucket_ids = np.full(is_shared.sum(), bucket["bucket"][0].as_py())
    return _pack_blocks(
        shard_ids[is_shared], bucket_ids, keys[is_shared], totals[is_shared]
    )


def _pack_blocks(
    shard: np.ndarray, bucket: np.ndarray, keys: np.ndarray, counts: np.ndarray
) -> pa.Table:
    """Pack consecutive entries with the same shard and bucket into one row."""
    starts = run_starts(shard, bucket)
    offsets = np.append(starts, len(keys))
    tags = binary_array(keys.astype(np.uint32), offsets)
    packed_counts = binary_array(
        np.minimum(counts, 0xFFFFFFFF).astype(np.uint32), offsets
    )
    return pa.table(
        dict(
            shard=shard[starts], bucket=bucket[starts], tags=tags, counts=packed_counts
        )
    )


def _unpack_blocks(blocks: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unpack blocks into parallel arrays of shard ids, keys and counts."""
    tags, offsets = unpack_binary_array(blocks["tags"], np.uint32)
    block_idx = parent_indices(np.diff(offsets))
    keys = (
        column_to_numpy(blocks, "bucket").astype(np.uint64)[block_idx] << _TAG_BITS
        | tags
    )
    return (
        column_to_numpy(blocks, "shard")[block_idx],
        keys,
        unpack_binary_array(blocks["counts"], np.uint32)[0],
    )


def _build_profile_columns(
    shingles: np.ndarray,
    sizes: np.ndarray,
    frequencies: np.ndarray,
    threshold: Fraction,
) -> dict[str, pa.Array | np.ndarray]:
    doc_idx = parent_indices(sizes)
    offsets = lengths_to_offsets(sizes)
    shared_counts = np.bincount(doc_idx[frequencies > 1], minlength=len(sizes))
    is_candidate = (sizes > 0) & (
        shared_counts * threshold.denominator >= sizes * threshold.numerator
    )
    shared_idx = np.flatnonzero(is_candidate[doc_idx] & (frequencies > 1))
    # The sort is stable, so shingles with equal frequency stay in hash order.
    shared_idx = shared_idx[np.lexsort((frequencies[shared_idx], doc_idx[shared_idx]))]
    digests = [
        xxhash.xxh3_128_digest(shingles[start:end]) if needs_digest else None
        for needs_digest, start, end in zip(is_candidate, offsets, offsets[1:])
    ]
    log_freq_sums = np.bincount(
        doc_idx[shared_idx], np.log(frequencies[shared_idx]), len(sizes)
    )
    return {
        "size": sizes,
        "digest": pa.array(digests, pa.binary()),
        "shared": list_array(
            shingles[shared_idx].view(np.int64),
            lengths_to_offsets(shared_counts * is_candidate),
        ),
        "typicality": log_freq_sums / np.maximum(sizes, 1),
    }
