"""Sequence packing of documents into training windows with a consistent source mixture.

Each source has a token queue, scheduled by deficit round-robin. In every round, each queue is
credited its quantum (its share of a window), emits as many whole tokens as its credit covers and
carries the remainder over as its deficit. The emitted tokens form one stream, split into windows.

Since documents may be split anywhere, a queue has emitted ``floor(rounds * quantum)`` tokens after
any number of rounds, capped at its total. A task can therefore resume the schedule at any round
with the correct deficits, and the result matches a single sequential pass over the corpus.

The cost of that closed form is linear in the number of queues, so long-tail sources share one
queue. A second round-robin fills it, with a quantum and deficit per source, and Spark computes the
offsets of its turns with cumulative sums.
"""

import math
from bisect import bisect_left
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    floor,
    get,
    lit,
    pmod,
    shiftright,
    shiftrightunsigned,
    sort_array,
    struct,
    when,
    xxhash64,
)
from tokenizers import Tokenizer

from candlemill.llm.batches import (
    Texts,
    add_text_columns,
    binary_array,
    lengths_to_offsets,
    list_array,
    cache_per_worker,
    parent_indices,
    concat_ranges,
    run_starts,
    iter_text_slices,
    unpack_binary_array,
)
from candlemill.llm.word_cache import WordCache, read_tokenizer
from candlemill.llm.workspace import Workspace
from candlemill.operators.arrow_tasks import column_to_numpy
from candlemill.operators.skew import salted_join

SEGMENT_SCHEMA = (
    "doc_id long, source string, doc_tokens long, start long, length long, "
    "sequence_id long, offset long, ids binary"
)
_TURN_SCHEMA = (
    "doc_id long, source string, doc_tokens long, start long, length long, "
    "round long, token long, ids binary"
)

# Fixed-point scale for quanta and deficits, chosen so that 10^14 tokens fit in 64 bits.
UNITS_PER_TOKEN = 1 << 16
_LANE_TOKENS = 1 << 20
_MAX_BUCKETS = 1 << 18
_DOCUMENT_ORDER = ["lot", "doc_id", "source", "ids"]
_QUEUE_COLUMNS = [
    "doc_id",
    "source",
    "doc_tokens",
    "start",
    "length",
    "ids",
    "queue",
    "ahead",
]
_WORDS_PER_CALL = 32
_PROBE_TEXT = "It's 12,345.60 in all.\n\nTwo  words,\tthree. Ünï ok...\r\n x"


@dataclass(frozen=True)
class DeficitRoundRobin:
    """A deficit round-robin scheduler over token queues.

    Queues hold ``totals`` tokens and are credited ``quanta`` units per round. Their initial
    ``deficits`` are less than one token.
    """

    totals: np.ndarray
    quanta: np.ndarray
    deficits: np.ndarray | None = None

    def served(self, queue: np.ndarray | int, rounds: np.ndarray) -> np.ndarray:
        """Return the number of tokens a queue has emitted after ``rounds`` rounds."""
        total = self.totals[queue]
        rounds = np.minimum(rounds, self.round_of(queue, total - 1) + 1)
        return np.minimum(
            (rounds * self.quanta[queue] + self._deficit(queue)) // UNITS_PER_TOKEN,
            total,
        )

    def round_of(self, queue: np.ndarray | int, token_idx: np.ndarray) -> np.ndarray:
        """Return the round in which a queue emits token ``token_idx``. Both are zero-based."""
        return (
            (token_idx + 1) * UNITS_PER_TOKEN - self._deficit(queue) - 1
        ) // self.quanta[queue]

    def position(self, queue: np.ndarray, token_idx: np.ndarray) -> np.ndarray:
        """Return the position of a queue's token in the output stream."""
        rounds = self.round_of(queue, token_idx)
        position = token_idx.copy()
        for other in range(len(self.totals)):
            position += (other != queue) * self.served(other, rounds + (other < queue))
        return position

    def turns(
        self, queue: np.ndarray, first_token: np.ndarray, count: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Split token ranges at turn boundaries into ``(range index, start, length)`` arrays."""
        first_round = self.round_of(queue, first_token)
        # A queue whose quantum is under one token has single-token turns and skips rounds.
        is_slow = self.quanta[queue] < UNITS_PER_TOKEN
        num_turns = np.where(
            is_slow,
            count,
            self.round_of(queue, first_token + count - 1) - first_round + 1,
        )
        idx = parent_indices(num_turns)
        step = concat_ranges(np.zeros_like(num_turns), num_turns)
        start = np.maximum(
            self.served(queue[idx], first_round[idx] + step), first_token[idx]
        )
        end = np.minimum(
            self.served(queue[idx], first_round[idx] + step + 1),
            (first_token + count)[idx],
        )
        return (
            idx,
            np.where(is_slow[idx], first_token[idx] + step, start),
            np.where(is_slow[idx], 1, end - start),
        )

    def _deficit(self, queue: np.ndarray | int) -> np.ndarray | int:
        return 0 if self.deficits is None else self.deficits[queue]


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    eos_id: int,
    window: int = 4096,
    weights: Mapping[str | None, float] | None = None,
    own_queues: int = 63,
    seed: int = 0,
) -> DataFrame:
    """Tokenize ``(doc_id, source, text)`` rows and assign every token to exactly one window.

    Returns one ``SEGMENT_SCHEMA`` row per document segment: ``length`` token ids from position
    ``start`` in the document, placed at ``offset`` in window ``sequence_id``. ``ids`` stores them
    as little-endian 32-bit integers. Every window except the last is full.

    ``eos_id`` is appended to each document, so a null or empty text yields one token. The order
    within each queue is random and depends only on ``seed`` and the rows. ``weights`` sets the
    target proportion of every source; when one is exhausted, the others take up its share. By
    default, sources are weighted by token count so that they are exhausted together; the
    ``own_queues`` largest then get dedicated queues, and the rest are interleaved proportionally in
    one shared queue. A source whose share is under one token per window skips windows. Null is
    treated as a regular source.
    """
    spark = docs.sparkSession
    definition = read_tokenizer(docs.sparkSession, tokenizer)
    dtype = _infer_id_dtype(definition, eos_id)
    get_word_cache = cache_per_worker(spark, _build_word_cache, definition, dtype)

    def tokenize(texts: Texts) -> list[pa.Array]:
        ids, offsets = get_word_cache().encode(texts)
        ids_with_eos = np.insert(ids, offsets[1:], eos_id)
        lengths = np.diff(offsets) + 1
        return [
            binary_array(ids_with_eos, lengths_to_offsets(lengths)),
            pa.array(lengths),
        ]

    docs = docs.select(col("doc_id").cast("long"), col("source").cast("string"), "text")
    tokenized_df = add_text_columns(
        docs, tokenize, "ids binary, doc_tokens long", keep_text=False
    )
    doc_hash = shiftrightunsigned(xxhash64(lit(seed), "doc_id", "ids"), 24)
    with Workspace(spark) as workspace:
        tokenized_df = workspace.keep(
            tokenized_df.withColumn("lot", doc_hash), "tokens"
        )
        sources, scheduler = _plan_mixture(tokenized_df, window, weights, own_queues)
        full_range = {"start": lit(0).cast("long"), "length": col("doc_tokens")}
        docs = tokenized_df.withColumns({"queue": _queue_index(sources)} | full_range)
        is_shared = col("queue") == len(sources)
        queued_df = _enqueue_documents(docs.filter(~is_shared), scheduler, workspace)
        if len(sources) < len(scheduler.totals):
            queued_df = queued_df.union(
                _interleave_sources(
                    docs.filter(is_shared), scheduler, window, dtype, workspace
                )
            )

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _split_into_segments(batch, scheduler, window, dtype)
            for batch, _ in iter_text_slices(batches, "ids")
        )

    return queued_df.mapInArrow(split_batches, SEGMENT_SCHEMA)


def assemble_windows(
    segments_df: DataFrame, pad_id: int, window: int = 4096
) -> DataFrame:
    """Combine segments into windows with ``sequence_id``, ``n_tokens`` and padded ``input_ids``."""
    ordered_ids = sort_array(collect_list(struct("offset", "ids")))["ids"]
    window_ids = aggregate(ordered_ids, lit(b""), lambda acc, x: concat(acc, x))

    def pad_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, _ in iter_text_slices(batches, "ids"):
            ids, offsets = unpack_binary_array(batch.column("ids"), np.int32)
            padded = np.full((len(batch), window), pad_id, np.int32)
            padded[np.arange(window) < np.diff(offsets)[:, None]] = ids
            input_ids = list_array(padded.ravel(), np.arange(len(batch) + 1) * window)
            columns = [batch.column("sequence_id"), np.diff(offsets), input_ids]
            yield pa.record_batch(columns, ["sequence_id", "n_tokens", "input_ids"])

    windows_df = segments_df.groupBy("sequence_id").agg(window_ids.alias("ids"))
    return windows_df.mapInArrow(
        pad_windows, "sequence_id long, n_tokens long, input_ids array<int>"
    )


def _build_word_cache(definition: str, dtype: type) -> WordCache:
    tokenizer = _load_tokenizer(definition)

    def encode_joined(words: list[str]) -> Iterator[list[int]]:
        encoding = tokenizer.encode("".join(words), add_special_tokens=False)
        ids, offsets = encoding.ids, encoding.offsets
        boundaries = (
            bisect_left(offsets, (end,)) for end in accumulate(map(len, words[:-1]))
        )
        return (ids[start:end] for start, end in pairwise([0, *boundaries, None]))

    def encode(words: list[bytes]) -> list[list[int]]:
        # Words with leading whitespace don't merge when concatenated, so batch them to save calls.
        texts = [word.decode() for word in words]
        ids_by_word = {}
        batchable = [
            text for text in texts if text[0] in " \n" and not text[-1].isspace()
        ]
        for i in range(0, len(batchable), _WORDS_PER_CALL):
            batch = batchable[i : i + _WORDS_PER_CALL]
            ids_by_word.update(zip(batch, encode_joined(batch)))
        return [
            ids_by_word[text] if text in ids_by_word else next(encode_joined([text]))
            for text in texts
        ]

    return WordCache(encode, dtype)


def _load_tokenizer(definition: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _infer_id_dtype(definition: str, eos_id: int) -> type:
    """Return the narrowest dtype for the token ids. Raise if the tokenizer merges across words."""
    tokenizer = _load_tokenizer(definition)
    per_word_ids, _ = _build_word_cache(definition, np.uint32).encode(
        Texts(pa.array([_PROBE_TEXT]))
    )
    if (
        per_word_ids.tolist()
        != tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids
    ):
        raise ValueError("the tokenizer must split at white space and punctuation")
    return (
        np.uint16
        if max(eos_id, *tokenizer.get_vocab().values()) < 1 << 16
        else np.uint32
    )


def _plan_mixture(
    tokenized_df: DataFrame,
    window: int,
    weights: Mapping[str | None, float] | None,
    own_queues: int,
) -> tuple[list[str | None], DeficitRoundRobin]:
    """Return the sources with dedicated queues, largest first, and the scheduler."""
    counts_df = tokenized_df.groupBy("source").agg(F.sum("doc_tokens").alias("tokens"))
    max_sources = own_queues if weights is None else len(weights) + 1
    top_sources = dict(counts_df.orderBy(desc("tokens"), "source").take(max_sources))
    totals = list(top_sources.values())
    if weights is None:
        tail_tokens = (tokenized_df.agg(F.sum("doc_tokens")).first()[0] or 0) - sum(
            totals
        )
        shares = totals = [*totals, tail_tokens] if tail_tokens else totals
    elif unweighted := [
        source for source in top_sources if not weights.get(source, 0) > 0
    ]:
        raise ValueError(
            f"every source needs a weight above zero, and {unweighted[0]!r} has none"
        )
    else:
        shares = [Fraction(weights[source]) for source in top_sources]
    quanta = [
        math.ceil(Fraction(share * window * UNITS_PER_TOKEN, sum(shares)))
        for share in shares
    ]
    return list(top_sources), DeficitRoundRobin(
        np.array(totals, np.int64), np.array(quanta, np.int64)
    )


def _queue_index(sources: list[str | None]) -> Column:
    cases = (
        when(col("source").eqNullSafe(name), queue)
        for queue, name in enumerate(sources)
    )
    return coalesce(*cases, lit(len(sources)))


def _enqueue_documents(
    docs: DataFrame, scheduler: DeficitRoundRobin, workspace: Workspace
) -> DataFrame:
    """Assign queue offsets, using the ``lot`` hash to order documents and bucket them evenly."""
    bucket_counts = lit(
        (scheduler.totals // _tokens_per_bucket(scheduler) + 1).tolist()
    ).cast("array<long>")
    bucket = _random_bucket(get(bucket_counts, "queue"))
    return _add_queue_offsets(docs, "queue", bucket, _DOCUMENT_ORDER, workspace).select(
        _QUEUE_COLUMNS
    )


def _interleave_sources(
    docs: DataFrame,
    scheduler: DeficitRoundRobin,
    window: int,
    dtype: type,
    workspace: Workspace,
) -> DataFrame:
    """Build the shared queue by splitting documents into turns and interleaving their sources."""

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _split_into_turns(batch, dtype)
            for batch, _ in iter_text_slices(batches, "ids")
        )

    # Wrap the source in a struct to make the join key null-safe.
    docs = docs.withColumn("member", struct("source"))
    bucket_tokens = _tokens_per_bucket(scheduler)
    totals_df = docs.groupBy("member").agg(F.sum("length").alias("total"))
    docs = salted_join(docs, totals_df, ["member"], by="lot")
    bucket = _random_bucket(floor(col("total") / bucket_tokens) + 1)
    docs = _add_queue_offsets(docs, "member", bucket, _DOCUMENT_ORDER, workspace)

    quantum = ceil(
        col("total") * (window * UNITS_PER_TOKEN / int(scheduler.totals.sum()))
    ).alias("quantum")
    # Stagger the deficits so that small sources of equal size don't cluster in the same windows.
    deficit = pmod(xxhash64("source"), lit(UNITS_PER_TOKEN)).alias("deficit")
    turns_df = docs.select(*_QUEUE_COLUMNS, "total", quantum, deficit).mapInArrow(
        split_batches, _TURN_SCHEMA
    )
    turns_df = workspace.keep(turns_df, "turns").withColumn(
        "queue", lit(len(scheduler.totals) - 1)
    )
    bucket = floor(col("round") * window / bucket_tokens)
    return _add_queue_offsets(
        turns_df, "queue", bucket, ["round", "source", "token"], workspace
    ).select(_QUEUE_COLUMNS)


def _tokens_per_bucket(scheduler: DeficitRoundRobin) -> int:
    return max(_LANE_TOKENS, int(scheduler.totals.sum()) // _MAX_BUCKETS)


def _random_bucket(num_buckets: Column) -> Column:
    return shiftright(col("lot") * num_buckets, 40)


def _add_queue_offsets(
    df: DataFrame,
    queue_col: str,
    bucket: Column,
    order_by: list[str],
    workspace: Workspace,
) -> DataFrame:
    """Add ``ahead``, the number of tokens preceding each row within its ``queue_col`` group.

    Queues are split into buckets (the ``lane`` column) to spread a large cumulative sum over many
    tasks. Regardless of the number of queues, at most about ``_MAX_BUCKETS`` buckets have a nonzero
    start offset, so those offsets are small enough to broadcast.
    """
    df = df.withColumn("lane", bucket)
    keys = [queue_col, "lane"]
    sizes_df = df.groupBy(keys).agg(F.sum("length").alias("length"))
    bucket_start = _tokens_before(Window.partitionBy(queue_col).orderBy("lane")).alias(
        "lane_start"
    )
    starts_df = workspace.keep(
        sizes_df.select(*keys, bucket_start).filter("lane_start > 0"), "lanes"
    )

    offset_in_bucket = _tokens_before(Window.partitionBy(keys).orderBy(order_by))
    joined_df = df.join(broadcast(starts_df), keys, "left")
    return joined_df.withColumn(
        "ahead", coalesce("lane_start", lit(0)) + offset_in_bucket
    )


def _tokens_before(window_spec: Window) -> Column:
    running_total = F.sum("length").over(
        window_spec.rowsBetween(Window.unboundedPreceding, 0)
    )
    return running_total - col("length")


def _split_into_turns(batch: pa.RecordBatch, dtype: type) -> pa.RecordBatch:
    scheduler = DeficitRoundRobin(
        *(column_to_numpy(batch, name) for name in ("total", "quantum", "deficit"))
    )
    queue_offsets = column_to_numpy(batch, "ahead")
    doc_idx, token_idx, length = scheduler.turns(
        np.arange(len(batch)), queue_offsets, column_to_numpy(batch, "length")
    )
    ids, _ = unpack_binary_array(batch.column("ids"), dtype)
    turns = {
        name: batch.column(name).take(doc_idx)
        for name in ("doc_id", "source", "doc_tokens")
    }
    turns |= {"start": token_idx - queue_offsets[doc_idx], "length": length}
    turns |= {"round": scheduler.round_of(doc_idx, token_idx), "token": token_idx}
    return pa.record_batch(
        turns | {"ids": binary_array(ids, lengths_to_offsets(length))}
    )


def _split_into_segments(
    batch: pa.RecordBatch, scheduler: DeficitRoundRobin, window: int, dtype: type
) -> pa.RecordBatch:
    queue, queue_offsets, sizes = (
        column_to_numpy(batch, name) for name in ("queue", "ahead", "length")
    )
    doc_idx, token_idx, length = scheduler.turns(queue, queue_offsets, sizes)
    position = scheduler.position(queue[doc_idx], token_idx)

    # Merge turns that are contiguous in the stream into runs, then split at window boundaries.
    runs = run_starts(doc_idx, position - token_idx)
    doc_idx, position, length = (
        doc_idx[runs],
        position[runs],
        np.add.reduceat(length, runs),
    )
    num_segments = (position + length - 1) // window - position // window + 1
    run_idx = parent_indices(num_segments)
    sequence_id = concat_ranges(position // window, num_segments)
    stream_start = np.maximum(position[run_idx], sequence_id * window)
    length = (
        np.minimum((position + length)[run_idx], (sequence_id + 1) * window)
        - stream_start
    )

    ids, doc_offsets = unpack_binary_array(batch.column("ids"), dtype)
    offsets = lengths_to_offsets(length)
    segments = {
        name: batch.column(name).take(doc_idx[run_idx])
        for name in ("doc_id", "source", "doc_tokens")
    }
    start = (
        column_to_numpy(batch, "start")[doc_idx[run_idx]]
        + offsets[:-1]
        - doc_offsets[doc_idx[run_idx]]
    )
    segments |= {"start": start, "length": length}
    segments |= {"sequence_id": sequence_id, "offset": stream_start % window}
    return pa.record_batch(segments | {"ids": binary_array(ids.astype("<u4"), offsets)})
