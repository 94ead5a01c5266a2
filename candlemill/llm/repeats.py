"""Find and remove long repeated substrings using prefix doubling over a sparse suffix array.

A byte is *repeated* if it is covered by a window of ``min_length`` bytes that also occurs
elsewhere. Ranking every suffix would shuffle many times the corpus size in each round, so the
search is pruned without missing any window:

1. A fingerprinting pass filters out ranges that cannot repeat. The remaining ranges are
   *passages*, which are deduplicated before ranking.
2. Only suffixes at anchors are ranked (see ``anchors``), initially by their first phrase. Each
   round pairs a suffix's rank with that of the suffix 1, 2, 4, ... phrases ahead, and Spark sorts
   the pairs into new ranks. A suffix is finished once it is unique or its rank covers its whole
   *core*, the prefix that lies within all of its windows (Manber and Myers, 1993; with the
   discarding technique of Dementiev et al., 2008).
3. Two windows are equal if their cores have the same rank and their *flanks*, the few bytes on
   either side of the core (the ``rim`` column), match.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    decode,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    regexp_count,
    sha2,
    sort_array,
    struct,
    substring,
    unhex,
    xxhash64,
)
from pyspark.sql.types import StructType

from candlemill.llm.anchors import (
    HOP_COLUMNS,
    MAX_PHRASES,
    compute_fingerprints,
    gather_byte_ranges,
    sample_suffixes,
)
from candlemill.llm.batches import (
    Texts,
    add_text_columns,
    binary_array,
    document_key,
    parent_indices,
    concat_ranges,
    run_starts,
    slices,
    iter_text_slices,
    limit_arrow_batch_size,
    sanitized_text,
)
from candlemill.llm.expressions import let
from candlemill.llm.hashing import GOLDEN_RATIO_64, mix64
from candlemill.llm.recurring import Records, find_duplicate_records
from candlemill.llm.workspace import HashWorkspace, Workspace
from candlemill.operators.skew import salted_join

_MIN_LENGTH = 16
_FLANKS_PER_GROUP = 256
_MOST_HASHED_ROWS = 1 << 20
_FINGERPRINT_SCHEMA = "tag long, start int, end int, hash long"
_SUFFIX_SCHEMA = (
    "passage long, first int, windows int, until int, anchor int, core_end int, phrases int, "
    + "".join(f"{hop} int, " for hop in HOP_COLUMNS)
    + "phrase binary, rim binary"
)
_FLANK_SCHEMA = (
    "rank long, phrases int, groups long, first int, core_end int, lead int, windows int, "
    "count long, passage long, bytes binary"
)
_WINDOWS_SCHEMA = "rank long, phrases int, high long, low long, count long, passage long, first long, until long"


def find_repeats(docs: DataFrame, min_length: int = 400) -> DataFrame:
    """Add ``repeats``: the maximal spans of repeated bytes, as sorted ``(start, end)`` structs.

    Positions are UTF-8 byte offsets with exclusive ends. Every occurrence is reported, including
    the first and those that overlap within a text; windows never cross document boundaries. Null,
    empty or short text has no repeats, and a long text in a duplicate row is repeated in full.
    """
    if min_length < _MIN_LENGTH:
        raise ValueError(f"min_length must be {_MIN_LENGTH} bytes or more")
    limit_arrow_batch_size(docs.sparkSession)
    texts = docs.select(
        document_key().alias("document"), sanitized_text().alias("text")
    )
    with HashWorkspace(docs.sparkSession) as workspace:
        candidates = _find_candidate_passages(texts, min_length, workspace)
        distinct_df = candidates.groupBy("digest").agg(
            F.first("text").alias("text"), F.count("*").alias("copies")
        )
        indexed_df = distinct_df.withColumn("passage", monotonically_increasing_id())
        passages = workspace.store(indexed_df, "distinct-passages")
        matches = salted_join(
            candidates,
            _find_passage_repeats(passages, min_length, workspace),
            ["digest"],
            "document",
        )

        span = struct(
            *((col("offset") + col(bound)).alias(bound) for bound in ("start", "end"))
        )
        spans = sort_array(collect_set(span)).alias("repeats")
        repeats = workspace.keep(
            matches.groupBy(col("document").alias("_key")).agg(spans), "repeats"
        )

    annotated_df = (
        docs.drop("repeats")
        .withColumn("_key", document_key())
        .join(repeats, "_key", "left")
    )
    return annotated_df.drop("_key").withColumn("repeats", coalesce("repeats", array()))


def remove_repeats(
    docs: DataFrame, min_length: int = 400, as_bytes: bool = False
) -> DataFrame:
    """Run ``find_repeats`` and remove the repeated spans from ``text``. No rows are dropped.

    If a span starts or ends inside a multi-byte character, the whole character is removed. With
    ``as_bytes``, its remaining bytes are preserved and ``text`` is binary.
    """
    return _strip_repeats(find_repeats(docs, min_length), as_bytes)


def remove_long_repeats(
    docs: DataFrame, min_words: int = 51, min_length: int = 400
) -> DataFrame:
    """Like ``remove_repeats``, for spans of at least ``min_words`` words or ``min_length`` bytes.

    The window is capped at the size of ``min_words`` one-byte words with one-byte separators, so no
    repeat meeting either threshold is missed. Adjacent repeats of at least one window are merged.
    Each span is split on ASCII whitespace, so a partial word at either end counts as a word.
    """

    def select_long_spans(text_bytes: Column) -> Column:
        def is_long(span: Column) -> Column:
            size = span.end - span.start
            # A span may end mid-character, so decode as ISO-8859-1, which accepts any bytes.
            span_text = decode(
                substring(text_bytes, span.start + 1, size), "ISO-8859-1"
            )
            return (size >= min_length) | (
                regexp_count(span_text, lit(r"\S+")) >= min_words
            )

        return F.filter("repeats", is_long)

    annotated_df = find_repeats(docs, min(2 * min_words - 1, min_length))
    long_spans = let(sanitized_text().cast("binary"), select_long_spans)
    return _strip_repeats(
        annotated_df.withColumn("repeats", long_spans), as_bytes=False
    )


def _strip_repeats(annotated_df: DataFrame, as_bytes: bool) -> DataFrame:
    def remove_spans(texts: Texts, repeats: pa.Array) -> list[pa.Array]:
        cleaned_texts = []
        for index, spans in enumerate(repeats.to_pylist()):
            text, bounds = texts[index], [
                0,
                *(bound for span in spans for bound in span.values()),
                None,
            ]
            parts = [text[start:end] for start, end in zip(bounds[::2], bounds[1::2])]
            if spans and not as_bytes:
                parts = [part.decode(errors="ignore").encode() for part in parts]
            cleaned_texts.append(b"".join(parts))
        return [pa.array(cleaned_texts, pa.binary() if as_bytes else pa.string())]

    output_schema = "text binary" if as_bytes else "text string"
    return add_text_columns(
        annotated_df, remove_spans, output_schema, using=["repeats"]
    )


def _find_candidate_passages(
    texts: DataFrame, length: int, workspace: Workspace
) -> DataFrame:
    """Return ranges with duplicate fingerprints: ``document``, ``offset``, ``text``, ``digest``."""

    def extract_fingerprints(batches: Iterator[pa.RecordBatch]) -> Records:
        for batch, batch_texts in iter_text_slices(batches):
            columns = compute_fingerprints(batch_texts, length)
            yield {"tag": batch.column("tag").take(columns.pop("text"))} | columns

    def extract_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, batch_texts in iter_text_slices(batches):
            row_idx, start, end = _find_covered_ranges(
                *_unpack_intervals(batch.column("marks"))
            )
            end = np.minimum(end, batch_texts.lengths[row_idx])
            row_idx, start, end = (
                column[end - start >= length] for column in (row_idx, start, end)
            )
            byte_ranges = map(
                slice,
                batch_texts.bounds[row_idx] + start,
                batch_texts.bounds[row_idx] + end,
            )
            passage_bytes = [
                batch_texts.data[byte_range].tobytes() for byte_range in byte_ranges
            ]
            passage_columns = {
                "offset": start,
                "text": pa.array(passage_bytes, pa.binary()),
            }
            yield pa.record_batch(
                {"document": batch.column("document").take(row_idx)} | passage_columns
            )

    tagged_df = texts.withColumn("tag", _tag())
    schema = StructType(
        [texts.schema["document"], *StructType.fromDDL("offset long, text binary")]
    )
    with HashWorkspace(texts.sparkSession) as temp_workspace:
        duplicates = find_duplicate_records(
            tagged_df.drop("document"),
            extract_fingerprints,
            _FINGERPRINT_SCHEMA,
            temp_workspace,
        )
        intervals = collect_set(_weighted_interval(col("start"), col("end"), 1)).alias(
            "marks"
        )
        candidate_docs = tagged_df.join(
            _repartition_and_group(duplicates, "tag").agg(intervals), "tag"
        )
        passages = candidate_docs.mapInArrow(extract_passages, schema)
        return workspace.store(
            passages.withColumn("digest", unhex(sha2("text", 256))), "passages"
        )


def _tag() -> Column:
    """Hash ``document`` to a compact key. Collisions only produce extra candidates."""
    return xxhash64("document")


def _find_passage_repeats(
    passages: DataFrame, length: int, workspace: Workspace
) -> DataFrame:
    """Return the repeated spans of the distinct passages: ``digest``, ``start`` and ``end``."""

    def extract_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, batch_texts in iter_text_slices(batches):
            for columns in sample_suffixes(batch_texts, length):
                passage_ids = batch.column("passage").take(columns.pop("text"))
                yield pa.record_batch({"passage": passage_ids} | columns)

    def merge_repeated_windows(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_idx, first, end = _find_covered_ranges(
                *_unpack_intervals(batch.column("marks"))
            )
            row_idx, start, end = _find_covered_ranges(
                row_idx, first, end - 1 + length, np.ones_like(row_idx)
            )
            yield pa.record_batch(
                dict(passage=batch["passage"].take(row_idx), start=start, end=end)
            )

    sampled_df = passages.select("passage", "text").mapInArrow(
        extract_suffixes, _SUFFIX_SCHEMA
    )
    # IDs are consecutive within a partition, so adding a hop offset gives the target suffix's ID.
    indexed_df = sampled_df.withColumns(
        {"id": monotonically_increasing_id()} | _digest("rim")
    )
    suffixes = workspace.store(indexed_df.drop("rim"), "suffixes")
    suffixes_with_windows = suffixes.filter(col("windows") > 0)
    join_hint = _choose_join_hint(suffixes)
    tied_suffixes = suffixes_with_windows.join(
        _rank_by_prefix_doubling(suffixes, join_hint, workspace).hint(join_hint), "id"
    )
    tied_suffixes = workspace.store(
        tied_suffixes.drop("id", "phrase", *HOP_COLUMNS), "tied"
    )

    first = col("first")
    until = col("until")
    num_windows = F.length("text").cast("long") - length + 1
    unique_windows = _lone_windows(tied_suffixes, passages, length, workspace)
    intervals = (
        tied_suffixes.select("passage", _weighted_interval(first, until, 1))
        .union(unique_windows.select("passage", _weighted_interval(first, until, -1)))
        .union(
            passages.filter(col("copies") > 1).select(
                "passage", _weighted_interval(lit(0), num_windows, 1)
            )
        )
    )
    by_passage = _repartition_and_group(intervals, "passage").agg(
        collect_list("mark").alias("marks")
    )
    spans = by_passage.mapInArrow(
        merge_repeated_windows, "passage long, start long, end long"
    )
    return spans.join(passages.select("passage", "digest"), "passage").drop("passage")


def _rank_by_prefix_doubling(
    suffixes: DataFrame, join_hint: str, workspace: Workspace
) -> DataFrame:
    """Return the ``id`` and final ``rank`` of every suffix whose core is not unique."""
    ranked_df = _rerank(
        suffixes.filter(col("phrases") > 0), ["phrase"], join_hint, workspace
    )
    finished_dfs, prefix_length = [], 1
    while True:
        finished_dfs.append(
            ranked_df.filter(col("phrases") <= prefix_length).select("id", "rank")
        )
        active_df = ranked_df.filter(col("phrases") > prefix_length)
        if prefix_length == MAX_PHRASES or active_df.isEmpty():
            return reduce(DataFrame.union, finished_dfs)
        hop_column = HOP_COLUMNS[prefix_length.bit_length() - 1]
        active_df = active_df.withColumn("partner", col("id") + col(hop_column)).drop(
            hop_column
        )
        partner_ranks = ranked_df.select(
            col("id").alias("partner"), col("rank").alias("later_rank")
        )
        # A suffix whose partner was discarded as unique is also unique, so the inner join drops it.
        pairs = workspace.store(
            active_df.join(partner_ranks.hint(join_hint), "partner").drop("partner"),
            "pairs",
        )
        prefix_length *= 2
        pairs = pairs.withColumn("covered", least("phrases", lit(prefix_length)))
        ranked_df = _rerank(
            pairs, ["rank", "later_rank", "covered"], join_hint, workspace
        )


def _rerank(
    suffixes: DataFrame, keys: list[str], join_hint: str, workspace: Workspace
) -> DataFrame:
    """Assign suffixes with equal keys their minimum ID as the rank, and drop unique suffixes."""
    key_stats = suffixes.groupBy(*keys).agg(
        F.min("id").alias("least"), F.count("*").alias("count")
    )
    tied_suffixes = salted_join(
        suffixes, key_stats.filter(col("count") > 1).hint(join_hint), keys, by="id"
    )
    hop_columns = [hop for hop in HOP_COLUMNS if hop in suffixes.columns]
    return workspace.store(
        tied_suffixes.select("id", "phrases", *hop_columns, col("least").alias("rank")),
        "ranks",
    )


def _lone_windows(
    tied_suffixes: DataFrame, passages: DataFrame, length: int, workspace: Workspace
) -> DataFrame:
    """Return unique windows that have a duplicated core: ``passage``, ``first`` and ``until``.

    Suffixes with identical cores and flanks have only repeated windows, and are collapsed to one
    representative. Windows are compared individually only for ranks with a unique flank. A core's
    flanks are compared in one group or, if there are many, split into several groups whose window
    counts are aggregated in Spark.
    """

    def add_flank_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, batch_texts in iter_text_slices(batches):
            row_idx = parent_indices(batch.column("rims").value_lengths().to_numpy())
            exploded = pa.RecordBatch.from_struct_array(batch.column("rims").flatten())
            exploded = exploded.append_column(
                "passage", batch.column("passage").take(row_idx)
            )
            exploded = exploded.append_column(
                "origin", pa.array(batch_texts.bounds[row_idx])
            )
            for flanks in slices(exploded, np.full(len(row_idx), length)):
                yield flanks.drop_columns("origin").append_column(
                    "bytes", _extract_flanks(flanks, batch_texts, length)
                )

    def compare_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("rims").value_lengths().to_numpy().astype(int) * length
            yield from map(_unmatched_windows, slices(batch, sizes))

    core_keys = ["rank", "phrases"]
    position_columns = ["passage", "first", "core_end"]
    lead_length = (col("anchor") - col("first")).alias("lead")
    flanks_df = tied_suffixes.groupBy(
        *core_keys, "windows", lead_length, "high", "low"
    ).agg(
        F.count("*").alias("count"),
        *(F.first(name).alias(name) for name in position_columns),
    )
    flanks_df = workspace.store(flanks_df.drop("high", "low"), "rims")
    num_groups = ceil(F.count("*") / _FLANKS_PER_GROUP).alias("groups")
    core_stats = flanks_df.groupBy(*core_keys).agg(
        num_groups, F.min("count").alias("least")
    )
    candidate_cores = core_stats.filter(col("least") == 1).hint(
        _choose_join_hint(flanks_df)
    )
    candidate_flanks = salted_join(flanks_df, candidate_cores, core_keys, by="passage")

    flank_metadata = struct(
        *core_keys, "groups", "first", "core_end", "lead", "windows", "count"
    )
    by_passage = candidate_flanks.groupBy("passage").agg(
        collect_list(flank_metadata).alias("rims")
    )
    with_text = by_passage.join(passages.select("passage", "text"), "passage")
    salt = pmod(F.hash("passage", "first"), "groups").alias("group")
    grouped = with_text.mapInArrow(add_flank_bytes, _FLANK_SCHEMA).groupBy(
        *core_keys, "groups", salt
    )
    flank = struct("passage", "first", "windows", "lead", "count", "bytes")
    unmatched_df = grouped.agg(collect_list(flank).alias("rims")).mapInArrow(
        compare_windows, _WINDOWS_SCHEMA
    )
    window_counts = unmatched_df.groupBy(*core_keys, "high", "low").agg(
        F.sum("count").alias("count"),
        *(F.min(x).alias(x) for x in ("passage", "first", "until")),
    )
    return window_counts.filter(col("count") == 1)


def _extract_flanks(flanks: pa.RecordBatch, texts: Texts, length: int) -> pa.Array:
    """Return the bytes before and after each core. ``origin`` is its text's offset in ``texts``."""
    names = ["origin", "first", "core_end", "lead", "windows"]
    origin, first, core_end, lead_length, windows = (
        flanks.column(name).to_numpy() for name in names
    )
    starts = np.stack([origin + first, origin + core_end], axis=1)
    return gather_byte_ranges(
        texts,
        starts,
        np.stack([lead_length, first + windows - 1 + length - core_end], axis=1),
    )


def _unmatched_windows(groups: pa.RecordBatch) -> pa.RecordBatch:
    """Return each group's unique windows, or all its windows if its core is split across groups.

    Consecutive unique windows are merged into one row, keyed by the hash of the first.
    """
    *numeric_columns, flank_bytes = groups.column("rims").flatten().flatten()
    passage_ids, first, windows, lead_length, count = (
        column.to_numpy().astype(int) for column in numeric_columns
    )
    flank_idx = parent_indices(windows)
    first = concat_ranges(first, windows)
    group_idx = parent_indices(groups.column("rims").value_lengths().to_numpy())[
        flank_idx
    ]
    high, low = _hash_windows(Texts(flank_bytes), lead_length, windows)

    keys = binary_array(
        np.stack([group_idx, high, low], axis=1), 3 * np.arange(len(flank_idx) + 1)
    )
    key_ids = keys.dictionary_encode().indices.to_numpy()
    is_partial = groups.column("groups").to_numpy()[group_idx] > 1
    selected_idx = np.flatnonzero(
        is_partial | (np.bincount(key_ids, count[flank_idx])[key_ids] == 1)
    )
    run_offsets = run_starts(
        flank_idx[selected_idx],
        selected_idx - np.arange(len(selected_idx)),
        selected_idx * is_partial[selected_idx],
    )
    start_idx = selected_idx[run_offsets]
    run_lengths = np.diff(run_offsets, append=len(selected_idx))
    columns = {
        name: groups.column(name).take(group_idx[start_idx])
        for name in ("rank", "phrases")
    }
    columns |= {
        "high": high[start_idx],
        "low": low[start_idx],
        "count": count[flank_idx[start_idx]],
    }
    columns |= {
        "passage": passage_ids[flank_idx[start_idx]],
        "first": first[start_idx],
        "until": first[start_idx] + run_lengths,
    }
    return pa.record_batch(columns)


def _hash_windows(
    flanks: Texts, lead_length: np.ndarray, windows: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the two halves of a 128-bit hash of the flank bytes within each window.

    Each half sums hashes of (byte, distance from the core), so it can be computed from prefix sums.
    """
    starts = concat_ranges(flanks.bounds[:-1], windows)
    ends = concat_ranges(flanks.bounds[1:] - windows + 1, windows)
    hashes = (concat_ranges(-lead_length, flanks.lengths) << 8 | flanks.data).view(
        np.uint64
    )
    prefix_sums = np.zeros(len(hashes) + 1, np.uint64)
    for _ in range(2):
        hashes = mix64(hashes + GOLDEN_RATIO_64)
        np.cumsum(hashes, out=prefix_sums[1:])
        yield (prefix_sums[ends] - prefix_sums[starts]).view(np.int64)


def _choose_join_hint(stored_df: DataFrame) -> str:
    """Choose a shuffle hash join if tables up to this size fit in memory, otherwise sort-merge."""
    num_partitions = int(
        stored_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return (
        "shuffle_hash"
        if stored_df.count() <= num_partitions * _MOST_HASHED_ROWS
        else "merge"
    )


def _repartition_and_group(rows: DataFrame, key: str) -> GroupedData:
    """Repartition before ``groupBy``, for keys too scattered to gain from map-side aggregation."""
    return rows.repartition(key).groupBy(key)


def _digest(*columns: str | Column) -> dict[str, Column]:
    """Return the two halves of a 128-bit hash, which is shuffled in place of the flank bytes."""
    return {"high": xxhash64(lit(1), *columns), "low": xxhash64(lit(2), *columns)}


def _weighted_interval(start: Column, end: Column, weight: int) -> Column:
    fields = {"start": start, "end": end, "weight": lit(weight)}
    return struct(
        *(field.cast("long").alias(name) for name, field in fields.items())
    ).alias("mark")


def _unpack_intervals(interval_lists: pa.ListArray) -> list[np.ndarray]:
    """Flatten a column of interval lists into row index, start, end and weight arrays."""
    fields = (field.to_numpy() for field in interval_lists.flatten().flatten())
    return [parent_indices(interval_lists.value_lengths().to_numpy()), *fields]


def _find_covered_ranges(
    row_idx: np.ndarray, start: np.ndarray, end: np.ndarray, weight: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each row's maximal ranges with a positive total weight, using a sweep line."""
    endpoints, inverse_idx = np.unique(
        np.tile(row_idx, 2) << 32 | np.append(start, end), return_inverse=True
    )
    is_covered = np.cumsum(np.bincount(inverse_idx, np.append(weight, -weight))) > 0
    bounds = endpoints[run_starts(np.append(False, is_covered))[1:] - 1]
    return bounds[::2] >> 32, bounds[::2] & 0xFFFFFFFF, bounds[1::2] & 0xFFFFFFFF
