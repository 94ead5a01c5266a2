"""Find documents that share a long passage, measured in words rather than bytes.

One row per window of ``min_words`` words would be several times the size of the corpus, so
consecutive windows with the same anchor (see ``anchors``) are merged into one *passage* record
(a "stretch" in column and table names). No step introduces false negatives:

1. Prune passages whose anchor words occur in no other document, as none of their windows is shared.
2. Mark documents that share an entire passage as matched.
3. Compare the remaining documents' windows individually with those at the same anchors, using one
   representative for each group of identical passages.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, min_by, struct, xxhash64

from candlemill.llm.anchors import Runs, find_anchors
from candlemill.llm.batches import (
    Texts,
    binary_array,
    lengths_to_offsets,
    document_key,
    parent_indices,
    concat_ranges,
    run_starts,
    iter_text_slices,
    limit_arrow_batch_size,
)
from candlemill.llm.hashing import prefix_uint64, mix64, hash_byte_ranges
from candlemill.llm.recurring import Records, find_duplicate_records
from candlemill.llm.workspace import HashWorkspace, Workspace
from candlemill.operators.skew import salted_join

_MIN_WORDS = 8
_PASSAGE_SCHEMA = "document long, first int, windows int, hash long, whole long"
_WINDOW_SCHEMA = "document long, hash long"


def document_hash() -> Column:
    """Return the join key that identifies a document in ``find_documents_sharing_passages``."""
    return xxhash64(document_key())


def find_documents_sharing_passages(docs: DataFrame, min_words: int = 51) -> DataFrame:
    """Return each distinct ``document`` that shares ``min_words`` consecutive words with another.

    Join the result to ``docs`` on ``document_hash()``. Words are split on any run of ASCII
    whitespace and are case-sensitive. Every document containing the passage is returned, including
    the first. Rows with the same id and text count as one document. Null, empty or short texts
    never match.
    """
    if min_words < _MIN_WORDS:
        raise ValueError(f"min_words must be {_MIN_WORDS} or more")
    limit_arrow_batch_size(docs.sparkSession)
    texts = docs.select(document_hash().alias("document"), col("text").cast("binary"))
    with HashWorkspace(docs.sparkSession) as workspace:
        candidates = _find_candidate_passages(texts, min_words, workspace)
        distinct_passages = candidates.groupBy("hash", "whole", "windows").agg(
            _has_multiple_documents().alias("shared"),
            F.min("document").alias("document"),
            min_by("first", "document").alias("first"),
        )
        distinct_passages = workspace.store(distinct_passages, "distinct-stretches")
        shared_hashes = distinct_passages.filter("shared").select("whole")
        matched_passages = salted_join(
            candidates, shared_hashes, ["whole"], by="document", how="left_semi"
        )
        matched_docs = workspace.store(
            matched_passages.select("document").distinct(), "settled"
        )

        unmatched_passages = distinct_passages.filter(~col("shared")).join(
            matched_docs, "document", "left_anti"
        )
        anchors_to_check = unmatched_passages.select("hash").distinct()
        passages_to_check = salted_join(
            distinct_passages, anchors_to_check, ["hash"], by="whole", how="left_semi"
        )
        window_matches = _find_documents_sharing_windows(
            passages_to_check, texts, min_words, workspace
        )
        return workspace.keep(
            matched_docs.union(window_matches).distinct(), "sharing-documents"
        )


class _Words:
    """Concatenated word hashes for a batch of texts. Text ``i`` starts at word ``bounds[i]``."""

    def __init__(self, texts: Texts) -> None:
        data, (starts, ends) = texts.data.tobytes(), texts.words()
        lengths = ends - starts
        hashes = mix64(prefix_uint64(data, starts, lengths)) + lengths.astype(np.uint64)
        long_word_idx = np.flatnonzero(lengths > 8)
        hashes[long_word_idx] += hash_byte_ranges(
            data, starts[long_word_idx] + 8, ends[long_word_idx]
        )
        self.bounds = lengths_to_offsets(texts.count(starts))
        # One hash byte per word is enough to select anchors, but not to compare passages.
        self.outline = Texts(binary_array(hashes.astype(np.uint8), self.bounds))
        for step in (1, 2, 4):
            hashes = mix64(hashes[:-step]) + hashes[step:]
        self._eights = hashes

    def hashes(self, starts: np.ndarray, width: int) -> np.ndarray:
        """Return a 64-bit hash of the ``width`` words (at least 8) at each start position."""
        hashes = np.zeros(len(starts), np.uint64)
        for offset in range(0, width, 8):
            hashes = mix64(hashes + self._eights[starts + min(offset, width - 8)])
        return hashes


def _find_candidate_passages(
    texts: DataFrame, width: int, workspace: Workspace
) -> DataFrame:
    """Return the passages whose anchor ``hash`` occurs in more than one document.

    A passage covers ``windows`` windows starting at word ``first``; ``whole`` is its content hash.
    """
    anchor_width = max(width // 3, _MIN_WORDS)

    def extract_passages(batches: Iterator[pa.RecordBatch]) -> Records:
        for batch, batch_texts in iter_text_slices(batches):
            words = _Words(batch_texts)
            runs = Runs.of(
                words.outline,
                find_anchors(words.outline.data, width - anchor_width + 1),
                width,
            )
            # The first and last windows of a passage overlap, so together they cover all its words.
            head, tail = (
                words.hashes(runs.first + offset, width)
                for offset in (0, runs.count - 1)
            )
            passage_hashes = mix64(head + runs.count.astype(np.uint64)) + tail
            # Periodic text repeats the same passage every period, so drop consecutive duplicates.
            keep_idx = run_starts(runs.text, passage_hashes)
            yield {
                "document": batch.column("document").take(runs.text[keep_idx]),
                "first": (runs.first - words.bounds[runs.text])[keep_idx].astype(
                    np.int32
                ),
                "windows": runs.count[keep_idx].astype(np.int32),
                "hash": words.hashes(runs.anchor[keep_idx], anchor_width).view(
                    np.int64
                ),
                "whole": passage_hashes[keep_idx].view(np.int64),
            }

    with HashWorkspace(texts.sparkSession) as temp_workspace:
        candidates = find_duplicate_records(
            texts, extract_passages, _PASSAGE_SCHEMA, temp_workspace, across="document"
        )
        return workspace.store(candidates, "suspect-stretches")


def _find_documents_sharing_windows(
    passages: DataFrame, texts: DataFrame, width: int, workspace: Workspace
) -> DataFrame:
    """Explode distinct passages into windows and return the ``document`` of each shared window."""

    def explode_windows(batches: Iterator[pa.RecordBatch]) -> Records:
        for batch, batch_texts in iter_text_slices(batches):
            words = _Words(batch_texts)
            passage_lists = batch.column("stretches")
            first_word, window_counts, is_shared = passage_lists.flatten().flatten()
            row_idx = parent_indices(passage_lists.value_lengths().to_numpy())
            passage_idx = parent_indices(window_counts.to_numpy())
            starts = concat_ranges(
                words.bounds[row_idx] + first_word.to_numpy(), window_counts.to_numpy()
            )
            yield {
                "document": batch.column("document").take(row_idx[passage_idx]),
                "recurs": is_shared.take(passage_idx),
                "hash": words.hashes(starts, width).view(np.int64),
            }

    passages_agg = collect_list(struct("first", "windows", "shared")).alias("stretches")
    by_document = passages.groupBy("document").agg(passages_agg)
    with_text = texts.join(by_document.hint("shuffle_hash"), "document")
    duplicates = find_duplicate_records(
        with_text, explode_windows, _WINDOW_SCHEMA, workspace, across="document"
    )
    return duplicates.select("document")


def _has_multiple_documents() -> Column:
    """Return an aggregate that is true if the group contains more than one document."""
    return F.min("document") < F.max("document")
