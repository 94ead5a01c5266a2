"""Content-defined sampling of text positions, so that identical windows get the same samples.

The *anchor* (minimizer) of a position is the one among the next few whose 8-byte gram has the
minimum hash, with ties going to the leftmost (Schleimer, Wilkerson and Aiken, "Winnowing", 2003).
Adjacent windows usually share an anchor, so a single row can represent all of them.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from candlemill.llm.batches import Texts, binary_array, lengths_to_offsets, run_starts
from candlemill.llm.hashing import GOLDEN_RATIO_64, sliding_uint64, mix64

MAX_PHRASES = 8
HOP_COLUMNS = [f"hop{r}" for r in range(MAX_PHRASES.bit_length() - 1)]

_BLOCK_SIZE = 1 << 15
_ROWS_PER_BATCH = 1 << 13
_LOW_32_MASK = np.uint64(0xFFFFFFFF)


def find_anchors(data: np.ndarray, num_candidates: int) -> np.ndarray:
    """Return each position's anchor among the ``num_candidates`` positions starting there."""
    grams = sliding_uint64(data.tobytes() + bytes(num_candidates))
    anchors = np.empty(len(data), np.uint32)
    for start in range(0, len(data), _BLOCK_SIZE):
        block = grams[start : min(start + _BLOCK_SIZE, len(data)) + num_candidates - 1]
        minima = block * GOLDEN_RATIO_64 & ~_LOW_32_MASK | np.arange(
            start, start + len(block), dtype=np.uint64
        )
        covered = 1
        while covered < num_candidates:
            step = min(covered, num_candidates - covered)
            minima = np.minimum(minima[:-step], minima[step:])
            covered = covered + step
        anchors[start : start + _BLOCK_SIZE] = minima.astype(np.uint32)
    return anchors


@dataclass(frozen=True)
class Runs:
    """Runs of positions sharing an anchor, by ``text`` index, ``first`` position and ``count``."""

    text: np.ndarray
    first: np.ndarray
    count: np.ndarray
    anchor: np.ndarray

    @classmethod
    def of(cls, texts: Texts, anchors: np.ndarray, min_remaining: int) -> "Runs":
        """Build runs from positions with at least ``min_remaining`` bytes left in their text."""
        is_start = texts.first_bytes()
        is_start[run_starts(anchors)] = True
        first = np.flatnonzero(is_start)
        text_idx = np.searchsorted(texts.bounds, first, "right") - 1
        end = np.minimum(
            np.append(first[1:], len(anchors)),
            texts.bounds[text_idx + 1] - min_remaining + 1,
        )
        valid = end > first
        return cls(
            text_idx[valid],
            first[valid],
            (end - first)[valid],
            anchors[first[valid]].astype(int),
        )

    def without_echoes(self, is_duplicate: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Collapse consecutive duplicate runs to two, which is enough to detect the repeat.

        Periodic text has an anchor in every period. Returns the indices of the retained runs and
        of the last run that each one represents.
        """
        retained = np.flatnonzero(~(is_duplicate & np.roll(is_duplicate, 1)))
        return retained, np.append(retained, len(is_duplicate))[1:] - 1


def compute_fingerprints(texts: Texts, window_size: int) -> dict[str, np.ndarray]:
    """Return hashed byte ranges that cover every window of ``window_size`` bytes.

    The columns are ``text``, ``start``, ``end`` and ``hash``. The hash covers half a window,
    starting at the anchor shared by the range's windows. A repeated window produces the same hash
    in another range, so a range with a unique hash contains no repeated window.
    """
    half_window = window_size // 16 * 8
    runs = Runs.of(
        texts, find_anchors(texts.data, window_size - half_window + 1), window_size
    )
    grams = sliding_uint64(texts.data.tobytes())
    hashes = np.zeros(len(runs.anchor), np.uint64)
    for offset in range(0, half_window, 8):
        hashes = mix64(hashes + grams[runs.anchor + offset])
    is_duplicate = np.ones(len(hashes), bool)
    is_duplicate[run_starts(runs.text, hashes)] = False
    retained, last = runs.without_echoes(is_duplicate)
    text_idx = runs.text[retained]
    text_start = texts.bounds[runs.text[retained]]
    start = runs.first[retained] - text_start
    end = (runs.first + runs.count)[last] - 1 + window_size - text_start
    return {
        "text": text_idx,
        "start": start,
        "end": end,
        "hash": hashes[retained].view(np.int64),
    }


def sample_suffixes(
    texts: Texts, window_size: int
) -> Iterator[dict[str, np.ndarray | pa.Array]]:
    """Yield batches of columns describing the suffixes that start at anchors, in text order.

    A suffix is parsed as a chain of phrases, each spanning from one anchor to a later one. Its
    *core* is the first ``phrases`` of them, from ``anchor`` to ``core_end``: as many as fit in
    every window that can have this anchor. ``phrase`` holds the first one. ``HOP_COLUMNS[r]`` is
    the row offset to the suffix whose 2^r phrases end where this suffix's 2^(r+1) phrases, or its
    core, end.

    The anchor is shared by ``windows`` windows starting at ``first``, and ``rim`` holds their
    bytes outside the core. The row represents all windows that start before ``until``. Positions
    are relative to the start of the row's ``text``.
    """
    num_candidates = window_size // 6
    lookahead = num_candidates + 7
    min_suffix_len = window_size - num_candidates + 1
    min_phrase_len = (min_suffix_len - lookahead) // (MAX_PHRASES + 1) + 1
    anchors = find_anchors(texts.data, num_candidates)
    runs = Runs.of(texts, anchors, lookahead)
    text_end = texts.bounds[runs.text + 1]

    next_anchor = anchors[np.minimum(runs.anchor + min_phrase_len, len(anchors) - 1)]
    next_run = np.minimum(
        np.searchsorted(runs.anchor, next_anchor), len(next_anchor) - 1
    )
    last_start = (
        np.minimum(runs.anchor + min_suffix_len, text_end) - lookahead - min_phrase_len
    )
    window_counts = np.clip(text_end - window_size + 1 - runs.first, 0, runs.count)
    retained, last = runs.without_echoes(
        _find_duplicate_runs(texts, runs, window_counts, window_size)
    )

    for offset in range(0, len(retained), _ROWS_PER_BATCH):
        rows, last_rows = (
            indices[offset : offset + _ROWS_PER_BATCH] for indices in (retained, last)
        )
        phrase_counts, chain = _build_phrase_chains(
            rows, runs.anchor, next_run, last_start[rows]
        )
        first = runs.first[rows]
        anchor = runs.anchor[rows]
        core_end = runs.anchor[chain[:, -1]]
        hop_sizes = 1 << np.arange(len(HOP_COLUMNS))
        hop_targets = np.take_along_axis(
            chain, np.clip(phrase_counts[:, None] - hop_sizes, 0, hop_sizes), axis=1
        )
        hops = last.searchsorted(hop_targets) - last.searchsorted(rows)[:, None]

        rim_end = first + window_counts[rows] - 1 + window_size
        rim_lengths = np.stack([anchor - first, rim_end - core_end], axis=1) * (
            window_counts[rows, None] > 0
        )
        text_start = texts.bounds[runs.text[rows]]
        int_columns = {
            "text": runs.text[rows],
            "first": first - text_start,
            "windows": window_counts[rows],
            "until": runs.first[last_rows] + window_counts[last_rows] - text_start,
            "anchor": anchor - text_start,
            "core_end": core_end - text_start,
            "phrases": phrase_counts,
            **dict(zip(HOP_COLUMNS, hops.T)),
        }
        yield {
            name: column.astype(np.int32) for name, column in int_columns.items()
        } | {
            "phrase": gather_byte_ranges(
                texts, anchor[:, None], (runs.anchor[chain[:, 1]] - anchor)[:, None]
            ),
            "rim": gather_byte_ranges(
                texts, np.stack([first, core_end], axis=1), rim_lengths
            ),
        }


def _find_duplicate_runs(
    texts: Texts, runs: Runs, window_counts: np.ndarray, window_size: int
) -> np.ndarray:
    """Return a mask of the runs whose windows are byte-identical to the previous run's."""
    is_candidate = window_counts > 0
    is_candidate[run_starts(runs.text, window_counts)] = False
    grams = sliding_uint64(texts.data.tobytes())
    matches = np.flatnonzero(is_candidate)
    for offset in range(0, window_counts.max(initial=0) + window_size, 8):
        positions = runs.first[matches] + np.minimum(
            offset, window_counts[matches] - 1 + window_size - 8
        )
        matches = matches[grams[positions] == grams[positions - window_counts[matches]]]
    return np.isin(np.arange(len(is_candidate)), matches)


def _build_phrase_chains(
    rows: np.ndarray, anchor: np.ndarray, next_run: np.ndarray, last_start: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's core phrase count and the rows reached after 0, 1, 2, ... phrases."""
    chain = [rows]
    for _ in range(MAX_PHRASES):
        chain.append(
            np.where(anchor[chain[-1]] <= last_start, next_run[chain[-1]], chain[-1])
        )
    chain = np.stack(chain, axis=1)
    return np.count_nonzero(np.diff(chain), axis=1), chain


def gather_byte_ranges(
    texts: Texts, starts: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    """Concatenate the byte ranges in each row of the ``starts`` and ``lengths`` matrices."""
    min_start, width = starts.min(), lengths.max()
    data = np.append(
        texts.data[min_start : starts.max() + width], np.zeros(width, np.uint8)
    )
    padded = sliding_window_view(data, width)[starts - min_start]
    mask = sliding_window_view(np.arange(2 * width) < width, width)[width - lengths]
    return binary_array(padded[mask], lengths_to_offsets(lengths.sum(axis=1)))
