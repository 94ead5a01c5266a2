"""Vectorized hashing of byte ranges."""

import numpy as np

from candlemill.llm.batches import (
    Texts,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_starts,
)

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * _MULTIPLIERS[0]
    values = (values ^ (values >> np.uint64(27))) * _MULTIPLIERS[1]
    return values ^ (values >> np.uint64(31))


def sliding_uint64(data: bytes) -> np.ndarray:
    """Read a little-endian uint64 at every byte offset, zero-padding past the end."""
    return np.ndarray((len(data),), "<u8", data + bytes(8), strides=(1,))


def prefix_uint64(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Read up to the first eight bytes of each byte range as a uint64."""
    return sliding_uint64(data)[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]


def hash_words(texts: Texts, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash the given words with ``hash_byte_ranges`` after lowercasing ASCII letters."""
    return hash_byte_ranges(texts.data.tobytes().lower(), starts, ends)


def hash_byte_ranges(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each byte range. Ranges can have any nonzero length."""
    block_counts = (ends - starts + 7) // 8
    range_idx = parent_indices(block_counts)
    block_starts = starts[range_idx] + 8 * concat_ranges(
        np.zeros_like(block_counts), block_counts
    )
    remaining = ends[range_idx] - block_starts
    values = prefix_uint64(data, block_starts, remaining)
    block_hashes = mix64(mix64(values) + remaining.astype(np.uint64) * GOLDEN_RATIO_64)
    return np.add.reduceat(block_hashes, lengths_to_offsets(block_counts)[:-1])


def distinct_per_text(
    hashes: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate each text's hashes, returning them with the new per-text counts.

    ``counts`` is the number of input hashes for each text.
    """
    hashes = hashes.copy()
    offsets = lengths_to_offsets(counts).tolist()
    text_idx = parent_indices(counts)
    for start, end in zip(offsets, offsets[1:]):
        hashes[start:end].sort()
    distinct = run_starts(text_idx, hashes)
    return hashes[distinct], np.bincount(text_idx[distinct], minlength=len(counts))


def build_shingle_sets(texts: Texts, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of each text's distinct ``width``-word shingles, and the per-text counts.

    A text with fewer than ``width`` words forms a single shingle. A text with no words has none.
    """
    starts, ends = texts.words()
    word_hashes = hash_words(texts, starts, ends)
    word_counts = texts.count(starts)
    padding = np.where(word_counts > 0, np.maximum(width - word_counts, 0), 0)
    word_hashes = np.insert(word_hashes, np.repeat(np.cumsum(word_counts), padding), 0)
    shingle_counts = np.maximum(word_counts + padding - width + 1, 0)
    shingle_starts = concat_ranges(
        lengths_to_offsets(word_counts + padding)[:-1], shingle_counts
    )
    shingles = word_hashes[shingle_starts]
    for offset in range(1, width):
        shingles = shingles * _MULTIPLIERS[1] + word_hashes[shingle_starts + offset]
    return distinct_per_text(shingles, shingle_counts)
