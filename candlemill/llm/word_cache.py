"""Cache token ids by word to avoid tokenizing the same word repeatedly."""

import os
from collections.abc import Callable, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from candlemill.llm.batches import (
    WHITESPACE,
    Texts,
    binary_array,
    lengths_to_offsets,
    byte_lookup_table,
    unpack_binary_array,
)
from candlemill.llm.hashing import hash_byte_ranges
from candlemill.sources.files import Location

_MAX_WORDS = 1 << 21
_BYTES_PER_WORD = 16
_SLOTS_PER_WORD = 4

_IS_WHITESPACE = byte_lookup_table(WHITESPACE)
_IS_PUNCTUATION = byte_lookup_table(b".,;:!?#$%&*")
_IS_PRINTABLE = byte_lookup_table(range(0x21, 0x7F))
_IS_LETTER = byte_lookup_table([*range(0x41, 0x5B), *range(0x61, 0x7B)])
# UTF-8 lead bytes for U+00C0 to U+07FF, a range that contains no whitespace.
_IS_TWO_BYTE_LEAD = byte_lookup_table(range(0xC3, 0xE0))


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return a tokenizer file's URI on the submitting machine, by default in ``$TOKENIZER_DIR``."""
    return f"file://{os.path.abspath(folder or os.environ['TOKENIZER_DIR'])}/{name}"


def read_tokenizer(spark: SparkSession, path: str) -> str:
    """Read a tokenizer's JSON. It is shipped with the job, so executors need no local copy."""
    return Location(spark, path).read_text()


def find_word_boundaries(texts: Texts) -> np.ndarray:
    """Return byte offsets that are pre-token boundaries regardless of context.

    These are the start of each text, whitespace after non-whitespace, and common punctuation
    after a letter. This assumes the usual pre-tokenization into letters, digits, punctuation and
    whitespace.
    """
    data = texts.data
    is_boundary = texts.first_bytes()
    space_idx, punct_idx = (
        np.flatnonzero(table.take(data[2:])) + 2
        for table in (_IS_WHITESPACE, _IS_PUNCTUATION)
    )
    is_boundary[
        space_idx[
            _IS_PRINTABLE[data[space_idx - 1]] | _IS_TWO_BYTE_LEAD[data[space_idx - 2]]
        ]
    ] = True
    is_boundary[punct_idx[_IS_LETTER[data[punct_idx - 1]]]] = True
    return np.flatnonzero(is_boundary)


class _ByteStringPool:
    """Indexed byte strings in preallocated arrays, using far less memory than Python objects."""

    def __init__(self, capacity: int) -> None:
        self._data = np.empty(capacity * _BYTES_PER_WORD, np.uint8)
        self._bounds = np.zeros(capacity + 1, np.int32)

    def has_room(self, start: int, items: Texts) -> bool:
        free_bytes = len(self._data) - self._bounds[start]
        return start + len(items) < len(self._bounds) and len(items.data) <= free_bytes

    def put(self, start: int, items: Texts) -> None:
        offsets = self._bounds[start] + items.bounds
        self._bounds[start : start + len(offsets)] = offsets
        self._data[offsets[0] : offsets[-1]] = items.data

    def take(self, indices: np.ndarray) -> pa.BinaryArray:
        buffers = [None, pa.py_buffer(self._bounds), pa.py_buffer(self._data)]
        return pa.Array.from_buffers(
            pa.binary(), indices.max(initial=0) + 1, buffers
        ).take(indices)


class WordCache:
    """Encodes texts by splitting at ``find_word_boundaries`` and caching each word's token ids.

    The cache is direct-mapped: a word is compared with the single entry in its hash slot, and index
    0 marks an empty slot. When full, it evicts the most recently added words, which tend to be the
    rarest. Neither eviction nor hash collisions affect the result.
    """

    def __init__(
        self,
        encode: Callable[[list[bytes]], list[Sequence[int]]],
        dtype: type,
        capacity: int = _MAX_WORDS,
    ) -> None:
        self._encode, self._dtype = encode, dtype
        self._words = _ByteStringPool(capacity)
        self._ids = _ByteStringPool(capacity)
        self._count = 1
        self._slots = np.zeros(capacity * _SLOTS_PER_WORD, np.int32)

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        boundaries = find_word_boundaries(texts)
        words = binary_array(
            texts.data, np.append(boundaries, len(texts.data))
        ).dictionary_encode()
        ids, offsets = unpack_binary_array(
            self._look_up(words.dictionary).take(words.indices), self._dtype
        )
        return ids, offsets[np.searchsorted(boundaries, texts.bounds)]

    def _look_up(self, words: pa.BinaryArray) -> pa.BinaryArray:
        """Return the packed token ids of distinct words, encoding and caching any misses."""
        word_bytes = Texts(words)
        hashes = hash_byte_ranges(
            word_bytes.data.tobytes(), word_bytes.bounds[:-1], word_bytes.bounds[1:]
        )
        slots = hashes % len(self._slots)
        entry_idx = self._slots[slots]
        is_miss = pc.not_equal(self._words.take(entry_idx), words)
        new_words = words.filter(is_miss)
        encoded = self._encode(new_words.to_numpy(zero_copy_only=False).tolist())
        ids = np.fromiter(chain.from_iterable(encoded), self._dtype)
        new_ids = binary_array(ids, lengths_to_offsets(list(map(len, encoded))))
        packed_ids = pc.replace_with_mask(self._ids.take(entry_idx), is_miss, new_ids)
        self._remember(slots[np.array(is_miss)], Texts(new_words), Texts(new_ids))
        return packed_ids

    def _remember(self, slots: np.ndarray, words: Texts, ids: Texts) -> None:
        if self._words.has_room(self._count, words) and self._ids.has_room(
            self._count, ids
        ):
            self._words.put(self._count, words)
            self._ids.put(self._count, ids)
            self._slots[slots] = self._count + np.arange(len(slots))
            self._count += len(slots)
        else:
            self._count -= self._count // 4
            self._slots[self._slots >= self._count] = 0
