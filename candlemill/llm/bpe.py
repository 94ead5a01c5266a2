"""Byte-level byte-pair encoding (BPE) with a backtracking encoder and an offset-table decoder.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is
*compatible*: encoding just the pair's bytes yields the same two tokens. Merges therefore never need
to be replayed. The encoder takes the longest token that an Aho-Corasick automaton matches at the
current position, tries shorter ones until one is compatible with the previous token, and backtracks
if none is. It never re-enters a position it has backtracked from, so it runs in linear time.
"""

import json
import math
import re
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from tokenizers.pre_tokenizers import ByteLevel

from candlemill.llm.batches import (
    Texts,
    add_text_columns,
    lengths_to_offsets,
    list_array,
    cache_per_worker,
    concat_ranges,
    slices,
)
from candlemill.llm.word_cache import WordCache, read_tokenizer

_MOST_PAIRS = 340_000

# Vocabulary files map these bytes to the same code points, and the rest to U+0100 and up, in order.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_SYMBOL_TO_BYTE = dict(
    enumerate(sorted(set(range(256)) - set(_PRINTABLE_BYTES)), start=0x100)
)


class Encoder:
    """Backtracking BPE encoder built from the parsed JSON of a byte-level tokenizer file."""

    def __init__(self, spec: dict) -> None:
        vocabulary = spec["model"]["vocab"]
        self._size = max(vocabulary.values()) + 1
        self._rank_of_pair: dict[int, int] = {}
        # The (rank, left, right) of the merge that produces each token. Single bytes have rank -1.
        self._origin = [(-1, token, token) for token in range(self._size)]
        for rank, merge in enumerate(spec["model"]["merges"]):
            first, second = merge.split(" ") if isinstance(merge, str) else merge
            left = vocabulary[first]
            right = vocabulary[second]
            self._rank_of_pair[left * self._size + right] = rank
            self._origin[vocabulary[first + second]] = (rank, left, right)
        self._compatible: dict[int, bool] = {}

        # Each match is (token, length, match for the longest token that is a proper prefix of it).
        self._automaton = ahocorasick.Automaton()
        reachable = self._reachable_tokens(vocabulary)
        for symbols in sorted(vocabulary, key=len):
            if vocabulary[symbols] in reachable:
                prefixes = (symbols[:-i] for i in range(1, len(symbols)))
                prefix_matches = (
                    self._automaton.get(prefix, None) for prefix in prefixes
                )
                fallback = next(filter(None, prefix_matches), None)
                self._automaton.add_word(
                    symbols, (vocabulary[symbols], len(symbols), fallback)
                )
        self._automaton.make_automaton()

        self._splitter = ByteLevel(add_prefix_space=False, use_regex=True)
        self._special = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        longest_first = sorted(self._special, key=len, reverse=True)
        self._special_text = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

    def encode(self, text: str) -> list[int]:
        """Encode ``text`` as token ids, mapping any special-token strings to their own ids."""
        ids = []
        for part in self._special_text.split(text):
            if part in self._special:
                ids.append(self._special[part])
            else:
                for symbols, _ in self._splitter.pre_tokenize_str(part):
                    ids += self._backtrack(symbols)
        return ids

    def _backtrack(self, symbols: str) -> list[int]:
        # Matches are ordered by end position, so the last one for each start is the longest.
        candidates = [None] * len(symbols)
        for end, match in self._automaton.iter(symbols):
            candidates[end + 1 - match[1]] = match
        tokens = []
        starts = []
        pos = 0
        size = len(symbols)
        while pos < size:
            if not candidates[pos]:
                tokens.pop()
                pos = starts.pop()
                continue
            token, length, candidates[pos] = candidates[pos]
            if not tokens or self._are_compatible(tokens[-1], token):
                tokens.append(token)
                starts.append(pos)
                pos += length
        return tokens

    def _are_compatible(self, left: int, right: int) -> bool:
        """Return whether two adjacent tokens are compatible, caching the result."""
        pair = left * self._size + right
        is_compatible = self._compatible.get(pair)
        if is_compatible is None:
            if len(self._compatible) >= _MOST_PAIRS:
                self._compatible.clear()
            is_compatible = self._compatible[pair] = self._border_holds(
                left, right, math.inf
            )
        return is_compatible

    def _border_holds(self, left: int, right: int, rank_limit: float) -> bool:
        """Return True if no merge ranked below ``rank_limit`` crosses the two tokens' boundary.

        Undoes their merges in reverse order, checking the subtokens on each side of the boundary.
        """
        while self._rank_of_pair.get(left * self._size + right, math.inf) >= rank_limit:
            left_rank, _, left_suffix = self._origin[left]
            right_rank, right_prefix, _ = self._origin[right]
            if left_rank > right_rank:
                left, rank_limit = left_suffix, left_rank
            elif right_rank >= 0:
                # Equal-rank merges apply left to right, so the one at the boundary takes priority.
                right, rank_limit = right_prefix, right_rank + 1
            else:
                return True
        return False

    def _reachable_tokens(self, vocabulary: dict[str, int]) -> set[int]:
        """Return the tokens that are the encoding of their own bytes. Others are never emitted."""
        reachable = {
            token for symbols, token in vocabulary.items() if len(symbols) == 1
        }
        for (rank, left, right), token in sorted(zip(self._origin, range(self._size))):
            if {left, right} <= reachable and self._border_holds(left, right, rank):
                reachable.add(token)
        return reachable


class Decoder:
    """BPE decoder backed by a contiguous buffer of token bytes and an offset table."""

    def __init__(self, spec: dict) -> None:
        id_to_bytes = {
            token: symbols.translate(_SYMBOL_TO_BYTE).encode("latin-1")
            for symbols, token in spec["model"]["vocab"].items()
        } | {token["id"]: token["content"].encode() for token in spec["added_tokens"]}
        self._unknown = max(id_to_bytes) + 1
        tokens = [id_to_bytes.get(token, b"") for token in range(self._unknown + 1)]
        self._bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self._offsets = lengths_to_offsets(list(map(len, tokens)))
        self._lengths = np.diff(self._offsets)

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode each slice of ``ids`` between consecutive ``offsets`` into a string."""
        ids = np.where((ids >= 0) & (ids < self._unknown), ids, self._unknown)
        lengths = self._lengths[ids]
        data = self._bytes[concat_ranges(self._offsets[ids], lengths)].tobytes()
        byte_offsets = lengths_to_offsets(lengths)[offsets].tolist()
        texts = [
            data[start:end].decode(errors="replace")
            for start, end in zip(byte_offsets, byte_offsets[1:])
        ]
        return pa.array(texts, pa.string())


def encode_texts(
    docs: DataFrame, tokenizer_path: str, round_trip: bool = False
) -> DataFrame:
    """Replace ``text`` with token ``ids`` that match the tokenizers library, without a shuffle.

    ``tokenizer_path`` points to a byte-level BPE file. Null or empty text produces no ids, and
    texts are never truncated. If ``round_trip`` is set, a ``decoded`` column is appended with the
    ids decoded back to text.
    """
    get_codec = cache_per_worker(
        docs.sparkSession, _build_codec, _read_validated_tokenizer(docs, tokenizer_path)
    )

    def encode(texts: Texts) -> list[pa.Array]:
        word_cache, decoder = get_codec()
        ids, offsets = word_cache.encode(texts)
        return [
            list_array(ids, offsets),
            *([decoder.decode(ids, offsets)] if round_trip else []),
        ]

    columns_ddl = "ids array<int>, decoded string" if round_trip else "ids array<int>"
    return add_text_columns(docs, encode, columns_ddl, keep_text=False)


def decode_ids(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """Replace ``ids`` with the decoded ``text``, without a shuffle.

    Special tokens are included in the output. Null lists decode to empty strings, null and unknown
    ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
    """
    source = _read_validated_tokenizer(encoded, tokenizer_path)
    get_decoder = cache_per_worker(
        encoded.sparkSession, lambda text: Decoder(json.loads(text)), source
    )
    encoded = encoded.drop("text")
    schema = encoded.drop("ids").withColumn("text", lit(None).cast("string")).schema

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, 4 * _list_lengths(batch)):
                ids = rows.column("ids").flatten().fill_null(-1).to_numpy()
                texts = get_decoder().decode(
                    ids, lengths_to_offsets(_list_lengths(rows))
                )
                yield pa.record_batch(
                    [*rows.drop_columns("ids").columns, texts], schema.names
                )

    return encoded.mapInArrow(decode, schema)


def _list_lengths(rows: pa.RecordBatch) -> np.ndarray:
    return pc.list_value_length(rows.column("ids")).fill_null(0).to_numpy()


def _build_codec(source: str) -> tuple[WordCache, Decoder]:
    spec = json.loads(source)
    encoder = Encoder(spec)
    word_cache = WordCache(
        lambda parts: [encoder.encode(part.decode()) for part in parts], np.int32
    )
    return word_cache, Decoder(spec)


def _read_validated_tokenizer(df: DataFrame, path: str) -> str:
    source = read_tokenizer(df.sparkSession, path)
    spec = json.loads(source)
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    unsupported_model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported_token_options = ("single_word", "lstrip", "rstrip")
    if (
        (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or spec["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(map(model.get, unsupported_model_options))
        or any(
            token[option]
            for token in spec["added_tokens"]
            for option in unsupported_token_options
        )
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    return source
