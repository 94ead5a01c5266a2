"""Tokenize texts and extract word shape features, such as ``Xx`` or ``ddd-dddd``."""

import re
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np

from candlemill.llm.batches import Texts, binary_array, byte_lookup_table, run_starts
from candlemill.llm.hashing import prefix_uint64

# Context words that signal a nearby entity, grouped by cue type. Each has at most eight letters.
CUE_WORDS = {
    "title": "mr mrs ms miss dr prof herr frau mme mlle sr sra",
    "at": "at",
    "dot": "dot",
    "domain": "com org net edu gov",
    "phone": "phone tel fax mobile call",
    "id": "ssn passport",
    "release": "version release build section",
}

# Non-ASCII bytes are treated as lowercase letters.
_BYTE_TO_SHAPE = bytes.maketrans(
    (ascii_uppercase + ascii_lowercase + digits).encode() + bytes(range(128, 256)),
    b"X" * 26 + b"x" * 26 + b"d" * 10 + b"x" * 128,
)
_ALPHANUMERIC = byte_lookup_table(b"Xxd")
_CONNECTORS = byte_lookup_table(b".,_%+-@/:")
_DIGIT = ord("d")
_WORD_TO_CUE = sorted(
    (int.from_bytes(word.encode(), "little"), cue)
    for cue, words in enumerate(CUE_WORDS.values())
    for word in words.split()
)


@dataclass(frozen=True)
class Tokens:
    """Token byte offsets (``starts``, ``ends``) and token counts per line (``line_lengths``).

    Features are dictionary-encoded, as many tokens share a type: token ``i`` has
    ``features[types[i]]``.
    """

    starts: np.ndarray
    ends: np.ndarray
    line_lengths: np.ndarray
    types: np.ndarray
    features: list[list[str]]

    @classmethod
    def of(cls, texts: Texts) -> "Tokens":
        char_classes = np.frombuffer(
            texts.data.tobytes().translate(_BYTE_TO_SHAPE), np.uint8
        )
        starts, ends = texts.runs(_token_mask(char_classes, texts.first_bytes()))
        line_breaks = np.union1d(
            np.flatnonzero(char_classes == ord("\n")), texts.bounds
        )
        line_lengths = np.diff(
            run_starts(np.searchsorted(line_breaks, starts, "right")),
            append=len(starts),
        )

        types, features = _encode_shapes(texts, char_classes, starts, ends)
        cue_keys, cue_ids = np.array(_WORD_TO_CUE, np.uint64).T
        prefixes = prefix_uint64(texts.data.tobytes().lower(), starts, ends - starts)
        key_idx = np.minimum(np.searchsorted(cue_keys, prefixes), len(cue_keys) - 1)
        is_cue = (cue_keys[key_idx] == prefixes) & (ends - starts <= 8)
        types[is_cue] = len(features) + cue_ids[key_idx[is_cue]]
        return cls(
            starts,
            ends,
            line_lengths,
            types,
            features + [[f"cue={cue}"] for cue in CUE_WORDS],
        )

    def types_at(self, offset: int) -> np.ndarray:
        """Return the token type ``offset`` positions away, or ``len(features)`` outside the line."""
        line_ids = np.repeat(np.arange(len(self.line_lengths)), self.line_lengths)
        target_idx = np.arange(len(line_ids)) + offset
        same_line = (
            (target_idx >= 0)
            & (target_idx < len(line_ids))
            & (np.roll(line_ids, -offset) == line_ids)
        )
        return np.where(same_line, np.roll(self.types, -offset), len(self.features))


def _token_mask(char_classes: np.ndarray, is_text_start: np.ndarray) -> np.ndarray:
    """Mark alphanumerics, single connectors between them, ``+`` before a digit, and ``(ddd)``."""
    is_alnum = _ALPHANUMERIC.take(char_classes)
    mask = is_alnum.copy()
    between_alnum = (
        is_alnum[:-2] & is_alnum[2:] & ~is_text_start[1:-1] & ~is_text_start[2:]
    )
    mask[1:-1] |= between_alnum & _CONNECTORS.take(char_classes[1:-1])
    for match in re.finditer(rb"\+d|\(ddd\)", char_classes.tobytes()):
        if not is_text_start[match.start() + 1 : match.end()].any():
            mask[match.start() : match.end()] = True
    return mask


def _encode_shapes(
    texts: Texts, char_classes: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, list[list[str]]]:
    """Dictionary-encode the shape of each token plus the next byte, collapsing runs of letters."""
    deltas = np.zeros(len(char_classes) + 1, np.int8)
    deltas[starts] = 1
    deltas[ends + ~np.append(texts.first_bytes(), True)[ends]] -= 1
    mask = np.cumsum(deltas[:-1], dtype=np.int8).astype(bool)
    mask[1:] &= (char_classes[1:] != char_classes[:-1]) | (char_classes[1:] == _DIGIT)
    mask[starts] = True
    keep_idx = np.flatnonzero(mask)
    offsets = np.append(np.searchsorted(keep_idx, starts), len(keep_idx))
    shapes = binary_array(char_classes[keep_idx], offsets).dictionary_encode()
    features = [
        _shape_features(shape.decode()) for shape in shapes.dictionary.to_pylist()
    ]
    return shapes.indices.to_numpy().astype(np.int64), features


def _shape_features(shape: str) -> list[str]:
    token_shape = shape if shape.endswith(("X", "x", "d", "(ddd)")) else shape[:-1]
    next_char = shape[len(token_shape) :].strip()
    return [
        f"shape={token_shape}",
        f"outline={re.sub('d+', 'd', re.sub('[Xx]+', 'x', token_shape))}",
        f"signs={re.sub('[Xxd]', '', token_shape)}",
        f"digits={min(token_shape.count('d'), 20)},{'x' in token_shape.lower()}",
        f"mail={'.' in token_shape.partition('@')[2]}",
        f"after={next_char if next_char in '.,:' else 'other'}",
    ]
