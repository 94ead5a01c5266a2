"""Brute-force reference implementations for verifying the corpus operators."""

import re
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def get_shingles(text: str | None, ngram_size: int = 5) -> set[tuple[str, ...]]:
    words = WORD_PATTERN.findall((text or "").encode().lower().decode())
    starts = range(max(len(words) - ngram_size + 1, 1)) if words else []
    return {tuple(words[start : start + ngram_size]) for start in starts}


def find_connected_components(
    texts: dict[int, str | None], ngram_size: int = 5, threshold: str = "0.75"
) -> dict:
    """Map each id to its shingle count and the smallest id in its Jaccard similarity component."""
    shingle_sets = {
        doc_id: get_shingles(text, ngram_size) for doc_id, text in texts.items()
    }
    inverted_index = defaultdict(list)
    for doc_id, shingles in shingle_sets.items():
        for shingle in shingles:
            inverted_index[shingle].append(doc_id)
    components = {doc_id: {doc_id} for doc_id in texts}
    for a, b in {
        pair
        for ids in set(map(tuple, inverted_index.values()))
        for pair in combinations(ids, 2)
    }:
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap >= Fraction(threshold) * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            merged = components[a] | components[b]
            components |= dict.fromkeys(merged, merged)
    return {
        doc_id: (len(shingle_sets[doc_id]), min(components[doc_id])) for doc_id in texts
    }


def find_repeated_spans(
    texts: list[str | None], window_size: int
) -> list[list[tuple[int, int]]]:
    """Return each text's maximal byte spans covered by windows that repeat in the corpus."""
    encoded = [(text or "").encode() for text in texts]
    hashes_by_doc = [
        [hash(data[i : i + window_size]) for i in range(len(data) - window_size + 1)]
        for data in encoded
    ]
    counts = Counter(window_hash for hashes in hashes_by_doc for window_hash in hashes)
    spans_by_doc = []
    for hashes in hashes_by_doc:
        spans = []
        for offset in (
            i for i, window_hash in enumerate(hashes) if counts[window_hash] > 1
        ):
            start = spans.pop()[0] if spans and spans[-1][1] >= offset else offset
            spans.append((start, offset + window_size))
        spans_by_doc.append(spans)
    return spans_by_doc


def shares_passage(texts: list[str | None], ngram_size: int) -> list[bool]:
    """Return whether each text shares a word n-gram with another text."""
    tokenized = [WORD_PATTERN.findall(text or "") for text in texts]
    ngram_sets = [
        {tuple(words[i : i + ngram_size]) for i in range(len(words) - ngram_size + 1)}
        for words in tokenized
    ]
    doc_frequency = Counter(ngram for ngrams in ngram_sets for ngram in ngrams)
    return [any(doc_frequency[ngram] > 1 for ngram in ngrams) for ngrams in ngram_sets]


def measures(text: str | None) -> tuple[int, int, int, int, int]:
    words = WORD_PATTERN.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def find_pattern_spans(text: str | None, patterns: dict) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in patterns.items()
        for match in re.finditer(pattern, text or "", re.ASCII)
        if is_valid(match)
    ]
    return sorted(spans, key=lambda span: span[1])


def _extract_digits(match: re.Match) -> str:
    return re.sub("[^0-9]", "", match[0])


def _passes_luhn(digits: str) -> bool:
    doubled = "".join(
        str(int(digit) * (1 + i % 2)) for i, digit in enumerate(reversed(digits))
    )
    return sum(map(int, doubled)) % 10 == 0


PII_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match[0].split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda m: 14 <= len(_extract_digits(m)) <= 19
        and _passes_luhn(_extract_digits(m)),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 10 <= len(_extract_digits(match)) <= 15,
    ),
}
SECRET_PATTERNS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[2]) >= 12,
    ),
    "access": ("AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 18),
    "hex": ("[0-9a-f]+", lambda match: len(match[0]) >= 16),
}
