"""Tests that the backtracking BPE encoder and the decoder match the tokenizers library."""

import json
from collections.abc import Callable
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from candlemill.llm.batches import Texts
from candlemill.llm.bpe import Encoder, decode_ids, encode_texts
from candlemill.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from candlemill.llm.word_cache import WordCache, tokenizer_path
from tests.llm.corpora import (
    TEXT_STRATEGY,
    EDGE_CASE_TEXTS,
    collect_column_by_doc_id,
    make_documents_df,
    generate_text,
)


@pytest.fixture(scope="module")
def source() -> str:
    return Path(tokenizer_path(BYTE_TOKENIZER).removeprefix("file://")).read_text()


@pytest.fixture(scope="module")
def library(source) -> Tokenizer:
    return Tokenizer.from_str(source)


@pytest.fixture(scope="module")
def encode_words(source) -> Callable:
    encoder = Encoder(json.loads(source))
    return lambda words: [encoder.encode(word.decode()) for word in words]


@pytest.fixture(scope="module")
def cache(encode_words) -> WordCache:
    return WordCache(encode_words, "int32")


@settings(max_examples=500, deadline=None)
@given(texts=st.lists(TEXT_STRATEGY, max_size=3))
def test_per_word_encoding_matches_reference_tokenizer(library, cache, texts):
    ids, offsets = cache.encode(Texts(pa.array(texts, pa.string())))
    actual = [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]
    assert actual == [library.encode(text).ids for text in texts]


def test_encoding_is_unchanged_when_cache_is_full(library, encode_words, monkeypatch):
    monkeypatch.setattr("candlemill.llm.bpe._MOST_PAIRS", 50)
    small_cache = WordCache(encode_words, "int32", capacity=50)
    for text in [
        generate_text(size, seed % 7) for seed in range(30) for size in (5, 20, 200)
    ]:
        assert (
            small_cache.encode(Texts(pa.array([text])))[0].tolist()
            == library.encode(text).ids
        )


def test_skips_tokens_unreachable_by_merges():
    vocabulary = {"a": 0, "b": 1, "c": 2, "bc": 3, "ab": 4, "abc": 5}
    model = {"vocab": vocabulary, "merges": ["b c", "a b", "ab c"]}
    assert Encoder({"model": model, "added_tokens": []}).encode("abcab") == [0, 3, 4]


def test_round_trips_edge_case_and_long_texts(spark, library):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        generate_text(250_000, 1),
        generate_text(40_000, 2).replace(" ", ""),
    ]
    path = tokenizer_path(BYTE_TOKENIZER)
    expected_texts = [text or "" for text in texts]
    encoded_df = encode_texts(
        make_documents_df(spark, texts), path, round_trip=True
    ).cache()
    assert collect_column_by_doc_id(encoded_df, "ids") == [
        encoding.ids for encoding in library.encode_batch(expected_texts)
    ]
    assert (
        collect_column_by_doc_id(encoded_df, "decoded")
        == collect_column_by_doc_id(decode_ids(encoded_df, path), "text")
        == expected_texts
    )
    encoded_df.unpersist()


def test_decoding_invalid_ids_matches_reference_tokenizer(spark, library):
    id_lists = [[447], [99_999, 64, 50_256], [], [None, -1, 65], None]
    ids_df = spark.createDataFrame(
        list(enumerate(id_lists)), "doc_id long, ids array<int>"
    )
    decoded = collect_column_by_doc_id(
        decode_ids(ids_df, tokenizer_path(BYTE_TOKENIZER)), "text"
    )
    assert decoded == [
        *library.decode_batch(id_lists[:3], skip_special_tokens=False),
        "b",
        "",
    ]


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        encode_texts(make_documents_df(spark, []), tokenizer_path(WORD_TOKENIZER))
