"""Tests that sequence packing matches sequential deficit round-robin and preserves every token."""

from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from candlemill.llm import packing
from candlemill.llm.batches import Texts
from candlemill.llm.packing import (
    UNITS_PER_TOKEN,
    DeficitRoundRobin,
    assemble_windows,
    pack_documents,
)
from candlemill.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from candlemill.llm.word_cache import tokenizer_path
from tests.llm.corpora import (
    TEXT_STRATEGY,
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
)

TOTAL_AND_QUANTUM_STRATEGY = st.tuples(
    st.integers(1, 40), st.integers(UNITS_PER_TOKEN // 9, 9 * UNITS_PER_TOKEN)
)


def brute_force_stream(totals: list[int], quanta: list[int]) -> list[tuple[int, int]]:
    stream = []
    served = [0] * len(totals)
    deficits = [0] * len(totals)
    while served != totals:
        for queue, quantum in enumerate(quanta):
            deficits[queue] += quantum
            while deficits[queue] >= UNITS_PER_TOKEN and served[queue] < totals[queue]:
                stream.append((queue, served[queue]))
                served[queue] += 1
                deficits[queue] -= UNITS_PER_TOKEN
    return stream


def collect_packed_pieces(docs_df, **options) -> list[dict]:
    pieces = pack_documents(
        docs_df, tokenizer_path(WORD_TOKENIZER), 2, **options
    ).toArrow()
    return pieces.sort_by(
        [("sequence_id", "ascending"), ("offset", "ascending")]
    ).to_pylist()


@given(st.lists(TOTAL_AND_QUANTUM_STRATEGY, min_size=1, max_size=5))
def test_closed_form_matches_sequential_round_robin(queues):
    totals, quanta = map(list, zip(*queues))
    scheduler = DeficitRoundRobin(np.array(totals), np.array(quanta))
    queue_ids, token_indices = np.array(brute_force_stream(totals, quanta)).T
    assert scheduler.position(queue_ids, token_indices).tolist() == list(
        range(sum(totals))
    )

    turn_queues, starts, lengths = scheduler.turns(
        np.arange(len(totals)), np.zeros(len(totals), int), scheduler.totals
    )
    assert np.bincount(turn_queues, lengths).tolist() == totals
    assert (
        scheduler.position(turn_queues, starts + lengths - 1)
        - scheduler.position(turn_queues, starts)
        == lengths - 1
    ).all()


@pytest.mark.parametrize("name", [WORD_TOKENIZER, BYTE_TOKENIZER])
def test_per_word_tokenization_matches_full_text_tokenization(name):
    tokenizer_json = Path(tokenizer_path(name).removeprefix("file://")).read_text()
    tokenizer = Tokenizer.from_str(tokenizer_json)
    word_cache = packing._build_word_cache(tokenizer_json, np.uint16)

    @settings(max_examples=500, deadline=None)
    @given(st.lists(TEXT_STRATEGY, max_size=4).map(" ".join))
    def assert_same_ids(text: str) -> None:
        assert (
            word_cache.encode(Texts(pa.array([text])))[0].tolist()
            == tokenizer.encode(text).ids
        )

    assert_same_ids()


def test_packs_every_token_exactly_once_without_gaps(spark, monkeypatch):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(20_000, 0),
        *(generate_text(30, seed) for seed in range(40)),
    ]
    docs_df = make_documents_df(
        spark, texts, source=[[None, *"abcde"][n % 6] for n in range(len(texts))]
    )
    pieces = collect_packed_pieces(docs_df, window=128, own_queues=3)
    stream_offset = 0
    tokens_by_doc = defaultdict(list)
    for piece in pieces:
        assert piece["sequence_id"] * 128 + piece["offset"] == stream_offset
        assert 0 < piece["length"] <= 128 - piece["offset"]
        assert piece["start"] == len(tokens_by_doc[piece["doc_id"]])
        tokens_by_doc[piece["doc_id"]] += np.frombuffer(piece["ids"], "<u4").tolist()
        stream_offset += piece["length"]
    tokenizer = Tokenizer.from_file(
        tokenizer_path(WORD_TOKENIZER).removeprefix("file://")
    )
    assert tokens_by_doc == {
        n: [*tokenizer.encode(text or "").ids, 2] for n, text in enumerate(texts)
    }

    monkeypatch.setattr("candlemill.llm.packing._LANE_TOKENS", 100)
    assert (
        collect_packed_pieces(docs_df.repartition(7), window=128, own_queues=3)
        == pieces
    )


def test_windows_follow_mixture_weights_until_source_is_exhausted(spark):
    docs_df = make_documents_df(
        spark,
        [generate_text(100, seed) for seed in range(40)],
        source=["web", "books"] * 20,
    )
    book_token_counts = Counter()
    for piece in collect_packed_pieces(
        docs_df, window=100, weights={"web": 2, "books": 1}
    ):
        book_token_counts[piece["sequence_id"]] += piece["length"] * (
            piece["source"] == "books"
        )
    assert all(abs(book_token_counts[window] - 100 / 3) < 2 for window in range(60))
    assert abs(sum(book_token_counts[window] for window in range(60)) - 2_000) <= 1
    assert book_token_counts[len(book_token_counts) - 2] == 100
    with pytest.raises(ValueError, match="books"):
        collect_packed_pieces(docs_df, weights={"web": 1})


def test_packs_duplicate_and_null_rows_into_padded_windows(spark):
    docs_df = make_documents_df(
        spark, ["a", "a", None], doc_id=[1, 1, None], source=[None] * 3
    )
    pieces_df = pack_documents(docs_df, tokenizer_path(WORD_TOKENIZER), 2, window=4)
    full_window, padded_window = sorted(
        assemble_windows(pieces_df, pad_id=-1, window=4).collect()
    )
    assert (full_window.n_tokens, tuple(padded_window)) == (4, (1, 1, [2, -1, -1, -1]))
    assert sorted(Counter(full_window.input_ids).values()) == [2, 2]


def test_windows_preserve_proportions_across_many_sources(spark):
    sources = [None, *(f"site{n}" for n in range(99))]
    texts = [generate_text(150 + 2 * (n % 100), n) for n in range(200)]
    pieces = collect_packed_pieces(make_documents_df(spark, texts, source=sources * 2))
    token_counts = np.zeros((pieces[-1]["sequence_id"] + 1, len(sources)))
    for piece in pieces:
        token_counts[piece["sequence_id"], sources.index(piece["source"])] += piece[
            "length"
        ]
    expected_counts = token_counts.sum(axis=0) / token_counts.sum() * 4096
    deviations = token_counts[:-1] - expected_counts
    assert (token_counts[:-1].sum(axis=1) == 4096).all()
    # A round-robin turn at a window boundary may land in the next window.
    assert (np.count_nonzero(abs(deviations) > 1.01, axis=1) <= 4).all()
    assert (abs(deviations.cumsum(axis=0)) <= expected_counts + 2).all()
