"""Tests for the built-in queries and the corpus pipeline on sample and empty tables."""

import hashlib
import os
import re
import zlib
from concurrent.futures import wait
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import avg, expr, length
from tokenizers import Tokenizer

import corpus_pipeline
from candlemill.llm import queries
from candlemill.llm.workspace import Workspace
from tests.compare import assert_rows, assert_same_table, get_physical_plan
from tests.llm import brute_force
from tests.llm.corpora import collect_column_by_doc_id, make_documents_df
from tests.rows import read_input_rows


@pytest.fixture(scope="module")
def corpus_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="module")
def texts(corpus_dir) -> dict[int, str]:
    return {
        row["doc_id"]: row["text"] or ""
        for row in read_input_rows(corpus_dir, "documents")
    }


@pytest.fixture(scope="module")
def empty_runs(spark, run_ahead, corpus_dir, tmp_path_factory) -> dict:
    empty_corpus_dir = tmp_path_factory.mktemp("empty-corpus")
    for name in ("documents.parquet", "labels.parquet", "embeddings.parquet"):
        pq.write_table(
            pq.read_table(f"{corpus_dir}/{name}").slice(0, 0), empty_corpus_dir / name
        )
    # The queries run concurrently, so an outer workspace must restore the session config
    # after they have all finished.
    with Workspace(spark):
        futures = run_ahead(
            "query", lambda query: query(spark, str(empty_corpus_dir)).collect()
        )
        wait(futures.values())
    return futures


def load_reference_tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def sha256(content: str | bytes) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


@pytest.mark.parametrize(
    "query",
    [
        queries.bpe_round_trip,
        queries.jaccard_components,
        queries.mixture_packing,
        queries.personal_data_spans,
        queries.top_k_search,
        queries.language_id,
        queries.secret_spans,
        queries.quality_rules,
        queries.repeated_substrings,
        queries.quality_scores,
        corpus_pipeline.run,
    ],
)
def test_empty_tables_return_no_rows(empty_runs, query):
    assert empty_runs[query].result() == []


def test_bpe_round_trip_digests_match_reference(spark, corpus_dir, texts):
    encoded = zip(
        texts.items(),
        load_reference_tokenizer(queries.BYTE_TOKENIZER).encode_batch(
            list(texts.values())
        ),
    )
    expected = [
        (doc_id, len(encoding), sha256(",".join(map(str, encoding.ids))), sha256(text))
        for (doc_id, text), encoding in encoded
    ]
    assert_rows(queries.bpe_round_trip(spark, corpus_dir), expected)


def test_mixture_packing_checksums_match_reference(spark, corpus_dir, texts):
    tokenizer = load_reference_tokenizer(queries.WORD_TOKENIZER)
    tokens_by_doc = {
        doc_id: np.array([*tokenizer.encode(text).ids, 2], "<u4")
        for doc_id, text in texts.items()
    }
    pieces = queries.mixture_packing(spark, corpus_dir).collect()
    assert sum(piece.length for piece in pieces) == sum(
        map(len, tokens_by_doc.values())
    )
    for piece in pieces:
        assert piece.doc_tokens == len(tokens_by_doc[piece.doc_id])
        assert piece.ids_crc32 == zlib.crc32(
            tokens_by_doc[piece.doc_id][piece.start :][: piece.length]
        )


def test_repeated_substring_counts_and_digests_match_brute_force(
    spark, corpus_dir, texts
):
    expected = []
    shared_flags = dict(
        zip(texts, brute_force.shares_passage(list(texts.values()), 51))
    )
    for (doc_id, text), spans in zip(
        texts.items(), brute_force.find_repeated_spans(list(texts.values()), 400)
    ):
        remaining = bytearray(text.encode())
        original_size = len(text.encode())
        for start, end in reversed(spans):
            del remaining[start:end]
        removal_stats = (
            doc_id,
            original_size,
            original_size - len(remaining),
            len(spans),
            sha256(bytes(remaining)),
        )
        expected.append((*removal_stats, shared_flags[doc_id]))
    assert_rows(queries.repeated_substrings(spark, corpus_dir), expected)


@pytest.mark.parametrize(
    ("report", "patterns"),
    [
        (queries.personal_data_spans, brute_force.PII_PATTERNS),
        (queries.secret_spans, brute_force.SECRET_PATTERNS),
    ],
)
def test_span_counts_and_digests_match_brute_force(
    spark, corpus_dir, texts, report, patterns
):
    rows = report(spark, corpus_dir).collect()
    assert len(rows) == len(texts)
    for doc_id, *counts, digest, reported_spans in rows:
        spans = brute_force.find_pattern_spans(texts[doc_id], patterns)
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert counts == [sum(span[0] == kind for span in spans) for kind in patterns]
        assert digest == sha256(",".join(serialized_spans))
        assert [
            span for span in reported_spans.split(",") if span in serialized_spans
        ] == serialized_spans


def test_top_k_search_matches_reference_sql(spark, corpus_dir):
    with duckdb.connect() as connection:
        connection.register(
            "embeddings", pq.read_table(f"{corpus_dir}/embeddings.parquet")
        )
        expected = pa.table(connection.sql(queries.TOP_INNER_PRODUCTS_SQL))
    assert_same_table(queries.top_k_search(spark, corpus_dir).toArrow(), expected)


@pytest.mark.parametrize(
    ("model", "table", "is_right"),
    [
        (queries.language_id, "documents", "lang_pred = lang"),
        (queries.quality_scores, "labels", "predicted = quality"),
    ],
)
def test_classifies_held_out_documents_accurately(
    spark, sample_dir, model, table, is_right
):
    predictions_df = model(spark, sample_dir).join(
        queries.read_table(spark, sample_dir, table), "doc_id"
    )
    assert (
        predictions_df.filter("held_out")
        .agg(avg(expr(is_right).cast("int")))
        .first()[0]
        > 0.97
    )


@pytest.mark.parametrize("native", [queries.secret_spans, queries.quality_rules])
def test_native_queries_avoid_python_udfs_and_shuffles(spark, corpus_dir, native):
    assert not re.search(
        "Python|Arrow|Pandas|Exchange", get_physical_plan(native(spark, corpus_dir))
    )


def test_pipeline_stages_filter_deduplicate_and_mask_documents(
    spark, corpus_dir, texts, paths
):
    high_quality_ids = (
        row["doc_id"] for row in read_input_rows(corpus_dir, "labels") if row["quality"]
    )
    base_texts = [
        texts[doc_id]
        for doc_id in high_quality_ids
        if len(texts[doc_id]) > 1_500 and not re.search(r"\d", texts[doc_id])
    ]
    clean, duplicate, left, right, shared, pii_prefix = (
        text[500:1_500] for text in base_texts[:6]
    )
    # The email address is synthetic.
    input_texts = [
        clean,
        "$$$ ".join(clean.split()),
        duplicate,
        f"{duplicate} more",
        f"{left}.{shared}",
    ]
    input_texts += [f"{right},{shared}", f"{pii_prefix} jo@example.com", None]
    docs_df = make_documents_df(
        spark, input_texts, source=[None, "web"] * 4
    ).withColumn("n_chars", length("text"))
    input_dtypes = docs_df.dtypes
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs_df, corpus_dir).write.parquet(getattr(paths, name))
        docs_df = spark.read.parquet(getattr(paths, name))
        assert docs_df.dtypes == input_dtypes

    expected_texts = [
        clean,
        duplicate,
        f"{left}.",
        f"{right},",
        f"{pii_prefix} [EMAIL]",
        None,
    ]
    assert collect_column_by_doc_id(docs_df, "text") == expected_texts
    assert collect_column_by_doc_id(docs_df, "n_chars") == [
        text and len(text) for text in expected_texts
    ]
    assert set(collect_column_by_doc_id(docs_df, "score")) == {"in the way"}
    assert set(
        collect_column_by_doc_id(
            corpus_pipeline.pack(spark, docs_df, corpus_dir), "doc_id"
        )
    ) == {0, 2, 4, 5, 6, 7}
