"""Predefined queries that run each corpus operator on a data directory with default parameters.

Each query takes ``(spark, data_dir)``. The directory contains ``documents.parquet``,
``labels.parquet`` and ``embeddings.parquet``. Large outputs are reported as digests.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    crc32,
    length,
    lit,
    sha2,
    size,
)

from candlemill.llm import pii, secret_scan
from candlemill.llm.bpe import encode_texts
from candlemill.llm.expressions import count_if, format_spans
from candlemill.llm.jaccard import near_duplicate_components
from candlemill.llm.language import fit_language_classifier, identify_languages
from candlemill.llm.packing import pack_documents
from candlemill.llm.pii_examples import generate_examples
from candlemill.llm.quality_model import Discriminant, fit_quality_model, score_quality
from candlemill.llm.quality_rules import METRIC_COLUMNS, apply_rules
from candlemill.llm.repeats import remove_repeats
from candlemill.llm.search import top_k
from candlemill.llm.shared_passages import (
    document_hash,
    find_documents_sharing_passages,
)
from candlemill.llm.word_cache import tokenizer_path
from candlemill.sources.files import Location

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 2
MIN_QUALITY = 0.3

_MEGABYTES_PER_ROW_GROUP = 128


def read_table(
    spark: SparkSession, data_dir: str, name: str, *columns: str
) -> DataFrame:
    """Read a Parquet table from ``data_dir``, selecting ``columns`` (all by default)."""
    location = Location(spark, f"{data_dir}/{name}.parquet")
    df = spark.read.parquet(location.path).select(*columns or "*")
    # Repartition small files: they have a single row group and would otherwise use only one core.
    size_mb = location.size() >> 20 if location.is_file() else 0
    num_partitions = min(size_mb, spark.sparkContext.defaultParallelism)
    return (
        df.repartition(num_partitions)
        if 1 < size_mb <= _MEGABYTES_PER_ROW_GROUP
        else df
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token IDs and decoded text."""
    docs = read_table(spark, data_dir, "documents", "doc_id", "text")
    return encode_texts(docs, tokenizer_path(BYTE_TOKENIZER), round_trip=True).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's five-word shingle count and near-duplicate connected component."""
    return near_duplicate_components(read_table(spark, data_dir, "documents"))


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics on repeats of 400+ bytes and a digest of the remaining text.

    A passage of over 50 words can still be too short to remove. ``shares_passage`` flags documents
    that share a passage of over 50 words with another document, whether or not it was removed.
    """
    docs = read_table(spark, data_dir, "documents", "doc_id", "text")
    removed_bytes = aggregate(
        "repeats", lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )
    stats_df = remove_repeats(
        docs.withColumn("document", document_hash()), as_bytes=True
    ).select(
        "document",
        "doc_id",
        (length("text") + removed_bytes).alias("n_bytes"),
        removed_bytes.alias("n_removed"),
        size("repeats").cast("long").alias("n_spans"),
        sha2("text", 256).alias("kept_sha256"),
    )
    flagged_df = find_documents_sharing_passages(docs).withColumn(
        "shares_passage", lit(True)
    )
    return (
        stats_df.join(flagged_df, "document", "left")
        .drop("document")
        .fillna(False, "shares_passage")
    )


def mixture_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk within the packed 4096-token sequences."""
    return pack_with_checksums(read_table(spark, data_dir, "documents")).drop("ids")


def pack_with_checksums(docs: DataFrame) -> DataFrame:
    """Pack ``docs`` and return each chunk with its token IDs and their CRC32 checksum."""
    chunks_df = pack_documents(docs, tokenizer_path(WORD_TOKENIZER), END_OF_DOCUMENT)
    chunk_columns = [
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
    ]
    return chunks_df.select(*chunk_columns, "sequence_id", "offset", "source", "ids")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all PII spans per document, with counts and a digest of the pattern matches."""
    docs = read_table(spark, data_dir, "documents", "doc_id", "text")
    return _build_span_report(
        pii.find_pii(docs, fit_default_tagger(spark)), pii.PATTERNS
    )


def fit_default_tagger(spark: SparkSession) -> pii.Tagger:
    """Train a PII tagger on the library's built-in examples."""
    return pii.fit_tagger(generate_examples(spark))


def top_k_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 other vectors by inner product for each vector ID divisible by 100."""
    vectors = read_table(spark, data_dir, "embeddings")
    return top_k(vectors, vectors.filter(col("vec_id") % 100 == 0))


TOP_INNER_PRODUCTS_SQL = """
WITH usable AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(1024 * x::DOUBLE)) AS weights
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), scored AS (
    SELECT q.vec_id AS query_id, r.vec_id, list_dot_product(q.weights, r.weights)::BIGINT AS score
    FROM usable q JOIN usable r ON q.vec_id <> r.vec_id
    WHERE q.vec_id % 100 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
    vec_id, score
FROM scored QUALIFY rank <= 10
"""


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the ``held_out`` 25% from training."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", _fold_index(4) == 2
    )
    classifier = fit_language_classifier(docs.filter(~col("held_out")))
    return identify_languages(
        docs.select("doc_id", "held_out", "text"), classifier
    ).drop("text")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all secret spans per document, with counts and a digest of the pattern matches."""
    docs = read_table(spark, data_dir, "documents", "doc_id", "text")
    return _build_span_report(secret_scan.find_secrets(docs), secret_scan.PATTERNS)


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts and whether it passes the rules."""
    docs = read_table(spark, data_dir, "documents", "doc_id", "text")
    return apply_rules(docs).select("doc_id", *METRIC_COLUMNS, "base_failed", "kept")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, excluding the ``held_out`` 20% from training."""
    docs = read_table(spark, data_dir, "documents", "doc_id", "text")
    scored_df = score_quality(docs, train_quality_model(spark, data_dir))
    predicted = (col("score") >= MIN_QUALITY).cast("int").alias("predicted")
    return scored_df.select(
        "doc_id", (_fold_index(5) == 0).alias("held_out"), "score", predicted
    )


def train_quality_model(spark: SparkSession, data_dir: str) -> Discriminant:
    """Fit the quality discriminant on the labelled documents in ``data_dir``, holding out 20%."""
    labels = read_table(spark, data_dir, "labels").filter(_fold_index(5) != 0)
    return fit_quality_model(read_table(spark, data_dir, "documents"), labels)


def _fold_index(num_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % num_folds


def _build_span_report(spans_df: DataFrame, kinds: Iterable[str]) -> DataFrame:
    base_spans = F.filter("spans", lambda span: span.base)

    def count_spans(kind: str) -> Column:
        return (
            count_if(base_spans, lambda span: span.kind == kind)
            .cast("long")
            .alias(f"n_{kind}")
        )

    digest = sha2(format_spans(base_spans), 256).alias("base_sha256")
    spans = format_spans(col("spans")).alias("spans")
    return spans_df.select("doc_id", *map(count_spans, kinds), digest, spans)
