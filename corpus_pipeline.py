"""From raw documents to training windows: filter, deduplicate, mask personal data, and pack.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and
processes the previous stage's full output. All but the last preserve the columns of ``docs``,
including extra ones, and recompute ``n_chars`` where the text changes. Null text is treated as
empty and stays null, ``near_duplicates`` deduplicates rows with the same id and text, and every
stage accepts an empty table.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py DATA_FOLDER OUTPUT
"""

import argparse
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when, xxhash64

from candlemill.llm import queries
from candlemill.llm.jaccard import drop_near_duplicates
from candlemill.llm.pii import mask_pii
from candlemill.llm.quality_model import score_quality
from candlemill.llm.repeats import remove_long_repeats
from candlemill.llm.workspace import Workspace
from candlemill.session import build_session
from candlemill.sources.scratch import scratch_scope


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the labels in ``sf_dir``."""
    model = queries.train_quality_model(spark, sf_dir)
    meets_threshold = col("score") >= queries.MIN_QUALITY
    return _apply_text_operator(
        docs, lambda df: score_quality(df, model).filter(meets_threshold)
    )


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster."""
    return _apply_text_operator(docs, drop_near_duplicates)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove repeated spans of over 50 words or at least 400 bytes. No documents are dropped."""
    return _apply_text_operator(docs, remove_long_repeats)


def mask_people(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders. No documents are dropped."""
    tagger = queries.fit_default_tagger(spark)
    return _apply_text_operator(docs, lambda df: mask_pii(df, tagger))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 4096-token windows, returning one row per chunk with its token ids."""
    return queries.pack_with_checksums(docs)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("repeated_substrings", cut_repeats),
    ("personal_data", mask_people),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all ``STAGES`` on the documents, materializing to Parquet in the shared directory."""
    docs = queries.read_table(spark, sf_dir, "documents")
    *cleaning_stages, (last_name, last_stage) = STAGES
    with Workspace(spark) as workspace:
        for name, stage in cleaning_stages:
            docs = workspace.store(stage(spark, docs, sf_dir), name)
        return workspace.keep(last_stage(spark, docs, sf_dir), last_name)


def _apply_text_operator(
    docs: DataFrame, operator: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply an operator to ``doc_id`` and ``text``, passing other columns through in a struct."""
    passthrough_names = [name for name in docs.columns if name != "text"]
    row_struct = struct(
        *(docs[f"`{name}`"].alias(f"c{i}") for i, name in enumerate(passthrough_names))
    )
    result_df = operator(
        docs.select(
            "doc_id", "text", row_struct.alias("row"), _hash_text().alias("was")
        )
    )

    columns = {name: col(f"row.c{i}") for i, name in enumerate(passthrough_names)}
    columns["text"] = when(col("was").isNotNull(), col("text"))
    if "n_chars" in columns:
        text_length = length("text").cast(docs.schema["n_chars"].dataType)
        text_changed = col("was") != _hash_text()
        columns["n_chars"] = when(text_changed, text_length).otherwise(
            columns["n_chars"]
        )
    return result_df.select(*(columns[name].alias(name) for name in docs.columns))


def _hash_text() -> Column:
    return when(col("text").isNotNull(), xxhash64("text"))


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "data_dir", help="the folder of documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the pieces")
    args = parser.parse_args()
    with scratch_scope():
        run(build_session("corpus pipeline"), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
