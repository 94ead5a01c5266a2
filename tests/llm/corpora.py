"""Small test corpora. All texts are synthetic."""

import random

import pyarrow as pa
from hypothesis import strategies as st
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Names that operators use for their output or intermediate columns.
CONFLICTING_COLUMNS = (
    "ids score spans kept size rank start digest document shard lot place".split()
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "word",
    "It's 12,345.60, isn't it?  Two  spaces\n\n\nand lines.   x \x1c\x85 y\x00z ",
    "Ünïcödé ΣΊΣΥΦΟΣ é 漢字 かな 😀😀, עברית.",
    "before<|endoftext|> <|endoftext|>after <|endoftext",
    "a" * 3_000,
    "ab " * 1_000,
    "=-" * 500 + " " * 300 + "0" * 700,
]
_FRAGMENTS = [*"aAé漢1.,'!-= \n\t  ́", "'s", "the", "tion", "<|endoftext|>"]
TEXT_STRATEGY = st.text() | st.lists(st.sampled_from(_FRAGMENTS), max_size=40).map(
    "".join
)


def words(count: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices("etaoinshrdlu", k=rng.randint(2, 8))) for _ in range(count)
    ]


def generate_text(count: int, seed: int) -> str:
    return " ".join(words(count, seed))


def make_documents_df(
    spark: SparkSession, texts: list[str | None], **columns: list
) -> DataFrame:
    """Build a documents DataFrame with ``CONFLICTING_COLUMNS``. Ids start at zero unless given."""
    ids = pa.array(columns.pop("doc_id", range(len(texts))), pa.int64())
    string_columns = {
        name: pa.array(values, pa.string())
        for name, values in ({"text": texts} | columns).items()
    }
    df = spark.createDataFrame(pa.table({"doc_id": ids} | string_columns)).repartition(
        3
    )
    return df.withColumns({name: lit("in the way") for name in CONFLICTING_COLUMNS})


def collect_column_by_doc_id(df: DataFrame, column_name: str) -> list:
    return df.toArrow().sort_by("doc_id")[column_name].to_pylist()
