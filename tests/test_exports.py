"""Tests for CSV exports and their compatibility with external readers."""

import csv
from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import lit, raise_error, spark_partition_id

from candlemill.schemas import TICK, TRADE
from candlemill.session import session_setting
from candlemill.sources.exports import export_csv, read_csv_export
from tests.compare import assert_rows, assert_same_rows
from tests.rows import INF, NAN, at, make_df, make_ticks_df

TEXTS = [
    "",
    " ",
    " A ",
    "a,b",
    '"',
    '""',
    'x"',
    "\\",
    "\\N",
    "#1",
    "null",
    "\n",
    "\r",
    "a\r\nÉ",
]
PRICES = [None, NAN, INF, -INF, 0.1 + 0.2, 5e-324, 1.797e308]
TIMES = [
    "1969-12-31 23:59:59.999999",
    "2024-03-10 02:30:00.000001",
    "9999-12-31 00:00:00",
]
ROWS = [
    (
        text,
        at(TIMES[i % len(TIMES)]),
        PRICES[i % len(PRICES)],
        i or None,
        [None, *TEXTS][i],
    )
    for i, text in enumerate([*TEXTS, "x" * 30_000])
]


def test_csv_round_trip_is_lossless(spark, paths):
    export_csv(make_df(spark, TICK, ROWS), paths.folder)
    assert_rows(read_csv_export(spark, paths.folder, TICK), ROWS)


def test_standard_csv_reader_parses_header_and_text_in_every_file(spark, paths):
    files = Path(
        export_csv(make_df(spark, TICK, ROWS).repartition(3), paths.folder)
    ).glob("*.csv")
    symbols = []
    for file in files:
        with file.open(newline="", encoding="utf-8") as handle:
            header, *records = csv.reader(handle, strict=True)
        assert header == TICK.names
        symbols += [record[0] for record in records]
    assert sorted(symbols) == sorted(row[0] for row in ROWS)


def test_large_partition_is_read_back_intact_by_multiple_tasks(spark, paths):
    row_count = 1_000_001
    df = spark.range(row_count, numPartitions=1).withColumn("note", lit("a\nb"))
    export_csv(df, paths.folder)
    with session_setting(spark, "spark.sql.files.maxPartitionBytes", "1m"):
        reloaded_df = read_csv_export(spark, paths.folder, df.schema)
        result_pdf = (
            reloaded_df.withColumn("task", spark_partition_id()).toArrow().to_pandas()
        )
    assert result_pdf["task"].value_counts().max() <= 500_000
    assert sorted(result_pdf["id"]) == list(range(row_count))
    assert set(result_pdf["note"]) == {"a\nb"}


def test_export_respects_session_max_records_per_file(spark, paths):
    with session_setting(spark, "spark.sql.files.maxRecordsPerFile", 1):
        export_csv(make_df(spark, TICK, ROWS).coalesce(1), paths.folder)
    assert len(list(Path(paths.folder).glob("*.csv"))) == len(ROWS)
    assert_rows(read_csv_export(spark, paths.folder, TICK), ROWS)


def test_export_overwrites_previous_export_only_on_success(spark, paths):
    first_df = make_ticks_df(spark, ("A", "10:00", 1.0))
    second_df = make_ticks_df(spark, ("B", "10:00", 2.0))
    export_csv(first_df, paths.folder)
    export_csv(second_df, paths.folder)
    failing_df = first_df.withColumn(
        "price", raise_error("planned failure").cast("double")
    )
    with pytest.raises(SparkRuntimeException):
        export_csv(failing_df, paths.folder)
    assert_same_rows(read_csv_export(spark, paths.folder, TRADE), second_df)
    for recursive in (False, True):
        raw_df = spark.read.csv(
            paths.folder, header=True, recursiveFileLookup=recursive
        )
        assert_rows(raw_df.select("symbol"), [("B",)])
    assert not any(entry.is_dir() for entry in Path(paths.folder).iterdir())
    assert not list(Path(paths.folder).parent.rglob("draft*"))


def test_export_refuses_to_overwrite_folder_with_unrelated_files(spark, paths):
    Path(paths.folder).mkdir()
    Path(paths.folder, "notes.txt").write_text("mine")
    with pytest.raises(FileExistsError):
        export_csv(make_ticks_df(spark, ("A", "10:00", 1.0)), paths.folder)
    assert [file.name for file in Path(paths.folder).iterdir()] == ["notes.txt"]
