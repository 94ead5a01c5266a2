"""Tests for upserts, versioning and compaction of keyed Parquet tables."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, lit, raise_error, when

from candlemill.schemas import TICK
from candlemill.sources import catalog
from candlemill.sources.catalog import open_table
from candlemill.sources.files import Location
from candlemill.sources.inputs import input_path, read_input
from candlemill.sources.table import Table
from candlemill.sources.versions import MicroBatch, publish_version
from tests.compare import assert_rows, assert_same_rows, get_physical_plan
from tests.crashes import InjectedCrash
from tests.rows import at, bar, make_df, make_ticks_df

MONDAY, TUESDAY = "2024-04-01", "2024-04-02"


def make_tick_row(
    symbol: str, day: str, price: float | None, volume: int | None = None
) -> tuple:
    return symbol, at(f"{day} 10:00"), price, volume, None


def make_single_tick_bar_df(spark, price: float, second: int):
    tick_time = f"10:00:{second:02d}"
    row = (*bar("A", "10:00", (price,) * 4, tick_time, tick_time), 1)
    return make_df(spark, catalog.COUNTED_BARS.schema, [row])


@pytest.fixture
def table(spark, paths) -> Table:
    return Table(spark, paths.ticks, catalog.TICKS)


@pytest.fixture
def ticks(spark):
    return lambda *rows: make_df(spark, TICK, list(rows))


def test_missing_table_reads_as_empty_but_cannot_be_opened(spark, paths, table):
    assert table.read().dtypes == make_df(spark, TICK, []).dtypes
    assert table.read().isEmpty()
    with pytest.raises(FileNotFoundError):
        open_table(spark, paths.ticks)
    table.create()
    assert open_table(spark, paths.ticks).kind is catalog.TICKS


def test_table_rejects_mismatched_kind_and_missing_columns(spark, paths, table, ticks):
    table.create()
    with pytest.raises(ValueError, match="holds ticks, not minute bars"):
        Table(spark, paths.ticks, catalog.MINUTE_BARS).read()
    with pytest.raises(ValueError, match="lack.*price"):
        table.upsert(ticks().drop("price"))


def test_upsert_overwrites_price_even_with_null_and_preserves_volume(table, ticks):
    table.upsert(
        ticks(
            make_tick_row("A", MONDAY, 1.0, 7),
            make_tick_row("B", MONDAY, 2.0),
            make_tick_row("A", TUESDAY, 3.0),
        )
    )
    table.upsert(
        ticks(make_tick_row("A", MONDAY, None), make_tick_row("a", MONDAY, 4.0))
    )
    monday_rows = [
        make_tick_row("A", MONDAY, None, 7),
        make_tick_row("B", MONDAY, 2.0),
        make_tick_row("a", MONDAY, 4.0),
    ]
    assert_rows(table.read(), [*monday_rows, make_tick_row("A", TUESDAY, 3.0)])
    assert_rows(table.read([MONDAY]), monday_rows)
    assert all(MONDAY in file for file in table.read([MONDAY]).inputFiles())


def test_reader_snapshot_is_isolated_from_overwrite(table, ticks):
    table.upsert(ticks(make_tick_row("A", MONDAY, 1.0)))
    snapshot_df = table.read()
    table.overwrite(ticks(make_tick_row("B", TUESDAY, 2.0)))
    assert_rows(snapshot_df, [make_tick_row("A", MONDAY, 1.0)])
    assert_rows(table.read(), [make_tick_row("B", TUESDAY, 2.0)])


def test_failed_write_leaves_table_unchanged(paths, table, ticks, crashes):
    table.upsert(ticks(make_tick_row("A", MONDAY, 1.0)))
    replacement_df = ticks(make_tick_row("A", MONDAY, 2.0))
    with pytest.raises(SparkRuntimeException):
        table.overwrite(
            replacement_df.withColumn("price", raise_error("planned failure"))
        )
    crashes.before_write_shows(paths.ticks)
    with pytest.raises(InjectedCrash):
        table.overwrite(replacement_df)
    assert_rows(table.read(), [make_tick_row("A", MONDAY, 1.0)])


def test_version_cannot_be_published_twice(table):
    version = table.create().version()
    with pytest.raises(FileExistsError):
        publish_version(table.root, version)


def test_micro_batch_writes_are_idempotent_per_stream(spark, paths):
    table = Table(spark, paths.bars, catalog.COUNTED_BARS)
    for stream_id, batch_id in [("one", 0), ("one", 1), ("one", 1), ("other", 0)]:
        table.upsert(
            make_single_tick_bar_df(spark, 1.0, 0), MicroBatch(stream_id, batch_id)
        )
    assert table.read().first().tick_count == 3


def test_reader_snapshot_survives_compaction_and_100_micro_batches(table, ticks):
    for batch_id in range(2):
        table.upsert(
            ticks(make_tick_row("A", MONDAY, float(batch_id))),
            MicroBatch("feed", batch_id),
        )
    snapshot_df = table.read()
    table.compact()
    for batch_id in range(2, 102):
        table.replace_partitions([MONDAY], None, MicroBatch("feed", batch_id))
    assert_rows(snapshot_df, [make_tick_row("A", MONDAY, 1.0)])


def test_only_one_concurrent_writer_publishes_file(spark, paths):
    file = Location(spark, paths.folder) / "contested"
    with ThreadPoolExecutor(8) as pool:
        futures = {str(i): pool.submit(file.publish_text, str(i)) for i in range(8)}
    assert [text for text, future in futures.items() if not future.exception()] == [
        file.read_text()
    ]
    assert Location(spark, paths.folder).names() == ["contested"]


def test_compaction_allows_concurrent_upsert_but_not_concurrent_compaction(
    spark, paths, monkeypatch
):
    writer, compactor = (
        Table(spark, paths.bars, catalog.COUNTED_BARS) for _ in range(2)
    )
    original_write_layer = compactor._write_layer

    def compact_concurrently_with(operation) -> None:
        def write_after_operation(*args):
            operation()
            return original_write_layer(*args)

        monkeypatch.setattr(compactor, "_write_layer", write_after_operation)
        compactor.compact()

    for second in (1, 2):
        writer.upsert(make_single_tick_bar_df(spark, float(second), second))
    compact_concurrently_with(
        lambda: writer.upsert(make_single_tick_bar_df(spark, 9.0, 2))
    )
    with pytest.raises(RuntimeError, match="another job"):
        compact_concurrently_with(writer.compact)
    assert_rows(writer.read().select("open", "close", "tick_count"), [(1.0, 9.0, 3)])


def test_replace_partitions_preserves_rows_upserted_after_read(
    spark, paths, table, ticks
):
    table.upsert(ticks(make_tick_row("A", MONDAY, 1.0)))
    doubled_df = table.read().withColumn("price", col("price") * 2)
    open_table(spark, paths.ticks).upsert(ticks(make_tick_row("B", MONDAY, 5.0)))
    table.replace_partitions([MONDAY], doubled_df)
    assert_rows(
        table.read(), [make_tick_row("A", MONDAY, 2.0), make_tick_row("B", MONDAY, 5.0)]
    )


def test_compaction_rewrites_only_changed_partitions_and_avoids_shuffle_on_read(
    table, ticks
):
    first_layer = table.upsert(
        ticks(make_tick_row("A", MONDAY, 1.0, 7), make_tick_row("A", TUESDAY, 3.0))
    )
    second_layer = table.upsert(ticks(make_tick_row("A", MONDAY, 2.0)))
    assert table.compact() == [MONDAY]
    assert table.compact() == []
    assert_rows(
        table.read(),
        [make_tick_row("A", MONDAY, 2.0, 7), make_tick_row("A", TUESDAY, 3.0)],
    )
    assert "Exchange" not in get_physical_plan(table.read())
    unused_folders = [
        Path(folder).relative_to(table.root.path).parts
        for folder in table.unused_folders()
    ]
    assert unused_folders == [
        ("data", first_layer.folder, f"part={MONDAY}"),
        ("data", second_layer.folder),
    ]


def test_upsert_to_adopted_files_shuffles_only_affected_partitions(
    spark, sample_dir, table
):
    history_df = read_input(spark, sample_dir, "ticks")
    is_corrected = (col("tx_time") < at("2024-02-06")) & (col("volume") == 100)
    table.adopt(input_path(sample_dir, "ticks"))
    table.upsert(
        history_df.filter(is_corrected).withColumns(
            {"price": lit(1), "volume": lit(None)}
        )
    )
    unshuffled_plan, _, shuffled_plan = get_physical_plan(table.read()).partition(
        "Exchange"
    )
    assert (unshuffled_plan.count("FileScan"), shuffled_plan.count("FileScan")) == (
        1,
        2,
    )
    expected_price = when(is_corrected, 1.0).otherwise(col("price"))
    assert_same_rows(table.read(), history_df.withColumn("price", expected_price))
    with pytest.raises(FileExistsError):
        table.adopt(input_path(sample_dir, "ticks"))


def test_hive_partitioned_files_can_be_read_and_adopted(spark, paths, table, ticks):
    rows = [make_tick_row("A", MONDAY, 1.0, 7), make_tick_row("A", TUESDAY, 3.0)]
    source_path = input_path(paths.data, "ticks")
    ticks(*rows).withColumn("venue", lit("X")).write.partitionBy(
        "venue", "symbol"
    ).parquet(source_path)
    assert_rows(read_input(spark, paths.data, "ticks"), rows)
    assert_rows(catalog.read_source(spark, source_path, TICK), rows)
    table.adopt(source_path).upsert(ticks(make_tick_row("A", MONDAY, 2.0)))
    assert_rows(table.read(), [make_tick_row("A", MONDAY, 2.0, 7), rows[1]])


def test_upsert_to_adopted_archive_preserves_unmatched_ticks(spark, paths):
    make_ticks_df(spark, ("A", "10:00", 1.0), ("B", "10:00", 2.0)).write.parquet(
        paths.files
    )
    archive = Table(spark, paths.archive, catalog.TICK_ARCHIVE).adopt(paths.files)
    archive.upsert(
        make_ticks_df(spark, ("A", "10:00", 3.0)).withColumn("line_no", lit(-5))
    )
    assert_rows(archive.read(), [("A", at("10:00"), 3.0), ("B", at("10:00"), 2.0)])
