"""Merge-on-read Parquet tables: append upserts, merge by key on read, compact periodically.

Parquet has no primary key and cannot be updated in place, so every write goes to a new directory, a
*layer*, and becomes visible when a version file that lists it is published::

    <table>/versions/v0000000002.json
    <table>/data/<layer>/part=2024-03-27/*.parquet

Readers see a consistent snapshot, a failed write changes nothing, and the cost of an upsert depends
only on the rows it writes. Spark does all reading, merging and writing. Files are never deleted, so
long-running reads are safe.
"""

from collections.abc import Callable, Collection, Iterable
from contextlib import suppress
from dataclasses import dataclass, field, replace
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from candlemill.schemas import LONG, build_schema
from candlemill.sources.files import Location
from candlemill.sources.partitions import Partitioning
from candlemill.sources.versions import (
    Layer,
    MicroBatch,
    Version,
    layer_partitions,
    select_partitions,
    publish_version,
    read_version,
    uncompacted_partitions,
    version_file,
    exclude_partitions,
)

# Write sequence number, stored with each row so that a merge can order writes.
WRITE_NO = "write_no"
PARTITION = "part"


@dataclass(frozen=True)
class TableKind:
    """A table's schema, key, partitioning and merge rule."""

    name: str
    schema: StructType
    key: list[str]
    partitioning: Partitioning
    fold: Callable[["TableKind"], list[Column]] | None
    """Aggregations that merge rows with the same key; None if no key is ever written twice."""
    tie_breakers: StructType = field(default_factory=StructType)
    """Columns needed for merging, hidden from readers by default."""

    @property
    def stored(self) -> StructType:
        return build_schema(self.schema, self.tie_breakers)


class Table:
    """A handle to the table at ``path``. A table that doesn't exist reads as empty.

    Every write accepts ``notes``, metadata committed atomically with the rows, and a ``batch``,
    which makes the write idempotent when that micro-batch is replayed. Each write returns the
    layer it added, if any.
    """

    def __init__(self, spark: SparkSession, path: str, kind: TableKind) -> None:
        self.spark = spark
        self.kind = kind
        self.root = Location(spark, path)
        self._newest_known = Version()

    def version(self) -> Version:
        """Return the latest version."""
        version = (
            self._newest_known if self._newest_known.number else read_version(self.root)
        )
        while version_file(self.root, version.number + 1).exists():
            version = read_version(self.root, version.number + 1)
        self._newest_known = version
        if version.kind not in (None, self.kind.name):
            raise ValueError(
                f"{self.root.path} holds {version.kind}, not {self.kind.name}"
            )
        return version

    def create(self) -> "Table":
        """Create an empty table if it doesn't exist."""
        if self.version().number == 0:
            self._commit([], [])
        return self

    def require(self) -> "Table":
        """Raise if the table doesn't exist, so a mistyped path isn't read as an empty table."""
        if self.version().number == 0:
            raise FileNotFoundError(f"no table at {self.root.path}")
        return self

    def adopt(self, parquet_path: str) -> "Table":
        """Initialize the table from external Parquet files with unique keys, without copying them.

        The files are never modified or deleted, and must exist as long as the table refers to them.
        """
        if self.version().layers:
            raise FileExistsError(f"{self.root.path} already holds rows")
        source = Location(self.spark, parquet_path)
        names = self.partitions_of(
            self.spark.read.schema(self.kind.schema).parquet(source.path)
        )
        self._commit([], [Layer(source.absolute(), names, adopted=True)])
        return self

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the distinct partition names for ``df``, at most one per calendar day."""
        names_df = df.select(
            self.kind.partitioning.of_row().alias(PARTITION)
        ).distinct()
        return sorted(
            row[0] for row in names_df.select(col(PARTITION).cast("string")).collect()
        )

    def partitions_between(
        self, first_day: date | None, last_day: date | None = None
    ) -> list[str]:
        """Return the stored partitions that overlap the date range; None means unbounded."""
        first = (first_day or date.min).isoformat()
        last = (last_day or date.max).isoformat()
        return self.kind.partitioning.between(self.version().partitions, first, last)

    def read(
        self, partitions: Iterable[str] | None = None, tie_breakers: bool = False
    ) -> DataFrame:
        """Read the latest version with one row per key, scanning only ``partitions`` if given."""
        layers = self.version().layers
        df = self._folded(
            layers if partitions is None else select_partitions(layers, partitions)
        )
        return df if tie_breakers else df.select(self.kind.schema.names)

    def read_layer(self, layer: Layer) -> DataFrame:
        """Read the rows added by a single write."""
        return self._folded([layer]).select(self.kind.schema.names)

    def upsert(
        self,
        df: DataFrame,
        batch: MicroBatch | None = None,
        notes: dict | None = None,
        repeats_keys: bool = False,
    ) -> Layer | None:
        """Append rows to be merged with existing rows using the table's merge rule.

        Keys must be unique in ``df``, unless ``repeats_keys`` defers deduplication to the merge.
        """
        return self._write(self.version(), [], df, batch, notes, repeats_keys)

    def overwrite(
        self, df: DataFrame, batch: MicroBatch | None = None, notes: dict | None = None
    ) -> Layer | None:
        """Replace the table's contents with ``df``."""
        version = self.version()
        return self._write(version, version.partitions, df, batch, notes)

    def replace_partitions(
        self,
        partitions: Collection[str],
        df: DataFrame | None,
        batch: MicroBatch | None = None,
        notes: dict | None = None,
    ) -> Layer | None:
        """Atomically drop the given partitions and add ``df``, if provided.

        Only data in the version this handle last saw is dropped; later upserts are preserved.
        """
        snapshot = self._newest_known if self._newest_known.number else self.version()
        return self._write(snapshot, partitions, df, batch, notes)

    def compact(self) -> list[str]:
        """Rewrite uncompacted partitions so reads can skip the merge, and return their names.

        A stream can keep upserting concurrently; its rows are treated as later writes.
        """
        version = self.version()
        uncompacted = uncompacted_partitions(version.layers)
        if old_layers := select_partitions(version.layers, uncompacted):
            self._commit(
                old_layers,
                [self._write_layer(self._folded(old_layers), version.number)],
            )
        return sorted(uncompacted)

    def roll_back(self, version_number: int) -> None:
        """Restore the data of an earlier version by committing it as a new version."""
        self._commit(
            self.version().layers, read_version(self.root, version_number).layers
        )

    def unused_folders(self) -> list[str]:
        """List directories the latest version doesn't reference, for the table owner to delete."""
        active = {layer.folder: layer.partitions for layer in self.version().layers}
        data_dir, unused = self.root / "data", []
        for folder in data_dir.names():
            if folder in active:
                dropped = set(_list_partitions(data_dir / folder)) - set(active[folder])
                unused += [
                    self._partition_path(folder, name) for name in sorted(dropped)
                ]
            else:
                unused.append((data_dir / folder).path)
        return unused

    def _partition_path(self, folder: str, partition: str) -> str:
        return f"{self.root.path}/data/{folder}/{PARTITION}={partition}"

    def _folded(self, layers: list[Layer]) -> DataFrame:
        """Merge layers into one row per key, shuffling only the uncompacted partitions."""
        uncompacted = (
            select_partitions(layers, uncompacted_partitions(layers))
            if self.kind.fold
            else []
        )
        compacted = exclude_partitions(layers, uncompacted)
        dfs = [self._scan(compacted)] if compacted or not uncompacted else []
        if uncompacted:
            unmerged_df = self._scan(uncompacted)
            # Map-side partial aggregation only helps if a layer can contain duplicate keys.
            if not any(layer.repeats_keys for layer in uncompacted):
                unmerged_df = unmerged_df.repartition(*self.kind.key)
            dfs.append(
                unmerged_df.groupBy(self.kind.key).agg(*self.kind.fold(self.kind))
            )
        return reduce(
            DataFrame.union, (df.select(self.kind.stored.names) for df in dfs)
        )

    def _scan(self, layers: list[Layer]) -> DataFrame:
        reader = self.spark.read.schema(
            build_schema(self.kind.stored, **{WRITE_NO: LONG})
        )
        dfs, paths = [], []
        for layer in layers:
            if layer.adopted:
                is_active = self.kind.partitioning.selects(layer.partitions)
                df = (
                    reader.parquet(layer.folder)
                    .filter(is_active)
                    .select(self.kind.stored.names)
                )
                dfs.append(df.withColumn(WRITE_NO, lit(0).cast(LONG)))
            else:
                paths += [
                    self._partition_path(layer.folder, name)
                    for name in layer.partitions
                ]
        if paths or not dfs:
            dfs.append(
                reader.parquet(*paths)
                if paths
                else self._stamped(self.spark.range(0), 0)
            )
        return reduce(DataFrame.union, dfs)

    def _stamped(self, df: DataFrame, write_no: int) -> DataFrame:
        """Cast ``df`` to the storage schema and add ``write_no``; missing columns become null."""
        input_columns = set(df.columns)
        cast_exprs = (
            f"CAST({column.name if column.name in input_columns else 'NULL'}"
            f" AS {column.dataType.simpleString()}) AS {column.name}"
            for column in self.kind.stored
        )
        return df.selectExpr(*cast_exprs, f"{write_no}L AS {WRITE_NO}")

    def _write(
        self,
        version: Version,
        partitions_to_drop: Collection[str],
        df: DataFrame | None,
        batch: MicroBatch | None = None,
        notes: dict | None = None,
        repeats_keys: bool = False,
    ) -> Layer | None:
        if version.holds(batch):
            return None
        added = None
        if df is not None:
            # Data with duplicate keys is raw input, which is already ordered by time.
            layer = self._write_layer(
                df, version.number + 1, rebalance=not repeats_keys
            )
            added = replace(layer, repeats_keys=repeats_keys)
        self._commit(
            select_partitions(version.layers, partitions_to_drop),
            [added] if added else [],
            batch,
            notes,
        )
        return added

    def _write_layer(
        self, df: DataFrame, write_no: int, rebalance: bool = True
    ) -> Layer:
        missing = set(self.kind.schema.names) - set(df.columns)
        if missing:
            raise ValueError(
                f"rows for a table of {self.kind.name} lack {sorted(missing)}"
            )
        folder = (self.root / "data").new_child(f"{write_no:010d}")
        partitioned_df = self._placed(self._stamped(df, write_no), rebalance)
        partitioned_df.write.partitionBy(PARTITION).parquet(folder.path)
        return Layer(folder.name, _list_partitions(folder))

    def _placed(self, df: DataFrame, rebalance: bool = True) -> DataFrame:
        """Add the partition column. Rebalancing gives small days one file, large days several."""
        partitioned_df = df.withColumn(PARTITION, self.kind.partitioning.of_row())
        # Without AQE, as in stateful streams, rebalancing would send a whole day to one task.
        aqe_enabled = df.sparkSession.conf.get("spark.sql.adaptive.enabled") == "true"
        if rebalance and aqe_enabled and self.kind.partitioning.has_many_partitions:
            partitioned_df = partitioned_df.hint("rebalance", PARTITION)
            partitioned_df = partitioned_df.sortWithinPartitions(
                PARTITION, *self.kind.key
            )
        return partitioned_df

    def _commit(
        self,
        removed: list[Layer],
        added: list[Layer],
        batch: MicroBatch | None = None,
        notes: dict | None = None,
    ) -> None:
        """Commit with optimistic concurrency; raise if another writer replaced the same data."""
        while not (latest := self.version()).holds(batch):
            if not layer_partitions(removed) <= layer_partitions(latest.layers):
                raise RuntimeError(
                    f"another job has rewritten {self.root.path}; run this again"
                )
            version = Version(
                number=latest.number + 1,
                kind=self.kind.name,
                layers=exclude_partitions(latest.layers, removed)
                + [layer for layer in added if layer.partitions],
                batches=latest.batches
                | ({batch.stream: batch.number} if batch else {}),
                notes=latest.notes | (notes or {}),
            )
            with suppress(FileExistsError):
                publish_version(self.root, version)
                self._newest_known = version
                return


def _list_partitions(folder: Location) -> list[str]:
    return [name.partition("=")[2] for name in folder.names(f"{PARTITION}=")]
