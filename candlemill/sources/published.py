"""Tables published for external readers, as a catalog table or a folder in a standard format.

The target contains only deduplicated rows, one per key, in a subfolder per partition. The state
needed for merges and replays is stored in a regular ``Table`` in a hidden sidecar folder. After
every write, the changed partitions are rewritten and renamed into place one at a time.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from candlemill.sources.external import External
from candlemill.sources.files import Location
from candlemill.sources.table import PARTITION, Table, TableKind
from candlemill.sources.versions import (
    Layer,
    MicroBatch,
    Version,
    layer_partitions,
    select_partitions,
    read_version,
)

# Placeholder partition for an empty table, with a file from which readers can infer the schema.
_EMPTY_PARTITION = "empty"


def open_target_table(spark: SparkSession, target: str, kind: TableKind) -> Table:
    """Open a job's target table from a path or an ``External`` URI."""
    external = External.parse(target)
    return (
        PublishedTable(spark, external, kind)
        if external
        else Table(spark, target, kind)
    )


def table_path(spark: SparkSession, target: str) -> str:
    """Return the path of the ``Table`` backing an existing target."""
    external = External.parse(target)
    return (
        (_resolve_folder_and_format(spark, external)[0].sidecar() / "table").path
        if external
        else target
    )


class PublishedTable(Table):
    """A table mirrored to ``target``, which must be new or previously published by this library."""

    def __init__(self, spark: SparkSession, target: External, kind: TableKind) -> None:
        self._target = target
        if target.in_catalog and not spark.catalog.tableExists(target.name):
            writer = (
                _empty_dataframe(spark, kind)
                .write.format("parquet")
                .options(**target.options)
            )
            writer.partitionBy(PARTITION).saveAsTable(target.name)
        self._folder, self._format = _resolve_folder_and_format(spark, target)
        self._sidecar = self._folder.sidecar()
        self._written_here: set[str] = set()
        super().__init__(spark, (self._sidecar / "table").path, kind)
        if self.version().number == 0 and any(
            name[0] not in "_." for name in self._folder.names()
        ):
            raise FileExistsError(
                f"{target} holds data that this library didn't publish"
            )

    def create(self) -> "Table":
        """Create the table if it does not exist, and complete any interrupted refresh."""
        super().create()
        self._refresh()
        return self

    def _commit(
        self,
        removed: list[Layer],
        added: list[Layer],
        batch: MicroBatch | None = None,
        notes: dict | None = None,
    ) -> None:
        super()._commit(removed, added, batch, notes)
        self._refresh()

    def _refresh(self) -> None:
        latest = self.version()
        publish_marker = (self._sidecar / "shown").last_match("[0-9]*")
        published = (
            read_version(self.root, int(publish_marker.name))
            if publish_marker
            else Version()
        )
        if published.number == latest.number:
            return
        changed = {
            name
            for _, name in layer_partitions(latest.layers)
            ^ layer_partitions(published.layers)
        }
        staging_dir = self._sidecar.new_child("draft")
        try:
            self._write_copy(latest, changed, staging_dir / "new")
            for name in sorted(changed | {_EMPTY_PARTITION}):
                # Files from previous runs are never deleted, only moved for manual cleanup.
                backup_dir = (
                    staging_dir
                    if name in self._written_here
                    else self._sidecar / "replaced"
                )
                subfolder = f"{PARTITION}={name}"
                (self._folder / subfolder).replace_by(
                    staging_dir / f"new/{subfolder}", backup_dir
                )
                self._written_here.add(name)
        finally:
            staging_dir.remove()
        if self._target.in_catalog:
            self.spark.sql(
                "REPAIR TABLE IDENTIFIER(?) SYNC PARTITIONS", [self._target.name]
            )
        (self._sidecar / f"shown/{latest.number:010d}").publish_text("")

    def _write_copy(
        self, version: Version, partitions: set[str], folder: Location
    ) -> None:
        df = self._folded(select_partitions(version.layers, partitions)).select(
            self.kind.schema.names
        )
        options = {
            key: value for key, value in self._target.options.items() if key != "path"
        }
        if version.layers:
            writer = self._placed(df).write.partitionBy(PARTITION)
            writer.save(folder.path, self._format, **options)
        else:
            df.write.save(
                (folder / f"{PARTITION}={_EMPTY_PARTITION}").path,
                self._format,
                **options,
            )


def _resolve_folder_and_format(
    spark: SparkSession, target: External
) -> tuple[Location, str]:
    """Return the target's storage location and data source format."""
    if not target.in_catalog:
        if "path" not in target.options:
            raise ValueError(f"the target {target} needs the option path")
        return Location(spark, target.options["path"]), target.name
    describe_rows = spark.sql(
        "DESCRIBE TABLE EXTENDED IDENTIFIER(?)", [target.name]
    ).collect()
    metadata = {name: value for name, value, _ in describe_rows}
    return Location(spark, metadata["Location"]), metadata["Provider"]


def _empty_dataframe(spark: SparkSession, kind: TableKind) -> DataFrame:
    columns = (
        lit(None).cast(field.dataType).alias(field.name) for field in kind.schema
    )
    return spark.range(0).select(*columns, lit(_EMPTY_PARTITION).alias(PARTITION))
