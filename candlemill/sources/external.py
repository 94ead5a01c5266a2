"""URIs for job sources and targets outside the library's own tables.

    table:market.bars                                 a table in Spark's catalog
    format:orc?path=/market/bars&compression=zstd     any Spark format, with its options

Any ``&`` or ``%`` in an option value must be percent-encoded.
"""

from dataclasses import dataclass, replace
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# These formats accept a user-specified schema; connectors supply their own and reject any other.
_FILE_FORMATS = {"avro", "csv", "json", "orc", "parquet", "xml"}


@dataclass(frozen=True)
class External:
    """A reference to a catalog table or a data source format, depending on ``scheme``."""

    scheme: str
    name: str
    options: dict[str, str]

    @classmethod
    def parse(cls, uri: str) -> "External | None":
        """Parse a ``table:`` or ``format:`` URI. Return None for a plain path."""
        scheme, _, rest = str(uri).partition(":")
        if scheme not in ("table", "format") or not rest:
            return None
        name, _, query = rest.partition("?")
        pairs = (option.partition("=") for option in query.split("&") if option)
        return cls(scheme, name, {key: unquote(value) for key, _, value in pairs})

    def __str__(self) -> str:
        query = "&".join(
            f"{key}={quote(value, safe='/:')}" for key, value in self.options.items()
        )
        return f"{self.scheme}:{self.name}?{query}".removesuffix("?")

    @property
    def in_catalog(self) -> bool:
        return self.scheme == "table"

    def read(self, spark: SparkSession, schema: StructType | None = None) -> DataFrame:
        return self.load(spark.read, schema)

    def load(self, reader: object, schema: StructType | None) -> DataFrame:
        """Load the source with a batch or streaming reader."""
        reader = reader.options(**self.options)
        if self.in_catalog:
            return reader.table(self.name)
        configured_reader = (
            reader.schema(schema) if schema and self.name in _FILE_FORMATS else reader
        )
        return configured_reader.format(self.name).load()

    def append(self, df: DataFrame) -> None:
        writer = df.write.mode("append").options(**self.options)
        if self.in_catalog:
            writer.saveAsTable(self.name)
        else:
            writer.format(self.name).save()


def child_target(target: str, name: str) -> str:
    """Return the target for the child table ``name``: a subfolder or a suffixed catalog name."""
    external = External.parse(target)
    if external is None:
        return f"{target}/{name}"
    if "path" in external.options:
        external = replace(
            external,
            options=external.options | {"path": f"{external.options['path']}/{name}"},
        )
    return str(
        replace(external, name=f"{external.name}_{name}")
        if external.in_catalog
        else external
    )
