"""Text and CSV exports for downstream consumers.

An export is written to a hidden staging path and then renamed, so the folder holds only the latest
export and a failed write leaves the previous one intact. The replaced export is moved to the
sibling folder ``_NAME.candlemill/replaced`` for manual cleanup.
"""

from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from candlemill.sources.files import Location

_EXPORT_MARKER = "_candlemill_export"

# RFC 4180 quoting, with no trimming. Null is an empty field and an empty string is "".
_CSV_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timeZone": "UTC",
}
_CSV_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSSZ"
# Fields may contain line breaks, so files are not splittable and each is read by a single task.
_CSV_ROWS_PER_FILE = 500_000


def publish_export(
    spark: SparkSession, folder: str, write_fn: Callable[[str], None]
) -> str:
    """Call ``write_fn`` with a staging path, rename that to ``folder`` and return the final path.

    Raises ``FileExistsError`` if the folder is non-empty and is not a previous export.
    """
    target = Location(spark, folder)
    if target.names() and not (target / _EXPORT_MARKER).exists():
        raise FileExistsError(f"{folder} holds files that are not an export")
    sidecar = target.sidecar()
    staging_dir = sidecar.new_child("draft")
    try:
        write_fn(staging_dir.path)
        (staging_dir / _EXPORT_MARKER).publish_text("")
        target.replace_by(staging_dir, aside=sidecar / "replaced")
    finally:
        staging_dir.remove()
    return target.path


def export_csv(df: DataFrame, folder: str) -> str:
    """Write ``df`` as CSV files with headers that round-trip exactly through ``read_csv_export``.

    Files are capped at 500,000 rows, or at ``spark.sql.files.maxRecordsPerFile`` if set.
    """
    spark = df.sparkSession
    rows_per_file = (
        int(spark.conf.get("spark.sql.files.maxRecordsPerFile")) or _CSV_ROWS_PER_FILE
    )
    writer = df.write.options(**_CSV_DIALECT, timestampFormat=_CSV_TIME_FORMAT)
    return publish_export(
        spark, folder, writer.option("maxRecordsPerFile", rows_per_file).csv
    )


def read_csv_export(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read a CSV export, failing on malformed files."""
    # Spark also reads "" as null unless nullValue is a sentinel that no field contains.
    reader = spark.read.options(**_CSV_DIALECT, multiLine=True, nullValue=uuid4().hex)
    strict_reader = reader.options(mode="FAILFAST", enforceSchema=False)
    return strict_reader.schema(schema).csv(folder)
