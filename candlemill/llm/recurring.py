"""Duplicate detection by hash for very large numbers of small records.

Spark's per-row overhead far exceeds the size of these records, and most are unique. They are
therefore shuffled as packed binary blocks, one per hash bucket, and only duplicates become rows.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import IntegerType, LongType, StructType

from candlemill.llm.batches import binary_array, run_starts, unpack_binary_array
from candlemill.llm.workspace import Workspace

Records = Iterator[dict[str, np.ndarray | pa.Array]]

# Buckets must be small enough to sort in memory, but each batch emits one block per bucket.
_BUCKETS_PER_PARTITION = 4
_MIN_BUCKETS = 256
_RECORDS_PER_BATCH = 1 << 18
_NUMPY_DTYPES = {IntegerType(): np.int32, LongType(): np.int64}


def find_duplicate_records(
    df: DataFrame,
    extract_records: Callable[[Iterator[pa.RecordBatch]], Records],
    schema_ddl: str,
    workspace: Workspace,
    across: str | None = None,
) -> DataFrame:
    """Apply ``extract_records`` to ``df`` and return all records with a duplicated ``hash``.

    ``schema_ddl`` lists the record fields, each ``int`` or ``long``. If ``across`` is set, the
    matching record must differ in that field. An optional ``recurs`` flag marks known duplicates.

    When a hash is duplicated within a batch, only its first record is bucketed by hash alone. The
    rest are distributed round-robin over all buckets, so hot keys do not cause skew.
    """
    schema = StructType.fromDDL(schema_ddl)
    fields = [(field.name, _NUMPY_DTYPES[field.dataType]) for field in schema]
    record_dtype = np.dtype([*fields, ("recurs", bool)])
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_buckets = max(num_partitions * _BUCKETS_PER_PARTITION, _MIN_BUCKETS)

    def pack_by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_records(extract_records(batches), record_dtype):
            batch, occurrence_index = _flag_duplicates(batch, across)
            bucket_ids = (
                batch["hash"] % num_buckets + occurrence_index * batch["recurs"]
            ) % num_buckets
            order = np.argsort(bucket_ids)
            bucket_starts = run_starts(bucket_ids[order])
            byte_offsets = np.append(bucket_starts, len(batch)) * record_dtype.itemsize
            blocks = binary_array(batch.take(order).view(np.uint8), byte_offsets)
            yield pa.record_batch(
                {"bucket": bucket_ids[order[bucket_starts]], "records": blocks}
            )

    def select_duplicates(blocks: pa.Table) -> pa.Table:
        records, _ = _flag_duplicates(
            unpack_binary_array(blocks["records"], record_dtype)[0], across
        )
        return pa.table(
            {name: records[name][records["recurs"]] for name in schema.names}
        )

    # Batches depend on row order. Materialize them so task retries see the same bucket assignment.
    packed_df = workspace.store(
        df.mapInArrow(pack_by_bucket, "bucket long, records binary"), "packs"
    )
    return packed_df.groupBy("bucket").applyInArrow(select_duplicates, schema)


def _rebatch_records(chunks: Records, record_dtype: np.dtype) -> Iterator[np.ndarray]:
    """Concatenate chunks into non-empty arrays of about ``_RECORDS_PER_BATCH`` records."""
    buffer, num_records = [], 0
    for columns in chunks:
        buffer.append(np.zeros(len(columns["hash"]), record_dtype))
        for name, column in columns.items():
            buffer[-1][name] = column
        num_records += len(buffer[-1])
        if num_records >= _RECORDS_PER_BATCH:
            yield np.concatenate(buffer)
            buffer, num_records = [], 0
    if num_records:
        yield np.concatenate(buffer)


def _flag_duplicates(
    records: np.ndarray, across: str | None
) -> tuple[np.ndarray, np.ndarray]:
    """Return records sorted by hash with duplicates flagged, and each one's index in its group."""
    records, index = records.take(np.argsort(records["hash"])), np.arange(len(records))
    group_starts = run_starts(records["hash"])
    group_sizes = np.diff(group_starts, append=len(records))
    first_index = np.repeat(group_starts, group_sizes)
    source_ids = records[across] if across else index
    is_duplicate = records["recurs"] | (source_ids != source_ids[first_index])
    records["recurs"] = np.repeat(
        np.logical_or.reduceat(is_duplicate, group_starts), group_sizes
    )
    return records, index - first_index
