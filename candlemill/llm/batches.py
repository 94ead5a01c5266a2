"""Utilities for running NumPy code over a DataFrame's texts in batches of a few megabytes."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, struct, xxhash64
from pyspark.sql.types import StructType

# Intermediate arrays are many times larger than their text, so this drives per-task memory usage.
SLICE_BYTES = 1 << 20
_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

WHITESPACE = b" \t\n\v\f\r"


class Texts:
    """UTF-8 texts in a contiguous buffer.

    Text ``i`` is ``data[bounds[i]:bounds[i + 1]]``. Nulls are treated as empty.
    """

    def __init__(self, column: pa.Array | pa.ChunkedArray) -> None:
        column = column.cast(pa.large_binary()).fill_null(b"")
        self._column = (
            column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
        )
        _, offsets, data = self._column.buffers()
        bounds = np.frombuffer(
            offsets, np.int64, len(self) + 1, 8 * self._column.offset
        )
        self.data = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]]
        self.bounds = bounds - bounds[0]
        self.lengths = np.diff(bounds)

    def __len__(self) -> int:
        return len(self._column)

    def __getitem__(self, index: int) -> bytes:
        return self._column[index].as_py()

    def first_bytes(self) -> np.ndarray:
        """Return a mask over ``data`` that marks the first byte of each text."""
        mask = np.zeros(len(self.data), bool)
        mask[self.bounds[:-1][self.lengths > 0]] = True
        return mask

    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of words, split on ASCII whitespace."""
        return self.runs((self.data != 32) & (self.data - np.uint8(9) > 4))

    def runs(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of true runs in ``mask``, split at text boundaries."""
        continues_run = np.zeros(len(mask) + 1, bool)
        continues_run[1:-1] = mask[:-1] & mask[1:]
        continues_run[self.bounds] = False
        return (
            np.flatnonzero(mask & ~continues_run[:-1]),
            np.flatnonzero(mask & ~continues_run[1:]) + 1,
        )

    def count(self, positions: np.ndarray) -> np.ndarray:
        """Count the positions in each text. ``positions`` must be sorted in ascending order."""
        return np.diff(np.searchsorted(positions, self.bounds))


def byte_lookup_table(members: bytes | Sequence[int]) -> np.ndarray:
    """Return a boolean lookup table of whether each byte value is in ``members``."""
    return np.isin(np.arange(256), list(members))


def lengths_to_offsets(lengths: np.ndarray | Sequence[int]) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the end offset of the last item."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the parent list index of each flattened element, given the list lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the indices of the first row and of every row where any column changes value."""
    changed = np.ones(len(columns[0]), bool)
    changed[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(changed)


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Like ``list_array``, but pack each list as binary, which Spark transfers far more cheaply."""
    buffers = [None, pa.py_buffer(offsets * values.itemsize), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def unpack_binary_array(
    column: pa.Array | pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets packed by ``binary_array``."""
    packed = Texts(column)
    return packed.data.view(dtype), packed.bounds // np.dtype(dtype).itemsize


def slices(
    rows: pa.RecordBatch | pa.Table, sizes: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Split ``rows`` into slices that each fit in ``SLICE_BYTES``, excluding their last row."""
    boundaries = [*run_starts(lengths_to_offsets(sizes)[:-1] // SLICE_BYTES), len(rows)]
    return (
        rows.slice(start, end - start) for start, end in zip(boundaries, boundaries[1:])
    )


def iter_text_slices(
    batches: Iterator[pa.RecordBatch], column_name: str = "text"
) -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """Yield each batch slice with the ``Texts`` of the given string or binary column."""
    for batch in batches:
        for rows in slices(batch, Texts(batch.column(column_name)).lengths):
            yield rows, Texts(rows.column(column_name))


def sanitized_text() -> Column:
    """Return the ``text`` column as valid UTF-8, with nulls replaced by empty strings."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit("")))


def document_key() -> Column:
    """Return a key that distinguishes documents even when ids are null or duplicated.

    The key sorts by id, with nulls last.
    """
    doc_id = col("doc_id")
    return struct(
        doc_id.isNull().alias("nameless"), doc_id, xxhash64("text").alias("version")
    )


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches at a few slices for the rest of the session, unless a limit is already set.

    Each executor holds several off-heap copies of a batch, which is 64 MB by default.
    """
    if spark.conf.get(_MAX_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_CONF, 4 * SLICE_BYTES)


def add_text_columns(
    docs: DataFrame,
    compute: Callable[..., Sequence[pa.Array]],
    columns_ddl: str,
    keep_text: bool = True,
    using: Sequence[str] = (),
) -> DataFrame:
    """Add the columns declared in ``columns_ddl`` to ``docs``, without a shuffle.

    ``compute`` receives the ``Texts`` of each slice, followed by the columns named in ``using``.
    """
    limit_arrow_batch_size(docs.sparkSession)
    added_schema = StructType.fromDDL(columns_ddl)
    input_df = docs.withColumn("text", make_valid_utf8(col("text").cast("string")))
    input_df = input_df.drop(*(name for name in added_schema.names if name != "text"))
    drop_cols = [] if keep_text and "text" not in added_schema.names else ["text"]
    schema = StructType(input_df.drop(*drop_cols).schema.fields + added_schema.fields)

    def append_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in iter_text_slices(batches):
            computed = compute(texts, *map(rows.column, using))
            yield pa.record_batch(
                [*rows.drop_columns(drop_cols).columns, *computed], schema.names
            )

    return input_df.mapInArrow(append_columns, schema)


def cache_per_worker(
    spark: SparkSession, factory: Callable, *inputs: object
) -> Callable:
    """Return a getter for use in tasks that evaluates ``factory(*inputs)`` once per Python worker."""
    broadcast = spark.sparkContext.broadcast({"inputs": inputs})

    def get_or_create() -> object:
        state = broadcast.value
        if "built" not in state:
            state["built"] = factory(*state["inputs"])
        return state["built"]

    return get_or_create
