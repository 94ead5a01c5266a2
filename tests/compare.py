"""Helpers to compare results with DuckDB queries or expected rows, ignoring row order."""

import io
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from candlemill.sources.inputs import INPUT_SCHEMAS, input_path

# These columns depend on summation order and are compared with a tolerance. Others must be exact.
SUMMED_COLUMNS = {
    "alpha",
    "atr",
    "average",
    "beta",
    "correlation",
    "ema_12",
    "ema_26",
    "equity",
    "expected_shortfall",
    "ha_high",
    "ha_low",
    "ha_open",
    "index_level",
    "log_range",
    "lower_band",
    "macd",
    "macd_signal",
    "mean_return",
    "realized_volatility",
    "rsi",
    "twap",
    "upper_band",
    "vwap",
}


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in INPUT_SCHEMAS:
            path = Path(input_path(data_dir, name))
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(name)
        return pa.table(connection.sql(sql))


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match. Null differs from NaN, and NaN equals NaN."""
    assert _get_column_types(actual) == _get_column_types(expected)
    assert actual.num_rows == expected.num_rows
    sort_keys = [
        (name, "ascending")
        for name in actual.column_names
        if name not in SUMMED_COLUMNS
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        left = actual[name]
        right = expected[name].cast(actual[name].type)
        np.testing.assert_array_equal(
            left.is_null(), right.is_null(), f"nulls in {name}"
        )
        left = left.drop_null().to_numpy()
        right = right.drop_null().to_numpy()
        if name in SUMMED_COLUMNS:
            np.testing.assert_allclose(
                left, right, rtol=1e-10, atol=1e-11, err_msg=name
            )
        else:
            np.testing.assert_array_equal(left, right, name)


def assert_matches_sql(result: DataFrame, data_dir: str, sql: str) -> None:
    assert_same_table(result.toArrow(), run_sql(data_dir, sql))


def assert_same_rows(actual: DataFrame, expected: DataFrame) -> None:
    assert_same_table(actual.toArrow(), expected.toArrow())


def assert_rows(actual: DataFrame, expected: list[tuple]) -> None:
    assert_table_rows(actual.toArrow(), expected)


def assert_table_rows(table: pa.Table, expected: list[tuple]) -> None:
    rows = [dict(zip(table.column_names, row, strict=True)) for row in expected]
    assert_same_table(table, pa.Table.from_pylist(rows, table.schema))


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as printed by ``explain``."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, str(field.type).partition(", tz")[0]) for field in table.schema
    ]
