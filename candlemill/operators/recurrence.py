"""Compute exponentially decaying sums over series of any length, in parallel and without truncation.

``y[t] = decay * y[t - 1] + input[t]`` is a linear recurrence, so a slice of ``n`` rows reduces to a
single step: multiply the previous value by ``decay ** n`` and add the slice's local sum. The
recurrence is therefore solved in two passes: across slices to find each slice's carry-in value,
and then within all slices in parallel.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, row_number, when

from candlemill.operators.arrow_tasks import column_to_numpy, register_pickle_by_value
from candlemill.operators.series import SLICE, Series


@dataclass(frozen=True)
class DecayingSum:
    """A sum defined by ``y[t] = decay * y[t - 1] + input[t]``. ``input`` must not be null."""

    input: Column
    decay: float


def with_decaying_sums(
    sliced: DataFrame, series: Series, **sums: DecayingSum
) -> DataFrame:
    """Add one column per decaying sum to rows already sliced by ``series``. Each series starts at zero."""
    inputs = sliced.withColumns(
        {name: spec.input.cast("double") for name, spec in sums.items()}
    )
    joined = inputs.join(_compute_carry_in_sums(inputs, series, sums), series.slice_key)
    is_slice_start = col("starts_slice")
    step_columns = {}
    for name, spec in sums.items():
        carry_in = when(is_slice_start, spec.decay * col(f"{name}_before")).otherwise(
            0.0
        )
        step_columns[name] = col(name) + carry_in
        step_columns[f"{name}_factor"] = when(is_slice_start, 0.0).otherwise(spec.decay)
    passthrough_columns = [
        name for name in sliced.columns if name not in (SLICE, *sums)
    ]
    return _apply_recurrences(
        series.in_slice_order(joined).withColumns(step_columns),
        passthrough_columns,
        list(sums),
    )


def _compute_carry_in_sums(
    inputs: DataFrame, series: Series, sums: dict[str, DecayingSum]
) -> DataFrame:
    """Return one row per slice with each sum's value at the end of the previous slice."""
    rows_remaining = count("*").over(series.whole_slice) - row_number().over(
        series.within_slice
    )
    local_sums = (
        F.sum(col(name) * F.pow(spec.decay, "age")).alias(name)
        for name, spec in sums.items()
    )
    by_slice = inputs.withColumn("age", rows_remaining).groupBy(series.slice_key)
    slice_sums = by_slice.agg(count("*").alias("length"), *local_sums)
    step_columns = {}
    for name, spec in sums.items():
        step_columns[f"{name}_before"] = lag(name, 1, 0.0).over(series.across_slices)
        factor = F.pow(spec.decay, "length")
        step_columns[f"{name}_before_factor"] = lag(factor, 1, 0.0).over(
            series.across_slices
        )
    ordered = slice_sums.repartition(*series.keys).withColumns(step_columns)
    ordered = ordered.sortWithinPartitions(series.slice_key)
    return _apply_recurrences(
        ordered, series.slice_key, [f"{name}_before" for name in sums]
    )


def _apply_recurrences(
    ordered: DataFrame, kept: list[str], names: list[str]
) -> DataFrame:
    """Replace each column in ``names`` with its solved recurrence. A zero factor resets the state."""
    steps = ordered.select(*kept, *names, *(f"{name}_factor" for name in names))
    schema = steps.select(*kept, *names).schema
    return steps.mapInArrow(
        partial(_solve_recurrence_batches, kept=kept, names=names), schema
    )


def _solve_recurrence_batches(
    batches: Iterable[pa.RecordBatch], kept: list[str], names: list[str]
) -> Iterator[pa.RecordBatch]:
    carry_in = dict.fromkeys(names, 0.0)
    for batch in filter(len, batches):
        result = batch.select(kept)
        for name in names:
            values = _solve_recurrence(
                column_to_numpy(batch, f"{name}_factor"),
                column_to_numpy(batch, name),
                carry_in[name],
            )
            result, carry_in[name] = (
                result.append_column(name, pa.array(values)),
                values[-1],
            )
        yield result


def _solve_recurrence(
    factors: np.ndarray, inputs: np.ndarray, initial_value: float
) -> np.ndarray:
    """Solve ``y[t] = factors[t] * y[t - 1] + inputs[t]`` with a recursive-doubling prefix scan."""
    factors = np.append(0.0, factors)
    values = np.append(initial_value, inputs)
    stride = 1
    while stride < len(values) and factors.any():
        lagged_values = np.where(factors[stride:] > 0, values[:-stride], 0.0)
        values[stride:] += factors[stride:] * lagged_values
        factors[stride:] = factors[stride:] * factors[:-stride]
        stride *= 2
    return values[1:]


register_pickle_by_value(__name__)
