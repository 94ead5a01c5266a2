"""Build range bars, which close once their high-low range reaches a percentage of their open.

Each bar boundary depends on the previous one, all the way back to a symbol's first tick. The work
can still be parallelized over time slices, because the bar that is open at the start of a slice can
only close on one of its *close candidates* (``records``): ticks that set a new slice high or low.

1. For each candidate, compute the slice's outgoing state assuming the incoming bar closes there.
2. Propagate the bar state through the slices in order, binary searching for each actual close.
   A symbol's slices are split into *legs* with a bounded number of candidates, one task per leg.
   Real prices have few candidates and need one leg; a price that drifts in tiny steps needs more.
3. Given its incoming bar state, aggregate each slice's ticks into partial bars.
"""

import math
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lag, lit, max_by, struct
from pyspark.sql.pandas.types import to_arrow_schema

from candlemill.functions.periods import floor_div
from candlemill.functions.prices import is_positive
from candlemill.operators.arrow_tasks import column_to_numpy, register_pickle_by_value
from candlemill.operators.bars import rollup_ohlc_aggs
from candlemill.operators.series import SLICE, TICK_SERIES, Series, cumulative_frame
from candlemill.schemas import DOUBLE, LONG, OHLC, STRING, TIMESTAMP, build_schema
from candlemill.sources.scratch import materialize

# State of an open bar. Between bars, open is NaN and high/low are the identity values for max/min.
_BAR_STATE_SCHEMA = build_schema(bar_no=LONG, open=DOUBLE, high=DOUBLE, low=DOUBLE)
_EMPTY_BAR_STATE = (math.nan, -math.inf, math.inf)

_SLICE_KEY_SCHEMA = build_schema(symbol=STRING, **{SLICE: TIMESTAMP})
_OUTGOING_STATE_SCHEMA = build_schema(_SLICE_KEY_SCHEMA, _BAR_STATE_SCHEMA)
# Each candidate is six packed doubles: the slice's running high and low, the number of bars that
# close at or after it, and the open, high and low of the bar left open at the end of the slice.
_CLOSE_CANDIDATES_SCHEMA = (
    f"symbol string, {SLICE} timestamp, size long, records binary"
)
_PARTIAL_BAR_SCHEMA = build_schema(
    build_schema(symbol=STRING, bar_no=LONG),
    OHLC,
    open_time=TIMESTAMP,
    close_time=TIMESTAMP,
    tick_count=LONG,
)

# Small slices are processed together in chunks of about this many ticks.
_TICKS_PER_CHUNK = 10_000


def build_range_bars(
    ticks: DataFrame,
    percent: float = 1.0,
    series: Series = TICK_SERIES,
    leg_records: int = 1_000_000,
) -> DataFrame:
    """Build bars that close on the tick where high minus low reaches ``percent`` of the open.

    Only positive prices are used. ``complete`` is false for a final bar that never reached the range.
    Each leg holds at most ``leg_records`` of a symbol's close candidates, plus those of one slice.
    """
    if not 0 < percent < 100:
        raise ValueError("percent must lie between 0 and 100")
    slices = series.packed(ticks.filter(is_positive("price")), "price")
    candidates = slices.mapInArrow(
        partial(_build_close_candidates, percent=percent), _CLOSE_CANDIDATES_SCHEMA
    )
    outgoing_states = _propagate_bar_state(
        materialize(candidates, "records"), series, percent, leg_records
    )
    prev_state = lag(struct(*_BAR_STATE_SCHEMA.names)).over(series.across_slices)
    incoming_states = outgoing_states.select(
        *_SLICE_KEY_SCHEMA.names, _bar_or_empty(prev_state)
    )
    bars = (
        slices.join(
            incoming_states.select(*_SLICE_KEY_SCHEMA.names, "bar.*"), series.slice_key
        )
        .mapInArrow(partial(_build_partial_bars, percent=percent), _PARTIAL_BAR_SCHEMA)
        .groupBy("symbol", "bar_no")
        .agg(
            *rollup_ohlc_aggs("open_time", "close_time"),
            F.min("open_time").alias("open_time"),
            F.max("close_time").alias("close_time"),
            F.sum("tick_count").alias("tick_count"),
        )
    )
    return bars.withColumn(
        "complete", _reaches_range(bars.open, bars.high, bars.low, percent)
    )


def _propagate_bar_state(
    records: DataFrame, series: Series, percent: float, leg_records: int
) -> DataFrame:
    """Compute the bar state at the end of each slice. Within a leg, symbols run in parallel."""
    preceding_count = F.sum("size").over(cumulative_frame(series.across_slices)) - col(
        "size"
    )
    legs = records.select(
        *_SLICE_KEY_SCHEMA.names, floor_div(preceding_count, leg_records).alias("leg")
    )
    leg_results: list[DataFrame] = []
    for (leg_no,) in sorted(legs.select("leg").distinct().collect()) or [(0,)]:
        leg = records.join(
            legs.filter(col("leg") == leg_no), _SLICE_KEY_SCHEMA.names, "semi"
        )
        if leg_results:
            latest_state = max_by(struct(*_BAR_STATE_SCHEMA.names), SLICE).alias("bar")
            incoming_states = (
                reduce(DataFrame.union, leg_results).groupBy("symbol").agg(latest_state)
            )
            leg = leg.join(incoming_states, "symbol", "left")
        seeded_leg = leg.withColumn(
            "bar", _bar_or_empty(col("bar") if leg_results else lit(None))
        )
        outgoing_states = seeded_leg.groupBy("symbol").applyInArrow(
            lambda table: _run_leg(table.sort_by(SLICE), percent),
            _OUTGOING_STATE_SCHEMA,
        )
        leg_results.append(materialize(outgoing_states, "leg"))
    return reduce(DataFrame.union, leg_results)


def _bar_or_empty(bar: Column) -> Column:
    return coalesce(
        bar, struct(*map(lit, (0, *_EMPTY_BAR_STATE))).cast(_BAR_STATE_SCHEMA)
    ).alias("bar")


def _reaches_range(open_price, high, low, percent):
    """Return whether a bar has reached its closing range. Accepts scalars, arrays and columns."""
    return high - low >= open_price * percent / 100


class _TickChunk:
    """Sorted ticks from a group of slices, each with its slice's index (``owner``) and exclusive ``end``."""

    def __init__(self, slices: pa.RecordBatch, percent: float) -> None:
        sizes = slices.column("ticks").value_lengths().to_numpy()
        rows = pa.RecordBatch.from_struct_array(slices.column("ticks").flatten())
        self.slices = slices
        self.owner = np.repeat(np.arange(len(slices)), sizes)
        self.rows = rows.take(
            np.lexsort((column_to_numpy(rows, "tx_time"), self.owner))
        )
        self.prices = column_to_numpy(self.rows, "price")
        self.place = np.arange(len(rows))
        self.end = np.cumsum(sizes)[self.owner]
        self.begin = self.end - sizes[self.owner]
        scan_result = _scan_bars_from_each_tick(self.prices, self.end, percent)
        self.closing, self.bar_high, self.bar_low = scan_result

        # Running high and low within each slice.
        self.high = self.low = self.prices
        for level in range(int(sizes.max()).bit_length()):
            lag_idx = np.maximum(self.place - (1 << level), self.begin)
            self.high = np.maximum(self.high, self.high[lag_idx])
            self.low = np.minimum(self.low, self.low[lag_idx])


def _iter_tick_chunks(
    batches: Iterable[pa.RecordBatch], percent: float
) -> Iterator[_TickChunk]:
    for batch in batches:
        chunk_ids = (
            np.cumsum(batch.column("ticks").value_lengths().to_numpy())
            // _TICKS_PER_CHUNK
        )
        _, offsets, counts = np.unique(chunk_ids, return_index=True, return_counts=True)
        for offset, count in zip(offsets, counts):
            yield _TickChunk(batch.slice(offset, count), percent)


def _build_close_candidates(
    batches: Iterable[pa.RecordBatch], percent: float
) -> Iterator[pa.RecordBatch]:
    """Build one row per slice with its close candidates and the outgoing state each would produce."""
    for chunk in _iter_tick_chunks(batches, percent):
        # Use pointer jumping to follow the bars from each tick to the last bar that starts in the slice.
        has_next = chunk.closing + 1 < chunk.end
        last_start = np.where(has_next, chunk.closing + 1, chunk.place)
        closed_count = has_next.astype(int)
        while has_next[last_start].any():
            closed_count = closed_count + closed_count[last_start]
            last_start = last_start[last_start]

        candidate_idx = np.flatnonzero(_is_close_candidate(chunk, percent))
        has_more_ticks = candidate_idx + 1 < chunk.end[candidate_idx]
        next_start = candidate_idx + has_more_ticks
        tail_start = last_start[next_start]
        is_tail_open = has_more_ticks & (
            chunk.closing[tail_start] == chunk.end[tail_start]
        )
        tail_values = (
            values[tail_start]
            for values in (chunk.prices, chunk.bar_high, chunk.bar_low)
        )
        bar_state = (
            np.where(is_tail_open, values, default)
            for values, default in zip(tail_values, _EMPTY_BAR_STATE)
        )
        bars_closed = 1 + np.where(
            has_more_ticks, closed_count[next_start] + ~is_tail_open, 0
        )
        candidates = np.column_stack(
            [
                chunk.high[candidate_idx],
                chunk.low[candidate_idx],
                bars_closed,
                *bar_state,
            ]
        )

        sizes = np.bincount(chunk.owner[candidate_idx])
        packed = [
            group.tobytes() for group in np.split(candidates, np.cumsum(sizes)[:-1])
        ]
        keys = chunk.slices.select(_SLICE_KEY_SCHEMA.names)
        yield keys.append_column("size", pa.array(sizes)).append_column(
            "records", pa.array(packed)
        )


def _is_close_candidate(ticks: _TickChunk, percent: float) -> np.ndarray:
    """Return a mask of the ticks on which their slice's incoming bar could close."""
    prev_high = np.roll(ticks.high, 1)
    prev_low = np.roll(ticks.low, 1)
    # A bar that opened far above the slice's first price closes on that tick. Once the slice's range
    # reaches the threshold for this conservative upper bound, no incoming bar can still be open.
    max_open = 1.01 * ticks.prices[ticks.begin] / (1 - percent / 100)
    may_be_open = ~_reaches_range(max_open, prev_high, prev_low, percent)
    return (ticks.place == ticks.begin) | (
        ((ticks.high > prev_high) | (ticks.low < prev_low)) & may_be_open
    )


def _scan_bars_from_each_tick(
    prices: np.ndarray, end: np.ndarray, percent: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For a bar opened at each tick, return its close index (or ``end``) and its high and low before it.

    All bars advance together over aligned blocks of 1, 2, 4, ... ticks and then ..., 4, 2, 1,
    consuming each block that does not close them.
    """
    levels = int((end - np.arange(len(prices))).max()).bit_length()
    highs, lows = [prices], [prices]
    for _ in range(levels - 1):
        highs.append(np.maximum(highs[-1][:-1:2], highs[-1][1::2]))
        lows.append(np.minimum(lows[-1][:-1:2], lows[-1][1::2]))
    cursor = np.arange(len(prices))
    high = prices.copy()
    low = prices.copy()

    def advance(level: int, mask: np.ndarray) -> None:
        bar_idx = np.flatnonzero(mask & (cursor + (1 << level) <= end))
        block_idx = cursor[bar_idx] >> level
        new_high = np.maximum(high[bar_idx], highs[level][block_idx])
        new_low = np.minimum(low[bar_idx], lows[level][block_idx])
        still_open = ~_reaches_range(prices[bar_idx], new_high, new_low, percent)
        bar_idx = bar_idx[still_open]
        high[bar_idx], low[bar_idx] = new_high[still_open], new_low[still_open]
        cursor[bar_idx] += 1 << level

    for level in range(levels):
        advance(level, cursor & ((2 << level) - 1) == 1 << level)
    for level in reversed(range(levels)):
        advance(level, cursor & ((1 << level) - 1) == 0)
    return cursor, high, low


def _run_leg(slices: pa.Table, percent: float) -> pa.Table:
    """Propagate a symbol's bar state through consecutive slices and return the state after each."""
    (bar_no, *bar_state), outgoing_states = slices["bar"][0].as_py().values(), []

    def bar_state_at(offset: int) -> tuple[float, float, float]:
        open_price = candidates[0] if math.isnan(bar_state[0]) else bar_state[0]
        return (
            open_price,
            max(bar_state[1], candidates[offset]),
            min(bar_state[2], candidates[offset + 1]),
        )

    for packed in slices["records"].to_numpy():
        candidates = memoryview(packed).cast("d")
        offsets = range(0, len(candidates), 6)
        close_idx = bisect_left(
            offsets,
            True,
            key=lambda offset: _reaches_range(*bar_state_at(offset), percent),
        )
        bars_closed, *bar_state = candidates[6 * close_idx + 2 : 6 * close_idx + 6] or (
            0,
            *bar_state_at(offsets[-1]),
        )
        bar_no += int(bars_closed)
        outgoing_states.append((bar_no, *bar_state))
    columns = [
        *slices.select(_SLICE_KEY_SCHEMA.names).columns,
        *map(pa.array, zip(*outgoing_states)),
    ]
    return pa.table(columns, schema=to_arrow_schema(_OUTGOING_STATE_SCHEMA))


def _build_partial_bars(
    batches: Iterable[pa.RecordBatch], percent: float
) -> Iterator[pa.RecordBatch]:
    """Aggregate ticks into partial bars, one row per bar and slice."""
    for chunk in _iter_tick_chunks(batches, percent):
        is_close = _mark_closing_ticks(chunk, percent)
        closed_before = np.cumsum(is_close) - is_close
        first_idx = np.flatnonzero((chunk.place == chunk.begin) | np.roll(is_close, 1))
        last_idx = np.append(first_idx[1:], len(is_close)) - 1
        slice_idx = chunk.owner[first_idx]
        bar_offset = closed_before[first_idx] - closed_before[chunk.begin[first_idx]]
        yield pa.record_batch(
            {
                "symbol": chunk.slices.column("symbol").take(slice_idx),
                "bar_no": column_to_numpy(chunk.slices, "bar_no")[slice_idx]
                + bar_offset,
                "open": chunk.prices[first_idx],
                "high": np.maximum.reduceat(chunk.prices, first_idx),
                "low": np.minimum.reduceat(chunk.prices, first_idx),
                "close": chunk.prices[last_idx],
                "open_time": chunk.rows.column("tx_time").take(first_idx),
                "close_time": chunk.rows.column("tx_time").take(last_idx),
                "tick_count": last_idx - first_idx + 1,
            }
        )


def _mark_closing_ticks(ticks: _TickChunk, percent: float) -> np.ndarray:
    """Return a mask of closing ticks: mark the incoming bar's close, then later ones by pointer jumping."""
    open_price, high, low = (
        column_to_numpy(ticks.slices, name)[ticks.owner]
        for name in _BAR_STATE_SCHEMA.names[1:]
    )
    open_price = np.where(np.isnan(open_price), ticks.prices[ticks.begin], open_price)
    range_reached = _reaches_range(
        open_price, np.maximum(high, ticks.high), np.minimum(low, ticks.low), percent
    )
    sentinel = len(range_reached)
    is_close = np.append(
        range_reached & ((ticks.place == ticks.begin) | ~np.roll(range_reached, 1)),
        True,
    )
    next_close = np.append(ticks.closing[1:], sentinel)
    jump = np.append(np.where(next_close < ticks.end, next_close, sentinel), sentinel)
    while not is_close[jump[is_close]].all():
        is_close[jump[is_close]] = True
        jump = jump[jump]
    return is_close[:-1]


register_pickle_by_value(__name__)
