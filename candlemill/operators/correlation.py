"""Correlated peers and groups of symbols, based on their daily returns.

Every pair is compared, but pairs are never materialized as rows. Symbols are hash-partitioned into
blocks, each packed into one matrix of bounded size. A task correlates two blocks tile by tile using
matrix products, and emits only each symbol's top peers in a tile, or one edge per symbol that
preserves the tile's connected components. The results are exact, and stay small even if a third of
all symbols are highly correlated.

Computation is still quadratic in the number of symbols: each pair is compared over its own common
days, so bounds from the full series can't prune any. Each block is shuffled once to every other.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations_with_replacement, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count_distinct,
    count_if,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    size,
    struct,
    unix_date,
    when,
    xxhash64,
)

from candlemill.operators.arrow_tasks import to_dense_matrix, register_pickle_by_value
from candlemill.operators.components import find_connected_components, build_star_edges
from candlemill.operators.skew import salted_join
from candlemill.sources.scratch import materialize

SYMBOLS_PER_BLOCK = 16_384
MIN_COMMON_DAYS = 15

_CELLS_PER_BLOCK = 4 << 20
_SYMBOLS_PER_TILE = 1024

# Correlations are rounded so that ties don't depend on the order of floating-point sums.
_DECIMALS = 9
# A variance below this fraction of the sum of squares has lost too much precision to cancellation.
_CANCELLATION_THRESHOLD = 1e-3


def build_return_series(days: DataFrame) -> DataFrame:
    """Collect each symbol's returns into one row, as a list of daily ``(day, value)`` cells."""
    cell = struct(
        unix_date("trade_date").alias("day"), col("day_return").alias("value")
    )
    return days.groupBy("symbol").agg(
        collect_list(when(col("day_return").isNotNull(), cell)).alias("cells"),
        (F.min("day_return") < F.max("day_return")).alias("varies"),
    )


def find_correlated_peers(
    days: DataFrame,
    count: int = 5,
    min_days: int = MIN_COMMON_DAYS,
    block_size: int = SYMBOLS_PER_BLOCK,
) -> DataFrame:
    """Return each symbol's ``count`` most correlated peers, breaking ties by ascending peer name.

    A correlation is defined only if both symbols vary over at least ``min_days`` common days.
    """
    candidates = _map_tiles(
        materialize(build_return_series(days), "returns"),
        partial(_top_peers_in_tile, count=count),
        "symbol string, peer string, correlation double, common_days bigint",
        min_days,
        block_size,
    )
    rank_window = Window.partitionBy("symbol").orderBy(desc("correlation"), "peer")
    return (
        candidates.withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= count)
        .select("symbol", "place", "peer", "correlation", "common_days")
    )


def find_correlated_groups(
    days: DataFrame,
    threshold: float = 0.7,
    min_days: int = MIN_COMMON_DAYS,
    block_size: int = SYMBOLS_PER_BLOCK,
) -> DataFrame:
    """Group symbols into connected components linked by correlations of at least ``threshold``.

    A group is identified by its first symbol in sort order. An isolated symbol forms its own group.
    """
    series = materialize(build_return_series(days), "returns")
    find_spanning_edges = partial(_edges_in_tile, threshold=threshold)
    edges = _map_tiles(
        series, find_spanning_edges, "node string, root string", min_days, block_size
    )
    roots = find_connected_components(edges).withColumnRenamed("node", "symbol")
    group_symbol = coalesce("root", "symbol").alias("group_symbol")
    members = series.join(roots, "symbol", "left").select("symbol", group_symbol)
    group_sizes = members.groupBy("group_symbol").agg(F.count("*").alias("group_size"))
    members_with_size = salted_join(members, group_sizes, ["group_symbol"], by="symbol")
    return members_with_size.select("symbol", "group_symbol", "group_size")


@dataclass(frozen=True)
class _Tile:
    """Correlation submatrix for the sorted symbols in ``rows`` and ``columns``; NaN if undefined."""

    rows: pa.Array
    columns: pa.Array
    correlation: np.ndarray
    common_days: np.ndarray
    symmetric: bool

    def transposed(self) -> "_Tile":
        return _Tile(
            self.columns, self.rows, self.correlation.T, self.common_days.T, False
        )


def _map_tiles(
    series: DataFrame,
    summarize: Callable[[_Tile], pa.Table],
    schema: str,
    min_days: int,
    block_size: int,
) -> DataFrame:
    eligible = series.filter(col("varies") & (size("cells") >= min_days))
    cells = eligible.select(posexplode("cells.day").alias("place", "day"))
    num_symbols, num_days = cells.agg(
        count_if(col("place") == 0), count_distinct("day")
    ).first()
    num_cores = series.sparkSession.sparkContext.defaultParallelism
    blocks_for_memory = max(
        num_symbols / block_size, num_symbols * num_days / _CELLS_PER_BLOCK
    )
    blocks_for_parallelism = min(
        num_symbols / _SYMBOLS_PER_TILE, math.sqrt(4 * num_cores)
    )
    num_blocks = math.ceil(max(blocks_for_memory, blocks_for_parallelism, 1))
    by_block = eligible.withColumn("block", pmod(xxhash64("symbol"), lit(num_blocks)))
    replicated_blocks = (
        by_block.groupBy("block")
        .applyInArrow(
            _pack_block,
            "block long, symbols array<string>, days binary, returns binary",
        )
        .withColumn("partner", explode(sequence(lit(0), lit(num_blocks - 1))))
        .withColumn(
            "pair",
            least("block", "partner") * num_blocks + greatest("block", "partner"),
        )
    )

    def process_block_pair(block_pair: pa.Table) -> pa.Table:
        return pa.concat_tables(map(summarize, _iter_tiles(block_pair, min_days)))

    # Block pairs are small but compute-intensive, so Spark must not coalesce partitions by size.
    num_partitions = min(num_blocks * (num_blocks + 1) // 2, 8 * num_cores)
    return (
        replicated_blocks.repartition(num_partitions, "pair")
        .groupBy("pair")
        .applyInArrow(process_block_pair, schema)
    )


def _pack_block(members: pa.Table) -> pa.Table:
    """Pack a block into one row holding its sorted symbols, its days and its returns matrix."""
    members = members.sort_by("symbol")
    days = np.unique(
        pc.struct_field(pc.list_flatten(members["cells"]), "day").to_numpy()
    )
    returns = to_dense_matrix(members["cells"], days, np.nan)
    packed = {"days": days.tobytes(), "returns": returns.tobytes()}
    block = {
        "block": members["block"][0].as_py(),
        "symbols": members["symbol"].to_pylist(),
    }
    return pa.Table.from_pylist([block | packed])


def _iter_tiles(block_pair: pa.Table, min_days: int) -> Iterator[_Tile]:
    """Yield tiles for a block paired with itself or another; an empty partner gives empty tiles."""
    blocks = block_pair.to_pylist()
    days = np.unique(
        np.frombuffer(b"".join(block["days"] for block in blocks), np.int32)
    )
    chunks = [list(_iter_block_chunks(block, days)) for block in blocks]
    if blocks[0]["block"] == blocks[0]["partner"]:
        chunk_pairs = combinations_with_replacement(chunks[0], 2)
    else:
        empty_chunks = [(pa.array([], pa.string()), np.zeros((0, len(days))))]
        chunk_pairs = product(chunks[0], chunks[1] if len(chunks) > 1 else empty_chunks)
    for (rows, left), (columns, right) in chunk_pairs:
        with np.errstate(all="ignore"):
            correlation, common_days = _correlate(left, right, min_days)
        if rows is columns:
            np.fill_diagonal(correlation, np.nan)
            correlation = np.where(
                np.tri(len(left), dtype=bool), correlation, correlation.T
            )
        yield _Tile(rows, columns, correlation, common_days, symmetric=rows is columns)


def _iter_block_chunks(
    block: dict, days: np.ndarray
) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Yield a block's symbols and their returns, aligned to ``days``, in tile-sized chunks."""
    symbols = pa.array(block["symbols"])
    block_days = np.frombuffer(block["days"], np.int32)
    returns = np.full((len(symbols), len(days)), np.nan)
    packed = np.frombuffer(block["returns"])
    returns[:, days.searchsorted(block_days)] = packed.reshape(
        len(symbols), len(block_days)
    )
    for offset in range(0, len(symbols), _SYMBOLS_PER_TILE):
        chunk = slice(offset, offset + _SYMBOLS_PER_TILE)
        yield symbols[chunk], returns[chunk]


def _correlate(
    left: np.ndarray, right: np.ndarray, min_days: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the Pearson correlation of each left and right row pair over their common days."""
    has_x = (~np.isnan(left)).astype(float)
    has_y = (~np.isnan(right)).astype(float)
    x = np.where(has_x, left, 0.0)
    y = np.where(has_y, right, 0.0)
    count = has_x @ has_y.T
    sum_x, sum_y = x @ has_y.T, has_x @ y.T
    sum_sq_x = (x * x) @ has_y.T
    sum_sq_y = has_x @ (y * y).T
    sq_dev_x = sum_sq_x - sum_x**2 / count
    sq_dev_y = sum_sq_y - sum_y**2 / count
    correlation = (x @ y.T - sum_x * sum_y / count) / (
        np.sqrt(sq_dev_x) * np.sqrt(sq_dev_y)
    )

    is_defined = (count >= min_days) & (sum_sq_x != 0) & (sum_sq_y != 0)
    is_stable = (sq_dev_x > _CANCELLATION_THRESHOLD * sum_sq_x) & (
        sq_dev_y > _CANCELLATION_THRESHOLD * sum_sq_y
    )
    needs_recompute = is_defined & ~is_stable
    for row in np.flatnonzero(needs_recompute.any(axis=1)):
        correlation[row, needs_recompute[row]] = _correlate_centred(
            left[row], right[needs_recompute[row]]
        )
    return np.where(
        is_defined, correlation.round(_DECIMALS) + 0.0, np.nan
    ), count.astype(np.int64)


def _correlate_centred(returns: np.ndarray, peer_returns: np.ndarray) -> np.ndarray:
    """Correlate pairs that are (nearly) constant on their common days; slower but more stable."""
    common_mask = ~np.isnan(returns) & ~np.isnan(peer_returns)

    def centre_and_normalize(values: np.ndarray) -> np.ndarray:
        values = np.where(common_mask, values, np.nan)
        values = values - np.nanmin(values, axis=1, keepdims=True)
        values = np.where(
            common_mask, values / np.fmax.reduce(values, axis=1, keepdims=True), 0.0
        )
        values = (
            values - values.mean(axis=1, keepdims=True, where=common_mask)
        ) * common_mask
        return values / np.linalg.norm(values, axis=1, keepdims=True)

    return (centre_and_normalize(returns) * centre_and_normalize(peer_returns)).sum(
        axis=1
    )


def _top_peers_in_tile(tile: _Tile, count: int) -> pa.Table:
    def select_top_peers(view: _Tile) -> pa.Table:
        row, column = _top_k_indices(view.correlation, count)
        return pa.table(
            {
                "symbol": view.rows.take(row),
                "peer": view.columns.take(column),
                "correlation": view.correlation[row, column],
                "common_days": view.common_days[row, column],
            }
        )

    views = [tile] if tile.symmetric else [tile, tile.transposed()]
    return pa.concat_tables(map(select_top_peers, views))


def _top_k_indices(values: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of each row's ``count`` largest values; ties go to the earlier column."""
    remaining = np.ascontiguousarray(np.where(np.isnan(values), -np.inf, values))
    for _ in range(min(count, remaining.shape[1])):
        remaining[np.arange(len(remaining)), remaining.argmax(axis=1)] = -np.inf
    return np.nonzero(remaining < values)


def _edges_in_tile(tile: _Tile, threshold: float) -> pa.Table:
    """Link each symbol directly to the first row symbol of its connected component in the tile."""
    row, column = np.nonzero(tile.correlation >= threshold)
    symbols = (
        tile.rows if tile.symmetric else pa.concat_arrays([tile.rows, tile.columns])
    )
    return build_star_edges(symbols, row, column + len(symbols) - len(tile.columns))


register_pickle_by_value(__name__)
