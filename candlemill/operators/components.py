"""Connected components for graphs of any diameter.

Each task first contracts a bounded partition of the edges. The partial components are then merged
by the alternating star contraction of Kiveris et al., "Connected Components in MapReduce and
Beyond" (2014), which takes a logarithmic number of iterations in practice and never increases the
edge count.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode

from candlemill.operators.arrow_tasks import register_pickle_by_value
from candlemill.operators.skew import salted_join
from candlemill.sources.scratch import materialize


def find_connected_components(
    input_edges: DataFrame, edges_per_task: int = 1_000_000
) -> DataFrame:
    """Map each ``node`` in a two-column edge DataFrame to the smallest node in its component.

    That smallest node, the ``root``, has no row of its own.
    """
    edges = materialize(input_edges.toDF("node", "root").dropna(), "components")
    partitioned_edges = edges.repartition(
        max(math.ceil(edges.count() / edges_per_task), 1)
    )
    edges = materialize(
        partitioned_edges.mapInArrow(_contract_partition, edges.schema), "components"
    )
    while not _is_star_forest(edges):
        edges = materialize(_large_star(edges), "components")
        edges = materialize(_small_star(edges), "components")
    return edges


def build_star_edges(
    nodes: pa.Array, src_indices: np.ndarray, dst_indices: np.ndarray
) -> pa.Table:
    """Map each non-root ``node`` to its component's first node, given edges as ``nodes`` indices."""
    root = np.arange(len(nodes))
    while (root[src_indices] != root[dst_indices]).any():
        endpoint_roots = root[src_indices], root[dst_indices]
        np.minimum.at(root, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots))
        while (root != root[root]).any():
            root = root[root]
    non_roots = np.flatnonzero(root != np.arange(len(nodes)))
    return pa.table(
        {"node": nodes.take(non_roots), "root": nodes.take(root[non_roots])}
    )


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if edge_batches := list(batches):
        endpoints = pa.Table.from_batches(edge_batches).columns
        nodes = (
            pa.chunked_array([chunk for column in endpoints for chunk in column.chunks])
            .unique()
            .sort()
        )
        yield from build_star_edges(
            nodes, *(pc.index_in(column, nodes).to_numpy() for column in endpoints)
        ).to_batches()


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to its smallest neighbour."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("node", "root")
    root = coalesce("least", "root").alias("root")
    return salted_join(edges, min_neighbours, ["root"], by="node", how="left").select(
        "node", root
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the smallest of them."""
    node = explode(array("node", "root")).alias("node")
    joined_df = salted_join(edges, _min_neighbours(edges), ["node"], by="root")
    return (
        joined_df.select(node, col("least").alias("root"))
        .filter("node != root")
        .distinct()
    )


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if no node has multiple roots and no root has a root of its own."""
    occurrences = edges.select("node").union(edges.select("root").distinct())
    return occurrences.groupBy("node").count().filter(col("count") > 1).isEmpty()


register_pickle_by_value(__name__)
