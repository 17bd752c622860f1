"""Connected components by alternating large-star and small-star steps.

The algorithm (Kiveris et al. 2014, "Connected Components in MapReduce and Beyond") needs a number
of iterations that grows with the logarithm of the longest path. Between iterations, each task
applies path compression to the edges in its partition, which eliminates most iterations.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, least, when

from skyledger.operators.skew import with_group_aggregates
from skyledger.sources.scratch import checkpoint_rows, materialize_to_parquet

_EDGES_PER_CHUNK = 1_000_000


def with_connected_components(
    df: DataFrame, node_col: str, edges: DataFrame, output_col: str
) -> DataFrame:
    """Add `output_col` with the smallest node in each row's component, which may be its own node.

    `edges` has two columns of the node's type. Direction, duplicates and self-loops are ignored.
    """
    stars = _build_star_forest(edges.toDF("node", "parent")).toDF(node_col, output_col)
    return df.join(stars, node_col, "left").withColumn(
        output_col, coalesce(output_col, node_col)
    )


def with_first_holder(df: DataFrame, node_col: str, item_col: str) -> DataFrame:
    """Add the minimum `node_col` per `item_col` as `first_holder`.

    Linking every node to it connects all nodes that share an item with one edge per node instead
    of one per pair.
    """
    return with_group_aggregates(
        df, [item_col], [node_col], first_holder=F.min(node_col)
    )


def local_connected_components(
    n_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute in memory the smallest node in each node's component. Nodes are numbered from 0."""
    root = np.arange(n_nodes)
    while (left != right).any():
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while (root[root] != root).any():
            root = root[root]
        left, right = root[left], root[right]
    return root


def _build_star_forest(edges: DataFrame) -> DataFrame:
    """Rewire edges until every component is a star rooted at its smallest node."""
    while True:
        unique_edges = edges.filter(col("node") != col("parent")).distinct()
        # Sort so that a retried task builds the same chunks and emits the same edges.
        unique_edges = unique_edges.sortWithinPartitions("parent", "node")
        edges = materialize_to_parquet(
            unique_edges.mapInArrow(_compress_paths, unique_edges.schema).distinct()
        )
        if _is_star_forest(edges):
            return edges
        edges = _small_star(checkpoint_rows(_large_star(edges)))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if every node with a parent has no other edge."""
    by_node = _symmetrize_edges(edges).groupBy("node")
    degrees = by_node.agg(count("*").alias("degree"), F.min("parent").alias("lowest"))
    return degrees.filter((col("degree") > 1) & (col("lowest") < col("node"))).isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    neighbours = _with_min_parent(_symmetrize_edges(edges))
    return neighbours.filter(col("parent") > col("node")).select(
        col("parent").alias("node"), least("node", "lowest").alias("parent")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    neighbours = _with_min_parent(edges)
    child = when(col("parent") == col("lowest"), col("node")).otherwise(col("parent"))
    return neighbours.select(child.alias("node"), col("lowest").alias("parent"))


def _with_min_parent(edges: DataFrame) -> DataFrame:
    return with_group_aggregates(edges, ["node"], ["parent"], lowest=F.min("parent"))


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("parent", "node"))


def _compress_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, n_buffered = [], 0
    for batch in batches:
        buffer.append(batch)
        n_buffered += batch.num_rows
        if n_buffered >= _EDGES_PER_CHUNK:
            yield _local_stars(pa.Table.from_batches(buffer))
            buffer, n_buffered = [], 0
    if n_buffered:
        yield _local_stars(pa.Table.from_batches(buffer))


def _local_stars(edges: pa.Table) -> pa.RecordBatch:
    """Return edges with the same connectivity, linking each node to its component's minimum."""
    endpoints = pa.chunked_array(edges["node"].chunks + edges["parent"].chunks)
    nodes = endpoints.unique().sort()
    root = local_connected_components(
        len(nodes), *np.split(pc.index_in(endpoints, nodes).to_numpy(), 2)
    )
    children = np.flatnonzero(root != np.arange(len(nodes)))
    return pa.record_batch(
        [nodes.take(children), nodes.take(root[children])], ["node", "parent"]
    )
