"""Connected components using the large-star/small-star algorithm of Kiveris et al. (2014).

Each step is an aggregation and a join, so a node with millions of edges is never collected into one
task, and the number of iterations is logarithmic in the longest path. Before each iteration, every
task merges a bounded partition of the edges in memory to shorten the paths.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwatch.operators.joins import broadcast_if_small, lookup_join
from tickwatch.session import materialize_scratch_table

LINKS_PER_TASK = 1_000_000


def _merge_partition_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Use union-find to link each node to the smallest node reachable within this partition."""
    edges = [np.stack([batch["node"], batch["parent"]]) for batch in batches]
    if not edges:
        return
    nodes, endpoints = np.unique(np.concatenate(edges, axis=1), return_inverse=True)
    left, right = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while (unmerged := root[left] != root[right]).any():
        left = root[left[unmerged]]
        right = root[right[unmerged]]
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := root[root], root):
            root = grandparent
    is_child = nodes != nodes[root]
    yield pa.record_batch({"node": nodes[is_child], "parent": nodes[root[is_child]]})


def _merge_local_components(edges: DataFrame, edges_per_task: int) -> DataFrame:
    edges = materialize_scratch_table(edges)
    partitioned_df = edges.repartition(edges.count() // edges_per_task + 1)
    return materialize_scratch_table(
        partitioned_df.mapInArrow(
            _merge_partition_components, "node bigint, parent bigint"
        )
    )


def _with_smallest_neighbour(edges: DataFrame) -> DataFrame:
    min_neighbours = edges.groupBy("node").agg(
        F.min(F.least("node", "parent")).alias("smallest")
    )
    return lookup_join(edges, min_neighbours, ["node"], "inner")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    symmetric_edges = edges.union(edges.select("parent", "node"))
    larger_neighbours = _with_smallest_neighbour(symmetric_edges).filter(
        "parent > node"
    )
    return larger_neighbours.selectExpr(
        "parent AS node", "smallest AS parent"
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    return (
        _with_smallest_neighbour(edges)
        .selectExpr("if(parent = smallest, node, parent) AS node", "smallest AS parent")
        .distinct()
    )


def _has_converged(edges: DataFrame) -> bool:
    """Return True if every non-root node has exactly one parent and no children."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, parent, false) AS (node, is_child)"
    )
    status_df = endpoints.groupBy("node").agg(
        F.expr("bool_or(is_child) AND count(*) > 1").alias("open")
    )
    return status_df.filter("open").isEmpty()


def find_component_roots(
    edges: DataFrame, edges_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Return a materialized table mapping each non-root `node` to its root, as `parent`.

    The root is the smallest node in the component. `edges` is an undirected edge list with two
    non-null integer columns.
    """
    edges = _merge_local_components(
        edges.toDF("node", "parent").filter("node != parent"), edges_per_task
    )
    while not _has_converged(edges):
        edges = _merge_local_components(_small_star(_large_star(edges)), edges_per_task)
    return edges


def with_root(
    nodes: DataFrame, key: str, roots: DataFrame, output_col: str
) -> DataFrame:
    """Add `output_col`: each `key`'s root from `find_component_roots`, defaulting to the key."""
    labelled_df = lookup_join(
        nodes, broadcast_if_small(roots).toDF(key, output_col), [key]
    )
    return labelled_df.withColumn(output_col, F.coalesce(output_col, key))


def with_component(
    nodes: DataFrame,
    key: str,
    edges: DataFrame,
    output_col: str,
    edges_per_task: int = LINKS_PER_TASK,
) -> DataFrame:
    """Add `output_col`: the smallest node in each `key`'s connected component.

    `edges` is an undirected edge list with two non-null integer columns. An isolated node is its
    own component.
    """
    return with_root(
        nodes, key, find_component_roots(edges, edges_per_task), output_col
    )
