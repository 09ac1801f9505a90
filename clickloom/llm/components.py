"""Connected components of a graph given as an edge list.

Alternating large-star and small-star rounds (Kiveris et al., 2014) contract every component to a star
rooted at its smallest node. The number of rounds is logarithmic in the component size, and each
round is materialized, so losing an executor never recomputes an earlier round.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from clickloom.functions import named_exprs
from clickloom.llm.corpus import materialize_step
from clickloom.operators.skew import salted_join

_EDGES_SCHEMA = "node long, parent long"
_MAX_LOCAL_EDGES = 1_000_000


def _contract_to_stars(edges: list[pa.RecordBatch]) -> pa.RecordBatch:
    """Link every node directly to the smallest node reachable through ``edges``, preserving connectivity."""
    endpoints = np.concatenate(
        [batch.column(side).to_numpy() for side in (0, 1) for batch in edges]
    )
    nodes, node_indices = np.unique(endpoints, return_inverse=True)
    (left, right), roots = node_indices.reshape(2, -1), np.arange(len(nodes))
    while (unmerged := left != right).any():
        left, right = left[unmerged], right[unmerged]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        left, right = roots[left], roots[right]
    has_parent = roots != np.arange(len(nodes))
    return pa.record_batch(
        {"node": nodes[has_parent], "parent": nodes[roots[has_parent]]}
    )


def _contract_locally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, n_edges = [], 0
    for batch in batches:
        buffer.append(batch)
        if (n_edges := n_edges + len(batch)) >= _MAX_LOCAL_EDGES:
            yield _contract_to_stars(buffer)
            buffer, n_edges = [], 0
    if buffer:
        yield _contract_to_stars(buffer)


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every non-root node has exactly one parent and no children."""
    endpoints = edges.selectExpr(
        "inline(array((node AS id, true AS is_child), (parent AS id, false AS is_child)))"
    )
    return (
        endpoints.groupBy("id")
        .agg(*named_exprs(open="any(is_child) AND count(*) > 1"))
        .where("open")
        .count()
        == 0
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Relink every node to its parent's smallest parent, if there is one."""
    min_parents = edges.groupBy(*named_exprs(parent="node")).agg(
        *named_exprs(smallest="min(parent)")
    )
    return salted_join(edges, min_parents, ["parent"]).selectExpr(
        "node", "coalesce(smallest, parent) AS parent"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep only each node's smallest parent, and link its other parents to that parent."""
    min_parents = edges.groupBy("node").agg(*named_exprs(smallest="min(parent)"))
    relink_exprs = named_exprs(
        node="if(parent = smallest, node, parent)", parent="smallest"
    )
    return salted_join(edges, min_parents, ["node"]).select(*relink_exprs)


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return ``node`` and ``component_id`` (the smallest reachable node) for an edge list with two id columns.

    The smallest node of each component is omitted. Edges with a null endpoint are ignored.
    """
    edges = (
        edge_list.toDF("node", "parent")
        .dropna()
        .selectExpr("CAST(node AS long)", "CAST(parent AS long)")
    )
    step, next_step = _small_star, _large_star
    while True:
        # Rebalancing co-locates each parent's edges for local contraction while still splitting skewed partitions.
        edges = materialize_step(
            edges.hint("rebalance", "parent").mapInArrow(
                _contract_locally, _EDGES_SCHEMA
            )
        )
        if _is_star_forest(edges):
            return edges.withColumnRenamed("parent", "component_id")
        edges, step, next_step = step(edges), next_step, step
