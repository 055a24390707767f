"""Connected components, computed locally with union-find or distributed across the cluster."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from skyledger.functions.expressions import named_columns
from skyledger.llm.batches import find_run_starts, rebatch_by_key
from skyledger.operators.skew import salted_join
from skyledger.scratch import discard, materialize_with_metrics

EDGE_BATCH_SIZE = 1_000_000


def union_edges(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge edges into a union-find forest where each node points to its tree's smallest node."""
    while True:
        left, right = roots[left], roots[right]
        disjoint = left != right
        if not disjoint.any():
            return roots
        left = left[disjoint]
        right = right[disjoint]
        roots = roots.copy()
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to the smallest node in its connected component.

    Edges point from a bigint `node` to a smaller `root`. A component's smallest node gets no row.
    Each iteration redirects every edge to its root's smallest parent (pointer jumping), then
    contracts the edges within each task into stars. Long chains at least halve per iteration, the
    edge count never grows, and high-degree roots are salted.
    """
    edges, metrics = materialize_with_metrics(
        edges.filter("node > root"), open="count(*)"
    )
    while metrics["open"]:
        parents = edges.groupBy(*named_columns(root="node")).agg(
            *named_columns(next_root="min(root)")
        )
        redirected = salted_join(edges, parents, ["root"], "left").selectExpr(
            "node",
            "coalesce(next_root, root) AS root",
            "next_root IS NOT NULL AS moved",
        )
        stars = redirected.repartition("node").sortWithinPartitions("node")
        stars = stars.mapInArrow(
            _contract_edges, "node bigint, root bigint, moved boolean"
        )
        previous_edges, (edges, metrics) = edges, materialize_with_metrics(
            stars, open="count_if(moved)"
        )
        discard(previous_edges)
    return edges.select("node", "root")


def _contract_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for edges in rebatch_by_key(batches, "node", EDGE_BATCH_SIZE):
        nodes = edges["node"].to_numpy()
        ids, endpoints = np.unique(
            np.append(nodes, edges["root"].to_numpy()), return_inverse=True
        )
        roots = ids[union_edges(np.arange(len(ids)), *np.split(endpoints, 2))]
        changed = edges["moved"].to_numpy().any() or len(find_run_starts(nodes)) < len(
            nodes
        )
        is_leaf = ids != roots
        yield pa.record_batch(
            {
                "node": ids[is_leaf],
                "root": roots[is_leaf],
                "moved": np.full(is_leaf.sum(), changed),
            }
        )
