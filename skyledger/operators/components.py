"""Connected components of items that share keys, directly or transitively.

Items with the same key are linked to the smallest of them rather than pairwise, so the work stays
linear even when a hot key covers a third of the items.
"""

import math

from pyspark.sql import DataFrame

from skyledger.functions.expressions import named_columns
from skyledger.operators.columns import with_columns
from skyledger.operators.joins import broadcast_if_small
from skyledger.operators.skew import salted_join, with_group_aggregates
from skyledger.scratch import (
    checkpoint_with_metrics,
    discard,
    materialize,
    materialize_with_metrics,
)

# A scope is skewed if it exceeds one core's share of all key rows, with that threshold clamped to
# these bounds. A single task clusters MIN_SKEWED_ROWS rows in under a second.
MIN_SKEWED_ROWS = 200_000
MAX_TASK_ROWS = 1_000_000


def cluster_by_shared_keys(
    item_keys: DataFrame, max_task_rows: int = MAX_TASK_ROWS
) -> DataFrame:
    """Assign each item a `cluster_id` (the smallest item in its cluster) and a `cluster_size`.

    `item_keys` has a few rows per bigint `item`, each with a string `key` and the item's bigint
    `scope`, all non-null. Keys link items only within a scope, such as a day. Scope sizes are
    counted first: small scopes are clustered within a single task, and skewed scopes with
    distributed joins. Both strategies are exact.
    """
    item_keys, metrics = materialize_with_metrics(
        item_keys.select("item", "scope", "key"), rows="count(*)"
    )
    rows_per_core = (
        metrics["rows"] // item_keys.sparkSession.sparkContext.defaultParallelism
    )
    skew_threshold = min(max(rows_per_core, MIN_SKEWED_ROWS), max_task_rows)
    if metrics["rows"] <= skew_threshold:
        return _cluster_in_tasks(item_keys, tasks=1)

    skewed_scopes, skew_metrics = checkpoint_with_metrics(
        item_keys.groupBy("scope").count().filter(f"count > {skew_threshold}"),
        rows="coalesce(sum(count), 0)",
    )
    tasks = math.ceil((metrics["rows"] - skew_metrics["rows"]) / skew_threshold)
    if not skew_metrics["rows"]:
        return _cluster_in_tasks(item_keys, tasks)
    skewed_scopes = broadcast_if_small(skewed_scopes.select("scope"))
    local_clusters = _cluster_in_tasks(
        item_keys.join(skewed_scopes, "scope", "left_anti"), tasks
    )
    skewed_clusters = _cluster_by_joins(
        item_keys.join(skewed_scopes, "scope", "left_semi"), skew_threshold
    )
    return local_clusters.unionByName(skewed_clusters)


def _cluster_in_tasks(item_keys: DataFrame, tasks: int) -> DataFrame:
    """Hash small scopes into buckets and cluster each bucket with a vectorised union-find."""

    # Nested so that it is pickled by value and executors do not need the package installed.
    def cluster_bucket(bucket):
        import numpy as np
        import pyarrow as pa

        def factorize(column):
            return (
                column.combine_chunks()
                .dictionary_encode()
                .indices.to_numpy()
                .astype(np.int64)
            )

        ids, item_idx = np.unique(bucket["item"].to_numpy(), return_inverse=True)
        scoped_key = factorize(bucket["scope"]) << 32 | factorize(
            bucket["key"].cast(pa.large_string())
        )
        _, first_row, key_idx = np.unique(
            scoped_key, return_index=True, return_inverse=True
        )
        first_item_idx = item_idx[first_row][key_idx]

        # Items are indexed in id order. For each edge, attach the larger root to the smaller one,
        # then compress paths. Repeat until no edge connects two different trees.
        root = np.arange(len(ids))
        while not np.array_equal(root[item_idx], root[first_item_idx]):
            edge_roots = root[item_idx], root[first_item_idx]
            np.minimum.at(root, np.maximum(*edge_roots), np.minimum(*edge_roots))
            while not np.array_equal(root, root[root]):
                root = root[root]
        sizes = np.bincount(root)[root]
        return pa.table({"item": ids, "cluster_id": ids[root], "cluster_size": sizes})

    # Use several buckets per task to keep the hash partitions balanced.
    num_buckets = max(tasks, item_keys.sparkSession.sparkContext.defaultParallelism) * 8
    bucketed = with_columns(item_keys, bundle=f"pmod(xxhash64(scope), {num_buckets})")
    return bucketed.groupBy("bundle").applyInArrow(
        cluster_bucket, "item bigint, cluster_id bigint, cluster_size bigint"
    )


def _cluster_by_joins(item_keys: DataFrame, max_task_rows: int) -> DataFrame:
    """Cluster scopes of any size without loading a whole scope, key or cluster into one task.

    A shared key's `leader` is its smallest item, and an item's `anchor` is its smallest leader.
    Connected components run on the leaders only; other items inherit their anchor's cluster.
    """
    with_key_stats = with_group_aggregates(
        item_keys, ["scope", "key"], first="min(item)", holders="count(*)"
    )
    leader = "if(holders > 1, first, NULL)"
    with_anchors = materialize(
        with_columns(
            with_key_stats,
            anchor=f"coalesce(min({leader}) OVER (PARTITION BY item), item)",
        )
        .selectExpr("item", f"coalesce({leader}, anchor) AS leader", "anchor")
        .distinct()
    )
    edges = with_anchors.selectExpr("leader AS larger", "anchor AS smaller")
    components = connected_components(edges, max_task_rows)
    items = with_anchors.filter("leader = anchor").drop("leader")
    joined = salted_join(
        items, components.withColumnRenamed("item", "anchor"), ["anchor"], "left"
    )
    labelled = joined.selectExpr("item", "coalesce(cluster_id, anchor) AS cluster_id")
    return with_group_aggregates(
        materialize(labelled), ["cluster_id"], cluster_size="count(*)"
    )


def connected_components(edges: DataFrame, max_task_edges: int) -> DataFrame:
    """Return each `item` with its `cluster_id`, given edges between `larger` and `smaller` ids.

    A component's id is its smallest item, which is omitted from the output. Graphs too large for
    one task use the alternating large-star and small-star algorithm of Kiveris et al.,
    "Connected Components in MapReduce and Beyond" (2014), which never increases the edge count
    and roughly halves long paths in each iteration.
    """
    edges, metrics = materialize_with_metrics(
        _deduplicate_edges(edges), edges="count(*)"
    )
    if metrics["edges"] <= max_task_edges:
        endpoints = edges.selectExpr(
            "explode(array(larger, smaller)) AS item",
            "0L AS scope",
            "string(larger) AS key",
        )
        return (
            _cluster_in_tasks(endpoints, tasks=1)
            .filter("item > cluster_id")
            .drop("cluster_size")
        )
    while not _is_forest_of_stars(edges):
        for star_step in (_small_star, _large_star):
            previous_edges = edges
            edges = materialize(_deduplicate_edges(star_step(edges)))
            discard(previous_edges)
    return edges.selectExpr("larger AS item", "smaller AS cluster_id")


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    return edges.filter("larger > smaller").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    stars = with_group_aggregates(edges, ["larger"], lowest="min(smaller)")
    return stars.selectExpr(
        "if(smaller = lowest, larger, smaller) AS larger", "lowest AS smaller"
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and all its neighbours."""
    stars = with_group_aggregates(
        _symmetrize_edges(edges), ["node"], lowest="min(least(node, neighbour))"
    )
    return stars.filter("neighbour > node").selectExpr(
        "neighbour AS larger", "lowest AS smaller"
    )


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr(
        "stack(2, larger, smaller, smaller, larger) AS (node, neighbour)"
    )


def _is_forest_of_stars(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    aggregates = named_columns(degree="count(*)", is_leaf="bool_or(neighbour < node)")
    nodes = _symmetrize_edges(edges).groupBy("node").agg(*aggregates)
    return nodes.filter("is_leaf AND degree > 1").isEmpty()
