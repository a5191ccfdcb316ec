"""Exact graph algorithms whose iteration count is logarithmic in the longest path length."""

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from playlake.skew import skew_join, union_all
from playlake.sources.scratch import (
    release_materialized,
    materialize,
    materialize_with_metrics,
)

# Approximate number of edges a task processes per batch.
EDGES_AT_ONCE = 500_000

# Number of pointer jumps applied to each unresolved path between materializations.
_JUMPS_PER_PASS = 3


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign a `component` to each `node` connected to another node by an edge (`a`, `b`).

    Each component is identified by one of its nodes. Uses randomized contraction (Bögeholz, Brand
    and Todor, 2020): each iteration relabels every node with the lowest-hash node it is connected
    to within any task's batch of edges, eliminating at least a constant fraction of the nodes. Only
    min aggregations and joins span tasks, so a high-degree node's neighbors are never collected in
    a single task.
    """
    label_mappings = []
    edges, edge_count = _distinct_edges(edges)
    while edge_count:
        seed, num_partitions = len(label_mappings), ceil(edge_count / EDGES_AT_ONCE)
        hashed_edges = edges.selectExpr(
            "a", "b", *(f"xxhash64({seed}, {endpoint})" for endpoint in "ab")
        )
        local_components = hashed_edges.coalesce(num_partitions).mapInArrow(
            lambda batches: map(
                _find_local_components, _rebatch(batches, EDGES_AT_ONCE)
            ),
            "node bigint, component bigint",
        )
        if num_partitions == 1:
            label_mappings.append(materialize(local_components))
            release_materialized(edges)
            break
        min_component = expr(
            f"min_by(component, xxhash64({seed}, component)) AS component"
        )
        label_mappings.append(
            materialize(local_components.groupBy("node").agg(min_component))
        )
        previous_edges = edges
        relabeled_edges = _relabel_nodes(
            _relabel_nodes(edges, "a", label_mappings[-1]), "b", label_mappings[-1]
        )
        edges, edge_count = _distinct_edges(relabeled_edges)
        release_materialized(previous_edges)
    components = (
        label_mappings.pop() if label_mappings else edges.toDF("node", "component")
    )
    for mapping in reversed(label_mappings):
        components = _relabel_nodes(mapping, "component", components)
    return components


def find_forest_roots(nodes: DataFrame) -> DataFrame:
    """Follow `parent` pointers to find the `root`, `depth` and `state` of each `node`.

    The state is 'rooted' if the root has no parent, 'orphaned' if its parent is not in `nodes`, and
    'cycle' (with a null root) if the path leads into a cycle.

    Uses pointer jumping: each node advances to its current ancestor's pointer, so each iteration
    multiplies the distance covered. If an iteration resolves no paths, all remaining paths must
    lead into cycles, because any finite path has a node within one iteration of its root.
    """
    known_parents = nodes.selectExpr("node AS parent", "true AS known")
    paths = skew_join(nodes, known_parents, "parent").selectExpr(
        "node",
        "IF(known, parent, node) AS root",
        "IF(known, 1L, 0L) AS depth",
        "CASE WHEN parent IS NULL THEN 'rooted' WHEN known IS NULL THEN 'orphaned' END AS state",
    )
    stale_dfs, resolved_count = [], 0
    while True:
        paths, metrics = materialize_with_metrics(
            paths, done="count(state)", total="count(*)"
        )
        release_materialized(*stale_dfs)
        resolved = paths.filter("state IS NOT NULL")
        unresolved = paths.filter("state IS NULL")
        if metrics["done"] in (resolved_count, metrics["total"]):
            return union_all(
                [resolved, unresolved.selectExpr("node", "'cycle' AS state")]
            )
        next_hops = paths.selectExpr(
            "node AS root",
            "root AS next_root",
            "depth AS next_depth",
            "state AS next_state",
        )
        for _ in range(_JUMPS_PER_PASS):
            unresolved = skew_join(unresolved, next_hops, "root").selectExpr(
                "node",
                "next_root AS root",
                "depth + next_depth AS depth",
                "next_state AS state",
            )
        stale_dfs = [paths]
        resolved_count = metrics["done"]
        paths = resolved.unionByName(unresolved)


def _distinct_edges(edges: DataFrame) -> tuple[DataFrame, int]:
    undirected = edges.filter("a != b").selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    )
    edges, metrics = materialize_with_metrics(undirected.distinct(), edges="count(*)")
    return edges, metrics["edges"]


def _relabel_nodes(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace node ids in `column` with their component ids, leaving unmapped nodes unchanged."""
    lookup = mapping.selectExpr(f"node AS {column}", "component AS _renamed")
    new_label = expr(f"coalesce(_renamed, {column})")
    return skew_join(df, lookup, column).withColumn(column, new_label).drop("_renamed")


def _rebatch(batches: Iterator[pa.RecordBatch], min_rows: int) -> Iterator[pa.Table]:
    """Combine record batches into tables of at least `min_rows` rows. The last may be smaller."""
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= min_rows:
            yield pa.Table.from_batches(buffer)
            buffer = []
    if buffer:
        yield pa.Table.from_batches(buffer)


def _find_local_components(edges: pa.Table) -> pa.RecordBatch:
    """Label each node with the lowest-hash node in its connected component within this batch."""
    a, b, hash_a, hash_b = (column.to_numpy() for column in edges)
    nodes, first_idx, endpoints = np.unique(
        np.r_[a, b], return_index=True, return_inverse=True
    )
    hash_order = np.argsort(np.r_[hash_a, hash_b][first_idx])
    nodes = nodes[hash_order]
    endpoints = np.argsort(hash_order)[endpoints].reshape(2, -1)
    labels = np.arange(len(nodes))
    while (endpoints[0] != endpoints[1]).any():
        np.minimum.at(labels, endpoints.max(axis=0), endpoints.min(axis=0))
        while (labels[labels] != labels).any():
            labels = labels[labels]
        endpoints = labels[endpoints]
    return pa.record_batch({"node": nodes, "component": nodes[labels]})
