"""Connected components by iterative graph contraction.

Follows Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020): every
node merges into the lowest-ranked of itself and its neighbours in a pseudo-random order. Each pass
removes a constant fraction of the nodes in expectation, regardless of graph topology, so a chain
of n nodes takes O(log n) passes, each over fewer edges than the previous one.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from ordertide.operators.skew import build_hot_key_filter, hot_key_threshold, lookup
from ordertide.session import materialize
from ordertide.sources.scratch import Materializer, scratch_tables


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node``, ``component`` (its minimum node id) and ``size`` for edges ``(node, other)``.

    Nodes are 64-bit ids. Edges are undirected and may contain duplicates. Nodes connected only to
    themselves or to null are excluded.
    """
    with scratch_tables(edges.sparkSession) as store:
        passes: list[tuple[DataFrame, list[int]]] = []
        remaining_edges, edge_count = _store_edges(edges, len(passes), store)
        while edge_count or not passes:
            targets, hubs = _choose_targets(
                remaining_edges, edge_count, len(passes), store
            )
            passes.append((targets, hubs))
            for endpoint in ("node", "other"):
                remaining_edges = _relabel_nodes(
                    remaining_edges, endpoint, targets, hubs
                )
            remaining_edges, edge_count = _store_edges(
                remaining_edges, len(passes), store
            )

        # Compose the mappings in reverse order so each join is bounded by the size of its pass.
        roots, _ = passes.pop()
        for targets, hubs in reversed(passes):
            roots = store(_relabel_nodes(targets, "target", roots, hubs))
        component_stats = roots.groupBy("target").agg(
            F.min("node").alias("component"), F.count("*").alias("size")
        )
        labelled = lookup(
            roots, component_stats, ["target"], build_hot_key_filter(roots, ["target"])
        )
        return materialize(labelled.drop("target"))


def _node_order_hash(column: str, seed: int) -> Column:
    """Return a node's sort key for one pass. Hashing keeps it deterministic across task retries."""
    return F.xxhash64(column, F.lit(seed))


def _store_edges(
    edges: DataFrame, seed: int, store: Materializer
) -> tuple[DataFrame, int]:
    """Drop self-loops and duplicates, contract locally with ``seed``, then materialize and count."""
    deduplicated = (
        edges.filter("node != other")
        .selectExpr("least(node, other) AS node", "greatest(node, other) AS other")
        .distinct()
    )
    materialized = store(_contract_local_components(deduplicated, seed))
    return materialized, materialized.count()


def _contract_local_components(edges: DataFrame, seed: int) -> DataFrame:
    """Replace each component within an Arrow batch with a star rooted at its lowest-ranked node.

    Connectivity is preserved, but a star contracts in one pass whereas a chain takes many. This
    avoids the long tail of small passes that a few chains would otherwise cause.
    """

    def to_star_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashed_endpoints = np.column_stack(batch.columns).reshape(-1, 2)
            hashed_nodes, endpoint_indices = np.unique(
                hashed_endpoints, axis=0, return_inverse=True
            )
            nodes = hashed_nodes[:, 1]
            links = endpoint_indices.reshape(-1, 2)
            root = np.arange(len(nodes))
            while np.ptp(root[links], axis=1).any():
                np.minimum.at(root, root[links].max(axis=1), root[links].min(axis=1))
                while (root != root[root]).any():
                    root = root[root]
            is_leaf = nodes != nodes[root]
            yield pa.record_batch(
                {"node": nodes[root][is_leaf], "other": nodes[is_leaf]}
            )

    hashed_edges = edges.select(
        _node_order_hash("node", seed), "node", _node_order_hash("other", seed), "other"
    )
    return hashed_edges.mapInArrow(to_star_edges, "node long, other long")


def _choose_targets(
    edges: DataFrame, edge_count: int, seed: int, store: Materializer
) -> tuple[DataFrame, list[int]]:
    """Return the ``target`` of each ``node``, and the hubs whose degree makes them hot keys."""
    node_hash, neighbour_hash, candidate_hash = (
        _node_order_hash(name, seed) for name in ("node", "other", "best")
    )
    is_hub = F.col("degree") >= hot_key_threshold(edges.sparkSession, F.lit(edge_count))
    observation = Observation()
    targets = (
        edges.union(edges.select("other", "node"))
        .groupBy("node")
        .agg(
            F.min_by("other", neighbour_hash).alias("best"),
            F.count("*").alias("degree"),
        )
        .observe(
            observation, F.collect_set(F.when(is_hub, F.col("node"))).alias("hubs")
        )
        .select(
            "node",
            F.when(candidate_hash <= node_hash, F.col("best"))
            .otherwise(F.col("node"))
            .alias("target"),
        )
    )
    return store(targets), list(observation.get["hubs"])


def _relabel_nodes(
    df: DataFrame, column: str, targets: DataFrame, hubs: list[int]
) -> DataFrame:
    """Replace each node in ``column`` with its target, leaving unmatched nodes unchanged."""
    mapping = targets.selectExpr(f"node AS {column}", "target AS renamed")
    joined = lookup(df, mapping, [column], F.col(column).isin(hubs) if hubs else None)
    return joined.withColumn(column, F.expr(f"coalesce(renamed, {column})")).drop(
        "renamed"
    )
