"""Distributed union-find using only DataFrame operations.

Each round hooks every set to its lowest-ranked neighbour in that round's pseudo-random order, then
relabels the edges between the merged sets. In even rounds a set may be its own parent, which merges
pairs; in odd rounds it may not, which contracts stars. Each round eliminates a constant fraction of
the sets, so even a long chain converges in O(log n) rounds over progressively less data. Path
compression runs once at the end.
"""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from ordertide.llm.frames import skew_aware_join
from ordertide.operators.skew import hot_key_threshold, lookup
from ordertide.sources.scratch import Materializer

MAX_BROADCAST_SETS = 200_000


@dataclass(frozen=True)
class _ParentPointers:
    """A materialized ``(node, parent)`` table, an upper bound on its row count, and its hub nodes."""

    table: DataFrame
    size: int
    hubs: list[int]

    def follow(self, df: DataFrame, column: str) -> DataFrame:
        """Replace each node in ``column`` with its parent, if it has one."""
        parents = self.table.select(
            F.col("node").alias(column), F.col("parent").alias("step")
        )
        if self.size <= MAX_BROADCAST_SETS:
            joined = df.join(F.broadcast(parents), column, "left")
        else:
            is_hub = F.col(column).isin(self.hubs) if self.hubs else None
            joined = lookup(df, parents, [column], is_hub)
        return joined.withColumn(column, F.coalesce("step", column)).drop("step")


def find_roots(links: DataFrame, store: Materializer) -> DataFrame:
    """Return ``node`` and ``root`` for each endpoint of undirected ``links`` (``node``, ``other``).

    Two nodes share a root if and only if they are connected. The root is a member of their set.
    """
    rounds: list[_ParentPointers] = []
    links, link_count = _store_links(links, store)
    while link_count:
        rounds.append(pointers := _hook(links, link_count, len(rounds), store))
        links, link_count = _store_links(
            pointers.follow(pointers.follow(links, "node"), "other"), store
        )

    roots = (
        rounds.pop() if rounds else _ParentPointers(links.toDF("node", "parent"), 0, [])
    )
    for previous in reversed(rounds):
        roots = replace(previous, table=store(roots.follow(previous.table, "parent")))
    return roots.table.select("node", F.col("parent").alias("root"))


def assign_component_ids(
    nodes: DataFrame, links: DataFrame, store: Materializer
) -> DataFrame:
    """Return ``node``, ``copies`` and ``component_id``, the component's minimum ``first_id``.

    Each node represents ``copies`` source rows. Isolated nodes that represent a single row are
    excluded.
    """
    nodes_with_roots = store(
        nodes.join(find_roots(links, store), "node", "left")
        .filter("copies > 1 OR root IS NOT NULL")
        .select("node", "copies", "first_id", F.coalesce("root", "node").alias("root"))
    )
    component_id = F.min("first_id").alias("component_id")
    components = store(
        nodes_with_roots.groupBy("root").agg(component_id, F.count("*").alias("nodes"))
    )
    labelled = skew_aware_join(nodes_with_roots, components, "root", "nodes")
    return labelled.select("node", "copies", "component_id")


def _store_links(links: DataFrame, store: Materializer) -> tuple[DataFrame, int]:
    """Drop self-loops and duplicate edges, then materialize and count the remaining edges."""
    endpoints = "least(node, other) AS node", "greatest(node, other) AS other"
    deduplicated = links.filter("node != other").selectExpr(*endpoints).distinct()
    observation = Observation()
    return (
        store(deduplicated.observe(observation, F.count("*").alias("links"))),
        observation.get["links"],
    )


def _hook(
    links: DataFrame, count: int, turn: int, store: Materializer
) -> _ParentPointers:
    node_hash, neighbour_hash, candidate_hash = (
        F.xxhash64(name, F.lit(turn)) for name in ("node", "other", "first")
    )
    is_own_parent = (node_hash < candidate_hash) & F.lit(turn % 2 == 0)
    is_hub = F.col("degree") >= hot_key_threshold(links.sparkSession, F.lit(count))
    observation = Observation()
    parents = store(
        links.union(links.select("other", "node"))
        .groupBy("node")
        .agg(
            F.min_by("other", neighbour_hash).alias("first"),
            F.count("*").alias("degree"),
        )
        .observe(
            observation, F.collect_set(F.when(is_hub, F.col("node"))).alias("hubs")
        )
        .select(
            "node",
            F.when(is_own_parent, F.col("node"))
            .otherwise(F.col("first"))
            .alias("parent"),
        )
    )
    return _ParentPointers(parents, 2 * count, list(observation.get["hubs"]))
