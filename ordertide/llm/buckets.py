"""Candidate pair generation within buckets, avoiding all-pairs comparison of near-duplicates.

Near-duplicates hash to the same buckets, producing a quadratic number of pairs. Finding connected
components only requires pairs that are not already connected, so each member of a large bucket is
first compared with one central pivot and, if similar, assigned to that pivot's cluster. All
remaining cross-cluster pairs are then checked, which preserves connectivity.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordertide.llm.frames import skew_aware_join
from ordertide.operators.skew import build_hot_key_filter, lookup, with_group_aggregate
from ordertide.sources.scratch import Materializer

# Buckets up to this size produce at most four pairs per member and do not need a pivot.
SMALL_BUCKET = 8
SLICE_ROWS = 256

Verifier = Callable[[DataFrame], DataFrame]


def filter_shared_buckets(entries: DataFrame) -> DataFrame:
    """Drop (``bucket``, ``node``) rows in singleton buckets and add the bucket size as ``crowd``."""
    return with_group_aggregate(entries, ["bucket"], "crowd", F.count("*")).filter(
        "crowd > 1"
    )


def cluster_by_pivot(
    members: DataFrame, nodes: DataFrame, verify_pairs: Verifier, store: Materializer
) -> tuple[DataFrame, DataFrame]:
    """Return the verified node-to-pivot edges, and ``members`` with ``team`` and ``settled`` added.

    ``verify_pairs`` filters materialized (``node``, ``other``) pairs by similarity. ``team`` is the
    cluster ID; nodes that share it are connected. ``settled`` marks members in the same cluster as
    their bucket's pivot. The best pivot is the original of a near-duplicate group, so members are
    ranked by the total size of their large buckets, then by ``copies`` in ``nodes``.
    """
    large_buckets = members.filter(F.col("crowd") > SMALL_BUCKET)
    pivots = store(
        large_buckets.groupBy("node")
        .agg(
            F.sum("crowd").alias("centrality"),
            F.collect_list("bucket").alias("buckets"),
        )
        .join(nodes.select("node", "copies"), "node")
        .selectExpr(
            "explode(buckets) AS bucket", "struct(centrality, copies, node) AS pivot"
        )
        .groupBy("bucket")
        .agg(F.max("pivot").alias("pivot"), F.count("*").alias("led"))
    )
    candidate_pairs = (
        skew_aware_join(large_buckets.select("bucket", "node"), pivots, "bucket", "led")
        .groupBy("node", "pivot")
        .agg(F.count("*").alias("meetings"))
        .groupBy("node")
        .agg(F.max(F.struct("meetings", "pivot"))["pivot"]["node"].alias("other"))
        .filter("node != other")
    )
    edges = store(verify_pairs(store(candidate_pairs)).select("node", "other"))

    def with_cluster_id(df: DataFrame, output_col: str) -> DataFrame:
        joined = df.join(edges, "node", "left")
        return joined.withColumn(output_col, F.coalesce("other", "node")).drop("other")

    pivot_clusters = store(
        with_cluster_id(pivots.select("bucket", "pivot.node", "led"), "leader").drop(
            "node"
        )
    )
    members_with_pivot = skew_aware_join(
        large_buckets, pivot_clusters, "bucket", "led"
    ).drop("led")
    all_members = members_with_pivot.unionByName(
        members.filter(F.col("crowd") <= SMALL_BUCKET), True
    )
    clusters = with_cluster_id(all_members, "team").withColumn(
        "settled", F.expr("team <=> leader")
    )
    return edges, clusters.drop("leader")


def assign_singleton_clusters(members: DataFrame) -> DataFrame:
    """Put each member in its own cluster so that :func:`generate_candidate_pairs` skips no pairs."""
    return members.withColumns({"team": F.col("node"), "settled": F.lit(False)})


def generate_candidate_pairs(clusters: DataFrame, pair_filter: Column) -> DataFrame:
    """Return cross-cluster pairs (``a``, ``b``) that satisfy ``pair_filter``, once per bucket.

    Two ``settled`` members are never paired. Buckets are salted into slices of about ``SLICE_ROWS``
    members, and each member that is not ``settled`` is replicated to every slice of its bucket.
    """
    num_salts = F.ceil(F.col("crowd") / SLICE_ROWS)
    replicated = clusters.filter("NOT settled").withColumn(
        "slice", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    salted = clusters.withColumn("slice", F.pmod(F.xxhash64("node"), num_salts))
    join_condition = F.expr(
        "a.bucket = b.bucket AND a.slice = b.slice AND a.team != b.team"
    )
    dedup_condition = F.expr("b.settled OR a.node < b.node")
    return replicated.alias("a").join(
        salted.alias("b"), join_condition & dedup_condition & pair_filter
    )


def canonical_pair_columns() -> tuple[Column, Column]:
    """Return a candidate pair as ``node`` and ``other``, ordered consistently across buckets."""
    return F.least("a.node", "b.node").alias("node"), F.greatest(
        "a.node", "b.node"
    ).alias("other")


def join_pair_contents(pairs: DataFrame, contents: DataFrame) -> DataFrame:
    """Join the ``content`` of both nodes onto materialized pairs as ``left`` and ``right``.

    A pivot appears as ``other`` for all its near-duplicates, so these hot keys use a broadcast join.
    """
    left = contents.selectExpr("node", "content AS left")
    right = contents.selectExpr("node AS other", "content AS right")
    return lookup(
        pairs, right, ["other"], build_hot_key_filter(pairs, ["other"]), "inner"
    ).join(left, "node")
