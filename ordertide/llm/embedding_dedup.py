"""Near-duplicate embedding detection with Euclidean p-stable LSH (Datar et al., SoCG 2004).

On unit vectors, a cosine threshold is equivalent to a Euclidean radius. Each hash table projects
the vectors onto random Gaussian directions and quantizes each projection into bins. Vectors that
match on every bin share a bucket, within which exact cosine similarities are computed. Tasks return
only each vector's link count and a spanning forest, never the pairs themselves.
"""

import math
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordertide.llm.frames import skew_aware_join, stored_steps
from ordertide.llm.texts import splitmix64_mix
from ordertide.llm.union_find import assign_component_ids
from ordertide.llm.vectors import to_padded_matrix, is_finite
from ordertide.operators.skew import broadcast_if_small
from ordertide.session import materialize

SLICE_ROWS = 1024
_USUAL_BUCKET = 64
_TABLES_PER_PASS = 8
_WIDTH_IN_RADII = 4.0
_TILE = ("table", "key", "low", "high")


@dataclass(frozen=True)
class HashFamily:
    """An LSH family: ``tables`` hash tables, each with ``projections`` binned by ``width``."""

    tables: int
    projections: int
    width: float
    seed: int

    @classmethod
    def tuned(
        cls, num_vectors: int, threshold: float, recall: float, seed: int
    ) -> "HashFamily":
        """Choose enough projections to keep buckets small and enough tables to reach ``recall``."""
        radius = math.sqrt(max(2 - 2 * threshold, 1e-9))
        width = _WIDTH_IN_RADII * radius
        p_near = _collision_probability(width / radius)
        p_far = _collision_probability(width / math.sqrt(2))
        projections = max(
            2, math.ceil(math.log(_USUAL_BUCKET / max(num_vectors, 1), p_far))
        )
        return cls(
            math.ceil(math.log(1 - recall, 1 - p_near**projections)),
            projections,
            width,
            seed,
        )

    def keys(self, units: np.ndarray) -> np.ndarray:
        """Return a 32-bit bucket key for each unit vector in each hash table."""
        rng = np.random.default_rng(self.seed)
        num_hashes = self.tables * self.projections
        offsets = rng.random(num_hashes)
        salts = rng.integers(2**64, size=num_hashes, dtype=np.uint64)
        directions = rng.standard_normal((units.shape[1], num_hashes))
        bins = np.floor(units @ directions / self.width + offsets).astype(np.int64)
        hashes = splitmix64_mix(bins.view(np.uint64) + salts)
        return hashes.reshape(len(units), self.tables, -1).sum(axis=2).astype(np.int32)


def find_near_duplicate_vectors(
    embeddings: DataFrame, threshold: float = 0.95, recall: float = 0.995, seed: int = 0
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and a ``kept`` flag for each input row.

    A pair is linked only if its double-precision cosine similarity is at least ``threshold``. A
    pair exactly at the threshold is found with probability ``recall``, closer pairs with higher
    probability, and exact duplicates always. The smallest id in each connected component is the
    component id and is marked as kept. A vector that is null, zero or has a null or non-finite
    element is never linked; shorter vectors are zero-padded. Repeated rows count as duplicates of
    each other, a null id is never chosen as a component id, and other columns are ignored.
    """
    vector = F.col("embedding").cast("array<double>")
    is_valid = is_finite(vector) & F.exists(vector, lambda x: x != 0)
    # Rows with an invalid vector get their own node id so that they match nothing else.
    node = F.when(is_valid, F.xxhash64(vector)).otherwise(
        F.xxhash64(F.lit(""), "vec_id")
    )
    keyed_df = embeddings.select(
        "vec_id", "embedding", node.alias("node"), is_valid.alias("usable")
    )
    with stored_steps(embeddings.sparkSession) as store:
        nodes = store(
            keyed_df.filter("usable")
            .groupBy("node", "embedding")
            .agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
        )
        num_nodes = nodes.count()
        family = HashFamily.tuned(num_nodes, threshold, recall, seed)
        hashed_df = store(
            nodes.select(
                "node", "embedding", "copies", _lsh_bucket_keys(family).alias("keys")
            )
        )
        # Process a few hash tables per pass to limit the disk space used by replicated vectors.
        pass_results = [
            store(
                _compare_within_tiles(
                    _assign_tiles(hashed_df, first_table), num_nodes, threshold
                )
            )
            for first_table in range(0, family.tables, _TABLES_PER_PASS)
        ]
        edges = reduce(DataFrame.union, pass_results)
        duplicate_links = nodes.selectExpr("node", "copies - 1 AS links")
        link_counts = (
            duplicate_links.union(edges.drop("other"))
            .groupBy("node")
            .agg(F.sum("links").alias("n"))
        )
        node_summary = store(
            link_counts.join(assign_component_ids(nodes, edges, store), "node", "left")
        )
        component_id = F.coalesce("component_id", "vec_id").cast("long")
        result = skew_aware_join(
            keyed_df, node_summary, "node", "copies", "left"
        ).select(
            "vec_id",
            F.zeroifnull("n").alias("n_links"),
            component_id.alias("component_id"),
            component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
        )
        return materialize(result)


def _collision_probability(ratio: float) -> float:
    """Return the probability that two points share a bin, given ``ratio`` = width / distance."""
    tail = 2 * (1 - math.exp(-(ratio**2) / 2)) / (math.sqrt(2 * math.pi) * ratio)
    return math.erf(ratio / math.sqrt(2)) - tail


def _normalize_rows(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    matrix = to_padded_matrix(vectors).astype(np.float64)
    # Scaling by a power of two is exact and avoids overflow or underflow in the norm.
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _lsh_bucket_keys(family: HashFamily) -> Column:
    @F.arrow_udf("array<int>")
    def compute_bucket_keys(vectors: pa.Array) -> pa.Array:
        starts = range(0, len(vectors), SLICE_ROWS)
        keys = np.vstack(
            [
                family.keys(_normalize_rows(vectors.slice(start, SLICE_ROWS)))
                for start in starts
            ]
        )
        return pa.ListArray.from_arrays(
            np.arange(0, keys.size + 1, family.tables), keys.ravel()
        )

    return compute_bucket_keys("embedding")


def _assign_tiles(hashed_df: DataFrame, first_table: int) -> DataFrame:
    """Assign vectors to buckets, splitting large buckets into slices with a tile per slice pair."""
    pass_keys = F.slice("keys", first_table + 1, _TABLES_PER_PASS)
    entries = (
        hashed_df.select("*", F.posexplode(pass_keys).alias("table", "key"))
        .withColumn("table", F.col("table") + first_table)
        .withColumn("earlier_keys", F.slice("keys", 1, F.col("table")))
        .drop("keys")
    )
    num_slices = F.ceil(F.count("*") / SLICE_ROWS).alias("slices")
    large_buckets = broadcast_if_small(
        entries.groupBy("table", "key").agg(num_slices).filter("slices > 1")
    )
    return (
        entries.join(large_buckets, ["table", "key"], "left")
        .fillna({"slices": 1})
        .withColumn("slice", F.pmod("node", "slices"))
        .withColumn("facing", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)))
        .withColumns(
            {"low": F.least("slice", "facing"), "high": F.greatest("slice", "facing")}
        )
        .drop("slices", "facing")
    )


def _compare_within_tiles(
    tiles: DataFrame, num_vectors: int, threshold: float
) -> DataFrame:
    """Return each linked ``node``, its count of new ``links`` and its per-tile root, ``other``."""

    def compare_bundle(bundle: pa.Table) -> pa.Table:
        bundle = bundle.sort_by([(name, "ascending") for name in (*_TILE, "slice")])
        nodes = bundle["node"].to_numpy()
        copies = bundle["copies"].to_numpy()
        unit_vectors = _normalize_rows(bundle["embedding"])
        earlier_keys = to_padded_matrix(bundle["earlier_keys"])
        tile_keys = np.column_stack([bundle[name].to_numpy() for name in _TILE])
        in_low, in_high = (bundle["slice"].to_numpy()[:, None] == tile_keys[:, 2:]).T
        link_counts = np.zeros(len(nodes), np.int64)
        roots = np.arange(len(nodes))

        tile_starts = np.flatnonzero(np.diff(tile_keys, axis=0).any(axis=1)) + 1
        for members in np.split(np.arange(len(nodes)), tile_starts):
            if len(members) > 1:
                low = members[in_low[members]]
                high = members[in_high[members]]
                matches = np.nonzero(
                    unit_vectors[low] @ unit_vectors[high].T >= threshold
                )
                table_id = tile_keys[members[0], 0]
                left, right = _deduplicate_candidate_pairs(
                    low[matches[0]], high[matches[1]], earlier_keys[:, :table_id]
                )
                np.add.at(link_counts, left, copies[right])
                np.add.at(link_counts, right, copies[left])
                _union_components(roots, members, left, right)
        edges = pa.table({"node": nodes, "links": link_counts, "other": nodes[roots]})
        return edges.filter(link_counts > 0)

    # Most tiles are tiny, so group them into bundles of a few thousand rows.
    num_bundles = max(1, num_vectors * _TABLES_PER_PASS // (4 * SLICE_ROWS))
    bundle_id = F.pmod(F.xxhash64(*_TILE), F.lit(num_bundles))
    grouped = tiles.withColumn("bundle", bundle_id).groupBy("bundle")
    return grouped.applyInArrow(compare_bundle, "node long, links long, other long")


def _deduplicate_candidate_pairs(
    left: np.ndarray, right: np.ndarray, earlier_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each pair once, dropping pairs that already collided in an earlier hash table."""
    is_new = left < right
    for keys in earlier_keys.T:
        if not is_new.any():
            break
        left, right = left[is_new], right[is_new]
        is_new = keys[left] != keys[right]
    return left[is_new], right[is_new]


def _union_components(
    roots: np.ndarray, members: np.ndarray, left: np.ndarray, right: np.ndarray
) -> None:
    """Union the pairs in place, setting each member's root to its component's smallest index."""
    while (roots[left] != roots[right]).any():
        pair_roots = roots[left], roots[right]
        np.minimum.at(roots, np.maximum(*pair_roots), np.minimum(*pair_roots))
        while (roots[members] != roots[roots[members]]).any():
            roots[members] = roots[roots[members]]
