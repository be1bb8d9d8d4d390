"""Exact top-k inner product search, score-at-a-time over an impact-ordered index.

Follows Anh and Moffat, "Pruned query evaluation using pre-computed impacts" (SIGIR 2006). Each
dimension's postings are grouped into segments of equal quantized impact. A query reads segments in
descending order of absolute score contribution and terminates early once the score bounds leave
only a few top-k candidates. Those candidates are rescored exactly.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordertide.llm.vectors import to_padded_matrix, is_finite
from ordertide.session import materialize

_LEVELS_PER_DOUBLING = 5
# Fractions of a query's postings after which to check for early termination.
_CHECKPOINTS = np.array([0.15, 0.35, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0])
# Stop once the candidate count is at most k plus this fraction of the shard.
_RESCORE_FRACTION = 0.02
# Conservative bound on the relative error of floating-point accumulation.
_ROUNDING_TOLERANCE = 1e-12


class ImpactIndex:
    """An impact-ordered inverted index over one shard of integer vectors.

    Impacts are quantized on a log scale. A query scores each segment by its maximum possible
    contribution, so each accumulator is an upper bound on the score of the postings read so far.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        self._ids, self._vectors = ids, vectors
        dimensions, rows = np.nonzero(vectors.T)
        values = vectors[rows, dimensions]
        levels = np.sign(values) * np.floor(
            1 + _LEVELS_PER_DOUBLING * np.log2(np.abs(values))
        )
        order = np.lexsort((levels.astype(np.int16), dimensions))
        is_segment_start = (np.diff(levels[order], prepend=0) != 0) | (
            np.diff(dimensions, prepend=0) != 0
        )
        starts = np.flatnonzero(is_segment_start)
        self._postings = np.split(rows[order], starts[1:])
        self._sizes = np.diff(starts, append=len(rows))
        self._dimensions = dimensions[starts]
        self._least = np.minimum.reduceat(values[order], starts)
        self._greatest = np.maximum.reduceat(values[order], starts)

    def search(
        self, query: np.ndarray, k: int, exclude_id: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and exact scores of the top ``k`` vectors other than ``exclude_id``."""
        rows, _ = self.possible_members(query, k + 1)
        rows = rows[self._ids[rows] != exclude_id]
        ids = self._ids[rows]
        scores = self._vectors[rows] @ query
        top_k = np.lexsort((ids, -scores))[:k]
        return ids[top_k], scores[top_k]

    def possible_members(self, query: np.ndarray, k: int) -> tuple[np.ndarray, int]:
        """Return a superset of the top ``k`` rows, ties included, and the count of postings read."""
        rows = np.arange(len(self._ids))
        weights = query[self._dimensions].astype(np.float64)
        upper_bounds = np.maximum(weights * self._least, weights * self._greatest)
        order = np.argsort(-np.abs(upper_bounds))[: np.count_nonzero(upper_bounds)]
        if len(rows) <= k or not len(order):
            return rows, 0

        postings_read = np.cumsum(self._sizes[order])
        scores, start = np.zeros(len(rows)), 0
        for stop in np.unique(
            np.searchsorted(postings_read, _CHECKPOINTS * postings_read[-1]) + 1
        ):
            segments, start = order[start:stop], stop
            postings = np.concatenate(
                [self._postings[segment] for segment in segments.tolist()]
            )
            impacts = upper_bounds[segments].repeat(self._sizes[segments])
            scores += np.bincount(postings, impacts, len(scores))

            # Any k vectors give a lower bound on the k-th score; the current top k keep it tight.
            score_threshold = (
                self._vectors[np.argpartition(scores, -k)[-k:]] @ query
            ).min()
            # A vector is in at most one segment per dimension, so take each dimension's maximum.
            max_remaining = np.zeros(len(query))
            unread = order[stop:]
            np.maximum.at(max_remaining, self._dimensions[unread], upper_bounds[unread])
            slack = (
                max_remaining.sum() + _ROUNDING_TOLERANCE * np.abs(upper_bounds).sum()
            )
            rows = np.flatnonzero(scores + slack >= score_threshold)
            if len(rows) <= k + _RESCORE_FRACTION * len(scores):
                break
        return rows, int(postings_read[start - 1])


def quantize_embeddings(embeddings: DataFrame, scale: int) -> DataFrame:
    """Return ``vec_id`` and ``vector``, with each element x quantized to ``floor(scale * x)``.

    Drops null ids and vectors that are null, have a null or non-finite element, or have a norm so
    large that a score could overflow 64 bits. Duplicate ids keep the lexicographically largest
    vector. Other columns are ignored.
    """
    scaled = F.transform("embedding", lambda x: x.cast("double") * scale)
    squared_norm = F.aggregate(scaled, F.lit(0.0), lambda acc, x: acc + x * x)
    vectors = (
        embeddings.filter(
            F.isnotnull("vec_id") & is_finite(scaled) & (squared_norm < 2.0**62)
        )
        .groupBy(F.col("vec_id").cast("long").alias("vec_id"))
        .agg(F.max(F.transform(scaled, lambda x: F.floor(x))).alias("vector"))
    )
    return materialize(vectors)


def search_top_k(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    shard_rows: int = 8192,
    block_rows: int = 8192,
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for each query's top ``k`` vectors.

    Both inputs use the output format of :func:`quantize_embeddings`. A query never matches its own
    id, ties go to the smaller id, and shorter vectors are zero-padded. Each task searches a shard
    of about ``shard_rows`` vectors with a block of about ``block_rows`` queries, which bounds its
    memory use. The result is empty if either input is empty.
    """
    num_shards = math.ceil(max(vectors.count(), 1) / shard_rows)
    num_blocks = math.ceil(max(queries.count(), 1) / block_rows)

    def search_group(group: pa.Table) -> pa.Table:
        ids = group["vec_id"].to_numpy()
        matrix = to_padded_matrix(group["vector"])
        is_query = group["is_query"].to_numpy()
        index = ImpactIndex(ids[~is_query], matrix[~is_query])
        hits = [np.zeros((3, 0), np.int64)]
        for query_id, query in zip(ids[is_query], matrix[is_query], strict=True):
            hit_ids, scores = index.search(query, k, query_id)
            hits.append(np.stack([np.full_like(hit_ids, query_id), hit_ids, scores]))
        return pa.table(list(np.hstack(hits)), ["query_id", "vec_id", "score"])

    def assign_partitions(
        df: DataFrame, is_query: bool, shard: Column, block: Column
    ) -> DataFrame:
        query_flag = F.lit(is_query).alias("is_query")
        return df.select(
            "vec_id", "vector", query_flag, shard.alias("shard"), block.alias("block")
        )

    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        assign_partitions(
            vectors,
            False,
            _hash_partition_id(num_shards),
            _explode_partition_ids(num_blocks),
        )
        .union(
            assign_partitions(
                queries,
                True,
                _explode_partition_ids(num_shards),
                _hash_partition_id(num_blocks),
            )
        )
        .groupBy("shard", "block")
        .applyInArrow(search_group, "query_id long, vec_id long, score long")
        .select(
            "query_id",
            F.row_number().over(rank_window).alias("rank"),
            "vec_id",
            "score",
        )
        .filter(F.col("rank") <= k)
    )


def _hash_partition_id(num_partitions: int) -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.lit(num_partitions))


def _explode_partition_ids(num_partitions: int) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(num_partitions - 1)))
