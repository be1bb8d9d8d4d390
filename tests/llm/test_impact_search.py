"""Test top-k search against brute-force scoring of all vectors."""

import numpy as np
import pytest

from ordertide.llm.impact_search import ImpactIndex, quantize_embeddings, search_top_k
from tests.llm.corpora import embeddings, with_conflicting_columns
from tests.rows import values

RNG = np.random.default_rng(3)
SHARDS = {
    "dense": RNG.normal(0, 32, (600, 64)),
    "sparse": RNG.pareto(1, (600, 40)) * 50 * (RNG.random((600, 40)) < 0.1),
    "tied": RNG.integers(-1, 2, (600, 3)),
    "negative": np.vstack([np.ones((1, 8)), -RNG.integers(1, 900, (300, 8))]),
    "huge": RNG.integers(-(2**29), 2**29, (300, 4)),
    "zero": np.zeros((20, 4)),
}


def best(vectors, query_id, k):
    scores = (vectors @ vectors[query_id]).tolist()
    ranked = sorted(
        (-score, vec_id) for vec_id, score in enumerate(scores) if vec_id != query_id
    )
    return [(vec_id, -neg_score) for neg_score, vec_id in ranked[:k]]


@pytest.mark.parametrize("name", SHARDS)
def test_index_returns_exact_top_k(name):
    vectors = SHARDS[name].astype(np.int64)
    index = ImpactIndex(np.arange(len(vectors)), vectors)
    for query_id in range(0, len(vectors), 7):
        actual = index.search(vectors[query_id], 5, query_id)
        assert list(zip(*actual)) == best(vectors, query_id, 5)


def test_early_termination_skips_most_postings_and_rescoring_for_sparse_vectors():
    vectors = SHARDS["sparse"].astype(np.int64)
    candidates, postings_read = ImpactIndex(np.arange(600), vectors).possible_members(
        np.arange(1, 41), 5
    )
    assert len(candidates) < 20 and postings_read < np.count_nonzero(vectors) / 2


def test_returns_global_top_k_across_shards_and_blocks(spark):
    vectors = (
        np.vstack([SHARDS["dense"][:300], SHARDS["dense"][[0] * 100]]).astype(
            np.float32
        )
        / 256
    )
    quantized = np.floor(256 * vectors.astype(float)).astype(np.int64)
    vectors_df = quantize_embeddings(embeddings(spark, enumerate(vectors)), scale=256)
    result_df = search_top_k(
        vectors_df,
        vectors_df.filter("vec_id % 20 = 0"),
        k=5,
        shard_rows=90,
        block_rows=8,
    )
    assert values(result_df) == [
        (query_id, rank, *hit)
        for query_id in range(0, 400, 20)
        for rank, hit in enumerate(best(quantized, query_id, 5), start=1)
    ]


def test_handles_edge_case_rows_as_documented(spark):
    invalid_rows = [
        (None, [9]),
        (5, None),
        (6, [1, None]),
        (7, [float("nan")]),
        (8, [1e30]),
    ]
    valid_rows = [
        (0, [2, -0.5]),
        (1, [1]),
        (2, [1, 0]),
        (2, [1, 0]),
        (3, []),
        (4, [-1]),
        (4, [-2]),
    ]
    vectors_df = quantize_embeddings(
        with_conflicting_columns(embeddings(spark, valid_rows + invalid_rows)), scale=1
    )
    result_df = search_top_k(
        vectors_df, vectors_df.filter("vec_id IN (0, 7)"), k=5, shard_rows=1
    )
    assert values(result_df) == [
        (0, 1, 1, 2),
        (0, 2, 2, 2),
        (0, 3, 3, 0),
        (0, 4, 4, -2),
    ]
