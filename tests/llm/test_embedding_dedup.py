"""Test embedding deduplication against brute-force pairwise cosine similarity."""

import numpy as np
import pytest

from ordertide.llm import embedding_dedup
from ordertide.llm.embedding_dedup import HashFamily, find_near_duplicate_vectors
from tests.llm.corpora import (
    embeddings,
    reference_connected_components,
    with_conflicting_columns,
)
from tests.rows import values


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def test_edge_counts_and_components_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "SLICE_ROWS", 64)
    rng = np.random.default_rng(1)
    base = rng.normal(size=(200, 24))
    cluster = base[0] + rng.normal(size=(250, 24)) * rng.uniform(0, 0.3, (250, 1))
    chain = base[1] + np.cumsum(rng.normal(0, 0.25, (20, 24)), axis=0)
    vectors = np.vstack([base, cluster, chain, 3 * base[:30], cluster[:40]]).astype(
        np.float32
    )
    vectors = rng.permutation(vectors)

    adjacency = (
        l2_normalize(vectors.astype(float)) @ l2_normalize(vectors.astype(float)).T
        >= 0.95
    )
    component_ids = reference_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    result_df = find_near_duplicate_vectors(
        embeddings(spark, enumerate(vectors)), recall=1 - 1e-7
    )
    assert values(result_df) == [
        (
            vec_id,
            num_matches - 1,
            component_ids[vec_id],
            component_ids[vec_id] == vec_id,
        )
        for vec_id, num_matches in enumerate(adjacency.sum(axis=1))
    ]


@pytest.mark.parametrize("size", [10**3, 10**6, 10**9])
def test_lsh_meets_target_recall_at_threshold_for_each_corpus_size(size):
    rng = np.random.default_rng(2)
    vectors = l2_normalize(rng.normal(size=(4000, 64)))
    noise = rng.normal(size=(4000, 64))
    orthogonal = l2_normalize(
        noise - vectors * (noise * vectors).sum(axis=1, keepdims=True)
    )
    family = HashFamily.tuned(size, threshold=0.95, recall=0.995, seed=0)
    neighbours = 0.95 * vectors + np.sqrt(1 - 0.95**2) * orthogonal
    assert (family.keys(vectors) == family.keys(neighbours)).any(axis=1).mean() > 0.985
    assert (family.keys(vectors) == family.keys(orthogonal)).mean() < max(
        200 / size, 1e-5
    )


def test_handles_edge_case_rows_as_documented(spark):
    invalid_vectors = [
        None,
        None,
        [],
        [0, 0],
        [0, 0],
        [1, None],
        [1, float("nan")],
        [float("inf"), 0],
    ]
    valid_rows = [
        (10, [1e38, 0]),
        (11, [1e-40]),
        (None, [2, 0]),
        (12, [0, 1]),
        (12, [0, 1]),
    ]
    input_df = embeddings(
        spark, [*enumerate(invalid_vectors), *valid_rows, (13, [-1, 0])]
    )
    assert values(find_near_duplicate_vectors(with_conflicting_columns(input_df))) == [
        (None, 2, 10, False),
        *((vec_id, 0, vec_id, True) for vec_id in range(8)),
        (10, 2, 10, True),
        (11, 2, 10, False),
        (12, 1, 12, True),
        (12, 1, 12, True),
        (13, 0, 13, True),
    ]
