"""Test that results are complete on skewed data, where one group holds a third of all rows."""

import random

import numpy as np
import pytest

from ordertide.llm.embedding_dedup import find_near_duplicate_vectors
from ordertide.llm.jaccard_join import ShingleSimilarity, cluster_similar_documents
from ordertide.llm.line_dedup import drop_repeated_lines
from tests.llm.corpora import documents, embeddings, prose
from tests.rows import values

GROUP = 2500


@pytest.fixture(scope="module")
def corpus(spark):
    """Equal numbers of duplicates of one text, near-duplicates of another, and unrelated texts."""
    rng = random.Random(1)
    duplicate_text = prose(rng, 60)
    base_text = prose(rng, 60)
    near_duplicates = [f"{base_text} {i}" for i in range(GROUP)]
    unrelated = [prose(rng, 12, vocabulary=10**7) for _ in range(GROUP)]
    return documents(spark, [*[duplicate_text] * GROUP, *near_duplicates, *unrelated])


def test_large_duplicate_groups_form_one_cluster_each(corpus):
    clusters_df = cluster_similar_documents(corpus, ShingleSimilarity(counter_bits=16))
    expected = [*[0] * GROUP, *[GROUP] * GROUP, *range(2 * GROUP, 3 * GROUP)]
    assert values(clusters_df, "doc_id", "component_id") == list(enumerate(expected))


def test_large_duplicate_groups_keep_one_line_each(corpus):
    unchanged_df = drop_repeated_lines(corpus).filter("lines_removed = 0")
    assert values(unchanged_df, "doc_id") == [0, GROUP, *range(2 * GROUP, 3 * GROUP)]


def test_counts_duplicate_vectors_without_pairwise_comparison(spark):
    vectors = np.vstack([np.ones((GROUP, 4)), [[1, 1, 1, 1.1]], np.eye(4)]).astype(
        np.float32
    )
    result_df = find_near_duplicate_vectors(embeddings(spark, enumerate(vectors)))
    assert values(result_df, "n_links") == [0] * 4 + [GROUP] * (GROUP + 1)
