"""Test the Jaccard similarity join against a brute-force comparison of all document pairs."""

import random
from itertools import combinations

import numpy as np
import pytest

from ordertide.llm import buckets
from ordertide.llm.jaccard_join import (
    ShingleSimilarity,
    choose_prefix,
    drop_near_duplicates,
    find_similar_pairs,
    cluster_similar_documents,
)
from tests.llm.corpora import (
    documents,
    apply_random_edits,
    reference_connected_components,
    prose,
    with_conflicting_columns,
    words_of,
)
from tests.llm.traffic import measure_max_shuffle_bytes
from tests.rows import values

SMALL_COUNTER_SIMILARITY = ShingleSimilarity(counter_bits=12)


def shingles(text, width):
    words = words_of(text)
    starts = range(max(len(words) - width + 1, 1) if words else 0)
    return {tuple(words[start : start + width]) for start in starts}


def find_similar_pairs_brute_force(texts, similarity):
    shingle_sets = [shingles(text, similarity.width) for text in texts]
    return {
        (left_id, right_id): len(a & b) / len(a | b)
        for (left_id, a), (right_id, b) in combinations(enumerate(shingle_sets), 2)
        if 100 * len(a & b) >= similarity.percent * len(a | b) > 0
    }


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(2)
    original = prose(rng, 120)
    passage = prose(rng, 60)
    edit_chain = [prose(rng, 90)]
    for _ in range(30):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 1))
    variants = [apply_random_edits(rng, original, rng.randrange(7)) for _ in range(160)]
    overlapping_texts = [
        f"{prose(rng, rng.randrange(30))} {passage}" for _ in range(60)
    ]
    short_texts = [prose(rng, rng.randrange(12), vocabulary=4) for _ in range(120)]
    all_texts = [
        *variants,
        *edit_chain,
        *overlapping_texts,
        *short_texts,
        *[original] * 20,
    ]
    rng.shuffle(all_texts)
    return all_texts


@pytest.mark.parametrize(("width", "percent"), [(4, 85), (2, 50)])
def test_clusters_match_reference_connected_components(
    spark, monkeypatch, texts, width, percent
):
    monkeypatch.setattr(buckets, "SLICE_ROWS", 16)
    similarity = ShingleSimilarity(width, percent, counter_bits=12)
    component_ids = reference_connected_components(
        range(len(texts)), find_similar_pairs_brute_force(texts, similarity)
    )
    assert values(cluster_similar_documents(documents(spark, texts), similarity)) == [
        (doc_id, len(shingles(text, width)), component_ids[doc_id])
        for doc_id, text in enumerate(texts)
    ]


def test_pairs_match_brute_force_over_distinct_texts(spark, texts):
    first_ids = set(map(texts.index, texts))
    pairs = find_similar_pairs_brute_force(texts, SMALL_COUNTER_SIMILARITY)
    expected = [
        (*pair, jaccard) for pair, jaccard in pairs.items() if {*pair} <= first_ids
    ]
    assert (
        values(find_similar_pairs(documents(spark, texts), SMALL_COUNTER_SIMILARITY))
        == expected
    )


def test_prefix_extends_only_over_rare_shingles():
    shingle_hashes = np.arange(100, dtype=np.uint64)
    for num_rare, expected_matches in (100, 8), (23, 3), (21, 1):
        frequency = np.where(shingle_hashes < num_rare, 0, 10_000)
        prefix, min_matches = choose_prefix(
            shingle_hashes, frequency, SMALL_COUNTER_SIMILARITY
        )
        assert (prefix.tolist(), min_matches) == (
            list(range(20 + expected_matches)),
            expected_matches,
        )


@pytest.fixture
def odd_documents(spark):
    rng = random.Random(6)
    prefix, suffix, other_suffix = (prose(rng, 40_000) for _ in range(3))
    rows = [
        (None, "Few words"),
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "few\tWORDS"),
        (5, "twice over"),
        (5, "twice over"),
        (6, "a b c d e f g h"),
        (7, "a b c d e f g h i"),
        (8, f"{prefix} {suffix}"),
        (9, f"{prefix} {other_suffix}"),
        (10, apply_random_edits(rng, f"{prefix} {suffix}", 300)),
        (11, ""),
    ]
    return with_conflicting_columns(documents(spark, rows))


def test_clusters_edge_case_rows_as_documented(odd_documents):
    actual = values(cluster_similar_documents(odd_documents, SMALL_COUNTER_SIMILARITY))
    assert [size for _, size, _ in actual[:9]] == [1, 0, 0, 0, 1, 1, 1, 4, 5]
    assert [component for *_, component in actual] == [
        4,
        1,
        2,
        3,
        4,
        5,
        5,
        6,
        6,
        8,
        9,
        8,
        11,
    ]


def test_keeps_one_row_per_cluster_and_preserves_schema(odd_documents):
    deduped_df = drop_near_duplicates(odd_documents, SMALL_COUNTER_SIMILARITY)
    assert deduped_df.dtypes == odd_documents.dtypes
    assert values(deduped_df, "doc_id") == [1, 2, 3, 4, 5, 6, 8, 9, 11]


def test_partially_overlapping_texts_are_not_shuffled_per_pair(spark):
    # A single counter mimics a huge corpus, where hash collisions make rare shingles look common.
    rng = random.Random(8)
    passage = prose(rng, 200, vocabulary=10**7)
    overlapping_texts = [
        f"{passage} {prose(rng, 200, vocabulary=10**7)}" for _ in range(120)
    ]
    input_df = documents(spark, overlapping_texts)
    similarity = ShingleSimilarity(counter_bits=0)
    clusters_df, shuffle_bytes = measure_max_shuffle_bytes(
        spark, lambda: cluster_similar_documents(input_df, similarity)
    )
    assert values(clusters_df, "component_id") == list(range(120))
    assert shuffle_bytes < 200 * len(list(combinations(overlapping_texts, 2)))


def test_multi_pass_join_finds_all_pairs(spark, monkeypatch):
    monkeypatch.setattr("ordertide.llm.jaccard_join._WAVE_SHINGLES", 1)
    words = prose(random.Random(9), 130, vocabulary=10**7).split()
    prefixes = [" ".join(words[:size]) for size in range(70, 130, 7)]
    expected = [
        (*pair, jaccard)
        for pair, jaccard in find_similar_pairs_brute_force(
            prefixes, SMALL_COUNTER_SIMILARITY
        ).items()
    ]
    assert (
        values(find_similar_pairs(documents(spark, prefixes), SMALL_COUNTER_SIMILARITY))
        == expected
    )
