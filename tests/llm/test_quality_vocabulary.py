"""Tests for the quality model's per-word vectors. All words and junk text are synthetic."""

import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from ordertide.llm import quality
from ordertide.llm.quality import (
    DIMENSIONS,
    fit_quality_model,
    pool,
    compute_word_vectors,
)
from ordertide.llm.short_sums import decode_sums, encode_sums
from ordertide.session import default_settings
from tests.llm.corpora import documents, labels, prose
from tests.llm.traffic import measure_max_shuffle_bytes
from tests.rows import values

LARGE_VOCABULARY_TEXT = " ".join(f"w{number}" for number in range(70_000))


def test_vocabulary_grows_with_corpus(spark):
    assert (
        compute_word_vectors(documents(spark, [LARGE_VOCABULARY_TEXT])).count()
        == 70_000
    )


def test_long_text_without_repeats_has_maximum_lexical_diversity():
    features = pool(
        lambda words: np.zeros((len(words), DIMENSIONS)),
        pa.array([LARGE_VOCABULARY_TEXT]),
    )
    assert features[0, DIMENSIONS + 2] == 1


def test_join_matches_broadcast_and_out_of_vocabulary_texts_score_equally(spark):
    rng = random.Random(1)
    texts = [prose(rng, 80) if i % 2 else f"{prose(rng, 2)} " * 40 for i in range(40)]
    train_df = documents(spark, texts)
    labels_df = labels(spark, [(i, i % 2) for i in range(40)])
    eval_df = documents(spark, ["never seen", "nor these", None, *texts])
    join_scores, broadcast_scores = (
        [score for _, score in values(model.with_scores(eval_df), "doc_id", "score")]
        for model in (
            fit_quality_model(train_df, labels_df, max_broadcast_words=n)
            for n in (20, 10**6)
        )
    )
    assert join_scores == pytest.approx(broadcast_scores, rel=1e-12, abs=0)
    assert join_scores[0] == pytest.approx(join_scores[1], rel=1e-12, abs=0)


def test_shuffle_bytes_per_rare_word_are_bounded(spark):
    docs_df = documents(spark, [LARGE_VOCABULARY_TEXT])
    labels_df = labels(spark, [(0, 1)])
    _, shuffle_bytes = measure_max_shuffle_bytes(
        spark, lambda: fit_quality_model(docs_df, labels_df, max_broadcast_words=0)
    )
    assert shuffle_bytes < 40 * 70_000


def test_sum_encoding_round_trips_at_every_magnitude():
    magnitudes = [0, 1, 63, 64, 127, 128, 2**15 - 1, 2**15, 2**31 - 1, 2**31, 2**50]
    diagonals = [
        sign * magnitude * np.eye(DIMENSIONS, dtype=int)
        for magnitude in magnitudes
        for sign in (1, -1)
    ]
    sums = np.vstack(
        [*diagonals, np.random.default_rng(0).integers(-2, 2, (50, DIMENSIONS))]
    )
    assert (decode_sums(encode_sums(sums)) == sums).all()
    assert (decode_sums(encode_sums(sums)[200:]) == sums[200:]).all()


def test_word_vectors_are_summed_across_arrow_batches(spark):
    docs_df = documents(
        spark, [prose(random.Random(seed), 40, vocabulary=30) for seed in range(60)]
    )
    expected = values(compute_word_vectors(docs_df))
    with default_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        assert values(compute_word_vectors(docs_df)) == expected


def test_pooling_batch_size_is_bounded_in_bytes(spark):
    text = "word " * 20_000
    vocabulary = fit_quality_model(
        documents(spark, [text]), labels(spark, [(0, 1)])
    ).vocabulary
    docs_df = documents(spark, [(0, text)] * 150).coalesce(1)
    sizes_df = vocabulary.pooled(
        docs_df, "rows", "long", lambda batch: pa.array([len(batch)] * len(batch))
    )
    batch_sizes = values(sizes_df, "rows")
    assert len(batch_sizes) == 150 and max(batch_sizes) * len(text) < 5_000_000


def test_chunk_sums_does_not_materialize_dense_vectors_for_all_words():
    texts = [
        " ".join(f"w{i}.{word}" for word in range(500)).encode() for i in range(600)
    ]
    tracemalloc.start()
    try:
        word_sums = quality.chunk_sums(texts)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert len(word_sums) == 300_000 and peak_bytes < 4 * DIMENSIONS * len(word_sums)
