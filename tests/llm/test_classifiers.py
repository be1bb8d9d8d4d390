"""Tests for the quality and toxicity classifiers. All spam and insults are synthetic."""

import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest

from ordertide.llm import kneser_ney
from ordertide.llm.kneser_ney import OPEN_VOCABULARY
from ordertide.llm.labelled import sample_examples
from ordertide.llm.network import fit_network
from ordertide.llm.quality import QualityModel, fit_quality_model, compute_word_vectors
from ordertide.llm.texts import hash_words
from ordertide.llm.toxicity import fit_toxicity_model
from tests.llm.corpora import documents, labels, prose, with_conflicting_columns
from tests.rows import values


def junk(draw, words):
    exclamations = " ".join(f"{word}!!" for word in prose(draw, words).split())
    return draw.choice([exclamations, f"{prose(draw, 2)} " * (words // 2)])


def insulting(draw, words, endings=("ish", "ox", "ard")):
    tokens = prose(draw, words).split()
    for i in range(0, words, 30):
        tokens[i] = "zwurg" + draw.choice(endings)
    return " ".join(tokens)


def compute_scores(spark, model, rows):
    df = with_conflicting_columns(documents(spark, rows))
    if isinstance(model, QualityModel):
        return [score for _, score in values(model.with_scores(df), "doc_id", "score")]
    return [
        score
        for _, score in values(df.select("doc_id", model.score("text").alias("p")))
    ]


@pytest.mark.parametrize(
    ("fit", "negative", "positive"),
    [(fit_quality_model, junk, prose), (fit_toxicity_model, prose, insulting)],
    ids=["quality", "toxicity"],
)
def test_classifies_unseen_and_edge_case_texts(spark, fit, negative, positive):
    rng = random.Random(1)
    texts = [
        (negative, positive)[i % 2](rng, rng.randrange(40, 400)) for i in range(400)
    ]
    edge_cases = [(None, "no id"), (300, None), (301, ""), (0, texts[0])]
    label_rows = [(i, i % 2) for i in range(302)] + [
        (None, 1),
        (2, None),
        (3, 1),
        (999, 0),
    ]
    train_df = with_conflicting_columns(documents(spark, [*texts[:300], *edge_cases]))
    model = fit(train_df, labels(spark, label_rows))

    assert [round(score) for score in compute_scores(spark, model, texts[300:])] == [
        0,
        1,
    ] * 50
    long_texts = [negative(rng, 100_000), positive(rng, 100_000)]
    scores = compute_scores(
        spark, model, [None, "", *long_texts, (9, texts[1]), (9, texts[1])]
    )
    assert (
        scores[:2] == [0, 0] and scores[2] < 0.5 < scores[3] and scores[4] == scores[5]
    )


def test_models_return_scores_without_training_examples(spark):
    docs_df = documents(spark, ["some words"])
    empty_labels_df = labels(spark, [])
    assert compute_scores(
        spark, fit_quality_model(docs_df, empty_labels_df), ["a b"]
    ) == [0.5]
    assert (
        compute_scores(spark, fit_toxicity_model(docs_df, empty_labels_df), ["a b"])[0]
        < 0.5
    )
    assert (
        compute_scores(
            spark, fit_toxicity_model(docs_df, labels(spark, [(0, 0)])), ["a b"]
        )[0]
        < 0.5
    )


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    docs_df = documents(spark, ["text"] * 500)
    labels_df = labels(spark, [(i, 1) for i in range(500)])
    sampled_ids = values(sample_examples(docs_df, labels_df, 50), "doc_id")
    assert len(sampled_ids) == 50
    assert (
        values(
            sample_examples(docs_df, labels_df.union(labels_df).repartition(3), 50),
            "doc_id",
        )
        == sampled_ids
    )


def test_words_with_same_context_get_same_vector(spark):
    texts = ["the cat sat", "the dog sat", "a tax rose", "sat cow the"]
    rows = compute_word_vectors(documents(spark, texts)).collect()
    vectors = {row.key: np.frombuffer(row.value, np.float32) for row in rows}
    cat, dog, tax, cow = map(
        vectors.get, hash_words([b"cat dog tax cow"])[0].view(np.int64)
    )
    assert cat @ dog == pytest.approx(1) and max(cat @ tax, cat @ cow) < 0.6


def test_temperature_scaling_calibrates_probabilities_on_noisy_labels():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(11_000, 30))
    targets = (rng.random(11_000) < np.where(features[:, 0] > 0, 0.8, 0.2)).astype(int)
    network = fit_network(features[:1000], targets[:1000], hidden=32, seed=0)
    probs = network.probabilities(features[1000:])
    assert network.temperature > 1
    assert probs[probs > 0.5].mean() == pytest.approx(
        targets[1000:][probs > 0.5].mean(), abs=0.06
    )


def get_model_levels(model):
    return [kneser_ney.NgramLevel(**level) for level in model.levels.value]


def test_pruned_model_probabilities_sum_to_one_for_both_classes(spark):
    rng = random.Random(2)
    texts = [(prose, insulting)[i % 2](rng, 60) for i in range(80)]
    labels_df = labels(spark, [(i, i % 2) for i in range(80)])
    levels = get_model_levels(
        fit_toxicity_model(documents(spark, texts), labels_df, 80, (1, 1), 600)
    )
    assert 100 < sum(len(level.grams) for level in levels) <= 600

    vocabulary = [*{word for text in texts for word in text.split()}, "unseen"]
    weights = np.append(
        np.ones(len(vocabulary) - 1), OPEN_VOCABULARY - len(vocabulary) + 1
    )
    for context in "lo", "zwurgish", "unseen":
        bigrams = kneser_ney.bigrams(
            [f"{context} {word}".encode() for word in vocabulary]
        )
        probs = np.exp(kneser_ney.log_probabilities(levels, np.array(bigrams)[:, 1]))
        assert weights @ probs == pytest.approx([1, 1])


def test_identical_classes_match_reference_kneser_ney(spark):
    texts = [prose(random.Random(seed), 60) for seed in range(6)] * 2
    labels_df = labels(spark, [(i, i // 6) for i in range(12)])
    levels = get_model_levels(
        fit_toxicity_model(documents(spark, texts), labels_df, min_counts=(1, 1))
    )

    def get_bigrams(text):
        return list(pairwise(["", *text.split()]))

    counts = {2: Counter(ngram for text in texts for ngram in set(get_bigrams(text)))}
    counts[1] = Counter(ngram[1:] for ngram in counts[2])

    def compute_prob(ngram):
        if not ngram:
            return 1 / OPEN_VOCABULARY
        context_counts = [
            count
            for other, count in counts[len(ngram)].items()
            if other[:-1] == ngram[:-1]
        ]
        discounted = max(counts[len(ngram)][ngram] - 0.75, 0)
        backoff = compute_prob(ngram[1:])
        return (
            (discounted + 0.75 * len(context_counts) * backoff) / sum(context_counts)
            if context_counts
            else backoff
        )

    text = prose(random.Random(50), 40)
    actual = kneser_ney.log_probabilities(
        levels, kneser_ney.bigrams([text.encode()])[0]
    )
    assert actual == pytest.approx(
        np.log([[compute_prob(ngram)] * 2 for ngram in get_bigrams(text)])
    )


def test_duplicated_toxic_text_does_not_make_benign_words_toxic(spark):
    rng = random.Random(3)
    benign = prose(rng, 100, vocabulary=10**6)
    texts = [(prose, insulting)[i % 2](rng, 100) for i in range(100)]
    texts += [f"{benign} zwurgish zwurgox {i}" for i in range(100)]
    labels_df = labels(spark, [(i, int(i % 2 or i >= 100)) for i in range(200)])
    model = fit_toxicity_model(documents(spark, texts), labels_df)
    assert [
        round(score) for score in compute_scores(spark, model, [benign, texts[1]])
    ] == [0, 1]
