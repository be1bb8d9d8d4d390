"""Test context mixing against a bitwise reference coder, and unigram scores against word counts."""

import math
import pickle
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ordertide.llm import context_mixing as mixing
from ordertide.llm.entries import Entries, HashedEntries, broadcast_entries
from ordertide.llm.queries import language_model_scores
from ordertide.llm.texts import BEFORE_TEXT, END_OF_TEXT
from ordertide.llm.unigram import with_unigram_scores
from tests.llm.corpora import documents, prose, with_conflicting_columns, words_of
from tests.llm.traffic import measure_total_shuffle_rows, measure_max_shuffle_rows
from tests.rows import values

TRAINING_TEXTS = [prose(random.Random(seed), 150) for seed in range(80)] + [
    "Ünï, 42!",
    "",
    None,
]


@pytest.fixture(scope="module")
def model(spark):
    return mixing.fit_context_mixing(
        with_conflicting_columns(documents(spark, TRAINING_TEXTS))
    )


def compute_scores(spark, model, texts, score_col):
    scored_df = model.with_scores(with_conflicting_columns(documents(spark, texts)))
    return [score for _, score in values(scored_df, "doc_id", score_col)]


def build_log_odds_lookup(spark, model, texts):
    ngrams = np.unique(np.concatenate(mixing.extract_grams(texts)))
    keys_df = spark.createDataFrame([(ngram,) for ngram in ngrams.tolist()], "key long")
    entries = broadcast_entries(model.counts.log_odds(keys_df), np.int8, 32).value
    return lambda keys: entries.values[entries.find(keys)]


def get_bit_contexts(text):
    """Yield each bit's byte index, mixer gate, per-predictor context keys and value."""
    data = BEFORE_TEXT * 8 + (text or "").encode().lower() + END_OF_TEXT
    for byte_index, byte in enumerate(data[8:]):
        bits, history = f"{byte:08b}", data[byte_index : byte_index + 8]
        for bit_index, bit in enumerate(bits):
            contexts = [
                (history[-order:], bits[:bit_index]) for order in mixing.CONTEXT_ORDERS
            ]
            yield byte_index, (
                mixing.GATE_OF_BYTE[history[-1]],
                bit_index,
            ), contexts, int(bit)


def reference_bit_counts(texts):
    return Counter(
        (context, bit)
        for text in texts
        for *_, contexts, bit in get_bit_contexts(text)
        for context in contexts
    )


def reference_code_length(text, counts):
    weights = {knot: 1.0 for knot in range(mixing.MAP_KNOTS)}
    grad_sq_sums = defaultdict(lambda: mixing.RATE_DAMPING)
    grads = defaultdict(float)
    total_bits = 0.0
    for byte_index, gate, contexts, bit in get_bit_contexts(text):
        log_odds = np.log(
            [(counts[c, bit] + 0.4) / (counts[c, 1 - bit] + 0.4) for c in contexts]
        )
        inputs = (
            np.clip(np.rint(log_odds / mixing.LOG_ODDS_STEP), -127, 127)
            * mixing.LOG_ODDS_STEP
        )
        logit = weights.setdefault(gate, np.array(mixing.INITIAL_WEIGHTS)) @ inputs
        logit = np.clip(logit, 1 - mixing.MAP_KNOTS, mixing.MAP_KNOTS - 1)
        knot = int(abs(logit))
        prob = 1 / (1 + math.exp(-weights[knot] * logit))
        total_bits -= math.log2(prob)
        grads[knot] += (1 - prob) * logit
        grads[gate] += (1 - prob) * weights[knot] * inputs
        if (byte_index + 1) % mixing.BLOCK_BYTES == 0 and gate[1] == 7:
            for key, grad in grads.items():
                grad_sq_sums[key] += grad**2
                learning_rate = (
                    mixing.MAP_RATE if isinstance(key, int) else mixing.MIXER_RATE
                )
                weights[key] += learning_rate * grad / np.sqrt(grad_sq_sums[key])
            grads.clear()
    return total_bits


def test_code_lengths_match_reference_coder(spark, model):
    counts = reference_bit_counts(TRAINING_TEXTS)
    texts = [
        None,
        "",
        "Ünï",
        "x" * 127,
        prose(random.Random(-1), 200).upper(),
        "?!, é" * 150,
    ]
    expected = [reference_code_length(text, counts) for text in texts]
    assert compute_scores(spark, model, texts, "bits") == pytest.approx(
        expected, rel=1e-3
    )


@pytest.mark.parametrize("max_broadcast_grams", [0, 500])
def test_scores_are_independent_of_broadcast_limit(
    spark, model, max_broadcast_grams, monkeypatch
):
    monkeypatch.setattr("ordertide.llm.entries._WAVE_ENTRIES", 1000)
    join_model = mixing.fit_context_mixing(
        documents(spark, TRAINING_TEXTS), max_broadcast_grams
    )
    assert len(join_model.common.value.values) <= max_broadcast_grams
    texts = [
        None,
        "",
        *TRAINING_TEXTS[:3],
        prose(random.Random(-1), 200),
        (9, "twice"),
        (9, "twice"),
    ]
    assert compute_scores(spark, join_model, texts, "bits") == compute_scores(
        spark, model, texts, "bits"
    )


def test_score_is_unaffected_by_millions_of_unrelated_contexts(spark, tmp_path):
    # Synthetic noise that shares no bytes with the prose.
    rng = random.Random(7)
    noise = [
        "".join(rng.choices("0123456789!#$%&()*+,-./:;<=>?@", k=50_000))
        for _ in range(30)
    ]
    rows = [(None, text) for text in TRAINING_TEXTS[:20] + noise] + [
        (0, TRAINING_TEXTS[20])
    ]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    scored_df = language_model_scores(spark, str(tmp_path))
    assert scored_df.count() == len(rows)

    actual = scored_df.filter("doc_id = 0").first()
    counts = reference_bit_counts(
        TRAINING_TEXTS[: 21 - actual.held_out] + [text[:1] for text in noise]
    )
    assert actual.bits == pytest.approx(
        reference_code_length(TRAINING_TEXTS[20], counts), rel=1e-3
    )


def test_rare_ngrams_are_not_shuffled_as_individual_rows(spark):
    # Synthetic noise in which almost every n-gram is unique.
    rng = random.Random(8)
    texts = [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=2000)) for _ in range(50)
    ]
    join_model = mixing.fit_context_mixing(
        documents(spark, texts[:1]), max_broadcast_grams=0
    )
    actual, shuffle_rows = measure_max_shuffle_rows(
        spark, lambda: compute_scores(spark, join_model, texts, "bits")
    )
    counts = reference_bit_counts(texts[:1])
    expected = [reference_code_length(text, counts) for text in texts[:2]]
    assert len(actual) == len(texts) and actual[:2] == pytest.approx(expected, rel=1e-3)
    assert shuffle_rows < sum(map(len, texts)) / 10


def test_scores_are_independent_of_batching_and_sharding(spark, model, monkeypatch):
    texts = [
        *TRAINING_TEXTS,
        prose(random.Random(-1), 2000),
        (None, "twice"),
        (None, "twice"),
    ]
    expected = compute_scores(spark, model, texts, "bits")
    monkeypatch.setattr("ordertide.llm.bundles._BUNDLE_BYTES", 200)
    join_model = mixing.fit_context_mixing(
        documents(spark, TRAINING_TEXTS), max_broadcast_grams=500
    )
    assert compute_scores(spark, join_model, texts, "bits") == expected


def test_counts_are_shuffled_once_across_all_passes(spark, model, monkeypatch):
    expected = compute_scores(spark, model, TRAINING_TEXTS[:9], "bits")
    monkeypatch.setattr("ordertide.llm.bundles._BUNDLE_BYTES", 200)
    actual, shuffle_rows = measure_total_shuffle_rows(
        spark, lambda: compute_scores(spark, model, TRAINING_TEXTS[:9], "bits")
    )
    assert actual == expected
    assert shuffle_rows < 1.5 * model.counts.size


def test_word_count_does_not_shuffle_one_row_per_word(spark):
    input_df = documents(spark, [" ".join(f"w{i}" for i in range(20_000))])
    scored_df, shuffle_rows = measure_max_shuffle_rows(
        spark, lambda: with_unigram_scores(input_df, F.lit(True))
    )
    assert values(scored_df, "n_known", "train_tokens") == [(20_001, 20_001)]
    assert shuffle_rows < 200


@pytest.mark.parametrize("size", [0, 1, 5000])
def test_hashed_entries_match_entries_for_present_and_missing_keys(size):
    keys = np.append(np.random.default_rng(0).integers(-(2**63), 2**63, 10_000), 0)
    stored = keys[:size], np.zeros((size, 1))
    assert (
        HashedEntries(*stored).find(keys).tolist()
        == Entries(*stored).find(keys).tolist()
    )


def test_hashed_entries_own_their_buffers_after_unpickling():
    original = HashedEntries(np.arange(50), np.arange(100).reshape(50, 2))
    entries = pickle.loads(pickle.dumps(original, pickle.HIGHEST_PROTOCOL))
    assert entries.values[entries.find(np.array([7, 0]))].tolist() == [[14, 15], [0, 1]]
    assert all(
        array.flags.owndata for array in (entries.owners, entries.keys, entries.values)
    )


def test_rare_ngram_check_looks_up_each_distinct_ngram_once(monkeypatch):
    known_ngrams, query_ngrams = map(
        np.unique, mixing.extract_grams([b"again and ", b"again and " * 500 + b"anew"])
    )
    common = HashedEntries(known_ngrams, np.zeros((len(known_ngrams), 32), "i1"))
    lookup_sizes = []
    original_find = common.find
    monkeypatch.setattr(
        common,
        "find",
        lambda keys: lookup_sizes.append(len(keys)) or original_find(keys),
    )
    rare_ngrams = mixing._find_rare_grams(
        common, pa.array(["Again and " * 500 + "anew"] * 3)
    )
    assert rare_ngrams.tolist() == np.setdiff1d(query_ngrams, known_ngrams).tolist()
    assert sum(lookup_sizes) == len(query_ngrams)


def test_text_sizes_are_computed_once_for_all_models(spark, tmp_path, monkeypatch):
    octet_length, calls = F.octet_length, []
    monkeypatch.setattr(
        F, "octet_length", lambda text: calls.append(text) or octet_length(text)
    )
    documents(spark, TRAINING_TEXTS).write.parquet(str(tmp_path / "documents.parquet"))
    assert language_model_scores(spark, str(tmp_path)).count() == len(TRAINING_TEXTS)
    assert len(calls) == 1


def test_target_bits_do_not_leak_into_predictions(spark, model):
    prefix = prose(random.Random(5), 60).encode()
    continuations = [prefix + bytes([byte]) for byte in range(256)]
    short_texts = [bytes([byte]) for byte in range(255)] + [b""]
    log_odds = build_log_odds_lookup(spark, model, continuations + short_texts)
    bits = mixing.compute_code_lengths(log_odds, continuations)
    assert bits.min() > 2 * len(prefix.split())
    assert (2.0 ** -mixing.compute_code_lengths(log_odds, short_texts)).sum() <= 1


def test_unseen_prose_compresses_better_than_shuffled_characters(spark, model):
    text = prose(random.Random(1000), 300)
    shuffled = "".join(random.Random(0).sample(text, len(text)))
    prose_bpb, shuffled_bpb = compute_scores(
        spark, model, [text, shuffled], "bits_per_byte"
    )
    assert prose_bpb < 2 and shuffled_bpb > 2 * prose_bpb


def test_mixer_adapts_online_to_long_out_of_distribution_text(spark, model):
    letters = "".join(random.Random(0).choices("abdefgiklmnorstuv ", k=200_000))
    prefix_bpb, overall_bpb = compute_scores(
        spark, model, [letters[:128], letters], "bits_per_byte"
    )
    assert overall_bpb < 0.9 * prefix_bpb


def test_score_is_independent_of_other_rows_in_batch(spark, model):
    texts = sorted(
        (text.encode() for text in TRAINING_TEXTS[:9]), key=len, reverse=True
    )
    log_odds = build_log_odds_lookup(spark, model, texts)
    unbatched_scores = [
        mixing.compute_code_lengths(log_odds, [text])[0] for text in texts
    ]
    assert mixing.compute_code_lengths(log_odds, texts).tolist() == unbatched_scores


def test_mixer_computes_at_most_one_logarithm_per_byte(monkeypatch):
    log, call_sizes = np.log, []
    monkeypatch.setattr(
        np, "log", lambda factors: call_sizes.append(factors.size) or log(factors)
    )
    size = 10 * mixing.BLOCK_BYTES
    bits = mixing.compute_code_lengths(
        lambda keys: np.zeros((len(keys), 32), "i1"), [b"x" * (size - 1)]
    )
    assert bits == pytest.approx([8 * size])
    assert sum(call_sizes) <= size


def test_code_length_is_correct_when_every_bit_is_mispredicted():
    text = b"x" * (mixing.BLOCK_BYTES - 1)
    bits = mixing.compute_code_lengths(
        lambda keys: np.full((len(keys), 32), -127, "i1"), [text]
    )
    loss_per_bit = math.log2(
        1 + math.exp(127 * mixing.LOG_ODDS_STEP * sum(mixing.INITIAL_WEIGHTS))
    )
    assert bits == pytest.approx([8 * mixing.BLOCK_BYTES * loss_per_bit])


def test_untrained_model_uses_eight_bits_per_byte(spark):
    untrained = mixing.fit_context_mixing(documents(spark, []))
    assert compute_scores(spark, untrained, ["abc"], "bits") == pytest.approx(
        [32], abs=1e-3
    )


@pytest.mark.parametrize("max_broadcast_words", [0, 40, 10**6])
def test_unigram_scores_match_reference_counts(spark, max_broadcast_words):
    texts = [*TRAINING_TEXTS, "É é A a\x0b\xa0", prose(random.Random(1), 200_000)]
    rows = [*enumerate(texts), (None, "no id"), (3, "twice"), (3, "twice")]
    tokenized = [(doc_id, [*words_of(text), "end"]) for doc_id, text in rows]
    counts = Counter(
        token for doc_id, tokens in tokenized if (doc_id or 0) % 2 for token in tokens
    )
    smoothed_total = counts.total() + len(counts) + 1

    input_df = with_conflicting_columns(documents(spark, rows))
    scored_df = with_unigram_scores(
        input_df, F.col("doc_id") % 2 == 1, max_broadcast_words
    )
    actual = values(
        scored_df, "doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "part"
    )
    assert actual == [
        (
            doc_id,
            len(tokens),
            sum(token in counts for token in tokens),
            counts.total(),
            pytest.approx(
                sum(
                    math.log10((counts[token] + 1) / smoothed_total) for token in tokens
                )
            ),
            "mine",
        )
        for doc_id, tokens in sorted(
            tokenized, key=lambda row: (row[0] is not None, row[0], len(row[1]))
        )
    ]
