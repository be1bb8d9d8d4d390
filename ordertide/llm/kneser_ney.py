"""A pair of interpolated Kneser-Ney word models, one per class, with shared backoff counts.

Each n-gram is encoded as one integer by bit-packing its word hashes, with the first word in the
lowest bits. Shifting right by one word gives the lower-order n-gram used for backoff.
"""

import string
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pandas as pd

from ordertide.llm.texts import hash_words

WORD_BITS = 31
# Below unigrams, both models back off to a uniform distribution over this many words.
OPEN_VOCABULARY = 10**7
DISCOUNT = 0.75

# Prior on the number of stored n-grams whose frequency depends on the class.
_EXPECTED_COUNT_PRIOR = 20
_PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)


def bigrams(texts: list[bytes]) -> list[np.ndarray]:
    """Return the bigram ending at each word of each text. Punctuation also delimits words."""
    word_hashes = hash_words([text.translate(_PUNCTUATION_TO_SPACE) for text in texts])
    truncated = ((hashes >> 64 - WORD_BITS).view(np.int64) for hashes in word_hashes)
    return [hashes << WORD_BITS | np.append(0, hashes)[:-1] for hashes in truncated]


def get_contexts(ngrams: np.ndarray, order: int) -> np.ndarray:
    """Return the context of each n-gram: all words except the last."""
    return ngrams % (1 << WORD_BITS * (order - 1))


@dataclass(frozen=True)
class NgramLevel:
    """Log-probability and log-backoff tables for one n-gram order, with one column per class.

    Each table ends with a sentinel row of zeros, selected by the index -1 of a missing entry.
    """

    grams: pd.Index
    log_probabilities: np.ndarray
    contexts: pd.Index
    log_backoffs: np.ndarray


def log_probabilities(levels: list[NgramLevel], ngrams: np.ndarray) -> np.ndarray:
    """Return the last word's log probability per class, for n-grams of order ``len(levels)``."""
    if not levels:
        return np.full((len(ngrams), 2), -np.log(OPEN_VOCABULARY))
    *lower_levels, level = levels
    ngram_idx = level.grams.get_indexer(ngrams)
    result = level.log_probabilities[ngram_idx]
    missing_ngrams = ngrams[ngram_idx < 0]
    context_idx = level.contexts.get_indexer(get_contexts(missing_ngrams, len(levels)))
    lower_log_probs = log_probabilities(lower_levels, missing_ngrams >> WORD_BITS)
    result[ngram_idx < 0] = level.log_backoffs[context_idx] + lower_log_probs
    return result


def estimate_models(counts: Mapping[str, np.ndarray]) -> list[NgramLevel]:
    """Estimate both models from the counts of the n-grams retained after pruning.

    ``weight`` is an n-gram's Kneser-Ney count over both classes: the raw ``count`` for a bigram, or
    the continuation count for a unigram. ``context_weight`` sums it over the whole context, so the
    mass of pruned n-grams goes to the backoff of both classes equally. ``marked`` is the part of
    ``count`` that belongs to the second (positive) class.
    """
    discounted = counts["weight"] - DISCOUNT
    lifts = _compute_class_lifts(counts)
    levels: list[NgramLevel] = []
    for order in 1, 2:
        mask = counts["order"] == order
        ngrams = counts["gram"][mask]
        weights = discounted[mask, None] * lifts[mask]
        contexts, first_idx, context_idx = np.unique(
            get_contexts(ngrams, order), True, True
        )

        backoff_mass = counts["context_weight"][mask][first_idx] - np.bincount(
            context_idx, discounted[mask]
        )
        totals = backoff_mass[:, None] * np.ones(2)
        np.add.at(totals, context_idx, weights)
        discounted_probs, backoffs = (
            weights / totals[context_idx],
            backoff_mass[:, None] / totals,
        )

        interpolated = discounted_probs + backoffs[context_idx] * np.exp(
            log_probabilities(levels, ngrams >> WORD_BITS)
        )
        interpolated, backoffs = (
            np.log(np.vstack([table, [1, 1]])) for table in (interpolated, backoffs)
        )
        levels.append(
            NgramLevel(pd.Index(ngrams), interpolated, pd.Index(contexts), backoffs)
        )
    return levels


def _compute_class_lifts(counts: Mapping[str, np.ndarray]) -> np.ndarray:
    """Return the per-class multiplier (lift) for each n-gram's shared count.

    The lift is the class rate divided by the overall rate, shrunk towards 1 unless the counts show
    that the n-gram is typical of the positive class. Rare n-grams therefore keep the shared count.
    So do n-grams absent from positive texts, which may contain anything that other texts do.
    """
    count = counts["count"]
    positive_count = counts["marked"]
    is_unigram = counts["order"] == 1
    base_rate = (positive_count[is_unigram].sum() + 0.5) / (count[is_unigram].sum() + 1)
    positive_rate = np.maximum(positive_count / count, base_rate)
    observed_rates = np.column_stack([1 - positive_rate, positive_rate])
    raw_lifts = observed_rates / [1 - base_rate, base_rate]
    log_likelihood_ratio = count * (
        observed_rates * np.log(np.maximum(raw_lifts, 1e-12))
    ).sum(axis=1)
    null_odds = np.exp(
        np.log1p(len(count) / _EXPECTED_COUNT_PRIOR) - log_likelihood_ratio
    )
    # A shared pseudocount of 0.5 keeps every n-gram's probability nonzero in both classes.
    confidence = np.maximum(1 - null_odds, 0) * count / (count + 0.5)
    return 1 + confidence[:, None] * (raw_lifts - 1)
