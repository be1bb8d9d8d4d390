"""A toxicity classifier that compares a text's likelihood under two Kneser-Ney language models.

Case and punctuation are ignored, so uppercase or punctuated variants of a word still match.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordertide.llm import kneser_ney
from ordertide.llm.frames import select_most_frequent, document_key, stored_steps
from ordertide.llm.jaccard_join import ShingleSimilarity, cluster_similar_documents
from ordertide.llm.labelled import collect_examples, sample_examples, fit_logistic
from ordertide.llm.texts import distinct, iter_lowercase_chunks
from ordertide.sources.scratch import Materializer

# Margins are calibrated on an asinh scale: linear up to about this value and logarithmic beyond.
_MARGIN_UNIT = 0.03
_NEAR_DUPLICATE_SIMILARITY = ShingleSimilarity(width=3, percent=80)


@dataclass(frozen=True)
class ToxicityModel:
    """Two language models and the logistic calibration that maps their margin to a probability."""

    levels: Broadcast
    slope: float = 1.0
    intercept: float = 0.0

    def margin(self, text: Column | str) -> Column:
        """Return the full text's toxic minus non-toxic log-likelihood per word; null if no words."""
        broadcast_levels = self.levels

        @F.arrow_udf("double")
        def compute_margins(column: pa.Array) -> pa.Array:
            levels = [
                kneser_ney.NgramLevel(**level) for level in broadcast_levels.value
            ]
            margins = []
            for texts in iter_lowercase_chunks(column):
                bigrams_by_text = kneser_ney.bigrams(texts)
                log_ratios = np.diff(
                    kneser_ney.log_probabilities(
                        levels, np.concatenate(bigrams_by_text)
                    )
                )
                ratios_by_text = np.split(
                    log_ratios,
                    np.cumsum([len(bigrams) for bigrams in bigrams_by_text])[:-1],
                )
                margins += [
                    ratios.mean() if len(ratios) else None for ratios in ratios_by_text
                ]
            return pa.array(margins, pa.float64())

        return compute_margins(F.lower(text))

    def score(self, text: Column | str) -> Column:
        """Return the probability that the full text is toxic, or 0 if it is null or has no words."""
        logit = self.slope * F.asinh(self.margin(text) / _MARGIN_UNIT) + self.intercept
        return F.coalesce(1 / (1 + F.exp(-logit)), F.lit(0.0))


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    min_counts: tuple[int, int] = (2, 10),
    max_ngrams: int = 1_000_000,
) -> ToxicityModel:
    """Fit both language models on the full texts of at most ``max_examples`` labelled documents.

    ``labels`` has ``doc_id`` and ``label`` (see :func:`ordertide.llm.labelled.sample_examples`).
    The models keep up to ``max_ngrams`` of the most frequent unigrams and bigrams that reach
    ``min_counts``; the rest contribute to the backoff. A bigram counts once per text. Duplicate
    rows, duplicate texts and near duplicates (80% Jaccard similarity on three-word shingles) count
    as one text per label. Texts with no words are skipped, and other columns are ignored. With no
    training examples, no text is classified as toxic.
    """
    spark = documents.sparkSession
    with stored_steps(spark) as store:
        examples = store(
            _deduplicate_examples(
                sample_examples(documents, labels, max_examples), store
            )
        )
        counts = _compute_ngram_weights(
            store(_count_bigrams(examples)), min_counts, store
        )
        ngrams = (
            select_most_frequent(counts, "count", max_ngrams).toArrow().sort_by("gram")
        )
        levels = kneser_ney.estimate_models(
            {name: ngrams[name].to_numpy() for name in ngrams.column_names}
        )
        model = ToxicityModel(
            spark.sparkContext.broadcast([vars(level) for level in levels])
        )
        train_data = collect_examples(examples, model.margin("text"))

    scaled_margins = np.arcsinh(train_data["value"].to_numpy() / _MARGIN_UNIT)
    features = np.column_stack([scaled_margins, np.ones_like(scaled_margins)])
    slope, intercept = fit_logistic(
        features, train_data["label"].to_numpy(), prior=np.array([1, -2])
    )
    return ToxicityModel(model.levels, float(slope), float(intercept))


def _deduplicate_examples(examples: DataFrame, store: Materializer) -> DataFrame:
    """Keep one example per label and near-duplicate cluster.

    Otherwise the words in duplicated texts would appear to be predictive of the label.
    """
    # Different texts may share an id, so identify clusters by a key derived from both id and text.
    keyed = store(examples.withColumn("document", document_key()))
    clusters = cluster_similar_documents(
        keyed.selectExpr("document AS doc_id", "text"), _NEAR_DUPLICATE_SIMILARITY
    )
    members = keyed.join(
        clusters.withColumnRenamed("doc_id", "document").distinct(), "document"
    )
    representative = F.min(F.struct("doc_id", "text")).alias("first")
    return (
        members.groupBy("component_id", "label")
        .agg(representative)
        .select("first.*", "label")
    )


def _count_bigrams(examples: DataFrame) -> DataFrame:
    """Return each ``gram``'s document frequency, overall (``count``) and toxic only (``marked``)."""

    def extract_bigram_sets(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bigrams_by_text = chain.from_iterable(
                map(kneser_ney.bigrams, iter_lowercase_chunks(batch["text"]))
            )
            bigram_sets = pa.array(map(distinct, bigrams_by_text), pa.list_(pa.int64()))
            yield pa.record_batch([batch["label"], bigram_sets], ["label", "grams"])

    return (
        examples.select(F.lower("text").alias("text"), "label")
        .mapInArrow(extract_bigram_sets, "label int, grams array<long>")
        .select("label", F.explode("grams").alias("gram"))
        .groupBy("gram")
        .agg(F.count("*").alias("count"), F.sum("label").alias("marked"))
    )


def _compute_ngram_weights(
    bigrams: DataFrame, min_counts: tuple[int, int], store: Materializer
) -> DataFrame:
    """Materialize the n-grams that reach ``min_counts``.

    The result includes the weights required by :func:`kneser_ney.estimate_models`.
    """
    context = (F.col("gram") % (1 << kneser_ney.WORD_BITS)).alias("context")
    context_weights = bigrams.groupBy(context).agg(
        F.sum("count").alias("context_weight")
    )
    frequent_bigrams = (
        bigrams.filter(F.col("count") >= min_counts[1])
        .select("*", context, F.col("count").alias("weight"), F.lit(2).alias("order"))
        .join(context_weights, "context")
        .drop("context")
    )
    unigrams = bigrams.groupBy(
        F.shiftright("gram", kneser_ney.WORD_BITS).alias("gram")
    ).agg(
        F.sum("count").alias("count"),
        F.sum("marked").alias("marked"),
        F.count("*").alias("weight"),
        F.lit(1).alias("order"),
        F.lit(bigrams.count()).alias("context_weight"),
    )
    return store(
        frequent_bigrams.unionByName(unigrams.filter(F.col("count") >= min_counts[0]))
    )
