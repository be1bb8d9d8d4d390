"""A quality classifier based on random-indexing word vectors (Sahlgren, 2005).

Every word has a sparse random index vector derived from its hash. A word's context vector is the
sum of its neighbours' index vectors across the corpus. Word vectors are pooled per document, and a
small neural network is trained to predict the label from the pooled features.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordertide.llm.entries import (
    Entries,
    broadcast_entries,
    get_distinct_entries,
    pack_rows,
    score_with_entries,
)
from ordertide.llm.frames import select_most_frequent, stored_steps
from ordertide.llm.labelled import collect_examples, sample_examples
from ordertide.llm.network import Network, fit_network
from ordertide.llm.short_sums import DIMENSIONS, decode_sums, encode_sums
from ordertide.llm.texts import distinct, iter_lowercase_chunks, hash_words
from ordertide.session import default_settings, materialize

_POOLED_DIMENSIONS = DIMENSIONS + 4
_WORDS_PER_BATCH = 1 << 14
_TEXTS_PER_BATCH = 128
_COUNT_BATCH_BYTES = 1 << 22
_CHUNKS_PER_BATCH = 8
# Limit the batch size: each batch has several off-heap copies, in the JVM and the Python worker.
_ARROW_BATCH_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(_COUNT_BATCH_BYTES)
}
_WORD_SCHEMA = "key long, count long, value binary"
# Hash bytes that define a word's two signed index entries as a left and as a right neighbour.
_AS_LEFT, _AS_RIGHT = (4, 5), (6, 7)


@dataclass(frozen=True)
class Vocabulary:
    """Neighbour sums for all words, plus a broadcast of the most frequent words' vectors."""

    sums: DataFrame
    common: Broadcast

    def pooled(
        self,
        documents: DataFrame,
        output_col: str,
        output_type: str,
        transform: Callable[[np.ndarray], pa.Array],
    ) -> DataFrame:
        """Replace ``text`` with ``output_col`` by applying ``transform`` to its pooled features."""
        common = self.common

        def pool_batch(texts: pa.Array, rare_entries: pa.Array) -> np.ndarray:
            keys, sums = get_distinct_entries(rare_entries)
            return pool(
                common.value.completed_by(Entries(keys, _decode_unit_vectors(sums))),
                texts,
            )

        @F.arrow_udf(f"struct<{output_col}: {output_type}>")
        def pool_and_transform(texts: pa.Array, rare_entries: pa.Array) -> pa.Array:
            slices = (
                slice(start, start + _TEXTS_PER_BATCH)
                for start in range(0, len(texts), _TEXTS_PER_BATCH)
            )
            features = np.vstack(
                [pool_batch(texts[rows], rare_entries[rows]) for rows in slices]
            )
            return pa.StructArray.from_arrays([transform(features)], [output_col])

        with default_settings(documents.sparkSession, _ARROW_BATCH_CONF):
            return score_with_entries(
                documents, _extract_word_keys, common, self.sums, pool_and_transform
            )


@dataclass(frozen=True)
class QualityModel:
    """Word vectors and the network that classifies their pooled features."""

    vocabulary: Vocabulary
    network: Network

    def with_scores(self, documents: DataFrame) -> DataFrame:
        """Replace ``text`` with ``score``, the probability that the full text is of good quality.

        Null or blank texts score 0, and out-of-vocabulary words get a zero vector. Returns one row
        per input row. Other columns pass through; an existing ``score`` column is overwritten.
        """
        network = self.network

        def predict_quality(features: np.ndarray) -> pa.Array:
            return pa.array(
                np.where(features.any(axis=1), network.probabilities(features), 0.0),
                "f8",
            )

        return self.vocabulary.pooled(documents, "score", "double", predict_quality)


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 30_000,
    max_broadcast_words: int = 1 << 17,
    hidden: int = 32,
    seed: int = 0,
) -> QualityModel:
    """Fit word vectors on all documents and the network on up to ``max_examples`` labelled ones.

    ``labels`` has ``doc_id`` and ``label`` (see :func:`ordertide.llm.labelled.sample_examples`).
    Each word has its own vector. Up to ``max_broadcast_words`` of the most frequent are broadcast
    and the rest are joined; this limit does not affect scores. Null and blank texts are skipped, a
    duplicate id counts as one example, and other columns are ignored. With no training examples,
    every text that contains words scores 0.5.
    """

    def serialize_features(features: np.ndarray) -> pa.Array:
        return pa.array(
            [row.tobytes() if row.any() else None for row in features], pa.binary()
        )

    spark = documents.sparkSession
    with default_settings(spark, _ARROW_BATCH_CONF), stored_steps(spark) as store:
        sums = store(compute_neighbour_sums(documents))
        common_vectors = _sums_to_vectors(
            select_most_frequent(sums, "count", max_broadcast_words)
        )
        broadcast_vectors = broadcast_entries(common_vectors, np.float32, DIMENSIONS)
        vocabulary = Vocabulary(materialize(sums.drop("count")), broadcast_vectors)
        examples = store(sample_examples(documents, labels, max_examples))
        train_data = collect_examples(
            vocabulary.pooled(examples, "pool", "binary", serialize_features),
            F.col("pool"),
        )
    features = np.frombuffer(
        b"".join(train_data["value"].to_pylist()), np.float32
    ).reshape(-1, _POOLED_DIMENSIONS)
    return QualityModel(
        vocabulary, fit_network(features, train_data["label"].to_numpy(), hidden, seed)
    )


def compute_word_vectors(documents: DataFrame) -> DataFrame:
    """Return each word's hash as ``key``, its ``count`` and its float unit vector as ``value``.

    The vector is derived from the word's left and right neighbours across all documents.
    """
    return _sums_to_vectors(compute_neighbour_sums(documents))


def compute_neighbour_sums(documents: DataFrame) -> DataFrame:
    """Return each word's ``key``, ``count`` and encoded sum of neighbour vectors as ``value``."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Pre-aggregate chunks within each task to shuffle fewer rows.
        chunks = (
            chunk
            for batch in batches
            for chunk in iter_lowercase_chunks(batch[0], _COUNT_BATCH_BYTES)
        )
        for partials in batched(map(chunk_sums, chunks), _CHUNKS_PER_BATCH):
            rows = pa.concat_tables(partials)
            sorted_rows = rows.take(np.argsort(rows["key"].to_numpy()))
            yield from sum_by_key(sorted_rows.to_batches(_WORDS_PER_BATCH))

    def sum_by_key(
        sorted_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Carry over the last key, since its rows may continue in the next batch.
        carry_over = []
        for batch in filter(len, sorted_batches):
            rows = pa.concat_batches([*carry_over, batch])
            keys = rows["key"].to_numpy()
            is_first = np.append(True, keys[1:] != keys[:-1])
            counts = np.add.reduceat(rows["count"].to_numpy(), np.flatnonzero(is_first))
            sums = decode_sums(rows["value"], np.cumsum(is_first) - 1)
            aggregated = _build_word_batch(keys[is_first], counts, sums).cast(
                batch.schema
            )
            carry_over = [aggregated[-1:]]
            yield aggregated[:-1]
        yield from carry_over

    return (
        documents.select("text")
        .mapInArrow(aggregate_partition, _WORD_SCHEMA)
        .repartition("key")
        .sortWithinPartitions("key")
        .mapInArrow(sum_by_key, _WORD_SCHEMA)
    )


def chunk_sums(texts: list[bytes]) -> pa.Table:
    """Compute the sums of :func:`compute_neighbour_sums` for one chunk of lowercased texts.

    Dense vectors are held in memory for only one batch of words at a time.
    """
    words_by_text = [
        words
        for batch in batched(texts, _TEXTS_PER_BATCH)
        for words in _extract_word_keys(batch)
    ]
    words = np.concatenate(words_by_text)
    word_ids, keys = pd.factorize(words)
    text_ids = np.repeat(
        np.arange(len(texts)), [len(text_words) for text_words in words_by_text]
    )
    left = np.flatnonzero(text_ids[1:] == text_ids[:-1])

    # Each update packs the word id in its high bits and the dimension and sign in its low byte.
    updates = np.empty((2, len(_AS_LEFT), len(left)), np.int64)
    sides = (left + 1, left, _AS_LEFT), (left, left + 1, _AS_RIGHT)
    for side_updates, (word_pos, neighbour_pos, byte_indices) in zip(
        updates, sides, strict=True
    ):
        side_updates[:] = word_ids[word_pos] << 8
        side_updates |= (
            words[neighbour_pos].view(np.uint8).reshape(-1, 8)[:, byte_indices].T
        )
    updates = updates.ravel()
    updates.sort()

    counts, batches = np.bincount(word_ids), []
    for start in range(0, max(len(keys), 1), _WORDS_PER_BATCH):
        end = min(start + _WORDS_PER_BATCH, len(keys))
        packed = updates[slice(*updates.searchsorted([start << 8, end << 8]))]
        packed = (packed - (start << 8)).astype(np.int32)
        sums = np.zeros((end - start, DIMENSIONS), "i4")
        np.add.at(
            sums.ravel(),
            DIMENSIONS * (packed >> 8) + packed % DIMENSIONS,
            1 - 2 * (packed >> 7 & 1),
        )
        batches.append(_build_word_batch(keys[start:end], counts[start:end], sums))
    return pa.Table.from_batches(batches)


def pool(
    lookup_vectors: Callable[[np.ndarray], np.ndarray], texts: pa.Array
) -> np.ndarray:
    """Return each text's mean word vector followed by four summary features.

    These are the norm of the mean, the mean cosine similarity of adjacent words, the type-token
    ratio and the log word count. A text with no words yields all zeros.
    """
    features = np.zeros((len(texts), _POOLED_DIMENSIONS), np.float32)
    words_by_text = (
        words
        for chunk in iter_lowercase_chunks(texts)
        for words in _extract_word_keys(chunk)
    )
    for row, words in zip(features, words_by_text, strict=True):
        mean, mean_cosine = row[:DIMENSIONS], 0.0
        for start in range(0, len(words), _WORDS_PER_BATCH):
            vectors = lookup_vectors(words[start : start + _WORDS_PER_BATCH + 1])
            mean += vectors[:_WORDS_PER_BATCH].sum(axis=0) / len(words)
            mean_cosine += np.vdot(vectors[1:], vectors[:-1]) / len(words)
        type_token_ratio = len(distinct(words)) / max(len(words), 1)
        row[DIMENSIONS:] = (
            np.linalg.norm(mean),
            mean_cosine,
            type_token_ratio,
            np.log1p(len(words)),
        )
    return features


def _build_word_batch(
    keys: np.ndarray, counts: np.ndarray, sums: np.ndarray
) -> pa.RecordBatch:
    return pa.record_batch([keys, counts, encode_sums(sums)], ["key", "count", "value"])


def _sums_to_vectors(sums: DataFrame) -> DataFrame:
    def normalise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            unit_vectors = pack_rows(_decode_unit_vectors(batch["value"]))
            yield batch.select(["key", "count"]).append_column("value", unit_vectors)

    return sums.mapInArrow(normalise, _WORD_SCHEMA)


def _decode_unit_vectors(encoded: pa.Array) -> np.ndarray:
    sums = decode_sums(encoded)
    # Square-root damping prevents the most frequent neighbours from dominating the vector.
    damped = np.sign(sums) * np.sqrt(np.abs(sums))
    norms = np.linalg.norm(damped, axis=1, keepdims=True)
    return (damped / np.maximum(norms, 1)).astype(np.float32)


def _extract_word_keys(texts: list[bytes]) -> list[np.ndarray]:
    return [hashes.view(np.int64) for hashes in hash_words(texts)]
