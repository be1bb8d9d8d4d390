"""Exact Jaccard similarity self-join on word shingles, using adaptive prefix filtering.

Follows Wang, Li and Feng, "Can we beat the prefix filtering?" (SIGMOD 2012). With shingles ordered
globally by ascending frequency, two sets with an overlap of ``o`` share at least ``m`` of their
first ``size - o + m`` shingles. Each document uses the ``m`` with the lowest estimated cost.
Candidate pairs are generated on their first match and verified only if their extended prefixes
share at least as many shingles as the smaller of their two ``m`` values.

False-positive candidates grow faster than the corpus, so pairs are pruned with small parity bitmaps
before prefixes and texts are joined in, and are compared in batches (waves) of bounded size.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordertide.llm import buckets
from ordertide.llm.frames import (
    document_key,
    skew_aware_join,
    prefilter_by_bitmap,
    stored_steps,
)
from ordertide.llm.tallies import aggregate_counters
from ordertide.llm.texts import iter_lowercase_chunks, build_shingle_set, hash_words
from ordertide.llm.union_find import assign_component_ids
from ordertide.session import materialize
from ordertide.sources.scratch import Materializer

# Per-shingle cost of fetching and verifying a full set, relative to comparing prefixes.
_VERIFY_COST = 3
# Minimum number of bitmap bits for each shingle in which two similar sets may differ.
_BITS_PER_DIFFERENCE = 3
# Approximate sizes of a bitmap and a prefix relative to their text.
_BITMAP_SHARE, _PREFIX_SHARE = 1 / 32, 1 / 2
# Minimum batch capacity in shingles, regardless of corpus size.
_WAVE_SHINGLES = 1 << 24


@dataclass(frozen=True)
class ShingleSimilarity:
    """Match criteria: ``width``-word shingle sets with a Jaccard of at least ``percent`` percent.

    The other two settings affect only performance: ``max_matches`` caps the matches a prefix can
    require, and shingle frequencies are estimated with ``2 ** counter_bits`` hashed counters.
    """

    width: int = 5
    percent: int = 80
    max_matches: int = 8
    counter_bits: int = 22


def cluster_similar_documents(
    documents: DataFrame, similarity: ShingleSimilarity = ShingleSimilarity()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in the cluster.

    Clusters are connected components of matching documents. Text is split on ASCII whitespace, and
    A-Z are lowercased. A text shorter than the shingle width yields one shingle; a null or blank
    text yields none and matches nothing. Each input row produces one output row, and repeated rows
    count as duplicates of each other. A row with a null id is matched normally, but null is never
    chosen as a component id. Other columns are ignored.
    """
    return _compute_clusters(documents, similarity).drop("document")


def drop_near_duplicates(
    documents: DataFrame, similarity: ShingleSimilarity = ShingleSimilarity()
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster, preserving all columns.

    Rows with the same id and text are deduplicated. Distinct texts are all kept if they share their
    cluster's smallest id or if the cluster has only null ids. Documents without words are also kept.
    """
    representatives = _compute_clusters(documents, similarity).filter(
        "doc_id <=> component_id"
    )
    dedup_window = Window.partitionBy("document").orderBy(
        F.xxhash64(F.col("row").cast("string"))
    )
    return (
        documents.select(F.struct("*").alias("row"), document_key().alias("document"))
        .withColumn("repeat", F.row_number().over(dedup_window))
        .filter("repeat = 1")
        .join(representatives, "document", "left_semi")
        .select("row.*")
    )


def find_similar_pairs(
    documents: DataFrame, similarity: ShingleSimilarity = ShingleSimilarity()
) -> DataFrame:
    """Return ``doc_id``, ``other_id`` and ``jaccard`` for every similar pair of distinct texts.

    Each text is represented by its smallest id. The number of pairs is quadratic in the size of a
    near-duplicate cluster, so prefer :func:`cluster_similar_documents` if only clusters are needed.
    """
    with stored_steps(documents.sparkSession) as store:
        _, texts, postings = _build_prefix_index(documents, similarity, store)
        candidates = _generate_candidates(
            buckets.assign_singleton_clusters(postings),
            texts,
            similarity.percent,
            store,
        )
        verified_pairs = _verify_pairs(candidates, documents, texts, similarity, store)
        doc_ids = texts.selectExpr("node", "first_id AS content")
        result = buckets.join_pair_contents(verified_pairs, doc_ids).selectExpr(
            "least(left, right) AS doc_id",
            "greatest(left, right) AS other_id",
            "jaccard",
        )
        return materialize(result)


def choose_prefix(
    shingles: np.ndarray, frequencies: np.ndarray, similarity: ShingleSimilarity
) -> tuple[np.ndarray, int]:
    """Return the lowest-cost prefix of a sorted shingle set and its required match count.

    A prefix's expected match count is the sum of its shingles' ``frequencies``. Each match on the
    shortest prefix costs one comparison, and at most one in ``m`` matches needs verification.
    """
    size = len(shingles)
    if not size:
        return shingles, 0
    min_overlap = -(-size * similarity.percent // 100)
    order = np.argsort(frequencies, kind="stable")
    required_matches = np.arange(1, min(similarity.max_matches, min_overlap) + 1)
    lengths = size - min_overlap + required_matches
    expected_matches = (
        1 + np.cumsum(frequencies[order[: lengths[-1]]], dtype=np.float64)[lengths - 1]
    )
    best = np.argmin(
        expected_matches[0] * lengths
        + _VERIFY_COST * size * expected_matches / required_matches
    )
    return shingles[order[: lengths[best]]], int(required_matches[best])


def _compute_clusters(documents: DataFrame, similarity: ShingleSimilarity) -> DataFrame:
    with stored_steps(documents.sparkSession) as store:
        signatures, texts, postings = _build_prefix_index(documents, similarity, store)
        verify = partial(
            _verify_pairs,
            documents=documents,
            texts=texts,
            similarity=similarity,
            store=store,
        )

        def filter_and_verify(candidates: DataFrame) -> DataFrame:
            return verify(
                store(_filter_by_parity(candidates, texts, similarity.percent))
            )

        pivot_edges, pivot_clusters = buckets.cluster_by_pivot(
            postings, texts, filter_and_verify, store
        )
        remaining_edges = verify(
            _generate_candidates(
                store(pivot_clusters), texts, similarity.percent, store
            )
        )
        components = store(
            assign_component_ids(
                texts, pivot_edges.union(remaining_edges.drop("jaccard")), store
            )
        )
        clusters = skew_aware_join(
            signatures, components, "node", "copies", "left"
        ).select(
            "doc_id",
            F.col("size").alias("n_shingles"),
            F.coalesce("component_id", "doc_id").alias("component_id"),
            "document",
        )
        return materialize(clusters)


def _build_prefix_index(
    documents: DataFrame, similarity: ShingleSimilarity, store: Materializer
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Materialize per-document signatures, distinct texts, and postings shared between texts."""
    prefix = _prefix_column(
        _estimate_shingle_frequencies(documents, similarity), documents, similarity
    )
    keys = document_key().alias("document"), F.xxhash64("text").alias("node")
    signatures = store(
        documents.select("doc_id", *keys, prefix.alias("chosen")).select(
            "doc_id", "document", "node", "chosen.*"
        )
    )
    texts = store(
        signatures.filter("size > 0")
        .groupBy("node", "size", "matches", "prefix", "parity")
        .agg(
            F.min("doc_id").alias("first_id"),
            F.min("document").alias("document"),
            F.count("*").alias("copies"),
        )
    )
    shortest_prefix = F.slice("prefix", 1, F.size("prefix") - F.col("matches") + 1)
    postings = texts.select(
        "node", "size", F.posexplode(shortest_prefix).alias("position", "bucket")
    )
    return signatures, texts, store(buckets.filter_shared_buckets(postings))


def _iter_shingle_sets(texts: list[bytes], width: int) -> Iterator[np.ndarray]:
    return (build_shingle_set(words, width) for words in hash_words(texts))


def _counter_indices(shingles: np.ndarray, similarity: ShingleSimilarity) -> np.ndarray:
    return shingles.view(np.int64) & ((1 << similarity.counter_bits) - 1)


def _estimate_shingle_frequencies(
    documents: DataFrame, similarity: ShingleSimilarity
) -> np.ndarray:
    """Estimate document frequency per hashed counter, minus a 10th-percentile noise floor."""

    def update_counters(counters: np.ndarray, texts: list[bytes]) -> None:
        shingles = np.concatenate(list(_iter_shingle_sets(texts, similarity.width)))
        np.add.at(counters, _counter_indices(shingles, similarity), np.int32(1))

    counts = aggregate_counters(
        documents, 1 << similarity.counter_bits, update_counters, np.float32
    )
    return np.maximum(counts - max(np.quantile(counts, 0.1), 1), 0)


def _build_parity_bitmap(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Build a bitmap in which each shingle flips one bit. Its word count is a power of two."""
    max_differences = 2 * len(shingles) * (100 - percent) // (100 + percent)
    num_bits = max(1 << (_BITS_PER_DIFFERENCE * max_differences).bit_length(), 64)
    flip_counts = np.bincount(
        (shingles >> 32).view(np.int64) & (num_bits - 1), minlength=num_bits
    )
    return np.packbits(flip_counts.astype(np.uint8) & 1).view(np.int64)


def _prefix_column(
    frequencies: np.ndarray, documents: DataFrame, similarity: ShingleSimilarity
) -> Column:
    broadcast_frequencies = documents.sparkSession.sparkContext.broadcast(frequencies)

    @F.arrow_udf("size long, matches int, prefix array<long>, parity array<long>")
    def compute_signatures(texts: pa.Array) -> pa.Array:
        sizes = []
        required_matches = []
        prefixes = []
        parities = []
        for chunk in iter_lowercase_chunks(texts):
            for shingles in _iter_shingle_sets(chunk, similarity.width):
                shingle_frequencies = broadcast_frequencies.value[
                    _counter_indices(shingles, similarity)
                ]
                prefix, matches = choose_prefix(
                    shingles, shingle_frequencies, similarity
                )
                sizes.append(len(shingles))
                required_matches.append(matches)
                prefixes.append(prefix.view(np.int64))
                parities.append(_build_parity_bitmap(shingles, similarity.percent))
        list_arrays = (
            pa.array(rows, pa.list_(pa.int64())) for rows in (prefixes, parities)
        )
        fields = sizes, pa.array(required_matches, pa.int32()), *list_arrays
        return pa.StructArray.from_arrays(
            fields, ["size", "matches", "prefix", "parity"]
        )

    return compute_signatures("text")


def _generate_candidates(
    clusters: DataFrame, texts: DataFrame, percent: int, store: Materializer
) -> DataFrame:
    """Materialize the pairs that pass the positional, parity and size-adjusted prefix filters."""

    def min_overlap(left_alias: str, right_alias: str) -> Column:
        return F.expr(
            f"({percent} * ({left_alias}.size + {right_alias}.size + 1) + 99) div {100 + percent}"
        )

    positional_filter = F.expr(
        "least(a.size - a.position, b.size - b.position)"
    ) >= min_overlap("a", "b")
    total_size = F.expr("a.size + b.size AS total")
    pairs = store(
        buckets.generate_candidate_pairs(clusters, positional_filter)
        .select(*buckets.canonical_pair_columns(), total_size)
        .distinct()
    )

    required_matches = F.least("left.matches", "right.matches")
    left_prefix, right_prefix = (
        F.slice(
            f"{side}.prefix",
            1,
            F.col(f"{side}.size") - min_overlap("left", "right") + required_matches,
        )
        for side in ("left", "right")
    )
    prefixes = texts.select(
        "node", F.struct("size", "matches", "prefix").alias("content")
    )
    is_candidate = (
        F.size(F.array_intersect(left_prefix, right_prefix)) >= required_matches
    )

    def apply_prefix_filter(batch: DataFrame) -> DataFrame:
        joined_df = buckets.join_pair_contents(
            batch, prefilter_by_bitmap(prefixes, _explode_pair_nodes(batch), "node")
        )
        return joined_df.filter(is_candidate).select("node", "other", "total")

    apply_parity_filter = partial(_filter_by_parity, texts=texts, percent=percent)
    filtered_pairs = _process_in_batches(
        pairs, apply_parity_filter, _BITMAP_SHARE, texts, store
    )
    return _process_in_batches(
        filtered_pairs, apply_prefix_filter, _PREFIX_SHARE, texts, store
    )


def _filter_by_parity(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Prune materialized pairs by parity bitmap, adding their combined set size as ``total``.

    Both bitmaps are XOR-folded to the shorter length. Each differing bit implies a shingle missing
    from one set, so the Hamming distance is a lower bound on the symmetric difference.
    """
    num_words = F.least(F.size("left.parity"), F.size("right.parity"))

    def xor_fold(parity: Column, word_index: Column) -> Column:
        indices = F.sequence(word_index, F.size(parity) - 1, num_words)
        return F.aggregate(
            indices, F.expr("0L"), lambda acc, i: acc.bitwiseXOR(parity[i])
        )

    def add_differing_bits(acc: Column, word_index: Column) -> Column:
        left, right = (
            xor_fold(F.col(f"{side}.parity"), word_index) for side in ("left", "right")
        )
        return acc + F.bit_count(left.bitwiseXOR(right))

    hamming_distance = F.aggregate(
        F.sequence(F.lit(0), num_words - 1), F.lit(0), add_differing_bits
    )
    min_differences = F.greatest(
        hamming_distance, F.expr("abs(left.size - right.size)")
    )
    total_size = F.col("left.size") + F.col("right.size")
    bitmaps = texts.select("node", F.struct("size", "parity").alias("content"))
    return (
        buckets.join_pair_contents(pairs, bitmaps)
        .filter((100 + percent) * min_differences <= (100 - percent) * total_size)
        .select("node", "other", total_size.alias("total"))
    )


def _verify_pairs(
    pairs: DataFrame,
    documents: DataFrame,
    texts: DataFrame,
    similarity: ShingleSimilarity,
    store: Materializer,
) -> DataFrame:
    """Compute the exact ``jaccard`` of materialized ``pairs`` and drop any below the threshold."""

    def shingle_texts(column: pa.Array) -> Iterator[np.ndarray]:
        for chunk in iter_lowercase_chunks(column):
            unique_texts = list(set(chunk))
            shingles_by_text = dict(
                zip(
                    unique_texts,
                    _iter_shingle_sets(unique_texts, similarity.width),
                    strict=True,
                )
            )
            yield from map(shingles_by_text.get, chunk)

    @F.arrow_udf("long")
    def count_overlap(left: pa.Array, right: pa.Array) -> pa.Array:
        set_pairs = zip(shingle_texts(left), shingle_texts(right), strict=True)
        return pa.array(
            [len(np.intersect1d(*pair, assume_unique=True)) for pair in set_pairs],
            pa.int64(),
        )

    def compare_batch(batch: DataFrame) -> DataFrame:
        doc_keys = texts.join(_explode_pair_nodes(batch).distinct(), "node").select(
            "document"
        )
        contents = (
            prefilter_by_bitmap(
                documents.select(document_key().alias("document"), "text"),
                doc_keys,
                "document",
            )
            .select(F.xxhash64("text").alias("node"), F.col("text").alias("content"))
            .dropDuplicates(["node"])
        )
        joined_df = buckets.join_pair_contents(batch, contents)
        return joined_df.select(
            "node", "other", "total", count_overlap("left", "right").alias("common")
        )

    overlap = F.col("common")
    total_size = F.col("total")
    return (
        _process_in_batches(pairs, compare_batch, 1, texts, store)
        .filter((100 + similarity.percent) * overlap >= similarity.percent * total_size)
        .select("node", "other", (overlap / (total_size - overlap)).alias("jaccard"))
    )


def _explode_pair_nodes(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.explode(F.array("node", "other")).alias("node"))


def _process_in_batches(
    pairs: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    shuffle_fraction: float,
    texts: DataFrame,
    store: Materializer,
) -> DataFrame:
    """Apply ``transform`` to materialized pairs in batches and store each result.

    ``shuffle_fraction`` is the size of the shuffled data relative to the pairs' texts. Each batch
    shuffles roughly the size of the corpus, and its shuffle files are deleted before the next runs.
    """
    shuffle_size = shuffle_fraction * pairs.agg(F.zeroifnull(F.sum("total"))).first()[0]
    if shuffle_size <= _WAVE_SHINGLES:
        return store(transform(pairs))
    num_batches = 1 + int(
        shuffle_size // max(texts.agg(F.sum("size")).first()[0], _WAVE_SHINGLES)
    )
    batch_id = F.pmod(F.xxhash64("node", "other"), F.lit(num_batches))
    return reduce(
        DataFrame.union,
        [store(transform(pairs.filter(batch_id == i))) for i in range(num_batches)],
    )
