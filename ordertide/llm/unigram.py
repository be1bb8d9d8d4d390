"""Add-one smoothed unigram scores over an unbounded vocabulary, used as a language model baseline.

The most frequent words are broadcast and scored map-side. Only rare words, which cannot be hot
keys, are joined with their counts.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordertide.llm.bundles import count_keys
from ordertide.llm.entries import HashedEntries
from ordertide.llm.frames import select_most_frequent, stored_steps
from ordertide.llm.texts import iter_lowercase_chunks, hash_words
from ordertide.session import materialize

_END_TOKEN = np.zeros(1, np.uint64)
_PARTIAL_SCORE_SCHEMA = (
    "n_tokens long, n_known long, log_counts double, rare array<long>"
)


def with_unigram_scores(
    documents: DataFrame,
    is_training: Column,
    max_broadcast_words: int = 1_000_000,
    bundles: int | None = None,
) -> DataFrame:
    """Replace ``text`` with ``n_tokens``, ``n_known``, ``train_tokens`` and ``base_score``.

    A text's tokens are its ASCII-lowercased words plus one end token; a null text counts as empty.
    ``base_score`` sums ``log10((c + 1) / (N + V + 1))`` over the tokens, where ``c`` is the token's
    count, ``N`` the total token count and ``V`` the vocabulary size in the rows selected by
    ``is_training``. Returns one row per input row, and duplicate rows are counted each time they
    occur. Other columns pass through unless they share a name with an output column. Passing the
    precomputed number of ``bundles`` saves a pass over the texts.
    """
    with stored_steps(documents.sparkSession) as store:
        counts = store(_count_tokens(documents.filter(is_training), bundles))
        total_tokens, vocab_size = counts.agg(
            F.coalesce(F.sum("count"), F.lit(0)), F.count("*")
        ).first()
        common_scores = _score_common_tokens(
            select_most_frequent(counts, "count", max_broadcast_words)
        )
        passthrough = F.struct("*").withField("n_tokens", F.lit(0)).dropFields("text")
        partial_scores = store(
            documents.select(
                passthrough.alias("row"), common_scores.alias("part")
            ).select("row", "part.*", F.monotonically_increasing_id().alias("number"))
        )
        rare_scores = (
            partial_scores.select("number", F.explode("rare").alias("token"))
            .join(counts, "token")
            .groupBy("number")
            .agg(
                F.count("*").alias("known"),
                F.sum(F.log10(F.col("count") + 1)).alias("logs"),
            )
        )
        normaliser = F.col("n_tokens") * F.log10(F.lit(total_tokens + vocab_size + 1))
        scored_row = (
            F.col("row")
            .withField("n_tokens", F.col("n_tokens"))
            .withField("n_known", F.col("n_known") + F.zeroifnull("known"))
            .withField("train_tokens", F.lit(total_tokens).cast("long"))
            .withField(
                "base_score", F.col("log_counts") + F.zeroifnull("logs") - normaliser
            )
        )
        joined = partial_scores.join(rare_scores, "number", "left")
        return materialize(joined.select(scored_row.alias("row")).select("row.*"))


def _hash_tokens(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hashes of all tokens and the number of tokens in each text."""
    hashes_by_text = hash_words(texts)
    tokens = np.concatenate(
        [part for hashes in hashes_by_text for part in (hashes, _END_TOKEN)]
    )
    return tokens.view(np.int64), np.array(
        [len(hashes) + 1 for hashes in hashes_by_text]
    )


def _count_tokens(train_documents: DataFrame, bundles: int | None) -> DataFrame:
    counts = count_keys(train_documents, lambda texts: _hash_tokens(texts)[0], bundles)
    return counts.withColumnRenamed("key", "token")


def _score_common_tokens(common_counts: DataFrame) -> Column:
    """Return a struct of partial sums over a text's common tokens and a list of its rare tokens."""
    table = common_counts.toArrow().sort_by([("count", "descending")])
    common_log_counts = np.append(np.log10(table["count"].to_numpy() + 1), 0)
    vocabulary = HashedEntries(table["token"].to_numpy(), common_log_counts)
    broadcast_vocab = common_counts.sparkSession.sparkContext.broadcast(vocabulary)

    def score_chunk(texts: list[bytes]) -> pa.Array:
        log_counts, (tokens, n_tokens) = broadcast_vocab.value.values, _hash_tokens(
            texts
        )
        indices = broadcast_vocab.value.find(tokens)
        starts = np.cumsum(n_tokens) - n_tokens
        n_known = np.add.reduceat(indices >= 0, starts, dtype=np.int64)
        rare_tokens = pa.ListArray.from_arrays(
            np.append(0, np.cumsum(n_tokens - n_known)), tokens[indices < 0]
        )
        fields = (
            n_tokens,
            n_known,
            np.add.reduceat(log_counts[indices], starts),
            rare_tokens,
        )
        return pa.StructArray.from_arrays(
            fields, ["n_tokens", "n_known", "log_counts", "rare"]
        )

    @F.arrow_udf(_PARTIAL_SCORE_SCHEMA)
    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [score_chunk(chunk) for chunk in iter_lowercase_chunks(texts)]
        )

    return score_batch("text")
