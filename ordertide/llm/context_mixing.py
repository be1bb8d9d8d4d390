"""Text scoring with online logistic context mixing (Mahoney, 2005).

Each bit is predicted from contexts of several orders, using counts from the full training corpus.
A mixer sums the predicted log odds using gate-selected weights, and an adaptive map refines the
result. Both are updated block by block, using only bits that have already been scored. Their state
is reset for each text, so a score never depends on other rows.

A gram (byte n-gram) is a byte plus its longest context. Its seven bytes form its key, so keys never
collide and the count table grows with the corpus. A gram determines the log odds of all its bits
at every order, so each byte needs one lookup. The most frequent grams are broadcast. The rest are
looked up in the sharded count table, with one request row per bundle and shard.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache, partial
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordertide.llm.bundles import (
    PACKED_COUNTS_SCHEMA,
    repartition_round_robin,
    count_keys,
    pack_by_shard,
    score_in_bundles,
    sum_by_key,
    decode_binary_chunks,
    encode_binary_chunks,
)
from ordertide.llm.entries import HashedEntries, broadcast_entries, pack_rows
from ordertide.llm.frames import select_most_frequent, stored_steps
from ordertide.llm.texts import (
    BEFORE_TEXT,
    END_OF_TEXT,
    byte_windows,
    distinct,
    iter_lowercase_chunks,
    concat_ranges,
)
from ordertide.session import materialize, get_shuffle_partitions

# Context lengths in bytes, and their mixer weights at the start of each text.
CONTEXT_ORDERS = (1, 2, 4, 6)
INITIAL_WEIGHTS = (0.05, 0.2, 0.6, 0.2)
BLOCK_BYTES = 128
MIXER_RATE = 0.08
MAP_RATE = 0.05
RATE_DAMPING = 30.0
MAP_KNOTS = 16
LOG_ODDS_STEP = 1 / 12

# Mixer weights are gated by bit position and the character class of the previous byte.
NUM_GATES = 4
GATE_OF_BYTE = np.full(256, 2)
GATE_OF_BYTE[: ord(" ") + 1] = 0
GATE_OF_BYTE[ord("a") : ord("z") + 1] = 1
GATE_OF_BYTE[0x80:] = 3

_LANES = 48
_LOOKUP_BLOCKS = 2048
_SORT_BYTES = 1 << 21
_HISTORY_BYTES = 8
_CONTEXT_BITS = 8 * CONTEXT_ORDERS[-1]
# Short-order count tables are bounded by the alphabet size: there are under 2 ** 24 byte trigrams.
_SHORT_ORDERS = CONTEXT_ORDERS[:2]
_LONG_ORDERS = CONTEXT_ORDERS[2:]
_SHARED_BITS = 8 * _LONG_ORDERS[0]
_SHARD_GRAMS = 1 << 18
# The multiplier has 31 bits, so its product with a shared context cannot overflow.
_SHARD_FACTOR, _SHARD_SHIFT = 0x5BD1E995, 24


@dataclass(frozen=True)
class ContextCounts:
    """Gram counts (``key``, ``count``) and broadcast cumulative counts for the short orders."""

    grams: DataFrame
    size: int
    short: Broadcast

    def log_odds(
        self, queries: DataFrame, orders: tuple[int, ...] = CONTEXT_ORDERS
    ) -> DataFrame:
        """Return the ``count`` and packed log odds (``value``) for each gram ``key``, even if unseen.

        Grams that share a long context are co-located in one shard. The shard count scales with the
        number of grams.
        """
        short_counts = self.short

        def predict(shard: pa.Table) -> pa.Table:
            grams = shard["key"].to_numpy()
            counts = shard["count"].to_numpy()
            cumulative_counts = {
                n: short_counts.value.get(n)
                or _compute_cumulative_counts(grams, counts, n)
                for n in orders
            }
            query_grams = grams[counts == 0]
            keys, key_counts = sum_by_key(grams, counts)
            odds = pack_rows(_compute_gram_log_odds(cumulative_counts, query_grams))
            return pa.table(
                {
                    "key": query_grams,
                    "count": key_counts[keys.searchsorted(query_grams)],
                    "value": odds,
                }
            )

        min_shards = 4 * get_shuffle_partitions(queries.sparkSession)
        num_shards = max(min_shards, (self.size + queries.count()) // _SHARD_GRAMS)
        return (
            self.grams.unionByName(queries.select("key", F.lit(0).alias("count")))
            .withColumn("shard", _shard_column(num_shards))
            .groupBy("shard")
            .applyInArrow(predict, "key long, count long, value binary")
        )

    def in_shards(self, num_shards: int) -> DataFrame:
        """Materialize one row per ``shard`` containing its packed gram ``keys`` and ``counts``."""

        def pack_shard(shard: pa.Table) -> pa.Table:
            grams = shard["key"].to_numpy()
            counts = shard["count"].to_numpy()
            # Pre-sort by the highest-order path so that later sorts run on mostly sorted input.
            sort_indices = np.argsort(_grams_to_paths(grams, CONTEXT_ORDERS[-1]))
            return pack_by_shard(
                shard["shard"].to_numpy(),
                keys=grams[sort_indices],
                counts=counts[sort_indices],
            )

        sharded_counts = repartition_round_robin(
            self.grams.withColumn("shard", _shard_column(num_shards)), "shard"
        )
        return materialize(
            sharded_counts.groupBy("shard").applyInArrow(
                pack_shard, PACKED_COUNTS_SCHEMA
            )
        )


@dataclass(frozen=True)
class ContextMixingModel:
    """Counts for all contexts, with precomputed log odds for the most frequent grams."""

    counts: ContextCounts
    common: Broadcast

    def with_scores(
        self, documents: DataFrame, bundles: int | None = None
    ) -> DataFrame:
        """Replace ``text`` with its full-text ``bits``, ``bits_per_byte`` and ``log10_probability``.

        A-Z are lowercased and null text is treated as empty. An end-of-text byte is also encoded,
        so the probabilities of all texts sum to at most one. Returns one row per input row. Other
        columns are preserved unless their names collide with a result column. Pass the bundle count
        as ``bundles`` to avoid an extra scan of the documents.
        """
        score_fn = partial(self._results, cache(self.counts.in_shards))
        return score_in_bundles(documents, score_fn, bundles)

    def _results(
        self,
        get_sharded_counts: Callable[[int], DataFrame],
        bundled_texts: DataFrame,
        bundles: int,
    ) -> DataFrame:
        common_odds = self.common
        short_counts = self.counts.short
        num_shards = max(bundles, self.counts.size // _SHARD_GRAMS)

        def build_requests(bundle: pa.Table) -> pa.Table:
            rare_grams = _find_rare_grams(common_odds.value, bundle["text"])
            requests = pack_by_shard(
                _get_shard_ids(rare_grams, num_shards), keys=rare_grams
            )
            return requests.append_column(
                "bundle", pa.repeat(bundle["bundle"][0], len(requests))
            )

        def score_bundle(bundle: pa.Table, responses: pa.Table) -> pa.Table:
            rare_grams = decode_binary_chunks(responses["keys"])
            long_odds = decode_binary_chunks(responses["odds"], np.int8).reshape(
                -1, 8 * len(_LONG_ORDERS)
            )
            odds = np.hstack(
                [_compute_gram_log_odds(short_counts.value, rare_grams), long_odds]
            )
            lookup_log_odds = common_odds.value.completed_by(
                HashedEntries(rare_grams, odds)
            )

            texts = [
                text
                for chunk in iter_lowercase_chunks(bundle["text"])
                for text in chunk
            ]
            sizes = np.array([len(text) + 1 for text in texts])
            bits = np.zeros(len(texts))
            longest_first = np.argsort(-sizes)
            for start in range(0, len(texts), _LANES):
                batch_indices = longest_first[start : start + _LANES]
                bits[batch_indices] = compute_code_lengths(
                    lookup_log_odds, [texts[i] for i in batch_indices]
                )
            field_names = ["bits", "bits_per_byte", "log10_probability"]
            result = pa.StructArray.from_arrays(
                [bits, bits / sizes, -bits * math.log10(2)], field_names
            )
            return pa.table({"document": bundle["document"], "result": result})

        # Both sides of the cogroup derive from the same DataFrame, so alias to avoid ambiguous columns.
        aliased_texts = bundled_texts.select(
            *(F.col(name).alias(name) for name in bundled_texts.columns)
        )
        requests = aliased_texts.groupBy("bundle").applyInArrow(
            build_requests, "shard int, keys binary, bundle int"
        )
        responses = repartition_round_robin(
            _lookup_sharded_log_odds(requests, get_sharded_counts(num_shards)), "bundle"
        )
        result_schema = (
            "struct<bits double, bits_per_byte double, log10_probability double>"
        )
        cogrouped = bundled_texts.groupBy("bundle").cogroup(responses.groupBy("bundle"))
        return cogrouped.applyInArrow(
            score_bundle, f"document long, result {result_schema}"
        )


def fit_context_mixing(
    training_df: DataFrame,
    max_broadcast_grams: int = 1_000_000,
    bundles: int | None = None,
) -> ContextMixingModel:
    """Fit a model by counting every byte of ``text`` in each of its contexts.

    Up to ``max_broadcast_grams`` of the most frequent grams are broadcast, at about 60 bytes each,
    and the rest are joined; this limit does not affect scores. Null text is treated as empty, rows
    are not deduplicated, and other columns are ignored. A model fitted on empty input scores eight
    bits per byte. Pass the bundle count as ``bundles`` to avoid an extra scan of the documents.
    """
    spark = training_df.sparkSession
    with stored_steps(spark) as store:
        grams = store(count_keys(training_df, _extract_flat_grams, bundles))
        masked_bits = _CONTEXT_BITS - 8 * _SHORT_ORDERS[-1]
        suffix_counts = grams.groupBy(F.col("key").bitwiseAND(-1 << masked_bits)).agg(
            F.sum("count")
        )
        keys, sums = (column.to_numpy() for column in suffix_counts.toArrow().columns)
        short_counts = {
            order: _compute_cumulative_counts(keys, sums, order)
            for order in _SHORT_ORDERS
        }
        broadcast_counts = spark.sparkContext.broadcast(short_counts)
        counts = ContextCounts(materialize(grams), grams.count(), broadcast_counts)
        common_odds = counts.log_odds(
            select_most_frequent(grams, "count", max_broadcast_grams)
        )
        entries = broadcast_entries(
            common_odds, np.int8, 8 * len(CONTEXT_ORDERS), HashedEntries
        )
        return ContextMixingModel(counts, entries)


def build_byte_layout(
    texts: list[bytes],
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the concatenated bytes, their eight-byte histories, and each text's offset and size.

    Sizes include the end-of-text marker.
    """
    joined = b"".join(
        BEFORE_TEXT * _HISTORY_BYTES + text + END_OF_TEXT for text in texts
    )
    sizes = np.array([len(text) + 1 for text in texts])
    starts = np.cumsum(sizes + _HISTORY_BYTES) - sizes - _HISTORY_BYTES
    return (
        np.frombuffer(joined, np.uint8, offset=_HISTORY_BYTES),
        byte_windows(joined),
        starts,
        sizes,
    )


def extract_grams(texts: list[bytes]) -> list[np.ndarray]:
    """Return each text's grams, one per byte, including the end-of-text marker."""
    _, histories, starts, sizes = build_byte_layout(texts)
    grams = _windows_to_grams(histories[1:])
    return [
        grams[start : start + size] for start, size in zip(starts, sizes, strict=True)
    ]


def _extract_flat_grams(texts: list[bytes]) -> np.ndarray:
    return np.concatenate(extract_grams(texts))


def _find_rare_grams(common_odds: HashedEntries, texts: pa.Array) -> np.ndarray:
    """Return the distinct grams missing from ``common_odds``.

    Grams are deduplicated first because sorting is cheaper than repeated lookups.
    """
    gram_chunks = (
        distinct(_extract_flat_grams(chunk))
        for chunk in iter_lowercase_chunks(texts, _SORT_BYTES)
    )
    return distinct(
        np.concatenate(
            [grams.compress(common_odds.find(grams) < 0) for grams in gram_chunks]
        )
    )


def _windows_to_grams(windows: np.ndarray) -> np.ndarray:
    """Extract each eight-byte window's trailing gram: context in the low bits, next byte above."""
    return (windows >> 8 * (_HISTORY_BYTES - 1) - _CONTEXT_BITS).view(np.int64)


def _lookup_sharded_log_odds(
    requests: DataFrame, sharded_counts: DataFrame
) -> DataFrame:
    """Look up long-order log ``odds`` for the ``keys`` in each (``bundle``, ``shard``) request."""

    def lookup_shard(shard_requests: pa.Table, shard_counts: pa.Table) -> pa.Table:
        grams = decode_binary_chunks(shard_counts["keys"])
        counts = decode_binary_chunks(shard_counts["counts"])
        cumulative_counts = {
            order: _compute_cumulative_counts(grams, counts, order)
            for order in _LONG_ORDERS
        }
        inverse_indices, query_grams = pd.factorize(
            decode_binary_chunks(shard_requests["keys"])
        )
        sizes = (
            pc.binary_length(shard_requests["keys"]).to_numpy() // query_grams.itemsize
        )
        odds = encode_binary_chunks(
            _compute_gram_log_odds(cumulative_counts, query_grams).take(
                inverse_indices, axis=0
            ),
            sizes,
        )
        return shard_requests.select(["bundle", "keys"]).append_column("odds", odds)

    grouped_requests, grouped_counts = (
        repartition_round_robin(df, "shard").groupBy("shard")
        for df in (requests, sharded_counts)
    )
    return grouped_requests.cogroup(grouped_counts).applyInArrow(
        lookup_shard, "bundle int, keys binary, odds binary"
    )


def _get_shard_ids(grams: np.ndarray, num_shards: int) -> np.ndarray:
    """Compute each gram's shard ID by hashing only the context shared by all long orders."""
    context = grams >> _CONTEXT_BITS - _SHARED_BITS & (1 << _SHARED_BITS) - 1
    return (context * _SHARD_FACTOR >> _SHARD_SHIFT) % num_shards


def _shard_column(num_shards: int) -> Column:
    """Build the Spark equivalent of :func:`_get_shard_ids` for the ``key`` column."""
    context = F.shiftright("key", _CONTEXT_BITS - _SHARED_BITS) % (1 << _SHARED_BITS)
    return (F.shiftright(context * _SHARD_FACTOR, _SHARD_SHIFT) % num_shards).cast(
        "int"
    )


def _grams_to_paths(grams: np.ndarray, order: int) -> np.ndarray:
    """Pack each gram's ``order``-byte context above its byte so shared bit prefixes sort together."""
    context = (grams & (1 << _CONTEXT_BITS) - 1) >> _CONTEXT_BITS - 8 * order
    return context << 8 | grams >> _CONTEXT_BITS


def _compute_cumulative_counts(
    grams: np.ndarray, counts: np.ndarray, order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct paths for ``order`` and their cumulative counts, with a leading 0."""
    paths, sums = sum_by_key(_grams_to_paths(grams, order), counts)
    return paths, np.append(0, np.cumsum(sums))


def _compute_gram_log_odds(
    cumulative_counts: dict[int, tuple[np.ndarray, np.ndarray]], grams: np.ndarray
) -> np.ndarray:
    """Compute eight log odds per gram for each order in ``cumulative_counts``."""
    return np.hstack(
        [
            _compute_path_log_odds(*table, _grams_to_paths(grams, order))
            for order, table in cumulative_counts.items()
        ]
    )


def _compute_path_log_odds(
    paths: np.ndarray, cumulative_counts: np.ndarray, query_paths: np.ndarray
) -> np.ndarray:
    """Compute log odds for the eight bits of each query path, each quantized to int8."""
    inverse_indices, query_paths = pd.factorize(query_paths, sort=True)
    range_sizes = 256 >> np.arange(9)[:, None]
    range_starts = query_paths & -range_sizes
    lower, upper = np.empty((2, *range_starts.shape), np.int64)
    lower[0], upper[0] = cumulative_counts[
        paths.searchsorted([range_starts[0], range_starts[0] + range_sizes[0]])
    ]
    # Each bit bisects the path range, so only the midpoint needs a binary search.
    for bit, middle in enumerate(
        cumulative_counts[paths.searchsorted(range_starts[:-1] + range_sizes[1:])]
    ):
        is_set = range_starts[bit + 1] != range_starts[bit]
        lower[bit + 1] = np.where(is_set, middle, lower[bit])
        upper[bit + 1] = np.where(is_set, upper[bit], middle)
    prefix_counts = upper - lower
    odds = np.log(
        (prefix_counts[1:] + 0.4) / (prefix_counts[:-1] - prefix_counts[1:] + 0.4)
    )
    return (
        np.clip(np.rint(odds / LOG_ODDS_STEP), -127, 127)
        .astype(np.int8)
        .T.take(inverse_indices, axis=0)
    )


def _iter_blocks(
    lookup_log_odds: Callable[[np.ndarray], np.ndarray], texts: list[bytes]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each byte's log odds and previous byte, block by block, for texts not yet exhausted.

    Log odds have shape (order, text, byte, bit) so that the mixer operates on contiguous memory.
    """
    _, histories, starts, sizes = build_byte_layout(texts)
    grams = np.pad(_windows_to_grams(histories[1:]), (0, BLOCK_BYTES))
    offset = 0
    blocks = sliding_window_view(grams, BLOCK_BYTES)
    while num_active := np.count_nonzero(sizes > offset):
        end_offset = min(
            offset + BLOCK_BYTES * max(_LOOKUP_BLOCKS // num_active, 1), sizes[0]
        )
        block_starts = np.arange(offset, end_offset, BLOCK_BYTES)
        block_indices, text_indices = np.nonzero(block_starts[:, None] < sizes)
        keys = blocks[starts[text_indices] + block_starts[block_indices]].ravel()
        pad_sizes = np.maximum(
            block_starts[block_indices] + BLOCK_BYTES - sizes[text_indices], 0
        )
        pad_indices = concat_ranges(
            BLOCK_BYTES * np.arange(1, len(text_indices) + 1) - pad_sizes, pad_sizes
        )
        keys[pad_indices] = keys[0]
        log_odds = lookup_log_odds(keys)
        log_odds[pad_indices] = 0
        by_order = np.ascontiguousarray(log_odds.view(np.int64).T).view(np.int8)
        log_odds = by_order.reshape(
            len(CONTEXT_ORDERS), len(text_indices), BLOCK_BYTES, 8
        )
        prev_bytes = (keys >> _CONTEXT_BITS - 8 & 0xFF).reshape(len(text_indices), -1)
        bounds = pairwise([0, *np.cumsum(np.bincount(block_indices)).tolist()])
        yield from (
            (log_odds[:, start:end], prev_bytes[start:end]) for start, end in bounds
        )
        offset = end_offset


def compute_code_lengths(
    lookup_log_odds: Callable[[np.ndarray], np.ndarray], texts: list[bytes]
) -> np.ndarray:
    """Compute code lengths in bits, vectorized over ``texts``, which must be sorted longest first."""
    sizes = np.array([len(text) + 1 for text in texts])
    weights = np.tile(
        np.float32(INITIAL_WEIGHTS).reshape(-1, 1, 1, 1), (len(texts), NUM_GATES, 8)
    )
    gains = np.ones((len(texts), MAP_KNOTS), np.float32)
    weight_accum, gain_accum = (
        np.full_like(params, RATE_DAMPING) for params in (weights, gains)
    )
    one_hot = np.eye(NUM_GATES, dtype=np.float32)
    scales = np.full(len(CONTEXT_ORDERS), -LOG_ODDS_STEP, np.float32)
    gate_offsets = _flat_table_offsets(len(texts), NUM_GATES, BLOCK_BYTES).astype(
        np.int64
    )
    knot_offsets = _flat_table_offsets(len(texts), MAP_KNOTS, BLOCK_BYTES, 8)
    max_knot = np.float32(MAP_KNOTS - 1)
    nats = np.zeros(len(texts))

    for log_odds, prev_bytes in _iter_blocks(lookup_log_odds, texts):
        num_active = len(prev_bytes)
        inputs = log_odds.astype(np.float32)
        gates = GATE_OF_BYTE.take(prev_bytes)

        # Log odds are relative to the observed bit. The map is indexed by magnitude only, not sign.
        weight_indices = gates + gate_offsets[:num_active]
        weighted = weights.reshape(len(CONTEXT_ORDERS), -1, 8).take(
            weight_indices, axis=1, mode="wrap"
        )
        weighted *= inputs
        neg_logits = (scales @ weighted.reshape(len(CONTEXT_ORDERS), -1)).reshape(
            num_active, BLOCK_BYTES, 8
        )
        neg_logits.clip(-max_knot, max_knot, out=neg_logits)
        compact_knots = np.abs(neg_logits, weighted[0]).astype(knot_offsets.dtype)
        compact_knots += knot_offsets[:num_active]
        knots = weighted[2:].view(np.int64).reshape(compact_knots.shape)
        knots[:] = compact_knots
        gain = gains.take(knots, out=weighted[0], mode="wrap")
        inv_probs = np.multiply(gain, neg_logits, out=weighted[1])
        np.exp(inv_probs, out=inv_probs)
        inv_probs += 1
        nats[:num_active] += _sum_logs(inv_probs.reshape(num_active, -1))

        # Reuse buffers in place to keep the block in the CPU cache.
        error = np.subtract(1, np.divide(1, inv_probs, out=inv_probs), out=inv_probs)
        neg_logits *= error
        error *= gain
        error *= np.float32(LOG_ODDS_STEP)
        gain_grad = -np.bincount(
            knots.ravel(), neg_logits.ravel(), num_active * MAP_KNOTS
        )
        inputs *= error
        weight_grad = (
            (inputs.swapaxes(2, 3) @ one_hot.take(gates, axis=0)).swapaxes(2, 3).copy()
        )
        _adagrad_step(
            gains[:num_active],
            gain_accum[:num_active],
            gain_grad.reshape(num_active, -1),
            MAP_RATE,
        )
        _adagrad_step(
            weights[:, :num_active],
            weight_accum[:, :num_active],
            weight_grad,
            MIXER_RATE,
        )

    # Subtract the final block's padding: its inputs are zero, so each padded bit cost exactly one bit.
    return nats / math.log(2) - 8 * (-sizes % BLOCK_BYTES)


def _flat_table_offsets(texts: int, stride: int, *shape: int) -> np.ndarray:
    """Return each text's offset in a flat table, repeated to fill ``shape``, in a compact dtype."""
    offsets = (stride * np.arange(texts)).astype(np.min_scalar_type(-stride * texts))
    return offsets.repeat(math.prod(shape)).reshape(texts, *shape)


def _sum_logs(factors: np.ndarray) -> np.ndarray:
    """Sum the logs of each row's factors (all >= 1), taking one log per product of eight."""
    with np.errstate(over="ignore"):
        sums = np.log(factors.reshape(len(factors), 8, -1).prod(axis=1)).sum(axis=1)
    for overflow_row in np.isinf(sums).nonzero()[0]:
        sums[overflow_row] = np.log(factors[overflow_row]).sum()
    return sums


def _adagrad_step(
    params: np.ndarray, accumulator: np.ndarray, grad: np.ndarray, learning_rate: float
) -> None:
    """Apply one AdaGrad update in place."""
    accumulator += np.square(grad)
    params += learning_rate * grad / np.sqrt(accumulator)
