"""Batched key shuffles between texts and a sharded model, avoiding the cost of one row per key.

A bundle is a batch of texts totalling a few megabytes. Its data for each shard is packed into a
single row of binary-encoded arrays. Bundle and shard counts both scale with the corpus, so group
sizes stay bounded.
"""

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordertide.llm.entries import join_results
from ordertide.llm.frames import document_key, stored_steps
from ordertide.llm.texts import iter_lowercase_chunks, splitmix64_mix
from ordertide.session import get_shuffle_partitions

PACKED_COUNTS_SCHEMA = "shard int, keys binary, counts binary"

_BUNDLE_BYTES = 1 << 22
# Per-row memory overhead in a task, excluding the text itself.
_ROW_BYTES = 64
# Score large inputs in sequential waves so that only one wave's shuffle files are on disk at a time.
_WAVE_BUNDLES, _MAX_WAVES = 16, 3
_SORT_KEYS, _FLUSH_KEYS = 1 << 22, 1 << 21


def count_bundles(documents: DataFrame) -> int:
    """Return the number of bundles needed to hold the texts."""
    row_bytes = F.zeroifnull(F.octet_length("text")).cast("long") + _ROW_BYTES
    return 1 + documents.agg(F.zeroifnull(F.sum(row_bytes))).first()[0] // _BUNDLE_BYTES


def repartition_round_robin(df: DataFrame, id_col: str) -> DataFrame:
    """Partition round-robin by consecutive group ID, as hashing so few keys would cause skew."""
    return df.repartitionById(get_shuffle_partitions(df.sparkSession), id_col)


def count_keys(
    documents: DataFrame,
    extract_keys: Callable[[list[bytes]], np.ndarray],
    num_bundles: int | None = None,
) -> DataFrame:
    """Return the ``count`` of each 64-bit ``key`` that ``extract_keys`` finds in lowercased texts.

    If ``num_bundles`` is omitted, it is computed with an extra pass over the documents.
    """
    num_shards = max(
        num_bundles or count_bundles(documents),
        get_shuffle_partitions(documents.sparkSession),
    )

    def flush(keys: np.ndarray, counts: np.ndarray) -> list[pa.RecordBatch]:
        shard_ids = (splitmix64_mix(keys.view(np.uint64)) % num_shards).view(np.int64)
        return pack_by_shard(shard_ids, keys=keys, counts=counts).to_batches()

    def iter_key_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        buffer, num_buffered = [], 0
        for texts in (
            texts for batch in batches for texts in iter_lowercase_chunks(batch["text"])
        ):
            buffer.append(extract_keys(texts))
            num_buffered += len(buffer[-1])
            if num_buffered >= _SORT_KEYS:
                chunk = np.concatenate(buffer)
                buffer = []
                num_buffered = 0
                yield chunk
        if buffer:
            yield np.concatenate(buffer)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = counts = empty = np.empty(0, np.int64)
        for chunk in iter_key_chunks(batches):
            chunk.sort()
            run_starts = _find_run_starts(chunk)
            run_lengths = np.diff(run_starts, append=len(chunk))
            keys, counts = sum_by_key(
                np.append(keys, chunk.take(run_starts)), np.append(counts, run_lengths)
            )
            if len(keys) >= _FLUSH_KEYS:
                yield from flush(keys, counts)
                keys = counts = empty
        yield from flush(keys, counts)

    def merge_counts(shard: pa.Table) -> pa.Table:
        keys, counts = sum_by_key(
            decode_binary_chunks(shard["keys"]), decode_binary_chunks(shard["counts"])
        )
        return pa.table({"key": keys, "count": counts})

    partial_counts = documents.select("text").mapInArrow(
        count_partition, PACKED_COUNTS_SCHEMA
    )
    return (
        repartition_round_robin(partial_counts, "shard")
        .groupBy("shard")
        .applyInArrow(merge_counts, "key long, count long")
    )


def sum_by_key(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and the total count for each."""
    sort_indices = np.argsort(keys, kind="stable")
    keys = keys.take(sort_indices)
    prefix_sums = np.append(0, np.cumsum(counts.take(sort_indices)))
    run_starts = _find_run_starts(keys)
    return keys.take(run_starts), np.diff(
        prefix_sums.take(run_starts), append=prefix_sums[-1]
    )


def _find_run_starts(keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal keys."""
    return np.flatnonzero(np.append(len(keys) > 0, keys[1:] != keys[:-1]))


def score_in_bundles(
    documents: DataFrame,
    score_fn: Callable[[DataFrame, int], DataFrame],
    num_bundles: int | None = None,
) -> DataFrame:
    """Score every row, replacing ``text`` with the fields of the ``result`` struct.

    ``score_fn`` takes deduplicated (``bundle``, ``document``, ``text``) rows and their bundle count,
    and returns each ``document`` with its ``result``. If ``num_bundles`` is omitted, it is computed
    with an extra pass over the documents.
    """
    num_bundles = num_bundles or count_bundles(documents)
    num_partitions = get_shuffle_partitions(documents.sparkSession)
    num_waves = min(1 + num_bundles // _WAVE_BUNDLES, _MAX_WAVES)
    bundles_per_wave = num_partitions * max(
        round(num_bundles / num_waves / num_partitions), 1
    )
    bundle_id = F.pmod(F.xxhash64("document"), F.lit(bundles_per_wave)).cast("int")
    texts = documents.select(document_key().alias("document"), "text").withColumn(
        "bundle", bundle_id
    )

    def select_wave(wave_id: int) -> DataFrame:
        wave_texts = texts.filter(F.pmod("document", F.lit(num_waves)) == wave_id)
        return repartition_round_robin(wave_texts, "bundle").dropDuplicates(
            ["bundle", "document"]
        )

    with stored_steps(documents.sparkSession) as store:
        wave_results = [
            store(score_fn(select_wave(wave_id), bundles_per_wave))
            for wave_id in range(num_waves)
        ]
        return join_results(documents, reduce(DataFrame.union, wave_results))


def pack_by_shard(shard_ids: np.ndarray, **columns: np.ndarray) -> pa.Table:
    """Pack the columns into one row per non-empty ``shard``, preserving order within each shard."""
    sort_indices = np.argsort(
        shard_ids.astype(np.min_scalar_type(shard_ids.max(initial=0))), kind="stable"
    )
    sizes = np.bincount(shard_ids)
    nonempty_shards = np.flatnonzero(sizes)
    packed = {
        name: encode_binary_chunks(values[sort_indices], sizes[nonempty_shards])
        for name, values in columns.items()
    }
    return pa.table({"shard": nonempty_shards.astype(np.int32), **packed})


def encode_binary_chunks(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Split rows into consecutive chunks of the given sizes and encode each as a binary value."""
    row_bytes = values.itemsize * int(np.prod(values.shape[1:]))
    offsets = np.append(0, np.cumsum(sizes, dtype=np.int64)) * row_bytes
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values.tobytes())]
    return pa.Array.from_buffers(pa.large_binary(), len(sizes), buffers).cast(
        pa.binary()
    )


def decode_binary_chunks(column: pa.ChunkedArray, dtype: type = np.int64) -> np.ndarray:
    """Concatenate a column's binary values and decode them as a flat ``dtype`` array."""
    return np.frombuffer(b"".join(column.to_numpy()), dtype)
