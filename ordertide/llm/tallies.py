"""Aggregate a fixed-size array of counters over all texts in a corpus."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordertide.llm.texts import iter_lowercase_chunks

_BLOCK = 1 << 16
_FAN_IN = 1024
# Each task flushes its 32-bit counters after this many bytes of text, well before they overflow.
_FLUSH_BYTES = 1 << 28
_PARTS = "block int, counters binary"


def aggregate_counters(
    documents: DataFrame,
    size: int,
    count: Callable[[np.ndarray, list[bytes]], None],
    finalize: Callable[[np.ndarray], np.ndarray],
) -> np.ndarray:
    """Accumulate all texts into ``size`` counters with ``count(counters, texts)`` and return them.

    ``size`` must be a power of two. Each task fills its own array, which is split into blocks and
    aggregated in two stages, so no task merges more than about a thousand partial results per
    block. ``finalize`` converts each summed block to its final, usually narrower, representation
    before it is collected.
    """
    block_size = min(size, _BLOCK)

    def serialize_block(block_id: int, counters: np.ndarray) -> pa.RecordBatch:
        compressed = pa.compress(counters.astype(np.int64), "zstd", asbytes=True)
        return pa.record_batch(
            {"block": pa.array([block_id], pa.int32()), "counters": [compressed]}
        )

    def flush(counters: np.ndarray) -> Iterator[pa.RecordBatch]:
        blocks = counters.reshape(-1, block_size)
        yield from (
            serialize_block(i, blocks[i]) for i in np.flatnonzero(blocks.any(axis=1))
        )
        counters.fill(0)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters, bytes_read = np.zeros(size, np.int32), 0
        for batch in batches:
            for texts in iter_lowercase_chunks(batch["text"]):
                count(counters, texts)
                bytes_read += sum(map(len, texts)) + len(texts)
                if bytes_read >= _FLUSH_BYTES:
                    yield from flush(counters)
                    bytes_read = 0
        if bytes_read:
            yield from flush(counters)

    def sum_partials(partials: pa.Table) -> np.ndarray:
        buffers = (
            pa.decompress(blob.as_buffer(), 8 * block_size, "zstd")
            for blob in partials["counters"]
        )
        return sum(np.frombuffer(buffer, np.int64) for buffer in buffers)

    def merge_block(partials: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            [serialize_block(partials["block"][0].as_py(), sum_partials(partials))]
        )

    def finalize_block(partials: pa.Table) -> pa.Table:
        return pa.table(
            {
                "block": partials["block"][:1],
                "counters": [finalize(sum_partials(partials)).tobytes()],
            }
        )

    sums = (
        documents.select("text")
        .mapInArrow(count_partition, _PARTS)
        .withColumn("origin", F.floor(F.spark_partition_id() / _FAN_IN))
        .groupBy("block", "origin")
        .applyInArrow(merge_block, _PARTS)
        .groupBy("block")
        .applyInArrow(finalize_block, _PARTS)
    )
    result = np.stack(
        [finalize(np.zeros(block_size, np.int64)).ravel()] * (size // block_size)
    )
    for block_id, block_bytes in sums.collect():
        result[block_id] = np.frombuffer(block_bytes, result.dtype)
    return result.ravel()
