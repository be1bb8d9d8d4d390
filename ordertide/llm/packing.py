"""Pack tokenized documents into training windows using best-fit decreasing bin packing.

Follows Ding et al., "Fewer truncations improve language modeling" (ICML 2024): only documents
longer than a window are split. Chunks are hash-partitioned into shards, Spark sorts each shard by
descending length, and a single pass assigns each chunk to the fullest window that can hold it.
"""

import math
from collections.abc import Iterator
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordertide.llm.tokenizing import Encoder

_PIECES_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"
_PIECES_PER_BATCH = 2048
# Per-document overhead added to the text size, which bounds the number of chunks per shard.
_ROW_BYTES = 64


class OpenWindows:
    """The windows of one shard, indexed by a segment tree over their remaining capacity.

    Leaf ``c`` represents the windows with space for ``c`` more tokens, and a node is set if any
    leaf below it has a window. Finding the best fit takes time logarithmic in the window size.
    """

    def __init__(self, size: int) -> None:
        self._size, self._opened = size, 0
        self._leaves = 1 << size.bit_length()
        self._tree = [False] * (2 * self._leaves)
        self._by_room: dict[int, list[int]] = {}
        self._mark(size, True)

    def place(self, length: int) -> tuple[int, int]:
        """Assign a chunk to the best-fit window, or a new one. Return the window id and offset."""
        capacity = self._tightest(length)
        if capacity == self._size:
            window_id, self._opened = self._opened, self._opened + 1
        else:
            window_id = self._by_room[capacity].pop()
            self._mark(capacity, bool(self._by_room[capacity]))
        if capacity > length:
            self._by_room.setdefault(capacity - length, []).append(window_id)
            self._mark(capacity - length, True)
        return window_id, self._size - capacity

    def _tightest(self, length: int) -> int:
        node = self._leaves + length
        while not self._tree[node]:
            while node % 2:
                node //= 2
            node += 1
        while node < self._leaves:
            node = 2 * node + (not self._tree[2 * node])
        return node - self._leaves

    def _mark(self, capacity: int, has_windows: bool) -> None:
        node = self._leaves + capacity
        while node and self._tree[node] != has_windows:
            self._tree[node] = has_windows
            has_windows = has_windows or self._tree[node ^ 1]
            node //= 2


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str,
    window_size: int,
    end_id: int,
    shard_bytes: int = 32 << 20,
) -> DataFrame:
    """Return one row per document chunk, with its position in a sequence of ``window_size`` tokens.

    A chunk has ``doc_id``, ``start`` and ``length`` within its ``doc_tokens``, its ``ids`` as
    little-endian 32-bit integers, and its ``sequence_id`` and ``offset``. Every document ends with
    ``end_id``, so a null or empty text is one token. Every row is packed, even if its id is null or
    duplicated. Ties in length are broken by id and start, and other columns are ignored. There is
    one shard per ``shard_bytes`` of text, so the result does not depend on input partitioning.
    """
    total_bytes = F.sum(F.zeroifnull(F.octet_length("text")) + _ROW_BYTES)
    num_shards = math.ceil((documents.agg(total_bytes).first()[0] or 1) / shard_bytes)

    def pack_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = OpenWindows(window_size)
        for batch in batches:
            placements = np.array(
                [windows.place(length) for length in batch["length"].to_pylist()]
            )
            sequence_ids = pa.array(
                placements[:, 0] * num_shards + batch["shard"].to_numpy()
            )
            packed_batch = batch.drop_columns("shard").append_column(
                "sequence_id", sequence_ids
            )
            yield packed_batch.append_column("offset", pa.array(placements[:, 1]))

    shard_id = F.pmod(F.xxhash64("doc_id", "start", "ids"), F.lit(num_shards)).cast(
        "int"
    )
    return (
        _tokenize_and_split(
            documents, Path(tokenizer_file).read_text("utf-8"), window_size, end_id
        )
        .withColumn("shard", shard_id)
        .repartitionById(num_shards, "shard")
        .sortWithinPartitions(F.desc("length"), "doc_id", "start", "ids")
        .mapInArrow(pack_shard, f"{_PIECES_SCHEMA}, sequence_id long, offset long")
    )


def assemble_sequences(chunks: DataFrame) -> DataFrame:
    """Combine chunks into one row per ``sequence_id`` with ``ids``, ``doc_ids`` and ``offsets``."""
    sorted_chunks = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return chunks.groupBy("sequence_id").agg(
        F.aggregate(
            sorted_chunks["ids"], F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        sorted_chunks["doc_id"].alias("doc_ids"),
        sorted_chunks["offset"].alias("offsets"),
    )


def _tokenize_and_split(
    documents: DataFrame, tokenizer_json: str, window_size: int, end_id: int
) -> DataFrame:
    """Tokenize each document and split it into window-sized chunks plus a remainder."""
    tokenizer_broadcast = documents.sparkSession.sparkContext.broadcast(tokenizer_json)
    int_fields = [
        (name, pa.int64()) for name in ("doc_id", "start", "length", "doc_tokens")
    ]
    schema = pa.schema([*int_fields, ("ids", pa.binary())])

    def iter_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        encoder = Encoder(tokenizer_broadcast.value)
        for batch in batches:
            for doc_id, ids in zip(
                batch["doc_id"].to_pylist(), encoder.encode(batch["text"])
            ):
                ids = np.append(ids, end_id).astype("<u4")
                for start in range(0, len(ids), window_size):
                    chunk = ids[start : start + window_size]
                    yield doc_id, start, len(chunk), len(ids), chunk.tobytes()

    def iter_chunk_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunks in batched(iter_chunks(batches), _PIECES_PER_BATCH):
            yield pa.record_batch(list(zip(*chunks)), schema)

    return documents.select("doc_id", "text").mapInArrow(
        iter_chunk_batches, _PIECES_SCHEMA
    )
