"""Per-document lookups in a model whose size grows with the corpus.

An entry is a 64-bit ``key`` with a binary ``value``. The most frequent entries are broadcast, and
the rest are joined to the documents that reference them. The broadcast size therefore affects only
the execution plan, never the result.
"""

from collections.abc import Callable
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordertide.llm.frames import document_key, stored_steps
from ordertide.llm.texts import distinct, iter_lowercase_chunks
from ordertide.session import materialize

# An odd multiplier spreads keys across a hash table and keeps distinct keys distinct.
_HASH_MULTIPLIER = np.int64(0x2545F4914F6CDD1D)
# Large joins run in batches (waves) so that only one batch's shuffle files are on disk at a time.
_WAVE_ENTRIES, _MAX_WAVES = 1 << 21, 4
# Sample one in this many documents to estimate the number of batches.
_PROBE_ONE_IN = 64


class Entries:
    """A task-local lookup table from unique keys to rows of ``values``."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        self.index = pd.Index(keys * _HASH_MULTIPLIER)
        self.values = values

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Return the row index of each key, or -1 if it is missing."""
        return self.index.get_indexer(keys * _HASH_MULTIPLIER)

    def completed_by(self, fallback: "Entries") -> Callable[[np.ndarray], np.ndarray]:
        """Return a key-to-value lookup function. Keys must be in this table or in ``fallback``."""

        def lookup_values(keys: np.ndarray) -> np.ndarray:
            rows = self.find(keys)
            missing = np.flatnonzero(rows < 0)
            fallback_rows = fallback.find(keys[missing])
            if (fallback_rows < 0).any():
                raise KeyError(
                    "A text lacks some of its entries: did it change between two reads?"
                )
            if len(missing) == len(keys):
                return fallback.values.take(fallback_rows, axis=0)
            values = self.values.take(rows, axis=0)
            values[missing] = fallback.values.take(fallback_rows, axis=0)
            return values

        return lookup_values


class HashedEntries(Entries):
    """A hash table for high-volume lookups that resolves most keys in a single probe.

    On a collision the earlier key keeps the slot, so the most frequent keys should come first.
    Displaced keys go to an overflow index, which is checked only for slots with a collision. Such
    slots are flagged by storing the bitwise complement of their row index.
    """

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        self.keys = keys
        self.bits = len(keys).bit_length() + 2
        slots = self._slots(keys)
        rows = np.arange(len(keys), dtype=np.int32)
        self.owners = np.zeros(1 << self.bits, np.int32)
        self.owners[slots[::-1]] = rows[::-1]
        slot_owners = self.owners.take(slots)
        displaced = np.flatnonzero(slot_owners != rows)
        self.owners[slots[displaced]] = ~slot_owners[displaced]
        self.displaced = np.append(displaced, -1)
        super().__init__(keys[displaced], values)

    def __setstate__(self, state: dict) -> None:
        """Copy the arrays for faster probes, since only NumPy-allocated memory gets huge pages."""
        vars(self).update(state)
        self.owners, self.keys, self.values = map(
            np.copy, (self.owners, self.keys, self.values)
        )

    def find(self, keys: np.ndarray) -> np.ndarray:
        if not len(self.keys):
            return np.full(len(keys), -1)
        slot_owners = self.owners.take(self._slots(keys), mode="wrap")
        rows = np.maximum(slot_owners, ~slot_owners).astype(np.int64)
        misses = np.flatnonzero(self.keys.take(rows, mode="wrap") != keys)
        rows[misses] = -1
        collisions = misses[slot_owners.take(misses) < 0]
        rows[collisions] = self.displaced[super().find(keys[collisions])]
        return rows

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * _HASH_MULTIPLIER).view(np.uint64) >> 64 - self.bits).view(
            np.int64
        )


def pack_rows(values: np.ndarray) -> pa.Array:
    """Serialize each matrix row as one binary value."""
    row_type = pa.binary(values.shape[1] * values.itemsize)
    buffers = [None, pa.py_buffer(values.tobytes())]
    return pa.Array.from_buffers(row_type, len(values), buffers).cast(pa.binary())


def get_distinct_entries(entry_lists: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Flatten per-document entry lists and return the distinct keys and their binary values."""
    entries = entry_lists.flatten()
    keys, first_indices = np.unique(entries.field("key").to_numpy(), return_index=True)
    return keys, entries.field("value").take(first_indices)


def broadcast_entries(
    entries: DataFrame, dtype: type, width: int, entries_cls: type[Entries] = Entries
) -> Broadcast:
    """Broadcast a bounded-size lookup table whose values hold ``width`` numbers each.

    Entries are sorted by descending ``count`` to improve CPU cache locality for frequent keys.
    """
    table = (
        entries.select("key", "count", "value")
        .toArrow()
        .sort_by([("count", "descending")])
    )
    values = _unpack_rows(table["value"].combine_chunks(), dtype, width)
    return entries.sparkSession.sparkContext.broadcast(
        entries_cls(table["key"].to_numpy(), values)
    )


def score_with_entries(
    documents: DataFrame,
    extract_keys: Callable[[list[bytes]], list[np.ndarray]],
    common_entries: Broadcast,
    entries: DataFrame,
    score_fn: Callable[[Column, Column], Column],
) -> DataFrame:
    """Replace ``text`` in every row with the fields of the struct ``score_fn(text, rare)``.

    ``rare`` lists the entries for the text's keys that are not in ``common_entries``, or is null if
    there are none. ``entries`` must be materialized; keys missing from it get a null value.
    """

    def find_rare_keys(texts: list[bytes]) -> list[np.ndarray]:
        return [
            distinct(keys[common_entries.value.find(keys) < 0])
            for keys in extract_keys(texts)
        ]

    @F.arrow_udf("array<long>")
    def rare_keys_udf(column: pa.Array) -> pa.Array:
        key_lists = [
            keys
            for texts in iter_lowercase_chunks(column)
            for keys in find_rare_keys(texts)
        ]
        return pa.array(key_lists, pa.list_(pa.int64()))

    def select_rare_keys(condition: Column) -> DataFrame:
        # Mark the UDF nondeterministic so the filter Spark infers from explode does not rerun it.
        keys = rare_keys_udf.asNondeterministic()("text").alias("keys")
        return (
            documents.select("text", doc_key)
            .where(condition)
            .select("document", keys)
            .distinct()
        )

    def count_keys(keys_df: DataFrame) -> int:
        return keys_df.agg(F.zeroifnull(F.sum(F.size("keys")))).first()[0]

    def score_batch(batch_filter: Column) -> DataFrame:
        rare_entries = (
            select_rare_keys(batch_filter)
            .select("document", entry_key)
            .join(entries, "key", "left")
            .repartition("document")
            .groupBy("document")
            .agg(F.collect_list(F.struct("key", "value")).alias("rare"))
        )
        texts = (
            documents.select("text", doc_key)
            .where(batch_filter)
            .join(rare_entries, "document", "left")
        )
        return texts.select(
            "document", score_fn(F.col("text"), F.col("rare")).alias("result")
        )

    doc_key = document_key().alias("document")
    entry_key = F.explode("keys").alias("key")
    with stored_steps(documents.sparkSession) as store:
        # Keys are not needed until their batch runs, so they are not stored up front.
        sample_filter = F.pmod("document", F.lit(_PROBE_ONE_IN)) == 0
        estimated_key_count = _PROBE_ONE_IN * count_keys(
            select_rare_keys(sample_filter)
        )
        num_batches = min(1 + estimated_key_count // _WAVE_ENTRIES, _MAX_WAVES)
        results = [
            store(score_batch(F.pmod("document", F.lit(num_batches)) == i))
            for i in range(num_batches)
        ]
        return join_results(
            documents, reduce(DataFrame.union, results).dropDuplicates(["document"])
        )


def join_results(documents: DataFrame, results: DataFrame) -> DataFrame:
    """Replace ``text`` with the fields of the single ``result`` per document, and materialize."""
    row = F.col("row")
    doc_key = document_key().alias("document")
    for name in results.schema["result"].dataType.names:
        row = row.withField(name, F.col("result")[name])
    keyed_df = documents.select(F.struct("*").dropFields("text").alias("row"), doc_key)
    return materialize(
        keyed_df.join(results, "document").select(row.alias("row")).select("row.*")
    )


def _unpack_rows(values: pa.Array, dtype: type, width: int) -> np.ndarray:
    if not len(values):
        return np.empty((0, width), dtype)
    rows = values.cast(pa.binary(width * np.dtype(dtype).itemsize))
    byte_offset = rows.offset * rows.type.byte_width
    return np.frombuffer(
        rows.buffers()[1], dtype, len(rows) * width, byte_offset
    ).reshape(-1, width)
