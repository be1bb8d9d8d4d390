"""Compact, lossless binary encoding for vectors of integer sums.

Most words are rare, so their sums are mostly zero. These sparse vectors are encoded as a list of
+1/-1 updates, one byte each, with the dimension in the low bits and the sign in the high bit. All
other vectors are stored densely in the narrowest integer type that fits. The length of an encoded
value identifies its format.
"""

import numpy as np
import pyarrow as pa

from ordertide.llm.texts import concat_ranges

DIMENSIONS = 64


def encode_sums(sums: np.ndarray) -> pa.Array:
    """Encode each row of ``DIMENSIONS`` sums as one binary value."""
    magnitudes = np.abs(sums)
    l1_norms = magnitudes.sum(axis=1)
    is_dense = l1_norms >= DIMENSIONS
    widths = np.zeros(len(sums), np.int64)
    limits = 1 << 7, 1 << 15, 1 << 31
    widths[is_dense] = 1 << np.searchsorted(
        limits, magnitudes[is_dense].max(axis=1), "right"
    )
    lengths = np.where(is_dense, widths * DIMENSIONS, l1_norms)
    offsets = np.append(0, np.cumsum(lengths))
    data = np.empty(offsets[-1], np.uint8)
    for width in np.flatnonzero(np.bincount(widths)):
        rows = np.flatnonzero(widths == width)
        values = sums[rows].ravel()
        if width:
            payload = values.astype(f"<i{width}").view(np.uint8)
        else:
            nonzero = np.flatnonzero(values != 0)
            payload = np.repeat(
                nonzero % DIMENSIONS | (values[nonzero] < 0) << 7,
                np.abs(values[nonzero]),
            )
        data[concat_ranges(offsets[rows], lengths[rows])] = payload
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(sums), buffers).cast(
        pa.binary()
    )


def decode_sums(encoded: pa.Array, group_ids: np.ndarray | None = None) -> np.ndarray:
    """Decode each value into a row of sums (zeros for null), adding rows that share a group id."""
    group_ids = np.arange(len(encoded)) if group_ids is None else group_ids
    sums = np.zeros((group_ids.max(initial=-1) + 1, DIMENSIONS), np.int64)
    if not len(encoded):
        return sums
    encoded = encoded.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(
        encoded.buffers()[1], np.int64, len(encoded) + 1, 8 * encoded.offset
    )
    data = np.frombuffer(encoded.buffers()[2] or b"", np.uint8)
    lengths = np.diff(offsets)
    widths = lengths // DIMENSIONS
    for width in np.flatnonzero(np.bincount(widths)):
        rows = np.flatnonzero(widths == width)
        payload = data[concat_ranges(offsets[rows], lengths[rows])]
        row_starts = DIMENSIONS * group_ids[rows]
        if width:
            flat_indices = (row_starts[:, None] + np.arange(DIMENSIONS)).ravel()
            deltas = payload.view(f"<i{width}").astype(np.int64)
        else:
            flat_indices = np.repeat(row_starts, lengths[rows]) + payload % DIMENSIONS
            deltas = 1 - 2 * (payload >> 7).astype(np.int64)
        np.add.at(sums.ravel(), flat_indices, deltas)
    return sums
