"""Executor-side helpers that convert the texts in an Arrow batch to NumPy arrays."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Neither byte occurs in UTF-8, so they are safe sentinels for leading padding and end of text.
BEFORE_TEXT, END_OF_TEXT = b"\xfe", b"\xff"

_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def iter_lowercase_chunks(
    texts: pa.Array, size: int = 1 << 18
) -> Iterator[list[bytes]]:
    """Yield the texts in order, in chunks of about ``size`` bytes.

    Only ASCII letters are lowercased, and nulls are treated as empty.
    """
    chunk, chunk_bytes = [], 0
    for text in texts.cast(pa.large_binary()):
        chunk.append((text.as_py() or b"").lower())
        chunk_bytes += len(chunk[-1]) + 1
        if chunk_bytes >= size:
            yield chunk
            chunk, chunk_bytes = [], 0
    if chunk:
        yield chunk


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection that distributes uint64 values uniformly."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def byte_windows(data: bytes) -> np.ndarray:
    """Return a view of each sliding eight-byte window as a little-endian uint64."""
    return np.ndarray(len(data) - 7, "<u8", data, strides=1)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given ranges."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - (np.cumsum(lengths) - lengths), lengths
    )


def distinct(values: np.ndarray) -> np.ndarray:
    """Return sorted distinct values. On hashes, sorting outperforms ``np.unique``'s hash table."""
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:].compress(values[1:] != values[:-1])])


def hash_words(texts: list[bytes]) -> list[np.ndarray]:
    """Split each text on ASCII whitespace and return a 64-bit hash of each word."""
    joined = b" " + b" ".join(texts) + b" " * 8
    data = np.frombuffer(joined, np.uint8)
    is_whitespace = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    boundaries = np.flatnonzero(is_whitespace[1:] != is_whitespace[:-1]) + 1
    starts, ends = boundaries[::2], boundaries[1::2]

    # A word's hash sums the hashes of its eight-byte blocks, each salted with the remaining length.
    n_blocks = (ends - starts + 7) >> 3
    last_block = np.cumsum(n_blocks) - 1
    offsets = 8 * np.arange(n_blocks.sum()) + np.repeat(
        starts - 8 * (last_block + 1 - n_blocks), n_blocks
    )
    remaining_bytes = np.repeat(ends, n_blocks) - offsets
    blocks = (
        byte_windows(joined)[offsets] & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
    )
    prefix_sums = np.cumsum(
        splitmix64_mix(splitmix64_mix(blocks) + remaining_bytes.view(np.uint64))
    )
    hashes = np.diff(prefix_sums[last_block], prepend=np.uint64(0))

    text_ends = np.cumsum([len(text) + 1 for text in texts])
    return np.split(hashes, np.searchsorted(starts, text_ends[:-1]))


def build_shingle_set(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Return sorted distinct hashes of ``width``-word shingles; fewer words form one shingle."""
    width = max(min(width, len(word_hashes)), 1)
    n_shingles = len(word_hashes) - width + 1
    hashes = word_hashes[:n_shingles]
    for shift in range(1, width):
        hashes = (
            hashes * np.uint64(0x9E3779B97F4A7C15)
            + word_hashes[shift : shift + n_shingles]
        )
    return distinct(splitmix64_mix(hashes))
