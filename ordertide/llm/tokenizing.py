"""Executor-side encoding of the texts in an Arrow batch into token ids."""

import json
import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from ordertide.llm.texts import concat_ranges

_WORDS_PER_CALL = 256
# The second-to-last UTF-8 byte of every non-ASCII whitespace character is one of these.
_UNICODE_SPACE_PREFIX_BYTES = (0xC2, 0x80, 0x81, 0x9A, 0xA0)


class Encoder:
    """Wrapper around a ``tokenizers`` tokenizer, built from the contents of its JSON file."""

    def __init__(self, tokenizer_json: str) -> None:
        # Disable tokenizer parallelism by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._token_bytes = _token_bytes(json.loads(tokenizer_json))

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield each full text's token ids without adding special tokens. Nulls count as empty."""
        texts = texts.fill_null("").cast(pa.large_string())
        if self._token_bytes is None:
            return (np.array(self._ids([text.as_py()]), np.int32) for text in texts)
        return self._encode_by_word(texts)

    def _ids(self, words: list[str]) -> list[int]:
        options = {"is_pretokenized": True, "add_special_tokens": False}
        return self._tokenizer.encode_batch_fast([words], **options)[0].ids

    def _encode_by_word(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Tokenize each distinct word in the batch once, which gives the same ids much faster."""
        words, text_offsets = _pretokenize(texts)
        unique_words = words.dictionary
        batch_starts = range(0, len(unique_words), _WORDS_PER_CALL)
        encoded = (
            self._ids(unique_words.slice(start, _WORDS_PER_CALL).to_pylist())
            for start in batch_starts
        )
        ids = np.fromiter(chain.from_iterable(encoded), np.int32)
        token_offsets = np.searchsorted(
            np.cumsum(self._token_bytes[ids]),
            _get_string_offsets(unique_words),
            "right",
        )
        token_counts = np.diff(token_offsets)
        for word_indices in np.split(words.indices.to_numpy(), text_offsets[1:-1]):
            yield ids[
                concat_ranges(token_offsets[word_indices], token_counts[word_indices])
            ]


def _token_bytes(config: dict) -> np.ndarray | None:
    """Return byte lengths by token id, or None if words cannot be tokenized independently."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    model = config["model"]
    can_encode_by_word = (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and "merges" in model
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and not any(
            token["lstrip"] or token["rstrip"] or " " in token["content"]
            for token in added_tokens
        )
    )
    if not can_encode_by_word:
        return None
    byte_lengths = {token_id: len(token) for token, token_id in model["vocab"].items()}
    byte_lengths |= {
        token["id"]: len(token["content"].encode()) for token in added_tokens
    }
    return np.array(
        [byte_lengths.get(token_id, 0) for token_id in range(max(byte_lengths) + 1)]
    )


def _get_string_offsets(strings: pa.Array) -> np.ndarray:
    return np.frombuffer(
        strings.buffers()[1], np.int64, len(strings) + 1, 8 * strings.offset
    )


def _pretokenize(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split the texts before each space that follows a non-whitespace character.

    No byte-level token spans such a boundary. Also returns the number of words before each text.
    """
    offsets = _get_string_offsets(texts)
    buffer = texts.buffers()[2]
    data = np.frombuffer(buffer, np.uint8)[: offsets[-1]]
    is_boundary = np.zeros(len(data) + 1, bool)
    for start in range(offsets[0] + 2, len(data), 1 << 20):
        spaces = start + np.flatnonzero(data[start : start + (1 << 20)] == 0x20)
        prev_bytes = data[spaces - 1]
        maybe_unicode_space = (prev_bytes >= 0x80) & np.isin(
            data[spaces - 2], _UNICODE_SPACE_PREFIX_BYTES
        )
        is_boundary[spaces] = (prev_bytes > 0x20) & ~maybe_unicode_space
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    words = pa.Array.from_buffers(
        texts.type, len(boundaries) - 1, [None, pa.py_buffer(boundaries), buffer]
    )
    return words.dictionary_encode(), np.searchsorted(boundaries, offsets)
