"""Tests for the word hashing, shingling and count aggregation helpers."""

from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from ordertide.llm import tallies
from ordertide.llm.frames import select_most_frequent
from ordertide.llm.texts import iter_lowercase_chunks, build_shingle_set, hash_words
from tests.llm.corpora import documents, words_of
from tests.rows import make_df, values

TEXTS_STRATEGY = st.lists(
    st.none() | st.text("aAbÉé\0 \t\n\x0b\x1c\xa0😀", max_size=40), min_size=1
)


@given(TEXTS_STRATEGY)
@settings(database=None, deadline=None)
def test_hashes_are_equal_iff_words_are_equal(texts):
    chunks = iter_lowercase_chunks(pa.array(texts, pa.string()), size=50)
    hashes = [
        text_hashes.tolist() for chunk in chunks for text_hashes in hash_words(chunk)
    ]
    words = list(map(words_of, texts))
    assert list(map(len, hashes)) == list(map(len, words))
    pairs = set(zip(sum(words, []), sum(hashes, [])))
    assert (
        len(pairs)
        == len({word for word, _ in pairs})
        == len({word_hash for _, word_hash in pairs})
    )


@given(
    st.lists(st.sampled_from([b"a", b"b", b"abcdefghi"]), max_size=30),
    st.integers(1, 5),
)
@settings(database=None, deadline=None)
def test_shingles_are_deduplicated_and_short_text_yields_one_shingle(words, width):
    starts = range(max(len(words) - width + 1, 1) if words else 0)
    expected = {tuple(words[start : start + width]) for start in starts}
    assert len(build_shingle_set(hash_words([b" ".join(words)])[0], width)) == len(
        expected
    )


def test_counters_are_summed_across_tasks_blocks_and_flushes(spark, monkeypatch):
    for name, value in {"_BLOCK": 64, "_FAN_IN": 2, "_FLUSH_BYTES": 5}.items():
        monkeypatch.setattr(tallies, name, value)
    texts = ["abc é", None, "", "Zz 09"] * 5

    def count_bytes(counters, chunk):
        np.add.at(counters, np.frombuffer(b"".join(chunk), np.uint8), 1)

    sums = tallies.aggregate_counters(
        documents(spark, texts).repartition(5), 256, count_bytes, np.negative
    )
    expected = Counter("".join(filter(None, texts)).encode().lower())
    assert sums.tolist() == [-expected[byte] for byte in range(256)]


def test_select_most_frequent_never_exceeds_limit(spark):
    counts_df = make_df(spark, "count long", [(1,), (1,), (5,), (5,), (90,)])
    selected = [
        values(select_most_frequent(counts_df, "count", limit))
        for limit in (0, 2, 3, 5)
    ]
    assert selected == [[], [90], [5, 5, 90], [1, 1, 5, 5, 90]]
