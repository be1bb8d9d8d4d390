"""Tests that sequence packing preserves all tokens and uses best-fit placement."""

import json
import random
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ordertide.llm.packing import OpenWindows, pack_documents, assemble_sequences
from ordertide.llm.queries import tokenizer_file
from ordertide.llm.tokenizing import Encoder
from tests.llm.corpora import documents, prose, with_conflicting_columns
from tests.rows import values

TEXT_FRAGMENTS = [*"ab1.é😀中   \n\t\r\x1c\x85\xa0   　", "'s", " the", "<|endoftext|>"]
TEXT_STRATEGY = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(tokenizer_file())


@pytest.fixture(scope="module")
def encoder():
    return Encoder(Path(tokenizer_file()).read_text("utf-8"))


def encode_without_special_tokens(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@given(st.lists(st.none() | TEXT_STRATEGY, min_size=1))
@settings(database=None, deadline=None, max_examples=500)
def test_per_word_encoding_matches_full_text_encoding(tokenizer, encoder, texts):
    column = pa.array(["skipped ", *texts], pa.string())[1:]
    actual = [ids.tolist() for ids in encoder.encode(column)]
    assert actual == [encode_without_special_tokens(tokenizer, text) for text in texts]


def test_cross_word_normalizer_falls_back_to_full_text_encoding(tokenizer):
    normalizer = {"type": "Replace", "pattern": {"String": "a b"}, "content": "ab"}
    tokenizer_json = json.dumps(
        json.loads(tokenizer.to_str()) | {"normalizer": normalizer}
    )
    actual = Encoder(tokenizer_json).encode(pa.array(["a b c", None]))
    assert [ids.tolist() for ids in actual] == [
        encode_without_special_tokens(tokenizer, "ab c"),
        [],
    ]


@given(st.integers(1, 40), st.data())
@settings(database=None, deadline=None)
def test_best_fit_tree_search_matches_linear_scan(window_size, data):
    windows = OpenWindows(window_size)
    used_by_window = defaultdict(int)
    for length in data.draw(st.lists(st.integers(1, window_size), max_size=80)):
        best_fit_offset = max(
            (used for used in used_by_window.values() if used + length <= window_size),
            default=0,
        )
        window, offset = windows.place(length)
        assert offset == used_by_window[window] == best_fit_offset
        used_by_window[window] += length


def test_sequences_contain_every_token_once_with_low_padding(spark, tokenizer):
    rng = random.Random(7)
    texts = [prose(rng, rng.randrange(90)) for _ in range(900)]
    docs_df = documents(spark, texts)
    pieces_df = pack_documents(
        docs_df, tokenizer_file(), 64, end_id=9, shard_bytes=80_000
    )
    sequences = {
        row.sequence_id: row for row in assemble_sequences(pieces_df).collect()
    }
    packed_ids = {
        sequence_id: np.frombuffer(row.ids, "<u4")
        for sequence_id, row in sequences.items()
    }

    restored = defaultdict(list)
    for piece in sorted(pieces_df.collect()):
        assert piece.start == len(restored[piece.doc_id])
        assert piece.length == min(64, piece.doc_tokens - piece.start)
        assert piece.offset in sequences[piece.sequence_id].offsets
        restored[piece.doc_id].extend(
            packed_ids[piece.sequence_id][piece.offset :][: piece.length]
        )
    assert restored == {
        doc_id: [*encode_without_special_tokens(tokenizer, text), 9]
        for doc_id, text in enumerate(texts)
    }
    lengths = list(map(len, packed_ids.values()))
    assert max(lengths) == 64 and sum(map(len, restored.values())) == sum(
        lengths
    ) > 61 * len(lengths)

    repacked_df = pack_documents(
        docs_df.repartition(3), tokenizer_file(), 64, 9, shard_bytes=80_000
    )
    assert values(repacked_df) == values(pieces_df)


def test_packs_every_edge_case_row(spark):
    rows = [(None, "a"), (1, None), (2, ""), (3, "a"), (3, "a"), (4, " a" * 300_007)]
    pieces_df = pack_documents(
        with_conflicting_columns(documents(spark, rows)), tokenizer_file(), 8, 0
    )
    assert values(
        pieces_df.filter("NOT doc_id <=> 4"), "doc_id", "length", "offset"
    ) == [
        (None, 2, 0),
        (1, 1, 6),
        (2, 1, 7),
        (3, 2, 2),
        (3, 2, 4),
    ]
    long_doc_df = pieces_df.filter("doc_id = 4")
    assert values(long_doc_df.groupBy("length", "offset").count()) == [(8, 0, 37_501)]
