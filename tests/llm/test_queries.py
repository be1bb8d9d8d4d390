"""Tests for the built-in corpus queries: schemas, SQL parity, accuracy and empty inputs."""

import hashlib
import re
import zlib

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from ordertide.llm import queries, queries_sql
from tests.comparing import assert_same_rows

TABLES = ("documents", "labels", "embeddings")
PREDICTION_SCHEMA = "doc_id bigint, held_out boolean, score double, predicted int"
DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
EXPECTED_SCHEMAS = {
    "quality_scores": PREDICTION_SCHEMA,
    "toxicity_scores": PREDICTION_SCHEMA,
    "deduplicated_lines": f"{DOCUMENT_SCHEMA}, lines_removed bigint",
    "source_mix": f"{DOCUMENT_SCHEMA}, domain string, tokens bigint, epoch int",
    "credential_spans": "doc_id bigint, n_assign bigint, n_access bigint, n_hex bigint, "
    "base_sha256 string, spans string, n_linked bigint",
    "language_model_scores": "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, "
    "train_tokens bigint, base_score double, score double, bits double, bits_per_byte double",
    "embedding_duplicates": "vec_id bigint, n_links bigint, component_id bigint, kept boolean",
    "shingle_classes": "doc_id bigint, n_shingles bigint, component_id bigint",
    "packed_pieces": "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, "
    "doc_tokens bigint, sequence_id bigint, offset bigint",
    "nearest_vectors": "query_id bigint, rank int, vec_id bigint, score bigint",
}


@pytest.fixture(scope="module")
def sample(data_root):
    return data_root / "sf0.01"


@pytest.fixture(scope="module")
def texts(sample):
    rows = pq.read_table(sample / "documents.parquet").to_pylist()
    return {row["doc_id"]: row["text"] or "" for row in rows}


@pytest.mark.parametrize("name", EXPECTED_SCHEMAS)
def test_empty_input_returns_empty_result_with_expected_schema(
    spark, sample, tmp_path, name
):
    for filename in (f"{table}.parquet" for table in TABLES):
        pq.write_table(pq.read_table(sample / filename)[:0], tmp_path / filename)
    result_df = getattr(queries, name)(spark, str(tmp_path))
    assert ", ".join(map(" ".join, result_df.dtypes)) == EXPECTED_SCHEMAS[name]
    assert result_df.collect() == []


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.language_model_scores, queries_sql.UNIGRAM_SCORES),
        (queries.embedding_duplicates, queries_sql.EMBEDDING_DUPLICATES),
        (queries.shingle_classes, queries_sql.SHINGLE_CLASSES),
        (queries.nearest_vectors, queries_sql.NEAREST_VECTORS),
    ],
    ids=["unigrams", "embeddings", "shingles", "nearest"],
)
def test_query_matches_sql(spark, sample, query, statement):
    with duckdb.connect() as connection:
        for table in TABLES:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{sample / table}.parquet'"
            )
        expected = connection.sql(statement)
        actual_df = query(spark, str(sample)).select(*expected.columns)
        assert_same_rows(actual_df.collect(), expected.fetchall())


@pytest.mark.parametrize(
    ("query", "label"),
    [(queries.quality_scores, "quality"), (queries.toxicity_scores, "toxic")],
)
def test_classifies_held_out_documents_of_both_classes(spark, data_root, query, label):
    data_dir = str(data_root / "sf0.1")
    scored_df = query(spark, data_dir).join(
        queries.read_table(spark, data_dir, "labels"), "doc_id"
    )
    pdf = scored_df.toPandas()
    assert pdf.held_out.tolist() == [
        zlib.crc32(b"%d" % doc_id) % 5 == 0 for doc_id in pdf.doc_id
    ]
    positive_rate = pdf[pdf.held_out].groupby(label).predicted.mean()
    assert (
        positive_rate[0] < 0.05
        and positive_rate[1] > 0.9
        and pdf.score.between(0, 1).all()
    )
    # Expect higher recall on intact prose: junk derived from a toxic text can keep the label
    # while losing all of its toxic words.
    assert (
        pdf[pdf.held_out & (pdf.quality == 1) & (pdf[label] == 1)].predicted.mean()
        > 0.97
    )


def test_credential_digest_covers_high_confidence_matches(spark, sample, texts):
    assignment_pattern = "(?i:password|passwd|secret|token|api_?key)"
    assignment_pattern += r"""["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    rules = {
        "assign": (assignment_pattern, 6),
        "access": ("(AKIA[A-Z0-9]+)", 20),
        "hex": ("([0-9a-f]+)", 24),
    }
    rows = queries.credential_spans(spark, str(sample)).collect()
    assert len(rows) == len(texts) and any(row.spans for row in rows)
    for row in rows:
        spans = sorted(
            (match.start(), f"{kind}:{match.start()}:{match.end()}")
            for kind, (pattern, min_length) in rules.items()
            for match in re.finditer(pattern, texts[row.doc_id], re.ASCII)
            if len(match[1]) >= min_length
        )
        serialized = ",".join(span for _, span in spans)
        assert row.base_sha256 == hashlib.sha256(serialized.encode()).hexdigest()
        assert [row[f"n_{kind}"] for kind in rules] == [
            serialized.count(kind) for kind in rules
        ]
        assert {span for _, span in spans} <= set(row.spans.split(","))


def test_piece_checksums_match_tokenizer_ids(spark, sample, texts):
    tokenizer = Tokenizer.from_file(queries.tokenizer_file())
    expected = set()
    for doc_id, text in texts.items():
        ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4"
        )
        starts = range(0, len(ids), 1024)
        expected |= {
            (doc_id, start, zlib.crc32(ids[start : start + 1024]), len(ids))
            for start in starts
        }
    pieces = queries.packed_pieces(spark, str(sample)).toPandas()
    assert (
        set(zip(pieces.doc_id, pieces.start, pieces.ids_crc32, pieces.doc_tokens))
        == expected
    )
    sequence_lengths = pieces.groupby("sequence_id").length.sum()
    assert sequence_lengths.max() == 1024 and sequence_lengths.mean() > 0.99 * 1024
