"""Tests for each stage of the corpus pipeline. Toxic words are synthetic."""

import random

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpora import documents, prose, with_conflicting_columns
from tests.rows import make_df, values


def run_pipeline_stages(spark, docs_df, data_dir):
    results = {}
    for name, stage in corpus_pipeline.PIPELINE_STAGES:
        stage(spark, docs_df, str(data_dir)).write.parquet(str(data_dir / name))
        results[name] = docs_df = spark.read.parquet(str(data_dir / name))
    return results


@pytest.fixture
def folder(spark, tmp_path):
    labels_df = make_df(
        spark, "doc_id long, toxic int", [(i, int(i >= 100)) for i in range(130)]
    )
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    return tmp_path


def test_each_stage_removes_only_targeted_content(spark, folder):
    rng = random.Random(1)
    clean = [f"{prose(rng, 60)}\n{prose(rng, 60)}" for _ in range(100)]
    toxic = [" zwurgish ".join(prose(rng, 25) for _ in range(4)) for _ in range(35)]
    rewrapped = "\n".join(
        " ".join(clean[1].split()[i : i + 24]) for i in range(0, 120, 24)
    )
    duplicate_text = prose(rng, 50)
    with_boilerplate = f"{prose(rng, 50)}\n{clean[2].splitlines()[0]}"
    duplicates = [
        (200, clean[0]),
        (201, rewrapped),
        (202, with_boilerplate),
        (203, duplicate_text),
        (203, duplicate_text),
    ]
    edge_cases = [
        (None, prose(rng, 50)),
        (204, None),
        (205, ""),
        (206, prose(rng, 20_000), "de", "x"),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [*clean, *toxic, *duplicates, *edge_cases])
    )

    results = run_pipeline_stages(spark, docs_df, folder)
    ids = {name: values(df, "doc_id") for name, df in results.items()}
    assert ids["toxicity"] == [
        None,
        *range(100),
        200,
        201,
        202,
        203,
        203,
        204,
        205,
        206,
    ]
    assert ids["line_dedup"] == [None, *range(100), 201, 202, 203, 203, 204, 205, 206]
    assert ids["jaccard_join"] == [None, *range(100), 202, 203, 204, 205, 206]
    assert (
        set(ids["packing"])
        == set(ids["mixing"])
        <= set(ids["jaccard_join"]) - {204, 205}
    )

    unique_line = with_boilerplate.splitlines()[0]
    rewritten_df = results["line_dedup"].filter("doc_id = 202")
    assert values(rewritten_df, "text", "n_chars") == [(unique_line, len(unique_line))]
    for df in list(results.values())[:-1]:
        assert df.dtypes == docs_df.dtypes
        assert set(values(df, "tokens", "lines_removed", "given")) == {("mine",) * 3}


def test_empty_input_produces_empty_output(spark, folder):
    results = run_pipeline_stages(spark, documents(spark, []), folder)
    assert [df.count() for df in results.values()] == [0] * 5


def test_run_packs_most_documents_and_drops_nearly_all_toxic_ones(spark, data_root):
    # The smaller samples have too few labels to cover the toxic words of every language.
    packed_ids = set(
        values(corpus_pipeline.run(spark, str(data_root / "sf0.1")), "doc_id")
    )
    label_rows = pq.read_table(data_root / "sf0.1" / "labels.parquet").to_pylist()
    toxic_ids = {row["doc_id"] for row in label_rows if row["toxic"]}
    assert len(packed_ids) > 5000 and len(packed_ids & toxic_ids) <= 0.05 * len(
        toxic_ids
    )
