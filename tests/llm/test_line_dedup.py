"""Test line deduplication against a brute-force comparison of all line pairs."""

import random
import re
from itertools import combinations

from pyspark.sql import functions as F

from ordertide.llm import buckets, line_dedup
from ordertide.llm.line_dedup import (
    LineSimilarity,
    _compute_line_signatures,
    drop_repeated_lines,
)
from ordertide.session import default_settings
from tests.llm.corpora import (
    documents,
    apply_random_edits,
    reference_connected_components,
    prose,
    with_conflicting_columns,
)
from tests.llm.traffic import measure_total_shuffle_rows, measure_max_shuffle_bytes
from tests.rows import values

# Use enough LSH bands that no similar pair is missed, so results can be compared exactly.
HIGH_RECALL_SIMILARITY = LineSimilarity(band_rows=2, recall=1 - 1e-7)


def deduplicate_lines_brute_force(texts):
    lines_by_pos = {
        (doc_id, line_number): normalized
        for doc_id, text in enumerate(texts)
        for line_number, line in enumerate(text.split("\n"))
        if (normalized := line.lower().strip(" \t\r"))
    }
    shingles = {
        line: {line[i : i + 8] for i in range(len(line) - 7)}
        for line in lines_by_pos.values()
    }
    similar_pairs = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if 5 * len(shingles[a] & shingles[b]) >= 4 * len(shingles[a] | shingles[b]) > 0
    ]
    component_ids = reference_connected_components(shingles, similar_pairs)
    first_seen = {}
    duplicates = {
        pos
        for pos, line in lines_by_pos.items()
        if first_seen.setdefault(component_ids[line], pos) != pos
    }
    return [
        "\n".join(
            line
            for i, line in enumerate(text.split("\n"))
            if (doc_id, i) not in duplicates
        )
        for doc_id, text in enumerate(texts)
    ]


def test_keeps_one_line_per_component(spark, monkeypatch):
    monkeypatch.setattr(buckets, "SLICE_ROWS", 16)
    rng = random.Random(3)
    original = prose(rng, 40)
    edit_chain = [prose(rng, 40)]
    variants = [apply_random_edits(rng, original, rng.randrange(6)) for _ in range(150)]
    for _ in range(25):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 2))
    unrelated = [prose(rng, rng.randrange(1, 60)) for _ in range(150)]
    lines = (
        variants
        + edit_chain
        + unrelated
        + [apply_random_edits(rng, line, 1) for line in unrelated[:60]]
    )
    rng.shuffle(lines)
    texts = ["\n".join(lines[i : i + 4]) for i in range(0, len(lines), 4)]
    deduped_df = drop_repeated_lines(documents(spark, texts), HIGH_RECALL_SIMILARITY)
    assert values(deduped_df, "doc_id", "text") == list(
        enumerate(deduplicate_lines_brute_force(texts))
    )


def test_default_bands_have_high_recall_and_no_false_positives(spark):
    rng = random.Random(4)
    lines = [prose(rng, 50) for _ in range(300)]
    texts = [f"{line}\n{apply_random_edits(rng, line, 3)}" for line in lines]
    expected = {
        i
        for i, text in enumerate(texts)
        if deduplicate_lines_brute_force([text]) != [text]
    }
    changed_df = drop_repeated_lines(documents(spark, texts)).filter(
        "lines_removed > 0"
    )
    actual = set(values(changed_df, "doc_id"))
    assert actual <= expected and len(actual) >= 0.99 * len(expected) > 100


def test_handles_edge_case_rows_as_documented(spark):
    line = "Ünïcode 😀 and enough other words to have shingles"
    rows = [
        (None, f"{line}\nonly here"),
        (1, None),
        (2, ""),
        (3, " \n\n\t"),
        (4, f"ok\n\n{line}\r\nOK\nno"),
        (5, f"  {line.upper()}"),
        (6, "twice\nok"),
        (6, "twice\nok"),
        (7, "\n".join(["a banner that fills a very long text"] * 30_000)),
    ]
    input_df = with_conflicting_columns(documents(spark, rows))
    deduped_df = drop_repeated_lines(input_df)
    assert deduped_df.columns == input_df.columns
    assert values(deduped_df, "doc_id", "text", "lines_removed", "row") == [
        (None, "only here", 1, "mine"),
        (1, None, 0, "mine"),
        (2, "", 0, "mine"),
        (3, " \n\n\t", 0, "mine"),
        (4, f"ok\n\n{line}\r\nno", 1, "mine"),
        (5, "", 1, "mine"),
        (6, "twice", 1, "mine"),
        (6, "twice", 1, "mine"),
        (7, "a banner that fills a very long text", 29_999, "mine"),
    ]


def test_compares_long_lines_without_truncation(spark):
    rng = random.Random(5)
    prefix, suffix, other_suffix = (
        prose(rng, 12_000, vocabulary=10**7) for _ in range(3)
    )
    texts = [
        f"{prefix} {suffix}",
        f"{prefix} {other_suffix}",
        apply_random_edits(rng, f"{prefix} {suffix}", 200),
    ]
    deduped_df = drop_repeated_lines(documents(spark, texts))
    assert values(deduped_df, "doc_id", "lines_removed") == [(0, 0), (1, 0), (2, 1)]


def test_deduplicates_long_lines_with_few_distinct_shingles(spark):
    texts = [
        f"{word * 400}\n{word * 3000}"
        for word in ("the ", "a ", "buy now! ", "=", "-*")
    ]
    assert (
        values(drop_repeated_lines(documents(spark, texts)), "lines_removed") == [1] * 5
    )


def test_default_bands_have_high_recall_for_short_lines_at_threshold(spark):
    # A 12-character line has five shingles; dropping the last character leaves four (Jaccard 0.8).
    rng = random.Random(6)
    lines = [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=12)) for _ in range(3000)
    ]
    deduped_df = drop_repeated_lines(
        documents(spark, [f"{line}\n{line[:-1]}" for line in lines])
    )
    assert deduped_df.filter("lines_removed = 1").count() >= 0.97 * len(lines)


def test_unchanged_texts_are_not_shuffled_for_rewrite(spark):
    rng = random.Random(7)
    texts = [prose(rng, 300, vocabulary=10**7) for _ in range(200)]
    deduped_df = drop_repeated_lines(documents(spark, [*texts, "twice\ntwice"]))
    with default_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        rows, shuffle_bytes = measure_max_shuffle_bytes(
            spark, lambda: values(deduped_df, "doc_id", "text")
        )
    assert rows == list(enumerate([*texts, "twice"]))
    assert shuffle_bytes < sum(map(len, texts)) / 10


def test_texts_without_candidates_are_not_shuffled_for_comparison(spark):
    rng = random.Random(8)
    texts = [prose(rng, 2000, vocabulary=10**7) for _ in range(40)]
    line = prose(rng, 50)
    input_df = documents(spark, [*texts, f"{line}\n{line.upper()}!"])
    with default_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        deduped_df, shuffle_bytes = measure_max_shuffle_bytes(
            spark, lambda: drop_repeated_lines(input_df)
        )
    assert values(deduped_df, "doc_id", "text") == list(enumerate([*texts, line]))
    assert shuffle_bytes < sum(map(len, texts)) / 4


def test_exact_duplicate_lines_are_grouped_only_once(spark):
    rng = random.Random(9)
    lines = [prose(rng, 20, vocabulary=10**7) for _ in range(2000)]
    input_df = documents(spark, ["\n".join(lines), lines[0]])
    deduped_df, shuffle_rows = measure_total_shuffle_rows(
        spark, lambda: drop_repeated_lines(input_df)
    )
    assert values(deduped_df, "doc_id", "lines_removed") == [(0, 0), (1, 1)]
    # Each line is shuffled once for its signature, once to group duplicates, and once per LSH band.
    assert shuffle_rows < (LineSimilarity().bands + 3) * len(lines)


def test_signature_aggregation_uses_single_grouping_key(spark, capsys):
    text = "A line with several shingles\n\nok\na line with several shingles"
    input_df = documents(spark, [(None, text), (1, text), (1, text)])
    keyed_df = input_df.selectExpr("*", "xxhash64(doc_id, text) AS document")
    signatures_df = _compute_line_signatures(keyed_df, LineSimilarity())
    signatures_df.explain()
    grouping_keys = re.findall(
        r"HashAggregate\(keys=\[(.*?)\]", capsys.readouterr().out
    )
    assert grouping_keys and not any("," in key_list for key_list in grouping_keys)
    positions = [
        (doc_id, line_number) for doc_id in (None, 1) for line_number in (0, 2, 3)
    ]
    assert values(signatures_df, "doc_id", "number") == positions
    assert signatures_df.select("node", "buckets").distinct().count() == 2


def test_signature_codegen_stays_within_jit_method_size_limit(spark, capsys):
    keyed_df = documents(spark, ["one line"]).selectExpr(
        "*", "xxhash64(doc_id, text) AS document"
    )
    with default_settings(spark, line_dedup._MINHASH_SPARK_CONF):
        signatures_df = _compute_line_signatures(keyed_df, LineSimilarity())
        assert [len(row.buckets) for row in signatures_df.collect()] == [
            LineSimilarity().bands
        ]
        signatures_df.explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert len(method_sizes) >= 2 and max(map(int, method_sizes)) <= 8000


def test_trims_only_lines_with_leading_or_trailing_whitespace(spark, monkeypatch):
    df = documents(spark, ["A \tÜ", " A", "A ", "\tA", "A\t", "\rA", "A\r"])
    assert values(
        df.select(line_dedup._normalize_line(df.text).alias("line")), "line"
    ) == [
        *["a"] * 6,
        "a \tü",
    ]
    monkeypatch.setattr(F, "btrim", lambda *_: F.lit("trimmed"))
    assert values(
        df.filter(line_dedup._normalize_line(df.text) != "trimmed"), "doc_id"
    ) == [0]
