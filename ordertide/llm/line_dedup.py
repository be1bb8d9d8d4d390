"""Remove duplicate and near-duplicate lines across a corpus using only DataFrame operations.

Each line gets a MinHash signature of its character shingles. Lines that share an LSH band become
candidate pairs, which are verified by exact Jaccard similarity. Union-find groups the verified
edges into connected components, and one line per component is kept.
"""

import math
import random
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordertide.llm import buckets
from ordertide.llm.frames import (
    document_key,
    skew_aware_join,
    prefilter_by_bitmap,
    stored_steps,
)
from ordertide.llm.union_find import find_roots
from ordertide.session import default_settings, materialize
from ordertide.sources.scratch import Materializer

_WHITESPACE_CHARS = " \t\r"
_SHINGLES_PER_ROW = 8
_PARITY_WORDS = 16
_MINHASH_SPARK_CONF = {
    # The JVM does not JIT-compile larger methods, so Spark must split the code for long signatures.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Every shingle looks up its line, so a task's lines should all fit the fast aggregation map.
    "spark.sql.codegen.aggregate.fastHashMap.capacityBit": "19",
    # A shingle updates only one slot, so a method call per slot is not worth the overhead.
    "spark.sql.codegen.aggregate.splitAggregateFunc.enabled": "false",
}


@dataclass(frozen=True)
class LineSimilarity:
    """Lines match if their sets of ``width``-character shingles reach a Jaccard ``threshold``.

    Each LSH band has ``band_rows`` hashes. The band count is chosen so that a pair at the threshold
    becomes a candidate with probability ``recall``; recall is higher for more similar pairs.
    """

    width: int = 8
    threshold: float = 0.8
    band_rows: int = 4
    recall: float = 0.99
    seed: int = 0

    @property
    def bands(self) -> int:
        miss_probability = 1 - self.threshold**self.band_rows
        return (
            math.ceil(math.log(1 - self.recall, miss_probability))
            if miss_probability
            else 1
        )


def drop_repeated_lines(
    documents: DataFrame, similarity: LineSimilarity = LineSimilarity()
) -> DataFrame:
    """Return every row with duplicate lines dropped from ``text`` and a ``lines_removed`` count.

    Lines are split on line feeds and compared ignoring case and surrounding whitespace. In each
    component of similar lines, the first by ``doc_id`` (nulls last) and line number is kept. Blank
    lines are always kept, lines shorter than a shingle match only exact duplicates, and null and
    empty texts are unchanged. Rows with the same id and text count as one document and get the same
    result. Other columns pass through; an existing ``lines_removed`` column is replaced.
    """
    texts = documents.select("doc_id", "text", document_key().alias("document"))
    with stored_steps(documents.sparkSession) as store:
        with default_settings(documents.sparkSession, _MINHASH_SPARK_CONF):
            lines = store(_compute_line_signatures(texts, similarity))
        nodes = store(_aggregate_distinct_lines(lines, similarity.bands))
        roots = find_roots(
            _find_similarity_edges(texts, nodes, similarity, store), store
        )
        removals = materialize(_find_lines_to_remove(lines, nodes, roots, store))

    rows = documents.select(
        F.struct("*").alias("row"), document_key().alias("document")
    )
    removed_count = F.coalesce(F.array_size("removed"), F.lit(0))
    updated_row = (
        F.col("row")
        .withField("text", _remove_lines(F.col("row.text"), F.col("removed")))
        .withField("lines_removed", removed_count.cast("long"))
    )
    # Only documents that may have lines to remove are joined. The rest bypass the shuffle.
    affected_rows = prefilter_by_bitmap(rows, removals, "document").join(
        removals, "document", "left"
    )
    all_rows = affected_rows.unionByName(
        prefilter_by_bitmap(rows, removals, "document", "left_anti"), True
    )
    return all_rows.select(updated_row.alias("row")).select("row.*")


def _normalize_line(line: Column) -> Column:
    # Trimming decodes the whole line, so only trim lines with leading or trailing whitespace.
    needs_trim = reduce(
        or_, (line.startswith(char) | line.endswith(char) for char in _WHITESPACE_CHARS)
    )
    return F.when(
        needs_trim, F.btrim(F.lower(line), F.lit(_WHITESPACE_CHARS))
    ).otherwise(F.lower(line))


def _encode_utf16(line: Column | str) -> Column:
    """Encode a line as UTF-16 so shingles can be sliced by offset without scanning the prefix."""
    return F.encode(line, "UTF-16LE")


def _compute_line_signatures(texts: DataFrame, similarity: LineSimilarity) -> DataFrame:
    """Return each non-blank line's position, its hash as ``node``, and its LSH ``buckets``.

    Uses one-permutation hashing (Li, Owen and Zhang, 2012): each shingle contributes to the minimum
    of one slot only, and each empty slot is densified from the others in its own random order.
    Shingles are exploded and immediately aggregated, which benefits from code generation, whereas
    a higher-order array function would be interpreted.
    """
    shingle_bytes = 2 * similarity.width
    band_rows = similarity.band_rows
    rng = random.Random(similarity.seed)
    slots = [f"slot_{slot}" for slot in range(similarity.bands * band_rows)]
    densified = [F.coalesce(slot, *rng.sample(slots, len(slots))) for slot in slots]
    bands = [
        F.xxhash64(F.lit(i), *densified[i : i + band_rows])
        for i in range(0, len(slots), band_rows)
    ]
    starts = F.sequence(
        F.lit(1), F.greatest(F.length("units") - shingle_bytes + 1, F.lit(1)), F.lit(2)
    )
    min_hash_aggs = (
        f"min(hash) FILTER (WHERE slot = {i}) AS {name}" for i, name in enumerate(slots)
    )
    id_cols = "doc_id", "document", "number", "node"
    # Group shingles by a single key and read the line's id columns from its first shingle only.
    id_aggs = (f"min({name}) FILTER (WHERE start = 1) AS {name}" for name in id_cols)
    keys = {"node": F.xxhash64("line"), "place": F.xxhash64("document", "number")}
    numbered_lines = F.posexplode(F.split("text", "\n")).alias("number", "line")
    signatures = (
        texts.select("doc_id", "document", numbered_lines)
        .withColumn("line", _evaluate_once(_normalize_line(F.col("line"))))
        .filter(F.octet_length("line") > 0)
        .withColumns({**keys, "units": _encode_utf16("line")})
        .withColumn("start", F.explode(starts))
        .withColumn(
            "hash",
            F.hash(
                F.substring("units", "start", shingle_bytes), F.lit(similarity.seed)
            ),
        )
        .withColumn("slot", F.zeroifnull(F.shiftrightunsigned("hash", 1) % len(slots)))
        .groupBy("place")
        .agg(*map(F.expr, [*id_aggs, *min_hash_aggs]))
    )
    # Add one band at a time to keep the densification code small enough for whole-stage codegen.
    band_cols = [f"band_{i}" for i in range(len(bands))]
    for name, band in zip(band_cols, bands, strict=True):
        signatures = signatures.withColumn(name, _evaluate_once(band))
    return signatures.select(*id_cols, F.array(*band_cols).alias("buckets"))


def _aggregate_distinct_lines(lines: DataFrame, num_bands: int) -> DataFrame:
    """Return one row per ``node`` with one of its positions, its ``copies`` and ``buckets``."""
    position_aggs = F.min("document").alias("document"), F.min_by(
        "number", "document"
    ).alias("number")
    # Aggregate each element separately, because aggregating a whole array would require a sort.
    bucket_ids = F.array(
        *(F.first(F.col("buckets")[band]) for band in range(num_bands))
    )
    return lines.groupBy("node").agg(
        *position_aggs, F.count("*").alias("copies"), bucket_ids.alias("buckets")
    )


def _find_similarity_edges(
    texts: DataFrame, nodes: DataFrame, similarity: LineSimilarity, store: Materializer
) -> DataFrame:
    """Return verified edges connecting all similar lines that share an LSH bucket."""
    members = store(
        buckets.filter_shared_buckets(
            nodes.selectExpr("node", "explode(buckets) AS bucket")
        )
    )
    contents = store(_fetch_line_contents(texts, nodes, members, store))
    verify = partial(_filter_similar_pairs, contents=contents, similarity=similarity)
    pivot_edges, clusters = buckets.cluster_by_pivot(members, contents, verify, store)

    bitmaps = _build_parity_bitmaps(
        contents.filter(F.col("crowd") > buckets.SMALL_BUCKET), similarity.width
    )
    clusters = store(clusters.join(bitmaps, "node", "left"))
    candidates = buckets.generate_candidate_pairs(
        clusters, _passes_parity_filter(similarity.threshold)
    )
    return pivot_edges.union(
        verify(store(candidates.select(*buckets.canonical_pair_columns()).distinct()))
    )


def _fetch_line_contents(
    texts: DataFrame, nodes: DataFrame, members: DataFrame, store: Materializer
) -> DataFrame:
    """Return each bucket member's ``content``, ``copies`` and largest bucket size (``crowd``)."""
    line_refs = store(
        nodes.join(members.groupBy("node").agg(F.max("crowd").alias("crowd")), "node")
        .groupBy("document")
        .agg(
            F.collect_list(F.struct("node", "crowd", "copies", "number")).alias(
                "wanted"
            )
        )
    )

    def attach_content(lines: Column) -> Column:
        return F.transform(
            "wanted",
            lambda ref: ref.withField("content", _normalize_line(lines[ref["number"]])),
        )

    extracted_lines = F.inline(_bind_value(F.split("text", "\n"), attach_content))
    matched_texts = prefilter_by_bitmap(texts, line_refs, "document").join(
        line_refs, "document"
    )
    return matched_texts.select(extracted_lines).drop("number").distinct()


def _with_shingles(
    df: DataFrame, keys: list[str], line_cols: list[str], width: int
) -> DataFrame:
    """Replace each column in ``line_cols`` with an array of its 64-bit shingle hashes."""

    def last_start_sql(name: str) -> str:
        return f"greatest(length(`{name}`) - {2 * width - 1}, 1)"

    def hash_shingles(name: str) -> Column:
        starts = (
            f"least(start + {2 * step}, {last_start_sql(name)})"
            for step in range(_SHINGLES_PER_ROW)
        )
        shingles = (
            f"xxhash64(substring(`{name}`, {start}, {2 * width}))" for start in starts
        )
        return F.expr(f"array({', '.join(shingles)})")

    max_start_sql = f"array_max(array({', '.join(map(last_start_sql, line_cols))}))"
    return (
        df.select(*keys, *(_encode_utf16(name).alias(name) for name in line_cols))
        .withColumn(
            "start",
            F.expr(f"explode(sequence(1, {max_start_sql}, {2 * _SHINGLES_PER_ROW}))"),
        )
        .select(
            *keys,
            F.inline(
                F.array(
                    F.struct(*(hash_shingles(name).alias(name) for name in line_cols))
                )
            ),
        )
        .groupBy(*keys)
        .agg(*(F.flatten(F.collect_list(name)).alias(name) for name in line_cols))
    )


def _filter_similar_pairs(
    pairs: DataFrame, contents: DataFrame, similarity: LineSimilarity
) -> DataFrame:
    """Return the pairs whose exact Jaccard similarity meets the threshold."""
    pair_contents = buckets.join_pair_contents(pairs, contents)
    shingled = _with_shingles(
        pair_contents, ["node", "other"], ["left", "right"], similarity.width
    )
    # The summed sizes minus the intersection bound the union, so close pairs can skip computing it.
    overlap = F.col("common")
    threshold = similarity.threshold
    passes_lower_bound = (
        overlap / (F.size("left") + F.size("right") - overlap) >= threshold
    )
    passes_exact = overlap / F.size(F.array_union("left", "right")) >= threshold
    overlap_expr = _evaluate_once(F.size(F.array_intersect("left", "right")))
    return (
        shingled.withColumn("common", overlap_expr)
        .filter(passes_lower_bound | passes_exact)
        .select("node", "other")
    )


def _build_parity_bitmaps(contents: DataFrame, width: int) -> DataFrame:
    """Return each line's count of distinct ``shingles`` and a bitmap where each flips one bit."""
    parity_words = (
        F.expr(f"bit_xor(if(shiftright(bit, 6) = {word}, shiftleft(1L, bit & 63), 0L))")
        for word in range(_PARITY_WORDS)
    )
    return (
        _with_shingles(contents.repartition("node"), ["node"], ["content"], width)
        .select("node", F.explode(F.array_distinct("content")).alias("shingle"))
        .select(
            "node",
            F.pmod("shingle", F.lit(64 * _PARITY_WORDS)).cast("int").alias("bit"),
        )
        .groupBy("node")
        .agg(F.count("*").alias("shingles"), F.array(*parity_words).alias("parity"))
    )


def _passes_parity_filter(threshold: float) -> Column:
    """Return a predicate that is false only if the bitmaps prove a pair is below the threshold.

    Each differing bit implies at least one shingle that the two lines do not share.
    """
    hamming_distance = sum(
        F.expr(f"bit_count(a.parity[{word}] ^ b.parity[{word}])")
        for word in range(_PARITY_WORDS)
    )
    min_differences = F.greatest(
        hamming_distance, F.expr("abs(a.shingles - b.shingles)")
    )
    max_allowed = F.ceil(
        F.expr("a.shingles + b.shingles") * (1 - threshold) / (1 + threshold)
    )
    return F.coalesce(min_differences <= max_allowed, F.lit(True))


def _find_lines_to_remove(
    lines: DataFrame, nodes: DataFrame, roots: DataFrame, store: Materializer
) -> DataFrame:
    """Return the line numbers to drop, as ``removed``, for each affected ``document``."""
    duplicate_nodes = store(
        nodes.selectExpr("node", "copies AS count")
        .join(roots, "node", "left")
        .filter("count > 1 OR root IS NOT NULL")
        .withColumn("root", F.coalesce("root", "node"))
    )
    occurrences = store(
        skew_aware_join(lines.drop("buckets"), duplicate_nodes, "node", "count")
    )
    first_position = F.min(F.struct(F.isnull("doc_id"), "doc_id", "document", "number"))
    first_occurrences = (
        occurrences.groupBy("root").agg(first_position.alias("first")).select("first.*")
    )
    return (
        occurrences.join(first_occurrences, ["document", "number"], "left_anti")
        .groupBy("document")
        .agg(F.collect_list("number").alias("removed"))
    )


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    def join_remaining(lines: Column) -> Column:
        remaining_numbers = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), line_numbers
        )
        return F.array_join(
            F.transform(remaining_numbers, lambda number: lines[number]), "\n"
        )

    return F.when(line_numbers.isNull(), text).otherwise(
        _bind_value(F.split(text, "\n"), join_remaining)
    )


def _evaluate_once(value: Column) -> Column:
    """Wrap ``value`` in a generator so Catalyst does not inline it into every reference."""
    return F.explode(F.array(value))


def _bind_value(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if a lambda reads it per element."""
    return F.transform(F.array(value), func)[0]
