"""Predefined corpus jobs over a directory's ``documents``, ``labels`` and ``embeddings`` tables."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertide.llm.bundles import count_bundles
from ordertide.llm.context_mixing import fit_context_mixing
from ordertide.llm.credentials import RULES, find_credentials
from ordertide.llm.embedding_dedup import find_near_duplicate_vectors
from ordertide.llm.frames import document_key
from ordertide.llm.impact_search import quantize_embeddings, search_top_k
from ordertide.llm.jaccard_join import ShingleSimilarity, cluster_similar_documents
from ordertide.llm.line_dedup import drop_repeated_lines
from ordertide.llm.mixing import MixConfig, mix_sources
from ordertide.llm.packing import pack_documents
from ordertide.llm.quality import fit_quality_model
from ordertide.llm.toxicity import fit_toxicity_model
from ordertide.llm.unigram import with_unigram_scores
from ordertide.sources.inputs import input_path

GOOD_FROM = 0.3
TOXIC_FROM = 0.5
WINDOW_TOKENS = 1024
END_ID = 0

# Default mix: four curated sources and four book sources are upweighted relative to the web crawl.
RECIPE = MixConfig(
    domains={f"src{i}": "curated" if i <= 4 else "books" for i in range(1, 9)},
    other_domain="web",
    weights={
        "domain": {"web": 0.5, "curated": 0.3, "books": 0.2},
        "lang": {"en": 8.0, "de": 3.0, "fr": 3.0, "es": 2.0},
        "source": {"src0": 4.0},
    },
    max_epochs=2,
    seed=17,
)


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read one of the corpus tables."""
    return spark.read.parquet(input_path(data_dir, table))


def read_training_labels(spark: SparkSession, data_dir: str, column: str) -> DataFrame:
    """Read one column of ``labels`` as ``label``, excluding the 20% of ids that are held out."""
    labels = read_table(spark, data_dir, "labels").filter(~_in_fold(0, of=5))
    return labels.select("doc_id", F.col(column).alias("label"))


def tokenizer_file() -> str:
    """Return the path of the 50,000-token byte-level BPE tokenizer in ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's probability of good quality, training without the held-out labels."""
    documents = read_table(spark, data_dir, "documents")
    model = fit_quality_model(
        documents, read_training_labels(spark, data_dir, "quality")
    )
    return _classify_by_threshold(
        model.with_scores(documents.select("doc_id", "text")), GOOD_FROM
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's probability of being toxic, training without the held-out labels."""
    documents = read_table(spark, data_dir, "documents")
    model = fit_toxicity_model(
        documents, read_training_labels(spark, data_dir, "toxic")
    )
    return _classify_by_threshold(
        documents.withColumn("score", model.score("text")), TOXIC_FROM
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every document with exact and near duplicates of earlier lines removed."""
    documents = drop_repeated_lines(read_table(spark, data_dir, "documents"))
    return documents.withColumn("n_chars", F.length("text").cast("long"))


def credential_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's strong-match counts and digest, and all spans as kind:start:end."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(formatted, ",")

    strong_kinds = [rule.kind for rule in RULES if rule.strong]
    return find_credentials(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in strong_kinds
        ),
        F.sha2(format_spans(filter_spans(*strong_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        F.size(F.filter("spans", lambda span: span["linked"]))
        .cast("long")
        .alias("n_linked"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under the context-mixing and unigram models.

    One of seven folds is held out from training.
    """
    documents = read_table(spark, data_dir, "documents")
    is_held_out = _in_fold(2, of=7)
    keyed = documents.select("doc_id", "text", document_key().alias("document"))
    flagged = keyed.withColumn("held_out", is_held_out)
    num_bundles = count_bundles(documents)
    model = fit_context_mixing(documents.filter(~is_held_out), bundles=num_bundles)
    mixing_scores = model.with_scores(keyed, bundles=num_bundles)
    unigram_scores = with_unigram_scores(
        flagged, ~F.col("held_out"), bundles=num_bundles
    )
    return unigram_scores.join(
        mixing_scores.drop("doc_id").dropDuplicates(["document"]), "document"
    ).select(
        *("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score"),
        F.col("log10_probability").alias("score"),
        "bits",
        "bits_per_byte",
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's link count, component and keep flag at a cosine threshold of 0.95."""
    return find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), threshold=0.95
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a corpus-sized mix using ``RECIPE``, with one row per document occurrence."""
    return mix_sources(read_table(spark, data_dir, "documents"), RECIPE, budget=1.0)


def shingle_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose four-word shingles have a Jaccard similarity of at least 85%."""
    documents = read_table(spark, data_dir, "documents")
    return cluster_similar_documents(documents, ShingleSimilarity(width=4, percent=85))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document segment's position in the packed sequences and its token id checksum."""
    documents = read_table(spark, data_dir, "documents")
    return pack_documents(documents, tokenizer_file(), WINDOW_TOKENS, END_ID).select(
        *("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32")),
        *("doc_tokens", "sequence_id", "offset"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five vectors by inner product for every 50th id, quantized in steps of 1/256."""
    vectors = quantize_embeddings(read_table(spark, data_dir, "embeddings"), scale=256)
    return search_top_k(vectors, vectors.filter(F.col("vec_id") % 50 == 0), k=5)


def _in_fold(fold: int, of: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` assigns a row to ``fold``. Null ids match no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _classify_by_threshold(documents: DataFrame, threshold: float) -> DataFrame:
    scored = documents.select("doc_id", _in_fold(0, of=5).alias("held_out"), "score")
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
