"""A five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the input table directory. All
stages except the last preserve the input columns. Null and empty texts pass through the first
three stages and are dropped during mixing because they have no tokens. Duplicate rows are removed
by the third stage. Empty input produces empty output.
"""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertide.llm import queries
from ordertide.llm.frames import WORD_PATTERN
from ordertide.llm.jaccard_join import ShingleSimilarity, drop_near_duplicates
from ordertide.llm.line_dedup import drop_repeated_lines
from ordertide.llm.mixing import mix_sources
from ordertide.llm.packing import pack_documents
from ordertide.llm.toxicity import fit_toxicity_model
from ordertide.session import new_work_folder

MIX_SHARE = 0.8


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a toxicity classifier on the labelled documents and drop those it scores as toxic."""
    model = fit_toxicity_model(
        docs, queries.read_training_labels(spark, sf_dir, "toxic")
    )
    return docs.filter(model.score("text") < queries.TOXIC_FROM)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines across the corpus and drop documents left with no words as a result."""
    deduped_df = drop_repeated_lines(
        docs.select("doc_id", "text", _non_text_columns().alias("given"))
    )
    updated_row = (
        F.col("given")
        .withField("text", F.col("text"))
        .withField("n_chars", F.length("text").cast("long"))
    )
    filtered_df = deduped_df.filter(
        (F.col("lines_removed") == 0) | F.col("text").rlike(WORD_PATTERN)
    )
    return filtered_df.select(updated_row.alias("row")).select("row.*")


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates (80% Jaccard similarity on five-word shingles), keeping the first."""
    return drop_near_duplicates(docs, ShingleSimilarity(width=5, percent=80))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample 80% of the tokens using the project's mixing recipe, without repeating documents."""
    input_df = docs.select(
        "doc_id", "text", "lang", "source", _non_text_columns().alias("given")
    )
    mixed_df = mix_sources(input_df, replace(queries.RECIPE, max_epochs=1), MIX_SHARE)
    restored_row = F.col("given").withField("text", F.col("text"))
    return mixed_df.select(restored_row.alias("row")).select("row.*")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and return token ID chunks with their packed sequence positions."""
    return pack_documents(
        docs, queries.tokenizer_file(), queries.WINDOW_TOKENS, queries.END_ID
    )


PIPELINE_STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("jaccard_join", remove_near_duplicates),
    ("mixing", mix_to_weights),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each output as Parquet to the shared work folder."""
    docs = queries.read_table(spark, sf_dir, "documents")
    work_dir = new_work_folder(spark, "corpus")
    for name, stage in PIPELINE_STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{work_dir}/{name}")
        docs = spark.read.parquet(f"{work_dir}/{name}")
    return docs


def _non_text_columns() -> Column:
    """Wrap the row in a struct, with blank text, so operators cannot overwrite its columns."""
    return F.struct("*").withField("text", F.lit(""))
