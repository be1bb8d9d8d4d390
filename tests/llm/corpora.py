"""Small synthetic test corpora and pure-Python reference implementations of the operators."""

import random
import re
from collections.abc import Hashable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.rows import make_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Column names that the operators use internally, plus two that need quoting.
CONFLICTING_COLUMNS = (
    "row document node other bucket label score held_out tokens epoch domain leaf number part rare "
    "size content removed lines_removed repeat given shard start length ids spans vector usable "
    "n_tokens component_id a.b `c`"
).split()


def documents(spark: SparkSession, texts: Iterable) -> DataFrame:
    """Build a documents DataFrame from row tuples, or from plain texts with their index as ID."""
    rows = (
        text if isinstance(text, tuple) else (i, text) for i, text in enumerate(texts)
    )
    return make_df(spark, DOCUMENT_SCHEMA, rows)


def labels(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return make_df(spark, "doc_id long, label int", rows)


def embeddings(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return make_df(spark, "vec_id long, embedding array<float>", rows)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit("mine").alias(name) for name in CONFLICTING_COLUMNS))


def prose(draw: random.Random, words: int, vocabulary: int = 2000) -> str:
    """Generate text from synthetic words with a Zipf-like frequency distribution."""
    syllables = "ka lo mi ne su ra ti vo be da fu go".split()

    def make_word(word_id: int) -> str:
        return syllables[word_id % 12] + (
            make_word(word_id // 12) if word_id >= 12 else ""
        )

    return " ".join(make_word(int(vocabulary ** draw.random())) for _ in range(words))


def apply_random_edits(draw: random.Random, text: str, num_edits: int) -> str:
    """Randomly replace, delete or insert words in the text."""
    words = text.split(" ")
    for _ in range(num_edits):
        pos = draw.randrange(len(words))
        words[pos : pos + draw.choice([0, 1, 1])] = prose(
            draw, draw.choice([0, 1, 1])
        ).split()
    return " ".join(words)


def words_of(text: str | None) -> list[bytes]:
    return re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())


def reference_connected_components[Node: Hashable](
    nodes: Iterable[Node], edges: Iterable[tuple[Node, Node]]
) -> dict[Node, Node]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
