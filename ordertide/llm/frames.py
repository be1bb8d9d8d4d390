"""Intermediate table and join helpers shared by the corpus operators."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertide.operators.skew import hot_key_threshold, lookup
from ordertide.session import default_settings
from ordertide.sources.scratch import Materializer, scratch_tables

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_BITMAP_FILTER_WORDS = 1 << 17
_STEP_SETTINGS = {
    # A step's shuffle files are no longer needed once its output is written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Use a shuffled hash join to avoid sorting texts when every build-side partition is small.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Intermediate tables hold mostly hashes, which do not benefit from dictionary encoding.
    "parquet.enable.dictionary": "false",
}


@contextmanager
def stored_steps(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function that writes an intermediate result to shared storage and reads it back.

    Losing an executor recomputes only its part of the current step, and only that step has shuffle
    files. The tables are deleted on exit, so materialize the final result inside the block.
    """
    with default_settings(spark, _STEP_SETTINGS), scratch_tables(spark) as store:
        yield store


def document_key() -> Column:
    """Return a non-null 64-bit hash of id and text, shared only by duplicate documents."""
    return F.xxhash64("doc_id", "text")


def prefilter_by_bitmap(
    df: DataFrame, keys_df: DataFrame, key: str, how: str = "left_semi"
) -> DataFrame:
    """Keep rows whose hash column ``key`` is in ``keys_df``, allowing some false positives.

    ``left_anti`` returns the complement. Broadcasting a bounded-size bitmap avoids shuffling rows
    that cannot match in a later join.
    """
    word_index = F.shiftright(key, 6).bitwiseAND(_BITMAP_FILTER_WORDS - 1)
    bit_mask = F.expr(f"shiftleft(1L, int({key} & 63))")
    bitmap = keys_df.groupBy(word_index.alias("screen_word")).agg(
        F.bit_or(bit_mask).alias("screen_bits")
    )
    is_set = (word_index == F.col("screen_word")) & (
        bit_mask.bitwiseAND(F.col("screen_bits")) != 0
    )
    return df.join(F.broadcast(bitmap), is_set, how)


def skew_aware_join(
    df: DataFrame, lookup_df: DataFrame, key: str, count_col: str, how: str = "inner"
) -> DataFrame:
    """Join to a materialized ``lookup_df`` whose ``count_col`` counts each key's rows in ``df``.

    Rows with hot keys, which would each fill a shuffle partition, are joined without a shuffle.
    """
    threshold = hot_key_threshold(
        df.sparkSession, lookup_df.agg(F.sum(count_col)).scalar()
    )
    hot_keys = [
        row[key]
        for row in lookup_df.filter(F.col(count_col) >= threshold).select(key).collect()
    ]
    return lookup(
        df, lookup_df, [key], F.col(key).isin(hot_keys) if hot_keys else None, how
    )


def select_most_frequent(df: DataFrame, count_col: str, limit: int) -> DataFrame:
    """Return up to ``limit`` rows of a materialized table with the highest positive ``count_col``.

    The cutoff comes from a log-scale histogram of a few hundred bins, which avoids a global sort.
    """
    log_bin = F.floor(8 * F.log2(count_col))
    histogram = dict(sorted(df.groupBy(log_bin).count().collect(), reverse=True))
    cumulative_counts = zip(histogram, accumulate(histogram.values()), strict=True)
    return df.filter(
        log_bin.isin([bin_id for bin_id, total in cumulative_counts if total <= limit])
    )
