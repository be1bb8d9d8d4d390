"""Compact, mergeable sketches for approximate queries."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordertide.functions.orders import null_as_false

# 2^14 registers: at most 16 KB per sketch and a standard error of 0.8 percent.
_DISTINCT_PRECISION = 14

# The relative rank error of a percentile is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 2000

# With this many counters, the count error is below 0.05 percent of the total row count.
_FREQUENT_COUNTERS = 4096
_MERGE_GROUPS = 256

_BLOCK_WORDS = 8
_WORD_BITS = 64


def daily_distinct_sketches(df: DataFrame, date_col: str, value_col: str) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of the distinct values for each day."""
    return df.groupBy(date_col).agg(
        F.hll_sketch_agg(value_col, _DISTINCT_PRECISION).alias("sketch")
    )


def trailing_distinct_counts(
    sketches_df: DataFrame, date_col: str, days: int
) -> DataFrame:
    """Estimate daily (``on_day``) and trailing (``in_window``) distinct counts from sketches."""
    is_window_end = F.col("window_end") == F.col(date_col)
    return (
        sketches_df.withColumn(
            "window_end",
            F.explode(F.sequence(date_col, F.date_add(date_col, days - 1))),
        )
        .groupBy("window_end")
        .agg(
            F.max(F.when(is_window_end, F.hll_sketch_estimate("sketch"))).alias(
                "on_day"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("in_window"),
        )
        .filter(F.isnotnull("on_day"))
        .withColumnRenamed("window_end", date_col)
    )


def approximate_percentiles(
    df: DataFrame, key: str, value_col: str, percentiles: Sequence[int]
) -> DataFrame:
    """Return the estimated value per key and ``percentile``, with the key's exact ``size``."""
    probabilities = [percentile / 100 for percentile in percentiles]
    aggregated_df = df.groupBy(key).agg(
        F.count(value_col).alias("size"),
        F.percentile_approx(value_col, probabilities, _RANK_ACCURACY).alias(value_col),
    )
    estimates = F.explode(F.map_from_arrays(F.lit(list(percentiles)), value_col))
    exploded_df = aggregated_df.select(
        key, "size", estimates.alias("percentile", value_col)
    )
    return exploded_df.select(key, "percentile", "size", value_col)


def frequent_values(
    df: DataFrame, columns: Sequence[str], min_share: float
) -> DataFrame:
    """Find the values estimated to occur in at least ``min_share`` of a column's non-null rows.

    All ``columns`` must share a type. They are read in one scan, and only sketches are shuffled.
    Sketches are merged in two stages so that no task receives one from every task of a large scan.
    """
    unpivoted_df = df.unpivot([], list(columns), "key_name", "key_value").dropna()
    max_items_tracked = F.lit(_FREQUENT_COUNTERS)
    partial_sketches_df = unpivoted_df.groupBy(
        "key_name", (F.spark_partition_id() % _MERGE_GROUPS)
    ).agg(
        F.call_function(
            "approx_top_k_accumulate", F.col("key_value"), max_items_tracked
        ).alias("sketch"),
        F.count("*").alias("total_rows"),
    )
    merged_sketches_df = partial_sketches_df.groupBy("key_name").agg(
        F.call_function(
            "approx_top_k_combine", F.col("sketch"), max_items_tracked
        ).alias("sketch"),
        F.sum("total_rows").alias("total_rows"),
    )
    top_k = F.lit(math.ceil(1 / min_share))
    estimates = F.call_function("approx_top_k_estimate", F.col("sketch"), top_k)
    return merged_sketches_df.select(
        "key_name",
        F.inline(estimates).alias("key_value", "estimated_rows"),
        "total_rows",
    ).filter(F.col("estimated_rows") >= F.col("total_rows") * min_share)


@dataclass(frozen=True)
class BloomTable:
    """A blocked Bloom filter stored as a table, so it does not have to fit on a single machine.

    A key sets one bit in each of the eight words of one 512-bit block (Putze, Sanders and Singler,
    "Cache-, hash- and space-efficient Bloom filters", 2007). ``blocks`` can be stored and passed
    to :meth:`load`.
    """

    blocks: DataFrame
    block_count: int

    @classmethod
    def build(cls, df: DataFrame, key: str, bits_per_key: int = 14) -> "BloomTable":
        """Build a filter on ``key``. At 14 bits per key, the false positive rate is about 0.2%."""
        key_count = df.agg(F.approx_count_distinct(key, 0.03)).first()[0]
        block_count = max(
            1, math.ceil(key_count * bits_per_key / (_BLOCK_WORDS * _WORD_BITS))
        )
        blocks_df = df.groupBy(_bloom_block_index(key, block_count).alias("block")).agg(
            *(
                F.bit_or(mask).alias(word_col)
                for word_col, mask in _bloom_bit_masks(key).items()
            )
        )
        return cls(
            blocks_df.withColumn("block_count", F.lit(block_count).cast("long")),
            block_count,
        )

    @classmethod
    def load(cls, blocks_df: DataFrame) -> "BloomTable":
        """Load a filter from the stored ``blocks`` of an earlier :meth:`build`."""
        first_row = blocks_df.select("block_count").first()
        return cls(blocks_df, first_row.block_count if first_row else 1)

    def screen(self, keys_df: DataFrame, key: str, flag_col: str) -> DataFrame:
        """Add a membership flag to distinct keys; false means the key is definitely absent."""
        bit_checks = (
            F.col(word_col).bitwiseAND(mask) != 0
            for word_col, mask in _bloom_bit_masks(key).items()
        )
        return (
            keys_df.withColumn("block", _bloom_block_index(key, self.block_count))
            .join(self.blocks, "block", "left")
            .select(
                *keys_df.columns,
                null_as_false(reduce(and_, bit_checks)).alias(flag_col),
            )
        )


def _bloom_block_index(key: str, block_count: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(block_count))


def _bloom_bit_masks(key: str) -> dict[str, Column]:
    """Return a one-bit mask per word, each positioned by six bits of a second, independent hash."""
    key_hash = F.xxhash64(key, F.lit(1))
    one = F.lit(1).cast("long")
    return {
        f"word_{index}": F.call_function(
            "shiftleft",
            one,
            F.shiftright(key_hash, 6 * index).bitwiseAND(_WORD_BITS - 1).cast("int"),
        )
        for index in range(_BLOCK_WORDS)
    }
