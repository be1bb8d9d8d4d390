"""Data skew handling for joins and windows.

Aggregations need no special handling, as partial aggregation reduces hot keys before the shuffle.
Joins and windows shuffle whole rows by key, so hot keys are detected first and processed in a
separate branch that never moves them to one task. Both branches are exact: the split affects only
the query plan, never the result.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordertide.session import materialize, get_shuffle_partitions

MAX_BROADCAST_ROWS = 500_000

_SAMPLE_FRACTION = 0.01
_MIN_HOT_ROWS = 2_000


def hot_key_threshold(spark: SparkSession, total_rows: Column) -> Column:
    """Return the row count at which a key is considered hot.

    This is half an average shuffle partition, but at least ``_MIN_HOT_ROWS``, so there are at most
    twice as many hot keys as shuffle partitions regardless of the input size.
    """
    return F.greatest(
        total_rows / (2 * get_shuffle_partitions(spark)), F.lit(_MIN_HOT_ROWS)
    )


def build_hot_key_filter(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate for keys frequent enough to skew a shuffle, or None if there are none.

    Row counts are estimated from the key hashes of a 1% sample, which reads only the key columns.
    Only the hashes of hot keys are collected to the driver.
    """
    key_hash = F.xxhash64(*(F.col(key).cast(df.schema[key].dataType) for key in keys))
    key_counts_df = (
        df.sample(fraction=_SAMPLE_FRACTION, seed=0)
        .groupBy(key_hash.alias("fingerprint"))
        .agg((F.count("*") / _SAMPLE_FRACTION).alias("size"))
    )
    threshold = hot_key_threshold(
        df.sparkSession, key_counts_df.agg(F.sum("size")).scalar()
    )
    hot_hashes = [
        hash_value
        for hash_value, _ in key_counts_df.filter(F.col("size") >= threshold).collect()
    ]
    return key_hash.isin(hot_hashes) if hot_hashes else None


def has_hot_keys(df: DataFrame, keys: Sequence[str]) -> bool:
    """Return whether any key is hot, so a window needs pre-aggregation and an extra shuffle."""
    return build_hot_key_filter(df, keys) is not None


def repartition_to_cores(df: DataFrame) -> DataFrame:
    """Repartition a scan that has fewer partitions than cores, ahead of expensive per-row work."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(num_cores) if df.rdd.getNumPartitions() < num_cores else df


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    is_hot: Column | None,
    how: str = "left",
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, which has one row per key and may be as large as ``df``.

    Keys matching ``is_hot`` (see :func:`build_hot_key_filter`) use a broadcast join, so only the
    remaining keys are shuffled. ``how`` must be an inner join or any kind of left join.
    """
    join_keys = list(keys)
    if is_hot is None:
        return df.join(lookup_df, join_keys, how)
    hot_joined_df = df.filter(is_hot).join(
        F.broadcast(lookup_df.filter(is_hot)), join_keys, how
    )
    return df.filter(~is_hot).join(lookup_df, join_keys, how).unionByName(hot_joined_df)


def with_group_aggregate(
    df: DataFrame, keys: Sequence[str], output_col: str, agg_expr: Column
) -> DataFrame:
    """Add ``output_col``: ``agg_expr`` over the rows with the same keys, treating nulls as equal.

    Non-hot keys use one shuffle and a window. Each hot key is aggregated to one row and broadcast
    back, so its rows are not shuffled.
    """
    is_hot = build_hot_key_filter(df, keys)
    window_expr = agg_expr.over(Window.partitionBy(*keys))
    if is_hot is None:
        return df.withColumn(output_col, window_expr)
    # Joining on a struct is null-safe, unlike joining on a list of columns.
    hot_df = df.filter(is_hot).withColumn("hot_group", F.struct(*keys))
    hot_aggregates_df = F.broadcast(
        hot_df.groupBy("hot_group").agg(agg_expr.alias(output_col))
    )
    non_hot_df = df.filter(~is_hot).withColumn(output_col, window_expr)
    return non_hot_df.unionByName(
        hot_df.join(hot_aggregates_df, "hot_group", "left").drop("hot_group")
    )


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Materialize a narrow ``df`` and add a broadcast hint if it has at most ``max_rows`` rows.

    Larger tables are returned without the hint and use a shuffle join.
    """
    materialized_df = materialize(df)
    return (
        F.broadcast(materialized_df)
        if materialized_df.count() <= max_rows
        else materialized_df
    )
