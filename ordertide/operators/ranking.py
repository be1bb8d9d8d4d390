"""Exact ranks, running totals and medians without sorting a whole group in one task.

Values are bucketed into bands of ``band_width``. A running total of per-band row counts gives each
band's offset, so only the distinct values within a band need sorting. For fixed-point values the
width bounds the size of that sort: a band of 100 holds 10,000 distinct amounts in cents. There are
few bands, as their number depends on the value range rather than the row count.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordertide.operators.skew import broadcast_if_small, build_hot_key_filter, lookup
from ordertide.session import materialize


def with_total_above(
    df: DataFrame, value_col: str, weight: Column, output_col: str, band_width: int
) -> DataFrame:
    """Add ``output_col``: the sum of ``weight`` over rows with a strictly greater ``value_col``.

    The result is null for null values. ``df`` is read several times, so it should be materialized.
    """
    banded_df = _with_band(df, value_col, band_width)
    band_totals_df = _count_by_group(banded_df, "band", weight=weight)
    running_totals_df = (
        _count_by_group(banded_df, "band", value_col, weight=weight)
        .join(
            band_totals_df.select(
                "band", _preceding_row_count(F.desc("band")).alias("offset")
            ),
            "band",
        )
        .select(
            value_col,
            (F.col("offset") + _preceding_row_count(F.desc(value_col), "band")).alias(
                output_col
            ),
        )
    )
    return lookup(
        df, running_totals_df, [value_col], build_hot_key_filter(df, [value_col])
    ).select(*df.columns, output_col)


def with_descending_rank(
    df: DataFrame, value_col: str, rank_col: str, band_width: int
) -> DataFrame:
    """Add ``rank_col``: one plus the number of rows with a greater value; null for null values."""
    counted_df = with_total_above(
        materialize(df), value_col, F.lit(1), rank_col, band_width
    )
    return counted_df.withColumn(rank_col, F.col(rank_col) + 1)


def exact_medians(
    df: DataFrame, keys: Sequence[str], value_col: str, band_width: int
) -> DataFrame:
    """Return the ``size``, ``total`` and ``median`` of the non-null values in each group.

    Groups with a null key are excluded. Only the one or two bands around a group's median are
    sorted. Spark's built-in ``median`` would hold all of the group's distinct values in the memory
    of one task.
    """
    banded_df = _with_band(
        materialize(df.select(*keys, value_col)), value_col, band_width
    )
    group_window = Window.partitionBy(*keys)
    offset = F.col("offset")
    contains_midpoint = F.col("size").between(
        2 * offset, 2 * (offset + F.col("copies"))
    )
    median_bands_df = (
        banded_df.groupBy(*keys, "band")
        .agg(F.count("*").alias("copies"), F.sum(value_col).alias("subtotal"))
        .withColumns(
            {
                "offset": _preceding_row_count(F.asc("band"), *keys),
                "size": F.sum("copies").over(group_window),
                "total": F.sum("subtotal").over(group_window),
            }
        )
        .filter(contains_midpoint)
        .drop("copies", "subtotal")
    )
    candidates_df = banded_df.join(broadcast_if_small(median_bands_df), [*keys, "band"])
    return (
        _count_by_group(candidates_df, *median_bands_df.columns, value_col)
        .withColumn(
            "offset", offset + _preceding_row_count(F.asc(value_col), *keys, "band")
        )
        .filter(contains_midpoint)
        .groupBy(*keys, "size", "total")
        .agg(F.avg(value_col).alias("median"))
    )


def _with_band(df: DataFrame, value_col: str, band_width: int) -> DataFrame:
    return df.filter(F.isnotnull(value_col)).withColumn(
        "band", F.floor(F.col(value_col) / float(band_width))
    )


def _count_by_group(
    df: DataFrame, *group_cols: str, weight: Column | None = None
) -> DataFrame:
    count_expr = F.count("*") if weight is None else F.sum(weight)
    return df.groupBy(*group_cols).agg(count_expr.alias("copies"))


def _preceding_row_count(order_by: Column, *partition_cols: str) -> Column:
    return F.sum("copies").over(
        Window.partitionBy(*partition_cols).orderBy(order_by)
    ) - F.col("copies")
