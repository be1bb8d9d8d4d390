"""Skew-aware window operations over each order's version history.

A window over ``order_id`` sorts all of an order's rows in one task, which is the cheapest plan for
non-hot orders. A hot order's versions are instead split into time slices of similar size. Each
slice is windowed separately, and values across slice boundaries come from one summary row per
slice.
"""

import math
from collections.abc import Callable
from functools import partial
from typing import Protocol

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordertide.functions.times import to_instant
from ordertide.operators.curation import filter_valid_rows
from ordertide.operators.latest import latest_rows
from ordertide.operators.skew import build_hot_key_filter
from ordertide.schemas import ORDER_COLUMNS
from ordertide.session import materialize, get_shuffle_partitions

# created_at is the last tie-breaker, so omitting it does not affect a version's other columns.
VERSION_COLUMNS = tuple(name for name in ORDER_COLUMNS if name != "created_at")

_SAMPLES_PER_SLICE = 100


class AddAdjacentVersions(Protocol):
    """Callable that adds lag and lead columns to rows unique on ``order_id`` and ``updated_at``.

    ``previous`` and ``following`` are structs of ``columns`` from the adjacent versions, and are
    null at either end of an order's history. ``rows_before`` and ``rows_after`` count the earlier
    and later versions. Unused columns are pruned and add no cost.
    """

    def __call__(self, rows: DataFrame, *columns: str) -> DataFrame: ...


def filter_valid_timestamped_rows(changes_df: DataFrame) -> DataFrame:
    """Return the valid change rows with a non-null ``updated_at``."""
    return filter_valid_rows(changes_df).filter(F.isnotnull("updated_at"))


def transform_versions(
    changes_df: DataFrame,
    transform: Callable[[DataFrame, AddAdjacentVersions], DataFrame],
) -> DataFrame:
    """Apply ``transform(versions_df, add_adjacent_versions)`` to all orders in a change feed.

    Valid rows are deduplicated to one version per order and ``updated_at``. ``transform`` must
    process each order independently, because it is called separately for hot and non-hot orders.
    """
    valid_df = filter_valid_timestamped_rows(changes_df).select(*VERSION_COLUMNS)
    is_hot = build_hot_key_filter(
        changes_df.filter(F.isnotnull("order_id")), ["order_id"]
    )
    transformed_df = transform(
        _deduplicate_versions(valid_df if is_hot is None else valid_df.filter(~is_hot)),
        _add_adjacent_versions,
    )
    if is_hot is None:
        return transformed_df
    hot_df = materialize(
        latest_rows(valid_df.filter(is_hot), ("order_id", "updated_at"))
    )
    return transformed_df.unionByName(
        transform(
            hot_df,
            partial(
                _add_adjacent_versions_across_slices, _build_time_bucketizer(hot_df)
            ),
        )
    )


def _deduplicate_versions(rows: DataFrame) -> DataFrame:
    """Keep the highest-sorting row per order and timestamp. Downstream windows reuse the sort."""
    tie_breakers = (
        name for name in VERSION_COLUMNS if name not in ("order_id", "updated_at")
    )
    version_window = Window.partitionBy("order_id").orderBy("updated_at", *tie_breakers)
    is_superseded = (
        F.lead("updated_at").over(version_window).eqNullSafe(F.col("updated_at"))
    )
    return (
        rows.withColumn("is_beaten", is_superseded)
        .filter(~F.col("is_beaten"))
        .drop("is_beaten")
    )


def _adjacent_version_columns(
    version_struct: Column, *partition_cols: str
) -> dict[str, Column]:
    version_window = Window.partitionBy(*partition_cols).orderBy("updated_at")
    unbounded_window = version_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    row_number = F.row_number().over(version_window).cast("long")
    return {
        "previous": F.lag(version_struct).over(version_window),
        "following": F.lead(version_struct).over(version_window),
        "rows_before": row_number - 1,
        "rows_after": F.count("*").over(unbounded_window) - row_number,
    }


def _add_adjacent_versions(rows: DataFrame, *columns: str) -> DataFrame:
    return rows.withColumns(_adjacent_version_columns(F.struct(*columns), "order_id"))


def _with_epoch_seconds(rows: DataFrame) -> DataFrame:
    return rows.withColumn("seconds", to_instant(F.col("updated_at")).cast("double"))


def _build_time_bucketizer(versions_df: DataFrame) -> Bucketizer:
    """Build a bucketizer that splits versions into time slices of similar size.

    The split points only affect load balancing, so a small sample per slice is enough.
    """
    num_slices = get_shuffle_partitions(versions_df.sparkSession)
    sample_size = num_slices * _SAMPLES_PER_SLICE
    sample_df = _with_epoch_seconds(
        versions_df.sample(
            fraction=sample_size / max(versions_df.count(), sample_size), seed=0
        )
    )
    probabilities = [index / num_slices for index in range(1, num_slices + 1)]
    quantiles = sample_df.approxQuantile(
        "seconds", probabilities, 0.1 / num_slices
    ) or [0.0]
    splits = [-math.inf, *sorted(set(quantiles)), math.inf]
    return Bucketizer(splits=splits, inputCol="seconds", outputCol="slice")


def _add_adjacent_versions_across_slices(
    slicer: Bucketizer, rows: DataFrame, *columns: str
) -> DataFrame:
    version_struct = F.struct(*columns)
    sliced_df = slicer.transform(_with_epoch_seconds(rows)).withColumn(
        "slice", F.col("slice").cast("int")
    )
    slice_summary_df = sliced_df.groupBy("order_id", "slice").agg(
        F.count("*").alias("size"),
        F.min_by(version_struct, "updated_at").alias("head"),
        F.max_by(version_struct, "updated_at").alias("tail"),
    )
    cross_slice_window = Window.partitionBy("order_id").orderBy("slice")
    cumulative_size = F.sum("size").over(cross_slice_window)
    cross_slice_values = F.struct(
        F.lag("tail").over(cross_slice_window).alias("previous"),
        F.lead("head").over(cross_slice_window).alias("following"),
        (cumulative_size - F.col("size")).alias("rows_before"),
        (F.sum("size").over(Window.partitionBy("order_id")) - cumulative_size).alias(
            "rows_after"
        ),
    )
    within_slice = _adjacent_version_columns(version_struct, "order_id", "slice")
    boundaries_df = slice_summary_df.select(
        "order_id", "slice", cross_slice_values.alias("outside")
    )
    return (
        sliced_df.join(boundaries_df, ["order_id", "slice"])
        .withColumns(
            {
                "previous": F.coalesce(within_slice["previous"], "outside.previous"),
                "following": F.coalesce(within_slice["following"], "outside.following"),
                "rows_before": within_slice["rows_before"]
                + F.col("outside.rows_before"),
                "rows_after": within_slice["rows_after"] + F.col("outside.rows_after"),
            }
        )
        .drop("seconds", "slice", "outside")
    )
