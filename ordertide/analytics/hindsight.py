"""Point-in-time order snapshots and revenue restatements caused by later batches."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordertide.functions.orders import amount, is_sale
from ordertide.functions.times import day_of, utc_literal
from ordertide.operators.curation import filter_valid_rows
from ordertide.operators.latest import (
    latest_rows,
    version_sort_columns,
    version_sort_key,
)
from ordertide.operators.skew import has_hot_keys
from ordertide.operators.versions import VERSION_COLUMNS, filter_valid_timestamped_rows
from ordertide.schemas import ORDER_COLUMNS


def build_order_snapshots(
    changes_df: DataFrame, as_of_times: Sequence[datetime]
) -> DataFrame:
    """Return each order's version as of each timestamp and whether it had been ingested by then.

    All snapshots are computed in a single aggregation by order, which avoids a range join.
    """

    def build_snapshot(as_of: Column) -> Column:
        is_effective = F.col("updated_at") <= as_of
        is_ingested = is_effective & (F.col("batch_ts") <= as_of)
        return F.struct(
            as_of.alias("as_of"),
            F.max(F.when(is_effective, version_sort_key(VERSION_COLUMNS[1:]))).alias(
                "version"
            ),
            F.max(F.when(is_ingested, F.col("updated_at"))).alias("known_until"),
        )

    return (
        filter_valid_timestamped_rows(changes_df)
        .filter(F.col("updated_at") <= utc_literal(max(as_of_times)))
        .groupBy("order_id")
        .agg(
            F.array(
                *(build_snapshot(utc_literal(as_of)) for as_of in as_of_times)
            ).alias("snapshots")
        )
        .select("order_id", F.inline("snapshots"))
        .filter(F.isnotnull("version"))
        .select("as_of", "order_id", "known_until", "version.*")
        .select(
            "as_of",
            "order_id",
            "status",
            "updated_at",
            amount().alias("total_amount"),
            F.col("updated_at").eqNullSafe(F.col("known_until")).alias("was_known"),
        )
    )


def compute_revenue_restatements(changes_df: DataFrame) -> DataFrame:
    """Compute each batch's revenue delta per order date and the resulting running total.

    A row is current from its own batch until the first batch with a newer version of the order, so
    its amount is added in the former and reversed in the latter. If any order is a hot key, all
    orders are first deduplicated to one row per batch to bound the window partition size.
    """
    valid_df = filter_valid_rows(changes_df).select(*ORDER_COLUMNS, "batch_ts")
    if has_hot_keys(changes_df.filter(F.isnotnull("order_id")), ["order_id"]):
        valid_df = latest_rows(valid_df, ("order_id", "batch_ts"))
    latest_first = map(F.desc, version_sort_columns(ORDER_COLUMNS[1:]))
    newer_versions_window = (
        Window.partitionBy("order_id")
        .orderBy(*latest_first, "batch_ts")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    revenue_deltas = F.array(
        F.struct("batch_ts", amount().alias("change")),
        F.struct(F.col("replaced_by").alias("batch_ts"), (-amount()).alias("change")),
    )
    cumulative_window = Window.partitionBy("order_date").orderBy("batch_ts")
    return (
        valid_df.withColumn(
            "replaced_by", F.min("batch_ts").over(newer_versions_window)
        )
        .filter(F.isnull("replaced_by") | (F.col("batch_ts") < F.col("replaced_by")))
        .filter(is_sale() & F.isnotnull("created_at"))
        .select(day_of("created_at").alias("order_date"), F.inline(revenue_deltas))
        .filter(F.isnotnull("batch_ts"))
        .groupBy("batch_ts", "order_date")
        .agg(F.sum("change").alias("revenue_change"))
        .filter(F.col("revenue_change") != 0)
        .withColumn("revenue_after", F.sum("revenue_change").over(cumulative_window))
    )
