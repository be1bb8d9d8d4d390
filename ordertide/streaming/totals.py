"""Streaming jobs that maintain daily or hourly aggregates without dropping late data.

Adding to a sum, unlike taking a maximum, is not idempotent. Each table therefore commits the
micro-batch ID together with its rows and skips replayed batches.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordertide.functions.numbers import rounded_percent
from ordertide.functions.orders import amount, null_as_false, is_sale, is_valid
from ordertide.functions.times import day_of, truncate_to_hour
from ordertide.operators.curation import filter_valid_rows
from ordertide.operators.keyed_table import KeyedTable
from ordertide.operators.latest import latest_rows, version_sort_key
from ordertide.schemas import ORDER_COLUMNS
from ordertide.sources.scratch import scratch_tables
from ordertide.streaming.job import StreamJob
from ordertide.streaming.upserts import read_or_empty


def keep_daily_revenue(job: StreamJob, changes: DataFrame) -> DataFrame:
    """Maintain order counts and revenue per order date, using each order's latest valid row.

    The job also stores those rows. When a newer version arrives, the old row's contribution is
    retracted and the new one is added, so no batch has to aggregate the full history.
    """
    orders_table = KeyedTable(job.spark, f"{job.folder}/orders")
    totals_table = KeyedTable(job.spark, f"{job.folder}/daily_revenue", "order_date")
    valid_df = filter_valid_rows(changes).select(*ORDER_COLUMNS)
    version_key = version_sort_key(ORDER_COLUMNS[1:])

    def get_order_updates(latest_df: DataFrame) -> DataFrame:
        incoming_df = latest_df.select("order_id", version_key.alias("after"))
        existing_df = (
            orders_table.rows_of(latest_df)
            if orders_table.exists()
            else latest_df.limit(0)
        )
        joined_df = incoming_df.join(
            existing_df.select("order_id", version_key.alias("before")),
            "order_id",
            "left",
        )
        return joined_df.filter(F.isnull("before") | (F.col("after") > F.col("before")))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_tables(job.spark) as materialize:
            updates_df = materialize(
                get_order_updates(materialize(latest_rows(batch_df)))
            )
            # Update totals first: the deltas cannot be recomputed once the orders are merged.
            _apply_increments_once(
                totals_table, _compute_revenue_deltas(updates_df), batch_id
            )
            orders_table.merge(
                updates_df.select("order_id", "after.*").select(*ORDER_COLUMNS)
            )

    job.for_each_batch(valid_df, process_batch)
    order_count = F.col("total_orders")
    revenue = F.col("daily_revenue")
    return (
        read_or_empty(
            totals_table,
            valid_df,
            lambda batch_df: _compute_revenue_deltas(get_order_updates(batch_df)),
        )
        .filter(order_count > 0)
        .select("order_date", order_count, revenue)
        .withColumn("avg_order_value", revenue.cast("double") / order_count)
    )


def keep_hourly_quality(job: StreamJob, changes: DataFrame) -> DataFrame:
    """Maintain the change row count and rejection rate per hour of ``updated_at``."""
    totals_table = KeyedTable(job.spark, f"{job.folder}/hourly_quality", "window_start")
    validation_df = changes.filter(F.isnotnull("updated_at")).select(
        truncate_to_hour("updated_at").alias("window_start"),
        null_as_false(is_valid()).alias("is_valid"),
        "batch_ts",
    )

    def compute_increments(batch_df: DataFrame) -> DataFrame:
        return batch_df.groupBy("window_start").agg(
            F.count("*").alias("total_rows"),
            F.count_if(~F.col("is_valid")).alias("rejected_rows"),
            F.max("batch_ts").alias("last_batch_ts"),
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        _apply_increments_once(
            totals_table,
            compute_increments(batch_df),
            batch_id,
            last_batch_ts=F.max("last_batch_ts"),
        )

    job.for_each_batch(validation_df, process_batch)
    rejection_rate = rounded_percent(F.col("rejected_rows"), F.col("total_rows")).alias(
        "rejection_rate_pct"
    )
    return read_or_empty(totals_table, validation_df, compute_increments).select(
        "window_start", "total_rows", "rejected_rows", rejection_rate, "last_batch_ts"
    )


def _compute_revenue_deltas(updates_df: DataFrame) -> DataFrame:
    """Compute order count and revenue deltas per date from ``before`` and ``after`` row images.

    ``before`` is null for a new order. Cancelled rows and rows without ``created_at`` are excluded.
    """
    signed_images = [
        F.struct(F.col(image).alias("order"), F.lit(sign).alias("sign"))
        for image, sign in (("before", -1), ("after", 1))
    ]
    signed_amount = F.when(F.col("sign") > 0, amount()).otherwise(-amount())
    return (
        updates_df.select(F.inline(F.array(*signed_images)))
        .select("sign", "order.*")
        .filter(is_sale() & F.isnotnull("created_at"))
        .groupBy(day_of("created_at").alias("order_date"))
        .agg(
            F.sum("sign").alias("total_orders"),
            F.sum(signed_amount).cast("decimal(38,2)").alias("daily_revenue"),
        )
    )


def _apply_increments_once(
    table: KeyedTable, increments_df: DataFrame, batch_id: int, **agg_overrides: Column
) -> None:
    """Merge a batch's increments exactly once, summing columns not listed in ``agg_overrides``."""
    sums = {name: F.sum(name) for name in increments_df.columns if name != table.key}
    aggregates = [expr.alias(name) for name, expr in (sums | agg_overrides).items()]
    table.merge(
        increments_df, lambda df: df.groupBy(table.key).agg(*aggregates), batch_id
    )
