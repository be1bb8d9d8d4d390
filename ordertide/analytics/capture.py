"""Diagnostics for watermark-based change capture: late, duplicate and missed changes."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordertide.functions import orders
from ordertide.functions.times import (
    day_of,
    to_microseconds,
    interval_to_seconds,
    utc_literal,
)
from ordertide.operators.curation import filter_valid_rows
from ordertide.operators.latest import version_sort_key
from ordertide.operators.skew import broadcast_if_small, has_hot_keys
from ordertide.schemas import ORDER_COLUMNS
from ordertide.sources.control import DEFAULT_WATERMARK

# Discrepancy types for which the source row should replace the lake row.
LAKE_LAG_DISCREPANCIES = ("missing_in_lake", "stale_in_lake", "values_differ")

_MICROSECONDS_PER_HOUR = timedelta(hours=1) // timedelta.resolution


def compute_batch_statistics(changes_df: DataFrame) -> DataFrame:
    """Return each batch's row counts, ``updated_at`` range, and previous and new watermarks."""
    batches_df = changes_df.groupBy("batch_ts").agg(
        F.count("*").alias("rows_extracted"),
        F.count_distinct("order_id").alias("distinct_orders"),
        F.min("updated_at").alias("min_updated_at"),
        F.max("updated_at").alias("max_updated_at"),
    )
    prev_watermark = _watermark_before_batch()
    default_watermark = utc_literal(DEFAULT_WATERMARK)
    return batches_df.withColumns(
        {
            "watermark_used": F.coalesce(prev_watermark, default_watermark),
            "new_watermark": F.coalesce(
                F.greatest(prev_watermark, "max_updated_at"), default_watermark
            ),
        }
    )


def find_late_versions(changes_df: DataFrame, lookback: timedelta) -> DataFrame:
    """Find versions first seen at or behind the watermark and flag those within ``lookback``."""
    lag = F.col("watermark") - F.col("updated_at")
    return (
        _get_first_arrivals(changes_df)
        .join(broadcast_if_small(_get_batch_watermarks(changes_df)), "batch_ts")
        .filter(F.col("updated_at") <= F.col("watermark"))
        .select(
            "order_id",
            "updated_at",
            "batch_ts",
            "watermark",
            interval_to_seconds(lag).cast("double").alias("behind_seconds"),
            (lag < F.lit(lookback)).alias("caught_by_lookback"),
        )
    )


def evaluate_lookback_windows(
    changes_df: DataFrame, lookback_hours: Sequence[int]
) -> DataFrame:
    """Count the late versions caught and missed, and the versions reread, for each lookback.

    ``recommended_hours`` is twice the maximum lag. To count rereads, each batch is exploded into
    the few days covered by its longest lookback and joined to versions by day, so a version is
    only compared with the batches that might read it.
    """
    max_lookback = F.lit(timedelta(hours=max(lookback_hours)))
    watermark = F.col("watermark")
    batches_df = broadcast_if_small(
        _get_batch_watermarks(changes_df).select(
            "batch_ts",
            F.sequence(
                (watermark - max_lookback).cast("date"), day_of("watermark")
            ).alias("days"),
            to_microseconds(watermark).alias("watermark"),
        )
    )
    batch_days_df = broadcast_if_small(
        batches_df.select(
            F.explode("days").alias("day"),
            F.col("batch_ts").alias("reader"),
            watermark.alias("reader_watermark"),
        ).withColumn(
            "turn", F.row_number().over(Window.partitionBy("day").orderBy("reader"))
        )
    )
    lag = F.col("lag")
    reader_lag = F.col("reader_lag")
    event_time = F.col("time")
    # The join fans out to one row per batch covering the day; count each late version only once.
    is_late = (event_time <= watermark) & (F.zeroifnull("turn") <= 1)
    is_already_ingested = F.col("batch_ts") < F.col("reader")
    lags_df = (
        _get_first_arrivals(changes_df)
        .withColumns(
            {"day": day_of("updated_at"), "time": to_microseconds(F.col("updated_at"))}
        )
        .join(batches_df, "batch_ts", "left")
        .join(batch_days_df, "day", "left")
        .select(
            F.when(is_late, watermark - event_time).alias("lag"),
            F.when(is_already_ingested, F.col("reader_watermark") - event_time).alias(
                "reader_lag"
            ),
        )
    )

    def build_lookback_metrics(hours: int) -> Column:
        lookback_micros = hours * _MICROSECONDS_PER_HOUR
        return F.struct(
            F.lit(hours).alias("lookback_hours"),
            F.count_if(lag < lookback_micros).alias("late_caught"),
            F.count_if(lag >= lookback_micros).alias("late_missed"),
            F.count_if(reader_lag < lookback_micros).alias("reread_versions"),
            (2 * F.max(lag) / _MICROSECONDS_PER_HOUR).alias("recommended_hours"),
        )

    metrics_df = lags_df.agg(
        F.array(*map(build_lookback_metrics, lookback_hours)).alias("options")
    )
    return metrics_df.select(F.inline("options"))


def count_redeliveries(changes_df: DataFrame) -> DataFrame:
    """Count each batch's new row images, their in-batch duplicates, and redelivered rows.

    If any row image is a hot key, all images are pre-aggregated to one row per batch.
    """
    images_df = changes_df.withColumn("count", F.lit(1))
    if has_hot_keys(changes_df, ORDER_COLUMNS):
        images_df = changes_df.groupBy(*ORDER_COLUMNS, "batch_ts").count()
    arrival_window = Window.partitionBy(*ORDER_COLUMNS).orderBy("batch_ts")
    new_image_count = F.count_if(F.col("turn") == 1)
    redelivered_count = F.sum(
        F.when(F.col("batch_rank") > 1, F.col("count")).otherwise(0)
    )
    return (
        images_df.withColumns(
            {
                "turn": F.row_number().over(arrival_window),
                "batch_rank": F.rank().over(arrival_window),
            }
        )
        .groupBy("batch_ts")
        .agg(
            F.sum("count").alias("total_rows"),
            new_image_count.alias("new_images"),
            (F.sum("count") - new_image_count - redelivered_count).alias(
                "repeated_rows"
            ),
            redelivered_count.alias("redelivered_rows"),
            (new_image_count == 0).alias("is_replay"),
        )
    )


def summarize_polling_gaps(commit_log_df: DataFrame) -> DataFrame:
    """Count, per day, the commit log events that a midnight poll would capture and miss."""
    is_delete = F.col("is_delete")
    log_position = F.col("log_pos")
    events_df = commit_log_df.select(
        "log_pos",
        "order_id",
        day_of("commit_ts").alias("commit_date"),
        (F.col("op_code") == orders.DELETE_OP).alias("is_delete"),
    ).distinct()
    order_days_df = events_df.groupBy("commit_date", "order_id").agg(
        F.count_if(~is_delete).alias("writes"),
        F.count_if(is_delete).alias("deletes"),
        F.max_by(is_delete, log_position).alias("is_delete"),
    )
    return order_days_df.groupBy("commit_date").agg(
        F.sum("writes").alias("write_events"),
        F.sum("deletes").alias("delete_events"),
        F.count_if(~is_delete).alias("writes_seen"),
        (F.sum("writes") - F.count_if(~is_delete)).alias("writes_missed"),
        F.count_if(is_delete).alias("orders_vanished"),
    )


def find_lake_discrepancies(source_df: DataFrame, *lake_dfs: DataFrame) -> DataFrame:
    """Reconcile the source with each order's latest valid lake row and classify discrepancies.

    All tables are unioned and aggregated by order, which selects the latest lake row and pairs it
    with the source row in a single shuffle.
    """
    version_key = version_sort_key(ORDER_COLUMNS[1:])
    combined_df = source_df.withColumn("status", orders.normalized_status()).select(
        "order_id",
        version_key.alias("source"),
        orders.null_as_false(orders.is_valid()).alias("is_valid"),
    )
    for lake_df in lake_dfs:
        lake_versions_df = filter_valid_rows(lake_df).select(
            "order_id", version_key.alias("lake")
        )
        combined_df = combined_df.unionByName(
            lake_versions_df, allowMissingColumns=True
        )

    source_time = F.col("source.updated_at")
    lake_time = F.col("lake.updated_at")
    discrepancy_type = (
        F.when(F.isnull("source"), "deleted_in_source")
        .when(~F.col("is_valid"), "invalid_in_source")
        .when(F.isnull("lake"), "missing_in_lake")
        .when(lake_time.isNull() | (lake_time < source_time), "stale_in_lake")
        .when(lake_time > source_time, "ahead_in_lake")
        .when(F.col("lake") != F.col("source"), "values_differ")
    )
    return (
        combined_df.groupBy("order_id")
        .agg(*(F.max(name).alias(name) for name in ("source", "is_valid", "lake")))
        .select(
            "order_id",
            discrepancy_type.alias("finding"),
            source_time.alias("source_updated_at"),
            lake_time.alias("lake_updated_at"),
        )
        .filter(F.isnotnull("finding"))
    )


def _watermark_before_batch() -> Column:
    """Return the high watermark of all preceding batches. Expects one row per batch."""
    preceding_window = Window.orderBy("batch_ts").rowsBetween(
        Window.unboundedPreceding, -1
    )
    return F.max("max_updated_at").over(preceding_window)


def _get_batch_watermarks(changes_df: DataFrame) -> DataFrame:
    batches_df = changes_df.groupBy("batch_ts").agg(
        F.max("updated_at").alias("max_updated_at")
    )
    return batches_df.select(
        "batch_ts", _watermark_before_batch().alias("watermark")
    ).dropna()


def _get_first_arrivals(changes_df: DataFrame) -> DataFrame:
    """Return each order version with the first batch that delivered it."""
    return (
        changes_df.filter(F.isnotnull("order_id") & F.isnotnull("updated_at"))
        .groupBy("order_id", "updated_at")
        .agg(F.min("batch_ts").alias("batch_ts"))
    )
