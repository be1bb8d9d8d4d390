"""Curation of landed batches into the curated and quarantine zones."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertide.analytics import health
from ordertide.functions.numbers import cast_decimals_to_double
from ordertide.functions.times import COMPACT_FORMAT, utc_literal
from ordertide.operators.curation import (
    summarize_batches,
    build_curated_rows,
    filter_valid_rows,
)
from ordertide.operators.keyed_table import KeyedTable
from ordertide.operators.latest import latest_rows
from ordertide.operators.merge import find_rows_by_key, replace_keys
from ordertide.plans import curate
from ordertide.plans.release import release
from ordertide.queries.common import (
    LOAD_TIME,
    create_seeded_lakehouse,
    read_change_feed,
    create_empty_lakehouse,
    split_by_time,
)
from ordertide.schemas import ORDER_COLUMNS
from ordertide.session import new_work_folder
from ordertide.sources.inbox import LineInbox
from ordertide.sources.inputs import read_input
from ordertide.sources.order_lines import parse_orders
from ordertide.sources.scratch import scratch_folder, scratch_tables

# Timestamps that split the change feed into three loads for replay.
REPLAY_CUTS = (datetime(2025, 2, 15), datetime(2025, 3, 15))

_DERIVED = ("order_date", "hour_of_day", "total_amount", "is_weekend")
_CURATED = (*ORDER_COLUMNS, *_DERIVED, "record_type")


def curate_raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate external JSON Lines files in batch order and return the curated zone."""
    lake = create_empty_lakehouse(spark)
    lines = read_input(spark, data_dir, "raw_lines")
    with scratch_folder(spark) as folder:
        inbox = LineInbox(spark, folder)
        inbox.deliver(lines)
        batches = [
            curate.FileBatch(location, f"run_{batch_ts:{COMPACT_FORMAT}}", batch_ts)
            for batch_ts, location in inbox.batches().items()
        ]
        curate.curate_files(lake, batches)
    curated = (
        lake.curated.read()
        if batches
        else build_curated_rows(parse_orders(lines.limit(0)))
    )
    return curated.select(*_CURATED, "batch_ts")


def curation_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the whole change feed and return the curated rows stored for each batch."""
    lake = create_empty_lakehouse(spark)
    existing_orders = read_input(spark, data_dir, "warehouse_orders")
    curate.backfill(lake, read_change_feed(spark, data_dir), existing_orders)
    return cast_decimals_to_double(
        lake.curated_history.read().select(*_CURATED, "run_id")
    )


def curation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count quarantined, superseded, inserted and updated rows per batch."""
    changes = read_change_feed(spark, data_dir)
    curated = build_curated_rows(
        changes, read_input(spark, data_dir, "warehouse_orders")
    )
    return summarize_batches(changes, curated, "batch_ts")


def curated_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the whole change feed by order ID as one batch and return the curated zone.

    Only date partitions that gain or lose rows are rewritten. ``from_batch`` marks upserted rows.
    """
    table = create_empty_lakehouse(spark).curated
    columns = (*ORDER_COLUMNS, "order_date", "record_type")
    warehouse_orders = read_input(spark, data_dir, "warehouse_orders")
    table.append(warehouse_orders.select(*columns, F.lit(False).alias("from_batch")))
    existing = table.read()
    batch = _read_catch_up_batch(spark, data_dir)
    with scratch_tables(spark) as materialize:
        order_partitions = existing.select("order_id", "order_date")
        matched = materialize(
            find_rows_by_key(order_partitions, filter_valid_rows(batch), "order_id")
        )
        curated = build_curated_rows(batch, matched)
        incoming = materialize(
            curated.select(*columns, F.lit(True).alias("from_batch"))
        )
        replace_keys(table, existing, matched, incoming, "order_id")
    return cast_decimals_to_double(table.read())


def curated_partition_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the per-date impact of overwriting curated partitions with a partial batch."""
    table = create_empty_lakehouse(spark).curated
    columns = (*ORDER_COLUMNS, "order_date")
    table.append(read_input(spark, data_dir, "warehouse_orders").select(*columns))
    curated = build_curated_rows(_read_catch_up_batch(spark, data_dir))
    return curate.overwrite_date_partitions(table, curated.select(*columns))


def replay_idempotent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge repeated, out-of-order loads into a keyed table and return each order's latest row.

    Ingestion is at-least-once, so the result must match applying each load exactly once.
    """
    table = KeyedTable(spark, new_work_folder(spark, "orders"))
    first, second, third = split_by_time(
        read_change_feed(spark, data_dir), "batch_ts", *REPLAY_CUTS
    )
    for load in (first, third, third, second, first):
        table.merge(filter_valid_rows(load).select(*ORDER_COLUMNS), latest_rows)
    return cast_decimals_to_double(table.read())


def normalize_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each raw status in the change feed with its normalized value and validity."""
    return health.profile_status_variants(read_change_feed(spark, data_dir))


def quarantine_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid change feed rows and return them with rejection reason and run ID."""
    lake = create_empty_lakehouse(spark)
    curate.quarantine_changes(lake, read_change_feed(spark, data_dir))
    columns = *ORDER_COLUMNS, "rejection_reason", "run_id", "order_date"
    return cast_decimals_to_double(lake.quarantine.read().select(*columns))


def quarantine_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected rows by batch and rejection reason."""
    return health.count_rejections_by_batch(read_change_feed(spark, data_dir))


def quarantine_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each order that was ever quarantined was corrected by a later batch."""
    return health.track_rejection_recovery(read_change_feed(spark, data_dir))


def quarantine_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Release quarantined "done" or "complete" rows as "delivered" and return the curated zone."""
    lake = create_seeded_lakehouse(spark, data_dir)
    release(lake, {"completed": "delivered"}, "release_1", LOAD_TIME)
    curated = lake.curated.read().select(
        *ORDER_COLUMNS, "order_date", "record_type", "run_id"
    )
    return cast_decimals_to_double(curated)


def _read_catch_up_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_change_feed(spark, data_dir).withColumn(
        "batch_ts", utc_literal(LOAD_TIME)
    )
