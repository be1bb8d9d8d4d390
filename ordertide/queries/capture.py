"""Queries for source extraction, the raw zone and change data capture (CDC) monitoring."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from ordertide.analytics import capture
from ordertide.functions.numbers import cast_decimals_to_double
from ordertide.functions.times import as_utc, utc_literal
from ordertide.operators.skew import repartition_to_cores
from ordertide.plans.extract import (
    ExtractOptions,
    extract,
    overlapping_changes,
    preview_watermarks,
)
from ordertide.plans.repair import repair
from ordertide.queries.common import (
    create_seeded_lakehouse,
    read_change_feed,
    create_empty_lakehouse,
    open_order_source,
)
from ordertide.schemas import ORDER_COLUMNS
from ordertide.sources.control import ControlState, LoadMode
from ordertide.sources.inputs import read_input
from ordertide.sources.order_lines import field_profile, parse_orders

# State of the first nightly extract after the source snapshot.
STORED_WATERMARK = datetime(2025, 4, 15)
BATCH_TIME = datetime(2025, 4, 16, 0, 5)
LOOKBACK = timedelta(hours=2)


def cdc_full_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full extract and return the raw zone with the new watermark."""
    return _extract_to_raw_zone(spark, data_dir, LoadMode.FULL)


def cdc_incremental_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land orders changed since the stored watermark and return them with the new watermark."""
    return _extract_to_raw_zone(spark, data_dir, LoadMode.INCREMENTAL)


def cdc_lookback_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract changed orders with a two-hour watermark lookback, flagging rows in the overlap."""
    source = open_order_source(spark, data_dir)
    return cast_decimals_to_double(
        overlapping_changes(source, STORED_WATERMARK, LOOKBACK)
    )


def cdc_watermark_choice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview extract results for the default watermark, the stored one and two overrides."""
    state = ControlState(watermark=as_utc("2025-04-15T02:00:00+02:00"))
    scenarios = {
        "default": ControlState().watermark_to_use(),
        "stored": state.watermark_to_use(),
        "override": state.watermark_to_use("2025-01-15 00:00:00"),
        "future": state.watermark_to_use("2030-01-01 00:00:00"),
    }
    return preview_watermarks(open_order_source(spark, data_dir), scenarios)


def cdc_batch_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size, time range and watermark progress of each change feed batch."""
    return capture.compute_batch_statistics(read_change_feed(spark, data_dir))


def cdc_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find late-arriving order versions and flag those the lookback window would capture."""
    return capture.find_late_versions(read_change_feed(spark, data_dir), LOOKBACK)


def cdc_lookback_sizing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare late-row coverage and reread cost for lookback windows from an hour to a week."""
    return capture.evaluate_lookback_windows(
        read_change_feed(spark, data_dir), (1, 2, 6, 24, 168)
    )


def cdc_redelivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, duplicate and redelivered rows per batch to measure at-least-once overhead."""
    return capture.count_redeliveries(read_change_feed(spark, data_dir))


def polling_blind_spots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the overwritten versions and deletes in the commit log that nightly polling misses."""
    return capture.summarize_polling_gaps(read_input(spark, data_dir, "order_log"))


def source_lake_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders that differ between source and lake, to decide if a full reload is needed."""
    tables = ("source_orders", "warehouse_orders", "order_changes")
    return capture.find_lake_discrepancies(
        *(read_input(spark, data_dir, name) for name in tables)
    )


def source_lake_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair a stale curated zone from the source, including deletes, and return its rows."""
    lake = create_seeded_lakehouse(spark, data_dir)
    repair(lake, open_order_source(spark, data_dir), "repair_1", BATCH_TIME)
    curated = lake.curated.read().select(
        *ORDER_COLUMNS, "order_date", "record_type", "run_id"
    )
    return cast_decimals_to_double(curated)


def raw_zone_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land every change feed batch in the raw zone and read the zone back."""
    raw = create_empty_lakehouse(spark).raw
    raw.land_batches(read_change_feed(spark, data_dir))
    return cast_decimals_to_double(raw.read())


def raw_json_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse an external producer's JSON lines into the fixed raw schema, keeping corrupt lines."""
    return parse_orders(repartition_to_cores(read_input(spark, data_dir, "raw_lines")))


def raw_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and value types in each file from an external producer."""
    return field_profile(repartition_to_cores(read_input(spark, data_dir, "raw_lines")))


def _extract_to_raw_zone(
    spark: SparkSession, data_dir: str, mode: LoadMode
) -> DataFrame:
    lake = create_empty_lakehouse(spark)
    lake.control.update(watermark=STORED_WATERMARK)
    extract(
        lake, open_order_source(spark, data_dir), BATCH_TIME, ExtractOptions(mode=mode)
    )
    new_watermark = utc_literal(lake.control.load().watermark_to_use())
    return cast_decimals_to_double(
        lake.raw.read().withColumn("new_watermark", new_watermark)
    )
