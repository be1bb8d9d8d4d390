"""End-to-end pipeline runs from the source to the marts, and their audit trail."""

from contextlib import suppress
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertide.functions.numbers import cast_decimals_to_double
from ordertide.functions.times import utc_literal
from ordertide.models.fact import build_fact_orders
from ordertide.plans import audit
from ordertide.plans.lakehouse import Lakehouse
from ordertide.plans.run import (
    RefreshMode,
    RunOptions,
    RunReport,
    RunStopped,
    Stage,
    reload_everything,
    run,
)
from ordertide.queries.common import (
    LOAD_TIME,
    create_seeded_lakehouse,
    read_change_feed,
    create_empty_lakehouse,
    open_order_source,
)
from ordertide.schemas import ORDER, ORDER_COLUMNS, WAREHOUSE_ORDER
from ordertide.session import empty_dataframe
from ordertide.sources.control import LoadMode
from ordertide.sources.inputs import read_input
from ordertide.sources.operational import SnapshotSource

# The watermark of the last warehouse run, and the start of the source's last day of changes.
WAREHOUSE_WATERMARK = datetime(2025, 1, 15)
LAST_DAY_START = datetime(2025, 4, 15)


def daily_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a scheduled incremental load into an existing lake and return the fact table.

    This is the end-to-end nightly job. The lake is seeded from the warehouse tables; the run
    extracts and curates changes since the watermark, reloads the warehouse, builds and checks
    the models, and writes the audit entry.
    """
    lake = create_seeded_lakehouse(spark, data_dir)
    lake.control.update(watermark=WAREHOUSE_WATERMARK)
    run(lake, open_order_source(spark, data_dir), "daily_1", LOAD_TIME)
    return _read_fact_orders(
        lake, "order_date", "total_amount", "record_type", "run_id", "is_duplicate"
    )


def daily_delta_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an initial load, merge only the next day's changes and return the fact table."""
    lake = create_empty_lakehouse(spark)
    source = open_order_source(spark, data_dir)
    options = RunOptions(refresh=RefreshMode.MERGE)
    reload_everything(
        lake,
        _exclude_last_day(source),
        "delta_1",
        LOAD_TIME - timedelta(days=1),
        options,
    )
    run(lake, source, "delta_2", LOAD_TIME, options)
    return _read_fact_orders(
        lake, "total_amount", "run_id", "extracted_at", "is_duplicate"
    )


def full_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the lake, warehouse and marts from all source orders and return the fact table.

    Used for an initial load or a recovery. Every order ends up in the fact table or in quarantine.
    """
    lake = create_empty_lakehouse(spark)
    reload_everything(lake, open_order_source(spark, data_dir), "full_1", LOAD_TIME)
    derived_columns = (
        "order_date",
        "hour_of_day",
        "is_weekend",
        "total_amount",
        "fulfillment_days",
    )
    return _read_fact_orders(
        lake, *derived_columns, "record_type", "run_id", "extracted_at", "is_duplicate"
    )


def scheduled_run_entry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize three scheduled runs: a full load, the next day's incremental load and a no-op.

    The scheduler makes the same call each time; mode and watermark come from the stored state.
    """
    lake = create_empty_lakehouse(spark)
    full_source = open_order_source(spark, data_dir)
    lake.control.update(mode=LoadMode.FULL)
    summaries = []
    options = RunOptions(refresh=RefreshMode.NONE)
    for run_number, source in enumerate(
        [_exclude_last_day(full_source), full_source, full_source], start=1
    ):
        load_time = LOAD_TIME + timedelta(days=run_number - 2)
        report = run(lake, source, f"scheduled_{run_number}", load_time, options)
        summaries.append(_run_summary_struct(run_number, report))
    return spark.range(1, numPartitions=1).select(F.inline(F.array(*summaries)))


def load_restart_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop and restart a run twice, then return the curated and quarantine zones.

    Simulates the two worst-case failures: before the watermark is saved, which lands the batch
    twice, and between the two zone writes, after the watermark has advanced. Each order must
    still end up in exactly one zone.
    """
    lake = create_empty_lakehouse(spark)
    source = open_order_source(spark, data_dir)
    for attempt, stop_after in enumerate([Stage.LANDING, Stage.QUARANTINE, None]):
        options = RunOptions(refresh=RefreshMode.NONE, stop_after=stop_after)
        with suppress(RunStopped):
            run(
                lake,
                source,
                "retry_1",
                LOAD_TIME + timedelta(minutes=5 * attempt),
                options,
            )
    watermark = utc_literal(lake.control.load().watermark_to_use()).alias(
        "stored_watermark"
    )
    curated, quarantine = (
        table.read_or_empty(ORDER).select(
            "order_id",
            F.lit(zone).alias("zone"),
            "quantity",
            "unit_price",
            "updated_at",
            watermark,
        )
        for zone, table in [("curated", lake.curated), ("quarantine", lake.quarantine)]
    )
    return cast_decimals_to_double(curated.union(quarantine))


def audit_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append an audit entry for each change feed batch and return the audit table."""
    lake = create_empty_lakehouse(spark)
    lake.audit.append(read_input(spark, data_dir, "run_audit"))
    audit.append_audit_entries(
        lake, audit.build_batch_audit_entries(read_change_feed(spark, data_dir))
    )
    return lake.audit.read().drop("created_at")


def _read_fact_orders(lake: Lakehouse, *added: str) -> DataFrame:
    """Read the fact table's order and ``added`` columns; return no rows if it does not exist."""
    if lake.fact_orders.exists():
        facts = lake.fact_orders.read()
    else:
        empty_df = empty_dataframe(lake.spark, WAREHOUSE_ORDER)
        facts = build_fact_orders(empty_df, duplicates=empty_df)
    return cast_decimals_to_double(facts.select(*ORDER_COLUMNS, *added))


def _exclude_last_day(source: SnapshotSource) -> SnapshotSource:
    """Return the source without its last day of changes."""
    return SnapshotSource(
        source.orders.filter(F.col("updated_at") <= utc_literal(LAST_DAY_START))
    )


def _run_summary_struct(run_number: int, report: RunReport) -> Column:
    return F.struct(
        F.lit(run_number).alias("run_no"),
        F.lit(report.extract.mode.value).alias("load_mode"),
        utc_literal(report.extract.watermark_used).alias("watermark_used"),
        F.lit(report.extract.rows_extracted).cast("long").alias("rows_extracted"),
        utc_literal(report.extract.new_watermark).alias("new_watermark"),
        F.lit(report.skipped).alias("skipped"),
        F.lit(report.curation.curated_rows).cast("long").alias("curated_rows"),
        F.lit(report.curation.quarantine_rows).cast("long").alias("quarantine_rows"),
    )
