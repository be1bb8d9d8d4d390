"""Streaming queries that each replay a full input table through a file source."""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertide.functions.numbers import cast_decimals_to_double
from ordertide.functions.orders import amount
from ordertide.queries.common import read_change_feed, split_by_time
from ordertide.schemas import ORDER_COLUMNS
from ordertide.session import new_work_folder
from ordertide.sources.filesystem import get_folder_size
from ordertide.sources.inbox import BATCH_BYTES, LineInbox, ParquetInbox
from ordertide.sources.inputs import read_input
from ordertide.sources.scratch import scratch_folder
from ordertide.streaming import deduplication, routing, totals, upserts
from ordertide.streaming.job import StreamJob

# Maximum fraction of a table per micro-batch. Restart queries split their input at RESTART_TIME.
BATCH_SHARE = 0.4
RESTART_TIME = datetime(2025, 3, 1)

# Partition expressions used to split each table into input files.
_ARRIVAL_PERIODS = {
    "order_changes": "trunc(batch_ts, 'week')",
    "order_log": "date(commit_ts)",
}

# Columns needed to validate a change record and determine its event and batch times.
_JUDGED = ("order_id", "quantity", "unit_price", "status", "updated_at", "batch_ts")


def stream_route_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route streamed JSON Lines and return line count and accepted amount by batch and outcome."""
    with scratch_folder(spark) as folder:
        inbox = LineInbox(spark, folder)
        inbox.deliver(read_input(spark, data_dir, "raw_lines"))
        accepted, quarantine = routing.route_lines(
            _create_stream_job(spark), _read_micro_batches(inbox)
        )
    outcomes = accepted.select(
        "batch_ts", F.lit("accepted").alias("outcome"), amount().alias("amount")
    ).union(quarantine.select("batch_ts", "rejection_reason", F.lit(None)))
    return outcomes.groupBy("batch_ts", "outcome").agg(
        F.count("*").alias("line_count"), F.sum("amount").alias("accepted_amount")
    )


def stream_curated_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the change stream into the curated orders table and return the table."""
    with _stream_input_table(spark, data_dir, "order_changes") as changes:
        curated = upserts.keep_orders_current(_create_stream_job(spark), changes)
    derived_cols = "order_date", "hour_of_day", "is_weekend", "total_amount"
    return cast_decimals_to_double(
        curated.select(*ORDER_COLUMNS, *derived_cols, "first_batch_ts")
    )


def stream_order_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return when each order first reached each status, handling late and out-of-order events."""
    with _stream_input_table(spark, data_dir, "order_changes", *_JUDGED) as changes:
        return upserts.track_milestones(_create_stream_job(spark), changes)


def stream_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update daily revenue incrementally as orders are placed, amended, redated and cancelled."""
    with _stream_input_table(spark, data_dir, "order_changes") as changes:
        return cast_decimals_to_double(
            totals.keep_daily_revenue(_create_stream_job(spark), changes)
        )


def stream_hourly_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the change stream into row counts and rejection rates per event-time hour."""
    with _stream_input_table(spark, data_dir, "order_changes", *_JUDGED) as changes:
        return totals.keep_hourly_quality(_create_stream_job(spark), changes)


def stream_log_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replicate the source table by applying its streamed CDC log to the snapshot."""
    snapshot = read_input(spark, data_dir, "source_orders")
    with _stream_input_table(spark, data_dir, "order_log") as cdc_log:
        return cast_decimals_to_double(
            upserts.replicate(_create_stream_job(spark), snapshot, cdc_log)
        )


def stream_restart_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarantine table after one stream restart with new data and one without."""
    changes = read_change_feed(spark, data_dir)
    job = _create_stream_job(spark)
    with _temporary_inbox(changes) as inbox:
        for new_changes in split_by_time(changes, "batch_ts", RESTART_TIME):
            inbox.deliver(new_changes)
            routing.collect_rejects(job, inbox.stream())
        return cast_decimals_to_double(routing.collect_rejects(job, inbox.stream()))


def stream_drop_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the change stream's row images across a restart."""
    changes = read_change_feed(spark, data_dir)
    job = _create_stream_job(spark)
    with _temporary_inbox(changes) as inbox:
        for new_changes in split_by_time(changes, "batch_ts", RESTART_TIME):
            inbox.deliver(new_changes)
            deduplicated = deduplication.first_arrivals(job, inbox.stream())
    return cast_decimals_to_double(deduplicated)


def stream_bounded_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count order versions per hour, bounding state with a two-hour watermark for late data."""
    changes = read_change_feed(spark, data_dir).select(
        "order_id", "updated_at", "batch_ts"
    )
    job = _create_stream_job(spark)
    with _temporary_inbox(changes) as inbox:
        for new_changes in split_by_time(changes, "batch_ts", RESTART_TIME):
            inbox.deliver(new_changes)
            hourly_counts = deduplication.hourly_version_counts(
                job, inbox.stream(), timedelta(hours=2)
            )
    return hourly_counts


def _create_stream_job(spark: SparkSession) -> StreamJob:
    return StreamJob(spark, new_work_folder(spark, "stream"))


@contextmanager
def _temporary_inbox(rows: DataFrame) -> Iterator[ParquetInbox]:
    with scratch_folder(rows.sparkSession) as folder:
        yield ParquetInbox(rows.sparkSession, folder, rows.schema)


@contextmanager
def _stream_input_table(
    spark: SparkSession, data_dir: str, table: str, *columns: str
) -> Iterator[DataFrame]:
    """Write a table as time-partitioned files and stream the given columns (all by default)."""
    df = read_input(spark, data_dir, table).select(*columns or ["*"])
    with _temporary_inbox(df) as inbox:
        inbox.deliver(
            df.withColumn("period", F.expr(_ARRIVAL_PERIODS[table])), "period"
        )
        yield _read_micro_batches(inbox)


def _read_micro_batches(inbox: LineInbox | ParquetInbox) -> DataFrame:
    target_bytes = int(BATCH_SHARE * get_folder_size(inbox.spark, inbox.folder)) + 1
    return inbox.stream(min(target_bytes, BATCH_BYTES))
