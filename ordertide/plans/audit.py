"""The audit trail: a row in the audit table and a JSON record for each run."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordertide.functions.orders import batch_run_id
from ordertide.functions.times import day_of, utc_literal
from ordertide.operators.checks import FAILED, PASSED, SKIPPED
from ordertide.operators.curation import build_curated_rows, with_rejection_reason
from ordertide.plans.curate import CurationReport
from ordertide.plans.lakehouse import Lakehouse
from ordertide.schemas import RUN_AUDIT
from ordertide.session import materialize, get_shuffle_partitions


def build_batch_audit_entries(changes_df: DataFrame) -> DataFrame:
    """Build an audit entry with actual row counts for each batch of a change feed.

    A batch fails if its curated rows have a duplicate ``order_id`` or a null ``customer_id`` or
    ``product_id``. It is skipped if it has no curated rows.
    """
    quarantine_counts_df = (
        with_rejection_reason(changes_df)
        .groupBy("batch_ts")
        .agg(F.count("rejection_reason").alias("quarantine_rows"))
    )
    curated_stats_df = (
        build_curated_rows(changes_df)
        .groupBy("batch_ts", "order_id")
        .agg(
            F.count("*").alias("rows"),
            F.bool_or(F.isnull("customer_id") | F.isnull("product_id")).alias(
                "is_incomplete"
            ),
        )
        .groupBy("batch_ts")
        .agg(
            F.sum("rows").alias("curated_rows"),
            F.bool_or(F.col("is_incomplete") | (F.col("rows") > 1)).alias("fails"),
        )
    )
    status = (
        F.when(F.isnull("fails"), SKIPPED)
        .when(F.col("fails"), FAILED)
        .otherwise(PASSED)
    )
    return quarantine_counts_df.join(curated_stats_df, "batch_ts", "left").select(
        batch_run_id().alias("run_id"),
        F.zeroifnull("curated_rows").alias("curated_rows"),
        "quarantine_rows",
        status.alias("test_status"),
        F.col("batch_ts").alias("created_at"),
    )


def append_audit_entries(lake: Lakehouse, entries_df: DataFrame) -> None:
    """Append one entry per run, assigning the next audit ids in ``created_at`` order.

    JSON records are written first and overwrite any for the same runs, so every run in the audit
    table has exactly one JSON record.
    """
    last_id = (
        lake.audit.read().agg(F.max("audit_id")).first()[0]
        if lake.audit.exists()
        else None
    )
    row_number = (
        F.row_number().over(Window.orderBy("created_at", "run_id")).cast("long")
    )
    audit_df = materialize(
        entries_df.withColumns(
            {"audit_id": row_number + (last_id or 0), "run_date": day_of("created_at")}
        )
    )
    json_records_df = audit_df.select(*RUN_AUDIT.names, F.col("run_id").alias("run"))
    num_partitions = min(
        json_records_df.count() or 1, get_shuffle_partitions(lake.spark)
    )
    (
        json_records_df.repartition(num_partitions, "run_date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("run_date", "run")
        .json(lake.audit_json)
    )
    lake.audit.append(audit_df.select(*RUN_AUDIT.names))


def is_run_recorded(lake: Lakehouse, run_id: str) -> bool:
    """Return whether the audit table has a row for the run."""
    return (
        lake.audit.exists()
        and not lake.audit.read().filter(F.col("run_id") == run_id).isEmpty()
    )


def require_new_run_id(lake: Lakehouse, run_id: str) -> None:
    """Raise if ``run_id`` belongs to a finished run.

    Reusing the id would leave the new rows unaudited or overwrite the finished run's rows.
    """
    if is_run_recorded(lake, run_id):
        raise ValueError(
            f"Run {run_id} has already finished; give this one an id of its own"
        )


def record_run(
    lake: Lakehouse, report: CurationReport, test_status: str, created_at: datetime
) -> None:
    """Record a finished run, unless an earlier attempt already recorded it."""
    if is_run_recorded(lake, report.run_id):
        return
    entry_df = lake.spark.range(1, numPartitions=1).select(
        F.lit(report.run_id).alias("run_id"),
        F.lit(report.curated_rows).cast("long").alias("curated_rows"),
        F.lit(report.quarantine_rows).cast("long").alias("quarantine_rows"),
        F.lit(test_status).alias("test_status"),
        utc_literal(created_at).alias("created_at"),
    )
    append_audit_entries(lake, entry_df)
