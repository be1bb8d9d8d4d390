"""The data quality mart, with one row of metrics per run."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordertide.functions import orders
from ordertide.functions.numbers import rounded_percent
from ordertide.functions.times import day_of
from ordertide.operators.checks import PASSED

_COLUMNS = (
    "run_id",
    "run_date",
    "run_timestamp",
    "curated_rows",
    "quarantine_rows",
    "total_rows",
    "insert_rows",
    "update_rows",
    "duplicate_rows",
    "invalid_quantity_count",
    "invalid_status_count",
    "quarantine_rate_pct",
    "top_rejection_reason",
    "test_status",
)


def compute_run_metrics(
    staged: DataFrame, rejects: DataFrame, include_rejected_only: bool = False
) -> DataFrame:
    """Compute loaded and quarantined counts, quarantine rate and top rejection reason per run.

    Runs with no loaded rows are excluded unless ``include_rejected_only`` is set. Both inputs are
    aggregated to one row per run before the join. ``test_status`` only indicates that the run
    reached the build step; the results of the subsequent checks are in the audit trail.
    """
    join_type = "full" if include_rejected_only else "left"
    quarantine_count = F.col("quarantine_rows")
    total_count = F.col("curated_rows") + F.col("quarantine_rows")
    runs = (
        _aggregate_loaded_by_run(staged)
        .join(_aggregate_rejects_by_run(rejects), "run_id", join_type)
        .fillna(0)
    )
    return runs.withColumns(
        {
            "run_date": day_of("run_timestamp"),
            "total_rows": total_count,
            "quarantine_rate_pct": rounded_percent(quarantine_count, total_count),
            "test_status": F.lit(PASSED),
        }
    )


def build_data_quality_mart(
    staged: DataFrame, duplicates: DataFrame, rejects: DataFrame
) -> DataFrame:
    """Build ``mart_data_quality`` with each run's metrics, duplicate count and top rejection reason."""
    # Wrap the join key in a struct to make the join null-safe for rows without a run id.
    run_key = F.struct("run_id").alias("run")
    duplicate_counts = duplicates.groupBy(run_key).agg(
        F.count("*").alias("duplicate_rows")
    )
    top_reason = F.when(
        F.col("quarantine_rows") >= F.col("duplicate_rows"), F.col("commonest_reason")
    )
    return (
        compute_run_metrics(staged, rejects)
        .select("*", run_key)
        .join(duplicate_counts, "run", "left")
        .fillna(0, "duplicate_rows")
        .withColumn("top_rejection_reason", F.coalesce(top_reason, F.lit("duplicate")))
        .select(*_COLUMNS)
    )


def _aggregate_loaded_by_run(staged: DataFrame) -> DataFrame:
    return staged.groupBy("run_id").agg(
        F.max("extracted_at").alias("run_timestamp"),
        F.count("*").alias("curated_rows"),
        F.count_if(F.col("record_type") == orders.INSERT).alias("insert_rows"),
        F.count_if(F.col("record_type") == orders.UPDATE).alias("update_rows"),
    )


def _aggregate_rejects_by_run(rejects: DataFrame) -> DataFrame:
    reason = F.col("rejection_reason")
    row_count = F.col("count")
    reason_sort_key = F.when(reason.isNotNull(), F.struct(-row_count, reason))
    return (
        rejects.filter(F.isnotnull("run_id"))
        .groupBy("run_id", "rejection_reason")
        .count()
        .groupBy("run_id")
        .agg(
            F.sum(row_count).alias("quarantine_rows"),
            F.sum(F.when(reason == orders.INVALID_QUANTITY_OR_PRICE, row_count)).alias(
                "invalid_quantity_count"
            ),
            F.sum(F.when(reason == orders.INVALID_STATUS, row_count)).alias(
                "invalid_status_count"
            ),
            F.min_by(reason, reason_sort_key).alias("commonest_reason"),
        )
    )
