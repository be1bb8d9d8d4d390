"""Pipeline health reports: rejected rows, recovery, batch anomalies and audit reconciliation."""

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from ordertide.functions import orders as rules
from ordertide.functions.numbers import rounded_percent
from ordertide.functions.times import hours_between
from ordertide.operators.checks import WARN_AFTER_HOURS
from ordertide.operators.curation import with_rejection_reason
from ordertide.operators.shares import with_percent_of_total
from ordertide.operators.skew import has_hot_keys


def count_by_status(df: DataFrame) -> DataFrame:
    """Count rows by raw status value."""
    return df.groupBy("status").agg(F.count("*").alias("order_count"))


def profile_status_variants(df: DataFrame) -> DataFrame:
    """Return each raw status with its normalized value, validity flag and row count."""
    return count_by_status(df).select(
        F.col("status").alias("raw_status"),
        rules.normalized_status().alias("status"),
        rules.null_as_false(rules.has_valid_status()).alias("is_valid"),
        F.col("order_count").alias("row_count"),
    )


def count_rejections_by_batch(changes_df: DataFrame) -> DataFrame:
    """Count rejected rows by batch and reason, with each reason's rank and percent of the batch."""
    batch_window = Window.partitionBy("batch_ts")
    rejected_count = F.col("rejected_rows")
    return (
        with_rejection_reason(changes_df)
        .groupBy("batch_ts", "rejection_reason")
        .agg(F.count("*").alias("rejected_rows"))
        .withColumn(
            "pct_of_batch",
            rejected_count * 100 / F.sum(rejected_count).over(batch_window),
        )
        .filter(F.isnotnull("rejection_reason"))
        .withColumn(
            "reason_rank",
            F.row_number().over(
                batch_window.orderBy(rejected_count.desc(), "rejection_reason")
            ),
        )
    )


def detect_batch_anomalies(
    changes_df: DataFrame, window_size: int = 14, factor: float = 2.0
) -> DataFrame:
    """Flag batches that deviate from the rolling median of the previous ``window_size`` batches.

    ``volume_alert`` is set if the row count is more than ``factor`` times larger or smaller than
    its median, and ``rejection_alert`` if the rejection rate exceeds ``factor`` times its median.
    Medians keep one bad batch from masking the next. ``is_overdue`` flags a gap between batches
    long enough for a freshness warning.

    The change feed is scanned once; the window functions run over one row per batch.
    """
    batch_window = Window.orderBy("batch_ts")

    def rolling_median(column: str) -> Column:
        return F.percentile(column, 0.5).over(
            batch_window.rowsBetween(-window_size, -1)
        )

    row_count = F.col("row_count")
    median_count = F.col("usual_row_count")
    is_volume_anomaly = (row_count > median_count * factor) | (
        row_count * factor < median_count
    )
    is_rejection_anomaly = (
        F.col("rejection_pct") > F.col("usual_rejection_pct") * factor
    )
    return (
        with_rejection_reason(changes_df)
        .groupBy("batch_ts")
        .agg(
            F.count("*").alias("row_count"),
            (F.count("rejection_reason") * 100 / F.count("*")).alias("rejection_pct"),
        )
        .withColumns(
            {
                "gap_hours": hours_between(
                    F.lag("batch_ts").over(batch_window), F.col("batch_ts")
                ),
                "usual_row_count": rolling_median("row_count"),
                "usual_rejection_pct": rolling_median("rejection_pct"),
            }
        )
        .withColumns(
            {
                "is_overdue": rules.null_as_false(
                    F.col("gap_hours") > WARN_AFTER_HOURS
                ),
                "volume_alert": rules.null_as_false(is_volume_anomaly),
                "rejection_alert": rules.null_as_false(is_rejection_anomaly),
            }
        )
    )


def count_rejections_by_reason(quarantine_df: DataFrame) -> DataFrame:
    """Count quarantined rows by reason, most frequent first, with percentage and time range."""
    reasons_df = quarantine_df.groupBy("rejection_reason").agg(
        F.count("*").alias("rejected_rows"),
        F.min("created_at").alias("first_seen"),
        F.max("created_at").alias("last_seen"),
    )
    return (
        with_percent_of_total(reasons_df, "rejected_rows", "pct_of_quarantine")
        .select(
            "rejection_reason",
            "rejected_rows",
            "pct_of_quarantine",
            "first_seen",
            "last_seen",
        )
        .orderBy(F.desc("rejected_rows"), "rejection_reason")
    )


def track_rejection_recovery(changes_df: DataFrame) -> DataFrame:
    """Report whether each order with rejected rows received a valid row after its last rejection.

    If any order is a hot key, all orders are pre-aggregated to one row per batch to bound the
    window partition size.
    """
    keyed_df = changes_df.filter(F.isnotnull("order_id"))
    is_valid = rules.null_as_false(rules.is_valid())
    flagged_df = keyed_df.withColumns(
        {"rejected": (~is_valid).cast("int"), "has_valid": is_valid}
    )
    if has_hot_keys(keyed_df, ["order_id"]):
        flagged_df = flagged_df.groupBy("order_id", "batch_ts").agg(
            F.sum("rejected").alias("rejected"),
            F.bool_or("has_valid").alias("has_valid"),
        )
    batch_ts = F.col("batch_ts")
    order_window = Window.partitionBy("order_id")
    rejected_batch = F.when(F.col("rejected") > 0, batch_ts)
    is_recovery = F.col("has_valid") & (batch_ts > F.col("last_rejected"))
    recovered_batch = F.min(F.when(is_recovery, batch_ts))
    return (
        flagged_df.withColumn("last_rejected", F.max(rejected_batch).over(order_window))
        .filter(F.isnotnull("last_rejected"))
        .groupBy("order_id")
        .agg(
            F.sum("rejected").alias("rejected_rows"),
            F.min(rejected_batch).alias("first_rejected_batch"),
            F.max(rejected_batch).alias("last_rejected_batch"),
            recovered_batch.alias("recovered_batch"),
            F.when(recovered_batch.isNotNull(), "recovered")
            .when(F.bool_or("has_valid"), "still_rejected")
            .otherwise("never_valid")
            .alias("outcome"),
        )
    )


def summarize_change_types_by_run(
    orders_df: DataFrame, quality_df: DataFrame
) -> DataFrame:
    """Count inserts and updates in each run's current orders and join its data quality metrics."""
    update_count = F.count_if(F.col("record_type") == rules.UPDATE)
    runs_df = orders_df.groupBy("run_id").agg(
        F.min("extracted_at").alias("run_date"),
        F.count("*").alias("total_records"),
        F.count_if(F.col("record_type") == rules.INSERT).alias("insert_count"),
        update_count.alias("update_count"),
        rounded_percent(update_count, F.count("*")).alias("update_rate_pct"),
    )
    metrics_df = quality_df.select(
        "run_id", "quarantine_rows", "quarantine_rate_pct", "test_status"
    )
    return runs_df.join(metrics_df, "run_id", "left").orderBy(F.desc("run_date"))


def reconcile_audit_counts(
    audit_df: DataFrame, curated_df: DataFrame, quarantine_df: DataFrame
) -> DataFrame:
    """Reconcile each run's latest audit counts with its actual row counts in the warehouse."""

    def group_by_run(df: DataFrame) -> GroupedData:
        return df.filter(F.isnotnull("run_id")).groupBy("run_id")

    reported_df = group_by_run(audit_df).agg(
        F.count("*").alias("audit_rows"),
        F.max_by("curated_rows", "audit_id").alias("reported_curated"),
        F.max_by("quarantine_rows", "audit_id").alias("reported_quarantine"),
    )
    counts_match = (F.col("reported_curated") == F.col("actual_curated")) & (
        F.col("reported_quarantine") == F.col("actual_quarantine")
    )
    finding = F.when(F.col("audit_rows") == 0, "not_audited").when(
        counts_match, "match"
    )
    return (
        reported_df.join(
            group_by_run(curated_df).agg(F.count("*").alias("actual_curated")),
            "run_id",
            "full",
        )
        .join(
            group_by_run(quarantine_df).agg(F.count("*").alias("actual_quarantine")),
            "run_id",
            "full",
        )
        .fillna(0, ["audit_rows", "actual_curated", "actual_quarantine"])
        .withColumn("finding", finding.otherwise("mismatch"))
    )
