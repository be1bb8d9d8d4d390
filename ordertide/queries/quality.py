"""Data quality checks and pipeline health reports."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertide.analytics import duplicates, health
from ordertide.functions.numbers import cast_decimals_to_double
from ordertide.functions.orders import amount
from ordertide.models.expectations import ACCEPTED_VALUE_CHECKS, STAGING_NOT_NULL_CHECKS
from ordertide.models.quality import compute_run_metrics
from ordertide.operators import checks
from ordertide.plans import marts
from ordertide.queries.common import (
    read_change_feed,
    read_latest_orders,
    read_staged_orders,
)
from ordertide.sources.inputs import read_input

# Check times range from a few hours to over two days after the last warehouse load.
FRESHNESS_CHECK_TIMES = (
    datetime(2025, 1, 15, 6),
    datetime(2025, 1, 16, 1),
    datetime(2025, 1, 17, 1),
    datetime(2025, 1, 17, 6),
)


def check_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all declared checks on every model and return their failure counts and outcomes."""
    models = marts.preview_models(
        read_input(spark, data_dir, "warehouse_orders"),
        read_input(spark, data_dir, "warehouse_rejects"),
    )
    return marts.check(models).results


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate order IDs in the staging model."""
    return checks.find_duplicate_values(read_staged_orders(spark, data_dir), "order_id")


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find nulls in required staging columns, with the run that loaded each row."""
    context_columns = "order_id", "run_id", "updated_at"
    failures = checks.find_row_failures(
        read_staged_orders(spark, data_dir), STAGING_NOT_NULL_CHECKS, *context_columns
    )
    return failures.drop("bad_value")


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count staged rows for each status or record type outside the accepted values."""
    failures = checks.find_row_failures(
        read_staged_orders(spark, data_dir), ACCEPTED_VALUE_CHECKS
    )
    return failures.groupBy("column_name", "bad_value").agg(
        F.count("*").alias("n_records")
    )


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product IDs referenced by the change feed but missing from the warehouse."""
    return checks.find_orphan_values(
        read_change_feed(spark, data_dir),
        read_staged_orders(spark, data_dir),
        "product_id",
        F.count("*").alias("orphan_rows"),
        F.count_distinct("order_id").alias("orphan_orders"),
        F.min("batch_ts").alias("first_batch_ts"),
    )


def check_total_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged rows whose stored amount differs from quantity times price by over a cent."""
    failures = read_staged_orders(spark, data_dir).filter(
        checks.amount_matches("total_amount").fails
    )
    columns = "order_id", "quantity", "unit_price", "total_amount"
    return cast_decimals_to_double(
        failures.select(*columns, amount().alias("expected_total_amount"))
    )


def check_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the freshness of staged orders at four timestamps after the last load."""
    return checks.freshness(
        read_staged_orders(spark, data_dir), "updated_at", FRESHNESS_CHECK_TIMES
    )


def audit_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each run's reported row counts with the actual warehouse counts."""
    tables = ("run_audit", "warehouse_orders", "warehouse_rejects")
    return health.reconcile_audit_counts(
        *(read_input(spark, data_dir, name) for name in tables)
    )


def run_change_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report inserted and updated fact row counts and the quarantine rate per run."""
    rejects = read_input(spark, data_dir, "warehouse_rejects")
    run_metrics = compute_run_metrics(read_staged_orders(spark, data_dir), rejects)
    return health.summarize_change_types_by_run(
        read_latest_orders(spark, data_dir, "extracted_at"), run_metrics
    )


def rejection_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count warehouse rejections by reason, with first and last seen timestamps."""
    return health.count_rejections_by_reason(
        read_input(spark, data_dir, "warehouse_rejects")
    )


def batch_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag late batches and anomalous volumes or rejection rates relative to recent batches."""
    return health.detect_batch_anomalies(read_change_feed(spark, data_dir))


def status_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count source orders by raw status, without normalization."""
    return health.count_by_status(read_input(spark, data_dir, "source_orders"))


def duplicate_order_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group distinct orders that share a business key and report potential excess revenue."""
    orders = read_latest_orders(spark, data_dir, "status")
    return cast_decimals_to_double(duplicates.find_duplicate_order_groups(orders))


def duplicate_order_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster orders that were ever duplicates, directly or transitively through amendments."""
    return duplicates.cluster_resubmitted_orders(read_change_feed(spark, data_dir))
