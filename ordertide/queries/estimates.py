"""Sketch-based approximate queries and predictive models trained on source orders."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertide.functions import orders
from ordertide.functions.numbers import cast_decimals_to_double
from ordertide.functions.times import day_of
from ordertide.learning import order_models
from ordertide.learning.forecast import forecast_category_revenue
from ordertide.learning.segments import cluster_customers_by_value
from ordertide.operators import sketches
from ordertide.operators.curation import filter_valid_rows
from ordertide.queries.common import LOAD_TIME, read_change_feed, split_by_time
from ordertide.session import new_work_folder
from ordertide.sources.inputs import read_input
from ordertide.sources.parquet import ParquetTable

# Orders placed on or after these cutoffs are held out for prediction and never used for training.
TRAINING_END = datetime(2025, 3, 1)
FORECAST_START = date(2025, 4, 1)


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and trailing 30-day distinct customers from stored daily sketches."""
    changes = read_change_feed(spark, data_dir)
    activity = changes.select(
        day_of("created_at").alias("order_date"), "customer_id"
    ).dropna()
    sketch_table = ParquetTable(spark, new_work_folder(spark, "customer_sketches"))
    sketch_table.append(
        sketches.daily_distinct_sketches(activity, "order_date", "customer_id")
    )
    counts = sketches.trailing_distinct_counts(
        sketch_table.read(), "order_date", days=30
    )
    return counts.toDF("order_date", "customers_1d", "customers_30d")


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of order value per category."""
    sales = _read_valid_orders(spark, data_dir).filter(orders.is_sale())
    order_values = sales.select(
        orders.product_category().alias("product_category"),
        orders.amount().cast("double").alias("order_value"),
    )
    estimates = sketches.approximate_percentiles(
        order_values, "product_category", "order_value", percentiles=(50, 90, 99)
    )
    return estimates.withColumnRenamed("size", "order_count")


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot customer and product keys in the change feed.

    The threshold is further from both 0.5% and 1% than the estimation error bound, so every
    key with at least 1% of the rows is reported and no key with less than 0.5% is.
    """
    changes = read_change_feed(spark, data_dir)
    return sketches.frequent_values(
        changes, ("customer_id", "product_id"), min_share=0.0075
    )


def approx_known_order_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag incoming orders that may already be loaded, using only a stored Bloom filter."""
    bloom = sketches.BloomTable.build(
        read_input(spark, data_dir, "warehouse_orders"), "order_id"
    )
    block_table = ParquetTable(spark, new_work_folder(spark, "known_orders"))
    block_table.append(bloom.blocks)
    incoming = read_change_feed(spark, data_dir).select("order_id").dropna().distinct()
    return sketches.BloomTable.load(block_table.read()).screen(
        incoming, "order_id", "maybe_known"
    )


def cancellation_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on earlier orders and return cancellation risk and actual outcome for recent ones."""
    train, holdout = split_by_time(
        _read_valid_orders(spark, data_dir), "created_at", TRAINING_END
    )
    status = F.col("status")
    outcome = F.when(status.isin(*orders.CLOSED_STATUSES), status == "cancelled")
    risk = order_models.cancel_risk(order_models.fit_cancellation_model(train))
    return holdout.select(
        "order_id", outcome.alias("was_cancelled"), risk.alias("cancel_risk")
    )


def fulfillment_days_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted and actual days to delivery for orders in the holdout set."""
    train, holdout = split_by_time(
        _read_valid_orders(spark, data_dir), "created_at", TRAINING_END
    )
    actual = F.when(F.col("status") == "delivered", orders.days_open())
    predicted = order_models.predicted_days(order_models.fit_delivery_time_model(train))
    return holdout.filter(orders.is_sale()).select(
        "order_id", actual.alias("actual_days"), predicted.alias("predicted_days")
    )


def customer_value_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into four segments by recency, order count and lifetime value."""
    return cast_decimals_to_double(
        cluster_customers_by_value(
            _read_valid_orders(spark, data_dir), LOAD_TIME.date()
        )
    )


def category_revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return two weeks of forecast and actual daily revenue per category."""
    return cast_decimals_to_double(
        forecast_category_revenue(_read_valid_orders(spark, data_dir), FORECAST_START)
    )


def _read_valid_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_valid_rows(read_input(spark, data_dir, "source_orders"))
