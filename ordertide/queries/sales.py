"""Sales and customer reports as of the latest warehouse load."""

from pyspark.sql import DataFrame, SparkSession

from ordertide.analytics import customers, sales
from ordertide.functions.numbers import cast_decimals_to_double
from ordertide.queries.common import WAREHOUSE_TODAY, read_latest_orders


def daily_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily order counts and revenue for the last 30 days, with a 7-row rolling sum."""
    orders = read_latest_orders(spark, data_dir, "order_date")
    return cast_decimals_to_double(sales.revenue_trend(orders, WAREHOUSE_TODAY))


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 products by revenue and their share of total revenue."""
    return cast_decimals_to_double(
        sales.get_top_products(read_latest_orders(spark, data_dir, "status"))
    )


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each product an ABC class based on cumulative revenue share."""
    return cast_decimals_to_double(
        sales.assign_abc_classes(read_latest_orders(spark, data_dir, "status"))
    )


def status_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order count, revenue, share of orders and average age by current status."""
    return cast_decimals_to_double(
        sales.build_status_funnel(read_latest_orders(spark, data_dir, "updated_at"))
    )


def category_week_over_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly revenue and week-over-week change by category for the last four weeks."""
    orders = read_latest_orders(spark, data_dir, "order_date")
    return cast_decimals_to_double(
        sales.compute_weekly_category_revenue(orders, WAREHOUSE_TODAY)
    )


def sales_overview_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by month, category and weekend flag, with all subtotals and a grand total."""
    return cast_decimals_to_double(
        sales.build_sales_cube(read_latest_orders(spark, data_dir, "order_date"))
    )


def revenue_period_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return month-, quarter- and year-to-date revenue by category for each calendar day."""
    orders = read_latest_orders(spark, data_dir, "order_date")
    return cast_decimals_to_double(sales.period_to_date(orders, WAREHOUSE_TODAY))


def fulfillment_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact fulfillment time statistics by category and month."""
    return sales.summarize_fulfillment_times(
        read_latest_orders(spark, data_dir, "order_date")
    )


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return average order value and lifetime value for customers segmented by order count."""
    return customers.segment_by_order_count(
        read_latest_orders(spark, data_dir, "status")
    )


def customer_lifetime_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's order count, lifetime value, value rank and first/last order dates."""
    orders = read_latest_orders(spark, data_dir, "order_date")
    return cast_decimals_to_double(customers.compute_lifetime_values(orders))


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly retention and revenue for customer cohorts defined by first order week."""
    orders = read_latest_orders(spark, data_dir, "order_date")
    return cast_decimals_to_double(customers.compute_weekly_retention(orders))
