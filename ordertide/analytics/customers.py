"""Customer reports over ``orders_df``, a DataFrame with one row per order.

Each report aggregates by customer first, so a hot key such as a guest account is reduced to a few
rows by partial aggregation before any shuffle.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordertide.functions.numbers import mean, rounded_ratio
from ordertide.functions.orders import is_sale
from ordertide.operators.ranking import with_descending_rank

# Maps each segment label to its minimum order count.
SEGMENTS = {
    "1 order (one-time)": 1,
    "2-3 orders (occasional)": 2,
    "4-7 orders (regular)": 4,
    "8+ orders (loyal)": 8,
}


def segment_by_order_count(orders_df: DataFrame) -> DataFrame:
    """Compare order value and lifetime value between one-time and returning customers.

    Orders with a null ``customer_id`` are treated as one customer, which is included in the
    averages but excluded from ``customer_count``.
    """
    segment_cases = [
        F.when(F.col("orders") >= min_orders, label)
        for label, min_orders in SEGMENTS.items()
    ]
    precise_total = F.sum("total_amount").cast("decimal(38,18)")
    customers_df = (
        orders_df.filter(is_sale())
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("orders"),
            F.sum("total_amount").alias("lifetime_value"),
            F.try_divide(precise_total, F.count("total_amount")).alias("order_value"),
        )
    )
    # Reduce the scale to remove repeating-decimal error, which could flip a rounding tie.
    order_value_sum = F.sum("order_value").cast("decimal(32,10)")
    return (
        customers_df.groupBy(
            F.coalesce(*reversed(segment_cases)).alias("customer_segment")
        )
        .agg(
            F.count("customer_id").alias("customer_count"),
            rounded_ratio(order_value_sum, F.count("order_value")).alias(
                "avg_order_value"
            ),
            rounded_ratio(F.sum("lifetime_value"), F.count("lifetime_value")).alias(
                "avg_lifetime_value"
            ),
            rounded_ratio(F.sum("orders"), F.count("*"), places=1).alias(
                "avg_orders_per_customer"
            ),
        )
        .orderBy(F.desc_nulls_first("avg_lifetime_value"))
    )


def compute_lifetime_values(orders_df: DataFrame) -> DataFrame:
    """Return each customer's order count, lifetime value, order date range and exact value rank."""
    customers_df = (
        orders_df.filter(is_sale() & F.isnotnull("customer_id"))
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("total_orders"),
            F.sum("total_amount").alias("lifetime_value"),
            mean("total_amount").alias("avg_order_value"),
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("last_order_date"),
        )
    )
    return with_descending_rank(
        customers_df, "lifetime_value", "value_rank", band_width=100
    )


def compute_weekly_retention(orders_df: DataFrame) -> DataFrame:
    """Compute weekly retention for customer cohorts defined by the week of their first order."""
    first_week = F.min("week").over(Window.partitionBy("customer_id"))
    weeks_since = (F.datediff("week", "cohort_week") / 7).cast("int")
    # Every customer is active in their cohort week, so the maximum active count is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_week"))
    return (
        orders_df.filter(is_sale())
        .dropna(subset=["customer_id", "order_date"])
        .groupBy("customer_id", F.trunc("order_date", "week").alias("week"))
        .agg(F.sum("total_amount").alias("revenue"))
        .withColumn("cohort_week", first_week)
        .groupBy("cohort_week", weeks_since.alias("weeks_since"))
        .agg(F.count("*").alias("active_customers"), F.sum("revenue").alias("revenue"))
        .select(
            "cohort_week",
            "weeks_since",
            cohort_size.alias("cohort_size"),
            "active_customers",
            (F.col("active_customers") * 100 / cohort_size).alias("retention_pct"),
            F.zeroifnull("revenue").alias("revenue"),
        )
    )
