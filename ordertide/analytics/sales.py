"""Sales reports over ``orders``: the stored fact table, or any DataFrame with one row per order.

Category and weekday are derived from the order columns, so no dimension joins are needed. Window
functions run only on results already aggregated by day or week.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordertide.functions.numbers import mean, rounded_percent
from ordertide.functions.orders import (
    CATEGORY_RANGES,
    STATUSES,
    fulfillment_days,
    is_sale,
    product_category,
)
from ordertide.functions.times import truncate_to_hour, hours_between, is_weekend
from ordertide.models.dimensions import CALENDAR_START, calendar_end
from ordertide.operators.ranking import with_total_above
from ordertide.operators.series import fill_missing_days
from ordertide.operators.shares import with_percent_of_total
from ordertide.session import materialize

# Cutoff per class on the cumulative revenue percentage of higher-ranked products; the rest are "C".
ABC_THRESHOLDS = {"A": 80, "B": 95}


def revenue_trend(orders: DataFrame, today: date, days: int = 30) -> DataFrame:
    """Return daily order counts and revenue since ``days`` days ago, with a seven-row rolling sum.

    Days without sales have no row, so the rolling window may span more than a week.
    """
    start_date = max(today - timedelta(days), CALENDAR_START)
    in_period = F.col("order_date").between(start_date, calendar_end(F.lit(today)))
    rolling_window = Window.orderBy("order_date").rowsBetween(-6, 0)
    return (
        orders.filter(is_sale() & in_period)
        .groupBy("order_date")
        .agg(
            F.dayname("order_date").alias("day_name"),
            F.count("*").alias("total_orders"),
            F.sum("total_amount").alias("daily_revenue"),
            mean("total_amount").alias("avg_order_value"),
        )
        .withColumn("revenue_7d_rolling", F.sum("daily_revenue").over(rolling_window))
        .orderBy("order_date")
    )


def get_top_products(orders: DataFrame, count: int = 10) -> DataFrame:
    """Return the top ``count`` products by revenue, with their share of total product revenue.

    The rollup's grand total row is carried through the top-k, so the orders are scanned once and
    the full product set is never sorted or moved to a single partition.
    """
    sort_order = [F.desc_nulls_last("total_revenue"), F.asc("product_id")]
    is_total = F.isnull("product_id")
    grand_total = F.max(F.when(is_total, F.col("total_revenue"))).over(
        Window.partitionBy()
    )
    return (
        _aggregate_product_sales(orders)
        .rollup("product_id")
        .agg(
            product_category().alias("product_category"),
            F.count("*").alias("total_orders"),
            F.sum("quantity").alias("total_units_sold"),
            F.sum("total_amount").alias("total_revenue"),
            mean("unit_price").alias("avg_unit_price"),
        )
        .orderBy(is_total.desc(), *sort_order)
        .limit(count + 1)
        .withColumn("all_revenue", grand_total)
        .filter(~is_total)
        .withColumn(
            "revenue_share_pct",
            rounded_percent(F.col("total_revenue"), F.col("all_revenue")),
        )
        .drop("all_revenue")
        .orderBy(*sort_order)
    )


def assign_abc_classes(orders: DataFrame) -> DataFrame:
    """Assign an ABC class to every ordered product based on cumulative revenue share.

    Class A covers the first 80 percent of revenue, B up to 95 percent, and C the long tail,
    including products with no revenue. ``pct_above`` is the share of products with strictly higher
    revenue, so tied products get the same class. Shares are computed from positive revenue totals
    only.
    """
    revenue = F.col("total_revenue")
    cumulative = F.col("revenue_above")
    sales_revenue = F.zeroifnull(F.sum(F.when(is_sale(), F.col("total_amount"))))
    products = materialize(
        orders.filter(F.isnotnull("product_id"))
        .groupBy("product_id", product_category().alias("product_category"))
        .agg(sales_revenue.cast("decimal(24,2)").alias("total_revenue"))
    )
    clipped_revenue = F.greatest(revenue, F.lit(0))
    total = products.agg(F.sum(clipped_revenue)).scalar()
    classes = [
        F.when(cumulative * 100 < total * pct, name)
        for name, pct in ABC_THRESHOLDS.items()
    ]
    return with_total_above(
        products, "total_revenue", clipped_revenue, "revenue_above", 100
    ).select(
        *products.columns,
        rounded_percent(cumulative, total).alias("pct_above"),
        F.coalesce(*classes, F.lit("C")).alias("abc_class"),
    )


def build_status_funnel(orders: DataFrame) -> DataFrame:
    """Return order count, revenue, order share and mean age in clock hours per current status."""
    position = F.nullifzero(F.array_position(F.lit(list(STATUSES)), F.col("status")))
    age_hours = hours_between(
        truncate_to_hour("created_at"), truncate_to_hour("updated_at")
    )
    status_metrics = orders.groupBy("status").agg(
        F.count("*").alias("order_count"),
        F.sum("total_amount").alias("total_revenue"),
        F.avg(age_hours).alias("avg_hours_in_status"),
    )
    return (
        with_percent_of_total(status_metrics, "order_count", "pct_of_total")
        .select(
            "status",
            position.cast("int").alias("funnel_position"),
            "order_count",
            "total_revenue",
            "pct_of_total",
            "avg_hours_in_status",
        )
        .orderBy(F.asc_nulls_last("funnel_position"), "status")
    )


def compute_weekly_category_revenue(
    orders: DataFrame, today: date, weeks: int = 4
) -> DataFrame:
    """Compare weekly category revenue since ``weeks`` weeks ago to the previous week with sales."""
    revenue = F.col("weekly_revenue")
    prev_revenue = F.col("prev_week_revenue")
    category_window = Window.partitionBy("product_category").orderBy("week_start")
    return (
        _aggregate_product_sales(orders)
        .filter(F.col("order_date") >= today - timedelta(weeks=weeks))
        .groupBy("product_category", F.trunc("order_date", "week").alias("week_start"))
        .agg(F.sum("total_amount").alias("weekly_revenue"))
        .withColumn("prev_week_revenue", F.lag(revenue).over(category_window))
        .withColumn(
            "wow_change_pct", rounded_percent(revenue - prev_revenue, prev_revenue)
        )
        .orderBy(F.desc("week_start"), revenue.desc_nulls_first())
    )


def build_sales_cube(orders: DataFrame) -> DataFrame:
    """Build a sales cube by month, category and weekend flag; rolled-up dimensions are null.

    A distinct count inside the cube would shuffle every sale eight times. Instead, each of a
    month's ten category/weekend combinations gets a bit, and customers are counted by purchase
    bitmask. A customer counts toward a subtotal exactly when their bitmasks overlap.
    """
    dimensions = ("order_month", "product_category", "is_weekend")
    category_index = F.array_position(
        F.lit(list(CATEGORY_RANGES)), F.col("product_category")
    )
    bit_index = (category_index * 2).cast("int") + F.col("is_weekend").cast("int")
    sales = (
        _aggregate_product_sales(orders)
        .filter(F.isnotnull("order_date"))
        .withColumn("order_month", F.trunc("order_date", "month"))
        .withColumn("is_weekend", is_weekend(F.col("order_date")))
        .withColumn("bit", F.call_function("shiftleft", F.lit(1), bit_index))
    )
    measures = {
        "total_orders": F.count("*"),
        "units_sold": F.sum("quantity"),
        "revenue": F.sum("total_amount"),
    }
    # Wrap the join key in a struct so that the null month of all-month subtotals also matches.
    month_key = F.struct("order_month").alias("month")
    subtotals = (
        sales.groupBy(*dimensions, "bit")
        .agg(*(expr.alias(name) for name, expr in measures.items()))
        .cube(*dimensions)
        .agg(
            month_key,
            F.bit_or("bit").alias("covered"),
            *(F.sum(c).alias(c) for c in measures),
        )
    )
    customer_counts = (
        sales.groupingSets(
            [["customer_id", "order_month"], ["customer_id"]],
            "customer_id",
            "order_month",
        )
        .agg(F.bit_or("bit").alias("bought_in"))
        .groupBy(month_key, "bought_in")
        .agg(F.count("customer_id").alias("buyers"))
    )
    masks_overlap = F.col("bought_in").bitwiseAND(F.col("covered")) != 0
    return (
        subtotals.join(customer_counts, "month")
        .filter(masks_overlap)
        .groupBy(*dimensions, *measures)
        .agg(F.sum("buyers").alias("customers"))
        .select(*dimensions, "total_orders", "customers", "units_sold", "revenue")
    )


def period_to_date(orders: DataFrame, today: date) -> DataFrame:
    """Return daily month-, quarter- and year-to-date revenue per category since its first sale."""

    def running_total(period: str) -> Column:
        window = Window.partitionBy(
            "product_category", F.trunc("date_id", period)
        ).orderBy("date_id")
        return F.sum("daily_revenue").over(window)

    daily_sales = (
        _aggregate_product_sales(orders)
        .filter(F.col("order_date").between(CALENDAR_START, today))
        .groupBy("product_category", F.col("order_date").alias("date_id"))
        .agg(F.sum("total_amount").alias("daily_revenue"))
    )
    gap_filled = fill_missing_days(
        daily_sales, "date_id", "product_category", through=F.lit(today)
    )
    return gap_filled.withColumns(
        {
            "revenue_mtd": running_total("month"),
            "revenue_qtd": running_total("quarter"),
            "revenue_ytd": running_total("year"),
        }
    )


def summarize_fulfillment_times(orders: DataFrame) -> DataFrame:
    """Return the mean, median, 90th percentile and maximum fulfillment days per category and month.

    Days are integers, so a small histogram per group gives exact percentiles.
    """
    keys = ("product_category", "order_month")
    days, count = F.col("days"), F.col("count")

    def percentile(percent: int) -> Column:
        return F.min(
            F.when(F.col("at_most") * 100 >= F.col("in_group") * percent, days)
        )

    return (
        orders.dropna(subset=["product_id", "order_date"])
        .select(
            product_category().alias("product_category"),
            F.trunc("order_date", "month").alias("order_month"),
            fulfillment_days().alias("days"),
        )
        .filter(days.isNotNull())
        .groupBy(*keys, "days")
        .count()
        .withColumn(
            "at_most", F.sum(count).over(Window.partitionBy(*keys).orderBy("days"))
        )
        .withColumn("in_group", F.sum(count).over(Window.partitionBy(*keys)))
        .groupBy(*keys)
        .agg(
            F.sum(count).alias("fulfilled_orders"),
            (F.sum(days * count) / F.sum(count)).alias("avg_days"),
            percentile(50).alias("median_days"),
            percentile(90).alias("p90_days"),
            F.max(days).alias("max_days"),
        )
    )


def _aggregate_product_sales(orders: DataFrame) -> DataFrame:
    sales = orders.filter(is_sale() & F.isnotnull("product_id"))
    return sales.withColumn("product_category", product_category())
