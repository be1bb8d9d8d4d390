"""Product and date dimensions."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordertide.functions.numbers import rounded_ratio
from ordertide.functions.orders import amount, product_category
from ordertide.functions.times import is_weekend

CALENDAR_START = date(2020, 1, 1)


def calendar_end(today: Column) -> Column:
    """Return the calendar's end date: one year after ``today``, minus one day."""
    return F.date_sub(F.add_months(today, 12), 1)


def build_product_dimension(staged: DataFrame) -> DataFrame:
    """Build ``dim_product`` with each product's name, category and metrics over all loaded rows.

    Rows with a null ``product_id`` produce one member with null metrics. Orders are counted
    separately because a distinct count would carry all the other aggregates through its shuffle.
    """
    metrics = {
        "total_revenue": F.sum(amount()),
        "avg_unit_price": rounded_ratio(F.sum("unit_price"), F.count("unit_price")),
        "min_unit_price": F.min("unit_price"),
        "max_unit_price": F.max("unit_price"),
        "first_order_date": F.min("order_date"),
        "last_order_date": F.max("order_date"),
    }
    has_product_id = F.isnotnull("product_id")
    products = staged.groupBy("product_id").agg(
        *(
            F.when(has_product_id, metric).alias(name)
            for name, metric in metrics.items()
        )
    )
    order_counts = staged.groupBy("product_id").agg(
        F.count_distinct("order_id").alias("total_orders")
    )
    return products.join(order_counts, "product_id", "left").select(
        "product_id",
        F.concat(F.lit("Product "), F.col("product_id").cast("string")).alias(
            "product_name"
        ),
        product_category().alias("product_category"),
        "total_orders",
        *metrics,
    )


def build_date_dimension(staged: DataFrame, start: date = CALENDAR_START) -> DataFrame:
    """Build ``dim_date`` with one row per day from ``start`` until a year after the latest load.

    The current date comes from the data rather than the system clock, so rebuilds are deterministic.
    """
    day = F.col("date_id")
    return (
        staged.agg(calendar_end(F.max("extracted_at").cast("date")).alias("last_day"))
        .filter(F.col("last_day") >= start)
        .select(F.explode(F.sequence(F.lit(start), "last_day")).alias("date_id"))
        .withColumns(
            {
                "full_date": day,
                "year": F.year(day),
                "quarter": F.quarter(day),
                "month_number": F.month(day),
                "month_name": F.monthname(day),
                "week_of_year": F.weekofyear(day),
                "day_of_month": F.dayofmonth(day),
                "day_of_week_number": F.dayofweek(day),
                "day_of_week_name": F.dayname(day),
                "is_weekend": is_weekend(day),
                "first_day_of_month": F.trunc(day, "month"),
                "first_day_of_quarter": F.trunc(day, "quarter"),
                "first_day_of_year": F.trunc(day, "year"),
            }
        )
    )
