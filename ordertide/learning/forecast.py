"""Daily revenue forecasting per category.

A forecast is the product of the category's level, weekday seasonality and a linear trend.
Seasonality and trend are pooled across categories because a single category's series is too noisy.
Orders are aggregated once, so all window functions run over one row per category and day.
"""

import sys
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ordertide.functions.orders import amount, is_sale, product_category
from ordertide.functions.times import day_of
from ordertide.operators.series import fill_missing_days

# The trend slope is shrunk by half when the training dates have this standard deviation.
_TREND_SHRINKAGE_DAYS = 7


def forecast_category_revenue(
    orders: DataFrame, start: date, days: int = 14, half_life_days: float = 42
) -> DataFrame:
    """Forecast ``days`` days from ``start`` for each category with earlier sales in valid orders.

    Trains on all days before ``start``, with weights that halve every ``half_life_days``.
    ``actual_revenue`` is included in the output for comparison only.
    """
    offset = F.datediff("order_date", F.lit(start))
    series = _aggregate_daily_revenue(
        orders, through=start + timedelta(days - 1)
    ).withColumns(
        {
            "day": offset,
            "revenue": F.col("actual_revenue").cast("double"),
            "weight": F.when(
                offset < 0,
                F.pow(F.lit(2), offset / half_life_days) + sys.float_info.min,
            ),
        }
    )
    forecast = F.greatest(F.col("level") * F.col("season") * F.col("trend"), F.lit(0.0))
    return (
        _with_trend(_with_seasonality(_with_level(series)))
        .withColumn("forecast_revenue", forecast)
        .filter(F.col("day") >= 0)
        .select("product_category", "order_date", "actual_revenue", "forecast_revenue")
    )


def _aggregate_daily_revenue(orders: DataFrame, through: date) -> DataFrame:
    keys = {"product_category": product_category(), "order_date": day_of("created_at")}
    daily_sales = (
        orders.withColumns(keys)
        .filter(is_sale() & (F.col("order_date") <= through))
        .groupBy(*keys)
        .agg(F.sum(amount()).alias("actual_revenue"))
    )
    return fill_missing_days(
        daily_sales, "order_date", "product_category", through=F.lit(through)
    )


def _with_level(series: DataFrame) -> DataFrame:
    """Add each category's weighted mean daily revenue and weighted mean day offset."""
    window = Window.partitionBy("product_category")
    level, mean_day = (
        _weighted_ratio(F.col(name), F.lit(1), window) for name in ("revenue", "day")
    )
    return series.withColumns({"level": level, "centre": mean_day}).filter(
        F.isnotnull("level")
    )


def _with_seasonality(series: DataFrame) -> DataFrame:
    seasonality = _weighted_ratio(
        F.col("revenue"), F.col("level"), Window.partitionBy(F.weekday("order_date"))
    )
    return series.withColumn("season", F.coalesce(seasonality, F.lit(1.0)))


def _with_trend(series: DataFrame) -> DataFrame:
    """Fit revenue = expected * (1 + slope * offset), with ridge shrinkage for short histories."""
    offset = F.col("day") - F.col("centre")
    expected = F.col("level") * F.col("season")
    denominator = expected * (offset * offset + _TREND_SHRINKAGE_DAYS**2)
    slope = _weighted_ratio(
        (F.col("revenue") - expected) * offset, denominator, Window.partitionBy()
    )
    return series.withColumn("trend", 1 + F.zeroifnull(slope) * offset)


def _weighted_ratio(
    numerator: Column, denominator: Column, window: WindowSpec
) -> Column:
    """Return the ratio of two weighted sums over the history; forecast days have null weights."""
    num_sum, denom_sum = (
        F.sum(F.col("weight") * expr).over(window) for expr in (numerator, denominator)
    )
    return F.try_divide(num_sum, denom_sum)
