"""Predict cancellation risk and delivery time from features available at order creation.

Status and update time provide the training labels but are never used as features. All functions
expect valid orders with normalized statuses.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordertide.functions.orders import CATEGORY_RANGES, CLOSED_STATUSES, days_open
from ordertide.learning.additive import AdditiveModel, Features, fit_log_odds, fit_mean

_LAST_CATALOGUE_ID = max(max_id for _, max_id in CATEGORY_RANGES.values())


def fit_cancellation_model(orders: DataFrame) -> AdditiveModel:
    """Train a classifier on closed orders to predict cancellation versus delivery."""
    closed = orders.filter(
        F.col("status").isin(*CLOSED_STATUSES) & F.isnotnull("created_at")
    )
    return fit_log_odds(
        closed, _cancellation_features(), F.col("status") == "cancelled"
    )


def cancel_risk(model: AdditiveModel) -> Column:
    """Return the predicted probability, from 0 to 1, that an order will be cancelled."""
    return 1 / (1 + F.exp(-model.predictor(_cancellation_features())))


def fit_delivery_time_model(orders: DataFrame) -> AdditiveModel:
    """Train a regression model on delivered orders to predict delivery time in days.

    Delays are multiplicative and long-tailed, so the label is log-transformed. Predictions then
    approximate the median, which minimizes absolute error.
    """
    delivered = orders.filter(
        (F.col("status") == "delivered") & days_open().isNotNull()
    )
    return fit_mean(
        delivered, _delivery_features(), F.log1p(F.greatest(days_open(), F.lit(0)))
    )


def predicted_days(model: AdditiveModel) -> Column:
    """Return the predicted number of days from order creation to delivery."""
    return F.greatest(F.expm1(model.predictor(_delivery_features())), F.lit(0.0))


def _cancellation_features() -> Features:
    order_amount = F.col("quantity") * F.col("unit_price").cast("double")
    return Features(
        factors={**_product_factors(), "time_of_day": _time_of_day()},
        measures={"log_amount": _quantized_log(order_amount)},
    )


def _delivery_features() -> Features:
    time_factors = {"weekday": F.weekday("created_at"), "time_of_day": _time_of_day()}
    return Features(
        factors={**_product_factors(), **time_factors},
        measures={"log_quantity": _quantized_log(F.col("quantity"))},
    )


def _product_factors() -> dict[str, Column]:
    """Build category-level and product-level factors for catalog products.

    Products outside the catalog are too sparse for individual effects and are pooled by ID length.
    """
    product_id = F.col("product_id")
    category_cases = [
        F.when(product_id.between(*bounds), i)
        for i, bounds in enumerate(CATEGORY_RANGES.values())
    ]
    pooled_level = len(category_cases) + F.zeroifnull(
        F.length(product_id.cast("string"))
    )
    return {
        "product_group": F.coalesce(*category_cases, pooled_level),
        "product": F.when(
            product_id.between(1, _LAST_CATALOGUE_ID), product_id
        ).otherwise(0),
    }


def _time_of_day() -> Column:
    return F.floor(F.hour("created_at") / 3)


def _quantized_log(value: Column) -> Column:
    return F.rint(F.log1p(value) * 4) / 4
