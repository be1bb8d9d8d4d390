"""Tests for the ML models: holdout accuracy, data leakage and degenerate training sets."""

import math
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from ordertide.learning import order_models
from ordertide.learning.forecast import forecast_category_revenue
from ordertide.learning.segments import cluster_customers_by_value
from ordertide.queries import common_sql, estimates
from ordertide.sources.inputs import read_input
from tests.comparing import assert_same_rows, run_sql
from tests.rows import make_change_feed, day, order, values


@pytest.fixture(scope="module")
def data_dir(data_root):
    return str(data_root / "sf0.1")


def query_valid_orders(data_dir, statement):
    return run_sql(data_dir, f"WITH {common_sql.VALID_SOURCE} {statement}")[1]


def test_cancellation_risk_meets_auc_and_calibration_thresholds(spark, data_dir):
    predictions = estimates.cancellation_risk_model(spark, data_dir).collect()
    assert all(0 <= row.cancel_risk <= 1 for row in predictions)
    cancelled_scores, delivered_scores = (
        np.sort([row.cancel_risk for row in predictions if row.was_cancelled is label])
        for label in (True, False)
    )
    concordant_counts = (
        sum(
            delivered_scores.searchsorted(cancelled_scores, side)
            for side in ("left", "right")
        )
        / 2
    )
    assert concordant_counts.mean() / len(delivered_scores) >= 0.7
    closed_scores = np.concatenate([cancelled_scores, delivered_scores])
    assert closed_scores.mean() == pytest.approx(
        len(cancelled_scores) / len(closed_scores), abs=0.05
    )


def test_delivery_time_model_beats_training_median_baseline(spark, data_dir):
    [(median,)] = query_valid_orders(
        data_dir,
        f"""SELECT median({common_sql.DAYS_OPEN}) FROM valid
        WHERE status = 'delivered' AND created_at < '2025-03-01'""",
    )
    predictions_pdf = (
        estimates.fulfillment_days_model(spark, data_dir).dropna().toPandas()
    )
    mae = (predictions_pdf.actual_days - predictions_pdf.predicted_days).abs().mean()
    assert mae <= 0.9 * (predictions_pdf.actual_days - median).abs().mean()


def test_forecast_beats_trailing_four_week_mean_baseline(spark, data_dir):
    category_means = query_valid_orders(
        data_dir,
        f"""SELECT {common_sql.CATEGORY}, sum({common_sql.AMOUNT})::DOUBLE / 28 FROM valid
        WHERE status <> 'cancelled' AND created_at::DATE BETWEEN '2025-03-04' AND '2025-03-31'
        GROUP BY 1""",
    )
    forecast_pdf = estimates.category_revenue_forecast(spark, data_dir).toPandas()
    assert len(forecast_pdf) == 14 * len(category_means)
    baseline_error = (
        (
            forecast_pdf.actual_revenue
            - forecast_pdf.product_category.map(dict(category_means))
        )
        .abs()
        .sum()
    )
    assert (
        forecast_pdf.actual_revenue - forecast_pdf.forecast_revenue
    ).abs().sum() <= 0.9 * baseline_error


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_customer_clusters_converge_with_low_inertia(spark, data_root, scale):
    customers_pdf = estimates.customer_value_clusters(
        spark, str(data_root / scale)
    ).toPandas()
    features = np.column_stack(
        [
            customers_pdf.recency_days,
            np.log1p(customers_pdf[["total_orders", "lifetime_value"]]),
        ]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(customers_pdf.segment) == {0, 1, 2, 3}
    centroids = np.array(
        [
            features[customers_pdf.segment == segment].mean(axis=0)
            for segment in range(4)
        ]
    )
    nearest_centroid = ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest_centroid == customers_pdf.segment).mean() >= 0.95
    assert ((features - centroids[customers_pdf.segment]) ** 2).sum() <= 0.4 * (
        features**2
    ).sum()


@pytest.mark.parametrize(
    "query", [estimates.cancellation_risk_model, estimates.fulfillment_days_model]
)
def test_holdout_outcomes_do_not_leak_into_predictions(
    spark, data_root, tmp_path, query
):
    orders_df = read_input(spark, str(data_root / "sf0.001"), "source_orders")
    is_holdout = F.expr("created_at >= TIMESTAMP_NTZ '2025-03-01'")
    scores = []
    for status, days in [("pending", 0), ("delivered", 90)]:
        outcome = {
            "status": F.lit(status),
            "updated_at": F.col("created_at") + timedelta(days),
        }
        overrides = {
            name: F.when(is_holdout, outcome[name]).otherwise(F.col(name))
            for name in outcome
        }
        orders_df.withColumns(overrides).write.parquet(
            f"{tmp_path}/{status}/source_orders.parquet"
        )
        scores.append(
            [row[::2] for row in query(spark, f"{tmp_path}/{status}").collect()]
        )
    assert scores[0]
    assert_same_rows(*scores)


@pytest.mark.parametrize(
    "training",
    [
        [order(1, status="delivered")],
        [order(1, status="cancelled", product_id=None, unit_price=0)],
        [order(1, status="delivered", updated_at=day(9)), order(2, status="cancelled")],
    ],
    ids=["one delivery", "no delivery", "equal features"],
)
def test_degenerate_training_set_produces_finite_predictions(spark, training):
    train_df = make_change_feed(spark, *training)
    holdout_df = make_change_feed(
        spark, order(8, product_id=-(2**63), quantity=2**31 - 1), order(9)
    )
    risk_col = order_models.cancel_risk(order_models.fit_cancellation_model(train_df))
    days_col = order_models.predicted_days(
        order_models.fit_delivery_time_model(train_df)
    )
    for probability, duration in holdout_df.select(risk_col, days_col).collect():
        assert 0 <= probability <= 1 and 0 <= duration < math.inf


def test_forecast_captures_weekly_seasonality_and_ignores_future_orders(spark):
    history = [order(n, created_at=day(n), quantity=1 + n % 7) for n in range(1, 29)]
    future_outliers = [
        order(0, created_at=day(30), quantity=999, product_id=id_) for id_ in (1, 60)
    ]
    forecast_df = forecast_category_revenue(
        make_change_feed(spark, *history, *future_outliers), date(2025, 3, 29), days=3
    )
    assert values(
        forecast_df, "product_category", "order_date", "forecast_revenue"
    ) == [
        ("Electronics", date(2025, 3, n), pytest.approx(9.99 * (1 + n % 7)))
        for n in (29, 30, 31)
    ]


def test_old_orders_still_affect_forecast(spark):
    def run_forecast(old_quantity):
        old_order = order(
            0, created_at=day(1) - timedelta(weeks=30), quantity=old_quantity
        )
        history_df = make_change_feed(
            spark, old_order, *(order(n, created_at=day(n)) for n in range(1, 29))
        )
        return values(
            forecast_category_revenue(history_df, date(2025, 3, 29), days=1),
            "forecast_revenue",
        )

    assert run_forecast(1) != run_forecast(20)


def test_customers_with_identical_features_share_a_segment(spark):
    segments_df = cluster_customers_by_value(
        make_change_feed(spark, order(1), order(2)), date(2025, 4, 1)
    )
    assert values(segments_df, "recency_days", "segment") == [(31, 0), (31, 0)]
