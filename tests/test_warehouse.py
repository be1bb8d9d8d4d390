"""Tests for warehouse loads, mart builds and data quality checks."""

from datetime import date, datetime, timedelta

from pyspark.sql import functions as F

from ordertide.models.dimensions import build_date_dimension
from ordertide.models.quality import compute_run_metrics
from ordertide.operators import checks
from ordertide.plans import marts
from ordertide.plans.warehouse import LoadReport, load_table
from ordertide.schemas import WAREHOUSE_ORDER, WAREHOUSE_REJECT
from tests.rows import day, make_df, order, values

VERSION_GUARD_OPTIONS = marts.BuildOptions(guard_versions=True)


def loaded(spark, *rows):
    defaults = {"record_type": "INSERT", "run_id": "a", "extracted_at": day(2)}
    return make_df(spark, WAREHOUSE_ORDER, (defaults | row for row in rows))


def rejects(spark, *runs_and_reasons):
    rows = (
        {"run_id": run_id, "rejection_reason": reason}
        for run_id, reason in runs_and_reasons
    )
    return make_df(spark, WAREHOUSE_REJECT, rows)


def test_load_matches_columns_by_name_skips_failed_casts_and_overwrites(spark, lake):
    valid = [("x", " +007 ", "1"), ("x", None, "2")]
    invalid = [("x", quantity, "3") for quantity in ("", "1.0", "\t5", str(2**31))]
    staged_df = make_df(
        spark, "note string, QUANTITY string, Order_Id string", valid + invalid
    )
    for load_time in day(1), day(2):
        report = load_table(
            lake.warehouse_orders, staged_df, WAREHOUSE_ORDER, load_time
        )
    assert report == LoadReport(loaded_rows=2, skipped_rows=4)
    assert lake.warehouse_orders.read().schema == WAREHOUSE_ORDER
    assert values(
        lake.warehouse_orders.read(), "order_id", "quantity", "extracted_at"
    ) == [
        (1, 7, day(2)),
        (2, None, day(2)),
    ]


def test_version_guard_keeps_earliest_load_time_for_versions_in_same_batch(spark, lake):
    def make_versions(order_id, *days):
        return [order(order_id, updated_at=day(n), extracted_at=day(n)) for n in days]

    for rows in make_versions(1, 2, 3), [
        *make_versions(1, 2, 3),
        *make_versions(2, 4, 5),
    ]:
        marts.build(lake, loaded(spark, *rows), rejects(spark), VERSION_GUARD_OPTIONS)
    assert values(
        lake.fact_orders.read(), "order_id", "first_seen_at", "last_updated_at"
    ) == [
        (1, day(2), day(3)),
        (2, day(4), day(5)),
    ]


def test_date_dimension_ends_before_same_date_next_year(spark):
    dates_df = build_date_dimension(
        loaded(spark, order(1, extracted_at=datetime(2024, 2, 29, 23)))
    )
    first, last, count = dates_df.agg(
        F.min("date_id"), F.max("date_id"), F.count("*")
    ).first()
    assert (first, last, count) == (
        date(2020, 1, 1),
        date(2025, 2, 27),
        (last - first).days + 1,
    )


def test_run_metrics_exclude_rejected_only_runs_unless_requested(spark):
    staged = loaded(spark, order(1))
    rejected = rejects(spark, ("b", "y"), ("b", "x"), ("b", None))
    columns = "run_id", "quarantine_rate_pct", "commonest_reason"
    assert values(compute_run_metrics(staged, rejected), "run_id") == ["a"]
    assert values(
        compute_run_metrics(staged, rejected, include_rejected_only=True), *columns
    ) == [
        ("a", 0.0, None),
        ("b", 100.0, "x"),
    ]


def test_each_check_counts_failures_and_only_not_null_rejects_nulls(spark):
    child_df = make_df(
        spark,
        "id long, code string, quantity int, unit_price double, total double",
        [
            (1, "it's", 2, 1.0, 2.005),
            (2, "other", 2, 1.0, 2.02),
            (2, None, 2, 1.0, float("nan")),
            (2, None, None, 1.0, 5.0),
            (None, "", 2, 1.0, None),
            (None, None, 2, 1.0, 2.0),
        ],
    )
    suite = {
        "child": [
            *checks.not_null("code"),
            checks.unique("id"),
            checks.accepted_values("code", ["it's"]),
            checks.amount_matches("total"),
            checks.relationship_check("id", parent="parent"),
        ],
        "parent": [checks.unique("id")],
    }
    models = {"child": child_df, "parent": make_df(spark, "id long", [(1,), (None,)])}
    assert values(checks.run_checks(models, suite)) == [
        ("child", "code", "accepted_values", 2, "failed"),
        ("child", "code", "not_null", 3, "failed"),
        ("child", "id", "relationships", 3, "failed"),
        ("child", "id", "unique", 1, "failed"),
        ("child", "total", "amount_matches", 2, "failed"),
        ("parent", "id", "unique", 0, "passed"),
    ]


def test_freshness_outcome_changes_strictly_after_each_threshold(spark):
    thresholds = [day(1, 10) + timedelta(hours=hours) for hours in (25, 49)]
    times = [
        ts + offset
        for ts in thresholds
        for offset in (timedelta(0), timedelta.resolution)
    ]
    result_df = checks.freshness(loaded(spark, order(1)), "updated_at", times).orderBy(
        "checked_at"
    )
    assert [row.outcome for row in result_df.collect()] == [
        "pass",
        "warn",
        "warn",
        "error",
    ]
