"""Tests for reports against hand-computed results, covering ties, nulls and boundary values."""

from datetime import date, datetime
from decimal import Decimal

from ordertide.analytics import customers, health, hindsight, lifecycle, sales
from ordertide.operators.conform import find_conversion_failures
from ordertide.schemas import WAREHOUSE_ORDER, WAREHOUSE_REJECT
from tests.rows import make_change_feed, day, make_df, order, values

FACT_SCHEMA = (
    "customer_id long, product_id long, quantity int, unit_price decimal(10,2), status string, "
    "created_at timestamp_ntz, updated_at timestamp_ntz, order_date date, record_type string, "
    "run_id string, extracted_at timestamp_ntz, total_amount decimal(20,2)"
)


def march_date(day_num):
    return date(2025, 3, day_num)


def make_sale(amount, **overrides):
    price = None if amount is None else Decimal(amount)
    defaults = {
        "customer_id": 1,
        "product_id": 1,
        "status": "shipped",
        "order_date": march_date(3),
    }
    return (
        defaults
        | {"quantity": 1, "unit_price": price, "total_amount": price}
        | overrides
    )


def make_facts_df(spark, *rows):
    return make_df(spark, FACT_SCHEMA, rows)


def collect_tuples(df):
    return [tuple(row) for row in df.collect()]


def make_order_history(order_id, *updates):
    """Build one order version for each (status, updated_at) pair."""
    return [
        order(order_id, status=status, updated_at=updated_at)
        for status, updated_at in updates
    ]


def test_revenue_trend_uses_30_day_lookback_and_rolling_window_of_7_sales_days(spark):
    rows = [
        make_sale(day_num, order_date=march_date(day_num))
        for day_num in (1, 2, 3, 4, 5, 6, 7, 20)
    ]
    excluded_rows = make_sale(99, order_date=date(2025, 2, 28)), make_sale(
        99, status="cancelled"
    )
    rows_with_nulls = (
        make_sale(None, order_date=march_date(20)),
        make_sale(99, order_date=None),
        make_sale(99, status=None),
    )
    trend = collect_tuples(
        sales.revenue_trend(
            make_facts_df(spark, *rows, *excluded_rows, *rows_with_nulls),
            march_date(31),
        )
    )
    assert trend[0] == (march_date(1), "Sat", 1, 1, 1, 1)
    assert trend[6:] == [
        (march_date(7), "Fri", 1, 7, 7, 28),
        (march_date(20), "Thu", 2, 20, 20, 47),
    ]


def test_top_products_break_ties_by_id_and_report_share_of_total_revenue(spark):
    rows = [
        make_sale(10, product_id=51),
        make_sale(20, product_id=51),
        make_sale(30, product_id=50),
    ]
    rows += [
        make_sale(20, product_id=201),
        make_sale(None, product_id=2),
        make_sale(99, product_id=None),
    ]
    assert collect_tuples(
        sales.get_top_products(make_facts_df(spark, *rows), count=2)
    ) == [
        (50, "Electronics", 1, 1, 30, 30, 37.5),
        (51, "Clothing", 2, 2, 30, 15, 37.5),
    ]


def test_abc_classification_covers_all_products_and_gives_ties_same_class(spark):
    revenues = [40, 40, 15, 5, 0, None, -7]
    rows = [
        make_sale(amount, product_id=product_id)
        for product_id, amount in enumerate(revenues, start=1)
    ]
    classes_df = sales.assign_abc_classes(
        make_facts_df(spark, *rows, make_sale(99, product_id=8, status="cancelled"))
    )
    assert values(
        classes_df, "product_id", "total_revenue", "pct_above", "abc_class"
    ) == [
        (1, 40, 0, "A"),
        (2, 40, 0, "A"),
        (3, 15, 80, "B"),
        (4, 5, 95, "C"),
        (5, 0, 100, "C"),
        (6, 0, 100, "C"),
        (7, -7, 100, "C"),
        (8, 0, 100, "C"),
    ]


def test_status_funnel_counts_hour_boundaries_and_sorts_unknown_statuses_last(spark):
    cross_hour = {"created_at": day(1, 0, 59), "updated_at": day(1, 1, 1)}
    same_hour = {"created_at": day(1, 1, 0), "updated_at": day(1, 1, 59)}
    rows = [
        make_sale(1, **cross_hour),
        make_sale(2, **same_hour),
        make_sale(4),
        make_sale(8, status="pending"),
    ]
    rows += [make_sale(None, status=None), make_sale(3, status="x")]
    assert collect_tuples(sales.build_status_funnel(make_facts_df(spark, *rows))) == [
        ("pending", 1, 1, 8, 16.67, None),
        ("shipped", 3, 3, 7, 50, 0.5),
        (None, None, 1, None, 16.67, None),
        ("x", None, 1, 3, 16.67, None),
    ]


def test_weekly_revenue_is_compared_to_previous_week_with_sales(spark):
    amounts = {2: 99, 3: 10, 9: 20, 17: 0, 24: 5}
    rows = [
        make_sale(amount, order_date=march_date(day_num))
        for day_num, amount in amounts.items()
    ]
    assert collect_tuples(
        sales.compute_weekly_category_revenue(
            make_facts_df(spark, *rows, make_sale(None)), march_date(31)
        )
    ) == [
        ("Electronics", march_date(24), 5, 0, None),
        ("Electronics", march_date(17), 0, 30, -100),
        ("Electronics", march_date(3), 30, None, None),
    ]


def test_segment_boundaries_are_two_four_and_eight_orders(spark):
    order_counts = {None: 1, 1: 1, 2: 2, 3: 3, 4: 4, 7: 7, 8: 8}
    rows = [
        make_sale(customer_id or 2, customer_id=customer_id)
        for customer_id, n in order_counts.items()
        for _ in range(n)
    ]
    assert collect_tuples(
        customers.segment_by_order_count(make_facts_df(spark, *rows))
    ) == [
        ("8+ orders (loyal)", 1, 8, 64, 8),
        ("4-7 orders (regular)", 2, 5.5, 32.5, 5.5),
        ("2-3 orders (occasional)", 2, 2.5, 6.5, 2.5),
        ("1 order (one-time)", 1, 1.5, 1.5, 1),
    ]


def test_customers_with_equal_lifetime_value_share_a_rank(spark):
    amounts = {1: 100, 2: 100, 3: "99.99", 4: None, None: 500}
    rows = [
        make_sale(amount, customer_id=customer_id)
        for customer_id, amount in amounts.items()
    ]
    ranks = values(
        customers.compute_lifetime_values(make_facts_df(spark, *rows)),
        "customer_id",
        "value_rank",
    )
    assert ranks == [(1, 1), (2, 1), (3, 3), (4, None)]


def test_change_type_summary_includes_runs_without_quality_metrics(spark):
    changes = [
        ("a", "INSERT", 2),
        ("a", "UPDATE", 1),
        ("a", None, 2),
        (None, "UPDATE", 3),
    ]
    rows = [
        make_sale(1, run_id=run_id, record_type=record_type, extracted_at=day(n))
        for run_id, record_type, n in changes
    ]
    quality_schema = "run_id string, quarantine_rows long, quarantine_rate_pct double, test_status string"
    quality_df = make_df(
        spark, quality_schema, [("a", 1, 25.0, "passed"), (None, 9, 90.0, "passed")]
    )
    assert collect_tuples(
        health.summarize_change_types_by_run(make_facts_df(spark, *rows), quality_df)
    ) == [
        (None, day(3), 1, 0, 1, 100, None, None, None),
        ("a", day(1), 3, 1, 1, 33.33, 1, 25, "passed"),
    ]


def test_rejection_reasons_with_equal_counts_are_sorted_by_name(spark):
    rejections = [
        ("b", day(2)),
        ("b", day(1)),
        ("a", day(3)),
        ("a", None),
        (None, None),
    ]
    rows = [
        {"rejection_reason": reason, "created_at": created_at}
        for reason, created_at in rejections
    ]
    assert collect_tuples(
        health.count_rejections_by_reason(make_df(spark, WAREHOUSE_REJECT, rows))
    ) == [
        ("a", 2, 40, day(3), day(3)),
        ("b", 2, 40, day(1), day(2)),
        (None, 1, 20, None, None),
    ]


def test_batch_is_flagged_only_when_thresholds_are_exceeded(spark):
    batches = {day(1): (1, 1), day(2, 1): (0, 4), day(3, 2, 1): (7, 0)}
    rows = [
        order(order_id, batch_ts=batch_ts)
        for batch_ts, (valid_count, invalid_count) in batches.items()
        for order_id in [1] * valid_count + [None] * invalid_count
    ]
    columns = (
        "batch_ts",
        "usual_row_count",
        "is_overdue",
        "volume_alert",
        "rejection_alert",
    )
    assert values(
        health.detect_batch_anomalies(make_change_feed(spark, *rows)), *columns
    ) == [
        (day(1), None, False, False, False),
        (day(2, 1), 2, False, False, False),
        (day(3, 2, 1), 3, True, True, False),
    ]


def test_status_history_and_invalid_transitions_ignore_duplicates_and_null_timestamps(
    spark,
):
    updates = (
        ("pending", day(1)),
        ("pending", day(2)),
        ("shipped", day(3)),
        ("pending", day(4)),
    )
    tied_update = ("processing", day(3))
    null_ts_update = ("cancelled", None)
    feed_df = make_change_feed(
        spark, *make_order_history(1, *updates, *updates, tied_update, null_ts_update)
    )
    assert values(lifecycle.build_status_history(feed_df)) == [
        (1, 1, "pending", day(1), day(3), False, 2),
        (1, 2, "shipped", day(3), day(4), False, 1),
        (1, 3, "pending", day(4), None, True, 1),
    ]
    assert values(
        lifecycle.find_invalid_transitions(feed_df), "updated_at", "violation"
    ) == [
        (day(3), "skipped_step"),
        (day(4), "illegal"),
    ]


def test_median_transition_duration_is_interpolated_for_even_counts(spark):
    transitions = [
        ("processing", 1),
        ("processing", 1),
        ("processing", 2),
        ("processing", 8),
    ]
    rows = [
        row
        for order_id, (status, hours) in enumerate(
            [*transitions, ("cancelled", 5), (None, 9)]
        )
        for row in make_order_history(
            order_id, ("pending", day(1)), (status, day(1, hours))
        )
    ]
    assert values(
        lifecycle.compute_transition_durations(make_change_feed(spark, *rows))
    ) == [
        ("pending", "cancelled", 1, 0.2, 5, 5),
        ("pending", "processing", 4, 0.8, 3, 1.5),
    ]


def test_overdue_orders_default_as_of_to_batch_time_not_event_time(spark):
    rows = make_order_history(1, ("pending", day(1)), ("processing", day(3)))
    rows += [
        *make_order_history(2, ("pending", day(14))),
        *make_order_history(3, ("pending", day(13, 23))),
    ]
    future_rows = make_order_history(
        4, ("pending", datetime(2026, 1, 1)), ("shipped", None)
    )
    for feed_df in make_change_feed(spark, *rows), make_change_feed(
        spark, *rows, *future_rows
    ):
        assert values(lifecycle.find_overdue_orders(feed_df)) == [
            (3, "pending", day(13, 23), 145, 48)
        ]
    assert values(
        lifecycle.find_overdue_orders(feed_df, as_of=day(21)), "order_id"
    ) == [2, 3]


def test_amendment_log_lists_each_changed_column_including_nulls(spark):
    amended = order(
        1, customer_id=None, quantity=3, status="shipped", updated_at=day(2)
    )
    feed_df = make_change_feed(
        spark, order(1), amended, amended, amended | {"updated_at": day(3)}
    )
    assert values(lifecycle.build_amendment_log(feed_df)) == [
        (1, day(2), "pending", "customer_id", "101", None),
        (1, day(2), "pending", "quantity", "2", "3"),
    ]


def test_daily_backlog_counts_open_orders_at_end_of_day(spark):
    updates = (
        ("pending", day(1, 23, 59)),
        ("shipped", day(3)),
        ("delivered", day(3, 23, 59)),
    )
    backlog_df = lifecycle.compute_daily_backlog(
        make_change_feed(
            spark, *make_order_history(1, *updates, *updates, ("pending", None))
        )
    )
    assert backlog_df.count() == 9
    assert values(backlog_df.filter("open_orders != 0")) == [
        (march_date(1), "pending", 1, Decimal("19.98")),
        (march_date(2), "pending", 1, Decimal("19.98")),
    ]


def test_snapshot_includes_as_of_timestamp_and_flags_late_arrivals(spark):
    late_row = order(1, status="shipped", updated_at=day(3), batch_ts=day(4))
    feed_df = make_change_feed(
        spark, order(1, batch_ts=day(2)), late_row, late_row, order(2, updated_at=None)
    )
    snapshots_df = hindsight.build_order_snapshots(
        feed_df, [day(1), day(2), day(3), day(4)]
    )
    assert values(snapshots_df, "as_of", "status", "was_known") == [
        (day(2), "pending", True),
        (day(3), "shipped", False),
        (day(4), "shipped", True),
    ]


def test_only_newer_versions_restate_revenue(spark):
    original = order(1, batch_ts=day(2))
    amended = order(
        1, created_at=day(2), quantity=1, updated_at=day(3), batch_ts=day(3)
    )
    feed_df = make_change_feed(
        spark,
        original,
        amended,
        original | {"batch_ts": day(4)},
        order(2, created_at=None),
    )
    assert values(hindsight.compute_revenue_restatements(feed_df)) == [
        (day(2), march_date(1), Decimal("19.98"), Decimal("19.98")),
        (day(3), march_date(1), Decimal("-19.98"), 0),
        (day(3), march_date(2), Decimal("9.99"), Decimal("9.99")),
    ]


def test_conversion_failures_list_each_uncastable_value(spark):
    rows = [
        ("1", str(2**31 - 1)),
        ("2", str(2**31)),
        ("x", ""),
        ("x", ""),
        (None, None),
    ]
    staged_df = make_df(spark, "order_id string, quantity string", rows)
    assert values(find_conversion_failures(staged_df, WAREHOUSE_ORDER, "order_id")) == [
        *[("order_id", "x", "x")] * 2,
        *[("quantity", "", "x")] * 2,
        ("quantity", "2147483648", "2"),
    ]
