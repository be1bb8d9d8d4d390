"""Dashboard reports built on the persisted marts of a lakehouse."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordertide.analytics import customers, duplicates, health, sales
from ordertide.plans.lakehouse import Lakehouse
from ordertide.schemas import RUN_AUDIT

# Each report takes the lakehouse and the report date.
REPORTS: dict[str, Callable[[Lakehouse, date], DataFrame]] = {
    "revenue-trend": lambda lake, today: sales.revenue_trend(
        _read_fact_orders(lake), today
    ),
    "week-over-week": lambda lake, today: sales.compute_weekly_category_revenue(
        _read_fact_orders(lake), today
    ),
    "period-to-date": lambda lake, today: sales.period_to_date(
        _read_fact_orders(lake), today
    ),
    "sales-overview": lambda lake, _: sales.build_sales_cube(_read_fact_orders(lake)),
    "top-products": lambda lake, _: sales.get_top_products(_read_fact_orders(lake)),
    "product-classes": lambda lake, _: sales.assign_abc_classes(
        _read_fact_orders(lake)
    ),
    "status-funnel": lambda lake, _: sales.build_status_funnel(_read_fact_orders(lake)),
    "fulfillment": lambda lake, _: sales.summarize_fulfillment_times(
        _read_fact_orders(lake)
    ),
    "customer-segments": lambda lake, _: customers.segment_by_order_count(
        _read_fact_orders(lake)
    ),
    "customer-values": lambda lake, _: customers.compute_lifetime_values(
        _read_fact_orders(lake)
    ),
    "customer-cohorts": lambda lake, _: customers.compute_weekly_retention(
        _read_fact_orders(lake)
    ),
    "duplicates": lambda lake, _: duplicates.find_duplicate_order_groups(
        _read_fact_orders(lake)
    ),
    "run-changes": lambda lake, _: health.summarize_change_types_by_run(
        _read_fact_orders(lake), _read_data_quality(lake)
    ),
    "rejections": lambda lake, _: health.count_rejections_by_reason(
        lake.quarantine.read()
    ),
}


def _read_fact_orders(lake: Lakehouse) -> DataFrame:
    return lake.fact_orders.read()


def _read_data_quality(lake: Lakehouse) -> DataFrame:
    """Read the quality table with each run's latest test status from the audit table.

    The quality table is written before the checks run, so only the audit table has their result.
    """
    audit = lake.audit.read_or_empty(RUN_AUDIT)
    statuses = audit.groupBy("run_id").agg(
        F.max_by("test_status", "audit_id").alias("test_status")
    )
    return lake.data_quality.read().drop("test_status").join(statuses, "run_id", "left")
