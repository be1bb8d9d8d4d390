"""Order and revenue history queries, reconstructed from the change feed."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ordertide.analytics import hindsight, lifecycle, outcomes
from ordertide.functions.numbers import cast_decimals_to_double
from ordertide.queries.common import read_change_feed, create_empty_lakehouse

MONTH_STARTS = (datetime(2025, 2, 1), datetime(2025, 3, 1), datetime(2025, 4, 1))


def order_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the SCD Type 2 order status history, with validity intervals."""
    table = create_empty_lakehouse(spark).status_history
    table.replace(lifecycle.build_status_history(read_change_feed(spark, data_dir)))
    return table.read()


def status_transition_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find status transitions that the order lifecycle does not allow."""
    return lifecycle.find_invalid_transitions(read_change_feed(spark, data_dir))


def status_transition_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each status transition's frequency and the time spent in the previous status."""
    return lifecycle.compute_transition_durations(read_change_feed(spark, data_dir))


def status_outcome_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-product probabilities that an open order ends up delivered or cancelled."""
    return outcomes.compute_outcome_probabilities(read_change_feed(spark, data_dir))


def stalled_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find open orders whose time in their current status exceeds three times its median."""
    return lifecycle.find_overdue_orders(read_change_feed(spark, data_dir))


def order_amendments(spark: SparkSession, data_dir: str) -> DataFrame:
    """List changes to an order's customer, product, quantity or price, with old and new values."""
    return lifecycle.build_amendment_log(read_change_feed(spark, data_dir))


def daily_open_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the end-of-day count and value of open orders per status."""
    return cast_decimals_to_double(
        lifecycle.compute_daily_backlog(read_change_feed(spark, data_dir))
    )


def orders_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build order snapshots as of three month starts, flagging versions ingested by then."""
    snapshots = hindsight.build_order_snapshots(
        read_change_feed(spark, data_dir), MONTH_STARTS
    )
    return cast_decimals_to_double(snapshots)


def revenue_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the revenue change caused by each batch, per order date."""
    return cast_decimals_to_double(
        hindsight.compute_revenue_restatements(read_change_feed(spark, data_dir))
    )
