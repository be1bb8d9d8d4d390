"""Tombstones that prevent quarantined orders from reappearing after deletion at the source."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordertide.plans.lakehouse import Lakehouse


def record_tombstones(lake: Lakehouse, existing: DataFrame) -> None:
    """Write a tombstone for each quarantined order that is not in ``existing``.

    A tombstone covers rows up to the order's latest quarantined ``updated_at``, so newer rows are
    unaffected if the order reappears in the source.
    """
    if lake.quarantine.exists():
        quarantined_by_order = (
            lake.quarantine.read().filter(F.isnotnull("order_id")).groupBy("order_id")
        )
        latest_updates_df = quarantined_by_order.agg(
            F.max("updated_at").alias("deleted_until")
        )
        lake.deleted_orders.replace(
            latest_updates_df.join(existing, "order_id", "left_anti")
        )


def exclude_deleted_orders(lake: Lakehouse, orders_df: DataFrame) -> DataFrame:
    """Filter out rows covered by a tombstone. ``orders_df`` must have one row per order."""
    if not lake.deleted_orders.exists():
        return orders_df
    is_active = F.isnull("deleted_until") | (
        F.col("updated_at") > F.col("deleted_until")
    )
    joined_df = orders_df.join(lake.deleted_orders.read(), "order_id", "left")
    return joined_df.filter(is_active).drop("deleted_until")
