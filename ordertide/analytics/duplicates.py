"""Detection of likely duplicate purchases recorded under different order IDs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordertide.functions.orders import BUSINESS_KEY, amount
from ordertide.operators.components import connected_components
from ordertide.operators.curation import filter_valid_rows
from ordertide.operators.skew import with_group_aggregate


def find_duplicate_order_groups(orders_df: DataFrame) -> DataFrame:
    """Find business keys shared by multiple current orders and the revenue they may overstate."""
    return (
        orders_df.groupBy(*BUSINESS_KEY)
        .agg(
            F.min("order_id").alias("first_order_id"),
            F.max("order_id").alias("last_order_id"),
            F.count("*").alias("order_count"),
        )
        .filter(F.col("order_count") > 1)
        .select(
            "first_order_id",
            "last_order_id",
            *BUSINESS_KEY,
            "order_count",
            (amount() * (F.col("order_count") - 1)).alias("excess_amount"),
        )
    )


def cluster_resubmitted_orders(changes_df: DataFrame) -> DataFrame:
    """Cluster orders that shared a business key in any version, directly or transitively.

    Each order is linked only to the lowest order ID with the same key. This yields the same
    connected components as linking every pair, with at most one edge per row.
    """
    versions_df = (
        filter_valid_rows(changes_df)
        .dropna(subset=["customer_id", "product_id"])
        .select(*BUSINESS_KEY, F.col("order_id").alias("node"))
    )
    edges_df = with_group_aggregate(versions_df, BUSINESS_KEY, "other", F.min("node"))
    return connected_components(edges_df).select(
        F.col("node").alias("order_id"),
        F.col("component").alias("cluster_id"),
        F.col("size").alias("cluster_size"),
    )
