"""The orders fact table, with one row per order."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordertide.functions import orders
from ordertide.functions.times import utc_literal
from ordertide.models.staging import (
    enrich_orders,
    enrichment_columns,
    quality_flag_columns,
)
from ordertide.operators.latest import latest_rows, version_sort_key


def current_orders(
    staged: DataFrame, last_column: str = "extracted_at", **aggregates: Column
) -> DataFrame:
    """Return each order's latest staged row: columns through ``last_column``, plus ``total_amount``.

    Ties are broken by the columns in schema order, so later columns cannot affect earlier ones.
    Pass the last column a report needs to prune the rest from the scan and shuffle.
    ``aggregates`` adds columns computed over all of an order's rows.
    """
    requested_columns = staged.columns[: staged.columns.index(last_column) + 1]
    columns = dict.fromkeys(
        [*requested_columns, "quantity", "unit_price", "updated_at"]
    )
    projected = staged.select(
        *columns, *(F.lit(None).alias(name) for name in aggregates)
    )
    return latest_rows(projected, **aggregates).withColumn(
        "total_amount", orders.amount()
    )


def build_fact_orders(
    staged: DataFrame,
    duplicates: DataFrame,
    loaded_after: datetime | None = None,
    since_first_load: bool = False,
) -> DataFrame:
    """Build ``fact_orders`` with measures, calendar attributes, change metadata and quality flags.

    ``duplicates`` holds the duplicate rows across all staged data. If ``loaded_after`` is set, only
    rows loaded after that watermark are considered. ``first_seen_at`` is the load time of the
    selected row or, with ``since_first_load``, the order's earliest load time among those rows.

    Versions are sorted by timestamp and then business key, so an order's latest row is a duplicate
    if and only if its latest duplicate has the same sort key. This allows a join on ``order_id``,
    which avoids a second shuffle of the wide rows.
    """
    loaded_at = F.col("extracted_at")
    if loaded_after is not None:
        is_new = loaded_at > utc_literal(loaded_after)
        staged = staged.filter(is_new)
        duplicates = duplicates.filter(is_new)
    sort_key = version_sort_key(("updated_at", *orders.BUSINESS_KEY))
    latest_duplicates = duplicates.groupBy("order_id").agg(
        F.max(sort_key).alias("latest_duplicate")
    )
    current = current_orders(staged, first_load=F.min(loaded_at))
    first_seen_at = F.col("first_load") if since_first_load else loaded_at
    return (
        enrich_orders(current.join(latest_duplicates, "order_id", "left"))
        .withColumns(quality_flag_columns(F.col("latest_duplicate") == sort_key))
        .withColumns(
            _change_type_flags()
            | {"first_seen_at": first_seen_at, "last_updated_at": loaded_at}
        )
        .drop("latest_duplicate", "first_load")
    )


def keep_newest_version(rows: DataFrame) -> DataFrame:
    """Keep the latest version and the earliest ``first_seen_at`` of each order.

    As a merge rule, this prevents a late-arriving older version from overwriting a newer one.
    Derived columns are cheaper to recompute than to carry through the merge.
    """
    derived_columns = enrichment_columns() | _change_type_flags()
    latest = latest_rows(
        rows.drop(*derived_columns), first_seen_at=F.min("first_seen_at")
    )
    return latest.withColumns(derived_columns).select(*rows.columns)


def _change_type_flags() -> dict[str, Column]:
    record_type = F.col("record_type")
    return {
        "is_insert": record_type.eqNullSafe(orders.INSERT),
        "is_update": record_type.eqNullSafe(orders.UPDATE),
    }
