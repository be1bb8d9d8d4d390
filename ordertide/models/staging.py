"""Staging and intermediate models. They retain every loaded row and are never materialized."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordertide.functions import orders
from ordertide.operators.skew import broadcast_if_small, with_group_aggregate
from ordertide.schemas import WAREHOUSE_ORDER

_MAX_BROADCAST_HASHES = 5_000_000


def stage(loaded: DataFrame) -> DataFrame:
    """Build ``stg_orders``: cast types and normalise status and record type, with no business logic."""
    typed = loaded.selectExpr(
        *(
            f"CAST({f.name} AS {f.dataType.simpleString()}) AS {f.name}"
            for f in WAREHOUSE_ORDER
        )
    )
    return typed.withColumns(
        {
            "status": orders.cleaned_status(),
            "record_type": F.upper(F.trim("record_type")),
        }
    )


def enrich_orders(staged: DataFrame) -> DataFrame:
    """Build ``int_orders_enriched`` with the recomputed amount, fulfilment days and date attributes."""
    return staged.withColumns(enrichment_columns())


def enrichment_columns() -> dict[str, Column]:
    """Return the column expressions that :func:`enrich_orders` applies to staged rows."""
    return {
        "total_amount": orders.amount(),
        "fulfillment_days": orders.fulfillment_days(),
        "day_of_week": F.dayname("order_date"),
        "order_month": F.trunc("order_date", "month"),
        "order_year": F.year("order_date"),
    }


def add_quality_flags(enriched: DataFrame) -> DataFrame:
    """Build ``int_orders_quality_flags``: quantity, price and duplicate flags and a rejection reason.

    A row is a duplicate if it shares its business key with any other row, including an older
    version of the same order.
    """
    with_counts = with_group_aggregate(
        enriched, orders.BUSINESS_KEY, "copies", F.count("*")
    )
    return with_counts.withColumns(quality_flag_columns(F.col("copies") > 1)).drop(
        "copies"
    )


def duplicate_rows(flagged: DataFrame) -> DataFrame:
    """Return the rows flagged as duplicates, with only the columns that the marts need."""
    required_columns = (
        "order_id",
        *orders.BUSINESS_KEY,
        "updated_at",
        "run_id",
        "extracted_at",
    )
    return flagged.filter("is_duplicate").select(*required_columns)


def find_duplicates_for_new_rows(staged: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Return the duplicate rows in ``staged`` whose business key appears in ``new_rows``.

    For small batches, the key hashes are broadcast to filter out unrelated rows before any shuffle.
    """
    key_hash = F.xxhash64(*orders.BUSINESS_KEY).alias("purchase")
    new_key_hashes = broadcast_if_small(
        new_rows.select(key_hash).distinct(), max_rows=_MAX_BROADCAST_HASHES
    )
    candidates = staged.select("*", key_hash).join(
        new_key_hashes, "purchase", "left_semi"
    )
    return duplicate_rows(add_quality_flags(candidates))


def quality_flag_columns(is_duplicate: Column) -> dict[str, Column]:
    """Return the quality flag and rejection reason expressions. The flags are never null."""
    is_valid_quantity = orders.null_as_false(orders.has_valid_quantity())
    is_valid_price = orders.null_as_false(orders.has_valid_price())
    reason = (
        F.when(~is_valid_quantity, "invalid_quantity")
        .when(~is_valid_price, "invalid_price")
        .when(is_duplicate, "duplicate")
    )
    return {
        "is_valid_quantity": is_valid_quantity,
        "is_valid_price": is_valid_price,
        "is_duplicate": orders.null_as_false(is_duplicate),
        "is_valid_overall": reason.isNull(),
        "rejection_reason": reason,
    }
