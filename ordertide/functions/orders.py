"""Row-level business rules for orders, defined as column expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ordertide.functions.times import format_compact_timestamp, day_of, is_weekend

# Order lifecycle: statuses in funnel order, synonyms and allowed transitions.
STATUSES = ("pending", "processing", "shipped", "delivered", "cancelled")
STATUS_SYNONYMS = {
    "complete": "completed",
    "done": "completed",
    "canceled": "cancelled",
}
NEXT_STATUSES = {
    "pending": ("processing", "cancelled"),
    "processing": ("shipped", "cancelled"),
    "shipped": ("delivered",),
}
OPEN_STATUSES = tuple(NEXT_STATUSES)
CLOSED_STATUSES = tuple(status for status in STATUSES if status not in NEXT_STATUSES)
FULFILLED_STATUSES = ("shipped", "delivered")

# Inclusive product ID range per category; all other products map to "Other".
CATEGORY_RANGES = {
    "Electronics": (1, 50),
    "Clothing": (51, 100),
    "Home & Garden": (101, 150),
    "Sports": (151, 200),
}
OTHER_CATEGORY = "Other"

# Rows that match on these columns are potential duplicates of the same purchase.
BUSINESS_KEY = ("customer_id", "product_id", "quantity", "unit_price", "status")

# Record types assigned to incoming rows during curation.
INSERT = "INSERT"
UPDATE = "UPDATE"
RECORD_TYPES = (INSERT, UPDATE)

# Commit log operation code for a delete; all other codes are upserts.
DELETE_OP = "d"

# Rejection reasons used during curation, in evaluation order.
MALFORMED_JSON = "malformed_json"
MISSING_ORDER_ID = "missing_order_id"
INVALID_QUANTITY_OR_PRICE = "invalid_quantity_or_price"
INVALID_STATUS = "invalid_status"


def cleaned_status() -> Column:
    """Lowercase the status and trim surrounding spaces; other whitespace is preserved."""
    return F.lower(F.trim("status"))


def normalized_status() -> Column:
    """Return the cleaned status with synonyms mapped to their canonical values."""
    synonyms = F.create_map(
        *(F.lit(value) for pair in STATUS_SYNONYMS.items() for value in pair)
    )
    return F.coalesce(F.try_element_at(synonyms, cleaned_status()), cleaned_status())


def has_valid_status() -> Column:
    """Check that the status normalizes to a lifecycle status; null if the status is null."""
    valid_synonyms = [
        synonym for synonym, status in STATUS_SYNONYMS.items() if status in STATUSES
    ]
    return cleaned_status().isin(*STATUSES, *valid_synonyms)


def has_valid_quantity() -> Column:
    """Check that the quantity is positive; null if the quantity is null."""
    return F.col("quantity") > 0


def has_valid_price() -> Column:
    """Check that the price is non-negative (free items are valid); null if the price is null."""
    return F.col("unit_price") >= 0


def is_valid() -> Column:
    """Return a filter for rows that pass curation. Supports Parquet predicate pushdown."""
    has_order_id = F.col("order_id").isNotNull()
    return has_order_id & has_valid_quantity() & has_valid_price() & has_valid_status()


def null_as_false(condition: Column) -> Column:
    """Coalesce null to false so that ``condition`` and its negation together cover all rows."""
    return F.coalesce(condition, F.lit(False))


def rejection_reason() -> Column:
    """Return the first failed validation rule, or null if all pass. Null values fail their rule."""
    return (
        F.when(F.col("order_id").isNull(), MISSING_ORDER_ID)
        .when(
            ~null_as_false(has_valid_quantity() & has_valid_price()),
            INVALID_QUANTITY_OR_PRICE,
        )
        .when(~null_as_false(has_valid_status()), INVALID_STATUS)
    )


def is_sale() -> Column:
    """Return a filter for orders that count as revenue: status is neither null nor cancelled."""
    return F.col("status") != "cancelled"


def amount() -> Column:
    """Return quantity times unit price, exact to the cent when the price is a decimal."""
    return F.col("quantity") * F.col("unit_price")


def days_open() -> Column:
    """Return calendar days from ``created_at`` to ``updated_at``; 23:59 to 00:01 is one day."""
    return F.datediff(day_of("updated_at"), day_of("created_at"))


def fulfillment_days() -> Column:
    """Return :func:`days_open` for shipped and delivered orders, otherwise null."""
    return F.when(F.col("status").isin(*FULFILLED_STATUSES), days_open())


def product_category() -> Column:
    """Derive the category from the product ID, so reports need no dimension join."""
    category_cases = [
        F.when(F.col("product_id").between(min_id, max_id), category)
        for category, (min_id, max_id) in CATEGORY_RANGES.items()
    ]
    return F.coalesce(*category_cases, F.lit(OTHER_CATEGORY))


def derived_columns() -> dict[str, Column]:
    """Return the derived columns that curation adds to valid rows."""
    return {
        "order_date": day_of("created_at"),
        "hour_of_day": F.hour("created_at"),
        "total_amount": amount(),
        "is_weekend": is_weekend(day_of("created_at")),
    }


def batch_run_id() -> Column:
    """Build the run ID from the row's batch timestamp, e.g. ``run_20250116T000615Z``."""
    return F.concat(F.lit("run_"), format_compact_timestamp("batch_ts"))
