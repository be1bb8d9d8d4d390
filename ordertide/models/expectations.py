"""Data quality checks that the models must pass after every build."""

from ordertide.functions.orders import RECORD_TYPES, STATUSES
from ordertide.operators.checks import (
    Check,
    accepted_values,
    amount_matches,
    not_null,
    relationship_check,
    unique,
)

STAGING_NOT_NULL_CHECKS = not_null(
    "order_id",
    "customer_id",
    "product_id",
    "quantity",
    "unit_price",
    "status",
    "extracted_at",
)
ACCEPTED_VALUE_CHECKS = [
    accepted_values("status", STATUSES),
    accepted_values("record_type", RECORD_TYPES),
]

# Checks keyed by model name.
SUITE: dict[str, list[Check]] = {
    "stg_orders": [
        unique("order_id"),
        *STAGING_NOT_NULL_CHECKS,
        *ACCEPTED_VALUE_CHECKS,
    ],
    "int_orders_enriched": [*not_null("order_id", "total_amount")],
    "int_orders_quality_flags": [
        *not_null("order_id", "is_valid_quantity", "is_valid_price", "is_valid_overall")
    ],
    "fact_orders": [
        unique("order_id"),
        *not_null("order_id", "customer_id", "product_id", "status", "total_amount"),
        *not_null("is_insert", "is_update"),
        *ACCEPTED_VALUE_CHECKS,
        relationship_check("product_id", parent="dim_product"),
        amount_matches("total_amount"),
    ],
    "dim_product": [unique("product_id"), *not_null("product_id", "product_category")],
    "dim_date": [unique("date_id"), *not_null("date_id", "is_weekend")],
    "mart_data_quality": [unique("run_id"), *not_null("run_id", "quarantine_rate_pct")],
}
