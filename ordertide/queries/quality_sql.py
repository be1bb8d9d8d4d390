"""DuckDB reference SQL for the data quality checks and pipeline health reports."""

from ordertide.queries import common_sql as sql
from ordertide.queries import warehouse_sql

_REQUIRED_COLUMNS = {
    "stg_orders": "order_id customer_id product_id quantity unit_price status extracted_at",
    "int_orders_enriched": "order_id total_amount",
    "int_orders_quality_flags": "order_id is_valid_quantity is_valid_price is_valid_overall",
    "fact_orders": "order_id customer_id product_id status total_amount is_insert is_update",
    "dim_product": "product_id product_category",
    "dim_date": "date_id is_weekend",
    "mart_data_quality": "run_id quarantine_rate_pct",
}
_UNIQUE_KEYS = {
    "stg_orders": "order_id",
    "fact_orders": "order_id",
    "dim_product": "product_id",
    "dim_date": "date_id",
    "mart_data_quality": "run_id",
}
_ACCEPTED_VALUES = {"status": sql.STATUSES, "record_type": "('INSERT', 'UPDATE')"}

# Each entry is (model, column, check name, SQL clause that selects the failures).
_CHECKS = [
    *(
        (model, column, "not_null", f"WHERE {column} IS NULL")
        for model, columns in _REQUIRED_COLUMNS.items()
        for column in columns.split()
    ),
    *(
        (model, key, "unique", f"GROUP BY {key} HAVING count({key}) > 1")
        for model, key in _UNIQUE_KEYS.items()
    ),
    *(
        (model, column, "accepted_values", f"WHERE {column} NOT IN {values}")
        for model in ("stg_orders", "fact_orders")
        for column, values in _ACCEPTED_VALUES.items()
    ),
    (
        "fact_orders",
        "product_id",
        "relationships",
        "ANTI JOIN dim_product USING (product_id) WHERE product_id IS NOT NULL",
    ),
    (
        "fact_orders",
        "total_amount",
        "amount_matches",
        "WHERE abs(total_amount - quantity * unit_price) > 0.01",
    ),
]
_MODELS = ", ".join(
    f"{name} AS ({getattr(warehouse_sql, name.upper())})" for name in _REQUIRED_COLUMNS
)

CHECK_SUITE = f"WITH {_MODELS}\n" + "\nUNION ALL\n".join(
    f"""SELECT '{model}' AS model_name, '{column}' AS column_name, '{name}' AS check_name,
        count(*) AS failures, if(count(*) = 0, 'passed', 'failed') AS outcome
    FROM (SELECT 1 FROM {model} {failure_clause})"""
    for model, column, name, failure_clause in _CHECKS
)

CHECK_UNIQUE = """
SELECT order_id, count(*) AS n_records FROM warehouse_orders GROUP BY order_id HAVING count(*) > 1
"""

CHECK_NOT_NULL = "\nUNION ALL\n".join(
    f"""SELECT '{column}' AS column_name, order_id, run_id, updated_at
    FROM warehouse_orders WHERE {column} IS NULL"""
    for column in _REQUIRED_COLUMNS["stg_orders"].split()
)

CHECK_ACCEPTED_VALUES = f"WITH {sql.STAGED}\n" + "\nUNION ALL\n".join(
    f"""SELECT '{column}' AS column_name, {column} AS bad_value, count(*) AS n_records
    FROM staged WHERE {column} NOT IN {values} GROUP BY {column}"""
    for column, values in _ACCEPTED_VALUES.items()
)

CHECK_RELATIONSHIPS = """
SELECT product_id, count(*) AS orphan_rows, count(DISTINCT order_id) AS orphan_orders,
    min(batch_ts) AS first_batch_ts
FROM order_changes ANTI JOIN warehouse_orders USING (product_id)
WHERE product_id IS NOT NULL GROUP BY product_id
"""

CHECK_TOTAL_AMOUNT = f"""
SELECT order_id, quantity, unit_price::DOUBLE AS unit_price, total_amount,
    {sql.AMOUNT}::DOUBLE AS expected_total_amount
FROM warehouse_orders
WHERE expected_total_amount IS NOT NULL
    AND (NOT isfinite(total_amount) OR abs(total_amount - expected_total_amount) > 0.01::DOUBLE)
"""

CHECK_FRESHNESS = f"""
WITH checks AS (
    SELECT unnest(['2025-01-15 06:00:00', '2025-01-16 01:00:00', '2025-01-17 01:00:00',
        '2025-01-17 06:00:00'])::TIMESTAMP AS checked_at, max(updated_at) AS max_updated_at
    FROM warehouse_orders)
SELECT *, {sql.hours_between("max_updated_at", "checked_at")} AS age_hours,
    CASE WHEN age_hours IS NULL OR age_hours > 49 THEN 'error' WHEN age_hours > 25 THEN 'warn'
        ELSE 'pass' END AS outcome
FROM checks
"""

AUDIT_RECONCILE = """
WITH runs AS (
    SELECT run_id FROM run_audit UNION SELECT run_id FROM warehouse_orders
    UNION SELECT run_id FROM warehouse_rejects
), counted AS (
    SELECT run_id, (SELECT count(*) FROM run_audit t WHERE t.run_id = runs.run_id) AS audit_rows,
        curated_rows::BIGINT AS reported_curated, quarantine_rows::BIGINT AS reported_quarantine,
        (SELECT count(*) FROM warehouse_orders t WHERE t.run_id = runs.run_id) AS actual_curated,
        (SELECT count(*) FROM warehouse_rejects t WHERE t.run_id = runs.run_id) AS actual_quarantine
    FROM runs LEFT JOIN (
        SELECT * FROM run_audit QUALIFY audit_id = max(audit_id) OVER (PARTITION BY run_id)
    ) USING (run_id)
    WHERE run_id IS NOT NULL)
SELECT *, CASE WHEN audit_rows = 0 THEN 'not_audited'
    WHEN reported_curated = actual_curated AND reported_quarantine = actual_quarantine THEN 'match'
    ELSE 'mismatch' END AS finding
FROM counted
"""

RUN_CHANGE_AUDIT = f"""
WITH {sql.CURRENT_ORDERS}, mix AS (
    SELECT run_id, min(extracted_at) AS run_date, count(*) AS total_records,
        count(*) FILTER (record_type = 'INSERT') AS insert_count,
        count(*) FILTER (record_type = 'UPDATE') AS update_count
    FROM current_orders GROUP BY run_id)
SELECT mix.*, {sql.rounded_quotient("100 * update_count", "total_records")} AS update_rate_pct,
    quarantine_rows, quarantine_rate_pct, test_status
FROM mix LEFT JOIN ({warehouse_sql.MART_DATA_QUALITY}) USING (run_id)
"""

REJECTION_BREAKDOWN = f"""
SELECT rejection_reason, count(*) AS rejected_rows,
    {sql.rounded_quotient("100 * count(*)", "SELECT count(*) FROM warehouse_rejects")} AS pct_of_quarantine,
    min(created_at) AS first_seen, max(created_at) AS last_seen
FROM warehouse_rejects GROUP BY rejection_reason
"""

BATCH_ANOMALIES = f"""
WITH batches AS (
    SELECT batch_ts, count(*) AS row_count,
        100 * count(*) FILTER (NOT {sql.IS_VALID}) / count(*) AS rejection_pct,
        row_number() OVER (ORDER BY batch_ts) AS place
    FROM order_changes GROUP BY batch_ts
), compared AS (
    SELECT b.batch_ts, b.row_count, b.rejection_pct,
        {sql.hours_between("max(e.batch_ts)", "b.batch_ts")} AS gap_hours,
        median(e.row_count) AS usual_row_count, median(e.rejection_pct) AS usual_rejection_pct
    FROM batches b LEFT JOIN batches e ON b.place - e.place BETWEEN 1 AND 14
    GROUP BY b.batch_ts, b.row_count, b.rejection_pct)
SELECT *, (gap_hours > 25) IS TRUE AS is_overdue,
    (row_count NOT BETWEEN usual_row_count / 2 AND usual_row_count * 2) IS TRUE AS volume_alert,
    (rejection_pct > 2 * usual_rejection_pct) IS TRUE AS rejection_alert
FROM compared
"""

STATUS_BREAKDOWN = (
    "SELECT status, count(*) AS order_count FROM source_orders GROUP BY status"
)

DUPLICATE_ORDER_GROUPS = f"""
WITH {sql.CURRENT_ORDERS}
SELECT min(order_id) AS first_order_id, max(order_id) AS last_order_id, customer_id, product_id,
    quantity, unit_price::DOUBLE AS unit_price, status, count(*) AS order_count,
    (sum(amount) - max(amount))::DOUBLE AS excess_amount
FROM current_orders GROUP BY {sql.BUSINESS_KEY} HAVING count(*) > 1
"""

DUPLICATE_ORDER_CLUSTERS = f"""
WITH RECURSIVE {sql.VALID_CHANGES},
keyed AS (SELECT DISTINCT order_id, {sql.BUSINESS_KEY} FROM valid),
links AS (
    SELECT DISTINCT a.order_id AS origin, b.order_id AS target
    FROM keyed a JOIN keyed b USING ({sql.BUSINESS_KEY}) WHERE a.order_id <> b.order_id
), reached(order_id, seed) AS (
    SELECT origin, origin FROM links GROUP BY origin HAVING origin < min(target)
    UNION
    SELECT target, seed FROM reached JOIN links ON origin = order_id)
SELECT order_id, min(seed) AS cluster_id, count(*) OVER (PARTITION BY min(seed)) AS cluster_size
FROM reached GROUP BY order_id
"""
