"""DuckDB SQL that computes the final results of the streaming queries."""

from ordertide.queries import common_sql as sql

STREAM_ROUTE_FILES = f"""
WITH {sql.PARSED_LINES}, routed AS (
    SELECT *, if(corrupt_line IS NULL, coalesce({sql.REJECTION_REASON}, 'accepted'),
        'malformed_json') AS outcome
    FROM parsed)
SELECT batch_ts, outcome, count(*) AS line_count,
    sum(quantity * unit_price) FILTER (outcome = 'accepted') AS accepted_amount
FROM routed GROUP BY batch_ts, outcome
"""

STREAM_CURATED_UPSERT = f"""
WITH {sql.LATEST_CHANGES}
SELECT {sql.ORDER_OUTPUT_COLUMNS}, {sql.ORDER_DATE}, {sql.HOUR_OF_DAY}, {sql.IS_WEEKEND},
    {sql.AMOUNT}::DOUBLE AS total_amount,
    (SELECT min(v.batch_ts) FROM valid v WHERE v.order_id = latest.order_id) AS first_batch_ts
FROM latest
"""

STREAM_ORDER_MILESTONES = f"""
WITH {sql.VALID_CHANGES}, milestones AS (
    SELECT order_id, min(updated_at) FILTER (status = 'pending') AS pending_at,
        min(updated_at) FILTER (status = 'processing') AS processing_at,
        min(updated_at) FILTER (status = 'shipped') AS shipped_at,
        min(updated_at) FILTER (status = 'delivered') AS delivered_at,
        min(updated_at) FILTER (status = 'cancelled') AS cancelled_at
    FROM valid WHERE updated_at IS NOT NULL GROUP BY order_id)
SELECT *, {sql.hours_between("shipped_at", "delivered_at")} AS hours_to_deliver,
    delivered_at IS NULL AND cancelled_at IS NULL AS is_open
FROM milestones
"""

STREAM_DAILY_REVENUE = f"""
WITH {sql.LATEST_CHANGES}
SELECT {sql.ORDER_DATE}, count(*) AS total_orders, sum({sql.AMOUNT})::DOUBLE AS daily_revenue,
    avg({sql.AMOUNT})::DOUBLE AS avg_order_value
FROM latest WHERE status <> 'cancelled' AND created_at IS NOT NULL GROUP BY 1
"""

STREAM_HOURLY_QUALITY = f"""
WITH hours AS (
    SELECT date_trunc('hour', updated_at) AS window_start, count(*) AS total_rows,
        count(*) FILTER (NOT {sql.IS_VALID}) AS rejected_rows, max(batch_ts) AS last_batch_ts
    FROM order_changes WHERE updated_at IS NOT NULL GROUP BY 1)
SELECT window_start, total_rows, rejected_rows,
    {sql.rounded_quotient("100 * rejected_rows", "total_rows")} AS rejection_rate_pct, last_batch_ts
FROM hours
"""

STREAM_LOG_APPLY = f"""
WITH deciding AS (
    SELECT * FROM order_log
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY log_pos DESC) = 1
), replica AS (
    SELECT order_id, new_row.*, log_pos AS last_log_pos FROM deciding WHERE op_code <> 'd'
    UNION ALL BY NAME
    SELECT * FROM source_orders WHERE order_id NOT IN (SELECT order_id FROM deciding))
SELECT {sql.ORDER_OUTPUT_COLUMNS}, last_log_pos FROM replica
"""

STREAM_RESTART_QUARANTINE = f"""
SELECT {sql.ORDER_OUTPUT_COLUMNS}, batch_ts, {sql.REJECTION_REASON} AS rejection_reason
FROM order_changes WHERE NOT {sql.IS_VALID}
"""

STREAM_DROP_REDELIVERIES = (
    f"SELECT DISTINCT {sql.ORDER_OUTPUT_COLUMNS} FROM order_changes"
)
