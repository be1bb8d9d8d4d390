"""DuckDB reference SQL for the end-to-end pipeline runs."""

from ordertide.queries import common_sql as sql

DAILY_INCREMENTAL_LOAD = f"""
WITH {sql.STAGED}, {sql.VALID_SOURCE},
batch AS (SELECT * FROM valid WHERE updated_at > TIMESTAMP '2025-01-15'),
curated AS (
    SELECT * FROM staged WHERE order_id NOT IN (SELECT order_id FROM batch)
    UNION ALL BY NAME
    SELECT *, {sql.ORDER_DATE}, 'daily_1' AS run_id,
        if(order_id IN (SELECT order_id FROM staged), 'UPDATE', 'INSERT') AS record_type
    FROM batch)
SELECT {sql.ORDER_OUTPUT_COLUMNS}, order_date, {sql.AMOUNT}::DOUBLE AS total_amount, record_type, run_id,
    {sql.IS_DUPLICATE} AS is_duplicate
FROM curated {sql.QUALIFY_LATEST_PER_ORDER}
"""

DAILY_DELTA_LOAD = f"""
WITH {sql.VALID_SOURCE},
loaded AS (SELECT *, if(updated_at <= TIMESTAMP '2025-04-15', 1, 2) AS run_no FROM valid)
SELECT {sql.ORDER_OUTPUT_COLUMNS}, {sql.AMOUNT}::DOUBLE AS total_amount, 'delta_' || run_no AS run_id,
    TIMESTAMP '2025-04-14 01:00:00' + to_days(run_no) AS extracted_at,
    count(*) OVER (PARTITION BY {sql.BUSINESS_KEY} ORDER BY run_no) > 1 AS is_duplicate
FROM loaded
"""

FULL_RELOAD = f"""
WITH {sql.VALID_SOURCE}
SELECT {sql.ORDER_OUTPUT_COLUMNS}, {sql.ORDER_DATE}, {sql.HOUR_OF_DAY}, {sql.IS_WEEKEND},
    {sql.AMOUNT}::DOUBLE AS total_amount, {sql.FULFILLMENT_DAYS} AS fulfillment_days,
    'INSERT' AS record_type, 'full_1' AS run_id, TIMESTAMP '2025-04-16 01:00:00' AS extracted_at,
    {sql.IS_DUPLICATE} AS is_duplicate
FROM valid
"""

SCHEDULED_RUN_ENTRY = f"""
WITH extracted AS (
    SELECT if(updated_at <= TIMESTAMP '2025-04-15', 1, 2) AS run_no, updated_at,
        {sql.IS_VALID} AS is_valid
    FROM source_orders
), calls AS (
    SELECT run_no, count(updated_at) AS rows_extracted, count(*) FILTER (is_valid) AS curated_rows,
        coalesce(max(max(updated_at)) OVER (ORDER BY run_no), TIMESTAMP '2020-01-01')
            AS new_watermark
    FROM (VALUES (1), (2), (3)) AS numbers(run_no) LEFT JOIN extracted USING (run_no)
    GROUP BY run_no)
SELECT run_no, if(run_no = 1, 'full', 'incremental') AS load_mode,
    lag(new_watermark, 1, TIMESTAMP '2020-01-01') OVER (ORDER BY run_no) AS watermark_used,
    rows_extracted, new_watermark, rows_extracted = 0 AS skipped, curated_rows,
    rows_extracted - curated_rows AS quarantine_rows
FROM calls
"""

LOAD_RESTART_AFTER_STOP = f"""
SELECT order_id, if({sql.IS_VALID}, 'curated', 'quarantine') AS zone, quantity,
    unit_price::DOUBLE AS unit_price, updated_at, max(updated_at) OVER () AS stored_watermark
FROM source_orders WHERE updated_at > TIMESTAMP '2020-01-01'
"""

AUDIT_APPEND = f"""
WITH {sql.LATEST_PER_BATCH}, curated AS (
    SELECT batch_ts, count(*) AS n,
        least(count(DISTINCT order_id), count(customer_id), count(product_id)) < count(*) AS fails
    FROM delivered GROUP BY batch_ts
), batches AS (
    SELECT batch_ts, count(*) FILTER (NOT {sql.IS_VALID}) AS invalid FROM order_changes GROUP BY 1)
SELECT audit_id, run_id, run_date, curated_rows, quarantine_rows, test_status FROM run_audit
UNION ALL
SELECT (SELECT coalesce(max(audit_id), 0) FROM run_audit) + row_number() OVER (ORDER BY batch_ts),
    'run_' || {sql.BATCH_STAMP}, batch_ts::DATE, coalesce(n, 0), invalid,
    CASE WHEN n IS NULL THEN 'skipped' WHEN fails THEN 'failed' ELSE 'passed' END
FROM batches LEFT JOIN curated USING (batch_ts)
"""
