"""DuckDB reference SQL for the curation queries."""

from ordertide.queries import common_sql as sql

CURATE_RAW_FILES = f"""
WITH {sql.PARSED_LINES}, valid AS (
    SELECT * REPLACE ({sql.NORMALIZED_STATUS} AS status) FROM parsed WHERE {sql.IS_VALID})
SELECT {sql.ORDER}, {sql.ORDER_DATE}, {sql.HOUR_OF_DAY}, quantity * unit_price AS total_amount,
    {sql.IS_WEEKEND},
    if(batch_ts > min(batch_ts) OVER (PARTITION BY order_id), 'UPDATE', 'INSERT') AS record_type,
    batch_ts
FROM valid
QUALIFY rank() OVER (PARTITION BY order_id ORDER BY batch_ts DESC, updated_at DESC NULLS LAST) = 1
"""

_TAGGED = f"""{sql.LATEST_PER_BATCH}, tagged AS (
    SELECT *, if(order_id IN (SELECT order_id FROM warehouse_orders) OR EXISTS (
            SELECT 1 FROM delivered e WHERE e.order_id = d.order_id AND e.batch_ts < d.batch_ts),
        'UPDATE', 'INSERT') AS record_type
    FROM delivered d)"""

CURATION_BACKFILL = f"""
WITH {_TAGGED}
SELECT {sql.ORDER_OUTPUT_COLUMNS}, {sql.ORDER_DATE}, {sql.HOUR_OF_DAY}, {sql.AMOUNT}::DOUBLE AS total_amount,
    {sql.IS_WEEKEND}, record_type, 'run_' || {sql.BATCH_STAMP} AS run_id
FROM tagged
"""

CURATION_SUMMARY = f"""
WITH {_TAGGED}, arrived AS (
    SELECT batch_ts, count(*) AS input_rows, count(*) FILTER (NOT {sql.IS_VALID}) AS quarantine_rows
    FROM order_changes GROUP BY batch_ts)
SELECT batch_ts, input_rows, quarantine_rows,
    input_rows - quarantine_rows - count(order_id) AS superseded_rows,
    count(order_id) AS curated_rows, count(*) FILTER (record_type = 'INSERT') AS insert_rows,
    count(*) FILTER (record_type = 'UPDATE') AS update_rows
FROM arrived LEFT JOIN tagged USING (batch_ts) GROUP BY batch_ts, input_rows, quarantine_rows
"""

_CATCH_UP = f"""{sql.VALID_CHANGES}, batch AS (
    SELECT *, {sql.ORDER_DATE} FROM valid
    QUALIFY rank() OVER (PARTITION BY order_id ORDER BY updated_at DESC NULLS LAST) = 1)"""

CURATED_UPSERT = f"""
WITH {_CATCH_UP}
SELECT {sql.ORDER_OUTPUT_COLUMNS}, order_date, record_type, false AS from_batch
FROM warehouse_orders WHERE order_id NOT IN (SELECT order_id FROM batch)
UNION ALL
SELECT {sql.ORDER_OUTPUT_COLUMNS}, order_date,
    if(order_id IN (SELECT order_id FROM warehouse_orders), 'UPDATE', 'INSERT'), true
FROM batch
"""

CURATED_PARTITION_OVERWRITE = f"""
WITH {_CATCH_UP}, afterwards AS (
    SELECT order_id, order_date, true AS from_batch FROM batch
    UNION ALL
    SELECT order_id, order_date, false FROM warehouse_orders w
    WHERE NOT EXISTS (SELECT 1 FROM batch WHERE batch.order_date IS NOT DISTINCT FROM w.order_date)
), both_states AS (
    SELECT order_date, true AS is_before, false AS from_batch,
        if(order_id IN (SELECT order_id FROM afterwards), NULL, order_id) AS lost_id
    FROM warehouse_orders
    UNION ALL
    SELECT order_date, false, from_batch, NULL FROM afterwards)
SELECT order_date, count(*) FILTER (is_before) AS rows_before,
    count(*) FILTER (NOT is_before) AS rows_after, bool_or(from_batch) AS replaced,
    count(DISTINCT lost_id) AS orders_lost
FROM both_states GROUP BY order_date
"""

REPLAY_IDEMPOTENT = (
    f"WITH {sql.LATEST_CHANGES} SELECT {sql.ORDER_OUTPUT_COLUMNS} FROM latest"
)

NORMALIZE_STATUS = f"""
SELECT raw_status, normal AS status, (normal IN {sql.STATUSES}) IS TRUE AS is_valid,
    count(*) AS row_count
FROM (SELECT status AS raw_status, {sql.NORMALIZED_STATUS} AS normal FROM order_changes)
GROUP BY raw_status, normal
"""

_CHANGES_WITH_REJECTION_REASON = f"judged AS (SELECT *, {sql.REJECTION_REASON} AS rejection_reason FROM order_changes)"

QUARANTINE_ROWS = f"""
WITH {_CHANGES_WITH_REJECTION_REASON}, shown AS (
    SELECT * REPLACE (
        if(rejection_reason = 'invalid_status', {sql.NORMALIZED_STATUS}, status) AS status)
    FROM judged WHERE rejection_reason IS NOT NULL)
SELECT {sql.ORDER_OUTPUT_COLUMNS}, rejection_reason, 'run_' || {sql.BATCH_STAMP} AS run_id,
    updated_at::DATE AS order_date
FROM shown
"""

QUARANTINE_BREAKDOWN = f"""
WITH {_CHANGES_WITH_REJECTION_REASON}, sized AS (SELECT *, count(*) OVER (PARTITION BY batch_ts) AS size FROM judged)
SELECT batch_ts, rejection_reason, count(*) AS rejected_rows, 100 * count(*) / size AS pct_of_batch,
    row_number() OVER (PARTITION BY batch_ts ORDER BY count(*) DESC, rejection_reason)::INTEGER
        AS reason_rank
FROM sized WHERE rejection_reason IS NOT NULL GROUP BY batch_ts, rejection_reason, size
"""

QUARANTINE_RECOVERY = f"""
WITH {sql.VALID_CHANGES}, rejected AS (
    SELECT order_id, count(*) AS rejected_rows, min(batch_ts) AS first_rejected_batch,
        max(batch_ts) AS last_rejected_batch
    FROM order_changes WHERE order_id IS NOT NULL AND NOT {sql.IS_VALID} GROUP BY order_id
), followed AS (
    SELECT *, (SELECT min(batch_ts) FROM valid
               WHERE valid.order_id = r.order_id AND batch_ts > last_rejected_batch)
        AS recovered_batch
    FROM rejected r)
SELECT *, CASE WHEN recovered_batch IS NOT NULL THEN 'recovered'
    WHEN order_id IN (SELECT order_id FROM valid) THEN 'still_rejected'
    ELSE 'never_valid' END AS outcome
FROM followed
"""

QUARANTINE_RELEASE = f"""
WITH {sql.STAGED}, corrected AS (
    SELECT * REPLACE ('delivered' AS status) FROM warehouse_rejects
    WHERE rejection_reason = 'invalid_status' AND {sql.NORMALIZED_STATUS} = 'completed'
), released AS (
    SELECT * FROM corrected AS c
    WHERE {sql.IS_VALID} AND updated_at IS NOT NULL AND NOT EXISTS (
        SELECT 1 FROM staged AS s WHERE s.order_id = c.order_id AND s.updated_at >= c.updated_at)
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY {sql.LATEST_CHANGE_ORDERING}) = 1)
SELECT {sql.ORDER_OUTPUT_COLUMNS}, order_date, record_type, run_id
FROM staged WHERE order_id NOT IN (SELECT order_id FROM released)
UNION ALL
SELECT {sql.ORDER_OUTPUT_COLUMNS}, {sql.ORDER_DATE},
    if(order_id IN (SELECT order_id FROM staged), 'UPDATE', 'INSERT'), 'release_1'
FROM released
"""
