"""DuckDB reference SQL for the capture queries."""

from ordertide.queries import common_sql as sql

CDC_FULL_EXTRACT = f"""
SELECT {sql.ORDER_OUTPUT_COLUMNS}, 'full_load' AS folder, 'full_20250416T000500Z' AS batch_name,
    max(updated_at) OVER () AS new_watermark
FROM source_orders
"""

CDC_INCREMENTAL_EXTRACT = f"""
SELECT {sql.ORDER_OUTPUT_COLUMNS}, 'date=2025-04-16' AS folder, 'batch_20250416T000500Z' AS batch_name,
    max(updated_at) OVER () AS new_watermark
FROM source_orders WHERE updated_at > TIMESTAMP '2025-04-15'
"""

CDC_LOOKBACK_EXTRACT = f"""
SELECT {sql.ORDER_OUTPUT_COLUMNS}, updated_at <= TIMESTAMP '2025-04-15' AS is_overlap,
    greatest(max(updated_at) OVER (), TIMESTAMP '2025-04-15') AS new_watermark
FROM source_orders WHERE updated_at > TIMESTAMP '2025-04-14 22:00:00'
"""

CDC_WATERMARK_CHOICE = """
SELECT scenario, watermark_used, (SELECT count(*) FROM source_orders) AS source_rows,
    count(updated_at) AS rows_extracted, min(updated_at) AS min_updated_at,
    coalesce(max(updated_at), watermark_used) AS new_watermark, count(updated_at) > 0 AS proceed
FROM (VALUES ('default', TIMESTAMP '2020-01-01'), ('stored', TIMESTAMP '2025-04-15'),
        ('override', TIMESTAMP '2025-01-15'), ('future', TIMESTAMP '2030-01-01'))
    AS scenarios(scenario, watermark_used)
LEFT JOIN source_orders ON updated_at > watermark_used
GROUP BY scenario, watermark_used
"""

_BATCHES = """own AS (
    SELECT batch_ts, count(*) AS rows_extracted, count(DISTINCT order_id) AS distinct_orders,
        min(updated_at) AS min_updated_at, max(updated_at) AS max_updated_at
    FROM order_changes GROUP BY batch_ts
), batches AS (
    SELECT *, (SELECT max(e.max_updated_at) FROM own e WHERE e.batch_ts < own.batch_ts) AS watermark
    FROM own)"""

_LATE_ROWS = f"""{_BATCHES}, arrivals AS (
    SELECT order_id, updated_at, min(batch_ts) AS batch_ts FROM order_changes
    WHERE order_id IS NOT NULL AND updated_at IS NOT NULL GROUP BY ALL
), late AS (
    SELECT order_id, updated_at, batch_ts, watermark,
        (epoch_us(watermark) - epoch_us(updated_at)) / 1e6 AS behind_seconds
    FROM arrivals JOIN batches USING (batch_ts) WHERE updated_at <= watermark)"""

CDC_BATCH_STATS = f"""
WITH {_BATCHES}
SELECT * EXCLUDE (watermark), coalesce(watermark, TIMESTAMP '2020-01-01') AS watermark_used,
    coalesce(max(max_updated_at) OVER (ORDER BY batch_ts), TIMESTAMP '2020-01-01') AS new_watermark
FROM batches
"""

CDC_LATE_ROWS = (
    f"WITH {_LATE_ROWS} SELECT *, behind_seconds < 7200 AS caught_by_lookback FROM late"
)

CDC_LOOKBACK_SIZING = f"""
WITH {_LATE_ROWS}
SELECT lookback_hours,
    (SELECT count(*) FROM late WHERE behind_seconds < lookback_hours * 3600) AS late_caught,
    (SELECT count(*) FROM late WHERE behind_seconds >= lookback_hours * 3600) AS late_missed,
    (SELECT count(*) FROM batches b JOIN arrivals a ON a.batch_ts < b.batch_ts
     WHERE a.updated_at > b.watermark - to_hours(lookback_hours)) AS reread_versions,
    (SELECT 2 * max(behind_seconds) / 3600 FROM late) AS recommended_hours
FROM (VALUES (1), (2), (6), (24), (168)) AS lookbacks(lookback_hours)
"""

CDC_REDELIVERY_REPORT = f"""
WITH numbered AS (
    SELECT batch_ts, row_number() OVER image AS copy_no, rank() OVER image = 1 AS in_first_batch
    FROM order_changes WINDOW image AS (PARTITION BY {sql.ORDER} ORDER BY batch_ts))
SELECT batch_ts, count(*) AS total_rows, count(*) FILTER (copy_no = 1) AS new_images,
    count(*) FILTER (copy_no > 1 AND in_first_batch) AS repeated_rows,
    count(*) FILTER (NOT in_first_batch) AS redelivered_rows, min(copy_no) > 1 AS is_replay
FROM numbered GROUP BY batch_ts
"""

POLLING_BLIND_SPOTS = """
WITH events AS (
    SELECT *, log_pos = max(log_pos) OVER (PARTITION BY order_id, commit_date) AS is_last
    FROM (SELECT DISTINCT log_pos, order_id, commit_ts::DATE AS commit_date, op_code
          FROM order_log))
SELECT commit_date, count(*) FILTER (op_code <> 'd') AS write_events,
    count(*) FILTER (op_code = 'd') AS delete_events,
    count(*) FILTER (op_code <> 'd' AND is_last) AS writes_seen,
    count(*) FILTER (op_code <> 'd' AND NOT is_last) AS writes_missed,
    count(*) FILTER (op_code = 'd' AND is_last) AS orders_vanished
FROM events GROUP BY commit_date
"""

SOURCE_LAKE_RECONCILE = f"""
WITH valid AS (
    SELECT * REPLACE ({sql.NORMALIZED_STATUS} AS status)
    FROM (SELECT {sql.ORDER} FROM warehouse_orders UNION ALL SELECT {sql.ORDER} FROM order_changes)
    WHERE {sql.IS_VALID}
), lake AS (
    SELECT * FROM valid
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY {sql.LATEST_CHANGE_ORDERING}) = 1
), source AS (
    SELECT * REPLACE ({sql.NORMALIZED_STATUS} AS status), {sql.IS_VALID} AS is_valid FROM source_orders
), compared AS (
    SELECT order_id, CASE
        WHEN s.order_id IS NULL THEN 'deleted_in_source'
        WHEN NOT is_valid THEN 'invalid_in_source'
        WHEN l.order_id IS NULL THEN 'missing_in_lake'
        WHEN l.updated_at IS NULL OR l.updated_at < s.updated_at THEN 'stale_in_lake'
        WHEN l.updated_at > s.updated_at THEN 'ahead_in_lake'
        WHEN (l.customer_id = s.customer_id AND l.product_id = s.product_id
            AND l.quantity = s.quantity AND l.unit_price = s.unit_price AND l.status = s.status
            AND l.created_at = s.created_at) IS NOT TRUE THEN 'values_differ' END AS finding,
        s.updated_at AS source_updated_at, l.updated_at AS lake_updated_at
    FROM source s FULL JOIN lake l USING (order_id))
SELECT * FROM compared WHERE finding IS NOT NULL
"""

SOURCE_LAKE_REPAIR = f"""
WITH {sql.STAGED}, {sql.VALID_SOURCE}, lake AS (
    SELECT * FROM (SELECT * REPLACE ({sql.NORMALIZED_STATUS} AS status) FROM staged)
    WHERE {sql.IS_VALID} {sql.QUALIFY_LATEST_PER_ORDER}
), corrected AS (
    SELECT * FROM (SELECT {sql.ORDER} FROM valid EXCEPT SELECT {sql.ORDER} FROM lake) s
    WHERE NOT EXISTS (
        SELECT 1 FROM lake WHERE lake.order_id = s.order_id AND lake.updated_at > s.updated_at))
SELECT {sql.ORDER_OUTPUT_COLUMNS}, order_date, record_type, run_id FROM staged
WHERE order_id IN (SELECT order_id FROM source_orders EXCEPT SELECT order_id FROM corrected)
UNION ALL
SELECT {sql.ORDER_OUTPUT_COLUMNS}, {sql.ORDER_DATE},
    if(order_id IN (SELECT order_id FROM staged), 'UPDATE', 'INSERT'), 'repair_1'
FROM corrected
"""

RAW_ZONE_LANDING = f"""
SELECT {sql.ORDER_OUTPUT_COLUMNS}, 'date=' || batch_ts::DATE AS folder,
    'batch_' || {sql.BATCH_STAMP} AS batch_name
FROM order_changes
"""

RAW_JSON_SCAN = f"WITH {sql.PARSED_LINES} SELECT * FROM parsed"

RAW_SCHEMA_DRIFT = f"""
WITH {sql.JSON_OBJECTS}, named AS (
    SELECT batch_ts, doc,
        unnest(list_distinct(json_keys(doc) || string_split('{sql.ORDER}', ', '))) AS field_name
    FROM docs WHERE doc IS NOT NULL
), typed AS (
    SELECT batch_ts, field_name, json_type(doc, '/' || field_name) AS engine_type,
        CASE WHEN engine_type IS NULL THEN 'missing' WHEN engine_type = 'VARCHAR' THEN 'string'
            WHEN engine_type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(engine_type) END AS json_type,
        list_position(string_split('{sql.ORDER}', ', '), field_name) AS place
    FROM named)
SELECT batch_ts, field_name, json_type, count(*) AS line_count,
    (place <= 5 AND json_type = 'number' OR place > 5 AND json_type = 'string') IS TRUE
        AS is_expected
FROM typed GROUP BY batch_ts, field_name, json_type, place
"""
