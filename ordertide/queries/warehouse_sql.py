"""DuckDB SQL equivalents of the warehouse queries."""

from ordertide.queries import common_sql as sql

_NUMBER_TYPES = {
    "order_id": "BIGINT",
    "customer_id": "BIGINT",
    "product_id": "BIGINT",
    "quantity": "INTEGER",
}
_CONVERTS = {
    name: f"""({name} IS NULL OR regexp_full_match(trim({name}, ' '), '[+-]?[0-9]+')
        AND try_cast({name} AS {sql_type}) IS NOT NULL)"""
    for name, sql_type in _NUMBER_TYPES.items()
}

WAREHOUSE_LOAD = f"""
SELECT {", ".join(f"try_cast({name} AS {sql_type}) AS {name}" for name, sql_type in _NUMBER_TYPES.items())},
    unit_price, status, created_at, updated_at, NULL::DATE AS order_date,
    NULL::VARCHAR AS record_type, run_id, TIMESTAMP '2025-04-16 01:00:00' AS extracted_at
FROM (SELECT * FROM stage_orders WHERE {" AND ".join(_CONVERTS.values())})
"""

WAREHOUSE_LOAD_ERRORS = "\nUNION ALL\n".join(
    f"""SELECT '{name}' AS column_name, {name} AS bad_value, order_id, run_id
    FROM stage_orders WHERE NOT {is_castable}"""
    for name, is_castable in _CONVERTS.items()
)

_FIRST_BUILD = "TIMESTAMP '2024-12-01 12:00:00'"
_AS_DOUBLES = (
    "REPLACE (unit_price::DOUBLE AS unit_price, total_amount::DOUBLE AS total_amount)"
)

_ENRICHED = f"""{sql.STAGED}, enriched AS (
    SELECT * REPLACE ({sql.AMOUNT} AS total_amount), {sql.FULFILLMENT_DAYS} AS fulfillment_days,
        strftime(order_date, '%a') AS day_of_week,
        date_trunc('month', order_date)::DATE AS order_month,
        year(order_date)::INTEGER AS order_year
    FROM staged)"""

_FLAGGED = f"""{_ENRICHED}, flagged AS (
    SELECT *, is_valid_quantity AND is_valid_price AND NOT is_duplicate AS is_valid_overall,
        CASE WHEN NOT is_valid_quantity THEN 'invalid_quantity'
            WHEN NOT is_valid_price THEN 'invalid_price'
            WHEN is_duplicate THEN 'duplicate' END AS rejection_reason
    FROM (SELECT *, (quantity > 0) IS TRUE AS is_valid_quantity,
            (unit_price >= 0) IS TRUE AS is_valid_price, {sql.IS_DUPLICATE} AS is_duplicate
          FROM enriched))"""

STG_ORDERS = f"WITH {sql.STAGED} SELECT * {_AS_DOUBLES} FROM staged"

INT_ORDERS_ENRICHED = f"WITH {_ENRICHED} SELECT * {_AS_DOUBLES} FROM enriched"

INT_ORDERS_QUALITY_FLAGS = f"WITH {_FLAGGED} SELECT * {_AS_DOUBLES} FROM flagged"

FACT_ORDERS = f"""
WITH {_FLAGGED}
SELECT * {_AS_DOUBLES}, (record_type = 'INSERT') IS TRUE AS is_insert,
    (record_type = 'UPDATE') IS TRUE AS is_update, extracted_at AS first_seen_at,
    extracted_at AS last_updated_at
FROM flagged {sql.QUALIFY_LATEST_PER_ORDER}
"""

FACT_INCREMENTAL_MERGE = f"""
WITH {sql.STAGED}, first_build AS (
    SELECT *, 1 AS build_no
    FROM (SELECT *, {sql.IS_DUPLICATE} AS is_duplicate
          FROM staged WHERE extracted_at <= {_FIRST_BUILD})
    WHERE extracted_at > TIMESTAMP '2000-01-01' {sql.QUALIFY_LATEST_PER_ORDER}
), second_build AS (
    SELECT *, 2 AS build_no FROM (SELECT *, {sql.IS_DUPLICATE} AS is_duplicate FROM staged)
    WHERE extracted_at > (SELECT coalesce(max(extracted_at), TIMESTAMP '2000-01-01')
                          FROM first_build)
    {sql.QUALIFY_LATEST_PER_ORDER})
SELECT {sql.ORDER_OUTPUT_COLUMNS}, {sql.AMOUNT}::DOUBLE AS total_amount, record_type, run_id, extracted_at,
    extracted_at AS first_seen_at, is_duplicate, build_no
FROM (SELECT * FROM first_build UNION ALL SELECT * FROM second_build)
QUALIFY build_no = max(build_no) OVER (PARTITION BY order_id)
"""

FACT_GUARDED_MERGE = f"""
WITH {sql.STAGED}
SELECT {sql.ORDER_OUTPUT_COLUMNS}, {sql.AMOUNT}::DOUBLE AS total_amount, record_type, run_id,
    min(extracted_at) OVER (PARTITION BY order_id) AS first_seen_at, extracted_at AS last_updated_at
FROM staged {sql.QUALIFY_LATEST_PER_ORDER}
"""

FACT_SCHEMA_SYNC = f"""
WITH {sql.STAGED}, sided AS (
    SELECT *, extracted_at > {_FIRST_BUILD} AS is_new FROM staged
), kept AS (
    SELECT * FROM sided
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY is_new DESC, {sql.LATEST_LOADED_ORDERING}) = 1)
SELECT order_id, quantity::BIGINT AS quantity, status, updated_at,
    if(is_new, run_id, NULL) AS run_id, if(is_new, {sql.AMOUNT}::DOUBLE, NULL) AS total_amount
FROM kept
"""

DIM_PRODUCT = f"""
SELECT product_id, 'Product ' || product_id AS product_name, {sql.CATEGORY} AS product_category,
    count(DISTINCT order_id) AS total_orders, sum({sql.AMOUNT})::DOUBLE AS total_revenue,
    {sql.rounded_quotient("sum(unit_price)", "count(unit_price)")} AS avg_unit_price,
    min(unit_price)::DOUBLE AS min_unit_price, max(unit_price)::DOUBLE AS max_unit_price,
    min(order_date) AS first_order_date, max(order_date) AS last_order_date
FROM warehouse_orders WHERE product_id IS NOT NULL GROUP BY product_id
UNION ALL BY NAME
SELECT DISTINCT 'Other' AS product_category FROM warehouse_orders WHERE product_id IS NULL
"""

DIM_DATE = """
WITH days AS (
    SELECT unnest(range(TIMESTAMP '2020-01-01', max(extracted_at)::DATE + INTERVAL 1 YEAR,
        INTERVAL 1 DAY))::DATE AS d
    FROM warehouse_orders)
SELECT d AS date_id, d AS full_date, strftime(d, '%Y')::INTEGER AS year,
    ((month(d) + 2) // 3)::INTEGER AS quarter, strftime(d, '%m')::INTEGER AS month_number,
    strftime(d, '%b') AS month_name, strftime(d, '%V')::INTEGER AS week_of_year,
    strftime(d, '%d')::INTEGER AS day_of_month,
    strftime(d, '%w')::INTEGER + 1 AS day_of_week_number,
    strftime(d, '%a') AS day_of_week_name, isodow(d) >= 6 AS is_weekend,
    make_date(year(d), month(d), 1) AS first_day_of_month,
    make_date(year(d), 3 * quarter(d) - 2, 1) AS first_day_of_quarter,
    make_date(year(d), 1, 1) AS first_day_of_year
FROM days
"""

_QUARANTINE_RATE = sql.rounded_quotient(
    "100 * quarantine_rows", "curated_rows + quarantine_rows"
)


def _reject_count_subquery(condition: str = "true") -> str:
    return f"(SELECT count(*) FROM warehouse_rejects r WHERE r.run_id = w.run_id AND {condition})"


MART_DATA_QUALITY = f"""
WITH {_FLAGGED}, runs AS (
    SELECT run_id, max(extracted_at) AS run_timestamp, count(*) AS curated_rows,
        {_reject_count_subquery()} AS quarantine_rows,
        count(*) FILTER (record_type = 'INSERT') AS insert_rows,
        count(*) FILTER (record_type = 'UPDATE') AS update_rows,
        count(*) FILTER (is_duplicate) AS duplicate_rows,
        {_reject_count_subquery("r.rejection_reason = 'invalid_quantity_or_price'")} AS bad_values,
        {_reject_count_subquery("r.rejection_reason = 'invalid_status'")} AS bad_statuses,
        (SELECT r.rejection_reason FROM warehouse_rejects r
         WHERE r.run_id = w.run_id AND r.rejection_reason IS NOT NULL
         GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS commonest
    FROM flagged w GROUP BY run_id)
SELECT run_id, run_timestamp::DATE AS run_date, run_timestamp, curated_rows, quarantine_rows,
    curated_rows + quarantine_rows AS total_rows, insert_rows, update_rows, duplicate_rows,
    bad_values AS invalid_quantity_count, bad_statuses AS invalid_status_count,
    {_QUARANTINE_RATE} AS quarantine_rate_pct,
    if(commonest IS NULL OR duplicate_rows > quarantine_rows, 'duplicate', commonest)
        AS top_rejection_reason,
    'passed' AS test_status
FROM runs
"""

DATA_QUALITY_INCREMENTAL = f"""
WITH seen AS (
    SELECT run_id, extracted_at, if(extracted_at <= {_FIRST_BUILD}, 1, 2) AS build_no
    FROM warehouse_orders
    QUALIFY build_no = min(build_no) OVER (PARTITION BY run_id)
), runs AS (
    SELECT run_id, build_no, max(extracted_at) AS run_timestamp, count(*) AS curated_rows,
        {_reject_count_subquery()} AS quarantine_rows
    FROM seen w WHERE build_no = 1 OR run_id IS NOT NULL GROUP BY run_id, build_no)
SELECT *, {_QUARANTINE_RATE} AS quarantine_rate_pct FROM runs
"""

BUILD_MARTS = "\nUNION ALL\n".join(
    f"""SELECT '{model}' AS model_name, count(*) AS row_count,
        coalesce(sum({column}::DECIMAL(38, 2)), 0)::DOUBLE AS control_total FROM ({query})"""
    for model, column, query in [
        ("stg_orders", "quantity", STG_ORDERS),
        ("fact_orders", "total_amount", FACT_ORDERS),
        ("dim_product", "total_revenue", DIM_PRODUCT),
        ("dim_date", "is_weekend", DIM_DATE),
        ("mart_data_quality", "quarantine_rows", MART_DATA_QUALITY),
    ]
)
