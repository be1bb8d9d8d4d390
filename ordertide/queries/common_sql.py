"""Shared DuckDB SQL fragments used to compute the expected query results.

Each rule is implemented as directly as possible, with windows and self-joins that would not scale,
to keep the reference SQL independent of the Spark code under test.
"""

ORDER = "order_id, customer_id, product_id, quantity, unit_price, status, created_at, updated_at"
BUSINESS_KEY = "customer_id, product_id, quantity, unit_price, status"
STATUSES = "('pending', 'processing', 'shipped', 'delivered', 'cancelled')"

CLEANED_STATUS = "lower(trim(status, ' '))"
NORMALIZED_STATUS = f"""CASE WHEN {CLEANED_STATUS} IN ('complete', 'done') THEN 'completed'
    WHEN {CLEANED_STATUS} = 'canceled' THEN 'cancelled' ELSE {CLEANED_STATUS} END"""
IS_VALID = f"""((order_id IS NOT NULL AND quantity > 0 AND unit_price >= 0
    AND {NORMALIZED_STATUS} IN {STATUSES}) IS TRUE)"""
REJECTION_REASON = f"""CASE WHEN order_id IS NULL THEN 'missing_order_id'
    WHEN (quantity > 0 AND unit_price >= 0) IS NOT TRUE THEN 'invalid_quantity_or_price'
    WHEN NOT {IS_VALID} THEN 'invalid_status' END"""

AMOUNT = "(quantity::DECIMAL(20, 0) * unit_price)"
CATEGORY = """CASE WHEN product_id BETWEEN 1 AND 200
    THEN ['Electronics', 'Clothing', 'Home & Garden', 'Sports'][(product_id + 49) // 50]
    ELSE 'Other' END"""
DAYS_OPEN = "(updated_at::DATE - created_at::DATE)::INTEGER"
FULFILLMENT_DAYS = f"CASE WHEN status IN ('shipped', 'delivered') THEN {DAYS_OPEN} END"
IS_DUPLICATE = f"count(*) OVER (PARTITION BY {BUSINESS_KEY}) > 1"
BATCH_STAMP = "strftime(batch_ts, '%Y%m%dT%H%M%SZ')"

ORDER_DATE = "created_at::DATE AS order_date"
HOUR_OF_DAY = "hour(created_at)::INTEGER AS hour_of_day"
IS_WEEKEND = "isodow(created_at) >= 6 AS is_weekend"

# Order columns as they appear in query output.
ORDER_OUTPUT_COLUMNS = ORDER.replace("unit_price", "unit_price::DOUBLE AS unit_price")


def order_by_desc(columns: str) -> str:
    """Build an ORDER BY list from comma-separated columns, descending with nulls last."""
    return ", ".join(f"{name.strip()} DESC NULLS LAST" for name in columns.split(","))


def rounded_quotient(numerator: str, denominator: str, scale: int = 2) -> str:
    """Return SQL for a quotient rounded half away from zero to ``scale`` decimal places.

    Uses integer arithmetic because DuckDB performs division in double precision.
    """
    dividend, divisor = (
        f"(({operand})::DECIMAL(28, 8) * 100000000)::HUGEINT"
        for operand in (numerator, denominator)
    )
    magnitude = f"(abs({dividend}) * {2 * 10**scale} + abs({divisor})) // nullif(2 * abs({divisor}), 0)"
    return (
        f"((sign({dividend}) * sign({divisor}) * ({magnitude}))::DOUBLE / {10**scale})"
    )


def hours_between(start: str, end: str) -> str:
    """Return SQL for the elapsed hours between two timestamps."""
    return f"((epoch_us({end}) - epoch_us({start})) / 3600e6)"


LATEST_CHANGE_ORDERING = order_by_desc(f"updated_at, {BUSINESS_KEY}, created_at")
LATEST_LOADED_ORDERING = f"""{LATEST_CHANGE_ORDERING},
    {order_by_desc("order_date, hour_of_day, is_weekend, record_type, run_id, extracted_at")}"""
QUALIFY_LATEST_PER_ORDER = f"QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY {LATEST_LOADED_ORDERING}) = 1"

VALID_CHANGES = f"""valid AS (
    SELECT * REPLACE ({NORMALIZED_STATUS} AS status) FROM order_changes WHERE {IS_VALID})"""

VALID_SOURCE = f"""valid AS (
    SELECT * REPLACE ({NORMALIZED_STATUS} AS status) FROM source_orders WHERE {IS_VALID})"""

LATEST_CHANGES = f"""{VALID_CHANGES}, latest AS (
    SELECT * FROM valid
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY {LATEST_CHANGE_ORDERING}) = 1)"""

VERSIONS = f"""{VALID_CHANGES}, versions AS (
    SELECT * FROM valid WHERE updated_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id, updated_at ORDER BY {LATEST_CHANGE_ORDERING}) = 1)"""

LATEST_PER_BATCH = f"""{VALID_CHANGES}, delivered AS (
    SELECT * FROM valid
    QUALIFY rank() OVER (PARTITION BY batch_ts, order_id ORDER BY updated_at DESC NULLS LAST) = 1
)"""

STAGED = f"""staged AS (
    SELECT * REPLACE ({CLEANED_STATUS} AS status, upper(trim(record_type, ' ')) AS record_type)
    FROM warehouse_orders)"""

CURRENT_ORDERS = f"""{STAGED}, current_orders AS (
    SELECT *, {AMOUNT} AS amount, {CATEGORY} AS product_category FROM staged {QUALIFY_LATEST_PER_ORDER})"""

_ISO_TIMESTAMP_PATTERN = (
    r"\d{4}-\d\d-\d\d[T ]\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)?"
)
_INTEGER_TYPES = "'BIGINT', 'UBIGINT'"


def _extract_json_string(name: str) -> str:
    return f"json_extract_string(doc, '$.{name}')"


def _cast_json_field(name: str, json_types: str, target_type: str) -> str:
    return f"""CASE WHEN json_type(doc, '$.{name}') IN ({json_types})
        THEN try_cast({_extract_json_string(name)} AS {target_type}) END AS {name}"""


def _parse_json_timestamp(name: str) -> str:
    timestamp_with_tz = rf"""CASE WHEN regexp_matches({_extract_json_string(name)}, ':.*[Z+-]') THEN {_extract_json_string(name)}
        ELSE {_extract_json_string(name)} || 'Z' END"""
    return f"""CASE WHEN regexp_full_match({_extract_json_string(name)}, '{_ISO_TIMESTAMP_PATTERN}')
        THEN make_timestamp(epoch_us(try_cast({timestamp_with_tz} AS TIMESTAMPTZ))) END AS {name}"""


_ORDER_COLUMN_NAMES = ORDER.split(", ")
_ID_COLUMNS = ", ".join(
    _cast_json_field(name, f"'VARCHAR', {_INTEGER_TYPES}", "VARCHAR")
    for name in _ORDER_COLUMN_NAMES[:3]
)

JSON_OBJECTS = """docs AS (
    SELECT *, CASE WHEN json_valid(line_text) AND regexp_matches(line_text, '^\\s*[{]')
        THEN line_text END AS doc
    FROM raw_lines WHERE trim(line_text, ' ') <> '')"""

PARSED_LINES = f"""{JSON_OBJECTS}, typed AS (
    SELECT *, {_ID_COLUMNS},
        {_cast_json_field("quantity", _INTEGER_TYPES, "INTEGER")},
        {_cast_json_field("unit_price", f"'DOUBLE', {_INTEGER_TYPES}", "DOUBLE")},
        {_cast_json_field("status", "'VARCHAR'", "VARCHAR")}, {_parse_json_timestamp("created_at")}, {_parse_json_timestamp("updated_at")}
    FROM docs
), judged AS (
    SELECT *, doc IS NOT NULL
        AND {" AND ".join(f"({name} IS NULL) = ({_extract_json_string(name)} IS NULL)" for name in _ORDER_COLUMN_NAMES)} AS fits
    FROM typed
), parsed AS (
    SELECT batch_ts, {", ".join(f"CASE WHEN fits THEN {name} END AS {name}" for name in _ORDER_COLUMN_NAMES)},
        CASE WHEN NOT fits THEN line_text END AS corrupt_line
    FROM judged)"""
