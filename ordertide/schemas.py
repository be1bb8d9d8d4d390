"""Explicit schemas, never inferred from data. All timestamps are UTC, stored as TIMESTAMP_NTZ."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def build_schema(base: StructType | None = None, /, **columns: DataType) -> StructType:
    """Build a schema from ``base``, overriding matching column types and appending new columns."""
    column_types = {field.name: field.dataType for field in base or ()} | columns
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


ORDER = build_schema(
    order_id=LongType(),
    customer_id=LongType(),
    product_id=LongType(),
    quantity=IntegerType(),
    unit_price=DecimalType(10, 2),
    status=StringType(),
    created_at=TimestampNTZType(),
    updated_at=TimestampNTZType(),
)
ORDER_COLUMNS = tuple(ORDER.names)

ORDER_CHANGE = build_schema(ORDER, batch_ts=TimestampNTZType())

RAW_LINE = build_schema(batch_ts=TimestampNTZType(), line_text=StringType())

LOG_EVENT = build_schema(
    log_pos=LongType(),
    commit_ts=TimestampNTZType(),
    op_code=StringType(),
    order_id=LongType(),
    new_row=ORDER[1:],
)

STAGED_ORDER = build_schema(
    order_id=StringType(),
    run_id=StringType(),
    status=StringType(),
    product_id=StringType(),
    customer_id=StringType(),
    unit_price=DoubleType(),
    quantity=StringType(),
    updated_at=TimestampNTZType(),
    created_at=TimestampNTZType(),
    source_note=StringType(),
)

WAREHOUSE_ORDER = build_schema(
    ORDER,
    order_date=DateType(),
    hour_of_day=IntegerType(),
    is_weekend=BooleanType(),
    record_type=StringType(),
    run_id=StringType(),
    extracted_at=TimestampNTZType(),
    total_amount=DoubleType(),
)

WAREHOUSE_REJECT = build_schema(
    ORDER,
    order_date=DateType(),
    rejection_reason=StringType(),
    run_id=StringType(),
)

RUN_AUDIT = build_schema(
    audit_id=LongType(),
    run_id=StringType(),
    run_date=DateType(),
    curated_rows=LongType(),
    quarantine_rows=LongType(),
    test_status=StringType(),
    created_at=TimestampNTZType(),
)
