"""Read and parse JSON Lines order files from untrusted producers."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertide.functions import json_lines
from ordertide.schemas import ORDER_COLUMNS

# IDs from external producers may be non-numeric, so they stay strings until the warehouse load.
_CONVERTERS = {
    "order_id": json_lines.as_identifier,
    "customer_id": json_lines.as_identifier,
    "product_id": json_lines.as_identifier,
    "quantity": json_lines.as_integer,
    "unit_price": json_lines.as_number,
    "status": json_lines.as_text,
    "created_at": json_lines.as_utc_time,
    "updated_at": json_lines.as_utc_time,
}

# Expected JSON types of the order columns, as written by an extract.
_NUMBER_FIELDS = ("order_id", "customer_id", "product_id", "quantity", "unit_price")
_STRING_FIELDS = ("status", "created_at", "updated_at")


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a file or directory into a ``line_text`` column. Large files are split across tasks."""
    return spark.read.text(path, lineSep="\n").select(F.col("value").alias("line_text"))


def parse_orders(lines_df: DataFrame) -> DataFrame:
    """Replace ``line_text`` with the eight parsed raw order columns and ``corrupt_line``.

    Blank lines are skipped. If a line is not a single JSON object, or a known field has the wrong
    type, its full text goes to ``corrupt_line`` and every order column is null. Missing fields are
    null and unknown fields are ignored. Also supports streaming DataFrames.
    """
    passthrough_columns = [name for name in lines_df.columns if name != "line_text"]
    tagged_df = _with_fields(lines_df.filter(F.trim("line_text") != "")).withColumns(
        {
            name: json_lines.get_field_value(
                F.col("fields"), json_lines.tagged_name(name)
            )
            for name in ORDER_COLUMNS
        }
    )
    order_struct = F.struct(
        *(convert(F.col(name)).alias(name) for name, convert in _CONVERTERS.items())
    )
    type_checks = (
        F.col(name).isNull() | F.col(f"order.{name}").isNotNull()
        for name in ORDER_COLUMNS
    )
    is_well_formed = F.col("well_formed")
    return (
        tagged_df.withColumn("order", _with_pushdown_barrier(order_struct))
        .withColumn(
            "well_formed",
            _with_pushdown_barrier(reduce(and_, type_checks, F.isnotnull("fields"))),
        )
        .select(
            *passthrough_columns,
            *(
                F.when(is_well_formed, F.col(f"order.{name}")).alias(name)
                for name in ORDER_COLUMNS
            ),
            F.when(~is_well_formed, F.col("line_text")).alias("corrupt_line"),
        )
    )


def field_profile(lines_df: DataFrame) -> DataFrame:
    """Count JSON objects by ``batch_ts``, top-level field name and JSON type.

    An order column absent from an object is counted under the type ``missing``. A new field or an
    unexpected type is an early sign of schema drift.
    """
    fields = F.col("fields")
    tagged_name = F.col("tagged_name")
    required_names = F.array(*map(json_lines.tagged_name, ORDER_COLUMNS))
    actual_type = F.when(
        F.array_contains(fields["names"], tagged_name),
        json_lines.json_type(json_lines.get_field_value(fields, tagged_name)),
    ).otherwise("missing")
    field_name = F.col("field_name")
    expected_type = F.when(field_name.isin(*_NUMBER_FIELDS), "number").when(
        field_name.isin(*_STRING_FIELDS), "string"
    )
    return (
        _with_fields(lines_df)
        .withColumn(
            "tagged_name", F.explode(F.array_union(fields["names"], required_names))
        )
        .groupBy(
            "batch_ts",
            json_lines.as_text(tagged_name).alias("field_name"),
            actual_type.alias("json_type"),
        )
        .agg(F.count("*").alias("line_count"))
        .withColumn("is_expected", F.col("json_type").eqNullSafe(expected_type))
    )


def _with_fields(lines_df: DataFrame) -> DataFrame:
    envelope = _with_pushdown_barrier(json_lines.parse_envelope(F.col("line_text")))
    fields = _with_pushdown_barrier(json_lines.extract_object_fields(F.col("envelope")))
    return lines_df.withColumn("envelope", envelope).withColumn("fields", fields)


def _with_pushdown_barrier(column: Column) -> Column:
    """Wrap ``column`` in a generator so Catalyst does not inline it in every downstream filter."""
    return F.explode(F.array(column))
