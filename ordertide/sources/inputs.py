"""Read input tables from a data directory using their declared schemas."""

from pyspark.sql import DataFrame, SparkSession

from ordertide import schemas

INPUT_SCHEMAS = {
    "source_orders": schemas.ORDER,
    "order_changes": schemas.ORDER_CHANGE,
    "raw_lines": schemas.RAW_LINE,
    "order_log": schemas.LOG_EVENT,
    "stage_orders": schemas.STAGED_ORDER,
    "warehouse_orders": schemas.WAREHOUSE_ORDER,
    "warehouse_rejects": schemas.WAREHOUSE_REJECT,
    "run_audit": schemas.RUN_AUDIT,
}


def input_path(data_dir: str, table: str) -> str:
    """Return the path of an input table, which may be a single file or a directory."""
    return f"{data_dir}/{table}.parquet"


def read_input(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(INPUT_SCHEMAS[table]).parquet(input_path(data_dir, table))
