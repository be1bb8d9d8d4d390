"""Helpers for building small test DataFrames and inspecting output files."""

from collections.abc import Iterable
from datetime import datetime
from decimal import Decimal
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ordertide.schemas import ORDER, ORDER_CHANGE

Record = dict[str, Any]


def day(day_of_month: int, hour: int = 0, minute: int = 0) -> datetime:
    """Return a datetime in March 2025."""
    return datetime(2025, 3, day_of_month, hour, minute)


def order(order_id: int | None, **columns: Any) -> Record:
    """Build an order record with valid defaults, overridden by ``columns``."""
    return {
        "order_id": order_id,
        "customer_id": 100 + (order_id or 0),
        "product_id": 1,
        "quantity": 2,
        "unit_price": Decimal("9.99"),
        "status": "pending",
        "created_at": day(1, 10),
        "updated_at": day(1, 10),
    } | columns


def make_arrow_table(schema: StructType, rows: Iterable[Record | tuple]) -> pa.Table:
    """Build an Arrow table from dicts or tuples. Missing columns are null."""
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(spark: SparkSession, schema: StructType | str, rows: Iterable) -> DataFrame:
    """Build a DataFrame from literal rows."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(struct_type, rows), struct_type)


def make_change_feed(spark: SparkSession, *rows: Record) -> DataFrame:
    """Build an order change feed. Rows without a ``batch_ts`` share a default batch."""
    return make_df(spark, ORDER_CHANGE, ({"batch_ts": day(20)} | row for row in rows))


def values(df: DataFrame, *columns: str) -> list:
    """Collect ``columns`` (default: all) as sorted tuples, or as scalars for a single column."""
    selected_df = df.select(*columns or df.columns)
    sorted_rows = sorted(
        selected_df.collect(),
        key=lambda row: [(cell is not None, cell) for cell in row],
    )
    return [row[0] if len(row) == 1 else tuple(row) for row in sorted_rows]


def get_file_mtimes(directory: Path | str) -> dict[str, int]:
    """Return each file's modification time in nanoseconds, keyed by relative path."""
    files = (path for path in Path(directory).rglob("*") if path.is_file())
    return {str(path.relative_to(directory)): path.stat().st_mtime_ns for path in files}


def count_parquet_rows(directory: Path | str) -> int:
    """Count rows in all Parquet files under a directory, including files no table references."""
    return sum(
        pq.read_metadata(path).num_rows for path in Path(directory).rglob("*.parquet")
    )
