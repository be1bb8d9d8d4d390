"""Input helpers and date constants shared by the predefined queries."""

from datetime import date, datetime
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertide.functions.times import utc_literal
from ordertide.models.fact import current_orders
from ordertide.models.staging import stage
from ordertide.plans.lakehouse import Lakehouse
from ordertide.session import new_work_folder
from ordertide.sources.inputs import read_input
from ordertide.sources.operational import SnapshotSource

# Date of the last warehouse load, and timestamp of the load that follows the source snapshot.
WAREHOUSE_TODAY = date(2025, 1, 15)
LOAD_TIME = datetime(2025, 4, 16, 1)


def create_empty_lakehouse(spark: SparkSession) -> Lakehouse:
    """Create an empty lakehouse in the shared working directory."""
    return Lakehouse(spark, new_work_folder(spark, "lakehouse"))


def create_seeded_lakehouse(spark: SparkSession, data_dir: str) -> Lakehouse:
    """Create a lakehouse with its zones seeded from the warehouse orders and rejects tables."""
    lake = create_empty_lakehouse(spark)
    lake.adopt(
        read_input(spark, data_dir, "warehouse_orders"),
        read_input(spark, data_dir, "warehouse_rejects"),
    )
    return lake


def open_order_source(spark: SparkSession, data_dir: str) -> SnapshotSource:
    """Return a source backed by the snapshot of the operational orders table."""
    return SnapshotSource(read_input(spark, data_dir, "source_orders"))


def read_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the extracted CDC row images that have not been curated yet."""
    return read_input(spark, data_dir, "order_changes")


def read_staged_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the warehouse orders table and apply the staging model."""
    return stage(read_input(spark, data_dir, "warehouse_orders"))


def read_latest_orders(
    spark: SparkSession, data_dir: str, last_column: str
) -> DataFrame:
    """Return the latest row per warehouse order, with the columns up to ``last_column``."""
    return current_orders(read_staged_orders(spark, data_dir), last_column)


def split_by_time(df: DataFrame, column: str, *boundaries: datetime) -> list[DataFrame]:
    """Split ``df`` into consecutive time ranges on a non-null timestamp column.

    Each boundary is the inclusive start of the next range.
    """
    periods = []
    for start, end in pairwise([None, *boundaries, None]):
        period = df if start is None else df.filter(F.col(column) >= utc_literal(start))
        periods.append(
            period if end is None else period.filter(F.col(column) < utc_literal(end))
        )
    return periods
