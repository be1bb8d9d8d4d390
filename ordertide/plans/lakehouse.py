"""Storage layout of the lakehouse zones and tables."""

from pyspark.sql import DataFrame, SparkSession

from ordertide.functions.orders import amount
from ordertide.models.staging import stage
from ordertide.operators.keyed_table import KeyedTable
from ordertide.session import run_concurrently
from ordertide.sources.control import ControlStore
from ordertide.sources.manifest import Manifest
from ordertide.sources.parquet import ParquetTable
from ordertide.sources.raw_zone import RawZone


class Lakehouse:
    """The zones and tables of one shop, stored under ``root`` on any file system Spark supports."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root
        self.control = ControlStore(spark, f"{root}/control")

        self.raw = RawZone(spark, f"{root}/raw")
        self.curated = ParquetTable(spark, f"{root}/curated", "order_date")
        self.curated_history = ParquetTable(
            spark, f"{root}/curated_history", "order_date"
        )
        self.quarantine = ParquetTable(spark, f"{root}/quarantine", "order_date")
        self.deleted_orders = ParquetTable(spark, f"{root}/deleted_orders")

        self.warehouse_orders = ParquetTable(spark, f"{root}/warehouse/orders")
        self.warehouse_rejects = ParquetTable(spark, f"{root}/warehouse/rejects")

        self.fact_orders = KeyedTable(spark, f"{root}/marts/fact_orders")
        self.dim_product = ParquetTable(spark, f"{root}/marts/dim_product")
        self.dim_date = ParquetTable(spark, f"{root}/marts/dim_date")
        self.data_quality = ParquetTable(spark, f"{root}/marts/mart_data_quality")
        self.status_history = ParquetTable(spark, f"{root}/marts/order_status_history")

        self.audit = ParquetTable(spark, f"{root}/audit/runs")
        self.audit_json = f"{root}/audit/json"

    def tables(self) -> dict[str, ParquetTable | KeyedTable]:
        """Return the existing tables, keyed by SQL name."""
        tables = {
            "orders_curated": self.curated,
            "orders_quarantine": self.quarantine,
            "deleted_orders": self.deleted_orders,
            "warehouse_orders": self.warehouse_orders,
            "warehouse_rejects": self.warehouse_rejects,
            "fact_orders": self.fact_orders,
            "dim_product": self.dim_product,
            "dim_date": self.dim_date,
            "mart_data_quality": self.data_quality,
            "order_status_history": self.status_history,
            "run_audit": self.audit,
        }
        return {name: table for name, table in tables.items() if table.exists()}

    def register_views(self) -> None:
        """Register each table as a temporary SQL view. Call again to pick up later runs."""
        for name, table in self.tables().items():
            table.read().createOrReplaceTempView(name)

    def unused_folders(self) -> list[str]:
        """Return the folders no table references any more. Only valid while no job is running."""
        manifests = (
            Manifest(self.spark, table.path) for table in self.tables().values()
        )
        return [folder for manifest in manifests for folder in manifest.unused()]

    def adopt(self, raw_orders_df: DataFrame, rejects_df: DataFrame) -> None:
        """Bootstrap the curated and quarantine zones from an existing warehouse's raw tables."""
        if self.curated.exists() or self.quarantine.exists():
            raise FileExistsError(f"{self.root} already has zones of its own")
        staged_df = stage(raw_orders_df).withColumnRenamed("extracted_at", "batch_ts")
        orders_df = staged_df.withColumn("total_amount", amount())
        run_concurrently(
            self.spark,
            lambda: self.curated.append(orders_df),
            lambda: self.quarantine.append(rejects_df),
        )
