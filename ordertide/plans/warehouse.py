"""Load the raw warehouse tables."""

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ordertide.functions.times import utc_literal
from ordertide.operators.conform import conform
from ordertide.plans.lakehouse import Lakehouse
from ordertide.schemas import WAREHOUSE_ORDER, WAREHOUSE_REJECT
from ordertide.session import run_concurrently
from ordertide.sources.parquet import ParquetTable

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadReport:
    """Loaded and skipped row counts for a table load."""

    loaded_rows: int
    skipped_rows: int


def load_table(
    table: ParquetTable, staged: DataFrame, schema: StructType, load_time: datetime
) -> LoadReport:
    """Overwrite a table in one pass with the staged rows, conformed to ``schema`` by column name.

    Rows with a value that cannot be cast are skipped and counted. If the schema includes
    ``extracted_at``, it is set to ``load_time`` on every row.
    """
    metrics = Observation()
    is_castable = F.col("converts")
    conformed = conform(
        staged.withColumn("extracted_at", utc_literal(load_time)), schema
    ).observe(
        metrics,
        F.count_if(is_castable).alias("loaded_rows"),
        F.count_if(~is_castable).alias("skipped_rows"),
    )
    table.replace(conformed.filter(is_castable).drop("converts"))
    report = LoadReport(**metrics.get)
    log.info("%s: %s", table.path, report)
    return report


def reload_warehouse(lake: Lakehouse, load_time: datetime) -> dict[str, LoadReport]:
    """Reload ``orders`` and ``rejects`` from their zones and return a load report per table."""
    orders = lake.warehouse_orders
    rejects = lake.warehouse_rejects
    reports = run_concurrently(
        lake.spark,
        lambda: load_table(orders, lake.curated.read(), WAREHOUSE_ORDER, load_time),
        lambda: load_table(
            rejects, lake.quarantine.read(), WAREHOUSE_REJECT, load_time
        ),
    )
    return dict(zip(("orders", "rejects"), reports, strict=True))


def read_zones_as_warehouse(lake: Lakehouse) -> tuple[DataFrame, DataFrame]:
    """Read the curated and quarantine zones in place, conformed to the warehouse schemas.

    Each order row's load time is the batch timestamp of the run that curated it.
    """
    orders = lake.curated.read().withColumnRenamed("batch_ts", "extracted_at")
    return (
        conform(orders, WAREHOUSE_ORDER).filter("converts").drop("converts"),
        conform(lake.quarantine.read(), WAREHOUSE_REJECT)
        .filter("converts")
        .drop("converts"),
    )
