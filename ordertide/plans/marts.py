"""Build, refresh and validate the persisted data marts."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass, replace
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordertide.functions.times import utc_literal
from ordertide.models.dimensions import build_date_dimension, build_product_dimension
from ordertide.models.expectations import SUITE
from ordertide.models.fact import build_fact_orders, keep_newest_version
from ordertide.models.quality import build_data_quality_mart
from ordertide.models.staging import (
    duplicate_rows,
    find_duplicates_for_new_rows,
    enrich_orders,
    add_quality_flags,
    stage,
)
from ordertide.operators.checks import FAILED, PASSED, Models, run_checks
from ordertide.operators.keyed_table import KeyedTable
from ordertide.plans.lakehouse import Lakehouse
from ordertide.session import run_concurrently, materialize
from ordertide.sources.parquet import ParquetTable
from ordertide.sources.scratch import scratch_tables

log = logging.getLogger(__name__)

MIN_LOAD_TIME = datetime(2000, 1, 1)


@dataclass(frozen=True)
class CheckReport:
    """Data quality results: one row per check, and failure counts keyed by failed check name."""

    results: DataFrame
    failures: Mapping[str, int]

    @property
    def status(self) -> str:
        """``FAILED`` if any check failed, otherwise ``PASSED``."""
        return FAILED if self.failures else PASSED


@dataclass(frozen=True)
class BuildOptions:
    """Build options for the two incremental marts.

    Unless rebuilt, the quality table appends new runs, and the fact table upserts rows loaded
    after ``loaded_after``, which defaults to its latest load time. With ``guard_versions``, a
    late-arriving older version does not overwrite a newer fact row.
    """

    rebuild_fact: bool = False
    rebuild_quality: bool = False
    loaded_after: datetime | None = None
    guard_versions: bool = False


def build(
    lake: Lakehouse,
    orders: DataFrame,
    rejects: DataFrame,
    options: BuildOptions = BuildOptions(),
) -> Models:
    """Refresh the four marts and return all models by name, with the marts read from storage.

    Registers the staging model as the temp view ``stg_orders``. The marts are independent, so
    they are built concurrently. Dimensions are always overwritten.
    """
    staged = stage(orders)
    staged.createOrReplaceTempView("stg_orders")
    row_level_models = _build_row_level_models(staged)
    run_concurrently(
        lake.spark,
        lambda: _build_incremental_marts(lake, row_level_models, rejects, options),
        lambda: lake.dim_product.replace(build_product_dimension(staged)),
        lambda: lake.dim_date.replace(build_date_dimension(staged)),
    )
    return row_level_models | _read_stored_marts(lake)


def read_built_models(lake: Lakehouse, orders: DataFrame) -> Models:
    """Return all models by name, using the marts persisted by the last build."""
    return _build_row_level_models(stage(orders)) | _read_stored_marts(lake)


def preview_models(orders: DataFrame, rejects: DataFrame) -> Models:
    """Return the models a full rebuild would produce, without persisting them."""
    staged = stage(orders)
    row_level_models = _build_row_level_models(staged)
    duplicates = duplicate_rows(row_level_models["int_orders_quality_flags"])
    return row_level_models | {
        "fact_orders": build_fact_orders(staged, duplicates),
        "dim_product": build_product_dimension(staged),
        "dim_date": build_date_dimension(staged),
        "mart_data_quality": build_data_quality_mart(staged, duplicates, rejects),
    }


def check(models: Models) -> CheckReport:
    """Run all declared data quality checks concurrently across models and log any failures."""

    def run_model_checks(model_name: str) -> DataFrame:
        return materialize(run_checks(models, {model_name: SUITE[model_name]}))

    spark = models["stg_orders"].sparkSession
    model_results = run_concurrently(
        spark, *(partial(run_model_checks, name) for name in SUITE)
    )
    results = reduce(DataFrame.union, model_results)
    qualified_name = F.concat_ws(".", "model_name", "column_name", "check_name")
    failed_checks = results.filter(F.col("outcome") == FAILED).select(
        qualified_name, "failures"
    )
    report = CheckReport(results, dict(failed_checks.collect()))
    level = logging.WARNING if report.failures else logging.INFO
    log.log(level, "Data checks %s; failures: %s", report.status, report.failures)
    return report


def get_latest_load_time(fact: KeyedTable) -> datetime:
    """Return the fact table's latest load time, or ``MIN_LOAD_TIME`` if it has none."""
    max_load_time = (
        fact.read().agg(F.max("extracted_at")).first()[0] if fact.exists() else None
    )
    return max_load_time or MIN_LOAD_TIME


def add_new_runs(table: ParquetTable, runs: DataFrame) -> None:
    """Append rows for runs not yet in the table, leaving existing runs unchanged.

    The row with a null ``run_id`` is only written by the first build and does not block appends.
    """
    if table.exists():
        runs = runs.filter(F.isnotnull("run_id")).join(
            table.read(), "run_id", "left_anti"
        )
    table.append(runs)


def merge_facts(
    fact: KeyedTable, staged: DataFrame, duplicates: DataFrame, options: BuildOptions
) -> None:
    """Upsert the staged rows into the fact table, or rebuild it, according to ``options``."""
    guard_versions = options.guard_versions
    watermark = _get_merge_watermark(fact, options)
    fact_rows = build_fact_orders(
        staged, duplicates, watermark, since_first_load=guard_versions
    )
    if watermark is None:
        fact.replace(fact_rows)
    else:
        fact.merge(fact_rows, keep_newest_version if guard_versions else None)


def _get_merge_watermark(fact: KeyedTable, options: BuildOptions) -> datetime | None:
    """Return the exclusive load-time watermark for the fact merge, or None for a full rebuild."""
    if options.rebuild_fact or not fact.exists():
        return None
    return options.loaded_after or get_latest_load_time(fact)


def _build_incremental_marts(
    lake: Lakehouse, models: Models, rejects: DataFrame, options: BuildOptions
) -> None:
    """Build the fact and quality tables, computing the duplicate rows once for both.

    If both are built incrementally, duplicate detection covers only the new rows' business keys.
    """
    staged = models["stg_orders"]
    fact = lake.fact_orders
    quality = lake.data_quality
    watermark = _get_merge_watermark(fact, options)
    append_runs = quality.exists() and not options.rebuild_quality
    is_new_run = _unrecorded_run_filter(staged, quality) if append_runs else F.lit(True)
    if watermark and append_runs:
        is_new_row = is_new_run | (F.col("extracted_at") > utc_literal(watermark))
        duplicates = find_duplicates_for_new_rows(staged, staged.filter(is_new_row))
    else:
        duplicates = duplicate_rows(models["int_orders_quality_flags"])

    with scratch_tables(lake.spark) as store:
        stored_duplicates = store(duplicates)
        run_metrics = build_data_quality_mart(
            *(df.filter(is_new_run) for df in (staged, stored_duplicates, rejects))
        )
        run_concurrently(
            lake.spark,
            lambda: merge_facts(
                fact,
                staged,
                stored_duplicates,
                replace(options, loaded_after=watermark),
            ),
            lambda: (
                quality.append(run_metrics)
                if append_runs
                else quality.replace(run_metrics)
            ),
        )


def _unrecorded_run_filter(staged: DataFrame, quality: ParquetTable) -> Column:
    """Return a filter for runs missing from the quality table that supports predicate pushdown."""
    runs = (
        staged.select("run_id")
        .dropna()
        .distinct()
        .join(quality.read(), "run_id", "left_anti")
    )
    return F.col("run_id").isin([run_id for (run_id,) in runs.collect()])


def _build_row_level_models(staged: DataFrame) -> dict[str, DataFrame]:
    enriched = enrich_orders(staged)
    return {
        "stg_orders": staged,
        "int_orders_enriched": enriched,
        "int_orders_quality_flags": add_quality_flags(enriched),
    }


def _read_stored_marts(lake: Lakehouse) -> dict[str, DataFrame]:
    return {
        "fact_orders": lake.fact_orders.read(),
        "dim_product": lake.dim_product.read(),
        "dim_date": lake.dim_date.read(),
        "mart_data_quality": lake.data_quality.read(),
    }
