"""The curation job, which loads landed batches into the curated and quarantine zones."""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordertide.functions.orders import INSERT, batch_run_id, null_as_false
from ordertide.operators.curation import (
    with_batch_metadata,
    summarize_batches,
    build_curated_rows,
    build_quarantine_rows,
    filter_valid_rows,
)
from ordertide.operators.merge import find_rows_by_key, replace_keys, replace_runs
from ordertide.plans.deletions import record_tombstones
from ordertide.plans.lakehouse import Lakehouse
from ordertide.session import run_concurrently, materialize
from ordertide.sources.order_lines import parse_orders, read_text_lines
from ordertide.sources.parquet import ParquetTable
from ordertide.sources.scratch import scratch_tables

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class FileBatch:
    """A file or directory curated by a single run. Batches are ordered by ``batch_ts``."""

    location: str
    run_id: str
    batch_ts: datetime


@dataclass(frozen=True)
class CurationReport:
    """Row counts for a run, where ``input_rows`` = quarantine + superseded + curated.

    ``rejections`` holds the quarantined row count per rejection reason.
    """

    run_id: str
    input_rows: int = 0
    quarantine_rows: int = 0
    superseded_rows: int = 0
    curated_rows: int = 0
    insert_rows: int = 0
    update_rows: int = 0
    rejections: Mapping[str, int] = field(default_factory=dict)


def curate(
    lake: Lakehouse,
    parsed_df: DataFrame,
    run_ids: Sequence[str],
    rebuild: bool = False,
    after_quarantine: Callable[[], None] | None = None,
) -> list[CurationReport]:
    """Curate rows tagged with ``batch_ts`` and one of ``run_ids``, and return a report per run.

    Rejected rows are quarantined first, preserving those of other runs, and ``after_quarantine``
    is called. Curated rows are then upserted by order or, in a ``rebuild``, overwrite the whole
    curated zone. The input is parsed once. A failed call can be retried without duplicating rows
    or changing their record type.
    """
    target_df = lake.curated.read() if not rebuild and lake.curated.exists() else None
    with scratch_tables(lake.spark) as write_scratch:
        input_df = write_scratch(parsed_df)

        def prepare_upsert() -> tuple[DataFrame | None, DataFrame]:
            if target_df is None:
                return None, write_scratch(build_curated_rows(input_df))
            superseded_df = write_scratch(
                _find_superseded_orders(target_df, input_df, run_ids)
            )
            return superseded_df, write_scratch(
                build_curated_rows(input_df, superseded_df.filter("was_known"))
            )

        def write_curated() -> None:
            latest_df = curated_df.filter("is_last_delivery").drop("is_last_delivery")
            if target_df is None:
                lake.curated.replace(latest_df)
            else:
                replace_keys(
                    lake.curated, target_df, superseded_df, latest_df, "order_id"
                )

        def write_quarantine() -> None:
            if rebuild:
                record_tombstones(lake, existing=input_df)
            quarantine(lake, input_df, run_ids)

        (superseded_df, curated_df), _ = run_concurrently(
            lake.spark, prepare_upsert, write_quarantine
        )
        if after_quarantine:
            after_quarantine()
        _, reports = run_concurrently(
            lake.spark,
            write_curated,
            lambda: _build_curation_reports(input_df, curated_df, run_ids),
        )
    return reports


def quarantine(lake: Lakehouse, input_df: DataFrame, run_ids: Sequence[str]) -> None:
    """Write the rejected rows of the given runs to quarantine, preserving those of other runs."""
    replace_runs(lake.quarantine, build_quarantine_rows(input_df), run_ids)


def curate_landed(
    lake: Lakehouse,
    batch: FileBatch,
    rebuild: bool = False,
    after_quarantine: Callable[[], None] | None = None,
) -> CurationReport:
    """Curate a batch that an extract landed in the raw zone; see :func:`curate`."""
    input_df = with_batch_metadata(
        lake.raw.read_for_curation(batch.location), batch.run_id, batch.batch_ts
    )
    (report,) = curate(lake, input_df, [batch.run_id], rebuild, after_quarantine)
    return report


def curate_files(lake: Lakehouse, batches: Sequence[FileBatch]) -> list[CurationReport]:
    """Curate JSON Lines batches from an external source into a lakehouse dedicated to that source.

    Every line is strictly validated and ids remain strings. A backlog takes the same number of
    Spark jobs as a single batch and gives the same result as curating its batches sequentially.
    """
    if not batches:
        return []
    batch_dfs = (
        with_batch_metadata(
            read_text_lines(lake.spark, batch.location), batch.run_id, batch.batch_ts
        )
        for batch in batches
    )
    parsed_df = parse_orders(reduce(DataFrame.unionByName, batch_dfs))
    return curate(lake, parsed_df, [batch.run_id for batch in batches])


def backfill(
    lake: Lakehouse, changes_df: DataFrame, known_orders_df: DataFrame | None = None
) -> None:
    """Backfill the history zone from each batch of a change feed, and quarantine rejected rows.

    Unlike the curated zone, the history keeps an order's rows from every run that curated it.
    """
    input_df, run_ids = _with_run_ids(changes_df)
    curated_df = build_curated_rows(changes_df, known_orders_df).withColumn(
        "run_id", batch_run_id()
    )
    run_concurrently(
        lake.spark,
        lambda: replace_runs(
            lake.curated_history, curated_df.drop("is_last_delivery"), run_ids
        ),
        lambda: quarantine(lake, input_df, run_ids),
    )


def quarantine_changes(lake: Lakehouse, changes_df: DataFrame) -> None:
    """Quarantine rejected rows from all batches of a change feed, preserving other runs' rows."""
    quarantine(lake, *_with_run_ids(changes_df))


def overwrite_date_partitions(zone: ParquetTable, source_df: DataFrame) -> DataFrame:
    """Overwrite date partitions of an existing zone with ``source_df`` and report any data loss.

    This is only safe when the batch contains every order for its dates; otherwise use an upsert.
    ``orders_lost`` counts the orders that were in a partition and are now missing from the zone.
    """
    source_df = materialize(source_df)
    before_df = materialize(zone.read().groupBy("order_id", "order_date").count())
    zone.replace_partitions(source_df)
    after_df = zone.read().groupBy("order_id", "order_date").count()

    order_counts_df = before_df.withColumnRenamed("count", "rows_before").unionByName(
        after_df.withColumnRenamed("count", "rows_after"), allowMissingColumns=True
    )
    is_lost = F.count("rows_after").over(Window.partitionBy("order_id")) == 0
    partition_stats_df = (
        order_counts_df.withColumn("is_lost", is_lost)
        .groupBy("order_date")
        .agg(
            F.zeroifnull(F.sum("rows_before")).alias("rows_before"),
            F.zeroifnull(F.sum("rows_after")).alias("rows_after"),
            F.count_if("is_lost").alias("orders_lost"),
        )
    )
    is_replaced = null_as_false(
        zone.in_partitions(zone.partitions_of(source_df))
    ).alias("replaced")
    return partition_stats_df.select(
        "order_date", "rows_before", "rows_after", is_replaced, "orders_lost"
    )


def _find_superseded_orders(
    target_df: DataFrame, input_df: DataFrame, run_ids: Sequence[str]
) -> DataFrame:
    """Return the id, partition and ``was_known`` flag of stored orders with valid input rows.

    ``was_known`` is false if the order was only inserted by an earlier attempt at the same runs.
    """
    is_same_run_insert = F.col("run_id").isin(*run_ids) & (
        F.col("record_type") == INSERT
    )
    order_partitions_df = target_df.select(
        "order_id",
        "order_date",
        (~null_as_false(is_same_run_insert)).alias("was_known"),
    )
    return find_rows_by_key(
        order_partitions_df, filter_valid_rows(input_df), "order_id"
    )


def _with_run_ids(changes_df: DataFrame) -> tuple[DataFrame, list[str]]:
    run_id_rows = (
        changes_df.select("batch_ts").distinct().select(batch_run_id()).collect()
    )
    return changes_df.withColumn("run_id", batch_run_id()), [
        run_id for (run_id,) in run_id_rows
    ]


def _build_curation_reports(
    input_df: DataFrame, curated_df: DataFrame, run_ids: Sequence[str]
) -> list[CurationReport]:
    reports = {run_id: CurationReport(run_id) for run_id in run_ids}
    for summary in summarize_batches(
        input_df, curated_df, "run_id", with_reasons=True
    ).collect():
        reports[summary.run_id] = CurationReport(**summary.asDict())
    for report in reports.values():
        log.info("%s", report)
    return list(reports.values())
