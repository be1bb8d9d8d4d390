"""Streaming upserts that maintain one row per order.

State lives in the target table rather than the state store, because it is as large as the order
history and late rows must not be dropped. Each merge takes a maximum or a minimum, so the result
is independent of arrival order, batch boundaries and batch replays.
"""

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordertide.functions.orders import (
    CLOSED_STATUSES,
    DELETE_OP,
    STATUSES,
    derived_columns,
)
from ordertide.functions.times import hours_between
from ordertide.operators.curation import rejected_rows, filter_valid_rows
from ordertide.operators.keyed_table import KeyedTable
from ordertide.operators.latest import latest_rows
from ordertide.operators.versions import filter_valid_timestamped_rows
from ordertide.schemas import ORDER_COLUMNS
from ordertide.session import run_concurrently, empty_dataframe
from ordertide.sources.filesystem import exists, move
from ordertide.streaming.job import StreamJob

_MILESTONE_COLUMNS = {status: f"{status}_at" for status in STATUSES}


def read_or_empty(
    table: KeyedTable, stream_df: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Read the table if it exists, or return an empty DataFrame with ``transform``'s output schema."""
    if table.exists():
        return table.read()
    return transform(empty_dataframe(stream_df.sparkSession, stream_df.schema))


def keep_orders_current(job: StreamJob, changes: DataFrame) -> DataFrame:
    """Upsert each order's latest valid row into the job's ``curated`` table and return that table.

    Invalid rows go to the ``quarantine`` table, partitioned by micro-batch.
    """
    curated_table = KeyedTable(job.spark, f"{job.folder}/curated")

    def get_valid_versions(batch_df: DataFrame) -> DataFrame:
        versions_df = filter_valid_rows(batch_df).withColumnRenamed(
            "batch_ts", "first_batch_ts"
        )
        return versions_df.withColumns(derived_columns())

    def get_latest_versions(df: DataFrame) -> DataFrame:
        versions_df = df.select(*ORDER_COLUMNS, "first_batch_ts")
        latest_df = latest_rows(versions_df, first_batch_ts=F.min("first_batch_ts"))
        return latest_df.withColumns(derived_columns())

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        run_concurrently(
            job.spark,
            lambda: _write_batch_once(
                job, "quarantine", batch_id, lambda: rejected_rows(batch_df)
            ),
            lambda: curated_table.merge(
                get_valid_versions(batch_df), get_latest_versions, batch_id
            ),
        )

    job.for_each_batch(changes, process_batch)
    return read_or_empty(curated_table, changes, get_valid_versions)


def track_milestones(job: StreamJob, changes: DataFrame) -> DataFrame:
    """Maintain and return a table of the earliest time each order reached each status.

    Whenever a batch changes an order's milestones, the updated row is also written to the job's
    ``milestone_updates`` table, partitioned by micro-batch.
    """
    milestones_table = KeyedTable(job.spark, f"{job.folder}/milestones")
    status_events_df = filter_valid_timestamped_rows(changes).select(
        "order_id",
        *(
            F.when(F.col("status") == status, F.col("updated_at")).alias(column)
            for status, column in _MILESTONE_COLUMNS.items()
        ),
    )

    def get_milestone_updates(batch_df: DataFrame) -> DataFrame:
        keys_df = batch_df.select("order_id").distinct()
        return _get_changed_milestones(
            batch_df,
            milestones_table.rows_of(keys_df) if milestones_table.exists() else None,
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # A retry reuses the first attempt's updates, since they may already have been merged.
        updates_path = _write_batch_once(
            job, "milestone_updates", batch_id, lambda: get_milestone_updates(batch_df)
        )
        milestones_table.merge(job.spark.read.parquet(updates_path), batch_id=batch_id)

    job.for_each_batch(status_events_df, process_batch)
    return read_or_empty(milestones_table, status_events_df, _get_changed_milestones)


def replicate(job: StreamJob, snapshot_df: DataFrame, log_df: DataFrame) -> DataFrame:
    """Apply a stream of CDC events to a replica seeded from ``snapshot_df`` and return the replica.

    A deleted order is retained as a tombstone with its log position, so an older event arriving
    out of order cannot reinsert it.
    """
    replica_table = KeyedTable(job.spark, f"{job.folder}/replica")
    # Log position comes first so it determines the struct ordering. It is null for snapshot rows.
    state_columns = ("last_log_pos", "is_deleted", *ORDER_COLUMNS[1:])

    def get_latest_state(df: DataFrame) -> DataFrame:
        latest_df = df.groupBy("order_id").agg(
            F.max(F.struct(*state_columns)).alias("last")
        )
        return latest_df.select("order_id", "last.*")

    if not replica_table.exists():
        initial_state = {
            "last_log_pos": F.lit(None).cast("long"),
            "is_deleted": F.lit(False),
        }
        replica_table.replace(
            snapshot_df.withColumns(initial_state).select("order_id", *state_columns)
        )
    events_df = log_df.select(
        "order_id",
        F.col("log_pos").alias("last_log_pos"),
        (F.col("op_code") == DELETE_OP).alias("is_deleted"),
        "new_row.*",
    )
    job.for_each_batch(
        events_df,
        lambda batch_df, batch_id: replica_table.merge(
            batch_df, get_latest_state, batch_id
        ),
    )
    return (
        replica_table.read()
        .filter(~F.col("is_deleted"))
        .select(*ORDER_COLUMNS, "last_log_pos")
    )


def _write_batch_once(
    job: StreamJob, table_name: str, batch_id: int, build_df: Callable[[], DataFrame]
) -> str:
    """Write a micro-batch partition to a plain Parquet table if absent, and return its path."""
    partition_path = f"{job.folder}/{table_name}/micro_batch={batch_id}"
    if not exists(job.spark, partition_path):
        staging_path = f"{job.folder}/{table_name}/_draft-{uuid.uuid4().hex}"
        build_df().write.parquet(staging_path)
        move(job.spark, staging_path, partition_path)
    return partition_path


def _get_changed_milestones(
    sightings: DataFrame, stored: DataFrame | None = None
) -> DataFrame:
    """Return the full updated row of each order with a new or earlier milestone in ``sightings``."""
    columns = list(_MILESTONE_COLUMNS.values())
    milestones_df = sightings.groupBy("order_id").agg(
        *(F.min(name).alias(name) for name in columns)
    )
    if stored is not None:
        existing_df = stored.select("order_id", F.struct(*columns).alias("before"))
        milestones_df = (
            milestones_df.join(existing_df, "order_id", "left")
            .withColumns({name: F.least(name, f"before.{name}") for name in columns})
            .filter(~F.col("before").eqNullSafe(F.struct(*columns)))
            .drop("before")
        )
    return milestones_df.withColumns(
        {
            "hours_to_deliver": hours_between(
                F.col("shipped_at"), F.col("delivered_at")
            ),
            "is_open": F.coalesce(
                *(_MILESTONE_COLUMNS[status] for status in CLOSED_STATUSES)
            ).isNull(),
        }
    )
