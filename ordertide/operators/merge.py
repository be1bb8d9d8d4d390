"""Upserts into date-partitioned zones. Parquet has no MERGE, so affected partitions are rewritten.

All upserts are idempotent, so an interrupted run is safe to retry.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordertide.functions.orders import null_as_false
from ordertide.operators.conform import SchemaChange
from ordertide.operators.skew import build_hot_key_filter, lookup
from ordertide.session import run_concurrently
from ordertide.sources.parquet import ParquetTable, Partition


def find_rows_by_key(target_df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Return the distinct rows of ``target_df`` whose key occurs in ``lookup_df``.

    This is the only upsert step that scans the whole zone, so ``target_df`` should be pruned to
    the key and partition columns. Serial ids increase with the order date, so filtering on the key
    range lets the scan skip the row groups of old dates using their min/max statistics.
    """
    min_key, max_key = lookup_df.agg(F.min(key), F.max(key)).first()
    in_range_df = target_df.filter(F.col(key).between(min_key, max_key))
    keys_df = lookup_df.select(key).distinct()
    return lookup(
        in_range_df,
        keys_df,
        [key],
        build_hot_key_filter(in_range_df, [key]),
        "left_semi",
    ).distinct()


def replace_keys(
    table: ParquetTable,
    target_df: DataFrame,
    deletes_df: DataFrame,
    source_df: DataFrame,
    key: str,
) -> None:
    """Delete all ``target_df`` rows whose key is in ``deletes_df`` and insert ``source_df``.

    ``target_df`` is a fresh read of the table, and ``deletes_df`` maps keys to their partitions
    (see :func:`find_rows_by_key`). Only partitions with deletes or inserts are read and rewritten.
    Any input may have multiple rows per key. ``deletes_df`` and ``source_df`` are read more than
    once, so they should be materialized.
    """
    _require_same_types(table, target_df, source_df)
    delete_partitions, insert_partitions = run_concurrently(
        table.spark,
        lambda: table.partitions_of(deletes_df),
        lambda: table.partitions_of(source_df),
    )
    affected_df = target_df.filter(table.in_partitions(delete_partitions))
    keys_df = deletes_df.select(key).distinct()
    retained_df = lookup(
        affected_df,
        keys_df,
        [key],
        build_hot_key_filter(affected_df, [key]),
        "left_anti",
    )
    _rewrite_partitions(
        table, target_df, retained_df, source_df, delete_partitions, insert_partitions
    )


def replace_runs(
    table: ParquetTable, source_df: DataFrame, run_ids: Collection[str]
) -> None:
    """Replace the rows of the given runs with ``source_df``, preserving those of other runs.

    New runs are appended. Partitions are only rewritten on a rerun.
    """
    if not table.exists():
        table.append(source_df)
        return
    target_df = table.read()
    _require_same_types(table, target_df, source_df)
    is_rerun = F.col("run_id").isin(list(run_ids))
    delete_partitions = table.partitions_of(target_df.filter(is_rerun))
    if not delete_partitions:
        table.append(
            target_df.limit(0).unionByName(source_df, allowMissingColumns=True)
        )
        return
    retained_df = target_df.filter(
        table.in_partitions(delete_partitions) & ~null_as_false(is_rerun)
    )
    _rewrite_partitions(
        table,
        target_df,
        retained_df,
        source_df,
        delete_partitions,
        table.partitions_of(source_df),
    )


def _rewrite_partitions(
    table: ParquetTable,
    target_df: DataFrame,
    retained_df: DataFrame,
    source_df: DataFrame,
    delete_partitions: set[Partition],
    insert_partitions: set[Partition],
) -> None:
    """Rewrite the partitions that have deletes or inserts.

    ``retained_df`` holds the remaining rows of ``delete_partitions``. Insert-only partitions keep
    all their existing rows.
    """
    if not delete_partitions and not insert_partitions:
        return
    unchanged_df = target_df.filter(
        table.in_partitions(insert_partitions - delete_partitions)
    ).unionByName(retained_df)
    table.replace_partitions(
        unchanged_df.unionByName(source_df, allowMissingColumns=True), delete_partitions
    )


def _require_same_types(
    table: ParquetTable, target_df: DataFrame, source_df: DataFrame
) -> None:
    """Raise if a column type changed, as mixed types across files make the table unreadable."""
    if mismatched_columns := SchemaChange.between(
        target_df.schema, source_df.schema
    ).retyped:
        raise ValueError(
            f"{table.path} stores other types in: {', '.join(mismatched_columns)}"
        )
