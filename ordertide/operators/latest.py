"""Deduplication to the latest row per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def version_sort_columns(columns: Sequence[str]) -> list[str]:
    """Return the columns in order of precedence for sorting row versions.

    ``updated_at`` comes first and the other columns break ties in the order given, with nulls
    lowest. This keeps deduplication deterministic regardless of row order or task retries.
    """
    return sorted(columns, key=lambda name: name != "updated_at")


def version_sort_key(columns: Sequence[str]) -> Column:
    """Return a struct of ``columns`` that sorts later versions higher."""
    return F.struct(*version_sort_columns(columns))


def latest_rows(
    rows: DataFrame, keys: Sequence[str] = ("order_id",), **summaries: Column
) -> DataFrame:
    """Return the latest row per key, ordered by :func:`version_sort_key` over non-key columns.

    Columns named in ``summaries`` are excluded from the sort key and replaced by the given
    aggregate over all rows of the key. Partial aggregation limits the shuffle to at most one row
    per key and task.
    """
    sort_columns = [
        name for name in rows.columns if name not in keys and name not in summaries
    ]
    return (
        rows.groupBy(*keys)
        .agg(
            F.max(version_sort_key(sort_columns)).alias("latest"),
            *(agg_expr.alias(name) for name, agg_expr in summaries.items()),
        )
        .select(
            *(
                f"latest.{name}" if name in sort_columns else name
                for name in rows.columns
            )
        )
    )
