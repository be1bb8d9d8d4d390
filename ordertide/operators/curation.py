"""Curation rules for order batches: validate, deduplicate, tag change types and reconcile counts.

Input rows include ``batch_ts``. Multiple batches are processed in one pass, with the same result as
processing them sequentially by ``batch_ts``. Rows parsed from files also include ``corrupt_line``.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordertide.functions import orders
from ordertide.functions.times import day_of, utc_literal
from ordertide.operators.skew import broadcast_if_small, build_hot_key_filter


def with_batch_metadata(df: DataFrame, run_id: str, batch_ts: datetime) -> DataFrame:
    """Add the ``batch_ts`` and ``run_id`` columns."""
    return df.withColumns({"batch_ts": utc_literal(batch_ts), "run_id": F.lit(run_id)})


def with_rejection_reason(df: DataFrame) -> DataFrame:
    """Add ``rejection_reason``, which is null for a valid row."""
    reason = F.when(_is_malformed(df), orders.MALFORMED_JSON)
    return df.withColumn(
        "rejection_reason", reason.otherwise(orders.rejection_reason())
    )


def filter_valid_rows(df: DataFrame) -> DataFrame:
    """Return the rows that pass validation, with their status normalised."""
    valid_rows = df.filter(orders.is_valid() & ~_is_malformed(df))
    return valid_rows.withColumn("status", orders.normalized_status()).drop(
        "corrupt_line"
    )


def rejected_rows(df: DataFrame) -> DataFrame:
    """Return the rows that fail validation, unchanged, with their ``rejection_reason``."""
    return with_rejection_reason(df).filter(F.isnotnull("rejection_reason"))


def build_quarantine_rows(df: DataFrame) -> DataFrame:
    """Format the rejected rows for the quarantine zone.

    ``order_date`` is set to the date of the rejected change rather than of the order. An invalid
    status is stored in the normalised form used for validation.
    """
    has_invalid_status = F.col("rejection_reason") == orders.INVALID_STATUS
    return rejected_rows(df).withColumns(
        {
            "status": F.when(has_invalid_status, orders.normalized_status()).otherwise(
                F.col("status")
            ),
            "order_date": day_of("updated_at"),
        }
    )


def build_curated_rows(
    df: DataFrame, known_orders: DataFrame | None = None
) -> DataFrame:
    """Return the valid rows with the latest ``updated_at`` per order and batch, including ties.

    Adds the derived columns, ``record_type`` and ``is_last_delivery``. A row is an UPDATE if its
    ``order_id`` is in ``known_orders`` or was curated in an earlier batch, otherwise an INSERT.

    Non-skewed keys need one shuffle. Each hot key is aggregated to one row per batch, tagged with
    the same logic and joined back to its rows, which need no shuffle when the tags are broadcast.
    """
    valid_rows = filter_valid_rows(df)
    is_hot_key = build_hot_key_filter(df.filter(F.isnotnull("order_id")), ["order_id"])
    if is_hot_key is None:
        tagged = _select_latest_per_batch(valid_rows, known_orders)
    else:
        hot_rows = valid_rows.filter(is_hot_key)
        join_keys = ["order_id", "batch_ts"]
        hot_latest = hot_rows.groupBy(*join_keys).agg(
            F.max("updated_at").alias("updated_at")
        )
        known_hot_orders = (
            None if known_orders is None else known_orders.filter(is_hot_key)
        )
        hot_tags = broadcast_if_small(
            _select_latest_per_batch(hot_latest, known_hot_orders).drop("updated_at")
        )
        non_hot_tagged = _select_latest_per_batch(
            valid_rows.filter(~is_hot_key), known_orders
        )
        tagged = non_hot_tagged.unionByName(hot_rows.join(hot_tags, join_keys))
    return (
        tagged.filter(F.col("updated_at").eqNullSafe(F.col("newest_in_batch")))
        .select(*valid_rows.columns, "record_type", "is_last_delivery")
        .withColumns(orders.derived_columns())
    )


def summarize_batches(
    df: DataFrame, curated: DataFrame, *batch_keys: str, with_reasons: bool = False
) -> DataFrame:
    """Count the quarantined, superseded, inserted and updated rows in each batch.

    ``batch_keys`` names the columns that identify a batch in both ``df`` and ``curated``. If
    ``with_reasons`` is set, ``rejections`` maps each rejection reason to its row count.
    """
    input_rows = with_rejection_reason(df).select(
        *batch_keys,
        "rejection_reason",
        F.when(F.isnull("rejection_reason"), "valid")
        .otherwise("invalid")
        .alias("kind"),
    )
    output_rows = curated.select(*batch_keys, F.col("record_type").alias("kind"))
    rejection_entry = F.when(
        F.isnotnull("rejection_reason"), F.struct("rejection_reason", "count")
    )

    def sum_counts(*kinds: str) -> Column:
        return F.sum(F.when(F.col("kind").isin(*kinds), F.col("count")).otherwise(0))

    summary = (
        input_rows.unionByName(output_rows, allowMissingColumns=True)
        .groupBy(*input_rows.columns)
        .count()
        .groupBy(*batch_keys)
        .agg(
            sum_counts("valid", "invalid").alias("input_rows"),
            sum_counts("invalid").alias("quarantine_rows"),
            (sum_counts("valid") - sum_counts(*orders.RECORD_TYPES)).alias(
                "superseded_rows"
            ),
            sum_counts(*orders.RECORD_TYPES).alias("curated_rows"),
            sum_counts(orders.INSERT).alias("insert_rows"),
            sum_counts(orders.UPDATE).alias("update_rows"),
            F.map_from_entries(F.collect_list(rejection_entry)).alias("rejections"),
        )
    )
    return summary if with_reasons else summary.drop("rejections")


def _is_malformed(df: DataFrame) -> Column:
    return F.isnotnull("corrupt_line") if "corrupt_line" in df.columns else F.lit(False)


def _select_latest_per_batch(
    valid_rows: DataFrame, known_orders: DataFrame | None
) -> DataFrame:
    """Add ``newest_in_batch``, ``record_type`` and ``is_last_delivery`` to each row.

    Both windows and the join reuse a single repartition by ``order_id``.
    """
    order_window = Window.partitionBy("order_id")
    order_batch_window = Window.partitionBy("order_id", "batch_ts")
    df = valid_rows.repartition("order_id")
    is_update = F.col("batch_ts") > F.min("batch_ts").over(order_window)
    if known_orders is not None:
        known_ids = (
            known_orders.select("order_id")
            .distinct()
            .withColumn("is_known", F.lit(True))
        )
        df = df.join(known_ids, "order_id", "left")
        is_update |= F.isnotnull("is_known")
    return df.select(
        *valid_rows.columns,
        F.max("updated_at").over(order_batch_window).alias("newest_in_batch"),
        F.when(is_update, orders.UPDATE).otherwise(orders.INSERT).alias("record_type"),
        (F.col("batch_ts") == F.max("batch_ts").over(order_window)).alias(
            "is_last_delivery"
        ),
    )
