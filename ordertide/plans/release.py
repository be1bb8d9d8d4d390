"""Reprocess quarantined rows using a status mapping supplied by the business."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import functions as F

from ordertide.functions.orders import INVALID_STATUS, STATUSES, normalized_status
from ordertide.operators.checks import SKIPPED
from ordertide.operators.curation import with_batch_metadata, filter_valid_rows
from ordertide.operators.latest import latest_rows
from ordertide.operators.merge import find_rows_by_key
from ordertide.plans import audit
from ordertide.plans.curate import CurationReport, curate
from ordertide.plans.deletions import exclude_deleted_orders
from ordertide.plans.lakehouse import Lakehouse
from ordertide.schemas import ORDER_COLUMNS
from ordertide.sources.scratch import scratch_tables


def release(
    lake: Lakehouse, status_mapping: Mapping[str, str], run_id: str, load_time: datetime
) -> CurationReport:
    """Curate the quarantined rows that ``status_mapping`` makes valid, in a separate audited run.

    ``status_mapping`` maps normalized rejected statuses to accepted ones. An order's latest
    corrected row is released only if it is newer than every curated version of that order, so a
    release is idempotent and never overwrites a later change. Orders tombstoned by a repair or a
    full reload are not restored. Released rows remain in the quarantine as history.
    """
    if invalid_statuses := set(status_mapping.values()) - set(STATUSES):
        raise ValueError(
            f"Not an accepted status: {', '.join(sorted(invalid_statuses))}"
        )
    audit.require_new_run_id(lake, run_id)
    corrected = (
        lake.quarantine.read()
        .filter(
            (F.col("rejection_reason") == INVALID_STATUS) & F.isnotnull("updated_at")
        )
        .withColumn("status", normalized_status())
        .filter(F.col("status").isin(list(status_mapping)))
        .replace(dict(status_mapping), subset="status")
        .select(*ORDER_COLUMNS)
    )
    with scratch_tables(lake.spark) as store:
        candidates = store(
            exclude_deleted_orders(lake, latest_rows(filter_valid_rows(corrected)))
        )
        existing = find_rows_by_key(
            lake.curated.read().select("order_id", "updated_at"), candidates, "order_id"
        )
        latest = existing.groupBy("order_id").agg(
            F.max("updated_at").alias("curated_until")
        )
        is_newer = F.isnull("curated_until") | (
            F.col("updated_at") > F.col("curated_until")
        )
        upserts = (
            candidates.join(latest, "order_id", "left")
            .filter(is_newer)
            .drop("curated_until")
        )
        (report,) = curate(
            lake, with_batch_metadata(upserts, run_id, load_time), [run_id]
        )
    audit.record_run(lake, report, SKIPPED, load_time)
    return report
