"""Reconcile the curated zone with the source without the complete rewrite of a full reload."""

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import functions as F

from ordertide.analytics.capture import LAKE_LAG_DISCREPANCIES, find_lake_discrepancies
from ordertide.operators.checks import SKIPPED
from ordertide.operators.curation import with_batch_metadata, build_curated_rows
from ordertide.operators.merge import find_rows_by_key, replace_keys
from ordertide.plans import audit
from ordertide.plans.curate import CurationReport
from ordertide.plans.deletions import record_tombstones
from ordertide.plans.lakehouse import Lakehouse
from ordertide.session import run_concurrently
from ordertide.sources.operational import OrderSource
from ordertide.sources.scratch import scratch_tables

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RepairReport:
    """Counts of the orders upserted and deleted by a repair."""

    corrected_orders: int
    dropped_orders: int


def repair(
    lake: Lakehouse,
    source: OrderSource,
    run_id: str,
    load_time: datetime,
    max_dropped: int | None = None,
    allow_empty: bool = False,
) -> RepairReport:
    """Apply changes that watermark-based CDC missed: late arrivals, silent updates and deletes.

    Missing or stale orders are upserted from the source, and orders no longer in the source are
    deleted. Only the affected date partitions are rewritten. An order is left unchanged if its
    source row is invalid or older than its curated row.

    Deletes are detected by a full ID scan, because reading a live source omits orders that change
    during the read. If the source is empty without ``allow_empty``, or more than ``max_dropped``
    orders would be deleted, the source is assumed incomplete and the repair aborts without changes.
    The repair is audited and does not advance the watermark; the next run rebuilds the fact table.
    """
    source.check()
    audit.require_new_run_id(lake, run_id)
    curated = lake.curated.read()
    with scratch_tables(lake.spark) as store:
        source_orders = store(source.read())
        source_ids = store(source.order_ids())
        if not allow_empty and source_ids.isEmpty() and not curated.isEmpty():
            raise ValueError(
                "The source has no orders, so the repair would drop them all"
            )
        discrepancies = find_lake_discrepancies(source_orders, curated).filter(
            F.col("finding").isin(*LAKE_LAG_DISCREPANCIES)
        )
        deleted_ids = (
            curated.select("order_id")
            .distinct()
            .join(source_ids, "order_id", "left_anti")
        )
        upserts, deletes = run_concurrently(
            lake.spark,
            lambda: store(source_orders.join(discrepancies, "order_id", "left_semi")),
            lambda: store(deleted_ids),
        )
        report = RepairReport(upserts.count(), deletes.count())
        if max_dropped is not None and report.dropped_orders > max_dropped:
            raise ValueError(f"The repair would drop {report.dropped_orders} orders")
        record_tombstones(lake, source_ids)
        if report.corrected_orders or report.dropped_orders:
            changed_ids = upserts.select("order_id").union(deletes)
            existing = store(
                find_rows_by_key(
                    curated.select("order_id", "order_date"), changed_ids, "order_id"
                )
            )
            curated_upserts = build_curated_rows(
                with_batch_metadata(upserts, run_id, load_time), existing
            )
            incoming = store(curated_upserts.drop("is_last_delivery"))
            lake.control.update(marts_as_of=None)
            replace_keys(lake.curated, curated, existing, incoming, "order_id")
    curation_report = CurationReport(run_id, curated_rows=report.corrected_orders)
    audit.record_run(lake, curation_report, SKIPPED, load_time)
    log.info("%s", report)
    return report
