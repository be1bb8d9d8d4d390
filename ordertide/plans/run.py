"""End-to-end pipeline run: extract, curate, load, build, check and audit.

Runs share only persisted state. Every stage is safe to retry, so a failed run can simply be
restarted: it re-extracts if the watermark was not yet saved, and otherwise resumes the pending
batch recorded in the control state. Do not start concurrent runs on the same lakehouse.
"""

import logging
from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from datetime import datetime, timedelta
from enum import StrEnum

from ordertide.operators.checks import SKIPPED, Models
from ordertide.plans import audit, marts
from ordertide.plans.curate import CurationReport, FileBatch, curate_landed
from ordertide.plans.extract import ExtractOptions, ExtractReport, land, save_progress
from ordertide.plans.lakehouse import Lakehouse
from ordertide.plans.warehouse import (
    LoadReport,
    reload_warehouse,
    read_zones_as_warehouse,
)
from ordertide.sources.control import DEFAULT_WATERMARK, LoadMode, PendingBatch
from ordertide.sources.operational import OrderSource

log = logging.getLogger(__name__)


class Stage(StrEnum):
    """Pipeline stages that write data, in execution order."""

    LANDING = "landing"
    WATERMARK = "watermark"
    QUARANTINE = "quarantine"
    CURATED = "curated"
    WAREHOUSE = "warehouse"
    MARTS = "marts"
    AUDIT = "audit"


class RefreshMode(StrEnum):
    """Strategy for refreshing the marts.

    ``RELOAD`` copies both zones into the warehouse tables and rebuilds the fact table from them.
    ``MERGE`` reads the zones in place and upserts only newly curated orders into the fact table,
    so write volume scales with the batch size rather than the lake size.
    ``NONE`` updates only the lake and defers the mart refresh to a later run.
    """

    RELOAD = "reload"
    MERGE = "merge"
    NONE = "none"


class RunStopped(Exception):
    """Raised when a run completes its ``stop_after`` stage. The run can be restarted."""


@dataclass(frozen=True)
class RunOptions:
    """Extract, refresh and early-stop options for a run.

    ``stop_after`` simulates a failure after a stage, to inspect its output or test recovery.
    """

    extract: ExtractOptions = ExtractOptions()
    refresh: RefreshMode = RefreshMode.RELOAD
    stop_after: Stage | None = None


@dataclass(frozen=True)
class RunReport:
    """Summary of a run. ``extract`` is None if the run resumed its own pending batch.

    ``loads`` holds the loaded and skipped row counts for each reloaded warehouse table.
    """

    run_id: str
    extract: ExtractReport | None
    curation: CurationReport
    test_status: str = SKIPPED
    failed_checks: Mapping[str, int] = field(default_factory=dict)
    loads: Mapping[str, LoadReport] = field(default_factory=dict)

    @property
    def skipped(self) -> bool:
        """Whether the run ended after an empty extract."""
        return self.extract is not None and self.extract.rows_extracted == 0


def run(
    lake: Lakehouse,
    source: OrderSource,
    run_id: str,
    load_time: datetime,
    options: RunOptions = RunOptions(),
) -> RunReport:
    """Run the scheduled pipeline, using the load mode and watermark from the control state.

    Each run needs a unique ID; a restart reuses the original run's ID. Any pending batch is
    processed first, with its original run ID and load time. Failed checks are included in the
    report and do not abort the run.
    """
    if pending := lake.control.load().pending:
        log.info(
            "Finishing the batch that run %s left at %s",
            pending.run_id,
            pending.location,
        )
        if pending.run_id == run_id:
            return _process_pending_batch(lake, pending, options)
        _process_pending_batch(lake, pending, replace(options, stop_after=None))

    audit.require_new_run_id(lake, run_id)
    extract_report = land(lake, source, load_time, options.extract)
    _stop_if_requested(Stage.LANDING, options)
    save_progress(lake, extract_report, run_id)
    _stop_if_requested(Stage.WATERMARK, options)
    pending = lake.control.load().pending
    if pending is None:
        return RunReport(run_id, extract_report, CurationReport(run_id))
    return replace(
        _process_pending_batch(lake, pending, options), extract=extract_report
    )


def reload_everything(
    lake: Lakehouse,
    source: OrderSource,
    run_id: str,
    load_time: datetime,
    options: RunOptions = RunOptions(),
) -> RunReport:
    """Rebuild the lake, warehouse and marts from a full extract, for an initial load or recovery.

    Orders deleted from the source are removed. Quarantine and audit history is preserved. Another
    run's pending batch is discarded, because the full extract supersedes it.
    """
    pending = lake.control.load().pending
    if pending is None or (pending.run_id, pending.mode) != (run_id, LoadMode.FULL):
        audit.require_new_run_id(lake, run_id)
        lake.control.update(
            mode=LoadMode.FULL, watermark=DEFAULT_WATERMARK, pending=None
        )
    return run(lake, source, run_id, load_time, options)


def _process_pending_batch(
    lake: Lakehouse, pending: PendingBatch, options: RunOptions
) -> RunReport:
    is_full_load = pending.mode == LoadMode.FULL
    load_time = pending.load_time
    curation_report = curate_landed(
        lake,
        FileBatch(pending.location, pending.run_id, load_time),
        rebuild=is_full_load,
        after_quarantine=lambda: _stop_if_requested(Stage.QUARANTINE, options),
    )
    _stop_if_requested(Stage.CURATED, options)

    report = RunReport(pending.run_id, None, curation_report)
    marts_as_of = None if is_full_load else lake.control.load().marts_as_of
    if marts_as_of:
        # Ensure this batch is merged even if an earlier run had the same or a later load time.
        marts_as_of = min(marts_as_of, load_time - timedelta.resolution)
    if options.refresh != RefreshMode.NONE:
        if options.refresh == RefreshMode.RELOAD:
            report = replace(report, loads=reload_warehouse(lake, load_time))
            _stop_if_requested(Stage.WAREHOUSE, options)
        checks = marts.check(_refresh_marts(lake, pending, marts_as_of, options))
        report = replace(
            report, test_status=checks.status, failed_checks=checks.failures
        )
        marts_as_of = load_time
        _stop_if_requested(Stage.MARTS, options)

    audit.record_run(lake, curation_report, report.test_status, load_time)
    _stop_if_requested(Stage.AUDIT, options)
    lake.control.update(pending=None, marts_as_of=marts_as_of)
    return report


def _refresh_marts(
    lake: Lakehouse,
    pending: PendingBatch,
    marts_as_of: datetime | None,
    options: RunOptions,
) -> Models:
    """Refresh the marts using the configured refresh mode.

    If ``marts_as_of`` is None, the fact table is missing or may contain deleted orders, so it is
    rebuilt even in merge mode.
    """
    build_options = marts.BuildOptions(rebuild_quality=pending.mode == LoadMode.FULL)
    if options.refresh == RefreshMode.MERGE:
        build_options = replace(
            build_options, rebuild_fact=marts_as_of is None, loaded_after=marts_as_of
        )
        return marts.build(lake, *read_zones_as_warehouse(lake), build_options)

    # A reload resets every row's load time, so a merge would rewrite every fact row anyway.
    build_options = replace(build_options, rebuild_fact=True)
    return marts.build(
        lake, lake.warehouse_orders.read(), lake.warehouse_rejects.read(), build_options
    )


def _stop_if_requested(stage: Stage, options: RunOptions) -> None:
    log.info("Stage %s is complete", stage)
    if stage == options.stop_after:
        raise RunStopped(f"Stopped after stage {stage}")
