"""Tests for streaming jobs under restarts, replayed micro-batches and late-arriving rows."""

import time
from dataclasses import dataclass
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from unittest.mock import patch

import pytest

from ordertide.operators.keyed_table import KeyedTable
from ordertide.queries.streams import stream_bounded_lateness
from ordertide.schemas import LOG_EVENT, ORDER, ORDER_CHANGE, RAW_LINE
from ordertide.sources.inbox import LineInbox, ParquetInbox
from ordertide.sources.manifest import Manifest
from ordertide.streaming import deduplication, routing, totals, upserts
from ordertide.streaming.job import StreamJob
from tests.comparing import run_sql
from tests.rows import make_change_feed, day, get_file_mtimes, make_df, order, values


@dataclass(frozen=True)
class ReplayingJob(StreamJob):
    """Processes every micro-batch twice to simulate a failure just before its commit."""

    def for_each_batch(self, stream, process_batch):
        super().for_each_batch(
            stream, lambda *args: [process_batch(*args) for _ in range(2)]
        )


@pytest.fixture
def job(spark, tmp_path):
    return ReplayingJob(spark, str(tmp_path / "job"))


@pytest.fixture
def arrive(spark, tmp_path):
    """Return a function that adds change rows to an inbox and reopens its stream, as on restart."""
    inbox = ParquetInbox(spark, str(tmp_path / "inbox"), ORDER_CHANGE)

    def deliver_changes(*rows):
        inbox.deliver(make_change_feed(spark, *rows).coalesce(1))
        return inbox.stream()

    return deliver_changes


def test_restart_replays_only_uncommitted_micro_batches(spark, tmp_path, arrive):
    job = StreamJob(spark, str(tmp_path / "job"))
    attempts = []

    def process_batch(batch_df, batch_id):
        attempts.append((batch_id, values(batch_df, "order_id")))
        if len(attempts) == 2:
            raise ConnectionError

    job.for_each_batch(arrive(order(1)), process_batch)
    with pytest.raises(ConnectionError):
        job.for_each_batch(arrive(order(2)), process_batch)
    job.for_each_batch(arrive(order(3)), process_batch)
    assert [ids for _, ids in attempts] == [[1], [2], [2], [3]]
    assert [batch_id for batch_id, _ in attempts] == [0, 1, 1, 2]


def test_backlog_is_processed_in_bounded_batches_and_journal_is_cleaned_up(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("ordertide.streaming.job.MAX_LEAD", 2)
    inbox = ParquetInbox(spark, str(tmp_path / "inbox"), ORDER_CHANGE)
    inbox.deliver(
        make_change_feed(spark, *map(order, range(12))).selectExpr(
            "*", "order_id AS n"
        ),
        "n",
    )
    job = StreamJob(spark, str(tmp_path / "job"))
    batches = {}
    was_running = []

    def process_batch(batch_df, batch_id):
        while (
            not Path(job.folder, "journal/_spark_metadata/3").exists()
            and spark.streams.active
        ):
            time.sleep(0.01)
        was_running.append(bool(spark.streams.active))
        batches[batch_id] = values(batch_df, "order_id"), batch_df.inputFiles()

    job.for_each_batch(inbox.stream(batch_bytes=1), process_batch)
    assert list(batches) == list(range(12)) and not was_running[1]
    assert sorted(ids for ids, _ in batches.values()) == [
        [order_id] for order_id in range(12)
    ]
    assert not any(
        Path(file.removeprefix("file://")).exists() for _, [file] in batches.values()
    )


@pytest.mark.parametrize("table", ["daily_revenue", "orders"])
def test_job_recovers_from_failure_before_commit(job, arrive, table):
    totals.keep_daily_revenue(job, arrive(order(1), order(2)))
    stream = arrive(order(1, quantity=10, updated_at=day(5)))
    original_commit = Manifest.commit

    def failing_commit(manifest, version):
        if manifest.path.endswith(table):
            raise ConnectionError
        original_commit(manifest, version)

    with patch.object(Manifest, "commit", failing_commit), pytest.raises(
        ConnectionError
    ):
        totals.keep_daily_revenue(job, stream)
    assert values(KeyedTable(job.spark, f"{job.folder}/orders").read(), "quantity") == [
        2,
        2,
    ]
    assert values(totals.keep_daily_revenue(job, stream), "daily_revenue") == [
        Decimal("119.88")
    ]


def test_job_with_trigger_interval_processes_new_files_until_stopped(
    spark, tmp_path, arrive
):
    job = StreamJob(spark, str(tmp_path / "job"), timedelta(seconds=0.2))
    processed_ids = []

    def process_batch(batch_df, _):
        processed_ids.extend(values(batch_df, "order_id"))
        if processed_ids == [1]:
            arrive(order(2))
        else:
            spark.streams.active[0].stop()

    job.for_each_batch(arrive(order(1)), process_batch)
    assert processed_ids == [1, 2]


def test_late_stale_row_does_not_overwrite_newer_version(spark, job, arrive):
    newer = order(1, status="Shipped", updated_at=day(3), batch_ts=day(4))
    upserts.keep_orders_current(job, arrive(newer, order(2, quantity=0)))
    curated_df = upserts.keep_orders_current(
        job, arrive(order(1, batch_ts=day(2)), order(None))
    )
    assert values(curated_df, "order_id", "status", "first_batch_ts") == [
        (1, "shipped", day(2))
    ]
    assert values(
        spark.read.parquet(f"{job.folder}/quarantine"), "rejection_reason"
    ) == [
        "invalid_quantity_or_price",
        "missing_order_id",
    ]


def test_revenue_is_retracted_when_orders_are_amended_redated_or_cancelled(job, arrive):
    totals.keep_daily_revenue(
        job, arrive(order(1), order(2), order(3, created_at=day(2)))
    )
    amended = order(1, quantity=10, updated_at=day(5))
    redated = order(2, created_at=datetime(2024, 12, 31), updated_at=day(5))
    cancelled = order(3, status="canceled", updated_at=day(5))
    revenue_df = totals.keep_daily_revenue(
        job, arrive(amended, redated, cancelled, order(1))
    )
    assert values(revenue_df, "order_date", "total_orders", "daily_revenue") == [
        (date(2024, 12, 31), 1, Decimal("19.98")),
        (date(2025, 3, 1), 1, Decimal("99.90")),
    ]


def test_late_rows_are_counted_once_in_their_event_time_hour(job, arrive):
    totals.keep_hourly_quality(job, arrive(order(1), order(2, updated_at=None)))
    hourly_df = totals.keep_hourly_quality(
        job, arrive(order(1), order(None, batch_ts=day(25)))
    )
    assert values(hourly_df) == [(day(1, 10), 3, 1, 33.33, day(25))]


def test_order_is_reemitted_only_when_milestone_changes(spark, job, arrive):
    upserts.track_milestones(
        job, arrive(order(1, status="delivered", updated_at=day(3)), order(2))
    )
    late_rows = order(1, status="shipped", updated_at=day(2)), order(
        2, updated_at=day(2)
    )
    milestones_df = upserts.track_milestones(job, arrive(*late_rows))
    assert values(milestones_df, "order_id", "hours_to_deliver", "is_open") == [
        (1, 24.0, False),
        (2, None, True),
    ]
    assert values(
        spark.read.parquet(f"{job.folder}/milestone_updates"), "order_id"
    ) == [1, 1, 2]


def test_tombstone_suppresses_only_older_events(spark, job, tmp_path):
    inbox = ParquetInbox(spark, str(tmp_path / "log"), LOG_EVENT)
    snapshot_df = make_df(spark, ORDER, map(order, (1, 2, 3)))
    for events in [(5, "d", 1), (6, "d", 2)], [(4, "u", 1), (7, "c", 2)]:
        rows = [(log_pos, day(2), op, id_, order(id_)) for log_pos, op, id_ in events]
        inbox.deliver(make_df(spark, LOG_EVENT, rows))
        replica_df = upserts.replicate(job, snapshot_df, inbox.stream())
    assert values(replica_df, "order_id", "last_log_pos") == [(2, 7), (3, None)]


def test_restart_without_new_files_writes_nothing(job, arrive):
    stream = arrive(order(1, status=" Done"), order(1, status=" Done"), order(2))
    routing.collect_rejects(job, stream)
    mtimes_before = get_file_mtimes(job.folder)
    assert values(routing.collect_rejects(job, stream), "status") == [" Done", " Done"]
    assert get_file_mtimes(job.folder) == mtimes_before


def test_routing_handles_empty_inbox_and_reads_each_file_once(spark, job, tmp_path):
    inbox = LineInbox(spark, str(tmp_path / "lines"))
    # All lines, including the malformed ones, are synthetic test data.
    valid_line = '{"order_id": 1, "quantity": 1, "unit_price": 0, "status": "CANCELED"}'
    for lines in (
        [],
        [(day(1), valid_line)],
        [(day(2), "{"), (day(2), "{}"), (day(2), " ")],
    ):
        inbox.deliver(make_df(spark, RAW_LINE, lines))
        accepted_df, quarantine_df = routing.route_lines(job, inbox.stream())
    assert values(accepted_df, "batch_ts", "status") == [(day(1), "cancelled")]
    assert values(quarantine_df, "batch_ts", "rejection_reason") == [
        (day(2), "malformed_json"),
        (day(2), "missing_order_id"),
    ]


def test_deduplication_state_persists_in_rocksdb_across_restart(job, arrive):
    deduplication.first_arrivals(job, arrive(order(1), {}, {}))
    second_batch = order(1, batch_ts=day(30)), order(1, status="PENDING"), {}
    deduplicated_df = deduplication.first_arrivals(job, arrive(*second_batch))
    assert values(deduplicated_df, "status") == [None, "PENDING", "pending"]
    assert (
        "RocksDBStateStoreProvider"
        in Path(job.folder, "progress/offsets/0").read_text()
    )


def test_hourly_window_accepts_late_rows_until_watermark_passes(job, arrive):
    def run_batch(*event_times):
        stream = arrive(
            *(order(1, updated_at=event_time) for event_time in event_times)
        )
        return values(
            deduplication.hourly_version_counts(job, stream, timedelta(hours=2))
        )

    assert run_batch(day(9, 2, 10), day(9, 2, 10), day(9, 4, 30), None) == []
    assert run_batch(day(9, 2, 10), day(9, 2, 40), day(9, 5, 1)) == [(day(9, 2), 2)]
    assert run_batch(day(9, 2, 50), day(9, 7, 1)) == [(day(9, 2), 2), (day(9, 4), 1)]


def test_hourly_counts_are_between_on_time_and_total_version_counts(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    _, hourly_bounds = run_sql(
        data_dir,
        """WITH dated AS (FROM order_changes WHERE order_id IS NOT NULL AND updated_at IS NOT NULL),
        versions AS (
            SELECT updated_at, min(batch_ts) AS arrival FROM dated GROUP BY order_id, updated_at),
        judged AS (
            SELECT updated_at, (SELECT max(updated_at) FROM dated WHERE batch_ts < arrival) AS mark
            FROM versions)
        SELECT date_trunc('hour', updated_at) AS hour,
            count(*) FILTER (mark IS NULL OR updated_at > mark - INTERVAL 2 HOUR), count(*),
            hour + INTERVAL 3 HOUR < max(max(updated_at)) OVER ()
        FROM judged GROUP BY 1""",
    )
    actual_rows = stream_bounded_lateness(spark, data_dir).collect()
    counts = dict(actual_rows)
    assert len(counts) == len(actual_rows) and counts.keys() <= {
        hour for hour, *_ in hourly_bounds
    }
    for hour, on_time_count, total_count, is_closed in hourly_bounds:
        if is_closed or hour in counts:
            assert on_time_count <= counts.get(hour, 0) <= total_count
