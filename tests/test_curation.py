"""Tests for the curation job, from landed batches to the curated and quarantine zones."""

from pathlib import Path

import pytest

from ordertide.operators.curation import with_batch_metadata, build_curated_rows
from ordertide.plans.curate import (
    CurationReport,
    FileBatch,
    backfill,
    curate,
    curate_files,
    curate_landed,
)
from ordertide.plans.lakehouse import Lakehouse
from ordertide.plans.release import release
from ordertide.schemas import ORDER
from tests.rows import make_change_feed, day, make_df, order, values


def curate_rows(lake, run_number, *rows):
    run_id = f"run_{run_number}"
    batch_df = with_batch_metadata(
        make_df(lake.spark, ORDER, rows), run_id, day(run_number)
    )
    return curate(lake, batch_df, [run_id])[0]


def test_batch_keeps_latest_valid_rows_per_order_including_ties(spark):
    changes_df = make_change_feed(
        spark,
        order(1, updated_at=day(3), quantity=0),
        order(1, updated_at=day(2), quantity=5),
        order(1, updated_at=day(2), quantity=6),
        order(1, updated_at=day(1)),
        order(1, updated_at=None),
        order(2, updated_at=None),
    )
    assert values(build_curated_rows(changes_df), "order_id", "quantity") == [
        (1, 5),
        (1, 6),
        (2, 2),
    ]


def test_only_known_or_previously_curated_orders_are_updates(spark):
    changes_df = make_change_feed(
        spark,
        order(1, batch_ts=day(1), status="done"),
        order(1, batch_ts=day(2)),
        order(1, batch_ts=day(3)),
        order(2, batch_ts=day(1)),
    )
    curated_df = build_curated_rows(
        changes_df, known_orders=make_change_feed(spark, order(2), order(2))
    )
    assert values(curated_df, "order_id", "batch_ts", "record_type") == [
        (1, day(2), "INSERT"),
        (1, day(3), "UPDATE"),
        (2, day(1), "UPDATE"),
    ]


def test_row_counts_reconcile_and_retry_is_idempotent(lake):
    curate_rows(lake, 1, order(1), order(2), order(9, status="Done"))
    rows = (
        order(1, updated_at=day(2)),
        order(1),
        order(3),
        order(None),
        order(2, unit_price=None),
    )
    for _ in range(2):
        assert curate_rows(lake, 2, *rows) == CurationReport(
            "run_2",
            input_rows=5,
            quarantine_rows=2,
            superseded_rows=1,
            curated_rows=2,
            insert_rows=1,
            update_rows=1,
            rejections={"invalid_quantity_or_price": 1, "missing_order_id": 1},
        )
        assert values(lake.curated.read(), "order_id", "record_type", "run_id") == [
            (1, "UPDATE", "run_2"),
            (2, "INSERT", "run_1"),
            (3, "INSERT", "run_2"),
        ]
        assert values(
            lake.quarantine.read(), "run_id", "rejection_reason", "status"
        ) == [
            ("run_1", "invalid_status", "completed"),
            ("run_2", "invalid_quantity_or_price", "pending"),
            ("run_2", "missing_order_id", "pending"),
        ]


def test_all_invalid_batch_leaves_curated_zone_unchanged(lake):
    curate_rows(lake, 1, order(1))
    assert curate_rows(lake, 2, order(1, quantity=-1)).curated_rows == 0
    assert values(lake.curated.read(), "order_id", "quantity") == [(1, 2)]


def test_malformed_json_in_raw_zone_is_quarantined(spark, lake):
    batch_path = lake.raw.land_incremental(make_df(spark, ORDER, [order(1)]), day(2))
    # Simulate a file truncated in transit.
    Path(batch_path, "part-cut.json").write_text('{"order_id": 2, "quan')
    curate_landed(lake, FileBatch(batch_path, "run_1", day(2)))
    assert values(lake.curated.read(), "order_id") == [1]
    assert values(lake.quarantine.read(), "rejection_reason", "corrupt_line") == [
        ("malformed_json", '{"order_id": 2, "quan')
    ]


def test_backlog_curation_matches_sequential_curation(spark, lake, tmp_path):
    def make_json_line(order_id, created_day):
        fields = (
            f'"order_id": {order_id}, "created_at": "2025-03-0{created_day}T10:00:00Z"'
        )
        return f'{{{fields}, "quantity": 1, "unit_price": 2.5, "status": "Pending"}}'

    # All lines are synthetic, including the malformed one.
    contents = [
        [make_json_line(1, 1), make_json_line('"A"', 1), "oops"],
        [make_json_line(1, 2), make_json_line(2, 2)],
        [make_json_line('"2"', 3)],
    ]
    batches = []
    for run_number, lines in enumerate(contents, start=1):
        (tmp_path / f"{run_number}.json").write_text("\n".join(lines))
        batches.append(
            FileBatch(
                str(tmp_path / f"{run_number}.json"),
                f"run_{run_number}",
                day(run_number),
            )
        )

    sequential_lake = Lakehouse(spark, str(tmp_path / "stepwise"))
    assert curate_files(lake, batches) == [
        curate_files(sequential_lake, [batch])[0] for batch in batches
    ]
    assert values(lake.curated.read()) == values(sequential_lake.curated.read())
    assert values(lake.quarantine.read()) == values(sequential_lake.quarantine.read())
    assert values(lake.curated.read(), "order_id", "run_id", "record_type") == [
        ("1", "run_2", "UPDATE"),
        ("2", "run_3", "UPDATE"),
        ("A", "run_1", "INSERT"),
    ]


def test_overlapping_backfills_store_each_run_once(spark, lake):
    rows = [
        order(1, batch_ts=day(n), quantity=units)
        for n in (1, 2, 3)
        for units in (n, -n)
    ]
    backfill(lake, make_change_feed(spark, *rows[:4]))
    backfill(lake, make_change_feed(spark, *rows[2:]))
    assert values(lake.curated_history.read(), "quantity") == [1, 2, 3]
    assert values(lake.quarantine.read(), "quantity") == [-3, -2, -1]


def test_quarantine_release_restores_only_new_orders_or_newer_versions(lake):
    rejected_rows = [
        order(order_id, status="Done", updated_at=day(3)) for order_id in (1, 2, 3)
    ]
    curate_rows(
        lake,
        5,
        order(1),
        order(2, updated_at=day(4)),
        order(4, status="lost"),
        *rejected_rows,
    )
    with pytest.raises(ValueError, match="finished"):
        release(lake, {"completed": "finished"}, "release", day(6))
    for run_id, expected_count in ("release", 2), ("again", 0):
        assert (
            release(lake, {"completed": "delivered"}, run_id, day(6)).curated_rows
            == expected_count
        )
    assert values(
        lake.curated.read(), "order_id", "status", "record_type", "run_id"
    ) == [
        (1, "delivered", "UPDATE", "release"),
        (2, "pending", "INSERT", "run_5"),
        (3, "delivered", "INSERT", "release"),
    ]
