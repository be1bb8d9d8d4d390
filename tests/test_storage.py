"""Tests for the control store, raw zone, Parquet tables and shared folder."""

import json
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from unittest.mock import Mock

import pytest

from ordertide.schemas import ORDER, ORDER_COLUMNS
from ordertide.session import run_concurrently, default_settings, get_shared_folder
from ordertide.sources.control import (
    DEFAULT_WATERMARK,
    ControlState,
    ControlStore,
    LoadMode,
    PendingBatch,
)
from ordertide.sources.parquet import ParquetTable
from ordertide.sources.scratch import scratch_tables
from tests.rows import day, make_df, order, values


def test_control_state_round_trips(spark, tmp_path):
    store = ControlStore(spark, str(tmp_path))
    pending = PendingBatch("run_1", LoadMode.FULL, "/batch", day(2))
    assert store.load() == ControlState()
    store.update(watermark="2025-03-02T02:00:00.000001+02:00", pending=pending)
    store.update(mode="full")
    watermark = datetime(2025, 3, 2, 0, 0, 0, 1)
    assert ControlStore(spark, str(tmp_path)).load() == ControlState(
        "full", watermark, pending
    )


def test_partially_written_state_is_ignored(spark, tmp_path):
    store = ControlStore(spark, str(tmp_path))
    store.update(watermark=day(1))
    # Simulate a record truncated by an interrupted write.
    (tmp_path / "_draft-of-a-dead-job").write_text('{"mode": "fu')
    assert store.load().watermark == day(1)


@pytest.mark.parametrize("hint", ["", "1"], ids=["half-written", "stale"])
def test_loads_latest_state_despite_truncated_or_stale_hint(spark, tmp_path, hint):
    store = ControlStore(spark, str(tmp_path))
    for day_of_month in 1, 2, 3:
        store.update(watermark=day(day_of_month))
    (tmp_path / "._hint.crc").unlink()
    (tmp_path / "_hint").write_text(hint)
    assert store.load().watermark == day(3)


def test_watermark_precedence_is_override_then_stored_then_default():
    assert ControlState().watermark_to_use() == DEFAULT_WATERMARK
    assert ControlState(watermark=day(2)).watermark_to_use() == day(2)
    assert ControlState(watermark=day(2)).watermark_to_use("2025-03-01") == day(1)


def test_raw_zone_round_trips_edge_case_values(spark, lake):
    orders_df = make_df(
        spark,
        ORDER,
        [
            order(
                2**63 - 1, customer_id=-1, unit_price=Decimal("-99999999.99"), status=""
            ),
            order(2, status=' "Ünï"\n\\  ', created_at=day(9, 2, 30)),
            order(3, created_at=datetime(1, 1, 1), updated_at=datetime.max),
            {},
            {},
        ],
    )
    lake.raw.land_incremental(orders_df, day(5))
    assert values(lake.raw.read(), *ORDER_COLUMNS) == values(orders_df)


def test_raw_zone_stores_plain_json(spark, lake):
    batch_path = lake.raw.land_incremental(
        make_df(spark, ORDER, [order(1)]), day(5, 0, 6)
    )
    assert batch_path.endswith("/date=2025-03-05/batch=batch_20250305T000600Z")
    record = json.loads(
        "".join(file.read_text() for file in Path(batch_path).glob("*.json"))
    )
    assert (record["unit_price"], record["created_at"]) == (
        9.99,
        "2025-03-01T10:00:00.000000+00:00",
    )


def test_full_load_clears_raw_zone(spark, lake):
    for order_id, land_batch in enumerate(
        [lake.raw.land_full, lake.raw.land_incremental] * 2
        + [lake.raw.land_incremental]
    ):
        land_batch(make_df(spark, ORDER, [order(order_id)]), day(5, order_id))
    assert values(lake.raw.read(), "order_id", "folder", "batch_name") == [
        (2, "full_load", "full_20250305T020000Z"),
        (3, "date=2025-03-05", "batch_20250305T030000Z"),
        (4, "date=2025-03-05", "batch_20250305T040000Z"),
    ]
    assert values(
        spark.read.json(lake.raw.root, recursiveFileLookup=True), "order_id"
    ) == [2, 3, 4]


def test_empty_partitioned_table_preserves_schema(spark, tmp_path):
    table = ParquetTable(spark, str(tmp_path / "table"), "day")
    assert not table.exists()
    table.replace(make_df(spark, "day date, id long", []))
    assert table.exists()
    assert table.read().dtypes == [("day", "date"), ("id", "bigint")]


def test_replace_drops_partitions_missing_from_new_data(spark, tmp_path):
    table = ParquetTable(spark, str(tmp_path / "table"), "day")
    table.replace(make_df(spark, "day date, id long", [(date(2025, 3, 1), 1)]))
    table.replace(make_df(spark, "day date, id long", [(None, 2)]))
    assert values(table.read()) == [(None, 2)]


def test_scratch_tables_use_shared_folder_and_are_deleted_on_exit(spark):
    with pytest.raises(ZeroDivisionError), scratch_tables(spark) as materialize:
        file = Path(materialize(spark.range(3)).inputFiles()[0].removeprefix("file://"))
        assert file.exists() and file.is_relative_to(
            spark.conf.get("spark.checkpoint.dir")
        )
        raise ZeroDivisionError
    assert not file.exists()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    session = Mock(**{"conf.get.return_value": None, "sparkContext.master": master})
    session.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(session)


def test_default_settings_preserve_session_config_and_revert_on_exit(spark):
    config_keys = "spark.sql.shuffle.partitions", "spark.sql.files.maxRecordsPerFile"
    with default_settings(spark, dict.fromkeys(config_keys, "3")):
        assert [spark.conf.get(key) for key in config_keys] == ["8", "3"]
    assert [spark.conf.get(key, None) for key in config_keys] == ["8", None]


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: counts.append(spark.range(5).count())
        )
    assert counts == [5]
