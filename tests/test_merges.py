"""Tests for upserts into date-partitioned zones and keyed tables."""

from datetime import date
from unittest.mock import patch

import pytest
from pyspark.errors import SparkRuntimeException

from ordertide.operators import keyed_table
from ordertide.operators.conform import SchemaChange
from ordertide.operators.keyed_table import KeyedTable
from ordertide.operators.latest import latest_rows
from ordertide.operators.merge import find_rows_by_key, replace_keys, replace_runs
from ordertide.session import materialize
from ordertide.sources.manifest import Manifest
from ordertide.sources.parquet import ParquetTable
from tests.plans import physical_plan
from tests.rows import day, get_file_mtimes, make_df, count_parquet_rows, values

MONDAY = date(2025, 3, 3)
TUESDAY = date(2025, 3, 4)
FRIDAY = date(2025, 3, 7)
DATED_SCHEMA = "order_id long, order_date date, run_id string"
VERSIONED_SCHEMA = "order_id long, updated_at timestamp_ntz, quantity int"


@pytest.fixture
def zone(spark, tmp_path):
    table = ParquetTable(spark, str(tmp_path / "zone"), "order_date")
    rows = [(1, MONDAY, "a"), (1, None, "a"), (2, MONDAY, "a"), (3, TUESDAY, "b")]
    table.append(
        make_df(spark, DATED_SCHEMA, [*rows, (4, FRIDAY, None), (None, MONDAY, None)])
    )
    return table


@pytest.fixture
def keyed(spark, tmp_path):
    return KeyedTable(spark, str(tmp_path / "keyed"), max_layers=3)


def upsert(zone, incoming):
    existing_df = zone.read()
    matched_df = materialize(
        find_rows_by_key(
            existing_df.select("order_id", "order_date"), incoming, "order_id"
        )
    )
    replace_keys(zone, existing_df, matched_df, incoming, "order_id")


def test_upsert_removes_matched_keys_from_all_previous_partitions(spark, zone):
    upsert(
        zone,
        make_df(
            spark, DATED_SCHEMA, [(1, FRIDAY, "c"), (1, FRIDAY, "c"), (3, FRIDAY, "c")]
        ),
    )
    assert values(zone.read()) == [
        (None, MONDAY, None),
        (1, FRIDAY, "c"),
        (1, FRIDAY, "c"),
        (2, MONDAY, "a"),
        (3, FRIDAY, "c"),
        (4, FRIDAY, None),
    ]


def test_upsert_rewrites_only_affected_partitions(spark, zone):
    files_before = set(zone.read().inputFiles())
    upsert(zone, make_df(spark, DATED_SCHEMA, [(2, MONDAY, "c"), (9, FRIDAY, "c")]))
    changed_partitions = {
        path.split("/")[-2] for path in files_before ^ set(zone.read().inputFiles())
    }
    assert changed_partitions == {f"order_date={MONDAY}", f"order_date={FRIDAY}"}


def test_empty_upsert_is_noop(spark, zone):
    mtimes_before = get_file_mtimes(zone.path)
    upsert(zone, make_df(spark, DATED_SCHEMA, []))
    assert get_file_mtimes(zone.path) == mtimes_before


def test_upsert_rejects_column_type_mismatch(spark, zone):
    with pytest.raises(ValueError, match="run_id"):
        upsert(
            zone,
            make_df(
                spark, "order_id long, order_date date, run_id int", [(1, MONDAY, 5)]
            ),
        )


def test_rerun_replaces_only_rows_with_same_run_id(spark, zone):
    replace_runs(zone, make_df(spark, DATED_SCHEMA, [(5, TUESDAY, "c")]), ["c"])
    replace_runs(zone, make_df(spark, DATED_SCHEMA, [(6, FRIDAY, "a")]), ["a"])
    assert values(zone.read()) == [
        (None, MONDAY, None),
        (3, TUESDAY, "b"),
        (4, FRIDAY, None),
        (5, TUESDAY, "c"),
        (6, FRIDAY, "a"),
    ]


@pytest.mark.parametrize(
    "keys", [range(3), range(-20, 70, 7)], ids=["dense", "scattered"]
)
def test_merge_overwrites_existing_rows_unless_conflict_rule_keeps_them(
    spark, keyed, keys
):
    def make_batch(order_ids, version):
        return make_df(
            spark, VERSIONED_SCHEMA, [(key, day(version), version) for key in order_ids]
        )

    keyed.merge(make_batch(keys[:-1], 5))
    keyed.merge(make_batch([*keys, *keys], 3), latest_rows)
    assert values(keyed.read(), "quantity") == [3] + [5] * len(keys[:-1])
    keyed.merge(make_batch(keys[1:], 1))
    assert values(keyed.read(), "quantity") == [1] * len(keys[1:]) + [5]


@pytest.mark.parametrize("rule", [None, latest_rows])
def test_merge_writes_only_rows_for_incoming_keys(spark, keyed, rule):
    keyed.replace(
        make_df(spark, VERSIONED_SCHEMA, [(key, day(1), 1) for key in range(1000)])
    )
    mtimes_before = get_file_mtimes(keyed.path)
    keyed.merge(
        make_df(spark, VERSIONED_SCHEMA, [(key, day(2), 2) for key in (0, 999, 1000)]),
        rule,
    )
    assert count_parquet_rows(keyed.path) == 1003
    assert {
        item for item in mtimes_before.items() if "part-" in item[0]
    } < get_file_mtimes(keyed.path).items()
    assert values(keyed.read(), "quantity") == [1] * 998 + [2] * 3
    assert "Exchange hashpartitioning" not in physical_plan(keyed.read())


def test_small_layers_are_compacted_without_rewriting_large_layer(
    spark, keyed, monkeypatch
):
    monkeypatch.setattr(keyed_table, "MAX_BROADCAST_KEYS", 3)
    expected = dict.fromkeys(range(100), 0)
    keyed.replace(make_df(spark, "order_id long, turn int", expected.items()))
    for batch_num in range(1, 9):
        batch = dict.fromkeys(
            range(batch_num, batch_num + (2 if batch_num < 7 else 80)), batch_num
        )
        keyed.merge(make_df(spark, "order_id long, turn int", batch.items()))
        expected |= batch
        assert len(Manifest(spark, keyed.path).required().folders) <= 3
        assert batch_num >= 7 or count_parquet_rows(keyed.path) < 140
    assert values(keyed.read()) == sorted(expected.items())


@pytest.mark.parametrize("write", [ParquetTable.replace, ParquetTable.append, upsert])
def test_write_failure_before_commit_leaves_table_unchanged(
    spark, zone, tmp_path, write
):
    control_table = ParquetTable(spark, str(tmp_path / "undisturbed"), "order_date")
    control_table.replace(snapshot_df := zone.read())
    rows_before = values(snapshot_df)
    incoming_df = make_df(spark, DATED_SCHEMA, [(3, FRIDAY, "c")])
    with patch.object(Manifest, "commit", side_effect=ConnectionError), pytest.raises(
        OSError
    ):
        write(zone, incoming_df)
    assert values(zone.read()) == rows_before
    assert len(Manifest(spark, zone.path).unused()) == 1

    for table in zone, control_table:
        write(table, incoming_df)
    assert values(zone.read()) == values(control_table.read()) != rows_before
    assert values(snapshot_df) == rows_before


def test_merge_migrates_existing_rows_to_new_schema(spark, keyed):
    keyed.replace(make_df(spark, VERSIONED_SCHEMA, [(1, day(1), 1), (15, day(1), 1)]))
    change = keyed.merge(
        make_df(spark, "order_id long, quantity long, note string", [(1, 2, "new")])
    )
    assert change == SchemaChange(
        added=("note",), removed=("updated_at",), retyped=("quantity",)
    )
    assert values(keyed.read()) == [(1, 2, "new"), (15, 1, None)]


def test_lossy_type_narrowing_fails_and_leaves_table_unchanged(spark, keyed):
    keyed.replace(make_df(spark, "order_id long, quantity long", [(1, 2**40)]))
    with pytest.raises(SparkRuntimeException, match="does not fit"):
        keyed.merge(make_df(spark, "order_id long, quantity int", [(2, 1)]))
    assert values(keyed.read()) == [(1, 2**40)]


def test_latest_row_breaks_ties_by_value_with_nulls_lowest(spark):
    rows = [
        (1, None, 9),
        (1, day(1), None),
        (1, day(1), 2),
        (1, day(1), 1),
        (2, None, None),
    ]
    assert values(latest_rows(make_df(spark, VERSIONED_SCHEMA, rows))) == [
        (1, day(1), 2),
        (2, None, None),
    ]
