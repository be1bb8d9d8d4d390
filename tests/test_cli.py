"""Tests for the CLI, covering individual stages and end-to-end runs."""

import json
from contextlib import redirect_stdout
from io import StringIO

import pytest

from ordertide.cli import EXIT_CHECKS_FAILED, main
from ordertide.plans.reports import REPORTS
from ordertide.schemas import LOG_EVENT, ORDER
from tests.rows import make_change_feed, make_df, order, values

AT_ARGS = "--at", "2025-03-02T01:00"


def command(*args):
    """Run the CLI and return its exit code and captured stdout."""
    with redirect_stdout(StringIO()) as output:
        exit_code = main(list(map(str, args)))
    return exit_code, output.getvalue()


def run_cli_report(*args):
    exit_code, output = command(*args)
    assert exit_code == 0
    return json.loads(output)


@pytest.fixture(scope="module")
def snapshot(spark, tmp_path_factory):
    snapshot_path = str(tmp_path_factory.mktemp("shop") / "orders")
    rows = [order(1), order(2, status="delivered"), order(3, status="lost")]
    make_df(spark, ORDER, [*rows, order(4, customer_id=101)]).write.parquet(
        snapshot_path
    )
    return "--snapshot", snapshot_path


@pytest.fixture(scope="module")
def built(snapshot, tmp_path_factory):
    lake_args = "--lake", tmp_path_factory.mktemp("lake")
    batch_path = run_cli_report("extract", *lake_args, *snapshot, *AT_ARGS)["location"]
    assert (
        run_cli_report("curate", *lake_args, "--input", batch_path, *AT_ARGS)[
            "curated_rows"
        ]
        == 3
    )
    assert (
        command("load", *lake_args, *AT_ARGS)[0] == command("build", *lake_args)[0] == 0
    )
    return lake_args


def test_freshness_check_fails_once_orders_are_stale(built):
    assert run_cli_report("check", *built, *AT_ARGS)["status"] == "passed"
    exit_code, output = command("check", *built, "--at", "2025-03-10")
    assert (exit_code, json.loads(output)["freshness"]["outcome"]) == (
        EXIT_CHECKS_FAILED,
        "error",
    )


@pytest.mark.parametrize("name", REPORTS)
def test_report_returns_rows_from_stored_marts(spark, built, tmp_path, name):
    command(
        "report", name, *built, "--today", "2025-03-02", "--output", tmp_path / name
    )
    assert spark.read.parquet(str(tmp_path / name)).count() > 0


def test_sql_joins_fact_table_to_dimensions(spark, built, tmp_path):
    statement = """SELECT day_of_week_name, product_category, count(*) AS orders
        FROM fact_orders JOIN dim_date ON order_date = date_id JOIN dim_product USING (product_id)
        GROUP BY ALL"""
    command("sql", statement, *built, "--output", tmp_path / "result")
    assert values(spark.read.parquet(str(tmp_path / "result"))) == [
        ("Sat", "Electronics", 3)
    ]


def test_run_reads_mode_from_stored_state(snapshot, tmp_path):
    lake_args = "--lake", tmp_path
    run_cli_report("state", *lake_args, "--mode", "full", "--watermark", "2030-01-01")
    run_report = run_cli_report(
        "run", *lake_args, *snapshot, *AT_ARGS, "--refresh", "none"
    )
    assert (run_report["run_id"], run_report["extract"]["rows_extracted"]) == (
        "run_20250302T010000Z",
        4,
    )
    assert run_cli_report("state", *lake_args)["mode"] == "incremental"
    repair_report = run_cli_report(
        "repair", *lake_args, *snapshot, "--run-id", "repair"
    )
    assert repair_report == {"corrected_orders": 0, "dropped_orders": 0}
    assert (
        run_cli_report("release", *lake_args, "--status", "lost", "cancelled")[
            "insert_rows"
        ]
        == 1
    )
    assert run_cli_report("unused", *lake_args)["unused_folders"][0].startswith(
        f"{tmp_path}/curated/commit="
    )


def test_stream_processes_pending_inbox_files(spark, tmp_path):
    make_change_feed(spark, order(1)).write.parquet(str(tmp_path / "inbox"))
    path_args = "--inbox", tmp_path / "inbox", "--folder", tmp_path / "job"
    assert "19.98" in command("stream", "daily-revenue", *path_args)[1]


def test_replicate_applies_commit_log_to_snapshot(spark, snapshot, tmp_path):
    make_df(spark, LOG_EVENT, [(1, None, "d", 2, None)]).write.parquet(
        str(tmp_path / "inbox")
    )
    path_args = "--inbox", tmp_path / "inbox", "--folder", tmp_path / "job"
    command("replicate", *snapshot, *path_args, "--output", tmp_path / "replica")
    assert values(spark.read.parquet(str(tmp_path / "replica")), "order_id") == [
        1,
        3,
        4,
    ]


def test_routes_json_files_from_plain_directory(spark, tmp_path):
    make_df(spark, ORDER, [order(41), order(42, quantity=0)]).write.json(
        str(tmp_path / "inbox")
    )
    path_args = "--inbox", tmp_path / "inbox", "--folder", tmp_path / "job"
    command("route", *path_args, "--output", tmp_path / "accepted")
    assert values(spark.read.parquet(str(tmp_path / "accepted")), "order_id") == ["41"]


def test_built_in_query_prints_results(spark, data_root):
    assert (
        "delivered"
        in command("query", "status_breakdown", "--data", data_root / "sf0.001")[1]
    )


def test_help_describes_each_query(capsys):
    with pytest.raises(SystemExit):
        main(["query", "--help"])
    assert "top_products\n    The ten products" in capsys.readouterr().out
