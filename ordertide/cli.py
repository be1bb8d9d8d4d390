"""Run the jobs of an order lakehouse from a shell or a scheduler.

Jobs print their report as one JSON line. The exit status is 0 on success, 1 after an error, 2 for
wrong arguments and 3 if the job ran but a data check failed.
"""

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import UTC, date, datetime, timedelta
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from ordertide.functions.times import COMPACT_FORMAT, as_utc
from ordertide.operators import checks
from ordertide.plans import marts
from ordertide.plans.curate import FileBatch, curate_files, curate_landed
from ordertide.plans.extract import ExtractOptions, extract
from ordertide.plans.lakehouse import Lakehouse
from ordertide.plans.release import release
from ordertide.plans.repair import repair
from ordertide.plans.reports import REPORTS
from ordertide.plans.run import RefreshMode, RunOptions, reload_everything, run
from ordertide.plans.warehouse import reload_warehouse, read_zones_as_warehouse
from ordertide.queries.catalog import QUERIES
from ordertide.schemas import LOG_EVENT, ORDER_CHANGE
from ordertide.session import build_session
from ordertide.sources.control import LoadMode
from ordertide.sources.inbox import BATCH_BYTES, LineInbox, ParquetInbox
from ordertide.sources.operational import DatabaseSource, OrderSource, SnapshotSource
from ordertide.streaming import deduplication, routing, totals, upserts
from ordertide.streaming.job import StreamJob

EXIT_CHECKS_FAILED = 3

STREAMS = {
    "orders": upserts.keep_orders_current,
    "milestones": upserts.track_milestones,
    "daily-revenue": totals.keep_daily_revenue,
    "hourly-quality": totals.keep_hourly_quality,
    "rejects": routing.collect_rejects,
    "first-arrivals": deduplication.first_arrivals,
}

Arguments = argparse.Namespace
Command = Callable[[SparkSession, Arguments], int | None]


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("ordertide").setLevel(logging.INFO)
    return args.command(SparkSession.getActiveSession() or build_session(), args) or 0


def _run(spark: SparkSession, args: Arguments) -> int:
    """Extract changes, curate them, refresh and check the marts, and audit the run."""
    run_pipeline = reload_everything if args.full else run
    lake = Lakehouse(spark, args.lake)
    options = RunOptions(_build_extract_options(args), args.refresh)
    report = run_pipeline(
        lake, _build_source(spark, args), _resolve_run_id(args), args.at, options
    )
    _print_json(report)
    return EXIT_CHECKS_FAILED if report.test_status == checks.FAILED else 0


def _extract(spark: SparkSession, args: Arguments) -> None:
    """Land one batch in the raw zone and advance the watermark; curate it next."""
    lake = Lakehouse(spark, args.lake)
    _print_json(
        extract(lake, _build_source(spark, args), args.at, _build_extract_options(args))
    )


def _curate(spark: SparkSession, args: Arguments) -> None:
    """Curate a file or folder of JSON lines into the curated and quarantine zones."""
    lake = Lakehouse(spark, args.lake)
    batch = FileBatch(args.input, _resolve_run_id(args), args.at)
    _print_json(
        curate_files(lake, [batch])[0] if args.foreign else curate_landed(lake, batch)
    )


def _load(spark: SparkSession, args: Arguments) -> None:
    """Reload the warehouse's order table and reject table from the zones."""
    load_reports = reload_warehouse(Lakehouse(spark, args.lake), args.at)
    _print_json({table: asdict(report) for table, report in load_reports.items()})


def _build(spark: SparkSession, args: Arguments) -> None:
    """Bring the marts up to date with the warehouse tables."""
    lake = Lakehouse(spark, args.lake)
    options = marts.BuildOptions(
        args.rebuild, args.rebuild, guard_versions=args.guard_versions
    )
    marts.build(
        lake, lake.warehouse_orders.read(), lake.warehouse_rejects.read(), options
    )


def _check(spark: SparkSession, args: Arguments) -> int:
    """Run the declared data checks and grade the freshness of the orders."""
    lake = Lakehouse(spark, args.lake)
    orders, _ = read_zones_as_warehouse(lake)
    report = marts.check(marts.read_built_models(lake, orders))
    freshness = checks.freshness(orders, "updated_at", [args.at]).first()
    _print_json(
        {
            "status": report.status,
            "failed_checks": report.failures,
            "freshness": freshness.asDict(),
        }
    )
    return EXIT_CHECKS_FAILED if report.failures or freshness.outcome == "error" else 0


def _repair(spark: SparkSession, args: Arguments) -> None:
    """Apply the late changes, silent edits and deletes that capture missed to the curated zone."""
    lake = Lakehouse(spark, args.lake)
    source = _build_source(spark, args)
    _print_json(
        repair(
            lake,
            source,
            _resolve_run_id(args),
            args.at,
            args.max_dropped,
            args.allow_empty,
        )
    )


def _release(spark: SparkSession, args: Arguments) -> None:
    """Curate quarantined rows whose status has since been given a meaning."""
    _print_json(
        release(
            Lakehouse(spark, args.lake),
            dict(args.status),
            _resolve_run_id(args),
            args.at,
        )
    )


def _stream(spark: SparkSession, args: Arguments) -> None:
    """Keep a table current from Parquet files of order changes, as they arrive."""
    changes = ParquetInbox(spark, args.inbox, ORDER_CHANGE).stream(args.batch_bytes)
    _write_or_show(STREAMS[args.name](_build_stream_job(spark, args), changes), args)


def _replicate(spark: SparkSession, args: Arguments) -> None:
    """Keep a replica of the order table current from Parquet files of its commit log."""
    events = ParquetInbox(spark, args.inbox, LOG_EVENT).stream(args.batch_bytes)
    _write_or_show(
        upserts.replicate(
            _build_stream_job(spark, args), _build_source(spark, args).read(), events
        ),
        args,
    )


def _route(spark: SparkSession, args: Arguments) -> None:
    """Sort arriving JSON-lines files into accepted and quarantined rows; show the accepted ones."""
    lines = LineInbox(spark, args.inbox).stream(args.batch_bytes)
    _write_or_show(routing.route_lines(_build_stream_job(spark, args), lines)[0], args)


def _unused(spark: SparkSession, args: Arguments) -> None:
    """List the folders that no table needs any more. Nothing is deleted."""
    _print_json({"unused_folders": Lakehouse(spark, args.lake).unused_folders()})


def _state(spark: SparkSession, args: Arguments) -> None:
    """Show the stored mode, watermark and pending batch, after any changes given."""
    control = Lakehouse(spark, args.lake).control
    updates = {"mode": args.mode, "watermark": args.watermark}
    control.update(**{name: value for name, value in updates.items() if value})
    _print_json(control.load())


def _report(spark: SparkSession, args: Arguments) -> None:
    """Make a dashboard report from the stored marts."""
    _write_or_show(REPORTS[args.name](Lakehouse(spark, args.lake), args.today), args)


def _sql(spark: SparkSession, args: Arguments) -> None:
    """Answer a Spark SQL query over the zones and marts, such as fact_orders and dim_date."""
    Lakehouse(spark, args.lake).register_views()
    _write_or_show(spark.sql(args.statement), args)


def _query(spark: SparkSession, args: Arguments) -> None:
    """Run a ready-made query over a folder of input tables."""
    _write_or_show(QUERIES[args.name](spark, args.data), args)


def _build_parser() -> argparse.ArgumentParser:
    now = as_utc(datetime.now(UTC))
    lake, timestamp, run_id, source, capture, streaming, output = (
        argparse.ArgumentParser(add_help=False) for _ in range(7)
    )
    lake.add_argument("--lake", required=True, help="root folder of the lakehouse")
    timestamp.add_argument(
        "--at", type=as_utc, default=now, help="ISO-8601 time to use instead of now"
    )
    run_id.add_argument("--run-id", help="default: run_ followed by the time")

    source_group = source.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--snapshot", help="Parquet export of the order table")
    source_group.add_argument("--jdbc-url", help="the operational database")
    source.add_argument("--jdbc-table", default="orders")
    source.add_argument(
        "--jdbc-options", type=Path, help="JSON file with user and password"
    )
    source.add_argument(
        "--connections", type=int, default=8, help="parallel JDBC connections"
    )

    capture.add_argument(
        "--full", action="store_true", help="take all orders, not just changes"
    )
    capture.add_argument(
        "--watermark", type=as_utc, help="use this instead of the stored one"
    )
    capture.add_argument(
        "--lookback-hours", type=float, default=0, help="overlap for late commits"
    )

    streaming.add_argument(
        "--inbox", required=True, help="folder in which the files arrive"
    )
    streaming.add_argument(
        "--folder", required=True, help="folder for the progress and the tables"
    )
    streaming.add_argument(
        "--every", type=float, metavar="SECONDS", help="keep running"
    )
    streaming.add_argument(
        "--batch-bytes", type=int, default=BATCH_BYTES, help="per micro-batch"
    )

    output.add_argument("--output", help="new folder for the whole result, as Parquet")
    output.add_argument(
        "--show", type=int, default=40, help="rows to print if there is no output"
    )

    parser = argparse.ArgumentParser(prog="ordertide", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str,
        command: Command,
        *parents: argparse.ArgumentParser,
        epilog: str | None = None,
    ) -> Callable[..., Any]:
        subparser = subparsers.add_parser(
            name,
            parents=parents,
            help=command.__doc__,
            description=command.__doc__,
            epilog=epilog,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(command=command)
        return subparser.add_argument

    add_arg = add_command("run", _run, lake, source, capture, run_id, timestamp)
    add_arg(
        "--refresh",
        type=RefreshMode,
        choices=list(RefreshMode),
        default=RefreshMode.RELOAD,
    )
    add_command("extract", _extract, lake, source, capture, timestamp)
    add_arg = add_command("curate", _curate, lake, run_id, timestamp)
    add_arg("--input", required=True, help="location of the batch")
    add_arg(
        "--foreign",
        action="store_true",
        help="another sender's files, whose ids stay text",
    )
    add_command("load", _load, lake, timestamp)
    add_arg = add_command("build", _build, lake)
    add_arg(
        "--rebuild",
        action="store_true",
        help="start the fact and quality tables afresh",
    )
    add_arg(
        "--guard-versions", action="store_true", help="never overwrite a newer fact row"
    )
    add_command("check", _check, lake, timestamp)
    add_arg = add_command("repair", _repair, lake, source, run_id, timestamp)
    add_arg(
        "--max-dropped", type=int, help="change nothing if more orders would be dropped"
    )
    add_arg(
        "--allow-empty", action="store_true", help="accept a source without any order"
    )
    add_arg = add_command("release", _release, lake, run_id, timestamp)
    add_arg(
        "--status",
        nargs=2,
        action="append",
        required=True,
        metavar=("REFUSED", "MEANING"),
    )
    add_arg = add_command("stream", _stream, streaming, output)
    add_arg("name", choices=STREAMS)
    add_command("replicate", _replicate, source, streaming, output)
    add_command("route", _route, streaming, output)
    add_command("unused", _unused, lake)
    add_arg = add_command("state", _state, lake)
    add_arg(
        "--mode", type=LoadMode, choices=list(LoadMode), help="set the next run's mode"
    )
    add_arg("--watermark", type=as_utc, help="set the watermark")
    add_arg = add_command("report", _report, lake, output)
    add_arg("name", choices=REPORTS)
    add_arg("--today", type=date.fromisoformat, default=now.date())
    add_arg = add_command("sql", _sql, lake, output)
    add_arg("statement")
    summaries = (
        f"{name}\n    {query.__doc__.splitlines()[0]}"
        for name, query in QUERIES.items()
    )
    add_arg = add_command("query", _query, output, epilog="\n".join(summaries))
    add_arg("name", choices=QUERIES, metavar="name", help="one of the queries below")
    add_arg("--data", required=True, help="folder of the input tables")
    return parser


def _build_source(spark: SparkSession, args: Arguments) -> OrderSource:
    if args.snapshot:
        return SnapshotSource(spark.read.parquet(args.snapshot))
    options = json.loads(args.jdbc_options.read_text()) if args.jdbc_options else {}
    return DatabaseSource(
        spark, args.jdbc_url, args.jdbc_table, options, args.connections
    )


def _build_stream_job(spark: SparkSession, args: Arguments) -> StreamJob:
    return StreamJob(
        spark, args.folder, timedelta(seconds=args.every) if args.every else None
    )


def _build_extract_options(args: Arguments) -> ExtractOptions:
    mode = LoadMode.FULL if args.full else None
    return ExtractOptions(mode, args.watermark, timedelta(hours=args.lookback_hours))


def _resolve_run_id(args: Arguments) -> str:
    return args.run_id or f"run_{args.at:{COMPACT_FORMAT}}"


def _print_json(report: Any) -> None:
    print(
        json.dumps(report if isinstance(report, dict) else asdict(report), default=str)
    )


def _write_or_show(df: DataFrame, args: Arguments) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(args.show, truncate=False)
