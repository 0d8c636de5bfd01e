"""Command-line interface for collect, backfill, replay, repair, refresh and the built-in jobs."""

from __future__ import annotations

import argparse
import inspect
import logging
import uuid
from collections.abc import Sequence
from datetime import date

from pyspark.sql import SparkSession

from garoa.collection.collector import Collector
from garoa.collection.live import LiveService
from garoa.collection.service import RecordedService, WeatherService
from garoa.deployment import bootstrap
from garoa.functions.clock import LOCAL_ZONE, Period
from garoa.grains import BOTH, DAILY, HOURLY, MODES, get_grains
from garoa.nightly import NightlyRun
from garoa.plans.registry import discover_jobs
from garoa.schemas import API_CALLS
from garoa.session import build_session
from garoa.sources.catalog import Namespace
from garoa.sources.location_list import LocationStore, read_lines
from garoa.sources.raw_zone import RawZone
from garoa.streaming.daily import LOCATION_BUCKETS
from garoa.streaming.lake import Lake
from garoa.streaming.lake_reports import contents


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Parse the arguments and run the selected command."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    if options.command == "jobs":
        for name, job in discover_jobs().items():
            print(f"{name:32}{inspect.getdoc(job).splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("garoa").setLevel(logging.INFO)
    options.action(spark or build_session(options.master), options)


def _build_parser() -> argparse.ArgumentParser:
    root_args = argparse.ArgumentParser(add_help=False)
    root_args.add_argument(
        "--root",
        required=True,
        help="folder of the raw zone, the tables and their state",
    )

    fetch_args = argparse.ArgumentParser(add_help=False, parents=[root_args])
    source = fetch_args.add_mutually_exclusive_group(required=True)
    source.add_argument(
        "--service",
        nargs=2,
        metavar=("ARCHIVE_URL", "FORECAST_URL"),
        help="the live endpoints",
    )
    source.add_argument(
        "--recorded", metavar="PATH", help="a stored call log to answer from instead"
    )
    fetch_args.add_argument(
        "--calls-per-second",
        type=float,
        default=LiveService.calls_per_second,
        help="in all",
    )
    fetch_args.add_argument(
        "--tasks", type=int, default=LiveService.tasks, help="concurrent calls"
    )
    fetch_args.add_argument(
        "--call-log",
        metavar="PATH",
        help="where live answers go; reuse it to resume a run",
    )
    fetch_args.add_argument(
        "--marker-per-grain",
        action="store_true",
        help="let each grain keep its own progress",
    )
    fetch_args.add_argument(
        "--time-zone",
        default=LOCAL_ZONE,
        help="decides yesterday and goes with every request",
    )

    catalog_args = argparse.ArgumentParser(add_help=False)
    catalog_args.add_argument(
        "--namespace",
        default="",
        help="register the tables as NAMESPACE_gold.clima_extremos and so on",
    )
    catalog_args.add_argument(
        "--take-over", action="store_true", help="move names that point at another lake"
    )

    date_args = argparse.ArgumentParser(add_help=False)
    date_args.add_argument("first", type=date.fromisoformat)
    date_args.add_argument("last", type=date.fromisoformat)

    mode_args = argparse.ArgumentParser(add_help=False, parents=[fetch_args])
    mode_args.add_argument("--mode", choices=MODES, default=BOTH)

    parser = argparse.ArgumentParser(
        prog="garoa", description="Weather collection and analytics on Spark."
    )
    parser.add_argument("--master", help="Spark master; leave unset under spark-submit")
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, action, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        return subparser

    add_command("locations", _run_locations, root_args).add_argument(
        "list", help="semicolon-separated location list"
    )
    add_command("collect", _run_collect, mode_args)
    add_command("backfill", _run_backfill, mode_args, date_args)
    add_command("replay", _run_replay, mode_args)
    add_command("repair", _run_repair, fetch_args)
    add_command("bootstrap", _run_bootstrap, fetch_args, catalog_args, date_args)
    nightly = add_command("nightly", _run_nightly, fetch_args, catalog_args)
    nightly.add_argument(
        "--buckets",
        type=int,
        default=LOCATION_BUCKETS,
        help="location groups per month of trends",
    )

    refresh = add_command("refresh", _run_refresh, root_args, catalog_args)
    refresh.add_argument(
        "tables", nargs="*", help="such as gold.clima_tendencias; by default all"
    )
    refresh.add_argument(
        "--daily-path", help="raw daily files; by default those under the root"
    )
    refresh.add_argument(
        "--hourly-path", help="raw hourly files; by default those under the root"
    )
    refresh.add_argument(
        "--every", metavar="INTERVAL", help='keep running, for example "5 minutes"'
    )

    run = add_command("run", _run_job)
    run.add_argument(
        "job", choices=discover_jobs(), metavar="JOB", help="see the jobs command"
    )
    run.add_argument("data_dir", help="dataset folder")
    run.add_argument(
        "--save",
        metavar="PATH",
        help="write the result to a new Parquet table instead of showing it",
    )
    subparsers.add_parser("jobs", help="List the ready-made jobs.")
    return parser


def _run_locations(spark: SparkSession, options: argparse.Namespace) -> None:
    """Upsert a location list into the locations to collect."""
    store = LocationStore(spark, options.root)
    store.upsert(read_lines(spark, options.list)).groupBy("merge_action").count().show()
    store.rejected().groupBy("reject_reason").count().show()


def _run_collect(spark: SparkSession, options: argparse.Namespace) -> None:
    """Collect pending days from the progress marker through yesterday."""
    collector = _build_collector(spark, options)
    collected = collector.catch_up(options.mode)
    if not collected:
        print("No day is pending.")
    for grain, period in collected.items():
        collector.report(grain, period).sort("data_referencia").show(len(period.days()))


def _run_backfill(spark: SparkSession, options: argparse.Namespace) -> None:
    """Backfill a date range without updating the progress marker."""
    collector = _build_collector(spark, options)
    period = Period(options.first, options.last)
    collector.backfill(period, options.mode)
    for grain in get_grains(options.mode):
        collector.report(grain, period).sort("data_referencia").show(len(period.days()))


def _run_replay(spark: SparkSession, options: argparse.Namespace) -> None:
    """Retry failed requests and add the recovered rows."""
    collector = _build_collector(spark, options)
    for grain in get_grains(options.mode):
        collector.replay_failed(grain)
        print(f"{grain.name}: {collector.rejects(grain).count()} requests still fail")


def _run_repair(spark: SparkSession, options: argparse.Namespace) -> None:
    """Fetch the days that are missing from each location's daily history."""
    _build_collector(spark, options).repair_daily_gaps().groupBy(
        "outcome"
    ).count().show()


def _run_bootstrap(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run the initial deployment: backfill a date range, collect yesterday and publish all tables."""
    lake = bootstrap(
        _build_collector(spark, options),
        Period(options.first, options.last),
        namespace=_build_namespace(options),
    )
    contents(lake, by=()).sort("table_name").show(truncate=False)


def _run_nightly(spark: SparkSession, options: argparse.Namespace) -> None:
    """Collect daily observations and update the deduplicated trends."""
    NightlyRun(
        _build_collector(spark, options),
        namespace=_build_namespace(options),
        buckets=options.buckets,
    ).run()


def _run_refresh(spark: SparkSession, options: argparse.Namespace) -> None:
    """Refresh the bronze, silver and gold tables."""
    daily_path = options.daily_path or RawZone(spark, options.root, DAILY).path
    hourly_path = options.hourly_path or RawZone(spark, options.root, HOURLY).path
    lake = Lake(
        spark,
        options.root,
        daily_path,
        hourly_path,
        namespace=_build_namespace(options),
    )
    if options.every:
        with lake.run_continuously(options.every, *options.tables):
            spark.streams.awaitAnyTermination()
    else:
        lake.refresh(*options.tables)


def _run_job(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a built-in job on a dataset directory."""
    result = discover_jobs()[options.job](spark, options.data_dir)
    if options.save:
        result.write.parquet(options.save)
    else:
        result.show()


def _build_collector(spark: SparkSession, options: argparse.Namespace) -> Collector:
    locations = LocationStore(spark, options.root).read()
    service = _build_service(spark, options)
    return Collector(
        spark,
        options.root,
        locations,
        service,
        marker_per_grain=options.marker_per_grain,
        time_zone=options.time_zone,
    )


def _build_namespace(options: argparse.Namespace) -> Namespace:
    return Namespace(options.namespace, options.take_over)


def _build_service(spark: SparkSession, options: argparse.Namespace) -> WeatherService:
    if options.recorded:
        return RecordedService(
            spark.read.schema(API_CALLS).parquet(
                options.recorded, recursiveFileLookup=True
            )
        )
    call_log = options.call_log or f"{options.root}/calls/{uuid.uuid4().hex}"
    return LiveService(
        *options.service, call_log, options.calls_per_second, options.tasks
    )
