"""CLI for running pipeline stages, due feeds, streaming ingestion, maintenance and queries."""

import argparse
import inspect
import time
from collections.abc import Sequence
from dataclasses import fields
from datetime import date, datetime

import pandas as pd
from pyspark.sql import DataFrame

from skyledger.jobs.feeds import run_due_feeds
from skyledger.jobs.inventory import audit_landing_folders
from skyledger.jobs.pipeline import STAGES_FROM_FILES, STAGES_FROM_PAGES, run_pipeline
from skyledger.jobs.publish import export_documents
from skyledger.jobs.run import STOP_POINTS, Run, RunStopped
from skyledger.jobs.upkeep import archive_old_versions, retract_captures
from skyledger.plans.cleaning import CAPTURE_KEY
from skyledger.queries.catalog import all_queries
from skyledger.rules import Rules
from skyledger.session import build_session
from skyledger.sources.landing import FILES_PER_BATCH, read_landing
from skyledger.sources.warehouse import Warehouse
from skyledger.streaming.arrivals import process_new_files
from skyledger.streaming.landing import keep_marts


def main(argv: Sequence[str] | None = None) -> None:
    """Parse `argv` (the process arguments by default) and run the selected subcommand."""
    options = _build_parser().parse_args(argv)
    options.command(options)


def _run(options: argparse.Namespace) -> None:
    warehouse = Warehouse(build_session(), options.data, options.warehouse)
    run = Run.open(
        warehouse,
        _build_rules(options),
        feed_id=options.feed,
        pages=_read_pages_since(warehouse, options),
        files=(
            read_landing(warehouse.spark, options.landing) if options.landing else None
        ),
        stop_after=options.stop_after,
        mart_database=options.mart_database,
    )
    stages = (
        [options.stage]
        if options.stage
        else STAGES_FROM_FILES if options.landing else STAGES_FROM_PAGES
    )
    try:
        run_pipeline(run, stages, options.stop_on_unhealthy)
    except RunStopped as exc:
        print(exc)
    else:
        print(f"{run.name}: {warehouse.log.note('feed_status')}")


def _cmd_feeds(options: argparse.Namespace) -> None:
    warehouse = Warehouse(build_session(), options.data, options.warehouse)
    pages = _read_pages_since(warehouse, options)
    run_due_feeds(
        warehouse,
        options.landing_root,
        _build_rules(options),
        pages,
        options.mart_database,
    )
    for feed in warehouse.feeds.read().where("flag").orderBy("id").collect():
        print(f"feed {feed.id}: {feed.status}")


def _cmd_retract(options: argparse.Namespace) -> None:
    warehouse = Warehouse(build_session(), options.data, options.warehouse)
    retract_captures(warehouse, options.day, _build_rules(options))


def _cmd_audit(options: argparse.Namespace) -> None:
    warehouse = Warehouse(build_session(), options.data, options.warehouse)
    audit_df = audit_landing_folders(warehouse, options.landing_root)
    for status, file_count in sorted(audit_df.groupBy("fate").count().collect()):
        print(f"{status}: {file_count}")


def _cmd_archive(options: argparse.Namespace) -> None:
    archive_old_versions(
        Warehouse(build_session(), options.data, options.warehouse), options.day
    )


def _cmd_export(options: argparse.Namespace) -> None:
    export_documents(
        Warehouse(build_session(), options.data, options.warehouse), options.folder
    )


def _cmd_stream(options: argparse.Namespace) -> None:
    warehouse = Warehouse(build_session(), options.data, options.warehouse)
    job_kwargs = {
        "rules": _build_rules(options),
        "clock": None if options.now else datetime.now,
    }
    source_kwargs = {
        "files_per_batch": options.files_per_batch,
        "feed_id": options.feed,
    }
    while True:
        process_new_files(
            warehouse, options.landing, keep_marts, **source_kwargs, **job_kwargs
        )
        if options.every is None:
            return
        time.sleep(options.every.total_seconds())


def _cmd_query(options: argparse.Namespace) -> None:
    query = all_queries()[options.name]
    writes_tables = "warehouse_dir" in inspect.signature(query).parameters
    query_kwargs = {"warehouse_dir": options.warehouse} if writes_tables else {}
    result_df = query(build_session(), options.data, **query_kwargs)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show()


def _cmd_list(_: argparse.Namespace) -> None:
    for name, query in all_queries().items():
        print(f"{name:29}{inspect.getdoc(query).splitlines()[0]}")


def _read_pages_since(
    warehouse: Warehouse, options: argparse.Namespace
) -> DataFrame | None:
    pages = warehouse.input("fetched_pages")
    since = options.fetched_since
    return pages.where(pages.fetched_at >= since.isoformat()) if since else None


def _build_rules(options: argparse.Namespace) -> Rules:
    overrides = {rule.name: getattr(options, rule.name) for rule in fields(Rules)}
    return Rules(
        **{name: value for name, value in overrides.items() if value is not None}
    )


def _build_parser() -> argparse.ArgumentParser:
    data_parent = argparse.ArgumentParser(add_help=False)
    data_parent.add_argument(
        "--data", required=True, help="folder of the input tables; only read"
    )

    warehouse_parent = argparse.ArgumentParser(add_help=False, parents=[data_parent])
    warehouse_parent.add_argument(
        "--warehouse", required=True, help="folder of the stored tables"
    )

    job_parent = argparse.ArgumentParser(add_help=False, parents=[warehouse_parent])
    rules_group = job_parent.add_argument_group(
        "rules", "These change results; see skyledger.rules.Rules."
    )
    rules_group.add_argument("--now", type=datetime.fromisoformat)
    rules_group.add_argument(
        "--fill-within-capture",
        dest="fill_scope",
        action="store_const",
        const=CAPTURE_KEY,
        default=(),
    )
    for rule in fields(Rules):
        if rule.type is bool:
            rules_group.add_argument(
                f"--{rule.name.replace('_', '-')}", action="store_true"
            )

    pipeline_parent = argparse.ArgumentParser(add_help=False, parents=[job_parent])
    pipeline_parent.add_argument(
        "--fetched-since", type=datetime.fromisoformat, help="skip earlier crawls"
    )
    pipeline_parent.add_argument(
        "--mart-database", help="catalog database to publish the marts to"
    )

    parser = argparse.ArgumentParser(prog="skyledger", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    run = subparsers.add_parser(
        "run", parents=[pipeline_parent], help="start or continue a run of the stages"
    )
    run.add_argument("--stage", choices=STAGES_FROM_PAGES, help="do only this stage")
    run.add_argument(
        "--landing", help="extract this folder's csv files instead of crawling"
    )
    run.add_argument(
        "--feed", type=int, default=1, help="id of the feed to log the run for"
    )
    run.add_argument(
        "--stop-after", choices=STOP_POINTS, help="stop once this table is stored"
    )
    run.add_argument(
        "--stop-on-unhealthy", action="store_true", help="fail if a feed is reported"
    )
    run.set_defaults(command=_run)

    feeds = subparsers.add_parser(
        "feeds", parents=[pipeline_parent], help="run every feed that is due"
    )
    feeds.add_argument(
        "--landing-root", required=True, help="folder of the feeds' own folders"
    )
    feeds.set_defaults(command=_cmd_feeds)

    retract = subparsers.add_parser(
        "retract", parents=[job_parent], help="take back a day's captures"
    )
    retract.add_argument("day", type=date.fromisoformat, help="the capture date")
    retract.set_defaults(command=_cmd_retract)

    audit = subparsers.add_parser(
        "audit", parents=[warehouse_parent], help="account for every landing file"
    )
    audit.add_argument(
        "--landing-root", required=True, help="folder of the feeds' own folders"
    )
    audit.set_defaults(command=_cmd_audit)

    archive = subparsers.add_parser(
        "archive", parents=[warehouse_parent], help="move old versions out"
    )
    archive.add_argument(
        "day", type=date.fromisoformat, help="the first forecast date to spare"
    )
    archive.set_defaults(command=_cmd_archive)

    export = subparsers.add_parser(
        "export", parents=[warehouse_parent], help="write the marts as JSON"
    )
    export.add_argument("folder", help="folder of the exports")
    export.set_defaults(command=_cmd_export)

    stream = subparsers.add_parser(
        "stream", parents=[job_parent], help="follow a landing folder"
    )
    stream.add_argument(
        "--landing", required=True, help="folder in which csv files arrive"
    )
    stream.add_argument(
        "--every", type=pd.Timedelta, help="look again after, say, '5 minutes'"
    )
    stream.add_argument(
        "--feed", type=int, help="id of the feed to alert about unreadable files"
    )
    stream.add_argument("--files-per-batch", type=int, default=FILES_PER_BATCH)
    stream.set_defaults(command=_cmd_stream)

    query = subparsers.add_parser(
        "query", parents=[data_parent], help="run a ready-made query"
    )
    query.add_argument(
        "name", choices=all_queries(), metavar="name", help="as shown by 'list'"
    )
    query.add_argument(
        "--warehouse", help="folder for the tables that the query stores"
    )
    query.add_argument(
        "--output", help="new folder for the result; by default its start is shown"
    )
    query.set_defaults(command=_cmd_query)

    subparsers.add_parser("list", help="list the ready-made queries").set_defaults(
        command=_cmd_list
    )
    return parser
