"""Command-line interface: ``python -m tradequay --help``. On a cluster, submit ``tradequay/__main__.py``."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame

from tradequay.config import RunConfig
from tradequay.days import DayRange
from tradequay.errors import SourceError, WarehouseError
from tradequay.plans.audits.drift import summarize_drift_by_day, file_drift
from tradequay.plans.audits.loads import audit_load_impact
from tradequay.plans.dictionary import build_data_dictionary, register_warehouse
from tradequay.plans.incremental import (
    AccumulatingSnapshot,
    IncrementalJob,
    DailyIncrementalJob,
    RestatedSnapshot,
)
from tradequay.plans.jobs import Job
from tradequay.plans.members.locations import export_locations
from tradequay.plans.nightly import nightly_warehouse_run
from tradequay.plans.runs import Run, resolve_job_dependencies
from tradequay.plans.tracking.archive import update_archive
from tradequay.plans.warehouse import JOBS
from tradequay.session import build_session
from tradequay.sources.scratch import materialize, scratch_scope
from tradequay.streaming.catalog import STREAMS
from tradequay.streaming.streams import DEFAULT_FILES_PER_BATCH

log = logging.getLogger(__name__)

_MAX_DISPLAY_ROWS = 1_000


def _show_report(report_df: DataFrame) -> None:
    report_df.orderBy(report_df.columns[0]).show(_MAX_DISPLAY_ROWS, truncate=False)


def _cmd_nightly(run: Run, args: argparse.Namespace) -> None:
    """Build the core tables for the run date and print their control totals."""
    _show_report(
        nightly_warehouse_run(
            run.spark,
            run.source_dir,
            run.config,
            run.warehouse.path,
            resume=not args.rebuild,
        )
    )


def _cmd_build(run: Run, args: argparse.Namespace) -> None:
    """Build tables and their upstream dependencies for the run date."""
    jobs = resolve_job_dependencies(JOBS[name] for name in args.tables or JOBS)
    run.verify_sources(jobs)
    run.write_all(jobs, resume=not args.rebuild)


def _cmd_reload(run: Run, args: argparse.Namespace) -> None:
    """Overwrite an incremental table's run date partition, or backfill from an earlier date."""
    run.write(JOBS[args.table], days=DayRange(args.since or run.day, run.day))


def _cmd_initial_load(run: Run, args: argparse.Namespace) -> None:
    """Build an accumulating or restated snapshot for the run date from the full history."""
    JOBS[args.table].load_initial(run)


def _cmd_replay(run: Run, args: argparse.Namespace) -> None:
    """Rerun an accumulating snapshot's merge for the run date, or for every day since a corrected date."""
    JOBS[args.table].replay(run, args.since or run.day)


def _cmd_impact(run: Run, args: argparse.Namespace) -> None:
    """Print the days with source changes detected by each load of a table, latest load first."""
    impact_df = audit_load_impact(run, JOBS[args.table])
    impact_df.orderBy("load_no", "ds", ascending=False).show(
        _MAX_DISPLAY_ROWS, truncate=False
    )


def _cmd_verify(run: Run, args: argparse.Namespace) -> None:
    """Scan a table's full feed and print the days that differ from its last load. Fail on undetected file changes."""
    drift_df = materialize(file_drift(run, JOBS[args.table]), "file-drift")
    _show_report(summarize_drift_by_day(drift_df).where("state_cd != 'CURRENT'"))
    altered_df = drift_df.where("fate_cd = 'ALTERED'").select("path").distinct()
    if count := altered_df.count():
        _show_report(altered_df)
        raise SourceError(
            f"{count} files changed without a new size or time; build with --rebuild --reread"
        )


def _cmd_catalog(run: Run, args: argparse.Namespace) -> None:
    """Register the nightly tables in the catalog and print their data dictionary or the result of a query."""
    register_warehouse(run)
    (run.spark.sql(args.sql) if args.sql else build_data_dictionary(run)).show(
        _MAX_DISPLAY_ROWS, truncate=False
    )


def _cmd_archive_scans(run: Run, args: argparse.Namespace) -> None:
    """Add new scans to the archive and print the restated days."""
    _show_report(update_archive(run).where("restated = 1"))


def _cmd_stream(run: Run, args: argparse.Namespace) -> None:
    """Process a stream's new input files, once or continuously."""
    STREAMS[args.stream].process(run, args.files_per_batch, args.every)


def _locate(run: Run, args: argparse.Namespace) -> None:
    """Geolocate the IP addresses listed in text files and export the results as CSV."""
    export_locations(run.spark, run.source_dir, args.keys, args.output, run.config)


def _list_tables() -> None:
    for name, job in JOBS.items():
        dependencies = ", ".join(
            dict.fromkeys(dependency.name for dependency in job.needs())
        )
        print(f"{name} ({type(job).__name__.lower()}): {dependencies}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tradequay", description="A daily warehouse for cross-border e-commerce."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser(
        "tables", help="List every table with its kind and its inputs."
    )

    def add_command(
        name: str, action: Callable[[Run, argparse.Namespace], None]
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action, reread=False)
        subparser.add_argument(
            "--sources", required=True, help="folder of the raw tables"
        )
        subparser.add_argument(
            "--warehouse", required=True, help="folder of the warehouse"
        )
        subparser.add_argument(
            "--date",
            required=True,
            type=date.fromisoformat,
            help="the run date, as YYYY-MM-DD",
        )
        subparser.add_argument("--config", type=Path, help="TOML file of settings")
        subparser.add_argument(
            "--master", help="Spark master, if not given to spark-submit"
        )
        return subparser

    def get_table_names(*job_types: type[Job]) -> list[str]:
        return [name for name, job in JOBS.items() if isinstance(job, job_types)]

    since_kwargs = {
        "type": date.fromisoformat,
        "help": "the first day to redo; by default the run date",
    }
    nightly = add_command("nightly", _cmd_nightly)
    build = add_command("build", _cmd_build)
    build.add_argument(
        "tables",
        nargs="*",
        choices=list(JOBS),
        metavar="TABLE",
        help="by default all of them",
    )
    for load_parser in (nightly, build):
        load_parser.add_argument(
            "--rebuild",
            action="store_true",
            help="also redo the tables that are already finished",
        )
        load_parser.add_argument(
            "--reread",
            action="store_true",
            help="also hash the input files that look unchanged",
        )

    reload = add_command("reload", _cmd_reload)
    reload.add_argument("table", choices=get_table_names(DailyIncrementalJob))
    reload.add_argument("--since", **since_kwargs)

    add_command("initial-load", _cmd_initial_load).add_argument(
        "table", choices=get_table_names(AccumulatingSnapshot, RestatedSnapshot)
    )

    replay = add_command("replay", _cmd_replay)
    replay.add_argument("table", choices=get_table_names(AccumulatingSnapshot))
    replay.add_argument("--since", **since_kwargs)

    add_command("impact", _cmd_impact).add_argument(
        "table", choices=get_table_names(IncrementalJob)
    )
    add_command("verify", _cmd_verify).add_argument(
        "table", choices=get_table_names(IncrementalJob)
    )
    add_command("catalog", _cmd_catalog).add_argument(
        "--sql", help="a query over the registered names"
    )
    add_command("archive-scans", _cmd_archive_scans)

    stream = add_command("stream", _cmd_stream)
    stream.add_argument("stream", choices=list(STREAMS))
    stream.add_argument(
        "--every", help="keep running, with an interval such as '1 minute'"
    )
    stream.add_argument("--files-per-batch", type=int, default=DEFAULT_FILES_PER_BATCH)

    locate = add_command("locate", _locate)
    locate.add_argument("keys", help="text file or folder with one address per line")
    locate.add_argument(
        "output", help="new folder for the locations and the failed keys"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = _build_parser().parse_args(argv)
    if args.command == "tables":
        _list_tables()
        return 0

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tradequay").setLevel(logging.INFO)
    config = RunConfig.from_toml(
        args.config.read_text(encoding="utf-8") if args.config else "", args.date
    )
    config = replace(config, reread_feeds=config.reread_feeds or args.reread)
    spark = build_session(args.master)
    try:
        with scratch_scope(spark):
            args.action(Run(spark, args.sources, args.warehouse, config), args)
    except WarehouseError:
        log.exception("%s stopped", args.command)
        return 1
    return 0
