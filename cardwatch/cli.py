"""The command line: ``python -m cardwatch <command>``, or ``__main__.py`` under spark-submit."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from cardwatch.daily import run_daily
from cardwatch.loading.holders import HOLDER_TABLES, seed_holders
from cardwatch.loading.staging import problem_files
from cardwatch.plans.catalog import JOBS
from cardwatch.reports.export import export_report
from cardwatch.reports.store import (
    read_current_report,
    report_folder,
    read_report,
    read_all_reports,
)
from cardwatch.rules.definitions import DEFAULT_THRESHOLDS, Limits
from cardwatch.session import build_session
from cardwatch.sources import compaction
from cardwatch.sources.landing import Landing
from cardwatch.sources.master_data import read_master_table
from cardwatch.sources.scratch import temporary_workspace
from cardwatch.sources.warehouse import Warehouse
from cardwatch.tables import FRAUD_REPORT

log = logging.getLogger(__name__)

Command = Callable[[SparkSession, argparse.Namespace], DataFrame | None]


def seed(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Store or replace the cards, accounts and clients."""
    master_data = [
        read_master_table(spark, args.master_data, table) for table in HOLDER_TABLES
    ]
    return seed_holders(Warehouse(spark, args.warehouse), *master_data)


def run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load the landing folder's files, then write the fraud report and its summary."""
    warehouse = Warehouse(spark, args.warehouse)
    limits = Limits(args.travel_minutes, args.probing_minutes, args.probing_rejects)
    report_dt = args.report_time or datetime.now().replace(microsecond=0)
    summary = run_daily(
        Landing(spark, args.landing, args.archive), warehouse, report_dt, limits
    )
    if problems := problem_files(warehouse).count():
        log.warning("%d files need attention: see problem_files", problems)
    return summary


def export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export a stored report as text files, one folder per day."""
    warehouse = Warehouse(spark, args.warehouse)
    time = args.report_time
    events = read_report(warehouse, time) if time else read_current_report(warehouse)
    print(export_report(events, args.to))


def sql(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Query the warehouse's tables in Spark SQL."""
    warehouse = Warehouse(spark, args.warehouse)
    warehouse.publish_views()
    read_all_reports(warehouse).createOrReplaceTempView(FRAUD_REPORT.name)
    problem_files(warehouse).createOrReplaceTempView("problem_files")
    return spark.sql(args.query)


def compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge the small files of the tables that are stored by day."""
    warehouse = Warehouse(spark, args.warehouse)
    for table in warehouse.tables():
        if table.day_column:
            compaction.compact(warehouse, table)


def unused(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the superseded and unfinished files, which may be removed while nothing is running."""
    warehouse = Warehouse(spark, args.warehouse)
    for path in warehouse.unused_paths() + report_folder(warehouse).unused_paths():
        print(path)


def job(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a named job on a folder of Parquet tables."""
    lasting = {"warehouse_dir": args.warehouse} if args.warehouse else {}
    return JOBS[args.name](spark, args.data, **lasting)


def _docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _minutes(text: str) -> timedelta:
    return timedelta(minutes=float(text))


def _wall_clock(text: str) -> datetime:
    moment = datetime.fromisoformat(text)
    if moment.tzinfo:
        raise argparse.ArgumentTypeError("give the time without a zone")
    return moment


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="cardwatch", description="A card bank's fraud warehouse."
    )
    commands = parser.add_subparsers(required=True, metavar="command")
    stored = argparse.ArgumentParser(add_help=False)
    stored.add_argument(
        "--warehouse", required=True, help="the warehouse's root folder"
    )
    shown = argparse.ArgumentParser(add_help=False)
    shown.add_argument(
        "--output", help="write the whole result to this new folder as Parquet"
    )
    shown.add_argument(
        "--show", type=int, default=50, help="else print so many rows of it"
    )

    def add(
        command: Command, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        options = commands.add_parser(
            command.__name__,
            parents=parents,
            help=_docstring_summary(command),
            description=_docstring_summary(command),
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        options.set_defaults(command=command)
        return options

    options = add(seed, stored, shown)
    options.add_argument(
        "--master-data", required=True, help="a folder of Parquet or CSV tables"
    )

    options = add(run, stored, shown)
    options.add_argument(
        "--landing", required=True, help="the folder that receives the files"
    )
    options.add_argument(
        "--archive", help="where loaded files go (default: <landing>/_archive)"
    )
    options.add_argument("--report-time", type=_wall_clock, help="default: now")
    options.add_argument(
        "--travel-minutes", type=_minutes, default=DEFAULT_THRESHOLDS.travel_time
    )
    options.add_argument(
        "--probing-minutes", type=_minutes, default=DEFAULT_THRESHOLDS.probing_time
    )
    options.add_argument(
        "--probing-rejects", type=int, default=DEFAULT_THRESHOLDS.probing_rejects
    )

    options = add(export, stored)
    options.add_argument(
        "--to", required=True, help="the folder that receives the export"
    )
    options.add_argument(
        "--report-time", type=_wall_clock, help="default: the latest, backfilled"
    )

    add(sql, stored, shown).add_argument("query")
    add(compact, stored)
    add(unused, stored)

    options = add(job, shown)
    options.add_argument("name", choices=JOBS, metavar="name")
    options.add_argument("--data", required=True, help="the folder with the tables")
    options.add_argument("--warehouse", help="keep the tables that the job stores here")
    options.epilog = "\n".join(
        f"{name:<28}{_docstring_summary(named)}" for name, named in JOBS.items()
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Its working files are removed when it ends."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command is job and args.warehouse:
        if "warehouse_dir" not in inspect.signature(JOBS[args.name]).parameters:
            parser.error(f"{args.name} keeps no tables and takes no --warehouse")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("cardwatch").setLevel(logging.INFO)
    spark = build_session()
    with temporary_workspace(spark):
        result = args.command(spark, args)
        if result is None:
            return
        if args.output:
            result.write.parquet(args.output)
        else:
            result.show(args.show, truncate=False)
