"""Command-line interface: ``python -m tillwright JOB INPUT OUTPUT``."""

import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import SparkSession

from tillwright import schema
from tillwright.errors import InputError, TillwrightError
from tillwright.plans import (
    catalogue,
    csv_exchange,
    incremental,
    monthly,
    stages,
    workbooks,
)
from tillwright.plans.dashboard import load_dashboard_model
from tillwright.plans.inputs import read_validated_catalogue
from tillwright.plans.report import run_report
from tillwright.plans.revisions import compare_reports, restate_with_updates
from tillwright.plans.workbook_export import export_workbook_reports
from tillwright.session import session_builder
from tillwright.sources.csv_extracts import read_csv_folder
from tillwright.sources.tables import InputFolder
from tillwright.sources.workbooks import read_workbook_folder, watch_workbook_folder
from tillwright.storage.files import Location
from tillwright.storage.publication import Publication
from tillwright.streaming.best_records import best_records
from tillwright.streaming.category_kpi import monthly_category_kpi
from tillwright.streaming.clean_ingest import clean_ingest
from tillwright.streaming.feed import watch_feed_folder
from tillwright.streaming.payment_alerts import close_alerts, failed_payment_alerts
from tillwright.streaming.quality_windows import quality_windows
from tillwright.streaming.workbook_intake import workbook_intake

# Jobs that read a folder of Parquet tables.
TABLE_JOBS = {
    "profile": stages.profile_raw_tables,
    "clean": stages.store_clean_transactions,
    "audit": stages.store_step_audit,
    "enrich": stages.merge_and_enrich,
    "quarantine": stages.quarantine_rejects,
    "export-csv": csv_exchange.export_clean_csv,
    "merge-feed": incremental.merge_feed,
    "update-city-kpi": incremental.update_city_kpi,
    "refresh-months": monthly.refresh_from_feed,
    "update-products": catalogue.update_products,
    "price-history": catalogue.store_price_history,
    "repair-orphans": catalogue.repair_orphans,
}
# Jobs that read a folder of files, each paired with its reader.
FILE_JOBS = {
    "ingest-csv": (csv_exchange.ingest_csv_lines, read_csv_folder),
    "ingest-workbooks": (workbooks.ingest_workbooks, read_workbook_folder),
    "profile-workbooks": (workbooks.profile_workbooks, read_workbook_folder),
    "explain-workbooks": (workbooks.explain_workbooks, read_workbook_folder),
    "report-workbooks": (workbooks.run_workbook_reports, read_workbook_folder),
    "export-workbooks": (export_workbook_reports, read_workbook_folder),
}
STREAM_JOBS = {
    "stream-clean": (clean_ingest, watch_feed_folder),
    "stream-category-kpi": (monthly_category_kpi, watch_feed_folder),
    "stream-best-records": (best_records, watch_feed_folder),
    "stream-quality": (quality_windows, watch_feed_folder),
    "stream-alerts": (failed_payment_alerts, watch_feed_folder),
    "stream-workbooks": (workbook_intake, watch_workbook_folder),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and print the published folders. Return exit code 1 if the input is rejected."""
    args = _build_parser().parse_args(argv)
    spark = session_builder(f"tillwright {args.job}").getOrCreate()
    try:
        if not Location(spark, args.input).exists():
            raise InputError(f"{args.input} does not exist")
        args.run(spark, args)
    except TillwrightError as error:
        print(f"{args.job}: {error}", file=sys.stderr)
        return 1
    release = Publication(spark, args.output).current()
    for name in sorted(release.tables):
        print(name, *release.folders(name).values(), sep="\t")
    return 0


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="tillwright", description="Clean retail sales and report on them."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")

    def add_job(name: str, job: Callable, handler: Callable) -> ArgumentParser:
        summary = job.__doc__.splitlines()[0].replace("``", "")
        command = subparsers.add_parser(name, help=summary, description=summary)
        command.add_argument("input", help="folder to read")
        command.add_argument("output", help="folder to publish to")
        command.set_defaults(run=handler)
        return command

    report = add_job("report", run_report, _run_report)
    dashboard = add_job("load-dashboard", load_dashboard_model, _load_dashboard)
    for command in (report, dashboard):
        command.add_argument(
            "--with-feed", action="store_true", help="also read the till feed"
        )
    report.add_argument(
        "--restatable", action="store_true", help="allow a later restate"
    )
    report.add_argument(
        "--no-gates", action="store_true", help="publish even if a gate fails"
    )
    table_commands = [
        add_job(name, job, partial(_run_table_job, job))
        for name, job in TABLE_JOBS.items()
    ]
    restate = add_job(
        "restate", restate_with_updates, partial(_run_table_job, restate_with_updates)
    )
    for command in (report, dashboard, restate, *table_commands):
        command.add_argument(
            "--extracts",
            nargs="+",
            default=schema.EXTRACTS,
            help="table names, most trusted first",
        )
    compare = add_job("compare-reports", compare_reports, _compare_reports)
    compare.add_argument("--before", required=True, help="folder of the earlier report")
    for name, (job, reader) in FILE_JOBS.items():
        add_job(name, job, partial(_run_file_job, job, reader))
    for name, (job, stream_reader) in STREAM_JOBS.items():
        command = add_job(name, job, partial(_run_stream_job, job, stream_reader))
        command.add_argument(
            "--every", help="keep running with this interval, such as '1 minute'"
        )
        if job in (clean_ingest, monthly_category_kpi):
            command.add_argument(
                "--catalogue", required=True, help="folder with the product table"
            )
        if job is failed_payment_alerts:
            command.add_argument(
                "--close", action="store_true", help="the feed has ended"
            )
    return parser


def _run_report(spark: SparkSession, args: Namespace) -> None:
    inputs = InputFolder(spark, args.input, args.extracts)
    report = run_report(
        inputs,
        args.output,
        with_feed=args.with_feed,
        enforce_gates=not args.no_gates,
        restatable=args.restatable,
    )
    for metric, value in report.notes["gate_figures"].items():
        print(f"{metric}={value}", file=sys.stderr)


def _load_dashboard(spark: SparkSession, args: Namespace) -> None:
    inputs = InputFolder(spark, args.input, args.extracts)
    load_dashboard_model(inputs, args.output, args.with_feed)


def _compare_reports(spark: SparkSession, args: Namespace) -> None:
    changes = compare_reports(spark, args.before, args.input)
    draft = Publication(spark, args.output).draft()
    draft.write("report_changes", changes)
    draft.commit()


def _run_table_job(job: Callable, spark: SparkSession, args: Namespace) -> None:
    job(InputFolder(spark, args.input, args.extracts), args.output)


def _run_file_job(
    job: Callable, reader: Callable, spark: SparkSession, args: Namespace
) -> None:
    job(reader(spark, args.input), args.output)


def _run_stream_job(
    job: Callable, stream_reader: Callable, spark: SparkSession, args: Namespace
) -> None:
    if "catalogue" in args:
        job = partial(
            job, catalogue=read_validated_catalogue(InputFolder(spark, args.catalogue))
        )
    if job is workbook_intake:
        job = partial(job, folder=args.input)
    writer = job(stream_reader(spark, args.input), output_dir=args.output)
    trigger = {"processingTime": args.every} if args.every else {"availableNow": True}
    writer.trigger(**trigger).start().awaitTermination()
    if getattr(args, "close", False):
        close_alerts(spark, args.output)
