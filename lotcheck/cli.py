"""Run a lotcheck job. Folders are paths or URIs that every executor can reach."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from lotcheck import paths
from lotcheck.jobs.all_sources import run_all_sources
from lotcheck.jobs.analysis import ANALYSIS
from lotcheck.jobs.backfill import run_backfill
from lotcheck.jobs.claims import write_claim_tables
from lotcheck.jobs.corrections import correct_in_place, run_corrections, run_release
from lotcheck.jobs.dashboard import HEADLINE, refresh_dashboard
from lotcheck.jobs.incremental import consolidate_history, run_change_feed
from lotcheck.jobs.monthly import run_monthly
from lotcheck.jobs.validation import (
    AUDIT_ONLY,
    DAILY,
    REVIEW_APPEND,
    Routine,
    ValidationRun,
    run_validation,
)
from lotcheck.jobs.workbooks import run_workbooks
from lotcheck.operators.edits import EDIT_SCHEMA
from lotcheck.operators.review import DECISION_SCHEMA, QUEUE_SCHEMA
from lotcheck.plans.biochar import DEFAULT_SETTINGS, Settings, build_biochar_rules
from lotcheck.reports.production import BatchFilter
from lotcheck.schema import Sheet
from lotcheck.session import build_session
from lotcheck.sheets import BAGS, BATCHES, SCANS, SHEETS
from lotcheck.sources.buckets import BucketedSheets
from lotcheck.sources.csv_exports import ingest_exports, read_export_folder
from lotcheck.sources.foreign import REJECTED_RECORDS, import_csv, import_parquet
from lotcheck.sources.history import Delivery
from lotcheck.sources.queue import ReviewQueue
from lotcheck.sources.store import MissingTableError, Store
from lotcheck.sources.tables import (
    export_csv,
    build_per_sheet,
    raw_table_name,
    read_cleaned,
    read_sheet,
    read_sheets,
)
from lotcheck.sources.workbooks import read_workbook_folder
from lotcheck.streaming.findings import report_new_findings
from lotcheck.streaming.landing import BATCH_BYTES, read_landing_stream, run_incremental
from lotcheck.streaming.links import reconcile_links
from lotcheck.streaming.reconciliation import reconcile_batches
from lotcheck.streaming.scans import check_scans

logger = logging.getLogger(__name__)

JOB_CONFIGS = {
    routine.job: routine for routine in (DAILY, AUDIT_ONLY, REVIEW_APPEND, ANALYSIS)
}


def validate(spark: SparkSession, args: Namespace) -> None:
    """Check and clean the four sheets, queue the findings, report and log."""
    routine = _job_config_from_args(args)
    _show_run_log(
        run_validation(
            spark,
            args.input,
            args.output,
            args.run_time,
            routine,
            _settings_from_args(args),
        )
    )


def workbooks(spark: SparkSession, args: Namespace) -> None:
    """Check and clean a folder of xlsx workbooks."""
    choices = _settings_from_args(args), args.send_back
    _show_run_log(
        run_workbooks(spark, args.input, args.output, args.run_time, *choices)
    )


def all_sources(spark: SparkSession, args: Namespace) -> None:
    """Validate the four sheets together with a folder of workbooks and one of CSV exports."""
    files = read_workbook_folder(spark, args.workbooks), read_export_folder(
        spark, args.exports
    )
    _show_run_log(
        run_all_sources(
            spark,
            args.input,
            *files,
            args.output,
            args.run_time,
            _settings_from_args(args),
        )
    )


def correct(spark: SparkSession, args: Namespace) -> None:
    """Apply reviewers' edits to copies of the sheets and validate those."""
    edits = spark.read.schema(EDIT_SCHEMA).parquet(args.edits)
    _show_run_log(
        run_corrections(
            spark,
            args.input,
            edits,
            args.output,
            args.run_time,
            _settings_from_args(args),
        )
    )


def apply_edits(spark: SparkSession, args: Namespace) -> None:
    """Write reviewers' edits into the input's sheets, so that all later runs see them."""
    correct_in_place(
        spark, args.input, spark.read.schema(EDIT_SCHEMA).parquet(args.edits)
    )


def release(spark: SparkSession, args: Namespace) -> None:
    """Merge reviewers' verdicts, and let the approved rows into the cleaned tables."""
    decisions = spark.read.schema(DECISION_SCHEMA).parquet(args.decisions)
    _show_run_log(
        run_release(
            spark,
            args.input,
            decisions,
            args.output,
            args.run_time,
            _settings_from_args(args),
        )
    )


def claims(spark: SparkSession, args: Namespace) -> None:
    """Write the ledger and the monthly statement of claimable CO2e from a run's output."""
    statement = write_claim_tables(spark, args.output)
    statement.selectExpr("sum(bags) AS bags", "sum(net_co2e) AS net_co2e").show()


def incremental(spark: SparkSession, args: Namespace) -> None:
    """Take newly landed files, and judge the records that they touch."""
    routine = _job_config_from_args(args)
    settings = _settings_from_args(args)
    _show_run_log(
        run_incremental(
            spark, args.landing, args.output, args.run_time, routine, settings
        )
    )


def change_feed(spark: SparkSession, args: Namespace) -> None:
    """Take a folder of new rows and edits, update the cleaned tables and publish their changes."""
    source = Store(spark, args.delivery)
    if not paths.exists(spark, source.folder):
        raise MissingTableError(f"there is no folder {source.folder}")
    rows = read_sheets(
        source, [sheet for sheet in SHEETS if source.exists(raw_table_name(sheet))]
    )
    delivery = Delivery(rows, source.read_or_empty("source_edits.parquet", EDIT_SCHEMA))
    _show_run_log(
        run_change_feed(
            spark,
            delivery,
            args.output,
            args.run_time,
            settings=_settings_from_args(args),
        )
    )


def consolidate(spark: SparkSession, args: Namespace) -> None:
    """Fold the deliveries of earlier incremental runs into one base, so later runs scan less."""
    consolidate_history(Store(spark, args.output)).show(truncate=False)


def monthly(spark: SparkSession, args: Namespace) -> None:
    """Validate the four sheets, and rewrite only the months of the cleaned tables that change."""
    _show_run_log(
        run_monthly(
            spark, args.input, args.output, args.run_time, _settings_from_args(args)
        )
    )


def bucket_bags(spark: SparkSession, args: Namespace) -> None:
    """Store the two bag sheets in buckets of the bag id, one per shuffle partition."""
    stored = BucketedSheets(Store(spark, args.buckets))
    stored.write(read_sheets(Store(spark, args.input), stored.sheets))


def check_bags(spark: SparkSession, args: Namespace) -> None:
    """Run the four checks on the bag id over bucketed sheets, and write BAG_FINDINGS."""
    rules = build_biochar_rules(args.run_time.date(), _settings_from_args(args))
    findings = BucketedSheets(Store(spark, args.buckets)).find(rules, args.run_time)
    Store(spark, args.output).replace("BAG_FINDINGS", findings)


def backfill(spark: SparkSession, args: Namespace) -> None:
    """Replay past runs over the rows that had landed by then."""
    run_backfill(spark, args.input, args.output, args.dates, _settings_from_args(args))


def dashboard(spark: SparkSession, args: Namespace) -> None:
    """Refresh the dashboard's tables from a run's output."""
    filters = BatchFilter(
        args.feedstock, args.user, args.exclude_user, args.first, args.last
    )
    refresh_dashboard(spark, args.output, filters, _settings_from_args(args))[
        HEADLINE
    ].show(vertical=True)


def load_exports(spark: SparkSession, args: Namespace) -> None:
    """Pool many CSV exports, each with its own header, into the four raw sheets."""
    ingest_exports(read_export_folder(spark, args.input), Store(spark, args.output))


def load_tables(spark: SparkSession, args: Namespace) -> None:
    """Turn four large <sheet>.parquet or <sheet>.csv tables of another system into raw sheets."""
    store = Store(spark, args.output)

    def load(sheet: Sheet) -> DataFrame:
        path = paths.join(args.input, f"{sheet.name}.{args.format}")
        if args.format == "parquet":
            return store.replace(
                raw_table_name(sheet), import_parquet(spark, path, sheet)
            )
        rows, rejected = import_csv(
            spark, path, sheet, line_breaks=not args.no_line_breaks
        )
        if (
            count := store.subfolder(REJECTED_RECORDS)
            .replace(sheet.name, rejected)
            .count()
        ):
            logger.warning(
                "%s: %d record(s) or file(s) are in %s", path, count, REJECTED_RECORDS
            )
        return store.replace(raw_table_name(sheet), rows)

    build_per_sheet(spark, load)


def save_csv(spark: SparkSession, args: Namespace) -> None:
    """Export a run's cleaned tables as CSV."""
    export_csv(Store(spark, args.target), read_cleaned(Store(spark, args.output)))


def queue_import(spark: SparkSession, args: Namespace) -> None:
    """Replace the review queue with the entries of an earlier one."""
    _open_review_queue(spark, args).replace(
        spark.read.schema(QUEUE_SCHEMA).parquet(args.entries)
    )


def queue_decide(spark: SparkSession, args: Namespace) -> None:
    """Merge reviewers' verdicts into the review queue."""
    _open_review_queue(spark, args).merge_decisions(
        spark.read.schema(DECISION_SCHEMA).parquet(args.decisions)
    )


def queue_reset(spark: SparkSession, args: Namespace) -> None:
    """Empty the review queue, so that the next run reports everything again."""
    _open_review_queue(spark, args).reset()


def stream_findings(spark: SparkSession, args: Namespace) -> None:
    """Report each problem in newly landed rows once."""
    folders = (args.landing, args.output)
    size = args.batch_bytes
    report_new_findings(
        spark, *folders, args.run_time, _settings_from_args(args), batch_bytes=size
    )


def stream_batches(spark: SparkSession, args: Namespace) -> None:
    """Add newly landed bags to the totals of the input's batches."""
    bags = read_landing_stream(spark, args.landing, BAGS, args.batch_bytes)
    batches = read_sheet(Store(spark, args.input), BATCHES)
    reconcile_batches(
        bags, batches, Store(spark, args.output), _settings_from_args(args)
    )


def stream_scans(spark: SparkSession, args: Namespace) -> None:
    """Check newly landed scans against the input's produced bags."""
    scans = read_landing_stream(spark, args.landing, SCANS, args.batch_bytes)
    bags = read_sheet(Store(spark, args.input), BAGS)
    check_scans(scans, bags, Store(spark, args.output), _settings_from_args(args))


def stream_links(spark: SparkSession, args: Namespace) -> None:
    """Keep batch totals and scan checks current, also when parents land after their children."""
    reconcile_links(
        spark, args.landing, args.output, _settings_from_args(args), args.batch_bytes
    )


def main(arguments: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("lotcheck").setLevel(logging.INFO)
    args.command(SparkSession.getActiveSession() or build_session(), args)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="lotcheck", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(
        command: Callable, folders: str, *options: Callable[[ArgumentParser], None]
    ) -> None:
        name = command.__name__.replace("_", "-")
        own = commands.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        own.set_defaults(command=command)
        for folder in folders.split():
            own.add_argument(folder)
        for add_options in options:
            add_options(own)

    add(validate, "input output", _run_time_option, _routine_option, _setting_options)
    add(
        workbooks, "input output", _run_time_option, _send_back_option, _setting_options
    )
    add(
        all_sources,
        "input workbooks exports output",
        _run_time_option,
        _setting_options,
    )
    add(correct, "input edits output", _run_time_option, _setting_options)
    add(apply_edits, "input edits")
    add(release, "input decisions output", _run_time_option, _setting_options)
    add(claims, "output")
    add(
        incremental,
        "landing output",
        _run_time_option,
        _routine_option,
        _setting_options,
    )
    add(change_feed, "delivery output", _run_time_option, _setting_options)
    add(consolidate, "output")
    add(monthly, "input output", _run_time_option, _setting_options)
    add(bucket_bags, "input buckets")
    add(check_bags, "buckets output", _run_time_option, _setting_options)
    add(backfill, "input output", _date_arguments, _setting_options)
    add(dashboard, "output", _filter_options, _setting_options)
    add(load_exports, "input output")
    add(load_tables, "input output", _format_options)
    add(save_csv, "output target")
    add(queue_import, "entries output")
    add(queue_decide, "decisions output")
    add(queue_reset, "output")
    add(
        stream_findings,
        "landing output",
        _run_time_option,
        _batch_option,
        _setting_options,
    )
    add(stream_batches, "landing input output", _batch_option, _setting_options)
    add(stream_scans, "landing input output", _batch_option, _setting_options)
    add(stream_links, "landing output", _batch_option, _setting_options)
    return parser


def _run_time_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--run-time",
        type=datetime.fromisoformat,
        required=True,
        help="identifies the run and sets its date; give the same one to retry it",
    )


def _routine_option(parser: ArgumentParser) -> None:
    parser.add_argument("--routine", choices=JOB_CONFIGS, default="daily")
    parser.add_argument(
        "--release-approved",
        action="store_true",
        help="keep rows whose findings were approved",
    )


def _send_back_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--send-back",
        action="store_true",
        help="also write each upload's result as a workbook",
    )


def _batch_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--batch-bytes",
        type=int,
        default=BATCH_BYTES,
        help="landed files to take in one step",
    )


def _format_options(parser: ArgumentParser) -> None:
    parser.add_argument("--format", choices=("parquet", "csv"), default="parquet")
    parser.add_argument(
        "--no-line-breaks",
        action="store_true",
        help="no CSV cell has one, so files can be split",
    )


def _date_arguments(parser: ArgumentParser) -> None:
    parser.add_argument("dates", type=date.fromisoformat, nargs="+")


def _setting_options(parser: ArgumentParser) -> None:
    usual = DEFAULT_SETTINGS
    parser.add_argument("--max-gap-days", type=int, default=usual.max_gap_days)
    parser.add_argument(
        "--weight-tolerance", type=Decimal, default=usual.weight_tolerance
    )
    parser.add_argument(
        "--batch-tolerance-kg", type=Decimal, default=usual.batch_tolerance_kg
    )
    parser.add_argument(
        "--application-types", nargs="+", default=usual.application_types
    )


def _filter_options(parser: ArgumentParser) -> None:
    for name in ("--feedstock", "--user", "--exclude-user"):
        parser.add_argument(name, action="append", default=[], help="may be repeated")
    for name in ("--first", "--last"):
        parser.add_argument(name, type=date.fromisoformat, help="batch date, inclusive")


def _job_config_from_args(args: Namespace) -> Routine:
    return replace(JOB_CONFIGS[args.routine], release_approved=args.release_approved)


def _settings_from_args(args: Namespace) -> Settings:
    allowed = tuple(args.application_types)
    return Settings(
        args.max_gap_days, args.weight_tolerance, args.batch_tolerance_kg, allowed
    )


def _open_review_queue(spark: SparkSession, args: Namespace) -> ReviewQueue:
    return ReviewQueue(Store(spark, args.output))


def _show_run_log(run: ValidationRun) -> None:
    shown = ("sheet_processed", "records_in", "records_clean", "action_taken")
    run.log.of_run(run.job, run.run_time).select(*shown).orderBy(shown[0]).show(
        truncate=False
    )
