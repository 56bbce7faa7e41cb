"""Standalone job that validates many workbooks as one dataset, so bags match across files."""

from __future__ import annotations

from datetime import datetime
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from lotcheck.functions.sql import literal, string_array
from lotcheck.jobs.delivery import deliver
from lotcheck.jobs.snapshot import Snapshot
from lotcheck.jobs.validation import ReportContext, QueueMode, Routine, ValidationRun
from lotcheck.operators.findings import IS_AUTO_FIXED, IS_FLAGGED
from lotcheck.operators.frames import aggregate, union_by_name
from lotcheck.operators.routing import QuarantinePolicy
from lotcheck.operators.typed import cast_columns
from lotcheck.plans.biochar import DEFAULT_SETTINGS, Settings
from lotcheck.reports import applications, production
from lotcheck.scratch import materialize
from lotcheck.sheets import BATCHES, EVENTS, SHEET_NAMES, SHEETS
from lotcheck.sources.lineage import FILE_NUMBER_OF_ROW
from lotcheck.sources.store import Builders, Store
from lotcheck.sources.workbooks import (
    IngestedWorkbooks,
    ingest_workbooks,
    read_workbook_folder,
)

UPLOAD_SUMMARY = "upload_summary"


def run_workbooks(
    spark: SparkSession,
    workbooks: str | DataFrame,
    output_folder: str,
    run_time: datetime,
    settings: Settings = DEFAULT_SETTINGS,
    send_back: bool = False,
) -> ValidationRun:
    """Clean a workbook folder or uploads table with row-level quarantine, overwriting the queue.

    Parsed sheets and rejected workbooks are written to ``raw`` in the output folder.
    If ``send_back`` is set, one workbook per accepted upload is also exported to ``workbooks``.
    """
    store = Store(spark, output_folder)

    @cache
    def ingest() -> IngestedWorkbooks:
        is_folder = isinstance(workbooks, str)
        uploads = read_workbook_folder(spark, workbooks) if is_folder else workbooks
        return ingest_workbooks(uploads, store.subfolder("raw"))

    def report_uploads(outcome: ReportContext) -> Builders:
        summary = build_upload_summary(outcome.snapshot, ingest().accepted)
        if send_back:
            summary = materialize(summary)
            deliver(outcome.snapshot, ingest().accepted, summary, run_time)
        return {UPLOAD_SUMMARY: lambda: summary}

    job_name = "workbook-delivery" if send_back else "workbooks"
    policies = dict.fromkeys(SHEETS, QuarantinePolicy.BY_ROW)
    job_config = Routine(
        job_name, policies, QueueMode.REPLACE, (raw_insights, report_uploads)
    )
    run = ValidationRun(store, run_time, job_config, settings)
    run.execute(lambda: ingest().sheets)
    return run


def raw_insights(outcome: ReportContext) -> Builders:
    """Return builders for feedstock conversion, batch CO2e and application types on raw rows."""
    batches = cast_columns(outcome.snapshot.sheets[BATCHES.name], BATCHES)
    events = cast_columns(outcome.snapshot.sheets[EVENTS.name], EVENTS)
    allowed_types = outcome.settings.application_types
    return {
        "feedstock_conversion": lambda: production.feedstock_metrics(batches),
        "batch_sequestration": lambda: production.sequestration(batches),
        "application_types": lambda: applications.type_summary(events, allowed_types),
    }


def build_upload_summary(snapshot: Snapshot, accepted_uploads: DataFrame) -> DataFrame:
    """Count input rows, clean rows and findings per accepted upload and sheet, including zeros."""
    file_number_expr = f"{FILE_NUMBER_OF_ROW} AS file_number"
    metric_dfs = [
        accepted_uploads.selectExpr(
            "*", f"explode({string_array(SHEET_NAMES)}) AS sheet"
        ),
        snapshot.findings.selectExpr(file_number_expr, "sheet", "action"),
    ]
    for name in SHEET_NAMES:
        group_key_exprs = (file_number_expr, f"{literal(name)} AS sheet")
        metric_dfs.append(
            snapshot.sheets[name].selectExpr(*group_key_exprs, "true AS is_raw")
        )
        metric_dfs.append(
            snapshot.cleaned[name].selectExpr(*group_key_exprs, "true AS is_clean")
        )
    return aggregate(
        union_by_name(metric_dfs),
        ["file_number", "sheet"],
        upload_id="max(upload_id)",
        sheet_processed="sheet",
        total_rows_input="count(is_raw)",
        rows_clean="count(is_clean)",
        anomalies_detected="count(action)",
        auto_fixed=f"count_if({IS_AUTO_FIXED})",
        flagged_for_review=f"count_if({IS_FLAGGED})",
    ).drop("file_number", "sheet")
