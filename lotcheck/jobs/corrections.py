"""Review jobs: apply reviewer corrections or approvals, then revalidate."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from lotcheck.jobs.snapshot import BY_ID
from lotcheck.jobs.validation import ReportContext, QueueMode, Routine, ValidationRun
from lotcheck.operators.edits import edit_sheet, edit_targets, rejected_edits
from lotcheck.operators.findings import find
from lotcheck.operators.review import compare_findings
from lotcheck.plans.biochar import DEFAULT_SETTINGS, Settings, build_biochar_rules
from lotcheck.schema import Sheet, Tables
from lotcheck.session import map_concurrently
from lotcheck.sheets import SHEETS
from lotcheck.sources.store import Builders, Store
from lotcheck.sources.tables import build_per_sheet, raw_table_name, read_sheets

REJECTED_EDITS = "REJECTED_EDITS"
FINDING_CHANGES = "finding_changes"

RELEASE = Routine("release", BY_ID, QueueMode.NONE, release_approved=True)


def merge_edits(sheets: Tables, edits: DataFrame, target: Store) -> Tables:
    """Apply the edits and write the four sheets to ``target``, which may be the source store.

    ``REJECTED_EDITS`` is overwritten with the edits that have no valid target, each with a reason.
    """
    targets_by_sheet = map_concurrently(
        target.spark, SHEETS, lambda s: edit_targets(sheets[s.name], s, edits)
    )

    def merge_sheet(sheet: Sheet) -> DataFrame:
        edited_df = edit_sheet(
            sheets[sheet.name], sheet, edits, targets_by_sheet[sheet]
        )
        return target.replace(raw_table_name(sheet), edited_df)

    matched_rows = {
        sheet.name: targets.rows for sheet, targets in targets_by_sheet.items()
    }
    target.replace(REJECTED_EDITS, rejected_edits(matched_rows, SHEETS, edits))
    return build_per_sheet(target.spark, merge_sheet)


def correct_in_place(
    spark: SparkSession, input_folder: str, edits: DataFrame
) -> Tables:
    """Apply the edits to the input sheets in place so that all later runs see them.

    The operation is idempotent. Previous versions of the sheets are archived under ``_history``.
    """
    source = Store(spark, input_folder)
    return merge_edits(read_sheets(source), edits, source)


def run_corrections(
    spark: SparkSession,
    input_folder: str,
    edits: DataFrame,
    output_folder: str,
    run_time: datetime,
    settings: Settings = DEFAULT_SETTINGS,
) -> ValidationRun:
    """Write edited copies of the sheets to ``corrected`` in the output folder and validate them.

    The ``finding_changes`` report lists resolved, remaining and new findings. All rows are
    revalidated, because deleting one bag can orphan a scan or unbalance a batch.
    """
    source = Store(spark, input_folder)
    store = Store(spark, output_folder)

    def finding_change_builders(outcome: ReportContext) -> Builders:
        original_findings = find(
            read_sheets(source),
            build_biochar_rules(run_time.date(), settings),
            run_time,
        )
        return {
            FINDING_CHANGES: lambda: compare_findings(
                original_findings, outcome.snapshot.findings
            )
        }

    job_config = Routine("correct", BY_ID, QueueMode.UNSEEN, (finding_change_builders,))
    run = ValidationRun(store, run_time, job_config, settings)
    run.execute(
        lambda: merge_edits(read_sheets(source), edits, store.subfolder("corrected"))
    )
    return run


def run_release(
    spark: SparkSession,
    input_folder: str,
    decisions: DataFrame,
    output_folder: str,
    run_time: datetime,
    settings: Settings = DEFAULT_SETTINGS,
) -> ValidationRun:
    """Merge review decisions into the queue and rerun cleaning, releasing approved records.

    Approval does not modify values or cascade to other sheets. No queue entries are inserted or
    deleted.
    """
    run = ValidationRun(Store(spark, output_folder), run_time, RELEASE, settings)

    def load_sheets() -> Tables:
        sheets = read_sheets(Store(spark, input_folder))
        run.queue.merge_decisions(decisions)
        return sheets

    run.execute(load_sheets)
    return run
