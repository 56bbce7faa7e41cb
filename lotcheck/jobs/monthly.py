"""Publish cleaned tables partitioned by month, so late-arriving rows restate only their months.

Every run validates all rows, then compares each month with the stored table by row id and, if the
ids match, by checksum. Only changed partitions are overwritten. Files in other partitions are left
untouched, so downstream results built on a closed month remain valid.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from lotcheck.functions.sql import literal
from lotcheck.jobs.snapshot import BY_ID, WriteStats
from lotcheck.jobs.validation import QueueMode, Routine, ValidationRun
from lotcheck.operators.frames import union_by_name
from lotcheck.operators.typed import to_cleaned_schema
from lotcheck.plans.biochar import DEFAULT_SETTINGS, Settings
from lotcheck.reports.restatements import IS_CHANGED, compare_months
from lotcheck.schema import LANDED_AT, RECORD_MONTH, Sheet, Tables
from lotcheck.sheets import SHEET_NAMES
from lotcheck.sources.store import Store
from lotcheck.sources.tables import cleaned_table, read_sheets

MONTHLY = Routine("monthly", BY_ID, QueueMode.UNSEEN)
RESTATEMENTS = "restatements"


@dataclass(frozen=True)
class MonthlyRun(ValidationRun):
    def restatements(self) -> DataFrame:
        """Return each sheet and month's status, with row count and weight before and after."""
        return union_by_name(
            map(self.reports.subfolder(RESTATEMENTS).read, SHEET_NAMES)
        )

    def write(self, store: Store, sheet: Sheet, valid_df: DataFrame) -> WriteStats:
        table = cleaned_table(store, sheet)
        report_store = self.reports.subfolder(RESTATEMENTS)
        existing_df = table.read_or_empty()
        new_df = table.labelled(to_cleaned_schema(valid_df, sheet))
        comparison_df = compare_months(existing_df, new_df, sheet)
        change_flags = comparison_df.selectExpr(RECORD_MONTH, IS_CHANGED).collect()
        changed_months = [month for month, is_changed in change_flags if is_changed]
        # On retry, some partitions may already be overwritten. Keep the first attempt's report,
        # which covers the whole run, so that the log counts each row once.
        if not report_store.exists(sheet.name):
            report_store.replace(sheet.name, comparison_df)
        if len(changed_months) == len(change_flags):
            table.replace(new_df)
        else:
            table.replace_partitions(new_df, changed_months)
        month_counts = (
            report_store.read(sheet.name).selectExpr("rows_after", IS_CHANGED).collect()
        )
        rows_written = sum(count for count, is_changed in month_counts if is_changed)
        return WriteStats(sum(count for count, _ in month_counts), rows_written)


def run_monthly(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    run_time: datetime,
    settings: Settings = DEFAULT_SETTINGS,
    landed_by: date | None = None,
) -> MonthlyRun:
    """Validate the input, up to the ``landed_by`` date if given, and overwrite changed months."""

    def load_sheets() -> Tables:
        cutoff_filter = (
            f"date({LANDED_AT}) <= {literal(landed_by)}" if landed_by else "true"
        )
        sheets = read_sheets(Store(spark, input_folder))
        return {name: df.filter(cutoff_filter) for name, df in sheets.items()}

    run = MonthlyRun(Store(spark, output_folder), run_time, MONTHLY, settings)
    run.execute(load_sheets)
    return run
