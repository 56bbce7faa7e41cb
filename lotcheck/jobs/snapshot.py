"""Persisted output of a validation run: its findings and the four cleaned tables."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import datetime
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame

from lotcheck.operators.findings import evaluate_rules
from lotcheck.operators.frames import observe_metrics
from lotcheck.operators.routing import (
    QuarantinePolicy,
    get_approved_records,
    filter_valid_rows_without_shuffle,
    filter_valid_rows,
    exclude_approved_findings,
)
from lotcheck.operators.typed import require_row_id
from lotcheck.plans.biochar import DEFAULT_SETTINGS, Settings, build_biochar_rules
from lotcheck.reports import audit
from lotcheck.schema import Sheet, Tables
from lotcheck.scratch import materialize
from lotcheck.session import map_concurrently, run_concurrently
from lotcheck.sheets import BATCHES, SHEET_NAMES, SHEETS
from lotcheck.sources.store import MissingTableError, Store
from lotcheck.sources.tables import read_cleaned, write_cleaned

FINDINGS = "FINDINGS"
BATCH_FINDINGS = "BATCH_FINDINGS"
RELEASED_RECORDS = "RELEASED_RECORDS"

BY_ID = dict.fromkeys(SHEETS, QuarantinePolicy.BY_ID)


class WriteStats(NamedTuple):
    """Total row count of a cleaned table and the number of rows the run wrote."""

    rows_clean: int
    rows_written: int


@dataclass(frozen=True)
class Snapshot:
    """The raw sheets, the persisted findings and cleaned tables, and per-sheet row counts."""

    store: Store
    sheets: Tables
    findings: DataFrame
    sizes: Mapping[Sheet, audit.RowCounts]

    @cached_property
    def cleaned(self) -> Tables:
        return read_cleaned(self.store)

    @property
    def cleaning_yield(self) -> DataFrame:
        return audit.cleaning_yield_from_counts(self.store.spark, self.sizes)


def replace_cleaned(store: Store, sheet: Sheet, valid_df: DataFrame) -> WriteStats:
    """Overwrite a cleaned table.

    Only batches are partitioned by month, because the dashboard filters them by date.
    """
    rows_written = write_cleaned(store, sheet, valid_df, by_month=sheet == BATCHES)
    return WriteStats(rows_written, rows_written)


@dataclass(frozen=True)
class StagedFindings:
    """Persisted findings and a callback that publishes the tables derived from them."""

    findings: DataFrame
    publish: Callable[[], Snapshot]


def publish(
    store: Store,
    sheets: Tables,
    run_time: datetime,
    settings: Settings = DEFAULT_SETTINGS,
    policies: Mapping[Sheet, QuarantinePolicy] = BY_ID,
    verdicts: DataFrame | None = None,
) -> Snapshot:
    """Check all ten anomaly types and overwrite every table that the dashboard reads."""
    return stage_findings(
        store, sheets, run_time, settings, policies, verdicts, replace_cleaned
    ).publish()


def stage_findings(
    store: Store,
    sheets: Tables,
    run_time: datetime,
    settings: Settings,
    policies: Mapping[Sheet, QuarantinePolicy],
    verdicts: DataFrame | None,
    write_table: Callable[[Store, Sheet, DataFrame], WriteStats],
) -> StagedFindings:
    """Evaluate the rules and persist the findings, a small table that all later steps read.

    Evaluation scans every sheet, so unreadable input fails the run before existing output changes.
    Row counts are collected during validation and writing, so they need no extra Spark job.

    If reviewer ``verdicts`` are given, approved records are kept and listed in ``RELEASED_RECORDS``.
    """
    if missing_sheets := [name for name in SHEET_NAMES if name not in sheets]:
        raise MissingTableError(f"the input lacks {', '.join(missing_sheets)}")
    spark = store.spark
    rules = build_biochar_rules(run_time.date(), settings)
    observed_sheets, observations = {}, {}
    for name in SHEET_NAMES:
        observed_sheets[name], observations[name] = observe_metrics(
            sheets[name], rows=f"count({require_row_id(name)})"
        )
    evaluation = evaluate_rules(
        sheets,
        rules,
        run_time,
        carry=audit.BATCH_CONTEXT_COLUMNS,
        watched=observed_sheets,
    )
    active_findings = findings = store.replace(FINDINGS, evaluation.findings)
    if verdicts is None:
        store.withdraw(RELEASED_RECORDS)
    else:
        released_records = store.replace(
            RELEASED_RECORDS, get_approved_records(findings, verdicts)
        )
        active_findings = materialize(
            exclude_approved_findings(findings, released_records)
        )

    def clean_sheet(sheet: Sheet) -> audit.RowCounts:
        df = sheets[sheet.name]
        filter_args = (policies[sheet], evaluation.id_counts.get(sheet))
        if sheet == BATCHES:
            # Batches are shuffled into month partitions anyway, so an extra scan would gain little.
            valid_df = filter_valid_rows(df, sheet, active_findings, *filter_args)
        else:
            valid_df = filter_valid_rows_without_shuffle(
                df, sheet, active_findings, rules, *filter_args
            )
        write_stats = write_table(store, sheet, valid_df)
        return audit.RowCounts(observations[sheet.name].get["rows"], *write_stats)

    def write_batch_counts() -> None:
        store.replace(
            BATCH_FINDINGS, audit.batch_anomaly_counts(sheets[BATCHES.name], findings)
        )

    def publish_tables() -> Snapshot:
        row_counts, _ = run_concurrently(
            spark,
            lambda: map_concurrently(spark, SHEETS, clean_sheet),
            write_batch_counts,
        )
        return Snapshot(store, sheets, findings, row_counts)

    return StagedFindings(findings, publish_tables)
