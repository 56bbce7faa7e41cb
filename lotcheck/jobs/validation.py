"""Validation job: validate and clean the sheets, queue findings, write reports, alert and log.

Job variants differ only in their ``Routine``. A run is identified by its job name and run time.
Every step is idempotent and the log is written last, so an interrupted run can be restarted and a
successful run is not repeated. A restart resumes from the persisted findings and cleaned tables if
its ``RunReceipt`` shows that they are complete and up to date.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from datetime import datetime
from enum import Enum
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from lotcheck.jobs.receipt import RunReceipt
from lotcheck.jobs.snapshot import (
    BY_ID,
    StagedFindings,
    Snapshot,
    WriteStats,
    stage_findings,
    replace_cleaned,
)
from lotcheck.operators.findings import split_findings
from lotcheck.operators.review import to_queue_entries, get_latest_verdicts
from lotcheck.operators.routing import QuarantinePolicy
from lotcheck.plans.biochar import DEFAULT_SETTINGS, Settings
from lotcheck.reports import audit, log_rows
from lotcheck.schema import Sheet, Tables
from lotcheck.session import run_concurrently
from lotcheck.sheets import BAGS, SHEETS
from lotcheck.sources.queue import ReviewQueue
from lotcheck.sources.run_log import ERROR, RunLog
from lotcheck.sources.store import Builders, Store
from lotcheck.sources.tables import read_sheets

logger = logging.getLogger(__name__)

ALERT_PREVIEW_ROWS = 5
ERROR_NOTICE = "error_notice"


class QueueMode(Enum):
    """How a run writes to the review queue."""

    UNSEEN = "append the findings whose key is not queued yet"
    ALL_FLAGGED = "append every finding that needs review, without consulting the queue"
    REPLACE = "replace the queue with all findings"
    NONE = "add nothing"


@dataclass(frozen=True)
class ReportContext:
    """Inputs to a run's report builders."""

    snapshot: Snapshot
    settings: Settings
    run_time: datetime
    newly_queued: int
    seconds: int


@dataclass(frozen=True)
class Routine:
    """Configuration of a validation job: quarantine policies, queue mode and reports.

    If ``release_approved`` is set, records whose findings are approved in the queue are kept.
    """

    job: str
    policies: Mapping[Sheet, QuarantinePolicy]
    queueing: QueueMode
    reports: tuple[Callable[[ReportContext], Builders], ...] = ()
    release_approved: bool = False


def run_report(outcome: ReportContext) -> Builders:
    """Return builders for run totals, findings by type, cleaning yield and the review preview."""
    snapshot = outcome.snapshot
    return {
        "run_totals": lambda: audit.run_totals(
            snapshot.findings, outcome.newly_queued, outcome.run_time, outcome.seconds
        ),
        "findings_by_type": lambda: audit.findings_by_type(snapshot.findings),
        "cleaning_yield": lambda: snapshot.cleaning_yield,
        "review_preview": lambda: audit.review_preview(snapshot.findings),
    }


def alert_table_builders(findings: DataFrame, newly_queued: int) -> Builders:
    """Return builders for the reviewer alert tables, or an empty dict if nothing was queued."""
    if not newly_queued:
        return {}
    return {
        "alert_digest": lambda: audit.alert_digest(findings, newly_queued),
        "alert_preview": lambda: audit.review_preview(findings, ALERT_PREVIEW_ROWS),
    }


def alert(outcome: ReportContext) -> Builders:
    return alert_table_builders(outcome.snapshot.findings, outcome.newly_queued)


_KEEP_ALL = dict.fromkeys(SHEETS, QuarantinePolicy.KEEP_ALL)
_KEEP_FIRST_BAG = {**BY_ID, BAGS: QuarantinePolicy.KEEP_FIRST}

DAILY = Routine("daily", BY_ID, QueueMode.UNSEEN, (run_report, alert))
AUDIT_ONLY = Routine("audit-only", _KEEP_ALL, QueueMode.UNSEEN, (alert,))
REVIEW_APPEND = Routine(
    "review-append", _KEEP_FIRST_BAG, QueueMode.ALL_FLAGGED, (alert,)
)


@dataclass(frozen=True)
class ValidationRun:
    """A single run of a validation job, writing to one output folder."""

    store: Store
    run_time: datetime
    routine: Routine = DAILY
    settings: Settings = DEFAULT_SETTINGS
    started: float = field(default_factory=time.monotonic, init=False)

    def __str__(self) -> str:
        return f"the {self.job} run of {self.run_time}"

    @property
    def job(self) -> str:
        return self.routine.job

    @property
    def queue(self) -> ReviewQueue:
        return ReviewQueue(self.store)

    @property
    def log(self) -> RunLog:
        return RunLog(self.store)

    @property
    def reports(self) -> Store:
        """Per-run report folder, so it never holds stale alerts or notices from another run."""
        return self.store.subfolder(
            "reports", f"{self.run_time:%Y-%m-%dT%H-%M-%S}", self.job
        )

    @property
    def seconds(self) -> int:
        return int(time.monotonic() - self.started)

    def execute(self, load_sheets: Callable[[], Tables]) -> None:
        """Run all steps on the result of ``load_sheets``. Failures are logged and re-raised."""
        if self.log.has(self.job, self.run_time):
            logger.info("%s has already finished", self)
            return
        try:
            staged = self.validate(load_sheets)
            enqueue = partial(self.enqueue, staged.findings)
            snapshot, newly_queued = run_concurrently(
                self.store.spark, staged.publish, enqueue
            )
            self.report(snapshot, newly_queued)
            self.record_success(snapshot)
        except Exception as error:
            self.record_failure(error)
            raise

    def validate(self, load_sheets: Callable[[], Tables]) -> StagedFindings:
        sheets, verdicts = load_sheets(), self.verdicts()
        run_params = self.run_time, self.settings, self.routine.policies
        if verdicts is not None:
            # Verdicts can change between attempts, so always recompute instead of resuming.
            return stage_findings(self.store, sheets, *run_params, verdicts, self.write)
        receipt = RunReceipt.of(self.reports, self.store, sheets, run_params)
        if saved_snapshot := receipt.redeem():
            logger.info("%s goes on from its stored findings and cleaned tables", self)
            return StagedFindings(saved_snapshot.findings, lambda: saved_snapshot)
        staged = stage_findings(self.store, sheets, *run_params, verdicts, self.write)
        return StagedFindings(staged.findings, lambda: receipt.issue(staged.publish()))

    def clean(self, sheets: Tables) -> Snapshot:
        """Refresh the findings and cleaned tables without updating the queue, reports or log."""
        return self.validate(lambda: sheets).publish()

    def write(self, store: Store, sheet: Sheet, valid_df: DataFrame) -> WriteStats:
        return replace_cleaned(store, sheet, valid_df)

    def verdicts(self) -> DataFrame | None:
        """Return the latest reviewer verdicts, or None unless ``release_approved`` is set."""
        return (
            get_latest_verdicts(self.queue.read())
            if self.routine.release_approved
            else None
        )

    def enqueue(self, findings: DataFrame) -> int:
        """Update the review queue and return the number of entries added by this run."""
        if self.routine.queueing is QueueMode.NONE:
            return 0
        if self.routine.queueing is QueueMode.REPLACE:
            return self.queue.replace(to_queue_entries(findings, self.job))
        if self.routine.queueing is QueueMode.ALL_FLAGGED:
            _, flagged = split_findings(findings)
            return self.queue.append(
                flagged, self.job, [self.run_time], skip_queued=False
            )
        return self.queue.append(findings, self.job, [self.run_time])

    def report(self, snapshot: Snapshot, newly_queued: int) -> None:
        logger.info("%s queued %d finding(s)", self, newly_queued)
        outcome = ReportContext(
            snapshot, self.settings, self.run_time, newly_queued, self.seconds
        )
        builders = {}
        for get_builders in self.routine.reports:
            builders.update(get_builders(outcome))
        self.reports.replace_all(builders)

    def record_success(self, snapshot: Snapshot) -> None:
        """Remove any error notice left by a failed attempt and log the run as successful."""
        self.reports.withdraw(ERROR_NOTICE)
        log_inputs = snapshot.sizes, snapshot.findings
        self.log.append(
            log_rows.build_success_rows(
                *log_inputs, self.job, self.run_time, self.seconds
            )
        )

    def record_failure(self, error: Exception) -> None:
        """Log the run's first error and overwrite the error notice with the latest one.

        Exceptions raised while recording are suppressed so they do not mask the original error.
        """
        spark = self.store.spark
        message = f"{type(error).__name__}: {error}"
        try:
            failure_df = log_rows.build_failure_rows(
                spark, self.job, self.run_time, self.seconds, message
            )
            if not self.log.has(self.job, self.run_time, ERROR):
                self.log.append(failure_df)
            notice = failure_df.select(
                "run_timestamp", "status", "error_message"
            ).limit(1)
            self.reports.replace(ERROR_NOTICE, notice)
        except Exception:
            logger.exception("could not record the failure of %s", self)


def run_validation(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    run_time: datetime,
    job_config: Routine = DAILY,
    settings: Settings = DEFAULT_SETTINGS,
) -> ValidationRun:
    """Validate the four ``<sheet>.parquet`` input tables and write results to the output folder."""
    run = ValidationRun(Store(spark, output_folder), run_time, job_config, settings)
    run.execute(lambda: read_sheets(Store(spark, input_folder)))
    return run
