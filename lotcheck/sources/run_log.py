"""The audit log table, with one row per sheet and run. A run is keyed by job and run time."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from lotcheck.functions.sql import literal
from lotcheck.operators.lookups import deduplicate_by_key
from lotcheck.schema import to_ddl
from lotcheck.sources.store import Store

LOG = "AUTOMATION_LOG"
SUCCESS = "SUCCESS"
ERROR = "ERROR"

# Maps each error count column to the anomaly type it counts.
ERROR_COLUMNS = {
    "errors_comma_decimal": 1,
    "errors_negative": 2,
    "errors_missing_critical": 3,
    "errors_duplicate_bag": 4,
    "errors_orphan_bag": 7,
    "errors_weight_discrepancy": 8,
    "errors_future_date": 5,
    "errors_invalid_category": 6,
}
LOG_TYPES = {
    "job": "string",
    "run_timestamp": "timestamp_ntz",
    "sheet_processed": "string",
    "status": "string",
    "error_message": "string",
    "duration_seconds": "bigint",
    "records_in": "bigint",
    "records_clean": "bigint",
    "records_written": "bigint",
    "anomalies_detected": "bigint",
    "auto_fixed": "bigint",
    "records_flagged": "bigint",
    **dict.fromkeys(ERROR_COLUMNS, "bigint"),
    "anomaly_types_found": "string",
    "action_taken": "string",
    "notes": "string",
}
LOG_SCHEMA = to_ddl(LOG_TYPES)


@dataclass(frozen=True)
class RunLog:
    """Audit log with one schema for all jobs. ``detail`` and ``summary`` are views over it."""

    store: Store

    def read(self) -> DataFrame:
        """Return the log deduplicated by run and sheet, preferring successes over failures."""
        key_cols = ["job", "run_timestamp", "sheet_processed"]
        return deduplicate_by_key(
            self.history(), key_cols, f"status = {literal(SUCCESS)}", last=True
        )

    def history(self) -> DataFrame:
        """Return all log rows, including failed attempts of runs that later succeeded."""
        return self.store.read_or_empty(LOG, LOG_SCHEMA)

    def append(self, df: DataFrame) -> None:
        """Append a small DataFrame as a single file, so that the write is atomic."""
        self.store.append(LOG, df.coalesce(1))

    def of_run(self, job: str, run_time: datetime, status: str = SUCCESS) -> DataFrame:
        """Return the log rows of one run that have the given status."""
        run_filter = f"job = {literal(job)} AND run_timestamp = {literal(run_time)}"
        return self.history().filter(f"{run_filter} AND status = {literal(status)}")

    def has(self, job: str, run_time: datetime, status: str = SUCCESS) -> bool:
        return (
            self.store.exists(LOG) and not self.of_run(job, run_time, status).isEmpty()
        )

    def detail(self) -> DataFrame:
        """Return input and output row counts, and finding counts per anomaly type."""
        return self.read().select(
            "sheet_processed",
            "run_timestamp",
            "records_in",
            "records_clean",
            "records_flagged",
            *ERROR_COLUMNS,
            "action_taken",
            "notes",
            "status",
            "job",
        )

    def summary(self) -> DataFrame:
        """Return finding counts by action, with each run's duration and status."""
        return self.read().selectExpr(
            "sheet_processed",
            "run_timestamp",
            "records_in AS total_rows_input",
            "coalesce(records_written, records_clean) AS rows_written",
            "anomalies_detected",
            "auto_fixed",
            "records_flagged AS flagged_for_review",
            "anomaly_types_found",
            "duration_seconds",
            "status",
            "error_message",
            "job",
        )
