"""Queries that summarize validation findings."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession

from lotcheck.jobs.validation import alert_table_builders
from lotcheck.operators.review import filter_new_findings
from lotcheck.queries import clock, inputs
from lotcheck.reports import audit
from lotcheck.scratch import materialize
from lotcheck.sheets import BATCHES


def findings_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count findings per anomaly type and flag the frequent types."""
    return audit.findings_by_type(inputs.findings(spark, data_dir))


def findings_by_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count findings per sheet."""
    return audit.findings_by_sheet(inputs.findings(spark, data_dir))


def run_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a run's summary metrics against the existing review queue without modifying it."""
    start_time = time.monotonic()
    findings, new_count = _get_findings_and_new_count(spark, data_dir)
    elapsed_seconds = int(time.monotonic() - start_time)
    return audit.run_totals(findings, new_count, clock.run_time(spark), elapsed_seconds)


def alert_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reviewer alert counts, writing the alert and its preview if any findings are new."""
    findings, new_count = _get_findings_and_new_count(spark, data_dir)
    alert_tables = inputs.create_output_store(spark).replace_all(
        alert_table_builders(findings, new_count)
    )
    return (
        alert_tables["alert_digest"]
        if alert_tables
        else audit.alert_digest(findings, new_count)
    )


def review_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten findings that need review and the number remaining."""
    return audit.review_preview(materialize(inputs.findings(spark, data_dir)))


def top_flagged_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten record ids with the most findings."""
    return audit.top_records(inputs.findings(spark, data_dir))


def batch_anomaly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count findings per production batch, including those on its produced and applied bags."""
    findings = inputs.findings(spark, data_dir, carry=audit.BATCH_CONTEXT_COLUMNS)
    return audit.batch_anomaly_counts(
        inputs.read_raw_sheet(spark, data_dir, BATCHES), findings
    )


def anomaly_risk_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a trend line of finding count against bag count across batches."""
    return audit.anomaly_risk_trend(batch_anomaly_counts(spark, data_dir))


def operator_error_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid rows per operator and month."""
    findings = inputs.findings(spark, data_dir, carry=audit.OPERATOR_CONTEXT_COLUMNS)
    return audit.operator_error_trend(inputs.load_sheets(spark, data_dir), findings)


def _get_findings_and_new_count(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, int]:
    """Return the materialized findings and the count of those not yet in the review queue."""
    findings = materialize(inputs.findings(spark, data_dir))
    return (
        findings,
        filter_new_findings(
            findings, inputs.read_existing_queue(spark, data_dir)
        ).count(),
    )
