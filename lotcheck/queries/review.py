"""Queries that maintain the review queue and apply reviewer decisions and corrections."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from lotcheck.functions.cells import or_empty
from lotcheck.jobs.corrections import (
    FINDING_CHANGES,
    merge_edits,
    run_corrections,
    run_release,
)
from lotcheck.jobs.snapshot import RELEASED_RECORDS
from lotcheck.jobs.validation import DAILY
from lotcheck.operators.frames import aggregate, union_by_name
from lotcheck.operators.review import (
    DECISION_SCHEMA,
    QUEUE_KEY,
    REVIEWER_COLUMNS,
    apply_decisions,
    summarize_backlog,
)
from lotcheck.queries import clock, inputs
from lotcheck.reports import timing
from lotcheck.reports.outcomes import release_status
from lotcheck.schema import LANDED_AT
from lotcheck.scratch import materialize
from lotcheck.sheets import BAGS
from lotcheck.sources.queue import ReviewQueue
from lotcheck.sources.tables import read_cleaned

logger = logging.getLogger(__name__)

_QUEUE_ENTRY_COLUMNS = (
    "queue_row",
    *QUEUE_KEY,
    "field",
    "original_value",
    "action",
    "detected_at",
)


def queue_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append new findings to the review queue and return the updated queue."""
    queue = ReviewQueue(inputs.create_output_store_with_queue(spark, data_dir))
    _append_findings(queue, data_dir)
    return queue.read().select(
        *_QUEUE_ENTRY_COLUMNS, *REVIEWER_COLUMNS, "description", "suggested_fix"
    )


def queue_reset_refill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count queue entries per sheet and anomaly type initially, after a reset and after a run."""
    queue = ReviewQueue(inputs.create_output_store_with_queue(spark, data_dir))

    def read_queue_keys(stage_column: str) -> DataFrame:
        key_exprs = (f"{or_empty(column)} AS {column}" for column in QUEUE_KEY)
        return queue.read().selectExpr(*key_exprs, f"true AS {stage_column}")

    before_reset = materialize(read_queue_keys("at_first"))
    queue.reset()
    after_reset = materialize(read_queue_keys("after_reset"))
    _append_findings(queue, data_dir)
    return aggregate(
        union_by_name([before_reset, after_reset, read_queue_keys("after_run")]),
        ["sheet", "anomaly_type"],
        rows_before="count(at_first)",
        rows_after_reset="count(after_reset)",
        rows_after_run="count(after_run)",
        keys_after_run="count(DISTINCT IF(after_run, record_id, NULL))",
    )


def queue_merge_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge reviewer decisions into the review queue and return the updated queue."""
    decisions = _read_decisions(spark, data_dir)
    merged = ReviewQueue(
        inputs.create_output_store_with_queue(spark, data_dir)
    ).merge_decisions(decisions)
    return merged.select(*_QUEUE_ENTRY_COLUMNS, *REVIEWER_COLUMNS, "decided")


def review_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count queue entries that are decided, open, or stale (open but no longer detected)."""
    return summarize_backlog(
        inputs.read_existing_queue(spark, data_dir), inputs.findings(spark, data_dir)
    )


def review_turnaround(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time to decision per sheet and reviewer, including new decisions."""
    queue = apply_decisions(
        inputs.read_existing_queue(spark, data_dir), _read_decisions(spark, data_dir)
    )
    return timing.review_turnaround(queue)


def merge_source_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all four sheets with reviewer corrections merged in and return the produced bags."""
    sheets = inputs.load_sheets(spark, data_dir)
    store = inputs.create_output_store(spark)
    return merge_edits(sheets, inputs.edits(spark, data_dir), store)[BAGS.name].drop(
        LANDED_AT
    )


def correct_and_rerun(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revalidate the corrected sheets and report which findings are cleared, remaining or new."""
    output_dir = inputs.create_output_store_with_queue(spark, data_dir).folder
    edits = inputs.edits(spark, data_dir)
    run = run_corrections(spark, data_dir, edits, output_dir, clock.run_time(spark))
    return run.reports.read(FINDING_CHANGES)


def release_approved_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Release approved rows from quarantine and return the release status of every cleaned row."""
    store = inputs.create_output_store_with_queue(spark, data_dir)
    decisions = _read_decisions(spark, data_dir)
    run_release(spark, data_dir, decisions, store.folder, clock.run_time(spark))
    return release_status(read_cleaned(store), store.read(RELEASED_RECORDS))


def _append_findings(queue: ReviewQueue, data_dir: str) -> None:
    spark = queue.store.spark
    findings = materialize(inputs.findings(spark, data_dir))
    added_count = queue.append(findings, DAILY.job, [clock.run_time(spark)])
    logger.info("added %d finding(s) to the queue", added_count)


def _read_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.table(spark, data_dir, "review_decisions", DECISION_SCHEMA)
