"""The review queue table, partitioned by detection month."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from lotcheck.functions.cells import parse_date
from lotcheck.functions.labels import month_label
from lotcheck.functions.sql import Sql, is_one_of, literal
from lotcheck.operators import review
from lotcheck.operators.frames import observe_metrics, union_by_name
from lotcheck.operators.review import QUEUE_SCHEMA, QUEUE_TYPES
from lotcheck.schema import ROW_ID
from lotcheck.sources.partitions import PartitionedTable
from lotcheck.sources.store import Store

QUEUE = "VALIDATION_QUEUE"
REJECTED_DECISIONS = "REJECTED_DECISIONS"
DETECTED_MONTH = "detected_month"

_FINDING_COLUMNS = ["detected_at", "rule", "sheet", ROW_ID, "field"]


@dataclass(frozen=True)
class ReviewQueue:
    """Storage for the review queue. Runs only append, and overwrites archive the old version."""

    store: Store

    def read(self) -> DataFrame:
        return self._table.read_or_empty().drop(DETECTED_MONTH)

    def replace(self, entries_df: DataFrame) -> int:
        """Overwrite the queue with entries that match its schema, and return the row count."""
        return self._table.replace(entries_df.select(*QUEUE_TYPES))

    def reset(self) -> None:
        """Empty the queue, so that the next run reports every finding again."""
        self.replace(self.read().limit(0))

    def append(
        self,
        findings_df: DataFrame,
        job: str,
        run_times: Collection[datetime],
        skip_queued: bool = True,
    ) -> int:
        """Append the stored findings of a job's runs and return how many entries those runs added.

        With ``skip_queued``, findings whose key was queued by another run are skipped. Retries are
        idempotent: they append only what earlier attempts did not write, and return the same count.
        """
        queue_df = self._table.read_or_empty()
        is_current_run = _added_by_runs_predicate(job, run_times)
        entries_df = review.to_queue_entries(findings_df, job)
        existing_df = queue_df.filter(is_current_run).select(*_FINDING_COLUMNS)
        if skip_queued:
            entries_df = review.filter_new_findings(
                entries_df, queue_df.filter(f"NOT {is_current_run}")
            )
        missing_df = entries_df.join(
            existing_df, _FINDING_COLUMNS, "left_anti"
        ).selectExpr("*", "true AS is_missing")
        combined_df, observation = observe_metrics(
            union_by_name([missing_df, existing_df]), added="count(*)"
        )
        self._table.append(combined_df.filter("is_missing").select(*QUEUE_TYPES))
        return observation.get["added"]

    def merge_decisions(self, decisions_df: DataFrame) -> DataFrame:
        """Merge reviewer decisions into the queue and return it with a ``decided`` column.

        Only partitions with changed entries are rewritten. Invalid and unmatched decisions
        overwrite the ``REJECTED_DECISIONS`` table.
        """
        queue_df = self._table.read_or_empty()
        self.store.replace(
            REJECTED_DECISIONS, review.find_invalid_decisions(queue_df, decisions_df)
        )
        outdated_months_df = (
            review.find_outdated_entries(queue_df, decisions_df)
            .select(DETECTED_MONTH)
            .distinct()
        )
        months = [month for (month,) in outdated_months_df.collect()]
        merged_df = review.apply_decisions(
            self._table.read_partitions(months), decisions_df
        )
        self._table.replace_partitions(merged_df, months)
        return review.flag_decided_entries(self.read(), decisions_df)

    @property
    def _table(self) -> PartitionedTable:
        month_expr = month_label(parse_date("detected_at"))
        return PartitionedTable(
            self.store, QUEUE, QUEUE_SCHEMA, DETECTED_MONTH, month_expr
        )


def _added_by_runs_predicate(job: str, run_times: Collection[datetime]) -> Sql:
    month_filter = is_one_of(
        DETECTED_MONTH, (f"{run_time:%Y-%m}" for run_time in run_times)
    )
    timestamp_filter = is_one_of(
        "detected_at", (f"{run_time:%Y-%m-%d %H:%M:%S}" for run_time in run_times)
    )
    return f"({month_filter} AND job <=> {literal(job)} AND {timestamp_filter})"
