"""Apply row-level rules to streams, reporting each failing record only once."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from datetime import datetime

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from lotcheck.operators.findings import find
from lotcheck.operators.review import QUEUE_KEY
from lotcheck.operators.rules import KeyRule, Rule
from lotcheck.plans.biochar import DEFAULT_SETTINGS, Settings, build_biochar_rules
from lotcheck.schema import Tables
from lotcheck.sheets import SHEETS
from lotcheck.sources.store import Store
from lotcheck.streaming.landing import (
    BATCH_BYTES,
    append_exactly_once,
    read_landing_stream,
)

FIRST_FINDINGS = "FIRST_FINDINGS"


def stream_deduplicated_findings(
    streams: Tables,
    rules: Sequence[Rule],
    run_time: datetime,
    state_ttl: str | None = None,
) -> DataFrame:
    """Apply the row-level rules and return a stream of findings, deduplicated by queue key.

    By default, keys stay in state indefinitely. Setting ``state_ttl``, such as ``"90 days"``, bounds
    the state, and a key may be reported again once it expires. The TTL is based on processing time,
    so late rows are never dropped.
    """
    findings = find(
        streams, [rule for rule in rules if not isinstance(rule, KeyRule)], run_time
    )
    findings = _deduplicate_within_batches(findings)
    if not state_ttl:
        return findings.dropDuplicates([*QUEUE_KEY])
    timestamped = findings.selectExpr("*", "current_timestamp() AS _seen_at")
    watermarked = timestamped.withWatermark("_seen_at", state_ttl)
    return watermarked.dropDuplicatesWithinWatermark([*QUEUE_KEY]).drop("_seen_at")


def report_new_findings(
    spark: SparkSession,
    landing_folder: str,
    output_folder: str,
    run_time: datetime,
    settings: Settings = DEFAULT_SETTINGS,
    state_ttl: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Validate newly landed rows, append new findings to ``FIRST_FINDINGS``, and return the table."""
    streams = {
        s.name: read_landing_stream(spark, landing_folder, s, batch_bytes)
        for s in SHEETS
    }
    rules = build_biochar_rules(run_time.date(), settings)
    new_findings = stream_deduplicated_findings(streams, rules, run_time, state_ttl)
    return append_exactly_once(
        new_findings, Store(spark, output_folder), FIRST_FINDINGS
    )


def _deduplicate_within_batches(findings: DataFrame) -> DataFrame:
    """Keep the first finding per key within each Arrow batch.

    Streaming deduplication has no map-side combine before its shuffle, so this adds a stateless one.
    """
    key_columns = list(QUEUE_KEY)

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = (
                pa.table(batch)
                .select(key_columns)
                .append_column("place", [np.arange(len(batch))])
            )
            first_indices = indexed_keys.group_by(
                key_columns, use_threads=False
            ).aggregate([("place", "min")])
            yield batch.take(first_indices["place_min"].to_numpy())

    return findings.mapInArrow(deduplicate, findings.schema)
