"""Review queue transformations: detect new findings, apply verdicts and summarize the backlog.

The *queue key* is (sheet, anomaly type, record id), matched exactly with null treated as ``''``.
Keys are not unique, and rows without a record id can form a hot key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from lotcheck.functions.cells import or_empty, parse_date, parse_enum
from lotcheck.functions.labels import format_timestamp
from lotcheck.functions.sql import any_of, literal
from lotcheck.operators.bloom import apply_bloom_filter
from lotcheck.operators.findings import IS_FLAGGED
from lotcheck.operators.frames import aggregate, alias_exprs, union_by_name
from lotcheck.operators.joins import is_broadcastable, lookup_join
from lotcheck.operators.lookups import deduplicate_by_key
from lotcheck.schema import ROW_ID, to_ddl

QUEUE_KEY = ("sheet", "anomaly_type", "record_id")
REVIEWER_COLUMNS = ("reviewed_by", "resolution", "resolved_at")
VERDICTS = ("approved", "rejected", "corrected")
PARSED_VERDICT = parse_enum("resolution", VERDICTS)

# ``queue_row`` is the position of an entry imported from an earlier queue. Entries added by a run
# have its ``job`` instead, plus ``rule`` and ``row_id`` so a reviewer can trace the source row.
QUEUE_TYPES = {
    "queue_row": "bigint",
    "sheet": "string",
    "anomaly_type": "string",
    "description": "string",
    "field": "string",
    "original_value": "string",
    "suggested_fix": "string",
    "action": "string",
    "record_id": "string",
    "detected_at": "string",
    **dict.fromkeys(REVIEWER_COLUMNS, "string"),
    "rule": "string",
    ROW_ID: "bigint",
    "job": "string",
}
QUEUE_SCHEMA = to_ddl(QUEUE_TYPES)
DECISION_SCHEMA = (
    "decision_id bigint, sheet string, anomaly_type string, record_id string,"
    " reviewed_by string, resolution string, decided_at timestamp_ntz"
)

_JOIN_KEY = [f"_{column}" for column in QUEUE_KEY]
_JOIN_KEY_EXPRS = [f"{or_empty(column)} AS _{column}" for column in QUEUE_KEY]
_HAS_VERDICT = "verdict IS NOT NULL"
_DECISION_EXPRS = dict(
    zip(REVIEWER_COLUMNS, ("reviewer", "verdict", format_timestamp("decided_at")))
)


def to_queue_entries(findings_df: DataFrame, job: str) -> DataFrame:
    """Convert findings to the queue schema, with empty reviewer columns."""
    column_exprs = {name: name for name in QUEUE_TYPES} | {"job": literal(job)}
    column_exprs.update(dict.fromkeys(REVIEWER_COLUMNS, "''"))
    column_exprs.update(
        queue_row="CAST(NULL AS bigint)", detected_at=format_timestamp("detected_at")
    )
    return findings_df.selectExpr(*alias_exprs(**column_exprs))


def filter_new_findings(findings_df: DataFrame, queue_df: DataFrame) -> DataFrame:
    """Return findings whose key matches no queue entry, open or resolved. Duplicates are kept."""
    new_findings_df = lookup_join(
        _with_join_key(findings_df),
        _get_queued_keys(queue_df, findings_df),
        _JOIN_KEY,
        "left_anti",
    )
    return new_findings_df.drop(*_JOIN_KEY)


def flag_new_findings(findings_df: DataFrame, queue_df: DataFrame) -> DataFrame:
    """Add ``is_new``, which is true for the findings that ``filter_new_findings`` would keep."""
    queued_keys_df = _get_queued_keys(queue_df, findings_df).selectExpr(
        "*", "true AS _queued"
    )
    joined_df = lookup_join(
        _with_join_key(findings_df), queued_keys_df, _JOIN_KEY, "left"
    )
    return joined_df.selectExpr(*findings_df.columns, "_queued IS NULL AS is_new")


def apply_decisions(queue_df: DataFrame, decisions_df: DataFrame) -> DataFrame:
    """Update the queue's reviewer columns with the latest valid decision for each key.

    Ties go to the highest ``decision_id``, and entries without a valid decision are unchanged.
    Duplicate or out-of-order decisions do not affect the result.
    """
    update_exprs = {
        name: f"IF({_HAS_VERDICT}, {expr}, {name})"
        for name, expr in _DECISION_EXPRS.items()
    }
    column_exprs = {name: name for name in QUEUE_TYPES} | update_exprs
    return _join_latest_decisions(queue_df, decisions_df, "left").selectExpr(
        *alias_exprs(**column_exprs)
    )


def find_outdated_entries(queue_df: DataFrame, decisions_df: DataFrame) -> DataFrame:
    """Return the queue entries that ``apply_decisions`` would change."""
    is_outdated = any_of(
        f"NOT {name} <=> {expr}" for name, expr in _DECISION_EXPRS.items()
    )
    return (
        _join_latest_decisions(queue_df, decisions_df, "inner")
        .filter(is_outdated)
        .select(*queue_df.columns)
    )


def flag_decided_entries(queue_df: DataFrame, decisions_df: DataFrame) -> DataFrame:
    """Add ``decided``, which is true for the entries whose key has a valid decision."""
    joined_df = _join_latest_decisions(queue_df, decisions_df, "left")
    return joined_df.selectExpr(*queue_df.columns, f"{_HAS_VERDICT} AS decided")


def get_latest_verdicts(queue_df: DataFrame) -> DataFrame:
    """Return the ``verdict`` of each key's last decided entry. Entries added by runs sort last."""
    sort_key = "struct(queue_row IS NULL AS is_added, queue_row, detected_at, verdict)"
    verdicts_df = queue_df.selectExpr(
        *_JOIN_KEY_EXPRS, "queue_row", "detected_at", f"{PARSED_VERDICT} AS verdict"
    )
    latest_df = aggregate(
        verdicts_df.dropna(subset="verdict"),
        _JOIN_KEY,
        verdict=f"max_by(verdict, {sort_key})",
    )
    return latest_df.toDF(*QUEUE_KEY, "verdict")


def find_invalid_decisions(queue_df: DataFrame, decisions_df: DataFrame) -> DataFrame:
    """Return the decisions that cannot be applied, with a ``reason`` column."""
    reason_expr = (
        f"CASE WHEN {PARSED_VERDICT} IS NULL THEN 'invalid_resolution'"
        " WHEN is_new THEN 'key_not_in_queue' END AS reason"
    )
    validated_df = flag_new_findings(decisions_df, queue_df).selectExpr(
        *decisions_df.columns, reason_expr
    )
    return validated_df.filter("reason IS NOT NULL")


def summarize_backlog(queue_df: DataFrame, findings_df: DataFrame) -> DataFrame:
    """Count flagged entries by verdict, plus open and stale entries, per sheet and anomaly type.

    An open entry is stale if its key matches none of the current findings.
    """
    entries_df = flag_new_findings(queue_df.filter(IS_FLAGGED), findings_df).selectExpr(
        *alias_exprs(
            sheet=or_empty("sheet"),
            anomaly_type=or_empty("anomaly_type"),
            verdict=PARSED_VERDICT,
            is_gone="is_new",
            detected_on=parse_date("detected_at"),
        )
    )
    return aggregate(
        entries_df,
        ["sheet", "anomaly_type"],
        entries="count(*)",
        **{verdict: f"count_if(verdict = '{verdict}')" for verdict in VERDICTS},
        open_entries="count_if(verdict IS NULL)",
        stale_entries="count_if(verdict IS NULL AND is_gone)",
        oldest_open="min(IF(verdict IS NULL, detected_on, NULL))",
    )


def compare_findings(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Count each queue key's findings in two runs and label it cleared, remaining or new."""
    combined_df = union_by_name(
        [
            before_df.selectExpr(*QUEUE_KEY, "1 AS earlier"),
            after_df.selectExpr(*QUEUE_KEY, "1 AS later"),
        ]
    )
    return aggregate(
        combined_df,
        QUEUE_KEY,
        findings_before="count(earlier)",
        findings_after="count(later)",
        outcome="CASE WHEN count(later) = 0 THEN 'cleared'"
        " WHEN count(earlier) = 0 THEN 'new' ELSE 'remains' END",
    )


def _with_join_key(df: DataFrame) -> DataFrame:
    return df.selectExpr("*", *_JOIN_KEY_EXPRS)


def _get_queued_keys(queue_df: DataFrame, findings_df: DataFrame) -> DataFrame:
    """Return the distinct queue keys that may match a finding.

    The queue only grows, so most keys in a large queue were resolved long ago. A Bloom filter on
    the findings' keys prunes those during the scan, before the shuffle.
    """
    keys_df = queue_df.selectExpr(*_JOIN_KEY_EXPRS)
    if not is_broadcastable(queue_df):
        keys_df = apply_bloom_filter(
            keys_df, findings_df.selectExpr(*_JOIN_KEY_EXPRS), _JOIN_KEY
        )
    return keys_df.distinct()


def _join_latest_decisions(
    queue_df: DataFrame, decisions_df: DataFrame, how: str
) -> DataFrame:
    valid_df = decisions_df.selectExpr(
        *_JOIN_KEY_EXPRS,
        "decision_id",
        "decided_at",
        *alias_exprs(reviewer="reviewed_by", verdict=PARSED_VERDICT),
    ).filter(_HAS_VERDICT)
    latest_df = deduplicate_by_key(
        valid_df, _JOIN_KEY, "struct(decided_at, decision_id)", last=True
    )
    return lookup_join(_with_join_key(queue_df), latest_df, _JOIN_KEY, how)
