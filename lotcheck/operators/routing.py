"""Route rows to the cleaned tables or to quarantine based on validation findings.

Only findings that need review quarantine a row, and a total mismatch never does. Removal never
cascades to other sheets.
"""

from __future__ import annotations

from collections.abc import Sequence
from enum import Enum

from pyspark.sql import DataFrame

from lotcheck.functions.cells import or_empty
from lotcheck.functions.sql import Sql, literal
from lotcheck.operators.bloom import SMALL_FILTER_WORDS, matching, apply_bloom_filter
from lotcheck.operators.findings import IS_FLAGGED, TYPE_NUMBER, has_anomaly_type
from lotcheck.operators.frames import aggregate, alias_exprs
from lotcheck.operators.joins import KEY_COUNT_COLUMN, is_broadcastable, lookup_join
from lotcheck.operators.review import QUEUE_KEY
from lotcheck.operators.row_sets import RowIdBitmap
from lotcheck.operators.rules import DuplicateKeys, Rule, TotalMismatch
from lotcheck.schema import ROW_ID, Sheet

_IS_BLOCKING = f"{IS_FLAGGED} AND NOT {has_anomaly_type(TotalMismatch)}"
_RECORD_KEY = ["_record_id", "_unnamed_row"]


class QuarantinePolicy(Enum):
    """Which rows are quarantined when a finding needs review."""

    BY_ID = "its row and every row with the same record id, unless that is blank"
    BY_ROW = "only its own row"
    KEEP_FIRST = (
        "only its own row, and being the first copy of a repeated id is no fault"
    )
    KEEP_ALL = "nothing"


def filter_valid_rows(
    df: DataFrame,
    sheet: Sheet,
    findings: DataFrame,
    policy: QuarantinePolicy = QuarantinePolicy.BY_ID,
    id_counts: DataFrame | None = None,
) -> DataFrame:
    """Return the raw rows not quarantined. ``id_counts`` comes from a ``ValidationResult``."""
    if policy is QuarantinePolicy.KEEP_ALL:
        return df
    blocking_findings = _get_blocking_findings(findings, sheet)
    if policy is QuarantinePolicy.BY_ID:
        return _join_on_record_key(df, sheet, blocking_findings, "left_anti", id_counts)
    if policy is QuarantinePolicy.KEEP_FIRST:
        blocking_findings = _exclude_first_occurrences(blocking_findings)
    return df.join(blocking_findings.select(ROW_ID), ROW_ID, "left_anti")


def filter_valid_rows_without_shuffle(
    df: DataFrame,
    sheet: Sheet,
    findings: DataFrame,
    rules: Sequence[Rule],
    policy: QuarantinePolicy = QuarantinePolicy.BY_ID,
    id_counts: DataFrame | None = None,
) -> DataFrame:
    """Return the same rows as ``filter_valid_rows`` without shuffling full rows.

    ``findings`` must be the materialized findings of ``rules``. If they are too large to broadcast,
    the ids of the quarantined rows are computed first.
    """
    if policy is QuarantinePolicy.KEEP_ALL or is_broadcastable(findings):
        return filter_valid_rows(df, sheet, findings, policy, id_counts)
    quarantined_df = _get_blocking_findings(findings, sheet)
    if policy is QuarantinePolicy.KEEP_FIRST:
        quarantined_df = _exclude_first_occurrences(quarantined_df)
    elif policy is QuarantinePolicy.BY_ID and not _flags_duplicate_ids(rules, sheet):
        quarantined_df = _join_on_record_key(
            df, sheet, quarantined_df, "left_semi", id_counts, sift=True
        )
    return RowIdBitmap.of(quarantined_df).without(df)


def flag_valid_rows(df: DataFrame, sheet: Sheet, findings: DataFrame) -> DataFrame:
    """Return all raw rows with an ``is_kept`` flag, true for rows the ``BY_ID`` policy keeps."""
    joined_df = _join_on_record_key(
        df, sheet, _get_blocking_findings(findings, sheet), "left"
    )
    return joined_df.selectExpr("*", "_is_held IS NULL AS is_kept").drop("_is_held")


def get_quarantined_rows(df: DataFrame, sheet: Sheet, findings: DataFrame) -> DataFrame:
    """Return the sheet, row id and record id of each row the ``BY_ID`` policy quarantines."""
    quarantined_df = _join_on_record_key(
        df, sheet, _get_blocking_findings(findings, sheet), "left_semi"
    )
    record_id = or_empty(sheet[sheet.record_id].cell)
    return quarantined_df.selectExpr(
        *alias_exprs(sheet=literal(sheet.name), row_id=ROW_ID, record_id=record_id)
    )


def with_quarantine_reasons(
    quarantined_df: DataFrame, findings: DataFrame
) -> DataFrame:
    """Add ``own_types``, the anomaly types found on each quarantined row itself.

    A row with none is quarantined only because it shares a record id; ``BY_ROW`` would keep it.
    """
    # A row has at most ten anomaly types, so collect_set stays small.
    reasons_df = aggregate(
        findings.filter(_IS_BLOCKING).selectExpr(
            "row_sheet AS sheet", ROW_ID, "anomaly_type"
        ),
        ["sheet", ROW_ID],
        types=f"sort_array(collect_set({TYPE_NUMBER}))",
    )
    return quarantined_df.join(reasons_df, ["sheet", ROW_ID], "left").selectExpr(
        *quarantined_df.columns,
        *alias_exprs(
            own_types="coalesce(types, CAST(array() AS array<int>))",
            removed_by_row="types IS NOT NULL",
        ),
    )


def get_approved_records(findings: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Return the records whose blocking findings were all approved, with their ``approved_types``.

    Verdicts are keyed by record id, so rows without one cannot be approved.
    """
    queue_keys = (
        findings.filter(f"{_IS_BLOCKING} AND record_id <> ''")
        .select(*QUEUE_KEY)
        .distinct()
    )
    records_df = aggregate(
        queue_keys.join(verdicts, list(QUEUE_KEY), "left"),
        ["sheet", "record_id"],
        approved_types=f"sort_array(collect_set({TYPE_NUMBER}))",
        is_approved="bool_and(verdict <=> 'approved')",
    )
    return records_df.filter("is_approved").drop("is_approved")


def exclude_approved_findings(findings: DataFrame, approved_df: DataFrame) -> DataFrame:
    """Drop the findings on the records returned by ``get_approved_records``."""
    return lookup_join(findings, approved_df, ["sheet", "record_id"], "left_anti")


def filter_rows_by_records(
    df: DataFrame, sheet: Sheet, records_df: DataFrame
) -> DataFrame:
    """Return raw rows matching the materialized records on ``record_id``, or ``row_id`` if blank."""
    keyed_df = df.selectExpr(
        "*", *_record_key_exprs(or_empty(sheet[sheet.record_id].cell))
    )
    return matching(
        keyed_df, records_df.selectExpr(*_record_key_exprs("record_id")), _RECORD_KEY
    ).drop(*_RECORD_KEY)


def _get_blocking_findings(findings: DataFrame, sheet: Sheet) -> DataFrame:
    return findings.filter(f"row_sheet = {literal(sheet.name)} AND {_IS_BLOCKING}")


def _flags_duplicate_ids(rules: Sequence[Rule], sheet: Sheet) -> bool:
    """Return whether a rule flags duplicate record ids on the sheet.

    If so, every row of a quarantined record has its own finding.
    """
    unique_keys = (
        rule.key
        for rule in rules
        if isinstance(rule, DuplicateKeys) and rule.sheet == sheet
    )
    return (sheet.record_id,) in unique_keys


def _exclude_first_occurrences(blocking_findings: DataFrame) -> DataFrame:
    duplicates = blocking_findings.filter(has_anomaly_type(DuplicateKeys))
    first_occurrences = aggregate(
        duplicates, ["rule", "original_value"], row_id=f"min({ROW_ID})"
    )
    return blocking_findings.join(
        first_occurrences.select("rule", ROW_ID), ["rule", ROW_ID], "left_anti"
    )


def _record_key_exprs(record_id: Sql) -> list[Sql]:
    """Build the join key. Each row without an id is its own record, which also avoids join skew."""
    return alias_exprs(
        _record_id=record_id, _unnamed_row=f"IF({record_id} = '', {ROW_ID}, 0)"
    )


def _join_on_record_key(
    df: DataFrame,
    sheet: Sheet,
    blocking_findings: DataFrame,
    how: str,
    id_counts: DataFrame | None = None,
    sift: bool = False,
) -> DataFrame:
    record_id = or_empty(sheet[sheet.record_id].cell)
    quarantined_keys = (
        blocking_findings.selectExpr(*_record_key_exprs("record_id"))
        .distinct()
        .selectExpr("*", "true AS _is_held")
    )
    keyed_df = df.selectExpr("*", *_record_key_exprs(record_id))
    if sift:
        keyed_df = apply_bloom_filter(
            keyed_df,
            blocking_findings.selectExpr(*_record_key_exprs("record_id")),
            _RECORD_KEY,
            SMALL_FILTER_WORDS,
        )
    if id_counts is not None:
        id_counts = id_counts.selectExpr(
            *alias_exprs(_record_id=record_id, _unnamed_row="0"), KEY_COUNT_COLUMN
        )
    return lookup_join(keyed_df, quarantined_keys, _RECORD_KEY, how, id_counts).drop(
        *_RECORD_KEY
    )
