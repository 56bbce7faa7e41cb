"""Combine validation and routing to filter raw sheets down to their valid rows."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import datetime
from itertools import count

from pyspark.sql import DataFrame

from lotcheck.functions.sql import any_of, literal
from lotcheck.operators.findings import find, find_violating_keys
from lotcheck.operators.frames import union_by_name
from lotcheck.operators.joins import lookup_join, estimate_key_counts
from lotcheck.operators.routing import get_quarantined_rows, filter_valid_rows
from lotcheck.operators.rules import DuplicateKeys, KeyRule, Rule, TotalMismatch
from lotcheck.schema import ROW_ID, Sheet, Tables
from lotcheck.scratch import materialize


@dataclass(frozen=True)
class ConvergedSheets:
    """The raw rows left after iterative cleaning, and the round in which each other was removed."""

    survivors: Tables
    removed: DataFrame


def get_blocking_rules_for_sheets(
    rules: Sequence[Rule], sheets: Collection[Sheet]
) -> list[Rule]:
    """Return the rules that can quarantine rows of these sheets. Cleaning needs no other rules."""
    return [rule for rule in _filter_blocking_rules(rules) if rule.sheet in sheets]


def clean_by_id(tables: Tables, sheet: Sheet, rules: Sequence[Rule]) -> DataFrame:
    """Return the raw rows ``QuarantinePolicy.BY_ID`` keeps, for callers that need no findings.

    A rule keyed on the record id rejects every row with that id, so its metrics are never joined
    back to the rows to build findings.
    """
    df = tables[sheet.name]
    record_id = sheet[sheet.record_id]
    blocking_rules = get_blocking_rules_for_sheets(rules, [sheet])
    key_rules = [rule for rule in blocking_rules if isinstance(rule, KeyRule)]
    if any(rule.key != (record_id.name,) for rule in key_rules):
        return filter_valid_rows(df, sheet, find(tables, blocking_rules, datetime.min))
    row_checks = [
        check
        for rule in blocking_rules
        if rule not in key_rules
        for check in rule.checks()
    ]
    is_invalid = any_of(check.needs_review for check in row_checks)

    quarantined_dfs = [find_violating_keys(tables, key_rules)] if key_rules else []
    if any(isinstance(rule, DuplicateKeys) for rule in key_rules):
        # Rows with duplicate ids are removed anyway, so invalid rows can be filtered individually.
        drop_condition = is_invalid
    else:
        drop_condition = f"NOT {record_id.is_filled} AND {is_invalid}"
        quarantined_dfs.append(df.filter(f"{record_id.is_filled} AND {is_invalid}"))
    quarantined_ids = union_by_name(
        part_df.selectExpr(record_id.cell) for part_df in quarantined_dfs
    ).distinct()
    candidates_df = df.filter(f"({drop_condition}) IS NOT TRUE")
    quarantined_ids = materialize(quarantined_ids) if key_rules else quarantined_ids
    join_keys = [record_id.name]
    return lookup_join(
        candidates_df,
        quarantined_ids,
        join_keys,
        "left_anti",
        estimate_key_counts(df, join_keys),
    )


def clean_until_stable(
    tables: Tables, rules: Sequence[Rule], run_time: datetime
) -> ConvergedSheets:
    """Clean the tables by record id repeatedly until no more rows are removed.

    A row that passed can fail later only if a row it references was removed, so each subsequent
    round runs only the rules that reference a sheet that lost rows.
    """
    remaining_tables, removed_dfs = dict(tables), []
    pending_rules = _filter_blocking_rules(rules)
    for round_number in count(1):
        findings = materialize(find(remaining_tables, pending_rules, run_time))
        checked_sheets = dict.fromkeys(rule.sheet for rule in pending_rules)
        removed_df = materialize(
            union_by_name(
                get_quarantined_rows(remaining_tables[sheet.name], sheet, findings)
                for sheet in checked_sheets
            )
        )
        removed_dfs.append(
            removed_df.selectExpr("*", f"{round_number} AS removed_in_round")
        )
        changed_sheets = {
            row.sheet for row in removed_df.select("sheet").distinct().collect()
        }
        for sheet_name in changed_sheets:
            removed_ids = removed_df.filter(f"sheet = {literal(sheet_name)}").select(
                ROW_ID
            )
            remaining_tables[sheet_name] = remaining_tables[sheet_name].join(
                removed_ids, ROW_ID, "left_anti"
            )
        pending_rules = [
            rule
            for rule in _filter_blocking_rules(rules)
            if _get_referenced_sheets(rule) & changed_sheets
        ]
        if not pending_rules:
            return ConvergedSheets(remaining_tables, union_by_name(removed_dfs))


def _filter_blocking_rules(rules: Sequence[Rule]) -> list[Rule]:
    return [rule for rule in rules if not isinstance(rule, TotalMismatch)]


def _get_referenced_sheets(rule: Rule) -> set[str]:
    """Return the names of the sheets in which the rule looks up keys, which may include its own."""
    if not isinstance(rule, KeyRule):
        return set()
    return {
        metric.key.sheet.name
        for metric in rule.facts().values()
        if metric.key != rule.own_key
    }
