"""Rule evaluation and the common schema for the resulting findings."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from typing import TypeVar

from pyspark.sql import DataFrame

from lotcheck.functions.cells import or_empty
from lotcheck.functions.sql import Sql, any_of, as_rows, literal, quote, record
from lotcheck.operators.bloom import SMALL_FILTER_WORDS, apply_bloom_filter
from lotcheck.operators.frames import alias_exprs, union_by_name
from lotcheck.operators.joins import (
    FREQUENT_KEY_THRESHOLD,
    KEY_COUNT_COLUMN,
    is_broadcastable,
    lookup_join,
)
from lotcheck.operators.lookups import (
    KeyMetric,
    JoinKey,
    aggregate_metrics_by_key,
    join_bucketed_metrics,
)
from lotcheck.operators.rules import Check, KeyRule, Rule
from lotcheck.schema import ROW_ID, Sheet, Tables, to_ddl
from lotcheck.scratch import materialize
from lotcheck.session import map_concurrently

K = TypeVar("K")

# The two possible values of a finding's action, in the format used by the review queue.
AUTO_FIXED = "AUTO-FIXED → CLEANED"
FLAGGED = "FLAGGED → VALIDATION_QUEUE"

IS_AUTO_FIXED = f"(action = {literal(AUTO_FIXED)})"
IS_FLAGGED = f"(action = {literal(FLAGGED)})"
TYPE_NUMBER = "CAST(substring_index(anomaly_type, ' ', -1) AS int)"

# A finding is reported under ``sheet``. ``row_sheet`` and ``row_id`` identify the checked row.
FINDING_TYPES = {
    "rule": "string",
    "sheet": "string",
    ROW_ID: "bigint",
    "field": "string",
    "anomaly_type": "string",
    "record_id": "string",
    "original_value": "string",
    "action": "string",
    "detected_at": "timestamp_ntz",
    "description": "string",
    "suggested_fix": "string",
    "row_sheet": "string",
}
FINDING_SCHEMA = to_ddl(FINDING_TYPES)
FIGURES_COLUMN = "figures"


def format_anomaly_type(number: int) -> str:
    return f"TYPE {number}"


def has_anomaly_type(rule_cls: type[Rule]) -> Sql:
    """Return a predicate matching findings with the anomaly type of the given rule class."""
    return f"(anomaly_type = {literal(format_anomaly_type(rule_cls.number))})"


@dataclass(frozen=True)
class ValidationResult:
    """Findings, plus row counts of frequent record ids for sheets with a rule keyed on that id.

    The counts let later joins on the record id skip rescanning the sheet for hot keys.
    """

    findings: DataFrame
    id_counts: Mapping[Sheet, DataFrame]


def find(
    tables: Tables, rules: Sequence[Rule], run_time: datetime, carry: Sequence[str] = ()
) -> DataFrame:
    """Run ``evaluate_rules`` and return only the findings."""
    return evaluate_rules(tables, rules, run_time, carry).findings


def evaluate_rules(
    tables: Tables,
    rules: Sequence[Rule],
    run_time: datetime,
    carry: Sequence[str] = (),
    partial_aggs: Mapping[JoinKey, DataFrame] | None = None,
    watched: Tables | None = None,
) -> ValidationResult:
    """Evaluate all rules and emit one finding per failed check, without deduplication.

    ``carry`` lists columns to pass through from the checked row (null if its sheet lacks them), so
    reports need not join back to the sheets. It may also include ``figures``, the numbers quoted
    in a finding's description. ``partial_aggs`` replace raw rows; see ``aggregate_metrics_by_key``.

    All row-level rules on a sheet share one scan with no shuffle, so they also support streaming.
    They read the ``watched`` tables if given, which lets a caller observe every row exactly once.

    Rules that share a key are evaluated eagerly in two phases. The first is a shared aggregation
    over all rows that selects the few candidate keys. Only rows with those keys are joined to the
    metrics and passed to the second phase, which computes the detail metrics.
    """
    if not rules:
        raise ValueError("there are no rules to run")
    rules_by_key = _group_rules(
        rules, lambda rule: rule.key if isinstance(rule, KeyRule) else ()
    )
    id_counts = {}

    def evaluate_key_group(key: tuple[str, ...]) -> DataFrame:
        rules_by_sheet = _group_rules(rules_by_key[key], lambda rule: rule.sheet)
        if not key:
            sources = watched or tables
            return union_by_name(
                _evaluate_checks(sources[s.name], sheet_rules, carry)
                for s, sheet_rules in rules_by_sheet.items()
            )
        key_metrics_df = materialize(
            _find_candidate_and_frequent_keys(tables, rules_by_key[key], partial_aggs)
        )
        sheet_results = []
        for sheet, sheet_rules in rules_by_sheet.items():
            key_counts_df = key_metrics_df.selectExpr(
                *map(quote, key), f"{_row_count_column(sheet)} AS {KEY_COUNT_COLUMN}"
            )
            if key == (sheet.record_id,):
                id_counts[sheet] = key_counts_df
            candidates_df = key_metrics_df.filter(
                any_of(rule.screen() for rule in sheet_rules)
            )
            df = tables[sheet.name]
            df = (
                df
                if is_broadcastable(candidates_df)
                else apply_bloom_filter(df, candidates_df, key, SMALL_FILTER_WORDS)
            )
            df = _join_key_metrics(df, sheet_rules[0], candidates_df, key_counts_df)
            df = _join_detail_metrics(df, sheet_rules, carry, key_counts_df)
            sheet_results.append(_evaluate_checks(df, sheet_rules, carry))
        return union_by_name(sheet_results)

    spark = tables[rules[0].sheet.name].sparkSession
    results_df = union_by_name(
        map_concurrently(spark, rules_by_key, evaluate_key_group).values()
    )
    return ValidationResult(_select_findings(results_df, run_time, carry), id_counts)


def find_in_bucketed_sheets(
    tables: Tables, rules: Sequence[KeyRule], run_time: datetime
) -> DataFrame:
    """Return the same findings as ``find``, with no shuffle for sheets bucketed on the rule key."""
    result_dfs = (
        _evaluate_checks(
            join_bucketed_metrics(
                tables,
                key,
                _collect_key_metrics(key_rules) | _collect_detail_metrics(key_rules),
            ),
            key_rules,
            (),
        )
        for key, key_rules in _group_rules(rules, lambda rule: rule.own_key).items()
    )
    return _select_findings(union_by_name(result_dfs), run_time, ())


def find_violations(tables: Tables, rule: Rule) -> DataFrame:
    """Return the raw rows that violate a rule, along with the rule's metrics."""
    df = tables[rule.sheet.name]
    if isinstance(rule, KeyRule):
        df = _join_key_metrics(df, rule, find_violating_keys(tables, [rule]))
    return df.filter(any_of(check.failed for check in rule.checks()))


def split_findings(findings_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split findings into those that were auto-fixed and those flagged for review."""
    return findings_df.filter(IS_AUTO_FIXED), findings_df.filter(IS_FLAGGED)


def find_violating_keys(tables: Tables, rules: Sequence[KeyRule]) -> DataFrame:
    """Return the keys that have a failing row, with all metrics. The rules must share a key."""
    key_metrics_df = aggregate_metrics_by_key(
        tables,
        rules[0].key,
        _collect_key_metrics(rules) | _collect_detail_metrics(rules),
    )
    return key_metrics_df.filter(any_of(rule.suspect() for rule in rules))


def _find_candidate_and_frequent_keys(
    tables: Tables,
    rules: Sequence[KeyRule],
    partial_aggs: Mapping[JoinKey, DataFrame] | None,
) -> DataFrame:
    """Return keys that may violate a rule or are frequent, with their row count in each sheet."""
    count_metrics = {f"{rule.sheet.name}__size": rule.own_key.count() for rule in rules}
    key_metrics_df = aggregate_metrics_by_key(
        tables, rules[0].key, _collect_key_metrics(rules) | count_metrics, partial_aggs
    )
    frequency_filters = (
        f"{_row_count_column(rule.sheet)} >= {FREQUENT_KEY_THRESHOLD}" for rule in rules
    )
    return key_metrics_df.filter(
        any_of([*frequency_filters, *(rule.screen() for rule in rules)])
    )


def _row_count_column(sheet: Sheet) -> Sql:
    return quote(f"{sheet.name}__size")


def _collect_key_metrics(rules: Sequence[KeyRule]) -> dict[str, KeyMetric]:
    metrics = {
        rule.fact_column(name): metric
        for rule in rules
        for name, metric in rule.facts().items()
    }
    if len(metrics) < sum(len(rule.facts()) for rule in rules):
        raise ValueError("rules on the same sheet and key need different names")
    return metrics


def _collect_detail_metrics(rules: Sequence[KeyRule]) -> dict[str, KeyMetric]:
    return {
        rule.fact_column(name): metric
        for rule in rules
        for name, metric in rule.details().items()
    }


def _group_rules(
    rules: Sequence[Rule], key_func: Callable[[Rule], K]
) -> dict[K, list[Rule]]:
    groups = defaultdict(list)
    for rule in rules:
        groups[key_func(rule)].append(rule)
    return groups


def _join_key_metrics(
    df: DataFrame,
    rule: KeyRule,
    key_metrics_df: DataFrame,
    key_counts_df: DataFrame | None = None,
) -> DataFrame:
    return lookup_join(
        df.filter(rule.own_key.is_filled),
        key_metrics_df,
        rule.key,
        "inner",
        key_counts_df,
    )


def _join_detail_metrics(
    df: DataFrame,
    rules: Sequence[KeyRule],
    carry: Sequence[str],
    key_counts_df: DataFrame,
) -> DataFrame:
    """Join detail metrics to the candidate rows, which are materialized as they are read twice.

    Distinct counts are partitioned by key and value before the final aggregation, so a hot key
    does not overload a single task.
    """
    sheet = rules[0].sheet
    key = rules[0].key
    detail_rules = [rule for rule in rules if rule.details()]
    if not detail_rules:
        return df
    required_columns = {
        sheet.record_id,
        *carry,
        *(name for rule in rules for name in rule.tested_columns),
    }
    df = materialize(df.drop(*(set(sheet.columns) - required_columns)))
    candidates_df = df.filter(any_of(rule.screen() for rule in detail_rules))
    details_df = aggregate_metrics_by_key(
        {sheet.name: candidates_df}, key, _collect_detail_metrics(detail_rules)
    )
    return lookup_join(df, details_df, key, "left", key_counts_df)


def _select_findings(
    results_df: DataFrame, run_time: datetime, carry: Sequence[str]
) -> DataFrame:
    columns = {
        **{name: name for name in FINDING_TYPES},
        "detected_at": literal(run_time),
    }
    return results_df.filter("rule IS NOT NULL").selectExpr(
        *alias_exprs(**columns), *map(quote, carry)
    )


def _evaluate_checks(
    df: DataFrame, rules: Sequence[Rule], carry: Sequence[str]
) -> DataFrame:
    """Explode each failing row into one row per check, with null finding fields if it passed."""
    sheet = rules[0].sheet
    checks = [(rule, check) for rule in rules for check in rule.checks()]
    return df.filter(any_of(check.failed for _, check in checks)).selectExpr(
        ROW_ID,
        *alias_exprs(
            record_id=or_empty(sheet[sheet.record_id].cell),
            row_sheet=literal(sheet.name),
        ),
        *(quote(column) for column in carry if column in df.columns),
        as_rows(
            _build_finding_expr(rule, check, FIGURES_COLUMN in carry)
            for rule, check in checks
        ),
    )


def _build_finding_expr(rule: Rule, check: Check, include_figures: bool) -> Sql:
    figures_expr = f"CAST(array({', '.join(check.figures)}) AS array<string>)"
    finding_struct = record(
        rule=literal(rule.name),
        sheet=literal(rule.filed_under.name),
        field=literal(check.field),
        anomaly_type=literal(format_anomaly_type(rule.number)),
        original_value=or_empty(check.value),
        action=f"IF({check.repaired}, {literal(AUTO_FIXED)}, {literal(FLAGGED)})",
        description=check.description,
        suggested_fix=check.suggested_fix,
        **({FIGURES_COLUMN: figures_expr} if include_figures else {}),
    )
    return f"CASE WHEN {check.failed} THEN {finding_struct} END"
