"""Queries that run validation rules together, or individually with their supporting values."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from lotcheck.functions.cells import TOTAL_TYPE, or_empty, parse_date, parse_number
from lotcheck.functions.measures import relative_deviation, abs_difference, elapsed_days
from lotcheck.functions.sql import literal
from lotcheck.operators.findings import (
    FIGURES_COLUMN,
    find,
    split_findings,
    find_violations,
)
from lotcheck.operators.frames import aggregate, alias_exprs
from lotcheck.operators.ranking import with_occurrence_number
from lotcheck.operators.rules import Rule, TotalMismatch
from lotcheck.plans.biochar import (
    APPLICATION_TYPES,
    EVENT_TOTALS_RULE,
    Settings,
    build_biochar_rules,
)
from lotcheck.plans.orders import LINE_ITEMS, ORDER_RULES, ORDERS
from lotcheck.queries import clock, inputs
from lotcheck.reports.traceability import reused_scans
from lotcheck.schema import ROW_ID
from lotcheck.sheets import SCANS
from lotcheck.sources.buckets import BucketedSheets

_OCTOBER_RUN_TIME = datetime(2025, 10, 31, 7)
_OCTOBER_SETTINGS = Settings(
    max_gap_days=14,
    weight_tolerance=Decimal("0.10"),
    batch_tolerance_kg=Decimal("1"),
    application_types=(*APPLICATION_TYPES, "Application-Compost Blend"),
)


def all_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the findings for all ten anomaly types across the four sheets."""
    return inputs.findings(spark, data_dir).drop("row_sheet")


def findings_for_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return findings that could not be fixed automatically and need manual review."""
    _, flagged = split_findings(all_findings(spark, data_dir))
    return flagged


def finding_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return findings from numeric comparisons, with the values quoted in their descriptions."""
    rule_names = ("weight_discrepancies", "batch_total_mismatches", "reused_bags")
    rules = [rule for rule in inputs.get_all_rules(spark) if rule.name in rule_names]
    findings = inputs.findings(spark, data_dir, rules, carry=[FIGURES_COLUMN])
    return findings.select(
        "anomaly_type", ROW_ID, "sheet", "record_id", FIGURES_COLUMN, "description"
    )


def configured_findings(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = _OCTOBER_RUN_TIME,
    settings: Settings = _OCTOBER_SETTINGS,
) -> DataFrame:
    """Return all findings for the given run time, thresholds and allowed application types."""
    rules = build_biochar_rules(run_time.date(), settings)
    return find(inputs.load_sheets(spark, data_dir), rules, run_time).drop("row_sheet")


def bucketed_bag_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write both bag sheets bucketed by bag id, then run the four checks keyed on that id."""
    bucketed_sheets = BucketedSheets(inputs.create_output_store(spark))
    bucketed_sheets.write(inputs.load_sheets(spark, data_dir, bucketed_sheets.sheets))
    return bucketed_sheets.find(
        inputs.get_all_rules(spark), clock.run_time(spark)
    ).drop("row_sheet")


def order_line_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate orders and line items, and count findings per sheet, anomaly type and order."""
    tables = inputs.load_sheets(spark, data_dir, (ORDERS, LINE_ITEMS))
    findings = find(tables, ORDER_RULES, clock.run_time(spark))
    finding_keys = findings.selectExpr(
        "sheet", "anomaly_type", "bigint(record_id) AS order_key"
    )
    return aggregate(finding_keys, finding_keys.columns, findings="count(*)")


def comma_decimals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bag weights entered with a decimal comma, along with their repaired values."""
    repaired_expr = f"{parse_number('original_value')} AS repaired_weight"
    findings = _get_findings_by_rule_name(spark, data_dir, "comma_decimals")
    return findings.selectExpr(
        ROW_ID, "record_id", "original_value", repaired_expr, "action"
    )


def negative_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return negative weights and carbon values in the two production sheets."""
    parsed_expr = f"{parse_number('original_value')} AS parsed_value"
    findings = _get_findings_by_rule_name(spark, data_dir, "negative_values")
    return findings.selectExpr(
        "sheet", ROW_ID, "field", "record_id", "original_value", parsed_expr
    )


def missing_required(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bags with a missing weight and batches with a missing carbon content."""
    findings = _get_findings_by_rule_name(spark, data_dir, "missing_required")
    return findings.select("sheet", ROW_ID, "field", "record_id")


def duplicate_bags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every occurrence of each duplicate produced bag id, numbered in source order."""
    rule, violations = _get_violations_by_rule_name(spark, data_dir, "duplicate_bags")
    duplicates = violations.selectExpr(
        ROW_ID, "bag_id", "weight", f"{rule.fact('copies')} AS copies"
    )
    return with_occurrence_number(duplicates, ["bag_id"])


def future_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows from any sheet whose entry date is after the run date."""
    entry_date_expr = f"{parse_date('original_value')} AS entry_date"
    findings = _get_findings_by_rule_name(spark, data_dir, "future_entries")
    return findings.selectExpr(
        "sheet", ROW_ID, "record_id", "original_value", entry_date_expr
    )


def future_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return applications and sales dated after the run date, with the number of days ahead."""
    application_date = parse_date("original_value")
    run_date = literal(clock.run_time(spark).date())
    date_exprs = alias_exprs(
        application_date=application_date,
        days_ahead=elapsed_days(application_date, run_date),
    )
    findings = _get_findings_by_rule_name(spark, data_dir, "future_applications")
    return findings.selectExpr(ROW_ID, "record_id", "original_value", *date_exprs)


def application_date_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return applications dated more than 30 days after their entry date."""
    rule, violations = _get_violations_by_rule_name(
        spark, data_dir, "application_date_gaps"
    )
    return violations.selectExpr(
        ROW_ID,
        *alias_exprs(
            record_id=or_empty("activity_id"),
            entry_date=parse_date("entry_time"),
            application_date=parse_date("application_date"),
            gap_days=rule.gap_days,
        ),
    )


def invalid_application_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events whose type does not exactly match one of the four allowed values."""
    findings = _get_findings_by_rule_name(spark, data_dir, "invalid_application_types")
    return findings.select(ROW_ID, "record_id", "original_value")


def orphan_bags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return scans of bags that have no production record."""
    _, violations = _get_violations_by_rule_name(spark, data_dir, "orphan_bags")
    return violations.select(ROW_ID, "bag_id", "application_id", "production_id")


def weight_discrepancies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return scans whose weight deviates from the bag's produced weight by more than 5%."""
    rule, violations = _get_violations_by_rule_name(
        spark, data_dir, "weight_discrepancies"
    )
    applied = SCANS["bag_weight"].value
    produced = rule.fact("expected")
    weight_exprs = alias_exprs(
        applied_weight=applied,
        produced_weight=produced,
        deviation=relative_deviation(applied, produced),
    )
    return violations.selectExpr(ROW_ID, "bag_id", *weight_exprs)


def batch_total_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return batches whose bag weights do not sum to the declared output."""
    return _get_total_mismatches(
        spark, data_dir, *_get_rules_by_name(spark, "batch_total_mismatches")
    )


def event_total_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return applications and sales whose scanned bag weights do not sum to the declared weight."""
    return _get_total_mismatches(spark, data_dir, EVENT_TOTALS_RULE)


def reused_bags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all scans of bags used in more than one application."""
    scans = reused_scans(inputs.read_raw_sheet(spark, data_dir, SCANS))
    return scans.select(ROW_ID, "bag_id", "application_id", "applications")


def _get_total_mismatches(
    spark: SparkSession, data_dir: str, rule: TotalMismatch
) -> DataFrame:
    declared = rule.sheet[rule.column].value
    bags_sum = rule.fact("total")
    return find_violations(
        inputs.load_sheets_for_rules(spark, data_dir, [rule]), rule
    ).selectExpr(
        ROW_ID,
        *alias_exprs(
            record_id=rule.sheet.record_id,
            declared_kg=declared,
            bags=rule.fact("parts"),
            bags_sum=bags_sum,
            difference_kg=f"CAST({abs_difference(bags_sum, declared)} AS {TOTAL_TYPE})",
        ),
    )


def _get_rules_by_name(spark: SparkSession, name: str) -> list[Rule]:
    return [rule for rule in inputs.get_all_rules(spark) if rule.name == name]


def _get_findings_by_rule_name(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame:
    return inputs.findings(spark, data_dir, _get_rules_by_name(spark, name))


def _get_violations_by_rule_name(
    spark: SparkSession, data_dir: str, name: str
) -> tuple[Rule, DataFrame]:
    (rule,) = _get_rules_by_name(spark, name)
    return rule, find_violations(
        inputs.load_sheets_for_rules(spark, data_dir, [rule]), rule
    )
