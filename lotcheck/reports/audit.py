"""Audit reports on a run's findings by type, sheet, record, batch and operator, plus alerts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, expr, lit

from lotcheck.functions.cells import is_filled, or_empty
from lotcheck.functions.labels import truncate_text
from lotcheck.functions.measures import share_pct
from lotcheck.functions.sql import Sql, as_rows, literal, record, string_array
from lotcheck.operators.findings import (
    IS_AUTO_FIXED,
    IS_FLAGGED,
    TYPE_NUMBER,
    has_anomaly_type,
)
from lotcheck.operators.frames import aggregate, count_rows, alias_exprs, union_by_name
from lotcheck.operators.lookups import deduplicate_by_key
from lotcheck.operators.ranking import POSITION_COLUMN, get_top_rows
from lotcheck.operators.row_sets import RowIdBitmap
from lotcheck.operators.rules import TotalMismatch
from lotcheck.operators.stats import fit_linear_trend
from lotcheck.schema import LANDED_AT, ROW_ID, Sheet, Tables
from lotcheck.session import map_concurrently
from lotcheck.sheets import BATCHES, SHEET_NAMES, SHEETS

HIGHLIGHT_THRESHOLD = 5
DESCRIPTION_WIDTH = 70
RISK_TREND_POINTS = 30

# Columns that ``batch_anomaly_counts`` and ``operator_error_trend`` require on the findings.
BATCH_CONTEXT_COLUMNS = ("production_id",)
OPERATOR_CONTEXT_COLUMNS = ("username", LANDED_AT)

BATCH_COUNTS_SCHEMA = (
    "activity_id string, feedstock_type string, bags bigint, direct_findings bigint,"
    " mismatch_findings bigint, bag_findings bigint, total_findings bigint"
)


class RowCounts(NamedTuple):
    """A sheet's row counts before and after cleaning, and the number of rows one run wrote."""

    rows_in: int
    rows_clean: int
    rows_written: int


def cleaning_yield(sheets: Tables, cleaned: Tables) -> DataFrame:
    """Count each sheet's rows before and after cleaning."""
    tables = {sheet.name: sheets[sheet.name] for sheet in SHEETS}
    tables |= {sheet.cleaned_name: cleaned[sheet.name] for sheet in SHEETS}
    return count_rows(tables).selectExpr(
        as_rows(
            _yield_struct(sheet, sheet.name, sheet.cleaned_name) for sheet in SHEETS
        )
    )


def cleaning_yield_from_counts(
    spark: SparkSession, counts: Mapping[Sheet, RowCounts]
) -> DataFrame:
    """Build the ``cleaning_yield`` report from precomputed row counts."""
    rows = (
        _yield_struct(s, literal(n.rows_in), literal(n.rows_clean))
        for s, n in counts.items()
    )
    return spark.sql(f"SELECT {as_rows(rows)}")


def row_status(
    sheets: Tables, cleaned: Tables, findings: DataFrame, carry: Sequence[str] = ()
) -> DataFrame:
    """Return every raw row with its finding count and whether it is in the cleaned table.

    ``carry`` lists extra raw columns to pass through. Only rows with findings are shuffled.
    """

    def build_sheet_status(sheet: Sheet) -> DataFrame:
        sheet_findings = findings.filter(f"row_sheet = {literal(sheet.name)}")
        finding_ids = RowIdBitmap.of(sheet_findings)
        counts = aggregate(sheet_findings, [ROW_ID], found="count(*)")
        with_counts = finding_ids.among(sheets[sheet.name]).join(
            counts.hint("merge"), ROW_ID
        )
        all_rows = union_by_name([finding_ids.without(sheets[sheet.name]), with_counts])
        with_kept_flag = RowIdBitmap.of(cleaned[sheet.name]).marked(all_rows, "kept")
        return with_kept_flag.selectExpr(
            *alias_exprs(
                sheet=literal(sheet.name),
                row_id=ROW_ID,
                record_id=or_empty(sheet.record_id),
                findings="coalesce(found, 0)",
                kept="kept",
            ),
            *carry,
        )

    return union_by_name(
        map_concurrently(findings.sparkSession, SHEETS, build_sheet_status).values()
    )


def findings_by_type(findings: DataFrame) -> DataFrame:
    """Summarize each anomaly type: finding and record counts, first two sheets, highlight flag."""
    per_record = aggregate(
        findings,
        ["anomaly_type", "record_id"],
        found="count(*)",
        fixed=f"count_if({IS_AUTO_FIXED})",
        **{name: f"bool_or(sheet = {literal(name)})" for name in SHEET_NAMES},
    )
    affected_sheets = ", ".join(
        f"IF(bool_or({name}), {literal(name)}, NULL)" for name in SHEET_NAMES
    )
    return aggregate(
        per_record,
        ["anomaly_type"],
        findings="sum(found)",
        auto_fixed="sum(fixed)",
        flagged="sum(found) - sum(fixed)",
        records="count(*)",
        sheets=f"array_join(slice(array_compact(array({affected_sheets})), 1, 2), ', ')",
        has_auto_fix="sum(fixed) > 0",
        highlight=f"sum(fixed) = 0 AND sum(found) >= {HIGHLIGHT_THRESHOLD}",
    )


def findings_by_sheet(findings: DataFrame) -> DataFrame:
    """Return the count and share of findings per sheet, omitting sheets with none."""
    counts = {name: f"count_if(sheet = {literal(name)})" for name in SHEET_NAMES}
    shares = as_rows(
        record(sheet=literal(name), findings=name, share_pct=share_pct(name, "total"))
        for name in SHEET_NAMES
    )
    return (
        aggregate(findings, total="count(*)", **counts)
        .selectExpr(shares)
        .filter("findings > 0")
    )


def finding_totals(findings: DataFrame) -> DataFrame:
    """Return one row with the total findings, counts by action, and distinct anomaly type count."""
    return aggregate(
        findings,
        findings="count(*)",
        auto_fixed=f"count_if({IS_AUTO_FIXED})",
        needs_review=f"count_if({IS_FLAGGED})",
        anomaly_types="count(DISTINCT anomaly_type)",
    )


def run_totals(
    findings: DataFrame, newly_queued: int, run_time: datetime, seconds: int
) -> DataFrame:
    """Return one row of summary metrics for a run's report."""
    return finding_totals(findings).selectExpr(
        f"{literal(run_time)} AS run_timestamp",
        "findings",
        "auto_fixed",
        "needs_review",
        f"{literal(newly_queued)} AS newly_queued",
        "anomaly_types",
        f"{literal(seconds)} AS duration_seconds",
    )


def alert_digest(findings: DataFrame, newly_queued: int) -> DataFrame:
    """Count all findings that need review by type. Returns no rows if the run queued nothing.

    If only auto-fixed findings exist, the result is one row with an empty type.
    """
    per_type = aggregate(
        findings,
        ["anomaly_type"],
        findings=f"count_if({IS_FLAGGED})",
        fixed=f"count_if({IS_AUTO_FIXED})",
    )
    # There are at most ten anomaly types, so the collected list stays small.
    totals = aggregate(
        per_type,
        lines="collect_list(IF(findings > 0, (anomaly_type, findings), NULL))",
        auto_fixed="coalesce(sum(fixed), 0)",
        needs_review="coalesce(sum(findings), 0)",
    )
    placeholder_row = record(anomaly_type="''", findings=literal(0))
    return totals.filter(lit(newly_queued > 0)).selectExpr(
        f"inline(IF(size(lines) > 0, lines, array({placeholder_row})))",
        f"{literal(newly_queued)} AS newly_queued",
        "auto_fixed",
        "needs_review",
    )


def review_preview(findings: DataFrame, limit: int = 10) -> DataFrame:
    """Return the first ``limit`` flagged findings by type, sheet and row, and how many remain."""
    flagged = findings.filter(IS_FLAGGED)
    sheet_order = f"array_position({string_array(SHEET_NAMES)}, sheet)"
    order_by = [expr(TYPE_NUMBER), expr(sheet_order), ROW_ID, "field", "rule"]
    remaining = aggregate(flagged, remaining=f"greatest(count(*) - {limit:d}, 0)")
    return get_top_rows(flagged, order_by, limit).select(
        POSITION_COLUMN,
        "anomaly_type",
        "sheet",
        ROW_ID,
        "record_id",
        "field",
        "original_value",
        remaining.scalar().alias("remaining"),
        expr(f"{truncate_text('description', DESCRIPTION_WIDTH)} AS short_description"),
    )


def top_records(findings: DataFrame, limit: int = 10) -> DataFrame:
    """Return the record ids with the most findings across all sheets, breaking ties by lower id."""
    per_record = aggregate(findings, ["record_id"], findings="count(*)")
    return get_top_rows(per_record, [desc("findings"), "record_id"], limit)


def batch_anomaly_counts(batches: DataFrame, findings: DataFrame) -> DataFrame:
    """Count findings per raw batch id: direct, total mismatches, and on its bags and their scans.

    The feedstock and declared bag count come from the first row for each id.
    """
    is_batch_finding = f"row_sheet = {literal(BATCHES.name)}"
    counts = aggregate(
        findings,
        [expr(f"IF({is_batch_finding}, record_id, production_id) AS activity_id")],
        direct_findings=f"count_if({is_batch_finding} AND NOT {has_anomaly_type(TotalMismatch)})",
        mismatch_findings=f"count_if({has_anomaly_type(TotalMismatch)})",
        bag_findings=f"count_if(NOT {is_batch_finding})",
        total_findings="count(*)",
    )
    batches_with_id = batches.filter(is_filled("activity_id")).selectExpr(
        "activity_id",
        ROW_ID,
        "feedstock_type",
        f"{BATCHES['number_of_bags'].value} AS bags",
    )
    first_rows = deduplicate_by_key(batches_with_id, ["activity_id"], last=False).drop(
        ROW_ID
    )
    return first_rows.join(counts, "activity_id", "left").fillna(
        0, subset=counts.columns[1:]
    )


def anomaly_risk_trend(batch_counts: DataFrame) -> DataFrame:
    """Fit a linear trend of findings per batch against bag count."""
    trend = fit_linear_trend(batch_counts, "bags", "total_findings", RISK_TREND_POINTS)
    return trend.withColumnsRenamed({"x": "bags", "fitted": "fitted_findings"})


def operator_error_trend(sheets: Tables, findings: DataFrame) -> DataFrame:
    """Count rows entered, findings and flagged rows per user and landing month."""
    group_exprs = alias_exprs(
        username=or_empty("username"), landing_month=f"trunc(date({LANDED_AT}), 'MM')"
    )
    group_keys = ["username", "landing_month"]
    findings_per_row = aggregate(
        findings.selectExpr(*group_exprs, "row_sheet", ROW_ID, "action"),
        [*group_keys, "row_sheet", ROW_ID],
        found="count(*)",
        flagged=f"bool_or({IS_FLAGGED})",
    )
    entered_rows = (
        sheets[name].selectExpr(*group_exprs, "true AS entered") for name in SHEET_NAMES
    )
    return aggregate(
        union_by_name([*entered_rows, findings_per_row]),
        group_keys,
        rows_entered="count(entered)",
        findings="coalesce(sum(found), 0)",
        rows_flagged="count_if(flagged)",
        flagged_pct=share_pct("count_if(flagged)", "count(entered)"),
    )


def _yield_struct(sheet: Sheet, rows_in: Sql, rows_clean: Sql) -> Sql:
    return record(
        sheet=literal(sheet.name),
        cleaned_table=literal(sheet.cleaned_name),
        rows_in=rows_in,
        rows_clean=rows_clean,
        rows_removed=f"{rows_in} - {rows_clean}",
    )
