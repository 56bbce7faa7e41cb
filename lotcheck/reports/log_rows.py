"""Builders for the four rows, one per sheet, that each run adds to the audit log."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from lotcheck.functions.labels import join_labels, format_message
from lotcheck.functions.sql import Sql, as_rows, literal, record, string_array
from lotcheck.operators.findings import IS_AUTO_FIXED, IS_FLAGGED, format_anomaly_type
from lotcheck.operators.frames import aggregate, alias_exprs, union_by_name
from lotcheck.reports.audit import RowCounts
from lotcheck.schema import Sheet
from lotcheck.sheets import SHEET_NAMES
from lotcheck.sources.run_log import ERROR, ERROR_COLUMNS, LOG_TYPES, SUCCESS

# Templates for the log's notes, covering the two anomaly types that have no count column.
_NOTE_TEMPLATES = {
    9: "TYPE 9 batch sum mismatch: {n} finding(s)",
    10: "TYPE 10 bag multi-application: {n} finding(s)",
}
_ANOMALY_TYPES = (*ERROR_COLUMNS.values(), *_NOTE_TEMPLATES)


def build_success_rows(
    row_counts: Mapping[Sheet, RowCounts],
    findings: DataFrame,
    job: str,
    run_time: datetime,
    seconds: int,
) -> DataFrame:
    """Build one log row per sheet with its finding counts and its raw and cleaned row counts."""
    count_rows_expr = as_rows(
        record(
            sheet=literal(sheet.name),
            **dict(zip(RowCounts._fields, map(literal, counts))),
        )
        for sheet, counts in row_counts.items()
    )
    sheet_findings = findings.select("sheet", "anomaly_type", "action")
    per_sheet = aggregate(
        union_by_name(
            [findings.sparkSession.sql(f"SELECT {count_rows_expr}"), sheet_findings]
        ),
        ["sheet"],
        records_in="sum(rows_in)",
        records_clean="sum(rows_clean)",
        records_written="sum(rows_written)",
        auto_fixed=f"count_if({IS_AUTO_FIXED})",
        records_flagged=f"count_if({IS_FLAGGED})",
        **{
            f"type_{n}": f"count_if(anomaly_type = {literal(format_anomaly_type(n))})"
            for n in _ANOMALY_TYPES
        },
    )
    action_summary = _format_counts(
        {
            "repaired {n} value(s)": "auto_fixed",
            "{n} finding(s) need review": "records_flagged",
            "held back {n} row(s)": "records_in - records_clean",
        }
    )
    type_labels = ", ".join(
        f"IF(type_{n} > 0, {literal(format_anomaly_type(n))}, NULL)"
        for n in _ANOMALY_TYPES
    )
    return _to_log_rows(
        per_sheet,
        run_time,
        seconds,
        job=literal(job),
        status=literal(SUCCESS),
        error_message="''",
        anomalies_detected="auto_fixed + records_flagged",
        **{column: f"type_{n}" for column, n in ERROR_COLUMNS.items()},
        anomaly_types_found=join_labels(f"array({type_labels})"),
        action_taken=f"IF(auto_fixed + records_flagged > 0, {action_summary}, 'nothing to report')",
        notes=_format_counts(
            {template: f"type_{n}" for n, template in _NOTE_TEMPLATES.items()}
        ),
    )


def build_failure_rows(
    spark: SparkSession, job: str, run_time: datetime, seconds: int, error: str
) -> DataFrame:
    """Build one log row per sheet with the error message and all counts set to zero."""
    sheet_names = spark.sql(f"SELECT explode({string_array(SHEET_NAMES)}) AS sheet")
    defaults = {
        name: literal("" if dtype == "string" else 0)
        for name, dtype in LOG_TYPES.items()
    }
    error_fields = {
        "job": job,
        "status": ERROR,
        "error_message": error,
        "action_taken": f"ERROR: {error}",
    }
    error_exprs = {name: literal(text) for name, text in error_fields.items()}
    return _to_log_rows(sheet_names, run_time, seconds, **defaults | error_exprs)


def _to_log_rows(
    per_sheet: DataFrame, run_time: datetime, seconds: int, **overrides: Sql
) -> DataFrame:
    """Select the log columns in schema order, reading those not overridden from ``per_sheet``."""
    columns = {name: overrides.get(name, name) for name in LOG_TYPES}
    columns.update(
        run_timestamp=literal(run_time),
        sheet_processed="sheet",
        duration_seconds=literal(seconds),
    )
    return per_sheet.selectExpr(*alias_exprs(**columns))


def _format_counts(counts: dict[str, Sql]) -> Sql:
    """Format each template with its count and join the messages whose count is positive."""
    parts = (
        f"IF({n} > 0, {format_message(template, n=n)}, NULL)"
        for template, n in counts.items()
    )
    return f"concat_ws('; ', {', '.join(parts)})"
