"""Queries for the cleaned tables and quarantined rows."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from lotcheck.functions.cells import parse_date
from lotcheck.operators.frames import alias_exprs, union_by_name
from lotcheck.operators.routing import (
    QuarantinePolicy,
    get_quarantined_rows,
    filter_valid_rows,
    with_quarantine_reasons,
)
from lotcheck.operators.typed import to_cleaned_schema
from lotcheck.plans import cleaning
from lotcheck.queries import clock, inputs
from lotcheck.reports import audit, traceability
from lotcheck.schema import NUMBER, ROW_ID, Sheet, Tables
from lotcheck.scratch import materialize
from lotcheck.session import map_concurrently
from lotcheck.sheets import BAGS, BATCHES, EVENTS, SCANS, SHEETS
from lotcheck.sources.tables import (
    export_csv,
    build_per_sheet,
    read_exported_csv,
    write_cleaned,
)


def cleaned_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the cleaned table of production batches."""
    return _write_and_read_cleaned(spark, data_dir, BATCHES)


def cleaned_bags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the cleaned table of produced bags, dropping all rows of a duplicate bag id."""
    return _write_and_read_cleaned(spark, data_dir, BAGS)


def cleaned_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the cleaned table of application and sale events."""
    return _write_and_read_cleaned(spark, data_dir, EVENTS)


def cleaned_applied_bags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the cleaned scans, excluding orphan bags, weight mismatches and reused bags."""
    return _write_and_read_cleaned(spark, data_dir, SCANS)


def cleaned_bags_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned bags, deduplicated by keeping the first occurrence of each bag id."""
    return _clean_with_policy(spark, data_dir, BAGS, QuarantinePolicy.KEEP_FIRST)


def cleaned_applied_bags_by_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned scans, quarantining only the invalid rows rather than all scans of their bags."""
    return _clean_with_policy(spark, data_dir, SCANS, QuarantinePolicy.BY_ROW)


def typed_bags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all raw bags with parsed time, date and numeric columns and a missing-weight flag."""
    carbon_exprs = {
        f.name: f.value for f in BAGS.fields if f.kind is NUMBER and f.name != "weight"
    }
    parsed_exprs = alias_exprs(
        entry_time=BAGS["entry_time"].value,
        entry_date=parse_date("entry_time"),
        weight=BAGS["weight"].value,
        weight_missing=BAGS["weight"].is_missing,
        **carbon_exprs,
    )
    return inputs.read_raw_sheet(spark, data_dir, BAGS).selectExpr(
        ROW_ID, "bag_id", *parsed_exprs
    )


def excluded_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all quarantined rows, indicating whether each row itself failed validation."""
    sheets = inputs.load_sheets(spark, data_dir)
    findings = _materialize_blocking_findings(spark, data_dir, *SHEETS)
    quarantined = union_by_name(
        get_quarantined_rows(sheets[sheet.name], sheet, findings) for sheet in SHEETS
    )
    return with_quarantine_reasons(quarantined, findings)


def cleaning_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sheet's row counts before and after cleaning."""
    return audit.cleaning_yield(*_get_raw_and_valid_tables(spark, data_dir))


def dangling_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return broken foreign keys between cleaned tables, which arise as deletes do not cascade."""
    return traceability.dangling_references(*_get_raw_and_valid_tables(spark, data_dir))


def cleaned_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the four cleaned tables as CSV and read back the exported applications."""
    _, valid_tables = _get_raw_and_valid_tables(spark, data_dir)
    store = inputs.create_output_store(spark)
    export_csv(
        store,
        {
            sheet.name: to_cleaned_schema(valid_tables[sheet.name], sheet)
            for sheet in SHEETS
        },
    )
    return read_exported_csv(store, EVENTS)


def clean_until_stable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the tables repeatedly until they pass validation, then write them.

    Return the removed rows with the iteration in which each was removed.
    """
    sheets = inputs.load_sheets(spark, data_dir)
    result = cleaning.clean_until_stable(
        sheets, inputs.get_all_rules(spark), clock.run_time(spark)
    )
    store = inputs.create_output_store(spark)
    map_concurrently(
        spark,
        SHEETS,
        lambda sheet: write_cleaned(store, sheet, result.survivors[sheet.name]),
    )
    return result.removed


def _write_and_read_cleaned(
    spark: SparkSession, data_dir: str, sheet: Sheet
) -> DataFrame:
    store = inputs.create_output_store(spark)
    write_cleaned(store, sheet, inputs.survivors(spark, data_dir, sheet))
    return store.read(sheet.cleaned_name, sheet.cleaned_schema)


def _clean_with_policy(
    spark: SparkSession, data_dir: str, sheet: Sheet, policy: QuarantinePolicy
) -> DataFrame:
    raw_df = inputs.read_raw_sheet(spark, data_dir, sheet)
    findings = _materialize_blocking_findings(spark, data_dir, sheet)
    return to_cleaned_schema(filter_valid_rows(raw_df, sheet, findings, policy), sheet)


def _materialize_blocking_findings(
    spark: SparkSession, data_dir: str, *sheets: Sheet
) -> DataFrame:
    rules = cleaning.get_blocking_rules_for_sheets(inputs.get_all_rules(spark), sheets)
    return materialize(inputs.findings(spark, data_dir, rules))


def _get_raw_and_valid_tables(
    spark: SparkSession, data_dir: str
) -> tuple[Tables, Tables]:
    """Return the raw sheets and the same sheets filtered to rows that pass cleaning."""
    sheets = inputs.load_sheets(spark, data_dir)
    rules = inputs.get_all_rules(spark)
    return sheets, build_per_sheet(
        spark, partial(cleaning.clean_by_id, sheets, rules=rules)
    )
