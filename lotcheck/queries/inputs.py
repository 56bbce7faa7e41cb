"""Shared helpers that load the rules and input tables for the built-in queries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from lotcheck.operators.edits import EDIT_SCHEMA
from lotcheck.operators.findings import find
from lotcheck.operators.review import QUEUE_SCHEMA
from lotcheck.operators.rules import Rule
from lotcheck.operators.typed import cast_columns
from lotcheck.plans.biochar import build_biochar_rules
from lotcheck.plans.cleaning import clean_by_id, get_blocking_rules_for_sheets
from lotcheck.queries import clock
from lotcheck.reports.production import REPORTED_COLUMNS
from lotcheck.schema import Sheet, Tables
from lotcheck.scratch import new_scratch_path
from lotcheck.sheets import BAGS, BATCHES, EVENTS, SCANS, SHEETS
from lotcheck.sources.queue import ReviewQueue
from lotcheck.sources.store import Store
from lotcheck.sources.tables import read_sheets

_REPORT_COLUMNS_BY_SHEET = {
    BATCHES: REPORTED_COLUMNS,
    BAGS: ("bag_id", "production_id", "weight", "co2e_persistent", "feedstock_type"),
    EVENTS: (
        "activity_id",
        "application_type",
        "total_weight",
        "application_date",
        "number_of_bags",
    ),
    SCANS: ("application_id", "bag_id", "bag_weight", "feedstock_type"),
}


def get_all_rules(spark: SparkSession) -> tuple[Rule, ...]:
    return build_biochar_rules(clock.run_time(spark).date())


def table(spark: SparkSession, data_dir: str, name: str, schema: str) -> DataFrame:
    return Store(spark, data_dir).read(f"{name}.parquet", schema)


def load_sheets(
    spark: SparkSession, data_dir: str, sheets: Sequence[Sheet] = SHEETS
) -> Tables:
    return read_sheets(Store(spark, data_dir), sheets)


def load_sheets_for_rules(
    spark: SparkSession, data_dir: str, rules: Sequence[Rule]
) -> Tables:
    """Load only the sheets that the given rules read."""
    required_sheets = [
        sheet for sheet in SHEETS if any(sheet in rule.reads for rule in rules)
    ]
    return load_sheets(spark, data_dir, required_sheets)


def read_raw_sheet(spark: SparkSession, data_dir: str, sheet: Sheet) -> DataFrame:
    return table(spark, data_dir, sheet.name, sheet.raw_schema)


def findings(
    spark: SparkSession,
    data_dir: str,
    rules: Sequence[Rule] = (),
    carry: Sequence[str] = (),
) -> DataFrame:
    """Return the findings for the given rules, or for all rules if none are given."""
    rules = rules or get_all_rules(spark)
    return find(
        load_sheets_for_rules(spark, data_dir, rules),
        rules,
        clock.run_time(spark),
        carry,
    )


def survivors(spark: SparkSession, data_dir: str, sheet: Sheet) -> DataFrame:
    """Return the raw rows of a sheet that pass cleaning."""
    rules = get_blocking_rules_for_sheets(get_all_rules(spark), [sheet])
    return clean_by_id(load_sheets_for_rules(spark, data_dir, rules), sheet, rules)


def read_typed_sheet(spark: SparkSession, data_dir: str, sheet: Sheet) -> DataFrame:
    """Return the typed report columns for all rows of a sheet."""
    return cast_columns(
        read_raw_sheet(spark, data_dir, sheet), sheet, _REPORT_COLUMNS_BY_SHEET[sheet]
    )


def cleaned(spark: SparkSession, data_dir: str, sheet: Sheet) -> DataFrame:
    """Return the typed report columns for the rows that pass cleaning."""
    return cast_columns(
        survivors(spark, data_dir, sheet), sheet, _REPORT_COLUMNS_BY_SHEET[sheet]
    )


def read_existing_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "validation_queue", QUEUE_SCHEMA)


def edits(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "source_edits", EDIT_SCHEMA)


def create_output_store(spark: SparkSession) -> Store:
    return Store(spark, new_scratch_path(spark))


def create_output_store_with_queue(spark: SparkSession, data_dir: str) -> Store:
    """Create an output store seeded with a copy of the existing review queue."""
    store = create_output_store(spark)
    ReviewQueue(store).replace(read_existing_queue(spark, data_dir))
    return store
