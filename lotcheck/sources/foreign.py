"""Import large Parquet or CSV tables from external systems as raw sheets, with row-level lineage.

Columns may have any type and may use either the field name or its alias. Rows are ordered by file
path and position, and ``source_row`` follows spreadsheet numbering, with the header as row 1.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from lotcheck.functions import csv_text
from lotcheck.functions.sql import Sql, literal, quote
from lotcheck.operators.frames import alias_exprs, union_by_name
from lotcheck.operators.joins import lookup_join
from lotcheck.operators.typed import conform_to_schema
from lotcheck.schema import LANDED_AT, Field, Sheet
from lotcheck.scratch import materialize
from lotcheck.sources.csv_records import read_records
from lotcheck.sources.lineage import assign_file_numbers, with_row_id

LINEAGE_COLUMNS = ("source_file", "source_row")
REJECTED_RECORDS = "REJECTED_RECORDS"

_HEADER_ROW = 1

# In a multiline record, text after a closing quote indicates a stray opening quote that has merged
# several records into one.
_REJECTION_REASON = rf"""CASE WHEN {csv_text.ends_in_quotes("record")} THEN 'unclosed_quote'
    WHEN size(fields) > width THEN 'overlong'
    WHEN contains(record, '\n') AND exists(fields, f -> {csv_text.has_text_after_quotes("f")})
    THEN 'stray_quote' END"""


class CsvImport(NamedTuple):
    """The raw sheet, and the rejected rows with their lineage, ``reason`` and ``record``."""

    rows: DataFrame
    rejected: DataFrame


def import_parquet(spark: SparkSession, path: str, sheet: Sheet) -> DataFrame:
    """Import a raw sheet from Parquet files, merging their schemas."""
    source_df = spark.read.option("mergeSchema", True).parquet(path)
    known_cols = {name for field in sheet.fields for name in (field.name, field.header)}
    df = source_df.selectExpr(
        *(quote(column) for column in source_df.columns if column in known_cols),
        *alias_exprs(
            source_file="_metadata.file_path",
            source_row=f"_metadata.row_index + {_HEADER_ROW + 1}",
            landed_at="_metadata.file_modification_time",
        ),
    )
    return _to_raw_sheet(df, sheet)


def import_csv(
    spark: SparkSession, path: str, sheet: Sheet, line_breaks: bool = True
) -> CsvImport:
    """Import a raw sheet from CSV files of any size, each read in parallel with its own header.

    Every record is either loaded or rejected. Short records are padded with nulls. Records with
    malformed quotes or more fields than the header (e.g. from an unquoted decimal comma) are
    rejected. A file that ends inside quotes is rejected entirely, as ``broken``. If no cell
    contains a line break, ``line_breaks=False`` confines an unclosed quote to its own line.
    """
    records_df, broken_files_df = read_records(spark, path, line_breaks)
    headers_df = records_df.filter(f"source_row = {_HEADER_ROW}").selectExpr(
        "source_file", f"{csv_text.parse_csv_record('record')} AS header"
    )
    header_indices = f"array({', '.join(map(_header_index, sheet.fields))})"
    layouts_df = headers_df.selectExpr(
        "source_file", *alias_exprs(width="size(header)", slots=header_indices)
    )
    data_df = records_df.filter(f"source_row > {_HEADER_ROW}")
    checked_df = (
        lookup_join(data_df, materialize(layouts_df), ["source_file"], "inner")
        .selectExpr("*", f"{csv_text.split_raw_fields('record')} AS fields")
        .selectExpr("*", f"{_REJECTION_REASON} AS reason")
    )
    cells = f"transform(slots, slot -> nullif({csv_text.unquote_field('get(fields, slot)')}, ''))"
    output_exprs = alias_exprs(record="IF(reason IS NULL, NULL, record)", cells=cells)
    parsed_df = materialize(
        checked_df.selectExpr(*LINEAGE_COLUMNS, LANDED_AT, "reason", *output_exprs)
    )
    field_exprs = (
        f"cells[{index}] AS {field.cell}" for index, field in enumerate(sheet.fields)
    )
    valid_df = parsed_df.filter("reason IS NULL").selectExpr(
        *field_exprs, *LINEAGE_COLUMNS, LANDED_AT
    )
    invalid_df = parsed_df.filter("reason IS NOT NULL").select(
        *LINEAGE_COLUMNS, "reason", "record"
    )
    rejected_df = union_by_name(
        [invalid_df, broken_files_df.selectExpr("*", "'broken' AS reason")]
    )
    return CsvImport(_to_raw_sheet(valid_df, sheet), rejected_df)


def _header_index(field: Field) -> Sql:
    """Return SQL for the field's zero-based index in a file's ``header``, or null if absent."""
    candidate_names = map(literal, (field.name, field.header))
    positions = (
        f"nullif(array_position(header, {name}), 0)" for name in candidate_names
    )
    return f"int(coalesce({', '.join(positions)})) - 1"


def _to_raw_sheet(df: DataFrame, sheet: Sheet) -> DataFrame:
    file_numbers = assign_file_numbers(
        df.select("source_file").distinct(), "source_file"
    )
    return conform_to_schema(
        with_row_id(df, file_numbers, *LINEAGE_COLUMNS), sheet, keep=LINEAGE_COLUMNS
    )
