"""Ingest CSV exports, each with its own header, into the four raw sheets.

*Exports* are rows of ``export_id``, ``sheet``, ``exported_at`` and ``csv_text``, from a table or
from ``read_export_folder``. Spark's CSV reader applies one header to all files and reports neither
record positions nor truncated files, so records are extracted with regular expressions in the JVM.

The text is RFC 4180 with LF or CRLF. A leading byte-order mark and empty lines are ignored, and a
quote inside an unquoted field is treated as a literal character.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lotcheck.functions.csv_text import (
    FIELD,
    parse_csv_record,
    split_raw_fields,
    unquote_field,
)
from lotcheck.functions.sql import is_one_of, literal
from lotcheck.operators.frames import alias_exprs
from lotcheck.schema import Tables
from lotcheck.scratch import materialize
from lotcheck.session import run_concurrently
from lotcheck.sheets import SHEET_NAMES
from lotcheck.sources import lineage
from lotcheck.sources.folders import read_files
from lotcheck.sources.store import Store

EXPORT_SCHEMA = (
    "export_id bigint, sheet string, exported_at timestamp_ntz, csv_text string"
)
LINEAGE_COLUMNS = ("export_id", "record_number")
REJECTED_EXPORTS = "REJECTED_EXPORTS"

# On an unclosed quote, the fallback branch consumes the rest of the file and yields an empty record.
_RECORD_PATTERN = rf"(?s)\G(?:\A\x{{FEFF}})?+(?:\r?\n)*+(?=.)(?:({FIELD}(?:,{FIELD})*+)(?:\r?\n|\z)|.++)"

_STATUS = (
    f"CASE WHEN NOT {is_one_of('sheet', SHEET_NAMES)} THEN 'unknown_sheet'"
    " WHEN try_element_at(records, -1) = '' THEN 'broken'"
    " WHEN size(records) > 0 THEN 'ok' ELSE 'empty' END"
)


def read_export_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read ``<sheet>.csv`` and ``<sheet>/*.csv`` files, using each path as the id."""
    stem = "regexp_extract(path, '([^/]*)[.]...$')"
    parent = "split_part(path, '/', -2)"
    return read_files(spark, folder, "csv").selectExpr(
        *alias_exprs(
            export_id="path",
            sheet=f"IF({is_one_of(stem, SHEET_NAMES)}, {stem}, {parent})",
            exported_at="modified_at",
            csv_text="make_valid_utf8(CAST(content AS string))",
        )
    )


def validate_headers(exports_df: DataFrame) -> DataFrame:
    """Return each export's status and, if ``ok``, its header mismatches and record counts."""
    expected_headers = lineage.file_headers("sheet")
    field_counts = (
        f"transform(data, record -> size({split_raw_fields('record')})) AS widths"
    )
    return (
        _parse_exports(exports_df)
        .selectExpr("export_id", "sheet", "status", "header", field_counts)
        .selectExpr(
            "export_id",
            "status",
            *alias_exprs(
                missing_headers=f"array_except({expected_headers}, header)",
                extra_headers=f"filter(header, name -> NOT array_contains({expected_headers}, name))",
                data_records="bigint(array_size(widths))",
                short_records="bigint(array_size(filter(widths, n -> n < size(header))))",
                overlong_records="bigint(array_size(filter(widths, n -> n > size(header))))",
            ),
        )
    )


def ingest_exports(exports_df: DataFrame, store: Store) -> Tables:
    """Overwrite the store's raw sheets with the records of all valid exports.

    Rows keep their ``export_id`` and ``record_number`` (the header is record 1) and are ordered by
    them. Invalid files and records with too many fields go to ``REJECTED_EXPORTS`` with a reason.
    """
    records_df, file_numbers = run_concurrently(
        store.spark,
        lambda: materialize(_explode_records(exports_df), partition_by="sheet"),
        lambda: lineage.assign_file_numbers(exports_df, "export_id"),
    )
    return lineage.write_raw_sheets(
        store,
        lineage.make_sheet_builders(records_df, file_numbers, *LINEAGE_COLUMNS),
        REJECTED_EXPORTS,
        lambda: records_df.filter("sheet IS NULL").select(
            *LINEAGE_COLUMNS, "reason", "record"
        ),
    )


def _parse_exports(exports_df: DataFrame) -> DataFrame:
    """Add each export's ``status`` and, if it is ``ok``, its ``header`` and ``data`` records."""
    return (
        exports_df.selectExpr(
            "*",
            f"regexp_extract_all(csv_text, {literal(_RECORD_PATTERN)}, 1) AS records",
        )
        .selectExpr("*", f"{_STATUS} AS status")
        .selectExpr(
            "*",
            f"IF(status = 'ok', {parse_csv_record('records[0]')}, NULL) AS header",
            "IF(status = 'ok', slice(records, 2, size(records)), NULL) AS data",
        )
    )


def _explode_records(exports_df: DataFrame) -> DataFrame:
    """Return one row per data record or invalid file. Rejects have a reason and a null sheet."""
    layout_exprs = alias_exprs(
        slots=lineage.header_indices("sheet", "header"), width="size(header)"
    )
    records_df = (
        _parse_exports(exports_df)
        .selectExpr("*", *layout_exprs)
        .selectExpr("*", "posexplode_outer(data) AS (index, record)")
        .filter("status <> 'ok' OR record IS NOT NULL")
        .selectExpr("*", f"{split_raw_fields('record')} AS fields")
    )
    reason = "CASE WHEN status <> 'ok' THEN status WHEN size(fields) > width THEN 'overlong' END"
    return records_df.selectExpr("*", f"{reason} AS reason").selectExpr(
        "export_id",
        "reason",
        *alias_exprs(
            record_number="bigint(index + 2)",
            landed_at="exported_at",
            record="IF(reason IS NULL, NULL, record)",
            cells=f"transform(slots, slot -> {unquote_field('get(fields, slot)')})",
            sheet="IF(reason IS NULL, sheet, NULL)",
        ),
    )
