"""Assign row IDs across source files and combine decoded files into the raw sheet tables."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import partial

from pyspark.sql import DataFrame

from lotcheck.functions.sql import Sql, literal, quote, string_array
from lotcheck.operators.frames import union_by_name
from lotcheck.operators.joins import lookup_join
from lotcheck.operators.ranking import with_row_position
from lotcheck.schema import LANDED_AT, ROW_ID, Sheet, Tables
from lotcheck.sheets import SHEETS
from lotcheck.sources.store import Builders, Store
from lotcheck.sources.tables import raw_table_name

_POSITION_BITS = 32

FILE_NUMBER_OF_ROW = f"shiftright({ROW_ID}, {_POSITION_BITS})"
POSITION_OF_ROW = f"({ROW_ID} % {1 << _POSITION_BITS})"


def file_headers(sheet_name: Sql) -> Sql:
    """Return SQL for a sheet's expected headers in schema order, or null for an unknown sheet."""
    cases = (
        f"WHEN {literal(sheet.name)} THEN {string_array(field.header for field in sheet.fields)}"
        for sheet in SHEETS
    )
    return f"CASE {sheet_name} {' '.join(cases)} END"


def header_indices(sheet_name: Sql, header: Sql) -> Sql:
    """Return SQL for the index of each sheet column's first exact header match, or -1 if absent."""
    index_expr = f"int(array_position({header}, wanted)) - 1"
    return f"transform({file_headers(sheet_name)}, wanted -> {index_expr})"


def assign_file_numbers(files_df: DataFrame, file_id_col: str) -> DataFrame:
    """Rank files by ID (a number or a path) and return the rank as ``file_number``."""
    return with_row_position(files_df.select(file_id_col), [file_id_col]).toDF(
        file_id_col, "file_number"
    )


def with_row_id(
    df: DataFrame, file_numbers_df: DataFrame, file_id_col: str, position_col: str
) -> DataFrame:
    """Add a ``row_id`` ordered by file, then position. Rows with no file number are dropped."""
    overflow_error = f"raise_error('split this file, it has too many rows: ' || string({quote(file_id_col)}))"
    position_expr = f"IF({quote(position_col)} >= {1 << _POSITION_BITS}, {overflow_error}, {quote(position_col)})"
    row_id_expr = (
        f"shiftleft(file_number, {_POSITION_BITS}) + {position_expr} AS {ROW_ID}"
    )
    joined_df = lookup_join(df, file_numbers_df, [file_id_col], "inner")
    return joined_df.selectExpr(row_id_expr, *map(quote, df.columns))


def make_sheet_builders(
    records_df: DataFrame,
    file_numbers_df: DataFrame,
    file_id_col: str,
    position_col: str,
) -> Builders:
    """Return builders for the four raw sheets. The records' ``cells`` must be in schema order."""

    def build_sheet(sheet: Sheet) -> DataFrame:
        sheet_df = records_df.filter(f"sheet = {literal(sheet.name)}").selectExpr(
            *(
                f"nullif(cells[{index}], '') AS {f.cell}"
                for index, f in enumerate(sheet.fields)
            ),
            LANDED_AT,
            file_id_col,
            position_col,
        )
        return with_row_id(sheet_df, file_numbers_df, file_id_col, position_col)

    return {raw_table_name(sheet): partial(build_sheet, sheet) for sheet in SHEETS}


def write_raw_sheets(
    store: Store,
    sheet_builders: Builders,
    rejected_name: str,
    build_rejected: Callable[[], DataFrame],
) -> Tables:
    """Write the raw sheets and the table of rejected input, and return the stored sheets."""
    stored_tables = store.replace_all({**sheet_builders, rejected_name: build_rejected})
    return {sheet.name: stored_tables[raw_table_name(sheet)] for sheet in SHEETS}


def unpivot_cells(tables: Tables, lineage_cols: Iterable[str]) -> DataFrame:
    """Unpivot the raw sheets to one row per non-null cell, keeping the lineage columns."""
    return union_by_name(
        tables[sheet.name]
        .selectExpr("*", f"{literal(sheet.name)} AS sheet")
        .unpivot([*lineage_cols, "sheet"], sheet.columns, "column_name", "cell")
        for sheet in SHEETS
    ).filter("cell IS NOT NULL")
