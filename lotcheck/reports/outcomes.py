"""Reports on how reviewer corrections and approvals changed the cleaned tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from lotcheck.functions.cells import or_empty
from lotcheck.functions.sql import all_of, literal
from lotcheck.operators.frames import alias_exprs, union_by_name
from lotcheck.operators.joins import lookup_join
from lotcheck.operators.row_sets import RowIdBitmap
from lotcheck.schema import ROW_ID, Sheet, Tables
from lotcheck.session import map_concurrently
from lotcheck.sheets import SHEETS, WEIGHT_COLUMNS

_OUTCOME = (
    "CASE WHEN after IS NULL THEN 'deleted' WHEN kept_after THEN 'restored'"
    " WHEN kept_before THEN 'newly_held' ELSE 'still_held' END"
)


def correction_outcomes(
    before: Tables, cleaned_before: Tables, after: Tables, cleaned_after: Tables
) -> DataFrame:
    """Classify each raw row excluded from its cleaned table before or after the corrections.

    Only those rows are joined. Nothing is broadcast, because a sheet is many times larger in
    memory than on disk.
    """

    def build_sheet_outcomes(sheet: Sheet) -> DataFrame:
        name = sheet.name
        cells = f"array({', '.join(field.cell for field in sheet.fields)})"
        cleaned = {
            "kept_before": cleaned_before[name],
            "kept_after": cleaned_after[name],
        }
        old_rows, new_rows = _find_excluded_rows(before[name], after[name], cleaned)
        joined = old_rows.selectExpr(ROW_ID, *cleaned, f"{cells} AS before").join(
            new_rows.selectExpr(ROW_ID, f"{cells} AS after").hint("merge"),
            ROW_ID,
            "left",
        )
        changed_cells = "filter(after, (cell, place) -> NOT cell <=> before[place])"
        return joined.selectExpr(
            *alias_exprs(
                sheet=literal(name),
                row_id=ROW_ID,
                record_id=or_empty(
                    f"nvl(after, before)[{sheet.columns.index(sheet.record_id)}]"
                ),
                outcome=_OUTCOME,
                cells_changed=f"nvl(array_size({changed_cells}), 0)",
            )
        )

    spark = before[SHEETS[0].name].sparkSession
    return union_by_name(map_concurrently(spark, SHEETS, build_sheet_outcomes).values())


def release_status(cleaned: Tables, released: DataFrame) -> DataFrame:
    """Return every cleaned row with its weight and any anomaly types approved to release it."""
    rows = union_by_name(
        cleaned[sheet.name].selectExpr(
            *alias_exprs(
                sheet=literal(sheet.name), record_id=or_empty(sheet.record_id)
            ),
            *alias_exprs(row_id=ROW_ID, weight_kg=weight_column),
        )
        for sheet, weight_column in WEIGHT_COLUMNS.items()
    )
    return lookup_join(rows, released, ["sheet", "record_id"], "left").selectExpr(
        "sheet",
        ROW_ID,
        "record_id",
        "approved_types IS NOT NULL AS released",
        "coalesce(approved_types, array()) AS approved_types",
        "weight_kg",
    )


def _find_excluded_rows(
    before: DataFrame, after: DataFrame, cleaned: Tables
) -> tuple[DataFrame, DataFrame]:
    """Return the before and after versions of the rows missing from any of the cleaned tables.

    The first DataFrame gains one flag column per table, true if the table contains the row. Flags
    come from a bitmap of row ids, so each table is scanned once. Falls back to a join only if the
    ids are duplicated or too sparse.
    """
    bitmaps = {flag_column: RowIdBitmap.of(df) for flag_column, df in cleaned.items()}
    if all(bitmap.is_unique and bitmap.is_compact for bitmap in bitmaps.values()):
        for flag_column, bitmap in bitmaps.items():
            before, after = bitmap.marked(before, flag_column), bitmap.marked(
                after, flag_column
            )
        is_excluded = f"{ROW_ID} IS NOT NULL AND NOT {all_of(bitmaps)}"
        return before.filter(is_excluded), after.filter(is_excluded)

    excluded_ids = RowIdBitmap.of(
        union_by_name(
            bitmap.without(before.select(ROW_ID)) for bitmap in bitmaps.values()
        )
    )
    with_flags = excluded_ids.among(before)
    for flag_column, df in cleaned.items():
        flags = excluded_ids.among(df).selectExpr(ROW_ID, f"true AS {flag_column}")
        with_flags = with_flags.join(flags.hint("merge"), ROW_ID, "left")
    return with_flags, excluded_ids.among(after)
