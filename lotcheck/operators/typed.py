"""Convert raw cells to typed tables with a fixed schema."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from lotcheck.functions.sql import Sql, literal, quote
from lotcheck.schema import CLEANING_NOTE, LANDED_AT, ROW_ID, TEXT, Field, Sheet

AUTO_CLEANED = "auto-cleaned"


def conform_to_schema(
    df: DataFrame, sheet: Sheet, keep: Sequence[str] = ()
) -> DataFrame:
    """Conform ``df`` to the sheet's raw schema.

    Columns are matched by name or file header and put in schema order. Missing columns are filled
    with null and unknown ones are dropped. ``df`` must have a ``row_id``, and the columns in
    ``keep`` are passed through at the end.
    """
    input_columns = set(df.columns)

    def resolve_column(*names: str) -> str:
        return next((quote(name) for name in names if name in input_columns), "NULL")

    return df.selectExpr(
        f"CAST({ROW_ID} AS bigint) AS {ROW_ID}",
        *(
            f"CAST({resolve_column(field.name, field.header)} AS {field.kind.raw_type}) AS {field.cell}"
            for field in sheet.fields
        ),
        f"CAST({resolve_column(LANDED_AT)} AS timestamp_ntz) AS {LANDED_AT}",
        *map(quote, keep),
    )


def require_row_id(sheet_name: str) -> Sql:
    """Return a ``row_id`` expression that fails the action on null, as the row cannot be routed."""
    error_message = f"{sheet_name} has rows without a {ROW_ID}; load-tables can add one"
    return f"coalesce({ROW_ID}, raise_error({literal(error_message)}))"


def cast_columns(
    df: DataFrame,
    sheet: Sheet,
    columns: Sequence[str] | None = None,
    keep: Sequence[str] = (ROW_ID,),
) -> DataFrame:
    """Cast ``columns`` (all by default) to their field types, with the ``keep`` columns first.

    Decimal commas are repaired and unparseable cells become null.
    """
    fields = sheet.fields if columns is None else [sheet[column] for column in columns]
    return df.selectExpr(*keep, *(f"{_isolate_codegen(f)} AS {f.cell}" for f in fields))


def to_cleaned_schema(df: DataFrame, sheet: Sheet) -> DataFrame:
    """Convert raw rows to the schema of the sheet's cleaned table."""
    return cast_columns(df, sheet).selectExpr(
        "*", f"{literal(AUTO_CLEANED)} AS {CLEANING_NOTE}"
    )


def _isolate_codegen(field: Field) -> Sql:
    """Repeat the parse expression so subexpression elimination gives it its own generated method.

    It is still evaluated only once. Inlined, a whole sheet's parse expressions exceed the JVM's
    8 KB method size limit for JIT compilation, and casting takes three times as long.
    """
    return (
        field.cell if field.kind is TEXT else f"greatest({field.value}, {field.value})"
    )
