"""Table schema definitions: the columns, and how their values are parsed.

A *raw* table holds values as they were entered. Its *typed* form is a projection of it. Rules need
both, because a decimal comma is visible only before the cast.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from lotcheck.functions import cells
from lotcheck.functions.sql import Sql, quote

ROW_ID = "row_id"
LANDED_AT = "landed_at"
CLEANING_NOTE = "_cleaning_note"
RECORD_MONTH = "record_month"

Tables = Mapping[str, DataFrame]


def to_ddl(column_types: Mapping[str, str]) -> str:
    """Format column names and types as a DDL schema string."""
    return ", ".join(
        f"{quote(name)} {data_type}" for name, data_type in column_types.items()
    )


@dataclass(frozen=True)
class FieldType:
    """A column's logical type: how it is stored, parsed and checked for missing values."""

    name: str
    data_type: str
    read: Callable[[Sql], Sql] = str
    raw_type: str = "string"
    is_filled: Callable[[Sql], Sql] = cells.is_filled
    is_missing: Callable[[Sql], Sql] = cells.is_missing
    is_negative: Callable[[Sql], Sql] = cells.is_negative


TEXT = FieldType("text", "string")
NUMBER = FieldType("number", cells.NUMBER_TYPE, cells.parse_number)
COUNT = FieldType("count", "bigint", cells.parse_count)
DATE = FieldType("date", "date", cells.parse_date)
TIME = FieldType("time", "timestamp_ntz", cells.parse_timestamp)


def numeric_field_type(name: str, raw_type: str, data_type: str) -> FieldType:
    """Build the type of a column already stored as a number. NaN and infinity count as missing."""
    return FieldType(
        name,
        data_type,
        read=lambda cell: f"try_cast({cell} AS {data_type})",
        raw_type=raw_type,
        is_filled=lambda cell: f"({cell} IS NOT NULL)",
        is_missing=lambda cell: f"({cell} IS NULL OR abs(double({cell})) >= double('inf'))",
        is_negative=lambda cell: f"({cell} < 0 AND try_cast({cell} AS {data_type}) < 0)",
    )


@dataclass(frozen=True)
class Field:
    """A business column. ``alias`` is its header in uploaded files, if different from ``name``."""

    name: str
    kind: FieldType = TEXT
    alias: str | None = None

    @property
    def header(self) -> str:
        return self.alias or self.name

    @property
    def cell(self) -> Sql:
        """SQL expression for the raw value."""
        return quote(self.name)

    @property
    def value(self) -> Sql:
        """SQL expression for the value parsed according to the field type."""
        return self.kind.read(self.cell)

    @property
    def is_filled(self) -> Sql:
        return self.kind.is_filled(self.cell)

    @property
    def is_missing(self) -> Sql:
        return self.kind.is_missing(self.cell)

    @property
    def is_negative(self) -> Sql:
        return self.kind.is_negative(self.cell)


@dataclass(frozen=True)
class Sheet:
    """An input table. ``record_id`` names its business key column.

    In addition to its fields, a stored sheet has a unique ``row_id``, which defines the ordering
    for "first" and "last", and ``landed_at``, the time the row arrived.
    """

    name: str
    record_id: str
    fields: tuple[Field, ...]
    cleaned_name: str = ""

    def __getitem__(self, column: str) -> Field:
        for field in self.fields:
            if field.name == column:
                return field
        raise KeyError(f"sheet {self.name} has no column {column}")

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def raw_schema(self) -> str:
        column_types = {field.name: field.kind.raw_type for field in self.fields}
        return to_ddl({ROW_ID: "bigint", **column_types, LANDED_AT: "timestamp_ntz"})

    @property
    def cleaned_schema(self) -> str:
        column_types = {field.name: field.kind.data_type for field in self.fields}
        return to_ddl({ROW_ID: "bigint", **column_types, CLEANING_NOTE: "string"})
