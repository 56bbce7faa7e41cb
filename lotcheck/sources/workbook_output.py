"""Write typed tables to xlsx workbooks in parallel, with each workbook built by a single task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, DateType, NumericType, TimestampNTZType

from lotcheck.functions.measures import elapsed_seconds
from lotcheck.functions.sql import Sql, literal, quote, record
from lotcheck.operators.frames import alias_exprs, union_by_name
from lotcheck.operators.joins import lookup_join
from lotcheck.sources import xlsx_writer
from lotcheck.sources.folders import write_files
from lotcheck.sources.store import Store
from lotcheck.sources.workbooks import EXCEL_EPOCH

cloudpickle.register_pickle_by_value(xlsx_writer)

# Spreadsheet applications disagree on serial numbers for earlier dates, so those are written as text.
_FIRST_SERIAL_DAY = "TIMESTAMP_NTZ '1900-03-01 00:00:00'"


@dataclass(frozen=True)
class Worksheet:
    """One worksheet's ``rows`` across all files, ordered by the numeric expression ``position``.

    ``headers`` maps each output column to its header.
    """

    title: str
    rows: DataFrame
    headers: Mapping[str, str]
    position: Sql


def write_workbooks(
    target: Store,
    files_df: DataFrame,
    worksheets: Sequence[Worksheet],
    most_rows: int = xlsx_writer.MAX_ROWS,
) -> None:
    """Write one workbook per row of ``files_df``, even if it has no data, into an unused folder.

    ``files_df`` has a ``name`` column and one join key shared with the worksheet rows. Numbers become
    full-precision numeric cells, dates and timestamps become serial dates, and nulls stay empty.
    """
    (join_key,) = files_df.drop("name").columns

    def format_rows(worksheet: Worksheet) -> DataFrame:
        schema = worksheet.rows.schema
        cell_exprs = ", ".join(
            _format_cell(quote(name), schema[name].dataType)
            for name in worksheet.headers
        )
        sort_exprs = alias_exprs(
            worksheet=literal(worksheet.title), position=f"bigint({worksheet.position})"
        )
        return worksheet.rows.selectExpr(
            join_key, *sort_exprs, f"array({cell_exprs}) AS cells"
        )

    rows_df = lookup_join(
        union_by_name(map(format_rows, worksheets)), files_df, [join_key], "inner"
    )
    num_partitions = int(target.spark.conf.get("spark.sql.shuffle.partitions"))
    partitioned_df = union_by_name([rows_df, files_df]).repartition(
        num_partitions, "name"
    )
    sorted_df = partitioned_df.sortWithinPartitions(
        "name", "worksheet", "position", "cells"
    )
    headers = {
        worksheet.title: list(worksheet.headers.values()) for worksheet in worksheets
    }
    encode = partial(xlsx_writer.encode_batches, headers=headers, most_rows=most_rows)
    # A zip archive ends with the length of its comment, which is zero.
    write_files(
        target,
        sorted_df.mapInArrow(encode, "name string, content binary"),
        last_byte="\0",
    )


def _format_cell(value: Sql, data_type: DataType) -> Sql:
    def styled_cell(style: str, content: Sql) -> Sql:
        return record(
            style=str(list(xlsx_writer.STYLES).index(style)), text=f"string({content})"
        )

    if isinstance(data_type, DateType | TimestampNTZType):
        timestamp = f"CAST({value} AS timestamp_ntz)"
        serial_date = f"{elapsed_seconds(timestamp, EXCEL_EPOCH)} / 86400"
        style = "date" if isinstance(data_type, DateType) else "time"
        in_serial_range = f"{timestamp} >= {_FIRST_SERIAL_DAY}"
        return f"IF({in_serial_range}, {styled_cell(style, serial_date)}, {styled_cell('text', value)})"
    return styled_cell(
        "number" if isinstance(data_type, NumericType) else "text", value
    )
