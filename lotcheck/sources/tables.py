"""Parquet storage for raw sheets and cleaned tables, and CSV export of the cleaned tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from lotcheck.functions.cells import date_from_id
from lotcheck.functions.labels import month_label
from lotcheck.operators.frames import observe_metrics, get_input_size_bytes
from lotcheck.operators.typed import to_cleaned_schema
from lotcheck.schema import RECORD_MONTH, ROW_ID, Sheet, Tables
from lotcheck.session import map_concurrently
from lotcheck.sheets import BATCHES, SHEETS
from lotcheck.sources.partitions import PartitionedTable
from lotcheck.sources.store import Store

# RFC 4180 with no whitespace trimming. An explicit line separator preserves line breaks in cells.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "multiLine": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    "dateFormat": "yyyy-MM-dd",
}
_ROW_GROUP_BYTES = 128 << 20
_TYPED_BYTES_PER_TASK = 1 << 20


def raw_table_name(sheet: Sheet) -> str:
    """Return the name of a raw sheet's Parquet file or folder."""
    return f"{sheet.name}.parquet"


def build_per_sheet(
    spark: SparkSession,
    build: Callable[[Sheet], DataFrame],
    sheets: Sequence[Sheet] = SHEETS,
) -> dict[str, DataFrame]:
    """Build one DataFrame per sheet concurrently, keyed by sheet name."""
    return {
        sheet.name: df for sheet, df in map_concurrently(spark, sheets, build).items()
    }


def read_sheet(source: Store, sheet: Sheet) -> DataFrame:
    """Read a raw sheet with its schema. A missing sheet is an error; an empty one is not.

    A validation-only sheet (one with no cleaned table) may lack ``row_id``. It is then derived from
    the file path and row index, so that joins can use it to salt skewed keys.
    """
    df = source.read(raw_table_name(sheet), sheet.raw_schema)
    if sheet.cleaned_name:
        return df
    fallback_row_id = (
        "shiftleft(xxhash64(_metadata.file_path), 32) ^ _metadata.row_index"
    )
    return df.withColumn(ROW_ID, expr(f"coalesce({ROW_ID}, {fallback_row_id})"))


def read_sheets(
    source: Store, sheets: Sequence[Sheet] = SHEETS
) -> dict[str, DataFrame]:
    return {sheet.name: read_sheet(source, sheet) for sheet in sheets}


def cleaned_table(store: Store, sheet: Sheet) -> PartitionedTable:
    """Return a sheet's cleaned table, partitioned by ``record_month``.

    The month comes from the date in ``activity_id`` for batches, and from ``entry_time`` otherwise.
    """
    date_expr = date_from_id("activity_id") if sheet == BATCHES else "entry_time"
    table_spec = sheet.cleaned_schema, RECORD_MONTH, month_label(date_expr)
    return PartitionedTable(store, sheet.cleaned_name, *table_spec)


def write_cleaned(
    store: Store, sheet: Sheet, retained_df: DataFrame, by_month: bool = False
) -> int:
    """Cast a sheet's retained raw rows, overwrite its cleaned table, and return the row count.

    Partitioning with ``by_month`` costs a shuffle but enables partition pruning on read.
    """
    if by_month:
        return cleaned_table(store, sheet).replace(
            to_cleaned_schema(retained_df, sheet)
        )
    cleaned_df, observation = observe_metrics(
        to_cleaned_schema(_repartition_for_parsing(retained_df), sheet),
        written="count(*)",
    )
    store.replace_files(sheet.cleaned_name, cleaned_df.write.format("parquet"))
    return observation.get["written"]


def read_cleaned(store: Store) -> dict[str, DataFrame]:
    """Read the four cleaned tables, including ``record_month``, keyed by sheet name."""
    return {sheet.name: cleaned_table(store, sheet).read() for sheet in SHEETS}


def export_csv(target: Store, cleaned_tables: Tables) -> None:
    """Overwrite one folder of CSV files per cleaned table. Every file has a header row."""

    def export_sheet(sheet: Sheet) -> None:
        writer = (
            cleaned_tables[sheet.name]
            .drop(RECORD_MONTH)
            .write.format("csv")
            .options(**_CSV_OPTIONS)
        )
        target.replace_files(sheet.cleaned_name, writer)

    map_concurrently(target.spark, SHEETS, export_sheet)


def read_exported_csv(source: Store, sheet: Sheet) -> DataFrame:
    """Read an export with its schema. CSV cannot tell ``''`` from null, so both read as null."""
    reader = source.spark.read.schema(sheet.cleaned_schema).options(**_CSV_OPTIONS)
    return reader.csv(source.path(sheet.cleaned_name), mode="FAILFAST")


def _repartition_for_parsing(df: DataFrame) -> DataFrame:
    """Repartition to parallelize parsing.

    Each row group is read by a single task, and parsing costs far more than the shuffle.
    """
    num_partitions = (
        get_input_size_bytes(df, _ROW_GROUP_BYTES) or 0
    ) // _TYPED_BYTES_PER_TASK
    num_partitions = min(
        num_partitions, df.sparkSession.sparkContext.defaultParallelism
    )
    return df.repartition(num_partitions, ROW_ID) if num_partitions > 1 else df
