"""Ingest xlsx workbooks into the four raw sheet tables.

*Uploads* are rows of ``upload_id``, ``uploaded_at`` and ``file_bytes``, from a table or from
``read_workbook_folder``. Files are decoded once, in parallel, and a corrupt file does not fail the job.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from lotcheck.functions.labels import format_timestamp
from lotcheck.functions.sql import Sql, is_one_of, literal, string_array
from lotcheck.operators.frames import aggregate, alias_exprs
from lotcheck.schema import DATE, TIME, Sheet, Tables
from lotcheck.scratch import materialize
from lotcheck.session import run_concurrently
from lotcheck.sheets import SHEET_NAMES, SHEETS
from lotcheck.sources import lineage, xlsx
from lotcheck.sources.folders import read_files
from lotcheck.sources.store import Store

cloudpickle.register_pickle_by_value(xlsx)

UPLOAD_SCHEMA = (
    "upload_id bigint, file_name string, uploaded_at timestamp_ntz, file_bytes binary"
)
LINEAGE = ("upload_id", "sheet_row")
REJECTED_WORKBOOKS = "REJECTED_WORKBOOKS"
# Excel serial dates count days since this epoch.
EXCEL_EPOCH = "TIMESTAMP_NTZ '1899-12-30 00:00:00'"

_ROW_COUNT_COLUMNS = ("batch_rows", "bag_rows", "application_rows", "applied_bag_rows")
_DATE_HEADERS = sorted(
    {f.header for s in SHEETS for f in s.fields if f.kind in (DATE, TIME)}
)
# Serial date range for the years 1 to 9999.
_SERIAL_RANGE = "BETWEEN -693593 AND 2958465.99999"

_MISSING_SHEETS = f"array_except({string_array(SHEET_NAMES)}, sheets_found)"
_STATUS = (
    "CASE WHEN sheets_found IS NULL THEN 'unreadable'"
    f" WHEN size({_MISSING_SHEETS}) > 0 THEN 'missing_sheet' ELSE 'accepted' END"
)


@dataclass(frozen=True)
class IngestedWorkbooks:
    """The stored raw sheets, plus ``upload_id`` and ``file_number`` of each accepted workbook."""

    sheets: Tables
    accepted: DataFrame


def read_workbook_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read a folder's ``.xlsx`` files as uploads, using the path as ``upload_id``."""
    return read_files(spark, folder, "xlsx").toDF(
        "upload_id", "uploaded_at", "file_bytes"
    )


def validate_uploads(uploads_df: DataFrame) -> DataFrame:
    """Return each upload's validation status, missing sheets, and data row count per sheet."""
    file_stats_df = aggregate(
        _decode_workbooks(uploads_df),
        ["upload_id"],
        sheets_found="max(sheets_found)",
        **{
            count_col: f"count_if(sheet = '{name}')"
            for count_col, name in zip(_ROW_COUNT_COLUMNS, SHEET_NAMES)
        },
    )
    count_exprs = {
        count_col: f"IF(array_contains(sheets_found, '{name}'), {count_col}, NULL)"
        for count_col, name in zip(_ROW_COUNT_COLUMNS, SHEET_NAMES)
    }
    result_exprs = alias_exprs(
        status=_STATUS, missing_sheets=_MISSING_SHEETS, **count_exprs
    )
    return file_stats_df.selectExpr("upload_id", *result_exprs)


def ingest_workbooks(uploads_df: DataFrame, store: Store) -> IngestedWorkbooks:
    """Overwrite the store's raw sheets with the uncleaned rows of all accepted workbooks.

    Rows keep their ``upload_id`` and ``sheet_row`` and are ordered by them. Unreadable and
    incomplete workbooks are skipped and listed in ``REJECTED_WORKBOOKS`` with the reason.
    """
    decoded_df, file_numbers_df = run_concurrently(
        store.spark,
        lambda: materialize(
            _align_to_schema(_decode_workbooks(uploads_df)), partition_by="sheet"
        ),
        lambda: lineage.assign_file_numbers(uploads_df, "upload_id"),
    )
    reason_expr = (
        f"coalesce(error, concat('lacks ', array_join({_MISSING_SHEETS}, ', ')))"
    )
    status_df = decoded_df.where("sheet IS NULL").selectExpr(
        "upload_id", *alias_exprs(status=_STATUS, reason=reason_expr)
    )
    accepted_df = file_numbers_df.join(
        status_df.where("status = 'accepted'"), "upload_id", "left_semi"
    )
    sheets = lineage.write_raw_sheets(
        store,
        lineage.make_sheet_builders(decoded_df, accepted_df, *LINEAGE),
        REJECTED_WORKBOOKS,
        lambda: status_df.where("status <> 'accepted'"),
    )
    return IngestedWorkbooks(sheets, accepted_df)


def read_worksheets(
    uploads_df: DataFrame, sheets_by_title: Mapping[str, Sheet]
) -> dict[str, DataFrame]:
    """Read each worksheet with its sheet's schema. Return raw cells and lineage, keyed by title."""
    cases = " ".join(
        f"WHEN {literal(t)} THEN {literal(s.name)}" for t, s in sheets_by_title.items()
    )
    decoded_df = _decode_workbooks(uploads_df, list(sheets_by_title)).withColumnRenamed(
        "sheet", "title"
    )
    mapped_df = decoded_df.where("title IS NOT NULL").selectExpr(
        "*", f"CASE title {cases} END AS sheet"
    )
    aligned_df = materialize(_align_to_schema(mapped_df))
    return {
        title: aligned_df.where(f"title = {literal(title)}").selectExpr(
            *LINEAGE,
            *(f"cells[{i}] AS {field.cell}" for i, field in enumerate(sheet.fields)),
        )
        for title, sheet in sheets_by_title.items()
    }


def _decode_workbooks(
    uploads_df: DataFrame, wanted: Sequence[str] = SHEET_NAMES
) -> DataFrame:
    files_df = uploads_df.selectExpr(
        "upload_id", "uploaded_at AS landed_at", "file_bytes"
    )
    # Decoding costs far more than shuffling, so repartition first to distribute the files evenly.
    num_partitions = max(
        files_df.rdd.getNumPartitions(),
        files_df.sparkSession.sparkContext.defaultParallelism,
    )
    schema = StructType(
        [*files_df.drop("file_bytes").schema, *from_arrow_schema(xlsx.DECODED_SCHEMA)]
    )
    decode = partial(xlsx.decode_batches, wanted=wanted)
    return files_df.repartition(num_partitions, "upload_id").mapInArrow(decode, schema)


def _serial_date_to_text(text: Sql) -> Sql:
    days = f"try_cast({text} AS double)"
    timestamp = f"timestampadd(SECOND, bigint(round({days} * 86400)), {EXCEL_EPOCH})"
    return f"IF({days} {_SERIAL_RANGE}, {format_timestamp(timestamp)}, {text})"


def _align_to_schema(decoded_df: DataFrame) -> DataFrame:
    text = "get(texts, slot)"
    is_serial_date = (
        f"get(is_number, slot) AND {is_one_of('get(header, slot)', _DATE_HEADERS)}"
    )
    column_indices = lineage.header_indices("sheet", "header")
    cells_expr = f"transform({column_indices}, slot -> IF({is_serial_date}, {_serial_date_to_text(text)}, {text}))"
    return decoded_df.selectExpr("*", f"{cells_expr} AS cells").drop(
        "header", "texts", "is_number"
    )
