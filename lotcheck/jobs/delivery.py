"""Export each site's results in its upload format: one xlsx workbook per accepted upload."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from lotcheck.functions.cells import or_empty
from lotcheck.functions.sql import literal, string_array
from lotcheck.jobs.snapshot import Snapshot
from lotcheck.operators.frames import alias_exprs, union_by_name
from lotcheck.operators.joins import lookup_join
from lotcheck.operators.review import QUEUE_TYPES, to_queue_entries
from lotcheck.operators.typed import cast_columns
from lotcheck.schema import CLEANING_NOTE, ROW_ID, Sheet
from lotcheck.sheets import SHEET_NAMES, SHEETS, WEIGHT_COLUMNS
from lotcheck.sources.folders import read_nonempty_files
from lotcheck.sources.lineage import FILE_NUMBER_OF_ROW, POSITION_OF_ROW
from lotcheck.sources.queue import QUEUE
from lotcheck.sources.run_log import LOG
from lotcheck.sources.store import Store
from lotcheck.sources.workbook_output import Worksheet, write_workbooks
from lotcheck.sources.workbooks import LINEAGE, read_worksheets

WORKBOOKS = "workbooks"

_MANIFEST = "MANIFEST"
_INTERNAL_COLUMNS = ("queue_row", "rule", ROW_ID, "job")
_FILE_NUMBER = f"{FILE_NUMBER_OF_ROW} AS file_number"
# Uploads identified by path keep their file stem, with a hash suffix to avoid name collisions.
_FILE_STEM = r"regexp_replace(regexp_extract(upload_id, '([^/]{0,80})[.]\\w+$'), '[^A-Za-z0-9]+', '-')"
_FILE_NAME = (
    "IF(string(upload_id) RLIKE '^-?[0-9]+$', string(upload_id),"
    f" {_FILE_STEM} || '-' || left(sha2(string(upload_id), 256), 16)) || '.xlsx'"
)


def deliver(
    snapshot: Snapshot,
    accepted_uploads: DataFrame,
    summary: DataFrame,
    run_time: datetime,
) -> None:
    """Overwrite the ``workbooks`` folder with one file per upload and a manifest table.

    Each workbook contains the upload's rows from the four cleaned tables, its findings with their
    source row numbers, and its four ``summary`` rows.
    """

    def build_cleaned_worksheet(sheet: Sheet) -> Worksheet:
        headers = {field.name: field.header for field in sheet.fields}
        df = snapshot.cleaned[sheet.name].selectExpr("*", _FILE_NUMBER)
        return Worksheet(
            sheet.cleaned_name, df, headers | {CLEANING_NOTE: CLEANING_NOTE}, ROW_ID
        )

    queue_entries = to_queue_entries(snapshot.findings, job="").selectExpr(
        "*", _FILE_NUMBER, f"{POSITION_OF_ROW} AS sheet_row"
    )
    queue_columns = [
        *(name for name in QUEUE_TYPES if name not in _INTERNAL_COLUMNS),
        "sheet_row",
    ]
    log_columns = ["run_timestamp", *summary.drop("upload_id").columns]
    timestamped_summary = summary.selectExpr(
        "*", f"{literal(run_time)} AS run_timestamp"
    )
    log_df = timestamped_summary.join(accepted_uploads, "upload_id")
    sheet_order = f"array_position({string_array(SHEET_NAMES)}, sheet_processed)"
    worksheets = [
        *map(build_cleaned_worksheet, SHEETS),
        Worksheet(
            QUEUE, queue_entries, dict(zip(queue_columns, queue_columns)), ROW_ID
        ),
        Worksheet(LOG, log_df, dict(zip(log_columns, log_columns)), sheet_order),
    ]
    with snapshot.store.replacing(WORKBOOKS) as staging:
        staging.append(
            _MANIFEST, accepted_uploads.selectExpr("*", f"{_FILE_NAME} AS name")
        )
        write_workbooks(
            staging, staging.read(_MANIFEST).select("file_number", "name"), worksheets
        )


def read_delivered_rows(output_store: Store) -> DataFrame:
    """Read the delivered workbooks and return summary columns for every cleaned row."""
    workbook_store = output_store.subfolder(WORKBOOKS)
    # Coalesce to the write parallelism, or Spark would launch a task for every few small files.
    num_partitions = int(output_store.spark.conf.get("spark.sql.shuffle.partitions"))
    xlsx_files = read_nonempty_files(
        output_store.spark, workbook_store.folder, "xlsx"
    ).coalesce(num_partitions)
    uploads = xlsx_files.toDF("upload_id", "uploaded_at", "file_bytes")
    worksheets = read_worksheets(
        uploads, {sheet.cleaned_name: sheet for sheet in SHEETS}
    )

    def select_summary_columns(sheet: Sheet) -> DataFrame:
        non_empty_flags = (
            f"int({or_empty(field.cell)} <> '')" for field in sheet.fields
        )
        return cast_columns(
            worksheets[sheet.cleaned_name], sheet, keep=LINEAGE
        ).selectExpr(
            *alias_exprs(
                name="substring_index(upload_id, '/', -1)",
                worksheet=literal(sheet.cleaned_name),
                sheet_row="sheet_row",
                record_id=or_empty(sheet.record_id),
                entry_time="entry_time",
                weight_kg=WEIGHT_COLUMNS[sheet],
                notes="notes" if "notes" in sheet.columns else "string(NULL)",
                filled_cells=" + ".join(non_empty_flags),
            ),
        )

    delivered_df = union_by_name(map(select_summary_columns, SHEETS))
    manifest = workbook_store.read(_MANIFEST).select("name", "upload_id")
    joined_df = lookup_join(delivered_df, manifest, ["name"], "inner")
    return joined_df.select("upload_id", *delivered_df.drop("name").columns)
