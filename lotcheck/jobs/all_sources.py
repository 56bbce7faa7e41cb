"""Validate all sites in one run: the four sheets, unioned with every workbook and CSV export."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from lotcheck.functions.sql import Sql, literal
from lotcheck.jobs.snapshot import BY_ID, Snapshot
from lotcheck.jobs.validation import ReportContext, QueueMode, Routine, ValidationRun
from lotcheck.operators.frames import aggregate, alias_exprs, union_by_name
from lotcheck.operators.joins import lookup_join
from lotcheck.operators.ranking import POSITION_COLUMN, concat_with_row_position
from lotcheck.plans.biochar import DEFAULT_SETTINGS, Settings
from lotcheck.reports.audit import row_status
from lotcheck.schema import LANDED_AT, ROW_ID, Sheet, Tables
from lotcheck.scratch import materialize
from lotcheck.session import run_concurrently
from lotcheck.sheets import SHEET_NAMES
from lotcheck.sources import csv_exports, workbooks
from lotcheck.sources.store import Builders, Store
from lotcheck.sources.tables import build_per_sheet, raw_table_name, read_sheets

RAW_FOLDER = "raw"
SOURCES = "SOURCES"
SOURCE_SUMMARY = "source_summary"

# Lineage expressions (source id, position within the source) per channel, in union order.
_CHANNEL_LINEAGE = {
    "sheets": ("0", ROW_ID),
    "workbook": workbooks.LINEAGE,
    "csv": csv_exports.LINEAGE_COLUMNS,
}
_SOURCE_KEY = ["channel", "source_id"]


def run_all_sources(
    spark: SparkSession,
    input_folder: str,
    uploads: DataFrame,
    exports: DataFrame,
    output_folder: str,
    run_time: datetime,
    settings: Settings = DEFAULT_SETTINGS,
) -> ValidationRun:
    """Validate the input sheets, uploads and exports together, matching ids across all sources.

    Resent files are deduplicated. The ``raw`` output subfolder receives the unioned sheets, the
    status of each source, and each channel's rejected input with rejection reasons. The
    ``source_summary`` report contains row and finding counts per source.
    """
    input_store = Store(spark, input_folder)
    output_store = Store(spark, output_folder)
    raw_store = output_store.subfolder(RAW_FOLDER)

    def get_summary_builders(context: ReportContext) -> Builders:
        return {
            SOURCE_SUMMARY: lambda: build_source_summary(
                context.snapshot, raw_store.read(SOURCES)
            )
        }

    config = Routine("all-sources", BY_ID, QueueMode.UNSEEN, (get_summary_builders,))
    run = ValidationRun(output_store, run_time, config, settings)
    run.execute(
        lambda: union_sources(read_sheets(input_store), uploads, exports, raw_store)
    )
    return run


def union_sources(
    sheets: Tables, uploads: DataFrame, exports: DataFrame, raw_store: Store
) -> Tables:
    """Write four unioned raw sheets, tagging rows with ``channel``, ``source_id`` and position."""
    (workbook_sheets, upload_status), (csv_sheets, export_status) = run_concurrently(
        raw_store.spark,
        lambda: _load_workbooks(uploads, raw_store.subfolder("workbook")),
        lambda: _load_exports(exports, raw_store.subfolder("csv")),
    )
    sheets_status = raw_store.spark.sql(
        "SELECT 'sheets' AS channel, '0' AS source_id, 'loaded' AS status"
    )
    raw_store.replace(
        SOURCES, union_by_name([sheets_status, upload_status, export_status])
    )
    sheets_by_channel = dict(
        zip(_CHANNEL_LINEAGE, (sheets, workbook_sheets, csv_sheets))
    )

    def write_unioned_sheet(sheet: Sheet) -> DataFrame:
        channel_dfs = [
            sheets_by_channel[channel][sheet.name].selectExpr(
                *(field.cell for field in sheet.fields),
                LANDED_AT,
                *alias_exprs(
                    channel=literal(channel), source_id=f"string({source_id})"
                ),
                *alias_exprs(source_position=position, row_id=ROW_ID),
            )
            for channel, (source_id, position) in _CHANNEL_LINEAGE.items()
        ]
        unioned_df = concat_with_row_position(channel_dfs).drop(ROW_ID)
        return raw_store.replace(
            raw_table_name(sheet), unioned_df.withColumnRenamed(POSITION_COLUMN, ROW_ID)
        )

    return build_per_sheet(raw_store.spark, write_unioned_sheet)


def build_source_summary(snapshot: Snapshot, sources: DataFrame) -> DataFrame:
    """Return each source's status and its counts of input rows, clean rows and findings."""
    row_status_df = row_status(
        snapshot.sheets, snapshot.cleaned, snapshot.findings, carry=_SOURCE_KEY
    )
    return aggregate(
        union_by_name([sources, row_status_df]),
        _SOURCE_KEY,
        status="max(status)",
        rows_in=f"count({ROW_ID})",
        rows_clean="count_if(kept)",
        findings="coalesce(sum(findings), 0)",
    )


def _load_workbooks(uploads: DataFrame, store: Store) -> tuple[Tables, DataFrame]:
    unique_files, first_copy_lookup = _deduplicate_files(
        uploads, "upload_id", "sha2(file_bytes, 256)"
    )
    sheets = workbooks.ingest_workbooks(unique_files, store).sheets
    rejected_df = store.read(workbooks.REJECTED_WORKBOOKS).select("upload_id", "reason")
    return sheets, _build_source_statuses("workbook", first_copy_lookup, rejected_df)


def _load_exports(exports: DataFrame, store: Store) -> tuple[Tables, DataFrame]:
    digest_expr = "concat(sha2(csv_text, 256), sheet)"
    unique_files, first_copy_lookup = _deduplicate_files(
        exports, "export_id", digest_expr
    )
    sheets = csv_exports.ingest_exports(unique_files, store)
    rejected_df = store.read(csv_exports.REJECTED_EXPORTS).filter(
        "record_number IS NULL"
    )
    return sheets, _build_source_statuses(
        "csv", first_copy_lookup, rejected_df.select("export_id", "reason")
    )


def _deduplicate_files(
    files: DataFrame, id_column: str, digest_expr: Sql
) -> tuple[DataFrame, DataFrame]:
    """Return the lowest-id file per digest, and a lookup from ``source_id`` to ``first_copy``."""
    digests = materialize(
        files.selectExpr(*alias_exprs(source_id=id_column, digest=digest_expr))
    )
    first_ids = aggregate(digests, ["digest"], first_copy="min(source_id)")
    first_copy_lookup = materialize(
        lookup_join(digests, first_ids, ["digest"], "inner").drop("digest")
    )
    duplicate_ids = first_copy_lookup.filter("source_id <> first_copy").selectExpr(
        f"source_id AS {id_column}"
    )
    return files.join(duplicate_ids, id_column, "left_anti"), first_copy_lookup


def _build_source_statuses(
    channel: str, first_copy_lookup: DataFrame, rejected_df: DataFrame
) -> DataFrame:
    """Return each file's status. Duplicates of a rejected file inherit its rejection ``reason``."""
    status = (
        "CASE WHEN reason IS NOT NULL THEN 'rejected'"
        " WHEN source_id <> first_copy THEN 'resent' ELSE 'loaded' END"
    )
    joined_df = lookup_join(
        first_copy_lookup,
        rejected_df.toDF("first_copy", "reason"),
        ["first_copy"],
        "left",
    )
    return joined_df.selectExpr(
        *alias_exprs(
            channel=literal(channel), source_id="string(source_id)", status=status
        ),
        "coalesce(reason, 'a copy of ' || string(nullif(first_copy, source_id))) AS reason",
    )
