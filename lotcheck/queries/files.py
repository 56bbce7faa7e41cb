"""Queries that validate and ingest workbooks and exports from other sites."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lotcheck import paths
from lotcheck.jobs.all_sources import SOURCE_SUMMARY, run_all_sources
from lotcheck.jobs.delivery import read_delivered_rows
from lotcheck.jobs.workbooks import UPLOAD_SUMMARY, run_workbooks
from lotcheck.queries import clock, inputs
from lotcheck.schema import ROW_ID
from lotcheck.sheets import BAGS
from lotcheck.sources import csv_exports, workbooks
from lotcheck.sources.foreign import import_parquet
from lotcheck.sources.lineage import unpivot_cells
from lotcheck.sources.tables import raw_table_name


def workbook_intake_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each uploaded workbook can be processed, along with its sheets' row counts."""
    return workbooks.validate_uploads(_read_uploads(spark, data_dir))


def workbook_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the accepted workbooks into four raw sheets and return one row per stored cell."""
    ingested = workbooks.ingest_workbooks(
        _read_uploads(spark, data_dir), inputs.create_output_store(spark)
    )
    cells = unpivot_cells(ingested.sheets, workbooks.LINEAGE)
    return cells.select("upload_id", "sheet", "sheet_row", "column_name", "cell")


def workbook_cleaning_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the standalone job on all uploads and return its counts per workbook and sheet."""
    output_dir = inputs.create_output_store(spark).folder
    run = run_workbooks(
        spark, _read_uploads(spark, data_dir), output_dir, clock.run_time(spark)
    )
    return run.reports.read(UPLOAD_SUMMARY)


def cleaned_workbook_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a result workbook for each accepted upload and read back the cleaned rows."""
    store = inputs.create_output_store(spark)
    uploads = _read_uploads(spark, data_dir)
    run_workbooks(spark, uploads, store.folder, clock.run_time(spark), send_back=True)
    return read_delivered_rows(store)


def csv_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the header errors and record counts for each CSV export."""
    return csv_exports.validate_headers(_read_exports(spark, data_dir))


def csv_export_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the usable CSV exports into four raw sheets and return one row per stored cell."""
    sheets = csv_exports.ingest_exports(
        _read_exports(spark, data_dir), inputs.create_output_store(spark)
    )
    cells = unpivot_cells(sheets, csv_exports.LINEAGE_COLUMNS)
    return cells.select(*csv_exports.LINEAGE_COLUMNS, "column_name", "sheet", "cell")


def parquet_export_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the bags as an external Parquet export, in the raw schema and ordered by file and position."""
    bags = import_parquet(spark, paths.join(data_dir, raw_table_name(BAGS)), BAGS)
    return bags.select(ROW_ID, "source_row", *BAGS.columns)


def all_sources_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the sheets, uploads and exports as one dataset and return per-source metrics."""
    file_sources = _read_uploads(spark, data_dir), _read_exports(spark, data_dir)
    output_dir = inputs.create_output_store(spark).folder
    run = run_all_sources(
        spark, data_dir, *file_sources, output_dir, clock.run_time(spark)
    )
    summary = run.reports.read(SOURCE_SUMMARY)
    return summary.withColumn("source_id", summary["source_id"].cast("bigint"))


def _read_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.table(spark, data_dir, "workbook_uploads", workbooks.UPLOAD_SCHEMA)


def _read_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.table(spark, data_dir, "sheet_exports", csv_exports.EXPORT_SCHEMA)
