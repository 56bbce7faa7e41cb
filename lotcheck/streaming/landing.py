"""Read landing folders as streams and incrementally validate newly landed files.

A landing folder has one subfolder of Parquet files per sheet. Ingestion is append-only: a
resubmitted form becomes another row, and late rows are never dropped.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter

from lotcheck import paths
from lotcheck.jobs.incremental import IncrementalRun
from lotcheck.jobs.snapshot import BY_ID, FINDINGS
from lotcheck.jobs.validation import QueueMode, Routine
from lotcheck.operators.findings import FINDING_SCHEMA
from lotcheck.plans.biochar import DEFAULT_SETTINGS, Settings
from lotcheck.reports.audit import row_status
from lotcheck.schema import Sheet, Tables
from lotcheck.sheets import SHEETS
from lotcheck.sources.history import Delivery, run_name
from lotcheck.sources.store import COMPRESSION, Store
from lotcheck.sources.tables import (
    build_per_sheet,
    raw_table_name,
    read_cleaned,
    read_sheets,
)

ACCUMULATED = "accumulated"
INCREMENTAL = Routine("plain", BY_ID, QueueMode.UNSEEN)
BATCH_BYTES = 64 << 30

_INGESTED_BY = "taken_by"


def read_landing_stream(
    spark: SparkSession,
    landing_folder: str,
    sheet: Sheet,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Read one sheet's landing folder as a stream.

    A backlog is split into micro-batches of about ``batch_bytes``, so a failure replays only one.
    """
    reader = spark.readStream.schema(sheet.raw_schema).option(
        "maxBytesPerTrigger", batch_bytes
    )
    return reader.parquet(paths.join(landing_folder, sheet.name))


def run_available_now(writer: DataStreamWriter, store: Store, name: str) -> None:
    """Process all available data, checkpointing progress in the store under ``name``."""
    checkpointed_writer = writer.option(
        "checkpointLocation", store.path("_checkpoints", name)
    )
    query = checkpointed_writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def append_exactly_once(stream: DataFrame, store: Store, name: str) -> DataFrame:
    """Append a stream's new rows to a table exactly once, and return the full table."""
    writer = stream.writeStream.format("parquet").option("compression", COMPRESSION)
    run_available_now(writer.option("path", store.path(name)), store, name)
    return store.read(name, stream.schema)


def ingest_landed_files(
    landing_folder: str, store: Store, sheets: Sequence[Sheet] = SHEETS, run: str = ""
) -> Tables:
    """Append newly landed files to the store's raw sheets, tagging each row with the ingesting run."""

    def ingest_sheet(sheet: Sheet) -> DataFrame:
        stream = read_landing_stream(store.spark, landing_folder, sheet).withColumn(
            _INGESTED_BY, lit(run)
        )
        return append_exactly_once(stream, store, raw_table_name(sheet))

    return build_per_sheet(store.spark, ingest_sheet, sheets)


def run_incremental(
    spark: SparkSession,
    landing_folder: str,
    output_folder: str,
    run_time: datetime,
    job_config: Routine = INCREMENTAL,
    settings: Settings = DEFAULT_SETTINGS,
) -> IncrementalRun:
    """Ingest new files and validate the affected records. ``run_time`` must increase with each call.

    The result is the same as validating all accumulated rows: a late bag resolves an earlier orphan
    or reconciles an earlier batch, and a future date becomes valid once the run date reaches it.
    """
    store = Store(spark, output_folder)
    job_config = replace(job_config, job=f"incremental-{job_config.job}")
    run = IncrementalRun(store, run_time, job_config, settings)

    def load_new_rows() -> Delivery:
        """Return new rows, including any that a failed run ingested but never wrote to the history."""
        raw_tables = ingest_landed_files(
            landing_folder, store.subfolder(ACCUMULATED), run=run_name(run_time)
        )
        recorded_runs = run.history.runs()
        is_new = col(_INGESTED_BY) > recorded_runs[-1] if recorded_runs else lit(True)
        return Delivery({name: df.filter(is_new) for name, df in raw_tables.items()})

    run.execute(load_new_rows)
    return run


def landed_row_status(store: Store) -> DataFrame:
    """Return every accumulated row with its finding count and whether the last run kept it."""
    sheets = read_sheets(store.subfolder(ACCUMULATED))
    return row_status(sheets, read_cleaned(store), store.read(FINDINGS, FINDING_SCHEMA))
