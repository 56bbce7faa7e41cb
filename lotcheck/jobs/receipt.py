"""Completion marker that lets a restarted run reuse its persisted findings and cleaned tables.

A receipt is valid only while the input files, run parameters and output table files are unchanged.
Without a valid receipt, a restart validates and cleans the sheets again.
"""

from __future__ import annotations

import json
from collections.abc import Iterable
from dataclasses import dataclass
from hashlib import sha256

from pyspark.sql import DataFrame

from lotcheck import paths
from lotcheck.jobs.snapshot import BATCH_FINDINGS, FINDINGS, Snapshot
from lotcheck.reports.audit import RowCounts
from lotcheck.schema import ROW_ID, Tables
from lotcheck.sheets import SHEETS
from lotcheck.sources.store import Store

_RECEIPT_FILE = "_receipt.json"
_PUBLISHED_TABLES = (
    FINDINGS,
    BATCH_FINDINGS,
    *(sheet.cleaned_name for sheet in SHEETS),
)


@dataclass(frozen=True)
class RunReceipt:
    """Completion marker for the tables in ``output``, stored in the run's ``folder``.

    ``source`` is a digest of the input and run parameters, or None if the input is unversioned.
    """

    folder: Store
    output: Store
    sheets: Tables
    source: str | None

    @classmethod
    def of(
        cls, folder: Store, output: Store, sheets: Tables, run_params: object
    ) -> RunReceipt:
        """Capture the input version. Call before reading the data, or a change could be missed."""
        versions = {name: _get_input_version(df) for name, df in sheets.items()}
        source_digest = (
            _compute_digest([run_params, versions]) if all(versions.values()) else None
        )
        return cls(folder, output, sheets, source_digest)

    def issue(self, snapshot: Snapshot) -> Snapshot:
        """Record that all of the snapshot's tables are persisted, and return the snapshot."""
        if self.source:
            row_counts = {
                sheet.name: counts for sheet, counts in snapshot.sizes.items()
            }
            payload = {
                "source": self.source,
                "tables": self._tables(),
                "sizes": row_counts,
            }
            with self.folder.replacing(_RECEIPT_FILE) as staging:
                paths.write_text(staging.spark, staging.folder, json.dumps(payload))
        return snapshot

    def redeem(self) -> Snapshot | None:
        """Return an earlier attempt's snapshot, or None if the receipt is missing or stale."""
        if not (self.source and self.folder.exists(_RECEIPT_FILE)):
            return None
        payload = json.loads(
            paths.read_text(self.folder.spark, self.folder.path(_RECEIPT_FILE))
        )
        if payload["source"] != self.source or payload["tables"] != self._tables():
            return None
        row_counts = {
            sheet: RowCounts(*payload["sizes"][sheet.name]) for sheet in SHEETS
        }
        return Snapshot(
            self.output, self.sheets, self.output.read(FINDINGS), row_counts
        )

    def _tables(self) -> str:
        """Hash the output file names, which identify a version as each Spark write changes them."""
        tables = (
            self.output.read_or_empty(name, f"{ROW_ID} bigint")
            for name in _PUBLISHED_TABLES
        )
        return _compute_digest(
            file for df in tables for file in sorted(df.inputFiles())
        )


def _get_input_version(df: DataFrame) -> str | None:
    """Return a digest of the schema and file versions for a direct Parquet scan, otherwise None.

    Other plans can produce different rows even when their files are unchanged.
    """
    plan = df._jdf.queryExecution().analyzed()
    if plan.nodeName() != "LogicalRelation" or plan.relation().toString() != "parquet":
        return None
    files = sorted(df.inputFiles())
    files_digest = _compute_digest(
        (file, paths.get_file_version(df.sparkSession, file)) for file in files
    )
    return _compute_digest([df.dtypes, files_digest])


def _compute_digest(parts: Iterable[object]) -> str:
    digest = sha256()
    for part in parts:
        digest.update(repr(part).encode())
    return digest.hexdigest()
