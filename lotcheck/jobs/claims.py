"""Carbon claim job: report CO2e for each applied or sold bag whose linked records are all valid."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lotcheck.reports import claims
from lotcheck.scratch import materialize
from lotcheck.sources.store import Store
from lotcheck.sources.tables import read_cleaned

CLAIM_LEDGER = "CLAIM_LEDGER"
UNCLAIMED_SCANS = "UNCLAIMED_SCANS"
CLAIM_STATEMENT = "CLAIM_STATEMENT"


def write_claim_tables(spark: SparkSession, cleaned_folder: str) -> DataFrame:
    """Write the claim tables to a run's cleaned folder and return the monthly statement.

    Each cleaned scan goes either to the ledger or to the unclaimed scans table with a rejection
    reason. The statement is aggregated from the persisted ledger.
    """
    store = Store(spark, cleaned_folder)
    evaluated_scans = materialize(claims.evaluate_scan_claims(read_cleaned(store)))
    tables = store.replace_all(
        {
            CLAIM_LEDGER: lambda: evaluated_scans.filter("reason IS NULL").drop(
                "reason"
            ),
            UNCLAIMED_SCANS: lambda: evaluated_scans.filter("reason IS NOT NULL"),
        }
    )
    return store.replace(
        CLAIM_STATEMENT, claims.monthly_statement(tables[CLAIM_LEDGER])
    )
