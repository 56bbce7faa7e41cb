"""Maintain a running bag total per batch, so that late-arriving bags can resolve a mismatch."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame

from lotcheck.functions.cells import NUMBER_TYPE, TOTAL_TYPE
from lotcheck.functions.measures import abs_difference
from lotcheck.functions.sql import literal
from lotcheck.operators.lookups import (
    JoinKey,
    aggregate_metrics_by_key,
    value_if_has_record_id,
)
from lotcheck.plans.biochar import DEFAULT_SETTINGS, Settings
from lotcheck.reports.traceability import BATCH_KEY
from lotcheck.schema import LANDED_AT, ROW_ID
from lotcheck.scratch import materialize
from lotcheck.sheets import BAGS, BATCHES
from lotcheck.sources.store import Store
from lotcheck.streaming.parents import run_stream_with_parent
from lotcheck.streaming.upserts import UpsertTable

BATCH_BALANCES = "BATCH_BALANCES"

_BALANCE_SCHEMA = (
    f"production_id string, bags bigint, bags_sum {TOTAL_TYPE}, declared_kg {NUMBER_TYPE},"
    " status string"
)


def batch_balances(store: Store) -> UpsertTable:
    """Return the table of bag count, total weight, declared output and status per batch with usable bags."""
    return UpsertTable(
        store.subfolder(BATCH_BALANCES), "production_id", _BALANCE_SCHEMA
    )


def reconcile_batches(
    bag_stream: DataFrame,
    batches: DataFrame,
    store: Store,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Add the new bags to their batches' running totals, and return all balances.

    The state is a count and a sum per batch. There is no watermark, since a bag may arrive months
    late. A batch is compared with the raw ``batches`` whenever its total or its source record changes.
    """
    join_key = JoinKey.of(BAGS, "production_id")
    weight = value_if_has_record_id(BAGS, "weight")
    totals = aggregate_metrics_by_key(
        {BAGS.name: bag_stream},
        ["production_id"],
        {"bags": join_key.count(weight), "bags_sum": join_key.total(weight)},
    )
    metrics = {"declared_kg": BATCH_KEY.last(BATCHES["biochar_amount_kg"].value)}
    declared_df = materialize(
        aggregate_metrics_by_key({BATCHES.name: batches}, ["production_id"], metrics)
    )
    balances = batch_balances(store)

    def compute_balances(totals_df: DataFrame) -> DataFrame:
        joined_df = totals_df.join(declared_df, "production_id", "left")
        return _with_status(joined_df, settings.batch_tolerance_kg)

    def upsert_balances(updated_totals: DataFrame, batch_id: int) -> None:
        balances.upsert(compute_balances(updated_totals.filter("bags > 0")), batch_id)

    def reevaluate(_: DataFrame | None) -> None:
        stored_df = (
            balances.read().drop("status").withColumnRenamed("declared_kg", "before")
        )
        balances.revise(
            compute_balances(stored_df)
            .filter("NOT declared_kg <=> before")
            .drop("before")
        )

    writer = totals.writeStream.outputMode("update").foreachBatch(upsert_balances)
    parent_df = batches.select(ROW_ID, "activity_id", "biochar_amount_kg", LANDED_AT)
    run_stream_with_parent(parent_df, writer, store, BATCH_BALANCES, reevaluate)
    return balances.read()


def _with_status(df: DataFrame, tolerance: Decimal) -> DataFrame:
    return df.selectExpr(
        "*",
        "CASE WHEN declared_kg IS NULL THEN 'undeclared'"
        f" WHEN {abs_difference('bags_sum', 'declared_kg')} <= {literal(tolerance)} THEN 'balanced'"
        " WHEN bags_sum < declared_kg THEN 'short' ELSE 'over' END AS status",
    )
