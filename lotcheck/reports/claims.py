"""Eligibility of scans for carbon storage claims, and monthly claim totals."""

from __future__ import annotations

from pyspark.sql import DataFrame

from lotcheck.functions.cells import TOTAL_TYPE, is_filled, or_empty
from lotcheck.functions.measures import total
from lotcheck.functions.sql import Sql
from lotcheck.operators.frames import aggregate, alias_exprs
from lotcheck.operators.joins import lookup_join, estimate_key_counts
from lotcheck.operators.lookups import deduplicate_by_key
from lotcheck.schema import ROW_ID, Tables
from lotcheck.scratch import materialize
from lotcheck.sheets import BAGS, BATCHES, EVENTS, SCANS

_BROKEN_LINK_REASON = (
    "CASE WHEN event_row_id IS NULL THEN 'no_clean_event' WHEN bag_row_id IS NULL THEN"
    " 'no_clean_bag' WHEN batch_row_id IS NULL THEN 'no_clean_batch'"
    " WHEN carbon_content_pct IS NULL THEN 'no_carbon_content' END"
)


def evaluate_scan_claims(cleaned: Tables) -> DataFrame:
    """Join each cleaned scan to its bag, batch and event, and set ``reason`` if it is ineligible.

    Duplicate batches and events resolve to their last row. Each bag is claimed by its first
    eligible scan.
    """
    events = _latest_rows_per_key(
        cleaned[EVENTS.name],
        "application_id",
        "event_row_id",
        claim_month=or_empty("left(string(application_date), 7)"),
        application_type=or_empty("application_type"),
    )
    batches = _latest_rows_per_key(
        cleaned[BATCHES.name],
        "production_id",
        "batch_row_id",
        feedstock_type=or_empty("feedstock_type"),
        carbon_content_pct="carbon_content_pct",
    )
    # Some cleaning routines keep duplicate bag ids, so deduplicate to avoid double-counting claims.
    bags_with_id = cleaned[BAGS.name].filter(is_filled("bag_id"))
    bags = bags_with_id.selectExpr("bag_id", "production_id", f"{ROW_ID} AS bag_row_id")
    bag_batches = lookup_join(
        deduplicate_by_key(bags, ["bag_id"], "bag_row_id", last=True),
        batches,
        ["production_id"],
        "left",
        estimate_key_counts(bags, ["production_id"]),
    )
    transport_co2e = (
        "nvl(biomass_emission_transport, 0) + nvl(biochar_emission_transport, 0)"
    )
    scans = cleaned[SCANS.name].selectExpr(
        ROW_ID,
        "bag_id",
        "application_id",
        *alias_exprs(
            applied_kg="bag_weight", gross_co2e="co2e_persistent_excl_transport"
        ),
        f"{transport_co2e} AS transport_co2e",
    )
    scan_events = lookup_join(scans, events, ["application_id"], "left")
    enriched = lookup_join(
        scan_events,
        bag_batches,
        ["bag_id"],
        "left",
        estimate_key_counts(scans, ["bag_id"]),
    )
    enriched = materialize(
        enriched.selectExpr("*", f"{_BROKEN_LINK_REASON} AS broken_link")
    )
    first_claims = aggregate(
        enriched.filter("broken_link IS NULL"), ["bag_id"], claim=f"min({ROW_ID})"
    )
    reason = f"coalesce(broken_link, IF({ROW_ID} > claim, 'already_claimed', NULL)) AS reason"
    evaluated = lookup_join(enriched, first_claims, ["bag_id"], "left").selectExpr(
        "*", reason
    )
    return evaluated.drop("broken_link", "claim")


def monthly_statement(ledger: DataFrame) -> DataFrame:
    """Aggregate claims by month, application type and feedstock, gross and net of transport."""
    gross = total("gross_co2e")
    transport = total("transport_co2e")
    return aggregate(
        ledger,
        ["claim_month", "application_type", "feedstock_type"],
        bags="count(*)",
        batches="count(DISTINCT production_id)",
        events="count(DISTINCT application_id)",
        applied_kg=total("applied_kg"),
        gross_co2e=gross,
        transport_co2e=transport,
        net_co2e=f"CAST({gross} - {transport} AS {TOTAL_TYPE})",
    )


def _latest_rows_per_key(
    activities: DataFrame, key: str, row_id_alias: str, **columns: Sql
) -> DataFrame:
    rows = activities.filter(is_filled("activity_id")).selectExpr(
        f"activity_id AS {key}", f"{ROW_ID} AS {row_id_alias}", *alias_exprs(**columns)
    )
    return deduplicate_by_key(rows, [key], row_id_alias, last=True)
