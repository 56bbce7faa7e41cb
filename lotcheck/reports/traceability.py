"""Batch-to-bag-to-field traceability reports. Ids are compared exactly; blank ids never match."""

from __future__ import annotations

from pyspark.sql import DataFrame

from lotcheck.functions.cells import TOTAL_TYPE, is_filled
from lotcheck.functions.sql import Sql, literal
from lotcheck.operators.components import find_linked_groups
from lotcheck.operators.frames import aggregate, alias_exprs, union_by_name
from lotcheck.operators.joins import lookup_join, estimate_key_counts
from lotcheck.operators.lookups import (
    JoinKey,
    aggregate_metrics_by_key,
    get_distinct_key_owners,
    deduplicate_by_key,
    value_if_has_record_id,
)
from lotcheck.schema import ROW_ID, Sheet, Tables
from lotcheck.sheets import BAGS, BATCHES, EVENTS, SCANS

BATCH_KEY = JoinKey.of(BATCHES, "activity_id")
PRODUCED_BAG_KEY = JoinKey.of(BAGS, "bag_id")
SCANNED_BAG_KEY = JoinKey.of(SCANS, "bag_id")

# Link name -> (child sheet, foreign key column, parent sheet whose record id it references).
FOREIGN_KEYS = {
    "bag_to_batch": (BAGS, "production_id", BATCHES),
    "scan_to_bag": (SCANS, "bag_id", BAGS),
    "scan_to_event": (SCANS, "application_id", EVENTS),
}


def bag_application_pairs(scans_df: DataFrame) -> DataFrame:
    """Return the distinct (bag, application) pairs in the scans."""
    return get_distinct_key_owners(scans_df, SCANNED_BAG_KEY, "application_id")


def reused_scans(scans_df: DataFrame) -> DataFrame:
    """Return the scans of bags used in multiple applications, with the exact application count."""
    counts_df = aggregate(
        bag_application_pairs(scans_df), ["bag_id"], applications="count(*)"
    )
    return lookup_join(
        scans_df, counts_df.filter("applications > 1"), ["bag_id"], "inner"
    )


def bag_register(raw_tables: Tables) -> DataFrame:
    """Return the row counts, latest weight and applications of each bag id in either raw bag sheet.

    The application ids are collected into a single array, so they come from distinct pairs rather
    than individual scans. No rule depends on this array.
    """
    metrics = {
        "production_rows": PRODUCED_BAG_KEY.count(),
        "produced_weight": PRODUCED_BAG_KEY.last(BAGS["weight"].value),
    }
    scans_df = raw_tables[SCANS.name].filter(SCANNED_BAG_KEY.is_filled)
    applied_df = aggregate(
        aggregate(scans_df, ["bag_id", "application_id"], scans="count(*)"),
        ["bag_id"],
        scans="sum(scans)",
        ids="sort_array(collect_list(nullif(application_id, '')))",
    )
    return (
        aggregate_metrics_by_key(raw_tables, ["bag_id"], metrics)
        .join(applied_df, "bag_id", "full")
        .selectExpr(
            "bag_id",
            *alias_exprs(
                production_rows="coalesce(production_rows, 0)",
                produced_weight="produced_weight",
                applied_rows="coalesce(scans, 0)",
                applications="coalesce(bigint(array_size(ids)), 0)",
                application_ids="coalesce(ids, CAST(array() AS array<string>))",
            ),
        )
    )


def mass_balance(raw_tables: Tables) -> DataFrame:
    """Return the declared, bagged, applied and remaining mass of each batch id in any raw sheet."""
    bagged_key = JoinKey.of(BAGS, "production_id")
    applied_key = JoinKey.of(SCANS, "production_id")
    bag_weight = value_if_has_record_id(BAGS, "weight")
    scan_weight = value_if_has_record_id(SCANS, "bag_weight")
    metrics = {
        "batch_rows": BATCH_KEY.count(),
        "declared_kg": BATCH_KEY.last(BATCHES["biochar_amount_kg"].value),
        "bagged_rows": bagged_key.count(bag_weight),
        "bagged": bagged_key.total(bag_weight),
        "applied_rows": applied_key.count(scan_weight),
        "applied": applied_key.total(scan_weight),
    }
    return aggregate_metrics_by_key(raw_tables, ["batch_id"], metrics).selectExpr(
        "batch_id",
        "batch_rows",
        "declared_kg",
        "bagged_rows",
        "coalesce(bagged, 0) AS bagged_kg",
        "applied_rows",
        "coalesce(applied, 0) AS applied_kg",
        f"CAST(coalesce(bagged, 0) - coalesce(applied, 0) AS {TOTAL_TYPE}) AS remaining_kg",
    )


def trace_scans(raw_tables: Tables) -> DataFrame:
    """Join each raw scan to its bag, the bag's batch and its event; report the first broken link.

    A duplicated id resolves to its latest row.
    """
    bags_df = _latest_rows_per_key(
        raw_tables, BAGS, "bag_id", "bag_row_id", bag_batch="production_id"
    )
    batches_df = _latest_rows_per_key(
        raw_tables,
        BATCHES,
        "bag_batch",
        "batch_row_id",
        feedstock_type="feedstock_type",
        carbon_content_pct=BATCHES["carbon_content_pct"].value,
    )
    events_df = _latest_rows_per_key(
        raw_tables,
        EVENTS,
        "application_id",
        "event_row_id",
        application_type="application_type",
        application_date=EVENTS["application_date"].value,
    )
    scans_df = raw_tables[SCANS.name].select(
        ROW_ID, "bag_id", "application_id", "production_id"
    )
    batch_ids_df = raw_tables[BAGS.name].selectExpr("production_id AS bag_batch")
    batch_key_counts = estimate_key_counts(batch_ids_df, ["bag_batch"])
    bag_batches_df = lookup_join(
        bags_df, batches_df, ["bag_batch"], "left", batch_key_counts
    )
    scan_events_df = lookup_join(scans_df, events_df, ["application_id"], "left")
    traced_df = lookup_join(
        scan_events_df,
        bag_batches_df,
        ["bag_id"],
        "left",
        estimate_key_counts(scans_df, ["bag_id"]),
    )
    status = (
        "CASE WHEN bag_row_id IS NULL THEN 'no_bag' WHEN batch_row_id IS NULL THEN 'no_batch'"
        " WHEN event_row_id IS NULL THEN 'no_event'"
        f" WHEN {is_filled('production_id')} AND production_id <> bag_batch THEN 'batch_conflict'"
        " ELSE 'complete' END"
    )
    return traced_df.selectExpr(
        ROW_ID,
        "bag_id",
        "application_id",
        "bag_row_id",
        "batch_row_id",
        "IF(batch_row_id IS NULL, NULL, bag_batch) AS batch_id",
        "feedstock_type",
        "carbon_content_pct",
        "event_row_id",
        "application_type",
        "application_date",
        f"{status} AS trace_status",
    )


def dangling_references(raw_tables: Tables, cleaned_tables: Tables) -> DataFrame:
    """Find orphaned foreign keys in the cleaned tables, and whether cleaning removed the parent."""
    link_dfs = []
    for link, (child, foreign_key, parent) in FOREIGN_KEYS.items():
        id_sources = (
            (cleaned_tables[child.name], foreign_key, "child"),
            (cleaned_tables[parent.name], parent.record_id, "kept"),
            (raw_tables[parent.name], parent.record_id, "entered"),
        )
        ids_df = union_by_name(
            df.selectExpr(f"{id_col} AS parent_id", f"true AS {flag_col}")
            for df, id_col, flag_col in id_sources
        )
        counts_df = aggregate(
            ids_df.filter(is_filled("parent_id")),
            ["parent_id"],
            child_rows="count(child)",
            kept="count(kept)",
            cause="IF(count(entered) > 0, 'removed', 'never_entered')",
        )
        dangling_df = counts_df.filter("child_rows > 0 AND kept = 0")
        link_dfs.append(
            dangling_df.selectExpr(f"{literal(link)} AS link", "*").drop("kept")
        )
    return union_by_name(link_dfs)


def linked_applications(scans_df: DataFrame) -> DataFrame:
    """Group applications that share bags into connected components, each reviewable as one case."""
    groups_df = find_linked_groups(
        bag_application_pairs(scans_df), "bag_id", "application_id"
    )
    return groups_df.withColumnRenamed("shared_keys", "shared_bags")


def _latest_rows_per_key(
    tables: Tables, sheet: Sheet, key_alias: str, row_id_alias: str, **columns: Sql
) -> DataFrame:
    """Select ``columns`` from the latest row per record id, renaming that id to ``key_alias``."""
    record_id = sheet[sheet.record_id]
    df = tables[sheet.name].filter(record_id.is_filled)
    projected_df = df.selectExpr(
        *alias_exprs(**{key_alias: record_id.cell, row_id_alias: ROW_ID}, **columns)
    )
    return deduplicate_by_key(projected_df, [key_alias], row_id_alias, last=True)
