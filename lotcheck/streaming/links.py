"""Run both reconciliation streams on one landing folder, allowing for late-arriving parent records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lotcheck import paths
from lotcheck.operators.frames import aggregate, alias_exprs, union_by_name
from lotcheck.operators.lookups import aggregate_metrics_by_key
from lotcheck.plans.biochar import DEFAULT_SETTINGS, Settings
from lotcheck.reports.traceability import PRODUCED_BAG_KEY
from lotcheck.session import run_concurrently
from lotcheck.sheets import BAGS, BATCHES, SCANS
from lotcheck.sources.store import Store
from lotcheck.sources.tables import read_sheets
from lotcheck.streaming.landing import (
    BATCH_BYTES,
    ingest_landed_files,
    read_landing_stream,
)
from lotcheck.streaming.reconciliation import batch_balances, reconcile_batches
from lotcheck.streaming.scans import check_scans, scan_tallies, suspect_bags

PARENTS = "parents"
FIRST_STATUSES = "FIRST_STATUSES"

_PROCESSED_TALLIES = "_noted_tallies"
_LINK_KEY = ["link", "parent_id"]
_FIRST_STATUS_SCHEMA = "link string, parent_id string, first_status string"
_BAG_STATUS = (
    "CASE WHEN is_orphan THEN 'orphan' WHEN discrepant_scans > 0 THEN 'misweighed'"
    " WHEN applications > 1 THEN 'reused' ELSE 'ok' END"
)


def reconcile_links(
    spark: SparkSession,
    landing_folder: str,
    output_folder: str,
    settings: Settings = DEFAULT_SETTINGS,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Ingest newly landed batches, bags and scans, and return the status of every link.

    Batches and bags are first appended to the sheets stored under ``parents``. The streams then
    validate their new rows and re-evaluate earlier ones whose parent has arrived. ``first_status``
    is the link's status when first seen, which shows how many alerts were only due to late data.
    """
    store = Store(spark, output_folder)
    parents = ingest_landed_files(
        landing_folder, store.subfolder(PARENTS), (BATCHES, BAGS)
    )
    bags, scans = (
        read_landing_stream(spark, landing_folder, s, batch_bytes)
        for s in (BAGS, SCANS)
    )
    run_concurrently(
        spark,
        lambda: reconcile_batches(bags, parents[BATCHES.name], store, settings),
        lambda: check_scans(scans, parents[BAGS.name], store, settings),
    )
    _record_first_statuses(store)
    first_statuses = store.read(FIRST_STATUSES, _FIRST_STATUS_SCHEMA)
    joined_df = union_by_name(
        _joined(*item, first_statuses, "inner")
        for item in _build_link_tables(store).items()
    )
    metric_columns = joined_df.drop(*_LINK_KEY, "first_status", "status").columns
    return joined_df.select(*_LINK_KEY, *metric_columns, "first_status", "status")


def link_statuses(store: Store) -> DataFrame:
    """Return the current link statuses: one row per batch with bags and per bag with scans."""
    return union_by_name(_build_link_tables(store).values())


def _record_first_statuses(store: Store) -> None:
    """Record new links' statuses. Only new scans add bags, so bags are read once per tally version."""
    links = _build_link_tables(store)
    first_statuses = store.read_or_empty(FIRST_STATUSES, _FIRST_STATUS_SCHEMA)
    marker_path = store.path(
        _PROCESSED_TALLIES, str(scan_tallies(store).last_version())
    )
    if store.exists(FIRST_STATUSES) and paths.exists(store.spark, marker_path):
        del links["scan_to_bag"]
    new_links = union_by_name(
        _joined(*item, first_statuses, "left_anti") for item in links.items()
    )
    store.append(
        FIRST_STATUSES, new_links.selectExpr(*_LINK_KEY, "status AS first_status")
    )
    paths.make_folder(store.spark, marker_path)


def _joined(
    link_type: str, links_df: DataFrame, first_statuses: DataFrame, how: str
) -> DataFrame:
    """Join one link type to its first statuses. The links are partitioned by parent, so need no shuffle."""
    statuses_for_type = first_statuses.filter(first_statuses["link"] == link_type).drop(
        "link"
    )
    return links_df.join(statuses_for_type.hint("merge"), "parent_id", how)


def _build_link_tables(store: Store) -> dict[str, DataFrame]:
    batch_links = (
        batch_balances(store)
        .read()
        .selectExpr(
            *alias_exprs(
                link="'bag_to_batch'",
                parent_id="production_id",
                child_rows="bags",
                parent_kg="declared_kg",
                discrepant_scans="bigint(NULL)",
                status="status",
            )
        )
    )
    metrics = {"produced": PRODUCED_BAG_KEY.last(BAGS["weight"].value)}
    produced_weights = aggregate_metrics_by_key(
        read_sheets(store.subfolder(PARENTS), [BAGS]), ["bag_id"], metrics
    )
    scan_counts = aggregate(
        scan_tallies(store).read(), ["bag_id"], child_rows="sum(scans)"
    )
    suspects = suspect_bags(store).read()
    joined_df = scan_counts.join(produced_weights, "bag_id", "left").join(
        suspects, "bag_id", "left"
    )
    bag_links = joined_df.selectExpr(
        *alias_exprs(
            link="'scan_to_bag'",
            parent_id="bag_id",
            child_rows="child_rows",
            parent_kg="produced",
            discrepant_scans="coalesce(discrepant_scans, 0)",
            status=_BAG_STATUS,
        )
    )
    return {"bag_to_batch": batch_links, "scan_to_bag": bag_links}
