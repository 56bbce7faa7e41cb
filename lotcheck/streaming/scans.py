"""Validate incoming field scans against the produced bags.

An exact distinct count of a bag's applications requires storing them all. In streaming state, that
would be one unbounded value for a hot key, so they are stored in a table instead, with one tally
per bag, application and scanned weight. Tallies hold no validation result, so a bag can be
re-evaluated when its production record arrives.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame

from lotcheck.functions.cells import NUMBER_TYPE
from lotcheck.functions.measures import exceeds_tolerance
from lotcheck.operators.bloom import SMALL_FILTER_WORDS, apply_bloom_filter
from lotcheck.operators.frames import aggregate, alias_exprs, union_by_name
from lotcheck.operators.joins import lookup_join
from lotcheck.plans.biochar import DEFAULT_SETTINGS, Settings
from lotcheck.reports.traceability import PRODUCED_BAG_KEY, SCANNED_BAG_KEY
from lotcheck.schema import LANDED_AT, ROW_ID
from lotcheck.scratch import IterationCheckpointer
from lotcheck.sheets import BAGS, SCANS
from lotcheck.sources.store import Store
from lotcheck.streaming.parents import run_stream_with_parent
from lotcheck.streaming.upserts import Journal, UpsertTable

SUSPECT_BAGS = "SUSPECT_BAGS"
SCAN_TALLIES = "SCAN_TALLIES"

_COUNTS_SCHEMA = "bag_id string, scans bigint, first_row_id bigint"
_IS_SUSPECT = "is_orphan OR discrepant_scans > 0 OR applications > 1"


def suspect_bags(store: Store) -> UpsertTable:
    """Return the table of scanned bags that are orphaned, misweighed or used in multiple applications."""
    schema = f"{_COUNTS_SCHEMA}, is_orphan boolean, discrepant_scans bigint, applications bigint"
    return UpsertTable(store.subfolder(SUSPECT_BAGS), "bag_id", schema, _IS_SUSPECT)


def scan_tallies(store: Store, compact_every: int = 20) -> Journal:
    """Return the journal of scan counts per bag, application and scanned weight."""
    schema = f"{_COUNTS_SCHEMA}, application_id string, applied {NUMBER_TYPE}"
    return Journal(store.subfolder(SCAN_TALLIES), schema, _merge_tallies, compact_every)


def check_scans(
    scan_stream: DataFrame,
    bags: DataFrame,
    store: Store,
    settings: Settings = DEFAULT_SETTINGS,
    compact_every: int = 20,
) -> DataFrame:
    """Validate new scans against the raw ``bags``, and return all suspect bags.

    Only bags scanned or produced since the last call are evaluated. Late scans are never dropped,
    and each is counted exactly once. Tallies are compacted every ``compact_every`` micro-batches.
    """
    suspects = suspect_bags(store)
    tallies = scan_tallies(store, compact_every)
    bags = bags.select(ROW_ID, "bag_id", "weight", LANDED_AT)
    checkpointer = IterationCheckpointer()

    def evaluate(affected_bags: DataFrame | None) -> DataFrame:
        tallies_df = tallies.read()
        bag_metrics = checkpointer.store(
            _aggregate_per_bag(tallies_df, bags, affected_bags)
        )
        return _evaluate_bags(bag_metrics, tallies_df, settings.weight_tolerance)

    def process_batch(scans: DataFrame, batch_id: int) -> None:
        tallies.write(_merge_tallies(_scans_to_tallies(scans)), batch_id)
        suspects.upsert(evaluate(scans), batch_id)

    writer = scan_stream.writeStream.foreachBatch(process_batch)
    run_stream_with_parent(
        bags,
        writer,
        store,
        SUSPECT_BAGS,
        lambda new_bags: suspects.revise(evaluate(new_bags)),
    )
    checkpointer.release()
    return suspects.read()


def _scans_to_tallies(scans: DataFrame) -> DataFrame:
    return scans.filter(SCANNED_BAG_KEY.is_filled).selectExpr(
        "bag_id",
        *alias_exprs(
            application_id="nullif(application_id, '')",
            applied=SCANS["bag_weight"].value,
        ),
        *alias_exprs(scans="1L", first_row_id=ROW_ID),
    )


def _merge_tallies(tallies: DataFrame) -> DataFrame:
    group_keys = ["bag_id", "application_id", "applied"]
    return aggregate(
        tallies, group_keys, scans="sum(scans)", first_row_id="min(first_row_id)"
    )


def _aggregate_per_bag(
    tallies: DataFrame, bags: DataFrame, affected_bags: DataFrame | None
) -> DataFrame:
    """Compute metrics for every tallied bag, or only for ``affected_bags``, in a single shuffle."""
    weight = PRODUCED_BAG_KEY.last(BAGS["weight"].value)
    bag_exprs = alias_exprs(row_id=ROW_ID, weight=weight.reading, is_produced="true")
    combined_df = union_by_name(
        [
            tallies,
            bags.filter(PRODUCED_BAG_KEY.is_filled).selectExpr("bag_id", *bag_exprs),
        ]
    )
    if affected_bags is not None:
        affected_keys = affected_bags.selectExpr("bag_id", "true AS is_concerned")
        combined_df = union_by_name(
            [
                apply_bloom_filter(
                    combined_df, affected_keys, ["bag_id"], SMALL_FILTER_WORDS
                ),
                affected_keys,
            ]
        )
    bag_metrics = aggregate(
        combined_df,
        ["bag_id"],
        is_wanted="true" if affected_bags is None else "bool_or(is_concerned)",
        tallies="count(scans)",
        scans="sum(scans)",
        first_row_id="min(first_row_id)",
        is_orphan="bool_or(is_produced) IS NULL",
        produced=weight.summary.format("weight"),
        applied="max(applied)",
        applications="count(application_id)",
    )
    return bag_metrics.filter("is_wanted AND tallies > 0").drop("is_wanted")


def _evaluate_bags(
    bag_metrics: DataFrame, tallies: DataFrame, tolerance: Decimal
) -> DataFrame:
    """Return one result per bag in ``bag_metrics``. Valid bags are included to clear stale results.

    The metrics fully describe a bag with one tally, so only bags with several are joined to ``tallies``.
    """
    discrepant_expr = (
        f"IF({exceeds_tolerance('applied', 'produced', tolerance)}, scans, 0)"
    )
    multi_tally_bags = bag_metrics.filter("tallies > 1").select(
        "bag_id", "is_orphan", "produced"
    )
    candidate_tallies = apply_bloom_filter(
        tallies, multi_tally_bags, ["bag_id"], SMALL_FILTER_WORDS
    )
    multi_tally_results = aggregate(
        lookup_join(candidate_tallies, multi_tally_bags, ["bag_id"], "inner"),
        ["bag_id"],
        scans="sum(scans)",
        first_row_id="min(first_row_id)",
        is_orphan="bool_and(is_orphan)",
        discrepant_scans=f"sum({discrepant_expr})",
        applications="count(DISTINCT application_id)",
    )
    single_tally_results = bag_metrics.filter("tallies = 1").selectExpr(
        "*", f"{discrepant_expr} AS discrepant_scans"
    )
    return union_by_name(
        [single_tally_results.select(*multi_tally_results.columns), multi_tally_results]
    )
