"""Stock levels of bags that have been filled but not yet applied or sold."""

from __future__ import annotations

from pyspark.sql import DataFrame

from lotcheck.functions.cells import TOTAL_TYPE, is_filled, or_empty
from lotcheck.functions.measures import total
from lotcheck.functions.sql import as_rows, record
from lotcheck.operators.frames import aggregate, alias_exprs
from lotcheck.operators.lookups import aggregate_metrics_by_key
from lotcheck.reports.traceability import SCANNED_BAG_KEY
from lotcheck.sheets import SCANS


def monthly_stock(bags: DataFrame, scans: DataFrame) -> DataFrame:
    """Compute inflow, outflow and closing stock, in bags and kilograms, per feedstock and month.

    Months without a stock movement are omitted. ``bags`` are cleaned, so their ids are unique;
    ``scans`` are raw, since even an invalid scan shows that the bag has left stock. A bag leaves
    at its earliest scan, but never before it was filled.
    """
    scan_metrics = {
        "scans": SCANNED_BAG_KEY.count(),
        "first_scan": SCANNED_BAG_KEY.lowest(SCANS["entry_time"].value),
    }
    valid_bags = bags.filter(f"{is_filled('bag_id')} AND entry_time IS NOT NULL")
    with_scans = valid_bags.join(
        aggregate_metrics_by_key({SCANS.name: scans}, ["bag_id"], scan_metrics),
        "bag_id",
        "left",
    )
    outbound_time = "IF(scans > 0, greatest(entry_time, first_scan), NULL)"
    movement_structs = [
        record(is_in="true", moved_at="entry_time"),
        record(is_in="false", moved_at=outbound_time),
    ]
    movements = with_scans.selectExpr(
        "feedstock_type", "weight", as_rows(movement_structs)
    ).dropna(subset="moved_at")
    group_exprs = alias_exprs(
        feedstock_type=or_empty("feedstock_type"), stock_month="trunc(moved_at, 'MM')"
    )
    monthly_totals = aggregate(
        movements.selectExpr("is_in", "weight", *group_exprs),
        ["feedstock_type", "stock_month"],
        bags_in="count_if(is_in)",
        bags_out="count_if(NOT is_in)",
        kg_in=total("IF(is_in, weight, NULL)"),
        kg_out=total("IF(is_in, NULL, weight)"),
    )
    cumulative_window = "OVER (PARTITION BY feedstock_type ORDER BY stock_month)"
    return monthly_totals.selectExpr(
        "*",
        f"sum(bags_in - bags_out) {cumulative_window} AS stock_bags",
        f"CAST(sum(kg_in - kg_out) {cumulative_window} AS {TOTAL_TYPE}) AS stock_kg",
    )
