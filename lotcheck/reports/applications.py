"""Reports on typed application events and their scanned bags, before or after cleaning."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from lotcheck.functions.labels import application_label, short_id
from lotcheck.functions.measures import total
from lotcheck.functions.sql import is_one_of
from lotcheck.operators.frames import aggregate
from lotcheck.operators.profile import histogram
from lotcheck.operators.ranking import POSITION_COLUMN, with_row_position
from lotcheck.plans.biochar import APPLICATION_TYPES
from lotcheck.schema import ROW_ID


def event_list(
    events: DataFrame, allowed_types: Sequence[str] = APPLICATION_TYPES
) -> DataFrame:
    """Return each event with a short type label. Validity is checked against the raw type value."""
    return events.selectExpr(
        ROW_ID,
        "activity_id",
        f"{application_label('application_type')} AS type_label",
        "number_of_bags",
        "total_weight",
        "application_date",
        f"{is_one_of('application_type', allowed_types)} AS is_valid",
    )


def type_summary(
    events: DataFrame, allowed_types: Sequence[str] = APPLICATION_TYPES
) -> DataFrame:
    """Aggregate events, weight and bags per application type, ranked by descending weight."""
    totals = aggregate(
        events.filter("application_type IS NOT NULL"),
        ["application_type"],
        events="count(activity_id)",
        total_weight=total("total_weight"),
        total_bags="coalesce(sum(number_of_bags), 0)",
        is_valid=is_one_of("application_type", allowed_types),
    )
    ranked = with_row_position(totals, [desc("total_weight"), "application_type"])
    return ranked.select("application_type", POSITION_COLUMN, *totals.columns[1:])


def bags_per_event(scans: DataFrame) -> DataFrame:
    """Return the count and total weight of scanned bags per application id."""
    return aggregate(
        scans.filter("application_id IS NOT NULL"),
        ["application_id"],
        short_id=short_id("application_id"),
        bags="count(bag_id)",
        total_weight=total("bag_weight"),
    )


def weight_histogram(scans: DataFrame) -> DataFrame:
    """Return a histogram of applied bag weights by feedstock, with bins shared across feedstocks."""
    return histogram(scans, "bag_weight", by=["feedstock_type"], name="bags")
