"""Yield and carbon reports on production batches.

Unless a function says otherwise, ``batches`` are typed rows, cleaned or not. Feedstocks and users
are grouped exactly as entered, without normalization, so misspellings remain visible.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, broadcast, col, desc_nulls_last

from lotcheck.functions.cells import (
    NUMBER_TYPE,
    date_from_id,
    has_date_between,
    is_filled,
    or_empty,
)
from lotcheck.functions.labels import operator_label, extract_operator_tag, short_id
from lotcheck.functions.measures import mean, ratio_pct, share_pct, total
from lotcheck.functions.sql import as_rows, literal, record
from lotcheck.operators.frames import (
    aggregate,
    drop_incomplete_rows,
    alias_exprs,
    union_by_name,
)
from lotcheck.operators.joins import lookup_join
from lotcheck.operators.ranking import POSITION_COLUMN, with_row_position
from lotcheck.operators.routing import flag_valid_rows
from lotcheck.operators.stats import compute_correlation, fit_linear_trend
from lotcheck.schema import RECORD_MONTH, ROW_ID
from lotcheck.sheets import BATCHES

CARBON_TREND_POINTS = 50
REPORTED_COLUMNS = (
    "username",
    "activity_id",
    "biochar_amount_kg",
    "number_of_bags",
    "carbon_content_pct",
    "feedstock_type",
    "feedstock_amount",
    "co2e_persistent",
)

EFFICIENCY = ratio_pct("biochar_amount_kg", "feedstock_amount")
BATCH_DATE = date_from_id("activity_id")


@dataclass(frozen=True)
class BatchFilter:
    """Dashboard filters for batches. Empty lists and unset date bounds are ignored.

    Either user filter drops batches without a user, and either date bound drops undated batches.
    If the table is partitioned by month, the date bounds also prune partitions.
    """

    feedstocks: Sequence[str] = ()
    users: Sequence[str] = ()
    excluded_users: Sequence[str] = ()
    first_date: date | None = None
    last_date: date | None = None

    def apply(self, batches: DataFrame) -> DataFrame:
        if self.feedstocks:
            batches = batches.filter(col("feedstock_type").isin(*self.feedstocks))
        if self.users:
            batches = batches.filter(col("username").isin(*self.users))
        if self.excluded_users:
            batches = batches.filter(~col("username").isin(*self.excluded_users))
        if self.first_date or self.last_date:
            bounds = self.first_date or date.min, self.last_date or date.max
            batches = batches.filter(has_date_between("activity_id", *bounds))
            if RECORD_MONTH in batches.columns:
                months = (bound.isoformat()[:7] for bound in bounds)
                batches = batches.filter(col(RECORD_MONTH).between(*months))
        return batches


def enrich_batches(batches: DataFrame) -> DataFrame:
    """Add conversion efficiency, the date from the id, the operator, and a missing-carbon flag."""
    return batches.selectExpr(
        "*",
        *alias_exprs(
            efficiency_pct=f"double({EFFICIENCY})",
            batch_date=BATCH_DATE,
            operator_tag=extract_operator_tag("username"),
            has_anomaly="carbon_content_pct IS NULL",
        ),
    )


def filter_options(batches: DataFrame) -> DataFrame:
    """Return the filter options: feedstocks and users sorted as strings, and the date range."""
    date_string = f"string({BATCH_DATE})"
    option_exprs = {
        "feedstock": "feedstock_type",
        "username": "username",
        "date": date_string,
    }
    options = batches.selectExpr(
        as_rows(
            record(filter_name=literal(name), option_value=expr)
            for name, expr in option_exprs.items()
        )
    )
    numbered = with_row_position(
        options.dropna().distinct(), ["filter_name", "option_value"]
    )
    per_filter = aggregate(
        numbered,
        ["filter_name"],
        skipped=f"min({POSITION_COLUMN}) - 1",
        first_date="min(option_value)",
        last_date="max(option_value)",
    )
    # Safe to broadcast: one row per filter, so three at most.
    list_options = numbered.filter("filter_name <> 'date'").join(
        broadcast(per_filter), "filter_name"
    )
    date_bounds = as_rows(
        record(filter_name=literal(bound), option_value=bound, row_position=literal(1))
        for bound in ("first_date", "last_date")
    )
    return union_by_name(
        [
            list_options.selectExpr(
                "filter_name",
                "option_value",
                f"{POSITION_COLUMN} - skipped AS {POSITION_COLUMN}",
            ),
            per_filter.filter("filter_name = 'date'").selectExpr(date_bounds),
        ]
    )


def batch_detail(batches: DataFrame) -> DataFrame:
    """Build the dashboard's batch table. A batch without carbon content is ``critical``."""
    return enrich_batches(batches).selectExpr(
        ROW_ID,
        "activity_id",
        "batch_date",
        "feedstock_type",
        "biochar_amount_kg",
        "carbon_content_pct",
        "co2e_persistent",
        "efficiency_pct",
        "number_of_bags",
        *alias_exprs(operator_label=operator_label("username"), critical="has_anomaly"),
    )


def filter_bags_by_batches(bags: DataFrame, batches: DataFrame) -> DataFrame:
    """Return the bags that belong to the given batches, using a semi join to avoid fan-out."""
    batch_ids = batches.filter(is_filled("activity_id")).selectExpr(
        "activity_id AS production_id"
    )
    return lookup_join(
        bags, batch_ids.distinct(), ["production_id"], "left_semi"
    ).select(*bags.columns)


def sequestration(batches: DataFrame) -> DataFrame:
    """Select each batch's output, persistent CO2e and carbon content. CO2e is never derived."""
    metric_columns = ("biochar_amount_kg", "co2e_persistent", "carbon_content_pct")
    return batches.select(ROW_ID, "activity_id", "feedstock_type", *metric_columns)


def production_trend(batches: DataFrame) -> DataFrame:
    """Return output and CO2e per batch, numbered in date order with undated batches last."""
    columns = (
        "batch_date",
        "activity_id",
        "feedstock_type",
        "biochar_amount_kg",
        "co2e_persistent",
    )
    order_by = [asc_nulls_last("batch_date"), asc_nulls_last("activity_id"), ROW_ID]
    numbered = with_row_position(
        enrich_batches(batches).select(ROW_ID, *columns), order_by
    )
    return numbered.select(ROW_ID, POSITION_COLUMN, *columns)


def carbon_ranking(batches: DataFrame) -> DataFrame:
    """Rank all batches by descending carbon content, nulls last."""
    order_by = [
        desc_nulls_last("carbon_content_pct"),
        asc_nulls_last("activity_id"),
        ROW_ID,
    ]
    projected = batches.select(
        ROW_ID, "activity_id", "feedstock_type", "carbon_content_pct"
    )
    return with_row_position(projected, order_by).selectExpr(
        ROW_ID,
        POSITION_COLUMN,
        "activity_id",
        f"{short_id('activity_id')} AS short_id",
        "feedstock_type",
        "carbon_content_pct",
        "carbon_content_pct IS NULL AS is_missing",
        f"CAST(coalesce(carbon_content_pct, 0) AS {NUMBER_TYPE}) AS display_pct",
    )


def feedstock_metrics(batches: DataFrame) -> DataFrame:
    """Compute means and totals per feedstock. Conversion averages the rounded per-batch ratios."""
    return aggregate(
        batches.filter("feedstock_type IS NOT NULL").selectExpr(
            "*", f"{EFFICIENCY} AS conversion"
        ),
        ["feedstock_type"],
        mean_conversion_pct=mean("conversion"),
        total_biochar_kg=total("biochar_amount_kg"),
        mean_carbon_pct=mean("carbon_content_pct"),
        total_co2e=total("co2e_persistent"),
        batches="count(activity_id)",
    )


def feedstock_efficiency(batches: DataFrame) -> DataFrame:
    """Return ``feedstock_metrics`` ranked by descending mean conversion."""
    metrics = feedstock_metrics(batches)
    ranked = with_row_position(
        metrics, [desc_nulls_last("mean_conversion_pct"), "feedstock_type"]
    )
    return ranked.select("feedstock_type", POSITION_COLUMN, *metrics.columns[1:])


def best_feedstocks(metrics: DataFrame) -> DataFrame:
    """From per-feedstock metrics, select the top feedstock by conversion and by carbon content."""
    criteria = as_rows(
        record(criterion=literal(name), mean_pct=f"mean_{name}_pct")
        for name in ("conversion", "carbon")
    )
    candidates = metrics.selectExpr(criteria, "feedstock_type", "batches").dropna()
    best = "min_by((feedstock_type, mean_pct, batches), (-mean_pct, feedstock_type))"
    return aggregate(candidates, ["criterion"], best=best).select("criterion", "best.*")


def feedstock_share(batches: DataFrame) -> DataFrame:
    """Compute each feedstock's output and share of the total, ignoring null feedstocks."""
    with_feedstock = batches.filter("feedstock_type IS NOT NULL")
    output = aggregate(
        with_feedstock, ["feedstock_type"], biochar_kg=total("biochar_amount_kg")
    )
    grand_total = aggregate(output, overall="sum(biochar_kg)").scalar()
    return output.withColumn("overall", grand_total).selectExpr(
        *output.columns, f"{share_pct('biochar_kg', 'overall')} AS share_pct"
    )


def operator_co2e(batches: DataFrame) -> DataFrame:
    """Compute total persistent CO2e and batch count per user."""
    return aggregate(
        batches.filter("username IS NOT NULL"),
        ["username"],
        operator_label=operator_label("username"),
        total_co2e=total("co2e_persistent"),
        batches="count(activity_id)",
    )


def batch_size_correlation(batches: DataFrame) -> DataFrame:
    """Compute the correlation between bag count and conversion efficiency."""
    return compute_correlation(
        enrich_batches(batches), "number_of_bags", "efficiency_pct"
    )


def carbon_scatter(batches: DataFrame) -> DataFrame:
    """Return the batches that have both a carbon content and a CO2e value."""
    return drop_incomplete_rows(
        sequestration(batches), ["carbon_content_pct", "co2e_persistent"]
    )


def carbon_trend(batches: DataFrame) -> DataFrame:
    """Fit a linear trend of persistent CO2e against carbon content."""
    trend = fit_linear_trend(
        batches, "carbon_content_pct", "co2e_persistent", CARBON_TREND_POINTS
    )
    return trend.withColumnsRenamed({"x": "carbon_pct", "fitted": "fitted_co2e"})


def withheld_co2e(raw_batches: DataFrame, findings: DataFrame) -> DataFrame:
    """Count batches and sum CO2e per feedstock, split by cleaning outcome.

    A batch is kept, withheld for missing carbon content, or withheld for another reason. Negative
    and unparseable CO2e values count as zero.
    """
    is_carbon_missing = BATCHES["carbon_content_pct"].is_missing
    classified = flag_valid_rows(raw_batches, BATCHES, findings).selectExpr(
        *alias_exprs(
            feedstock_type=or_empty("feedstock_type"),
            co2e=f"greatest({BATCHES['co2e_persistent'].value}, 0)",
            fate=f"IF(is_kept, 'kept', IF({is_carbon_missing}, 'no_carbon', 'other'))",
        )
    )
    outcomes = ("kept", "no_carbon", "other")
    return aggregate(
        classified,
        ["feedstock_type"],
        **{
            f"{outcome}_batches": f"count_if(fate = '{outcome}')"
            for outcome in outcomes
        },
        **{
            f"{outcome}_co2e": total(f"IF(fate = '{outcome}', co2e, NULL)")
            for outcome in outcomes
        },
    )
