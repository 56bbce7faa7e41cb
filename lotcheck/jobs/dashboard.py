"""Build the dashboard tables from a validation run's output folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lotcheck.functions.measures import mean, total
from lotcheck.jobs.snapshot import BATCH_FINDINGS, FINDINGS
from lotcheck.operators.findings import FINDING_SCHEMA
from lotcheck.operators.frames import aggregate, count_rows, alias_exprs, union_by_name
from lotcheck.plans.biochar import DEFAULT_SETTINGS, Settings
from lotcheck.reports import applications, audit, production
from lotcheck.reports.production import BatchFilter
from lotcheck.schema import ROW_ID, Tables
from lotcheck.scratch import materialize
from lotcheck.sheets import BAGS, BATCHES, EVENTS, SCANS
from lotcheck.sources.store import Builders, Store
from lotcheck.sources.tables import read_cleaned

HEADLINE = "headline"


def refresh_dashboard(
    spark: SparkSession,
    cleaned_folder: str,
    filters: BatchFilter,
    settings: Settings = DEFAULT_SETTINGS,
) -> dict[str, DataFrame]:
    """Overwrite all tables under ``dashboard`` in the cleaned folder and return them by name.

    The filters apply to batches and their bags. Applications, anomalies and trends are unfiltered.
    """
    store = Store(spark, cleaned_folder)
    cleaned = read_cleaned(store)
    findings = store.read(FINDINGS, FINDING_SCHEMA)
    batch_findings = store.read(BATCH_FINDINGS, audit.BATCH_COUNTS_SCHEMA)
    batches = cleaned[BATCHES.name]
    filtered_batches = materialize(
        filters.apply(batches).select(ROW_ID, *production.REPORTED_COLUMNS)
    )
    return store.subfolder("dashboard").replace_all(
        {
            "filter_options": lambda: production.filter_options(batches),
            **_production_tab_builders(filtered_batches),
            **_application_tab_builders(
                cleaned[EVENTS.name], cleaned[SCANS.name], settings
            ),
            HEADLINE: lambda: build_headline_metrics(cleaned, filtered_batches),
            "row_counts": lambda: count_rows(cleaned).unpivot(
                [], None, "sheet", "rows"
            ),
            **_anomaly_tab_builders(findings),
            **_trend_tab_builders(batches, batch_findings),
        }
    )


def build_headline_metrics(cleaned: Tables, batches: DataFrame) -> DataFrame:
    """Return one row with the output, CO2e, efficiency and bag count of the given batches.

    The application totals cover all application events.
    """
    metric_dfs = [
        batches.selectExpr(
            "biochar_amount_kg",
            "co2e_persistent",
            *alias_exprs(efficiency=production.EFFICIENCY, is_batch="true"),
        ),
        production.filter_bags_by_batches(cleaned[BAGS.name], batches).selectExpr(
            "true AS is_bag"
        ),
        cleaned[EVENTS.name].select("total_weight", "number_of_bags"),
    ]
    return aggregate(
        union_by_name(metric_dfs),
        batches="count(is_batch)",
        biochar_kg=total("biochar_amount_kg"),
        co2e_kg=total("co2e_persistent"),
        co2e_tonnes=f"double({total('co2e_persistent')}) / 1000",
        mean_efficiency_pct=mean("efficiency"),
        bags="count(is_bag)",
        applied_kg=total("total_weight"),
        applied_bags="coalesce(sum(number_of_bags), 0)",
    )


def _production_tab_builders(batches: DataFrame) -> Builders:
    return {
        "production_trend": lambda: production.production_trend(batches),
        "carbon_ranking": lambda: production.carbon_ranking(batches),
        "feedstock_efficiency": lambda: production.feedstock_efficiency(batches),
        "feedstock_share": lambda: production.feedstock_share(batches),
        "operator_co2e": lambda: production.operator_co2e(batches),
        "batch_detail": lambda: production.batch_detail(batches),
    }


def _application_tab_builders(
    events: DataFrame, scans: DataFrame, settings: Settings
) -> Builders:
    allowed_types = settings.application_types
    return {
        "application_summary": lambda: applications.type_summary(events, allowed_types),
        "applied_weight_histogram": lambda: applications.weight_histogram(scans),
        "application_events": lambda: applications.event_list(events, allowed_types),
        "bags_per_application": lambda: applications.bags_per_event(scans),
    }


def _anomaly_tab_builders(findings: DataFrame) -> Builders:
    return {
        "finding_totals": lambda: audit.finding_totals(findings),
        "findings_by_type": lambda: audit.findings_by_type(findings),
        "findings_by_sheet": lambda: audit.findings_by_sheet(findings),
    }


def _trend_tab_builders(batches: DataFrame, batch_findings: DataFrame) -> Builders:
    return {
        "carbon_scatter": lambda: production.carbon_scatter(batches),
        "carbon_co2e_trend": lambda: production.carbon_trend(batches),
        "anomaly_risk_trend": lambda: audit.anomaly_risk_trend(batch_findings),
    }
