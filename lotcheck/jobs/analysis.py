"""Analysis job: profile the raw sheets, clean them, and build three analytical reports.

The reports cover yield by feedstock, records with the most findings, and the correlation between
batch size and conversion efficiency.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from lotcheck.jobs.snapshot import BY_ID
from lotcheck.jobs.validation import ReportContext, QueueMode, Routine, ValidationRun
from lotcheck.operators.frames import aggregate, alias_exprs, union_by_name
from lotcheck.reports import audit, production, profiles
from lotcheck.session import map_concurrently
from lotcheck.sheets import BAGS, BATCHES, EVENTS
from lotcheck.sources.store import Builders


def raw_profiles(outcome: ReportContext) -> Builders:
    """Return builders for missing cells, bag statistics, bag weights and application types."""
    sheets = outcome.snapshot.sheets
    return {
        "numeric_profile": lambda: profiles.bag_statistics(sheets[BAGS.name]),
        "missing_profile": lambda: profiles.count_missing_cells(sheets),
        "bag_weight_histogram": lambda: profiles.bag_weight_histogram(
            sheets[BAGS.name]
        ),
        "application_type_counts": lambda: profiles.application_type_counts(
            sheets[EVENTS.name]
        ),
    }


def analyses(outcome: ReportContext) -> Builders:
    """Return builders for the three analytical reports."""
    batches = outcome.snapshot.cleaned[BATCHES.name]
    return {
        "feedstock_efficiency": lambda: production.feedstock_efficiency(batches),
        "top_flagged_records": lambda: audit.top_records(outcome.snapshot.findings),
        "batch_size_correlation": lambda: production.batch_size_correlation(batches),
    }


ANALYSIS = Routine("analysis", BY_ID, QueueMode.REPLACE, (raw_profiles, analyses))


def summarize_analysis(run: ValidationRun) -> DataFrame:
    """Summarize a completed analysis run's output in one row. Unavailable metrics are null."""
    run_log = run.log.of_run(run.job, run.run_time)
    report_names = (
        "missing_profile",
        "feedstock_efficiency",
        "top_flagged_records",
        "batch_size_correlation",
    )
    reports = map_concurrently(run.store.spark, report_names, run.reports.read)
    missing_profile, efficiency, top_records, correlation = reports.values()
    worst_record_exprs = alias_exprs(
        worst_record_id="record_id", worst_record_findings="findings"
    )
    metric_dfs = [
        run_log.select("records_in", "records_clean", "anomalies_detected"),
        missing_profile.select("missing_count"),
        production.best_feedstocks(efficiency),
        top_records.filter("row_position = 1").selectExpr(*worst_record_exprs),
        correlation,
    ]
    return aggregate(
        union_by_name(metric_dfs),
        rows_in="sum(records_in)",
        rows_clean="sum(records_clean)",
        findings="sum(anomalies_detected)",
        missing_cells="coalesce(sum(missing_count), 0)",
        best_yield_feedstock="max(feedstock_type) FILTER (WHERE criterion = 'conversion')",
        best_yield_pct="max(mean_pct) FILTER (WHERE criterion = 'conversion')",
        best_carbon_feedstock="max(feedstock_type) FILTER (WHERE criterion = 'carbon')",
        best_carbon_pct="max(mean_pct) FILTER (WHERE criterion = 'carbon')",
        worst_record_id="max(worst_record_id)",
        worst_record_findings="max(worst_record_findings)",
        pearson_r="max(pearson_r)",
        strength="max(strength)",
    )
