"""Queries for yield and carbon reports on production batches."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lotcheck.operators.typed import cast_columns
from lotcheck.plans.cleaning import get_blocking_rules_for_sheets
from lotcheck.queries import inputs
from lotcheck.reports import production, scores, timing
from lotcheck.reports.production import BatchFilter
from lotcheck.schema import ROW_ID
from lotcheck.scratch import materialize
from lotcheck.sheets import BAGS, BATCHES

MAIN_SEASON_FILTER = BatchFilter(
    feedstocks=("Paddy straw", "Maize stover", "Sawmill offcuts", "Coconut shell"),
    excluded_users=("operator.2@kilns.example",),
    first_date=date(2025, 2, 1),
    last_date=date(2025, 10, 31),
)


def enriched_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the efficiency, batch date, operator and anomaly flag for each cleaned batch."""
    derived_columns = ("efficiency_pct", "batch_date", "operator_tag", "has_anomaly")
    return production.enrich_batches(_cleaned_batches(spark, data_dir)).select(
        ROW_ID, "activity_id", *derived_columns
    )


def filter_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the options for the dashboard's feedstock, operator and date filters."""
    return production.filter_options(_cleaned_batches(spark, data_dir))


def filtered_batch_detail(
    spark: SparkSession, data_dir: str, filters: BatchFilter = MAIN_SEASON_FILTER
) -> DataFrame:
    """Return the dashboard's batch table, by default for the main feedstocks from February to October."""
    return production.batch_detail(filters.apply(_cleaned_batches(spark, data_dir)))


def filtered_bags(
    spark: SparkSession, data_dir: str, filters: BatchFilter = MAIN_SEASON_FILTER
) -> DataFrame:
    """Return the cleaned bags that belong to the batches in ``filtered_batch_detail``."""
    filtered_batches = filters.apply(_cleaned_batches(spark, data_dir))
    return production.filter_bags_by_batches(
        inputs.cleaned(spark, data_dir, BAGS), filtered_batches
    )


def production_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return output and CO2e per cleaned batch, in date order."""
    return production.production_trend(_cleaned_batches(spark, data_dir))


def carbon_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all cleaned batches by carbon content."""
    return production.carbon_ranking(_cleaned_batches(spark, data_dir))


def batch_sequestration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return output, persistent CO2e and carbon content for every batch before cleaning."""
    return production.sequestration(inputs.read_typed_sheet(spark, data_dir, BATCHES))


def feedstock_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare feedstocks by conversion efficiency, output, carbon content and CO2e, best first."""
    return production.feedstock_efficiency(_cleaned_batches(spark, data_dir))


def best_feedstocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top feedstock by conversion efficiency and the top feedstock by carbon content."""
    return production.best_feedstocks(
        production.feedstock_metrics(_cleaned_batches(spark, data_dir))
    )


def feedstock_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feedstock's share of the biochar produced."""
    return production.feedstock_share(_cleaned_batches(spark, data_dir))


def operator_co2e(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sequestered CO2e and batch count per operator."""
    return production.operator_co2e(_cleaned_batches(spark, data_dir))


def batch_size_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between a batch's bag count and its conversion efficiency."""
    return production.batch_size_correlation(_cleaned_batches(spark, data_dir))


def carbon_scatter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned batches with non-null carbon content and CO2e."""
    return production.carbon_scatter(_cleaned_batches(spark, data_dir))


def carbon_co2e_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the scatter plot data for CO2e against carbon content and return its trend line."""
    points = carbon_scatter(spark, data_dir)
    return production.carbon_trend(
        inputs.create_output_store(spark).replace("carbon_scatter", points)
    )


def withheld_co2e(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the CO2e per feedstock that cannot be claimed because its batches are quarantined."""
    rules = get_blocking_rules_for_sheets(inputs.get_all_rules(spark), [BATCHES])
    findings = inputs.findings(spark, data_dir, rules)
    return production.withheld_co2e(
        inputs.read_raw_sheet(spark, data_dir, BATCHES), findings
    )


def batch_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every raw batch against baselines fitted on the batches that pass validation."""
    raw_features = scores.batch_features(
        cast_columns(inputs.read_raw_sheet(spark, data_dir, BATCHES), BATCHES)
    )
    valid_ids = inputs.survivors(spark, data_dir, BATCHES).selectExpr(
        ROW_ID, "true AS passes_rules"
    )
    features = materialize(raw_features.join(valid_ids, ROW_ID, "left").fillna(False))
    return scores.score_batches(
        features, scores.fit_baselines(features.filter("passes_rules"))
    )


def kiln_run_times(
    spark: SparkSession,
    data_dir: str,
    formats: Sequence[str] = timing.TIME_OF_DAY_FORMATS,
) -> DataFrame:
    """Return each cleaned batch's kiln run duration, also parsing times with the given formats."""
    batches = cast_columns(
        inputs.survivors(spark, data_dir, BATCHES), BATCHES, timing.RUN_COLUMNS
    )
    return timing.kiln_runs(batches, formats)


def _cleaned_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.cleaned(spark, data_dir, BATCHES)
