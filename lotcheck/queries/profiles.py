"""Queries for data profiles and value distributions of the sheets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lotcheck.operators.profile import preview
from lotcheck.operators.quantiles import find_outliers
from lotcheck.queries import inputs
from lotcheck.reports import profiles
from lotcheck.schema import ROW_ID
from lotcheck.sheets import BAGS, EVENTS


def table_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each sheet's size, columns and data types, including cells that would fail to cast."""
    return profiles.profile_sheets(inputs.load_sheets(spark, data_dir))


def table_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten raw bags in source order."""
    columns = ("bag_id", "production_id", "entry_time", "weight", "co2e_persistent")
    return preview(inputs.read_raw_sheet(spark, data_dir, BAGS), columns)


def missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values per column in the four raw sheets."""
    return profiles.count_missing_cells(inputs.load_sheets(spark, data_dir))


def numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact summary statistics for the raw bags' weight and carbon columns."""
    return profiles.bag_statistics(inputs.read_raw_sheet(spark, data_dir, BAGS))


def numeric_profile_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles for every numeric column in the four sheets."""
    return profiles.approx_quartiles(inputs.load_sheets(spark, data_dir))


def weight_format_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report bag weights entered with a decimal comma, along with the minimum recorded weight."""
    return profiles.weight_formats(inputs.read_raw_sheet(spark, data_dir, BAGS))


def application_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw events per application type as entered, most frequent first."""
    return profiles.application_type_counts(
        inputs.read_raw_sheet(spark, data_dir, EVENTS)
    )


def bag_weight_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of raw produced bag weights, using 20 equal-width bins."""
    return profiles.bag_weight_histogram(inputs.read_raw_sheet(spark, data_dir, BAGS))


def bag_weight_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned bags whose weight passes validation but is an outlier for their feedstock."""
    columns = (ROW_ID, "bag_id", "feedstock_type", "weight")
    bags = inputs.cleaned(spark, data_dir, BAGS).select(*columns)
    return find_outliers(bags, ["feedstock_type"], "weight")
