"""Data profiling reports for exploring the raw biochar sheets before cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame

from lotcheck.operators import profile
from lotcheck.operators.frames import union_by_name
from lotcheck.operators.typed import cast_columns
from lotcheck.plans.biochar import CARBON_FIGURES
from lotcheck.schema import Tables
from lotcheck.sheets import BAGS, SHEETS


def profile_sheets(sheets: Tables) -> DataFrame:
    """Profile each sheet's size, columns and unparseable cells."""
    return union_by_name(
        profile.profile_columns(sheets[sheet.name], sheet) for sheet in SHEETS
    )


def count_missing_cells(sheets: Tables) -> DataFrame:
    """Count missing cells per sheet and column."""
    return union_by_name(
        profile.profile_missing_values(sheets[sheet.name], sheet) for sheet in SHEETS
    )


def approx_quartiles(sheets: Tables) -> DataFrame:
    """Compute the count, min, max and approximate quartiles of every numeric column."""
    return union_by_name(
        profile.profile_numeric_columns_approx(sheets[sheet.name], sheet)
        for sheet in SHEETS
    )


def bag_statistics(bags: DataFrame) -> DataFrame:
    """Compute exact summary statistics for bag weights and carbon metrics."""
    return profile.profile_numeric_columns(bags, BAGS, ("weight", *CARBON_FIGURES))


def weight_formats(bags: DataFrame) -> DataFrame:
    """List the weights entered with a decimal comma, along with the overall minimum weight."""
    formats = profile.profile_decimal_commas(bags, BAGS, "weight")
    return formats.toDF("raw_weight", "occurrences", "min_weight")


def bag_weight_histogram(bags: DataFrame) -> DataFrame:
    """Build a 20-bin histogram of produced bag weights."""
    return profile.histogram(
        cast_columns(bags, BAGS, ["weight"]), "weight", name="bags"
    )


def application_type_counts(events: DataFrame) -> DataFrame:
    """Count events per raw application type value."""
    return profile.value_counts(events, "application_type", name="events")
