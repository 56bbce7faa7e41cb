"""Queries for application and sale reports and bag traceability."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lotcheck.operators.typed import cast_columns
from lotcheck.queries import inputs
from lotcheck.reports import applications, stock, suggestions, traceability
from lotcheck.sheets import BAGS, BATCHES, EVENTS, SCANS


def application_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all uncleaned applications and sales with a short type label and a validity flag."""
    return applications.event_list(inputs.read_typed_sheet(spark, data_dir, EVENTS))


def application_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate uncleaned events, weight and bags per application type, ranked by descending weight."""
    return applications.type_summary(inputs.read_typed_sheet(spark, data_dir, EVENTS))


def bags_per_application(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and total weight of cleaned bags per event."""
    return applications.bags_per_event(inputs.cleaned(spark, data_dir, SCANS))


def applied_weight_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of cleaned applied bag weights by feedstock, using 20 shared bins."""
    return applications.weight_histogram(inputs.cleaned(spark, data_dir, SCANS))


def bag_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the occurrence count, effective weight and applications for each bag id."""
    return traceability.bag_register(inputs.load_sheets(spark, data_dir, (BAGS, SCANS)))


def bag_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per bag and application pair, which scales to heavily reused bag ids."""
    return traceability.bag_application_pairs(
        inputs.read_raw_sheet(spark, data_dir, SCANS)
    )


def orphan_bag_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest produced bag ids within one typo of each scanned id that has no production record."""
    return suggestions.orphan_suggestions(
        inputs.load_sheets(spark, data_dir, (BAGS, SCANS))
    )


def monthly_bag_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly inflow, outflow and stock per feedstock, in bags and kilograms."""
    columns = ("bag_id", "entry_time", "feedstock_type", "weight")
    bags = cast_columns(inputs.survivors(spark, data_dir, BAGS), BAGS, columns)
    return stock.monthly_stock(bags, inputs.read_raw_sheet(spark, data_dir, SCANS))


def batch_mass_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each batch's declared output with the amounts bagged and applied or sold."""
    return traceability.mass_balance(
        inputs.load_sheets(spark, data_dir, (BATCHES, BAGS, SCANS))
    )


def bag_traceability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each scan to its bag, batch and event, and report the first broken reference."""
    return traceability.trace_scans(inputs.load_sheets(spark, data_dir))


def linked_application_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return groups of applications connected by reused bags."""
    return traceability.linked_applications(
        inputs.read_raw_sheet(spark, data_dir, SCANS)
    )
