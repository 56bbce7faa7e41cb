"""The rule set for the four biochar sheets."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from decimal import Decimal

from lotcheck.operators import rules
from lotcheck.operators.lookups import JoinKey
from lotcheck.sheets import BAGS, BATCHES, EVENTS, SCANS, SHEETS

# The allowed values on the application form.
APPLICATION_TYPES = (
    "Application-Pure Biochar",
    "Application-Charged Biochar",
    "Sale-Pure Biochar",
    "Sale-Charged Biochar",
)

# The carbon columns that must be non-negative.
CARBON_FIGURES = ("co2e_persistent", "co2e_100", "spc")


@dataclass(frozen=True)
class Settings:
    """Configurable thresholds and allowed values. A value exactly on a threshold passes."""

    max_gap_days: int = 30
    weight_tolerance: Decimal = Decimal("0.05")
    batch_tolerance_kg: Decimal = Decimal("0.01")
    application_types: tuple[str, ...] = APPLICATION_TYPES

    def __post_init__(self) -> None:
        for name in ("weight_tolerance", "batch_tolerance_kg"):
            tolerance = Decimal(str(getattr(self, name)))
            if not tolerance.is_finite() or tolerance < 0:
                raise ValueError(
                    f"{name} must be a number of zero or more, not {tolerance}"
                )
            object.__setattr__(self, name, tolerance)


DEFAULT_SETTINGS = Settings()

# The batch total check applied to events and their scanned bags. Not part of a regular run.
EVENT_TOTALS_RULE = rules.TotalMismatch(
    "event_total_mismatches",
    EVENTS,
    ("activity_id",),
    column="total_weight",
    parts=JoinKey.of(SCANS, "application_id"),
    part_column="bag_weight",
    tolerance=DEFAULT_SETTINGS.batch_tolerance_kg,
)


def build_biochar_rules(
    run_date: date, settings: Settings = DEFAULT_SETTINGS
) -> tuple[rules.Rule, ...]:
    """Build rules for all ten anomaly types, using ``run_date`` rather than the system clock."""
    bag_key = ("bag_id",)
    parent_key = JoinKey(BAGS, bag_key)
    return (
        rules.CommaDecimal("comma_decimals", BAGS, "weight"),
        rules.NegativeValues("negative_values", BATCHES, CARBON_FIGURES),
        rules.NegativeValues("negative_values", BAGS, ("weight", *CARBON_FIGURES)),
        rules.MissingRequired("missing_required", BATCHES, ("carbon_content_pct",)),
        rules.MissingRequired("missing_required", BAGS, ("weight",)),
        rules.DuplicateKeys("duplicate_bags", BAGS, bag_key),
        *(
            rules.FutureDate("future_entries", sheet, "entry_time", run_date)
            for sheet in SHEETS
        ),
        rules.FutureDate("future_applications", EVENTS, "application_date", run_date),
        rules.DateGap(
            "application_date_gaps",
            EVENTS,
            "application_date",
            "entry_time",
            settings.max_gap_days,
        ),
        rules.InvalidCategory(
            "invalid_application_types",
            EVENTS,
            "application_type",
            settings.application_types,
        ),
        rules.OrphanKeys("orphan_bags", SCANS, bag_key, parent=parent_key),
        rules.ValueDiscrepancy(
            "weight_discrepancies",
            SCANS,
            bag_key,
            column="bag_weight",
            parent=parent_key,
            parent_column="weight",
            tolerance=settings.weight_tolerance,
        ),
        rules.TotalMismatch(
            "batch_total_mismatches",
            BATCHES,
            ("activity_id",),
            column="biochar_amount_kg",
            parts=JoinKey.of(BAGS, "production_id"),
            part_column="weight",
            tolerance=settings.batch_tolerance_kg,
            field_label="biochar_amount_kg vs sum(bag weights)",
            sum_label="bags_sum",
        ),
        rules.MultipleOwners("reused_bags", SCANS, bag_key, owner="application_id"),
    )
