"""Validation rules for the ten anomaly types, parameterized by sheet and column.

A rule only declares its checks; ``lotcheck.operators.findings`` runs them. Every rule is evaluated
on all input rows, and a value exactly on a threshold passes.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import date
from decimal import Decimal
from typing import ClassVar

from lotcheck.functions import cells
from lotcheck.functions.labels import format_decimal, format_message
from lotcheck.functions.measures import (
    abs_difference,
    elapsed_days,
    exceeds_tolerance,
    ratio_pct,
)
from lotcheck.functions.sql import Sql, any_of, is_one_of, literal, quote
from lotcheck.operators.lookups import KeyMetric, JoinKey, value_if_has_record_id
from lotcheck.schema import Sheet


@dataclass(frozen=True)
class Check:
    """A row-level check and the messages of the finding reported when it fails."""

    field: str
    failed: Sql
    value: Sql
    description: Sql
    suggested_fix: Sql
    repaired: Sql = "false"
    figures: tuple[Sql, ...] = ()

    @property
    def needs_review(self) -> Sql:
        return f"({self.failed}) AND NOT ({self.repaired})"


@dataclass(frozen=True)
class Rule(ABC):
    """A set of checks on one sheet's rows. ``number`` is the anomaly type of their findings."""

    number: ClassVar[int]
    name: str
    sheet: Sheet

    @abstractmethod
    def checks(self) -> Iterator[Check]:
        """Yield the checks to run on each row."""

    @property
    def filed_under(self) -> Sheet:
        """The sheet under which the findings are queued and logged."""
        return self.sheet

    @property
    def reads(self) -> set[Sheet]:
        """The sheets that this rule depends on."""
        return {self.sheet}


@dataclass(frozen=True)
class CommaDecimal(Rule):
    """Flag numbers with a decimal comma. A value is repaired if it parses with a decimal point."""

    number = 1
    column: str

    def checks(self) -> Iterator[Check]:
        field = self.sheet[self.column]
        is_parseable = f"{field.value} IS NOT NULL"
        normalized_value = f"replace({cells.strip_whitespace(field.cell)}, ',', '.')"
        yield Check(
            field.name,
            failed=f"contains({field.cell}, ',')",
            value=field.cell,
            description=format_message(
                "'{cell}' is typed with a comma", cell=field.cell
            ),
            suggested_fix=f"IF({is_parseable}, {normalized_value}, 'Type it again with one decimal point')",
            repaired=is_parseable,
        )


@dataclass(frozen=True)
class NegativeValues(Rule):
    """Flag negative numbers, with one finding per column."""

    number = 2
    columns: tuple[str, ...]

    def checks(self) -> Iterator[Check]:
        for column in self.columns:
            yield Check(
                column,
                failed=self.sheet[column].is_negative,
                value=self.sheet[column].cell,
                description=literal(f"{column} is below zero"),
                suggested_fix=literal("Check the sign against the original record"),
            )


@dataclass(frozen=True)
class MissingRequired(Rule):
    """Flag missing values in required columns. Unparseable text does not count as missing."""

    number = 3
    columns: tuple[str, ...]

    def checks(self) -> Iterator[Check]:
        for column in self.columns:
            yield Check(
                column,
                failed=self.sheet[column].is_missing,
                value="''",
                description=literal(f"{column} is required but has no value"),
                suggested_fix=literal("Ask whoever entered the row for the value"),
            )


@dataclass(frozen=True)
class FutureDate(Rule):
    """Flag dates after the run date."""

    number = 5
    column: str
    today: date

    def checks(self) -> Iterator[Check]:
        cell = self.sheet[self.column].cell
        yield Check(
            self.column,
            failed=cells.is_after(cell, self.today),
            value=cell,
            description=literal(f"{self.column} lies after the date of the run"),
            suggested_fix=literal("Check the year and the month"),
        )


@dataclass(frozen=True)
class DateGap(Rule):
    """Flag rows where ``later`` is more than ``max_days`` after ``earlier``. Negative gaps pass."""

    number = 5
    later: str
    earlier: str
    max_days: int

    @property
    def gap_days(self) -> Sql:
        later = self.sheet[self.later].cell
        earlier = self.sheet[self.earlier].cell
        return elapsed_days(cells.parse_date(later), cells.parse_date(earlier))

    def checks(self) -> Iterator[Check]:
        yield Check(
            self.later,
            failed=f"{self.gap_days} > {self.max_days:d}",
            value=self.sheet[self.later].cell,
            description=format_message(
                "{later} lies {gap} days after {earlier}, where at most {limit} days are expected",
                later=literal(self.later),
                earlier=literal(self.earlier),
                gap=self.gap_days,
                limit=literal(self.max_days),
            ),
            suggested_fix=literal("Confirm both dates"),
        )


@dataclass(frozen=True)
class InvalidCategory(Rule):
    """Flag values that do not exactly match an allowed value. Nulls are flagged too."""

    number = 6
    column: str
    allowed: tuple[str, ...]

    def checks(self) -> Iterator[Check]:
        cell = self.sheet[self.column].cell
        yield Check(
            self.column,
            failed=f"NOT {is_one_of(cell, self.allowed)}",
            value=cell,
            description=literal(f"{self.column} is not one of the allowed values"),
            suggested_fix=literal("Choose from: " + ", ".join(self.allowed)),
        )


@dataclass(frozen=True)
class KeyRule(Rule):
    """A rule that compares each row with metrics aggregated over all rows that share its key."""

    key: tuple[str, ...]

    @abstractmethod
    def facts(self) -> dict[str, KeyMetric]:
        """Return the metrics aggregated for every key. Checks reference them through ``fact``."""

    def details(self) -> dict[str, KeyMetric]:
        """Return costlier metrics on the rule's own sheet, needed only for ``screen`` matches."""
        return {}

    @abstractmethod
    def suspect(self) -> Sql:
        """Return a predicate on ``facts`` and ``details``, true if any row of the key fails."""

    def screen(self) -> Sql:
        """Return a prefilter on ``facts`` for keys that may fail. Other keys are never joined."""
        return self.suspect()

    @property
    def tested_columns(self) -> tuple[str, ...]:
        """The columns of the rule's own sheet that ``checks`` and ``details`` read."""
        return self.key

    @property
    def reads(self) -> set[Sheet]:
        return {self.sheet, *(metric.key.sheet for metric in self.facts().values())}

    def fact_column(self, name: str) -> str:
        return f"{self.name}__{self.sheet.name}__{name}"

    def fact(self, name: str) -> Sql:
        return quote(self.fact_column(name))

    @property
    def own_key(self) -> JoinKey:
        return JoinKey(self.sheet, self.key)

    @property
    def key_text(self) -> Sql:
        return (
            f"concat_ws(' / ', {', '.join(cells.or_empty(quote(c)) for c in self.key)})"
        )


@dataclass(frozen=True)
class DuplicateKeys(KeyRule):
    """Flag duplicate keys. Every occurrence is reported, including the first."""

    number = 4

    def facts(self) -> dict[str, KeyMetric]:
        return {"copies": self.own_key.count()}

    def suspect(self) -> Sql:
        return f"{self.fact('copies')} > 1"

    def checks(self) -> Iterator[Check]:
        yield Check(
            " / ".join(self.key),
            failed=self.suspect(),
            value=self.key_text,
            description=format_message(
                "{copies} rows have this id", copies=self.fact("copies")
            ),
            suggested_fix=literal("Delete the extra rows, or give each its own id"),
        )


@dataclass(frozen=True)
class OrphanKeys(KeyRule):
    """Flag foreign keys with no match in the parent sheet. Invalid parent rows still match."""

    number = 7
    parent: JoinKey

    def facts(self) -> dict[str, KeyMetric]:
        return {"parent_rows": self.parent.count(), "rows": self.own_key.count()}

    def suspect(self) -> Sql:
        return f"{self.fact('parent_rows')} = 0 AND {self.fact('rows')} > 0"

    def checks(self) -> Iterator[Check]:
        yield Check(
            " / ".join(self.key),
            failed=f"{self.fact('parent_rows')} = 0",
            value=self.key_text,
            description=literal(f"No row of {self.parent.sheet.name} has this id"),
            suggested_fix=literal(
                "Correct the id, or enter the record that it refers to"
            ),
        )


@dataclass(frozen=True)
class ValueDiscrepancy(KeyRule):
    """Flag values that differ from the parent's value by more than the relative ``tolerance``.

    The parent's value is the last parseable one for the key. If it is zero or negative, the
    comparison is skipped.
    """

    number = 8
    column: str
    parent: JoinKey
    parent_column: str
    tolerance: Decimal

    @property
    def tested_columns(self) -> tuple[str, ...]:
        return (*self.key, self.column)

    def facts(self) -> dict[str, KeyMetric]:
        value = self.sheet[self.column].value
        return {
            "expected": self.parent.last(self.parent.sheet[self.parent_column].value),
            "lowest": self.own_key.lowest(value),
            "highest": self.own_key.highest(value),
        }

    def _is_off(self, value: Sql) -> Sql:
        return exceeds_tolerance(value, self.fact("expected"), self.tolerance)

    def suspect(self) -> Sql:
        return any_of(map(self._is_off, (self.fact("lowest"), self.fact("highest"))))

    def checks(self) -> Iterator[Check]:
        field = self.sheet[self.column]
        expected = self.fact("expected")
        deviation_pct = ratio_pct(
            abs_difference(field.value, expected), expected, places=1
        )
        formatted_values = {
            "deviation": f"concat({format_decimal(deviation_pct, 1)}, '%')",
            "found": format_decimal(field.value, 2),
            "expected": format_decimal(expected, 2),
        }
        yield Check(
            field.name,
            failed=self._is_off(field.value),
            value=field.cell,
            description=format_message(
                "Off by {deviation}: {found} against {expected} in {parent}; {limit} is allowed",
                limit=literal(f"{self.tolerance:%}"),
                parent=literal(self.parent.sheet.name),
                **formatted_values,
            ),
            suggested_fix=literal("Find out which of the two values is right"),
            figures=tuple(formatted_values.values()),
        )


@dataclass(frozen=True)
class TotalMismatch(KeyRule):
    """Flag declared totals that differ from the sum of their parts by more than ``tolerance``.

    The finding references the row with the total, but is reported under the parts' sheet. It cannot
    identify which part is wrong, so it never quarantines a row. A total with no usable parts passes.
    """

    number = 9
    column: str
    parts: JoinKey
    part_column: str
    tolerance: Decimal
    field_label: str = "total vs sum of parts"
    sum_label: str = "sum"

    @property
    def filed_under(self) -> Sheet:
        return self.parts.sheet

    @property
    def tested_columns(self) -> tuple[str, ...]:
        return (*self.key, self.column)

    def facts(self) -> dict[str, KeyMetric]:
        part_value = value_if_has_record_id(self.parts.sheet, self.part_column)
        declared_total = self.sheet[self.column].value
        return {
            "parts": self.parts.count(part_value),
            "total": self.parts.total(part_value),
            "lowest": self.own_key.lowest(declared_total),
            "highest": self.own_key.highest(declared_total),
        }

    def _is_off(self, declared_total: Sql) -> Sql:
        return f"{abs_difference(self.fact('total'), declared_total)} > {literal(self.tolerance)}"

    def suspect(self) -> Sql:
        return any_of(map(self._is_off, (self.fact("lowest"), self.fact("highest"))))

    def checks(self) -> Iterator[Check]:
        total_field = self.sheet[self.column]
        formatted_values = {
            "total": format_decimal(self.fact("total"), 2),
            "declared": format_decimal(total_field.value, 2),
            "gap": format_decimal(
                abs_difference(self.fact("total"), total_field.value), 2
            ),
        }
        yield Check(
            self.field_label,
            failed=self._is_off(total_field.value),
            value=format_message(
                "{label}={total}", label=literal(self.sum_label), **formatted_values
            ),
            description=format_message(
                "Off by {gap}: {declared} is declared, but {total} is in {parts} row(s) of {sheet}",
                parts=self.fact("parts"),
                sheet=literal(self.parts.sheet.name),
                **formatted_values,
            ),
            suggested_fix=literal("Look for absent, repeated or mistyped rows"),
            figures=tuple(formatted_values.values()),
        )


@dataclass(frozen=True)
class MultipleOwners(KeyRule):
    """Flag keys with multiple owners. All their rows are reported, even those with no owner."""

    number = 10
    owner: str

    @property
    def tested_columns(self) -> tuple[str, ...]:
        return (*self.key, self.owner)

    @property
    def _booking(self) -> Sql:
        field = self.sheet[self.owner]
        return f"IF({field.is_filled}, {field.cell}, NULL)"

    def facts(self) -> dict[str, KeyMetric]:
        return {"rows": self.own_key.count()}

    def screen(self) -> Sql:
        return f"{self.fact('rows')} > 1"

    def details(self) -> dict[str, KeyMetric]:
        return {
            "first": self.own_key.lowest(self._booking),
            "last": self.own_key.highest(self._booking),
            "owners": self.own_key.distinct(self._booking),
        }

    def suspect(self) -> Sql:
        # Avoid the distinct count so its extra shuffle is pruned when no description is needed.
        return f"{self.fact('first')} <> {self.fact('last')}"

    def checks(self) -> Iterator[Check]:
        yield Check(
            " / ".join([*self.key, self.owner]),
            failed=self.suspect(),
            value=self.key_text,
            description=format_message(
                "This id has {owners} different bookings, from {first} to {last}",
                owners=self.fact("owners"),
                first=self.fact("first"),
                last=self.fact("last"),
            ),
            suggested_fix=literal("Keep the true booking and delete the others"),
            figures=(self.fact("owners"),),
        )
