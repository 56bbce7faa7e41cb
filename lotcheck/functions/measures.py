"""Arithmetic on typed values. Decimals stay exact, and division by zero returns null."""

from __future__ import annotations

from decimal import Decimal

from lotcheck.functions.cells import TOTAL_TYPE
from lotcheck.functions.sql import Sql, literal


def ratio_pct(numerator: Sql, denominator: Sql, places: int = 2) -> Sql:
    """Return ``100 * numerator / denominator`` as a decimal, rounded half away from zero.

    Spark's decimal division already rounds, so rounding its result could cause double rounding.
    Subtracting the remainder first makes the division exact.
    """
    dividend = f"(abs({numerator}) * {200 * 10**places}BD + abs({denominator}))"
    divisor = f"(2BD * abs({denominator}))"
    unscaled_value = (
        f"CAST(({dividend} - {dividend} % {divisor}) / {divisor} AS decimal(24,0))"
    )
    scale_factor = f"{10**-places:.{places}f}BD"
    signed_factor = (
        f"IF(({numerator} < 0) = ({denominator} < 0), {scale_factor}, -{scale_factor})"
    )
    return f"CASE WHEN {denominator} <> 0 THEN {unscaled_value} * {signed_factor} END"


def share_pct(numerator: Sql, denominator: Sql) -> Sql:
    """Return ``100 * numerator / denominator`` as an unrounded double."""
    return (
        f"try_divide(100 * CAST({numerator} AS double), CAST({denominator} AS double))"
    )


def abs_difference(value: Sql, base: Sql) -> Sql:
    """Return the absolute difference between ``value`` and ``base``."""
    return f"abs({value} - {base})"


def relative_deviation(value: Sql, base: Sql) -> Sql:
    """Return the absolute difference as a fraction of the signed base."""
    return f"try_divide(CAST({abs_difference(value, base)} AS double), CAST({base} AS double))"


def exceeds_tolerance(value: Sql, base: Sql, tolerance: Decimal) -> Sql:
    """Check whether the relative deviation from a positive base exceeds ``tolerance``.

    The comparison uses exact decimal arithmetic.
    """
    return f"({base} > 0 AND {abs_difference(value, base)} > {literal(tolerance)} * {base})"


def elapsed_days(later: Sql, earlier: Sql) -> Sql:
    """Return the signed number of calendar days between two dates."""
    return f"datediff({later}, {earlier})"


def elapsed_seconds(later: Sql, earlier: Sql) -> Sql:
    """Return the signed whole seconds between two ``timestamp_ntz`` values, ignoring DST."""
    return f"(({later} - {earlier}) DIV INTERVAL '1' SECOND)"


def common_prefix_length(left: Sql, right: Sql) -> Sql:
    """Return the common prefix length of two different strings, using binary search."""
    candidate_length = "size + shiftleft(1, bit)"
    num_bits = f"int(log2(length({left}) + 1)) + 1"
    return (
        f"aggregate(sequence({num_bits}, 0), 0, (size, bit) ->"
        f" IF(left({left}, {candidate_length}) = left({right}, {candidate_length}), {candidate_length}, size))"
    )


def total(number: Sql) -> Sql:
    """Aggregate function: return the exact sum, or 0 if there are no non-null values."""
    return f"CAST(coalesce(sum({number}), 0) AS {TOTAL_TYPE})"


def mean(number: Sql) -> Sql:
    """Aggregate function: return the mean of decimals with scale up to 6, as a double.

    It is computed as a single division of two integer values, so the result does not depend on
    partitioning and groups with equal means compare exactly equal.
    """
    return f"try_divide(CAST(sum({number}) * 1000000 AS double), count({number}) * 1e6)"
