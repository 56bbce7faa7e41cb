"""Parsers and predicates for manually entered cell values.

Parsers never raise: malformed values return null. Spark's casts are too lenient on their own (they
accept non-ASCII digits, time zones and trailing text), so each cast is guarded by a format check.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from datetime import date

from lotcheck.functions.sql import Sql, any_of, literal
from lotcheck.functions.time_formats import TimeFormat

NUMBER_TYPE = "decimal(18,6)"
TOTAL_TYPE = "decimal(28,6)"

_WHITESPACE = " \t\n\x0b\f\r"
_NULL_TOKEN = r"(?i:nan|none|nat)?+"
_MANTISSA = r"[+-]?+(?:\d++[.,]?+\d*+|[.,]\d++)"
_NUMBER = _MANTISSA + r"(?:[eE][+-]?+0*\d{1,4})?+"
# Numbers that round to zero, but whose exponent makes the cast fail or run for minutes.
_ZERO_OR_UNDERFLOW = (
    rf"(?={_MANTISSA}[eE])(?:[+-]?+[0.,]++[eE][+-]?+\d++|[^eE]++[eE]-0*+\d{{5,}}+)"
)
_YEAR = r"(?!0000)\d{4}"
_YEAR_FIRST_DATE = _YEAR + r"-\d\d?+-\d\d?+"
_MONTH_FIRST_DATE = rf"(\d\d?+)/(\d\d?+)/({_YEAR})"
_TIME_SUFFIX = r"(?:[ T]\d\d?+:\d\d(?::\d\d)?+)?+"


def _matches(cell: Sql, pattern: str) -> Sql:
    anchored_pattern = rf"\A(?:{pattern})\z"
    return f"{cell} RLIKE {literal(anchored_pattern)}"


def _matches_stripped(cell: Sql, pattern: str) -> Sql:
    return _matches(cell, rf"\s*+{pattern}\s*+")


def _cast_number(cell: Sql) -> Sql:
    return f"try_cast(replace({cell}, ',', '.') AS {NUMBER_TYPE})"


def strip_whitespace(cell: Sql) -> Sql:
    """Strip leading and trailing ASCII whitespace."""
    return f"btrim({cell}, {literal(_WHITESPACE)})"


def or_empty(cell: Sql) -> Sql:
    """Cast the cell to a string, replacing null with ``''``."""
    return f"coalesce(CAST({cell} AS string), '')"


def is_filled(cell: Sql) -> Sql:
    """Check that the cell is neither null nor ``''``, as required of an id. Whitespace is valid."""
    return f"({cell} IS NOT NULL AND {cell} <> '')"


def is_missing(cell: Sql) -> Sql:
    """Check whether the cell is null or, once stripped, empty, nan, none or nat (ignoring case)."""
    # Cheap comparisons skip the regex for cells that start with a digit or a sign.
    prefilter = f"({cell} < '!' OR {cell} >= 'N')"
    return (
        f"({cell} IS NULL OR ({prefilter} AND {_matches_stripped(cell, _NULL_TOKEN)}))"
    )


def parse_number(cell: Sql) -> Sql:
    """Parse an exact decimal with scale 6, rounding half away from zero.

    A comma is a decimal separator, so ``1,234`` is 1.234. Surrounding whitespace, a sign and an
    exponent are allowed. ``nan``, ``inf``, ``1,234.5`` and magnitudes >= 10^12 return null.
    """
    # Fast path: for unpadded ASCII without a minus sign, the cast accepts exactly what the regex
    # does. This covers nearly all cells, and the regex is as expensive as the cast itself.
    is_fast_path = (
        f"{cell} >= '0' AND substring({cell}, -1) >= '0' AND NOT contains({cell}, '-')"
        f" AND length({cell}) = octet_length({cell})"
    )
    is_parseable = f"({is_fast_path}) OR {_matches_stripped(cell, _NUMBER)}"
    zero_fallback = f"CASE WHEN {_matches_stripped(cell, _ZERO_OR_UNDERFLOW)} THEN CAST(0 AS {NUMBER_TYPE}) END"
    return f"coalesce(CASE WHEN {is_parseable} THEN {_cast_number(cell)} END, {zero_fallback})"


def is_negative(cell: Sql) -> Sql:
    """Check whether the cell is a negative number. Only cells with a minus sign are parsed."""
    is_parseable = _matches_stripped(cell, _NUMBER)
    return f"(contains({cell}, '-') AND {is_parseable} AND {_cast_number(cell)} < 0)"


def parse_count(cell: Sql) -> Sql:
    """Parse an integer value, such as ``12`` or ``12.0``, as a bigint."""
    number = parse_number(cell)
    return f"CASE WHEN {number} % 1 = 0 THEN CAST({number} AS bigint) END"


def parse_date(cell: Sql) -> Sql:
    """Parse the first ten characters, without stripping, as a strict year-month-day date."""
    date_prefix = f"substring({cell}, 1, 10)"
    return f"CASE WHEN {_matches(date_prefix, _YEAR_FIRST_DATE)} THEN try_cast({date_prefix} AS date) END"


def is_after(cell: Sql, day: date) -> Sql:
    """Check whether the cell is a date after ``day``."""
    # A later date also sorts later as a string, zero-padded or not, which allows filter pushdown.
    return (
        f"({cell} > {literal(day.isoformat())} AND {parse_date(cell)} > {literal(day)})"
    )


def parse_timestamp(
    cell: Sql, formats: Sequence[str] = (), day: Sql = "NULL", not_before: Sql = "NULL"
) -> Sql:
    """Parse year-month-day or month/day/year, with optional ``H:MM[:SS]``, as ``timestamp_ntz``.

    Other values are stripped and parsed with the first of ``formats`` that matches in full; see
    ``time_formats`` for the syntax. A time-only value takes its date from ``day`` and is null
    without one. It rolls over to the next day if it would precede ``not_before``.
    """
    year_first = (
        f"regexp_replace({cell}, {literal(_MONTH_FIRST_DATE)}, {literal('$3-$1-$2')})"
    )
    default_expr = (
        f"try_cast(CASE WHEN {_matches_stripped(cell, _YEAR_FIRST_DATE + _TIME_SUFFIX)} THEN {cell}"
        f" WHEN {_matches_stripped(cell, _MONTH_FIRST_DATE + _TIME_SUFFIX)} THEN {year_first}"
        " END AS timestamp_ntz)"
    )
    cases = []
    for time_format in map(TimeFormat, formats):
        is_match = time_format.matches(strip_whitespace(cell))
        timestamp = time_format.read(strip_whitespace(cell), day)
        if time_format.has_date:
            cases.append(
                f"WHEN {is_match} AND {timestamp} IS NOT NULL THEN {timestamp}"
            )
        else:
            rollover = f"make_dt_interval(IF({timestamp} < {not_before}, 1, 0))"
            cases.append(f"WHEN {is_match} THEN {timestamp} + {rollover}")
    return (
        f"coalesce({default_expr}, CASE {' '.join(cases)} END)"
        if cases
        else default_expr
    )


def parse_enum(cell: Sql, allowed_values: Iterable[str]) -> Sql:
    """Return the allowed value that matches the stripped cell, ignoring case."""
    cases = (
        f"WHEN {_matches_stripped(cell, f'(?i:{re.escape(value)})')} THEN {literal(value)}"
        for value in allowed_values
    )
    return f"CASE {' '.join(cases)} END"


def date_from_id(record_id: Sql) -> Sql:
    """Parse the first six digits of an id as a YYMMDD date. Years 69-99 map to 19xx."""
    century = f"IF({record_id} >= '69', '19', '20')"
    year, month, day = (f"substring({record_id}, {start}, 2)" for start in (1, 3, 5))
    iso_date = f"concat({century}, {year}, '-', {month}, '-', {day})"
    return f"CASE WHEN {record_id} RLIKE '^[0-9]{{6}}' THEN try_cast({iso_date} AS date) END"


def has_date_between(record_id: Sql, start_date: date, end_date: date) -> Sql:
    """Check whether the date encoded in an id is within the inclusive range."""
    # Within a century, ids sort in date order, and a string comparison allows filter pushdown.
    centuries = (
        (date(1969, 1, 1), date(1999, 12, 31)),
        (date(2000, 1, 1), date(2068, 12, 31)),
    )
    date_ranges = (
        (max(start_date, start), min(end_date, end)) for start, end in centuries
    )
    in_string_range = any_of(
        f"{record_id} >= '{low:%y%m%d}' AND {record_id} < '{high:%y%m}{high.day + 1:02d}'"
        for low, high in date_ranges
        if low <= high
    )
    return f"({in_string_range} AND {date_from_id(record_id)} IS NOT NULL)"
