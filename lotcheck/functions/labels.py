"""Label and message formatting for findings, logs and charts."""

from __future__ import annotations

from string import Formatter

from lotcheck.functions.cells import or_empty
from lotcheck.functions.sql import Sql, literal

NO_LABEL = "—"
UNDATED = "undated"
_OPERATOR_PATTERN = r"operator\.[0-9]+"
_ELLIPSIS = "..."


def format_message(template: str, **values: Sql) -> Sql:
    """Fill the template's ``{name}`` placeholders with row values, rendering nulls as ``''``."""
    parts = []
    for text, placeholder, _, _ in Formatter().parse(template):
        if text:
            parts.append(literal(text))
        if placeholder:
            parts.append(or_empty(values[placeholder]))
    return f"concat({', '.join(parts)})"


def extract_operator_tag(username: Sql) -> Sql:
    """Extract the first ``operator.<digits>`` from a username, or null if there is none."""
    return f"regexp_substr({username}, {literal(_OPERATOR_PATTERN)})"


def operator_label(username: Sql) -> Sql:
    """Return ``Op <digits>``, or a dash if the username has no operator tag."""
    return f"coalesce(replace({extract_operator_tag(username)}, 'operator.', 'Op '), {literal(NO_LABEL)})"


def short_id(record_id: Sql) -> Sql:
    """Return the last six characters of an id."""
    return f"right({record_id}, 6)"


def truncate_text(text: Sql, width: int) -> Sql:
    """Truncate the text with an ellipsis if it is longer than ``width`` characters."""
    truncated = f"concat(left({text}, {width - len(_ELLIPSIS)}), {literal(_ELLIPSIS)})"
    return f"IF(length({text}) > {width}, {truncated}, {text})"


def first_word(text: Sql) -> Sql:
    """Return the text before the first space, e.g. a sheet name without its trailing note."""
    return f"substring_index({text}, ' ', 1)"


def application_label(application_type: Sql) -> Sql:
    """Format an application type for charts, e.g. ``Pure Biochar`` or ``Sale: Pure Biochar``."""
    return (
        f"replace(replace({application_type}, 'Application-', ''), 'Sale-', 'Sale: ')"
    )


def format_decimal(number: Sql, places: int) -> Sql:
    """Format a decimal with exactly ``places`` decimal places, rounding half away from zero."""
    return f"CAST(CAST({number} AS decimal(38,{places})) AS string)"


def format_timestamp(timestamp: Sql) -> Sql:
    """Format a ``timestamp_ntz`` as ``YYYY-MM-DD HH:MM:SS``, regardless of session time zone."""
    return f"substring(CAST({timestamp} AS string), 1, 19)"


def month_label(timestamp: Sql) -> Sql:
    """Format a date or timestamp as ``YYYY-MM``. Null becomes ``undated``, which sorts last."""
    return f"coalesce(substring(CAST({timestamp} AS string), 1, 7), {literal(UNDATED)})"


def join_labels(labels: Sql, separator: str = ", ") -> Sql:
    """Join the distinct values of an array into one string, sorted lexicographically."""
    return f"array_join(sort_array(array_distinct({labels})), {literal(separator)})"
