"""Helpers for safely building Spark SQL expressions."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, datetime
from decimal import Decimal

Sql = str

# "$" is escaped because Spark would expand "${...}" even inside a string literal.
_ESCAPES = str.maketrans({"\\": "\\\\", "'": "\\'", "$": "\\u0024"})


def quote(name: str) -> Sql:
    """Quote a column name as an identifier, so it may contain any character."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: str | int | Decimal | date) -> Sql:
    """Render a Python value as a SQL literal. Time zones are dropped and decimals stay exact."""
    if isinstance(value, str):
        return f"'{value.translate(_ESCAPES)}'"
    if isinstance(value, datetime):
        return f"TIMESTAMP_NTZ '{value.replace(tzinfo=None).isoformat(' ')}'"
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    if isinstance(value, Decimal):
        return f"{value:f}BD"
    if isinstance(value, int):
        return f"{value:d}L"
    raise TypeError(f"no exact SQL constant for {value!r}")


def any_of(conditions: Iterable[Sql]) -> Sql:
    """Combine conditions with OR. An empty input evaluates to false."""
    return (
        "("
        + (" OR ".join(f"({condition})" for condition in conditions) or "false")
        + ")"
    )


def all_of(conditions: Iterable[Sql]) -> Sql:
    """Combine conditions with AND. An empty input evaluates to true."""
    return (
        "("
        + (" AND ".join(f"({condition})" for condition in conditions) or "true")
        + ")"
    )


def is_one_of(value: Sql, options: Iterable[str]) -> Sql:
    """Build an exact-match IN predicate that is false rather than null for a null value."""
    in_list = ", ".join(map(literal, options))
    return f"({value} IS NOT NULL AND {value} IN ({in_list}))" if in_list else "false"


def string_array(values: Iterable[str]) -> Sql:
    """Build an array of string literals."""
    return f"array({', '.join(map(literal, values))})"


def record(**fields: Sql) -> Sql:
    """Build a struct with the given named fields."""
    pairs = ", ".join(f"{literal(name)}, {value}" for name, value in fields.items())
    return f"named_struct({pairs})"


def as_rows(structs: Iterable[Sql]) -> Sql:
    """Build a generator expression that emits one row per struct."""
    return f"inline(array({', '.join(structs)}))"


def let(result: Sql, **bindings: Sql) -> Sql:
    """Wrap an expression in named bindings, each of which may reference earlier ones.

    Each binding is evaluated once per row. An intermediate column has no such guarantee, since the
    optimizer may inline its expression into every filter and lambda that references it.
    """
    for name, value in reversed(bindings.items()):
        result = f"transform(array({value}), {name} -> {result})[0]"
    return result
