"""Parsing of RFC 4180 CSV records. A quote inside an unquoted field is treated as literal text."""

from __future__ import annotations

from lotcheck.functions.sql import Sql, literal

# All quantifiers are possessive, so matching runs in linear time and cannot overflow the stack.
_QUOTED_TEXT = r'(?:[^"]++|"")*+'
FIELD = rf'(?:"{_QUOTED_TEXT}"|(?!"))(?:[^,\r\n]++|\r(?!\n))*+'
_FIELD_AND_COMMA = rf'\G((?:"{_QUOTED_TEXT}")?+[^,]*+),'
_QUOTED_FIELD = rf'(?s)\A"({_QUOTED_TEXT})"(.*+)'
_ENDS_IN_QUOTES = rf'\A(?:{FIELD},)*+"{_QUOTED_TEXT}\z'
_TEXT_AFTER_QUOTES = rf'(?s)\A"{_QUOTED_TEXT}".'


def split_raw_fields(record: Sql) -> Sql:
    """Split a record into fields, preserving their quoting."""
    matched_fields = (
        f"regexp_extract_all(concat({record}, ','), {literal(_FIELD_AND_COMMA)}, 1)"
    )
    return f"IF(contains({record}, '\"'), {matched_fields}, split({record}, ','))"


def unquote_field(field: Sql) -> Sql:
    quoted_text, trailing_text = (
        f"regexp_extract({field}, {literal(_QUOTED_FIELD)}, {n})" for n in (1, 2)
    )
    unquoted = f"""concat(replace({quoted_text}, '""', '"'), {trailing_text})"""
    return f"""IF(startswith({field}, '"'), {unquoted}, {field})"""


def parse_csv_record(record: Sql) -> Sql:
    """Split a record into unquoted fields."""
    return f"transform({split_raw_fields(record)}, field -> {unquote_field('field')})"


def ends_in_quotes(line: Sql, starts_in_quotes: bool = False) -> Sql:
    """Check whether a quoted field is still open at the end of the line."""
    text = f"""concat('"', {line})""" if starts_in_quotes else line
    is_open = f"{text} RLIKE {literal(_ENDS_IN_QUOTES)}"
    return f"""IF(contains({line}, '"'), {is_open}, {starts_in_quotes})"""


def has_text_after_quotes(field: Sql) -> Sql:
    return f"{field} RLIKE {literal(_TEXT_AFTER_QUOTES)}"
