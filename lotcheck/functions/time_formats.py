"""Custom date and time formats, specified by the caller in a notation such as ``D.M.Y H:MM``.

====== ============================================== ====== ====================================
``Y``  year, four digits                              ``H``  hour 0 to 23, one or two digits
``YY`` year, two digits; 69-99 map to 19xx            ``h``  hour 1 to 12, one or two digits
``M``  month, one or two digits                       ``AM`` am or pm in any case, with ``h``
``Mo`` month, English abbreviation (Jan) in any case  ``MM`` minutes, two digits
``D``  day, one or two digits                         ``SS`` seconds, two digits
====== ============================================== ====== ====================================

All other characters match literally. Spark's datetime patterns are unsuitable: they can raise on
values that the legacy parser handled differently, and cannot distinguish a time-only value from a
timestamp in 1970.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from lotcheck.functions.sql import Sql, literal, string_array

_MONTHS = "jan feb mar apr may jun jul aug sep oct nov dec".split()
_FORMAT_TOKENS = {
    "YY": ("year", r"\d\d", "int({0}) + IF({0} >= '69', 1900, 2000)"),
    "Y": ("year", r"(?!0000)\d{4}", "int({0})"),
    "MM": ("minute", r"[0-5]\d", "int({0})"),
    "Mo": (
        "month",
        "[A-Za-z]{3}",
        f"int(array_position({string_array(_MONTHS)}, lower({{0}})))",
    ),
    "M": ("month", r"\d\d?", "int({0})"),
    "D": ("day", r"\d\d?", "int({0})"),
    "H": ("hour", r"[01]?\d|2[0-3]", "int({0})"),
    "h": ("hour", "0?[1-9]|1[0-2]", "int({0}) % 12"),
    "AM": ("afternoon", "[AaPp][Mm]", "IF(lower({0}) = 'pm', 12, 0)"),
    "SS": ("second", r"[0-5]\d", "int({0})"),
}
_TOKEN_PATTERN = re.compile(f"({'|'.join(_FORMAT_TOKENS)})")
_DATE_FIELDS = ("year", "month", "day")


@dataclass(frozen=True)
class TimeFormat:
    """A format for either a full date with an optional time, or a time of day only."""

    notation: str

    def __post_init__(self) -> None:
        tokens = _TOKEN_PATTERN.findall(self.notation)
        fields = {_FORMAT_TOKENS[token][0] for token in tokens}
        is_complete = fields >= set(_DATE_FIELDS) or (
            "hour" in fields and fields.isdisjoint(_DATE_FIELDS)
        )
        if (
            not is_complete
            or len(fields) < len(tokens)
            or ("h" in tokens) != ("AM" in tokens)
        ):
            raise ValueError(
                f"{self.notation!r} describes neither one date nor one time of day"
            )

    @property
    def has_date(self) -> bool:
        return "D" in self.notation

    def matches(self, text: Sql) -> Sql:
        return f"{text} RLIKE {self._pattern}"

    def read(self, text: Sql, day: Sql) -> Sql:
        """Parse matching text as a timestamp, or null if invalid. Time-only formats use ``day``."""
        field_exprs = {name: f"{name}({day})" for name in _DATE_FIELDS}
        field_exprs |= dict.fromkeys(("hour", "afternoon", "minute", "second"), "0")
        for group, token in enumerate(_TOKEN_PATTERN.findall(self.notation), 1):
            field, _, expr_template = _FORMAT_TOKENS[token]
            captured = f"nullif(regexp_extract({text}, {self._pattern}, {group}), '')"
            field_exprs[field] = expr_template.format(captured)
        args_template = (
            "{year}, {month}, {day}, {hour} + {afternoon}, {minute}, {second}"
        )
        return f"try_make_timestamp_ntz({args_template.format(**field_exprs)})"

    @property
    def _pattern(self) -> Sql:
        parts = _TOKEN_PATTERN.split(self.notation)
        regex = "".join(
            f"({_FORMAT_TOKENS[p][1]})" if p in _FORMAT_TOKENS else re.escape(p)
            for p in parts
        )
        return literal(rf"\A{regex}\z")
