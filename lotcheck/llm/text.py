"""SQL expressions on texts, for the operators that stay in the JVM."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from lotcheck.functions.cells import or_empty
from lotcheck.functions.sql import Sql, literal


def extract_lowercase_words(text: Sql, pattern: str) -> Sql:
    """All matches of a pattern in the text, with A to Z, and no other letters, in lower case.

    A null text has none, and broken UTF-8 reads as replacement characters.
    """
    matches = (
        f"regexp_extract_all(make_valid_utf8({or_empty(text)}), {literal(pattern)}, 0)"
    )
    # ``lower`` is ten times as fast as ``translate``, but changes other alphabets too.
    translated = f"translate(w, '{ascii_uppercase}', '{ascii_lowercase}')"
    return f"transform({matches}, w -> IF(length(w) = octet_length(w), lower(w), {translated}))"
