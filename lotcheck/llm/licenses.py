"""Detect licence names, notices, links and texts using only built-in SQL functions.

Text is tokenized into words, so matching ignores case, punctuation, line breaks and comment
markers. Each signature has a keyword, and its regex runs only on a context window around each
occurrence of that keyword. Overlapping matches are then resolved by span and signature order.

The scan is a single projection: it needs no shuffle, runs in time linear in the text length and
keyword occurrences, and supports streaming DataFrames.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from lotcheck.functions.sql import Sql, let, literal, record
from lotcheck.llm.license_rules import SIGNATURES
from lotcheck.llm.rows import INPUT_ROW_COLUMN, unpack_input_row, pack_input_row
from lotcheck.llm.signatures import KEYWORD_MARKER, Signature
from lotcheck.llm.text import extract_lowercase_words

# Matches ASCII letters, digits and all non-ASCII characters.
_WORD_PATTERN = r"[\p{Alnum}\x{80}-\x{10FFFF}]+"
_RULE_SCHEMA = (
    "struct<rule: int, label: string, kind: string, confidence: double,"
    " regex: string, fragments: array<string>>"
)
_RESULT_COLUMNS = ("n_words", "matches", "licenses", "score")


def scan_licenses(
    docs: DataFrame, signatures: Sequence[Signature] = SIGNATURES
) -> DataFrame:
    """Scan each row's text and add ``n_words``, ``matches``, ``licenses`` and ``score`` columns.

    ``matches`` holds every match, with its word offsets ``start`` and ``end`` (zero-based, end
    exclusive) and its signature's ``label``, ``kind``, ``confidence`` and list index, ``rule``. A
    match contained in another is suppressed; for identical spans, the earlier signature takes
    precedence. Remaining overlaps are resolved by signature order, then by position. ``licenses``
    holds the remaining matches that have a label, in text order. ``score`` is their maximum
    confidence, or 0 if there are none.

    Texts are not truncated, and null or empty text has zero words. Each input row produces one
    output row, including duplicates. Other columns pass through unchanged, including nulls, unless
    a result column of the same name replaces them.
    """
    if not signatures:
        raise ValueError("there are no signatures to look for")
    max_words = max(signature.most_words for signature in signatures)
    scan_expr = let(
        record(
            n_words="bigint(size(words))",
            matches="matches",
            licenses="licenses",
            score="coalesce(array_max(licenses.confidence), 0D)",
        ),
        words=extract_lowercase_words("text", _WORD_PATTERN),
        rules=_rules_by_keyword(signatures),
        keywords="array_intersect(words, map_keys(rules))",
        places="IF(size(keywords) = 0, array(),"
        " filter(sequence(0, size(words) - 1), i -> array_contains(keywords, words[i])))",
        matches=_sort_matches(
            f"flatten(transform(places, place -> {_matches_at_position(max_words)}))"
        ),
        licenses=f"filter({_suppress_overlaps(max_words)}, m -> m.label IS NOT NULL)",
    )
    scanned_df = pack_input_row(docs, text=col("text")).selectExpr(
        INPUT_ROW_COLUMN, f"inline(array({scan_expr}))"
    )
    return unpack_input_row(scanned_df, **{name: col(name) for name in _RESULT_COLUMNS})


def _rules_by_keyword(signatures: Sequence[Signature]) -> Sql:
    """Build a constant SQL map from each keyword to the rules it triggers."""
    rules = defaultdict(list)
    for rule_index, signature in enumerate(signatures):
        for keyword in signature.keywords:
            rules[keyword].append(
                {
                    "rule": rule_index,
                    "label": signature.label,
                    "kind": signature.kind.name.lower(),
                    "confidence": signature.kind.value,
                    "regex": signature.regex,
                    "fragments": signature.fragments,
                }
            )
    return (
        f"from_json({literal(json.dumps(rules))}, 'map<string, array<{_RULE_SCHEMA}>>')"
    )


def _matches_at_position(max_words: int) -> Sql:
    """Build SQL that applies the rules for the keyword at ``place`` to its context window."""
    context_start = f"greatest(place - {max_words}, 0)"
    context = (
        f"concat_ws(' ', '', slice(words, {context_start} + 1, place - {context_start}),"
        f" '{KEYWORD_MARKER}' || words[place], slice(words, place + 2, {max_words}), '')"
    )
    has_all_fragments = "forall(r.fragments, fragment -> contains(context, fragment))"
    regex_result = record(
        r="r", sides=f"split(regexp_substr(context, r.regex), '{KEYWORD_MARKER}')"
    )
    regex_results = f"transform(filter(rules[words[place]], r -> {has_all_fragments}), r -> {regex_result})"
    match = record(
        start="place + 1 - size(split(hit.sides[0], ' '))",
        end="place + size(split(hit.sides[1], ' '))",
        **{name: f"hit.r.{name}" for name in ("rule", "label", "kind", "confidence")},
    )
    hits = f"filter({regex_results}, hit -> hit.sides IS NOT NULL)"
    return let(f"transform({hits}, hit -> {match})", context=context)


def _sort_matches(matches: Sql) -> Sql:
    """Build SQL that sorts matches by start, then by descending length, then by signature order."""
    comparisons = (
        "nullif(a.start - b.start, 0), nullif(b.end - a.end, 0), a.rule - b.rule"
    )
    return f"array_sort({matches}, (a, b) -> coalesce({comparisons}))"


def _suppress_overlaps(max_words: int) -> Sql:
    """Build SQL that drops nested matches and lower-priority overlapping matches.

    After deduplicating by start, each match only needs comparing with its nearest neighbours.
    """

    def drop_suppressed(field: str, suppress_condition: Sql) -> Sql:
        neighbours = (
            f"slice({field}, greatest(i - {max_words}, 0) + 1, {2 * max_words + 1})"
        )
        return f"filter({field}, (m, i) -> NOT exists({neighbours}, rival -> {suppress_condition}))"

    overlaps = "rival.start < m.end AND m.start < rival.end"
    has_higher_priority = "(rival.rule, rival.start) < (m.rule, m.start)"
    return let(
        drop_suppressed("outermost", f"{overlaps} AND {has_higher_priority}"),
        leading="filter(matches, (m, i) -> i = 0 OR matches[i - 1].start < m.start)",
        outermost=drop_suppressed(
            "leading", "rival.start < m.start AND m.end <= rival.end"
        ),
    )
