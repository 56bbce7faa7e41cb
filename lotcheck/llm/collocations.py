"""Collocation mining: find phrases whose words co-occur far more often than expected by chance."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from lotcheck.functions.sql import Sql
from lotcheck.llm.de_bruijn import build_graph, compute_phrase_counts
from lotcheck.llm.pieces import MAX_BITMAP_BITS, build_weighted_segments
from lotcheck.operators.frames import aggregate, alias_exprs
from lotcheck.operators.joins import lookup_join, estimate_key_counts
from lotcheck.operators.lookups import deduplicate_by_key
from lotcheck.operators.ranking import POSITION_COLUMN, with_row_position
from lotcheck.scratch import materialize

_COLUMNS = ("phrase", "a", "l", "r", "n", "score", "cut")


def mine_collocations(
    docs: DataFrame,
    max_words: int = 5,
    min_count: int = 100,
    absorbed_at_pct: int = 100,
    max_bitmap_bits: int = MAX_BITMAP_BITS,
) -> DataFrame:
    """Rank, per ``lang``, phrases of 2 to ``max_words`` words seen at least ``min_count`` times.

    A to Z are lower-cased. Words are delimited by spaces and tabs, and no phrase crosses one of
    ``.,;:!?`` or a line break. A ``phrase`` occurs ``a`` times, including overlaps, among the ``n``
    words of its language. Splitting it after ``cut`` words gives parts that occur ``l`` and ``r``
    times. The ``score`` is exactly ``floor(1000 * a * n / (l * r))``, which is 1000 for independent
    parts. The lowest-scoring split is used, with ties going to the earliest.

    A phrase is dropped if a longer candidate contains it and accounts for at least
    ``absorbed_at_pct`` percent of its occurrences. ``rank`` starts at 1 and orders by score
    descending, then count descending, then the phrase's bytes.

    Texts are not truncated, and null or empty texts are skipped. A null language becomes ``und``,
    duplicate rows are each counted, other columns are ignored, and empty input gives empty output.
    ``max_bitmap_bits`` caps the size of the only broadcast and does not affect the result.
    """
    segments = build_weighted_segments(docs, max_words - 1, min_count, max_bitmap_bits)
    counts = compute_phrase_counts(build_graph(segments, max_words), min_count)
    return rank_collocations(materialize(counts), absorbed_at_pct)


def rank_collocations(counts: DataFrame, absorbed_at_pct: int = 100) -> DataFrame:
    """Rank as in :func:`mine_collocations`, from materialized ``compute_phrase_counts`` output."""
    candidates = materialize(
        _drop_subsumed_phrases(counts.filter("size >= 2"), absorbed_at_pct)
    )
    return _rank_per_language(materialize(_find_weakest_splits(candidates, counts)))


def _drop_subsumed_phrases(phrases: DataFrame, threshold_pct: int) -> DataFrame:
    """Drop phrases for which one longer phrase covers at least ``threshold_pct`` of occurrences.

    Counts never increase as a phrase grows, so checking one-word extensions on either side is enough.
    """
    subphrases_expr = "array(substring_index(phrase, ' ', size - 1), substring_index(phrase, ' ', 1 - size))"
    subphrases = phrases.filter("size > 2").selectExpr(
        "lang", f"explode({subphrases_expr}) AS phrase", "count"
    )
    extension_counts = aggregate(subphrases, ["lang", "phrase"], longer="max(count)")
    not_subsumed = f"longer IS NULL OR 100 * longer < {threshold_pct:d} * count"
    return (
        phrases.join(extension_counts, ["lang", "phrase"], "left")
        .filter(not_subsumed)
        .drop("longer")
    )


def _find_weakest_splits(candidates: DataFrame, counts: DataFrame) -> DataFrame:
    splits = candidates.selectExpr(
        "*", "explode(sequence(1, size - 1)) AS cut"
    ).selectExpr(
        "lang",
        "phrase",
        "cut",
        *alias_exprs(
            a="count",
            head="substring_index(phrase, ' ', cut)",
            tail="substring_index(phrase, ' ', cut - size)",
        ),
    )
    part_counts = counts.select("lang", "phrase", "count")
    totals = materialize(counts.filter("size = 0").selectExpr("lang", "count AS n"))
    joined = splits
    for lookup in (
        totals,
        part_counts.toDF("lang", "head", "l"),
        part_counts.toDF("lang", "tail", "r"),
    ):
        join_keys = lookup.columns[:-1]
        joined = lookup_join(
            joined, lookup, join_keys, "inner", estimate_key_counts(splits, join_keys)
        )
    score_expr = f"({_cast_decimal('1000 * a')} * {_cast_decimal('n')}) DIV ({_cast_decimal('l')} * {_cast_decimal('r')}) AS score"
    scored = joined.selectExpr("*", score_expr).select("lang", *_COLUMNS)
    return deduplicate_by_key(
        scored, ["lang", "phrase"], "struct(score, cut)", last=False
    )


def _cast_decimal(expr: Sql) -> Sql:
    return f"CAST({expr} AS decimal(19,0))"


def _rank_per_language(phrases: DataFrame) -> DataFrame:
    """Rank with one range-partitioned sort, so the largest language is not ranked by a single task."""
    numbered = with_row_position(phrases, ["lang", desc("score"), desc("a"), "phrase"])
    first_positions = materialize(
        aggregate(numbered, ["lang"], first=f"min({POSITION_COLUMN})")
    )
    ranked = lookup_join(numbered, first_positions, ["lang"], "inner")
    return ranked.selectExpr(
        "lang", f"{POSITION_COLUMN} - first + 1 AS rank", *_COLUMNS
    )
