"""Group spelling variants under a much more frequent word at edit distance 1.

    group_variants(vocabulary(extract_word_occurrences(docs)))

Only the word count scans the corpus, and it uses map-side aggregation before the shuffle. All
later steps operate on the vocabulary, which stays distributed.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame

from lotcheck.functions.sql import as_rows, literal, record
from lotcheck.llm.text import extract_lowercase_words
from lotcheck.llm.trie import find_one_edit_pairs
from lotcheck.operators.frames import aggregate, alias_exprs, observe_metrics
from lotcheck.operators.joins import lookup_join
from lotcheck.scratch import IterationCheckpointer, materialize

LATIN_WORD_PATTERN = r"[A-Za-z\u00C0-\u00FF]+"


def extract_word_occurrences(
    docs: DataFrame, pattern: str = LATIN_WORD_PATTERN
) -> DataFrame:
    """Return ``doc_id`` and ``word`` for each pattern match, with ASCII letters lowercased.

    Texts are not truncated. Null or empty texts produce no rows, duplicate rows produce duplicate
    words, null ``doc_id`` values are passed through, and other columns are ignored.
    """
    return docs.selectExpr(
        "doc_id", f"explode({extract_lowercase_words('text', pattern)}) AS word"
    )


def vocabulary(
    occurrences_df: DataFrame, min_length: int = 6, min_count: int = 5
) -> DataFrame:
    """Return each ``word`` that meets the minimum length and count, with its count ``n``.

    Length is measured in code points. Short words are excluded because they are one edit away from
    too many unrelated words. Nulls are dropped.
    """
    words_df = occurrences_df.select("word").filter(
        f"length(word) >= {max(min_length, 1):d}"
    )
    return aggregate(words_df, ["word"], n="count(*)").filter(f"n >= {min_count:d}")


def group_variants(words_df: DataFrame, ratio: float = 5) -> DataFrame:
    """Map each ``word`` with count ``n`` to its preferred spelling and the root of its group.

    ``n_near`` counts the word's neighbours: words one code point insertion, deletion or
    substitution away. The most frequent neighbour (ties go to the first in code-point order) is
    the word's ``form`` if its count ``form_n`` is at least ``ratio`` times ``n``; otherwise both
    are null. ``root`` is the end of the ``form`` chain, or the word itself if it has no form.

    Words may have any length. Counts of duplicate words are summed. Rows without a word or a
    positive count are dropped, other columns are ignored, and empty input gives an empty result.
    """
    if not ratio > 1:
        raise ValueError("ratio must exceed 1, or forms could lead in a circle")
    valid_df = words_df.select("word", "n").filter("word <> '' AND n > 0")
    counts_df = materialize(aggregate(valid_df, ["word"], n="sum(n)"))

    symmetric_pairs = as_rows(
        [record(word="word", near="near"), record(word="near", near="word")]
    )
    edges_df = materialize(find_one_edit_pairs(counts_df).selectExpr(symmetric_pairs))
    neighbours_df = aggregate(
        lookup_join(edges_df, counts_df.toDF("near", "near_n"), ["near"], "inner"),
        ["word"],
        n_near="count(*)",
        best="min(struct(-near_n, near)).near",
        best_n="max(near_n)",
    )
    meets_ratio = f"best_n >= {literal(Decimal(str(ratio)))} * n"
    forms_df = materialize(
        counts_df.join(neighbours_df, "word", "left").selectExpr(
            "word",
            "n",
            *alias_exprs(
                n_near="coalesce(n_near, 0)",
                form=f"IF({meets_ratio}, best, NULL)",
                form_n=f"IF({meets_ratio}, best_n, NULL)",
            ),
        )
    )
    return forms_df.join(_resolve_roots(forms_df), "word", "left").selectExpr(
        "word", "form", "coalesce(root, word) AS root", "n", "n_near", "form_n"
    )


def _resolve_roots(forms_df: DataFrame) -> DataFrame:
    """Resolve the ``root`` of each word that has a form, using pointer jumping.

    Counts grow geometrically along a chain of forms, so this converges in a few iterations.
    """
    edges_df = forms_df.filter("form IS NOT NULL").selectExpr("word", "form AS root")
    checkpointer = IterationCheckpointer()
    changed = True
    while changed:
        next_hop_df = lookup_join(
            edges_df, edges_df.toDF("root", "next"), ["root"], "left"
        )
        next_hop_df, observation = observe_metrics(next_hop_df, moving="count(next)")
        edges_df = checkpointer.store(
            next_hop_df.selectExpr("word", "coalesce(next, root) AS root")
        )
        changed = observation.get["moving"]
    return edges_df
