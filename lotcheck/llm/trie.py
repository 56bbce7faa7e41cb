"""Find all word pairs at edit distance 1 by traversing a trie stored as a DataFrame.

A *state* records that the first ``position`` letters of a ``word`` reach a trie ``node`` with zero
or one ``edits``. Each level joins the states to their nodes' outgoing edges, and a state that has
used its edit and ends on another word yields a pair. A node is identified by its prefix.

Two optimisations limit the frontier size and the traversal depth:

* Edges are path-compressed, so a long word needs no more levels than a short one. Two words
  diverge at a branching node, and their edit can always be placed there.
* Words are inserted both forwards and reversed, and may be edited only in their second half, where
  fan-out is low (Mihov and Schulz, "Fast Approximate Search in Large Dictionaries", 2004).
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from lotcheck.functions.measures import common_prefix_length
from lotcheck.functions.sql import Sql, as_rows, record
from lotcheck.operators.frames import (
    aggregate,
    alias_exprs,
    create_empty_df,
    observe_metrics,
)
from lotcheck.operators.joins import lookup_join
from lotcheck.scratch import IterationCheckpointer, new_scratch_path

_PAIR_SCHEMA = "word string, near string"
_FORWARDS, _BACKWARDS = "'>'", "'<'"
_REMAINING_SUFFIX = "substring(word, position + 1)"
_IS_PAIR = "edits = 1 AND ends_word AND position = length(word)"
_CAN_CONTINUE = "branches AND position < length(word)"


def find_one_edit_pairs(words: DataFrame) -> DataFrame:
    """Return (``word``, ``near``) pairs that differ by one insertion, deletion or substitution.

    Edits apply to code points. Each pair appears once, with the smaller word first. Only the
    ``word`` column is read, and it is scanned more than once. Nulls, empty strings and duplicates
    are ignored.
    """
    spark = words.sparkSession
    words = words.select("word").filter("word <> ''")
    (min_length,) = words.selectExpr("min(length(word))").first()
    if min_length is None:
        return create_empty_df(spark, _PAIR_SCHEMA)

    # No edit is allowed above this depth, so start here to avoid a hot join key at the root.
    depth = 1 + min_length // 2
    frontier = words.selectExpr(
        f"explode(array({_FORWARDS} || word, {_BACKWARDS} || reverse(word))) AS word"
    ).selectExpr(
        "word",
        *alias_exprs(position=str(depth), node=f"left(word, {depth})", edits="0"),
    )

    checkpointer = IterationCheckpointer()
    pairs_path = new_scratch_path(spark)
    num_active = True
    while num_active:
        states, observation = observe_metrics(
            _advance_frontier(frontier), walking=f"count_if({_CAN_CONTINUE})"
        )
        states = checkpointer.store(states)
        pairs = states.filter(_IS_PAIR).selectExpr(
            *alias_exprs(
                word=_decode_trie_entry("word"), near=_decode_trie_entry("node")
            )
        )
        pairs.write.parquet(pairs_path, mode="append")
        frontier = states.filter(_CAN_CONTINUE).select(*frontier.columns)
        num_active = observation.get["walking"]
    checkpointer.release()
    ordered_pair = alias_exprs(word="least(word, near)", near="greatest(word, near)")
    return (
        spark.read.schema(_PAIR_SCHEMA)
        .parquet(pairs_path)
        .selectExpr(*ordered_pair)
        .distinct()
    )


def _build_child_edges(frontier: DataFrame) -> DataFrame:
    """Build one trie level from the zero-edit states, which are exactly each node's descendants."""
    suffixes = frontier.filter("edits = 0").selectExpr(
        "node",
        *alias_exprs(letter=f"left({_REMAINING_SUFFIX}, 1)", rest=_REMAINING_SUFFIX),
    )
    suffix_ranges = aggregate(
        suffixes, ["node", "letter"], first="min(rest)", last="max(rest)"
    )
    prefix_length = common_prefix_length("first", "last")
    return suffix_ranges.selectExpr(
        "node",
        "letter",
        *alias_exprs(
            label=f"IF(startswith(last, first), first, left(first, {prefix_length}))",
            ends_word="startswith(last, first)",
            branches="first <> last",
        ),
    )


def _advance_frontier(frontier: DataFrame) -> DataFrame:
    """Advance each state by one edge, keeping those that are pairs or can still become pairs."""
    can_edit = "edits = 0 AND position > (length(word) - 1) DIV 2"
    head, tail = "left(rest, 1)", "substring(rest, 2)"

    def build_transition(condition: Sql, extra_letters: int, edits: Sql) -> Sql:
        next_state = record(
            position=f"position + length(label) + {extra_letters}", edits=edits
        )
        return f"IF({condition}, {next_state}, NULL)"

    # Insertions are found as deletions from the other word, and only the larger word substitutes.
    exact_match = build_transition("startswith(rest, label)", 0, "edits")
    substitute = build_transition(
        f"{can_edit} AND letter < {head} AND startswith(letter || {tail}, label)",
        0,
        "1",
    )
    delete = build_transition(
        f"{can_edit} AND letter <> {head} AND startswith({tail}, label)", 1, "1"
    )
    delete_last = build_transition(
        "edits = 0 AND left(rest, length(rest) - 1) = label", 1, "1"
    )

    joined = lookup_join(frontier, _build_child_edges(frontier), ["node"], "inner")
    next_states = joined.selectExpr("*", f"{_REMAINING_SUFFIX} AS rest").selectExpr(
        "word",
        "node || label AS node",
        "ends_word",
        "branches",
        as_rows([exact_match, substitute, delete, delete_last]),
    )
    return next_states.filter(f"({_IS_PAIR}) OR ({_CAN_CONTINUE})")


def _decode_trie_entry(entry: Sql) -> Sql:
    """Recover the original word by stripping the direction marker and undoing any reversal."""
    letters = f"substring({entry}, 2)"
    return f"IF(startswith({entry}, {_FORWARDS}), {letters}, reverse({letters}))"
