"""Count all phrases up to a maximum length using a weighted de Bruijn graph over words.

For phrases of up to ``k`` words, a node is a ``(k - 1)``-gram and an edge is a ``k``-gram, directed
from its prefix to its suffix and weighted by its frequency. Only edges are counted in the text.
Each occurrence of a shorter phrase is either followed by another word or ends its segment, so its
count is its outflow plus the number of segments that end with it.

Every step is a sum or works on bounded blocks, so a very frequent phrase causes no task skew.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from lotcheck.functions.sql import Sql, as_rows, record
from lotcheck.operators.frames import aggregate, alias_exprs, union_by_name
from lotcheck.scratch import IterationCheckpointer

# A path is stored in rows of at most 2 ** _BLOCK_BITS edges.
_BLOCK_BITS = 12
_WORDS_EXPR = "split(text, ' ') AS words"


@dataclass(frozen=True)
class PhraseGraph:
    """A compacted de Bruijn graph whose edges have ``order`` words.

    Each edge belongs to exactly one of the ``paths``, and a path's interior nodes occur nowhere
    else. ``ends`` holds the last ``order - 1`` words of each segment (all of them if it is shorter),
    with the word count as ``size``. Both tables have ``lang``, ``text`` and ``weight`` columns.
    """

    order: int
    paths: DataFrame
    ends: DataFrame


def build_graph(segments: DataFrame, order: int) -> PhraseGraph:
    """Build the graph from materialized segments, as returned by ``build_weighted_segments``."""
    if order < 2:
        raise ValueError("an edge needs at least two words")
    ends = segments.selectExpr(
        "lang",
        "weight",
        *alias_exprs(
            text=_last_words("text", order - 1), size=f"least(size, {order - 1})"
        ),
    )
    checkpointer = IterationCheckpointer()
    edges = checkpointer.store(_build_edges(segments.filter(f"size >= {order}"), order))
    paths = checkpointer.store(
        _compact_paths(edges, _find_unary_nodes(edges, ends, order), order)
    )
    return PhraseGraph(order, paths, ends)


def compute_phrase_counts(graph: PhraseGraph, min_count: int = 1) -> DataFrame:
    """Return ``lang``, ``phrase``, ``size`` and ``count`` of phrases with at least ``min_count``.

    The phrase of size 0 holds the total word count of its language.
    """
    node_size = graph.order - 1
    paths = graph.paths.selectExpr("*", _WORDS_EXPR)

    def select_counts(df: DataFrame, phrase: Sql, size: int) -> DataFrame:
        return df.selectExpr(
            "lang", *alias_exprs(phrase=phrase, size=str(size), count="weight")
        )

    def add_end_counts(flows: DataFrame, size: int) -> DataFrame:
        eligible_ends = graph.ends.filter(f"size >= {size}" if size else "false")
        end_counts = select_counts(eligible_ends, _last_words("text", size), size)
        return aggregate(
            union_by_name([flows, end_counts]),
            ["lang", "phrase", "size"],
            count="sum(count)",
        )

    # A path's weight is already the count of its edges and interior nodes. Only its head node needs
    # aggregating with other rows, and the edges of a path below min_count are never exploded.
    head_counts = add_end_counts(
        select_counts(paths, _first_words("text", node_size), node_size), node_size
    )
    interior_nodes_expr = (
        f"explode(slice({_word_ngrams(node_size)}, 2, size(words) - {graph.order}))"
    )
    counts = union_by_name(
        [head_counts, select_counts(paths, interior_nodes_expr, node_size)]
    )
    for size in reversed(range(node_size)):
        phrase_struct = record(phrase="phrase", size="size")
        prefix_struct = record(phrase=_first_words("phrase", size), size=str(size))
        flow_exprs = (
            f"IF(count >= {min_count:d}, {phrase_struct}, NULL)",
            f"IF(size = {size + 1}, {prefix_struct}, NULL)",
        )
        flows = counts.selectExpr("lang", "count", as_rows(flow_exprs)).filter(
            "size IS NOT NULL"
        )
        counts = add_end_counts(flows, size)
    edge_counts = select_counts(
        paths, f"explode({_word_ngrams(graph.order)})", graph.order
    )
    return union_by_name([edge_counts, counts]).filter(f"count >= {min_count:d}")


def _build_edges(segments: DataFrame, order: int) -> DataFrame:
    """Return each edge's ``phrase``, ``weight`` and minimum position (``place``).

    A segment's edges have consecutive positions, starting at an offset derived from its hash.
    """
    segment_hash = f"shiftrightunsigned(xxhash64(lang, text), {_BLOCK_BITS + 3})"
    occurrences = segments.selectExpr(
        "lang",
        "weight",
        _WORDS_EXPR,
        f"shiftleft({segment_hash}, {_BLOCK_BITS}) AS start",
    ).selectExpr(
        "lang",
        "weight",
        "start",
        f"posexplode({_word_ngrams(order)}) AS (index, phrase)",
    )
    return aggregate(
        occurrences,
        ["lang", "phrase"],
        weight="sum(weight)",
        place="min(start + index)",
    )


def _find_unary_nodes(edges: DataFrame, ends: DataFrame, order: int) -> DataFrame:
    """Return nodes that all segments enter by one edge and leave by one, with the latter's ``place``."""
    endpoints = (
        record(
            node=_first_words("phrase", order - 1),
            outflow="weight",
            inflow="NULL",
            place="place",
        ),
        record(
            node=_last_words("phrase", order - 1),
            outflow="NULL",
            inflow="weight",
            place="NULL",
        ),
    )
    end_nodes = ends.filter(f"size = {order - 1}").selectExpr("lang", "text AS node")
    nodes = aggregate(
        union_by_name([edges.selectExpr("lang", as_rows(endpoints)), end_nodes]),
        ["lang", "node"],
        is_unary="count(*) = 2 AND sum(inflow) = sum(outflow)",
        place="min(place)",
    )
    return nodes.filter("is_unary")


def _compact_paths(edges: DataFrame, unary_nodes: DataFrame, order: int) -> DataFrame:
    """Merge edges across unary nodes into paths.

    The two edges at a unary node occur in the same segments, one word apart, so their minimum
    positions are consecutive. Sorting by position therefore orders every path at once, with no
    pointer chasing. Each link is verified against the words, so a position collision can at worst
    split a path across two rows.
    """
    interleaved = union_by_name(
        [
            unary_nodes.selectExpr("lang", "2 * place AS place", "node AS phrase"),
            edges.selectExpr("lang", "2 * place + 1 AS place", "phrase", "weight"),
        ]
    ).selectExpr("*", f"shiftright(place, {_BLOCK_BITS + 1}) AS block")
    window = "OVER (PARTITION BY lang, block ORDER BY place, phrase)"
    source = _first_words("phrase", order - 1)
    previous_target = _last_words(f"lag(phrase, 2) {window}", order - 1)
    continues_expr = f"lag(phrase) {window} <=> {source} AND {previous_target} <=> {source} AS continues"
    path_edges = (
        interleaved.selectExpr("*", continues_expr)
        .filter("weight IS NOT NULL")
        .selectExpr("*", f"count_if(NOT continues) {window} AS path")
    )
    edge_struct = record(
        place="place", adds=f"IF(continues, {_last_words('phrase', 1)}, phrase)"
    )
    paths = aggregate(
        path_edges,
        ["lang", "block", "path"],
        text=f"array_join(sort_array(collect_list({edge_struct})).adds, ' ')",
        weight="min(weight)",
    )
    return paths.select("lang", "text", "weight")


def _word_ngrams(size: int) -> Sql:
    """Build SQL for the n-grams of the ``words`` column, which must have at least ``size`` words."""
    starts = f"sequence(1, size(words) - {size - 1})"
    return f"transform({starts}, i -> array_join(slice(words, i, {size}), ' '))"


def _first_words(phrase: Sql, num_words: int) -> Sql:
    return f"substring_index({phrase}, ' ', {num_words})"


def _last_words(phrase: Sql, num_words: int) -> Sql:
    return _first_words(phrase, -num_words)
