"""Fuzzy matching of unknown scanned bag ids to produced bag ids.

Ids are normalized to their ASCII letters and digits, in upper case (the ``plain`` column). Ids one
edit apart share a wildcard pattern in which a single character is masked. Each such pattern
matches at most 36 normalized ids, so the join has no hot keys and compares no unrelated ids.

No table of ids is broadcast. Spark would estimate its size from the compressed data and ignore
that every id explodes into dozens of patterns and candidates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from lotcheck.functions.measures import common_prefix_length
from lotcheck.functions.sql import Sql, let
from lotcheck.operators.bloom import apply_bloom_filter
from lotcheck.operators.frames import aggregate, alias_exprs, union_by_name
from lotcheck.operators.joins import lookup_join
from lotcheck.operators.lookups import aggregate_metrics_by_key
from lotcheck.reports.traceability import PRODUCED_BAG_KEY, SCANNED_BAG_KEY
from lotcheck.schema import Tables
from lotcheck.scratch import materialize

_BLOCK_SIZE = 256

# Evaluates to 0, 1, or -1 if the distance is greater. Avoids Spark's ``levenshtein``, which takes
# quadratic time even with a threshold.
_EDIT_DISTANCE = "IF(plain = meant, 0, {})".format(
    let(
        "IF(right(plain, rest) = right(meant, rest) AND abs(surplus) <= 1, 1, -1)",
        surplus="length(plain) - length(meant)",
        rest=f"greatest(length(plain), length(meant)) - {common_prefix_length('plain', 'meant')} - 1",
    )
)


def orphan_suggestions(sheets: Tables) -> DataFrame:
    """Match each unknown scanned id to the closest produced ids within one edit after normalizing.

    A unique candidate is suggested, with a flag for whether it has already been scanned. Ties
    produce no suggestion.
    """
    counts = {"produced": PRODUCED_BAG_KEY.count(), "scans": SCANNED_BAG_KEY.count()}
    normalized_id = "upper(regexp_replace(bag_id, '[^A-Za-z0-9]+', '')) AS plain"
    ids = materialize(
        aggregate_metrics_by_key(sheets, ["bag_id"], counts).selectExpr(
            "*", normalized_id
        )
    )
    orphans = ids.filter("produced = 0")
    produced = ids.filter("produced > 0 AND plain <> ''")

    bags = produced.selectExpr("plain AS meant", "bag_id", "scans > 0 AS is_scanned")
    nearest = _find_nearest_matches(orphans.filter("plain <> ''"), produced)
    matches = nearest.join(bags.hint("merge"), "meant")
    candidates = aggregate(
        matches,
        ["plain"],
        distance="min(distance)",
        found="sort_array(collect_list(struct(bag_id, is_scanned)))",
    )
    candidate_lookup = materialize(candidates).hint("merge")
    return lookup_join(orphans, candidate_lookup, ["plain"], "left").selectExpr(
        "bag_id",
        "scans",
        "distance",
        *alias_exprs(
            candidate_ids="coalesce(found.bag_id, array())",
            suggested_bag_id="IF(size(found) = 1, found[0].bag_id, NULL)",
            already_scanned="IF(size(found) = 1, found[0].is_scanned, NULL)",
        ),
    )


def _find_nearest_matches(query_ids: DataFrame, known_ids: DataFrame) -> DataFrame:
    """Pair each query id (``plain``) with the known ids (``meant``) at its minimum ``distance``."""
    query_ids, known_ids = (
        ids.select("plain").distinct().selectExpr("plain", "xxhash64(plain) AS form")
        for ids in (query_ids, known_ids)
    )
    masked = _pattern_hashes(drop=1, put="*")
    query_index = _index_by_pattern(
        query_ids,
        masked,
        _pattern_hashes(drop=0, put="*"),
        _pattern_hashes(drop=1, put=""),
    )
    is_short = f"length(plain) < {_BLOCK_SIZE}"
    long_id_index = _index_by_pattern(
        known_ids.filter(f"NOT {is_short}"), masked, _pattern_hashes(drop=0, put="")
    )
    known_index = union_by_name(
        [_index_short_forms(known_ids.filter(is_short)), long_id_index]
    )
    prefiltered = apply_bloom_filter(known_index, query_index, ["pattern"]).toDF(
        "meant_form", "pattern"
    )
    hash_pairs = (
        query_index.join(prefiltered.hint("merge"), "pattern")
        .drop("pattern")
        .distinct()
    )
    known_lookup = known_ids.toDF("meant", "meant_form")
    id_pairs = hash_pairs.join(query_ids.hint("merge"), "form").join(
        known_lookup.hint("merge"), "meant_form"
    )
    distances = id_pairs.selectExpr("plain", "meant", f"{_EDIT_DISTANCE} AS distance")
    min_distance = "min(distance) OVER (PARTITION BY plain) AS least"
    return (
        distances.filter("distance >= 0")
        .selectExpr("*", min_distance)
        .filter("distance = least")
    )


def _index_short_forms(ids: DataFrame) -> DataFrame:
    """Index each id shorter than one block by its own hash and those of its masked patterns.

    Produces the same hashes as ``_pattern_hashes`` but avoids its lambdas, which Spark's code
    generation does not support.
    """
    positions = "explode(sequence(0, length(plain))) AS place"
    pattern_bytes = "IF(place = 0, bytes, overlay(bytes, binary('*'), place))"
    # Emit the hash from a generator so Spark does not inline it into every predicate that uses it.
    pattern_hash = f"explode(array(xxhash64(0L, 0L, {pattern_bytes}))) AS pattern"
    return ids.selectExpr("form", "binary(plain) AS bytes", positions).selectExpr(
        "form", pattern_hash
    )


def _pattern_hashes(drop: int, put: str) -> Sql:
    """Hash every variant of the id with ``drop`` characters replaced by ``put`` at one position.

    Full blocks before and after the position use precomputed prefix and suffix hashes, so the cost
    per pattern does not grow with the length of the id.
    """
    suffix_length = f"(length(bytes) - place - {drop})"
    head = f"substring(bytes, place - place % {_BLOCK_SIZE} + 1, place % {_BLOCK_SIZE})"
    tail = f"substring(bytes, place + {drop + 1}, {suffix_length} % {_BLOCK_SIZE})"
    block_hashes = (
        f"heads[place DIV {_BLOCK_SIZE}], tails[{suffix_length} DIV {_BLOCK_SIZE}]"
    )
    pattern_hash = f"xxhash64({block_hashes}, concat({head}, binary('{put}'), {tail}))"
    return f"transform(sequence(0, length(bytes) - {drop}), place -> {pattern_hash})"


def _index_by_pattern(ids: DataFrame, *patterns: Sql) -> DataFrame:
    """Explode each id's hash (``form``) into one row per distinct pattern hash."""

    def chain_block_hashes(start: Sql) -> Sql:
        next_hash = f"xxhash64(element_at(hashes, -1), substring(bytes, {start}, {_BLOCK_SIZE}))"
        block_offsets = f"sequence(0, length(bytes), {_BLOCK_SIZE})"
        return f"aggregate({block_offsets}, array(0L), (hashes, done) -> array_append(hashes, {next_hash}))"

    join_keys = let(
        f"array_distinct(concat({', '.join(patterns)}))",
        bytes="binary(plain)",
        heads=chain_block_hashes("done + 1"),
        tails=chain_block_hashes(f"-done - {_BLOCK_SIZE}"),
    )
    return ids.selectExpr("form", f"explode({join_keys}) AS pattern")
