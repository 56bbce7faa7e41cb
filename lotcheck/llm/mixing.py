"""Sample from possibly overlapping sources to match target mixture weights.

Spark aggregates token counts by membership pattern (the set of sources a document belongs to), a
min-cost flow allocates each pattern's tokens to its sources, and Spark then selects the documents.
A pattern's documents are sorted by a seeded hash (the ``lot`` column), that order repeats every
epoch, and each source takes the next contiguous token range (the ``stretches`` column). If a range
would end inside a long document, shorter documents are moved forward to fill the gap.
"""

from __future__ import annotations

from collections import Counter, deque
from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate, islice
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_sort,
    broadcast,
    coalesce,
    col,
    expr,
    greatest,
    lit,
    pmod,
    xxhash64,
)

from lotcheck.functions.sql import record
from lotcheck.llm.arrays import map_text_chunks
from lotcheck.llm.flow import (
    Source,
    allocate_capped_targets,
    min_cost_max_flow,
    source_order,
)
from lotcheck.llm.rows import INPUT_ROW_COLUMN, unpack_input_row, pack_input_row
from lotcheck.llm.words import tokenize_whitespace
from lotcheck.operators.frames import aggregate
from lotcheck.scratch import materialize

Weights = Mapping[Source, float] | Callable[[Sequence[Source]], Mapping[Source, float]]

_PLAN_SCHEMA = """sources array<string>, pattern long, pattern_size long, buckets long, stretches
    array<struct<source: string, source_size: long, target: double, low: long, high: long>>"""
_BUCKET_KEY = ["pattern", "bucket"]
# Large enough that a bucket has documents to fill almost any gap.
_MIN_BUCKET_DOCS = 256


def count_words(text: Column) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return map_text_chunks(
        lambda texts: pa.array(np.diff(tokenize_whitespace(texts).offsets)),
        "long",
        text,
    )


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    size: Column,
    sources: str = "source",
    budget: int | None = None,
    max_epochs: int = 3,
    seed: int = 0,
    max_patterns: int = 50_000,
) -> DataFrame:
    """Add or replace a ``draws`` column with each document's sample count per source.

    ``sources`` names a column of source names or arrays of names. ``draws`` has one entry for each
    of the document's sources: the ``source``, its ``source_size``, its ``target``, and the number
    of ``copies`` of the document allocated to it. ``size`` is the document's token count. The token
    ``budget``, which defaults to the corpus size, is split by ``weights``: either a mapping or a
    function that builds one from the sorted source names. No document is sampled more than
    ``max_epochs`` times, so targets are capped and the excess is redistributed to other sources;
    overlapping sources can still fall short of their combined target. Otherwise, a source deviates
    from its target by less than one document per pattern, and usually by less than a short one.

    The plan is computed on the driver and broadcast, so more than ``max_patterns`` distinct source
    sets raise ``ValueError``. Results depend on the rows and the ``seed``, but not on partitioning.

    Null is treated as a regular source, and an empty array means no sources. Sources without a
    weight and documents with a null or non-positive size are never sampled. Duplicate rows and rows
    with a null ``doc_id`` each count as a document; ties on id and size are broken by the other
    columns. Documents are never split, regardless of size. Empty input returns an empty DataFrame.
    """
    is_array = docs.select(sources).dtypes[0][1].startswith("array")
    source_names = (
        coalesce(col(sources), array(lit(None))) if is_array else array(sources)
    )
    packed_df = pack_input_row(
        docs,
        sources=array_sort(array_distinct(source_names.cast("array<string>"))),
        size=greatest(size.cast("long"), lit(0)),
        lot=xxhash64(lit(seed), "doc_id"),
    ).withColumn("lot", xxhash64("lot", "size"))
    sizes_df = materialize(packed_df.drop(INPUT_ROW_COLUMN))
    totals_df = aggregate(sizes_df, ["sources"], size="sum(size)", docs="count(*)")
    patterns = totals_df.take(max_patterns + 1)
    if len(patterns) > max_patterns:
        raise ValueError(
            f"the documents have more than {max_patterns} distinct sets of sources"
        )
    plan_df = docs.sparkSession.createDataFrame(
        _build_allocation_plan(patterns, weights, budget, max_epochs), _PLAN_SCHEMA
    )

    # Split each pattern into hash buckets to spread a large source across many tasks.
    def assign_buckets(df: DataFrame) -> DataFrame:
        joined_df = df.join(
            broadcast(plan_df.select("sources", "pattern", "buckets")), "sources"
        )
        return joined_df.withColumn("bucket", pmod("lot", "buckets")).drop(
            "sources", "buckets"
        )

    midpoints_df = _add_midpoints(
        assign_buckets(packed_df),
        _compute_bucket_layout(assign_buckets(sizes_df), plan_df),
    )
    # A document is sampled once per epoch in which the token range covers its middle token.
    epochs_before = "(s.{} + pattern_size - middle - 1) DIV pattern_size".format
    copies = f"IF(size > 0, {epochs_before('high')} - {epochs_before('low')}, 0)"
    draw = record(
        source="s.source", source_size="s.source_size", target="s.target", copies=copies
    )
    draws = expr(f"transform(stretches, s -> {draw})")
    return unpack_input_row(
        midpoints_df.join(broadcast(plan_df), "pattern"), draws=draws
    )


def mix_corpus(
    docs: DataFrame,
    weights: Weights,
    size: Column,
    sources: str = "source",
    **options: int,
) -> DataFrame:
    """Return each row as many times as :func:`plan_mix` samples it with the given options."""
    packed_df = pack_input_row(
        docs, doc_id=col("doc_id"), source=col(sources), size=size
    )
    planned_df = plan_mix(packed_df, weights, col("size"), **options)
    total_copies = "int(aggregate(draws.copies, 0L, (total, more) -> total + more))"
    return unpack_input_row(
        planned_df.selectExpr(
            INPUT_ROW_COLUMN, f"explode(array_repeat(0, {total_copies}))"
        )
    )


def _build_allocation_plan(
    patterns: list[Row], weights: Weights, budget: int | None, max_epochs: int
) -> list[tuple]:
    """Build one plan row per pattern, with the token range allocated to each of its sources."""
    patterns = sorted(
        patterns, key=lambda pattern: list(map(source_order, pattern.sources))
    )
    pattern_sizes = {tuple(pattern.sources): pattern.size for pattern in patterns}
    source_sizes = Counter()
    for names, size in pattern_sizes.items():
        source_sizes.update(dict.fromkeys(names, size))
    if callable(weights):
        weights = weights(sorted(source_sizes, key=source_order))
    budget = sum(pattern_sizes.values()) if budget is None else budget
    targets = allocate_capped_targets(source_sizes, weights, budget, max_epochs)
    quotas = {name: round(tokens) for name, tokens in targets.items()}
    flow = min_cost_max_flow(pattern_sizes, quotas, max_epochs)

    plan = []
    for pattern_id, (names, size, n_docs) in enumerate(patterns):
        bounds = list(
            accumulate((flow[tuple(names)][name] for name in names), initial=0)
        )
        token_ranges = [
            (name, source_sizes[name], float(targets[name]), low, high)
            for name, low, high in zip(names, bounds, bounds[1:])
        ]
        n_buckets = max(min(isqrt(n_docs), n_docs // _MIN_BUCKET_DOCS), 1)
        plan.append((names, pattern_id, size, n_buckets, token_ranges))
    return plan


def _compute_bucket_layout(sizes_df: DataFrame, plan_df: DataFrame) -> DataFrame:
    """Compute each bucket's ``start`` offset in its pattern and its ``moved`` sort key overrides.

    Only buckets containing a *cut* (the end of a token range) are processed document by document.
    """
    start_offset = expr(
        "sum(total) OVER (PARTITION BY pattern ORDER BY bucket) - total"
    )
    buckets_df = materialize(
        aggregate(sizes_df, _BUCKET_KEY, total="sum(size)").withColumn(
            "start", start_offset
        )
    )
    range_ends = (
        "array_sort(transform(stretches, s -> try_mod(s.high, pattern_size) - start))"
    )
    cuts_df = buckets_df.join(broadcast(plan_df), "pattern").selectExpr(
        *_BUCKET_KEY, f"filter({range_ends}, cut -> cut > 0 AND cut < total) AS cuts"
    )
    boundary_docs_df = sizes_df.filter("size > 0").join(
        materialize(cuts_df.filter("size(cuts) > 0")), _BUCKET_KEY
    )
    key_sizes_df = aggregate(
        boundary_docs_df, [*_BUCKET_KEY, "cuts", "lot"], size="sum(size)"
    )
    moves_df = key_sizes_df.groupBy(_BUCKET_KEY).applyInArrow(
        _compute_bucket_moves, "pattern long, bucket long, moved map<long, array<long>>"
    )
    return materialize(buckets_df.drop("total").join(moves_df, _BUCKET_KEY, "left"))


def _compute_bucket_moves(lots: pa.Table) -> pa.Table:
    sizes = dict(zip(lots["lot"].to_pylist(), lots["size"].to_pylist()))
    overrides = fill_gaps(sizes, lots["cuts"][0].as_py())
    moved_column = pa.array(
        [list(overrides.items())], pa.map_(pa.int64(), pa.list_(pa.int64()))
    )
    return lots.select(_BUCKET_KEY)[:1].append_column("moved", moved_column)


def fill_gaps(
    sizes: Mapping[int, int], cuts: Sequence[int]
) -> dict[int, tuple[int, int]]:
    """Reorder items, initially in ascending key order, so each cut falls near an item boundary.

    When an item spans a cut, later items that fit before the cut are moved ahead of it, unless its
    own end is at least as close to the cut. Return a new sort key for each moved item: the key of
    the spanning item and the cut.
    """
    pending, position, overrides = deque(sorted(sizes)), 0, {}
    for cut in cuts:
        while position + sizes[pending[0]] <= cut:
            position += sizes[pending.popleft()]
        spanning_key = pending[0]
        gap = cut - position
        filler_keys = []
        overshoot = sizes[spanning_key] - gap
        for key in islice(pending, 1, None):
            if sizes[key] <= gap:
                gap -= sizes[key]
                filler_keys.append(key)
        if gap < overshoot:
            overrides |= dict.fromkeys(filler_keys, (spanning_key, cut))
            pending, position = (
                deque(key for key in pending if key not in overrides),
                cut - gap,
            )
    return overrides


def _add_midpoints(docs: DataFrame, buckets_df: DataFrame) -> DataFrame:
    """Add ``middle``, the offset of each document's middle token within its pattern.

    In a bucket without a cut, all documents are sampled equally often, so they use the bucket's
    start offset and skip the sort.
    """
    interior_df = docs.join(buckets_df.filter("moved IS NULL"), _BUCKET_KEY).withColumn(
        "middle", col("start")
    )
    sort_key = expr(
        f"nvl(try_element_at(moved, lot), array(lot, {np.iinfo(np.int64).max}))"
    )
    keyed_df = docs.join(
        buckets_df.filter("moved IS NOT NULL"), _BUCKET_KEY
    ).withColumn("place", sort_key)
    window_spec = f"PARTITION BY pattern, bucket ORDER BY place, xxhash64(string({INPUT_ROW_COLUMN}))"
    midpoint = f"start + sum(size) OVER ({window_spec} ROWS UNBOUNDED PRECEDING) - (size + 1) DIV 2"
    boundary_df = keyed_df.drop("moved").withColumn("middle", expr(midpoint))
    return interior_df.drop("moved").unionByName(boundary_df.drop("place"))
