"""Group near-duplicate documents using HyperMinHash LSH with exact Jaccard verification.

Documents with identical shingle sets are deduplicated first. The rest are candidate matches if
their sketches share a band, which puts them in the same *bucket*. Candidate pairs are never
materialized. Instead, candidates are compared in bounded-size groups called *tiles*: already
connected pairs are skipped, and the rest are filtered by estimated similarity and then verified
exactly. A tile emits fewer edges than it has rows.

1. Each candidate is assigned to one tile, keyed by the smallest document id across its buckets.
   This resolves almost all buckets with a single shuffle of the candidate texts.
2. A bucket is unresolved if its members span multiple tiles and multiple components. Members
   outside its main component are then compared with all other members, block by block. When there
   are many such members, for example when they only share a common passage or template, exact
   bounds on their rarest shingles first prune documents and pairs that cannot reach the threshold.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit, xxhash64

from lotcheck.llm.arrays import (
    to_list_array,
    chunks,
    limit_arrow_batch_size,
    lengths_to_offsets,
    concat_ranges,
    runs,
    rechunk_by_key,
)
from lotcheck.llm.hyperminhash import (
    compute_band_keys,
    band_shape,
    estimate_jaccard,
    jaccard_lower_bound,
    compute_shingle_sets,
    compute_sketches,
)
from lotcheck.llm.rows import INPUT_ROW_COLUMN, unpack_input_row, pack_input_row
from lotcheck.operators.components import connected_components
from lotcheck.operators.frames import aggregate
from lotcheck.operators.joins import KEY_COUNT_COLUMN, lookup_join
from lotcheck.scratch import materialize

# Memory cost of a document in a tile: its shingles plus its sketch registers.
_ROW_COST_EXPR = "n_shingles + 256"
# First-pass tiles compare rows pairwise, so split large groups of short texts across many tiles.
_FIRST_TILE_ROWS = 64


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for linking documents whose shingle Jaccard similarity is at least ``threshold``.

    Text is split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than
    ``shingle_words`` words forms a single shingle. ``miss_rate`` is the LSH false negative rate for
    a pair exactly at the threshold; it is much lower for more similar pairs. A tile holds one or
    two blocks of up to ``block_shingles``, which bounds task memory without affecting the result.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    miss_rate: float = 1e-7
    block_shingles: int = 500_000

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "a shingle needs a word, and the threshold must be in (0, 1]"
            )


def find_near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` in the connected component, and that document is the
    one kept. ``text`` is never truncated; text that is null or has no words matches nothing. Rows
    that share a ``doc_id`` are treated as one document with the matches of all its texts. Rows with
    a null id have no component and are kept. Other columns are ignored. Empty input returns an
    empty DataFrame.
    """
    sketches_df, roots_df = _find_connected_components(docs, similarity)
    return sketches_df.join(roots_df, "doc_id", "left").selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(root, doc_id) AS component_id",
        "root IS NULL AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows that :func:`find_near_duplicate_groups` keeps, with all their columns.

    Rows that share a ``doc_id`` are deduplicated by keeping the one with the smallest text hash.
    """
    _, roots_df = _find_connected_components(docs, similarity)
    packed_df = pack_input_row(
        docs.filter("doc_id IS NOT NULL"), doc_id=col("doc_id").cast("long")
    )
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(xxhash64(f"{INPUT_ROW_COLUMN}.text"))
    )
    deduped_df = (
        packed_df.join(roots_df, "doc_id", "left_anti")
        .withColumn("copy", row_number)
        .filter("copy = 1")
    )
    return unpack_input_row(deduped_df).union(docs.filter("doc_id IS NULL"))


def _find_connected_components(
    docs: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Return every row's sketch and the component ``root`` of every non-root document."""
    limit_arrow_batch_size(docs.sparkSession)
    tasks = _DedupTasks(similarity)
    texts_df = docs.selectExpr("bigint(doc_id) AS doc_id", "binary(text) AS text")
    sketches_df = materialize(
        texts_df.mapInArrow(
            tasks.sketch_texts,
            "doc_id long, n_shingles long, digest binary, bands array<long>",
        )
    )
    valid_df = sketches_df.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    any_value_aggs = {name: f"any_value({name})" for name in ("n_shingles", "bands")}
    deduped_df = aggregate(
        valid_df,
        ["digest"],
        doc_id="min(doc_id)",
        **{KEY_COUNT_COLUMN: "count(*)"},
        **any_value_aggs,
    )
    deduped_df = materialize(deduped_df)
    roots_df = _compute_parent_edges(_find_bucket_members(deduped_df), texts_df, tasks)

    duplicate_digests_df = deduped_df.filter(f"{KEY_COUNT_COLUMN} > 1").selectExpr(
        "digest", "doc_id AS node", KEY_COUNT_COLUMN
    )
    digest_roots_df = duplicate_digests_df.join(roots_df, "node", "left").selectExpr(
        "digest", "nvl(parent, node) AS root"
    )
    duplicates_df = lookup_join(
        valid_df.select("doc_id", "digest"),
        digest_roots_df,
        ["digest"],
        "inner",
        duplicate_digests_df,
    )
    # These edges already point to the roots, unless an id with multiple texts connects components.
    roots_df = connected_components(
        roots_df.union(duplicates_df.select("doc_id", "root")).distinct()
    )
    return sketches_df, roots_df.selectExpr("node AS doc_id", "parent AS root")


def _compute_parent_edges(
    members: DataFrame, texts_df: DataFrame, tasks: _DedupTasks
) -> DataFrame:
    """Return edges from each ``node`` to its ``parent``, the smallest id in its component."""
    # A shuffle hash join streams the texts, whereas a sort-merge join would have to sort them.
    assignments_df = _assign_tiles(members, tasks.similarity).hint("shuffle_hash")
    candidates_df = materialize(texts_df.join(assignments_df, "doc_id"))
    star_edges_df = materialize(tasks.links(_build_initial_tiles(candidates_df)))
    min_nodes_df = aggregate(star_edges_df, ["parent"], first="min(node)").filter(
        "first < parent"
    )
    roots_df = materialize(
        _compose_edges(star_edges_df, min_nodes_df.toDF("node", "parent"))
    )

    unresolved_df = _find_unresolved_members(members, candidates_df, roots_df)
    total_cost = (
        aggregate(unresolved_df, weight=f"sum({_ROW_COST_EXPR})").first().weight
    )
    if not total_cost:
        return roots_df
    # Smaller blocks replicate each text more often, so shrink them only to avoid idle tasks.
    max_block_cost = tasks.similarity.block_shingles
    cost_per_task = total_cost // int(
        texts_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    tiles_df = _block_tiles(
        _prune_isolated_members(unresolved_df, tasks),
        min(max(cost_per_task, max_block_cost // 8, 1), max_block_cost),
    )
    return materialize(
        _compose_edges(roots_df, connected_components(tasks.links(tiles_df)))
    )


def _compose_edges(edges: DataFrame, next_edges: DataFrame) -> DataFrame:
    """Remap the parents in ``edges`` through ``next_edges`` and return the union of both sets."""
    joined_df = lookup_join(
        edges, next_edges.toDF("parent", "next"), ["parent"], "left"
    )
    remapped_df = joined_df.selectExpr("node", "nvl(next, parent) AS parent")
    return remapped_df.filter("node <> parent").union(next_edges)


def _find_bucket_members(sketches_df: DataFrame) -> DataFrame:
    """Return members of multi-document buckets, with the bucket's ``size`` and ``first`` id."""
    bands_df = sketches_df.selectExpr(
        "doc_id", "n_shingles", "explode(bands) AS bucket"
    )
    buckets_df = aggregate(bands_df, ["bucket"], first="min(doc_id)", size="count(*)")
    return materialize(
        lookup_join(bands_df, buckets_df.filter("size > 1"), ["bucket"], "inner")
    )


def _assign_tiles(members: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Assign each candidate a ``hub``, the hub's number of ``blocks``, and a ``tile``.

    The hub is the smallest id across the candidate's buckets. Its ``centre`` is the member with the
    most bucket collisions, usually the original that the others were copied from.
    """
    candidates_df = aggregate(
        members,
        ["doc_id"],
        hub="min(first)",
        mates="sum(size)",
        n_shingles="max(n_shingles)",
    )
    candidates_df = materialize(candidates_df)
    blocks_by_cost = f"sum({_ROW_COST_EXPR}) / {similarity.block_shingles}"
    hubs_df = aggregate(
        candidates_df,
        ["hub"],
        blocks=f"least(count(*), ceil(greatest({blocks_by_cost}, count(*) / {_FIRST_TILE_ROWS})))",
        centre="max_by(doc_id, (mates, doc_id))",
    )
    return lookup_join(candidates_df, hubs_df, ["hub"], "inner").withColumn(
        "tile", expr("xxhash64(hub, pmod(xxhash64(doc_id), blocks))")
    )


def _build_initial_tiles(candidates_df: DataFrame) -> DataFrame:
    """Build the first-pass tiles, replicating each hub's centre as the first row of its tiles."""
    hub_tiles = "transform(sequence(0L, blocks - 1), block -> xxhash64(hub, block))"
    return candidates_df.selectExpr(
        f"explode(IF(doc_id = centre, {hub_tiles}, array(tile))) AS tile",
        "0L AS block",
        "doc_id <> centre AS follows",
        "doc_id AS component",
        "text",
    )


def _find_unresolved_members(
    members: DataFrame, candidates_df: DataFrame, roots_df: DataFrame
) -> DataFrame:
    """Return members of unresolved buckets, once per distinct ``main`` (largest) component."""
    components_df = candidates_df.join(
        roots_df.withColumnRenamed("node", "doc_id"), "doc_id", "left"
    ).selectExpr("doc_id", "tile", "coalesce(parent, doc_id) AS component")
    labelled_df = materialize(
        members.select("bucket", "doc_id").join(components_df, "doc_id")
    )
    component_stats_df = aggregate(
        labelled_df,
        ["bucket", "component"],
        size="count(*)",
        low="min(tile)",
        high="max(tile)",
    )
    buckets_df = aggregate(
        component_stats_df,
        ["bucket"],
        main="min_by(component, (-size, component))",
        is_open="count(*) > 1 AND min(low) < max(high)",
    )
    unresolved_df = lookup_join(
        labelled_df, materialize(buckets_df.filter("is_open")), ["bucket"], "inner"
    )
    texts_df = candidates_df.select("doc_id", "n_shingles", "text")
    deduped_df = unresolved_df.select("main", "doc_id", "component").distinct()
    return materialize(deduped_df.join(texts_df, "doc_id"))


def _prune_isolated_members(unresolved_df: DataFrame, tasks: _DedupTasks) -> DataFrame:
    """Drop members that cannot reach the threshold where non-main members exceed one block.

    A match at threshold ``t`` requires at least that fraction of a document's shingles to occur in
    another component, and ``2t / (1 + t)`` for the smaller document of the pair. ``is_core`` marks
    documents that meet the stricter bound. Pages that share a template but have enough unique words
    to fall just below the threshold do not meet it.
    """
    non_main_costs_df = aggregate(
        unresolved_df.filter("component <> main"),
        ["main"],
        weight=f"sum({_ROW_COST_EXPR})",
    )
    oversized_df = materialize(
        non_main_costs_df.filter(f"weight > {tasks.similarity.block_shingles}")
    )
    if oversized_df.isEmpty():
        return unresolved_df.withColumn("is_core", lit(True))
    hashed_df = unresolved_df.withColumn("version", xxhash64("text"))
    shingles_df = lookup_join(
        hashed_df, oversized_df, ["main"], "left_semi"
    ).mapInArrow(
        tasks.list_shingles,
        "main long, component long, version long, shingles array<long>",
    )
    shingles_df = (
        materialize(shingles_df)
        .withColumn("shingle", explode("shingles"))
        .drop("shingles")
    )
    shared_flags_df = aggregate(
        shingles_df, ["main", "shingle"], shared="min(component) < max(component)"
    )
    counts_df = aggregate(
        lookup_join(shingles_df, shared_flags_df, ["main", "shingle"], "inner"),
        ["main", "version"],
        shared="count_if(shared)",
        size="count(*)",
    )
    numerator, denominator = tasks.threshold.as_integer_ratio()
    joined_df = hashed_df.join(counts_df, ["main", "version"], "left")
    eligible_df = joined_df.filter(
        f"({denominator} * shared < {numerator} * size) IS NOT TRUE"
    )
    is_core = f"({denominator + numerator} * shared < {2 * numerator} * size) IS NOT TRUE AS is_core"
    return materialize(eligible_df.selectExpr(*unresolved_df.columns, is_core))


def _block_tiles(unresolved_df: DataFrame, limit: int) -> DataFrame:
    """Build tiles covering every pair that includes a non-main member and an ``is_core`` member.

    Each kind of member is split into its own blocks, each costing about ``limit``, unless all
    members fit in one block. The kinds are non-core and core members outside the main component,
    then core and non-core members inside it. This order keeps the blocks that each kind must be
    compared with contiguous.
    """
    capped_cost = f"least({_ROW_COST_EXPR}, {limit})"
    kind = "IF(component = main, 3 - int(is_core), int(is_core))"
    classified_df = unresolved_df.selectExpr("*", f"{kind} AS kind")
    block_counts = [
        f"ceil(sum(IF(kind = {n}, {capped_cost}, 0)) / {limit})" for n in range(4)
    ]
    layout_df = aggregate(
        classified_df,
        ["main"],
        starts=f"array(0L, {', '.join(accumulate(block_counts, '{} + {}'.format))})",
        fits=f"sum({_ROW_COST_EXPR}) <= {limit}",
    )
    block = "IF(fits, 0, starts[kind] + pmod(xxhash64(doc_id), starts[kind + 1] - starts[kind]))"
    start = "starts[array(1, 0, 0, 1)[kind]]"
    end = "starts[array(3, 4, 2, 2)[kind]]"
    partner_blocks = (
        f"IF(fits, array(0L), IF({start} < {end}, sequence({start}, {end} - 1), NULL))"
    )
    joined_df = lookup_join(
        classified_df, layout_df.filter("starts[2] > 0"), ["main"], "inner"
    )
    return joined_df.selectExpr(
        "*", f"{block} AS block", f"explode({partner_blocks}) AS partner"
    ).selectExpr(
        "xxhash64(main, least(block, partner), greatest(block, partner)) AS tile",
        "block",
        "true AS follows",
        "component",
        "text",
    )


class _DedupTasks:
    """Executor-side logic for shingling, sketching and comparing documents."""

    def __init__(self, similarity: SimilarityConfig) -> None:
        self.similarity = similarity
        self.threshold = Fraction(similarity.threshold).limit_denominator(1_000_000)
        self.band_shape = band_shape(similarity.threshold, similarity.miss_rate)

    def links(self, tiles_df: DataFrame) -> DataFrame:
        """Return edges from each component to the first component connected to it in its tile."""
        sort_cols = ["tile", "block", "follows", "component"]
        sorted_df = tiles_df.repartition("tile").sortWithinPartitions(*sort_cols)
        return sorted_df.mapInArrow(self._link_tiles, "node long, parent long")

    def sketch_texts(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[rows] for batch in batches for rows in chunks(batch["text"])
        ):
            shingles, offsets = compute_shingle_sets(
                chunk["text"], self.similarity.shingle_words
            )
            bands = compute_band_keys(
                compute_sketches(shingles, offsets), *self.band_shape
            )
            digests = [
                xxhash.xxh3_128_digest(doc_shingles)
                for doc_shingles in np.split(shingles, offsets[1:-1])
            ]
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "n_shingles": np.diff(offsets),
                    "digest": digests,
                    "bands": to_list_array(
                        bands.ravel(), np.arange(len(offsets)) * bands.shape[1]
                    ),
                }
            )

    def list_shingles(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[rows] for batch in batches for rows in chunks(batch["text"])
        ):
            shingles, offsets = compute_shingle_sets(
                chunk["text"], self.similarity.shingle_words
            )
            shingle_lists = to_list_array(shingles.view(np.int64), offsets)
            yield chunk.select(["main", "component", "version"]).append_column(
                "shingles", shingle_lists
            )

    def _link_tiles(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for tiles in rechunk_by_key(batches, "tile", "text"):
            nodes = tiles["component"].to_numpy()
            parents = nodes[self._leaders(tiles)]
            edges = np.unique(np.stack((nodes, parents))[:, nodes != parents], axis=1)
            yield pa.record_batch({"node": edges[0], "parent": edges[1]})

    def _leaders(self, tiles: pa.Table) -> np.ndarray:
        """Return, for each row, the index of the first row connected to it within its tile."""
        shingles, offsets = compute_shingle_sets(
            tiles["text"], self.similarity.shingle_words
        )
        registers = compute_sketches(shingles, offsets)
        sizes = np.diff(offsets)
        bands = compute_band_keys(registers, *self.band_shape)
        tile, block, component = (
            tiles[name].to_numpy() for name in ("tile", "block", "component")
        )
        roots = np.repeat(*runs(tile, block, component))
        cutoff = jaccard_lower_bound(self.similarity.threshold)
        for start, count in zip(*runs(tile)):
            end = start + count
            second_block_start = start + np.searchsorted(
                block[start:end], block[end - 1]
            )
            for row in range(
                start, second_block_start if second_block_start > start else end - 1
            ):
                candidates = np.arange(max(row + 1, second_block_start), end)
                candidates = candidates[roots[candidates] != roots[row]]
                candidates = candidates[(bands[candidates] == bands[row]).any(axis=1)]
                if not len(candidates):
                    continue
                sketches = (
                    registers[row],
                    sizes[row],
                    registers[candidates],
                    sizes[candidates],
                )
                candidates = candidates[estimate_jaccard(*sketches) >= cutoff]
                roots_to_merge = roots[
                    np.append(self._confirmed(shingles, offsets, row, candidates), row)
                ]
                roots[start:end][
                    np.isin(roots[start:end], roots_to_merge)
                ] = roots_to_merge.min()
        return roots

    def _confirmed(
        self,
        shingles: np.ndarray,
        offsets: np.ndarray,
        row: int,
        candidates: np.ndarray,
    ) -> np.ndarray:
        """Return the candidates whose exact Jaccard similarity to ``row`` meets the threshold."""
        row_shingles = shingles[offsets[row] : offsets[row + 1]]
        sizes = offsets[candidates + 1] - offsets[candidates]
        candidate_shingles = shingles[concat_ranges(offsets[candidates], sizes)]
        is_shared = (
            row_shingles.take(
                np.searchsorted(row_shingles, candidate_shingles), mode="clip"
            )
            == candidate_shingles
        )
        intersection_sizes = np.add.reduceat(
            is_shared, lengths_to_offsets(sizes)[:-1], dtype=np.int64
        )
        union_sizes = len(row_shingles) + sizes - intersection_sizes
        return candidates[
            self.threshold.denominator * intersection_sizes
            >= self.threshold.numerator * union_sizes
        ]
