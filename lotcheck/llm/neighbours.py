"""Approximate nearest-neighbour search by inner product, on a k-NN graph built with NN-descent.

Follows Dong, Charikar and Li, "Efficient K-Nearest Neighbor Graph Construction for Generic
Similarity Measures" (2011): a neighbour of a neighbour is likely a neighbour. A node's
*neighbourhood* is the node, its neighbours, and its best reverse neighbours. Each pass joins the
neighbourhoods that have new members to their members' vectors, compares the new members with all
members, and keeps every node's top candidates. Queries then run a greedy beam search on the graph.
In each hop they are routed to the shards that hold their candidate nodes, so the shuffle carries an
id per candidate rather than a vector. Every pass and hop is checkpointed, and neither the graph nor
the vectors need to fit into one task. Recall at a fixed beam width drops as a table grows, so
:func:`find_neighbours` measures it, and widens the beam or falls back to brute-force search.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from itertools import accumulate
from math import ceil, sqrt

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    broadcast,
    col,
    desc_nulls_first,
    explode,
    expr,
    from_json,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    size,
    xxhash64,
)

from lotcheck.llm.arrays import limit_arrow_batch_size
from lotcheck.llm.vector_lists import (
    answer,
    compare_with_all,
    introduce,
    merge_offers,
    get_shard_id,
    split_by_shard,
)
from lotcheck.operators.bloom import apply_bloom_filter
from lotcheck.operators.frames import aggregate, alias_exprs
from lotcheck.scratch import IterationCheckpointer, materialize

log = logging.getLogger(__name__)

_INITIAL_NEIGHBOURHOOD_SIZE = 512
_ENTRY_POINTS = 4
_NUMBERS_PER_BLOCK = 1 << 23
_NUMBERS_PER_TILE = 1 << 21
_QUERIES_PER_TILE = 1 << 11

_NEIGHBOUR_LIST_SCHEMA = "neighbours array<long>, scores array<double>"
_REQUEST_SCHEMA = (
    "query_id long, query {}, floor double, shard long, members array<long>, load long"
)
_IS_VALID_VECTOR = (
    "exists(vector, x -> x <> 0) AND forall(vector, x -> abs(x) < double('inf'))"
)


@dataclass(frozen=True)
class Vectors:
    """A materialized table of ``count`` rows of ``vec_id`` and ``vector``.

    ``width`` is the maximum vector dimension.
    """

    rows: DataFrame
    count: int
    width: int

    @classmethod
    def of(
        cls, df: DataFrame, id_column: str = "vec_id", column: str = "embedding"
    ) -> Vectors:
        """Build a vector table from the valid rows of ``df``, ignoring its other columns.

        A valid row has an id, and a vector that is neither null nor zero and has only finite
        components. Rows are deduplicated by id, keeping the minimum vector. Short vectors are
        zero-padded.
        """
        rows = df.select(col(id_column).cast("long"), column).toDF("vec_id", "vector")
        valid_rows = rows.filter(f"vec_id IS NOT NULL AND {_IS_VALID_VECTOR}")
        rows = materialize(aggregate(valid_rows, ["vec_id"], vector="min(vector)"))
        count, width = aggregate(
            rows, count="count(*)", width="max(size(vector))"
        ).first()
        return cls(rows, count, width or 1)


@dataclass(frozen=True)
class NeighbourGraph:
    """A k-NN graph. ``nodes`` has each ``vec_id`` with its ``neighbours``, their ``scores``, and
    its neighbourhood ``members``, of which the first ``n_new`` were added in the last pass.
    """

    vectors: Vectors
    degree: int
    nodes: DataFrame


def build_graph(
    vectors: Vectors, degree: int = 32, min_gain: float = 0.1, max_passes: int = 30
) -> NeighbourGraph:
    """Build a graph that links every vector to its approximate ``degree`` nearest neighbours.

    Each vector starts in two random neighbourhoods. Iteration stops when a pass improves the total
    score by at most ``min_gain`` times the best gain so far. Empty input gives an empty graph.
    """
    num_groups = max(ceil(vectors.count / _INITIAL_NEIGHBOURHOOD_SIZE), 1)
    assignments = vectors.rows.selectExpr(
        "vec_id AS member", "explode(array(0, 1)) AS deal"
    )
    group_id = expr(f"2 * pmod(xxhash64(member, deal), {num_groups}) + deal").alias(
        "vec_id"
    )
    neighbourhoods = aggregate(
        assignments, [group_id], members="sort_array(collect_list(member))"
    )
    neighbourhoods = materialize(neighbourhoods.withColumn("n_new", size("members")))
    initial_nodes = vectors.rows.select("vec_id").withColumns(
        _empty_neighbour_columns()
    )
    initial_nodes = initial_nodes.selectExpr(
        "*", *alias_exprs(members="array(vec_id)", n_new="0")
    )
    if vectors.count < 2:
        return NeighbourGraph(vectors, degree, initial_nodes)

    checkpointer = IterationCheckpointer()
    nodes = checkpointer.store(
        _refine_neighbours(vectors, initial_nodes, neighbourhoods, degree)
    )
    total, best_gain = _total_score(nodes), 0.0
    for _ in range(max_passes):
        nodes = checkpointer.store(_refine_neighbours(vectors, nodes, nodes, degree))
        gain = _total_score(nodes) - total
        total = total + gain
        best_gain = max(best_gain, gain)
        if gain <= max(min_gain * best_gain, 1e-9 * abs(total)):
            break
    return NeighbourGraph(vectors, degree, nodes)


def find_neighbours(
    graph: NeighbourGraph,
    queries: Vectors,
    k: int,
    min_recall: float = 0.9,
    beam: int = 256,
    max_beam: int = 1024,
    same_ids: bool = True,
    max_probes: int = 1000,
) -> DataFrame:
    """Return the rows of :func:`search_graph`, with a recall of at least ``min_recall``.

    The first search runs all queries together, since every search scans the vectors. The beam width
    is doubled until ``max_probes`` probe queries, sampled by hash, reach the target recall. If the
    probes are only a subset of the queries, they must exceed it by three standard errors. If no
    beam up to ``max_beam`` suffices, all queries fall back to :func:`search_brute_force`. The extra
    column ``method`` records which search was used: ``graph`` or ``exact``.
    """
    vectors = graph.vectors
    probes = queries
    target_recall = min_recall
    if queries.count > max_probes:
        probes = Vectors(
            materialize(_sample_queries(queries, max_probes)), max_probes, queries.width
        )
        target_recall += 3 * sqrt(min_recall * (1 - min_recall) / max_probes)
    beam = max(beam, k)
    beam_limit = max(beam, max_beam)
    active_queries = queries
    while beam <= beam_limit and target_recall < 1:
        results = search_graph(graph, active_queries, k, beam, same_ids)
        recall = measure_recall(results, vectors, probes, k, same_ids, max_probes)
        log.info(
            "a beam of %d has a recall of %.4f on %d queries",
            beam,
            recall,
            probes.count,
        )
        if recall >= target_recall:
            if num_remaining := queries.count - active_queries.count:
                remaining_rows = queries.rows.join(probes.rows, "vec_id", "left_anti")
                remaining_queries = Vectors(
                    remaining_rows, num_remaining, queries.width
                )
                results = results.union(
                    search_graph(graph, remaining_queries, k, beam, same_ids)
                )
            return results.withColumn("method", lit("graph"))
        beam, active_queries = 2 * beam, probes
    log.info(
        "no beam reaches a recall of %.4f, so all vectors are compared", target_recall
    )
    return search_brute_force(vectors, queries, k, same_ids).withColumn(
        "method", lit("exact")
    )


def search_graph(
    graph: NeighbourGraph,
    queries: Vectors,
    k: int,
    beam: int = 256,
    same_ids: bool = True,
) -> DataFrame:
    """Find each query's approximate ``k`` nearest nodes by beam search.

    Returns ``query_id``, ``rank``, ``vec_id`` and ``score``. A query keeps its top ``beam`` nodes
    and expands the neighbourhoods of the new ones until all have been visited. Scores are exact
    inner products in double precision, and ties go to the smaller id. With ``same_ids``, the node
    with the query's id is the query itself: it is an extra entry point and is never returned. If
    there are fewer than ``k`` nodes, all are returned; an empty graph gives no rows. The default
    beam width suits unstructured vectors; clustered ones need a much smaller one.
    """
    beam, vectors = max(beam, k), graph.vectors
    limit_arrow_batch_size(vectors.rows.sparkSession)
    neighbourhoods = graph.nodes.select("vec_id", "members")
    entry_ids = [
        row.vec_id
        for row in neighbourhoods.orderBy(xxhash64("vec_id")).take(_ENTRY_POINTS)
    ]
    own_id = col("vec_id") if same_ids else lit(None).cast("long")
    active = queries.rows.select(
        col("vec_id").alias("query_id"),
        own_id.alias("own_id"),
        col("vector").alias("query"),
        array(own_id, *map(lit, entry_ids)).alias("frontier"),
    ).withColumns(_empty_neighbour_columns())
    finished = active.limit(0)
    has_active = queries.count > 0
    checkpointer = IterationCheckpointer()
    while has_active:
        frontier = active.selectExpr("query_id", "explode(frontier) AS vec_id")
        members_expr = "flatten(collect_list(members))"
        expanded = aggregate(
            frontier.join(neighbourhoods, "vec_id"), ["query_id"], members=members_expr
        )
        unscored_expr = "array_except(members, array_append(neighbours, own_id))"
        candidates = active.join(expanded, "query_id").selectExpr(
            "query_id",
            "query",
            *alias_exprs(floor=_score_threshold(beam), members=unscored_expr),
        )
        beams = materialize(
            _advance_beams(
                active, _score_candidates(candidates, vectors, beam, checkpointer), beam
            )
        )
        active = beams.filter("size(frontier) > 0")
        finished = finished.unionByName(beams.filter("size(frontier) = 0"))
        has_active = not active.isEmpty()
    checkpointer.release()
    return _explode_top_k(finished, k)


def search_brute_force(
    vectors: Vectors, queries: Vectors, k: int, same_ids: bool = True
) -> DataFrame:
    """Return each query's exact ``k`` nearest neighbours, in the schema of :func:`search_graph`.

    Every block of queries is compared with every block of vectors in a *tile* of bounded size, so
    the cost is proportional to the number of queries times the number of vectors.
    """
    width = vectors.width
    rows_per_tile = ceil(_NUMBERS_PER_TILE / max(width, queries.width))
    query_blocks = max(ceil(queries.count / min(rows_per_tile, _QUERIES_PER_TILE)), 1)
    vector_blocks = max(ceil(vectors.count / rows_per_tile), 1)

    def score_tile(tile_queries: pa.Table, tile_vectors: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            compare_with_all(
                tile_queries, width, k, same_ids, tile_vectors.to_batches()
            )
        )

    def group_by_tile(
        df: DataFrame, first_tile: str, count: int, step: int
    ) -> GroupedData:
        tile_expr = f"explode(sequence({first_tile}, {first_tile} + {(count - 1) * step}, {step}L)) AS tile"
        # Re-alias the columns to avoid ambiguous references when a table is cogrouped with itself.
        replicated = df.selectExpr(
            *alias_exprs(vec_id="vec_id", vector="vector"), tile_expr
        )
        return replicated.repartition(query_blocks * vector_blocks, "tile").groupBy(
            "tile"
        )

    query_tiles = group_by_tile(
        queries.rows,
        f"pmod(xxhash64(vec_id), {query_blocks}) * {vector_blocks}",
        vector_blocks,
        1,
    )
    vector_tiles = group_by_tile(
        vectors.rows,
        f"pmod(xxhash64(vec_id), {vector_blocks})",
        query_blocks,
        vector_blocks,
    )
    candidates = query_tiles.cogroup(vector_tiles).applyInArrow(
        score_tile, f"vec_id long, {_NEIGHBOUR_LIST_SCHEMA}"
    )
    return _explode_top_k(
        materialize(_merge_top_candidates(candidates, k)).withColumnRenamed(
            "vec_id", "query_id"
        ),
        k,
    )


def measure_recall(
    found: DataFrame,
    vectors: Vectors,
    queries: Vectors,
    k: int,
    same_ids: bool = True,
    max_queries: int = 1000,
) -> float:
    """Return the recall at ``k`` of ``found``, a result of :func:`search_graph`.

    At most ``max_queries`` queries, sampled by hash, are sent to every task and compared with all
    vectors. A result that ties with the last true neighbour counts as a hit. If there are no true
    neighbours, the recall is 1.
    """
    probes = _sample_queries(queries, max_queries).toArrow()
    if not len(probes):
        return 1.0
    score_probes = partial(compare_with_all, probes, vectors.width, k, same_ids)
    nearest = _merge_top_candidates(
        vectors.rows.mapInArrow(score_probes, f"vec_id long, {_NEIGHBOUR_LIST_SCHEMA}"),
        k,
    )
    # Allow for floating-point error, since inner products may be summed in a different order.
    min_score_expr = "array_min(scores) - 1e-12 * abs(array_min(scores))"
    ground_truth = nearest.selectExpr(
        *alias_exprs(query_id="vec_id", wanted="size(scores)", least=min_score_expr)
    )
    ground_truth = materialize(ground_truth)
    hits = found.join(broadcast(ground_truth), "query_id").filter(
        "rank <= wanted AND score >= least"
    )
    num_expected = aggregate(ground_truth, wanted="sum(wanted)").first().wanted
    return hits.count() / num_expected if num_expected else 1.0


def _sample_queries(queries: Vectors, count: int) -> DataFrame:
    return queries.rows.orderBy(xxhash64("vec_id")).limit(count)


def _explode_top_k(neighbour_lists: DataFrame, k: int) -> DataFrame:
    ranked = neighbour_lists.select(
        "query_id", "scores", posexplode(F.slice("neighbours", 1, k))
    )
    return ranked.selectExpr(
        "query_id", "pos + 1 AS rank", "col AS vec_id", "scores[pos] AS score"
    )


def _empty_neighbour_columns() -> dict[str, Column]:
    return {
        "neighbours": array().cast("array<long>"),
        "scores": array().cast("array<double>"),
    }


def _total_score(nodes: DataFrame) -> float:
    return aggregate(nodes.select(explode("scores")), total="sum(col)").first().total


def _score_threshold(count: int) -> str:
    """Return a SQL expression for the score a candidate needs to enter the top ``count``."""
    return f"nvl(get(scores, {count - 1}), double('-inf'))"


def _blocks_for(num_values: int, vectors: Vectors) -> int:
    """Return a block count large enough that each block fits into a task and no core is idle."""
    parallelism = vectors.rows.sparkSession.sparkContext.defaultParallelism
    return max(ceil(num_values / _NUMBERS_PER_BLOCK), parallelism)


def _offers(
    candidate_lists: DataFrame,
    nodes: DataFrame,
    blocks: int,
    score_block: Callable[[pa.Table, pa.Table], pa.Table],
) -> DataFrame:
    """Cogroup the lists by ``block`` with the nodes by ``wanted_in``, and apply ``score_block``.

    Blocks are numbered from 0, and each runs in its own task. ``candidate_lists`` must already be
    partitioned by block.
    """
    partitioned_nodes = nodes.repartitionById(blocks, "wanted_in")
    cogrouped = candidate_lists.groupBy("block").cogroup(
        partitioned_nodes.groupBy("wanted_in")
    )
    return cogrouped.applyInArrow(
        lambda left, right: score_block(left, right),
        f"vec_id long, {_NEIGHBOUR_LIST_SCHEMA}",
    )


def _score_candidates(
    candidates: DataFrame,
    vectors: Vectors,
    beam: int,
    checkpointer: IterationCheckpointer,
) -> DataFrame:
    """Score each query's candidate ``members`` on the shards that hold their vectors.

    To handle skew, a shard with more requests than fit into one block, such as that of a hub node,
    gets as many blocks as its requests fill. The extra replicas of the vectors are therefore never
    larger than the requests. The last hops request few vectors, so a Bloom filter keeps the others
    out of the shuffle.
    """
    num_shards = _blocks_for(vectors.count * vectors.width, vectors)
    schema = _REQUEST_SCHEMA.format(candidates.schema["query"].dataType.simpleString())
    requests = checkpointer.store(
        candidates.mapInArrow(partial(split_by_shard, num_shards), schema)
    )
    shard_loads = dict(aggregate(requests, ["shard"], load="sum(load)").collect())
    block_offsets = [
        0,
        *accumulate(
            ceil(shard_loads.get(n, 0) / _NUMBERS_PER_BLOCK) for n in range(num_shards)
        ),
    ]
    # One offset per shard; Spark constant-folds the array.
    offsets_col = from_json(lit(json.dumps(block_offsets)), "array<int>")
    start_block, end_block = (
        offsets_col[expr(f"int(shard + {step})")] for step in (0, 1)
    )
    salted_requests = requests.withColumn(
        "block", start_block + pmod(F.hash("query_id"), end_block - start_block)
    )

    sharded_vectors = vectors.rows.withColumn(
        "shard", get_shard_id(col("vec_id"), num_shards)
    )
    if sum(shard_loads.values()) < vectors.count:
        sharded_vectors = apply_bloom_filter(
            sharded_vectors,
            requests.selectExpr("explode(members) AS vec_id"),
            ["vec_id"],
        )
    target_block = explode(sequence(start_block, end_block - 1)).alias("wanted_in")
    nodes = sharded_vectors.filter(start_block < end_block).select(
        "vec_id", "vector", target_block
    )
    blocks = block_offsets[-1] or 1
    score_block = partial(answer, width=vectors.width, beam=beam)
    return _offers(
        salted_requests.repartitionById(blocks, "block"), nodes, blocks, score_block
    )


def _advance_beams(beams: DataFrame, candidates: DataFrame, beam: int) -> DataFrame:
    """Keep each query's top ``beam`` nodes, and make the newly added ones its ``frontier``."""
    entries_expr = (
        "zip_with(scores, neighbours, (s, id) -> named_struct('cost', -s, 'id', id))"
    )
    query_id = col("vec_id").alias("query_id")
    candidates_by_query = aggregate(
        candidates, [query_id], offered=f"flatten(collect_list({entries_expr}))"
    )
    best_expr = f"slice(sort_array(concat({entries_expr}, nvl(offered, array()))), 1, {beam}) AS best"
    merged = beams.join(candidates_by_query, "query_id", "left").selectExpr(
        "*", best_expr
    )
    beam_exprs = alias_exprs(
        frontier="array_except(best.id, neighbours)",
        neighbours="best.id",
        scores="transform(best.cost, cost -> -cost)",
    )
    return merged.selectExpr("query_id", "own_id", "query", *beam_exprs)


def _refine_neighbours(
    vectors: Vectors, nodes: DataFrame, neighbourhoods: DataFrame, degree: int
) -> DataFrame:
    """Return the nodes after one NN-descent pass over the neighbourhoods that have new members.

    Blocks are as large as memory allows, since each vector is sent to a block only once.
    """
    values_per_member = (
        1 if vectors.count * vectors.width <= _NUMBERS_PER_BLOCK else vectors.width
    )
    blocks = _blocks_for(vectors.count * (2 * degree + 1) * values_per_member, vectors)
    block_expr = f"int(pmod(xxhash64(vec_id), {blocks})) AS block"
    changed = neighbourhoods.filter("n_new > 0").selectExpr(
        block_expr, "members", "n_new"
    )
    partitioned = changed.repartitionById(blocks, "block")
    block_members = partitioned.selectExpr(
        "block AS wanted_in", "explode(members) AS vec_id"
    ).distinct()
    thresholds = nodes.selectExpr("vec_id", f"{_score_threshold(degree)} AS floor")
    member_vectors = block_members.join(
        vectors.rows.join(thresholds, "vec_id"), "vec_id"
    )
    candidates = _offers(
        partitioned,
        member_vectors,
        blocks,
        partial(introduce, width=vectors.width, degree=degree),
    )
    top_candidates = _merge_top_candidates(
        candidates.union(nodes.select(*candidates.columns)), degree
    )
    return _order_new_members_first(_add_neighbourhoods(top_candidates, degree), nodes)


def _order_new_members_first(nodes: DataFrame, earlier: DataFrame) -> DataFrame:
    joined = nodes.join(earlier.selectExpr("vec_id", "members AS before"), "vec_id")
    with_new_members = joined.withColumn("newcomers", array_except("members", "before"))
    neighbourhood_exprs = alias_exprs(
        members="array_union(newcomers, members)", n_new="size(newcomers)"
    )
    return with_new_members.selectExpr(
        "vec_id", "neighbours", "scores", *neighbourhood_exprs
    )


def _merge_top_candidates(candidates: DataFrame, count: int) -> DataFrame:
    """Merge the candidate lists of each ``vec_id`` into one list of the top ``count``."""
    partitioned = candidates.repartition("vec_id").sortWithinPartitions("vec_id")
    return partitioned.mapInArrow(partial(merge_offers, count), candidates.schema)


def _add_neighbourhoods(neighbour_lists: DataFrame, degree: int) -> DataFrame:
    """Add the ``members`` column.

    Each task shuffles only its top incoming edges per node, which limits skew from hub nodes.
    """
    edges = neighbour_lists.selectExpr(
        "*", "posexplode(array_prepend(neighbours, vec_id)) AS (place, centre)"
    )
    reverse_edges = edges.selectExpr(
        *alias_exprs(
            vec_id="centre",
            member="vec_id",
            score="get(scores, place - 1)",
            own="IF(place = 0, struct(neighbours, scores), NULL)",
        )
    )
    score_window = Window.partitionBy("vec_id").orderBy(
        desc_nulls_first("score"), "member"
    )
    ranked_edges = reverse_edges.withColumn("place", row_number().over(score_window))
    edges_by_node = aggregate(
        ranked_edges.filter(f"place <= {degree + 1}"),
        ["vec_id"],
        own="any_value(own, true)",
        incoming="collect_list(member)",
    )
    members_expr = "sort_array(array_union(own.neighbours, incoming)) AS members"
    return edges_by_node.selectExpr("vec_id", "own.*", members_expr)
