from __future__ import annotations

from collections import defaultdict
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from lotcheck.llm import neighbours
from lotcheck.llm.neighbours import (
    NeighbourGraph,
    Vectors,
    build_graph,
    find_neighbours,
    measure_recall,
    search_brute_force,
    search_graph,
)
from lotcheck.llm.vector_lists import (
    Edges,
    introduce,
    merge_offers,
    get_shard_id,
    split_by_shard,
)
from tests.compare import assert_same_rows
from tests.llm.corpus import table, with_colliding_columns

POINTS = np.random.default_rng(1).normal(size=(3000, 16))
POINTS[2000:] = POINTS[1999]


def vectors(spark, rows):
    embeddings_df = table(spark, rows, vec_id="int64", embedding=pa.list_(pa.float64()))
    return Vectors.of(with_colliding_columns(embeddings_df, "vector", "scores"))


def recall(result_df, queries, own_rows):
    """Return recall@10: the fraction of results scoring at least as high as the true 10th neighbour."""
    rows_by_query, hits = defaultdict(list), 0
    for row in sorted(result_df.collect()):
        rows_by_query[row.query_id].append(row)
    for query_id, query in queries.items():
        rows, scores = rows_by_query[query_id], POINTS @ query
        assert [row.rank for row in rows] == list(range(1, 11))
        assert [row.score for row in rows] == pytest.approx(
            [scores[row.vec_id] for row in rows]
        )
        assert rows == sorted(set(rows), key=lambda row: (-row.score, row.vec_id))
        tenth_score = np.sort(np.delete(scores, [query_id] if own_rows else []))[-10]
        hits += sum(row.score >= tenth_score - 1e-9 for row in rows)
    return hits / 10 / len(queries)


@pytest.fixture(scope="module")
def graph(spread):
    return build_graph(vectors(spread, enumerate(POINTS)), degree=12)


def test_indexed_queries_meet_recall_target_with_duplicate_vectors(spread, graph):
    queries = {n: POINTS[n] for n in range(0, len(POINTS), 20)}
    result_df = search_graph(graph, vectors(spread, queries.items()), k=10, beam=40)
    assert recall(result_df, queries, own_rows=True) >= 0.9
    assert result_df.filter("query_id = vec_id").isEmpty()


def test_unseen_queries_meet_recall_target(spread, graph):
    queries = dict(enumerate(np.random.default_rng(2).normal(size=(50, 16))))
    result_df = search_graph(
        graph, vectors(spread, queries.items()), k=10, beam=40, same_ids=False
    )
    assert recall(result_df, queries, own_rows=False) >= 0.9


def test_beam_width_increases_until_recall_target_is_met(spread, graph, monkeypatch):
    queries = dict(enumerate(np.random.default_rng(2).normal(size=(200, 16))))
    query_vectors = vectors(spread, queries.items())
    beam_widths = []

    def spy_search_graph(graph, queries, k, beam, same_ids):
        beam_widths.append(beam)
        return search_graph(graph, queries, k, beam, same_ids)

    monkeypatch.setattr(neighbours, "search_graph", spy_search_graph)
    result_df = find_neighbours(
        graph, query_vectors, k=10, beam=10, same_ids=False, max_probes=180
    )
    assert recall(result_df, queries, own_rows=False) >= 0.9
    assert beam_widths[:2] == [10, 20] and beam_widths[-1] == beam_widths[-2]
    assert {row.method for row in result_df.collect()} == {"graph"}


def test_disconnected_graph_falls_back_to_brute_force_search(spread, caplog):
    indexed = vectors(spread, enumerate(POINTS))
    queries = {n: POINTS[n] for n in (0, 7, 2500)}
    disconnected_graph = NeighbourGraph(
        indexed, 12, indexed.rows.selectExpr("*", "array(vec_id) AS members")
    )
    with caplog.at_level("INFO", neighbours.__name__):
        result_df = find_neighbours(
            disconnected_graph, vectors(spread, queries.items()), k=10, max_beam=512
        )
    assert recall(result_df, queries, own_rows=True) == 1
    assert "a beam of 512" in caplog.text and result_df.first().method == "exact"


def test_search_traverses_nodes_outside_top_k(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "_ENTRY_POINTS", 0)
    indexed = vectors(spark, enumerate([[1.0], [5.0], [2.0], [9.0]]))
    chain_df = indexed.rows.selectExpr(
        "vec_id", "array(least(vec_id + 1, 3)) AS members"
    )
    result_df = search_graph(
        NeighbourGraph(indexed, 1, chain_df), vectors(spark, [(0, [1.0])]), k=1
    )
    assert_same_rows(result_df, [(0, 1, 3, 9.0)])


@pytest.mark.parametrize(("count", "per_tile"), [(60, 20), (3, 1)])
def test_brute_force_search_merges_tiles_and_breaks_ties_by_id(
    spark, monkeypatch, count, per_tile
):
    monkeypatch.setattr(neighbours, "_NUMBERS_PER_TILE", 16 * per_tile)
    points, expected = POINTS[1970:][:count], []
    for query_id, query in enumerate(points):
        ranked = sorted(
            (-(candidate * query).sum(), n)
            for n, candidate in enumerate(points)
            if n != query_id
        )
        expected += [
            (query_id, rank, n) for rank, (_, n) in enumerate(ranked[:5], start=1)
        ]
    indexed = vectors(spark, enumerate(points))
    assert_same_rows(search_brute_force(indexed, indexed, k=5).drop("score"), expected)


@pytest.mark.parametrize("same_ids", [True, False])
def test_recall_is_fraction_of_true_neighbours_retrieved(spread, same_ids):
    points = POINTS[:300]
    queries = {n: points[n] for n in range(0, len(points), 30)}
    rows = []
    for query_id, query in queries.items():
        scores = points @ query
        nearest_ids = [
            n for n in np.argsort(-scores) if not (same_ids and n == query_id)
        ]
        rows += [
            (query_id, rank, scores[n])
            for rank, n in enumerate(nearest_ids[3:13], start=1)
        ]
    result_df = table(spread, rows, query_id="int64", rank="int32", score="float64")
    indexed = vectors(spread, enumerate(points))
    query_vectors = vectors(spread, queries.items())
    assert (
        measure_recall(result_df, indexed, query_vectors, 10, same_ids, max_queries=6)
        == 0.7
    )


def test_recall_is_one_when_no_neighbours_exist(spark):
    result_df = table(spark, [], query_id="int64", rank="int32", score="float64")
    empty = vectors(spark, [])
    singleton = vectors(spark, [(1, [1.0])])
    assert [
        measure_recall(result_df, *pair, k=5)
        for pair in product((empty, singleton), repeat=2)
    ] == [1] * 4


def test_excludes_invalid_vectors_and_breaks_ties_by_smaller_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    rows = [
        (1, [1.0, 2.0]),
        (3, [3.0]),
        (2, [1.0, 1.0]),
        (2, [1.0, 1.0]),
        (2, [5.0, 5.0]),
    ]
    rows += [
        (4, [-1.0, 0.0]),
        (None, [9.0, 9.0]),
        *enumerate(invalid_vectors, start=10),
    ]
    result_df = search_graph(
        build_graph(vectors(spark, rows)), vectors(spark, rows[::8]), k=20
    )
    assert_same_rows(result_df, [(1, 1, 2, 3.0), (1, 2, 3, 3.0), (1, 3, 4, -1.0)])


@pytest.mark.parametrize("rows", [[], [(1, [1.0])]])
def test_returns_no_rows_when_index_has_no_other_vectors(spark, rows):
    graph = build_graph(vectors(spark, rows))
    assert search_graph(graph, vectors(spark, [(1, [1.0])]), k=5).isEmpty()
    assert find_neighbours(graph, graph.vectors, k=5).isEmpty()


def test_splitting_hot_shards_preserves_results(spread, graph, monkeypatch):
    query_vectors = vectors(spread, [(n, POINTS[n]) for n in range(0, len(POINTS), 20)])
    expected = [
        tuple(row)
        for row in search_graph(graph, query_vectors, k=10, beam=40).collect()
    ]
    block_counts = []
    original_offers = neighbours._offers

    def spy_offers(lists, nodes, count, compute):
        block_counts.append(count)
        return original_offers(lists, nodes, count, compute)

    monkeypatch.setattr(neighbours, "_offers", spy_offers)
    monkeypatch.setattr(neighbours, "_blocks_for", lambda numbers, vectors: 2)
    monkeypatch.setattr(neighbours, "_NUMBERS_PER_BLOCK", 4000)
    assert_same_rows(search_graph(graph, query_vectors, k=10, beam=40), expected)
    assert max(block_counts) > 2


def test_shard_ids_match_in_spark_and_numpy_and_balance_strided_ids(spark):
    ids = np.array(
        [-(2**63), -(2**31), -1, 2**31 - 1, 2**63 - 1, *range(0, 120_000, 20)]
    )
    ids_df = table(spark, [(n,) for n in ids.tolist()], vec_id="int64")
    expected = list(zip(ids.tolist(), get_shard_id(ids, 10).tolist()))
    assert_same_rows(
        ids_df.withColumn("shard", get_shard_id(col("vec_id"), 10)), expected
    )
    assert np.bincount(get_shard_id(ids, 10)).max() < 1.2 * len(ids) / 10


def test_split_by_shard_emits_one_request_per_query_and_shard():
    members = [list(range(100)), [], [-5, 7]]
    query_columns = {
        "query_id": [0, 1, 2],
        "query": [[1.0, 2.0]] * 3,
        "floor": [0.0] * 3,
    }
    batches = split_by_shard(4, [pa.record_batch(query_columns | {"members": members})])
    requests = pa.Table.from_batches(batches).to_pylist()
    lookups = sorted(
        (row["query_id"], n, row["shard"]) for row in requests for n in row["members"]
    )
    assert lookups == [
        (query_id, n, get_shard_id(n, 4))
        for query_id, member_ids in enumerate(members)
        for n in member_ids
    ]
    assert len(requests) == len({(query_id, shard) for query_id, _, shard in lookups})
    assert all(row["load"] == len(row["members"]) + 2 for row in requests)


def test_local_join_skips_previously_compared_pairs():
    neighbourhoods = pa.table({"members": [[3, 1, 2]], "n_new": [1]})
    nodes = pa.table(
        {"vec_id": [1, 2, 3], "vector": [[1.0], [2.0], [3.0]], "floor": [0.0] * 3}
    )
    assert introduce(neighbourhoods, nodes, 1, 2)["neighbours"].to_pylist() == [
        [3],
        [3],
        [2, 1],
    ]


def test_merges_candidate_edges_for_hub_node_across_batches():
    candidate_edges = [
        ([1], [9], [0.5]),
        ([1, 1], [8, 9], [0.7, 0.5]),
        ([1, 2], [7, 1], [0.5, 0.1]),
    ]
    batches = (Edges(*map(np.array, edges)).as_rows() for edges in candidate_edges)
    merged = pa.Table.from_batches(merge_offers(2, batches))
    assert merged["neighbours"].to_pylist() == [[8, 7], [1]]
