"""NumPy kernels for k-NN graphs, run on one block of neighbour lists and their vectors."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from lotcheck.llm.arrays import (
    to_list_array,
    flatten_lists,
    parent_indices,
    concat_ranges,
    runs,
)

_DOT_PRODUCT_BATCH_SIZE = 1 << 19
_EDGE_BATCH_SIZE = 1 << 20
# Modulus and multiplier of a Lehmer generator, chosen so that products fit in 64 bits.
_PRIME, _MULTIPLIER = (1 << 31) - 1, 950_706_376

Ids = TypeVar("Ids", np.ndarray, Column)


class Edges(NamedTuple):
    source: np.ndarray
    target: np.ndarray
    score: np.ndarray

    @classmethod
    def listed(cls, sources: np.ndarray, lists: pa.Table | pa.RecordBatch) -> Edges:
        """Flatten the ``neighbours`` and ``scores`` list columns into edges."""
        targets, offsets = flatten_lists(lists["neighbours"])
        return cls(
            sources[parent_indices(offsets)], targets, flatten_lists(lists["scores"])[0]
        )

    @classmethod
    def best(cls, parts: list[Edges], k: int) -> Edges:
        """Return each source's top ``k`` distinct targets in order, breaking ties by smaller id."""
        edges = cls(*map(np.concatenate, zip(*parts)))
        edges = edges.take(np.lexsort((edges.target, edges.source)))
        edges = edges.take(runs(edges.source, edges.target)[0])
        order = np.lexsort((-edges.score, edges.source))
        return edges.take(order[concat_ranges(0, runs(edges.source)[1]) < k])

    def take(self, indexer: np.ndarray) -> Edges:
        return Edges(*(field[indexer] for field in self))

    def as_rows(self) -> pa.RecordBatch:
        starts, _ = runs(self.source)
        offsets = np.append(starts, len(self.source))
        lists = [
            to_list_array(self.target, offsets),
            to_list_array(self.score, offsets),
        ]
        return pa.record_batch(
            [self.source[starts], *lists], ["vec_id", "neighbours", "scores"]
        )


def to_matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert vectors to a float64 matrix, truncating or zero-padding each row to ``width``."""
    values, offsets = flatten_lists(vectors)
    lengths = np.diff(offsets)
    mask = np.arange(lengths.max(initial=width)) < lengths[:, None]
    matrix = np.zeros(mask.shape)
    matrix[mask] = values
    return matrix[:, :width]


def introduce(
    neighbourhoods: pa.Table, nodes: pa.Table, width: int, degree: int
) -> pa.Table:
    """Score all pairs within each neighbourhood and return each node's top ``degree`` candidates.

    A candidate must score at least the node's ``floor``. Members after the first ``n_new`` were
    compared in an earlier iteration, so pairs among them are excluded.
    """
    nodes = nodes.sort_by("vec_id")
    ids = nodes["vec_id"].to_numpy()
    min_scores = nodes["floor"].to_numpy()
    vectors = to_matrix(nodes["vector"], width)
    members, offsets = flatten_lists(neighbourhoods["members"])
    members = np.searchsorted(ids, members)
    sizes = np.diff(offsets)
    n_new = neighbourhoods["n_new"].to_numpy()
    candidates = [Edges(ids[:0], ids[:0], min_scores[:0])]
    num_buffered = 0
    for size in np.unique(sizes[sizes > 1]):
        same_size_rows = np.flatnonzero(sizes == size)
        positions = np.arange(size)
        batch_size = 1 + _DOT_PRODUCT_BATCH_SIZE // (size * max(size, width))
        for rows in np.split(
            same_size_rows, range(batch_size, len(same_size_rows), batch_size)
        ):
            node_idx = members[offsets[rows, None] + positions]
            is_old = positions >= n_new[rows, None]
            stacked = vectors[node_idx]
            scores = stacked @ stacked.transpose(0, 2, 1).copy()
            scores[:, positions, positions] = -np.inf
            scores[is_old[:, :, None] & is_old[:, None, :]] = -np.inf
            thresholds = np.maximum(min_scores[node_idx], np.finfo(float).min)[
                :, :, None
            ]
            if size > 2 * degree + 1:
                thresholds = np.maximum(
                    thresholds, np.partition(scores, -degree)[:, :, [-degree]]
                )
            group, source_pos, target_pos = np.nonzero(scores >= thresholds)
            source = ids[node_idx[group, source_pos]]
            target = ids[node_idx[group, target_pos]]
            candidates.append(
                Edges(source, target, scores[group, source_pos, target_pos])
            )
            if (num_buffered := num_buffered + len(group)) > max(
                _EDGE_BATCH_SIZE, len(candidates[0].source)
            ):
                candidates = [Edges.best(candidates, degree)]
                num_buffered = 0
    return pa.table(Edges.best(candidates, degree).as_rows())


def merge_offers(
    degree: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Merge candidate lists sorted by ``vec_id`` into one top-``degree`` list per node.

    Batches are streamed, so memory stays bounded even for a hub node with many candidates.
    """
    carryover = []
    for batch in batches:
        top_edges = Edges.best(
            [*carryover, Edges.listed(batch["vec_id"].to_numpy(), batch)], degree
        )
        is_last = top_edges.source == batch["vec_id"][-1].as_py()
        carryover = [top_edges.take(is_last)]
        yield top_edges.take(~is_last).as_rows()
    yield from (edges.as_rows() for edges in carryover)


def compare_with_all(
    queries: pa.Table,
    width: int,
    k: int,
    same_ids: bool,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Find each query's top ``k`` in one partition by brute force, breaking ties by smaller id."""
    query_ids = queries["vec_id"].to_numpy()
    query_vectors = to_matrix(queries["vector"], width)
    top_edges = Edges(query_ids[:0], query_ids[:0], np.zeros(0))
    min_scores = np.full(len(queries), -np.inf)
    l1_norms = np.abs(query_vectors).sum(axis=1)
    step = max(_DOT_PRODUCT_BATCH_SIZE // max(len(queries), width), k + 1)
    for nodes in (
        batch[n : n + step] for batch in batches for n in range(0, len(batch), step)
    ):
        ids, vectors = nodes["vec_id"].to_numpy(), to_matrix(nodes["vector"], width)
        approx_scores = query_vectors @ vectors.T
        tolerance = 1e-12 * l1_norms * np.abs(vectors).max()
        if len(ids) > k:
            # Keep k + 1 candidates, since one of them may be the query itself.
            min_scores = np.maximum(
                min_scores, np.partition(approx_scores, -k - 1)[:, -k - 1] - tolerance
            )
        pairs = np.argwhere(approx_scores >= (min_scores - tolerance)[:, None])
        chunks = np.array_split(
            pairs.T, 1 + len(pairs) * width // _DOT_PRODUCT_BATCH_SIZE, axis=1
        )
        # Recompute the dot products row by row so that identical vectors get identical scores.
        scores = [
            (vectors[node] * query_vectors[query]).sum(axis=1) for query, node in chunks
        ]
        candidates = Edges(
            query_ids[pairs[:, 0]], ids[pairs[:, 1]], np.concatenate(scores)
        )
        is_self_match = same_ids & (candidates.source == candidates.target)
        top_edges = Edges.best([top_edges, candidates.take(~is_self_match)], k)
    yield top_edges.as_rows()


def get_shard_id(ids: Ids, shards: int) -> Ids:
    """Map vector ids to shards, using arithmetic that gives the same result in Spark and NumPy."""
    return (ids % _PRIME + _PRIME) * _MULTIPLIER % _PRIME % shards


def split_by_shard(
    shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split each query into one request per shard of its ``members``.

    ``load`` is the request size: the number of member ids plus the query vector's length.
    """
    for batch in batches:
        members, offsets = flatten_lists(batch["members"])
        widths = np.diff(flatten_lists(batch["query"])[1])
        max_loads = np.minimum(np.diff(offsets), shards) * widths + np.diff(offsets)
        for first_row, num_rows in zip(
            *runs(max_loads.cumsum() // _DOT_PRODUCT_BATCH_SIZE)
        ):
            bounds = offsets[first_row : first_row + num_rows + 1]
            member_ids = members[bounds[0] : bounds[-1]]
            rows = first_row + parent_indices(bounds - bounds[0])
            keys = rows.astype(np.int64) * shards + get_shard_id(member_ids, shards)
            order = np.argsort(keys)
            starts, sizes = runs(keys[order])
            row, shard = np.divmod(keys[order[starts]], shards)
            yield pa.record_batch(
                {
                    **{
                        name: batch[name].take(row)
                        for name in ("query_id", "query", "floor")
                    },
                    "shard": shard,
                    "members": to_list_array(
                        member_ids[order], np.append(starts, len(order))
                    ),
                    "load": (sizes + widths[row]).astype(np.int64),
                }
            )


def answer(requests: pa.Table, nodes: pa.Table, width: int, beam: int) -> pa.Table:
    """Return each request's top ``beam`` ``members`` that score at least its ``floor``."""
    nodes = nodes.sort_by("vec_id")
    ids = nodes["vec_id"].to_numpy()
    vectors = to_matrix(nodes["vector"], width)
    members, offsets = flatten_lists(requests["members"])
    member_idx = pc.index_in(members, nodes["vec_id"]).to_numpy()
    query_ids = requests["query_id"].to_numpy()
    min_scores = requests["floor"].to_numpy()
    candidates = [Edges(ids[:0], ids[:0], min_scores[:0])]
    for row, query in enumerate(to_matrix(requests["query"], width)):
        node_idx = member_idx[offsets[row] : offsets[row + 1]]
        # Compute the dot products row by row so that identical vectors get identical scores.
        scores = (vectors[node_idx] * query).sum(axis=1)
        eligible = np.flatnonzero(scores >= min_scores[row])
        top_idx = eligible[np.lexsort((node_idx[eligible], -scores[eligible]))[:beam]]
        candidates.append(
            Edges(
                np.full(len(top_idx), query_ids[row]),
                ids[node_idx[top_idx]],
                scores[top_idx],
            )
        )
    return pa.table(Edges(*map(np.concatenate, zip(*candidates))).as_rows())
