"""Partition-local edge contraction, applied before the next shuffle.

This module is pickled by value and sent to executors, so it imports nothing else from this package.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# With the default Arrow batch size, a task holds at most a million edges in memory at a time.
_BATCHES_PER_CHUNK = 100


def contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace each local component with a star centred on its minimum node, for ``mapInArrow``."""
    while chunk := list(islice(batches, _BATCHES_PER_CHUNK)):
        edges = pa.Table.from_batches(chunk)
        nodes = (
            pa.chunked_array(edges["node"].chunks + edges["parent"].chunks)
            .unique()
            .sort()
        )
        endpoints = np.array(
            [pc.index_in(edges[col], nodes).to_numpy() for col in ("node", "parent")]
        )
        root = np.arange(len(nodes))
        while (
            endpoints := root[endpoints[:, root[endpoints[0]] != root[endpoints[1]]]]
        ).size:
            np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
            while not np.array_equal(root, root[root]):
                root = root[root]
        non_roots = np.flatnonzero(root != np.arange(len(nodes)))
        yield pa.record_batch(
            {"node": nodes.take(non_roots), "parent": nodes.take(root[non_roots])}
        )
