"""Data mixture planning: compute per-source token quotas and allocate document tokens to them.

Documents are grouped by their *source set*, the sources they belong to. Tokens flow from each
source set to the quotas of its sources. The cost of drawing from a source set rises with each step
of an epoch, so the min-cost flow repeats text as little and as evenly as the quotas allow.
"""

from __future__ import annotations

from collections import Counter, defaultdict, deque
from collections.abc import Mapping
from fractions import Fraction
from itertools import pairwise

Source = str | None
SourceSet = tuple[Source, ...]


def source_order(source: Source) -> tuple[bool, str]:
    """Return a sort key that orders sources by code point, nulls last."""
    return source is None, source or ""


def allocate_capped_targets(
    sizes: Mapping[Source, int],
    weights: Mapping[Source, float],
    budget: int,
    max_epochs: int,
) -> dict[Source, Fraction]:
    """Split the budget by weight, capping sources at ``max_epochs`` and reallocating the excess."""
    active_weights = {
        source: Fraction(weights[source])
        for source in sizes
        if weights.get(source, 0) > 0
    }
    targets = dict.fromkeys(sizes, Fraction(0))
    remaining_budget = Fraction(budget)
    remaining_weight = sum(active_weights.values())
    for source in sorted(
        active_weights, key=lambda source: sizes[source] / active_weights[source]
    ):
        targets[source] = min(
            remaining_budget * active_weights[source] / remaining_weight,
            max_epochs * sizes[source],
        )
        remaining_budget = remaining_budget - targets[source]
        remaining_weight = remaining_weight - active_weights[source]
    return targets


def min_cost_max_flow(
    sizes: Mapping[SourceSet, int],
    quotas: Mapping[Source, int],
    max_epochs: int,
    steps: int = 8,
) -> dict[SourceSet, Counter[Source]]:
    """Return the tokens allocated from each source set to each source in a min-cost max flow.

    Each source set is split into ``steps`` slices per epoch, and a token in the k-th slice costs k.
    Reassigning tokens within a source set is free, so successive shortest paths consume the slices
    in cost order.
    """
    network = _ResidualNetwork(sizes, quotas)
    for step in range(max_epochs * steps):
        for source_set, size in sizes.items():
            network.push(source_set, size * (step + 1) // steps - size * step // steps)
    return {
        source_set: +Counter(allocation)
        for source_set, allocation in network.flow.items()
    }


class _ResidualNetwork:
    """Residual network whose only nodes are sources.

    There is an edge from source A to source B while some source set has flow to A and also contains
    B. Edges are maintained incrementally, so path searches never have to scan the source sets.
    """

    def __init__(
        self, sizes: Mapping[SourceSet, int], quotas: Mapping[Source, int]
    ) -> None:
        self.flow = {source_set: dict.fromkeys(source_set, 0) for source_set in sizes}
        self._missing = defaultdict(int, quotas)
        self._movers: dict[Source, dict[Source, dict[SourceSet, None]]] = defaultdict(
            dict
        )
        # Sources with no path to an unfilled quota. Adding flow can never create such a path.
        self._cut_off: set[Source] = set()

    def push(self, source_set: SourceSet, tokens: int) -> None:
        """Push up to ``tokens`` from the source set, rerouting existing flow as needed."""
        while tokens and (path := self._path_to_open_quota(source_set)):
            edges = ((self._movers[src][dst], src, dst) for src, dst in pairwise(path))
            hops = [
                (next(reversed(candidates)), src, dst) for candidates, src, dst in edges
            ]
            capacities = (self.flow[rerouted_set][src] for rerouted_set, src, _ in hops)
            amount = min(tokens, self._missing[path[-1]], *capacities)
            self._give(source_set, path[0], amount)
            for rerouted_set, src, dst in hops:
                self._give(rerouted_set, dst, amount)
                self._give(rerouted_set, src, -amount)
            self._missing[path[-1]] -= amount
            tokens -= amount

    def _give(self, source_set: SourceSet, source: Source, amount: int) -> None:
        allocation = self.flow[source_set]
        edges = self._movers[source]
        if not allocation[source]:
            for neighbor in source_set:
                edges.setdefault(neighbor, {})[source_set] = None
        allocation[source] += amount
        if not allocation[source]:
            for neighbor in source_set:
                del edges[neighbor][source_set]
                if not edges[neighbor]:
                    del edges[neighbor]

    def _path_to_open_quota(self, start_sources: SourceSet) -> list[Source] | None:
        """Find a shortest augmenting path from any of ``start_sources`` by breadth-first search."""
        visited = set()
        queue = deque([([], start_sources)])
        while queue:
            path, neighbors = queue.popleft()
            for source in neighbors:
                if self._missing[source]:
                    return [*path, source]
                if source not in visited and source not in self._cut_off:
                    visited.add(source)
                    queue.append(([*path, source], self._movers[source]))
        self._cut_off |= visited
        return None
