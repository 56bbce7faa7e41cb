"""Word count and link density features for each text block and its neighbours.

The features follow Kohlschütter, Fankhauser and Nejdl, "Boilerplate Detection using Shallow Text
Features" (2010), but use wider neighbourhoods, because the two adjacent blocks alone cannot
distinguish a short paragraph from an advert:

* A block's *group* is all blocks in the smallest element that contains it and another block.
* Its *run* is the contiguous sequence of blocks around it that have the same group.
* The *outer group* is the next enclosing group.

HTML classes and ids are ignored. The only markup features are whether a block is a heading and
which of a few elements contains it; their significance is learned from the labels.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import groupby, product

from lotcheck.llm.html_blocks import REGIONS, TextBlock

# ``share`` is the fraction of the page's unlinked words. ``rank`` is a run's unlinked word count
# relative to the page's longest multi-block run; a group takes the rank of its own longest such run.
# ``depth`` is relative to the shallowest block of the run.
NUMERIC_FEATURES = (
    *map("".join, product(("", "previous_", "next_"), ("words", "link_density"))),
    *map(
        "".join,
        product(("run_", "group_", "outer_"), ("link_density", "share", "rank")),
    ),
    *("run_blocks", "depth"),
)
FEATURES = (*NUMERIC_FEATURES, "is_heading", *(f"in_{region}" for region in REGIONS))


@dataclass(eq=False)
class _BlockStats:
    """Word counts for a block, run or group. A group also records its depth and outer group."""

    words: int = 0
    linked: float = 0
    depth: int = -1
    outer: _BlockStats | None = None
    longest_run: float = 0

    def add(self, other: _BlockStats) -> _BlockStats:
        self.words, self.linked = self.words + other.words, self.linked + other.linked
        return self

    @property
    def unlinked(self) -> float:
        return self.words - self.linked

    @property
    def figures(self) -> tuple[int, float]:
        return self.words, self.linked / max(self.words, 1)


def compute_block_features(blocks: list[TextBlock]) -> list[tuple[float, ...]]:
    """Return one row of ``FEATURES`` per block, padding both ends of the page with empty blocks."""
    word_counts = [block.text.count(" ") + 1 for block in blocks]
    block_stats = [
        *(
            _BlockStats(n, n * block.link_density)
            for n, block in zip(word_counts, blocks)
        ),
        _BlockStats(),
    ]
    runs = []
    for group, indices in groupby(
        range(len(blocks)), _compute_group_stats(blocks, block_stats).__getitem__
    ):
        run, indices = _BlockStats(), list(indices)
        for index in indices:
            run.add(block_stats[index])
        run.longest_run = run.unlinked
        group.longest_run = max(group.longest_run, run.unlinked * (len(indices) > 1))
        runs.append((indices, run, group))
    max_run_words = max([1, *(group.longest_run for *_, group in runs)])
    total_unlinked = max(sum(stats.unlinked for stats in block_stats), 1)

    def normalize(stats: _BlockStats) -> tuple[float, ...]:
        return (
            stats.figures[1],
            stats.unlinked / total_unlinked,
            stats.longest_run / max_run_words,
        )

    rows = []
    for indices, run, group in runs:
        context_features = (
            normalize(run) + normalize(group) + normalize(group.outer or _BlockStats())
        )
        min_depth = min(blocks[i].place.depth for i in indices)
        for i in indices:
            location = blocks[i].place
            local_features = (
                block_stats[i].figures
                + block_stats[i - 1].figures
                + block_stats[i + 1].figures
            )
            markup_features = location.is_heading, *map(location.region.__eq__, REGIONS)
            rows.append(
                (
                    *local_features,
                    *context_features,
                    len(indices),
                    location.depth - min_depth,
                    *markup_features,
                )
            )
    return rows


def _compute_group_stats(
    blocks: list[TextBlock], block_stats: list[_BlockStats]
) -> list[_BlockStats]:
    """Return each block's group. Groups open and close as adjacent blocks' shared depth changes."""
    groups, stack = [], [_BlockStats()]
    for stats, next_shared_depth in zip(
        block_stats, [*(block.shared_depth for block in blocks[1:]), -1]
    ):
        if next_shared_depth > stack[-1].depth:
            stack.append(_BlockStats(depth=next_shared_depth))
        groups.append(stack[-1].add(stats))
        while stack[-1].depth > next_shared_depth:
            closed_group = stack.pop()
            if next_shared_depth > stack[-1].depth:
                stack.append(_BlockStats(depth=next_shared_depth))
            closed_group.outer = stack[-1].add(closed_group)
    return groups
