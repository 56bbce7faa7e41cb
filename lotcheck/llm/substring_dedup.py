"""Exact substring deduplication: remove byte ranges that also occur in an earlier document.

A suffix array of the corpus would be eight times its size. Instead, the text is partitioned so
that equal *windows* (substrings of the minimum length) are always co-located, and many small
suffix arrays are built:

1. A window's *anchor* is its minimizer: the half-length substring with the smallest hash. Equal
   windows have equal anchors, so windows whose anchor occurs in only one document are pruned.
2. Every remaining anchor has a *home*: the text block of its first occurrence. Adjacent windows
   usually share a home, so duplicate passages are shuffled there as contiguous *fragments*.
3. The fragments of a home form a *segment*. Equal windows are adjacent in its suffix array, and
   all except those with the smallest ``doc_id`` are duplicates.

To handle skew, a hot home is salted across tasks and split into segments of bounded size, each
with a copy of the home block's own fragments, the *originals*. Windows that such a segment cannot
resolve go through another pass, with the whole window as the anchor. Hashes are used only for
partitioning; matching compares bytes, so results are exact.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from math import ceil
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, expr, lit, pmod, xxhash64

from lotcheck.llm.arrays import (
    GOLDEN_RATIO,
    uint64_windows,
    slice_bytes,
    flatten_bytes,
    lookup_sorted,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    runs,
    splitmix64,
)
from lotcheck.llm.parcels import (
    MAX_FAN_OUT,
    MESSAGE_SCHEMA,
    ShardRouter,
    unpack_records,
)
from lotcheck.llm.rows import INPUT_ROW_COLUMN, unpack_input_row, pack_input_row
from lotcheck.llm.suffix_array import build_suffix_arrays
from lotcheck.operators.frames import aggregate, union_by_name
from lotcheck.scratch import materialize

_BLOCK_BYTES = 512
_SEGMENT_BYTES = 4096
_SORT_BATCH_SIZE = 1 << 20
_HASH_BATCH_SIZE = 1 << 15
_FRAGMENTS_PER_SALT = 64

_LOCATION_SCHEMA = "doc_id long, version long, start long"


def remove_duplicate_substrings(
    docs: DataFrame,
    min_bytes: int = 50,
    shard_bytes: int = 8 << 20,
    max_fan_out: int = MAX_FAN_OUT,
) -> DataFrame:
    """Remove substrings of at least ``min_bytes`` that also occur under a smaller ``doc_id``.

    Each ``text`` is compared as UTF-8 bytes, before any removal; matches never span documents. Each
    input row is returned with ``removed_spans``, the maximal removed ranges as (``start``, ``end``)
    byte offsets, and ``kept``, the remaining bytes, which may end mid-character. Existing columns
    with these names are replaced. A task holds about ``shard_bytes`` of text, or a single text,
    and writes to at most ``max_fan_out`` other tasks; neither setting affects the result.

    Null texts are treated as empty, and long texts are searched in full. Rows with the same
    ``doc_id`` are not deduplicated against each other, and rows with a null ``doc_id`` are excluded
    from matching. Empty input gives an empty result.
    """
    if min_bytes < 8:
        raise ValueError("min_bytes must be at least 8")
    packed_df = pack_input_row(
        docs, doc_id=col("doc_id").cast("long"), version=xxhash64("text")
    )
    data_expr = f"nvl(binary({INPUT_ROW_COLUMN}.text), X'') AS data"
    unresolved_df = packed_df.dropna(subset="doc_id").selectExpr(
        "doc_id", "version", "0L AS start", data_expr
    )
    duplicate_dfs = [
        unresolved_df.selectExpr("doc_id", "version", "start", "start AS end").limit(0)
    ]
    while (
        total_bytes := aggregate(unresolved_df, size="sum(length(data))").first().size
    ):
        limits = shard_bytes, max_fan_out
        search = _DuplicateSearch.plan(
            docs.sparkSession,
            min_bytes,
            total_bytes,
            *limits,
            attempt=len(duplicate_dfs),
        )
        spans_df = materialize(search.run(unresolved_df))
        duplicate_dfs.append(spans_df.filter("data IS NULL").drop("data"))
        unresolved_df = spans_df.filter("data IS NOT NULL").drop("end")
    joined_df = packed_df.join(
        _merge_overlapping_spans(union_by_name(duplicate_dfs)),
        ["doc_id", "version"],
        "left",
    )
    joined_df = joined_df.selectExpr(
        INPUT_ROW_COLUMN, data_expr, "nvl(spans, array()) AS spans"
    )
    kept_parts_expr = """zip_with(
        array_prepend(spans.end, 0L), array_append(spans.start, bigint(length(data))),
        (start, end) -> string(substring(data, int(start + 1), int(end - start))))"""
    kept_col = expr(f"binary(array_join({kept_parts_expr}, ''))")
    return unpack_input_row(joined_df, removed_spans=col("spans"), kept=kept_col)


def _merge_overlapping_spans(duplicates_df: DataFrame) -> DataFrame:
    """Merge each text's overlapping or adjacent duplicate ranges into a sorted ``spans`` array."""
    key_cols = ["doc_id", "version"]
    window_spec = Window.partitionBy(*key_cols).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    gaps_df = duplicates_df.withColumn("after_gap", col("start") > prev_max_end)
    numbered_df = gaps_df.withColumn("span", count_if("after_gap").over(window_spec))
    spans_df = aggregate(
        numbered_df, [*key_cols, "span"], start="min(start)", end="max(end)"
    )
    return aggregate(
        spans_df, key_cols, spans="sort_array(collect_list(struct(start, end)))"
    )


class _Fragment(NamedTuple):
    group: int
    salted: bool
    original: bool
    doc_id: int
    version: int
    start: int
    data: bytes


class _AnchorRuns(NamedTuple):
    """Runs of consecutive ``windows`` that share an anchor. Each begins at offset ``position`` in
    the shard's bytes, which is offset ``start`` in the document at the shard's ``row``.
    """

    anchor: np.ndarray
    position: np.ndarray
    windows: np.ndarray
    row: np.ndarray
    start: np.ndarray


@dataclass(frozen=True)
class _DuplicateSearch:
    """One search pass over rows whose ``data`` begins at offset ``start`` in their document."""

    window: int
    anchor_bytes: int
    anchor_bits: int
    seed: int
    shards: int
    post: ShardRouter
    max_salts: int

    @classmethod
    def plan(
        cls,
        spark: SparkSession,
        window: int,
        total_bytes: int,
        shard_bytes: int,
        max_fan_out: int,
        attempt: int,
    ) -> _DuplicateSearch:
        """Configure a search pass for the given input size.

        Short hashes keep the first pass small. Later passes have far more anchors per byte.
        """
        is_first_pass = attempt == 1
        num_shards = ceil(total_bytes / shard_bytes * (1 if is_first_pass else 8))
        num_shards = max(num_shards, spark.sparkContext.defaultParallelism)
        return cls(
            window=window,
            anchor_bytes=max(8, window // 2 - 1) if is_first_pass else window,
            anchor_bits=min(62, total_bytes.bit_length() + 10) if is_first_pass else 62,
            seed=attempt,
            shards=num_shards,
            post=ShardRouter.between(num_shards, max_fan_out),
            max_salts=int(spark.conf.get("spark.sql.shuffle.partitions")),
        )

    def run(self, texts_df: DataFrame) -> DataFrame:
        """Return duplicate spans (null ``data``) and unresolved spans (non-null ``data``)."""
        shard_col = pmod(xxhash64("doc_id", "version", "start"), lit(self.shards))
        shards = texts_df.withColumn("shard", shard_col).groupBy("shard")
        anchors_df = shards.applyInArrow(
            lambda texts: self._count_anchors(texts), MESSAGE_SCHEMA
        )
        homes_df = self.post.deliver(anchors_df, 6).applyInArrow(
            lambda messages: self._homes(messages), MESSAGE_SCHEMA
        )
        fragments_df = shards.cogroup(self.post.deliver(homes_df, 4)).applyInArrow(
            lambda texts, messages: self._cut_pieces(texts, messages),
            f"home long, salts long, original boolean, {_LOCATION_SCHEMA}, data binary",
        )
        salts_expr = "IF(original, sequence(0L, salts - 1), array(pmod(xxhash64(doc_id, start), salts)))"
        salted_df = fragments_df.selectExpr(
            "*", f"explode({salts_expr}) AS salt"
        ).selectExpr(
            "xxhash64(home, salt) AS group",
            "salts > 1 AS salted",
            *_Fragment._fields[2:],
        )
        sorted_df = salted_df.repartition("group").sortWithinPartitions(
            "group", desc("original"), "doc_id", "version", "start"
        )
        return sorted_df.mapInArrow(
            self._judge_lanes, f"{_LOCATION_SCHEMA}, end long, data binary"
        )

    def _least_hashes(self, data: np.ndarray) -> np.ndarray:
        """Return the anchor hash of each window in ``data``."""
        word_hashes = splitmix64(uint64_windows(data) + np.uint64(self.seed))
        count = len(data) - self.anchor_bytes + 1
        hashes = word_hashes[self.anchor_bytes - 8 :][:count]
        for shift in range(0, self.anchor_bytes - 8, 8):
            hashes = hashes * GOLDEN_RATIO + word_hashes[shift : shift + count]
        covered = 1
        num_candidates = self.window - self.anchor_bytes + 1
        while step := min(covered, num_candidates - covered):
            hashes = np.minimum(hashes[:-step], hashes[step:])
            covered = covered + step
        return hashes

    def _stretches(self, texts: pa.Table) -> _AnchorRuns:
        """Split the texts into runs at each anchor change and every ``_SEGMENT_BYTES`` windows."""
        data, offsets = flatten_bytes(texts["data"])
        window_counts = np.maximum(np.diff(offsets) - self.window + 1, 0)
        segment_counts = -(-window_counts // _SEGMENT_BYTES)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[
            offsets[:-1].repeat(segment_counts)
            + _SEGMENT_BYTES * concat_ranges(0, segment_counts)
        ] = True
        is_boundary[offsets[:-1] + window_counts] = True
        run_hashes = [np.empty(0, np.uint64)]
        prev_hash = None
        for batch_start in range(0, len(data) - self.window + 1, _HASH_BATCH_SIZE):
            min_hashes = self._least_hashes(
                data[batch_start : batch_start + _HASH_BATCH_SIZE + self.window - 1]
            )
            batch_mask = is_boundary[batch_start : batch_start + len(min_hashes)]
            batch_mask[0] |= min_hashes[0] != prev_hash
            batch_mask[1:] |= min_hashes[1:] != min_hashes[:-1]
            run_hashes.append(min_hashes[batch_mask])
            prev_hash = min_hashes[-1]
        anchor = (splitmix64(np.concatenate(run_hashes)) >> 64 - self.anchor_bits).view(
            np.int64
        )
        bounds = np.flatnonzero(is_boundary)[: len(anchor) + 1]
        position, length = bounds[:-1], np.diff(bounds)
        row = np.searchsorted(offsets, position, "right") - 1
        offset_in_row = position - offsets[row]
        start = offset_in_row + texts["start"].to_numpy()[row]
        is_valid = offset_in_row < window_counts[row]
        return _AnchorRuns(
            anchor[is_valid],
            position[is_valid],
            length[is_valid],
            row[is_valid],
            start[is_valid],
        )

    def _count_anchors(self, texts: pa.Table) -> pa.Table:
        """Pre-aggregate a shard to one record per anchor, however many documents contain it."""
        anchor_runs = self._stretches(texts)
        doc_id = texts["doc_id"].to_numpy()[anchor_runs.row]
        ones = np.ones_like(doc_id)
        occurrences = np.column_stack(
            (
                anchor_runs.anchor,
                doc_id,
                anchor_runs.start // _BLOCK_BYTES,
                ones,
                0 * ones,
            )
        )
        records, _, _ = _reduce_by_anchor(occurrences)
        shard = texts["shard"][0].as_py()
        destinations = records[:, 0] // ((1 << self.anchor_bits) // self.shards + 1)
        records_with_sender = np.column_stack((records, np.full(len(records), shard)))
        return self.post.send(records_with_sender, destinations, shard)

    def _homes(self, messages: pa.Table) -> pa.Table:
        """Send each shard the home and salt count of its anchors found in multiple documents."""
        requests = unpack_records(messages, 6)
        records, order, sender_counts = _reduce_by_anchor(requests)
        # Round down to a power of eight so that the anchors of a passage mostly share a salt count.
        exponent = (
            np.log2(np.maximum(records[:, 3] // _FRAGMENTS_PER_SALT, 1)).astype(
                np.int64
            )
            // 3
        )
        records[:, 3] = np.minimum(8**exponent, self.max_salts)
        is_shared = records[:, 4] > 0
        responses = records[is_shared, :4].repeat(sender_counts[is_shared], axis=0)
        destinations = requests[order[is_shared.repeat(sender_counts)], 5]
        return self.post.send(responses, destinations, messages["address"][0].as_py())

    def _cut_pieces(self, texts: pa.Table, messages: pa.Table) -> pa.Table:
        """Extract fragments for the shared anchors, merging adjacent windows with the same home."""
        anchor_runs = self._stretches(texts)
        responses = unpack_records(messages, 4)
        responses = responses[np.argsort(responses[:, 0])]
        shared, response_idx = lookup_sorted(
            np.ascontiguousarray(responses[:, 0]), anchor_runs.anchor
        )
        _, position, window_counts, row, start = (
            field[shared] for field in anchor_runs
        )
        _, home_doc_id, block, salts = responses[response_idx].T
        skipped_bytes = position - lengths_to_offsets(window_counts)[:-1]
        first_run, _ = runs(
            home_doc_id, block, salts, skipped_bytes, start // _SEGMENT_BYTES
        )
        home_doc_id, block, salts, row, start = (
            x[first_run] for x in (home_doc_id, block, salts, row, start)
        )
        doc_id = texts["doc_id"].to_numpy()[row]
        lengths = np.add.reduceat(window_counts, first_run) + self.window - 1
        return pa.table(
            {
                "home": splitmix64(home_doc_id.view(np.uint64)).view(np.int64)
                ^ block
                ^ salts << 32,
                "salts": salts,
                "original": (doc_id == home_doc_id) & (start // _BLOCK_BYTES == block),
                "doc_id": doc_id,
                "version": texts["version"].to_numpy()[row],
                "start": start,
                "data": slice_bytes(
                    flatten_bytes(texts["data"])[0], position[first_run], lengths
                ),
            }
        )

    def _judge_lanes(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        columns = (
            [c.to_numpy(zero_copy_only=False).tolist() for c in b.columns]
            for b in batches
        )
        segments, buffered_bytes = [], 0
        for segment, is_partial in _split_into_segments(
            _Fragment(*row) for batch in columns for row in zip(*batch)
        ):
            segments.append((segment, is_partial))
            buffered_bytes += sum(len(fragment.data) for fragment in segment)
            if buffered_bytes >= _SORT_BATCH_SIZE:
                yield from self._judge(segments)
                segments, buffered_bytes = [], 0
        if segments:
            yield from self._judge(segments)

    def _judge(
        self, segments: list[tuple[list[_Fragment], bool]]
    ) -> Iterator[pa.RecordBatch]:
        """Yield duplicate and unresolved spans from suffix array intervals of equal windows."""
        *fields, texts = zip(
            *(fragment for segment, _ in segments for fragment in segment)
        )
        _, _, is_original, doc_id, version, start = map(np.array, fields)
        fragment_counts = np.array([len(segment) for segment, _ in segments])
        is_partial = np.repeat(
            [is_partial for _, is_partial in segments], fragment_counts
        )
        data = np.frombuffer(b"".join(texts), np.uint8)
        offsets = lengths_to_offsets(list(map(len, texts)))

        suffixes = build_suffix_arrays(
            data, offsets[lengths_to_offsets(fragment_counts)]
        )
        fragment_by_byte = parent_indices(offsets)
        suffixes = suffixes[
            suffixes + self.window <= offsets[1:][fragment_by_byte[suffixes]]
        ]
        uint64_words = uint64_windows(data).copy()
        fragment_idx = fragment_by_byte[suffixes]
        shifts = [*range(0, self.window - 8, 8), self.window - 8]
        intervals, sizes = runs(*(uint64_words[shift:][suffixes] for shift in shifts))
        is_duplicate = doc_id[fragment_idx] > np.minimum.reduceat(
            doc_id[fragment_idx], intervals
        ).repeat(sizes)
        has_original = np.logical_or.reduceat(
            is_original[fragment_idx], intervals
        ).repeat(sizes)
        is_unresolved = is_partial[fragment_idx] & ~is_duplicate & ~has_original

        for mask, is_resolved in ((is_duplicate, True), (is_unresolved, False)):
            flags = np.zeros(len(data) + 1, bool)
            flags[suffixes[mask] + 1] = True
            run_starts, run_ends = (
                np.flatnonzero(flags[1:] != flags[:-1]).reshape(-1, 2).T
            )
            lengths = run_ends - run_starts + self.window - 1
            source_idx = fragment_by_byte[run_starts]
            starts = start[source_idx] + run_starts - offsets[source_idx]
            text = (
                pa.nulls(len(run_starts), pa.binary())
                if is_resolved
                else slice_bytes(data, run_starts, lengths)
            )
            yield pa.record_batch(
                [
                    doc_id[source_idx],
                    version[source_idx],
                    starts,
                    starts + lengths,
                    text,
                ],
                ["doc_id", "version", "start", "end", "data"],
            )


def _reduce_by_anchor(records: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Reduce (anchor, first document, its first block, count, shared) records to one per anchor.

    Also returns the indices that sort the input by anchor, and the size of each group.
    """
    order = np.argsort(records[:, 0])
    anchor, doc_id, block, count, is_shared = (
        records[order, field] for field in range(5)
    )
    starts, sizes = runs(anchor)
    min_doc_id = np.minimum.reduceat(doc_id, starts)
    is_later_doc = doc_id > min_doc_id.repeat(sizes)
    block[is_later_doc] = np.iinfo(np.int64).max
    fields = (
        anchor[starts],
        min_doc_id,
        np.minimum.reduceat(block, starts),
        np.add.reduceat(count, starts),
        np.maximum.reduceat(is_shared | is_later_doc, starts),
    )
    return np.column_stack(fields), order, sizes


def _split_into_segments(
    fragments: Iterable[_Fragment],
) -> Iterator[tuple[list[_Fragment], bool]]:
    """Yield size-bounded segments, each flagged if it has only some of its home's fragments."""
    for _, group in groupby(fragments, attrgetter("group")):
        originals = []
        candidates = []
        size = 0
        is_partial = False
        for fragment, _ in groupby(group):
            is_partial |= fragment.salted
            if (
                fragment.original
                and fragment.version == (originals or [fragment])[0].version
            ):
                originals.append(fragment)
                continue
            if size >= _SEGMENT_BYTES:
                yield originals + candidates, True
                candidates, size, is_partial = [], 0, True
            candidates.append(
                fragment._replace(original=False) if fragment.original else fragment
            )
            size += len(fragment.data)
        yield originals + candidates, is_partial
