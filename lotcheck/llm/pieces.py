"""Split texts into segments: the runs of words that can contain a frequent phrase.

Texts are split at punctuation and line breaks, and at any n-gram too rare to be part of a frequent
phrase: first bigrams, then trigrams in the remaining segments, and so on. As with solid k-mer
filtering in genome assembly, only frequent nodes reach the graph, so its size scales with the
frequent phrases rather than the corpus. Tasks look up frequent n-grams in a broadcast bitmap of
bounded size. False positives in the bitmap only leave segments longer and never change a count.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, make_valid_utf8

from lotcheck.llm.arrays import (
    GOLDEN_RATIO,
    chunks,
    flatten_bytes,
    limit_arrow_batch_size,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    sanitize_utf8,
    splitmix64,
)
from lotcheck.llm.words import WordSpans, lower_ascii, tokenize_by_mask
from lotcheck.operators.frames import aggregate, observe_metrics, union_by_name
from lotcheck.scratch import materialize

UNKNOWN_LANGUAGE = "und"
MAX_BITMAP_BITS = 1 << 27

_BITS_PER_NGRAM = 32
_IS_SEGMENT_DELIMITER = np.isin(np.arange(256), list(b".,;:!?\n\v\f\r"))
_IS_WORD_BYTE = ~_IS_SEGMENT_DELIMITER & ~np.isin(np.arange(256), list(b" \t"))


class _TokenizedChunk(NamedTuple):
    """The words of a chunk of rows, with their segment boundaries in ``bounds``.

    For each n-gram within a segment, ``lasts`` holds its last word's index and ``grams`` its hash.
    """

    rows: pa.RecordBatch
    words: WordSpans
    bounds: np.ndarray
    lasts: np.ndarray
    grams: np.ndarray

    def column(self, name: str, word_indices: np.ndarray) -> pa.Array:
        """Return the value of column ``name`` in the row that contains each given word."""
        return self.rows[name].take(parent_indices(self.words.offsets)[word_indices])


def build_weighted_segments(
    docs: DataFrame,
    node_words: int,
    min_count: int,
    max_bitmap_bits: int = MAX_BITMAP_BITS,
) -> DataFrame:
    """Return materialized segments: ``lang``, single-spaced ``text``, ``size`` in words, ``weight``.

    Weighted counts over the segments equal the per-language counts of every word, and of every
    phrase that occurs at least ``min_count`` times. Where two segments overlap, by fewer than
    ``node_words`` words, a segment with negative weight cancels the double counting.
    """
    limit_arrow_batch_size(docs.sparkSession)
    lang = coalesce(make_valid_utf8(col("lang").cast("string")), lit(UNKNOWN_LANGUAGE))
    segments = docs.select(lang, sanitize_utf8(col("text")), expr("1L")).toDF(
        "lang", "text", "weight"
    )
    finished_segments = []
    for size in range(2, max(node_words, 2) + 1):
        seeded = segments.selectExpr("lang", "text", "weight", "xxhash64(lang) AS seed")
        broadcast_bitmap = _build_frequent_ngram_bitmap(
            seeded, size, min_count, max_bitmap_bits
        )
        split_segments = seeded.mapInArrow(
            partial(_split_at_rare_ngrams, size, broadcast_bitmap),
            "lang string, text string, size long, weight long",
        )
        split_segments = materialize(
            aggregate(
                split_segments, ["lang", "text"], size="max(size)", weight="sum(weight)"
            )
        )
        finished_segments.append(split_segments.filter(f"size <= {size}"))
        segments = split_segments.filter(f"size > {size}")
    return union_by_name([*finished_segments, segments])


def _build_frequent_ngram_bitmap(
    segments: DataFrame, size: int, min_count: int, max_bits: int
) -> Broadcast:
    """Broadcast an int64 bitmap with a bit set for every frequent n-gram of ``size`` words."""
    ngram_counts = segments.mapInArrow(
        partial(_count_ngrams, size), "gram long, weight long"
    )
    frequent = aggregate(ngram_counts, ["gram"], n="sum(weight)").filter(
        f"n >= {min_count:d}"
    )
    frequent, observation = observe_metrics(frequent.select("gram"), n="count(*)")
    frequent = materialize(frequent)
    num_slots = max(min(observation.get["n"] * _BITS_PER_NGRAM, max_bits) // 64, 1)
    ngram_slots = frequent.selectExpr(
        "gram", f"pmod(shiftright(gram, 6), {num_slots}) AS slot"
    )
    slot_bits = aggregate(
        ngram_slots, ["slot"], bits="bit_or(shiftleft(1L, int(gram & 63)))"
    ).toArrow()
    bitmap = np.zeros(num_slots, np.int64)
    bitmap[slot_bits["slot"].to_numpy()] = slot_bits["bits"].to_numpy()
    return segments.sparkSession.sparkContext.broadcast(bitmap)


def _tokenize_chunks(
    size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[_TokenizedChunk]:
    for rows in (
        batch[row_slice] for batch in batches for row_slice in chunks(batch["text"])
    ):
        data, offsets = flatten_bytes(rows["text"])
        words = tokenize_by_mask(lower_ascii(data), offsets, _IS_WORD_BYTE[data])
        is_boundary = np.zeros(len(words.starts) + 1, bool)
        is_boundary[words.offsets] = True
        is_boundary[
            np.searchsorted(words.starts, np.flatnonzero(_IS_SEGMENT_DELIMITER[data]))
        ] = True
        boundaries = np.flatnonzero(is_boundary)
        word_hashes = words.hashes()
        last_indices = concat_ranges(
            boundaries[:-1] + size - 1, np.maximum(np.diff(boundaries) - size + 1, 0)
        )
        ngram_hashes = (
            rows["seed"]
            .to_numpy()
            .view(np.uint64)[parent_indices(words.offsets)[last_indices]]
        )
        for lag in range(size):
            ngram_hashes = ngram_hashes * GOLDEN_RATIO + word_hashes[last_indices - lag]
        yield _TokenizedChunk(
            rows,
            words,
            boundaries,
            last_indices,
            splitmix64(ngram_hashes).view(np.int64),
        )


def _count_ngrams(
    size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in _tokenize_chunks(size, batches):
        yield from _sum_weights_by_key(
            chunk.column("weight", chunk.lasts), gram=chunk.grams
        )


def _split_at_rare_ngrams(
    size: int, broadcast_bitmap: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split segments at each rare n-gram.

    The left part ends before the n-gram's last word, and the right part starts after its first.
    """
    bitmap = broadcast_bitmap.value
    for chunk in _tokenize_chunks(size, batches):
        bits = bitmap[(chunk.grams >> 6) % len(bitmap)] >> (chunk.grams & 63)
        split_points = chunk.lasts[bits & 1 == 0]
        overlap_ends = split_points if size > 2 else split_points[:0]
        starts = np.r_[
            np.sort(np.r_[chunk.bounds[:-1], split_points - size + 2]),
            overlap_ends - size + 2,
        ]
        ends = np.r_[np.sort(np.r_[chunk.bounds[1:], split_points]), overlap_ends]
        signs = np.repeat([1, -1], [len(ends) - len(overlap_ends), len(overlap_ends)])
        yield from _sum_weights_by_key(
            signs * chunk.column("weight", starts).to_numpy(),
            lang=chunk.column("lang", starts),
            text=_join_word_spans(chunk.words, starts, ends),
            size=ends - starts,
        )


def _join_word_spans(
    words: WordSpans, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Join the words in each ``[start, end)`` range into a space-separated string."""
    byte_offsets = lengths_to_offsets(words.lengths + 1)
    joined_bytes = words.data.take(
        concat_ranges(words.starts, words.lengths + 1), mode="clip"
    )
    joined_bytes[byte_offsets[1:] - 1] = ord(" ")
    lengths = byte_offsets[ends] - byte_offsets[starts] - 1
    buffers = (
        lengths_to_offsets(lengths).astype(np.int32),
        joined_bytes[concat_ranges(byte_offsets[starts], lengths)],
    )
    return pa.StringArray.from_buffers(len(starts), *map(pa.py_buffer, buffers))


def _sum_weights_by_key(
    weight: pa.Array | np.ndarray, **keys: pa.Array | np.ndarray
) -> list[pa.RecordBatch]:
    groups = pa.table({**keys, "weight": weight}).group_by(
        list(keys), use_threads=False
    )
    return (
        groups.aggregate([("weight", "sum")])
        .rename_columns([*keys, "weight"])
        .to_batches()
    )
