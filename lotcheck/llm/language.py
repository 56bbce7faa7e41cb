"""Language identification by cross-parsing.

Based on Ziv and Merhav, "A Measure of Relative Entropy Between Individual Sequences with
Application to Universal Classification" (1993). A text is greedily parsed into the longest phrases
that occur in a language sample, using the sample's suffix automaton. The phrase count times the log
of the sample length, per byte, estimates the cross-entropy. The language with the lowest estimate
is predicted.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial
from itertools import repeat
from math import log2
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    lit,
    regexp_extract_all,
    row_number,
    xxhash64,
)

from lotcheck.llm.arrays import (
    CHUNK_BYTES,
    flatten_bytes,
    map_text_chunks,
    concat_ranges,
    sanitize_utf8,
)
from lotcheck.llm.rows import unpack_input_row, pack_input_row
from lotcheck.operators.frames import aggregate
from lotcheck.scratch import materialize

UNDETERMINED = "und"

_PASSAGE_CHARS = 128
_SEGMENT_BYTES = 512
_WARMUP_BYTES = 64


class SuffixAutomaton(NamedTuple):
    """A sample's suffix automaton, stored as (state, byte, next state) rows. State 0 is initial."""

    language: str
    sample_bytes: int
    edges: np.ndarray

    def phrase_ends(self, segments: _TextSegments) -> np.ndarray:
        """Count the phrases that end in each segment under a greedy parse of the full text.

        Two parses converge at their first shared phrase boundary, so a short warm-up almost always
        recovers a segment's start state and all segments can be scanned in one vectorized pass. If
        the previous segment ends in a different state, the segment is rescanned from that state.
        """
        table, byte_to_column = self._transitions()

        def scan(
            states: np.ndarray, columns: np.ndarray, active_counts: Iterable[int]
        ) -> np.ndarray:
            phrase_counts = np.zeros(len(states), np.int32)
            for row, num_active in zip(columns, active_counts):
                states[:num_active] = table.take(
                    (states[:num_active] >> 1) + byte_to_column.take(row[:num_active])
                )
                phrase_counts[:num_active] += states[:num_active] & 1
            return phrase_counts

        start_states = np.zeros(len(segments.lengths), np.int32)
        scan(start_states, segments.columns[:_WARMUP_BYTES], repeat(len(start_states)))
        start_states[segments.is_first] = 0
        end_states = start_states.copy()
        active_counts = np.searchsorted(
            -segments.lengths, -np.arange(segments.lengths.max(initial=0))
        )
        phrase_counts = scan(
            end_states, segments.columns[_WARMUP_BYTES:], active_counts
        )

        table_view, (non_final,) = (
            memoryview(table),
            (segments.following >= 0).nonzero(),
        )
        for idx in non_final[
            end_states[non_final] != start_states[segments.following[non_final]]
        ]:
            while (next_idx := segments.following[idx]) >= 0 and start_states[
                next_idx
            ] != end_states[idx]:
                state, count = int(end_states[idx]), 0
                segment_bytes = segments.columns[_WARMUP_BYTES:, next_idx][
                    : segments.lengths[next_idx]
                ]
                for column in byte_to_column[segment_bytes].tolist():
                    state = table_view[(state >> 1) + column]
                    count += state & 1
                (
                    start_states[next_idx],
                    end_states[next_idx],
                    phrase_counts[next_idx],
                    idx,
                ) = (end_states[idx], state, count, next_idx)
        return phrase_counts

    def _transitions(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened transition table (one row per state) and a byte-to-column lookup."""
        state, byte, target = self.edges.T
        alphabet = byte[state == 0]
        byte_to_column = np.zeros(256, np.int32)
        byte_to_column[alphabet] = np.arange(1, len(alphabet) + 1)
        width = len(alphabet) + 1
        # Each entry is twice the next state's row offset. If there is no edge, the low bit is set
        # to mark the end of a phrase and the byte is consumed from the initial state instead.
        restart_row = np.ones(width, np.int32)
        restart_row[1:] += 2 * width * target[state == 0]
        table = np.tile(restart_row, target.max() + 1)
        table[state * width + byte_to_column[byte]] = 2 * width * target
        return table, byte_to_column


class _TextSegments(NamedTuple):
    """Text segments, longest first. Each column holds a warm-up prefix, then the segment bytes."""

    columns: np.ndarray
    lengths: np.ndarray
    is_first: np.ndarray
    following: np.ndarray


def fit_languages(
    labelled_df: DataFrame,
    max_documents: int = 1000,
    sample_chars: int = 1 << 16,
    max_languages: int = 256,
) -> list[SuffixAutomaton]:
    """Build one automaton for each ``lang`` from a bounded sample of its ``text``.

    Each sample holds up to ``sample_chars`` characters of distinct passages, selected by hash from
    anywhere in about ``max_documents`` texts. Rows with a null language or no letters are ignored.
    Raises ``ValueError`` if there are more than ``max_languages`` languages, because every task
    holds all automata in memory.
    """
    texts_df = labelled_df.select(
        col("lang").cast("string"), sanitize_utf8(col("text")).alias("text")
    )
    texts_df = texts_df.filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    counts_df = materialize(
        aggregate(texts_df, ["lang"], size="approx_count_distinct(text)")
    )
    if counts_df.count() > max_languages:
        raise ValueError(f"more than {max_languages} languages are labelled")
    sampled_texts_df = texts_df.join(broadcast(counts_df), "lang").filter(
        f"pmod(hash(text), greatest(size, 1)) < {max_documents}"
    )
    passages_col = regexp_extract_all("text", lit(f"(?s).{{1,{_PASSAGE_CHARS}}}"), 0)
    passages_df = sampled_texts_df.select(
        "lang", explode(passages_col).alias("passage")
    ).distinct()
    sampling_window = Window.partitionBy("lang").orderBy(xxhash64("passage"), "passage")
    ranked_df = passages_df.withColumn("place", row_number().over(sampling_window))
    samples_df = ranked_df.filter(
        col("place") <= max(sample_chars // _PASSAGE_CHARS, 1)
    )
    automata_df = samples_df.groupBy("lang").applyInArrow(
        _build_language_automaton, "lang string, sample_bytes long, edges binary"
    )
    return [
        SuffixAutomaton(
            lang, sample_bytes, np.frombuffer(edges, np.int32).reshape(-1, 3)
        )
        for lang, sample_bytes, edges in sorted(automata_df.collect())
    ]


def identify_languages(
    docs_df: DataFrame, automata: list[SuffixAutomaton]
) -> DataFrame:
    """Add ``lang_pred``, predicted from the full ``text``, and its normalized likelihood ``score``.

    Null texts and texts with no letters get ``und`` with a score of 0, as do all texts if there are
    no automata. Ties are broken by language sort order. Rows are scored independently, including
    duplicates, and existing ``lang_pred`` and ``score`` columns are overwritten. Empty input
    produces empty output.
    """
    predict = partial(_predict_languages, automata)
    prediction = map_text_chunks(
        predict, "lang string, score double", col("text"), 4 * CHUNK_BYTES
    )
    return unpack_input_row(
        pack_input_row(docs_df, guess=prediction),
        lang_pred=col("guess.lang"),
        score=col("guess.score"),
    )


def count_phrases(automata: list[SuffixAutomaton], texts: pa.Array) -> np.ndarray:
    """Return the number of phrases in the greedy longest-match parse, per language and text."""
    data, offsets = _normalize_texts(texts)
    segment_counts = -(-np.diff(offsets) // _SEGMENT_BYTES)
    text_idx = np.arange(len(texts)).repeat(segment_counts)
    segment_idx = concat_ranges(0, segment_counts)
    starts = offsets[text_idx] + _SEGMENT_BYTES * segment_idx
    lengths = np.minimum(offsets[text_idx + 1] - starts, _SEGMENT_BYTES)
    order = np.argsort(-lengths, kind="stable")
    next_idx = np.where(
        segment_idx + 1 < segment_counts[text_idx], np.roll(np.argsort(order), -1), -1
    )
    padded = np.pad(data, (_WARMUP_BYTES, _SEGMENT_BYTES))
    columns = sliding_window_view(padded, _WARMUP_BYTES + _SEGMENT_BYTES)[
        starts[order]
    ].T.copy()
    segments = _TextSegments(
        columns, lengths[order], segment_idx[order] == 0, next_idx[order]
    )
    phrase_counts = (automaton.phrase_ends(segments) for automaton in automata)
    return np.array(
        [
            (segment_counts > 0) + np.bincount(text_idx[order], counts, len(texts))
            for counts in phrase_counts
        ]
    )


def build_suffix_automaton(sample: bytes) -> np.ndarray:
    """Build the suffix automaton of the sample (Blumer et al.) and return its edges."""
    edges = [{}]
    suffix_links = [-1]
    depths = [0]
    last = 0

    def add_state(transitions: dict[int, int], suffix_link: int, depth: int) -> int:
        edges.append(transitions)
        suffix_links.append(suffix_link)
        depths.append(depth)
        return len(edges) - 1

    for byte in sample:
        state = last
        last = add_state({}, 0, depths[last] + 1)
        while state >= 0 and byte not in edges[state]:
            edges[state][byte] = last
            state = suffix_links[state]
        if state < 0:
            continue
        suffix_links[last] = target = edges[state][byte]
        if depths[target] > depths[state] + 1:
            clone = add_state(
                dict(edges[target]), suffix_links[target], depths[state] + 1
            )
            suffix_links[last] = suffix_links[target] = clone
            while state >= 0 and edges[state][byte] == target:
                edges[state][byte] = clone
                state = suffix_links[state]
    return np.array(
        [
            (src, *edge)
            for src, transitions in enumerate(edges)
            for edge in transitions.items()
        ],
        np.int32,
    )


def _normalize_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return lowercased bytes and offsets, collapsing each run of ASCII non-letters to a space."""
    data, offsets = flatten_bytes(pc.utf8_lower(texts))
    is_letter = (data - np.uint8(ord("a")) < 26) | (data > 127)
    drop_mask = np.zeros(len(data) + 1, bool)
    drop_mask[1:-1] = ~(is_letter[1:] | is_letter[:-1])
    drop_mask[offsets] = False
    normalized = np.where(is_letter, data, np.uint8(ord(" ")))
    return normalized[~drop_mask[:-1]], offsets - np.searchsorted(
        np.flatnonzero(drop_mask), offsets
    )


def _build_language_automaton(passages: pa.Table) -> pa.Table:
    sample, _ = _normalize_texts(
        pa.array([" ".join(passages.sort_by("place")["passage"].to_pylist())])
    )
    edges = build_suffix_automaton(sample.tobytes()).tobytes()
    return pa.table(
        {"lang": passages["lang"][:1], "sample_bytes": [len(sample)], "edges": [edges]}
    )


def _predict_languages(automata: list[SuffixAutomaton], texts: pa.Array) -> pa.Array:
    label_indices = np.full(len(texts), len(automata))
    scores = np.zeros(len(texts))
    if automata:
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        bits_per_phrase = np.array(
            [[log2(automaton.sample_bytes + 1)] for automaton in automata]
        )
        bits = (count_phrases(automata, texts) * bits_per_phrase)[:, has_letter]
        label_indices[has_letter] = bits.argmin(axis=0)
        scores[has_letter] = 1 / np.exp2(bits.min(axis=0) - bits).sum(axis=0)
    labels = pa.array([*(automaton.language for automaton in automata), UNDETERMINED])
    return pa.StructArray.from_arrays(
        [labels.take(label_indices), pa.array(scores)], ["lang", "score"]
    )
