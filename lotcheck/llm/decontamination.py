"""Detect benchmark items in training documents, including edited or reworded copies.

Matching uses seed-and-extend on words, ignoring case and punctuation. An item's *seeds* are its
word n-grams that are least likely to occur by chance, given corpus-wide word frequencies. Every
item with at least one word has seeds, however often it was copied. Passages are joined to items on
seeds, and each candidate pair is scored with a Smith-Waterman alignment that allows word
substitutions, insertions and deletions.

A small benchmark is broadcast, so the corpus is scanned but not shuffled. A larger one stays on the
executors and is joined to the corpus's n-grams, in a number of passes independent of its size.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain
from math import prod

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lag, xxhash64

from lotcheck.llm.arrays import (
    to_list_array,
    chunks,
    flatten_lists,
    limit_arrow_batch_size,
    lookup_sorted,
    parent_indices,
    map_text_chunks,
    concat_ranges,
    sanitize_utf8,
    runs,
)
from lotcheck.llm.rows import unpack_input_row, pack_input_row
from lotcheck.llm.words import tokenize_multilingual, hash_ngrams
from lotcheck.operators.frames import aggregate, create_empty_df
from lotcheck.operators.joins import lookup_join
from lotcheck.schema import to_ddl
from lotcheck.scratch import materialize

_MATCH, _MISMATCH, _GAP = 2, -1, -1
_HITS_AT_ONCE = 1 << 19

# The version is a hash of the text. It distinguishes different texts that share an id.
_DOC = ["doc_id", "doc_version"]
_ITEM = ["item_id", "item_version"]
_NGRAM_SCHEMA = "doc_id long, doc_version long, seed long, place long"
_SEED_SCHEMA = "item_id long, item_version long, seed long, seed_words long, reach long, needed long"
# ``copies`` counts the item's occurrences in a match; ``needed`` is the corpus-wide count required
# to rule out chance.
_MATCH_TYPES = {"item_id": "long", "needed": "long", "score": "double"}
_MATCH_TYPES |= dict.fromkeys(("first_word", "end_word", "copies"), "long")
_MATCH_SCHEMA = to_ddl({"doc_id": "long", **_MATCH_TYPES})
_UNREACHABLE_COUNT = 1 << 53


@dataclass(frozen=True)
class MatchConfig:
    """Settings for seed selection and for the thresholds at which an alignment is a leak.

    A seed has ``seed_words`` words and at least ``seed_bits`` of surprisal; the rarer half of an
    item's n-grams are always seeds. A matching word scores two points and each edit costs one.
    A passage leaks an item if it reaches ``min_score`` of an exact copy's points, or the points of
    ``run_words`` consecutive matching words, which catches partial copies of long items. In scripts
    without spaces, each character is a word.

    An item with fewer than ``min_item_words`` words matches only as an exact phrase. Its matches are
    *weak* if chance explains more than ``chance_share`` of them, based on the frequency of its words
    outside those matches. A single-word item has no such baseline, and is weak unless its surprisal
    reaches ``seed_bits``.

    Benchmarks with up to ``slice_bytes`` of item text are broadcast and larger ones are joined. Both
    strategies give the same result.
    """

    seed_words: int = 3
    seed_bits: float = 24.0
    min_score: float = 0.45
    run_words: int = 13
    min_item_words: int = 5
    slice_bytes: int = 8 << 20
    chance_share: float = 0.01

    def least_points(self, item_words: int) -> float:
        required_words = max(self.min_score * item_words, self.min_item_words)
        return _MATCH * min(required_words, self.run_words, item_words)


def find_leaks(
    docs: DataFrame, items: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return one row for each passage of a document's ``text`` that matches an item's ``text``.

    The columns are ``doc_id``, ``item_id``, ``score`` (1 for a complete, exact copy), the passage's
    zero-based ``first_word`` and exclusive ``end_word``, and whether the match is ``weak``.

    Texts are never truncated, and ties between alignments in a passage go to the first. Null or
    empty texts and rows with a null id match nothing. Duplicate rows do not produce duplicate
    leaks. Other columns are ignored, and the result is empty if either input is empty.
    """
    limit_arrow_batch_size(docs.sparkSession)
    text = sanitize_utf8(col("text")).alias("text")
    texts = docs.select(col("doc_id").cast("long"), text).dropna()
    items = items.select(col("item_id").cast("long"), text).dropna().distinct()
    benchmark_bytes = (
        aggregate(items, size="nvl(sum(octet_length(text) + 8L), 0)").first().size
    )
    search = (
        _find_leaks_by_broadcast
        if benchmark_bytes <= config.slice_bytes
        else _find_leaks_by_join
    )
    empty_df = create_empty_df(docs.sparkSession, _MATCH_SCHEMA)
    matches = materialize(search(texts, items, config)) if benchmark_bytes else empty_df
    join_keys = ["item_id", "needed"]
    weak_flags = aggregate(
        matches.filter("needed > 1"), join_keys, weak="sum(copies) < needed"
    )
    flagged = lookup_join(matches, materialize(weak_flags), join_keys, "left").fillna(
        False, "weak"
    )
    return flagged.select(
        "doc_id", "item_id", "score", "first_word", "end_word", "weak"
    ).distinct()


def mark_leaks(
    docs: DataFrame, items: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Add a per-``doc_id`` summary of :func:`find_leaks` to each row, replacing same-named columns.

    The columns are ``contaminated``, the number of matched items ``n_items``, and the best match's
    ``item_id`` and ``score``; ties go to the smaller id. A clean document has a null ``item_id`` and
    a score of 0. Weak matches do not mark a document as contaminated; their items are counted in
    ``n_weak_items``.
    """
    leaks = aggregate(
        find_leaks(docs, items, config),
        ["doc_id"],
        n_items="count(DISTINCT item_id) FILTER (WHERE NOT weak)",
        item_id="min_by(item_id, (-score, item_id)) FILTER (WHERE NOT weak)",
        score="max(score) FILTER (WHERE NOT weak)",
        n_weak_items="count(DISTINCT item_id) FILTER (WHERE weak)",
    )
    return unpack_input_row(
        pack_input_row(docs, doc_id=col("doc_id")).join(
            materialize(leaks), "doc_id", "left"
        ),
        contaminated=expr("score IS NOT NULL"),
        n_items=expr("nvl(n_items, 0)"),
        item_id=col("item_id"),
        score=expr("nvl(score, 0)"),
        n_weak_items=expr("nvl(n_weak_items, 0)"),
    )


def decontaminate(
    docs: DataFrame, items: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return the documents with no matches or only weak matches, preserving all columns."""
    leaks = find_leaks(docs, items, config).filter("NOT weak")
    contaminated_ids = materialize(leaks.select("doc_id").distinct())
    return unpack_input_row(
        pack_input_row(docs, doc_id=col("doc_id")).join(
            contaminated_ids, "doc_id", "left_anti"
        )
    )


def align_local(item: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Return the points of the best local alignment, and its start and end in the passage.

    Each cell packs its points and its alignment's start position as ``points * scale + start``.
    Gaps within a row are computed with a running maximum, so each row takes a few array operations.
    """
    scale = len(passage) + 1
    initial_row = np.arange(scale)
    gap_penalties = initial_row * (_GAP * scale)
    row, best = initial_row, initial_row
    for word in item:
        cells = np.maximum(row + _GAP * scale, initial_row)
        diagonal = row[:-1] + np.where(
            passage == word, _MATCH * scale, _MISMATCH * scale
        )
        np.maximum(cells[1:], diagonal, out=cells[1:])
        row = np.maximum.accumulate(cells - gap_penalties) + gap_penalties
        best = np.maximum(best, row)
    end = int((best // scale).argmax())
    return *divmod(int(best[end]), scale), end


def _match_passage(
    wanted: np.ndarray, passage: np.ndarray, low: int, config: MatchConfig
) -> tuple[float, int, int, int] | None:
    """Return ``(score, first_word, end_word, copies)``, or None if the passage does not match.

    ``wanted`` holds the item's word hashes, and ``low`` is the passage's word offset in its document.
    """
    if len(wanted) < config.min_item_words:
        if len(passage) < len(wanted):
            return None
        (starts,) = (
            (sliding_window_view(passage, len(wanted)) == wanted).all(axis=1).nonzero()
        )
        first_word = low + starts.min(initial=len(passage))
        return (
            (1.0, first_word, first_word + len(wanted), len(starts))
            if len(starts)
            else None
        )
    points, start, end = align_local(wanted, passage)
    if points < config.least_points(len(wanted)):
        return None
    return points / (_MATCH * len(wanted)), low + start, low + end, 1


def _build_leak_batch(doc_ids: pa.Array, found: Iterable[tuple]) -> pa.RecordBatch:
    fields = (
        (name, "f8" if sql_type == "double" else "i8")
        for name, sql_type in _MATCH_TYPES.items()
    )
    leaks = np.array(list(found), [("text", "i8"), *fields])
    columns = {name: leaks[name].copy() for name in _MATCH_TYPES}
    return pa.record_batch({"doc_id": doc_ids.take(leaks["text"].copy()), **columns})


class _SeedIndex:
    """An inverted index from seeds to a set of benchmark items, along with the items' word hashes.

    ``uses`` is the corpus frequency of each word of each item.
    """

    def __init__(
        self, items: pa.Table, uses: np.ndarray, total_words: int, config: MatchConfig
    ) -> None:
        words = tokenize_multilingual(items["text"])
        self.matching = config
        self.item_ids = items["item_id"].to_numpy()
        self.words = words.hashes()
        self.offsets = words.offsets
        self.seed_words = np.clip(np.diff(self.offsets), 1, config.seed_words)
        self.needed = np.ones(len(items), np.int64)
        for item_idx in np.flatnonzero(np.diff(self.offsets) < config.min_item_words):
            span = slice(*self.offsets[item_idx : item_idx + 2])
            self.needed[item_idx] = _min_significant_copies(
                self.words[span], uses[span], total_words, config
            )
        cumulative_bits = np.r_[0, _surprisal_bits(uses, total_words).cumsum()]
        pairs = (
            self._rare_ngrams(n, cumulative_bits)
            for n in range(1, config.seed_words + 1)
        )
        seeds, postings = map(np.concatenate, zip(*pairs))
        order = np.argsort(seeds, kind="stable")
        order = order[runs(seeds[order], postings[order])[0]]
        seeds = seeds[order]
        self.holders = postings[order]
        self.first_holder, self.holder_count = runs(seeds)
        self.seeds = seeds[self.first_holder]
        self.seed_sizes = np.unique(self.seed_words[self.holders]).tolist()

    def _rare_ngrams(self, n: int, before: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return ``n``-word seeds and their items, given cumulative surprisal ``before`` each word."""
        ngrams, ngram_offsets = hash_ngrams(self.words, self.offsets, n)
        item_idx = parent_indices(ngram_offsets)
        starts = concat_ranges(self.offsets[:-1], np.diff(ngram_offsets))
        bits = (
            before[np.minimum(starts + n, self.offsets[item_idx + 1])] - before[starts]
        )
        median_idx = (ngram_offsets[item_idx] + ngram_offsets[item_idx + 1] - 1) // 2
        median = bits[np.lexsort((bits, item_idx))][median_idx]
        is_seed = (self.seed_words[item_idx] == n) & (
            bits >= np.minimum(median, self.matching.seed_bits)
        )
        return ngrams[is_seed], item_idx[is_seed]

    def search(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[rows] for batch in batches for rows in chunks(batch["text"])
        ):
            yield _build_leak_batch(chunk["doc_id"], self._leaks(chunk["text"]))

    def _leaks(self, texts: pa.Array) -> Iterator[tuple[int, int, float, int, int]]:
        words = tokenize_multilingual(texts)
        hashes = words.hashes()
        passages = (self._passages(hashes, words.offsets, n) for n in self.seed_sizes)
        for text_idx, item_idx, start, end in chain.from_iterable(passages):
            item_words = self.words[self.offsets[item_idx] : self.offsets[item_idx + 1]]
            passage = hashes[words.offsets[text_idx] : words.offsets[text_idx + 1]][
                start:end
            ]
            if leak := _match_passage(item_words, passage, start, self.matching):
                yield text_idx, self.item_ids[item_idx], self.needed[item_idx], *leak

    def _passages(
        self, hashes: np.ndarray, offsets: np.ndarray, n: int
    ) -> Iterator[tuple]:
        """Yield the text index, item index and word range around each cluster of an item's hits."""
        ngrams, ngram_offsets = hash_ngrams(hashes, offsets, n)
        for item_idx, hits in self._joined_on_seeds(ngrams):
            text_idx = np.searchsorted(ngram_offsets, hits, "right") - 1
            positions = hits - ngram_offsets[text_idx]
            margin = 2 * np.diff(self.offsets)[item_idx]
            first, count = runs(
                item_idx,
                text_idx,
                np.cumsum(np.diff(positions, prepend=0) > 2 * margin),
            )
            last = first + count - 1
            starts = np.maximum(positions[first] - margin[first], 0)
            ends = positions[last] + margin[last]
            yield from zip(text_idx[first], item_idx[first], starts, ends)

    def _joined_on_seeds(
        self, ngrams: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield sorted pairs of an item index and a position in ``ngrams`` of one of its seeds.

        Wording shared by many items and many passages causes a large fan-out, so pairs are yielded
        in batches of a few complete items. Each item has at most one pair per n-gram.
        """
        hits, seed_idx = lookup_sorted(self.seeds, ngrams)
        seed_order = np.argsort(seed_idx)
        hits = hits[seed_order]
        seed_idx = seed_idx[seed_order]
        first_hit, hit_count = runs(seed_idx)
        posting_count = self.holder_count[seed_idx[first_hit]]
        postings = self.holders[
            concat_ranges(self.first_holder[seed_idx[first_hit]], posting_count)
        ]
        first_hit = first_hit.repeat(posting_count)
        hit_count = hit_count.repeat(posting_count)
        batch_ids = (np.bincount(postings, hit_count).cumsum() // _HITS_AT_ONCE)[
            postings
        ]
        for in_batch in (batch_ids == batch_id for batch_id in np.unique(batch_ids)):
            item_idx = postings[in_batch].repeat(hit_count[in_batch])
            positions = hits[concat_ranges(first_hit[in_batch], hit_count[in_batch])]
            order = np.lexsort((positions, item_idx))
            yield item_idx[order], positions[order]


def _find_leaks_by_broadcast(
    texts: DataFrame, items: DataFrame, config: MatchConfig
) -> DataFrame:
    """Find leaks for a benchmark that is small enough to broadcast to every task."""
    return texts.mapInArrow(
        _build_seed_index(items.toArrow(), texts, config).search, _MATCH_SCHEMA
    )


def _build_seed_index(
    items: pa.Table, corpus: DataFrame, config: MatchConfig
) -> _SeedIndex:
    """Build a seed index of the items using corpus-wide word frequencies."""
    vocabulary, word_ids = np.unique(
        tokenize_multilingual(items["text"]).hashes(), return_inverse=True
    )
    partial_counts = corpus.mapInArrow(
        partial(_count_words, vocabulary), "word long, uses long"
    )
    totals = aggregate(partial_counts, ["word"], uses="sum(uses)").toArrow()
    frequencies = np.zeros(len(vocabulary) + 1, np.int64)
    frequencies[totals["word"].to_numpy()] = totals["uses"].to_numpy()
    return _SeedIndex(
        items, frequencies[word_ids], int((frequencies + 1).sum()), config
    )


def _surprisal_bits(uses: np.ndarray, total_words: int) -> np.ndarray:
    """Return each word's surprisal in bits, given its corpus frequency."""
    # Round to fixed point so sums are exact and an item's seeds do not depend on preceding items.
    return np.round(np.log2(total_words / (uses + 1)) * 2**16) / 2**16


def _min_significant_copies(
    words: np.ndarray, uses: np.ndarray, total_words: int, config: MatchConfig
) -> int:
    """Return the minimum number of copies of a short item needed to rule out chance.

    Words within the copies are excluded from the background frequencies, so significance increases
    monotonically with the number of copies.
    """
    if len(words) < 2:
        return (
            1
            if _surprisal_bits(uses, total_words).sum() >= config.seed_bits
            else _UNREACHABLE_COUNT
        )
    counts = list(zip(uses.tolist(), (words == words[:, None]).sum(axis=1).tolist()))

    def is_significant(copies: int) -> bool:
        background_counts = (
            max(corpus_count - copies * item_count, 0) + 1
            for corpus_count, item_count in counts
        )
        expected_copies = total_words * prod(
            count / total_words for count in background_counts
        )
        return expected_copies <= config.chance_share * copies

    return bisect_left(range(_UNREACHABLE_COUNT), True, key=is_significant)


def _count_words(
    vocabulary: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count vocabulary words in one partition. The last index counts all out-of-vocabulary words."""
    counts = np.zeros(len(vocabulary) + 1, np.int64)
    for texts in (
        batch["text"][rows] for batch in batches for rows in chunks(batch["text"])
    ):
        hashes = tokenize_multilingual(texts).hashes()
        _, word_ids = lookup_sorted(vocabulary, hashes)
        np.add.at(counts, word_ids, 1)
        counts[-1] += len(hashes) - len(word_ids)
    yield pa.record_batch({"word": np.flatnonzero(counts), "uses": counts[counts > 0]})


def _find_leaks_by_join(
    texts: DataFrame, items: DataFrame, config: MatchConfig
) -> DataFrame:
    """Find leaks for a benchmark of any size using joins. The corpus is tokenized only once."""
    words = map_text_chunks(_hash_words, "array<long>", col("text"))
    version = xxhash64("text")
    docs = materialize(texts.select("doc_id", version, words).toDF(*_DOC, "words"))
    items = items.select("item_id", version, "text", words).toDF(
        *_ITEM, "text", "wanted"
    )
    items = materialize(items)
    seeds = materialize(_build_seed_table(docs, items, config))
    seed_sizes = aggregate(seeds, sizes="collect_set(seed_words)").first().sizes
    ngrams = docs.mapInArrow(
        partial(_generate_positional_ngrams, seed_sizes), _NGRAM_SCHEMA
    )

    window = Window.partitionBy(*_DOC, *_ITEM).orderBy("place")
    is_new_passage = col("place") - lag("place", 1, 0).over(window) > 2 * col("reach")
    hits = _join_ngrams_to_seeds(ngrams, seeds).withColumn(
        "opens", is_new_passage.cast("int")
    )
    passages = aggregate(
        hits.withColumn("passage", F.sum("opens").over(window)),
        [*_DOC, *_ITEM, "passage", "needed"],
        low="greatest(min(place - reach), 0)",
        high="max(place + reach)",
    )
    candidates = passages.join(items, _ITEM).join(docs, _DOC)
    passage_expr = "slice(words, int(low + 1), int(high - low)) AS passage"
    candidates = candidates.selectExpr(
        "doc_id", "item_id", "needed", "low", "wanted", passage_expr
    )
    return candidates.mapInArrow(partial(_align_candidates, config), _MATCH_SCHEMA)


def _build_seed_table(
    docs: DataFrame, items: DataFrame, config: MatchConfig
) -> DataFrame:
    """Return one row per item and seed, selecting the same seeds as the broadcast index."""
    word_counts = aggregate(
        docs.selectExpr("explode(words) AS word"), ["word"], uses="count(*)"
    )
    word_counts = materialize(word_counts)
    item_words = items.selectExpr(*_ITEM, "posexplode(wanted) AS (place, word)")
    total_words = aggregate(word_counts, total="nvl(sum(uses), 0)").first().total
    total_words += item_words.select("word").distinct().count() + 1
    frequencies_expr = (
        "sort_array(collect_list(struct(place, nvl(uses, 0) AS uses))).uses"
    )
    frequencies = aggregate(
        item_words.join(word_counts, "word", "left"), _ITEM, uses=frequencies_expr
    )
    items_with_frequencies = frequencies.join(items.drop("wanted"), _ITEM)
    return items_with_frequencies.mapInArrow(
        partial(_generate_seed_batches, config, total_words), _SEED_SCHEMA
    )


def _join_ngrams_to_seeds(ngrams: DataFrame, seeds: DataFrame) -> DataFrame:
    """Join n-grams to seeds, salting hot seeds to spread their matches across tasks."""
    item_counts = aggregate(seeds, ["seed"], holders="count(*)")
    seed_stats = aggregate(ngrams, ["seed"], uses="count(*)").join(item_counts, "seed")
    num_salts_expr = f"least(ceil(uses / {_HITS_AT_ONCE} * holders), uses) AS salts"
    hot_seeds = materialize(
        seed_stats.selectExpr("seed", num_salts_expr).filter("salts > 1")
    )
    hashed_salt = expr("pmod(xxhash64(doc_id, place), nvl(salts, 1))")
    all_salts = expr("explode(sequence(0L, nvl(salts, 1) - 1))")
    salted_ngrams = (
        ngrams.join(hot_seeds, "seed", "left")
        .withColumn("salt", hashed_salt)
        .drop("salts")
    )
    replicated_seeds = (
        seeds.join(hot_seeds, "seed", "left")
        .withColumn("salt", all_salts)
        .drop("salts")
    )
    return salted_ngrams.join(replicated_seeds, ["seed", "salt"])


def _hash_words(texts: pa.Array) -> pa.Array:
    words = tokenize_multilingual(texts)
    return to_list_array(words.hashes().view(np.int64), words.offsets)


def _generate_seed_batches(
    config: MatchConfig, total_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in (batch[rows] for batch in batches for rows in chunks(batch["text"])):
        index = _SeedIndex(chunk, flatten_lists(chunk["uses"])[0], total_words, config)
        yield pa.record_batch(
            {
                **{name: chunk[name].take(index.holders) for name in _ITEM},
                "seed": index.seeds.repeat(index.holder_count).view(np.int64),
                "seed_words": index.seed_words[index.holders],
                "reach": 2 * np.diff(index.offsets)[index.holders],
                "needed": index.needed[index.holders],
            }
        )


def _generate_positional_ngrams(
    sizes: list[int], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words, offsets = flatten_lists(batch["words"])
        for n in sizes:
            ngrams, ngram_offsets = hash_ngrams(words.view(np.uint64), offsets, n)
            keys = {
                name: batch[name].take(parent_indices(ngram_offsets)) for name in _DOC
            }
            positions = concat_ranges(0, np.diff(ngram_offsets))
            yield pa.record_batch(
                {**keys, "seed": ngrams.view(np.int64), "place": positions}
            )


def _align_candidates(
    config: MatchConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        item_ids, min_copies, starts = (
            batch[name].to_numpy() for name in ("item_id", "needed", "low")
        )
        leaks = []
        for row, pair in enumerate(zip(batch["wanted"], batch["passage"])):
            item_words, passage = (words.values.to_numpy() for words in pair)
            if leak := _match_passage(item_words, passage, starts[row], config):
                leaks.append((row, item_ids[row], min_copies[row], *leak))
        yield _build_leak_batch(batch["doc_id"], leaks)
