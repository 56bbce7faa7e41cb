from __future__ import annotations

from itertools import combinations
from random import Random

import numpy as np
import pytest

from lotcheck.llm import hyperminhash, near_dedup
from lotcheck.llm.arrays import lengths_to_offsets, splitmix64
from lotcheck.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    replace_words,
    random_text,
    table,
    with_colliding_columns,
    words,
)


def brute_force(rows, n, threshold_pct):
    """Compare all row pairs and return each row's shingle count and connected component."""
    shingle_sets = []
    for doc_id, text in rows:
        tokens = (text or "").encode().lower().split()
        starts = range(max(len(tokens) - n + 1, bool(tokens)))
        shingle_sets.append(
            (doc_id, {tuple(tokens[start : start + n]) for start in starts})
        )
    root = {doc_id: doc_id for doc_id, _ in rows}
    for (a, set_a), (b, set_b) in combinations(
        (s for s in shingle_sets if s[0] is not None and s[1]), 2
    ):
        overlap = len(set_a & set_b)
        if root[a] != root[b] and 100 * overlap >= threshold_pct * (
            len(set_a) + len(set_b) - overlap
        ):
            low, high = sorted((root[a], root[b]))
            root = {
                doc_id: low if old_root == high else old_root
                for doc_id, old_root in root.items()
            }
    return [
        (doc_id, len(shingles), root[doc_id], root[doc_id] == doc_id)
        for doc_id, shingles in shingle_sets
    ]


def build_sketches(*number_ranges):
    hash_sets = [
        np.sort(splitmix64(np.arange(*bounds, dtype=np.uint64)))
        for bounds in number_ranges
    ]
    return hyperminhash.compute_sketches(
        np.concatenate(hash_sets), lengths_to_offsets(list(map(len, hash_sets)))
    )


def test_register_encodes_leading_zeros_and_mantissa_bits():
    min_hash = 3 << 56 | 0b0001_1010101010 << 42
    larger_hash = 3 << 56 | 1 << 55
    (registers,) = hyperminhash.compute_sketches(
        np.array([min_hash, larger_hash], np.uint64), np.array([0, 2])
    )
    assert (
        registers.nonzero()[0].tolist() == [3]
        and registers[3] == 4 << 10 | 0b1010101010
    )


@pytest.mark.parametrize("size", [18, 900, 90_000])
def test_jaccard_estimate_and_lsh_banding_across_set_sizes(size):
    registers = build_sketches(
        (0, size), (size // 9, size + size // 9), (2 * size, 3 * size)
    )
    similar, disjoint = hyperminhash.estimate_jaccard(
        registers[0], size, registers[1:], np.full(2, size)
    )
    assert similar == pytest.approx(0.8, abs=0.08) and disjoint == pytest.approx(
        0, abs=0.01
    )
    keys = hyperminhash.compute_band_keys(
        registers, *hyperminhash.band_shape(0.8, 1e-7)
    )
    assert (keys[0] == keys[1]).any() and not (keys[0] == keys[2]).any()


def test_expected_collisions_match_observed_for_disjoint_sets():
    registers = build_sketches(*((n * 5000, (n + 1) * 5000) for n in range(200)))
    observed = np.mean(
        [(left == right).sum() for left, right in combinations(registers, 2)]
    )
    assert hyperminhash.expected_collisions(5000, np.array([5000])) == pytest.approx(
        observed, rel=0.1
    )


def test_groups_match_brute_force_when_buckets_span_many_tiles(spread):
    rng = Random(1)
    base = random_text(rng, 100)
    passage = random_text(rng, 80)
    chain = words(rng, 200)
    long_text = random_text(rng, 30_000)
    texts = [replace_words(rng, base, rng.randint(1, 5)) for _ in range(120)]
    texts += [f"{passage} {random_text(rng, rng.randint(4, 30))}" for _ in range(120)]
    texts += [" ".join(chain[start : start + 60]) for start in range(0, 140, 4)]
    texts += [random_text(rng, 20)] * 60 + [
        long_text,
        replace_words(rng, long_text, 50),
    ]
    # A Jaccard similarity of 17/20 is exactly at the threshold; 16/19 is just below it.
    texts += [
        " ".join(map(str, range(*bounds)))
        for bounds in ((0, 22), (0, 19), (50, 71), (50, 68))
    ]
    texts += [
        None,
        None,
        "",
        " \n",
        "Two words",
        "two\tWORDS ",
        "two",
        "É x y",
        "é x y",
    ]
    rows = list(zip(rng.sample(range(-5000, 5000), len(texts)), texts))
    rows += [(9001, "p q"), (9001, "p q"), (9001, "r s"), (9000, "r s"), (9002, "p q")]
    rows += [(None, "p q")]

    groups = find_near_duplicate_groups(
        table(spread, rows), SimilarityConfig(3, 0.85, block_shingles=5000)
    )

    assert_same_rows(groups, brute_force(rows, 3, 85))


def test_tile_rows_scale_linearly_with_templated_pages(spark, monkeypatch):
    rng = Random(3)
    original_block_tiles = near_dedup._block_tiles
    tile_row_counts = []

    def block_tiles_spy(*args):
        tiles = original_block_tiles(*args)
        tile_row_counts.append(tiles.count())
        return tiles

    monkeypatch.setattr(near_dedup, "_block_tiles", block_tiles_spy)
    template = random_text(rng, 100)
    for num_pages in (150, 300):
        # Pages share 98 of 118 shingles, just below the threshold; only the last two are near-duplicates.
        rows = [
            (n, template + "".join(f" {n}-{k}" for k in range(10)))
            for n in range(num_pages)
        ]
        rows.append((num_pages, rows[-1][1] + " more"))
        groups = find_near_duplicate_groups(
            table(spark, rows), SimilarityConfig(3, 0.85, block_shingles=5000)
        )
        assert_same_rows(groups, brute_force(rows, 3, 85))
    assert tile_row_counts[1] <= 2.3 * tile_row_counts[0]


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    rng = Random(2)
    text = random_text(rng, 200)
    rows = [
        (3, text),
        (2, replace_words(rng, text, 2)),
        (4, replace_words(rng, text, 30)),
        (5, None),
        (6, None),
    ]
    docs = with_colliding_columns(table(spark, [*rows, rows[2], (None, text)]), "copy")
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert_same_rows(deduped_df.select("doc_id"), [(2,), (4,), (5,), (6,), (None,)])
    assert_colliding_columns_preserved(deduped_df.collect())


def test_empty_table_has_no_groups(spark):
    assert find_near_duplicate_groups(table(spark, [])).isEmpty()
