from __future__ import annotations

from collections import Counter
from itertools import combinations
from random import Random

import pytest

from lotcheck.llm.spelling import group_variants, vocabulary, extract_word_occurrences
from lotcheck.llm.trie import find_one_edit_pairs
from tests.compare import assert_same_rows
from tests.llm.corpus import fail_first_attempt, table, with_colliding_columns


def is_within_one_edit(left, right):
    shorter, longer = sorted((left, right), key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(left, right)) == 1
    prefix_len = next(
        (i for i, (a, b) in enumerate(zip(shorter, longer)) if a != b), len(shorter)
    )
    return shorter[prefix_len:] == longer[prefix_len + 1 :]


def brute_force(counts, ratio=5, neighbours=None):
    candidates = neighbours or {
        word: [w for w in counts if is_within_one_edit(word, w)] for word in counts
    }
    best_candidate = {
        word: min(candidates[word], key=lambda w: (-counts[w], w), default=None)
        for word in counts
    }
    forms = {
        w: form
        for w, form in best_candidate.items()
        if form and counts[form] >= ratio * counts[w]
    }
    for word, n in counts.items():
        root, form = word, forms.get(word)
        while root in forms:
            root = forms[root]
        yield word, form, root, n, len(candidates[word]), counts.get(form)


def make_word_counts_df(spark, rows):
    return table(spark, rows, word="string", n="int64")


def test_one_edit_pairs_match_brute_force(spark):
    rng = Random(1)
    words = ["".join(rng.choices("aab<é😀", k=rng.randint(1, 7))) for _ in range(700)]
    expected = [
        pair
        for pair in combinations(sorted(set(words)), 2)
        if is_within_one_edit(*pair)
    ]
    words_df = table(spark, [(word,) for word in [*words, None, ""]], word="string")
    assert_same_rows(find_one_edit_pairs(words_df), expected)


def test_groups_match_brute_force_with_skewed_trie_node(uncoalesced):
    rng = Random(2)
    stems = ["international", "", "re"]
    suffixes = ("".join(rng.choices("ao", k=rng.randint(4, 5))) for _ in range(300))
    words = {rng.choice(stems) + suffix for suffix in suffixes}
    counts = {word: 5 ** rng.randint(0, 6) for word in sorted(words)}
    expected = list(brute_force(counts))
    assert any(form and root != form for _, form, root, *_ in expected)
    assert_same_rows(
        group_variants(
            fail_first_attempt(make_word_counts_df(uncoalesced, counts.items()))
        ),
        expected,
    )


def test_handles_ties_thresholds_chains_and_very_long_words(spark):
    long_word = "ab" * 50_000
    chain = {"z" * step + "y" * (6 - step): 5**step for step in range(7)}
    counts = {
        "colour": 10,
        "colouz": 50,
        "colouà": 50,
        "almost": 10,
        "almust": 49,
        **chain,
    }
    counts |= {
        long_word: 1,
        long_word + "c": 5,
        "b" + long_word[1:] + "c": 25,
        long_word[:777] + long_word[778:]: 1,
    }
    edge_case_rows = [
        (None, 9),
        ("", 9),
        ("unseen", None),
        ("unseen", 0),
        ("colour", 4),
    ]
    rows = [*{**counts, "colour": 6}.items(), *edge_case_rows]
    result = group_variants(
        with_colliding_columns(make_word_counts_df(spark, rows), "form", "near", "node")
    ).collect()
    assert_same_rows(result, brute_force(counts))
    result_by_word = {row.word: (row.form, row.root) for row in result}
    assert result_by_word["colour"] == ("colouz", "colouz") and result_by_word[
        "almost"
    ] == (None, "almost")
    assert result_by_word["yyyyyy"] == ("zyyyyy", "zzzzzz")


def test_vocabulary_counts_words_over_full_texts(spark):
    duplicate_row = (1, "ÉCOLES, Écoles-écoles; short 4×4×4×4 straße_straße")
    rows = [
        duplicate_row,
        duplicate_row,
        (None, "x " * 50_000 + "STRAßE"),
        (2, None),
        (3, ""),
    ]
    vocabulary_df = vocabulary(
        extract_word_occurrences(with_colliding_columns(table(spark, rows), "word")),
        min_count=3,
    )
    assert dict(vocabulary_df.collect()) == Counter({"Écoles": 4, "straße": 5})


def test_empty_input_returns_no_words(spark):
    result_df = group_variants(vocabulary(extract_word_occurrences(table(spark, []))))
    assert result_df.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert not result_df.collect()


def test_rejects_ratio_that_allows_cycles(spark):
    with pytest.raises(ValueError, match="ratio"):
        group_variants(make_word_counts_df(spark, []), ratio=1)
