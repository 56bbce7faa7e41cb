from __future__ import annotations

import subprocess
import sys
import tracemalloc
from collections import defaultdict
from itertools import product
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import cloudpickle

from lotcheck.llm import decontamination
from lotcheck.llm.decontamination import (
    MatchConfig,
    align_local,
    decontaminate,
    find_leaks,
    mark_leaks,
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

RNG = Random(1)
ITEMS = [random_text(RNG, 40) for _ in range(4)] + [
    random_text(RNG, 300),
    "ka lo",
    "",
    None,
]


def reference_alignment_score(item, passage):
    scores = defaultdict(int)
    for (i, item_word), (j, passage_word) in product(
        enumerate(item), enumerate(passage)
    ):
        diagonal = scores[i - 1, j - 1] + (2 if item_word == passage_word else -1)
        scores[i, j] = max(0, diagonal, scores[i - 1, j] - 1, scores[i, j - 1] - 1)
    return max(scores.values(), default=0)


def perturb_text(text):
    """Apply one substitution, one deletion and one insertion per twelve words."""
    edits = {3: "else", 7: "", 11: "{} also"}
    return " ".join(
        edits.get(n % 12, "{}").format(word) for n, word in enumerate(text.split())
    )


def items(spark, texts=ITEMS):
    rows = [*enumerate(texts), *enumerate(texts[:1])]
    return with_colliding_columns(
        table(spark, rows, item_id="int64", text="string"), "doc_id"
    )


@settings(max_examples=300)
@given(*[st.lists(st.integers(0, 3), max_size=14)] * 2)
def test_alignment_matches_reference_smith_waterman(item, passage):
    score, start, end = align_local(np.array(item), np.array(passage))
    assert (
        score
        == reference_alignment_score(item, passage)
        == reference_alignment_score(item, passage[start:end])
    )


def test_flags_edited_copies_but_not_clean_documents(spread):
    rng = Random(2)
    interleaved = zip(ITEMS[0].split(), words(rng, 40), words(rng, 40))
    contaminated = {
        1: (0, f"{random_text(rng, 40_000)} {ITEMS[0]}"),
        2: (1, ITEMS[1].upper().replace(" ", ",\n")),
        3: (
            2,
            f"{random_text(rng, 50)} {perturb_text(ITEMS[2])} {random_text(rng, 50)}",
        ),
        4: (3, f"{replace_words(rng, ITEMS[0], 8)} {ITEMS[3]}"),
        5: (4, " ".join(ITEMS[4].split()[100:120])),
        6: (1, f"{ITEMS[2]} {ITEMS[1]}"),
    }
    contaminated |= {
        n: (0, f"{random_text(rng, 9)} {ITEMS[0]}") for n in range(100, 160)
    }
    clean = [random_text(rng, 200) for _ in range(100)] + [None, "", "ka lo"]
    clean += [" ".join(ITEMS[0].split()[:8]), " ".join(map(" ".join, interleaved))]
    rows = [(n, text) for n, (_, text) in contaminated.items()] + list(
        enumerate(clean, start=1000)
    )
    rows += [rows[1], (None, ITEMS[0])]

    marked = mark_leaks(
        with_colliding_columns(table(spread, rows), "score"), items(spread)
    ).collect()

    assert len(marked) == len(rows)
    flagged = {row.doc_id: row for row in marked if row.contaminated}
    assert {n: row.item_id for n, row in flagged.items()} == {
        n: i for n, (i, _) in contaminated.items()
    }
    assert flagged[1].score == flagged[2].score == 1 > flagged[3].score > 0.5
    assert (flagged[4].n_items, flagged[2].n_items) == (2, 1)
    assert_colliding_columns_preserved(marked)


def test_short_items_require_exact_phrase_and_common_items_match_weakly(spark):
    # Synthetic items: three rare phrases and two that can occur in any text.
    short_items = ["zorb quix flam wug", "blick dax fep", "toma gorp", "ka lo", "ka"]
    texts = [f"ne {text.title()}!" for text in short_items]
    texts += ["zorb quix flam ne wug", "gorp toma", random_text(Random(3), 5000)]
    docs = table(spark, enumerate(texts))
    benchmark = items(spark, short_items)
    leaks = find_leaks(docs, benchmark).filter("doc_id < 7 OR NOT weak")
    rare_matches = [
        (0, 0, 1.0, 1, 5, False),
        (1, 1, 1.0, 1, 4, False),
        (2, 2, 1.0, 1, 3, False),
    ]
    weak_matches = [
        (3, 3, 1.0, 1, 3, True),
        (3, 4, 1.0, 1, 2, True),
        (4, 4, 1.0, 1, 2, True),
    ]
    assert_same_rows(leaks, rare_matches + weak_matches)
    assert mark_leaks(docs, benchmark).filter("doc_id = 3").first()[2:] == (
        False,
        0,
        None,
        0,
        2,
    )


@pytest.mark.parametrize("slice_bytes", [1 << 20, 1], ids=["broadcast", "joined"])
def test_detects_short_items_regardless_of_leak_frequency(spark, slice_bytes):
    texts = [
        *["ne blick dax fep"] * 300,
        "toma gorp " * 900,
        random_text(Random(3), 5000),
    ]
    benchmark = items(spark, ["blick dax fep", "toma gorp"])
    config = MatchConfig(slice_bytes=slice_bytes)
    clean_df = decontaminate(table(spark, enumerate(texts)), benchmark, config)
    assert_same_rows(clean_df.select("doc_id"), [(301,)])


def test_seeded_search_has_high_recall_against_all_pairs_alignment(spark):
    rng, config = Random(5), MatchConfig()
    questions = [random_text(rng, rng.randint(15, 40)) for _ in range(12)]
    copies = [
        replace_words(rng, item, len(item.split()) * n // 20)
        for item in questions
        for n in range(10)
    ]
    texts = [f"{random_text(rng, 15)} {copy} {random_text(rng, 15)}" for copy in copies]
    expected = {
        (doc_id, item_id)
        for doc_id, text in enumerate(texts)
        for item_id, item_words in enumerate(map(str.split, questions))
        if reference_alignment_score(item_words, text.split())
        >= config.least_points(len(item_words))
    }
    leaks = find_leaks(table(spark, enumerate(texts)), items(spark, questions))
    actual = {row[:2] for row in leaks.collect()}
    assert actual <= expected and len(actual) >= 0.98 * len(expected) > len(texts) / 2


def test_detects_items_in_scripts_without_spaces(spark):
    # Synthetic questions, copied with different punctuation or with one character changed.
    questions = [
        "小明有三个苹果，吃了一个，还剩几个？",
        "日本で一番高い山はどこですか。",
    ]
    texts = [
        "请问小明有三个苹果、吃了一个。还剩几个呢",
        "問日本で一番低い山はどこですか",
        "今天小明去学校",
    ]
    leaks = find_leaks(table(spark, enumerate(texts)), items(spark, questions))
    assert_same_rows(leaks, [(0, 0, 1.0, 2, 17, False), (1, 1, 25 / 28, 1, 15, False)])


def test_multi_slice_benchmark_reports_correct_match_offsets(spark):
    docs = table(spark, [(n, f"one, two {ITEMS[n]}") for n in range(3)])
    leaks = find_leaks(docs, items(spark, ITEMS[:3]), MatchConfig(slice_bytes=300))
    assert_same_rows(leaks, [(n, n, 1.0, 2, 42, False) for n in range(3)])


def test_large_benchmark_finds_same_leaks_in_single_scan(spark, monkeypatch):
    rng = Random(4)
    rows_scanned = spark.sparkContext.accumulator(0)
    # Synthetic items and documents; some documents have duplicate IDs.
    edge_cases = ["toma gorp", "小明有三个苹果，还剩几个？"]
    texts = [
        f"{random_text(rng, 50)} {perturb_text(item)} {random_text(rng, 400)} {item}"
        for item in ITEMS[:5]
    ]
    texts += [
        *edge_cases,
        "",
        "ka lo",
        *[f"{random_text(rng, 9)} {ITEMS[0]}" for _ in range(20)],
    ]
    docs = table(spark, [(n % 25, text) for n, text in enumerate(texts)])
    benchmark = items(spark, ITEMS + edge_cases)
    expected = find_leaks(docs, benchmark).collect()

    def count_rows(batches):
        for batch in batches:
            rows_scanned.add(len(batch))
            yield batch

    monkeypatch.setattr(decontamination, "_HITS_AT_ONCE", 5)
    leaks = find_leaks(
        docs.mapInArrow(count_rows, docs.schema),
        benchmark,
        MatchConfig(slice_bytes=2000),
    )

    assert sorted(leaks.collect()) == sorted(expected) and len(expected) > 30
    assert rows_scanned.value == len(texts)
    assert {row.item_id for row in expected if not row.weak} == {0, 1, 2, 3, 4, 8, 9}
    assert {row.item_id for row in expected if row.weak} == {5}


@pytest.mark.parametrize(
    ("texts", "kept"), [(ITEMS, [2]), ([], [1, 2]), ([None, ""], [1, 2])]
)
def test_drops_only_contaminated_documents(spark, texts, kept):
    docs = with_colliding_columns(table(spark, [(1, ITEMS[0]), (2, None)]))
    assert_same_rows(
        decontaminate(docs, items(spark, texts)), docs.filter(docs.doc_id.isin(kept))
    )


def test_empty_corpus_has_no_leaks(spark):
    assert mark_leaks(table(spark, []), items(spark)).isEmpty()


def test_join_on_skewed_seeds_uses_bounded_memory(monkeypatch):
    # Synthetic benchmark items that all start with the same instruction.
    instruction = " ".join(f"w{n}" for n in range(8))
    questions = [{"item_id": n, "text": f"{instruction} q{n}"} for n in range(200)]
    questions = pa.Table.from_pylist(questions)
    index = decontamination._SeedIndex(
        questions, np.zeros(200 * 9, int), 1 << 20, MatchConfig()
    )
    texts = pa.record_batch({"doc_id": [7], "text": [f"{instruction} " * 500]})
    monkeypatch.setattr(decontamination, "_HITS_AT_ONCE", 10_000)

    tracemalloc.start()
    leaks = pa.Table.from_batches(index.search([texts]))
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()

    assert leaks["item_id"].to_pylist() == list(range(200))
    assert peak < 8 << 20


def test_seed_index_unpickles_without_package_installed(tmp_path):
    script = "import pickle, sys; sys.modules['lotcheck'] = None; pickle.load(sys.stdin.buffer)"
    pickled = cloudpickle.dumps(decontamination._SeedIndex)
    subprocess.run(
        [sys.executable, "-c", script], input=pickled, cwd=tmp_path, check=True
    )
