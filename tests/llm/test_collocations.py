from __future__ import annotations

import re
from collections import Counter, defaultdict
from random import Random

import pytest

from lotcheck.llm.collocations import mine_collocations, rank_collocations
from lotcheck.llm.de_bruijn import build_graph, compute_phrase_counts
from lotcheck.llm.pieces import build_weighted_segments
from tests.compare import assert_same_rows
from tests.llm.corpus import fail_first_attempt, table, with_colliding_columns


def iter_ngrams(words, max_n):
    sizes = range(1, max_n + 1)
    return (
        tuple(words[i : i + size])
        for size in sizes
        for i in range(len(words) - size + 1)
    )


def brute_force(docs, max_words=5, min_count=100, percent=100):
    counts = defaultdict(Counter)
    for lang, text in docs:
        for segment in re.split(
            r"[.,;:!?\n-\r]", (text or "").encode().lower().decode()
        ):
            words = re.findall(r"[^ \t]+", segment)
            counts["und" if lang is None else lang].update(
                iter_ngrams(words, max_words)
            )
    for lang, freq in counts.items():
        n = sum(count for phrase, count in freq.items() if len(phrase) == 1)
        candidates = {
            phrase
            for phrase, count in freq.items()
            if len(phrase) > 1 and count >= min_count
        }
        subsumed = {
            subphrase
            for candidate in candidates
            for subphrase in iter_ngrams(candidate, len(candidate) - 1)
            if 100 * freq[candidate] >= percent * freq[subphrase]
        }
        rows = []
        for p in candidates - subsumed:
            score, k = min(
                (1000 * freq[p] * n // (freq[p[:k]] * freq[p[k:]]), k)
                for k in range(1, len(p))
            )
            rows.append((" ".join(p), freq[p], freq[p[:k]], freq[p[k:]], n, score, k))
        rows.sort(key=lambda row: (-row[5], -row[1], row[0].encode()))
        yield from ((lang, rank, *row) for rank, row in enumerate(rows, 1))


def make_synthetic_corpus():
    rng = Random(3)
    idioms = [
        "kick the Bucket",
        "once in a blue moon or so",
        "La\tla  la la la la la",
        "É\xa0É é",
    ]
    parts = [*idioms, *"the a in of so Or moon".split(), *".,;:!?\n\v\f\r"]

    def make_text():
        return " ".join(
            rng.choice([*parts, f"w{rng.randrange(500)}"]) for _ in range(60)
        )

    docs = [
        (rng.choice(["en", "en", "fr", "und", None, ""]), make_text())
        for _ in range(90)
    ]
    edge_cases = [
        ("en", None),
        ("xx", ""),
        ("yy", " .\t"),
        ("en", "to and fro " * 9000),
    ]
    return docs + docs[:5] + edge_cases


@pytest.mark.parametrize(
    ("max_words", "min_count", "percent", "sieve_bits"),
    [(5, 6, 100, 1 << 20), (2, 3, 60, 64)],
)
def test_ranking_matches_brute_force(spread, max_words, min_count, percent, sieve_bits):
    rows = make_synthetic_corpus()
    docs = table(spread, rows, lang="string", text="string")
    docs = with_colliding_columns(fail_first_attempt(docs), "seed", "phrase", "weight")
    result = mine_collocations(docs, max_words, min_count, percent, sieve_bits)
    assert_same_rows(result, brute_force(rows, max_words, min_count, percent))


def test_graph_compacts_unary_paths_and_preserves_phrase_counts(spark):
    long_text = " ".join(f"w{n}" for n in range(5000))
    weights = {
        "a b c d e f g": 2,
        "x d e f y": 1,
        "a b c": 4,
        "r r r r": 1,
        "d e": 1,
        "e": 7,
    }
    weights[long_text] = 3
    rows = [("en", text, len(text.split()), weight) for text, weight in weights.items()]
    segments = table(
        spark, rows, lang="string", text="string", size="int64", weight="int64"
    )
    graph = build_graph(segments, 3)

    paths = {row.text: row.weight for row in graph.paths.collect()}
    short_paths = {
        "a b c": 6,
        "b c d e": 2,
        "d e f": 3,
        "e f g": 2,
        "x d e": 1,
        "e f y": 1,
        "r r r": 2,
    }
    assert paths.items() > short_paths.items() and len(paths) == len(short_paths) + 2

    expected = Counter()
    for text, weight in weights.items():
        expected[""] += weight * len(text.split())
        for phrase in iter_ngrams(text.split(), 3):
            expected[" ".join(phrase)] += weight
    assert_same_rows(
        compute_phrase_counts(graph).select("phrase", "count"), expected.items()
    )


def test_graph_excludes_random_sequences_of_frequent_bigrams(spark):
    rng, idiom = Random(6), "as the crow flies by"
    texts = [
        " ".join(rng.choices("abcdefghijkl", k=200)) + f" {idiom}" for _ in range(100)
    ]
    docs = table(spark, [("en", text) for text in texts], lang="string", text="string")
    graph = build_graph(build_weighted_segments(docs, node_words=4, min_count=100), 5)
    assert graph.paths.collect() == [("en", idiom, 100)]


def test_scores_are_exact_beyond_64_bits_and_subsumed_phrases_are_dropped(spark):
    n = 10**14 + 7
    left = 3 * 10**12 + 1
    right = 7 * 10**12 + 3
    joint = 10**12 + 9
    counts = {"": n, "x": left, "y": right, "x y": joint, "y x": 1000, "x y x": 900}
    rows = [
        ("en", phrase, len(phrase.split()), count) for phrase, count in counts.items()
    ]
    counts_df = table(
        spark, rows, lang="string", phrase="string", size="int32", count="int64"
    )
    scores = dict(
        rank_collocations(counts_df, absorbed_at_pct=90)
        .select("phrase", "score")
        .collect()
    )
    assert scores == {"x y": 1000 * joint * n // (left * right), "x y x": 0}


def test_empty_corpus_returns_no_phrases(spark):
    result = mine_collocations(table(spark, [], lang="string", text="string"))
    assert result.columns[:3] == ["lang", "rank", "phrase"] and not result.collect()
