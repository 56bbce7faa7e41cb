from __future__ import annotations

from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lotcheck.llm.language import (
    SuffixAutomaton,
    count_phrases,
    fit_languages,
    identify_languages,
    build_suffix_automaton,
)
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    random_text,
    table,
    with_colliding_columns,
)

# Two of the synthetic languages share an alphabet and differ only in character order.
LANGUAGES = {
    "aa": ("ka", "lo", "mi", "sun"),
    "bb": ("ak", "ol", "im", "nus"),
    "cc": ("東", "京", "語"),
}


def labelled(spark, rows):
    return table(spark, rows, lang="string", text="string")


def greedy_parse(sample, text):
    num_phrases, current = bool(text), ""
    for char in text:
        if current + char in sample:
            current += char
        else:
            num_phrases = num_phrases + 1
            current = char if char in sample else ""
    return num_phrases


@settings(max_examples=100)
@given(
    st.text("abc", min_size=1, max_size=40),
    st.lists(st.text("abcd", max_size=50), max_size=4),
)
def test_phrase_counts_match_reference_greedy_parse(sample, texts):
    texts = [*texts, "", "".join(texts) * 9]
    automaton = SuffixAutomaton(
        "x", len(sample), build_suffix_automaton(sample.encode())
    )
    expected = [greedy_parse(sample, text) for text in texts]
    assert count_phrases([automaton], pa.array(texts)).tolist() == [expected]


@pytest.mark.parametrize(
    "sample", ["a" * 7, "ab" * 700, "".join(Random(2).choices("abc", k=3000))], ids=len
)
def test_phrase_counts_are_exact_for_long_matches_and_unsynchronized_parses(sample):
    texts = [sample, sample * 3, "a" * 5000, "c" + "ab" * 4000, sample[::-1] * 2]
    automaton = SuffixAutomaton(
        "x", len(sample), build_suffix_automaton(sample.encode())
    )
    expected = [greedy_parse(sample, text) for text in texts]
    assert (
        count_phrases([automaton], pa.array(texts)).tolist() == [expected]
        and expected[0] == 1
    )


def test_identifies_unseen_and_edge_case_texts_despite_class_imbalance(spread):
    rng = Random(1)
    sizes = {"aa": 300, "bb": 4, "cc": 20}
    train_rows = [
        (lang, random_text(rng, 60, LANGUAGES[lang]))
        for lang, size in sizes.items()
        for _ in range(size)
    ]
    train_rows += [(None, "unlabelled"), ("dd", None), ("dd", "123")]
    automata = fit_languages(
        with_colliding_columns(labelled(spread, train_rows)), 50, sample_chars=4096
    )
    assert [automaton.language for automaton in automata] == list(LANGUAGES)

    rows = [
        (lang, random_text(rng, 8, LANGUAGES[lang]).title())
        for lang in [*LANGUAGES] * 30
    ]
    rows += [
        (
            "bb",
            random_text(rng, 3000, LANGUAGES["aa"])
            + random_text(rng, 40_000, LANGUAGES["bb"]),
        )
    ]
    rows += [("und", text) for text in (None, "", " 12 - 3 ", "“…” 🌱")] + rows[:1]
    docs = with_colliding_columns(labelled(spread, rows), "score")
    predictions = identify_languages(docs, automata).collect()

    assert [row.lang_pred for row in predictions] == [lang for lang, _ in rows]
    assert all(
        row.score == 0 if row.lang == "und" else 0.5 < row.score <= 1
        for row in predictions
    )
    assert_colliding_columns_preserved(predictions)
    assert identify_languages(docs.limit(0), automata).isEmpty()


def test_breaks_ties_alphabetically_and_enforces_max_languages(spark):
    tied_docs = labelled(spark, [("b", "same text"), ("a", "same text")])
    assert identify_languages(tied_docs, fit_languages(tied_docs)).first()[2:] == (
        "a",
        0.5,
    )
    with pytest.raises(ValueError, match="more than 1 lang"):
        fit_languages(tied_docs, max_languages=1)


def test_empty_training_set_predicts_undetermined(spark):
    automata = fit_languages(labelled(spark, []))
    assert identify_languages(table(spark, [(1, "text")]), automata).first()[2:] == (
        "und",
        0,
    )
