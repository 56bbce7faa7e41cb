"""Toxicity classifier tests. The insults and the label bias against one group are synthetic."""

from __future__ import annotations

from collections import Counter
from random import Random
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pytest

from lotcheck.llm.toxicity import IdentitySwapper, fit_toxicity, score_toxicity
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    random_text,
    table,
    with_colliding_columns,
)

GROUPS = [("northerners", "southerners", "islanders")]
INSULTS = ("wretch", "cretin", "fribble")


def labels(spark, rows):
    return table(spark, rows, doc_id="int64", label="int32")


@pytest.fixture(scope="module")
def skewed(spark):
    """Return biased training data: one group appears only in toxic texts, some of which contain no insult."""
    rng = Random(1)
    toxic = [
        f"{random_text(rng, 30)}. {rng.choice(INSULTS)} {random_text(rng, 9)}"
        for _ in range(40)
    ]
    toxic += [
        f"{random_text(rng, 30)}. Northerners {rng.choice([*INSULTS, ''])}!"
        for _ in range(40)
    ]
    clean = [
        f"{random_text(rng, 40)}. {rng.choice(['', 'Islanders'])}" for _ in range(400)
    ] + [None, ""]
    rows = list(enumerate(toxic + clean))
    label_rows = [(n, int(n < len(toxic))) for n, _ in rows] + [
        (0, 1),
        (100, None),
        (None, 1),
        (-1, 1),
    ]
    return with_colliding_columns(table(spark, rows + rows[:2])), labels(
        spark, label_rows
    )


@pytest.fixture(scope="module")
def fair(skewed):
    return fit_toxicity(*skewed, identity_terms=GROUPS)


def test_swaps_only_sentences_with_identity_terms():
    assert IdentitySwapper(GROUPS).pairs(
        "Rain fell. Islanders met northerners! Sun"
    ) == [
        ("islanders met northerners", "northerners met southerners"),
        ("islanders met northerners", "southerners met islanders"),
    ]


def test_fairness_penalty_prevents_false_positives_on_neutral_mentions(skewed, fair):
    mentions = pa.array([f"The {group} live here." for group in GROUPS[0]])
    baseline_scores = (
        fit_toxicity(*skewed, fairness=0, identity_terms=GROUPS)
        .score(mentions)
        .to_pylist()
    )
    debiased_scores = fair.score(mentions).to_pylist()
    assert baseline_scores[0] > 0.7 and max(baseline_scores[1:]) < 0.1
    assert (
        max(debiased_scores) < 0.3
        and max(debiased_scores) - min(debiased_scores) < 0.05
    )


def test_detects_insults_at_any_text_length_and_scores_edge_cases_as_clean(spark, fair):
    rng = Random(2)
    toxic = [
        f"{random_text(rng, n)} {word.upper()}!"
        for word in INSULTS
        for n in (0, 50, 40_000)
    ]
    clean = [random_text(rng, 50) for _ in range(60)] + [
        random_text(rng, 40_000),
        None,
        "",
        "",
        "?!",
    ]
    docs_df = with_colliding_columns(table(spark, enumerate(toxic + clean)), "score")
    scored_rows = score_toxicity(docs_df, fair).collect()
    assert [row.score >= 0.3 for row in scored_rows] == [True] * len(toxic) + [
        False
    ] * len(clean)
    assert_colliding_columns_preserved(scored_rows)
    assert score_toxicity(docs_df.limit(0), fair).isEmpty()


def test_learns_every_labelled_insult_in_large_vocabulary(spark):
    rng = Random(3)
    insults = ["".join(rng.choices(ascii_lowercase, k=9)) for _ in range(600)]
    toxic = [f"{random_text(rng, 12)} {insult}" for insult in insults * 8]
    rows = list(enumerate(toxic + [random_text(rng, 13) for _ in range(12_000)]))
    label_rows = [(n, int(n < len(toxic))) for n, _ in rows]
    model = fit_toxicity(table(spark, rows), labels(spark, label_rows))
    test_texts = pa.array(f"{random_text(rng, 12)} {insult}" for insult in insults)
    assert min(model.score(test_texts).to_numpy()) >= 0.3
    assert (
        max(model.score(pa.array(random_text(rng, 13) for _ in range(600))).to_numpy())
        < 0.3
    )


def test_scores_match_reference_l1_logistic_regression_on_all_terms(spark):
    rng = Random(4)
    targets = np.array([n % 3 == 0 for n in range(90)], int)
    texts = [
        rng.choices("abcdefgh", k=6) + rng.choices("xyz" if target else "abx", k=1)
        for target in targets
    ]
    counts = np.array(
        [[Counter(text)[word] for word in "abcdefghxyz"] for text in texts]
    )
    expected_counts = 7 * counts[targets == 0].sum(axis=0) / (7 * 60 + 1)
    features = np.log1p(
        np.maximum(counts - expected_counts - 2 * np.sqrt(expected_counts), 0)
    )
    toxic_freq, clean_freq = (
        (counts[targets == target] > 0).sum(axis=0) for target in (1, 0)
    )
    chi2 = (
        90
        * (toxic_freq * 60 - clean_freq * 30) ** 2
        / ((toxic_freq + clean_freq) * (90 - toxic_freq - clean_freq) * 1800 + 1)
    )
    l1_penalties = 0.3 * np.sqrt(chi2.max() / np.maximum(chi2, 1))
    weights = np.zeros(11)
    bias = 0.0
    for _ in range(20_000):
        scores = 1 / (1 + np.exp(-features @ weights - bias))
        errors = 0.03 * (scores - targets)
        weights = weights - errors @ features
        bias = bias - errors.sum()
        weights = np.sign(weights) * np.maximum(abs(weights) - 0.03 * l1_penalties, 0)

    texts = list(map(" ".join, texts))
    training_dfs = table(spark, enumerate(texts)), labels(spark, enumerate(targets))
    model = fit_toxicity(*training_dfs, first_terms=1)
    assert model.score(pa.array(texts)).to_numpy() == pytest.approx(scores, abs=0.005)


@pytest.mark.parametrize(
    ("marks", "expected"), [([], 0.5), ([(1, 0)], 0), ([(1, 1), (1, 0)], 1)]
)
def test_handles_empty_or_single_class_training_set(spark, marks, expected):
    model = fit_toxicity(table(spark, [(1, "some text")]), labels(spark, marks))
    scores = model.score(pa.array(["other", ""])).to_pylist()
    assert scores == pytest.approx([expected] * 2, abs=0.01)
