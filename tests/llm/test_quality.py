"""Quality classifier tests. Low-quality text is synthetic: all caps, symbols, or one repeated word."""

from __future__ import annotations

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from lotcheck.llm.quality import (
    QualityModel,
    _term_weights,
    fit_quality,
    filter_by_quality,
    score_quality,
)
from lotcheck.llm.training import sample_labelled_docs
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    random_text,
    table,
    with_colliding_columns,
)

CORRUPTIONS = (
    lambda text: text.upper().replace(" ", "!! "),
    lambda text: text.replace(" ", " | "),
    lambda text: f"{text.split()[0]} " * len(text.split()),
)


def make_labeled_examples(rng, count):
    texts = [random_text(rng, rng.randint(10, 200)) for _ in range(count)]
    return [
        (n, t, 1) if n % 4 else (n, rng.choice(CORRUPTIONS)(t), 0)
        for n, t in enumerate(texts)
    ]


def labelled(spark, rows):
    labelled_df = table(spark, rows, doc_id="int64", text="string", label="int32")
    return with_colliding_columns(labelled_df), labelled_df


@pytest.fixture(scope="module")
def model(spark):
    rows = make_labeled_examples(Random(1), 300)
    rows += [(900, None, 0), (901, "", 1), (902, "a", None), (None, "b", 1)]
    return fit_quality(*labelled(spark, rows + rows[:5]), max_examples=250)


def test_classifies_held_out_and_edge_case_texts(spark, model):
    rng = Random(2)
    rows = make_labeled_examples(rng, 200) + [
        (200, None, 0),
        (201, " ", 0),
        (202, random_text(rng, 40_000), 1),
    ]
    rows += [
        (203, random_text(rng, 300) + CORRUPTIONS[0](random_text(rng, 40_000)), 0),
        rows[1],
    ]
    docs_df = with_colliding_columns(table(spark, rows), "score")

    scored_rows = score_quality(docs_df, model).collect()

    assert len(model.labels) == 250
    assert [int(row.score >= 0.3) for row in scored_rows] == [
        label for _, _, label in rows
    ]
    assert_colliding_columns_preserved(scored_rows)
    expected_df = docs_df.filter(
        docs_df.doc_id.isin([n for n, _, label in rows if label])
    )
    assert_same_rows(filter_by_quality(docs_df, model, 0.3), expected_df)
    assert score_quality(docs_df.limit(0), model).isEmpty()


def test_knn_vote_is_weighted_by_similarity_and_includes_ties():
    cosines = np.array([1.0, 0.9, 0.9, 0.5, -1.0])
    vectors = np.column_stack((cosines, np.sqrt(1 - cosines**2)))
    knn_model = QualityModel(
        np.eye(2), vectors, np.array([0, 1, 1, 1, 1]), neighbours=2
    )
    assert knn_model.vote(np.array([[1.0, 0.0]])) == pytest.approx(
        2 * 0.9**8 / (1 + 2 * 0.9**8)
    )


def test_sample_is_independent_of_partitioning(spark):
    docs_df, labels_df = labelled(spark, make_labeled_examples(Random(3), 60))
    repartitioned_sample = sample_labelled_docs(docs_df, labels_df.repartition(5), 9)
    assert_same_rows(sample_labelled_docs(docs_df, labels_df, 9), repartitioned_sample)


def test_scores_match_reference_svd_and_brute_force_knn(spark):
    rng = Random(4)
    rows = [
        (n, text, label ^ (n % 5 == 0))
        for n, text, label in make_labeled_examples(rng, 60)
    ]
    train_texts, test_texts = (
        pa.array(row[1] for row in examples)
        for examples in (rows, make_labeled_examples(rng, 300))
    )
    idf = 1 + np.log(61 / (1 + (_term_weights(train_texts) > 0).sum(axis=0)))

    def l2_normalize(vectors):
        return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)

    components = (
        np.linalg.svd(
            l2_normalize(_term_weights(train_texts) * idf), full_matrices=False
        )
        .Vh[:10]
        .T
    )
    train_vectors, test_vectors = (
        l2_normalize(_term_weights(texts) * idf @ components)
        for texts in (train_texts, test_texts)
    )
    expected = []
    for vector in test_vectors:
        votes = sorted(
            (vector @ train_vector, row[2])
            for train_vector, row in zip(train_vectors, rows)
        )[-5:]
        expected.append(
            np.average(
                [label for _, label in votes],
                weights=[cosine**8 for cosine, _ in votes],
            )
        )
    fitted_model = fit_quality(*labelled(spark, rows), dimensions=10, neighbours=5)
    # Near ties for the k-th neighbour can resolve either way in single precision.
    assert (
        np.mean(abs(fitted_model.score(test_texts).to_numpy() - expected) < 0.01) > 0.97
    )


def test_empty_training_set_gives_neutral_scores_and_filter_logs_warning(spark, caplog):
    model = fit_quality(*labelled(spark, []))
    assert model.score(pa.array(["text", ""])).to_pylist() == [0.5, 0.5]
    assert filter_by_quality(
        table(spark, enumerate(["a", None, " "])), model, 0.3
    ).collect() == [(0, "a")]
    assert "no document has a quality label" in caplog.text
