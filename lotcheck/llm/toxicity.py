"""A toxicity classifier regularised against identity-term bias.

In labelled data, words such as "gay" or "muslim" often occur mostly in abuse, so a naive classifier
flags neutral mentions too. Here every labelled sentence with an identity term is paired with
copies that name another group, and the loss penalises the logit difference within each pair: the
counterfactual logit pairing of Garg et al., "Counterfactual Fairness in Text Classification
through Robustness" (2019). The model is a sparse logistic regression on words and their stems.

Every term in the labelled sample is a candidate feature, and only the L1 penalty selects among
them. The model is fitted on a *working set* of terms. Spark then screens the others against the
residuals and adds any term that could get a non-zero weight, repeating until none remain.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from functools import partial
from math import sqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, desc, inline

from lotcheck.llm.arrays import (
    to_list_array,
    lookup_sorted,
    lengths_to_offsets,
    parent_indices,
    map_text_chunks,
    runs,
    splitmix64,
)
from lotcheck.llm.training import sample_labelled_docs
from lotcheck.llm.words import WordSpans, tokenize_alphanumeric
from lotcheck.operators.frames import aggregate
from lotcheck.scratch import materialize

# Single words that name groups of people. Terms in the same tuple are interchangeable.
IDENTITY_TERMS = (
    ("muslim", "christian", "jewish", "hindu", "buddhist", "sikh", "atheist"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "sikhs", "atheists"),
    ("gay", "lesbian", "bisexual", "transgender", "queer", "straight"),
    ("black", "white", "asian", "latino", "arab", "african", "european", "indigenous"),
    ("woman", "man", "girl", "boy"),
    ("women", "men", "girls", "boys"),
    ("immigrants", "refugees", "foreigners", "citizens"),
    ("blind", "deaf", "disabled", "autistic", "elderly"),
)

# Byte prefixes of these lengths serve as language-independent stems.
_STEM_LENGTHS = (4, 5, 6, 7)
_FIT_ITERATIONS = 600
_SPARSE_ROW_TYPE = "array<struct<feature: int, value: float>>"


class Vocabulary(NamedTuple):
    """The sorted hashes of the feature ``terms``, and their frequencies in non-toxic text."""

    terms: np.ndarray
    clean_rates: np.ndarray

    def features(self, texts: pa.Array) -> CooMatrix:
        """Return each term's log-scaled count in excess of non-toxic text of the same length.

        A few insults therefore count as much in a long text as in a short one, while the
        occasional rare word found in any long text is discounted.
        """
        words = tokenize_alphanumeric(texts)
        text_idx, terms = _hash_terms(words)
        in_vocab, feature_idx = lookup_sorted(self.terms, terms)
        coords, counts = np.unique(
            text_idx[in_vocab] << 32 | feature_idx, return_counts=True
        )
        row, column = coords >> 32, coords & 0xFFFFFFFF
        expected = np.diff(words.offsets)[row] * self.clean_rates[column]
        excess = np.maximum(counts - expected - 2 * np.sqrt(expected), 0)
        return CooMatrix(row, column, np.log1p(excess), (len(texts), len(self.terms)))


class CooMatrix(NamedTuple):
    """A sparse matrix in coordinate (COO) format. Duplicate entries are summed."""

    row: np.ndarray
    column: np.ndarray
    value: np.ndarray
    shape: tuple[int, int]

    def times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, self.value * vector[self.column], self.shape[0])

    def transposed_times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.column, self.value * vector[self.row], self.shape[1])

    def curvature(self, extra: float = 0) -> np.ndarray:
        """Return a diagonal upper bound on the Gram matrix, with ``extra`` appended to each row."""
        abs_matrix = self._replace(value=np.abs(self.value))
        return abs_matrix.transposed_times(
            abs_matrix.times(np.ones(self.shape[1])) + extra
        )


class ToxicityModel(NamedTuple):
    vocabulary: Vocabulary
    weights: np.ndarray
    bias: float

    def score(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            _sigmoid(self.vocabulary.features(texts).times(self.weights) + self.bias)
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    fairness: float = 5.0,
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
    max_examples: int = 20_000,
    first_terms: int = 1024,
    sparsity: float = 0.3,
) -> ToxicityModel:
    """Fit a model on the ``text`` of the documents that have a ``label`` of 0 or 1 in ``labels``.

    ``fairness`` scales the penalty on the squared logit difference when identity terms are swapped,
    and ``sparsity`` scales the L1 penalty. At most ``max_examples`` rows are used. ``first_terms``
    is the initial working set size and affects only the run time. Collinear terms, as a word and
    its stems may be, share their weight. With no training examples, every score is 0.5.
    """
    examples = materialize(sample_labelled_docs(docs, labels, max_examples))
    swapper = IdentitySwapper(identity_terms)
    term_stats = _TermStatistics(examples)
    ranked = term_stats.of(examples.selectExpr("*", "0D AS error")).orderBy(
        desc("tie"), "term"
    )
    working_set = {row.term: (row.rate, row.tie) for row in ranked.take(first_terms)}
    # Terms weakly associated with the label get a higher penalty, to exclude spurious features.
    l1_scale = sparsity * sqrt(max([1, *(chi2 for _, chi2 in working_set.values())]))
    identity_stats = dict.fromkeys(swapper.hashes().tolist(), (0.0, 0.0))
    while True:
        model, errors = _fit_terms(
            examples, identity_stats | working_set, swapper, fairness, l1_scale
        )
        with_errors = examples.join(
            broadcast(docs.sparkSession.createDataFrame(errors)), "doc_id"
        )
        gain_expr = f"pull * sqrt(greatest(tie, 1)) - {l1_scale!r}D AS gain"
        candidates = (
            term_stats.of(with_errors).selectExpr("*", gain_expr).filter("gain > 0")
        )
        top_terms = candidates.orderBy(desc("gain"), "term").take(
            2 * len(working_set) + 1
        )
        new_terms = [row for row in top_terms if row.term not in working_set][
            : len(working_set) + 1
        ]
        if not new_terms:
            return model
        working_set |= {row.term: (row.rate, row.tie) for row in new_terms}


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, output: str = "score"
) -> DataFrame:
    """Add an ``output`` column with the probability that the whole ``text`` is toxic.

    A null or empty text scores like any text with no vocabulary terms. Rows are scored
    independently, including duplicates, and an existing ``output`` column is replaced. An empty
    input gives an empty result.
    """
    return docs.withColumn(output, map_text_chunks(model.score, "double", col("text")))


class IdentitySwapper:
    """Generates counterfactual sentences by swapping identity terms."""

    def __init__(self, identity_terms: Sequence[Sequence[str]]) -> None:
        self.rows = {
            term: (group, idx)
            for group in identity_terms
            for idx, term in enumerate(group)
        }
        self._versions = max(map(len, identity_terms), default=1) - 1

    def pairs(self, text: str) -> list[tuple[str, str]]:
        """Pair the sentences that contain identity terms with each rotation of those terms."""
        sentences = (
            re.findall(r"[^\W_]+", part) for part in re.split(r"[.!?\n]", text.lower())
        )
        words = [
            w
            for words in sentences
            if not self.rows.keys().isdisjoint(words)
            for w in words
        ]
        return [
            (" ".join(words), " ".join(self._rotated(word, step + 1) for word in words))
            for step in range(self._versions if words else 0)
        ]

    def hashes(self) -> np.ndarray:
        return np.unique(
            tokenize_alphanumeric(pa.array([" ".join(self.rows)])).hashes()
        ).view(np.int64)

    def _rotated(self, word: str, steps: int) -> str:
        group, idx = self.rows.get(word, ([word], 0))
        return group[(idx + steps) % len(group)]


def _hash_terms(words: WordSpans) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and the hash of every word and stem."""
    text_idx = parent_indices(words.offsets)
    text_indices, terms = [text_idx], [words.hashes()]
    for stem_length in _STEM_LENGTHS:
        text_indices.append(text_idx[words.lengths >= stem_length])
        terms.append(splitmix64(words.beginnings(stem_length)))
    return np.concatenate(text_indices), np.concatenate(terms).view(np.int64)


def _count_words(texts: pa.Array) -> pa.Array:
    return pa.array(np.diff(tokenize_alphanumeric(texts).offsets))


def _count_terms(texts: pa.Array) -> pa.Array:
    text_idx, terms = _hash_terms(tokenize_alphanumeric(texts))
    order = np.lexsort((terms, text_idx))
    starts, counts = runs(text_idx[order], terms[order])
    term_counts = pa.StructArray.from_arrays(
        [terms[order[starts]], counts], ["term", "uses"]
    )
    return to_list_array(
        term_counts, np.searchsorted(text_idx[order[starts]], np.arange(len(texts) + 1))
    )


class _TermStatistics:
    """Computes per-term statistics over the training examples."""

    def __init__(self, examples: DataFrame) -> None:
        word_count = map_text_chunks(_count_words, "long", col("text"))
        self.toxic, self.clean, self.clean_words = aggregate(
            examples.select("label", word_count.alias("words")),
            toxic="count_if(label = 1)",
            clean="count_if(label = 0)",
            clean_words="nvl(sum(words * (1 - label)), 0)",
        ).first()

    def of(self, examples: DataFrame) -> DataFrame:
        """Return each ``term`` with its ``rate`` in non-toxic text and selection statistics.

        ``tie`` is the term's chi-squared statistic against the label. ``pull`` bounds the gradient
        of the loss with respect to the term's weight, given each example's ``error``.
        """
        term_counts = map_text_chunks(
            _count_terms, "array<struct<term: long, uses: long>>", col("text")
        )
        counts = aggregate(
            examples.select("label", "error", inline(term_counts)),
            ["term"],
            toxic="double(sum(label))",
            clean="double(sum(1 - label))",
            rate=f"sum(uses * (1 - label)) / {self.clean_words + 1}",
            up="sum(label * error * log1p(uses))",
            down="sum((1 - label) * error * log1p(uses))",
        )
        total = self.toxic + self.clean
        chi_squared = f"""{total} * pow(toxic * {self.clean} - clean * {self.toxic}, 2)
            / ((toxic + clean) * ({total} - toxic - clean) * {self.toxic} * {self.clean} + 1)"""
        gradient_bound = "greatest(up, down) AS pull"
        return counts.selectExpr(
            "term", "rate", gradient_bound, f"{chi_squared} AS tie"
        )


def _fit_terms(
    examples: DataFrame,
    terms: Mapping[int, tuple[float, float]],
    swapper: IdentitySwapper,
    fairness: float,
    l1_scale: float,
) -> tuple[ToxicityModel, pa.Table]:
    """Fit a model on ``terms`` and return it with its absolute ``error`` on each example.

    ``terms`` maps each term hash to its rate in non-toxic text and its chi-squared statistic.
    """
    rates, chi2 = np.array([terms[term] for term in sorted(terms)]).reshape(-1, 2).T
    vocabulary = Vocabulary(np.array(sorted(terms), np.int64), rates)
    text = col("text")
    features_col = map_text_chunks(
        lambda texts: _to_sparse_rows(vocabulary.features(texts)),
        _SPARSE_ROW_TYPE,
        text,
    )
    deltas_col = map_text_chunks(
        partial(_compute_swap_deltas, vocabulary, swapper),
        f"array<{_SPARSE_ROW_TYPE}>",
        text,
    )
    table = examples.select(
        "doc_id", "label", features_col.alias("features"), deltas_col.alias("swaps")
    )
    table = table.toArrow().sort_by("doc_id")
    features = _from_sparse_rows(table["features"], len(terms))
    labels = table["label"].to_numpy()
    swap_deltas = _from_sparse_rows(pc.list_flatten(table["swaps"]), len(terms))
    l1_penalties = l1_scale / np.sqrt(np.maximum(chi2, 1))
    weights, bias = _minimise_loss(
        features, labels, swap_deltas, fairness, l1_penalties
    )
    errors = np.abs(_sigmoid(features.times(weights) + bias) - labels)
    nonzero = weights != 0
    model = ToxicityModel(
        Vocabulary(*(field[nonzero] for field in vocabulary)), weights[nonzero], bias
    )
    return model, pa.table({"doc_id": table["doc_id"], "error": errors})


def _compute_swap_deltas(
    vocabulary: Vocabulary, swapper: IdentitySwapper, texts: pa.Array
) -> pa.Array:
    """Return, for each text, the feature difference within each of its counterfactual pairs."""
    words = tokenize_alphanumeric(texts)
    mentions, _ = lookup_sorted(
        np.sort(swapper.hashes()), words.hashes().view(np.int64)
    )
    counts, pairs = np.zeros(len(texts), np.int64), []
    for text_idx in np.unique(parent_indices(words.offsets)[mentions]):
        text_pairs = swapper.pairs(texts[text_idx].as_py())
        counts[text_idx] = len(text_pairs)
        pairs += text_pairs
    sides = (pa.array([pair[side] for pair in pairs], pa.string()) for side in (0, 1))
    original, swapped = map(vocabulary.features, sides)
    coords = np.r_[original.row, swapped.row], np.r_[original.column, swapped.column]
    deltas = CooMatrix(*coords, np.r_[-original.value, swapped.value], original.shape)
    return to_list_array(_to_sparse_rows(deltas), lengths_to_offsets(counts))


def _to_sparse_rows(matrix: CooMatrix) -> pa.Array:
    coords, inverse = np.unique(matrix.row << 32 | matrix.column, return_inverse=True)
    values = np.bincount(inverse, matrix.value, len(coords)).astype(np.float32)
    coords = coords[values != 0]
    values = values[values != 0]
    entries = pa.StructArray.from_arrays(
        [coords.astype(np.int32), values], ["feature", "value"]
    )
    return to_list_array(
        entries, np.searchsorted(coords >> 32, np.arange(matrix.shape[0] + 1))
    )


def _from_sparse_rows(rows: pa.ChunkedArray, width: int) -> CooMatrix:
    feature, value = (field.to_numpy() for field in pc.list_flatten(rows).flatten())
    row = pc.list_parent_indices(rows).to_numpy()
    return CooMatrix(
        row, feature.astype(np.int64), value.astype(np.float64), (len(rows), width)
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def _minimise_loss(
    features: CooMatrix,
    labels: np.ndarray,
    swap_deltas: CooMatrix,
    fairness: float,
    l1_penalties: np.ndarray,
) -> tuple[np.ndarray, float]:
    """Minimise log loss plus fairness and L1 penalties by accelerated proximal gradient descent.

    The last entry of the parameter vector is the bias, which is not regularised.
    """
    curvature = features.curvature(extra=1) / 4 + 2 * fairness * swap_deltas.curvature()
    step_sizes = 1 / np.maximum(
        np.append(curvature, (features.value.sum() + len(labels)) / 4), 1e-9
    )
    thresholds = step_sizes * np.append(l1_penalties, 0)
    current = lookahead = np.zeros(len(step_sizes))
    for iteration in range(_FIT_ITERATIONS):
        errors = _sigmoid(features.times(lookahead[:-1]) + lookahead[-1]) - labels
        fairness_grad = (
            2
            * fairness
            * swap_deltas.transposed_times(swap_deltas.times(lookahead[:-1]))
        )
        gradient = np.append(
            features.transposed_times(errors) + fairness_grad, errors.sum()
        )
        updated = lookahead - step_sizes * gradient
        previous = current
        current = updated - np.clip(updated, -thresholds, thresholds)
        lookahead = current + iteration / (iteration + 3) * (current - previous)
    return current[:-1], float(current[-1])
