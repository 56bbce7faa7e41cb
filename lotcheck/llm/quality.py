"""Score document quality by k-nearest-neighbour voting in a latent semantic (LSA) space.

A text is represented as a bag of hashed terms: its words and its word shapes, which generalize to
unlabelled vocabulary and languages. The leading singular vectors of the labelled texts' TF-IDF
matrix span the latent space. The labelled vectors are broadcast, every document is compared with
all of them, block by block, and its nearest neighbours cast similarity-weighted votes.
"""

from __future__ import annotations

import logging
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from lotcheck.llm.arrays import parent_indices, map_text_chunks
from lotcheck.llm.training import sample_labelled_docs
from lotcheck.llm.words import lower_ascii, tokenize_whitespace

log = logging.getLogger(__name__)

# Character classes for word shapes. Class 0 is lower-case letters and all non-ASCII bytes.
_CHAR_CLASSES = (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b".,;:",
    b"!?",
    b"\"'()-",
    b"#$%&*+/<=>@[\\]^_`{|}~",
)
_CHAR_CLASS_BY_BYTE = sum(
    np.isin(np.arange(256), list(chars)) * n for n, chars in enumerate(_CHAR_CLASSES, 1)
)
_NUM_SHAPE_TERMS = 2 * (len(_CHAR_CLASSES) + 1) ** 3
_NUM_WORD_TERMS = 768
_NUM_TERMS = _NUM_SHAPE_TERMS + _NUM_WORD_TERMS

_DOCUMENTS_PER_BLOCK = 128


class QualityModel(NamedTuple):
    """A k-NN classifier. ``projection`` maps terms to the latent space; ``vectors`` and ``labels``
    are the training examples in that space."""

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    neighbours: int

    def score(self, texts: pa.Array) -> pa.Array:
        embeddings = _l2_normalize(_term_weights(texts) @ self.projection)
        blocks = np.split(
            embeddings,
            range(_DOCUMENTS_PER_BLOCK, len(embeddings), _DOCUMENTS_PER_BLOCK),
        )
        return pa.array(np.concatenate([self.vote(block) for block in blocks]))

    def vote(self, block: np.ndarray) -> np.ndarray:
        """Score a block of unit vectors from their exact cosine similarity to all examples."""
        if not len(self.labels):
            return np.full(len(block), 0.5)
        similarities = block @ self.vectors.T
        k = min(self.neighbours, len(self.labels))
        kth_similarity = np.partition(similarities, -k, axis=1)[:, [-k]]
        doc_indices, neighbour_indices = np.nonzero(
            similarities >= np.maximum(kth_similarity, 1e-6)
        )
        # The exponent lets a few close neighbours outweigh many distant ones.
        weights = similarities[doc_indices, neighbour_indices].astype(np.float64) ** 8
        total_votes = np.bincount(doc_indices, weights, len(block))
        positive_votes = np.bincount(
            doc_indices, weights * self.labels[neighbour_indices], len(block)
        )
        return np.divide(
            positive_votes, total_votes, out=np.zeros(len(block)), where=total_votes > 0
        )


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 6000,
    dimensions: int = 48,
    neighbours: int = 15,
) -> QualityModel:
    """Fit a model on the ``text`` of the documents that have a ``label`` of 0 or 1 in ``labels``.

    At most ``max_examples`` are used, which bounds the training cost and the broadcast size.
    """
    terms = map_text_chunks(_pack_term_weights, "binary", col("text")).alias("terms")
    sample = sample_labelled_docs(docs, labels, max_examples)
    examples = sorted(sample.select("doc_id", "label", terms).collect())
    tf_rows = [np.frombuffer(example.terms, np.float16) for example in examples]
    doc_freq = sum((tf > 0 for tf in tf_rows), np.zeros(_NUM_TERMS, np.float32))
    (used_terms,) = doc_freq.nonzero()
    idf = 1 + np.log((1 + len(tf_rows)) / (1 + doc_freq[used_terms]))
    tfidf = np.empty((len(tf_rows), len(used_terms)), np.float32)
    for tfidf_row, tf in zip(tfidf, tf_rows):
        tfidf_row[:] = _l2_normalize(tf[used_terms] * idf)

    _, eigenvectors = np.linalg.eigh(tfidf.T @ tfidf)
    components = eigenvectors[:, ::-1][:, : min(dimensions, len(tf_rows))].copy()
    projection = np.zeros((_NUM_TERMS, components.shape[1]), np.float32)
    projection[used_terms] = idf[:, None] * components
    example_labels = np.array([example.label for example in examples])
    return QualityModel(
        projection, _l2_normalize(tfidf @ components), example_labels, neighbours
    )


def score_quality(
    docs: DataFrame, model: QualityModel, output_column: str = "score"
) -> DataFrame:
    """Add ``output_column``: the weighted fraction of label 1 among each full ``text``'s neighbours.

    All neighbours tied for last place vote. A text that is null, has no words or is similar to no
    example scores 0; a model without examples scores every row 0.5. Rows are scored independently,
    including duplicates, and an existing ``output_column`` is replaced. Empty input gives empty
    output.
    """
    return docs.withColumn(output_column, _score_column(docs, model))


def filter_by_quality(
    docs: DataFrame, model: QualityModel, min_score: float
) -> DataFrame:
    """Keep the rows whose :func:`score_quality` score is at least ``min_score``.

    If the model has no examples, log a warning and drop only the texts that have no words.
    """
    if not len(model.labels):
        log.warning(
            "no document has a quality label, so only texts without a word are rejected"
        )
        return docs.filter(docs["text"].rlike(r"\S"))
    return docs.filter(_score_column(docs, model) >= min_score)


def _score_column(docs: DataFrame, model: QualityModel) -> Column:
    broadcast_model = docs.sparkSession.sparkContext.broadcast(tuple(model))
    return map_text_chunks(
        lambda texts: QualityModel(*broadcast_model.value).score(texts),
        "double",
        docs["text"],
    )


def _term_weights(texts: pa.Array) -> np.ndarray:
    """Return the square roots of each text's term counts.

    A word's shape encodes the character class of its first, middle and last byte, and whether it
    repeats the previous word.
    """
    words = tokenize_whitespace(texts)
    doc_indices = parent_indices(words.offsets)
    hashes = words._replace(data=lower_ascii(words.data)).hashes()
    shape_terms = np.zeros(len(hashes), np.int64)
    shape_terms[1:] = (hashes[1:] == hashes[:-1]) & (
        doc_indices[1:] == doc_indices[:-1]
    )
    for offset in (0, (words.lengths - 1) // 2, words.lengths - 1):
        shape_terms = (
            shape_terms * (len(_CHAR_CLASSES) + 1)
            + _CHAR_CLASS_BY_BYTE[words.data[words.starts + offset]]
        )
    word_terms = _NUM_SHAPE_TERMS + ((hashes >> 32) * _NUM_WORD_TERMS >> 32).view(
        np.int64
    )
    flat_indices = np.concatenate(
        (doc_indices * _NUM_TERMS + shape_terms, doc_indices * _NUM_TERMS + word_terms)
    )
    counts = np.bincount(flat_indices, minlength=len(texts) * _NUM_TERMS)
    return np.sqrt(counts, dtype=np.float32).reshape(-1, _NUM_TERMS)


def _pack_term_weights(texts: pa.Array) -> pa.Array:
    return pa.array([row.tobytes() for row in _term_weights(texts).astype(np.float16)])


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=-1, keepdims=True), 1e-12)
