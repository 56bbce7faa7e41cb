"""Sampling of size-limited labelled training sets for classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, xxhash64

from lotcheck.operators.frames import aggregate
from lotcheck.scratch import materialize


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``label`` for at most ``max_examples`` labelled documents.

    The documents with the smallest id hashes are selected, so the sample is deterministic. Only ids
    are shuffled to select them. Labels other than 0 and 1 are ignored, a document with both labels
    counts as 1, and a document with several rows uses ``max(text)``.
    """
    valid_labels = aggregate(
        labels.filter("int(label) IN (0, 1)"), ["doc_id"], label="max(int(label))"
    )
    matched_labels = valid_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    sampled_labels = materialize(
        matched_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(max_examples)
    )
    texts = docs.selectExpr("doc_id", "string(text) AS text").join(
        broadcast(sampled_labels), "doc_id"
    )
    return aggregate(texts, ["doc_id", "label"], text="max(text)")
