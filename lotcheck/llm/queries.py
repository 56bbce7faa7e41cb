"""Queries that each apply a corpus operator to a full table in a data directory.

The directory holds ``documents``, ``labels``, ``benchmark``, ``embeddings`` and ``pages`` as
``<name>.parquet``. Classifiers hold out one fold of the documents and flag those rows, so their
accuracy can be computed from the result.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from lotcheck import paths
from lotcheck.functions.labels import join_labels
from lotcheck.llm.collocations import mine_collocations
from lotcheck.llm.decontamination import mark_leaks
from lotcheck.llm.example_pages import create_example_pages
from lotcheck.llm.flow import Source
from lotcheck.llm.language import fit_languages, identify_languages
from lotcheck.llm.licenses import scan_licenses
from lotcheck.llm.main_text import extract_main_text, fit_extractor
from lotcheck.llm.mixing import count_words, plan_mix
from lotcheck.llm.near_dedup import SimilarityConfig, find_near_duplicate_groups
from lotcheck.llm.neighbours import Vectors, build_graph, find_neighbours
from lotcheck.llm.quality import fit_quality, score_quality
from lotcheck.llm.substring_dedup import remove_duplicate_substrings
from lotcheck.llm.token_shards import read_token_shards, write_token_shards
from lotcheck.llm.toxicity import fit_toxicity, score_toxicity
from lotcheck.scratch import materialize, new_scratch_path

DECISION_THRESHOLD = 0.3
TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 2
MAX_REPORTED_PHRASES = 2000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(paths.join(data_dir, f"{name}.parquet"))


def read_labels(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    """Read ``doc_id`` and the ``kind`` column (``quality`` or ``toxic``), aliased as ``label``."""
    return read_table(spark, data_dir, "labels").select(
        "doc_id", col(kind).alias("label")
    )


def cyclic_weights(sources: Sequence[Source]) -> dict[Source, int]:
    """Assign the weights 1, 2 and 3 to the sources in round-robin order."""
    return dict(zip(sources, cycle((1, 2, 3))))


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings seen in an earlier document, and summarize what is cut and kept."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_duplicate_substrings(documents).selectExpr(
        "doc_id",
        "bigint(nvl(octet_length(text), 0)) AS n_bytes",
        "aggregate(removed_spans, 0L, (total, span) -> total + span.end - span.start) AS n_removed",
        "bigint(size(removed_spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def minhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each document's near-duplicate group, at 85% similarity of three-word shingles."""
    documents = read_table(spark, data_dir, "documents")
    return find_near_duplicate_groups(
        documents, SimilarityConfig(shingle_words=3, threshold=0.85)
    )


def token_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents as token shards, then read them back and summarize each document."""
    return write_and_verify(
        read_table(spark, data_dir, "documents"), new_scratch_path(spark)
    )


def write_and_verify(
    docs: DataFrame,
    output_dir: str,
    tokenizer_dir: str | None = None,
    seed: int | None = None,
) -> DataFrame:
    """Write token shards, and read back every document's offset, token count and CRC-32.

    ``tokenizer_dir`` holds the vocabulary, and defaults to the ``TOKENIZER_DIR`` environment
    variable. With a ``seed``, the documents are shuffled instead of ordered by id.
    """
    vocabulary_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    write_token_shards(docs, output_dir, vocabulary_path, EOS_TOKEN_ID, seed=seed)
    return read_token_shards(docs.sparkSession, output_dir).selectExpr(
        "doc_id", "start", "length(ids) DIV 4 AS n_tokens", "crc32(ids) AS ids_crc32"
    )


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, verbatim or edited, and give the best match."""
    documents = read_table(spark, data_dir, "documents")
    flagged = mark_leaks(documents, read_table(spark, data_dir, "benchmark"))
    return flagged.select(
        "doc_id", "contaminated", "n_items", "item_id", "score", "n_weak_items"
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out one of five folds from training."""
    documents = read_table(spark, data_dir, "documents").withColumn(
        "held_out", _in_fold(0, of=5)
    )
    predictions = identify_languages(
        documents, fit_languages(documents.filter("NOT held_out"))
    )
    return predictions.select("doc_id", "held_out", "lang_pred", "score")


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out one of four folds from training."""
    documents = read_table(spark, data_dir, "documents")
    held_out = _in_fold(2, of=4)
    model = fit_toxicity(
        documents, read_labels(spark, data_dir, "toxic").filter(~held_out)
    )
    return _select_predictions(score_toxicity(documents, model), held_out)


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours, by inner product, of every twentieth embedding."""
    embeddings = read_table(spark, data_dir, "embeddings")
    graph = build_graph(Vectors.of(embeddings))
    return find_neighbours(
        graph, Vectors.of(embeddings.filter("vec_id % 20 = 0")), k=20
    )


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main content as plain text."""
    extractor = fit_extractor(create_example_pages(spark))
    pages = extract_main_text(read_table(spark, data_dir, "pages"), extractor)
    return pages.selectExpr("page_id", "url", "text", "bigint(length(text)) AS n_chars")


def quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out one of five folds from training."""
    documents = read_table(spark, data_dir, "documents")
    held_out = _in_fold(0, of=5)
    model = fit_quality(
        documents, read_labels(spark, data_dir, "quality").filter(~held_out)
    )
    return _select_predictions(score_quality(documents, model), held_out)


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled from each document for a corpus-sized mix of at most three epochs."""
    documents = read_table(spark, data_dir, "documents")
    doc_sizes = documents.select(
        "doc_id", "source", count_words(col("text")).alias("size")
    )
    return plan_mix(materialize(doc_sizes), cyclic_weights, col("size")).selectExpr(
        "doc_id",
        "size",
        "draws[0].source_size AS source_size",
        "draws[0].target AS target",
        "draws[0].copies * size AS taken",
        "source",
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's licences and its matches of the three most common licence names.

    These *base* matches are counted, and their labels listed, even inside a more specific match.
    """
    scanned = scan_licenses(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return scanned.selectExpr(
        "*", "filter(matches, m -> m.kind = 'phrase') AS base"
    ).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(base)) AS n_base",
        "bigint(array_min(base.start)) AS first_word",
        "bigint(array_max(base.start)) AS last_word",
        f"{join_labels('base.label', ',')} AS base_labels",
        f"{join_labels('concat(base.label, licenses.label)', ',')} AS labels",
        "score",
    )


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each language's top 2,000 collocations of two to five words seen at least 100 times."""
    ranked = mine_collocations(read_table(spark, data_dir, "documents"))
    return ranked.filter(f"rank <= {MAX_REPORTED_PHRASES}")


def _in_fold(fold: int, of: int) -> Column:
    return expr(f"crc32(string(doc_id)) % {of} = {fold}")


def _select_predictions(scored: DataFrame, held_out: Column) -> DataFrame:
    predicted = (col("score") >= DECISION_THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)
