"""Tests for the built-in corpus queries and the pipeline on a small synthetic corpus."""

from __future__ import annotations

import os
import re
import zlib
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from functools import cache
from hashlib import sha256
from html import unescape
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from lotcheck.llm import queries
from lotcheck.llm.token_shards import read_token_shards
from tests import samples
from tests.compare import assert_same_rows
from tests.llm import (
    test_collocations,
    test_licenses,
    test_near_dedup,
    test_substring_dedup,
)


@pytest.fixture(scope="module")
def data_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="module")
def given(data_dir):
    return cache(lambda name: samples.read(data_dir, name))


@pytest.fixture(scope="module")
def texts(given):
    return {row["doc_id"]: row["text"] for row in given("documents")}


@pytest.fixture(scope="module")
def running(request, spark, data_dir):
    """Run the query for each selected ``test_<query>`` concurrently, since each is small."""
    names = (item.name.removeprefix("test_") for item in request.session.items)

    def run_query(name):
        return getattr(queries, name)(spark, data_dir).collect()

    with ThreadPoolExecutor(3) as pool:
        yield {
            name: pool.submit(run_query, name)
            for name in names
            if hasattr(queries, name)
        }


@pytest.fixture
def result(request, running):
    return running[request.node.name.removeprefix("test_")].result()


def find_verbatim_leaks(texts, items):
    item_texts = [" ".join(item["text"].split()) for item in items]
    return {
        doc_id
        for doc_id, text in texts.items()
        if any(map(" ".join(text.split()).__contains__, item_texts))
    }


def held_out_accuracy(result, labels, fold, num_folds):
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % num_folds == fold)
        for row in result
    )
    prediction_col = "predicted" if "predicted" in result[0] else "lang_pred"
    held_out_rows = [row for row in result if row.held_out and row.doc_id in labels]
    return np.mean([row[prediction_col] == labels[row.doc_id] for row in held_out_rows])


def test_suffix_array_dedup(result, texts):
    expected = []
    for doc_id, text, spans, deduped in test_substring_dedup.brute_force(
        texts.items(), 50
    ):
        size = len(text.encode())
        expected.append(
            (doc_id, size, size - len(deduped), len(spans), sha256(deduped).hexdigest())
        )
    assert_same_rows(result, expected)


def test_minhash_near_dedup(result, texts):
    assert_same_rows(result, test_near_dedup.brute_force(texts.items(), 3, 85))


def test_token_shards(result, texts, tokenizer_dir):
    encode = Tokenizer.from_file(str(tokenizer_dir / queries.TOKENIZER_FILE)).encode
    start = 0
    for row, (doc_id, text) in zip(sorted(result), sorted(texts.items()), strict=True):
        ids = np.array([*encode(text, add_special_tokens=False).ids, 2], "<u4")
        assert row == (doc_id, start, len(ids), zlib.crc32(ids))
        start += len(ids)


def test_benchmark_decontamination(result, texts, given):
    leaks = find_verbatim_leaks(texts, given("benchmark"))
    assert len(result) == len(texts) and leaks
    assert {row.doc_id for row in result if row.contaminated} == leaks


def test_language_id(result, given):
    labels = {row["doc_id"]: row["lang"] for row in given("documents")}
    assert held_out_accuracy(result, labels, 0, 5) >= 0.98


def test_toxicity(result, given):
    labels = {row["doc_id"]: row["toxic"] for row in given("labels")}
    assert held_out_accuracy(result, labels, 2, 4) >= 0.95


def test_quality(result, given):
    labels = {row["doc_id"]: row["quality"] for row in given("labels")}
    assert held_out_accuracy(result, labels, 0, 5) >= 0.98


def test_nearest_neighbours(result, given):
    vectors = {row["vec_id"]: np.array(row["embedding"]) for row in given("embeddings")}
    nearest = set()
    for query_id in (vec_id for vec_id in vectors if vec_id % 20 == 0):
        ranked = sorted(
            (-other @ vectors[query_id], n)
            for n, other in vectors.items()
            if n != query_id
        )
        nearest.update((query_id, vec_id) for _, vec_id in ranked[:20])
    assert len(result) == len(nearest)
    assert np.mean([(row.query_id, row.vec_id) in nearest for row in result]) >= 0.9


def test_html_extraction(result, given):
    expected = []
    for page in given("pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = " ".join(unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_same_rows(result, expected)


def test_source_mixing(result, texts):
    assert all(row.size == len(texts[row.doc_id].encode().split()) for row in result)
    assert all(row.taken in (0, row.size, 2 * row.size, 3 * row.size) for row in result)
    targets = {row.source: row.target for row in result}
    assert sum(targets.values()) == pytest.approx(sum(row.size for row in result))
    for source, target in targets.items():
        source_rows = [row for row in result if row.source == source]
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2 + 1
        )


def test_license_scan(result, texts):
    phrase_labels = {
        "mit license": "mit",
        "apache license": "apache",
        "general public license": "gpl",
    }
    assert len(result) == len(texts) and any(row.n_base for row in result)
    for row in result:
        words = test_licenses.tokenize(texts[row.doc_id])
        ngrams = {
            (i, " ".join(words[i : i + n])) for i in range(len(words)) for n in (2, 3)
        }
        base_matches = {
            start: phrase_labels[ngram]
            for start, ngram in ngrams
            if ngram in phrase_labels
        }
        match_stats = (
            len(base_matches),
            min(base_matches, default=None),
            max(base_matches, default=None),
        )
        assert row[1:6] == (
            len(words),
            *match_stats,
            ",".join(sorted(set(base_matches.values()))),
        )
        assert set(base_matches.values()) <= set(row.labels.split(","))
        assert ("cc-by-nc-4.0" in row.labels) == ("CC BY-NC 4.0" in texts[row.doc_id])
        assert (0 < row.score <= 1) == bool(row.labels)


def test_phrase_collocations(result, given):
    docs = [(row["lang"], row["text"]) for row in given("documents")]
    assert result
    assert_same_rows(
        result, [r for r in test_collocations.brute_force(docs) if r[1] <= 2000]
    )


def test_pipeline_removes_near_duplicates_at_or_above_threshold(spark, data_dir, texts):
    docs = queries.read_table(spark, data_dir, "documents")
    deduped_df = corpus_pipeline.remove_near_duplicates(spark, docs, data_dir).select(
        "doc_id"
    )
    groups = test_near_dedup.brute_force(texts.items(), 5, 80)
    assert_same_rows(
        deduped_df, [(doc_id,) for doc_id, *_, is_kept in groups if is_kept]
    )


def test_pipeline_applies_all_stages(spark, data_dir, texts, given, tmp_path):
    written = corpus_pipeline.run(spark, data_dir, str(tmp_path)).collect()
    doc_counts = Counter(row.doc_id for row in written)
    assert not doc_counts.keys() & {
        row["doc_id"] for row in given("labels") if row["quality"] == 0
    }
    assert (
        len({texts[doc_id] for doc_id in doc_counts})
        == len(doc_counts)
        > len(texts) / 2
    )
    assert not doc_counts.keys() & find_verbatim_leaks(texts, given("benchmark"))
    assert 1 < max(doc_counts.values()) <= 3
    assert read_token_shards(spark, str(tmp_path)).count() == len(written)
