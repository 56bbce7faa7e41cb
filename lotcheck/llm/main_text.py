"""Extract the main text of web pages by classifying their text blocks with a decision tree."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, xxhash64

from lotcheck.llm.arrays import (
    to_list_array,
    flatten_lists,
    map_text_chunks,
    sanitize_utf8,
)
from lotcheck.llm.block_features import FEATURES, compute_block_features
from lotcheck.llm.decision_tree import Tree, fit_tree, predict
from lotcheck.llm.html_blocks import extract_text_blocks


def fit_extractor(
    labelled_df: DataFrame,
    max_blocks: int = 50_000,
    max_depth: int = 16,
    min_leaf: int = 6,
) -> Tree:
    """Train a main-text block classifier on pages with ``html`` and ``main_text`` columns.

    A block is labelled positive if its text appears in ``main_text``. The tree is fitted on at most
    ``max_blocks`` blocks, sampled by hash. Pages with a null in either column are skipped. With no
    training examples, the tree keeps every block.
    """
    pages_df = labelled_df.select("html", "main_text").dropna()
    pages_df = pages_df.select(
        *(sanitize_utf8(col(name)).alias(name) for name in pages_df.columns)
    )
    blocks_df = pages_df.mapInArrow(
        _label_blocks, "features array<double>, is_main boolean"
    )
    sample = (
        blocks_df.orderBy(xxhash64("features", "is_main")).limit(max_blocks).toArrow()
    )
    features = flatten_lists(sample["features"])[0].reshape(-1, len(FEATURES))
    return fit_tree(features, sample["is_main"].to_numpy(), max_depth, min_leaf)


def extract_main_text(
    pages_df: DataFrame, tree: Tree, output_col: str = "text"
) -> DataFrame:
    """Add ``output_col`` with the ``html`` blocks classified as main text, joined by spaces.

    The full page is parsed, character references are decoded and whitespace is collapsed. Unclosed
    and unmatched tags are tolerated. A null page, or one with no main-text blocks, yields an empty
    string. Rows are processed independently, including duplicates, and an existing ``output_col``
    is replaced. Empty input returns an empty DataFrame.
    """
    return pages_df.withColumn(
        output_col,
        map_text_chunks(partial(_extract_batch, tree), "string", col("html")),
    )


def _label_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for page in (row for batch in batches for row in batch.to_pylist()):
        blocks, main_text = (
            extract_text_blocks(page["html"]),
            f" {' '.join(page['main_text'].split())} ",
        )
        offsets = np.arange(len(blocks) + 1) * len(FEATURES)
        features = to_list_array(
            np.array(compute_block_features(blocks), float).ravel(), offsets
        )
        is_main = pa.array(
            [f" {block.text} " in main_text for block in blocks], pa.bool_()
        )
        yield pa.record_batch({"features": features, "is_main": is_main})


def _extract_batch(tree: Tree, html_pages: pa.Array) -> pa.Array:
    blocks_per_page = [extract_text_blocks(html) for html in html_pages.to_pylist()]
    feature_rows = [
        row for blocks in blocks_per_page for row in compute_block_features(blocks)
    ]
    is_main = iter(
        predict(tree, np.array(feature_rows, float).reshape(-1, len(FEATURES)))
    )
    return pa.array(
        [
            " ".join(block.text for block in compress(blocks, is_main))
            for blocks in blocks_per_page
        ]
    )
