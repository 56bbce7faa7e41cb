"""Test each pipeline stage in isolation on edge-case and empty inputs. The spam text is synthetic."""

from __future__ import annotations

from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from corpus_pipeline import STAGES
from tests.compare import assert_same_rows
from tests.llm.corpus import replace_words, random_text, table, with_colliding_columns

RNG = Random(1)
ITEM = random_text(RNG, 30)
TEXT = random_text(RNG, 200)
ROWS = [
    (1, TEXT),
    (1, TEXT),
    (2, replace_words(RNG, TEXT, 1)),
    (3, f"{random_text(RNG, 20_000)} {ITEM}"),
    (4, "BUY!! " * 50),
    (5, None),
    (6, ""),
    (None, random_text(RNG, 50)),
]
EXPECTED_IDS_BY_STAGE = {
    "quality_filter": [1, 1, 2, 3, None],
    "near_dedup": [1, 3, 4, 5, 6, None],
    "decontamination": [1, 1, 2, 4, 5, 6, None],
    "source_mixing": [1, 1, 2, 3, 4, None],
    "token_output": [1, 1, 2, 3, 4, 5, 6, None],
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    labels = {"doc_id": [1, 1, 4, 5, None], "quality": [1, 1, 0, None, 0]}
    pq.write_table(pa.table(labels), corpus_dir / "labels.parquet")
    benchmark_items = {"item_id": [0, 1], "text": [ITEM, None]}
    pq.write_table(pa.table(benchmark_items), corpus_dir / "benchmark.parquet")
    return str(corpus_dir)


@pytest.mark.parametrize("rows", [ROWS, []], ids=["odd", "empty"])
@pytest.mark.parametrize("name", EXPECTED_IDS_BY_STAGE)
def test_stage_returns_expected_rows(spark, data_dir, name, rows):
    docs_df = with_colliding_columns(
        table(spark, rows, doc_id="int64", text="string", source="string"), "score"
    )
    result_df = dict(STAGES)[name](spark, docs_df, data_dir)
    assert name == "token_output" or result_df.dtypes == docs_df.dtypes
    assert_same_rows(
        result_df.select("doc_id"),
        [(doc_id,) for doc_id in EXPECTED_IDS_BY_STAGE[name] if rows],
    )


@pytest.mark.parametrize("name", ["near_dedup", "source_mixing", "token_output"])
def test_tie_breaking_is_independent_of_input_order(spark, data_dir, name):
    rows = [(1, f"tied {n}", "ab"[n % 2]) for n in range(12)]
    column_types = {"doc_id": "int64", "text": "string", "source": "string"}
    input_dfs = table(spark, rows, **column_types), table(
        spark, rows[::-1], **column_types
    )
    result_dfs = (dict(STAGES)[name](spark, docs_df, data_dir) for docs_df in input_dfs)
    assert_same_rows(*result_dfs)
