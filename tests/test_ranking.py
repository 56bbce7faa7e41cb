"""Tests that row numbering across concatenated tables matches a sort, usually without sorting."""

from __future__ import annotations

from lotcheck.operators.ranking import POSITION_COLUMN, concat_with_row_position
from lotcheck.sheets import BAGS
from tests.compare import assert_same_rows
from tests.shuffles import (
    MAX_SHUFFLE_BYTES,
    ROWS,
    measure_shuffle_bytes,
    build_wide_rows,
)


def test_numbers_rows_without_shuffling_them(uncoalesced):
    df = build_wide_rows(uncoalesced, BAGS).selectExpr(
        "700 - 3 * row_id AS row_id", "username"
    )
    numbered_df = concat_with_row_position(
        [df, df.limit(0), df.filter("row_id % 5 = 0")]
    )
    row_ids = sorted(700 - 3 * n for n in range(ROWS))
    expected = enumerate([*row_ids, *(n for n in row_ids if n % 5 == 0)], 1)
    assert_same_rows(numbered_df.select(POSITION_COLUMN, "row_id"), expected)
    assert measure_shuffle_bytes(numbered_df) < MAX_SHUFFLE_BYTES


def test_duplicate_and_null_ids_get_unique_positions(spark):
    df = spark.sql("SELECT explode(array(5L, NULL, 5L)) AS row_id")
    numbered_df = concat_with_row_position([df, df]).select(POSITION_COLUMN, "row_id")
    assert_same_rows(numbered_df, enumerate([None, 5, 5] * 2, 1))
