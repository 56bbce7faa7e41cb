"""Tests that row ID bitmaps are exact, whether or not they are small enough to broadcast."""

from __future__ import annotations

import re

import pytest

from lotcheck.operators import row_sets
from lotcheck.operators.row_sets import RowIdBitmap
from tests.compare import assert_same_rows

MEMBERS = [-(2**63), -1025, -1, 0, 63, 64, 1023, 1024, 2**32 + 5, 2**63 - 1]
NON_MEMBERS = [-1024, -2, 1, 62, 65, 127, 2047, 2**32, None]


def ids(spark, values):
    literals = ", ".join("NULL" if value is None else f"{value}L" for value in values)
    return spark.sql(f"SELECT explode(array({literals})) AS row_id")


@pytest.mark.parametrize("max_blocks", [100, 2])
def test_bitmap_membership_is_exact(spark, monkeypatch, explain, max_blocks):
    monkeypatch.setattr(row_sets, "MAX_BLOCKS", max_blocks)
    df = ids(spark, MEMBERS + NON_MEMBERS)
    bitmap = RowIdBitmap.of(ids(spark, [*MEMBERS, 0, None]))
    assert (bitmap.size, bitmap.span, bitmap.is_unique) == (
        10,
        (MEMBERS[0], MEMBERS[-1]),
        False,
    )
    assert_same_rows(bitmap.among(df), zip(MEMBERS))
    assert_same_rows(bitmap.without(df), zip(NON_MEMBERS))
    assert_same_rows(
        bitmap.marked(df, "is_in"), [(n, n in MEMBERS) for n in MEMBERS + NON_MEMBERS]
    )
    assert ("Broadcast" in explain(bitmap.without(df))) == (max_blocks == 100)


def test_empty_bitmap_matches_no_rows(spark):
    df = ids(spark, NON_MEMBERS)
    empty_bitmap = RowIdBitmap.of(df.limit(0))
    assert empty_bitmap.among(df).isEmpty() and empty_bitmap.without(df).count() == len(
        NON_MEMBERS
    )
    assert empty_bitmap.marked(df, "is_in").filter("is_in").isEmpty()
