"""Tests that an upsert table stores only flagged and resolved rows, not every validated row."""

from __future__ import annotations

from lotcheck.streaming.upserts import UpsertTable
from tests.compare import assert_same_rows


def test_upsert_skips_keys_that_were_never_flagged(spark, store):
    table = UpsertTable(store, "id", "id bigint, is_wrong boolean", "is_wrong")
    table.upsert(spark.range(1000).selectExpr("id", "id < 3 AS is_wrong"), 0)
    for _ in range(2):
        table.upsert(spark.range(1000).selectExpr("id", "id = 2 AS is_wrong"), 1)
    assert_same_rows(table.read(), [(2, True)])
    assert sum(store.read(name).count() for name in store.names()) == 6
