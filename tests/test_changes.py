"""Tests that changes are applied to a large table without shuffling its rows."""

from __future__ import annotations
from lotcheck.sources.partitions import PartitionedTable
from tests.compare import assert_same_rows
from tests.samples import list_parquet_files


def test_only_small_partitions_are_compacted(spark, store):
    partition_expr = "IF(id % 99 = 0, 'rare', 'usual')"
    table = PartitionedTable(store, "numbers", "id bigint", "kind", partition_expr)
    df = table.labelled(spark.range(0, 9000, 1, 3))
    assert table.replace(df, table.large_partitions(df)) == 9000
    assert len(list_parquet_files(store.path("numbers", "kind=rare"))) == 1
    assert len(list_parquet_files(store.path("numbers", "kind=usual"))) == 3
    assert_same_rows(table.read(), df)
