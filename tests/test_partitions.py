"""Tests for month-partitioned tables: which partitions are overwritten, preserved and scanned."""

from __future__ import annotations

import re
from datetime import date

import pyarrow.parquet as pq
import pytest

from lotcheck import paths
from lotcheck.jobs.snapshot import publish
from lotcheck.sources.partitions import PartitionedTable
from tests.compare import column
from tests.samples import RUN_TIME, list_parquet_files


@pytest.fixture
def table(store):
    return PartitionedTable(store, "numbers", "id bigint", "ten", "string(id DIV 10)")


def ids(table):
    return column(table.read(), "id", order="id")


def get_partition_values(files):
    return {file.partition("/")[0].partition("=")[2] for file in files}


def test_replace_partitions_only_modifies_target_partitions(spark, store, table):
    assert table.replace(spark.range(5, 35, 10)) == 3
    files_before = list_parquet_files(store.path("numbers"))
    assert table.replace_partitions(spark.range(1, 32, 15), ["1", "2", "3"]) == 2
    assert ids(table) == [5, 16, 31] and table.partitions() == {"0", "1", "3"}
    assert get_partition_values(
        files_before & list_parquet_files(store.path("numbers"))
    ) == {"0"}
    assert len(list_parquet_files(store.path("_history"))) == 2

    table.replace_partitions(spark.range(0), table.partitions())
    assert pq.read_table(store.path("numbers")).shape == (0, 1)


def test_unpartitioned_table_is_migrated_without_data_loss(spark, store, table):
    store.replace("numbers", spark.range(5, 25, 10))
    table.replace_partitions(spark.range(12, 13), ["1"])
    assert ids(table) == [5, 12] and table.partitions() == {"0", "1"}

    store.replace("numbers", spark.range(5, 25, 10))
    table.append(spark.range(40, 41))
    assert ids(table) == [5, 15, 40]


@pytest.mark.parametrize("moves", [1, 2, 3, 4])
def test_partition_swap_interrupted_after_any_rename_is_completed(
    spark, table, monkeypatch, moves
):
    table.replace(spark.range(5, 45, 10))
    original_rename = paths.rename
    completed_renames = []

    def rename_and_interrupt(*args):
        completed_renames.append(original_rename(*args))
        if len(completed_renames) == moves:
            raise KeyboardInterrupt

    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        patched.setattr(paths, "rename", rename_and_interrupt)
        updated_df = table.read().filter("id <> 15").selectExpr("id + 1 AS id")
        table.replace_partitions(updated_df, ["0", "1", "2"])
    assert ids(table) == [6, 26, 35]
