"""Tests that stored tables survive failed or interrupted writes."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from lotcheck import paths, scratch
from lotcheck.session import run_concurrently
from lotcheck.sources.store import MissingTableError
from tests.compare import column


def ids(df):
    return column(df, "id", order="id")


def test_read_distinguishes_missing_table_from_empty_table(spark, store):
    with pytest.raises(MissingTableError, match="numbers"):
        store.read("numbers", "id bigint")
    assert store.read_or_empty("numbers", "id bigint").dtypes == [("id", "bigint")]
    store.replace("numbers", spark.range(0))
    assert store.read("numbers").dtypes == [("id", "bigint")]


def test_replace_can_overwrite_its_source_table_and_keeps_history(spark, store):
    original_df = store.replace("numbers", spark.range(3))
    assert ids(store.replace("numbers", original_df.selectExpr("id + 10 AS id"))) == [
        10,
        11,
        12,
    ]
    assert ids(spark.read.parquet(store.path("_history", "numbers", "*"))) == [0, 1, 2]


def test_failed_replace_leaves_table_unchanged(spark, store):
    original_df = store.replace("numbers", spark.range(3))
    with pytest.raises(PySparkException):
        store.replace(
            "numbers",
            original_df.selectExpr("IF(id = 2, raise_error('lost'), id) AS id"),
        )
    assert ids(store.read("numbers")) == [0, 1, 2]
    assert ids(store.replace("numbers", spark.range(1))) == [0]


def test_replace_interrupted_between_renames_is_recovered(spark, store, monkeypatch):
    store.replace("numbers", spark.range(3))
    original_rename = paths.rename

    def rename_then_interrupt(*args):
        original_rename(*args)
        raise KeyboardInterrupt

    with monkeypatch.context() as patcher, pytest.raises(KeyboardInterrupt):
        patcher.setattr(paths, "rename", rename_then_interrupt)
        store.replace("numbers", spark.range(5, 7))
    assert ids(store.read("numbers")) == [5, 6]


def test_append_does_not_commit_temporary_files_from_killed_write(spark, store):
    store.append("numbers", spark.range(1))
    stale_task_path = store.path(
        "numbers", "_temporary", "0", "task_202501010000_0001_m_000000"
    )
    spark.range(99, 100).write.parquet(stale_task_path)
    store.append("numbers", spark.range(1, 2))
    assert ids(store.read("numbers")) == [0, 1]


def test_materialize_writes_to_shared_folder(spark):
    shared_dir = Path(scratch.get_shared_folder(spark).removeprefix("file:"))
    materialized_df = scratch.materialize(spark.range(3))
    assert ids(materialized_df) == [0, 1, 2]
    assert all(
        shared_dir in Path(file.removeprefix("file:")).parents
        for file in materialized_df.inputFiles()
    )


def test_iteration_checkpointer_deletes_previous_checkpoint(spark):
    checkpointer = scratch.IterationCheckpointer()
    first_df = checkpointer.store(spark.range(3))
    first_files = first_df.inputFiles()
    second_df = checkpointer.store(first_df.selectExpr("id + 1 AS id"))
    assert ids(second_df) == [1, 2, 3] and not any(
        paths.exists(spark, file) for file in first_files
    )
    checkpointer.release()
    assert not any(paths.exists(spark, file) for file in second_df.inputFiles())


def test_get_shared_folder_raises_on_cluster_without_checkpoint_dir():
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(SimpleNamespace(conf={}, sparkContext=sc))


def test_concurrent_actions_inherit_local_properties_but_do_not_share_them(spark):
    sc = spark.sparkContext

    def get_and_set_property():
        initial_value = sc.getLocalProperty("lotcheck.test")
        sc.setLocalProperty("lotcheck.test", "changed")
        return initial_value

    sc.setLocalProperty("lotcheck.test", "inherited")
    assert set(run_concurrently(spark, *[get_and_set_property] * 20)) == {"inherited"}
