"""Intermediate tables, stored in the cluster's shared folder so that they survive executor loss."""

from __future__ import annotations

import tempfile
from functools import lru_cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from lotcheck import paths

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_local_temp_folder = lru_cache(maxsize=8)(paths.make_temporary_folder)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without it."""
    folder = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="lotcheck-"))
    return spark.sparkContext.getCheckpointDir()


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path in the shared folder. Its contents last until the application ends."""
    return paths.join(_local_temp_folder(spark, get_shared_folder(spark)), uuid4().hex)


def materialize(df: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Write the DataFrame to a scratch table and read it back, so that it is computed only once.

    This truncates its lineage and gives the planner its actual size, so it is broadcast only if it
    is small. ``partition_by`` enables partition pruning for filters on that column.
    """
    return _write_and_reload(df, new_scratch_path(df.sparkSession), partition_by)


class IterationCheckpointer:
    """Checkpoints the state of an iterative algorithm, keeping only the latest checkpoint."""

    def __init__(self) -> None:
        self._latest: paths.TempFolder | None = None

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize ``df``, then delete the previous checkpoint, which ``df`` may derive from."""
        spark = df.sparkSession
        folder = paths.TempFolder(
            spark, _local_temp_folder(spark, get_shared_folder(spark))
        )
        checkpointed_df = _write_and_reload(df, folder.path)
        self.release()
        self._latest = folder
        return checkpointed_df

    def release(self) -> None:
        """Delete the latest checkpoint. Call this only once nothing will read it again."""
        if self._latest is not None:
            self._latest.remove()
            self._latest = None


def _write_and_reload(
    df: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    df.write.parquet(path, partitionBy=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path)
