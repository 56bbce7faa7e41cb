"""A folder of named Parquet tables, each readable on its own by any Parquet reader.

Data is never deleted. A table stays readable until its new version is fully written, and the old
version is then archived under ``_history``, so a failed or mistaken run cannot lose data.

Plain Parquet has no transactions, so a folder must have only one writer at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import UTC, datetime
from secrets import randbits

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from lotcheck import paths
from lotcheck.operators.frames import create_empty_df
from lotcheck.session import map_concurrently

Builders = Mapping[str, Callable[[], DataFrame]]

# Codec for tables that are appended to or rewritten on every run.
COMPRESSION = "zstd"

_STAGING_DIR = "_staged"
_HISTORY_DIR = "_history"


class MissingTableError(FileNotFoundError):
    """Raised when a table does not exist, as opposed to being empty."""


@dataclass(frozen=True)
class Store:
    spark: SparkSession
    folder: str

    def path(self, *names: str) -> str:
        return paths.join(self.folder, *names)

    def uri(self, *names: str) -> str:
        """Return the fully qualified path, so a catalog won't resolve it against its own folder."""
        return paths.qualify_path(self.spark, self.path(*names))

    def subfolder(self, *names: str) -> Store:
        return Store(self.spark, self.path(*names))

    def exists(self, name: str) -> bool:
        """Return whether the table exists, completing an interrupted swap if needed."""
        if paths.exists(self.spark, self.path(name)):
            return True
        if not paths.exists(self.spark, self.path(_STAGING_DIR, name, "_SUCCESS")):
            return False
        paths.rename(self.spark, self.path(_STAGING_DIR, name), self.path(name))
        return True

    def read(self, name: str, schema: str | StructType | None = None) -> DataFrame:
        """Read a table. With a schema, columns are resolved by name and missing ones are null."""
        if not self.exists(name):
            raise MissingTableError(f"{name} is absent from {self.folder}")
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(self.path(name))

    def read_or_empty(self, name: str, schema: str) -> DataFrame:
        """Read a table, or return an empty DataFrame if it does not exist yet."""
        return (
            self.read(name, schema)
            if self.exists(name)
            else create_empty_df(self.spark, schema)
        )

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table and read it back. ``df`` may be derived from the same table."""
        self.replace_files(name, df.write.format("parquet"))
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def replace_all(self, builders: Builders) -> dict[str, DataFrame]:
        """Build and overwrite several tables concurrently."""
        return map_concurrently(
            self.spark, builders, lambda name: self.replace(name, builders[name]())
        )

    def replace_files(self, name: str, writer: DataFrameWriter) -> None:
        """Write a new version in any format to a staging folder, and swap it in once complete."""
        with self.replacing(name) as staging:
            writer.save(staging.folder)

    @contextmanager
    def replacing(self, name: str) -> Iterator[Store]:
        """Yield a staging folder that is published atomically as ``name`` if the block succeeds."""
        table_existed = self.exists(name)
        staging_path = self.path(_STAGING_DIR, name)
        if paths.exists(self.spark, staging_path):
            self._retire(staging_path, f"{name}-unfinished")
        yield Store(self.spark, staging_path)
        if table_existed:
            self._retire(self.path(name), name)
        paths.rename(self.spark, staging_path, self.path(name))

    def append(self, name: str, df: DataFrame, partition_by: str | None = None) -> None:
        """Append rows as new files, leaving existing files untouched."""
        # Use a random attempt ID. With the default one, this write would also commit the output of
        # completed tasks left behind by an earlier write that was killed.
        writer = df.write.option(
            "mapreduce.job.application.attempt.id", randbits(30) + 1
        )
        writer.parquet(self.path(name), "append", partition_by, COMPRESSION)

    def names(self) -> list[str]:
        """List the folder's entries in lexicographic order."""
        return sorted(paths.list_names(self.spark, self.folder))

    def withdraw(self, name: str) -> None:
        """Move a table to ``_history`` if the table exists."""
        if self.exists(name):
            self._retire(self.path(name), name)

    def _retire(self, path: str, name: str) -> None:
        archive_path = self.path(
            _HISTORY_DIR, name, f"{datetime.now(UTC):%Y%m%dT%H%M%S.%f}"
        )
        paths.rename(self.spark, path, archive_path)
