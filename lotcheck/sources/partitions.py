"""Partitioned tables whose partitions can be read and overwritten independently.

Replacing partitions works like Spark's dynamic partition overwrite, with three additions: a
partition can be emptied, its previous version is archived under ``_history``, and an interrupted
swap is completed on the next access. Recovery matters when new rows were derived from the old ones.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame

from lotcheck import paths
from lotcheck.functions.sql import Sql, is_one_of
from lotcheck.operators.frames import create_empty_df, observe_metrics
from lotcheck.sources.store import COMPRESSION, Store

# A partition is large if it has at least this many rows and at least this fraction of all rows.
LARGE_ROWS, _LARGE_SHARE = 5000, 0.01

_PENDING_DIR = "_pending"


@dataclass(frozen=True)
class PartitionedTable:
    """A table with the given ``schema``, stored in Hive-style ``column=value`` folders.

    ``value`` is the SQL expression for a row's partition value, made of letters, digits and hyphens.
    An empty or unpartitioned table has no partition folders. It is read the same way, and is
    partitioned when needed.
    """

    store: Store
    name: str
    schema: str
    column: str
    value: Sql

    def labelled(self, df: DataFrame) -> DataFrame:
        """Compute the partition column and add it as the last column."""
        return df.drop(self.column).selectExpr("*", f"{self.value} AS {self.column}")

    def read(self) -> DataFrame:
        """Read the table with its partition column. Filters on ``column`` prune partitions."""
        if self.partitions():
            return self.store.read(self.name, f"{self.schema}, {self.column} string")
        return self.labelled(self.store.read(self.name, self.schema))

    def read_or_empty(self) -> DataFrame:
        if self.store.exists(self.name):
            return self.read()
        return self.labelled(create_empty_df(self.store.spark, self.schema))

    def read_partitions(self, values: Collection[str]) -> DataFrame:
        return self.read_or_empty().filter(is_one_of(self.column, values))

    def partitions(self) -> set[str]:
        self._swap_in_pending()
        return (
            self._partitions_in(self._folder) if self.store.exists(self.name) else set()
        )

    def large_partitions(self, df: DataFrame) -> list[str]:
        """Return the partition values in ``df`` with enough rows to write without rebalancing.

        ``df`` must already have the partition column.
        """
        row_counts = dict(df.groupBy(self.column).count().collect())
        min_rows = max(LARGE_ROWS, _LARGE_SHARE * sum(row_counts.values()))
        return [
            value for value, row_count in row_counts.items() if row_count >= min_rows
        ]

    def replace(self, df: DataFrame, large_partitions: Collection[str] = ()) -> int:
        """Overwrite the whole table and return the number of rows written.

        Rows in ``large_partitions`` are written by the tasks that hold them, without a shuffle.
        """
        return self._replace(self._balanced(self.labelled(df), large_partitions))

    def replace_partitions(
        self,
        df: DataFrame,
        values: Collection[str],
        large_partitions: Collection[str] = (),
    ) -> int:
        """Overwrite the given partitions with their rows from ``df`` and return the written count.

        A partition that receives no rows is dropped. Files in other partitions are left untouched.
        """
        selected_df = self.labelled(df).filter(is_one_of(self.column, values))
        if self.partitions() <= set(values):
            retained_df = self.read_or_empty().filter(
                f"NOT {is_one_of(self.column, values)}"
            )
            return self.replace(selected_df.unionByName(retained_df), large_partitions)
        if not values:
            return 0
        with self.store.subfolder(_PENDING_DIR).replacing(self.name) as staging:
            written_count = self._write(
                self._balanced(selected_df, large_partitions), staging
            )
            for value in set(values) - self._partitions_in(staging):
                paths.make_folder(staging.spark, staging.path(f"{self.column}={value}"))
        self._swap_in_pending()
        return written_count

    def append(self, df: DataFrame) -> None:
        """Append rows as new files, without a shuffle."""
        if self.partitions():
            self.store.append(self.name, self.labelled(df), self.column)
        else:
            self._replace(self.labelled(df).unionByName(self.read_or_empty()))

    @property
    def _folder(self) -> Store:
        return self.store.subfolder(self.name)

    def _partitions_in(self, folder: Store) -> set[str]:
        prefix = f"{self.column}="
        return {
            name.removeprefix(prefix)
            for name in folder.names()
            if name.startswith(prefix)
        }

    def _balanced(self, df: DataFrame, large_partitions: Collection[str]) -> DataFrame:
        """Rebalance so large partitions span many tasks and small ones avoid many tiny files."""
        if not large_partitions:
            return df.hint("rebalance", self.column)
        is_large = is_one_of(self.column, large_partitions)
        rebalanced_df = df.filter(f"NOT {is_large}").hint("rebalance", self.column)
        return df.filter(is_large).unionByName(rebalanced_df)

    def _replace(self, df: DataFrame) -> int:
        with self.store.replacing(self.name) as staging:
            written_count = self._write(df, staging)
            if not written_count:
                create_empty_df(staging.spark, self.schema).write.parquet(
                    staging.folder, mode="append"
                )
        return written_count

    def _write(self, df: DataFrame, target: Store) -> int:
        df, observation = observe_metrics(df, written="count(*)")
        df.write.parquet(
            target.folder, partitionBy=self.column, compression=COMPRESSION
        )
        return observation.get["written"]

    def _swap_in_pending(self) -> None:
        pending = self.store.subfolder(_PENDING_DIR, self.name)
        if not paths.exists(pending.spark, pending.folder):
            return
        for folder in pending.names():
            self.store.withdraw(paths.join(self.name, folder))
            if pending.subfolder(folder).names():
                paths.rename(
                    pending.spark, pending.path(folder), self._folder.path(folder)
                )
        self.store.subfolder(_PENDING_DIR).withdraw(self.name)
