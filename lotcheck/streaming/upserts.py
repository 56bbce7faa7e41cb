"""Merge-on-read tables in plain Parquet, which micro-batches update by writing only the changes."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from lotcheck import paths
from lotcheck.functions.sql import Sql, literal
from lotcheck.operators.bloom import SMALL_FILTER_WORDS, apply_bloom_filter
from lotcheck.operators.frames import create_empty_df, union_by_name
from lotcheck.operators.lookups import deduplicate_by_key
from lotcheck.sources.store import Store

_VERSION = "_version"
_REVISIONS_PER_BATCH = 10**6
_CHANGES, _SNAPSHOT = "changes", "snapshot"


@dataclass(frozen=True)
class Journal:
    """A versioned log of rows.

    Each version is written to its own folder, so replays are idempotent. Every ``snapshot_every``
    versions, all rows so far are reduced by ``compact`` and written as a snapshot, which bounds the
    number of folders that a read opens.
    """

    store: Store
    schema: str
    compact: Callable[[DataFrame], DataFrame]
    snapshot_every: int = 20

    def write(self, df: DataFrame, version: int) -> None:
        previous_folders = self._folders(before=version)
        kind = _CHANGES
        if (
            sum(name.endswith(_CHANGES) for name in previous_folders.values()) + 1
            >= self.snapshot_every
        ):
            df = self.compact(union_by_name([self._rows(previous_folders), df]))
            kind = _SNAPSHOT
        self.store.replace(f"{version:018d}-{kind}", df)

    def read(self, before: float = float("inf")) -> DataFrame:
        """Read the latest snapshot and subsequent changes, using only versions below ``before``."""
        return self._rows(self._folders(before))

    def last_version(self) -> int | None:
        return max(self._folders(), default=None)

    def _folders(self, before: float = float("inf")) -> dict[int, str]:
        """Return the committed folders by version, starting from the latest snapshot."""
        markers = paths.matching(self.store.spark, self.store.path("*", "_SUCCESS"))
        names = [marker.split("/")[-2] for marker in markers]
        folders = {}
        for version, name in sorted(
            (int(name.partition("-")[0]), name) for name in names
        ):
            if version < before:
                folders = ({} if name.endswith(_SNAPSHOT) else folders) | {
                    version: name
                }
        return folders

    def _rows(self, folders: dict[int, str]) -> DataFrame:
        spark = self.store.spark
        if not folders:
            return create_empty_df(spark, self.schema)
        return spark.read.schema(self.schema).parquet(
            *map(self.store.path, folders.values())
        )


@dataclass(frozen=True)
class UpsertTable:
    """A table that is upserted by key, with last-write-wins semantics.

    A row that fails the ``listed`` predicate is a tombstone: it deletes its key from the table.
    """

    store: Store
    key: str
    schema: str
    listed: Sql = "true"
    snapshot_every: int = 20

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Upsert one micro-batch's rows, which must be unique by key."""
        self._write(df, batch_id * _REVISIONS_PER_BATCH)

    def revise(self, df: DataFrame) -> None:
        """Correct rows written by earlier micro-batches. Call only while the stream is stopped."""
        if (last_version := self._journal.last_version()) is not None:
            self._write(df, last_version + 1)

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        return self._latest(self._journal.read()).drop(_VERSION)

    @property
    def _journal(self) -> Journal:
        schema = f"{self.schema}, {_VERSION} bigint"
        return Journal(self.store, schema, self._latest, self.snapshot_every)

    def _write(self, df: DataFrame, version: int) -> None:
        """Write a version, keeping tombstones only for keys that may have been written before."""
        if self.listed != "true":
            deletes_df = df.filter(f"({self.listed}) IS NOT TRUE")
            tombstones = apply_bloom_filter(
                deletes_df,
                self._journal.read(before=version),
                [self.key],
                SMALL_FILTER_WORDS,
            )
            df = union_by_name([df.filter(self.listed), tombstones])
        self._journal.write(
            df.selectExpr("*", f"{literal(version)} AS {_VERSION}"), version
        )

    def _latest(self, versioned_df: DataFrame) -> DataFrame:
        return deduplicate_by_key(versioned_df, [self.key], _VERSION, last=True).filter(
            self.listed
        )
