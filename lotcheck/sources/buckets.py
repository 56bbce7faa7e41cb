"""Sheets bucketed by a shared join key, so that cross-sheet checks need no shuffle.

The data is shuffled once, on write. After that each task checks one bucket of every sheet, and the
checks can be rerun with any tolerances.

A hot key would make its bucket as slow as all the others combined. Rows with a hot or blank key are
therefore stored separately, unbucketed, and hot keys are checked through the regular code path.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from lotcheck.functions.sql import literal, quote
from lotcheck.operators.findings import find, find_in_bucketed_sheets
from lotcheck.operators.frames import union_by_name
from lotcheck.operators.joins import find_hot_keys, estimate_key_counts
from lotcheck.operators.rules import KeyRule, Rule
from lotcheck.operators.typed import conform_to_schema
from lotcheck.schema import Sheet, Tables
from lotcheck.session import map_concurrently
from lotcheck.sheets import BAGS, SCANS
from lotcheck.sources.store import MissingTableError, Store

_BUCKETS = "buckets-"
_HOT = "hot"
_BLANK = "blank"


@dataclass(frozen=True)
class BucketedSheets:
    """Bucketed storage for ``sheets`` under ``by_<key>``. Requires only Spark's session catalog."""

    store: Store
    key: str = "bag_id"
    sheets: tuple[Sheet, ...] = (BAGS, SCANS)

    def write(self, tables: Tables, num_buckets: int | None = None) -> None:
        """Overwrite all the sheets together. Defaults to one bucket per shuffle partition."""
        spark = self.store.spark
        num_buckets = num_buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        key_dfs = (
            tables[s.name].filter(s[self.key].is_filled).select(self.key)
            for s in self.sheets
        )
        hot_keys = find_hot_keys(
            estimate_key_counts(union_by_name(key_dfs), [self.key]),
            self.key,
            num_buckets,
        )
        is_hot = (
            f"{quote(self.key)} IN ({', '.join(map(literal, hot_keys))})"
            if hot_keys
            else "false"
        )

        def write_sheet(sheet: Sheet, sheet_store: Store) -> None:
            df = conform_to_schema(tables[sheet.name], sheet)
            has_key = sheet[self.key].is_filled
            sheet_store.append(_BLANK, df.filter(f"NOT {has_key}"))
            if hot_keys:
                sheet_store.append(_HOT, df.filter(is_hot))
            # Repartition to match the bucketing, so that each bucket is written as one file.
            bucketed_df = df.filter(f"{has_key} AND NOT {is_hot}").repartition(
                num_buckets, self.key
            )
            writer = (
                bucketed_df.write.format("parquet")
                .bucketBy(num_buckets, self.key)
                .sortBy(self.key)
            )
            with _temp_table_name(spark) as table_name:
                writer.saveAsTable(
                    table_name, path=sheet_store.uri(f"{_BUCKETS}{num_buckets}")
                )

        with self.store.replacing(self._name) as staging_store:
            map_concurrently(
                spark,
                self.sheets,
                lambda s: write_sheet(s, staging_store.subfolder(s.name)),
            )

    def read(self, sheet: Sheet) -> DataFrame:
        """Read all raw rows of a sheet, including those with hot or blank keys."""
        return union_by_name(
            [
                self._bucketed(sheet),
                self._apart(sheet, _HOT),
                self._apart(sheet, _BLANK),
            ]
        )

    def find(self, rules: Sequence[Rule], run_time: datetime) -> DataFrame:
        """Return the findings of the rules that compare these sheets on the bucket key."""
        bucket_rules = [
            rule for rule in rules if isinstance(rule, KeyRule) and self._is_local(rule)
        ]
        if not bucket_rules:
            raise ValueError(f"none of the rules works on {self.key}")
        findings_dfs = [
            find_in_bucketed_sheets(
                {s.name: self._bucketed(s) for s in self.sheets}, bucket_rules, run_time
            )
        ]
        if self._folder(self.sheets[0]).exists(_HOT):
            findings_dfs.append(
                find(
                    {s.name: self._apart(s, _HOT) for s in self.sheets},
                    bucket_rules,
                    run_time,
                )
            )
        return union_by_name(findings_dfs)

    @property
    def _name(self) -> str:
        return f"by_{self.key}"

    def _is_local(self, rule: KeyRule) -> bool:
        join_keys = {rule.own_key, *(metric.key for metric in rule.facts().values())}
        return all(
            key.sheet in self.sheets and key.columns == (self.key,) for key in join_keys
        )

    def _folder(self, sheet: Sheet) -> Store:
        return self.store.subfolder(self._name, sheet.name)

    def _apart(self, sheet: Sheet, subfolder: str) -> DataFrame:
        return self._folder(sheet).read_or_empty(subfolder, sheet.raw_schema)

    def _bucketed(self, sheet: Sheet) -> DataFrame:
        """Read the buckets via a short-lived table, as Spark gets bucketing only from a catalog."""
        spark = self.store.spark
        sheet_store = self._folder(sheet)
        key = quote(self.key)
        bucket_folder = next(
            (name for name in sheet_store.names() if name.startswith(_BUCKETS)), None
        )
        if bucket_folder is None:
            raise MissingTableError(
                f"{self.store.folder} has no buckets of {sheet.name}"
            )
        with _temp_table_name(spark) as table_name:
            spark.sql(
                f"CREATE TABLE {table_name} ({sheet.raw_schema}) USING parquet CLUSTERED BY ({key})"
                f" SORTED BY ({key}) INTO {int(bucket_folder.removeprefix(_BUCKETS))} BUCKETS"
                f" LOCATION {literal(sheet_store.uri(bucket_folder))}"
            )
            return spark.table(table_name)


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique name for an external table, and drop the table on exit. Its files are kept."""
    table_name = f"lotcheck_{uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
