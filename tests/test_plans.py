"""Tests for the physical plan properties that determine scalability on large inputs."""

from __future__ import annotations

import re
from collections import Counter

import pytest

from lotcheck.operators.findings import find
from lotcheck.operators.joins import KEY_COUNT_COLUMN, lookup_join, estimate_key_counts
from lotcheck.queries import (
    checks,
    inputs,
)
from lotcheck.sheets import SCANS
from tests.compare import assert_same_rows
from tests.samples import RUN_TIME

# The JVM interprets methods above this size instead of JIT-compiling them.
MAX_COMPILED_METHOD_BYTES = 8000


def create_session(spark, **settings):
    session = spark.newSession()
    for name, value in settings.items():
        session.conf.set(f"spark.sql.{name.replace('_', '.')}", value)
    return session


@pytest.mark.parametrize("hot_key", ["-1", "NULL"])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_distributes_hot_key_across_tasks(uncoalesced, how, hot_key):
    ids_df = uncoalesced.range(0, 48_000, 1, 4)
    df = ids_df.selectExpr(
        f"IF(id % 3 = 0, {hot_key}, id DIV 2) AS key", "id AS row_id"
    )
    duplicate_keys_df = df.groupBy("key").count().filter("count > 1")

    joined_df = lookup_join(df, duplicate_keys_df, ["key"], how)

    assert_same_rows(joined_df, df.join(duplicate_keys_df, "key", how))
    rows_per_task = Counter(joined_df.selectExpr("spark_partition_id()").collect())
    assert max(rows_per_task.values()) < 48_000 / 5


def test_aqe_skew_join_handles_undetected_hot_key(spark, explain):
    session = create_session(
        spark,
        autoBroadcastJoinThreshold="-1",
        shuffle_partitions="50",
        adaptive_skewJoin_skewedPartitionThresholdInBytes="10k",
        adaptive_advisoryPartitionSizeInBytes="10k",
    )
    df = session.range(0, 90_000, 1, 8).selectExpr(
        "id", "IF(id % 3 = 0, -1, id) AS key"
    )
    duplicate_keys_df = df.groupBy("key").count().filter("count > 1")
    joined_df = lookup_join(
        df,
        duplicate_keys_df,
        ["key"],
        "inner",
        estimate_key_counts(df.limit(0), ["key"]),
    )
    agg_df = joined_df.selectExpr("count(*)", "max(id)")
    assert agg_df.collect()[0][0] == 30_000
    assert "skew=true" in explain(agg_df)


def test_salts_any_number_of_hot_keys(spark, explain):
    session = create_session(
        spark, autoBroadcastJoinThreshold="-1", shuffle_partitions="2000"
    )
    df = session.range(150).selectExpr("id AS key", "id AS row_id")
    key_counts_df = df.selectExpr("key", f"10000 AS {KEY_COUNT_COLUMN}")
    session.conf.set("spark.sql.debug.maxToStringFields", "1000")
    plan = explain(lookup_join(df, df.select("key"), ["key"], "inner", key_counts_df))
    assert all(
        str(key_hash) in plan
        for (key_hash,) in df.selectExpr("xxhash64(key)").collect()
    )


def count_table_scans(plans):
    """Count the scans of each table across the given plans."""
    return Counter(re.findall(r"Location: .*/(\w+)\.parquet]", "\n".join(plans)))


def count_operators_above_scans(plan):
    """Count the operators downstream of the sheet scans, by operator type."""
    scan_ids = re.findall(
        r"\((\d+)\) Scan parquet.*\n.*\n.*\nLocation: .*\.parquet]", plan
    )
    ancestors, downstream = {}, set()
    for indent, name, node_id in re.findall(
        r"^([ :+-]*)(\w+).* \((\d+)\)$", plan, re.MULTILINE
    ):
        ancestors = {
            depth: node for depth, node in ancestors.items() if depth < len(indent)
        }
        downstream.update(ancestors.values() if node_id in scan_ids else ())
        ancestors[len(indent)] = name, node_id
    return Counter(name for name, _ in downstream)


def test_reused_bags_check_distributes_hot_key_across_tasks(uncoalesced):
    scans_df = uncoalesced.range(0, 48_000, 1, 4).selectExpr(
        "id AS row_id",
        "IF(id % 3 = 0, 'NO-TAG', string(id)) AS bag_id",
        "string(id DIV 6) AS application_id",
    )
    rules = [
        rule for rule in inputs.get_all_rules(uncoalesced) if rule.name == "reused_bags"
    ]
    findings_df = find({SCANS.name: scans_df}, rules, RUN_TIME, carry=["figures"])
    rows_per_task = Counter(
        findings_df.selectExpr("spark_partition_id()", "figures[0]").collect()
    )
    assert {owner_count for _, owner_count in rows_per_task} == {"8000"}
    assert rows_per_task.total() == 16_000 and max(rows_per_task.values()) < 16_000 / 3
