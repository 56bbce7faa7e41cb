"""Helpers for measuring shuffle size and building wide rows that are expensive to shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lotcheck.operators.typed import conform_to_schema
from lotcheck.schema import Sheet
from lotcheck.scratch import materialize

ROWS, WIDTH = 2000, 4000
# 10% of the size of one full shuffle of the wide rows.
MAX_SHUFFLE_BYTES = ROWS * WIDTH // 10


def build_wide_rows(spark: SparkSession, sheet: Sheet) -> DataFrame:
    """Build and materialize synthetic bag sheet rows with a very long username."""
    exprs = (
        "id AS row_id",
        "'B-' || id AS bag_id",
        "'20' AS weight",
        "'20' AS bag_weight",
    )
    df = spark.range(0, ROWS, 1, 2).selectExpr(
        *exprs, f"rpad(id, {WIDTH}, 'x') AS username"
    )
    return materialize(conform_to_schema(df, sheet))


def measure_shuffle_bytes(df: DataFrame) -> int:
    """Execute the DataFrame and return the total uncompressed size of its shuffles in bytes."""
    plan = df.select("*")._jdf.queryExecution().executedPlan()
    plan.execute().count()
    return _sum_shuffle_bytes(plan)


def _sum_shuffle_bytes(node) -> int:
    node_name = node.nodeName()
    if node_name == "AdaptiveSparkPlan":
        return _sum_shuffle_bytes(node.executedPlan())
    if node_name.endswith("QueryStage"):
        return _sum_shuffle_bytes(node.plan())
    node_bytes = (
        node.metrics().apply("dataSize").value() if node_name == "Exchange" else 0
    )
    children = node.children()
    return node_bytes + sum(
        _sum_shuffle_bytes(children.apply(i)) for i in range(children.size())
    )
