"""DataFrame helpers shared by the other operators."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from lotcheck import paths
from lotcheck.functions.sql import Sql, quote


def alias_exprs(**expressions: Sql) -> list[Sql]:
    """Alias each expression to its keyword name, for use in ``selectExpr``."""
    return [
        f"{expression} AS {quote(name)}" for name, expression in expressions.items()
    ]


def aggregate(
    rows: DataFrame, by: Sequence[str | Column] = (), /, **figures: Sql
) -> DataFrame:
    """Compute the named aggregates per group. Returns exactly one row if ``by`` is empty."""
    return rows.groupBy(*by).agg(*map(expr, alias_exprs(**figures)))


def observe_metrics(
    rows: DataFrame, /, **figures: Sql
) -> tuple[DataFrame, Observation]:
    """Return the DataFrame and an ``Observation`` that collects metrics during its first action.

    There must be no shuffle between this call and the action. Spark counts each task in the final
    stage once regardless of retries, but may double-count tasks from earlier stages.
    """
    observation = Observation()
    return rows.observe(observation, *map(expr, alias_exprs(**figures))), observation


def get_input_size_bytes(rows: DataFrame, max_bytes: int) -> int | None:
    """Return the total input file size, or None if there are no files or it exceeds the limit."""
    total_bytes = 0
    for file in rows.inputFiles():
        total_bytes += paths.file_size(rows.sparkSession, file)
        if total_bytes > max_bytes:
            return None
    return total_bytes or None


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins with it are optimized away."""
    return (
        spark.range(0)
        .selectExpr(f"inline(CAST(array() AS array<struct<{schema}>>))")
        .limit(0)
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def count_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row with a count column per table, using a single pass that reads no columns."""
    tagged_df = union_by_name(
        df.selectExpr(f"{tag} AS tag") for tag, df in enumerate(tables.values())
    )
    return aggregate(
        tagged_df, **{name: f"count_if(tag = {tag})" for tag, name in enumerate(tables)}
    )


def drop_incomplete_rows(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any of the given columns."""
    return rows.dropna(subset=list(columns))
