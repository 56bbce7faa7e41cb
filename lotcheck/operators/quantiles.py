"""Exact quantiles for groups of any size.

Spark's ``percentile`` holds all of a group's distinct values in one task's memory. This module
instead counts the values, range-partitions them, and finds each rank from the cumulative counts.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from lotcheck.functions.sql import Sql, quote
from lotcheck.operators.frames import aggregate, alias_exprs
from lotcheck.operators.joins import lookup_join
from lotcheck.operators.ranking import SLICE_COLUMN, sort_into_range_partitions
from lotcheck.scratch import materialize


def describe(df: DataFrame, group_by: Sequence[str], column: str) -> DataFrame:
    """Compute count, mean, sample stddev, min, max and quartiles of a decimal column per group.

    Quartiles are exact decimals, linearly interpolated between the two nearest values. Nulls are
    ignored, and groups with a null key or no values are omitted.
    """
    return aggregate(
        _rank_values(df, group_by, column),
        group_by,
        value_count="sum(n)",
        mean_value="max(mean)",
        std_dev="sqrt(try_divide(sum(n * pow(x - mean, 2)), sum(n) - 1))",
        min_value="min(x)",
        q1=_percentile(25),
        q2=_percentile(50),
        q3=_percentile(75),
        max_value="max(x)",
    )


def compute_percentiles(
    df: DataFrame, group_by: Sequence[str], column: str, wanted: Mapping[str, int]
) -> DataFrame:
    """Compute percentiles per group, interpolated as in ``describe``.

    ``wanted`` maps output column names to integer percentiles.
    """
    percentile_exprs = {name: _percentile(percent) for name, percent in wanted.items()}
    return aggregate(_rank_values(df, group_by, column), group_by, **percentile_exprs)


def find_outliers(df: DataFrame, group_by: Sequence[str], column: str) -> DataFrame:
    """Return the rows more than 1.5 interquartile ranges outside their group's quartiles.

    Adds ``q1``, ``q3`` and ``side`` (``low`` or ``high``). A value on a bound is not an outlier.
    """
    df = materialize(df)
    iqr_margin = "1.5 * (q3 - q1)"
    bounds_df = describe(df, group_by, column).selectExpr(
        *map(quote, group_by),
        *alias_exprs(
            _low=f"q1 - {iqr_margin}",
            _high=f"q3 + {iqr_margin}",
            q1="double(q1)",
            q3="double(q3)",
        ),
    )
    value = quote(column)
    side_expr = f"CASE WHEN {value} < _low THEN 'low' WHEN {value} > _high THEN 'high' END AS side"
    joined_df = lookup_join(df, materialize(bounds_df), group_by, "inner")
    return joined_df.selectExpr(*map(quote, df.columns), "q1", "q3", side_expr).filter(
        "side IS NOT NULL"
    )


def _rank_values(df: DataFrame, group_by: Sequence[str], column: str) -> DataFrame:
    """Return one row per group and distinct value ``x``.

    Includes its count ``n``, the count of smaller values ``below``, and the group's size and mean.
    """
    values_df = df.selectExpr(*map(quote, group_by), f"{quote(column)} AS x")
    partitioned_df = sort_into_range_partitions(
        aggregate(values_df, [*group_by, "x"], n="count(*)"), [*group_by, "x"]
    ).dropna()
    partition_clause = f"PARTITION BY {', '.join(map(quote, group_by))}"
    partition_stats_df = aggregate(
        partitioned_df, [*group_by, SLICE_COLUMN], n="sum(n)", amount="sum(x * n)"
    ).selectExpr(
        *map(quote, group_by),
        SLICE_COLUMN,
        *alias_exprs(
            earlier=f"sum(n) OVER ({partition_clause} ORDER BY {SLICE_COLUMN}) - n",
            size=f"sum(n) OVER ({partition_clause})",
            mean=f"double(sum(amount) OVER ({partition_clause})) / sum(n) OVER ({partition_clause})",
        ),
    )
    rank_expr = (
        f"earlier + sum(n) OVER ({partition_clause}, {SLICE_COLUMN} ORDER BY x) - n"
    )
    return partitioned_df.join(
        partition_stats_df, [*group_by, SLICE_COLUMN]
    ).selectExpr("*", f"{rank_expr} AS below")


def _value_at_rank(rank: Sql) -> Sql:
    return f"max(IF({rank} >= below AND {rank} < below + n, x, NULL))"


def _percentile(percent: int) -> Sql:
    scaled_rank = f"{percent:d} * (size - 1)"
    lower = _value_at_rank(f"({scaled_rank}) DIV 100")
    upper = _value_at_rank(f"({scaled_rank} + 99) DIV 100")
    fraction = f"CAST(max(({scaled_rank}) % 100) * 0.01 AS decimal(2,2))"
    return f"{lower} + ({upper} - {lower}) * {fraction}"
