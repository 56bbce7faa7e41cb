"""Correlation and linear trends, each computed with a single global aggregation."""

from __future__ import annotations

from pyspark.sql import DataFrame

from lotcheck.functions.sql import Sql, quote
from lotcheck.operators.frames import aggregate, alias_exprs

WEAK_CORRELATION_LIMIT = 0.3
MODERATE_CORRELATION_LIMIT = 0.7
_MIN_P_VALUE = 1e-300


def compute_correlation(df: DataFrame, x_col: str, y_col: str) -> DataFrame:
    """Return one row with Pearson's r, its two-sided p-value and a strength label.

    Only complete pairs are used. r is null for fewer than two pairs or a constant variable; the
    p-value needs at least three pairs.
    """
    pearson_r_expr = (
        "greatest(-1, least(1, regr_sxy(y, x) / sqrt(regr_sxx(y, x) * regr_syy(y, x))))"
    )
    stats_df = aggregate(
        _nullify_incomplete_pairs(df, x_col, y_col),
        pairs="count(x)",
        pearson_r=f"CASE WHEN {_is_non_constant('x')} AND {_is_non_constant('y')} THEN {pearson_r_expr} END",
    )
    # The Student's t tail probability is a regularised incomplete beta function, available from
    # the Commons Math library bundled with Spark.
    p_value_expr = (
        "double(try_reflect('org.apache.commons.math3.special.Beta', 'regularizedBeta',"
        " (1 - pearson_r) * (1 + pearson_r), (pairs - 2) / 2D, 0.5D))"
    )
    return stats_df.selectExpr(
        "*", f"CASE WHEN pairs > 2 THEN {p_value_expr} END AS tail"
    ).selectExpr(
        "pairs",
        "pearson_r",
        *alias_exprs(
            p_value=f"IF(tail < {_MIN_P_VALUE}, 0D, tail)",
            strength=f"CASE WHEN abs(pearson_r) < {WEAK_CORRELATION_LIMIT} THEN 'weak'"
            f" WHEN abs(pearson_r) < {MODERATE_CORRELATION_LIMIT} THEN 'moderate'"
            " WHEN pearson_r IS NOT NULL THEN 'strong' END",
        ),
    )


def fit_linear_trend(
    df: DataFrame, x_col: str, y_col: str, num_points: int
) -> DataFrame:
    """Fit a least-squares line of y on x, evaluated at evenly spaced points from min(x) to max(x).

    The result is empty unless the complete pairs have at least two distinct x values.
    """
    if num_points < 2:
        raise ValueError("a line needs at least two points")
    regression_df = aggregate(
        _nullify_incomplete_pairs(df, x_col, y_col),
        slope="regr_slope(y, x)",
        intercept="regr_intercept(y, x)",
        pairs="count(x)",
        low="min(x)",
        high="max(x)",
    )
    x_expr = f"low + (high - low) * (point_number - 1) / {num_points - 1:d}"
    return (
        regression_df.filter("low < high")
        .selectExpr("*", f"explode(sequence(1, {num_points:d})) AS point_number")
        .selectExpr(
            "point_number",
            *alias_exprs(x=x_expr, fitted=f"intercept + slope * ({x_expr})"),
            "slope",
            "intercept",
            "pairs",
        )
    )


def _nullify_incomplete_pairs(df: DataFrame, x_col: str, y_col: str) -> DataFrame:
    """Null out incomplete pairs. A filter would be pushed down and evaluate each cell twice."""
    x_col, y_col = quote(x_col), quote(y_col)
    pair_exprs = alias_exprs(
        x=f"nvl2({y_col}, double({x_col}), NULL)",
        y=f"nvl2({x_col}, double({y_col}), NULL)",
    )
    return df.selectExpr(*pair_exprs)


def _is_non_constant(column: Sql) -> Sql:
    """Compare min and max, because rounding can give a constant column a tiny nonzero variance."""
    return f"min({column}) < max({column})"
