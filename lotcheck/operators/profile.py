"""Data profiling for raw sheets. Every profile partially aggregates before the shuffle."""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc, expr, lit

from lotcheck.functions.measures import ratio_pct
from lotcheck.functions.sql import as_rows, literal, quote, record, string_array
from lotcheck.operators.frames import aggregate, alias_exprs, union_by_name
from lotcheck.operators.quantiles import describe
from lotcheck.operators.ranking import get_top_rows, with_row_position
from lotcheck.operators.typed import cast_columns
from lotcheck.schema import NUMBER, ROW_ID, TEXT, Sheet
from lotcheck.scratch import materialize

_STATISTICS = ("mean_value", "std_dev", "min_value", "q1", "q2", "q3", "max_value")
_QUARTILES = (0.25, 0.5, 0.75)


def profile_columns(df: DataFrame, sheet: Sheet) -> DataFrame:
    """Return each column's position, type and number of cells that would silently cast to null."""
    cast_failure_exprs = {
        field.name: f"count_if(NOT {field.is_missing}) - count({field.value})"
        for field in sheet.fields
        if field.kind is not TEXT
    }
    return aggregate(df, _rows="count(*)", **cast_failure_exprs).selectExpr(
        as_rows(
            record(
                sheet=literal(sheet.name),
                column_name=literal(field.name),
                column_position=str(position),
                kind=literal(field.kind.name),
                sheet_rows="_rows",
                sheet_columns=str(len(sheet.fields)),
                unreadable_cells=(
                    field.cell if field.name in cast_failure_exprs else literal(0)
                ),
            )
            for position, field in enumerate(sheet.fields, start=1)
        )
    )


def profile_missing_values(df: DataFrame, sheet: Sheet) -> DataFrame:
    """Return the count and percentage of missing values for each column that has any."""
    missing_count_exprs = {
        field.name: f"count_if({field.is_missing})" for field in sheet.fields
    }
    counts_df = aggregate(df, _rows="count(*)", **missing_count_exprs).selectExpr(
        "_rows",
        as_rows(
            record(column_name=literal(name), missing_count=quote(name))
            for name in missing_count_exprs
        ),
    )
    return counts_df.filter("missing_count > 0").selectExpr(
        f"{literal(sheet.name)} AS sheet",
        "column_name",
        "missing_count",
        f"double({ratio_pct('missing_count', '_rows', places=1)}) AS missing_pct",
    )


def profile_numeric_columns(
    df: DataFrame, sheet: Sheet, columns: Sequence[str]
) -> DataFrame:
    """Return one row of exact statistics per numeric column, including columns with no values."""
    stats_df = describe(
        _unpivot_numeric_columns(df, sheet, columns), ["column_name"], "value"
    )
    return aggregate(
        union_by_name([_create_column_names_df(df, columns), stats_df]),
        ["column_name"],
        value_count="coalesce(max(value_count), 0)",
        **{name: f"double(max({name}))" for name in _STATISTICS},
    )


def profile_numeric_columns_approx(
    df: DataFrame, sheet: Sheet, relative_error: float = 0.0005
) -> DataFrame:
    """Return exact count, min and max, and approximate quartiles per numeric column, with no sort.

    Each estimate is an actual column value whose rank is off by at most ``relative_error`` times
    the count. Spark's sketch stores doubles, and about a hundred large decimals can round to the
    same double. A second pass therefore counts the values that round to an estimate individually,
    and buckets the rest by range.
    """
    columns = [field.name for field in sheet.fields if field.kind is NUMBER]
    values_df = _unpivot_numeric_columns(df, sheet, columns)
    percentile_expr = f"percentile_approx(double(value), array{_QUARTILES}, {ceil(1 / relative_error)})"
    # Safe to broadcast: one row per numeric column of the sheet.
    estimates_df = broadcast(
        aggregate(values_df, ["column_name"], near=percentile_expr)
    )
    estimate_exprs = [f"near[{index}]" for index in range(len(_QUARTILES))]
    bucketed_df = values_df.join(estimates_df, "column_name").selectExpr(
        "column_name",
        "value",
        *(
            f"int(sign(double(value) - {estimate})) AS side_{i}"
            for i, estimate in enumerate(estimate_exprs)
        ),
        f"IF(double(value) IN ({', '.join(estimate_exprs)}), value, NULL) AS candidate",
    )
    bucket_columns = [column for column in bucketed_df.columns if column != "value"]
    bucket_stats_df = aggregate(
        bucketed_df,
        bucket_columns,
        size="count(value)",
        low="min(value)",
        high="max(value)",
    )
    cumulative_df = bucket_stats_df.selectExpr(
        "*",
        "sum(size) OVER (PARTITION BY column_name ORDER BY low) AS reached",
        "sum(size) OVER (PARTITION BY column_name) AS total",
    )
    quartile_exprs = {
        f"q{i + 1}": f"coalesce(min(IF(side_{i} = 0 AND reached >= {quantile} * total, low, NULL)),"
        f" max(IF(side_{i} = 0, low, NULL)))"
        for i, quantile in enumerate(_QUARTILES)
    }
    return aggregate(
        union_by_name([_create_column_names_df(df, columns), cumulative_df]),
        [lit(sheet.name).alias("sheet"), "column_name"],
        value_count="coalesce(sum(size), 0)",
        min_value="min(low)",
        **quartile_exprs,
        max_value="max(high)",
    )


def profile_decimal_commas(df: DataFrame, sheet: Sheet, column: str) -> DataFrame:
    """Count each raw value containing a comma in a numeric column, and add the column's minimum."""
    field = sheet[column]
    min_df = aggregate(df, lowest=f"min({field.value})")
    with_comma_df = df.filter(f"contains({field.cell}, ',')")
    counts_df = aggregate(with_comma_df, [column], occurrences="count(*)")
    return counts_df.withColumn("lowest", min_df.scalar())


def value_counts(df: DataFrame, column: str, name: str = "rows") -> DataFrame:
    """Count the rows for each non-null value, ranked by descending frequency."""
    counts_df = aggregate(
        df.filter(f"{quote(column)} IS NOT NULL"), [column], **{name: "count(*)"}
    )
    return with_row_position(counts_df, [desc(name), column])


def histogram(
    df: DataFrame,
    column: str,
    bins: int = 20,
    by: Sequence[str] = (),
    name: str = "rows",
) -> DataFrame:
    """Compute an equal-width histogram of a decimal column, assigning bins with exact arithmetic.

    Each bin includes its lower edge, and the last also includes the maximum. A constant column has
    one bin. Groups in ``by`` share the same edges and omit empty bins; without groups, empty bins
    are included. Rows with a null value or group are excluded.
    """
    values_df = df.selectExpr(*map(quote, by), f"{quote(column)} AS _value")
    counts_df = materialize(
        aggregate(values_df, values_df.columns, _rows="count(*)")
    ).dropna()
    min_value, max_value = aggregate(
        counts_df, low="min(_value)", high="max(_value)"
    ).first()
    min_expr = literal(min_value or 0)
    range_expr = literal((max_value or 0) - (min_value or 0))
    effective_bins = 0 if min_value is None else 1 if min_value == max_value else bins

    bin_expr = (
        f"least(((_value - {min_expr}) * {bins:d}) DIV {range_expr} + 1, {bins:d})"
    )
    binned_df = counts_df.withColumn(
        "bin", expr(f"int({bin_expr})" if effective_bins > 1 else "1")
    )
    if not by:
        all_bins_df = df.sparkSession.range(1, effective_bins + 1, numPartitions=1)
        binned_df = union_by_name(
            [binned_df, all_bins_df.selectExpr("int(id) AS bin", "0L AS _rows")]
        )
    return aggregate(binned_df, [*by, "bin"], _rows="sum(_rows)").selectExpr(
        *map(quote, by),
        "bin",
        *alias_exprs(
            lower_edge=f"double({min_expr} * {bins:d} + (bin - 1) * {range_expr}) / {bins:d}",
            upper_edge=f"double({min_expr} * {bins:d} + bin * {range_expr}) / {bins:d}",
            **{name: "_rows"},
        ),
    )


def preview(df: DataFrame, columns: Sequence[str], limit: int = 10) -> DataFrame:
    """Return the first ``limit`` rows in source order."""
    return get_top_rows(df.select(ROW_ID, *columns), [ROW_ID], limit)


def _unpivot_numeric_columns(
    df: DataFrame, sheet: Sheet, columns: Sequence[str]
) -> DataFrame:
    """Cast the columns and unpivot them into ``column_name`` and ``value``, one row per cell."""
    return cast_columns(df, sheet, columns).unpivot(
        [], list(columns), "column_name", "value"
    )


def _create_column_names_df(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.sparkSession.sql(
        f"SELECT explode({string_array(columns)}) AS column_name"
    )
