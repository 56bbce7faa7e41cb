"""Per-key metrics used by cross-row and cross-sheet checks.

Every metric is an aggregate with fixed-size state, so Spark partially aggregates hot keys before
the shuffle. Inputs from different sheets are unioned rather than joined and share that shuffle.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from lotcheck.functions.sql import Sql, all_of, quote
from lotcheck.operators.frames import aggregate, alias_exprs, union_by_name
from lotcheck.schema import ROW_ID, Sheet, Tables

# 1 for a row inserted into a sheet, -1 for a retracted row.
SIGN_COLUMN = "_sign"

_NET_COUNT = f"sum(IF({{0}} IS NULL, 0, {SIGN_COLUMN}))"
_NET_TOTAL = f"named_struct('n', {_NET_COUNT}, 'amount', sum(IF({SIGN_COLUMN} < 0, -{{0}}, {{0}})))"


@dataclass(frozen=True)
class KeyMetric:
    """A per-key metric: ``reading`` is the row-level input to the aggregate template ``summary``.

    Metrics that support incremental updates also define ``tally``, which computes a partial
    aggregate from signed rows, and ``merge``, which combines partial aggregates into the result.
    """

    key: JoinKey
    reading: Sql
    summary: str
    without_rows: Sql = "NULL"
    tally: str | None = None
    merge: str | None = None


@dataclass(frozen=True)
class JoinKey:
    """The join key columns of a sheet. Rows with a blank key column match nothing."""

    sheet: Sheet
    columns: tuple[str, ...]

    @classmethod
    def of(cls, sheet: Sheet, *columns: str) -> JoinKey:
        return cls(sheet, columns)

    @property
    def is_filled(self) -> Sql:
        return all_of(self.sheet[column].is_filled for column in self.columns)

    def count(self, expr: Sql = "true") -> KeyMetric:
        """Count the rows per key, or only those where ``expr`` is not null."""
        return KeyMetric(
            self, expr, "count({0})", "0", _NET_COUNT, "coalesce(sum({0}), 0)"
        )

    def distinct(self, expr: Sql) -> KeyMetric:
        """Count the distinct values per key. Spark deduplicates the values first."""
        return KeyMetric(self, expr, "count(DISTINCT {0})", "0")

    def total(self, expr: Sql) -> KeyMetric:
        """Sum the values per key, including duplicates and negatives; null if there are none."""
        merge_template = "IF(sum({0}.n) > 0, sum({0}.amount), NULL)"
        return KeyMetric(self, expr, "sum({0})", tally=_NET_TOTAL, merge=merge_template)

    def lowest(self, expr: Sql) -> KeyMetric:
        return KeyMetric(self, expr, "min({0})")

    def highest(self, expr: Sql) -> KeyMetric:
        return KeyMetric(self, expr, "max({0})")

    def last(self, expr: Sql) -> KeyMetric:
        """Take the last non-null value per key, in source order."""
        return KeyMetric(
            self, expr, f"max_by({{0}}, IF({{0}} IS NULL, NULL, {ROW_ID}))"
        )


def value_if_has_record_id(sheet: Sheet, column: str) -> Sql:
    """Return the column's value, or null for rows without a record id so that totals skip them."""
    return f"IF({sheet[sheet.record_id].is_filled}, {sheet[column].value}, NULL)"


def aggregate_metrics_by_key(
    tables: Tables,
    key_columns: Sequence[str],
    metrics: Mapping[str, KeyMetric],
    partial_aggs: Mapping[JoinKey, DataFrame] | None = None,
) -> DataFrame:
    """Return one row of metrics per key in any source sheet, with the key named ``key_columns``.

    Metrics whose join key is in ``partial_aggs`` are merged from those without reading the sheet.
    """
    partial_aggs, agg_exprs = partial_aggs or {}, {}
    input_aliases: dict[JoinKey, dict[Sql, str]] = defaultdict(dict)
    for index, (name, metric) in enumerate(metrics.items()):
        is_preaggregated = metric.key in partial_aggs
        input_expr, agg_template = (
            (quote(name), metric.merge)
            if is_preaggregated
            else (metric.reading, metric.summary)
        )
        agg_exprs[name] = agg_template.format(
            input_aliases[metric.key].setdefault(input_expr, f"_reading_{index}")
        )

    def select_inputs(key: JoinKey) -> DataFrame:
        key_exprs = (
            f"{quote(column)} AS {quote(alias)}"
            for column, alias in zip(key.columns, key_columns)
        )
        input_exprs = (
            f"{expr} AS {alias}" for expr, alias in input_aliases[key].items()
        )
        if key in partial_aggs:
            return partial_aggs[key].selectExpr(*key_exprs, *input_exprs)
        return (
            tables[key.sheet.name]
            .filter(key.is_filled)
            .selectExpr(*key_exprs, ROW_ID, *input_exprs)
        )

    return aggregate(
        union_by_name(map(select_inputs, input_aliases)), key_columns, **agg_exprs
    )


def tally(
    signed_df: DataFrame, key: JoinKey, metrics: Mapping[str, KeyMetric]
) -> DataFrame:
    """Aggregate inserted and retracted rows into one row of metric deltas per key."""
    delta_exprs = {
        name: metric.tally.format(metric.reading) for name, metric in metrics.items()
    }
    return aggregate(signed_df.filter(key.is_filled), key.columns, **delta_exprs)


def join_bucketed_metrics(
    tables: Tables, key: JoinKey, metrics: Mapping[str, KeyMetric]
) -> DataFrame:
    """Join per-key metrics to the rows with a non-blank key, for sheets bucketed on that key.

    Each sheet is aggregated separately, because a union would hide the bucketing from the planner.
    """
    df = tables[key.sheet.name].filter(key.is_filled)
    original_columns = df.columns
    for source_key in dict.fromkeys(metric.key for metric in metrics.values()):
        source_metrics = {
            name: metric for name, metric in metrics.items() if metric.key == source_key
        }
        metrics_df = aggregate_metrics_by_key(tables, key.columns, source_metrics)
        df = df.join(metrics_df.hint("merge"), list(key.columns), "left")
    coalesced_exprs = {
        name: f"coalesce({quote(name)}, {metric.without_rows})"
        for name, metric in metrics.items()
    }
    return df.selectExpr(*map(quote, original_columns), *alias_exprs(**coalesced_exprs))


def get_distinct_key_owners(
    df: DataFrame, key: JoinKey, owner_column: str
) -> DataFrame:
    """Return the distinct (key, owner) pairs, excluding those where either is blank."""
    non_blank_df = df.filter(all_of([key.is_filled, key.sheet[owner_column].is_filled]))
    return non_blank_df.select(*key.columns, owner_column).distinct()


def deduplicate_by_key(
    df: DataFrame, key_columns: Sequence[str], order_by: Sql = ROW_ID, *, last: bool
) -> DataFrame:
    """Keep the first or last row per key. Unlike a ranking window, this aggregates map-side."""
    value_columns = ", ".join(
        quote(column) for column in df.columns if column not in key_columns
    )
    selected_row_expr = (
        f"{'max_by' if last else 'min_by'}(struct({value_columns}), {order_by})"
    )
    return aggregate(df, key_columns, _picked=selected_row_expr).select(
        *key_columns, "_picked.*"
    )
