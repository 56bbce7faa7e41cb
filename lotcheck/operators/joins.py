"""Skew-aware joins between a large DataFrame and a lookup table."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from math import ceil, log

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit

from lotcheck.functions.sql import Sql, literal, quote
from lotcheck.operators.frames import get_input_size_bytes
from lotcheck.schema import ROW_ID
from lotcheck.session import get_size_setting_bytes

# Keys with fewer rows than this are never worth salting.
FREQUENT_KEY_THRESHOLD = 2000
KEY_COUNT_COLUMN = "key_rows"

_KEY_HASH = "_key_hash"
_SALT = "_salt"

_SAMPLE_RATE_DENOMINATOR = 100
_SALTS_PER_PARTITION = 16


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str,
    key_counts_df: DataFrame | None = None,
) -> DataFrame:
    """Join to a lookup table with one or a few rows per key (inner, left, semi or anti join).

    A small lookup is left for Spark to broadcast. Otherwise each hot key is salted in proportion
    to its row count, and its lookup rows are replicated for every salt. Hot keys are collected
    eagerly from ``key_counts_df``, which must have ``key_rows`` for at least the frequent keys, or
    else from a sample of ``df``. They only affect partitioning, so the result is always exact.

    The key hash is added as an extra join key. This forces a separate shuffle for a lookup just
    aggregated by ``on``, which adaptive query execution needs to split any remaining skew.
    """
    key_hash_expr = f"{build_key_hash(df, on)} AS {_KEY_HASH}"
    left_df = df.selectExpr("*", key_hash_expr)
    right_df = lookup_df.selectExpr("*", key_hash_expr)
    helper_columns = [_KEY_HASH]
    if not is_broadcastable(lookup_df):
        counts_df = (
            estimate_key_counts(df, on) if key_counts_df is None else key_counts_df
        )
        if salt_counts := _get_salt_counts(
            counts_df.selectExpr(key_hash_expr, KEY_COUNT_COLUMN)
        ):
            left_df, right_df = _add_salt(left_df, right_df, salt_counts)
            helper_columns.append(_SALT)
    return left_df.join(right_df, [*helper_columns, *on], how).drop(*helper_columns)


def estimate_key_counts(df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Estimate key counts for ``lookup_join`` from a lazily evaluated sample."""
    sample_df = df.select(*map(quote, on)).sample(1 / _SAMPLE_RATE_DENOMINATOR, seed=0)
    return sample_df.withColumn(KEY_COUNT_COLUMN, lit(_SAMPLE_RATE_DENOMINATOR))


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether ``df`` is backed by files whose total size fits the broadcast threshold."""
    threshold = get_size_setting_bytes(
        df.sparkSession, "spark.sql.autoBroadcastJoinThreshold"
    )
    return get_input_size_bytes(df, threshold) is not None


def build_key_hash(df: DataFrame, columns: Sequence[str]) -> Sql:
    """Build a hash expression over the columns, cast to their types in ``df``.

    The cast is needed because equal numbers of different widths hash differently.
    """
    dtypes = dict(df.dtypes)
    return f"xxhash64({', '.join(f'try_cast({quote(c)} AS {dtypes[c]})' for c in columns)})"


def find_hot_keys(
    key_counts_df: DataFrame, key_column: str, num_partitions: int
) -> dict[object, float]:
    """Map each key that would fill at least half an average partition to its size in partitions.

    There are at most ``2 * num_partitions`` such keys. Keys must not be null.
    """
    totals_df = key_counts_df.rollup(key_column).agg(
        F.sum(KEY_COUNT_COLUMN).alias(KEY_COUNT_COLUMN)
    )
    frequent_df = totals_df.filter(
        col(KEY_COUNT_COLUMN) >= FREQUENT_KEY_THRESHOLD
    ).orderBy(desc(KEY_COUNT_COLUMN))
    top_counts = dict(frequent_df.take(2 * num_partitions + 1))
    avg_partition_rows = top_counts.pop(None, 0) / num_partitions
    return {
        key: count / avg_partition_rows
        for key, count in top_counts.items()
        if count >= avg_partition_rows / 2
    }


def _get_salt_counts(key_counts_df: DataFrame) -> dict[int, int]:
    """Map each hot key's hash to its number of salts, rounded up to a power of four."""
    num_partitions = int(
        key_counts_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    hot_keys = find_hot_keys(key_counts_df, _KEY_HASH, num_partitions)
    return {
        key: 4 ** ceil(log(_SALTS_PER_PARTITION * skew_ratio, 4))
        for key, skew_ratio in hot_keys.items()
    }


def _add_salt(
    df: DataFrame, lookup_df: DataFrame, salt_counts: Mapping[int, int]
) -> tuple[DataFrame, DataFrame]:
    """Salt the rows of ``df`` and replicate the lookup rows for each salt.

    The salt is derived from the row itself, so a retried task sends it to the same partition.
    """
    keys_by_salt_count = defaultdict(list)
    for key, count in salt_counts.items():
        keys_by_salt_count[count].append(literal(key))
    when_clauses = (
        f"WHEN {_KEY_HASH} IN ({', '.join(keys_by_salt_count[count])}) THEN {count}"
        for count in keys_by_salt_count
    )
    salt_count_expr = f"CASE {' '.join(when_clauses)} ELSE 1 END"
    row_hash = build_key_hash(df, [ROW_ID] if ROW_ID in df.columns else df.columns)
    return (
        df.selectExpr("*", f"pmod({row_hash}, {salt_count_expr}) AS {_SALT}"),
        lookup_df.selectExpr(
            "*", f"explode(sequence(0L, {salt_count_expr} - 1)) AS {_SALT}"
        ),
    )
