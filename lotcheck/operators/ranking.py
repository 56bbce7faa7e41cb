"""Distributed row numbering that avoids moving a whole table or key into a single partition."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from lotcheck.functions.sql import literal, quote
from lotcheck.operators.frames import aggregate, alias_exprs, union_by_name
from lotcheck.operators.row_sets import RowIdBitmap
from lotcheck.schema import ROW_ID
from lotcheck.scratch import materialize

POSITION_COLUMN = "row_position"
SLICE_COLUMN = "_slice"

_ROWS_PER_BLOCK = 1 << 16


def sort_into_range_partitions(
    df: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    """Range-partition and sort, adding the partition id ``_slice`` and the row's ``_index`` in it.

    The result is materialized because the partition bounds are sampled and would change on
    recomputation. ``order_by`` should uniquely identify each row.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    index_expr = (
        "monotonically_increasing_id() - shiftleft(bigint(spark_partition_id()), 33)"
    )
    return materialize(
        sorted_df.selectExpr(
            "*", *alias_exprs(_slice="spark_partition_id()", _index=index_expr)
        )
    )


def with_row_position(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Add ``row_position``, a consecutive 1-based global row number in the given order."""
    partitioned_df = sort_into_range_partitions(df, order_by)
    # Collects only one count per shuffle partition to the driver.
    partition_sizes = dict(partitioned_df.groupBy(SLICE_COLUMN).count().collect())
    offsets = accumulate(
        (partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))),
        initial=1,
    )
    position_expr = (
        f"array({', '.join(map(literal, offsets))})[{SLICE_COLUMN}] + _index"
    )
    return partitioned_df.selectExpr(
        *map(quote, df.columns), f"{position_expr} AS {POSITION_COLUMN}"
    )


def concat_with_row_position(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union the DataFrames and add ``row_position``, ordered by input and then by ``row_id``.

    Positions are looked up in a bitmap of the row ids, which avoids shuffling the rows. Falls back
    to a sort only if the ids are duplicated, null, or too sparse for a bitmap.
    """
    bitmaps = [RowIdBitmap.of(df) for df in dfs]
    if not all(bitmap.is_unique and bitmap.is_compact for bitmap in bitmaps):
        tagged_df = union_by_name(
            df.selectExpr("*", f"{i} AS _part") for i, df in enumerate(dfs)
        )
        return with_row_position(tagged_df, ["_part", ROW_ID]).drop("_part")
    offsets = accumulate((bitmap.size for bitmap in bitmaps), initial=0)
    return union_by_name(
        bitmap.ranked(df, POSITION_COLUMN).withColumn(
            POSITION_COLUMN, col(POSITION_COLUMN) + offset
        )
        for df, bitmap, offset in zip(dfs, bitmaps, offsets)
    )


def get_top_rows(
    df: DataFrame, order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows in order, with ``row_position`` as the first column."""
    top_df = (
        df.orderBy(*order_by).limit(limit).coalesce(1).sortWithinPartitions(*order_by)
    )
    return top_df.selectExpr(
        f"int(monotonically_increasing_id()) + 1 AS {POSITION_COLUMN}", "*"
    )


def with_occurrence_number(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Add ``copy_number``, the 1-based row number within each key in source order.

    Rows are numbered within blocks of row ids and offset by the key's row count in preceding
    blocks, so a heavily duplicated key is spread across many tasks.
    """
    with_block_df = materialize(df).withColumn(
        "_block", expr(f"{ROW_ID} DIV {_ROWS_PER_BLOCK}")
    )
    block_columns = [*key_columns, "_block"]
    partition_by = ", ".join(map(quote, key_columns))
    offsets_df = aggregate(with_block_df, block_columns, _rows="count(*)").selectExpr(
        *map(quote, block_columns),
        f"sum(_rows) OVER (PARTITION BY {partition_by} ORDER BY _block) - _rows AS _earlier",
    )
    row_number_expr = (
        f"row_number() OVER (PARTITION BY {partition_by}, _block ORDER BY {ROW_ID})"
    )
    joined_df = with_block_df.join(offsets_df, block_columns)
    return joined_df.selectExpr(
        *map(quote, df.columns), f"_earlier + {row_number_expr} AS copy_number"
    )
