"""Pass input rows through an operator as a struct, avoiding column name collisions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct

INPUT_ROW_COLUMN = "row"


def pack_input_row(rows: DataFrame, **working_columns: Column) -> DataFrame:
    """Select the whole input row as one struct, followed by the working columns."""
    aliased_columns = (column.alias(name) for name, column in working_columns.items())
    return rows.select(struct("*").alias(INPUT_ROW_COLUMN), *aliased_columns)


def unpack_input_row(rows: DataFrame, **result_columns: Column) -> DataFrame:
    """Restore the input columns and append the result columns, replacing any of the same name."""
    input_names = [
        name
        for name in rows.schema[INPUT_ROW_COLUMN].dataType.names
        if name.lower() not in result_columns
    ]
    return rows.select(
        *(col(INPUT_ROW_COLUMN)[name].alias(name) for name in input_names),
        *(column.alias(name) for name, column in result_columns.items()),
    )
