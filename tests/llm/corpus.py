"""Small test corpora. All texts and languages are synthetic."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from random import Random

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SYLLABLES = (
    "ka",
    "lo",
    "mi",
    "ne",
    "su",
    "ta",
    "ré",
    "vo",
    "shi",
    "gu",
    "pa",
    "dö",
    "be",
    "zu",
)

# Names that operators use for temporary columns, plus one that needs quoting.
COLLIDING_COLUMNS = (
    "row",
    "data",
    "version",
    "start",
    "size",
    "lot",
    "root",
    "guess",
    "label",
    "a.b",
)


def words(rng: Random, count: int, syllables: Sequence[str] = SYLLABLES) -> list[str]:
    return ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(count)]


def random_text(rng: Random, count: int, syllables: Sequence[str] = SYLLABLES) -> str:
    return " ".join(words(rng, count, syllables))


def replace_words(rng: Random, text: str, num_edits: int) -> str:
    """Return the text with ``num_edits`` words replaced at random."""
    tokens = text.split()
    for index, word in zip(
        rng.sample(range(len(tokens)), num_edits), words(rng, num_edits)
    ):
        tokens[index] = word
    return " ".join(tokens)


def table(
    spark: SparkSession, rows: Iterable[tuple], **types: str | pa.DataType
) -> DataFrame:
    """Create a DataFrame with up to three partitions. The default columns are ``doc_id`` and ``text``."""
    schema = pa.schema(types or {"doc_id": "int64", "text": "string"})
    arrow_table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], schema
    )
    return spark.createDataFrame(arrow_table).coalesce(3)


def with_colliding_columns(rows: DataFrame, *extra_columns: str) -> DataFrame:
    return rows.withColumns(
        {name: lit("mine") for name in (*COLLIDING_COLUMNS, *extra_columns)}
    )


def assert_colliding_columns_preserved(rows: Iterable) -> None:
    assert {row[name] for row in rows for name in COLLIDING_COLUMNS} == {"mine"}


def fail_first_attempt(rows: DataFrame) -> DataFrame:
    """Return the same rows, but fail each task's first attempt after it has emitted its output."""

    def fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("a lost executor, made up for the test")

    return rows.mapInArrow(fail_once, rows.schema)
