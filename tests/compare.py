"""Comparing results with what DuckDB or plain Python makes of the same input."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable
from datetime import date
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from lotcheck.queries import sql


def connect(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """An in-memory DuckDB with a view for each Parquet table in the folder."""
    database = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        database.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
        )
    return database


def expected_rows(data_dir: str | Path, name: str, **replacements: str) -> list[tuple]:
    with connect(data_dir) as database:
        return database.execute(sql.build_query(name, **replacements)).fetchall()


def expected_findings(
    data_dir: str | Path, run_date: date = date(2025, 12, 31)
) -> Counter:
    """The number of findings per queue key."""
    usual = sql.build_query("settings")
    settings = f"SELECT * REPLACE (DATE '{run_date}' AS run_date) FROM ({usual})"
    found = expected_rows(data_dir, "all_findings", settings=settings)
    return Counter(
        (sheet, kind, record_id) for _, sheet, _, _, kind, record_id, *_ in found
    )


def assert_matches_sql(
    result: DataFrame, data_dir: str | Path, name: str, **replacements: str
) -> None:
    """The result has the statement's rows, in all the columns that the statement has."""
    with connect(data_dir) as database:
        cursor = database.execute(sql.build_query(name, **replacements))
        columns = [column[0] for column in cursor.description]
        expected = cursor.fetchall()
    assert [column for column in result.columns if column in columns] == columns
    assert_same_rows(result.select(*columns), expected)


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Equal as bags of rows. Only floating-point values may differ, by rounding."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} is not {wanted}"
    assert len(actual) == len(expected)


def column(result: DataFrame, name: str, order: str = "row_id") -> list:
    """One column's values, in the order of another."""
    return [row[name] for row in sorted(result.collect(), key=lambda row: row[order])]


def _sort_rows(rows: DataFrame | Iterable) -> list[tuple]:
    def order(row: tuple) -> tuple:
        exact = [str(value) for value in row if not isinstance(value, float)]
        return exact, [v is None for v in row], [v for v in row if isinstance(v, float)]

    collected = rows.collect() if isinstance(rows, DataFrame) else rows
    return sorted(map(tuple, collected), key=order)


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
