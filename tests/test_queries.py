"""Tests that queries match their SQL equivalents on a real year, edge cases and empty input."""

from __future__ import annotations

import inspect
from datetime import date

import pytest

from lotcheck.queries import (
    checks,
    sql,
)
from lotcheck.reports.production import BatchFilter
from tests.compare import column

DATA_DIR_FIXTURES = ("year_dir", "awkward_dir", "empty_dir")


@pytest.mark.parametrize(
    ("first", "last", "expected"),
    [
        (date(1999, 12, 31), date(2000, 1, 1), ["991231-a", "000101"]),
        (None, date(1970, 1, 1), ["690101"]),
        (date(2025, 2, 1), None, ["250228~", "681231z"]),
        (date(2070, 1, 1), None, []),
    ],
)
def test_date_range_filter_resolves_two_digit_years_in_ids(
    spark, first, last, expected
):
    ids = [
        "690101",
        "991231-a",
        "000101",
        "000102",
        "250228~",
        "250230",
        "25",
        "681231z",
        None,
    ]
    batches_df = spark.createDataFrame(
        list(enumerate(ids)), "row_id int, activity_id string"
    )
    filtered_df = BatchFilter(first_date=first, last_date=last).apply(batches_df)
    assert column(filtered_df, "activity_id") == expected
