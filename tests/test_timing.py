"""Tests for custom-format timestamp parsing and elapsed time, using synthetic cell values."""

from __future__ import annotations

from datetime import datetime
from functools import partial

import pytest

from lotcheck.functions.cells import parse_timestamp
from lotcheck.functions.labels import first_word
from lotcheck.functions.measures import elapsed_seconds
from tests.compare import column
from tests.test_functions import assert_function_outputs


def test_parse_timestamp_uses_first_fully_matching_format(spark):
    formats = ["D/M/Y", "D.M.YY H:MM", "M.D.YY H:MM", "D Mo Y, h:MM AM", "H.MM"]
    cases = {
        "3/4/2025": datetime(2025, 3, 4),
        "13/4/2025": datetime(2025, 4, 13),
        "\t2.3.69 7:05 ": datetime(1969, 3, 2, 7, 5),
        "2.13.68 7:05": datetime(2068, 2, 13, 7, 5),
        "4 NOV 2018, 12:30 am": datetime(2018, 11, 4, 0, 30),
        "9 Feb 2025, 1:00 PM": datetime(2025, 2, 9, 13),
        "23.59": datetime(2025, 6, 1, 23, 59),
    }
    unparseable = [
        None,
        "",
        "30.2.25 7:05",
        "4 Noo 2018, 1:30 am",
        "24.00",
        "7x30",
        "7.30h",
        "٧.30",
    ]
    parse = partial(parse_timestamp, formats=formats, day="DATE '2025-06-01'")
    assert_function_outputs(spark, parse, cases | dict.fromkeys(unparseable))


@pytest.mark.parametrize(
    "notation", ["", "D.M", "MM:SS", "Y-M-D-D", "h:MM", "H:MM AM", "D H:MM"]
)
def test_parse_timestamp_rejects_invalid_format(notation):
    with pytest.raises(ValueError, match="neither"):
        parse_timestamp("cell", [notation])


def test_elapsed_seconds_ignores_dst_and_does_not_overflow(spark):
    start = datetime(2018, 11, 3, 23, 30)
    end_times = [
        "2018-11-04 00:30:00",
        "2018-11-05 00:00:01",
        "0001-01-01",
        "9999-12-31 23:59:59",
    ]
    expected = {
        end: (datetime.fromisoformat(end) - start).total_seconds() for end in end_times
    }
    seconds_since_start = partial(elapsed_seconds, earlier=f"TIMESTAMP_NTZ '{start}'")
    assert_function_outputs(
        spark,
        lambda cell: seconds_since_start(parse_timestamp(cell)),
        expected | {None: None},
    )


def test_first_word(spark):
    assert_function_outputs(
        spark,
        first_word,
        {"bags (cross-sheet) x": "bags", "a\tb": "a\tb", " a": "", None: None},
    )
