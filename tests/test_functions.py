"""Tests for scalar functions against pure Python references. The malformed cells are synthetic."""

from __future__ import annotations

import itertools
import re
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from lotcheck.functions import cells, labels, measures
from lotcheck.functions.sql import is_one_of, literal, quote, string_array

WHITESPACE = " \t\n\x0b\f\r"


def apply(spark, function, values, data_type=pa.string()):
    df = spark.createDataFrame(pa.table({"cell": pa.array(values, data_type)}))
    return [row[0] for row in df.selectExpr(function("cell")).collect()]


def assert_function_outputs(spark, function, cases):
    assert dict(zip(cases, apply(spark, function, list(cases)))) == cases


def plain_number(text):
    text = text.strip(WHITESPACE).replace(",", ".")
    if not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", text):
        return None
    if abs(Decimal(text)) >= Decimal("999999999999.9999995"):
        return None
    return Decimal(text).quantize(Decimal("0.000001"), ROUND_HALF_UP)


def test_parse_number(spark):
    valid = {
        "18,15": "18.15",
        "1,234": "1.234",
        "\x0b-22,5\t": "-22.5",
        "1.8E+01": "18",
        "0.0000005": "0.000001",
        "-0.0000005": "-0.000001",
        "999999999999.9999994": "999999999999.999999",
        "0" * 60 + "7": "7",
        "0e400": "0",
        "1e-2000000000": "0",
        "-1e-99999999999999": "0",
    }
    invalid = [None, "", "nan", "inf", "12d", "1,234.5", "1e12", "1e2000000000", "١٢"]
    invalid += ["1\N{LINE SEPARATOR}", "\N{NO-BREAK SPACE}1"]
    expected = {text: Decimal(number) for text, number in valid.items()}
    assert_function_outputs(
        spark, cells.parse_number, expected | dict.fromkeys(invalid)
    )


def test_number_parsing_matches_reference_for_all_short_strings(spark):
    alphabet = "05.,-+e \x01٢"
    texts = [
        "".join(t)
        for size in range(6)
        for t in itertools.product(alphabet, repeat=size)
    ]
    expected_numbers = list(map(plain_number, texts))
    assert apply(spark, cells.parse_number, texts) == expected_numbers
    expected_negative = [
        number is not None and number < 0 for number in expected_numbers
    ]
    assert list(map(bool, apply(spark, cells.is_negative, texts))) == expected_negative


def test_parse_count(spark):
    assert_function_outputs(
        spark,
        cells.parse_count,
        {"12": 12, "12,0": 12, "-3": -3, "1e2": 100, "2.5": None},
    )


def test_is_missing(spark):
    missing = [None, "", " ", "\t", "NaN", " none\n", "nAt"]
    present = ["0", "n/a", "nana", "n an", "\xa0", "none\N{LINE SEPARATOR}", "-"]
    assert_function_outputs(
        spark,
        cells.is_missing,
        dict.fromkeys(missing, True) | dict.fromkeys(present, False),
    )


def test_parse_date(spark):
    valid = ["2025-03-07", "2025-3-7", "2025-03-07 nonsense", "2025-03-071"]
    invalid = [
        None,
        " 2025-03-07",
        "2025-3-7 8:00",
        "2025-02-30",
        "3/7/2025",
        "0000-01-01",
        "2025",
    ]
    assert_function_outputs(
        spark, cells.parse_date, dict.fromkeys(valid, date(2025, 3, 7))
    )
    assert_function_outputs(spark, cells.parse_date, dict.fromkeys(invalid))


@pytest.mark.parametrize(
    "today", [date(2025, 1, 5), date(2025, 9, 30), date(2025, 10, 19)]
)
def test_is_after_ignores_zero_padding(spark, today):
    days = [date.fromordinal(today.toordinal() + offset) for offset in range(-400, 400)]
    formats = (
        "{0}-{1}-{2}",
        "{0}-{1:02}-{2}",
        "{0}-{1}-{2:02}",
        "{0}-{1:02}-{2:02} 23:59",
    )
    cases = {
        fmt.format(*day.timetuple()): day > today for day in days for fmt in formats
    }
    assert_function_outputs(spark, lambda cell: cells.is_after(cell, today), cases)


def test_parse_timestamp(spark):
    valid = {
        " 2025-3-7 8:05\t": datetime(2025, 3, 7, 8, 5),
        "2025-03-07T23:59:59": datetime(2025, 3, 7, 23, 59, 59),
        "3/7/2025 8:05:00": datetime(2025, 3, 7, 8, 5),
        "12/31/2025": datetime(2025, 12, 31),
        "2018-11-04 00:30": datetime(2018, 11, 4, 0, 30),
    }
    invalid = [
        "2025-03-07 24:00",
        "2025-03-07 8:5",
        "2025-03-07 08:05:60",
        "2025-03-07 08:05Z",
    ]
    invalid += ["2025-03-07 08:05:00.5", "13/1/2025", "2/29/2025", "08:05", "now", None]
    assert_function_outputs(
        spark, cells.parse_timestamp, valid | dict.fromkeys(invalid)
    )


def test_date_from_id(spark):
    valid = {"681231-Y1": date(2068, 12, 31), "690101": date(1969, 1, 1)}
    assert_function_outputs(
        spark,
        cells.date_from_id,
        valid | dict.fromkeys(["250230-Y1", "25011", " 250101", None]),
    )


def test_ratio_pct_rounds_exact_quotient(spark):
    amounts = [
        "0",
        "1",
        "-1",
        "3",
        "800",
        "0.000001",
        "49999999.999999",
        "999999999999.999999",
    ]
    pairs = list(itertools.product(map(Decimal, amounts), repeat=2))
    df = spark.createDataFrame(pairs, "part decimal(18,6), whole decimal(18,6)")
    for part, whole, actual in df.selectExpr(
        "*", measures.ratio_pct("part", "whole")
    ).collect():
        if whole == 0:
            assert actual is None
            continue
        exact = 10_000 * Fraction(part) / Fraction(whole)
        assert actual * 100 == int(abs(exact) + Fraction(1, 2)) * (
            1 if exact > 0 else -1
        )


def test_label_formatting(spark):
    operators = {
        "operator.12@x": "Op 12",
        "operator.operator.03": "Op 03",
        "Operator.1": "—",
    }
    assert_function_outputs(spark, labels.operator_label, operators | {None: "—"})
    assert_function_outputs(
        spark, labels.short_id, {"250102-Y2-M0001": "-M0001", "M1": "M1", None: None}
    )
    assert_function_outputs(
        spark,
        lambda cell: labels.truncate_text(cell, 6),
        {"sixsix": "sixsix", "seven77": "sev..."},
    )
    assert_function_outputs(
        spark,
        labels.application_label,
        {"SaApplication-le-x": "Sale: x", "sale-x": "sale-x"},
    )
    numbers = [Decimal("2.675"), Decimal("-0.004"), Decimal("-0.005")]
    formatted = apply(
        spark,
        lambda cell: labels.format_decimal(cell, 2),
        numbers,
        pa.decimal128(18, 6),
    )
    assert formatted == ["2.68", "0.00", "-0.01"]


@given(st.lists(st.text(), min_size=30, max_size=60))
def test_strings_round_trip_as_sql_literals(spark, texts):
    texts += ["it's", "\\n\\", "${spark.app.name}", "%_\\%", "'); --"]
    assert spark.range(1).selectExpr(string_array(texts)).first()[0] == texts


def test_sql_helpers_handle_special_column_names_and_empty_lists(spark):
    df = spark.range(1).toDF("carbon `%` .x")
    assert df.selectExpr(quote("carbon `%` .x"), is_one_of("'a'", [])).first() == (
        0,
        False,
    )
    with pytest.raises(TypeError):
        literal(0.1)
