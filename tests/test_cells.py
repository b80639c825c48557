"""Tests for cell value parsers. The malformed inputs are synthetic and exercise parser edge cases."""

import re
from datetime import date
from decimal import ROUND_HALF_UP, Context, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starmart.functions import cells
from tests.made_up import make_dataframe


def apply_parser(spark, parser, raw_values):
    df = make_dataframe(spark, "text string", [(text,) for text in raw_values])
    return dict(df.select("text", parser("text")).collect())


def test_parse_money(spark):
    valid = {
        "$1,234.50": "1234.50",
        "-$50.00": "-50",
        "$-40.00": "-40",
        "$ 7": "7",
        "1,2,3": "123",
        "1e3": "1000",
        "2.3630E+01": "23.63",
        "1e0000002": "100",
        ".5": "0.50",
        "5.": "5",
        "\t+3\r\n": "3",
        "0.005": "0.01",
        "-0.005": "-0.01",
        "0." + "0" * 60 + "1": "0",
        "0" * 60 + "1": "1",
        "9999999999999999.994": "9999999999999999.99",
        "1e-999999999": "0",
        "1e-99999999999999": "0",
        "0e99": "0",
    }
    invalid = [
        "(5)",
        "$",
        "-",
        ".",
        "",
        " ",
        "1d",
        "1_000",
        "inf",
        "nan",
        "0x1F",
        "4 100",
        "1.2.3",
        "1e",
        "٣",
        "\x015",
    ]
    invalid += [
        " 5",
        "9999999999999999.995",
        "1e16",
        "1e2147483647",
        "1" * 30 + "e-1",
        "- 5",
        None,
    ]
    expected = {
        text: Decimal(amount) for text, amount in valid.items()
    } | dict.fromkeys(invalid)
    assert apply_parser(spark, cells.parse_money, expected) == expected


def reference_parse_money(text):
    cleaned = text.replace("$", "").replace(",", "").strip(" \t")
    if (
        not re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)?", cleaned)
        or Decimal(cleaned).copy_abs() >= 10**16
    ):
        return None
    return Decimal(cleaned).quantize(Decimal("0.01"), ROUND_HALF_UP, Context(prec=50))


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(st.lists(st.text("0159$,.-+e \t", max_size=9), min_size=100, max_size=100))
def test_parse_money_matches_decimal_reference(spark, texts):
    assert apply_parser(spark, cells.parse_money, texts) == {
        text: reference_parse_money(text) for text in texts
    }


def test_parse_hours(spark):
    expected = {
        "1820": 1820.0,
        " 8 ": 8.0,
        "-0.125": -0.125,
        "1e2": 100.0,
        "9" * 16: 1e16,
    }
    expected |= dict.fromkeys(
        ["1,040.5", "$8", "7:30", "12h", "1d", "inf", "NaN", "1e16", "1e999", "", None]
    )
    assert apply_parser(spark, cells.parse_hours, expected) == expected
    assert str(apply_parser(spark, cells.parse_hours, ["-0"])["-0"]) == "0.0"


def test_parse_year(spark):
    expected = {
        "2017": 2017,
        " 2017 ": 2017,
        "+2017": 2017,
        "-4": -4,
        "000002017": 2017,
    }
    expected |= dict.fromkeys(
        ["2017\t", "2017\n", "2017.0", "FY17", "0000002017", "", None]
    )
    assert apply_parser(spark, cells.parse_year, expected) == expected


def test_parse_date(spark):
    expected = dict.fromkeys(
        ["07/04/2011", "7/4/2011", "2011-07-04", "  07/4/2011 "], date(2011, 7, 4)
    )
    expected |= {
        "09/22/1677": date(1677, 9, 22),
        "2262-04-11": date(2262, 4, 11),
        "2/29/2016": date(2016, 2, 29),
    }
    expected |= dict.fromkeys(
        [
            "09/21/1677",
            "2262-04-12",
            "02/30/2015",
            "13/01/2015",
            "0/1/2015",
            "12/31/9999",
        ]
    )
    expected |= dict.fromkeys(["7/4/11", "2011-7-4", "007/4/2011", "2011/07/04"])
    expected |= dict.fromkeys(["7/4/2011\t", "2011-07-04 10:00", None])
    assert apply_parser(spark, cells.parse_date, expected) == expected


def test_parse_date_with_extra_formats(spark):
    expected = {
        "04.07.2011": date(2011, 7, 4),
        "7/4/2011": date(2011, 7, 4),
        "31.12.9999": None,
        "soon": None,
    }
    assert (
        apply_parser(
            spark, lambda column: cells.parse_date(column, ["dd.MM.yyyy"]), expected
        )
        == expected
    )


def test_missing_value_markers_require_exact_match(spark):
    expected = dict.fromkeys(cells.MISSING_VALUE_MARKERS) | {
        text: text for text in (" N/A", "none", " ", "NULLS")
    }
    assert apply_parser(spark, cells.present, expected) == expected


@pytest.mark.parametrize("spellings", [["it's gone", "\\N"], []])
def test_custom_missing_value_markers(spark, spellings):
    expected = {
        text: None if text in spellings else text
        for text in ("it's gone", "\\N", "NULL")
    }
    assert (
        apply_parser(spark, lambda column: cells.present(column, spellings), expected)
        == expected
    )


def test_numeric_type_inference(spark):
    expected = {
        "7": 2,
        "\t-7 ": 2,
        str(-(2**63)): 2,
        str(2**63): 1,
        "1.": 1,
        "1e999": 1,
        "$7": 0,
        "x": 0,
        None: None,
    }
    assert apply_parser(spark, cells.number_kind, expected) == expected
