"""Request field parsing.  The odd strings below are made up for the test."""

import datetime as dt
from decimal import Decimal as D

import pytest

from millrace.functions import parse_amount, parse_signed, parse_unsigned, parse_ymd_date


def parse(spark, fn, values, *args):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    return [r[0] for r in df.select(fn("s", *args)).collect()]


def test_unsigned_ids(spark):
    values = ["0", "007", " 12\t", " ١٢٣", "０７", "𝟏𝟐", "-1", "+5", "1.5", "²", "1 2", "", None, "9" * 25]
    assert parse(spark, parse_unsigned, values, "bigint") == [0, 7, 12, 123, 7, 12] + [None] * 8


def test_int_overflow_is_invalid(spark):
    assert parse(spark, parse_unsigned, ["2147483647", "2147483648"], "int") == [2147483647, None]


def test_signed_quantities(spark):
    values = ["-5", " -0007 ", "12", "--5", "+5", "1.5", "-", "", "-2147483648", "-2147483649"]
    assert parse(spark, parse_signed, values, "int") == [-5, -7, 12, None, None, None, None, None, -2147483648, None]


def test_dates(spark):
    values = ["2026-1-5", " 2026-01-05 ", "2026-02-30", "26-1-5", "2026/01/05", "2026-01-005", "20260105", "2024-02-29"]
    assert parse(spark, parse_ymd_date, values) == [
        dt.date(2026, 1, 5),
        dt.date(2026, 1, 5),
        None,
        None,
        None,
        None,
        None,
        dt.date(2024, 2, 29),
    ]


@pytest.mark.parametrize(
    "text,value",
    [
        ("-4", D("-4.00")),
        ("1e3", D("1000.00")),
        ("1_000", D("1000.00")),
        (" 12.345 ", D("12.35")),
        ("-0.005", D("-0.01")),
        (".5", D("0.50")),
        ("5.", D("5.00")),
        ("1190.90e0", D("1190.90")),
        ("nan", None),
        ("inf", None),
        ("1,250.00", None),
        ("$12.50", None),
        ("1__0", None),
        ("_1", None),
        ("abc", None),
        ("", None),
        ("1e20", None),
    ],
)
def test_amounts(spark, text, value):
    assert parse(spark, parse_amount, [text], 12, 2) == [value]
