"""Test number and month parsing against plain Python reference implementations. All inputs are synthetic."""

import itertools
import math
import re
from datetime import date
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql.functions import col

from lendmill.functions.parsing import (
    all_numeric,
    has_fraction,
    parse_number_unchecked,
    parse_month,
    parse_number,
    all_plain_or_null,
)
from tests.odd_tables import EDGE_CASE_MONTHS, EDGE_CASE_NUMBERS
from tests.support import new_session

SHORT_STRINGS = [
    "".join(chars)
    for length in range(1, 5)
    for chars in itertools.product("07.e-+ ;", repeat=length)
]
INPUT_STRINGS = [
    None,
    *EDGE_CASE_NUMBERS,
    *SHORT_STRINGS,
    "3.4028235e38",
    "3.5e38",
    "999999999.9",
    "1" * 30_000,
    "0." + "3" * 30_000,
]
INPUT_STRINGS += [
    "50." + "9" * 17,
    "-0." + "9" * 40,
    "2147483647." + "9" * 12,
    "12.00000000000000001",
    "7." + "0" * 30,
]
INPUT_STRINGS += [
    "9" * 25 + "e-22",
    " 0.0004" + "9" * 30 + "E+5 ",
    "0" * 20 + "31.5",
    "1" + "0" * 30 + "e-29",
    "1e-400",
]


def expected_number(text, data_type):
    if text is None or not re.fullmatch(
        r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *", text
    ):
        return None
    if data_type == "int":
        return int(Decimal(text)) if -(2**31) - 1 < Decimal(text) < 2**31 else None
    with np.errstate(over="ignore"):
        value = float(np.float32(text) if data_type == "float" else text)
    return value if math.isfinite(value) else None


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def session(request, spark):
    return new_session(spark, {"spark.sql.ansi.enabled": request.param})


@pytest.mark.parametrize("data_type", ["double", "float", "int"])
def test_parse_number_matches_reference(session, data_type):
    df = session.createDataFrame([(text,) for text in INPUT_STRINGS], "text string")
    parsed_df = df.select("text", parse_number(col("text"), data_type))
    assert dict(parsed_df.collect()) == {
        text: expected_number(text, data_type) for text in INPUT_STRINGS
    }


def test_has_fraction_detects_any_fractional_part(spark):
    numeric_strings = [
        text for text in INPUT_STRINGS if expected_number(text, "int") is not None
    ]
    result_df = spark.createDataFrame(
        [(text,) for text in numeric_strings], "text string"
    ).select("text", has_fraction(col("text")))
    assert dict(result_df.collect()) == {
        text: Decimal(text) != int(Decimal(text)) for text in numeric_strings
    }


def test_all_numeric_matches_per_value_validation(session):
    pairs = [
        pair
        for text in INPUT_STRINGS
        for other in ("5.0", "1e1", None)
        for pair in [(text, other), (other, text)]
    ]
    df = session.createDataFrame(pairs, "amount string, accounts string")
    valid_df = df.filter(all_numeric({"amount": "float", "accounts": "int"}))
    actual = valid_df.select(
        "*",
        parse_number_unchecked("amount", "float"),
        parse_number_unchecked("accounts", "int"),
    ).collect()
    expected = {
        (a, b, expected_number(a, "float"), expected_number(b, "int")) for a, b in pairs
    }
    assert set(map(tuple, actual)) == {row for row in expected if None not in row}


@pytest.mark.parametrize("data_type", ["float", "int"])
def test_plain_numbers_parse_without_nulls_or_truncation(spark, data_type):
    df = spark.createDataFrame(
        [(text, None) for text in INPUT_STRINGS], "text string, missing string"
    )
    plain_numbers = {
        row.text
        for row in df.filter(
            all_plain_or_null(["text", "missing"], data_type)
        ).collect()
    }
    assert {None, "70", "7.0"} <= plain_numbers
    for text in plain_numbers - {None}:
        assert expected_number(text, data_type) == pytest.approx(
            float(text), rel=0 if data_type == "int" else 1e-7
        )


def test_parse_month_requires_exact_format(session):
    valid_months = {
        date(2015, month, 1).strftime("%b-%Y"): date(2015, month, 1)
        for month in range(1, 13)
    }
    valid_months |= {
        "DEC-2017": date(2017, 12, 1),
        "jan-2018": date(2018, 1, 1),
        "Jan-0001": date(1, 1, 1),
    }
    inputs = [*valid_months, *EDGE_CASE_MONTHS, "ſep-2015", "Dec-٢٠١٥", None]
    df = session.createDataFrame([(text,) for text in inputs], "text string")
    parsed_df = df.select("text", parse_month(col("text")))
    assert dict(parsed_df.collect()) == {
        text: valid_months.get(text) for text in inputs
    }
