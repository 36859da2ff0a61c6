"""Tests for parsing raw strings into numbers and dates."""

from __future__ import annotations

import re
from datetime import date

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loanloom.functions.parsing import as_date, as_float, as_int, as_months
from loanloom.snapshots import month_starts, parse_snapshot
from tests.made_up_feeds import EDGE_CASE_DATES, EDGE_CASE_NUMBERS
from tests.support import make_df, rows_of

_PADDING = " \t\r\n"


def _reference_parse_int(text):
    if text is None or not re.fullmatch(
        r"[+-]?([0-9]+|[0-9]*\.[0-9]*)", text.strip(_PADDING)
    ):
        return None
    integer_part = text.strip(_PADDING).split(".")[0]
    number = int(integer_part) if integer_part.strip("+-") else 0
    return number if -(2**31) <= number < 2**31 else None


def _reference_parse_float(text):
    if text is None or not re.fullmatch(
        r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", text.strip(_PADDING)
    ):
        return None
    with np.errstate(over="ignore"):
        number = float(np.float32(text.strip(_PADDING)))
    return number if np.isfinite(number) else None


def _apply_parser(spark, parser, texts):
    return dict(
        rows_of(
            make_df(spark, [{"raw": t} for t in texts], {"raw": "string"}).selectExpr(
                "raw", parser("raw")
            )
        )
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parses_edge_case_numbers_and_dates(spark, setting, ansi):
    setting("spark.sql.ansi.enabled", ansi)
    numbers = [
        *EDGE_CASE_NUMBERS,
        "9" * 30,
        "9" * 39,
        "0" * 50 + "7",
        "5.",
        "\x0b5",
        "5\x00",
    ]
    assert _apply_parser(spark, as_int, numbers) == {
        text: _reference_parse_int(text) for text in numbers
    }
    assert _apply_parser(spark, as_float, numbers) == {
        text: _reference_parse_float(text) for text in numbers
    }
    assert {
        text: parsed
        for text, parsed in _apply_parser(spark, as_date, EDGE_CASE_DATES).items()
        if parsed
    } == {
        "2023-06-15": date(2023, 6, 15),
        "0001-01-01": date(1, 1, 1),
        "9999-12-01": date(9999, 12, 1),
        "2023-06-01 00:00:00": date(2023, 6, 1),
        " 2023-07-01\t": date(2023, 7, 1),
        "2024-03-01\n": date(2024, 3, 1),
    }


@settings(max_examples=10, deadline=None, derandomize=True, database=None)
@given(st.lists(st.text("0123456789+-.eE _\t", max_size=8), min_size=100, max_size=150))
def test_numeric_parsing_matches_python_reference(spark, texts):
    assert _apply_parser(spark, as_int, texts) == {
        text: _reference_parse_int(text) for text in texts
    }
    assert _apply_parser(spark, as_float, texts) == {
        text: _reference_parse_float(text) for text in texts
    }


def test_parses_duration_strings_as_months(spark):
    expected = {
        "120": 120,
        "-1": None,
        "9 years": 108,
        " 9 YEARS 4 months ": 112,
        "9  years": None,
        "4 months": None,
    }
    assert _apply_parser(spark, as_months, expected) == expected


def test_month_starts_includes_month_of_start_date():
    assert month_starts("2023-11-15", "2024-02-10") == tuple(
        date(*month, 1) for month in [(2023, 11), (2023, 12), (2024, 1), (2024, 2)]
    )
    assert month_starts("2023-11-15", "2023-11-02") == (date(2023, 11, 1),)
    assert month_starts("2024-03-01", "2024-02-29") == ()


@pytest.mark.parametrize(
    "argument", ["2023-1-1", "20230101", "2023-02-30", "2023-01-15", "", None]
)
def test_malformed_snapshot_arguments_are_rejected(argument):
    with pytest.raises(ValueError):
        parse_snapshot(argument)
