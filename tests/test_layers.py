"""Tests for silver and gold rules against hand-computed results. Names, SSNs and invalid values are synthetic."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

import pytest

from loanloom.layers import gold, silver
from loanloom.layers.bronze import filter_to_snapshots
from loanloom.operators.frames import MissingColumnsError
from loanloom.schemas import (
    ATTRIBUTES,
    CLICKSTREAM,
    COUNTER_COLUMNS,
    FEEDS,
    FINANCIALS,
    GOLD_SCHEMA,
    LOANS,
)
from tests.support import assert_same_rows, make_df, rows_of, collect_column

MAY, JUNE, JULY = (date(2023, month, 1) for month in (5, 6, 7))


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def either_mode(request, setting):
    setting("spark.sql.ansi.enabled", request.param)


def cleaned(spark, feed, rows, rules=silver.STANDARD_RULES):
    """Clean bronze rows into silver, ordered by input position (``place``). ``snapshot_date`` defaults to June."""
    indexed_rows = [
        {"snapshot_date": JUNE, "place": index, **row} for index, row in enumerate(rows)
    ]
    return silver.clean(
        feed, make_df(spark, indexed_rows, {**feed.bronze, "place": "int"}), rules
    ).orderBy("place")


def test_delinquency(spark, either_mode):
    cases = {
        ("1000", "0"): (0, None, 0),
        ("1000", "1000"): (1, MAY, 31),
        ("1000", "2500"): (3, date(2023, 3, 1), 92),
        ("0", "0"): (0, None, 0),
        ("0", "500"): (0, None, None),
        (None, "500"): (0, None, None),
        ("1000", None): (0, None, 0),
        ("1000", "-1500"): (-1, None, 0),
        ("0.1", "0.3"): (4, date(2023, 2, 1), 120),
        ("1", "24269"): (24269, date(1, 1, 1), (JUNE - date(1, 1, 1)).days),
        ("1", "24270"): (24270, None, None),
        ("1", "1e12"): (0, None, None),
    }
    loans_df = cleaned(
        spark,
        LOANS,
        [{"due_amt": due, "overdue_amt": overdue} for due, overdue in cases],
    )
    assert rows_of(
        loans_df.select("installments_missed", "first_missed_date", "dpd")
    ) == list(cases.values())


def test_missing_numeric_loan_fields_default_to_zero_but_ids_and_dates_stay_null(spark):
    loans_df = cleaned(spark, LOANS, [{"tenure": "12m", "installment_num": "3"}])
    assert rows_of(
        loans_df.select("loan_id", "loan_start_date", "tenure", "balance", "mob")
    ) == [(None, None, 0, 0.0, 3)]


def test_click_totals(spark, either_mode):
    ones = dict.fromkeys(COUNTER_COLUMNS, "1")
    rows = [
        ones,
        dict.fromkeys(COUNTER_COLUMNS, "-5"),
        ones | {"fe_9": None},
        ones | {"fe_9": "2147483647"},
    ]
    assert rows_of(
        cleaned(spark, CLICKSTREAM, rows).select("fe_9", "total_clicks", "is_active")
    ) == [
        (1, 20, 1),
        (0, 0, 0),
        (None, None, 0),
        (2147483647, None, 0),
    ]


def test_ages_are_imputed_with_raw_mean_per_snapshot(spark, either_mode):
    rows = [{"age": age} for age in ("30", "41_", "-500", "-25", "100", "1000")]
    rows += [
        {"age": "20", "snapshot_date": MAY},
        {"snapshot_date": MAY},
        {"age": "?", "snapshot_date": JULY},
    ]
    assert collect_column(cleaned(spark, ATTRIBUTES, rows), "age") == [
        30,
        121,
        121,
        25,
        100,
        121,
        20,
        20,
        None,
    ]
    repaired_df = cleaned(spark, ATTRIBUTES, rows, silver.REPAIRED_RULES)
    assert collect_column(repaired_df, "age") == [30, 41, 57, 57, 100, 57, 20, 20, None]


# Maps feed -> column -> {raw value: expected cleaned value}.
CLEANING_CASES = {
    ATTRIBUTES: {
        "occupation": {
            " Media_Manager ": "media_manager",
            " ___ ": None,
            "  ": "",
            "\tÉ": "\té",
            "_\n": "_\n",
        },
        "ssn": {"000-12-3456": "000123456", "#?8": "8", "n/a": None},
    },
    FINANCIALS: {
        "annual_income": {
            "52000.5_": 52000.5,
            "-300": 300,
            "1000000": 1e6,
            "1000001": None,
            "1.2.3": None,
        },
        "num_of_loan": {
            "4_": 4,
            "-3": 3,
            "20": 20,
            "21": None,
            "-100": None,
            "2.0": 20,
        },
        "num_bank_accounts": {"-1": 0, "7": 7, None: None},
        "delay_from_due_date": {"-1": 0, "7": 7, "7_": None},
        "type_of_loan": {"  ": None, "___": None, " _ ": " _ "},
        "num_of_delayed_payment": {"-2": 0, "8_": None, "3.7": 3, "50": 50, "51": None},
        "changed_credit_limit": {"_": None, "-1.5": 0, "2.5": 2.5},
        "credit_mix": {"_": None, " ": " ", "Good": "Good"},
        "outstanding_debt": {"__250__": 250, "12.5_": 12.5, "_": None},
        "amount_invested_monthly": {"__250__": 250, "-1": 1},
        "payment_behaviour": {
            "A_b": "Ab",
            "!4%2": None,
            "@#": None,
            "4 2": "4 2",
            "x" * 30: "x" * 30,
            "x" * 31: None,
        },
        "credit_history_age": {"120": 120, "10 years": None},
        "monthly_balance": {"-3.5": -3.5, "__1__": None},
    },
}


@pytest.mark.parametrize("feed", CLEANING_CASES, ids=lambda feed: feed.name)
def test_value_cleaning(spark, either_mode, feed):
    cases = [
        (name, raw, expected)
        for name, values in CLEANING_CASES[feed].items()
        for raw, expected in values.items()
    ]
    actual_rows = cleaned(
        spark, feed, [{name: raw} for name, raw, _ in cases]
    ).collect()
    assert [
        (name, raw, row[name]) for (name, raw, _), row in zip(cases, actual_rows)
    ] == cases


def test_cleaning_limits_are_configurable(spark):
    rules = replace(silver.STANDARD_RULES, max_loans=30, max_behaviour_length=3)
    financials_df = cleaned(
        spark, FINANCIALS, [{"num_of_loan": "25", "payment_behaviour": "Late"}], rules
    )
    assert rows_of(financials_df.select("num_of_loan", "payment_behaviour")) == [
        (25, None)
    ]


@pytest.mark.parametrize("feed", FEEDS, ids=lambda feed: feed.name)
def test_extra_columns_pass_through_and_schema_columns_are_required(spark, feed):
    assert cleaned(spark, feed, [{}]).dtypes == [*feed.silver.items(), ("place", "int")]
    with pytest.raises(MissingColumnsError, match="customer_id"):
        silver.clean(feed, make_df(spark, [], feed.bronze).drop("customer_id"))


def test_snapshot_filter_requires_exact_date_match(spark, either_mode):
    matching = ["2023-06-01", " 2023-06-01 00:00:00\r\n"]
    excluded = [
        "2023-06-15",
        "2023-07-01",
        "2023-06-01 00:00:01",
        "2023-06-011",
        "x2023-06-01",
        "2023-6-1",
        "",
        None,
    ]
    raw_df = make_df(
        spark,
        [{"name": day, "snapshot_date": day} for day in matching + excluded],
        ATTRIBUTES.raw,
    )
    assert_same_rows(
        rows_of(filter_to_snapshots(raw_df, [JUNE]).select("name", "snapshot_date")),
        [(day, JUNE) for day in matching],
    )
    assert filter_to_snapshots(raw_df, []).isEmpty()


def test_gold_inner_joins_feeds_and_keeps_lexicographic_max_loan_id(spark):
    customers = [{"customer_id": customer_id} for customer_id in ("a", "b", "c", None)]
    loans = [
        ("a", "L9"),
        ("a", "L10"),
        ("a", None),
        ("b", None),
        ("c", "L1"),
        ("A", "L2"),
        (None, "L3"),
    ]
    tables = {
        LOANS: cleaned(
            spark,
            LOANS,
            [{"customer_id": customer, "loan_id": loan} for customer, loan in loans],
        ),
        ATTRIBUTES: cleaned(
            spark, ATTRIBUTES, [*customers, {"customer_id": "a", "name": "Z"}]
        ),
        CLICKSTREAM: cleaned(spark, CLICKSTREAM, customers * 2),
        FINANCIALS: cleaned(
            spark,
            FINANCIALS,
            [*customers[:2], {"customer_id": "c", "snapshot_date": MAY}],
        ),
    }
    gold_df = gold.feature_store(tables)
    assert gold_df.dtypes == [
        *GOLD_SCHEMA.items(),
        *((f"{feed.name}_place", "int") for feed in FEEDS),
    ]
    assert_same_rows(
        rows_of(gold_df.select("customer_id", "loan_id", "name")),
        [("a", "L9", "Z"), ("b", None, None)],
    )
