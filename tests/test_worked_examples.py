"""Tests for portfolio reports, feature tables and repair rules against hand-calculated values on a small dataset.

The customers, SSNs and malformed values are synthetic. Loan status in the last quarter of 2024:

    loan  customer  October        November              December
    L1    A         paid           1 missed (31 days)    2 missed (61 days)
    L2    A         -              starts, nothing due   paid
    L3    B         3 missed (92)  cured                 no row
    L4    none      -              no row                in arrears with nothing due, so dpd is unknown
"""

from __future__ import annotations

import pytest

from loanloom.features import queries as features
from loanloom.layers.silver import CleaningRules, clean
from loanloom.plans.backfill import rebuild_snapshots
from loanloom.portfolio import queries as portfolio
from loanloom.quality.queries import repair_impact_on_gold
from loanloom.schemas import ATTRIBUTES, COUNTER_COLUMNS, FINANCIALS, LOANS
from loanloom.snapshots import month_starts
from loanloom.sources.feeds import Feeds
from loanloom.sources.store import Store
from tests.support import (
    assert_same_rows,
    make_df,
    rows_of,
    collect_column,
    write_tables,
)

JUN, JUL, AUG, SEP, OCT, NOV, DEC = MONTHS = month_starts("2024-06-01", "2024-12-01")


def make_string_rows(columns, rows):
    return [
        {
            name: None if value is None else str(value)
            for name, value in zip(columns, row)
        }
        for row in rows
    ]


def make_clickstream_row(customer_id, month, first_counter):
    return dict.fromkeys(COUNTER_COLUMNS, "0") | {
        "customer_id": customer_id,
        "snapshot_date": str(month),
        "fe_1": first_counter,
    }


FEED_ROWS = {
    "loan_daily": make_string_rows(
        LOANS.raw,
        [
            # loan, customer, start, tenure, installment, amount, due, paid, overdue, balance, snapshot
            ("L1", "A", SEP, 10, 1, 1000, 100, 100, 0, 900, OCT),
            ("L1", "A", SEP, 10, 2, 1000, 100, 0, 100, 900, NOV),
            ("L1", "A", SEP, 10, 3, 1000, 100, 0, 200, 900, DEC),
            ("L2", "A", NOV, 10, 0, 500, 0, 0, 0, 500, NOV),
            ("L2", "A", NOV, 10, 1, 500, 50, 50, 0, 450, DEC),
            ("L3", "B", JUN, 10, 4, 2000, 200, 0, 600, 1800, OCT),
            ("L3", "B", JUN, 10, 5, 2000, 200, 800, 0, 1000, NOV),
            ("L4", None, None, 6, 7, 600, 0, 0, 150, 150, DEC),
        ],
    ),
    "clickstream": [
        *(
            make_clickstream_row("A", month, count)
            for month, count in ((AUG, "10"), (OCT, "30"), (NOV, "0"))
        ),
        *(
            make_clickstream_row("B", month, count)
            for month, count in ((OCT, "n/a"), (NOV, "8"))
        ),
    ],
    "customer_attributes": make_string_rows(
        ATTRIBUTES.raw,
        [
            ("A", "Ann", 30, "900-00-0001", "Cook", NOV),
            ("B", "Bo", "41_", "12-3", "___", NOV),
        ],
    ),
    "customer_financials": make_string_rows(
        (
            "customer_id",
            "annual_income",
            "outstanding_debt",
            "type_of_loan",
            "credit_mix",
            "num_of_loan",
            "snapshot_date",
        ),
        [
            ("A", 10000, 2500, "Auto, auto,Home", "Fair", "2.0", NOV),
            ("B", 20000, 2000, "home, __", "_", None, NOV),
        ],
    ),
}

EMPTY_MONTH_METRICS = (0, 0, 0, None, 0.0, 0.0, 0.0, 0.0, None)

# Maps each job to (columns to select, filter condition, expected rows).
WORKED_EXAMPLES = {
    portfolio.monthly_delinquency: (
        "*",
        "true",
        [
            *((month, *EMPTY_MONTH_METRICS) for month in (JUN, JUL, AUG, SEP)),
            (OCT, 2, 1, 0, 92.0, 600.0, 2700.0, 300.0, 100.0, 1 / 3),
            (NOV, 3, 1, 0, 31.0, 100.0, 2400.0, 300.0, 800.0, 8 / 3),
            (DEC, 3, 2, 1, 61.0, 350.0, 1500.0, 150.0, 50.0, 1 / 3),
        ],
    ),
    portfolio.arrears_aging: (
        "band loans total_balance total_overdue balance_share",
        f"snapshot_date = '{DEC}'",
        [
            ("60-89", 1, 900.0, 200.0, 0.6),
            ("current", 1, 450.0, 0.0, 0.3),
            ("unknown", 1, 150.0, 150.0, 0.1),
        ],
    ),
    portfolio.roll_rates: (
        "*",
        "true",
        [
            (OCT, "current", "missed_1", 1, 900.0, 1.0),
            (OCT, "missed_3", "current", 1, 1800.0, 1.0),
            (NOV, "missed_1", "missed_2", 1, 900.0, 1.0),
            (NOV, "current", "current", 1, 500.0, 0.5),
            (NOV, "current", "absent", 1, 1000.0, 0.5),
        ],
    ),
    # The one current loan splits equally across current, missed_1 and absent. States with no transitions are absorbing.
    portfolio.arrears_projection: (
        "state expected_loans",
        "months_ahead = 2 AND expected_loans > 0",
        [
            ("current", 1 / 9),
            ("missed_1", 1 / 9),
            ("missed_2", 4 / 3),
            ("unknown", 1.0),
            ("absent", 4 / 9),
        ],
    ),
    portfolio.vintage_curves: (
        "*",
        f"vintage != '{NOV}'",
        [
            (JUN, 4, 1, 1, 1, 1.0),
            (JUN, 5, 1, 0, 1, 1.0),
            (SEP, 1, 1, 0, 0, 0.0),
            (SEP, 2, 1, 1, 1, 1.0),
            (SEP, 3, 1, 1, 1, 1.0),
        ],
    ),
    portfolio.delinquency_spells: (
        "*",
        "true",
        [
            ("L1", NOV, DEC, 2, 61, 200.0, "open"),
            ("L3", OCT, OCT, 1, 92, 600.0, "cured"),
            ("L4", DEC, DEC, 1, None, 150.0, "open"),
        ],
    ),
    portfolio.time_to_default: (
        "*",
        "true",
        [(10, 1, 3, 0, 1, 1.0), (10, 3, 2, 0, 1, 1.0), (10, 4, 1, 1, 0, 0.0)],
    ),
    portfolio.top_exposures: (
        "*",
        "true",
        [
            (OCT, 1, "B", 1, 600.0, 1.0),
            (NOV, 1, "A", 1, 100.0, 1.0),
            (DEC, 1, "A", 1, 200.0, 200 / 350),
        ],
    ),
    portfolio.delinquency_by_segment: (
        "occupation credit_mix loans past_due_loans past_due_rate total_balance",
        f"snapshot_date = '{NOV}' AND grouped_by IN ('both', 'total')",
        [
            ("cook", "Fair", 2, 1, 0.5, 1400.0),
            ("(none)", "(none)", 1, 0, 0.0, 1000.0),
            ("(all)", "(all)", 3, 1, 1 / 3, 2400.0),
        ],
    ),
    portfolio.loan_type_breakdown: (
        "*",
        "true",
        [(NOV, "auto", 2, 1, 2500.0, None), (NOV, "home", 2, 2, 2250.0, None)],
    ),
    portfolio.loan_lifetime_summary: (
        "*",
        "loan_id IN ('L3', 'L4')",
        [
            ("L3", "B", OCT, NOV, 2, 400.0, 800.0, 92, 1, OCT, 1000.0, 0),
            ("L4", None, DEC, DEC, 1, 0.0, 0.0, None, 1, DEC, 150.0, None),
        ],
    ),
    features.asof_features: (
        "snapshot_date attributes_date age annual_income clickstream_date total_clicks",
        "loan_id = 'L1'",
        [
            (OCT, None, None, None, OCT, 30),
            (NOV, NOV, 30.0, 10000.0, NOV, 0),
            (DEC, NOV, 30.0, 10000.0, NOV, 0),
        ],
    ),
    features.pre_loan_activity: (
        "loan_id months_seen active_months mean_fe_1",
        "true",
        [
            ("L1", 1, 1, 10.0),
            ("L2", 2, 2, 20.0),
            ("L3", 0, 0, None),
            ("L4", 0, 0, None),
        ],
    ),
    features.early_arrears: (
        "loan_id months_observed outcome known_on seen_from_start",
        "true",
        [
            ("L1", 3, "bad", NOV, True),
            ("L2", 1, "censored", None, True),
            ("L3", 2, "bad", OCT, False),
            ("L4", 0, "censored", None, False),
        ],
    ),
    features.customer_month_exposure: (
        "*",
        f"snapshot_date = '{NOV}'",
        [
            ("A", NOV, 2, 1, 1, 1400.0, 100.0, 0.0, "L1", 31),
            ("B", NOV, 1, 0, 0, 1000.0, 200.0, 800.0, "L3", 0),
        ],
    ),
    features.repayment_history_features: (
        "*",
        "customer_id = 'A'",
        [
            ("A", OCT, 0, 0, None, None, None),
            ("A", NOV, 1, 0, 0, 1.0, None),
            ("A", DEC, 2, 1, 31, 0.5, 1),
        ],
    ),
    features.clickstream_rolling_features: (
        "*",
        "true",
        [
            ("A", AUG, 10, None, 10.0, 1, 0),
            ("A", OCT, 30, None, 20.0, 2, 0),
            ("A", NOV, 0, -30, 15.0, 2, 1),
            ("B", OCT, None, None, None, 0, None),
            ("B", NOV, 8, None, 8.0, 1, 0),
        ],
    ),
    features.activity_retention: (
        "cohort months_since active_customers",
        "true",
        [
            (AUG, 0, 1),
            (AUG, 1, 0),
            (AUG, 2, 1),
            (AUG, 3, 0),
            (AUG, 4, 0),
            (NOV, 0, 1),
            (NOV, 1, 0),
        ],
    ),
    # Gold keeps customer A's highest loan ID, L2.
    features.affordability_ranks: (
        "*",
        "true",
        [("A", NOV, 0.25, 0.05, None, 1.0, 1.0), ("B", NOV, 0.1, 0.1, None, 0.5, 1.0)],
    ),
    # Stripping non-digits turns A's loan count of 2.0 into 20, which is then imputed for B.
    features.final_features_imputed: (
        "customer_id num_of_loan monthly_balance filled_columns",
        "true",
        [("A", 20.0, None, 0), ("B", 20.0, None, 1)],
    ),
    repair_impact_on_gold: (
        "column_name recovered discarded altered unchanged",
        "unchanged < row_count",
        [("age", 0, 0, 1, 1), ("ssn", 0, 1, 0, 1), ("num_of_loan", 0, 0, 1, 1)],
    ),
}


@pytest.fixture(scope="module")
def small_store(spark, tmp_path_factory):
    root = write_tables(tmp_path_factory.mktemp("worked"), FEED_ROWS)
    rebuild_snapshots(Store(spark, root), Feeds(spark, root).read_all(), MONTHS)
    return root


@pytest.mark.parametrize("job", WORKED_EXAMPLES, ids=lambda job: job.__name__)
def test_worked_example(spark, small_store, job):
    columns, condition, expected = WORKED_EXAMPLES[job]
    assert_same_rows(
        rows_of(job(spark, small_store).filter(condition).select(*columns.split())),
        expected,
    )


@pytest.mark.parametrize(
    ("feed", "option", "column", "texts", "by_default", "repaired"),
    [
        (
            ATTRIBUTES,
            "repair_ssns",
            "ssn",
            ["900-00-0001", "12-3", "#"],
            ["900000001", "123", None],
            ["900000001", None, None],
        ),
        (
            FINANCIALS,
            "repair_numbers",
            "annual_income",
            ["-300", "$1,250.5_", "1e3"],
            [300, 1250.5, 13],
            [None, 1250.5, 1000],
        ),
        (
            FINANCIALS,
            "repair_numbers",
            "num_of_loan",
            ["2.0", "-9", "4_"],
            [20, 9, 4],
            [2, None, 4],
        ),
        (
            FINANCIALS,
            "repair_numbers",
            "num_of_delayed_payment",
            ["8_", "-2"],
            [None, 0],
            [8, 0],
        ),
        (
            FINANCIALS,
            "repair_credit_history",
            "credit_history_age",
            ["9 years 4 months", "7"],
            [None, 7],
            [112, 7],
        ),
    ],
)
def test_each_repair_rule_in_isolation(
    spark, feed, option, column, texts, by_default, repaired
):
    rows = [
        {"customer_id": str(i), "snapshot_date": NOV, column: text}
        for i, text in enumerate(texts)
    ]
    for rules, expected in (
        (CleaningRules(), by_default),
        (CleaningRules(**{option: True}), repaired),
    ):
        assert (
            collect_column(
                clean(feed, make_df(spark, rows, feed.bronze), rules).orderBy(
                    "customer_id"
                ),
                column,
            )
            == expected
        )
