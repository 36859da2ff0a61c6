"""Loan lifetime reports: summaries, vintage curves, delinquency spells and survival analysis."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanloom.operators.frames import aggregate, with_columns
from loanloom.portfolio.delinquency import PAST_DUE
from loanloom.snapshots import date_literal

_LOAN_WINDOW = "OVER (PARTITION BY loan_id ORDER BY snapshot_date)"


def lifetime_summary(book_df: DataFrame) -> DataFrame:
    """Return one row per loan with its lifetime totals, peak delinquency, and latest balance and days past due."""
    agg_exprs = {
        "customer_id": "max_by(customer_id, snapshot_date)",
        "first_date": "min(snapshot_date)",
        "last_date": "max(snapshot_date)",
        "months_seen": "int(count(*))",
        "total_due": "sum(due_amt)",
        "total_paid": "sum(paid_amt)",
        "max_dpd": "max(dpd)",
        "past_due_months": f"int(count_if({PAST_DUE}))",
        "first_past_due_date": f"min(snapshot_date) FILTER (WHERE {PAST_DUE})",
        "last_balance": "max_by(balance, snapshot_date)",
        "last_dpd": "max_by(dpd, snapshot_date)",
    }
    return aggregate(book_df, ["loan_id"], agg_exprs)


def vintage_curves(book_df: DataFrame, dpd_threshold: int = 30) -> DataFrame:
    """Compute the share of loans that ever reached ``dpd_threshold`` days past due, by vintage and month on book."""
    is_bad_expr = f"(dpd >= {dpd_threshold}) IS TRUE"
    flagged_df = with_columns(
        book_df,
        {
            "vintage": "trunc(loan_start_date, 'month')",
            "is_bad": is_bad_expr,
            "was_bad": f"max({is_bad_expr}) {_LOAN_WINDOW}",
        },
    )
    curves_df = aggregate(
        flagged_df.filter("vintage IS NOT NULL"),
        ["vintage", "mob"],
        {
            "observations": "count(*)",
            "bad_now": "count_if(is_bad)",
            "bad_ever": "count_if(was_bad)",
        },
    )
    return with_columns(curves_df, {"bad_ever_rate": "bad_ever / observations"})


def delinquency_spells(book_df: DataFrame, last_snapshot: date) -> DataFrame:
    """Return each spell of consecutive past-due months, with its peak arrears and outcome (open, cured or absent)."""
    flagged_df = with_columns(
        book_df,
        {
            "is_followed": f"lead(snapshot_date) {_LOAN_WINDOW} <=> add_months(snapshot_date, 1)"
        },
    )
    # Gaps and islands: the snapshot month minus the row number is constant across consecutive past-due months.
    spells_df = with_columns(
        flagged_df.filter(PAST_DUE),
        {"spell": f"add_months(snapshot_date, -row_number() {_LOAN_WINDOW})"},
    )
    outcome_expr = f"""
        CASE WHEN max(snapshot_date) = {date_literal(last_snapshot)} THEN 'open'
             WHEN bool_and(is_followed) THEN 'cured'
             ELSE 'absent' END"""
    agg_exprs = {
        "start_date": "min(snapshot_date)",
        "end_date": "max(snapshot_date)",
        "spell_months": "int(count(*))",
        "max_dpd": "max(dpd)",
        "peak_overdue": "max(overdue_amt)",
        "outcome": outcome_expr,
    }
    return aggregate(spells_df, ["loan_id", "spell"], agg_exprs).drop("spell")


def time_to_default(
    book_df: DataFrame, first_snapshot: date, dpd_threshold: int = 90
) -> DataFrame:
    """Compute Kaplan-Meier survival curves per loan term: the probability of no default through each month on book.

    Loans originated before the first snapshot are excluded because their early months were not observed.
    """
    loans_df = aggregate(
        book_df,
        ["loan_id"],
        {
            "started": "min_by(loan_start_date, snapshot_date)",
            "tenure": "min_by(tenure, snapshot_date)",
            "default_mob": f"min(mob) FILTER (WHERE dpd >= {dpd_threshold})",
            "last_mob": "max(mob)",
        },
    )
    events_df = aggregate(
        with_columns(
            loans_df.filter(f"started >= {date_literal(first_snapshot)}"),
            {"mob": "coalesce(default_mob, last_mob)"},
        ),
        ["tenure", "mob"],
        {"defaults": "count(default_mob)", "censored": "count_if(default_mob IS NULL)"},
    )
    at_risk_df = with_columns(
        events_df,
        {
            "at_risk": "sum(defaults + censored) OVER (PARTITION BY tenure ORDER BY mob DESC)"
        },
    )
    survival = F.product(F.expr("1 - defaults / at_risk")).over(
        Window.partitionBy("tenure").orderBy("mob")
    )
    return at_risk_df.select(
        "tenure", "mob", "at_risk", "defaults", "censored", survival.alias("survival")
    )
