"""Borrower features aggregated across all of a customer's loans, whereas a gold row covers only one loan."""

from __future__ import annotations

from pyspark.sql import DataFrame

from loanloom.functions.arithmetic import month_number, ratio
from loanloom.operators.frames import aggregate, with_columns
from loanloom.schemas import CUSTOMER_MONTH_KEY


def compute_monthly_exposure(loan_book_df: DataFrame) -> DataFrame:
    """Compute loan counts, total amounts and the most delinquent loan per customer and snapshot."""
    agg_exprs = {
        "loans": "count(*)",
        "new_loans": "count_if(trunc(loan_start_date, 'month') = snapshot_date)",
        "past_due_loans": "count_if(overdue_amt > 0)",
        "total_balance": "sum(balance)",
        "total_due": "sum(due_amt)",
        "total_paid": "sum(paid_amt)",
        "worst_loan_id": "max(struct(dpd, loan_id)).loan_id",
        "max_dpd": "max(dpd)",
    }
    return aggregate(
        loan_book_df.filter("customer_id IS NOT NULL"), CUSTOMER_MONTH_KEY, agg_exprs
    )


def compute_repayment_history(loan_book_df: DataFrame, months: int = 6) -> DataFrame:
    """Compute repayment features over the preceding calendar ``months`` for each customer and snapshot with loans.

    Distinct loans are counted without collecting a customer's loan IDs. Each row is valid until the next row for the
    same loan and customer. These validity intervals never overlap, so per-lag counts sum without double counting.
    """
    loan_months_df = with_columns(
        loan_book_df.filter("customer_id IS NOT NULL"),
        {"month": month_number("snapshot_date")},
    )
    months_to_next_expr = (
        "lead(month) OVER (PARTITION BY loan_id, customer_id ORDER BY month) - month"
    )
    lags = range(1, months + 1)
    monthly_df = aggregate(
        with_columns(
            loan_months_df,
            {"vouches_for": f"coalesce({months_to_next_expr}, {months})"},
        ),
        [*CUSTOMER_MONTH_KEY, "month"],
        {
            "past_due": "bool_or(overdue_amt > 0)",
            "dpd": "max(dpd)",
            "due": "sum(due_amt)",
            "paid": "sum(paid_amt)",
            **{f"vouching_{lag}": f"count_if(vouches_for >= {lag})" for lag in lags},
        },
    )

    def build_window_clause(max_lag: int | str, min_lag: int = 1) -> str:
        frame = f"RANGE BETWEEN {max_lag} PRECEDING AND {min_lag} PRECEDING"
        return f"OVER (PARTITION BY customer_id ORDER BY month {frame})"

    return monthly_df.selectExpr(
        *CUSTOMER_MONTH_KEY,
        " + ".join(
            f"coalesce(sum(vouching_{lag}) {build_window_clause(lag, lag)}, 0)"
            for lag in lags
        )
        + f" AS loans_{months}m",
        f"int(count_if(past_due) {build_window_clause(months)}) AS past_due_months_{months}m",
        f"max(dpd) {build_window_clause(months)} AS max_dpd_{months}m",
        f"{ratio(f'sum(paid) {build_window_clause(months)}', f'sum(due) {build_window_clause(months)}')} AS paid_ratio_{months}m",
        f"month - max(IF(past_due, month, NULL)) {build_window_clause('UNBOUNDED')} AS months_since_past_due",
    )
