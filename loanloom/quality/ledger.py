"""Month-over-month loan reconciliation. The loan book has one row per loan and month, so window partitions are small."""

from __future__ import annotations

from pyspark.sql import DataFrame

from loanloom.operators.frames import with_columns

_LOAN_WINDOW = "OVER (PARTITION BY loan_id ORDER BY snapshot_date)"


def find_snapshot_gaps(loan_book_df: DataFrame) -> DataFrame:
    """Find the months missing within each loan's history, with the surrounding dates, so they can be re-requested."""
    intervals_df = loan_book_df.selectExpr(
        "loan_id",
        "snapshot_date AS previous_date",
        f"lead(snapshot_date) {_LOAN_WINDOW} AS next_date",
        "customer_id",
    )
    missing_months_expr = "sequence(add_months(previous_date, 1), add_months(next_date, -1), INTERVAL 1 MONTH)"
    return intervals_df.filter("next_date > add_months(previous_date, 1)").selectExpr(
        "loan_id",
        f"explode({missing_months_expr}) AS missing_date",
        "previous_date",
        "next_date",
        "customer_id",
    )


def find_ledger_breaks(loan_book_df: DataFrame, tolerance: float = 0.5) -> DataFrame:
    """Find balances and arrears that do not reconcile with the previous month and the current installment and payment."""
    expected_exprs = {
        "balance": "double(earlier.balance) - double(paid_amt)",
        "overdue_amt": "double(earlier.overdue_amt) + double(due_amt) - double(paid_amt)",
    }
    stack_args = ", ".join(
        f"'{name}', {expr}, double({name})" for name, expr in expected_exprs.items()
    )
    return (
        with_columns(
            loan_book_df,
            {
                "earlier": f"lag(struct(snapshot_date, balance, overdue_amt)) {_LOAN_WINDOW}"
            },
        )
        .filter("earlier.snapshot_date = add_months(snapshot_date, -1)")
        .selectExpr(
            "loan_id",
            "snapshot_date",
            f"stack({len(expected_exprs)}, {stack_args}) AS (column_name, expected, actual)",
        )
        .filter(f"abs(actual - expected) > {tolerance}")
    )
