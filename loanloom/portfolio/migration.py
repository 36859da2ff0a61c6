"""Transitions between arrears states: roll rates and Markov chain projections."""

from __future__ import annotations

from datetime import date

import numpy as np
from pyspark.sql import DataFrame

from loanloom.operators.frames import aggregate, with_columns, create_literal_df
from loanloom.snapshots import date_literal

STATES = (
    "current",
    "missed_1",
    "missed_2",
    "missed_3",
    "missed_4_plus",
    "unknown",
    "absent",
)

_STATE_EXPR = """
    CASE WHEN dpd IS NULL THEN 'unknown'
         WHEN dpd = 0 THEN 'current'
         WHEN installments_missed < 4 THEN concat('missed_', installments_missed)
         ELSE 'missed_4_plus' END"""

_PROJECTION_SCHEMA = {
    "months_ahead": "int",
    "state": "string",
    "expected_loans": "double",
}


def _monthly_transitions(book_df: DataFrame) -> DataFrame:
    """Aggregate loans and balances by snapshot and state transition. A loan with no row next month becomes ``absent``."""
    states_df = book_df.selectExpr(
        "loan_id", "snapshot_date", "balance", f"{_STATE_EXPR} AS from_state"
    )
    next_state_expr = "lead(struct(snapshot_date, from_state)) OVER (PARTITION BY loan_id ORDER BY snapshot_date)"
    transitions_df = with_columns(
        with_columns(states_df, {"later": next_state_expr}),
        {
            "to_state": "IF(later.snapshot_date = add_months(snapshot_date, 1), later.from_state, 'absent')"
        },
    )
    keys = ["snapshot_date", "from_state", "to_state"]
    return aggregate(
        transitions_df, keys, {"loans": "count(*)", "total_balance": "sum(balance)"}
    )


def roll_rates(book_df: DataFrame, last_snapshot: date) -> DataFrame:
    """Compute month-over-month transition rates between states, excluding the last snapshot, which has no next month."""
    transitions_df = _monthly_transitions(book_df).filter(
        f"snapshot_date < {date_literal(last_snapshot)}"
    )
    return with_columns(
        transitions_df,
        {
            "roll_rate": "loans / sum(loans) OVER (PARTITION BY snapshot_date, from_state)"
        },
    )


def arrears_projection(
    book_df: DataFrame, last_snapshot: date, months_ahead: int = 12
) -> DataFrame:
    """Project monthly loan counts per state from the last snapshot, using historical transition probabilities.

    Spark aggregates the book to counts per state pair, and the Markov chain is iterated on the resulting 7x7 matrix.
    A state with no observed outgoing transitions is treated as absorbing.
    """
    last_date_literal = date_literal(last_snapshot)
    agg_exprs = {
        "moved": f"sum(IF(snapshot_date < {last_date_literal}, loans, 0))",
        "on_book": f"sum(IF(snapshot_date = {last_date_literal}, loans, 0))",
    }
    transition_counts, loan_counts = np.zeros((len(STATES), len(STATES))), np.zeros(
        len(STATES)
    )
    for row in aggregate(
        _monthly_transitions(book_df), ["from_state", "to_state"], agg_exprs
    ).collect():
        transition_counts[STATES.index(row.from_state), STATES.index(row.to_state)] = (
            row.moved
        )
        loan_counts[STATES.index(row.from_state)] += row.on_book
    transition_counts += np.diag(transition_counts.sum(axis=1) == 0)
    transition_matrix = transition_counts / transition_counts.sum(axis=1, keepdims=True)

    projection = []
    for month in range(months_ahead + 1):
        projection += [
            (month, state, expected)
            for state, expected in zip(STATES, loan_counts.tolist())
        ]
        loan_counts = loan_counts @ transition_matrix
    return create_literal_df(book_df.sparkSession, projection, _PROJECTION_SCHEMA)
