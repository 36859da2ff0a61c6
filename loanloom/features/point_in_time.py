"""Point-in-time joins of customer data to loans. Dealers' loans are distributed across tasks by loan ID to avoid skew."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from loanloom.layers.views import Layers
from loanloom.operators.frames import aggregate, with_columns
from loanloom.operators.joins import asof_join, lookup_join
from loanloom.schemas import (
    ATTRIBUTES,
    CLICKSTREAM,
    COUNTER_COLUMNS,
    CUSTOMER_MONTH_KEY,
    FINANCIALS,
    Feed,
)

ASOF_FEATURES = {
    ATTRIBUTES: ("age", "occupation"),
    FINANCIALS: ("annual_income", "outstanding_debt", "credit_mix"),
    CLICKSTREAM: ("total_clicks",),
}


def join_features_as_of(
    loans_df: DataFrame,
    layers: Layers,
    columns_by_feed: Mapping[Feed, Sequence[str]] = ASOF_FEATURES,
) -> DataFrame:
    """Join ``columns_by_feed`` from the customer's latest snapshot of each feed on or before each loan row's date.

    All loan rows are preserved, unlike in gold, which drops most by requiring every feed in the same month.
    ``<feed>_date`` holds the matched snapshot date. Nulls in the matched row are not forward-filled from older rows.
    """
    history_dfs, flatten_exprs = {}, {}
    for feed, columns in columns_by_feed.items():
        history_dfs[feed.name] = layers.customer_months(feed).select(
            *CUSTOMER_MONTH_KEY, *columns
        )
        flatten_exprs[f"{feed.name}_date"] = f"{feed.name}.snapshot_date"
        flatten_exprs.update({name: f"{feed.name}.{name}" for name in columns})
    joined_df = asof_join(
        loans_df, history_dfs, "customer_id", "snapshot_date", spread_by=["loan_id"]
    )
    return with_columns(joined_df, flatten_exprs).drop(*history_dfs)


def compute_pre_loan_activity(
    loan_book_df: DataFrame, clickstream_df: DataFrame, months: int = 6
) -> DataFrame:
    """Average the borrower's clickstream counters over the calendar ``months`` before each loan's start month.

    ``clickstream_df`` must have one row per customer and snapshot. Means are computed once per customer and start
    month, regardless of how many loans share that key.
    """
    first_value_exprs = {
        name: f"min_by({name}, snapshot_date)"
        for name in ("customer_id", "loan_start_date")
    }
    loans_df = with_columns(
        aggregate(loan_book_df, ["loan_id"], first_value_exprs),
        {"start_month": "trunc(loan_start_date, 'month')"},
    )
    keys = ["customer_id", "start_month"]

    lookback_expr = f"explode(transform(sequence(1, {months}), back -> add_months(start_month, -back))) AS snapshot_date"
    lookback_df = loans_df.select(*keys).distinct().selectExpr(*keys, lookback_expr)
    count_exprs = {
        "months_seen": "int(count(*))",
        "active_months": "int(sum(is_active))",
    }
    mean_exprs = {f"mean_{name}": f"avg({name})" for name in COUNTER_COLUMNS}
    activity_df = aggregate(
        lookback_df.join(clickstream_df, list(CUSTOMER_MONTH_KEY)),
        keys,
        count_exprs | mean_exprs,
    )
    return (
        lookup_join(loans_df, activity_df, keys, spread_by=["loan_id"])
        .drop("start_month")
        .fillna(0, list(count_exprs))
    )
