"""Coverage reports on the customers and loans dropped between silver and gold."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from loanloom.operators.frames import (
    aggregate,
    fill_missing_snapshots,
    with_columns,
    union_all,
)
from loanloom.schemas import (
    ATTRIBUTES,
    CLICKSTREAM,
    CUSTOMER_MONTH_KEY,
    FEEDS,
    FINANCIALS,
    LOAN_MONTH_KEY,
    LOANS,
    Feed,
)
from loanloom.snapshots import Snapshots

_IN_ALL_FEEDS = " AND ".join(f"{feed.name} > 0" for feed in FEEDS)


def _count_rows_per_feed(silver_dfs: Mapping[Feed, DataFrame]) -> DataFrame:
    """Count each feed's rows per customer and snapshot to derive join cardinality with one pre-aggregated shuffle."""
    keys_df = union_all(
        df.selectExpr(*CUSTOMER_MONTH_KEY, f"'{feed.name}' AS source")
        for feed, df in silver_dfs.items()
    )
    return aggregate(
        keys_df,
        CUSTOMER_MONTH_KEY,
        {feed.name: f"count_if(source = '{feed.name}')" for feed in FEEDS},
    )


def join_funnel(
    silver_dfs: Mapping[Feed, DataFrame], snapshots: Snapshots
) -> DataFrame:
    """Count the borrowers remaining per snapshot after successive joins to attributes, clickstream and financials.

    ``matched_rows`` is the row count the joins would produce without deduplication. It is null on bigint overflow.
    """
    is_borrower = "customer_id IS NOT NULL AND loans > 0"
    join_cardinality_expr = " * ".join(
        f"CAST({feed.name} AS decimal(38, 0))" for feed in FEEDS
    )
    count_exprs = {
        "loan_rows": "sum(loans)",
        "null_customer_rows": "sum(loans) FILTER (WHERE customer_id IS NULL)",
        "borrowers": f"count_if({is_borrower})",
        "with_attributes": f"count_if({is_borrower} AND attributes > 0)",
        "with_clickstream": f"count_if({is_borrower} AND attributes > 0 AND clickstream > 0)",
        "with_financials": f"count_if({is_borrower} AND {_IN_ALL_FEEDS})",
        "matched_rows": f"sum({join_cardinality_expr}) FILTER (WHERE {is_borrower} AND {_IN_ALL_FEEDS})",
    }
    monthly_df = fill_missing_snapshots(
        aggregate(_count_rows_per_feed(silver_dfs), ["snapshot_date"], count_exprs),
        snapshots,
        list(count_exprs),
    )
    return with_columns(
        monthly_df, {"matched_rows": "try_cast(matched_rows AS bigint)"}
    )


def source_overlap(silver_dfs: Mapping[Feed, DataFrame]) -> DataFrame:
    """Count customers by the set of feeds they appear in across all months, and how many of them ever reach gold."""
    flag_exprs = {
        f"in_{feed.name}": f"bool_or({feed.name} > 0)"
        for feed in (LOANS, CLICKSTREAM, ATTRIBUTES, FINANCIALS)
    }
    feed_counts_df = _count_rows_per_feed(silver_dfs).filter("customer_id IS NOT NULL")
    customers_df = aggregate(
        feed_counts_df,
        ["customer_id"],
        {**flag_exprs, "in_gold": f"bool_or({_IN_ALL_FEEDS})"},
    )
    return aggregate(
        customers_df,
        list(flag_exprs),
        {"customers": "count(*)", "gold_customers": "count_if(in_gold)"},
    )


def hidden_loans(gold_df: DataFrame, loan_book_df: DataFrame) -> DataFrame:
    """Report the count, total balance and maximum DPD of each gold customer's other loans in the same month.

    Loans already in gold are removed with an anti join keyed on loan ID, and the rest are aggregated per customer
    before joining to gold. This avoids skew from shuffling all of a dealer's loans by its customer ID.
    """
    gold_loans_df = gold_df.select(*CUSTOMER_MONTH_KEY, "loan_id", "dpd", "overdue_amt")
    other_loans_df = aggregate(
        loan_book_df.join(gold_loans_df, [*LOAN_MONTH_KEY, "customer_id"], "left_anti"),
        CUSTOMER_MONTH_KEY,
        {
            "hidden_loans": "count(*)",
            "hidden_balance": "sum(balance)",
            "hidden_max_dpd": "max(dpd)",
            "any_past_due": "bool_or(overdue_amt > 0)",
        },
    )
    return gold_loans_df.join(other_loans_df, list(CUSTOMER_MONTH_KEY)).selectExpr(
        *CUSTOMER_MONTH_KEY,
        "loan_id AS kept_loan_id",
        "dpd AS kept_dpd",
        "hidden_loans",
        "hidden_balance",
        "hidden_max_dpd",
        "any_past_due AND overdue_amt <= 0 AS hides_arrears",
    )
