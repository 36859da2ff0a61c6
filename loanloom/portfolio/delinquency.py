"""Monthly delinquency reports for the loan book."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.functions.arithmetic import ratio
from loanloom.operators.frames import aggregate, fill_missing_snapshots, with_columns
from loanloom.snapshots import Snapshots

PAST_DUE = "overdue_amt > 0"

_DPD_BAND_EXPR = """
    CASE WHEN dpd IS NULL THEN 'unknown'
         WHEN dpd = 0 THEN 'current'
         WHEN dpd < 30 THEN '1-29'
         WHEN dpd < 60 THEN '30-59'
         WHEN dpd < 90 THEN '60-89'
         ELSE '90+' END"""


def monthly_delinquency(book_df: DataFrame, snapshots: Snapshots) -> DataFrame:
    """Compute past-due loan counts, mean days past due, totals and the collection rate per snapshot."""
    agg_exprs = {
        "loans": "count(*)",
        "past_due_loans": f"count_if({PAST_DUE})",
        "unknown_dpd_loans": "count_if(dpd IS NULL)",
        "mean_dpd": f"avg(dpd) FILTER (WHERE {PAST_DUE})",
        "total_overdue": f"sum(overdue_amt) FILTER (WHERE {PAST_DUE})",
        "total_balance": "sum(balance)",
        "total_due": "sum(due_amt)",
        "total_paid": "sum(paid_amt)",
    }
    zero_fill_columns = [name for name in agg_exprs if name != "mean_dpd"]
    monthly_df = fill_missing_snapshots(
        aggregate(book_df, ["snapshot_date"], agg_exprs), snapshots, zero_fill_columns
    )
    return with_columns(
        monthly_df, {"collection_rate": ratio("total_paid", "total_due")}
    )


def arrears_aging(book_df: DataFrame) -> DataFrame:
    """Aggregate loan counts and balances by snapshot and days-past-due band."""
    bands_df = aggregate(
        with_columns(book_df, {"band": _DPD_BAND_EXPR}),
        ["snapshot_date", "band"],
        {
            "loans": "count(*)",
            "total_balance": "sum(balance)",
            "total_overdue": "sum(overdue_amt)",
        },
    )
    monthly_balance_expr = "sum(total_balance) OVER (PARTITION BY snapshot_date)"
    return with_columns(
        bands_df, {"balance_share": ratio("total_balance", monthly_balance_expr)}
    )


def top_exposures(book_df: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` customers by arrears per snapshot, with their share of total arrears.

    The total includes loans with a null customer id. Spark pushes the row-number limit into each task before the
    shuffle, so no single task ranks an entire month.
    """
    arrears_df = aggregate(
        book_df.filter(PAST_DUE),
        ["snapshot_date", "customer_id"],
        {"past_due_loans": "count(*)", "total_overdue": "sum(overdue_amt)"},
    )
    rank_expr = "row_number() OVER (PARTITION BY snapshot_date ORDER BY total_overdue DESC, customer_id)"
    ranked_df = with_columns(
        arrears_df.filter("customer_id IS NOT NULL"), {"exposure_rank": rank_expr}
    )
    top_customers_df = ranked_df.filter(f"exposure_rank <= {top_n}")
    monthly_totals_df = aggregate(
        arrears_df, ["snapshot_date"], {"all_overdue": "sum(total_overdue)"}
    )
    return top_customers_df.join(
        F.broadcast(monthly_totals_df), "snapshot_date"
    ).selectExpr(
        "snapshot_date",
        "exposure_rank",
        "customer_id",
        "past_due_loans",
        "total_overdue",
        "total_overdue / all_overdue AS overdue_share",
    )


def delinquency_by_segment(enriched_book_df: DataFrame) -> DataFrame:
    """Aggregate monthly arrears by occupation and credit mix, with subtotals for each and a monthly total.

    ``enriched_book_df`` must include both segment columns. Subtotals are rolled up from pre-aggregated groups to
    avoid expanding the loan rows once per grouping set.
    """
    segment_columns = ("occupation", "credit_mix")
    segments_df = aggregate(
        enriched_book_df.fillna("(none)", list(segment_columns)),
        ["snapshot_date", *segment_columns],
        {
            "loans": "count(*)",
            "past_due_loans": f"count_if({PAST_DUE})",
            "total_balance": "sum(balance)",
        },
    )
    grouping_sets = [
        ["snapshot_date", *columns]
        for columns in (segment_columns, segment_columns[:1], segment_columns[1:], ())
    ]
    totals_df = segments_df.groupingSets(
        grouping_sets, "snapshot_date", *segment_columns
    ).agg(
        *(
            F.sum(name).alias(name)
            for name in ("loans", "past_due_loans", "total_balance")
        )
    )
    return totals_df.selectExpr(
        "snapshot_date",
        """CASE WHEN occupation IS NULL THEN IF(credit_mix IS NULL, 'total', 'credit_mix')
                ELSE IF(credit_mix IS NULL, 'occupation', 'both') END AS grouped_by""",
        *(f"coalesce({name}, '(all)') AS {name}" for name in segment_columns),
        "loans",
        "past_due_loans",
        "past_due_loans / loans AS past_due_rate",
        "total_balance",
    )


def loan_type_breakdown(financials_df: DataFrame) -> DataFrame:
    """Compute mention counts, customer counts, mean debt and mean delayed payments per snapshot and loan type.

    ``financials_df`` must have one row per customer and snapshot. Sorting each customer's loan types makes duplicates
    adjacent, so flagging the first occurrence counts the customer once without a distinct count.
    """
    loan_types_expr = r"""sort_array(filter(
        transform(split(type_of_loan, ','), piece -> lower(trim(piece))), piece -> piece NOT RLIKE r'\A_*\z'))"""
    exploded_df = with_columns(financials_df, {"pieces": loan_types_expr}).selectExpr(
        "snapshot_date",
        "outstanding_debt",
        "num_of_delayed_payment",
        """inline(transform(pieces, (piece, i) -> struct(piece, piece IS DISTINCT FROM get(pieces, i - 1))))
           AS (loan_type, is_first)""",
    )
    return aggregate(
        exploded_df,
        ["snapshot_date", "loan_type"],
        {
            "mentions": "count(*)",
            "customers": "count_if(is_first)",
            "mean_outstanding_debt": "avg(outstanding_debt) FILTER (WHERE is_first)",
            "mean_delayed_payments": "avg(num_of_delayed_payment) FILTER (WHERE is_first)",
        },
    )
