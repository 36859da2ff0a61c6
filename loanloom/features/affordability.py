"""Affordability ratios and each customer's percentile rank within a snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame

from loanloom.functions.arithmetic import ratio
from loanloom.operators.frames import aggregate
from loanloom.operators.joins import lookup_join
from loanloom.operators.order_statistics import with_cumulative_share
from loanloom.schemas import CUSTOMER_MONTH_KEY
from loanloom.workspace import checkpoint

# Ratio name -> (numerator column, denominator column).
AFFORDABILITY_RATIOS = {
    "debt_to_income": ("outstanding_debt", "annual_income"),
    "loan_to_income": ("loan_amt", "annual_income"),
    "emi_to_salary": ("total_emi_per_month", "monthly_inhand_salary"),
}


def compute_affordability_ranks(gold_df: DataFrame) -> DataFrame:
    """Compute each gold row's affordability ratios and monthly debt-to-income percentile, overall and by occupation.

    Percentiles are exact and computed over distinct values, so neither a whole month nor the rows sharing a frequent
    ratio are sorted in a single task.
    """
    ratio_exprs = (
        f"IF({denominator} > 0, {ratio(numerator, denominator)}, NULL) AS {name}"
        for name, (numerator, denominator) in AFFORDABILITY_RATIOS.items()
    )
    # Wrap occupation in a struct to make it a null-safe grouping and join key.
    ratios_df = checkpoint(
        gold_df.selectExpr(
            *CUSTOMER_MONTH_KEY, "struct(occupation) AS peers", *ratio_exprs
        )
    )

    keys = ["snapshot_date", "peers", "debt_to_income"]
    percentiles_df = aggregate(
        ratios_df.filter("debt_to_income IS NOT NULL"), keys, {"customers": "count(*)"}
    )
    for name, group_keys in (
        ("debt_percentile", keys[:1]),
        ("peer_debt_percentile", keys[:2]),
    ):
        percentiles_df = with_cumulative_share(
            percentiles_df, group_keys, "debt_to_income", "customers", name
        )
    return lookup_join(
        ratios_df, percentiles_df.drop("customers"), keys, spread_by=["customer_id"]
    ).drop("peers")
