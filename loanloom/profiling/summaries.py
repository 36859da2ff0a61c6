"""Exact column profiles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.operators.frames import (
    aggregate,
    fill_missing_column_rows,
    melt,
    with_columns,
    create_literal_df,
)
from loanloom.operators.moments import pairwise_moments
from loanloom.operators.order_statistics import quantile_rank, values_at_ranks
from loanloom.plans.publish import MAX_NULL_RATIO
from loanloom.schemas import (
    CATEGORICAL_FEATURES,
    COUNTER_COLUMNS,
    CUSTOMER_MONTH_KEY,
    NUMERIC_FEATURES,
    PUBLISHED_NUMERIC_FEATURES,
    quoted,
)
from loanloom.workspace import checkpoint

# Financial columns with known outliers that cleaning does not cap.
UNCAPPED_FINANCIALS = (
    "num_bank_accounts",
    "num_credit_card",
    "interest_rate",
    "total_emi_per_month",
)
CORRELATED_FEATURES = tuple(sorted({*COUNTER_COLUMNS, *PUBLISHED_NUMERIC_FEATURES}))

_COLUMN_PAIR_SCHEMA = {
    "a": "int",
    "b": "int",
    "column_a": "string",
    "column_b": "string",
}


def null_profile(df: DataFrame, max_null_ratio: float = MAX_NULL_RATIO) -> DataFrame:
    """Compute each column's null count and ratio per snapshot, plus its overall null ratio, in a single pass."""
    null_exprs = {name: f"count(*) - count({quoted(name)})" for name in df.columns}
    monthly_df = aggregate(
        with_columns(df, {"_month": "snapshot_date"}),
        ["_month"],
        {"_rows": "count(*)", **null_exprs},
    )
    column_window = "OVER (PARTITION BY column_name)"
    return melt(monthly_df, ["_month", "_rows"], df.columns, "bigint").selectExpr(
        "_month AS snapshot_date",
        "column_name",
        "_rows AS row_count",
        "value AS null_count",
        "value / _rows AS null_ratio",
        f"sum(value) {column_window} / sum(_rows) {column_window} AS store_null_ratio",
        f"value / _rows > {max_null_ratio}D AS is_sparse",
    )


def summary_statistics(
    df: DataFrame, columns: Sequence[str] = NUMERIC_FEATURES
) -> DataFrame:
    """Compute the count, min, max, mean, sample standard deviation and exact median of each numeric column."""
    values_df = melt(checkpoint(df.selectExpr(*columns)), [], columns, "double")
    stats_df = aggregate(
        values_df,
        ["column_name"],
        {
            "value_count": "count(value)",
            "min_value": "min(value)",
            "max_value": "max(value)",
            "mean_value": "avg(value)",
            "stddev_value": "IF(min(value) = max(value) AND count(value) > 1, 0, stddev_samp(value))",
        },
    )
    middle_values_df = values_at_ranks(
        values_df, ["column_name"], {"lower": "(n + 1) DIV 2", "upper": "n DIV 2 + 1"}
    )
    medians_df = middle_values_df.selectExpr(
        "column_name", "(lower + upper) / 2 AS median_value"
    )
    return fill_missing_column_rows(
        stats_df.join(medians_df, "column_name", "left"), columns, ["value_count"]
    )


def category_frequencies(
    df: DataFrame, columns: Sequence[str] = CATEGORICAL_FEATURES
) -> DataFrame:
    """Compute each category's row count and share per snapshot and column, and flag its first appearance.

    These columns are free text and may have high cardinality, so monthly totals are aggregated and broadcast instead
    of computed over a window.
    """
    group_keys = ["snapshot_date", "column_name"]
    values_df = melt(df, ["snapshot_date"], columns, "string")
    counts_df = checkpoint(
        aggregate(values_df, [*group_keys, "value"], {"row_count": "count(*)"})
    )
    totals_df = aggregate(counts_df, group_keys, {"all_rows": "sum(row_count)"})
    non_null_df = counts_df.filter("value IS NOT NULL").join(
        F.broadcast(totals_df), group_keys
    )
    return non_null_df.selectExpr(
        *group_keys,
        "value AS category",
        "row_count",
        "row_count / all_rows AS share",
        "snapshot_date = min(snapshot_date) OVER (PARTITION BY column_name, value) AS is_new",
    )


def find_outliers(
    df: DataFrame,
    columns: Sequence[str] = UNCAPPED_FINANCIALS,
    iqr_multiplier: float = 3,
) -> DataFrame:
    """Return values more than ``iqr_multiplier`` IQRs outside the exact quartiles of their snapshot and column."""
    group_keys = ["snapshot_date", "column_name"]
    values_df = melt(df, CUSTOMER_MONTH_KEY, columns, "double")
    quartiles_df = values_at_ranks(
        values_df, group_keys, {"q1": quantile_rank(1, 4), "q3": quantile_rank(3, 4)}
    )
    return (
        values_df.join(F.broadcast(quartiles_df), group_keys)
        .filter(
            f"value > q3 + {iqr_multiplier} * (q3 - q1) OR value < q1 - {iqr_multiplier} * (q3 - q1)"
        )
        .selectExpr(*CUSTOMER_MONTH_KEY, "column_name", "value AS observed", "q1", "q3")
    )


def correlations(
    df: DataFrame, columns: Sequence[str] = CORRELATED_FEATURES
) -> DataFrame:
    """Compute pairwise Pearson correlations over rows where both columns are non-null; null if either is constant."""
    names = sorted(columns)
    column_pairs = [
        (a, b, names[a], names[b]) for b in range(len(names)) for a in range(b)
    ]
    pairs_df = create_literal_df(df.sparkSession, column_pairs, _COLUMN_PAIR_SCHEMA)
    return pairs_df.join(pairwise_moments(df, names), ["a", "b"], "left").selectExpr(
        "column_a",
        "column_b",
        "coalesce(n, 0) AS pair_count",
        "try_divide(products, sqrt(squares_a) * sqrt(squares_b)) AS correlation",
    )
