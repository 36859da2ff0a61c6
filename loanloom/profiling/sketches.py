"""Approximate profiles built from mergeable, bounded-size sketches to avoid shuffling raw values."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from loanloom.layers.bronze import empty_text_as_null
from loanloom.operators.frames import (
    aggregate,
    fill_missing_snapshots,
    with_columns,
    union_all,
)
from loanloom.schemas import Feed
from loanloom.snapshots import Snapshots, month_starts
from loanloom.sources.snapshot_table import SnapshotTable

# HyperLogLog with 2^14 registers: at most 16 KB, a standard error of 0.8%, and near exact for small counts.
_HLL_BITS = 14
PERCENTILES = (1, 25, 50, 75, 95, 99)


class BorrowerSketches:
    """Stores one HyperLogLog sketch per snapshot to count borrowers over any month range without rescanning loans."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = SnapshotTable(
            spark,
            path,
            {"snapshot_date": "date", "loan_rows": "bigint", "sketch": "binary"},
        )

    def update(self, silver_loans_df: DataFrame, snapshots: Snapshots) -> None:
        agg_exprs = {
            "loan_rows": "count(*)",
            "sketch": f"hll_sketch_agg(customer_id, {_HLL_BITS})",
        }
        self.table.replace(
            aggregate(silver_loans_df, ["snapshot_date"], agg_exprs), snapshots
        )

    def borrowers_between(self, start: date | str, end: date | str) -> int:
        """Estimate the number of distinct borrowers in a range of months."""
        sketches_df = self.table.read(month_starts(start, end))
        return sketches_df.selectExpr(
            "hll_sketch_estimate(hll_union_agg(sketch))"
        ).first()[0]

    def monthly(self, snapshots: Snapshots, months: int = 12) -> DataFrame:
        """Return each snapshot's loan row count and estimated borrowers, for that month and the trailing ``months``."""
        window_ends_expr = f"sequence(snapshot_date, add_months(snapshot_date, {months - 1}), INTERVAL 1 MONTH)"
        sketches_df = self.table.read(snapshots)
        exploded_df = sketches_df.selectExpr(
            "loan_rows",
            "sketch",
            f"posexplode({window_ends_expr}) AS (age, snapshot_date)",
        )
        agg_exprs = {
            "loan_rows": "sum(loan_rows) FILTER (WHERE age = 0)",
            "borrowers": "max(hll_sketch_estimate(sketch)) FILTER (WHERE age = 0)",
            f"borrowers_{months}m": "hll_sketch_estimate(hll_union_agg(sketch))",
        }
        return fill_missing_snapshots(
            aggregate(exploded_df, ["snapshot_date"], agg_exprs),
            snapshots,
            list(agg_exprs),
        )


def monthly_percentiles(
    df: DataFrame, columns: Sequence[str], percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate percentiles per column and snapshot. Each is an observed value with a rank error of at most 0.1%."""
    fractions_expr = (
        f"array({', '.join(f'{percentile / 100}D' for percentile in percentiles)})"
    )
    agg_exprs = {
        name: f"struct(count({name}) AS n, percentile_approx(double({name}), {fractions_expr}, 1000) AS estimates)"
        for name in columns
    }
    monthly_df = aggregate(df, ["snapshot_date"], agg_exprs).unpivot(
        "snapshot_date", None, "column_name", "summary"
    )
    return monthly_df.selectExpr(
        "*", "posexplode(summary.estimates) AS (place, estimate)"
    ).selectExpr(
        "snapshot_date",
        "column_name",
        f"array({', '.join(map(str, percentiles))})[place] AS pct",
        "summary.n AS value_count",
        "estimate",
    )


def heavy_hitters(df: DataFrame, column: str, min_share: float = 0.0045) -> DataFrame:
    """Return string values estimated to make up at least ``min_share`` of non-empty rows, with estimated counts.

    A frequent-items sketch of 10,000 entries has an error of at most 0.035% of the rows. Partial sketches are merged
    in two stages so that no single task has to receive them all.
    """
    max_items_tracked = 10_000
    top_k = int(2 / min_share)
    non_empty_df = df.filter(f"{column} != ''").selectExpr(
        column, "spark_partition_id() % 256 AS merger"
    )
    partial_exprs = {
        "n": "count(*)",
        "sketch": f"approx_top_k_accumulate({column}, {max_items_tracked})",
    }
    merge_exprs = {
        "total_rows": "sum(n)",
        "sketch": f"approx_top_k_combine(sketch, {max_items_tracked})",
    }
    # Group by a constant so that empty input yields no rows instead of an unreadable sketch.
    partial_df = with_columns(
        aggregate(non_empty_df, ["merger"], partial_exprs), {"everything": "true"}
    )
    merged_df = aggregate(partial_df, ["everything"], merge_exprs)
    top_k_expr = (
        f"inline(approx_top_k_estimate(sketch, {top_k})) AS ({column}, estimated_rows)"
    )
    return merged_df.selectExpr(top_k_expr, "total_rows").filter(
        f"estimated_rows >= {min_share} * total_rows"
    )


def column_cardinality(raw_dfs: Mapping[Feed, DataFrame]) -> DataFrame:
    """Return the exact non-empty count and estimated distinct count per feed and column, comparing values as text."""
    report_dfs = []
    for feed, df in raw_dfs.items():
        agg_exprs = {
            name: f"struct(count({name}) AS n, hll_sketch_estimate(hll_sketch_agg({name}, {_HLL_BITS})) AS estimate)"
            for name in feed.types
        }
        summary_df = aggregate(empty_text_as_null(df), [], agg_exprs).unpivot(
            [], None, "column_name", "summary"
        )
        metric_exprs = (
            "summary.n AS value_count",
            "summary.estimate AS distinct_estimate",
        )
        report_dfs.append(
            summary_df.selectExpr(
                f"'{feed.name}' AS source", "column_name", *metric_exprs
            )
        )
    return union_all(report_dfs)
