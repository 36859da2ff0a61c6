"""Trends in web activity."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from loanloom.functions.arithmetic import month_number
from loanloom.operators.frames import aggregate, with_columns
from loanloom.schemas import CUSTOMER_MONTH_KEY
from loanloom.snapshots import date_literal


def compute_rolling_activity(clickstream_df: DataFrame) -> DataFrame:
    """Compute each customer's monthly click change, rolling mean clicks, rolling active month count and recency.

    ``clickstream_df`` must have one row per customer and snapshot. Window frames range over calendar months rather than
    rows, so missing months do not extend the lookback.
    """

    def build_window_clause(
        lookback_months: int | str, frame_end: str = "CURRENT ROW"
    ) -> str:
        return f"OVER (PARTITION BY customer_id ORDER BY month RANGE BETWEEN {lookback_months} PRECEDING AND {frame_end})"

    return with_columns(
        clickstream_df, {"month": month_number("snapshot_date")}
    ).selectExpr(
        *CUSTOMER_MONTH_KEY,
        "total_clicks",
        f"total_clicks - max(total_clicks) {build_window_clause(1, '1 PRECEDING')} AS clicks_change",
        f"avg(total_clicks) {build_window_clause(2)} AS mean_clicks_3m",
        f"int(sum(is_active) {build_window_clause(5)}) AS active_months_6m",
        f"month - max(IF(is_active = 1, month, NULL)) {build_window_clause('UNBOUNDED')} AS months_since_active",
    )


def retention(silver_clickstream_df: DataFrame, last_snapshot: date) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by first active month.

    Each customer's active months are collected in a single shuffle. The set size is bounded by the number of months.
    """
    customers_df = aggregate(
        silver_clickstream_df.filter("customer_id IS NOT NULL"),
        ["customer_id"],
        {"months": "collect_set(IF(is_active = 1, snapshot_date, NULL))"},
    )
    active_months_df = customers_df.selectExpr(
        "array_min(months) AS cohort", "explode(months) AS month"
    )
    counts_df = aggregate(
        active_months_df, ["cohort", "month"], {"customers": "count(*)"}
    )
    cohorts_df = aggregate(
        counts_df,
        ["cohort"],
        {"active": "map_from_entries(collect_list(struct(month, customers)))"},
    )

    calendar_expr = f"sequence(cohort, {date_literal(last_snapshot)}, INTERVAL 1 MONTH)"
    curves_df = cohorts_df.selectExpr(
        "cohort", "active", f"posexplode({calendar_expr}) AS (months_since, month)"
    ).selectExpr(
        "cohort",
        "months_since",
        "active[cohort] AS cohort_size",
        "coalesce(try_element_at(active, month), 0) AS active_customers",
    )
    return with_columns(curves_df, {"retention": "active_customers / cohort_size"})
