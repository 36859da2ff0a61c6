"""DuckDB reference SQL for each stream's final output, used by the tests to verify the Spark jobs."""

from __future__ import annotations

from loanloom.layers.check_sql import deduplicate_clause, with_layer_ctes
from loanloom.plans.check_sql import CORRECTED_LOANS

CORRECTED_POSITIONS = f"""
    SELECT loan_id, snapshot_date, customer_id, paid_amt, overdue_amt, balance, dpd, resend_id
    FROM ({CORRECTED_LOANS})"""

MONTHLY_ACTIVITY = with_layer_ctes("""
    SELECT snapshot_date, count(*) AS row_count, count(*) FILTER (is_active = 1) AS active_rows,
        count(*) - count(total_clicks) AS incomplete_rows, coalesce(sum(total_clicks), 0)::BIGINT AS sum_clicks,
        max(total_clicks) AS max_clicks, avg(total_clicks) AS mean_clicks
    FROM silver_clickstream GROUP BY snapshot_date""")

LOAN_STATUS = with_layer_ctes(f"""
    SELECT loan_id, snapshot_date, customer_id, balance, dpd, max_dpd, months_seen
    FROM book JOIN (SELECT loan_id, max(dpd) AS max_dpd, count(DISTINCT snapshot_date)::INTEGER AS months_seen
                    FROM silver_loans GROUP BY loan_id) USING (loan_id)
    {deduplicate_clause("loan_id", ["snapshot_date"])}""")

ARREARS_ALERTS = with_layer_ctes(
    """
    SELECT loan_id, threshold, snapshot_date, max(dpd) AS dpd
    FROM silver_loans JOIN (VALUES (30), (60), (90)) AS thresholds(threshold) ON silver_loans.dpd >= threshold
    WHERE loan_id IS NOT NULL GROUP BY loan_id, threshold, snapshot_date
    QUALIFY snapshot_date = min(snapshot_date) OVER (PARTITION BY loan_id, threshold)"""
)

RESEND_ARRIVALS = with_layer_ctes("""
    SELECT received_at::DATE AS received_date, snapshot_date, count(DISTINCT resend_id) AS resends,
        count(DISTINCT resend_id) FILTER (withdrawn) AS withdrawals,
        (received_date - snapshot_date)::INTEGER AS days_late
    FROM bronze_resends GROUP BY received_date, snapshot_date""")
