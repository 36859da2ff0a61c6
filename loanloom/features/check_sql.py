"""DuckDB reference queries for the feature tables, used in tests to validate the Spark jobs."""

from __future__ import annotations

from loanloom.layers.check_sql import format_each, with_layer_ctes
from loanloom.schemas import COUNTER_COLUMNS, PUBLISHED_FEATURES

_ASOF_JOIN_TEMPLATE = """
    ASOF LEFT JOIN top_{0} AS {0} ON {0}.customer_id = book.customer_id AND {0}.snapshot_date <= book.snapshot_date"""

POINT_IN_TIME_SQL = f"""
    SELECT loan_id, book.snapshot_date, book.customer_id, dpd, attributes.snapshot_date AS attributes_date, age,
        occupation, financials.snapshot_date AS financials_date, annual_income, outstanding_debt, credit_mix,
        clickstream.snapshot_date AS clickstream_date, total_clicks
    FROM book {format_each(_ASOF_JOIN_TEMPLATE, ("attributes", "financials", "clickstream"), "")}"""

ASOF_FEATURES = with_layer_ctes(POINT_IN_TIME_SQL)

PRE_LOAN_ACTIVITY = with_layer_ctes(f"""
    SELECT loan_id, loans.customer_id, loan_start_date, count(is_active)::INTEGER AS months_seen,
        coalesce(sum(is_active), 0)::INTEGER AS active_months, {format_each("avg({0}) AS mean_{0}", COUNTER_COLUMNS)}
    FROM (SELECT * FROM book QUALIFY snapshot_date = min(snapshot_date) OVER (PARTITION BY loan_id)) AS loans
    LEFT JOIN top_clickstream AS web ON web.customer_id = loans.customer_id
        AND date_diff('month', web.snapshot_date, loan_start_date) BETWEEN 1 AND 6
    GROUP BY loan_id, loans.customer_id, loan_start_date""")

EARLY_ARREARS = with_layer_ctes(
    """
    SELECT loan_id, first(customer_id ORDER BY snapshot_date) AS customer_id,
        (count(DISTINCT mob) FILTER (early))::INTEGER AS months_observed,
        IF(count(*) FILTER (early AND dpd >= 30) > 0, true, IF(months_observed = 6, false, NULL)) AS is_bad,
        CASE is_bad WHEN true THEN min(snapshot_date) FILTER (early AND dpd >= 30)
                    WHEN false THEN max(snapshot_date) FILTER (early) END AS known_on,
        IF(is_bad IS NULL, 'censored', IF(is_bad, 'bad', 'good')) AS outcome, bool_or(mob < 2) AS seen_from_start
    FROM (SELECT *, mob IN (1, 2, 3, 4, 5, 6) AND dpd >= 0 AS early FROM book) GROUP BY loan_id"""
)

CUSTOMER_MONTH_EXPOSURE = with_layer_ctes("""
    SELECT customer_id, snapshot_date, count(*) AS loans,
        count(*) FILTER (date_diff('month', loan_start_date, snapshot_date) = 0) AS new_loans,
        count(*) FILTER (overdue_amt > 0) AS past_due_loans, sum(balance) AS total_balance, sum(due_amt) AS total_due,
        sum(paid_amt) AS total_paid, first(loan_id ORDER BY dpd DESC NULLS LAST, loan_id DESC) AS worst_loan_id,
        max(dpd) AS max_dpd
    FROM book WHERE customer_id IS NOT NULL GROUP BY customer_id, snapshot_date""")

REPAYMENT_HISTORY = with_layer_ctes("""
    SELECT customer_id, snapshot_date, count(DISTINCT loan_id) FILTER (back <= 6) AS loans_6m,
        (count(DISTINCT back) FILTER (back <= 6 AND overdue_amt > 0))::INTEGER AS past_due_months_6m,
        max(dpd) FILTER (back <= 6) AS max_dpd_6m,
        sum(paid_amt) FILTER (back <= 6) / nullif(sum(due_amt) FILTER (back <= 6), 0) AS paid_ratio_6m,
        (min(back) FILTER (overdue_amt > 0))::INTEGER AS months_since_past_due
    FROM (SELECT now.*, book.* EXCLUDE (customer_id, snapshot_date),
              date_diff('month', book.snapshot_date, now.snapshot_date) AS back
          FROM (SELECT DISTINCT customer_id, snapshot_date FROM book WHERE customer_id IS NOT NULL) AS now
          LEFT JOIN book ON book.customer_id = now.customer_id AND book.snapshot_date < now.snapshot_date)
    GROUP BY customer_id, snapshot_date""")

ROLLING_ACTIVITY = with_layer_ctes("""
    SELECT customer_id, snapshot_date, total_clicks, total_clicks - max(clicks) FILTER (back = 1) AS clicks_change,
        avg(clicks) FILTER (back <= 2) AS mean_clicks_3m,
        (count(*) FILTER (back <= 5 AND was_active = 1))::INTEGER AS active_months_6m,
        (min(back) FILTER (was_active = 1))::INTEGER AS months_since_active
    FROM (SELECT now.*, past.total_clicks AS clicks, past.is_active AS was_active,
              date_diff('month', past.snapshot_date, now.snapshot_date) AS back
          FROM top_clickstream AS now JOIN top_clickstream AS past USING (customer_id))
    WHERE back >= 0 GROUP BY customer_id, snapshot_date, total_clicks""")

ACTIVITY_RETENTION = with_layer_ctes("""
    WITH active AS (
        SELECT DISTINCT customer_id, snapshot_date FROM silver_clickstream
        WHERE is_active = 1 AND customer_id IS NOT NULL),
    cohorts AS (SELECT customer_id, min(snapshot_date) AS cohort FROM active GROUP BY customer_id)
    SELECT cohort, date_diff('month', cohort, calendar.snapshot_date)::INTEGER AS months_since, count(*) AS cohort_size,
        count(active.customer_id) AS active_customers, active_customers / cohort_size AS retention
    FROM cohorts JOIN calendar ON calendar.snapshot_date >= cohort
    LEFT JOIN active ON active.customer_id = cohorts.customer_id AND active.snapshot_date = calendar.snapshot_date
    GROUP BY cohort, months_since""")

_PERCENTILE_TEMPLATE = """
    CASE WHEN debt_to_income IS NOT NULL THEN
        cume_dist() OVER (PARTITION BY {0}, debt_to_income IS NULL ORDER BY debt_to_income) END"""

AFFORDABILITY_RANKS = with_layer_ctes(f"""
    SELECT * EXCLUDE (occupation), {_PERCENTILE_TEMPLATE.format("snapshot_date")} AS debt_percentile,
        {_PERCENTILE_TEMPLATE.format("snapshot_date, occupation")} AS peer_debt_percentile
    FROM (SELECT customer_id, snapshot_date, occupation,
              IF(annual_income > 0, outstanding_debt::DOUBLE / annual_income::DOUBLE, NULL) AS debt_to_income,
              IF(annual_income > 0, loan_amt::DOUBLE / annual_income::DOUBLE, NULL) AS loan_to_income,
              IF(monthly_inhand_salary > 0, total_emi_per_month::DOUBLE / monthly_inhand_salary::DOUBLE, NULL)
                  AS emi_to_salary
          FROM gold)""")

_IMPUTATION_EXPRS = {
    name: (
        "commonest"
        if name == "payment_behaviour"
        else f"avg({name}) OVER (PARTITION BY snapshot_date)"
    )
    for name in PUBLISHED_FEATURES[1:]
}

IMPUTED_FEATURES = with_layer_ctes(
    f"""
    SELECT snapshot_date, customer_id,
        {", ".join(f"coalesce(gold.{name}, {fill}) AS {name}" for name, fill in _IMPUTATION_EXPRS.items())},
        {" + ".join(f"(gold.{name} IS NULL AND {fill} IS NOT NULL)::INTEGER" for name, fill in _IMPUTATION_EXPRS.items())}
            AS filled_columns
    FROM gold LEFT JOIN (
        SELECT snapshot_date, first(payment_behaviour ORDER BY copies DESC, payment_behaviour) AS commonest
        FROM (SELECT snapshot_date, payment_behaviour, count(*) AS copies FROM gold GROUP BY ALL)
        WHERE payment_behaviour IS NOT NULL GROUP BY snapshot_date) USING (snapshot_date)"""
)
