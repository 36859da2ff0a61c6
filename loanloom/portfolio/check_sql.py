"""DuckDB reference queries for the portfolio reports, used in tests to validate the Spark results."""

from __future__ import annotations

from loanloom.features.check_sql import POINT_IN_TIME_SQL
from loanloom.layers.check_sql import with_layer_ctes
from loanloom.portfolio.migration import STATES

MONTHLY_DELINQUENCY = with_layer_ctes("""
    SELECT snapshot_date, count(loan_id) AS loans, count(*) FILTER (overdue_amt > 0) AS past_due_loans,
        count(loan_id) - count(dpd) AS unknown_dpd_loans, avg(dpd) FILTER (overdue_amt > 0) AS mean_dpd,
        coalesce(sum(overdue_amt) FILTER (overdue_amt > 0), 0) AS total_overdue,
        coalesce(sum(balance), 0) AS total_balance, coalesce(sum(due_amt), 0) AS total_due,
        coalesce(sum(paid_amt), 0) AS total_paid, total_paid / nullif(total_due, 0) AS collection_rate
    FROM calendar LEFT JOIN book USING (snapshot_date) GROUP BY snapshot_date""")

ARREARS_AGING = with_layer_ctes("""
    SELECT *, total_balance / nullif(sum(total_balance) OVER (PARTITION BY snapshot_date), 0) AS balance_share
    FROM (SELECT snapshot_date,
              CASE WHEN dpd = 0 THEN 'current' WHEN dpd BETWEEN 1 AND 29 THEN '1-29'
                   WHEN dpd BETWEEN 30 AND 59 THEN '30-59' WHEN dpd BETWEEN 60 AND 89 THEN '60-89'
                   WHEN dpd >= 90 THEN '90+' ELSE 'unknown' END AS band,
              count(*) AS loans, sum(balance) AS total_balance, sum(overdue_amt) AS total_overdue
          FROM book GROUP BY ALL)""")

TOP_EXPOSURES = with_layer_ctes("""
    SELECT snapshot_date,
        (row_number() OVER (PARTITION BY snapshot_date ORDER BY total_overdue DESC, customer_id))::INTEGER
            AS exposure_rank,
        customer_id, past_due_loans, total_overdue, total_overdue / all_overdue AS overdue_share
    FROM (SELECT snapshot_date, customer_id, count(*) AS past_due_loans, sum(overdue_amt) AS total_overdue,
              sum(sum(overdue_amt)) OVER (PARTITION BY snapshot_date) AS all_overdue
          FROM book WHERE overdue_amt > 0 GROUP BY snapshot_date, customer_id)
    WHERE customer_id IS NOT NULL QUALIFY exposure_rank <= 10""")

DELINQUENCY_BY_SEGMENT = with_layer_ctes(f"""
    SELECT snapshot_date, ['both', 'occupation', 'credit_mix', 'total'][grouping(job, mix) + 1] AS grouped_by,
        coalesce(job, '(all)') AS occupation, coalesce(mix, '(all)') AS credit_mix, count(*) AS loans,
        count(*) FILTER (overdue_amt > 0) AS past_due_loans, past_due_loans / loans AS past_due_rate,
        sum(balance) AS total_balance
    FROM (SELECT snapshot_date, overdue_amt, balance,
              coalesce(occupation, '(none)') AS job, coalesce(credit_mix, '(none)') AS mix
          FROM book JOIN ({POINT_IN_TIME_SQL}) USING (loan_id, snapshot_date))
    GROUP BY snapshot_date, CUBE (job, mix)""")

LOAN_TYPE_BREAKDOWN = with_layer_ctes("""
    SELECT snapshot_date, loan_type, sum(named)::BIGINT AS mentions, count(*) AS customers,
        avg(outstanding_debt) AS mean_outstanding_debt, avg(num_of_delayed_payment) AS mean_delayed_payments
    FROM (SELECT snapshot_date, customer_id, outstanding_debt, num_of_delayed_payment,
              lower(trim(piece, ' ')) AS loan_type, count(*) AS named
          FROM (SELECT *, unnest(string_split(type_of_loan, ',')) AS piece FROM top_financials) GROUP BY ALL)
    WHERE trim(loan_type, '_') != '' GROUP BY snapshot_date, loan_type""")

_STATE_TRANSITION_CTES = """
    states AS (
        SELECT *, CASE WHEN dpd IS NULL THEN 'unknown' WHEN dpd = 0 THEN 'current'
                       WHEN installments_missed >= 4 THEN 'missed_4_plus'
                       ELSE 'missed_' || installments_missed END AS state
        FROM book),
    moves AS (
        SELECT now.snapshot_date, now.state AS from_state, coalesce(later.state, 'absent') AS to_state, now.balance
        FROM states AS now LEFT JOIN states AS later
            ON later.loan_id = now.loan_id AND later.snapshot_date = now.snapshot_date + INTERVAL 1 MONTH
        WHERE now.snapshot_date < DATE '2024-12-01')"""

ROLL_RATES = with_layer_ctes(f"""
    WITH {_STATE_TRANSITION_CTES}
    SELECT snapshot_date, from_state, to_state, count(*) AS loans, sum(balance) AS total_balance,
        count(*) / sum(count(*)) OVER (PARTITION BY snapshot_date, from_state) AS roll_rate
    FROM moves GROUP BY snapshot_date, from_state, to_state""")

ARREARS_PROJECTION = with_layer_ctes(f"""
    WITH RECURSIVE {_STATE_TRANSITION_CTES},
    names AS (SELECT unnest({list(STATES)}) AS state),
    chances AS (
        SELECT from_state, to_state, count(*) / sum(count(*)) OVER (PARTITION BY from_state) AS chance
        FROM moves GROUP BY from_state, to_state
        UNION ALL SELECT state, state, IF(state IN (SELECT from_state FROM moves), 0, 1) FROM names),
    projection AS (
        SELECT 0 AS months_ahead, state, (count(*) FILTER (snapshot_date = DATE '2024-12-01'))::DOUBLE AS expected_loans
        FROM names LEFT JOIN states USING (state) GROUP BY state
        UNION ALL
        SELECT months_ahead + 1, to_state, sum(expected_loans * chance)
        FROM projection JOIN chances ON from_state = state WHERE months_ahead < 12 GROUP BY months_ahead, to_state)
    FROM projection""")

LOAN_LIFETIME_SUMMARY = with_layer_ctes("""
    SELECT loan_id, last(customer_id ORDER BY snapshot_date) AS customer_id, min(snapshot_date) AS first_date,
        max(snapshot_date) AS last_date, count(*)::INTEGER AS months_seen, sum(due_amt) AS total_due,
        sum(paid_amt) AS total_paid, max(dpd) AS max_dpd,
        (count(*) FILTER (overdue_amt > 0))::INTEGER AS past_due_months,
        min(snapshot_date) FILTER (overdue_amt > 0) AS first_past_due_date,
        last(balance ORDER BY snapshot_date) AS last_balance, last(dpd ORDER BY snapshot_date) AS last_dpd
    FROM book GROUP BY loan_id""")

VINTAGE_CURVES = with_layer_ctes("""
    SELECT date_trunc('month', loan_start_date)::DATE AS vintage, mob, count(*) AS observations,
        count(*) FILTER (dpd >= 30) AS bad_now, count(*) FILTER (first_bad <= snapshot_date) AS bad_ever,
        bad_ever / observations AS bad_ever_rate
    FROM book LEFT JOIN (SELECT loan_id, min(snapshot_date) AS first_bad FROM book WHERE dpd >= 30 GROUP BY loan_id)
        USING (loan_id)
    WHERE loan_start_date IS NOT NULL GROUP BY vintage, mob""")

DELINQUENCY_SPELLS = with_layer_ctes(
    """
    WITH late AS (SELECT * FROM book WHERE overdue_amt > 0),
    starts AS (
        SELECT loan_id, snapshot_date AS start_date FROM late
        EXCEPT SELECT loan_id, (snapshot_date + INTERVAL 1 MONTH)::DATE FROM late),
    spells AS (
        SELECT late.loan_id, start_date, max(snapshot_date) AS end_date, count(*)::INTEGER AS spell_months,
            max(dpd) AS max_dpd, max(overdue_amt) AS peak_overdue
        FROM late ASOF JOIN starts ON late.loan_id = starts.loan_id AND snapshot_date >= start_date GROUP BY ALL)
    SELECT spells.*,
        CASE WHEN end_date = DATE '2024-12-01' THEN 'open' WHEN book.loan_id IS NULL THEN 'absent' ELSE 'cured' END
            AS outcome
    FROM spells LEFT JOIN book ON book.loan_id = spells.loan_id AND snapshot_date = end_date + INTERVAL 1 MONTH"""
)

TIME_TO_DEFAULT = with_layer_ctes("""
    WITH loans AS (
        SELECT first(tenure ORDER BY snapshot_date) AS tenure, min(mob) FILTER (dpd >= 90) AS default_mob,
            max(mob) AS last_mob
        FROM book GROUP BY loan_id HAVING first(loan_start_date ORDER BY snapshot_date) >= DATE '2023-01-01'),
    exits AS (
        SELECT tenure, coalesce(default_mob, last_mob) AS mob, count(default_mob) AS defaults,
            count(*) - count(default_mob) AS censored
        FROM loans GROUP BY ALL)
    SELECT *, product(1 - defaults / at_risk) OVER (PARTITION BY tenure ORDER BY mob) AS survival
    FROM (SELECT tenure, mob,
              (SELECT count(*) FROM loans WHERE loans.tenure = exits.tenure AND coalesce(default_mob, last_mob) >= mob)
                  AS at_risk,
              defaults, censored
          FROM exits)""")
