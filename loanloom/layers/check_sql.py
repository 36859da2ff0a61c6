"""DuckDB SQL reference implementation of the layers, used by the tests to verify the Spark jobs."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping

from loanloom.schemas import (
    ATTRIBUTES,
    CLICKSTREAM,
    COUNTER_COLUMNS,
    FEEDS,
    FINANCIALS,
    GOLD_SCHEMA,
    LOANS,
    Feed,
)


def format_each(template: str, names: Iterable[str], separator: str = ", ") -> str:
    """Substitute each name for ``{0}`` in ``template`` and join the results."""
    return separator.join(template.replace("{0}", name) for name in names)


def parse_as_sql(dtype: str, expr: str) -> str:
    """Build SQL that parses ``expr`` as an int, float or date, returning null for invalid values."""
    trimmed = f"trim({expr}, ' ' || chr(9) || chr(10) || chr(13))"
    int_part = f"split_part({trimmed}, '.', 1)"
    pattern, cast_expr = {
        "int": (
            r"[+-]?([0-9]+|[0-9]*\.[0-9]*)",
            f"IF({int_part} IN ('', '+', '-'), 0, TRY_CAST({int_part} AS INTEGER))",
        ),
        "float": (
            r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?",
            f"CASE WHEN isfinite(TRY_CAST({trimmed} AS FLOAT)) THEN TRY_CAST({trimmed} AS FLOAT) END",
        ),
        "date": (
            "[0-9]{4}-[0-9]{2}-[0-9]{2}( 00:00:00)?",
            f"CASE WHEN left({trimmed}, 4) != '0000' THEN TRY_CAST(left({trimmed}, 10) AS DATE) END",
        ),
    }[dtype]
    return f"CASE WHEN regexp_full_match({trimmed}, '{pattern}') THEN {cast_expr} END"


def deduplicate_clause(keys: str, columns: Iterable[str]) -> str:
    order_by = format_each(
        "{0} DESC NULLS LAST",
        (name for name in columns if name not in keys.split(", ")),
    )
    return f"QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY {order_by}) = 1"


def bronze_sql(feed: Feed, source: str, extra_columns: str = "") -> str:
    string_columns = format_each(
        "nullif({0}, '') AS {0}",
        (name for name in feed.types if name != "snapshot_date"),
    )
    subquery = f"SELECT {string_columns}, {parse_as_sql('date', 'snapshot_date')} AS snapshot_date {extra_columns} FROM {source}"
    return f"SELECT * FROM ({subquery}) WHERE snapshot_date IN (SELECT snapshot_date FROM calendar)"


def _cast_columns_sql(feed: Feed, source: str) -> str:
    parse_exprs = ", ".join(
        f"{parse_as_sql(dtype, name)} AS {name}" for name, dtype in feed.parsed.items()
    )
    return f"(SELECT * REPLACE ({parse_exprs}) FROM {source})"


def _silver_loans_sql(bronze: str) -> str:
    numeric_columns = [
        name for name, dtype in LOANS.types.items() if dtype in ("int", "float")
    ]
    return f"""
        SELECT *, installment_num AS mob,
            coalesce(TRY_CAST(ceil(overdue_amt::DOUBLE / nullif(due_amt::DOUBLE, 0)) AS INTEGER), 0)
                AS installments_missed,
            CASE WHEN installments_missed BETWEEN 1 AND date_diff('month', DATE '0001-01-01', snapshot_date)
                 THEN (snapshot_date - to_months(installments_missed))::DATE END AS first_missed_date,
            IF(overdue_amt > 0, (snapshot_date - first_missed_date)::INTEGER, 0) AS dpd
        FROM (SELECT * REPLACE ({format_each("coalesce({0}, 0) AS {0}", numeric_columns)}) FROM {_cast_columns_sql(LOANS, bronze)})"""


_SILVER_CLICKSTREAM = f"""
    SELECT *, TRY_CAST({format_each("{0}::BIGINT", COUNTER_COLUMNS, " + ")} AS INTEGER) AS total_clicks,
        IF(total_clicks > 0, 1, 0) AS is_active
    FROM (SELECT * REPLACE ({format_each("IF({0} < 0, 0, {0}) AS {0}", COUNTER_COLUMNS)})
          FROM {_cast_columns_sql(CLICKSTREAM, "bronze_clickstream")})"""

_SSN_DIGITS = "regexp_replace(ssn, '[^0-9]', '', 'g')"
_OCCUPATION = "IF(regexp_full_match(trim(occupation, ' '), '_+'), NULL, lower(trim(occupation, ' '))) AS occupation"


def clean_attributes_sql(bronze: str) -> str:
    return f"""
        SELECT * REPLACE (
            IF(age BETWEEN -100 AND 100, abs(age::DOUBLE), avg(age) OVER (PARTITION BY snapshot_date)) AS age,
            nullif({_SSN_DIGITS}, '') AS ssn, {_OCCUPATION})
        FROM {_cast_columns_sql(ATTRIBUTES, bronze)}"""


_AMOUNT_COLUMNS = ("annual_income", "outstanding_debt", "amount_invested_monthly")
_ZERO_FLOORED_COLUMNS = (
    "num_bank_accounts",
    "delay_from_due_date",
    "changed_credit_limit",
)

_DELAYED_PAYMENTS = """
    CASE WHEN num_of_delayed_payment < 0 THEN 0 WHEN num_of_delayed_payment <= 50 THEN num_of_delayed_payment END
        AS num_of_delayed_payment"""


def clean_financials_sql(bronze: str) -> str:
    stripped = f"""(
        SELECT * REPLACE ({format_each("regexp_replace({0}, '[^0-9.]', '', 'g') AS {0}", _AMOUNT_COLUMNS)},
            regexp_replace(num_of_loan, '[^0-9]', '', 'g') AS num_of_loan,
            regexp_replace(payment_behaviour, '[^A-Za-z0-9 ]', '', 'g') AS payment_behaviour)
        FROM {bronze})"""
    return f"""
        SELECT * REPLACE ({format_each("IF({0} < 0, 0, {0}) AS {0}", _ZERO_FLOORED_COLUMNS)}, {_DELAYED_PAYMENTS},
            IF(annual_income > 1000000, NULL, annual_income) AS annual_income,
            IF(num_of_loan > 20, NULL, num_of_loan) AS num_of_loan,
            IF(trim(type_of_loan, ' ') = '' OR trim(type_of_loan, '_') = '', NULL, type_of_loan) AS type_of_loan,
            IF(trim(credit_mix, '_') = '', NULL, credit_mix) AS credit_mix,
            IF(trim(payment_behaviour, ' ') = '' OR trim(payment_behaviour, '0123456789') = ''
               OR length(payment_behaviour) > 30, NULL, payment_behaviour) AS payment_behaviour)
        FROM {_cast_columns_sql(FINANCIALS, stripped)}"""


def deduplicate_feed_sql(feed: Feed, source: str) -> str:
    return f"FROM {source} WHERE customer_id IS NOT NULL {deduplicate_clause('customer_id, snapshot_date', feed.types)}"


def gold_sql(deduplicated_loans: str) -> str:
    joins = format_each(
        "JOIN top_{0} USING (customer_id, snapshot_date)",
        (feed.name for feed in FEEDS[1:]),
        " ",
    )
    return f"SELECT {', '.join(GOLD_SCHEMA)} FROM {deduplicated_loans} {joins}"


def with_layer_ctes(
    query: str,
    first: str = "2023-01-01",
    last: str = "2024-12-01",
    sources: Mapping[Feed, str] | None = None,
    skipped: str = "0001-01-01",
) -> str:
    """Prepend the layer CTEs that ``query`` depends on, for snapshots from ``first`` to ``last`` except ``skipped``.

    ``sources`` overrides the input tables of individual feeds with other tables or subqueries.
    """
    months = f"generate_series(DATE '{first}', DATE '{last}', INTERVAL 1 MONTH)"
    layers = {
        "calendar": f"SELECT month::DATE AS snapshot_date FROM {months} AS months(month) WHERE month != '{skipped}'",
        **{
            f"bronze_{feed.name}": bronze_sql(
                feed, (sources or {}).get(feed, feed.delivered_as)
            )
            for feed in FEEDS
        },
        "bronze_resends": bronze_sql(
            LOANS, "loan_resends", ", resend_id, received_at, withdrawn"
        ),
        "silver_resends": _silver_loans_sql("bronze_resends"),
        "silver_loans": _silver_loans_sql("bronze_loans"),
        "silver_clickstream": _SILVER_CLICKSTREAM,
        "silver_attributes": clean_attributes_sql("bronze_attributes"),
        "silver_financials": clean_financials_sql("bronze_financials"),
        **{
            f"top_{feed.name}": deduplicate_feed_sql(feed, f"silver_{feed.name}")
            for feed in FEEDS
        },
        "gold": gold_sql("top_loans"),
        "book": f"FROM silver_loans WHERE loan_id IS NOT NULL {deduplicate_clause('loan_id, snapshot_date', LOANS.types)}",
    }
    required_ctes: list[str] = []
    for name, definition in reversed(layers.items()):
        if re.search(rf"(FROM|JOIN) {name}\b", " ".join([query, *required_ctes])):
            required_ctes.insert(0, f"{name} AS MATERIALIZED ({definition})")
    return f"WITH {', '.join(required_ctes)}\nSELECT * FROM ({query})"


BRONZE_LOANS = with_layer_ctes("FROM bronze_loans")
BRONZE_CLICKSTREAM = with_layer_ctes("FROM bronze_clickstream")
BRONZE_ATTRIBUTES = with_layer_ctes("FROM bronze_attributes")
BRONZE_FINANCIALS = with_layer_ctes("FROM bronze_financials")
SILVER_LOANS = with_layer_ctes("FROM silver_loans")
SILVER_CLICKSTREAM = with_layer_ctes("FROM silver_clickstream")
SILVER_ATTRIBUTES = with_layer_ctes("FROM silver_attributes")
SILVER_FINANCIALS = with_layer_ctes("FROM silver_financials")
GOLD_FEATURE_STORE = with_layer_ctes("FROM gold")
LOAN_BOOK = with_layer_ctes("FROM book")

REPAIRED_ATTRIBUTES = f"""
    SELECT customer_id, name, coalesce(valid_age, avg(valid_age) OVER (PARTITION BY snapshot_date)) AS age,
        IF(length({_SSN_DIGITS}) = 9, {_SSN_DIGITS}, NULL) AS ssn, {_OCCUPATION}, snapshot_date,
        valid_age IS NULL AS age_imputed
    FROM (SELECT *, {parse_as_sql("int", "replace(age, '_', '')")} AS read_age,
              IF(read_age BETWEEN 0 AND 100, read_age::DOUBLE, NULL) AS valid_age
          FROM bronze_attributes)"""

SILVER_ATTRIBUTES_REPAIRED = with_layer_ctes(REPAIRED_ATTRIBUTES)

_DIRTY_NUMERIC_COLUMNS = (*_AMOUNT_COLUMNS, "num_of_loan", "num_of_delayed_payment")
_STRIPPED_FINANCIALS = f"""(
    SELECT * REPLACE ({format_each("regexp_replace({0}, '[_,$]', '', 'g') AS {0}", _DIRTY_NUMERIC_COLUMNS)}),
        regexp_extract(trim(credit_history_age, ' '),
            '^([0-9]{{1,3}}) [yY][eE][aA][rR][sS]( ([0-9]{{1,3}}) [mM][oO][nN][tT][hH][sS])?$',
            ['years', 'rest', 'months']) AS worded
    FROM bronze_financials)"""

_CORRECTED_NUMBERS = f"""
    IF(annual_income BETWEEN 0 AND 1000000, annual_income, NULL) AS annual_income,
    {format_each("IF({0} >= 0, {0}, NULL) AS {0}", _AMOUNT_COLUMNS[1:])},
    IF(num_of_loan BETWEEN 0 AND 20, num_of_loan, NULL) AS num_of_loan, {_DELAYED_PAYMENTS},
    IF(credit_history_age >= 0, credit_history_age,
       12 * TRY_CAST(worded.years AS INTEGER) + coalesce(TRY_CAST(worded.months AS INTEGER), 0))"""

SILVER_FINANCIALS_REPAIRED = with_layer_ctes(f"""
    SELECT customer_id, snapshot_date, {_CORRECTED_NUMBERS} AS credit_history_months
    FROM {_cast_columns_sql(FINANCIALS, _STRIPPED_FINANCIALS)}""")

_REPAIRED_COLUMNS = (*_DIRTY_NUMERIC_COLUMNS, "credit_history_age")

# All financial columns: the repaired ones, plus the rest cleaned with the default rules.
REPAIRED_FINANCIALS = f"""
    WITH numbered AS MATERIALIZED (SELECT *, row_number() OVER () AS row_id FROM {_STRIPPED_FINANCIALS})
    SELECT * FROM (SELECT * EXCLUDE ({", ".join(_REPAIRED_COLUMNS)}) FROM ({clean_financials_sql("numbered")}))
    JOIN (SELECT row_id, {_CORRECTED_NUMBERS} AS credit_history_age FROM {_cast_columns_sql(FINANCIALS, "numbered")})
    USING (row_id)"""
