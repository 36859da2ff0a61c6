"""DuckDB reference queries for the quality reports, used by the tests to verify the Spark jobs."""

from __future__ import annotations

import string

from loanloom.layers.check_sql import (
    REPAIRED_ATTRIBUTES,
    REPAIRED_FINANCIALS,
    clean_financials_sql,
    format_each,
    with_layer_ctes,
    parse_as_sql,
    deduplicate_feed_sql,
)
from loanloom.profiling.check_sql import unpivot_sql
from loanloom.quality.cleaning_audits import CLEANED_FINANCIALS
from loanloom.schemas import ATTRIBUTES, CUSTOMER_MONTH_KEY, FEEDS, FINANCIALS

_FIELD_PATTERN = '("([^"]|"")*"|[^",]*)'
_ASCII_LOWER = (
    f"translate(field, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
)
_COLUMNS = list(ATTRIBUTES.types)

LANDED_FILES = f"""
    WITH lines AS (
        SELECT *, regexp_full_match(line, '{_FIELD_PATTERN}(,{_FIELD_PATTERN})*') AS well_quoted,
            [IF(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field)
             FOR field IN regexp_extract_all(line || ',', '{_FIELD_PATTERN},', 1)] AS fields
        FROM attribute_csv_lines),
    headers AS (
        SELECT file_name,
            coalesce(any_value([{_ASCII_LOWER} FOR field IN fields]) FILTER (line_no = 1 AND well_quoted), [])
                AS header
        FROM lines GROUP BY file_name),
    files AS (
        SELECT *, {format_each("len([name FOR name IN header IF name = '{0}']) = 1", _COLUMNS, " AND ")} AS accepted
        FROM headers)"""

CSV_RECORDS = f"""{LANDED_FILES}
    SELECT file_name, line_no, {format_each("nullif(fields[list_position(header, '{0}')], '') AS {0}", _COLUMNS)}
    FROM lines JOIN files USING (file_name) WHERE accepted AND line_no != 1 AND line != '' AND well_quoted"""

CSV_FILE_CHECKS = f"""{LANDED_FILES}
    SELECT file_name, accepted,
        coalesce(array_to_string([name FOR name IN {sorted(_COLUMNS)} IF NOT list_contains(header, name)], ','), '')
            AS missing_columns,
        count(*) FILTER (line_no != 1) AS body_lines,
        {format_each("count(*) FILTER (shape = '{0}') AS {0}_lines", ("empty", "broken", "short", "long", "good"))}
    FROM (SELECT *, CASE WHEN line_no = 1 OR NOT accepted THEN NULL WHEN coalesce(line, '') = '' THEN 'empty'
                         WHEN NOT well_quoted THEN 'broken' WHEN len(fields) < len(header) THEN 'short'
                         WHEN len(fields) > len(header) THEN 'long' ELSE 'good' END AS shape
          FROM lines JOIN files USING (file_name))
    GROUP BY file_name, accepted, header"""

_DATED_ROWS = " UNION ALL ".join(
    f"""SELECT '{feed.name}' AS source, nullif(customer_id, '') AS customer_id,
            nullif({"loan_id" if "loan_id" in feed.types else "''"}, '') AS loan_id,
            nullif(snapshot_date, '') AS raw_date, {parse_as_sql("date", "snapshot_date")} AS read_date
        FROM {feed.delivered_as}""" for feed in FEEDS
)

SNAPSHOT_REJECTS = f"""
    SELECT source,
        CASE WHEN raw_date IS NULL THEN 'missing' WHEN read_date IS NULL THEN 'malformed'
             WHEN day(read_date) > 1 THEN 'not_month_start' WHEN year(read_date) NOT IN (2023, 2024) THEN 'out_of_range'
        END AS reason,
        customer_id, loan_id, raw_date
    FROM ({_DATED_ROWS}) WHERE reason IS NOT NULL"""

_BRONZE_CELLS = " UNION ALL ".join(
    "FROM "
    + unpivot_sql(
        f"bronze_{feed.name}",
        f"'{feed.name}' AS source, snapshot_date",
        list(feed.types)[:-1],
        "VARCHAR",
    )
    for feed in FEEDS
)

INFERRED_TYPES = with_layer_ctes(f"""
    SELECT source, snapshot_date, column_name,
        CASE WHEN count(value) = 0 THEN 'string' WHEN bool_and(kind IN ('null', 'int')) THEN 'int'
             WHEN bool_and(kind IN ('null', 'int', 'float')) THEN 'float'
             WHEN bool_and(kind IN ('null', 'date')) THEN 'date' ELSE 'string' END AS inferred_type,
        {format_each("count(*) FILTER (kind = '{0}') AS {0}_values", ("null", "int", "float", "date", "text"))}
    FROM (SELECT *, CASE WHEN value IS NULL THEN 'null'
                         WHEN {parse_as_sql("int", "value")} IS NOT NULL AND value NOT LIKE '%.%' THEN 'int'
                         WHEN {parse_as_sql("float", "value")} IS NOT NULL THEN 'float'
                         WHEN {parse_as_sql("date", "value")} IS NOT NULL THEN 'date' ELSE 'text' END AS kind
          FROM ({_BRONZE_CELLS}))
    GROUP BY source, snapshot_date, column_name""")

_DECLARED_TYPES = ", ".join(
    str((feed.name, name, data_type))
    for feed in FEEDS
    for name, data_type in feed.parsed.items()
)
_CAST_FAILURE_CASES = " ".join(
    f"WHEN '{data_type}' THEN {parse_as_sql(data_type, 'value')} IS NULL"
    for data_type in ("int", "float", "date")
)

CAST_FAILURES = with_layer_ctes(f"""
    SELECT source, column_name, declared_type, sum(copies)::BIGINT AS row_count,
        coalesce(sum(copies) FILTER (value IS NULL), 0)::BIGINT AS null_values,
        coalesce(sum(copies) FILTER (unreadable), 0)::BIGINT AS unreadable_values,
        first(value ORDER BY copies DESC, value) FILTER (unreadable) AS top_unreadable,
        coalesce(max(copies) FILTER (unreadable), 0) AS top_count
    FROM (SELECT source, column_name, declared_type, value, count(snapshot_date) AS copies,
              value IS NOT NULL AND CASE declared_type {_CAST_FAILURE_CASES} END AS unreadable
          FROM (VALUES {_DECLARED_TYPES}) AS declared(source, column_name, declared_type)
          LEFT JOIN ({_BRONZE_CELLS}) USING (source, column_name) GROUP BY source, column_name, declared_type, value)
    GROUP BY source, column_name, declared_type""")

DUPLICATE_KEYS = with_layer_ctes(
    " UNION ALL ".join(
        f"""SELECT '{feed.name}' AS source, {feed.entity} AS entity_id, snapshot_date, count(*) AS row_count,
                count(DISTINCT bronze) AS variants, variants > 1 AS is_conflict
            FROM bronze_{feed.name} AS bronze WHERE entity_id IS NOT NULL
            GROUP BY entity_id, snapshot_date HAVING count(*) > 1"""
        for feed in FEEDS
    )
)

_CAST_ONLY_VALUES = ", ".join(
    f"{parse_as_sql(FINANCIALS.types[name], name) if name in FINANCIALS.parsed else name} AS plain_{name}"
    for name in CLEANED_FINANCIALS
)
_IMPACT = """
    SELECT snapshot_date, '{0}' AS column_name, count(*) FILTER (plain_{0} IS NULL AND {0} IS NULL) AS still_null,
        count({0}) FILTER (plain_{0} IS NULL) AS recovered, count(plain_{0}) FILTER ({0} IS NULL) AS discarded,
        count(*) FILTER (plain_{0} != {0}) AS altered, count(*) FILTER (plain_{0} = {0}) AS unchanged
    FROM compared GROUP BY snapshot_date"""

CLEANING_IMPACT = with_layer_ctes(f"""
    WITH compared AS ({clean_financials_sql(f"(SELECT *, {_CAST_ONLY_VALUES} FROM bronze_financials)")})
    {format_each(_IMPACT, CLEANED_FINANCIALS, " UNION ALL ")}""")

AGE_IMPUTATION = with_layer_ctes(f"""
    SELECT snapshot_date, count(ages.snapshot_date) AS row_count, row_count - count(age) AS unreadable_ages,
        count(*) FILTER (age NOT BETWEEN -100 AND 100) AS out_of_range_ages,
        unreadable_ages + out_of_range_ages AS imputed_rows, avg(age) AS raw_mean,
        avg(abs(age::DOUBLE)) FILTER (age BETWEEN -100 AND 100) AS kept_mean,
        coalesce(raw_mean < 0 OR raw_mean > 100, false) AS implausible
    FROM calendar LEFT JOIN (SELECT snapshot_date, {parse_as_sql("int", "age")} AS age FROM bronze_attributes) AS ages
        USING (snapshot_date)
    GROUP BY snapshot_date""")

_BORROWER_COUNT = "SELECT count(DISTINCT customer_id) FROM silver_loans"
_SILVER_JOIN_TEMPLATE = "JOIN silver_{0} USING (customer_id, snapshot_date)"
_SNAPSHOT_FILTER = "WHERE snapshot_date = calendar.snapshot_date"
_JOIN_ORDER = ("attributes", "clickstream", "financials")

JOIN_FUNNEL = with_layer_ctes(f"""
    SELECT snapshot_date, (SELECT count(*) FROM silver_loans {_SNAPSHOT_FILTER}) AS loan_rows,
        (SELECT count(*) FROM silver_loans {_SNAPSHOT_FILTER} AND customer_id IS NULL) AS null_customer_rows,
        ({_BORROWER_COUNT} {_SNAPSHOT_FILTER}) AS borrowers,
        ({_BORROWER_COUNT} {format_each(_SILVER_JOIN_TEMPLATE, _JOIN_ORDER[:1], " ")} {_SNAPSHOT_FILTER}) AS with_attributes,
        ({_BORROWER_COUNT} {format_each(_SILVER_JOIN_TEMPLATE, _JOIN_ORDER[:2], " ")} {_SNAPSHOT_FILTER}) AS with_clickstream,
        ({_BORROWER_COUNT} {format_each(_SILVER_JOIN_TEMPLATE, _JOIN_ORDER, " ")} {_SNAPSHOT_FILTER}) AS with_financials,
        (SELECT count(*) FROM silver_loans {format_each(_SILVER_JOIN_TEMPLATE, _JOIN_ORDER, " ")} {_SNAPSHOT_FILTER}) AS matched_rows
    FROM calendar""")

_SOURCES = ("loans", "clickstream", "attributes", "financials")

SOURCE_OVERLAP = with_layer_ctes(
    f"""
    SELECT {format_each("customer_id IN (SELECT customer_id FROM top_{0}) AS in_{0}", _SOURCES)}, count(*) AS customers,
        count(*) FILTER (customer_id IN (SELECT customer_id FROM gold)) AS gold_customers
    FROM ({format_each("SELECT customer_id FROM top_{0}", _SOURCES, " UNION ")}) GROUP BY {format_each("in_{0}", _SOURCES)}"""
)

HIDDEN_LOANS = with_layer_ctes("""
    SELECT customer_id, snapshot_date, gold.loan_id AS kept_loan_id, gold.dpd AS kept_dpd, count(*) AS hidden_loans,
        sum(book.balance) AS hidden_balance, max(book.dpd) AS hidden_max_dpd,
        bool_or(book.overdue_amt > 0 AND gold.overdue_amt <= 0) AS hides_arrears
    FROM gold JOIN book USING (customer_id, snapshot_date)
    WHERE book.loan_id IS DISTINCT FROM gold.loan_id GROUP BY ALL""")

_VIOLATION_PREDICATES = {
    "loan_id_missing": "loan_id IS NULL",
    "dpd_unknown": "dpd IS NULL",
    "age_range": "coalesce(age, -1) NOT BETWEEN 0 AND 100",
    "ssn_length": "length(ssn) != 9",
    "starts_after_snapshot": "loan_start_date > snapshot_date",
    "clicks_incomplete": "total_clicks IS NULL",
}

GOLD_VIOLATIONS = with_layer_ctes(
    " UNION ALL ".join(
        f"""SELECT snapshot_date, '{rule}' AS rule_name, count(customer_id) AS row_count,
                count(customer_id) FILTER ({predicate}) AS violations, violations = 0 AS passed
            FROM calendar LEFT JOIN gold USING (snapshot_date) GROUP BY snapshot_date"""
        for rule, predicate in _VIOLATION_PREDICATES.items()
    )
)

SNAPSHOT_GAPS = with_layer_ctes("""
    WITH missing AS (
        SELECT loan_id, snapshot_date AS missing_date
        FROM (SELECT loan_id, min(snapshot_date) AS first_date, max(snapshot_date) AS last_date FROM book GROUP BY ALL)
        JOIN calendar ON snapshot_date BETWEEN first_date AND last_date
        EXCEPT SELECT loan_id, snapshot_date FROM book)
    SELECT loan_id, missing_date, max(snapshot_date) FILTER (snapshot_date < missing_date) AS previous_date,
        min(snapshot_date) FILTER (snapshot_date > missing_date) AS next_date,
        last(customer_id ORDER BY snapshot_date) FILTER (snapshot_date < missing_date) AS customer_id
    FROM missing JOIN book USING (loan_id) GROUP BY loan_id, missing_date""")

LEDGER_BREAKS = with_layer_ctes("""
    FROM (SELECT now.loan_id, now.snapshot_date, unnest(['balance', 'overdue_amt']) AS column_name,
              unnest([past.balance::DOUBLE - now.paid_amt::DOUBLE,
                      past.overdue_amt::DOUBLE + now.due_amt::DOUBLE - now.paid_amt::DOUBLE]) AS expected,
              unnest([now.balance::DOUBLE, now.overdue_amt::DOUBLE]) AS actual
          FROM book AS now JOIN book AS past
              ON past.loan_id = now.loan_id AND now.snapshot_date = past.snapshot_date + INTERVAL 1 MONTH)
    WHERE abs(actual - expected) > 0.5""")

IDENTITY_CLUSTERS = with_layer_ctes(
    """
    WITH RECURSIVE uses AS (
        SELECT DISTINCT customer_id, ssn FROM silver_attributes
        WHERE customer_id IS NOT NULL AND length(ssn) = 9 AND ssn != '000000000'),
    links AS (SELECT DISTINCT a.customer_id, b.customer_id AS other FROM uses AS a JOIN uses AS b USING (ssn)),
    reached AS (
        SELECT customer_id, customer_id AS other FROM uses
        UNION SELECT reached.customer_id, links.other FROM reached JOIN links ON links.customer_id = reached.other)
    SELECT reached.customer_id, min(other) AS cluster_id, count(DISTINCT other) AS cluster_size,
        count(DISTINCT ssn) AS cluster_ssns
    FROM reached JOIN uses ON uses.customer_id = other GROUP BY reached.customer_id HAVING cluster_size > 1"""
)

_REPAIRABLE_COLUMNS = [
    name
    for feed in (ATTRIBUTES, FINANCIALS)
    for name in feed.types
    if name not in CUSTOMER_MONTH_KEY
]
_EQUALITY_PREDICATES = {
    name: f"old.{name} = new.{name}" for name in _REPAIRABLE_COLUMNS
} | {"age": "abs(old.age - new.age) <= 1e-9"}

_CHANGES_PER_COLUMN = " UNION ALL ".join(
    f"""SELECT snapshot_date, '{name}' AS column_name, count(*) AS row_count,
            count(*) FILTER (old.{name} IS NULL AND new.{name} IS NOT NULL) AS recovered,
            count(*) FILTER (old.{name} IS NOT NULL AND new.{name} IS NULL) AS discarded,
            count(*) FILTER (NOT {predicate}) AS altered, row_count - recovered - discarded - altered AS unchanged
        FROM gold AS old JOIN new USING (customer_id, snapshot_date) GROUP BY snapshot_date"""
    for name, predicate in _EQUALITY_PREDICATES.items()
)

REPAIR_IMPACT = with_layer_ctes(f"""
    WITH new AS MATERIALIZED (
        FROM ({deduplicate_feed_sql(ATTRIBUTES, f"({REPAIRED_ATTRIBUTES})")})
        JOIN ({deduplicate_feed_sql(FINANCIALS, f"({REPAIRED_FINANCIALS})")}) USING (customer_id, snapshot_date))
    {_CHANGES_PER_COLUMN}""")
