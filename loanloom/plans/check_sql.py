"""DuckDB reference queries that compute the expected output of the store's Spark jobs for tests."""

from __future__ import annotations

from loanloom.layers.check_sql import (
    bronze_sql,
    clean_attributes_sql,
    format_each,
    gold_sql,
    deduplicate_clause,
    with_layer_ctes,
    parse_as_sql,
    deduplicate_feed_sql,
)
from loanloom.quality.check_sql import CSV_RECORDS, LANDED_FILES
from loanloom.schemas import (
    ATTRIBUTES,
    CUSTOMER_MONTH_KEY,
    FEEDS,
    GOLD_SCHEMA,
    GOLD_DIGEST_COLUMNS,
    LOANS,
    NUMERIC_FEATURES,
    PUBLISHED_FEATURES,
    Feed,
)

_DIGEST = ", ".join(GOLD_DIGEST_COLUMNS)
_PUBLISHED = ", ".join(PUBLISHED_FEATURES)
_TABLES = {
    (layer, feed.name): f"{layer}_{feed.name}"
    for layer in ("bronze", "silver")
    for feed in FEEDS
}

STORED_ROW_COUNTS = with_layer_ctes(
    " UNION ALL ".join(
        f"""SELECT '{layer}' AS layer, '{name}' AS table_name, snapshot_date, count(rows.snapshot_date) AS row_count
            FROM calendar LEFT JOIN {table} AS rows USING (snapshot_date) GROUP BY snapshot_date"""
        for (layer, name), table in {
            **_TABLES,
            ("gold", "feature_store"): "gold",
        }.items()
    )
)

FINAL_FEATURES = with_layer_ctes(f"SELECT {_PUBLISHED} FROM gold")
GOLD_DIGEST_ROWS = with_layer_ctes(f"SELECT {_DIGEST} FROM gold")
GOLD_WITH_NEXT_MONTH = with_layer_ctes(f"SELECT {_DIGEST} FROM gold", last="2025-01-01")
GOLD_AFTER_OVERLAPPING_RUNS = with_layer_ctes(
    f"SELECT {_DIGEST} FROM gold", first="2022-11-01", last="2023-08-01"
)

DENSE_COLUMNS = with_layer_ctes(f"""
    SELECT column_name, (row_number() OVER (ORDER BY list_position({list(GOLD_SCHEMA)}, column_name)))::INTEGER
            AS column_position,
        row_count, null_count, null_count / nullif(row_count, 0) AS null_ratio
    FROM (UNPIVOT (SELECT count(*) AS row_count, {format_each("count(*) - count({0}) AS {0}", GOLD_SCHEMA)} FROM gold)
          ON {", ".join(GOLD_SCHEMA)} INTO NAME column_name VALUE null_count)
    WHERE null_count * 10 <= row_count * 7""")

STORE_PREVIEW = with_layer_ctes(f"""
    SELECT (row_number() OVER (ORDER BY customer_id, snapshot_date))::INTEGER AS row_position,
        count(*) OVER () AS total_rows, snapshot_date, {_PUBLISHED}
    FROM gold QUALIFY row_position <= 20""")

_CELLS = ", ".join(
    f"({position}, '{name}', {f'{name}::DOUBLE, NULL' if name in NUMERIC_FEATURES else f'NULL, {name}::VARCHAR'})"
    for position, name in enumerate(GOLD_SCHEMA)
)

PRUNED_CELLS = with_layer_ctes(
    f"""SELECT row_position, column_name,
            (row_number() OVER (PARTITION BY row_position ORDER BY place))::INTEGER AS column_position,
            number_value, text_value, null_ratio, (SELECT count(*) FROM gold) AS total_rows,
            (SELECT count(DISTINCT snapshot_date)::INTEGER FROM gold) AS total_snapshots
        FROM (SELECT (row_number() OVER (ORDER BY customer_id, snapshot_date))::INTEGER AS row_position, * FROM gold
              QUALIFY row_position <= 20), (VALUES {_CELLS}) AS cells(place, column_name, number_value, text_value)
        JOIN (UNPIVOT (SELECT {format_each("count_if({0} IS NULL) / count(*) AS {0}", GOLD_SCHEMA)} FROM gold)
              ON {", ".join(GOLD_SCHEMA)} INTO NAME profiled VALUE null_ratio) ON profiled = column_name
        WHERE null_ratio <= 0.7""",
    first="2022-09-01",
    last="2025-03-01",
    skipped="2023-04-01",
)


def _with_late_rows(loan_feed: str) -> str:
    return f"""(
        FROM {loan_feed} UNION ALL
        SELECT {", ".join(LOANS.raw)} FROM (SELECT DISTINCT * FROM loan_resends WHERE withdrawn IS NOT TRUE))"""


GOLD_AFTER_LATE_ROWS = with_layer_ctes(
    f"""SELECT {_DIGEST},
            snapshot_date IN (SELECT snapshot_date FROM bronze_resends WHERE withdrawn IS NOT TRUE) AS rerun
        FROM gold""",
    sources={LOANS: _with_late_rows("loan_daily")},
)


def _second_delivery_diff_sql(feed: Feed) -> str:
    """Build SQL comparing a feed's two deliveries. Only the second attributes delivery adds an undeclared column."""
    desk_exprs = (
        ("NULL::VARCHAR", "nullif(desk, '')")
        if feed is ATTRIBUTES
        else ("NULL", "NULL")
    )
    stored_sql = bronze_sql(
        feed,
        feed.delivered_as,
        f", {desk_exprs[0]} AS desk, 1 AS stored, 0 AS delivered",
    )
    delivered_sql = bronze_sql(
        feed,
        f"{feed.delivered_as}_second",
        f", {desk_exprs[1]} AS desk, 0 AS stored, 1 AS delivered",
    )
    return f"""
        SELECT '{feed.name}' AS table_name, snapshot_date, coalesce(sum(stored), 0)::BIGINT AS stored_rows,
            coalesce(sum(delivered), 0)::BIGINT AS delivered_rows, bool_or(stored != delivered) IS TRUE AS is_stale
        FROM calendar LEFT JOIN (
            SELECT * REPLACE (sum(stored) AS stored, sum(delivered) AS delivered)
            FROM ({stored_sql} UNION ALL {delivered_sql}) GROUP BY ALL) USING (snapshot_date)
        GROUP BY snapshot_date"""


_DELIVERY_DIFF = " UNION ALL ".join(map(_second_delivery_diff_sql, FEEDS))
_SECOND_DELIVERY = {feed: f"{feed.delivered_as}_second" for feed in FEEDS}

STALE_SNAPSHOTS = with_layer_ctes(_DELIVERY_DIFF)

REFRESHED_GOLD = with_layer_ctes(
    f"""SELECT {_DIGEST}, snapshot_date IN (SELECT snapshot_date FROM ({_DELIVERY_DIFF}) WHERE is_stale) AS refreshed
        FROM gold""",
    sources=_SECOND_DELIVERY | {LOANS: _with_late_rows(_SECOND_DELIVERY[LOANS])},
)

_CUSTOMER_SNAPSHOTS = " UNION ALL ".join(
    f"SELECT customer_id, snapshot_date FROM bronze_{feed.name}" for feed in FEEDS
)
_EXPIRED_CUSTOMERS = with_layer_ctes(f"""
    SELECT customer_id FROM ({_CUSTOMER_SNAPSHOTS}) WHERE customer_id IS NOT NULL
    GROUP BY customer_id HAVING max(snapshot_date) < DATE '2024-01-01'""")
_SLICE_CONTENTS = " UNION ALL ".join(
    f"""SELECT '{layer}' AS layer, '{name}' AS table_name, snapshot_date, count(rows.snapshot_date) AS row_count,
            count(DISTINCT customer_id) AS customers,
            avg({"age" if table in ("gold", "silver_attributes") else "NULL::DOUBLE"}) AS mean_age
        FROM calendar LEFT JOIN {table} AS rows USING (snapshot_date) GROUP BY snapshot_date"""
    for (layer, name), table in {**_TABLES, ("gold", "feature_store"): "gold"}.items()
)
_WITHOUT_EXPIRED = {
    feed: f"(FROM {feed.delivered_as} ANTI JOIN expired USING (customer_id))"
    for feed in FEEDS
}

PURGED_SLICES = f"""
    WITH expired AS MATERIALIZED ({_EXPIRED_CUSTOMERS})
    SELECT layer, table_name, snapshot_date, old.row_count AS rows_before, new.row_count AS rows_after,
        old.customers - new.customers AS erased_customers, new.mean_age
    FROM ({with_layer_ctes(_SLICE_CONTENTS)}) AS old
    JOIN ({with_layer_ctes(_SLICE_CONTENTS, sources=_WITHOUT_EXPIRED)}) AS new USING (layer, table_name, snapshot_date)"""

_CORRECTED = f"""
    SELECT {", ".join(LOANS.silver)}, resend_id
    FROM (SELECT * FROM (FROM book UNION ALL BY NAME FROM silver_resends) WHERE loan_id IS NOT NULL
          {deduplicate_clause("loan_id, snapshot_date", ["received_at", "resend_id"])})
    WHERE withdrawn IS NOT TRUE"""

CORRECTED_LOANS = with_layer_ctes(_CORRECTED)

RESTATED_FEATURES = with_layer_ctes(
    f"""
    SELECT customer_id, snapshot_date,
        CASE WHEN old.mob IS NULL THEN 'added' WHEN new.mob IS NULL THEN 'removed' ELSE 'changed' END AS change_type,
        {format_each("old.{0} AS old_{0}, new.{0} AS new_{0}", ("loan_id", "balance", "dpd"))}
    FROM ({gold_sql(f"({deduplicate_feed_sql(LOANS, 'book')})")}) AS old
    FULL JOIN ({gold_sql(f"({deduplicate_feed_sql(LOANS, f'({_CORRECTED})')})")}) AS new USING (customer_id, snapshot_date)
    WHERE {format_each("old.{0} IS DISTINCT FROM new.{0}", (name for name in GOLD_SCHEMA if name not in CUSTOMER_MONTH_KEY), " OR ")}"""
)

LATEST_FEATURES = with_layer_ctes(
    f"SELECT {_PUBLISHED}, snapshot_date FROM gold {deduplicate_clause('customer_id', ['snapshot_date'])}"
)

ATTRIBUTE_HISTORY = with_layer_ctes(
    """
    SELECT customer_id, snapshot_date AS valid_from,
        lead(snapshot_date) OVER (PARTITION BY customer_id ORDER BY snapshot_date) AS valid_to,
        valid_to IS NULL AS is_current, name, ssn, occupation
    FROM (SELECT * FROM top_attributes
          QUALIFY [name, ssn, occupation] IS DISTINCT FROM
              lag([name, ssn, occupation]) OVER (PARTITION BY customer_id ORDER BY snapshot_date))"""
)

POINT_IN_TIME_METRICS = with_layer_ctes(
    f"""
    WITH dates AS (
        SELECT snapshot_date, unnest(generate_series(snapshot_date, DATE '2025-06-01', INTERVAL 1 MONTH))::DATE
            AS known_date
        FROM calendar),
    known AS (
        SELECT *, withdrawn IS NOT TRUE AS on_book
        FROM dates JOIN (FROM book UNION ALL BY NAME FROM silver_resends) USING (snapshot_date)
        WHERE loan_id IS NOT NULL AND (received_at IS NULL OR received_at < known_date)
        {deduplicate_clause("loan_id, snapshot_date, known_date", ["received_at", "resend_id"])})
    SELECT snapshot_date, known_date, count(*) FILTER (on_book) AS loans,
        count(*) FILTER (on_book AND overdue_amt > 0) AS past_due_loans,
        coalesce(sum(overdue_amt) FILTER (on_book AND overdue_amt > 0), 0) AS total_overdue,
        coalesce(sum(balance) FILTER (on_book), 0) AS total_balance, count(resend_id) AS resent_loans
    FROM dates LEFT JOIN known USING (snapshot_date, known_date) GROUP BY snapshot_date, known_date"""
)

_LOADED_LINES = clean_attributes_sql(
    f"({bronze_sql(ATTRIBUTES, f'({CSV_RECORDS})', ', file_name, line_no')})"
)

TRACED_ATTRIBUTE_LINES = with_layer_ctes(
    f"""{LANDED_FILES}
    SELECT file_name, line_no,
        CASE WHEN NOT accepted THEN 'file_rejected' WHEN coalesce(line, '') = '' THEN 'empty'
             WHEN NOT well_quoted THEN 'broken' WHEN written IS NULL THEN 'missing' WHEN dated IS NULL THEN 'malformed'
             WHEN day(dated) > 1 THEN 'not_month_start' WHEN year(dated) NOT IN (2023, 2024) THEN 'out_of_range'
             ELSE 'loaded' END AS status,
        snapshot_date, customer_id, name, age, ssn, occupation, reached IS NOT NULL AS in_gold
    FROM lines JOIN files USING (file_name)
    LEFT JOIN (SELECT file_name, line_no, snapshot_date AS written, {parse_as_sql("date", "snapshot_date")} AS dated
               FROM ({CSV_RECORDS})) USING (file_name, line_no)
    LEFT JOIN ({_LOADED_LINES}) USING (file_name, line_no)
    LEFT JOIN (SELECT customer_id, snapshot_date, true AS reached FROM gold) USING (customer_id, snapshot_date)
    WHERE line_no != 1""",
    sources={ATTRIBUTES: f"({CSV_RECORDS})"},
)
