"""DuckDB reference queries for the exact profiles, used by the tests to verify the Spark jobs."""

from __future__ import annotations

from collections.abc import Iterable

from loanloom.layers.check_sql import format_each, with_layer_ctes
from loanloom.profiling.summaries import CORRELATED_FEATURES, UNCAPPED_FINANCIALS
from loanloom.schemas import (
    CATEGORICAL_FEATURES,
    GOLD_SCHEMA,
    NUMERIC_FEATURES,
    PUBLISHED_NUMERIC_FEATURES,
)


def unpivot_sql(
    table: str, id_columns: str, columns: Iterable[str], data_type: str
) -> str:
    """Return a subquery that unpivots ``columns`` of ``table`` into ``column_name`` and ``value``."""
    names = list(columns)
    values = format_each("{0}::" + data_type, names)
    return f"(SELECT {id_columns}, unnest({names}) AS column_name, unnest([{values}]) AS value FROM {table})"


def _cut_points_sql(source: str) -> str:
    return f"""(
        SELECT column_name,
            list_distinct([ordered[(len(ordered) * tenths + 9) // 10] FOR tenths IN range(1, 10)]) AS cuts
        FROM (SELECT column_name, list(value ORDER BY value) AS ordered
              FROM {source} WHERE value IS NOT NULL GROUP BY ALL))"""


_BIN_EXPR = (
    "IF(value IS NULL, -1, coalesce(len([cut FOR cut IN cuts IF cut < value]), 0))"
)

NULL_PROFILE = with_layer_ctes(
    f"""
    SELECT snapshot_date, column_name, count(*) AS row_count, count(*) - count(value) AS null_count,
        null_count / row_count AS null_ratio,
        sum(null_count) OVER (PARTITION BY column_name) / sum(row_count) OVER (PARTITION BY column_name)
            AS store_null_ratio,
        null_count * 10 > row_count * 7 AS is_sparse
    FROM {unpivot_sql("gold", "snapshot_date", GOLD_SCHEMA, "VARCHAR")} GROUP BY snapshot_date, column_name"""
)

SUMMARY_STATISTICS = with_layer_ctes(
    f"""
    SELECT column_name, count(value) AS value_count, min(value) AS min_value, max(value) AS max_value,
        avg(value) AS mean_value, stddev_samp(value) AS stddev_value, median(value) AS median_value
    FROM (SELECT unnest({list(NUMERIC_FEATURES)}) AS column_name)
    LEFT JOIN {unpivot_sql("gold", "snapshot_date", NUMERIC_FEATURES, "DOUBLE")} USING (column_name) GROUP BY column_name"""
)

CATEGORY_FREQUENCIES = with_layer_ctes(f"""
    SELECT snapshot_date, column_name, value AS category, count(*) AS row_count,
        count(*) / sum(count(*)) OVER (PARTITION BY snapshot_date, column_name) AS share,
        row_number() OVER (PARTITION BY column_name, value ORDER BY snapshot_date) = 1 AS is_new
    FROM {unpivot_sql("gold", "snapshot_date", CATEGORICAL_FEATURES, "VARCHAR")}
    GROUP BY snapshot_date, column_name, value QUALIFY value IS NOT NULL""")

FINANCIAL_OUTLIERS = with_layer_ctes(f"""
    WITH observations AS (
        FROM {unpivot_sql("silver_financials", "customer_id, snapshot_date", UNCAPPED_FINANCIALS, "DOUBLE")}
        WHERE value IS NOT NULL),
    quartiles AS (
        SELECT snapshot_date, column_name, list(value ORDER BY value)[(count(*) + 3) // 4] AS q1,
            list(value ORDER BY value)[(3 * count(*) + 3) // 4] AS q3
        FROM observations GROUP BY snapshot_date, column_name)
    SELECT customer_id, snapshot_date, column_name, value AS observed, q1, q3
    FROM observations JOIN quartiles USING (snapshot_date, column_name)
    WHERE value > q3 + 3 * (q3 - q1) OR value < q1 - 3 * (q3 - q1)""")

CORRELATIONS = with_layer_ctes(f"""
    WITH names AS (SELECT unnest({list(CORRELATED_FEATURES)}) AS name),
    known AS (
        FROM {unpivot_sql("gold", "customer_id, snapshot_date", CORRELATED_FEATURES, "DOUBLE")} WHERE value IS NOT NULL),
    together AS (
        SELECT a.column_name AS column_a, b.column_name AS column_b, a.value AS x, b.value AS y
        FROM known AS a JOIN known AS b USING (customer_id, snapshot_date))
    SELECT column_a, column_b, count(x) AS pair_count,
        CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation
    FROM (SELECT a.name AS column_a, b.name AS column_b FROM names AS a JOIN names AS b ON a.name < b.name)
    LEFT JOIN together USING (column_a, column_b) GROUP BY column_a, column_b""")

FEATURE_DRIFT = with_layer_ctes(f"""
    WITH observations AS (FROM {unpivot_sql("gold", "snapshot_date", PUBLISHED_NUMERIC_FEATURES, "DOUBLE")}),
    binned AS (
        SELECT snapshot_date, column_name, {_BIN_EXPR} AS bin, (coalesce(len(cuts), 0) + 2)::INTEGER AS bins
        FROM observations
        LEFT JOIN {_cut_points_sql("(FROM observations WHERE year(snapshot_date) = 2023)")} USING (column_name)),
    grid AS (
        SELECT *, unnest(range(-1, bins - 1)) AS grid_bin
        FROM (SELECT snapshot_date AS monitored, column_name, bins, count(*) AS row_count
              FROM binned WHERE year(snapshot_date) = 2024 GROUP BY ALL)),
    shares AS (
        SELECT monitored, column_name, grid.bins, row_count,
            (count(*) FILTER (snapshot_date = monitored AND bin = grid_bin) + 0.5::DOUBLE)
                / (row_count + grid.bins / 2) AS p,
            (count(*) FILTER (year(snapshot_date) = 2023 AND bin = grid_bin) + 0.5::DOUBLE)
                / (count(*) FILTER (year(snapshot_date) = 2023) + grid.bins / 2) AS q
        FROM grid JOIN binned USING (column_name) GROUP BY monitored, column_name, grid.bins, row_count, grid_bin)
    SELECT monitored AS snapshot_date, column_name, bins, row_count, sum((p - q) * ln(p / q)) AS psi
    FROM shares GROUP BY ALL""")

INFORMATION_VALUE = with_layer_ctes(f"""
    WITH observations AS (
        FROM {unpivot_sql("gold JOIN loan_outcomes USING (loan_id)", "defaulted", NUMERIC_FEATURES, "DOUBLE")}),
    counts AS (
        SELECT column_name, {_BIN_EXPR} AS bin, count(*) FILTER (defaulted) AS bad, count(*) FILTER (NOT defaulted) AS good
        FROM observations LEFT JOIN {_cut_points_sql("observations")} USING (column_name) GROUP BY column_name, bin),
    shares AS (
        SELECT column_name, (bad + 0.5::DOUBLE) / (sum(bad) OVER bins + count(*) OVER bins / 2) AS b,
            (good + 0.5::DOUBLE) / (sum(good) OVER bins + count(*) OVER bins / 2) AS g
        FROM counts WINDOW bins AS (PARTITION BY column_name))
    SELECT column_name, count(b)::INTEGER AS bins, coalesce(sum((g - b) * ln(g / b)), 0) AS information_value
    FROM (SELECT unnest({list(NUMERIC_FEATURES)}) AS column_name) LEFT JOIN shares USING (column_name)
    GROUP BY column_name""")
