"""Test that sketch estimates match exact results within their stated error bounds."""

from __future__ import annotations

import pytest

from loanloom.layers.check_sql import with_layer_ctes
from loanloom.profiling import queries, sketches
from loanloom.schemas import FEEDS
from tests.support import connect_duckdb, rows_of


@pytest.fixture(params=["sample_dir", "odd_dir", "empty_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def approx_count(count):
    return pytest.approx(count, rel=0.05, abs=2 if count else 0)


def test_distinct_borrowers(spark, folder, tmp_path):
    exact_counts = connect_duckdb(folder).sql(with_layer_ctes("""
            SELECT calendar.snapshot_date, count(*) FILTER (loans.snapshot_date = calendar.snapshot_date),
                count(DISTINCT customer_id) FILTER (loans.snapshot_date = calendar.snapshot_date),
                count(DISTINCT customer_id)
            FROM calendar LEFT JOIN silver_loans AS loans
                ON date_diff('month', loans.snapshot_date, calendar.snapshot_date) BETWEEN 0 AND 11
            GROUP BY ALL"""))
    expected = [
        (month, row_count, approx_count(monthly), approx_count(trailing_12m))
        for month, row_count, monthly, trailing_12m in sorted(exact_counts.fetchall())
    ]
    assert (
        sorted(
            rows_of(
                queries.approx_distinct_borrowers(
                    spark, folder, output_dir=str(tmp_path)
                )
            )
        )
        == expected
    )
    stored_sketches = sketches.BorrowerSketches(spark, str(tmp_path))
    assert (
        stored_sketches.borrowers_between("2024-01-01", "2024-12-31") == expected[-1][3]
    )


def test_percentiles(spark, folder):
    source_tables = dict.fromkeys(
        ["loan_amt", "overdue_amt", "balance"], "silver_loans"
    )
    source_tables |= dict.fromkeys(
        ["annual_income", "outstanding_debt", "credit_utilization_ratio"],
        "silver_financials",
    )
    values_sql = " UNION ALL ".join(
        f"SELECT snapshot_date, '{name}', list({name}) FROM {table} WHERE {name} IS NOT NULL GROUP BY ALL"
        for name, table in source_tables.items()
    )
    exact_values = {
        (month, name): values
        for month, name, values in connect_duckdb(folder)
        .sql(with_layer_ctes(values_sql))
        .fetchall()
    }
    estimates = rows_of(queries.approx_feature_quantiles(spark, folder))
    assert len(estimates) == len(exact_values) * len(sketches.PERCENTILES)
    for month, name, percentile, count, estimate in estimates:
        values = exact_values[month, name]
        assert count == len(values) and estimate in values
        assert (
            sum(value < estimate for value in values)
            <= count * (percentile + 0.5) / 100 + 1
        )
        assert (
            sum(value <= estimate for value in values)
            >= count * (percentile - 0.5) / 100 - 1
        )


def test_heavy_hitter_customers(spark, folder):
    counts_sql = "SELECT customer_id, count(*) FROM loan_daily WHERE customer_id != '' GROUP BY ALL"
    exact_counts = dict(connect_duckdb(folder).sql(counts_sql).fetchall())
    total = sum(exact_counts.values())
    actual = rows_of(queries.approx_heavy_customers(spark, folder))
    assert {
        customer_id
        for customer_id, count in exact_counts.items()
        if count >= 0.005 * total
    } <= {customer_id for customer_id, _, _ in actual}
    for customer_id, estimate, reported_total in actual:
        assert (
            reported_total == total
            and exact_counts[customer_id] >= 0.004 * total
            and abs(estimate - exact_counts[customer_id]) <= 0.001 * total
        )


def test_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    key_expr = "CASE WHEN id % 3 = 0 THEN 'third' WHEN id % 180 = 1 THEN 'just over' ELSE string(id) END AS key"
    actual = rows_of(
        sketches.heavy_hitters(
            spark.range(0, 360_000, 1, 6).selectExpr(key_expr), "key"
        )
    )
    assert sorted(actual) == [
        ("just over", pytest.approx(2_000, abs=360), 360_000),
        ("third", pytest.approx(120_000, abs=360), 360_000),
    ]


def test_column_cardinality(spark, folder):
    counts_sql = " UNION ALL ".join(
        f"SELECT '{feed.name}', '{name}', count(*), count(DISTINCT {name}) FROM {feed.delivered_as} WHERE {name} != ''"
        for feed in FEEDS
        for name in feed.types
    )
    exact_counts = sorted(connect_duckdb(folder).sql(counts_sql).fetchall())
    actual = sorted(rows_of(queries.approx_column_cardinality(spark, folder)))
    assert actual == [
        (*exact_fields, approx_count(distinct_count))
        for *exact_fields, distinct_count in exact_counts
    ]
