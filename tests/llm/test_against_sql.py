"""Compare queries that have exact results against DuckDB reference SQL on the sample corpus."""

from __future__ import annotations

import pytest

from loanloom.llm import check_sql, queries
from tests.support import assert_matches_sql

REFERENCE_SQL = {
    queries.benchmark_contamination: check_sql.BENCHMARK_CONTAMINATION,
    queries.near_duplicates: check_sql.NEAR_DUPLICATE_CLASSES,
    queries.benchmark_search: check_sql.BEST_DOCUMENTS_PER_ITEM,
    queries.leaked_secrets: check_sql.GENERIC_SECRETS,
}
# The reference SQL omits these columns. They are checked against brute-force implementations instead.
COLUMNS_NOT_IN_SQL = ("n_near_hit", "n_near_items", "spans", "has_secret")


@pytest.mark.parametrize("job", REFERENCE_SQL, ids=lambda job: job.__name__)
def test_matches_reference_sql_on_sample_corpus(spark, sample_dir, job):
    assert_matches_sql(
        job(spark, sample_dir).drop(*COLUMNS_NOT_IN_SQL), REFERENCE_SQL[job], sample_dir
    )
