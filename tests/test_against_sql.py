"""Compare every job that has an exact result against its reference SQL query in DuckDB."""

from __future__ import annotations

import pytest

from loanloom.features import check_sql as features_sql
from loanloom.features import queries as features
from loanloom.layers import check_sql as layers_sql
from loanloom.layers import queries as layers
from loanloom.plans import check_sql as plans_sql
from loanloom.plans import queries as plans
from loanloom.portfolio import check_sql as portfolio_sql
from loanloom.portfolio import queries as portfolio
from loanloom.profiling import check_sql as profiling_sql
from loanloom.profiling import queries as profiling
from loanloom.quality import check_sql as quality_sql
from loanloom.quality import queries as quality
from loanloom.streaming import check_sql as streaming_sql
from loanloom.streaming import queries as streaming
from tests.support import assert_matches_sql

# Jobs that build their own tables from the source feeds.
BUILD_REFERENCE_SQL = {
    layers.bronze_loans: layers_sql.BRONZE_LOANS,
    layers.bronze_clickstream: layers_sql.BRONZE_CLICKSTREAM,
    layers.bronze_attributes: layers_sql.BRONZE_ATTRIBUTES,
    layers.bronze_financials: layers_sql.BRONZE_FINANCIALS,
    layers.silver_loans: layers_sql.SILVER_LOANS,
    layers.silver_clickstream: layers_sql.SILVER_CLICKSTREAM,
    layers.silver_attributes: layers_sql.SILVER_ATTRIBUTES,
    layers.silver_financials: layers_sql.SILVER_FINANCIALS,
    layers.gold_feature_store: layers_sql.GOLD_FEATURE_STORE,
    plans.final_features: plans_sql.FINAL_FEATURES,
    plans.backfill_all_layers: plans_sql.STORED_ROW_COUNTS,
    plans.drop_sparse_columns: plans_sql.DENSE_COLUMNS,
    plans.monthly_increment: plans_sql.GOLD_WITH_NEXT_MONTH,
    plans.rerun_late_months: plans_sql.GOLD_AFTER_LATE_ROWS,
    plans.stale_snapshots: plans_sql.STALE_SNAPSHOTS,
    plans.refresh_stale_store: plans_sql.REFRESHED_GOLD,
    plans.retention_purge: plans_sql.PURGED_SLICES,
    plans.store_inspection: plans_sql.PRUNED_CELLS,
    plans.ragged_file_ingest: plans_sql.TRACED_ATTRIBUTE_LINES,
    plans.store_scan: plans_sql.GOLD_AFTER_OVERLAPPING_RUNS,
    streaming.stream_silver_loans: layers_sql.SILVER_LOANS,
    streaming.stream_silver_attributes: layers_sql.SILVER_ATTRIBUTES,
    streaming.stream_gold_features: plans_sql.GOLD_DIGEST_ROWS,
    streaming.stream_loan_upsert: streaming_sql.CORRECTED_POSITIONS,
    streaming.stream_monthly_activity: streaming_sql.MONTHLY_ACTIVITY,
    streaming.stream_loan_status: streaming_sql.LOAN_STATUS,
    streaming.stream_arrears_alerts: streaming_sql.ARREARS_ALERTS,
    streaming.stream_resend_windows: streaming_sql.RESEND_ARRIVALS,
}

# Jobs that read either the source feeds or a prebuilt store.
REPORT_REFERENCE_SQL = {
    layers.silver_attributes_repaired: layers_sql.SILVER_ATTRIBUTES_REPAIRED,
    layers.silver_financials_repaired: layers_sql.SILVER_FINANCIALS_REPAIRED,
    layers.loan_book: layers_sql.LOAN_BOOK,
    plans.loan_upsert: plans_sql.CORRECTED_LOANS,
    plans.loan_book_as_known: plans_sql.POINT_IN_TIME_METRICS,
    plans.gold_restatement_diff: plans_sql.RESTATED_FEATURES,
    plans.latest_features_upsert: plans_sql.LATEST_FEATURES,
    plans.attribute_history: plans_sql.ATTRIBUTE_HISTORY,
    plans.store_preview: plans_sql.STORE_PREVIEW,
    quality.csv_attribute_scan: quality_sql.CSV_RECORDS,
    quality.csv_file_validation: quality_sql.CSV_FILE_CHECKS,
    quality.infer_column_types: quality_sql.INFERRED_TYPES,
    quality.snapshot_rejects: quality_sql.SNAPSHOT_REJECTS,
    quality.cast_failure_report: quality_sql.CAST_FAILURES,
    quality.cleaning_impact_report: quality_sql.CLEANING_IMPACT,
    quality.repair_impact_on_gold: quality_sql.REPAIR_IMPACT,
    quality.age_imputation_audit: quality_sql.AGE_IMPUTATION,
    quality.duplicate_key_report: quality_sql.DUPLICATE_KEYS,
    quality.join_coverage_funnel: quality_sql.JOIN_FUNNEL,
    quality.source_overlap: quality_sql.SOURCE_OVERLAP,
    quality.gold_loan_choice_audit: quality_sql.HIDDEN_LOANS,
    quality.gold_validation: quality_sql.GOLD_VIOLATIONS,
    quality.loan_snapshot_gaps: quality_sql.SNAPSHOT_GAPS,
    quality.loan_ledger_breaks: quality_sql.LEDGER_BREAKS,
    quality.identity_clusters: quality_sql.IDENTITY_CLUSTERS,
    portfolio.monthly_delinquency: portfolio_sql.MONTHLY_DELINQUENCY,
    portfolio.arrears_aging: portfolio_sql.ARREARS_AGING,
    portfolio.roll_rates: portfolio_sql.ROLL_RATES,
    portfolio.vintage_curves: portfolio_sql.VINTAGE_CURVES,
    portfolio.delinquency_spells: portfolio_sql.DELINQUENCY_SPELLS,
    portfolio.time_to_default: portfolio_sql.TIME_TO_DEFAULT,
    portfolio.top_exposures: portfolio_sql.TOP_EXPOSURES,
    portfolio.delinquency_by_segment: portfolio_sql.DELINQUENCY_BY_SEGMENT,
    portfolio.loan_type_breakdown: portfolio_sql.LOAN_TYPE_BREAKDOWN,
    portfolio.loan_lifetime_summary: portfolio_sql.LOAN_LIFETIME_SUMMARY,
    portfolio.arrears_projection: portfolio_sql.ARREARS_PROJECTION,
    features.final_features_imputed: features_sql.IMPUTED_FEATURES,
    features.early_arrears: features_sql.EARLY_ARREARS,
    features.asof_features: features_sql.ASOF_FEATURES,
    features.customer_month_exposure: features_sql.CUSTOMER_MONTH_EXPOSURE,
    features.repayment_history_features: features_sql.REPAYMENT_HISTORY,
    features.clickstream_rolling_features: features_sql.ROLLING_ACTIVITY,
    features.pre_loan_activity: features_sql.PRE_LOAN_ACTIVITY,
    features.affordability_ranks: features_sql.AFFORDABILITY_RANKS,
    features.activity_retention: features_sql.ACTIVITY_RETENTION,
    profiling.null_ratio_profile: profiling_sql.NULL_PROFILE,
    profiling.financial_outliers: profiling_sql.FINANCIAL_OUTLIERS,
    profiling.feature_summary_stats: profiling_sql.SUMMARY_STATISTICS,
    profiling.category_frequencies: profiling_sql.CATEGORY_FREQUENCIES,
    profiling.feature_drift: profiling_sql.FEATURE_DRIFT,
    profiling.feature_correlations: profiling_sql.CORRELATIONS,
    profiling.feature_information_value: profiling_sql.INFORMATION_VALUE,
}


def _name(job):
    return job.__name__


@pytest.mark.parametrize("job", BUILD_REFERENCE_SQL, ids=_name)
def test_build_matches_sql_on_edge_case_feeds(spark, odd_dir, job):
    assert_matches_sql(job(spark, odd_dir), BUILD_REFERENCE_SQL[job], odd_dir)


@pytest.mark.parametrize("job", REPORT_REFERENCE_SQL, ids=_name)
def test_report_matches_sql_on_edge_case_store(spark, odd_store, job):
    root = odd_store.folder.path
    assert_matches_sql(job(spark, root), REPORT_REFERENCE_SQL[job], root)


@pytest.mark.parametrize(
    "job",
    [
        layers.gold_feature_store,
        plans.loan_upsert,
        features.asof_features,
        quality.identity_clusters,
    ],
    ids=_name,
)
def test_job_matches_sql_on_sample_feeds(spark, sample_dir, job):
    assert_matches_sql(
        job(spark, sample_dir),
        (BUILD_REFERENCE_SQL | REPORT_REFERENCE_SQL)[job],
        sample_dir,
    )
