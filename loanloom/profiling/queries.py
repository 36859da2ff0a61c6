"""Profiling queries over a feed directory or a store."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from loanloom.features.labels import add_default_labels
from loanloom.layers.views import open_layers
from loanloom.profiling import binning, sketches, summaries
from loanloom.schemas import CUSTOMER_MONTH_KEY, FINANCIALS, LOANS, NUMERIC_FEATURES
from loanloom.snapshots import Snapshots
from loanloom.sources.feeds import Feeds
from loanloom.workspace import allocate_scratch_path


def null_ratio_profile(
    spark: SparkSession, data_dir: str, snapshots: Snapshots | None = None
) -> DataFrame:
    """Compute the null ratio of every gold column, per month and across the whole store."""
    return summaries.null_profile(open_layers(spark, data_dir, snapshots).gold())


def feature_summary_stats(
    spark: SparkSession, data_dir: str, snapshots: Snapshots | None = None
) -> DataFrame:
    """Compute the count, min, max, mean, standard deviation and median of every numeric feature."""
    return summaries.summary_statistics(open_layers(spark, data_dir, snapshots).gold())


def category_frequencies(
    spark: SparkSession, data_dir: str, snapshots: Snapshots | None = None
) -> DataFrame:
    """Count categorical feature values per month and flag the first appearance of each."""
    return summaries.category_frequencies(
        open_layers(spark, data_dir, snapshots).gold()
    )


def feature_correlations(
    spark: SparkSession, data_dir: str, snapshots: Snapshots | None = None
) -> DataFrame:
    """Compute pairwise correlations of clickstream counters and published numeric features to find redundant ones."""
    return summaries.correlations(open_layers(spark, data_dir, snapshots).gold())


def financial_outliers(
    spark: SparkSession, data_dir: str, snapshots: Snapshots | None = None
) -> DataFrame:
    """Find outliers in the financial columns that silver leaves uncapped."""
    return summaries.find_outliers(
        open_layers(spark, data_dir, snapshots).silver(FINANCIALS)
    )


def feature_drift(
    spark: SparkSession, data_dir: str, snapshots: Snapshots | None = None
) -> DataFrame:
    """Compute each published numeric feature's monthly PSI in the latest calendar year against all earlier years."""
    layers = open_layers(spark, data_dir, snapshots)
    return binning.drift(
        layers.gold(), monitored_from=date(max(layers.snapshots).year, 1, 1)
    )


def feature_information_value(
    spark: SparkSession, data_dir: str, snapshots: Snapshots | None = None
) -> DataFrame:
    """Compute the information value of every numeric gold column for predicting loan default."""
    gold_df = open_layers(spark, data_dir, snapshots).stored_gold(
        [*CUSTOMER_MONTH_KEY, "loan_id", *NUMERIC_FEATURES]
    )
    labelled_df = add_default_labels(gold_df, Feeds(spark, data_dir).outcomes())
    return binning.information_value(labelled_df.filter("defaulted IS NOT NULL"))


def approx_distinct_borrowers(
    spark: SparkSession,
    data_dir: str,
    snapshots: Snapshots | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Store monthly HyperLogLog sketches and estimate distinct borrowers per month and over the trailing year."""
    layers = open_layers(spark, data_dir, snapshots)
    sketch_store = sketches.BorrowerSketches(
        spark, output_dir or allocate_scratch_path(spark, "borrower-sketches")
    )
    sketch_store.update(layers.silver(LOANS), layers.snapshots)
    return sketch_store.monthly(layers.snapshots)


def approx_feature_quantiles(
    spark: SparkSession, data_dir: str, snapshots: Snapshots | None = None
) -> DataFrame:
    """Estimate monthly percentiles of the main loan and financial amounts."""
    layers = open_layers(spark, data_dir, snapshots)
    loan_percentiles_df = sketches.monthly_percentiles(
        layers.silver(LOANS), ["loan_amt", "overdue_amt", "balance"]
    )
    financial_columns = [
        "annual_income",
        "outstanding_debt",
        "credit_utilization_ratio",
    ]
    return loan_percentiles_df.unionByName(
        sketches.monthly_percentiles(layers.silver(FINANCIALS), financial_columns)
    )


def approx_heavy_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent customer IDs in the raw loan feed, regardless of snapshot date."""
    return sketches.heavy_hitters(Feeds(spark, data_dir).read(LOANS), "customer_id")


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of every raw column to distinguish keys, categories and constants."""
    return sketches.column_cardinality(Feeds(spark, data_dir).read_all())
