"""Jobs that build feature tables from a feed directory or a store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanloom.features import (
    activity,
    affordability,
    borrowers,
    imputation,
    labels,
    point_in_time,
)
from loanloom.layers.views import open_layers
from loanloom.schemas import CLICKSTREAM, LOAN_MONTH_KEY
from loanloom.snapshots import Snapshots


def asof_features(
    spark: SparkSession, data_dir: str, snapshots: Snapshots | None = None
) -> DataFrame:
    """Join point-in-time customer features to every loan month, including those excluded from gold."""
    layers = open_layers(spark, data_dir, snapshots)
    return point_in_time.join_features_as_of(
        layers.loan_book().select(*LOAN_MONTH_KEY, "customer_id", "dpd"), layers
    )


def pre_loan_activity(
    spark: SparkSession, data_dir: str, snapshots: Snapshots | None = None
) -> DataFrame:
    """Average each borrower's clickstream counters over the six months before a loan starts."""
    layers = open_layers(spark, data_dir, snapshots)
    return point_in_time.compute_pre_loan_activity(
        layers.loan_book(), layers.customer_months(CLICKSTREAM)
    )


def early_arrears(
    spark: SparkSession, data_dir: str, snapshots: Snapshots | None = None
) -> DataFrame:
    """Label whether each loan reached 30 days past due in its first six months, and when that became known."""
    return labels.label_early_arrears(
        open_layers(spark, data_dir, snapshots).loan_book()
    )


def customer_month_exposure(
    spark: SparkSession, data_dir: str, snapshots: Snapshots | None = None
) -> DataFrame:
    """Aggregate loan exposure per customer and month."""
    return borrowers.compute_monthly_exposure(
        open_layers(spark, data_dir, snapshots).loan_book()
    )


def repayment_history_features(
    spark: SparkSession, data_dir: str, snapshots: Snapshots | None = None
) -> DataFrame:
    """Summarise each borrower's repayment history over the six months before each snapshot."""
    return borrowers.compute_repayment_history(
        open_layers(spark, data_dir, snapshots).loan_book()
    )


def clickstream_rolling_features(
    spark: SparkSession, data_dir: str, snapshots: Snapshots | None = None
) -> DataFrame:
    """Compute rolling activity and recency features for each customer and month with clickstream data."""
    return activity.compute_rolling_activity(
        open_layers(spark, data_dir, snapshots).customer_months(CLICKSTREAM)
    )


def activity_retention(
    spark: SparkSession, data_dir: str, snapshots: Snapshots | None = None
) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by first active month."""
    layers = open_layers(spark, data_dir, snapshots)
    return activity.retention(layers.silver(CLICKSTREAM), max(layers.snapshots))


def affordability_ranks(
    spark: SparkSession, data_dir: str, snapshots: Snapshots | None = None
) -> DataFrame:
    """Compute affordability ratios and each customer's monthly debt-to-income percentiles."""
    return affordability.compute_affordability_ranks(
        open_layers(spark, data_dir, snapshots).gold()
    )


def final_features_imputed(
    spark: SparkSession, data_dir: str, snapshots: Snapshots | None = None
) -> DataFrame:
    """Return the published features with nulls imputed from per-snapshot statistics."""
    return imputation.impute_features(open_layers(spark, data_dir, snapshots).gold())
