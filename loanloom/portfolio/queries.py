"""Portfolio reports over a feed directory or a store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanloom.features.point_in_time import join_features_as_of
from loanloom.layers.views import open_layers
from loanloom.portfolio import delinquency, lifetimes, migration
from loanloom.schemas import ATTRIBUTES, FINANCIALS
from loanloom.snapshots import Snapshots


def monthly_delinquency(
    spark: SparkSession, data_dir: str, snapshots: Snapshots | None = None
) -> DataFrame:
    """Return past-due loan counts, mean days past due and the collection rate per month."""
    layers = open_layers(spark, data_dir, snapshots)
    return delinquency.monthly_delinquency(layers.loan_book(), layers.snapshots)


def arrears_aging(
    spark: SparkSession, data_dir: str, snapshots: Snapshots | None = None
) -> DataFrame:
    """Return monthly loan counts and balances by days-past-due band."""
    return delinquency.arrears_aging(
        open_layers(spark, data_dir, snapshots).loan_book()
    )


def top_exposures(
    spark: SparkSession, data_dir: str, snapshots: Snapshots | None = None
) -> DataFrame:
    """Return the ten customers with the largest arrears in each month."""
    return delinquency.top_exposures(
        open_layers(spark, data_dir, snapshots).loan_book()
    )


def delinquency_by_segment(
    spark: SparkSession, data_dir: str, snapshots: Snapshots | None = None
) -> DataFrame:
    """Return monthly arrears by point-in-time occupation and credit mix, with subtotals."""
    layers = open_layers(spark, data_dir, snapshots)
    segment_columns = {ATTRIBUTES: ["occupation"], FINANCIALS: ["credit_mix"]}
    return delinquency.delinquency_by_segment(
        join_features_as_of(layers.loan_book(), layers, segment_columns)
    )


def loan_type_breakdown(
    spark: SparkSession, data_dir: str, snapshots: Snapshots | None = None
) -> DataFrame:
    """Return customers' mean outstanding debt and delayed payments by month and loan type."""
    return delinquency.loan_type_breakdown(
        open_layers(spark, data_dir, snapshots).customer_months(FINANCIALS)
    )


def roll_rates(
    spark: SparkSession, data_dir: str, snapshots: Snapshots | None = None
) -> DataFrame:
    """Return month-over-month transition rates between arrears states."""
    layers = open_layers(spark, data_dir, snapshots)
    return migration.roll_rates(layers.loan_book(), max(layers.snapshots))


def arrears_projection(
    spark: SparkSession, data_dir: str, snapshots: Snapshots | None = None
) -> DataFrame:
    """Project the last snapshot's loan counts per state 12 months ahead, using historical transition probabilities."""
    layers = open_layers(spark, data_dir, snapshots)
    return migration.arrears_projection(layers.loan_book(), max(layers.snapshots))


def loan_lifetime_summary(
    spark: SparkSession, data_dir: str, snapshots: Snapshots | None = None
) -> DataFrame:
    """Return each loan's lifetime totals, peak delinquency, and latest balance and days past due."""
    return lifetimes.lifetime_summary(
        open_layers(spark, data_dir, snapshots).loan_book()
    )


def vintage_curves(
    spark: SparkSession, data_dir: str, snapshots: Snapshots | None = None
) -> DataFrame:
    """Return the share of loans that ever reached 30 days past due, by vintage and month on book."""
    return lifetimes.vintage_curves(open_layers(spark, data_dir, snapshots).loan_book())


def delinquency_spells(
    spark: SparkSession, data_dir: str, snapshots: Snapshots | None = None
) -> DataFrame:
    """Return each spell of consecutive past-due months, with its peak arrears and outcome."""
    layers = open_layers(spark, data_dir, snapshots)
    return lifetimes.delinquency_spells(layers.loan_book(), max(layers.snapshots))


def time_to_default(
    spark: SparkSession, data_dir: str, snapshots: Snapshots | None = None
) -> DataFrame:
    """Return survival probabilities by loan term and month on book, with default defined as 90+ days past due."""
    layers = open_layers(spark, data_dir, snapshots)
    return lifetimes.time_to_default(layers.loan_book(), min(layers.snapshots))
