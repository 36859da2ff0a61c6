"""Queries that build each layer from the feeds in ``data_dir`` into a temporary store and read it back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanloom.layers import silver
from loanloom.layers.views import open_layers
from loanloom.plans.backfill import ingest_bronze, new_store, refine
from loanloom.schemas import (
    ATTRIBUTES,
    CLICKSTREAM,
    CUSTOMER_MONTH_KEY,
    FINANCIALS,
    LOANS,
    Feed,
)
from loanloom.snapshots import DEFAULT_SNAPSHOTS, Snapshots
from loanloom.sources.feeds import Feeds
from loanloom.sources.store import Store
from loanloom.workspace import temporary_checkpoints


@temporary_checkpoints()
def _ingest_feed(
    spark: SparkSession, data_dir: str, feed: Feed, snapshots: Snapshots
) -> Store:
    store = Store(spark)
    ingest_bronze(store, feed, Feeds(spark, data_dir).delivery(feed), snapshots)
    return store


def _load_bronze(
    spark: SparkSession, data_dir: str, feed: Feed, snapshots: Snapshots
) -> DataFrame:
    return _ingest_feed(spark, data_dir, feed, snapshots).bronze[feed].read(snapshots)


def _load_silver(
    spark: SparkSession, data_dir: str, feed: Feed, snapshots: Snapshots
) -> DataFrame:
    store = _ingest_feed(spark, data_dir, feed, snapshots)
    refine(store, feed, snapshots)
    return store.silver[feed].read(snapshots)


def bronze_loans(
    spark: SparkSession, data_dir: str, snapshots: Snapshots = DEFAULT_SNAPSHOTS
) -> DataFrame:
    """Load the loan feed as raw monthly CSV partitions. Mid-month rows are not ingested."""
    return _load_bronze(spark, data_dir, LOANS, snapshots)


def bronze_clickstream(
    spark: SparkSession, data_dir: str, snapshots: Snapshots = DEFAULT_SNAPSHOTS
) -> DataFrame:
    """Load the clickstream feed as raw monthly CSV partitions."""
    return _load_bronze(spark, data_dir, CLICKSTREAM, snapshots)


def bronze_attributes(
    spark: SparkSession, data_dir: str, snapshots: Snapshots = DEFAULT_SNAPSHOTS
) -> DataFrame:
    """Load the customer attributes feed as raw monthly CSV partitions."""
    return _load_bronze(spark, data_dir, ATTRIBUTES, snapshots)


def bronze_financials(
    spark: SparkSession, data_dir: str, snapshots: Snapshots = DEFAULT_SNAPSHOTS
) -> DataFrame:
    """Load the customer financials feed as raw monthly CSV partitions."""
    return _load_bronze(spark, data_dir, FINANCIALS, snapshots)


def silver_loans(
    spark: SparkSession, data_dir: str, snapshots: Snapshots = DEFAULT_SNAPSHOTS
) -> DataFrame:
    """Return typed loan rows with months on book, missed installments and days past due."""
    return _load_silver(spark, data_dir, LOANS, snapshots)


def silver_clickstream(
    spark: SparkSession, data_dir: str, snapshots: Snapshots = DEFAULT_SNAPSHOTS
) -> DataFrame:
    """Return typed clickstream counters with their total and an activity flag."""
    return _load_silver(spark, data_dir, CLICKSTREAM, snapshots)


def silver_attributes(
    spark: SparkSession, data_dir: str, snapshots: Snapshots = DEFAULT_SNAPSHOTS
) -> DataFrame:
    """Return cleaned ages, SSNs and occupations, imputing missing or invalid ages with the snapshot mean."""
    return _load_silver(spark, data_dir, ATTRIBUTES, snapshots)


def silver_financials(
    spark: SparkSession, data_dir: str, snapshots: Snapshots = DEFAULT_SNAPSHOTS
) -> DataFrame:
    """Return typed financials with invalid characters stripped and range limits applied."""
    return _load_silver(spark, data_dir, FINANCIALS, snapshots)


def gold_feature_store(
    spark: SparkSession, data_dir: str, snapshots: Snapshots = DEFAULT_SNAPSHOTS
) -> DataFrame:
    """Build one 60-column feature row per customer and snapshot, materializing bronze and silver first."""
    return new_store(Feeds(spark, data_dir), snapshots).gold.read(snapshots)


def loan_book(
    spark: SparkSession, data_dir: str, snapshots: Snapshots | None = None
) -> DataFrame:
    """Return silver loans deduplicated by loan and snapshot, the base table for all portfolio analysis."""
    return open_layers(spark, data_dir, snapshots).loan_book()


def silver_attributes_repaired(
    spark: SparkSession, data_dir: str, snapshots: Snapshots | None = None
) -> DataFrame:
    """Return attributes cleaned with the repair rules enabled, flagging imputed ages."""
    bronze = open_layers(spark, data_dir, snapshots).bronze(ATTRIBUTES)
    return silver.clean_attributes(bronze, silver.REPAIRED_RULES, flag_imputed=True)


def silver_financials_repaired(
    spark: SparkSession, data_dir: str, snapshots: Snapshots | None = None
) -> DataFrame:
    """Clean financials with the repair rules enabled and return the keys and affected columns."""
    bronze = open_layers(spark, data_dir, snapshots).bronze(FINANCIALS)
    return silver.clean_financials(bronze, silver.REPAIRED_RULES).selectExpr(
        *CUSTOMER_MONTH_KEY,
        "annual_income",
        "outstanding_debt",
        "amount_invested_monthly",
        "num_of_loan",
        "num_of_delayed_payment",
        "credit_history_age AS credit_history_months",
    )
