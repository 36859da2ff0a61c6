"""Data quality reports over a folder of feeds or a store.

Quarantine and side tables are written under ``output_dir``, which defaults to the shared scratch folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanloom.layers.views import StoredLayers, open_layers, open_store
from loanloom.quality import (
    cleaning_audits,
    coverage,
    feed_checks,
    identity,
    ledger,
    repair_impact,
    validation,
)
from loanloom.schemas import ATTRIBUTES, FINANCIALS
from loanloom.snapshots import DEFAULT_SNAPSHOTS, Snapshots
from loanloom.sources import landed_csv
from loanloom.sources.feeds import Feeds
from loanloom.workspace import allocate_scratch_path


def csv_attribute_scan(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the branches' attribute files using each file's own header, quarantining malformed lines."""
    lines_df = Feeds(spark, data_dir).attribute_lines()
    return landed_csv.load_lines(
        lines_df,
        list(ATTRIBUTES.types),
        output_dir or allocate_scratch_path(spark, "lines"),
    )


def csv_file_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the header and line structure of each attribute file before it is loaded."""
    return landed_csv.validate_files(
        Feeds(spark, data_dir).attribute_lines(), list(ATTRIBUTES.types)
    )


def snapshot_rejects(
    spark: SparkSession,
    data_dir: str,
    snapshots: Snapshots = DEFAULT_SNAPSHOTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Quarantine the feed rows that match no snapshot and report each rejection reason."""
    raw_tables = Feeds(spark, data_dir).read_all()
    return feed_checks.quarantine_rejects(
        raw_tables, snapshots, output_dir or allocate_scratch_path(spark, "rejects")
    )


def infer_column_types(
    spark: SparkSession, data_dir: str, snapshots: Snapshots | None = None
) -> DataFrame:
    """Infer each column's type per month to reveal potential schema drift."""
    return feed_checks.inferred_types(
        open_layers(spark, data_dir, snapshots).all_bronze()
    )


def cast_failure_report(
    spark: SparkSession, data_dir: str, snapshots: Snapshots | None = None
) -> DataFrame:
    """Count the values that cannot be cast to their column's declared type, and report the most frequent one."""
    return feed_checks.cast_failures(
        open_layers(spark, data_dir, snapshots).all_bronze()
    )


def duplicate_key_report(
    spark: SparkSession, data_dir: str, snapshots: Snapshots | None = None
) -> DataFrame:
    """Report the duplicate keys in each snapshot, classified as exact duplicates or conflicts."""
    return feed_checks.find_duplicate_keys(
        open_layers(spark, data_dir, snapshots).all_bronze()
    )


def cleaning_impact_report(
    spark: SparkSession, data_dir: str, snapshots: Snapshots | None = None
) -> DataFrame:
    """Count the financial values that cleaning recovers, alters or discards each month."""
    return cleaning_audits.cleaning_impact(
        open_layers(spark, data_dir, snapshots).bronze(FINANCIALS)
    )


def repair_impact_on_gold(
    spark: SparkSession, data_dir: str, snapshots: Snapshots | None = None
) -> DataFrame:
    """Count the gold values that the corrective cleaning options would change, per month and column."""
    return repair_impact.repair_impact(
        open_layers(spark, data_dir, snapshots).all_bronze()
    )


def age_imputation_audit(
    spark: SparkSession, data_dir: str, snapshots: Snapshots | None = None
) -> DataFrame:
    """Report each month's imputed age, the number of imputed rows, and the bias introduced by outliers."""
    layers = open_layers(spark, data_dir, snapshots)
    return cleaning_audits.age_imputation(layers.bronze(ATTRIBUTES), layers.snapshots)


def join_coverage_funnel(
    spark: SparkSession, data_dir: str, snapshots: Snapshots | None = None
) -> DataFrame:
    """Count the borrowers dropped at each join from silver loans to gold, per month."""
    layers = open_layers(spark, data_dir, snapshots)
    return coverage.join_funnel(layers.all_silver(), layers.snapshots)


def source_overlap(
    spark: SparkSession, data_dir: str, snapshots: Snapshots | None = None
) -> DataFrame:
    """Count customers by the feeds they appear in, to find orphan records and customers missing from gold."""
    return coverage.source_overlap(open_layers(spark, data_dir, snapshots).all_silver())


def gold_loan_choice_audit(
    spark: SparkSession, data_dir: str, snapshots: Snapshots | None = None
) -> DataFrame:
    """Report the loans, balance and arrears that gold omits by keeping one loan per customer."""
    layers = open_layers(spark, data_dir, snapshots)
    return coverage.hidden_loans(layers.gold(), layers.loan_book())


def gold_validation(
    spark: SparkSession,
    data_dir: str,
    snapshots: Snapshots | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Count violations per rule and month in the stored gold table, and write the failing keys to a side table."""
    layers = StoredLayers(open_store(spark, data_dir, snapshots), snapshots)
    return validation.validate_gold(
        layers.gold(),
        layers.snapshots,
        output_dir or allocate_scratch_path(spark, "validation"),
    )


def loan_snapshot_gaps(
    spark: SparkSession, data_dir: str, snapshots: Snapshots | None = None
) -> DataFrame:
    """Report the months missing within each loan's history."""
    return ledger.find_snapshot_gaps(
        open_layers(spark, data_dir, snapshots).loan_book()
    )


def loan_ledger_breaks(
    spark: SparkSession, data_dir: str, snapshots: Snapshots | None = None
) -> DataFrame:
    """Report the loan rows whose balance or arrears do not reconcile with the previous month."""
    return ledger.find_ledger_breaks(
        open_layers(spark, data_dir, snapshots).loan_book()
    )


def identity_clusters(
    spark: SparkSession, data_dir: str, snapshots: Snapshots | None = None
) -> DataFrame:
    """Find clusters of customers linked by shared SSNs."""
    return identity.identity_clusters(
        open_layers(spark, data_dir, snapshots).silver(ATTRIBUTES)
    )
