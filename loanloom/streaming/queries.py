"""Entry points that run a stream over all files currently in ``data_dir`` and return its output table.

Given the ``output_dir`` of an earlier run, a stream resumes from its checkpoint and reads only new files. Otherwise it
starts from the beginning and writes to the shared scratch directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanloom.layers.views import open_layers
from loanloom.schemas import (
    ATTRIBUTES,
    CLICKSTREAM,
    FEEDS,
    GOLD_DIGEST_COLUMNS,
    LOAN_MONTH_KEY,
    LOANS,
)
from loanloom.snapshots import DEFAULT_SNAPSHOTS, Snapshots
from loanloom.sources.feeds import Feeds
from loanloom.streaming import layers, monitors
from loanloom.workspace import allocate_scratch_path


def _run_and_read(job, source, snapshots: Snapshots) -> DataFrame:
    job.start(source, snapshots).awaitTermination()
    return job.read()


def stream_silver_loans(
    spark: SparkSession,
    data_dir: str,
    snapshots: Snapshots = DEFAULT_SNAPSHOTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Clean loan rows as they arrive and append them to a silver table."""
    job = layers.StreamedSilverLoans(
        spark, output_dir or allocate_scratch_path(spark, "streamed-loans")
    )
    return _run_and_read(job, Feeds(spark, data_dir).stream(LOANS), snapshots)


def stream_silver_attributes(
    spark: SparkSession,
    data_dir: str,
    snapshots: Snapshots = DEFAULT_SNAPSHOTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Clean attribute rows as they arrive, recomputing imputed ages when late rows change a monthly mean."""
    job = layers.StreamedSilverAttributes(
        spark, output_dir or allocate_scratch_path(spark, "streamed-attributes")
    )
    return _run_and_read(job, Feeds(spark, data_dir).stream(ATTRIBUTES), snapshots)


def stream_gold_features(
    spark: SparkSession,
    data_dir: str,
    snapshots: Snapshots = DEFAULT_SNAPSHOTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Incrementally update the feature store from four independent streams."""
    feeds = Feeds(spark, data_dir)
    job = layers.StreamedGold(
        spark, output_dir or allocate_scratch_path(spark, "streamed-gold")
    )
    return _run_and_read(
        job, {feed: feeds.stream(feed) for feed in FEEDS}, snapshots
    ).selectExpr(*GOLD_DIGEST_COLUMNS)


def stream_loan_upsert(
    spark: SparkSession,
    data_dir: str,
    snapshots: Snapshots | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Apply corrections and withdrawals to the stored loan book as they arrive."""
    source = open_layers(spark, data_dir, snapshots)
    job = layers.StreamedLoanCorrections(
        spark, output_dir or allocate_scratch_path(spark, "streamed-corrections")
    )
    job.start_from(source.loan_book(), source.snapshots)
    corrected_df = _run_and_read(
        job, Feeds(spark, data_dir).stream_resends(), source.snapshots
    )
    return corrected_df.select(
        *LOAN_MONTH_KEY,
        "customer_id",
        "paid_amt",
        "overdue_amt",
        "balance",
        "dpd",
        "resend_id",
    )


def stream_monthly_activity(
    spark: SparkSession,
    data_dir: str,
    snapshots: Snapshots = DEFAULT_SNAPSHOTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Maintain running monthly totals of web activity and incomplete rows."""
    job = monitors.MonthlyActivity(
        spark, output_dir or allocate_scratch_path(spark, "monthly-activity")
    )
    return _run_and_read(job, Feeds(spark, data_dir).stream(CLICKSTREAM), snapshots)


def stream_loan_status(
    spark: SparkSession,
    data_dir: str,
    snapshots: Snapshots = DEFAULT_SNAPSHOTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Track each loan's latest position and maximum days past due, allowing for out-of-order rows."""
    job = monitors.LoanStatus(
        spark, output_dir or allocate_scratch_path(spark, "loan-status")
    )
    return _run_and_read(job, Feeds(spark, data_dir).stream(LOANS), snapshots)


def stream_arrears_alerts(
    spark: SparkSession,
    data_dir: str,
    snapshots: Snapshots = DEFAULT_SNAPSHOTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Record an alert when a loan first reaches each of 30, 60 and 90 days past due."""
    job = monitors.ArrearsAlerts(
        spark, output_dir or allocate_scratch_path(spark, "arrears-alerts")
    )
    return _run_and_read(job, Feeds(spark, data_dir).stream(LOANS), snapshots)


def stream_resend_windows(
    spark: SparkSession,
    data_dir: str,
    snapshots: Snapshots = DEFAULT_SNAPSHOTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Count late loan rows per received date and snapshot month, and report their delay in days."""
    job = monitors.ResendArrivals(
        spark, output_dir or allocate_scratch_path(spark, "resend-arrivals")
    )
    return _run_and_read(job, Feeds(spark, data_dir).stream_resends(), snapshots)
