"""Entry points for the store's jobs, which read the feeds in ``data_dir``.

Stores are built in the shared scratch folder, as are merge tables unless ``output_dir`` is set.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from loanloom.layers.views import open_layers
from loanloom.plans import publish, resends
from loanloom.plans.backfill import (
    backfill,
    ingest_bronze,
    new_store,
    rebuild_snapshots,
    run_month,
)
from loanloom.plans.history import AttributeHistory
from loanloom.plans.inspection import inspect_store
from loanloom.plans.line_accounts import trace_lines
from loanloom.plans.loan_versions import LoanVersions
from loanloom.plans.refresh import compare_with_feeds, refresh
from loanloom.plans.retention import purge_expired
from loanloom.plans.serving import SERVING_SCHEMA, LatestFeatures
from loanloom.schemas import (
    ATTRIBUTES,
    FEEDS,
    GOLD_DIGEST_COLUMNS,
    LOANS,
    PUBLISHED_FEATURES,
    Feed,
)
from loanloom.snapshots import (
    DEFAULT_SNAPSHOTS,
    Snapshots,
    in_snapshots,
    month_after,
    month_starts,
)
from loanloom.sources.feeds import Feeds
from loanloom.sources.store import Store
from loanloom.workspace import (
    cached,
    run_concurrently,
    allocate_scratch_path,
    temporary_checkpoints,
)

# Date ranges of three runs: one that starts mid-month, one that overlaps it, and one that is empty.
OVERLAPPING_RUNS = (
    ("2022-11-15", "2023-06-10"),
    ("2023-05-01", "2023-08-01"),
    ("2024-03-01", "2024-02-01"),
)
# Two runs that extend past both ends of the default snapshot range, with a gap between them.
RUNS_WITH_A_GAP = (("2022-09-01", "2023-03-01"), ("2023-05-01", "2025-03-01"))
RETENTION_CUTOFF = "2024-01-01"
LAST_KNOWN_DATE = "2025-06-01"


def _group_by_year(snapshots: Snapshots) -> list[Snapshots]:
    return [
        [snapshot for snapshot in snapshots if snapshot.year == year]
        for year in sorted({snapshot.year for snapshot in snapshots})
    ]


@temporary_checkpoints()
def _open_or_backfill_store(
    spark: SparkSession, data_dir: str, ranges: Sequence[tuple[str, str]]
) -> Store:
    """Open the store at ``data_dir`` if one exists; otherwise backfill each range of its feeds into a scratch store."""
    if Store.lies_in(spark, data_dir):
        return Store(spark, data_dir)
    raw_dfs = Feeds(spark, data_dir).deliveries()
    store = Store(spark)
    for start, end in ranges:
        rebuild_snapshots(store, raw_dfs, month_starts(start, end))
    return store


def _read_second_delivery(feeds: Feeds) -> dict[Feed, DataFrame]:
    """Read the second extract of each feed, delivered under the feed's name with a ``_second`` suffix."""
    locations = {
        feed.delivered_as: feeds.location(f"{feed.delivered_as}_second")
        for feed in FEEDS
    }
    return Feeds(feeds.spark, locations=locations).deliveries()


def backfill_all_layers(
    spark: SparkSession, data_dir: str, snapshots: Snapshots = DEFAULT_SNAPSHOTS
) -> DataFrame:
    """Build all nine tables and return their row counts per snapshot."""
    return backfill(
        Feeds(spark, data_dir), Store(spark), min(snapshots), max(snapshots)
    )


def ragged_file_ingest(
    spark: SparkSession,
    data_dir: str,
    snapshots: Snapshots = DEFAULT_SNAPSHOTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Build a store using the branch CSV files as the attributes feed, and return their line-level lineage."""
    locations = {
        ATTRIBUTES.delivered_as: Feeds(spark, data_dir).location("attribute_csv_lines")
    }
    store = Store(spark, output_dir)
    backfill(
        Feeds(spark, data_dir, locations, line_by_line=True, keep_origin=True),
        store,
        min(snapshots),
        max(snapshots),
    )
    return trace_lines(store, ATTRIBUTES)


def final_features(
    spark: SparkSession, data_dir: str, snapshots: Snapshots = DEFAULT_SNAPSHOTS
) -> DataFrame:
    """Build a store from the raw feeds and publish the twelve-column feature set."""
    return publish.publish_features(new_store(Feeds(spark, data_dir), snapshots))


def drop_sparse_columns(
    spark: SparkSession, data_dir: str, snapshots: Snapshots = DEFAULT_SNAPSHOTS
) -> DataFrame:
    """Build and publish gold without its sparse columns, and return null statistics for the remaining columns."""
    _, column_stats_df = publish.publish_dense_features(
        new_store(Feeds(spark, data_dir), snapshots)
    )
    return column_stats_df


def monthly_increment(
    spark: SparkSession, data_dir: str, snapshots: Snapshots = DEFAULT_SNAPSHOTS
) -> DataFrame:
    """Build a store, load the next month incrementally, and return the updated gold table."""
    feeds = Feeds(spark, data_dir)
    store = new_store(feeds, snapshots)
    run_month(feeds, store, month_after(max(snapshots)))
    return store.gold.read().selectExpr(*GOLD_DIGEST_COLUMNS)


def store_scan(
    spark: SparkSession,
    data_dir: str,
    ranges: Sequence[tuple[str, str]] = OVERLAPPING_RUNS,
) -> DataFrame:
    """Backfill several ranges into one store, then read all of gold without a date filter."""
    return (
        _open_or_backfill_store(spark, data_dir, ranges)
        .read_gold()
        .selectExpr(*GOLD_DIGEST_COLUMNS)
    )


def store_inspection(
    spark: SparkSession,
    data_dir: str,
    ranges: Sequence[tuple[str, str]] = RUNS_WITH_A_GAP,
) -> DataFrame:
    """Return the first gold rows, unpivoted and without sparse columns, along with the table size and null ratios."""
    return inspect_store(
        _open_or_backfill_store(spark, data_dir, ranges)
    ).pruned_cells()


def store_preview(
    spark: SparkSession, data_dir: str, snapshots: Snapshots | None = None
) -> DataFrame:
    """Return the first 20 feature rows and the total row count as a deterministic post-run check."""
    return publish.preview(
        open_layers(spark, data_dir, snapshots).stored_gold(
            ["snapshot_date", *PUBLISHED_FEATURES]
        )
    )


def rerun_late_months(
    spark: SparkSession, data_dir: str, snapshots: Snapshots = DEFAULT_SNAPSHOTS
) -> DataFrame:
    """Build a store, reprocess the months with late-arriving loan rows, and return gold with those months flagged."""
    feeds = Feeds(spark, data_dir)
    store = new_store(feeds, snapshots)
    rerun_snapshots = resends.rerun_late_snapshots(
        store, feeds.delivery(LOANS), feeds.resends(), snapshots
    )
    return store.gold.read().selectExpr(
        *GOLD_DIGEST_COLUMNS, f"{in_snapshots(rerun_snapshots)} AS rerun"
    )


def stale_snapshots(
    spark: SparkSession, data_dir: str, snapshots: Snapshots = DEFAULT_SNAPSHOTS
) -> DataFrame:
    """Ingest the four feeds, then find the months in which their second delivery differs from the stored data."""
    feeds = Feeds(spark, data_dir)
    store = Store(spark)
    run_concurrently(
        spark,
        lambda feed: ingest_bronze(store, feed, feeds.delivery(feed), snapshots),
        FEEDS,
    )
    return compare_with_feeds(store, _read_second_delivery(feeds), snapshots)


def refresh_stale_store(
    spark: SparkSession, data_dir: str, snapshots: Snapshots = DEFAULT_SNAPSHOTS
) -> DataFrame:
    """Build a store with late loan rows, refresh stale snapshots from the second delivery, publish, and return gold."""
    feeds = Feeds(spark, data_dir)
    store = Store(spark)
    resends.store_late_rows(store, feeds.resends(), snapshots)
    rebuild_snapshots(store, feeds.deliveries(), snapshots)
    stale_by_feed = refresh(store, _read_second_delivery(feeds), snapshots)
    publish.publish_features(store)
    refreshed_predicate = in_snapshots(
        snapshot for stale_dates in stale_by_feed.values() for snapshot in stale_dates
    )
    return store.gold.read(snapshots).selectExpr(
        *GOLD_DIGEST_COLUMNS, f"{refreshed_predicate} AS refreshed"
    )


def retention_purge(
    spark: SparkSession,
    data_dir: str,
    snapshots: Snapshots = DEFAULT_SNAPSHOTS,
    cutoff: str = RETENTION_CUTOFF,
) -> DataFrame:
    """Build a store, purge the customers not seen since the cutoff, and report the deletions per partition."""
    return purge_expired(new_store(Feeds(spark, data_dir), snapshots), cutoff)


def loan_upsert(
    spark: SparkSession,
    data_dir: str,
    snapshots: Snapshots | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Store the loan book, merge late, corrected and withdrawn rows into it, and read it back."""
    layers = open_layers(spark, data_dir, snapshots)
    loans = resends.CorrectedLoans(
        spark, output_dir or allocate_scratch_path(spark, "corrected-loans")
    )
    loans.start_from(layers.loan_book(), layers.snapshots)
    loans.merge(Feeds(spark, data_dir).resends(), layers.snapshots)
    return loans.read()


def loan_book_as_known(
    spark: SparkSession,
    data_dir: str,
    snapshots: Snapshots | None = None,
    output_dir: str | None = None,
    through: str = LAST_KNOWN_DATE,
) -> DataFrame:
    """Build the loan version history and return each snapshot's point-in-time metrics per month up to ``through``."""
    layers = open_layers(spark, data_dir, snapshots)
    versions = LoanVersions(
        spark, output_dir or allocate_scratch_path(spark, "loan-versions")
    )
    versions.start_from(layers.loan_book(), layers.snapshots)
    versions.merge(Feeds(spark, data_dir).resends(), layers.snapshots)
    return versions.figures_as_known(layers.snapshots, through)


def gold_restatement_diff(
    spark: SparkSession, data_dir: str, snapshots: Snapshots | None = None
) -> DataFrame:
    """Return the feature rows that merging the loan resends would add, remove or change."""
    layers = open_layers(spark, data_dir, snapshots)
    non_loan_dfs = [
        silver_df
        for feed, silver_df in layers.all_silver().items()
        if feed is not LOANS
    ]
    latest_resends_df = resends.get_latest_resends(
        Feeds(spark, data_dir).resends(), layers.snapshots
    )
    return resends.restated_features(
        layers.loan_book(), latest_resends_df, non_loan_dfs
    )


def latest_features_upsert(
    spark: SparkSession,
    data_dir: str,
    snapshots: Snapshots | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Upsert into a serving table in yearly batches, newest first, so that current customers are available first."""
    layers = open_layers(spark, data_dir, snapshots)
    serving_table = LatestFeatures(
        spark, output_dir or allocate_scratch_path(spark, "latest-features")
    )
    with cached(layers.gold().selectExpr(*SERVING_SCHEMA)) as gold_df:
        for year_snapshots in reversed(_group_by_year(layers.snapshots)):
            serving_table.merge(gold_df.filter(in_snapshots(year_snapshots)))
    return serving_table.read()


def attribute_history(
    spark: SparkSession,
    data_dir: str,
    snapshots: Snapshots | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Build the SCD2 history of names, SSNs and occupations by merging snapshots in yearly batches."""
    layers = open_layers(spark, data_dir, snapshots)
    history = AttributeHistory(
        spark, output_dir or allocate_scratch_path(spark, "attribute-history")
    )
    for year_snapshots in _group_by_year(layers.snapshots):
        history.merge(open_layers(spark, data_dir, year_snapshots).silver(ATTRIBUTES))
    return history.read()
