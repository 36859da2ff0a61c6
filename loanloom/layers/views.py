"""Common interface for reports to read the layers over a snapshot range, whether materialized or computed on demand."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from loanloom.layers import gold
from loanloom.layers.bronze import filter_to_snapshots
from loanloom.layers.silver import STANDARD_RULES, CleaningRules, clean
from loanloom.plans.backfill import new_store, get_stored_rules
from loanloom.schemas import FEEDS, LOANS, Feed
from loanloom.snapshots import DEFAULT_SNAPSHOTS, Snapshots
from loanloom.sources.feeds import Feeds
from loanloom.sources.store import Store
from loanloom.workspace import checkpoint, run_concurrently


class Layers(ABC):
    spark: SparkSession
    snapshots: Snapshots

    @abstractmethod
    def rules(self) -> CleaningRules: ...

    @abstractmethod
    def bronze(self, feed: Feed) -> DataFrame: ...

    @abstractmethod
    def silver(self, feed: Feed) -> DataFrame: ...

    @abstractmethod
    def gold(self) -> DataFrame: ...

    @abstractmethod
    def stored_gold(self, columns: Sequence[str]) -> DataFrame:
        """Return materialized gold columns for jobs that read them repeatedly, so the join runs at most once."""

    def all_bronze(self) -> dict[Feed, DataFrame]:
        return dict(zip(FEEDS, run_concurrently(self.spark, self.bronze, FEEDS)))

    def all_silver(self) -> dict[Feed, DataFrame]:
        return dict(zip(FEEDS, run_concurrently(self.spark, self.silver, FEEDS)))

    def customer_months(self, feed: Feed) -> DataFrame:
        return gold.customer_months(self.silver(feed))

    def loan_book(self) -> DataFrame:
        return gold.loan_book(self.silver(LOANS))


class FeedLayers(Layers):
    """Layers computed from the raw feeds as part of the caller's query plan, without writing to a store."""

    def __init__(
        self, feeds: Feeds, snapshots: Snapshots, rules: CleaningRules = STANDARD_RULES
    ) -> None:
        self.spark = feeds.spark
        self._feeds = feeds
        self.snapshots = snapshots
        self._rules = rules

    def rules(self) -> CleaningRules:
        return self._rules

    def bronze(self, feed: Feed) -> DataFrame:
        return filter_to_snapshots(self._feeds.delivery(feed), self.snapshots)

    def silver(self, feed: Feed) -> DataFrame:
        return clean(feed, self.bronze(feed), self._rules)

    def gold(self) -> DataFrame:
        return gold.feature_store(self.all_silver())

    def stored_gold(self, columns: Sequence[str]) -> DataFrame:
        return checkpoint(self.gold().select(*columns))


class StoredLayers(Layers):
    """Layers read from a backfilled store. ``snapshots`` defaults to all snapshots committed to gold."""

    def __init__(self, store: Store, snapshots: Snapshots | None = None) -> None:
        self.spark = store.spark
        self._store = store
        self.snapshots = store.committed() if snapshots is None else snapshots

    def rules(self) -> CleaningRules:
        return get_stored_rules(self._store)

    def bronze(self, feed: Feed) -> DataFrame:
        return self._store.bronze[feed].read(self.snapshots)

    def silver(self, feed: Feed) -> DataFrame:
        return self._store.silver[feed].read(self.snapshots)

    def gold(self) -> DataFrame:
        return self._store.gold.read(self.snapshots)

    def stored_gold(self, columns: Sequence[str]) -> DataFrame:
        return self.gold().select(*columns)


def open_layers(
    spark: SparkSession, data_dir: str, snapshots: Snapshots | None = None
) -> Layers:
    """Return the stored layers if ``data_dir`` is a store root, otherwise layers computed from the feeds in it.

    If ``snapshots`` is omitted, a store is read in full and feeds are read for the default months.
    """
    if Store.lies_in(spark, data_dir):
        return StoredLayers(Store(spark, data_dir), snapshots)
    return FeedLayers(
        Feeds(spark, data_dir), DEFAULT_SNAPSHOTS if snapshots is None else snapshots
    )


def open_store(
    spark: SparkSession, data_dir: str, snapshots: Snapshots | None = None
) -> Store:
    """Open the store at ``data_dir``, or build a temporary one from its feeds, for jobs that inspect stored files."""
    if Store.lies_in(spark, data_dir):
        return Store(spark, data_dir)
    return new_store(
        Feeds(spark, data_dir), DEFAULT_SNAPSHOTS if snapshots is None else snapshots
    )
