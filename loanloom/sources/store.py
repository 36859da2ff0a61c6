"""Feature store layout and the preconditions for reading, writing and publishing it."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from loanloom.schemas import FEEDS, GOLD_SCHEMA, LOANS
from loanloom.snapshots import format_snapshots
from loanloom.sources.files import Folder
from loanloom.sources.quarantine import Quarantine
from loanloom.sources.run_log import PURGE, RUNS_LOG, RunLog
from loanloom.sources.snapshot_table import SnapshotTable, UnfinishedSnapshotError
from loanloom.workspace import allocate_scratch_path

log = logging.getLogger(__name__)

TableKey = tuple[str, str]


class PendingPurgeError(RuntimeError):
    """A purge is incomplete, so other jobs could restore or propagate the data it is meant to erase."""


class Store:
    """Nine tables under one root: ``bronze/<feed>`` as CSV, ``silver/<feed>`` and ``gold/feature_store`` as Parquet.

    ``late/loans`` keeps the loan rows that came after their extract, so that no later run can lose them, and
    ``quarantine/<feed>`` the CSV lines that were not loaded. Without a root, the store is a new one in the cluster's
    shared scratch folder.
    """

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.folder = Folder(spark, root or allocate_scratch_path(spark, "store"))
        self.runs = RunLog(self.folder)
        self.bronze = {
            f: SnapshotTable(spark, self.folder / f"bronze/{f.name}", f.bronze, "csv")
            for f in FEEDS
        }
        self.silver = {
            f: SnapshotTable(spark, self.folder / f"silver/{f.name}", f.silver)
            for f in FEEDS
        }
        self.gold = SnapshotTable(
            spark, self.folder / "gold/feature_store", GOLD_SCHEMA
        )
        self.late = {
            LOANS: SnapshotTable(
                spark, self.folder / f"late/{LOANS.name}", LOANS.bronze
            )
        }
        self.quarantine = {
            f: Quarantine(spark, self.folder / f"quarantine/{f.name}") for f in FEEDS
        }

    @staticmethod
    def lies_in(spark: SparkSession, folder: str) -> bool:
        """Return whether ``folder`` contains a store, identified by its run log."""
        return Folder(spark, folder).exists(RUNS_LOG)

    def tables(self) -> dict[TableKey, SnapshotTable]:
        """Return the tables keyed by layer and name, in dependency order."""
        return {
            **{("bronze", feed.name): table for feed, table in self.bronze.items()},
            **{("silver", feed.name): table for feed, table in self.silver.items()},
            ("gold", "feature_store"): self.gold,
        }

    def snapshots(self) -> list[date]:
        """Return all snapshots in gold or planned by an open run. The dates need not be contiguous."""
        planned = {day for run in self.runs.open() for day in run.snapshots}
        return sorted(planned.union(self.gold.snapshots(), self.gold.committed()))

    def committed(self) -> list[date]:
        """Return the snapshots committed to gold, which are visible to readers. Log a warning for any others."""
        committed = self.gold.committed()
        uncommitted = set(self.snapshots()).difference(committed)
        if uncommitted:
            log.warning(
                "%s: leaving out %s, which no run has finished yet",
                self.folder.path,
                format_snapshots(uncommitted),
            )
        return committed

    def read_gold(self) -> DataFrame:
        """Read all committed gold snapshots. Raise if any is missing or corrupt rather than return partial data."""
        return self.gold.read(self.committed())

    def end_completed_runs(self) -> None:
        """Mark interrupted runs as resumed once later runs finish their snapshots. Only a purge can end a purge run."""
        for run in self.runs.open():
            if run.kind != PURGE and not any(
                table.unfinished(run.snapshots) for table in self.tables().values()
            ):
                self.runs.end(run.number, "resumed")

    def require_no_purge(self) -> None:
        if any(run.kind == PURGE for run in self.runs.open()):
            raise PendingPurgeError(
                f"a purge of {self.folder.path} has not ended; run it again first"
            )

    def require_finished(self) -> None:
        """Raise if any table has a snapshot that was started but neither completed nor abandoned."""
        self.require_no_purge()
        latest_runs = {day: run for run in self.runs.all() for day in run.snapshots}
        abandoned = {
            day for day, run in latest_runs.items() if run.state == "abandoned"
        }
        abandoned.difference_update(*(run.snapshots for run in self.runs.open()))

        unfinished = set()
        for table in (*self.tables().values(), *self.late.values()):
            expected = (
                self.snapshots()
                if table is self.gold
                else {*table.snapshots(), *table.committed()}
            )
            unfinished.update(
                set(table.unfinished(expected)).difference(table.slices(abandoned))
            )
        if unfinished:
            raise UnfinishedSnapshotError(
                f"{self.folder.path} has unfinished snapshots, resume or abandon its run first: {format_snapshots(unfinished)}"
            )
