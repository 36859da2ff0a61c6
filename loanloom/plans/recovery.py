"""Inspect the incomplete partitions of an interrupted run, and abandon the run instead of resuming it."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame

from loanloom.operators.frames import create_literal_df
from loanloom.schemas import SLICE_SCHEMA
from loanloom.sources.run_log import PURGE
from loanloom.sources.store import PendingPurgeError, Store, TableKey

log = logging.getLogger(__name__)


def known_snapshots(store: Store) -> list[date]:
    """Return every snapshot date that exists in a table, was ever committed to one, or is targeted by an open run."""
    table_snapshots = (
        day
        for table in store.tables().values()
        for day in (*table.snapshots(), *table.committed())
    )
    return sorted({*table_snapshots, *store.snapshots()})


def slice_states(store: Store) -> DataFrame:
    """Return each table's ``state`` per known snapshot, as reported by ``SnapshotTable.states``. Reads metadata only."""
    snapshots = known_snapshots(store)
    states = [
        (*key, *state)
        for key, table in store.tables().items()
        for state in table.states(snapshots).items()
    ]
    return create_literal_df(store.spark, states, {**SLICE_SCHEMA, "state": "string"})


def abandon(store: Store, run: int | None = None) -> dict[TableKey, list[date]]:
    """Abandon one interrupted run, or all of them, and return the partially written partitions that were truncated.

    The run must no longer be executing. Its completed partitions are untouched, and the store can be published again
    without the months that never reached gold. Partitions it had yet to overwrite keep their old rows and remain
    pending for the next resume or refresh. A partition it had started to overwrite has lost its old rows and raises
    until it is rebuilt.

    Purges are never abandoned, nor are snapshots covered by another open run. This operation is idempotent.
    """
    open_runs = store.runs.open()
    if any(entry.number == run and entry.kind == PURGE for entry in open_runs):
        raise PendingPurgeError(f"run {run} is a purge, which can only be finished")
    runs_to_abandon = [
        entry
        for entry in open_runs
        if entry.kind != PURGE and run in (None, entry.number)
    ]
    snapshots = {day for entry in runs_to_abandon for day in entry.snapshots}
    snapshots.difference_update(
        *(entry.snapshots for entry in open_runs if entry not in runs_to_abandon)
    )

    truncated = {key: table.give_up(snapshots) for key, table in store.tables().items()}
    for entry in runs_to_abandon:
        store.runs.end(entry.number, "abandoned")
    # Spark removes its staging directories unless the driver was killed. Only warn, because there is no way to tell
    # which job owns one or whether it is still in use.
    for staging_dir in store.folder.glob("*/*/.spark-staging-*"):
        log.warning(
            "%s is no part of the store; remove it once no job is writing",
            store.folder / staging_dir,
        )
    return {key: days for key, days in truncated.items() if days}
