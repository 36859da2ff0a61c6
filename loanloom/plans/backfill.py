"""Build the bronze, silver and gold layers, each from its stored upstream layer.

Each table is written for all requested snapshots in one job instead of month by month, so each feed is scanned once
regardless of the length of the date range.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Iterator, Mapping
from datetime import date

from pyspark.sql import DataFrame

from loanloom.functions.parsing import as_date
from loanloom.layers.bronze import filter_to_snapshots, exclusion_reason_expr
from loanloom.layers.gold import build_feature_store_from_stored
from loanloom.layers.silver import STANDARD_RULES, CleaningRules, clean
from loanloom.operators.frames import create_literal_df, union_all
from loanloom.schemas import FEEDS, ORIGIN_COLUMN, SLICE_SCHEMA, Feed
from loanloom.snapshots import Snapshots, in_snapshots, month_starts, parse_snapshot
from loanloom.sources.feeds import Feeds
from loanloom.sources.quarantine import LOADED, OTHER_MONTH
from loanloom.sources.snapshot_table import SnapshotTable
from loanloom.sources.store import Store
from loanloom.workspace import run_concurrently, temporary_checkpoints

log = logging.getLogger(__name__)

ROW_COUNTS_SCHEMA = {**SLICE_SCHEMA, "row_count": "bigint"}


class MixedRulesError(ValueError):
    """Raised when a run would leave a table with snapshots cleaned under different rules."""


def delivered_rows(
    store: Store, feed: Feed, raw: DataFrame, snapshots: Snapshots
) -> DataFrame:
    """Return the feed's rows to load into bronze for ``snapshots``, including stored late-arriving rows."""
    rows = filter_to_snapshots(raw, snapshots)
    late_snapshots = (
        [day for day in store.late[feed].snapshots() if day in snapshots]
        if feed in store.late
        else []
    )
    return (
        union_all([rows, store.late[feed].read(late_snapshots)])
        if late_snapshots
        else rows
    )


def quarantine_and_count_lines(
    store: Store, feed: Feed, raw: DataFrame, snapshots: Snapshots
) -> None:
    """Quarantine CSV lines that cannot be loaded into any slice, and count all lines by status. No-op for Parquet."""
    if ORIGIN_COLUMN not in raw.columns or not snapshots:
        return
    known_dates = {*snapshots, *store.bronze[feed].committed()}
    parsed = raw.selectExpr(
        f"{ORIGIN_COLUMN}.*",
        "snapshot_date AS written",
        f"{as_date('snapshot_date')} AS snapshot_date",
    )
    load_status = f"IF({in_snapshots(snapshots)}, '{LOADED}', '{OTHER_MONTH}')"
    status = f"coalesce(fault, {exclusion_reason_expr('written', 'snapshot_date', known_dates)}, {load_status}) AS status"
    store.quarantine[feed].update(parsed.selectExpr("*", status))

    counts = dict(
        store.quarantine[feed].account().groupBy("status").sum("lines").collect()
    )
    level = (
        logging.WARNING if counts.keys() & {"broken", "file_rejected"} else logging.INFO
    )
    log.log(
        level,
        "lines of %s in %s: %s",
        feed.delivered_as,
        store.folder.path,
        dict(sorted(counts.items())),
    )


def ingest_bronze(
    store: Store,
    feed: Feed,
    raw: DataFrame,
    snapshots: Snapshots,
    run_id: int | None = None,
) -> dict[date, int]:
    """Overwrite a feed's bronze snapshots from raw data, quarantining bad lines, and return their row counts."""
    store.require_no_purge()
    quarantine_and_count_lines(store, feed, raw, snapshots)
    return store.bronze[feed].replace(
        delivered_rows(store, feed, raw, snapshots), snapshots, run_id
    )


def refine(
    store: Store,
    feed: Feed,
    snapshots: Snapshots,
    rules: CleaningRules = STANDARD_RULES,
    run_id: int | None = None,
) -> dict[date, int]:
    """Overwrite a feed's silver snapshots from stored bronze, and return their row counts.

    Cleaning never drops rows, so this also validates the bronze files against the row counts recorded at write time.
    """
    bronze = store.bronze[feed]
    expected_counts = {
        snapshot: metadata.rows
        for snapshot, metadata in bronze.slices(snapshots).items()
    }
    return store.silver[feed].replace(
        clean(feed, bronze.read(snapshots), rules),
        snapshots,
        run_id,
        rules.of(feed),
        expected_counts,
    )


def get_stored_rules(store: Store) -> CleaningRules:
    """Return the cleaning rules of the latest runs, finished or not, or the standard rules for an empty store.

    Runs that were abandoned before cleaning any data are ignored.
    """
    runs = store.runs.all()
    if any(run.state == "abandoned" for run in runs):
        silver_run_ids = {
            metadata.run
            for table in store.silver.values()
            for metadata in table.slices().values()
        }
        runs = [
            run
            for run in runs
            if run.state != "abandoned" or run.number in silver_run_ids
        ]
    return CleaningRules(
        **{name: value for run in runs for name, value in run.rules.items()}
    )


def _find_rule_mismatches(store: Store, feed: Feed, rules: CleaningRules) -> set[date]:
    slices = store.silver[feed].slices() if rules.of(feed) else {}
    return {
        snapshot
        for snapshot, metadata in slices.items()
        if metadata.rules != rules.of(feed)
    }


def require_same_rules(
    store: Store, feeds: Iterable[Feed], snapshots: Snapshots, rules: CleaningRules
) -> None:
    """Raise ``MixedRulesError`` unless ``snapshots`` covers every snapshot that was cleaned under different rules."""
    for feed in feeds:
        conflicts = sorted(
            _find_rule_mismatches(store, feed, rules).difference(snapshots)
        )
        if conflicts:
            raise MixedRulesError(
                f"silver {feed.name} from {conflicts[0]} to {conflicts[-1]} was cleaned under other rules;"
                " keep to those, or refresh the whole store with the new ones"
            )


def build_gold_snapshots(
    store: Store, snapshots: Snapshots, run_id: int | None = None
) -> dict[date, int]:
    """Overwrite gold snapshots from stored silver, and return their row counts."""
    silver = run_concurrently(
        store.spark, lambda feed: store.silver[feed].read(snapshots), FEEDS
    )
    return write_gold(
        store.gold,
        build_feature_store_from_stored(dict(zip(FEEDS, silver))),
        snapshots,
        run_id,
    )


def write_gold(
    table: SnapshotTable,
    gold: DataFrame,
    snapshots: Snapshots,
    run_id: int | None = None,
) -> dict[date, int]:
    """Rebalance ``gold`` by snapshot date, overwrite ``snapshots`` and return their row counts.

    After a join, every task holds every month. Rebalancing avoids one small file per task and month, and splits large
    months.
    """
    return table.replace(gold.hint("rebalance", "snapshot_date"), snapshots, run_id)


def rebuild_snapshots(
    store: Store,
    raw: Mapping[Feed, DataFrame],
    snapshots: Snapshots,
    *,
    rules: CleaningRules = STANDARD_RULES,
    resume: bool = False,
    months_per_write: int | None = None,
) -> None:
    """Overwrite ``snapshots`` in bronze and silver for the feeds in ``raw``, and then in gold.

    With ``resume``, finished slices are skipped unless they are corrupt, an upstream slice needs rebuilding, or they
    were cleaned under different rules. ``months_per_write`` batches the silver and gold writes to limit the work lost
    on failure. Raises if a purge is pending.
    """
    snapshots = sorted(set(map(parse_snapshot, snapshots)))
    store.require_no_purge()
    require_same_rules(store, raw, snapshots, rules)
    pending: dict[SnapshotTable, list[date]] = {}

    def find_pending(table: SnapshotTable, *upstream: SnapshotTable) -> list[date]:
        to_rebuild = table.unsound(snapshots) if resume else snapshots
        return sorted(set(to_rebuild).union(*(pending[source] for source in upstream)))

    for feed in raw:
        pending[store.bronze[feed]] = find_pending(store.bronze[feed])
        outdated = _find_rule_mismatches(store, feed, rules)
        pending[store.silver[feed]] = sorted(
            outdated.union(find_pending(store.silver[feed], store.bronze[feed]))
        )
    pending[store.gold] = find_pending(
        store.gold, *(store.silver[feed] for feed in raw)
    )
    if not pending[store.gold]:
        store.end_completed_runs()
        return

    options = {name: value for feed in raw for name, value in rules.of(feed).items()}
    run_id = store.runs.start("backfill", pending[store.gold], options)
    for table, months in reversed(pending.items()):
        table.begin(months)

    def build_feed(feed: Feed) -> None:
        ingest_bronze(store, feed, raw[feed], pending[store.bronze[feed]], run_id)
        for months in _chunks(pending[store.silver[feed]], months_per_write):
            refine(store, feed, months, rules, run_id)

    run_concurrently(store.spark, build_feed, raw)
    for months in _chunks(pending[store.gold], months_per_write):
        build_gold_snapshots(store, months, run_id)
    store.runs.end(run_id, "finished")
    store.end_completed_runs()


def _chunks(snapshots: Snapshots, size: int | None) -> Iterator[Snapshots]:
    size = size or max(len(snapshots), 1)
    return (
        snapshots[offset : offset + size] for offset in range(0, len(snapshots), size)
    )


@temporary_checkpoints()
def backfill(
    feeds: Feeds, store: Store, start: date | str, end: date | str, **options
) -> DataFrame:
    """Build all nine tables for the months from ``start`` through ``end`` and return their row counts.

    Malformed dates, missing feeds and missing columns are rejected before anything is written. ``options`` are passed
    to ``rebuild_snapshots``.
    """
    snapshots = month_starts(start, end)
    rebuild_snapshots(store, feeds.deliveries(), snapshots, **options)
    return row_counts(store, snapshots)


def run_month(feeds: Feeds, store: Store, snapshot: date | str, **options) -> DataFrame:
    """Add or rebuild one snapshot in all nine tables, without reading or writing any other stored snapshot."""
    snapshot = parse_snapshot(snapshot)
    return backfill(feeds, store, snapshot, snapshot, **options)


@temporary_checkpoints()
def new_store(feeds: Feeds, snapshots: Snapshots) -> Store:
    """Create a temporary store with all layers built for ``snapshots``."""
    store = Store(feeds.spark)
    rebuild_snapshots(store, feeds.deliveries(), snapshots)
    return store


def row_counts(store: Store, snapshots: Snapshots | None = None) -> DataFrame:
    """Return the row count recorded at write time for each table and finished snapshot."""
    counts = [
        (layer, name, snapshot, metadata.rows)
        for (layer, name), table in store.tables().items()
        for snapshot, metadata in table.slices(snapshots).items()
    ]
    return create_literal_df(store.spark, counts, ROW_COUNTS_SCHEMA)
