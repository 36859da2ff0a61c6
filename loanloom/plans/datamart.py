"""Import a datamart of date-suffixed monthly files into a store, without requiring the original feeds."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame

from loanloom.layers.silver import STANDARD_RULES, CleaningRules
from loanloom.operators.frames import create_literal_df
from loanloom.plans.backfill import build_gold_snapshots, refine, require_same_rules
from loanloom.schemas import FEEDS, SLICE_SCHEMA
from loanloom.snapshots import format_snapshots
from loanloom.sources.dated_files import (
    DatedFilesError,
    DatedTable,
    Entry,
    read_dated_table,
)
from loanloom.sources.store import Store, TableKey
from loanloom.workspace import run_concurrently, temporary_checkpoints

# Default folder for each table, relative to the datamart root.
DEFAULT_FOLDERS = {
    ("bronze", "loans"): "bronze/lms_loan",
    ("bronze", "clickstream"): "bronze/lms_clickstream",
    ("bronze", "attributes"): "bronze/lms_attributes",
    ("bronze", "financials"): "bronze/lms_financials",
    ("silver", "loans"): "silver/loan_daily",
    ("silver", "clickstream"): "silver/loan_clickstream",
    ("silver", "attributes"): "silver/loan_attributes",
    ("silver", "financials"): "silver/loan_financials",
    ("gold", "feature_store"): "gold/feature_store",
}

_FEEDS_BY_NAME = {feed.name: feed for feed in FEEDS}
_REPORT_SCHEMA = {
    **SLICE_SCHEMA,
    "rows_stored": "bigint",
    "rows_found": "bigint",
    "converted_columns": "string",
    "unreadable_values": "bigint",
}


def get_default_folders(root: str) -> dict[TableKey, str]:
    return {
        key: f"{str(root).rstrip('/')}/{folder}"
        for key, folder in DEFAULT_FOLDERS.items()
    }


@temporary_checkpoints()
def import_datamart(
    store: Store, folders: Mapping[TableKey, str], rules: CleaningRules = STANDARD_RULES
) -> DataFrame:
    """Copy every month in ``folders`` into the store using ``read_dated_table``. The source files are not modified.

    Silver and gold are imported as is and assumed to have been cleaned with ``rules``. A month missing from either is
    built from the upstream layer; a month missing from bronze is an error. All validation runs before any write.
    Completed partitions are skipped, so the import is idempotent and a rerun resumes an interrupted import.

    Returns one row per partition with the stored and source row counts, the cast columns as ``name:source_type``, and
    the number of values that failed to cast. The last three are null for partitions with no source entry.
    """
    store.require_no_purge()
    tables = store.tables()

    def read_source(key: TableKey) -> DatedTable:
        return read_dated_table(
            store.spark, folders[key], tables[key].schema, tables[key].file_format
        )

    source_keys = [key for key in tables if key in folders]
    source_tables = dict(
        zip(source_keys, run_concurrently(store.spark, read_source, source_keys))
    )
    entries = {
        key: source_tables[key].entries if key in source_tables else {}
        for key in tables
    }
    snapshots = _get_complete_bronze_snapshots(entries)

    pending_snapshots = {key: table.unsound(snapshots) for key, table in tables.items()}
    if any(pending_snapshots.values()):
        require_same_rules(store, FEEDS, (), rules)
        options = {
            name: value for feed in FEEDS for name, value in rules.of(feed).items()
        }
        run_id = store.runs.start(
            "import", sorted(set().union(*pending_snapshots.values())), options
        )

        def import_table(key: TableKey) -> None:
            _write(
                store,
                key,
                source_tables.get(key),
                pending_snapshots[key],
                rules,
                run_id,
            )

        for layer in ("bronze", "silver", "gold"):
            run_concurrently(
                store.spark, import_table, [key for key in tables if key[0] == layer]
            )
        store.runs.end(run_id, "finished")
    store.end_completed_runs()

    report_rows = [
        (*key, snapshot, partition.rows, *_summarize_entry(entries[key].get(snapshot)))
        for key, table in tables.items()
        for snapshot, partition in table.slices(snapshots).items()
    ]
    return create_literal_df(store.spark, report_rows, _REPORT_SCHEMA)


def _get_complete_bronze_snapshots(
    entries: Mapping[TableKey, Mapping[date, Entry]],
) -> list[date]:
    snapshots = set().union(*entries.values())
    if not snapshots:
        raise DatedFilesError(
            "none of the folders has an entry whose name ends in a date"
        )
    for (layer, name), months in entries.items():
        if layer == "bronze" and snapshots.difference(months):
            raise DatedFilesError(
                f"bronze {name} has no entry for {format_snapshots(snapshots.difference(months))}"
            )
    return sorted(snapshots)


def _write(
    store: Store,
    key: TableKey,
    source: DatedTable | None,
    snapshots: list[date],
    rules: CleaningRules,
    run_id: int,
) -> None:
    layer, feed = key[0], _FEEDS_BY_NAME.get(key[1])
    row_counts = {
        snapshot: source.entries[snapshot].rows
        for snapshot in snapshots
        if source and snapshot in source.entries
    }
    if row_counts:
        store.tables()[key].replace(
            source.rows,
            list(row_counts),
            run_id,
            rules.of(feed) if layer == "silver" else {},
            row_counts,
        )
    missing_snapshots = [
        snapshot for snapshot in snapshots if snapshot not in row_counts
    ]
    if missing_snapshots and layer == "silver":
        refine(store, feed, missing_snapshots, rules, run_id)
    elif missing_snapshots:
        build_gold_snapshots(store, missing_snapshots, run_id)


def _summarize_entry(entry: Entry | None) -> tuple:
    if entry is None:
        return None, None, None
    return (
        entry.rows,
        ",".join(map(":".join, entry.converted.items())),
        entry.unreadable_values,
    )
