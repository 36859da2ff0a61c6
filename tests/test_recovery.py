"""Tests for store reads, audits, and abandoning or resuming runs after interruptions or file loss."""

from __future__ import annotations

import shutil
from datetime import date
from pathlib import Path

import pytest

from loanloom.cli import main
from loanloom.layers.silver import REPAIRED_RULES
from loanloom.plans import publish, queries
from loanloom.plans.audit import SliceDiff, audit_store, compare_rows
from loanloom.plans.backfill import (
    build_gold_snapshots,
    rebuild_snapshots,
    refine,
    run_month,
)
from loanloom.plans.inspection import inspect_store
from loanloom.plans.recovery import abandon, slice_states
from loanloom.plans.refresh import refresh
from loanloom.plans.resends import store_late_rows
from loanloom.plans.retention import purge_expired
from loanloom.profiling.queries import null_ratio_profile
from loanloom.schemas import ATTRIBUTES, CLICKSTREAM, FINANCIALS, LOANS
from loanloom.sources.snapshot_table import (
    CorruptSnapshotError,
    UnfinishedSnapshotError,
)
from loanloom.sources.store import PendingPurgeError
from tests.support import (
    SUMMER_SNAPSHOTS,
    get_file_mtimes,
    make_df,
    rows_of,
    stop_before_marker,
    read_all_files_as_text,
    get_changed_partitions,
    collect_column,
)

MAY, JUNE, JULY = SUMMER_SNAPSHOTS
AUGUST = date(2023, 8, 1)


def get_unfinished_partitions(store):
    return set(rows_of(slice_states(store).filter("state != 'finished'")))


def find_data_file(table, month):
    return next(Path(table.folder.path).glob(f"*={month}/part-*"))


def test_interrupted_new_partition_is_skipped_until_abandoned(
    feeds, summer_store, monkeypatch, capsys, caplog
):
    store = summer_store
    spark = summer_store.spark
    root = summer_store.folder.path
    initial_count = store.gold.row_count()
    with stop_before_marker(monkeypatch, store.gold):
        run_month(feeds, store, AUGUST)
    uncommitted_file = find_data_file(store.gold, AUGUST)

    summary = inspect_store(store)
    assert (summary.total_rows, summary.left_out) == (initial_count, [AUGUST]) and str(
        AUGUST
    ) in caplog.text
    assert (
        queries.store_scan(spark, root).count()
        == queries.store_preview(spark, root).first().total_rows
        == initial_count
    )
    assert set(collect_column(null_ratio_profile(spark, root), "snapshot_date")) == set(
        SUMMER_SNAPSHOTS
    )
    assert get_unfinished_partitions(store) == {
        ("gold", "feature_store", AUGUST, "partial")
    }
    main(["status", "--store", root])
    assert f"run 2 (backfill) has not ended: {AUGUST}" in capsys.readouterr().out
    for operation in (
        publish.publish_features,
        lambda store: purge_expired(store, JULY),
    ):
        with pytest.raises(UnfinishedSnapshotError, match=str(AUGUST)):
            operation(store)

    mtimes_before = get_file_mtimes(root)
    main(["abandon", "--store", root])
    assert not uncommitted_file.exists() and get_changed_partitions(
        store, mtimes_before
    ) == {("gold/feature_store", AUGUST)}
    mtimes_after_abandon = get_file_mtimes(root)
    assert abandon(store) == {} and get_file_mtimes(root) == mtimes_after_abandon
    assert (
        publish.publish_features(store).count() == initial_count
        and inspect_store(store).left_out == []
    )

    run_month(feeds, store, AUGUST, resume=True)
    assert (
        get_changed_partitions(store, mtimes_after_abandon)
        == {("gold/feature_store", AUGUST)}
        and store.read_gold().count() > initial_count
    )
    assert [run.state for run in store.runs.all()] == [
        "finished",
        "abandoned",
        "finished",
    ]


def test_abandoned_rerun_keeps_existing_rows_and_lost_partition_raises(
    feeds, summer_store, monkeypatch
):
    store = summer_store
    initial_count = summer_store.gold.row_count()
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr("loanloom.plans.backfill.refine", lambda *_: 1 / 0)
        rebuild_snapshots(store, {LOANS: feeds.read(LOANS)}, [JUNE])
    assert (
        abandon(store) == {}
        and publish.publish_features(store).count() == initial_count
    )
    assert get_unfinished_partitions(store) == {
        ("silver", "loans", JUNE, "due"),
        ("gold", "feature_store", JUNE, "due"),
    }

    with stop_before_marker(monkeypatch, store.gold):
        rebuild_snapshots(store, {LOANS: feeds.read(LOANS)}, [JUNE], resume=True)
    abandon(store)
    for reader in (
        publish.publish_features,
        lambda store: queries.store_scan(store.spark, store.folder.path),
    ):
        with pytest.raises(UnfinishedSnapshotError, match=str(JUNE)):
            reader(store)


def test_only_specified_run_is_abandoned_and_completed_run_is_marked_resumed(
    feeds, summer_store
):
    first_run, second_run = (
        summer_store.runs.start("backfill", [month]) for month in (AUGUST, JUNE)
    )
    abandon(summer_store, first_run)
    assert [run.number for run in summer_store.runs.open()] == [second_run]
    rebuild_snapshots(summer_store, feeds.read_all(), SUMMER_SNAPSHOTS, resume=True)
    assert [run.state for run in summer_store.runs.all()] == [
        "finished",
        "abandoned",
        "resumed",
    ]


def test_interrupted_purge_blocks_other_writes_and_retry_removes_expired_ids(
    feeds, summer_store, monkeypatch
):
    store = summer_store
    bronze_keys = [
        row
        for table in store.bronze.values()
        for row in rows_of(table.read()["customer_id", "snapshot_date"])
    ]
    expired_ids = (
        {customer_id for customer_id, _ in bronze_keys}
        - {customer_id for customer_id, month in bronze_keys if month == JULY}
        - {None}
    )
    publish.publish_features(store)
    quarantine_record = {
        "file_name": "a.csv",
        "line_no": 2,
        "line": min(expired_ids),
        "status": "broken",
    }
    schema = {
        **dict.fromkeys([*quarantine_record, "shape"], "string"),
        "line_no": "bigint",
    }
    store.quarantine[LOANS].update(make_df(store.spark, [quarantine_record], schema))
    with stop_before_marker(monkeypatch, store.bronze[CLICKSTREAM]):
        purge_expired(store, JULY)

    mtimes_after_failure = get_file_mtimes(store.folder.path)
    for operation in (
        lambda: rebuild_snapshots(
            store, feeds.read_all(), SUMMER_SNAPSHOTS, resume=True
        ),
        lambda: refresh(store, feeds.read_all(), SUMMER_SNAPSHOTS),
        lambda: store_late_rows(store, feeds.resends(), SUMMER_SNAPSHOTS),
        lambda: publish.publish_features(store),
        lambda: abandon(store, run=2),
    ):
        with pytest.raises(PendingPurgeError):
            operation()
    assert (
        abandon(store) == {}
        and get_file_mtimes(store.folder.path) == mtimes_after_failure
    )

    assert expired_ids <= read_all_files_as_text(store.folder.path)
    report = purge_expired(store, JULY).collect()
    assert all(
        row.rows_before - row.rows_after >= row.erased_customers for row in report
    )
    assert (
        expired_ids
        and not expired_ids & read_all_files_as_text(store.folder.path)
        and not store.runs.open()
    )
    assert rows_of(store.quarantine[LOANS].lines()) == [
        ("a.csv", 2, "[erased]", "broken")
    ]


def test_refresh_republishes_after_interruption(feeds, summer_store, monkeypatch):
    store = summer_store
    initial_count = summer_store.gold.row_count()
    publish.publish_features(store, ["dpd"], "scoring")
    feeds_without_june = {
        ATTRIBUTES: feeds.read(ATTRIBUTES).filter(f"snapshot_date != '{JUNE}'")
    }
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(publish, "renew_outdated", lambda _: 1 / 0)
        refresh(store, feeds_without_june, SUMMER_SNAPSHOTS)
    assert publish.read_published(store, "scoring").count() == initial_count
    assert refresh(store, feeds_without_june, SUMMER_SNAPSHOTS) == {ATTRIBUTES: []}
    assert (
        publish.read_published(store, "scoring").count()
        == store.gold.row_count()
        < initial_count
    )


def test_audit_uses_per_partition_rules_and_is_read_only(summer_store, capsys):
    refine(summer_store, ATTRIBUTES, [JUNE], REPAIRED_RULES)
    build_gold_snapshots(summer_store, [JUNE])
    mtimes_before = get_file_mtimes(summer_store.folder.path)
    main(["audit", "--store", summer_store.folder.path])
    assert (
        "sound" in capsys.readouterr().out
        and get_file_mtimes(summer_store.folder.path) == mtimes_before
    )


def test_audit_detects_missing_duplicate_and_corrupt_files_and_resume_repairs_them(
    feeds, summer_store
):
    store = summer_store
    initial_count = summer_store.gold.row_count()
    find_data_file(store.silver[LOANS], MAY).unlink()
    duplicated_file = find_data_file(store.silver[CLICKSTREAM], JUNE)
    shutil.copy(duplicated_file, duplicated_file.with_name("part-copy.parquet"))
    # Deliberately corrupt a Parquet file.
    find_data_file(store.silver[FINANCIALS], MAY).write_bytes(b"no longer Parquet")
    shutil.rmtree(find_data_file(store.gold, JULY).parent)
    with pytest.raises(CorruptSnapshotError, match=str(JUNE)):
        store.silver[CLICKSTREAM].read()
    with pytest.raises(UnfinishedSnapshotError, match=str(JULY)):
        store.read_gold()

    audit = audit_store(store)
    flagged = {row[1:3]: row for row in audit.slices.filter("needs_rerun").collect()}
    assert not audit.is_sound
    assert {
        key: (row.missing_rows > 0, row.surplus_rows > 0)
        for key, row in flagged.items()
    } == {
        ("loans", MAY): (True, False),
        ("financials", MAY): (True, False),
        ("clickstream", JUNE): (False, True),
        ("feature_store", MAY): (False, True),
        ("feature_store", JUNE): (False, False),
        ("feature_store", JULY): (True, False),
    }

    rebuild_snapshots(store, feeds.read_all(), SUMMER_SNAPSHOTS, resume=True)
    assert (
        not get_unfinished_partitions(store)
        and store.read_gold().count() == initial_count
    )


def test_compare_rows_respects_duplicate_counts_and_null_positions(spark):
    schema = {"snapshot_date": "date", "a": "int", "b": "int"}
    stored = [
        (MAY, 1, None),
        (JUNE, 1, 1),
        (JUNE, 1, 1),
        (JUNE, 2, 2),
        (JULY, None, None),
    ]
    expected = [
        (MAY, None, 1),
        (JUNE, 1, 1),
        (JUNE, 2, 2),
        (JUNE, 2, 2),
        (JULY, None, None),
    ]
    dfs = (
        make_df(spark, [dict(zip(schema, row)) for row in rows], schema)
        for rows in (stored, expected)
    )
    assert compare_rows(*dfs, list(schema)) == {
        MAY: SliceDiff(1, 1, 1, 1),
        JUNE: SliceDiff(3, 3, 1, 1),
        JULY: SliceDiff(1, 1, 0, 0),
    }
