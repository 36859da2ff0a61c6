"""Tests for publishing, inspecting, refreshing and purging a store, including recovery from interrupted jobs."""

from __future__ import annotations

from dataclasses import replace
from pathlib import Path

import pytest

from loanloom.layers.check_sql import with_layer_ctes
from loanloom.layers.silver import REPAIRED_RULES
from loanloom.operators.frames import with_columns
from loanloom.plans import publish, queries
from loanloom.plans.backfill import (
    MixedRulesError,
    rebuild_snapshots,
    refine,
    row_counts,
    run_month,
    get_stored_rules,
)
from loanloom.plans.inspection import inspect_store
from loanloom.plans.refresh import refresh
from loanloom.plans.resends import rerun_late_snapshots
from loanloom.plans.retention import purge_expired
from loanloom.profiling.queries import null_ratio_profile
from loanloom.quality.queries import gold_validation
from loanloom.quality.validation import PrimaryKeyError
from loanloom.schemas import (
    ATTRIBUTES,
    CLICKSTREAM,
    FEEDS,
    FINANCIALS,
    GOLD_SCHEMA,
    LOANS,
)
from loanloom.snapshots import month_starts
from loanloom.sources.files import Folder
from loanloom.sources.snapshot_table import (
    CorruptSnapshotError,
    RowCountError,
    SnapshotTable,
    UnfinishedSnapshotError,
)
from loanloom.sources.store import Store
from tests.support import (
    SUMMER_SNAPSHOTS,
    assert_matches_sql,
    assert_same_rows,
    get_file_mtimes,
    make_df,
    rows_of,
    stop_before_marker,
    get_changed_partitions,
    collect_column,
)

MAY, JUNE, JULY = SUMMER_SNAPSHOTS


@pytest.fixture
def store(summer_store):
    return summer_store


def test_interrupted_rerun_is_not_published_and_previous_version_is_kept(
    feeds, store, monkeypatch
):
    published_rows = rows_of(publish.publish_features(store))
    with stop_before_marker(monkeypatch, store.gold):
        rebuild_snapshots(store, {LOANS: feeds.read(LOANS)}, [JUNE])
    for job in (
        publish.publish_features,
        publish.publish_dense_features,
        inspect_store,
    ):
        with pytest.raises(UnfinishedSnapshotError, match=str(JUNE)):
            job(store)
    assert_same_rows(rows_of(publish.read_published(store)), published_rows)

    rebuild_snapshots(store, feeds.read_all(), SUMMER_SNAPSHOTS, resume=True)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Folder, "append_to_log", lambda *_: 1 / 0)
        publish.publish_features(store, ["dpd"])
    assert_same_rows(rows_of(publish.read_published(store)), published_rows)
    assert_same_rows(rows_of(publish.publish_features(store)), published_rows)


def test_unprocessed_month_of_started_run_blocks_publishing(store):
    store.runs.start("backfill", month_starts("2023-08-01", "2023-08-01"))
    with pytest.raises(UnfinishedSnapshotError, match="2023-08-01"):
        publish.publish_features(store)


def test_silver_build_detects_bronze_data_loss(store, monkeypatch):
    next(Path(store.bronze[LOANS].folder.path).glob(f"*={JUNE}/*.csv")).unlink()
    with pytest.raises(CorruptSnapshotError, match=str(JUNE)):
        refine(store, LOANS, SUMMER_SNAPSHOTS)
    assert store.silver[LOANS].unfinished(SUMMER_SNAPSHOTS) == []

    # When commit markers record no size, detection falls back to the row count check.
    original_slices = SnapshotTable.slices
    monkeypatch.setattr(
        SnapshotTable,
        "slices",
        lambda *args: {
            day: replace(meta, size=None)
            for day, meta in original_slices(*args).items()
        },
    )
    with pytest.raises(RowCountError):
        refine(store, LOANS, SUMMER_SNAPSHOTS)
    assert store.silver[LOANS].unfinished(SUMMER_SNAPSHOTS) == list(SUMMER_SNAPSHOTS)


@pytest.mark.parametrize("count", [3, 25])
def test_reports_read_every_stored_month(spark, tmp_path, count):
    months = month_starts("2022-12-01", "2026-12-01")[::2][:count]
    root = str(tmp_path)
    store = Store(spark, root)
    rows = [{"customer_id": "CU1", "snapshot_date": month} for month in months]
    store.gold.replace(
        make_df(spark, rows, GOLD_SCHEMA), months, store.runs.start("backfill", months)
    )
    mtimes_before = get_file_mtimes(tmp_path)

    assert set(collect_column(queries.store_preview(spark, root), "total_rows")) == {
        count
    }
    assert rows_of(
        queries.store_inspection(spark, root)
        .select("total_rows", "total_snapshots")
        .distinct()
    ) == [(count, count)]
    for report in (null_ratio_profile, gold_validation):
        assert set(collect_column(report(spark, root), "snapshot_date")) == set(months)
    assert get_file_mtimes(tmp_path) == mtimes_before

    store.gold.replace(make_df(spark, rows[-1:] * 2, GOLD_SCHEMA), months[-1:])
    with pytest.raises(PrimaryKeyError, match=str(months[-1])):
        gold_validation(spark, root)


def test_refresh_compares_and_preserves_undeclared_columns(feeds, store):
    def with_desk(value):
        return {
            ATTRIBUTES: with_columns(
                feeds.read(ATTRIBUTES),
                {"desk": f"IF(snapshot_date = '{JUNE}', '{value}', NULL)"},
            )
        }

    for value, stale_months in (("north", [JUNE]), ("north", []), ("south", [JUNE])):
        assert refresh(store, with_desk(value), SUMMER_SNAPSHOTS) == {
            ATTRIBUTES: stale_months
        }
    assert set(rows_of(store.gold.read().select("snapshot_date", "desk").dropna())) == {
        (JUNE, "south")
    }


def test_refresh_and_rerun_preserve_late_arriving_rows(feeds, store):
    initial_count = store.bronze[LOANS].row_count()
    assert rerun_late_snapshots(
        store, feeds.read(LOANS), feeds.resends(), SUMMER_SNAPSHOTS
    )
    counts_before = rows_of(row_counts(store))
    mtimes_before = get_file_mtimes(store.folder.path)
    assert store.bronze[LOANS].row_count() > initial_count

    assert refresh(store, {LOANS: feeds.read(LOANS)}, SUMMER_SNAPSHOTS) == {LOANS: []}
    assert get_file_mtimes(store.folder.path) == mtimes_before
    rebuild_snapshots(store, {LOANS: feeds.read(LOANS)}, SUMMER_SNAPSHOTS)
    assert rows_of(row_counts(store)) == counts_before


def test_changed_cleaning_rules_are_rejected_for_one_month_and_applied_by_full_refresh(
    feeds, store
):
    mtimes_before = get_file_mtimes(store.folder.path)
    with pytest.raises(MixedRulesError):
        run_month(feeds, store, JULY, rules=REPAIRED_RULES)
    assert get_file_mtimes(store.folder.path) == mtimes_before

    assert not any(
        refresh(store, feeds.read_all(), SUMMER_SNAPSHOTS, REPAIRED_RULES).values()
    )
    rebuilt_tables = ("silver/attributes", "silver/financials", "gold/feature_store")
    assert get_changed_partitions(store, mtimes_before) == {
        (name, month) for name in rebuilt_tables for month in SUMMER_SNAPSHOTS
    }
    assert (
        get_stored_rules(store) == REPAIRED_RULES
        and store.gold.read().filter("age > 100").isEmpty()
    )


def test_interrupted_purge_resumes_and_removes_all_copies_of_expired_rows(
    spark, feeds, store, odd_dir, monkeypatch
):
    publish.publish_features(store)
    publish.publish_features(store)
    bronze_keys_sql = " UNION ALL ".join(
        f"SELECT customer_id, snapshot_date FROM bronze_{feed.name}" for feed in FEEDS
    )
    inactive_sql = f"SELECT customer_id FROM ({bronze_keys_sql}) GROUP BY ALL HAVING max(snapshot_date) < DATE '{JULY}'"
    expired_sql = with_layer_ctes(inactive_sql, str(MAY), str(JULY))
    sources = {
        feed: f"(FROM {feed.delivered_as} ANTI JOIN ({expired_sql}) USING (customer_id))"
        for feed in FEEDS
    }
    mtimes_before = get_file_mtimes(store.folder.path)

    with stop_before_marker(monkeypatch, store.bronze[CLICKSTREAM]):
        purge_expired(store, JULY)
    report = purge_expired(store, JULY).collect()
    assert sum(row.erased_customers for row in report) > 0
    assert all(
        row.rows_before - row.rows_after >= row.erased_customers for row in report
    )
    for table, layer in (
        (store.gold, "gold"),
        (store.bronze[FINANCIALS], "bronze_financials"),
    ):
        assert_matches_sql(
            table.read(),
            with_layer_ctes(f"FROM {layer}", str(MAY), str(JULY), sources),
            odd_dir,
        )
    assert JULY not in {
        month for _, month in get_changed_partitions(store, mtimes_before)
    }

    published_versions_df = spark.read.parquet(
        store.folder / "published/final_features/[ab]"
    )
    assert published_versions_df.count() == store.gold.row_count()
    assert spark.read.parquet(
        store.folder / "_purge_stage/bronze/clickstream"
    ).isEmpty()
    mtimes_after_purge = get_file_mtimes(store.folder.path)
    assert not any(row.erased_customers for row in purge_expired(store, JULY).collect())
    assert get_file_mtimes(store.folder.path) == mtimes_after_purge


def test_purge_removes_expired_late_arriving_rows(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    late_rows = [
        {"loan_id": "L1", "customer_id": customer, "snapshot_date": MAY}
        for customer in ("gone", "stays", None)
    ]
    store.late[LOANS].replace(make_df(spark, late_rows, LOANS.bronze), [MAY])
    recent_activity = {
        CLICKSTREAM: [{"customer_id": "stays", "snapshot_date": str(JUNE)}]
    }
    rebuild_snapshots(
        store,
        {
            feed: make_df(spark, recent_activity.get(feed, []), feed.raw)
            for feed in FEEDS
        },
        [MAY, JUNE],
    )
    purge_expired(store, JUNE)
    for table in (store.late[LOANS], store.bronze[LOANS], store.silver[LOANS]):
        assert set(collect_column(table.read(), "customer_id")) == {"stays", None}
