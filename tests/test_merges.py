"""Tests that merges produce the same table regardless of batch order, batch size or replays."""

from __future__ import annotations

from loanloom.layers.views import StoredLayers
from loanloom.plans import check_sql
from loanloom.plans.history import AttributeHistory
from loanloom.plans.resends import CorrectedLoans
from loanloom.plans.serving import LatestFeatures
from loanloom.schemas import ATTRIBUTES
from loanloom.snapshots import DEFAULT_SNAPSHOTS
from loanloom.sources.feeds import Feeds
from tests.support import assert_matches_sql, changed_files, get_file_mtimes

INTERLEAVED_MONTHS = [
    DEFAULT_SNAPSHOTS[1::2],
    DEFAULT_SNAPSHOTS[::2],
    DEFAULT_SNAPSHOTS[1::2],
]


def test_older_resends_do_not_overwrite_newer_ones(spark, odd_store, odd_dir, tmp_path):
    loans = CorrectedLoans(spark, str(tmp_path))
    resends_df = Feeds(spark, odd_dir).resends()
    loans.start_from(
        StoredLayers(odd_store, DEFAULT_SNAPSHOTS).loan_book(), DEFAULT_SNAPSHOTS
    )
    mtimes_after_load = get_file_mtimes(tmp_path)
    for batch_filter in ("received_at >= '2024-03-01'", "received_at < '2024-03-01'"):
        loans.merge(resends_df.filter(batch_filter), DEFAULT_SNAPSHOTS)
    assert_matches_sql(loans.read(), check_sql.CORRECTED_LOANS, odd_dir)

    mtimes_after_merge = get_file_mtimes(tmp_path)
    assert not any(
        "2023-01-01" in name
        for name in changed_files(mtimes_after_load, mtimes_after_merge)
    )
    loans.merge(resends_df, DEFAULT_SNAPSHOTS)
    assert get_file_mtimes(tmp_path) == mtimes_after_merge


def test_late_arriving_snapshots_split_history_versions(
    spark, odd_store, odd_dir, tmp_path
):
    history = AttributeHistory(spark, str(tmp_path))
    for months in INTERLEAVED_MONTHS:
        history.merge(odd_store.silver[ATTRIBUTES].read(months))
    assert_matches_sql(history.read(), check_sql.ATTRIBUTE_HISTORY, odd_dir)


def test_latest_snapshot_is_served_regardless_of_merge_order(
    spark, odd_store, odd_dir, tmp_path
):
    serving_table = LatestFeatures(spark, str(tmp_path))
    for months in INTERLEAVED_MONTHS:
        serving_table.merge(odd_store.gold.read(months))
    assert_matches_sql(serving_table.read(), check_sql.LATEST_FEATURES, odd_dir)
