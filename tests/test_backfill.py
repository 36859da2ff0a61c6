"""Tests for how backfills, reruns and publishing affect the files in a store."""

from __future__ import annotations

from pathlib import Path

import pytest

from loanloom.layers.check_sql import with_layer_ctes
from loanloom.operators.frames import MissingColumnsError, with_columns
from loanloom.plans import publish
from loanloom.plans.backfill import backfill, rebuild_snapshots, row_counts, run_month
from loanloom.plans.refresh import refresh
from loanloom.plans.resends import rerun_late_snapshots
from loanloom.quality.validation import PrimaryKeyError, validate_gold
from loanloom.schemas import ATTRIBUTES, GOLD_SCHEMA, LOANS
from loanloom.snapshots import month_starts
from loanloom.sources.feeds import Feeds
from loanloom.sources.snapshot_table import SnapshotTable
from loanloom.sources.store import Store
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    get_file_mtimes,
    make_df,
    rows_of,
    get_changed_partitions,
    collect_column,
    write_csv_feeds,
)

MAY, JUNE, JULY = SUMMER = month_starts("2023-05-01", "2023-07-01")
SUMMER_GOLD_SQL = with_layer_ctes("FROM gold", str(MAY), str(JULY))


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


def test_backfill_from_csv_matches_reference_gold(
    spark, odd_tables, odd_dir, store, tmp_path
):
    counts = backfill(
        Feeds(spark, write_csv_feeds(tmp_path / "csv", odd_tables)), store, MAY, JULY
    )
    assert counts.count() == 27
    assert_matches_sql(store.gold.read(), SUMMER_GOLD_SQL, odd_dir)


def test_run_month_is_idempotent_and_leaves_other_months_unchanged(
    feeds, store, odd_dir
):
    backfill(feeds, store, "2023-05-20", "2023-06-10")
    before = get_file_mtimes(store.folder.path)
    first, second = (rows_of(run_month(feeds, store, "2023-07-01")) for _ in range(2))
    assert first == second
    assert get_changed_partitions(store, before) == {
        (f"{layer}/{name}", JULY) for layer, name in store.tables()
    }
    assert_matches_sql(store.gold.read(), SUMMER_GOLD_SQL, odd_dir)


def test_invalid_arguments_and_empty_ranges_write_nothing(feeds, store):
    with pytest.raises(ValueError):
        backfill(feeds, store, "2023-05-01", "July")
    with pytest.raises(ValueError):
        run_month(feeds, store, "2023-05-02")
    assert backfill(feeds, store, JULY, MAY).isEmpty()
    assert not Path(store.folder.path).exists()
    assert store.gold.read().dtypes == list(GOLD_SCHEMA.items())


def test_interrupted_backfill_resumes_from_stored_state(
    spark, feeds, store, odd_dir, monkeypatch
):
    original_replace = SnapshotTable.replace

    def fail_on_june_gold_write(table, df, snapshots, *args):
        if table.schema is GOLD_SCHEMA and JUNE in snapshots:
            df.limit(3).drop("snapshot_date").write.parquet(
                table.folder / f"snapshot_date={JUNE}"
            )
            raise ConnectionError
        return original_replace(table, df, snapshots, *args)

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(SnapshotTable, "replace", fail_on_june_gold_write)
        backfill(feeds, store, MAY, JULY, months_per_write=1)
    assert set(collect_column(store.gold.read(), "snapshot_date")) == {MAY}

    store, before = Store(spark, store.folder.path), get_file_mtimes(store.folder.path)
    backfill(feeds, store, MAY, JULY, resume=True)
    assert get_changed_partitions(store, before) == {
        ("gold/feature_store", JUNE),
        ("gold/feature_store", JULY),
    }
    assert {
        month: partition.run for month, partition in store.gold.slices().items()
    } == {MAY: 1, JUNE: 2, JULY: 2}
    assert_matches_sql(store.gold.read(), SUMMER_GOLD_SQL, odd_dir)

    mtimes_after_resume = get_file_mtimes(store.folder.path)
    backfill(feeds, store, MAY, JULY, resume=True)
    assert get_file_mtimes(store.folder.path) == mtimes_after_resume


def test_reruns_overwrite_only_affected_partitions(feeds, store):
    backfill(feeds, store, MAY, JULY)
    before = get_file_mtimes(store.folder.path)
    resends_df = feeds.resends().filter(f"snapshot_date = '{MAY}'")
    counts = []
    for _ in range(2):
        assert rerun_late_snapshots(store, feeds.read(LOANS), resends_df, SUMMER) == [
            MAY
        ]
        counts.append(rows_of(row_counts(store)))
    assert counts[0] == counts[1]
    rebuilt_tables = (
        "late/loans",
        "bronze/loans",
        "silver/loans",
        "gold/feature_store",
    )
    assert get_changed_partitions(store, before) == {
        (name, MAY) for name in rebuilt_tables
    }

    before = get_file_mtimes(store.folder.path)
    rebuild_snapshots(store, {ATTRIBUTES: feeds.read(ATTRIBUTES).limit(0)}, [JUNE])
    emptied_tables = ("bronze/attributes", "silver/attributes", "gold/feature_store")
    assert get_changed_partitions(store, before) == {
        (name, JUNE) for name in emptied_tables
    }
    assert {
        (f"{layer}/{name}", month)
        for layer, name, month, count in rows_of(row_counts(store))
        if not count
    } == {(name, JUNE) for name in emptied_tables}
    assert store.gold.read([JUNE]).isEmpty()


def test_refresh_rebuilds_only_changed_months(feeds, store):
    raw = feeds.read_all()
    rebuild_snapshots(store, raw, [MAY, JUNE])
    before = get_file_mtimes(store.folder.path)
    raw[LOANS] = raw[LOANS].repartition(3)
    raw[ATTRIBUTES] = with_columns(
        raw[ATTRIBUTES], {"name": f"IF(snapshot_date = '{JUNE}', upper(name), name)"}
    )

    stale_months = refresh(store, raw, SUMMER)
    assert stale_months == {
        feed: [JUNE, JULY] if feed is ATTRIBUTES else [JULY] for feed in raw
    }
    june_partitions = {
        (name, JUNE)
        for name in ("bronze/attributes", "silver/attributes", "gold/feature_store")
    }
    assert get_changed_partitions(store, before) == june_partitions | {
        (f"{layer}/{name}", JULY) for layer, name in store.tables()
    }
    assert not any(refresh(store, raw, SUMMER).values())


def test_publish_overwrites_previous_output_without_modifying_gold(spark, store):
    sparse = [{"dpd": 1, "name": ""}] * 2 + [{"dpd": 1}] + [{}] * 7
    rows = [
        {"customer_id": f"CU{n}", "snapshot_date": SUMMER[n % 2], **values}
        for n, values in enumerate(sparse)
    ]
    store.gold.replace(make_df(spark, rows, GOLD_SCHEMA), SUMMER)
    gold_mtimes = get_file_mtimes(store.gold.folder.path)

    publish.publish_features(store)
    assert_same_rows(
        rows_of(publish.publish_features(store, ["dpd"])), [(1,)] * 3 + [(None,)] * 7
    )
    with pytest.raises(MissingColumnsError, match="shoe_size"):
        publish.publish_features(store, ["dpd", "shoe_size"])

    pruned_df, dense_columns_df = publish.publish_dense_features(store)
    assert (
        pruned_df.columns
        == collect_column(dense_columns_df, "column_name")
        == ["customer_id", "snapshot_date", "dpd"]
    )
    assert pruned_df.count() == 10
    assert (
        publish.publish_dense_features(store, sparse_above=0.8)[0].columns[-1] == "name"
    )
    assert get_file_mtimes(store.gold.folder.path) == gold_mtimes


def test_dense_columns_keeps_all_columns_of_empty_table(spark):
    assert [
        column[0] for column in publish.dense_columns(make_df(spark, [], GOLD_SCHEMA))
    ] == list(GOLD_SCHEMA)


def test_validation_reports_violations_and_raises_on_invalid_primary_key(
    spark, tmp_path
):
    valid_row = {
        "customer_id": "a",
        "snapshot_date": MAY,
        "loan_id": "L1",
        "dpd": 0,
        "age": 30.0,
        "total_clicks": 0,
    }
    invalid_row = valid_row | {"customer_id": "b", "age": 101.0, "ssn": "8"}
    validate_gold(
        make_df(spark, [valid_row, invalid_row], GOLD_SCHEMA), [MAY], str(tmp_path)
    )
    violations_df = spark.read.parquet(str(tmp_path / "violations"))
    assert_same_rows(
        rows_of(violations_df), [("b", MAY, "age_range"), ("b", MAY, "ssn_length")]
    )
    for invalid_key_row in (valid_row, valid_row | {"customer_id": None}):
        with pytest.raises(PrimaryKeyError):
            validate_gold(
                make_df(spark, [valid_row, invalid_key_row], GOLD_SCHEMA),
                [MAY],
                str(tmp_path),
            )
