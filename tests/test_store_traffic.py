"""Tests for write and shuffle volume when building and maintaining a store. All customers are synthetic."""

from __future__ import annotations

import csv
from itertools import product

from loanloom.layers import gold
from loanloom.operators import joins
from loanloom.operators.frames import aggregate
from loanloom.operators.joins import bloom_semi_join, anti_join_keys
from loanloom.plans import audit, retention
from loanloom.plans.audit import SliceDiff, audit_store, compare_rows, match_rows
from loanloom.plans.backfill import build_gold_snapshots
from loanloom.schemas import ATTRIBUTES, CLICKSTREAM, CUSTOMER_MONTH_KEY, LOANS
from loanloom.sources.snapshot_table import SnapshotTable
from tests.support import (
    SUMMER_SNAPSHOTS,
    assert_same_rows,
    make_df,
    rows_of,
    collect_column,
)

MAY, JUNE, JULY = SUMMER_SNAPSHOTS


def test_bronze_csv_uses_minimal_quoting_and_round_trips_special_characters(
    spark, tmp_path
):
    schema = {"first": "string", "last": "string", "snapshot_date": "date"}
    special_chars = 'a,"\n\r \t\\#é\ufeff\0'
    texts = [
        None,
        *(
            "".join(chars)
            for size in (1, 2, 3)
            for chars in product(special_chars, repeat=size)
        ),
    ]
    rows = [(text, text, JUNE) for text in texts]
    table = SnapshotTable(spark, str(tmp_path), schema, "csv")
    table.replace(
        make_df(spark, [dict(zip(schema, row)) for row in rows], schema).coalesce(1),
        [JUNE],
    )
    assert_same_rows(rows_of(table.read()), rows)

    (path,) = tmp_path.glob("*/*.csv")
    assert b"\naaa,aaa\n" in path.read_bytes()
    with open(path, newline="", encoding="utf-8") as file:
        assert sorted(list(csv.reader(file))[1:]) == sorted(
            [text or ""] * 2 for text in texts
        )


def test_bloom_semi_join_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(200_000).selectExpr("id % 100000 AS key")
    candidate_keys = collect_column(
        bloom_semi_join(df, spark.range(0, 100_000, 10).toDF("key"), ["key"]), "key"
    )
    assert sorted(key for key in candidate_keys if key % 10 == 0) == sorted(
        [*range(0, 100_000, 10)] * 2
    )
    assert len(candidate_keys) < 20_100


def test_customer_months_without_application_are_filtered_before_gold_join(
    summer_store, monkeypatch
):
    store = summer_store
    join_inputs = []
    build_gold = gold.feature_store
    monkeypatch.setattr(
        gold,
        "feature_store",
        lambda silver: (join_inputs.append(silver), build_gold(silver))[1],
    )
    build_gold_snapshots(store, SUMMER_SNAPSHOTS)
    assert audit_store(store).is_sound and len(join_inputs) == 2

    stored_silver = {feed: table.read() for feed, table in store.silver.items()}
    assert_same_rows(rows_of(store.gold.read()), rows_of(build_gold(stored_silver)))
    application_keys = set(
        rows_of(stored_silver[ATTRIBUTES].select(*CUSTOMER_MONTH_KEY))
    )
    assert (
        set(rows_of(stored_silver[LOANS].select(*CUSTOMER_MONTH_KEY)))
        - application_keys
    )
    for silver, feed in product(join_inputs, (LOANS, CLICKSTREAM)):
        assert (
            set(rows_of(silver[feed].select(*CUSTOMER_MONTH_KEY))) <= application_keys
        )


def test_purge_checkpoints_only_expired_customer_ids(summer_store, monkeypatch):
    store = summer_store
    checkpointed_ids = set()
    original_checkpoint = retention.checkpoint
    table_rows = {
        key: set(rows_of(table.read().select(*CUSTOMER_MONTH_KEY)))
        for key, table in store.tables().items()
    }
    active_ids = {
        customer
        for key, rows in table_rows.items()
        for customer, day in rows
        if key[0] == "bronze" and day == JULY
    }
    expired_ids = (
        {customer for rows in table_rows.values() for customer, _ in rows}
        - active_ids
        - {None}
    )

    def spy_checkpoint(df):
        df = original_checkpoint(df)
        checkpointed_ids.update(collect_column(df, "customer_id"))
        return df

    monkeypatch.setattr(retention, "checkpoint", spy_checkpoint)
    report = {
        row[:3]: row.erased_customers
        for row in retention.purge_expired(store, JULY).collect()
    }
    assert expired_ids and active_ids and checkpointed_ids == expired_ids
    assert report == {
        (*key, day): sum((customer, day) in table_rows[key] for customer in expired_ids)
        for key in table_rows
        for day in SUMMER_SNAPSHOTS
    }


def test_anti_join_shuffles_only_bloom_filter_candidates(spark, monkeypatch):
    shuffled_counts = []
    original_join = joins.lookup_join
    monkeypatch.setattr(
        joins,
        "lookup_join",
        lambda df, *args: (
            shuffled_counts.append(df.count()),
            original_join(df, *args),
        )[1],
    )
    # Shrink the Bloom filter to force false positives, which the anti join must retain.
    monkeypatch.setattr(joins, "_FILTER_WORDS", 16)
    df = spark.range(4000).selectExpr("nullif(id % 2000, 7) AS key", "id")
    unmatched_df = anti_join_keys(
        df, spark.range(0, 2000, 10).toDF("key"), ["key"], ["id"]
    )
    assert sorted(collect_column(unmatched_df, "id")) == [
        row_id for row_id in range(4000) if row_id % 10
    ]
    assert 400 < shuffled_counts[0] < 1200


def test_compare_rows_does_not_shuffle_payload_columns(spark, monkeypatch):
    def make_wide_df(start, end):
        text_exprs = (f"sha2(concat(id, ' {i}'), 256) AS text_{i}" for i in range(8))
        return spark.range(start, end).selectExpr(
            f"DATE '{JUNE}' AS snapshot_date", *text_exprs
        )

    def spy_aggregate(*args):
        aggregated_df = aggregate(*args)
        shuffled_dtypes.update(dtype for _, dtype in aggregated_df.dtypes)
        return aggregated_df

    shuffled_dtypes = set()
    stored_df = make_wide_df(0, 1000)
    expected_df = make_wide_df(30, 1010)
    monkeypatch.setattr(audit, "aggregate", spy_aggregate)
    assert compare_rows(stored_df, expected_df, stored_df.columns) == {
        JUNE: SliceDiff(1000, 980, 10, 30)
    }
    assert shuffled_dtypes == {"date", "bigint", "boolean"}


def test_match_rows_compares_values_and_column_positions(spark):
    schema = {"snapshot_date": "date", "a": "string", "b": "string", "c": "float"}
    stored = [
        (MAY, "x", None, 1.0),
        (MAY, "xy", "z", 1.0),
        (MAY, "", "", 1.0),
        *[(JUNE, "x", "y", 0.0)] * 3,
    ]
    expected = [
        (MAY, None, "x", 1.0),
        (MAY, "x", "yz", 1.0),
        (MAY, "", None, 1.0),
        (JUNE, "x", "y", -0.0),
    ]
    null_nan_rows = [(JULY, None, None, float("nan"))]
    dfs = (
        make_df(spark, [dict(zip(schema, row)) for row in rows + null_nan_rows], schema)
        for rows in (stored, expected)
    )
    assert match_rows(*dfs, list(schema)) == {
        MAY: SliceDiff(3, 3, 3, 3),
        JUNE: SliceDiff(3, 1, 0, 2),
        JULY: SliceDiff(1, 1, 0, 0),
    }


def test_audit_recomputes_stale_gold_only_once(spark, summer_store, monkeypatch):
    recomputed_count = spark.sparkContext.accumulator(0)
    build_gold = gold.feature_store

    def count_rows(batches):
        for batch in batches:
            recomputed_count.add(batch.num_rows)
            yield batch

    expected_count = summer_store.gold.row_count()
    summer_store.gold.replace(summer_store.gold.read().limit(0), [JUNE])
    monkeypatch.setattr(
        gold,
        "feature_store",
        lambda silver: (df := build_gold(silver)).mapInArrow(count_rows, df.schema),
    )
    assert audit_store(summer_store).findings == {
        ("gold", "feature_store", JUNE): "rows differ"
    }
    assert recomputed_count.value == expected_count
