"""Tests that streams match batch results when rows arrive out of order across files, with a crash and restart."""

from __future__ import annotations

from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from loanloom.layers import check_sql as layers_sql
from loanloom.plans import check_sql as plans_sql
from loanloom.schemas import ATTRIBUTES, FEEDS
from loanloom.snapshots import DEFAULT_SNAPSHOTS
from loanloom.sources.feeds import Feeds
from loanloom.streaming import check_sql, layers, queries
from loanloom.streaming.runner import STATE_STORE_PROVIDER_KEY
from tests.support import (
    SOURCE_SCHEMAS,
    make_arrow_table,
    assert_matches_sql,
    changed_files,
    get_file_mtimes,
)

STREAM_REFERENCE_SQL = {
    queries.stream_silver_loans: layers_sql.SILVER_LOANS,
    queries.stream_silver_attributes: layers_sql.SILVER_ATTRIBUTES,
    queries.stream_gold_features: plans_sql.GOLD_DIGEST_ROWS,
    queries.stream_loan_upsert: check_sql.CORRECTED_POSITIONS,
    queries.stream_monthly_activity: check_sql.MONTHLY_ACTIVITY,
    queries.stream_loan_status: check_sql.LOAN_STATUS,
    queries.stream_arrears_alerts: check_sql.ARREARS_ALERTS,
    queries.stream_resend_windows: check_sql.RESEND_ARRIVALS,
}


def write_landing_files(landing_dir, file_name, tables):
    for name, rows in tables.items():
        (landing_dir / f"{name}.parquet").mkdir(parents=True, exist_ok=True)
        pq.write_table(
            make_arrow_table(rows, SOURCE_SCHEMAS[name]),
            landing_dir / f"{name}.parquet" / f"{file_name}.parquet",
        )


def delete_last_commit(output_dir):
    """Clear the checkpoint's commit log to simulate a crash after a batch is written but before it is committed."""
    for commit_file in (output_dir / "checkpoint" / "commits").iterdir():
        commit_file.unlink()


def read_appended_rows(table_dir, mtimes_before):
    """Return rows from Parquet files added since ``mtimes_before``, asserting that no existing file changed."""
    mtimes_after = get_file_mtimes(table_dir)
    assert not changed_files(mtimes_before, mtimes_after) & mtimes_before.keys()
    new_files = (
        name
        for name in mtimes_after.keys() - mtimes_before.keys()
        if name.endswith(".parquet")
    )
    return [
        row
        for name in new_files
        for row in pq.read_table(table_dir / name, partitioning=None).to_pylist()
    ]


@pytest.mark.parametrize(
    "stream", STREAM_REFERENCE_SQL, ids=lambda stream: stream.__name__
)
def test_stream_matches_reference_sql_after_batch_replay_and_new_files(
    spark, odd_tables, odd_dir, tmp_path, stream
):
    landing_dir = tmp_path / "landing"
    output_dir = tmp_path / "output"
    # The upsert stream loads its base loan table only once, so the first file must contain all of it.
    base_tables = {"loan_daily"} if stream is queries.stream_loan_upsert else set()
    write_landing_files(
        landing_dir,
        "first",
        {
            name: rows if name in base_tables else rows[::2]
            for name, rows in odd_tables.items()
        },
    )
    stream(spark, str(landing_dir), output_dir=str(output_dir))
    delete_last_commit(output_dir)

    write_landing_files(
        landing_dir,
        "second",
        {
            name: rows[1::2]
            for name, rows in odd_tables.items()
            if name not in base_tables
        },
    )
    assert_matches_sql(
        stream(spark, str(landing_dir), output_dir=str(output_dir)),
        STREAM_REFERENCE_SQL[stream],
        odd_dir,
    )


def test_gold_waits_for_late_feed_and_writes_only_months_with_new_rows(
    spark, odd_tables, odd_dir, tmp_path
):
    landing_dir = tmp_path / "landing"
    job = layers.StreamedGold(spark, str(tmp_path / "output"))

    def process_available_files():
        feeds = Feeds(spark, str(landing_dir))
        job.start(
            {feed: feeds.stream(feed) for feed in FEEDS}, DEFAULT_SNAPSHOTS
        ).awaitTermination()

    name = ATTRIBUTES.delivered_as
    late_rows = [
        row for row in odd_tables[name] if row["snapshot_date"] == "2023-09-01"
    ]
    write_landing_files(
        landing_dir,
        "first",
        odd_tables | {name: [row for row in odd_tables[name] if row not in late_rows]},
    )
    process_available_files()
    assert job.read().filter("snapshot_date = '2023-09-01'").isEmpty()

    table_dir = tmp_path / "output" / "table"
    mtimes_before = get_file_mtimes(table_dir)
    write_landing_files(landing_dir, "late", {name: late_rows})
    process_available_files()
    assert {
        str(row["snapshot_date"])
        for row in read_appended_rows(table_dir, mtimes_before)
    } == {"2023-09-01"}
    assert_matches_sql(job.read(), layers_sql.GOLD_FEATURE_STORE, odd_dir)


@pytest.mark.parametrize(
    ("stream", "table"),
    [
        (queries.stream_loan_status, "table"),
        (queries.stream_arrears_alerts, "table"),
        (queries.stream_resend_windows, "table"),
        (queries.stream_loan_upsert, "_changes"),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_single_loan_micro_batch_writes_one_row(
    spark, odd_tables, tmp_path, stream, table
):
    landing_dir = tmp_path / "landing"
    output_dir = tmp_path / "output"
    write_landing_files(landing_dir, "first", odd_tables)
    stream(spark, str(landing_dir), output_dir=str(output_dir))
    mtimes_before = get_file_mtimes(output_dir / table)

    loan = {
        "loan_id": "L-new",
        "due_amt": "10",
        "overdue_amt": "10",
        "snapshot_date": "2023-06-01",
    }
    resend = loan | {"resend_id": 10**6, "received_at": datetime(2025, 1, 1)}
    write_landing_files(
        landing_dir, "second", {"loan_daily": [loan], "loan_resends": [resend]}
    )
    stream(spark, str(landing_dir), output_dir=str(output_dir))
    assert len(read_appended_rows(output_dir / table, mtimes_before)) == 1


def test_stream_uses_rocksdb_state_store_and_leaves_session_config_unchanged(
    spark, odd_dir, tmp_path
):
    queries.stream_arrears_alerts(spark, odd_dir, output_dir=str(tmp_path))
    assert "RocksDB" in (tmp_path / "checkpoint" / "offsets" / "0").read_text()
    assert spark.conf.get(STATE_STORE_PROVIDER_KEY, None) is None


def test_stream_fails_on_csv_header_mismatch(spark, tmp_path):
    (tmp_path / "customer_attributes").mkdir()
    swapped_header = "name,customer_id,age,ssn,occupation,snapshot_date"
    (tmp_path / "customer_attributes" / "a.csv").write_text(
        f"{swapped_header}\n,,,,,\n"
    )
    with pytest.raises(StreamingQueryException):
        queries.stream_silver_attributes(spark, str(tmp_path))
