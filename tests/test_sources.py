"""Tests for reading feeds and landed files, and for snapshot and merge tables. All names are synthetic."""

from __future__ import annotations

from datetime import date
from pathlib import Path

import pytest

from loanloom.operators.frames import MissingColumnsError, with_columns
from loanloom.quality.queries import csv_attribute_scan
from loanloom.schemas import ATTRIBUTES
from loanloom.sources import landed_csv
from loanloom.sources.buffered_table import BufferedTable
from loanloom.sources.feeds import Feeds
from loanloom.sources.files import Folder
from loanloom.sources.merge_table import MergeTable
from loanloom.sources.snapshot_table import SnapshotTable, UnfinishedSnapshotError
from tests.made_up_feeds import EDGE_CASE_STRINGS
from tests.support import (
    assert_same_rows,
    changed_files,
    get_file_mtimes,
    make_df,
    rows_of,
)

MAY, JUNE, JULY = (date(2023, month, 1) for month in (5, 6, 7))
NOTES_SCHEMA = {"snapshot_date": "date", "key": "string", "note": "string"}
HEADER = "Customer_ID,Name,Age,SSN,Occupation,snapshot_date"


def make_notes_df(spark, *rows):
    return make_df(spark, [dict(zip(NOTES_SCHEMA, row)) for row in rows], NOTES_SCHEMA)


def test_csv_feed_is_read_as_strings_by_header_name(spark, tmp_path):
    (tmp_path / "customer_attributes.csv").write_text(
        'snapshot_date,Branch,SSN,Age,Name,Occupation,Customer_ID\r\n2023-06-01,7,007,33.0," O""Neil, \\ ", x ,CU1\r\n'
    )
    feed_df = Feeds(spark, str(tmp_path)).read(ATTRIBUTES)
    assert feed_df.columns == [*ATTRIBUTES.raw, "Branch"]
    assert rows_of(feed_df) == [
        ("CU1", ' O"Neil, \\ ', "33.0", "007", " x ", "2023-06-01", "7")
    ]


def test_missing_feed_or_column_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="customer_attributes"):
        Feeds(spark, str(tmp_path)).read(ATTRIBUTES)
    (tmp_path / "extract.csv").write_text(
        "Customer_ID,Name,SSN,Occupation,snapshot_date\n"
    )
    with pytest.raises(MissingColumnsError, match="age"):
        Feeds(spark, locations={"customer_attributes": tmp_path / "extract.csv"}).read(
            ATTRIBUTES
        )


@pytest.mark.parametrize("file_format", ["csv", "parquet"])
def test_edge_case_strings_round_trip(spark, tmp_path, file_format):
    rows = [(JUNE, text, text) for text in EDGE_CASE_STRINGS if text != ""] + [
        (MAY, "key", "note"),
        (MAY, None, None),
    ]
    table = SnapshotTable(spark, str(tmp_path), NOTES_SCHEMA, file_format)
    assert table.replace(make_notes_df(spark, *rows), [MAY, JUNE]) == {
        MAY: 2,
        JUNE: len(rows) - 2,
    }
    assert_same_rows(rows_of(table.read()), rows)


@pytest.mark.parametrize("file_format", ["csv", "parquet"])
def test_replace_overwrites_only_requested_partitions_even_with_no_rows(
    spark, tmp_path, file_format
):
    table = SnapshotTable(spark, str(tmp_path), NOTES_SCHEMA, file_format)
    assert table.read().dtypes == list(NOTES_SCHEMA.items()) and table.read().isEmpty()
    table.replace(
        make_notes_df(spark, (MAY, "a", "old"), (JUNE, "b", "old"), (JULY, "c", "old")),
        [MAY, JUNE, JULY],
    )
    mtimes_before = get_file_mtimes(tmp_path)

    assert table.replace(
        make_notes_df(spark, (MAY, "a", "ignored"), (JUNE, "b", "new")), [JUNE, JULY]
    ) == {JUNE: 1, JULY: 0}
    assert_same_rows(rows_of(table.read()), [(MAY, "a", "old"), (JUNE, "b", "new")])
    assert table.read([JULY]).dtypes == list(NOTES_SCHEMA.items())
    assert not any(
        str(MAY) in name
        for name in changed_files(mtimes_before, get_file_mtimes(tmp_path))
    )
    direct_read_df = (
        spark.read.format(file_format).option("header", "true").load(str(tmp_path))
    )
    assert direct_read_df.count() == 2


def test_failed_write_keeps_old_partition_and_incomplete_partition_is_hidden(
    spark, tmp_path
):
    table = SnapshotTable(spark, str(tmp_path), NOTES_SCHEMA)
    table.replace(make_notes_df(spark, (MAY, "a", "old")), [MAY])
    failing_df = with_columns(
        make_notes_df(spark, (MAY, "a", "new")).repartition(2),
        {"note": "string(raise_error(key))"},
    )
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        table.replace(failing_df, [MAY])
    make_notes_df(spark, (JUNE, "b", "half")).drop("snapshot_date").write.parquet(
        f"{tmp_path}/snapshot_date={JUNE}"
    )

    assert rows_of(table.read()) == [(MAY, "a", "old")]
    assert table.unfinished([MAY, JUNE]) == [MAY, JUNE]
    with pytest.raises(UnfinishedSnapshotError, match=str(JUNE)):
        table.read([MAY, JUNE])


def test_column_missing_from_a_partition_is_read_as_null(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path), NOTES_SCHEMA, "csv")
    table.replace(make_notes_df(spark, (MAY, "a", "x")), [MAY])
    table.replace(
        make_notes_df(spark, (JUNE, "b", "y")).selectExpr("'7' AS `branch no`", "*"),
        [JUNE],
    )
    assert_same_rows(
        rows_of(table.read()), [(MAY, "a", "x", None), (JUNE, "b", "y", "7")]
    )


def test_upsert_moves_keys_between_partitions_and_replay_writes_nothing(
    spark, tmp_path
):
    table = MergeTable(spark, str(tmp_path), NOTES_SCHEMA, keys=["key"])
    table.upsert(
        make_notes_df(spark, (MAY, "a", "1"), (JUNE, "b", "1"), (JULY, "c", "1"))
    )
    mtimes_before = get_file_mtimes(tmp_path)

    updates_df = make_notes_df(
        spark, (JUNE, "a", None), (MAY, "b", "stale"), (JUNE, "d", "2")
    )
    table.upsert(updates_df, newest_by=["snapshot_date"])
    assert_same_rows(
        rows_of(table.read()),
        [(JUNE, "a", None), (JUNE, "b", "1"), (JULY, "c", "1"), (JUNE, "d", "2")],
    )
    mtimes_after = get_file_mtimes(tmp_path)
    assert not any(
        str(JULY) in name for name in changed_files(mtimes_before, mtimes_after)
    )

    table.upsert(updates_df, newest_by=["snapshot_date"])
    assert get_file_mtimes(tmp_path) == mtimes_after


def test_upsert_failing_before_commit_leaves_table_unchanged(
    spark, tmp_path, monkeypatch
):
    table = MergeTable(spark, str(tmp_path), NOTES_SCHEMA, keys=["key"])
    table.upsert(make_notes_df(spark, (MAY, "a", "1"), (JUNE, "b", "1")))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Folder, "append_to_log", lambda *_: 1 / 0)
        table.upsert(make_notes_df(spark, (MAY, "a", "lost"), (JUNE, "b", "lost")))
    assert_same_rows(rows_of(table.read()), [(MAY, "a", "1"), (JUNE, "b", "1")])

    table.upsert(make_notes_df(spark, (JULY, "a", "2")))
    assert_same_rows(rows_of(table.read()), [(JULY, "a", "2"), (JUNE, "b", "1")])


def test_buffered_upsert_skips_base_table_read_and_compaction_preserves_rows(
    spark, tmp_path, monkeypatch
):
    base_table = MergeTable(spark, str(tmp_path), NOTES_SCHEMA, keys=["key"])
    base_table.upsert(make_notes_df(spark, (JUNE, "a", "1"), (JUNE, "b", "1")))
    table = BufferedTable(base_table, newest_by=["snapshot_date"], compact_every=2)
    with monkeypatch.context() as patch:
        patch.delattr(MergeTable, "read")
        table.upsert(
            make_notes_df(spark, (JULY, "a", "2"), (MAY, "b", "stale"), (MAY, "c", "2"))
        )
        table.upsert(make_notes_df(spark, (JUNE, "a", "stale"), (MAY, "c", "3")))
    expected = [(JULY, "a", "2"), (JUNE, "b", "1"), (MAY, "c", "3")]
    assert_same_rows(rows_of(table.read()), expected)

    table.upsert(make_notes_df(spark, (MAY, "d", "4")))
    assert_same_rows(rows_of(base_table.read()), expected)
    assert_same_rows(rows_of(table.read()), [*expected, (MAY, "d", "4")])


def test_log_append_filesystem_calls_do_not_grow_with_log_length(
    spark, tmp_path, monkeypatch
):
    exists_calls, original_exists = [], Folder.exists
    monkeypatch.delattr(Folder, "glob")
    monkeypatch.setattr(
        Folder,
        "exists",
        lambda folder, name: exists_calls.append(name) or original_exists(folder, name),
    )
    call_counts = []
    for length in (5, 5000):
        (tmp_path / str(length)).mkdir()
        for version in range(1, length + 1):
            (tmp_path / f"{length}/{version:08d}.json").write_text(str(version))
        folder = Folder(spark, str(tmp_path))
        assert folder.last_in_log(str(length)) == length and len(exists_calls) < 100
        exists_calls.clear()
        assert (
            folder.append_to_log(str(length), "new") == length + 1
            and folder.last_in_log(str(length)) == "new"
        )
        call_counts.append(len(exists_calls))
    assert call_counts[0] == call_counts[1]


def test_landed_csv_uses_per_file_headers_and_quarantines_invalid_lines(
    spark, tmp_path
):
    landing_dir = tmp_path / "attribute_csv_lines"
    landing_dir.mkdir()
    (landing_dir / "a.csv").write_text(
        f'{HEADER}\nCU1,"Doe, ""J""",30,,x\n\nCU2,"open,1\nCU3,n,1,2,3,4,5\n'
    )
    (landing_dir / "b.csv").write_text(
        "snapshot_date,occupation,ssn,age,name,customer_id\r\nd,o,s,a,n,CU4\r\n"
    )
    (landing_dir / "c.csv").write_text("Customer_ID,Name\nCU5,n\n")

    records = rows_of(
        csv_attribute_scan(spark, str(tmp_path), output_dir=str(tmp_path))
    )
    assert sorted((Path(name).name, *rest) for name, *rest in records) == [
        ("a.csv", 2, "CU1", 'Doe, "J"', "30", None, "x", None),
        ("a.csv", 5, "CU3", "n", "1", "2", "3", "4"),
        ("b.csv", 2, "CU4", "n", "a", "s", "o", "d"),
    ]
    quarantined_rows = rows_of(spark.read.parquet(str(tmp_path / "quarantined_lines")))
    assert sorted((Path(name).name, *rest) for name, *rest in quarantined_rows) == [
        ("a.csv", 4, 'CU2,"open,1', "broken_line"),
        ("c.csv", 1, "Customer_ID,Name", "rejected_file"),
        ("c.csv", 2, "CU5,n", "rejected_file"),
    ]


def test_line_numbers_are_preserved_across_input_splits(spark, setting, tmp_path):
    (tmp_path / "large.csv").write_text(
        "".join(f"line {line_no}\n" for line_no in range(1, 2001))
    )
    setting("spark.sql.files.maxPartitionBytes", "3000")
    lines_df = landed_csv.read_lines(spark, str(tmp_path)).select("line_no", "line")
    assert_same_rows(
        rows_of(lines_df), [(line_no, f"line {line_no}") for line_no in range(1, 2001)]
    )
