"""Tests for writing multiple monthly partitions in one job. All test data is synthetic."""

from __future__ import annotations

from pyspark.sql import DataFrameWriter

from loanloom.sources.partitions import unsorted_writes
from loanloom.sources.snapshot_table import SnapshotTable
from tests.support import SUMMER_SNAPSHOTS, collect_column

MAX_FILE_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"


def test_interleaved_months_are_written_without_a_sort(spark, tmp_path, monkeypatch):
    writer_limits = []
    original_save = DataFrameWriter.save

    def spy_save(writer, path):
        writer_limits.append(int(spark.conf.get(MAX_FILE_WRITERS_KEY)))
        original_save(writer, path)

    monkeypatch.setattr(DataFrameWriter, "save", spy_save)
    table = SnapshotTable(
        spark, str(tmp_path), {"id": "bigint", "snapshot_date": "date"}
    )
    month_expr = f"add_months('{SUMMER_SNAPSHOTS[0]}', int(id % 3)) AS snapshot_date"
    df = spark.range(300, numPartitions=1).selectExpr("id", month_expr)
    assert table.replace(df, SUMMER_SNAPSHOTS) == dict.fromkeys(SUMMER_SNAPSHOTS, 100)
    assert sorted(collect_column(table.read(), "id")) == list(range(300))
    assert writer_limits == [36] and len(list(tmp_path.glob("*/*.parquet"))) == 3
    assert spark.conf.get(MAX_FILE_WRITERS_KEY, None) is None


def test_unsorted_writes_is_reentrant_and_preserves_explicit_writer_limit(spark):
    with unsorted_writes(spark):
        with unsorted_writes(spark):
            pass
        assert spark.conf.get(MAX_FILE_WRITERS_KEY) == "36"
    assert spark.conf.get(MAX_FILE_WRITERS_KEY, None) is None

    custom_session = spark.newSession()
    custom_session.conf.set(MAX_FILE_WRITERS_KEY, 0)
    with unsorted_writes(custom_session):
        assert custom_session.conf.get(MAX_FILE_WRITERS_KEY) == "0"
    assert custom_session.conf.get(MAX_FILE_WRITERS_KEY) == "0"
