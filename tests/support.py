"""Test helpers for writing small tables and comparing results regardless of row order."""

from __future__ import annotations

import csv
import math
from contextlib import contextmanager
from datetime import date
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from loanloom.schemas import (
    ATTRIBUTES,
    FEEDS,
    LANDED_LINES_SCHEMA,
    LOAN_OUTCOMES_SCHEMA,
    LOAN_RESENDS_SCHEMA,
    to_ddl,
)
from loanloom.snapshots import month_starts
from loanloom.sources.snapshot_table import SnapshotTable

SUMMER_SNAPSHOTS = month_starts("2023-05-01", "2023-07-01")
SOURCE_SCHEMAS = {
    **{feed.delivered_as: feed.raw for feed in FEEDS},
    **{f"{feed.delivered_as}_second": feed.raw for feed in FEEDS},
    "customer_attributes_second": ATTRIBUTES.raw | {"desk": "string"},
    "loan_resends": LOAN_RESENDS_SCHEMA,
    "loan_outcomes": LOAN_OUTCOMES_SCHEMA,
    "attribute_csv_lines": LANDED_LINES_SCHEMA,
}

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "float": pa.float32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int"}


def make_arrow_table(rows, schema):
    """Build an Arrow table from dict rows, filling missing columns with null."""
    return pa.Table.from_pylist(
        list(rows),
        pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in schema.items()}),
    )


def make_df(spark, rows, schema):
    return spark.createDataFrame(make_arrow_table(rows, schema), to_ddl(schema))


def write_tables(folder, tables):
    """Write every source table to ``folder`` as Parquet. Tables missing from ``tables`` are written empty."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    for name, schema in SOURCE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema),
            Path(folder) / f"{name}.parquet",
        )
    return str(folder)


def write_csv_feeds(folder, tables):
    """Write the four feeds as CSV, with title-case headers to mimic typical source systems."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    for feed in FEEDS:
        with open(
            Path(folder) / f"{feed.delivered_as}.csv", "w", newline="", encoding="utf-8"
        ) as file:
            writer = csv.writer(file, lineterminator="\n", quoting=csv.QUOTE_ALL)
            writer.writerow(name.title() for name in feed.raw)
            writer.writerows(
                [row.get(name) for name in feed.raw]
                for row in tables[feed.delivered_as]
            )
    return str(folder)


def connect_duckdb(folder):
    """Return a DuckDB connection with a view for each Parquet table in ``folder``."""
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        connection.execute(
            f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection


def rows_of(df):
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def collect_column(df, column):
    return df.select(column).toArrow().column(0).to_pylist()


def _row_sort_key(row):
    exact_values = [
        (value is not None, value)
        for value in row
        if not isinstance(value, float) and value is not None
    ]
    null_mask = [value is None for value in row]
    return (
        null_mask,
        exact_values,
        [float(f"{value:.9g}") for value in row if isinstance(value, float)],
    )


def _values_match(found, wanted):
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted


def assert_same_rows(found, wanted):
    """Assert that rows match in any order, including duplicates, with a tolerance for float summation order."""
    assert len(found) == len(wanted), f"{len(found)} rows instead of {len(wanted)}"
    for actual, expected in zip(
        sorted(found, key=_row_sort_key), sorted(wanted, key=_row_sort_key)
    ):
        assert len(actual) == len(expected) and all(
            map(_values_match, actual, expected)
        ), f"found {actual}, wanted {expected}"


def assert_matches_sql(df, query, folder):
    """Assert that ``df`` has the same schema and rows as ``query`` run in DuckDB over the tables in ``folder``."""
    expected = connect_duckdb(folder).sql(query)
    expected_types = (
        _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    )
    assert df.dtypes == list(zip(expected.columns, expected_types))
    assert_same_rows(rows_of(df), expected.fetchall())


def get_file_mtimes(folder):
    """Return modification times keyed by relative path, for detecting which files a job changed."""
    files = filter(Path.is_file, Path(folder).rglob("*"))
    return {str(path.relative_to(folder)): path.stat().st_mtime_ns for path in files}


def changed_files(before, after):
    return {
        name
        for name in before.keys() | after.keys()
        if before.get(name) != after.get(name)
    }


def get_changed_partitions(store, before):
    """Return the (table, snapshot) partitions with files added, removed or rewritten since ``before``."""
    changed_paths = (
        Path(name).parts
        for name in changed_files(before, get_file_mtimes(store.folder.path))
    )
    table_paths = (
        parts
        for parts in changed_paths
        if parts[0] in ("bronze", "silver", "gold", "late") and "=" in parts[2]
    )
    return {
        (f"{parts[0]}/{parts[1]}", date.fromisoformat(parts[2].split("=")[1]))
        for parts in table_paths
    }


def read_all_files_as_text(folder):
    """Return the distinct values in all CSV and Parquet files under ``folder``, including orphaned files."""
    values = set()
    for path in Path(folder).rglob("*.parquet"):
        values.update(
            value
            for column in pq.ParquetFile(path).read().columns
            for value in column.to_pylist()
        )
    for path in Path(folder).rglob("*.csv"):
        with open(path, newline="", encoding="utf-8") as file:
            values.update(value for record in csv.reader(file) for value in record)
    return values


@contextmanager
def stop_before_marker(monkeypatch, doomed):
    """Inject and expect a failure after the files of table ``doomed`` are swapped in, before its marker is written."""
    original_finish = SnapshotTable._finish

    def finish_or_fail(table, *args):
        if table.folder.path == doomed.folder.path:
            raise ConnectionError
        original_finish(table, *args)

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(SnapshotTable, "_finish", finish_or_fail)
        yield


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
