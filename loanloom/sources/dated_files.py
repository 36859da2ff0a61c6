"""Read a table stored as one date-suffixed CSV or Parquet entry per month, where column types may vary by month."""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from loanloom.functions.parsing import parse_as_type
from loanloom.operators.frames import (
    MissingColumnsError,
    aggregate,
    conform_columns,
    create_empty_df,
    with_columns,
    union_all,
)
from loanloom.schemas import ORIGIN_COLUMN, Schema, to_ddl, quoted
from loanloom.snapshots import parse_snapshot
from loanloom.sources.csv_feed import malformed_lines_error, parse_files
from loanloom.sources.files import Folder
from loanloom.workspace import run_concurrently

_DATE_SUFFIX_PATTERN = r"_([0-9]{4}_[0-9]{2}_[0-9]{2})\.(?:csv|parquet)"
# A row's source file path and, if the record is malformed, its line number.
_SOURCE_COLUMNS = ("_path", "_fault")


class DatedFilesError(ValueError):
    """Raised when monthly entries are missing, or are inconsistent with their file names or with each other."""


@dataclass(frozen=True)
class Entry:
    """Read statistics for one month's file or folder. ``converted`` maps each cast column to its source type."""

    rows: int
    converted: dict[str, str]
    unreadable_values: int


@dataclass(frozen=True)
class DatedTable:
    rows: DataFrame
    entries: dict[date, Entry]


def read_dated_table(
    spark: SparkSession, path: str, schema: Schema, file_format: str
) -> DatedTable:
    """Read all entries in a folder whose names end in ``_yyyy_MM_dd.<file_format>`` into a single schema.

    Columns are matched case-insensitively and cast to their declared types; undeclared columns become strings. No
    cleaning is applied: values that fail to cast become null and are counted. Raises on a missing column, a malformed
    CSV line, or a ``snapshot_date`` that differs from its entry's date. A missing folder yields an empty table.
    """
    paths = _entries(Folder(spark, path), file_format)
    if not paths:
        return DatedTable(create_empty_df(spark, schema), {})
    typed_dfs, source_types_by_snapshot = [], {}
    for snapshots, source_df in (_scan_csv if file_format == "csv" else _scan_parquet)(
        spark, paths, schema
    ):
        df, source_types = _cast_to_schema(conform_columns(source_df, schema), schema)
        typed_dfs.append(df)
        source_types_by_snapshot |= dict.fromkeys(snapshots, source_types)

    df = union_all(typed_dfs)
    totals = _totals_per_entry(df).collect()
    if malformed_entries := [entry for entry in totals if entry.faults]:
        raise malformed_lines_error(
            sum(entry.faults for entry in malformed_entries),
            *min(entry.first_fault for entry in malformed_entries),
        )
    entries = {
        snapshot: Entry(0, source_types_by_snapshot[snapshot], 0) for snapshot in paths
    }
    for snapshot, row_count, cast_failure_count, date_mismatch_count, *_ in totals:
        if date_mismatch_count:
            raise DatedFilesError(
                f"{date_mismatch_count} rows of {paths[snapshot]} are not dated {snapshot}"
            )
        entries[snapshot] = Entry(
            row_count, source_types_by_snapshot[snapshot], cast_failure_count
        )
    return DatedTable(df.drop(*_SOURCE_COLUMNS, "_unreadable"), entries)


def _totals_per_entry(df: DataFrame) -> DataFrame:
    """Compute each entry's validation counts in one pass, pre-aggregating by file to avoid parsing every row's path."""
    agg_exprs = {
        "rows": "count(*)",
        "lost": "sum(_unreadable)",
        "faults": "count(_fault)",
        "line_no": "min(_fault)",
    }
    entry_date_expr = f"to_date(regexp_extract(_path, r'{_DATE_SUFFIX_PATTERN}(?:/[^/]*)?$', 1), 'yyyy_MM_dd')"
    return aggregate(
        with_columns(
            aggregate(df, ["_path", "snapshot_date"], agg_exprs),
            {"entry": entry_date_expr},
        ),
        ["entry"],
        {
            "rows": "sum(rows)",
            "lost": "sum(lost)",
            "strays": "sum(IF(snapshot_date <=> entry, 0, rows))",
            "faults": "sum(faults)",
            "first_fault": "min(struct(_path, line_no)) FILTER (WHERE faults > 0)",
        },
    )


def _entries(folder: Folder, file_format: str) -> dict[date, str]:
    paths: dict[date, str] = {}
    for name in folder.glob(f"[^_.]*.{file_format}"):
        if date_match := re.search(rf"{_DATE_SUFFIX_PATTERN}\Z", name):
            snapshot = parse_snapshot(date_match[1].replace("_", "-"))
            if snapshot in paths:
                raise DatedFilesError(f"{folder.path} has two entries for {snapshot}")
            paths[snapshot] = folder / name
    return paths


def _scan_csv(
    spark: SparkSession, paths: dict[date, str], schema: Schema
) -> list[tuple[list[date], DataFrame]]:
    parsed_df = parse_files(spark, list(paths.values()), list(schema))
    fault_expr = f"IF(coalesce({ORIGIN_COLUMN}.fault, {ORIGIN_COLUMN}.shape) IS NULL, NULL, {ORIGIN_COLUMN}.line_no) AS _fault"
    df = parsed_df.filter(f"{ORIGIN_COLUMN}.line != ''").selectExpr(
        "*", f"{ORIGIN_COLUMN}.file_name AS _path", fault_expr
    )
    return [(list(paths), df.drop(ORIGIN_COLUMN))]


def _scan_parquet(
    spark: SparkSession, paths: dict[date, str], schema: Schema
) -> list[tuple[list[date], DataFrame]]:
    """Group the months by the schema in their Parquet footers and return one scan per group."""
    snapshots_by_ddl = defaultdict(list)
    for snapshot, dtypes in zip(
        paths,
        run_concurrently(
            spark, lambda path: spark.read.parquet(path).dtypes, paths.values()
        ),
    ):
        missing_columns = [
            name
            for name in schema
            if name not in {column.lower() for column, _ in dtypes}
        ]
        if missing_columns:
            raise MissingColumnsError(f"{paths[snapshot]} lacks {missing_columns}")
        snapshots_by_ddl[to_ddl(dict(dtypes))].append(snapshot)
    scans = (
        (snapshots, spark.read.schema(ddl).parquet(*map(paths.get, snapshots)))
        for ddl, snapshots in snapshots_by_ddl.items()
    )
    source_exprs = "_metadata.file_path AS _path", "bigint(NULL) AS _fault"
    return [(snapshots, df.selectExpr("*", *source_exprs)) for snapshots, df in scans]


def _cast_to_schema(df: DataFrame, schema: Schema) -> tuple[DataFrame, dict[str, str]]:
    """Cast columns to their declared types and return the result with the source type of each cast column.

    The result keeps ``_SOURCE_COLUMNS`` and adds ``_unreadable``, the number of cast failures in each row.
    """
    column_exprs, source_types = {}, {}
    for name, source_type in df.drop(*_SOURCE_COLUMNS).dtypes:
        target_type, column_exprs[name] = schema.get(name, "string"), quoted(name)
        if source_type != target_type:
            needs_parsing = source_type == "string" and target_type != "double"
            column_exprs[name] = (
                parse_as_type(quoted(name), target_type)
                if needs_parsing
                else f"try_cast({quoted(name)} AS {target_type})"
            )
            source_types[name] = source_type
    failure_exprs = [
        f"int({quoted(name)} IS NOT NULL AND {column_exprs[name]} IS NULL)"
        for name in source_types
    ]
    typed_df = df.selectExpr(
        *(f"{expr} AS {quoted(name)}" for name, expr in column_exprs.items()),
        *_SOURCE_COLUMNS,
        f"{' + '.join(failure_exprs) or 0} AS _unreadable",
    )
    return typed_df, source_types
