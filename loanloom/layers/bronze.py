"""Bronze layer: raw feed rows assigned to snapshots, with string values left uncleaned."""

from __future__ import annotations

from itertools import groupby
from os.path import commonprefix

from pyspark.sql import DataFrame

from loanloom.functions.cleaning import null_if_empty
from loanloom.functions.parsing import as_date
from loanloom.schemas import ORIGIN_COLUMN, quoted
from loanloom.snapshots import Snapshots, in_snapshots


def _empty_to_null_exprs(raw_df: DataFrame) -> dict[str, str]:
    """Build expressions that convert empty strings to null in any feed format, since CSV cannot distinguish them."""
    columns = ((name, dtype) for name, dtype in raw_df.dtypes if name != ORIGIN_COLUMN)
    return {
        name: null_if_empty(quoted(name)) if dtype == "string" else quoted(name)
        for name, dtype in columns
    }


def _project(df: DataFrame, column_exprs: dict[str, str]) -> DataFrame:
    return df.selectExpr(
        *(f"{expr} AS {quoted(name)}" for name, expr in column_exprs.items())
    )


def empty_text_as_null(raw_df: DataFrame) -> DataFrame:
    return _project(raw_df, _empty_to_null_exprs(raw_df))


def _snapshot_date_predicate(snapshots: Snapshots) -> str:
    """Build a SQL predicate that matches the raw date string against ``snapshots``.

    The first half is a substring filter that is pushed down to Parquet to skip the row groups of other months. The
    second half only has to parse dates in non-standard formats.
    """
    iso_dates = sorted({snapshot.isoformat() for snapshot in snapshots})
    if not iso_dates:
        return "false"
    prefixes = (
        commonprefix(list(year_dates))
        for _, year_dates in groupby(iso_dates, key=lambda date: date[:4])
    )
    pushdown_filter = " OR ".join(
        f"contains(snapshot_date, '{prefix}')" for prefix in prefixes
    )
    exact_match = f"snapshot_date IN ({', '.join(map(repr, iso_dates))})"
    return f"({pushdown_filter}) AND ({exact_match} OR {in_snapshots(snapshots, as_date('snapshot_date'))})"


def filter_to_snapshots(raw_df: DataFrame, snapshots: Snapshots) -> DataFrame:
    """Keep rows dated exactly on one of ``snapshots`` and cast ``snapshot_date`` to a date.

    Duplicates and null ids are kept. Rows with any other date, or a missing or malformed one, are dropped.
    """
    column_exprs = _empty_to_null_exprs(raw_df)
    column_exprs["snapshot_date"] = f"try_cast({column_exprs['snapshot_date']} AS date)"
    return _project(raw_df.filter(_snapshot_date_predicate(snapshots)), column_exprs)


def exclusion_reason_expr(raw_date: str, parsed_date: str, snapshots: Snapshots) -> str:
    """Build a SQL expression for the reason a row's date excludes it from ``snapshots``, or null if it is included."""
    return f"""
        CASE WHEN {raw_date} IS NULL THEN 'missing'
             WHEN {parsed_date} IS NULL THEN 'malformed'
             WHEN day({parsed_date}) != 1 THEN 'not_month_start'
             WHEN NOT {in_snapshots(snapshots, parsed_date)} THEN 'out_of_range' END"""
