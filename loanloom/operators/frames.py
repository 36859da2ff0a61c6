"""DataFrame helpers for conforming columns, wide projections, unpivoting and small literal tables."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanloom.schemas import Schema, to_ddl, quoted
from loanloom.snapshots import Snapshots


class MissingColumnsError(ValueError):
    """Raised when a table is missing declared or requested columns."""


def require_columns(df: DataFrame, names: Iterable[str]) -> None:
    present = {name.lower() for name in df.columns}
    missing = [name for name in names if name.lower() not in present]
    if missing:
        raise MissingColumnsError(f"missing columns {missing}; found {df.columns}")


def conform_columns(df: DataFrame, declared: Iterable[str]) -> DataFrame:
    """Put the declared columns first, in their declared order and case, followed by any extra columns."""
    declared = list(declared)
    if df.columns[: len(declared)] == declared:
        return df
    require_columns(df, declared)
    declared_lower = {name.lower() for name in declared}
    extra_columns = [
        quoted(name) for name in df.columns if name.lower() not in declared_lower
    ]
    return df.selectExpr(
        *(f"{quoted(name)} AS {quoted(name)}" for name in declared), *extra_columns
    )


def with_columns(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Add or replace columns using SQL expressions, in a single projection."""
    return df.withColumns(
        {name: F.expr(expression) for name, expression in expressions.items()}
    )


def with_columns_wide(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Add or replace columns like ``with_columns``, optimised for many long expressions.

    Spark codegen would inline them all into one method too large for the JVM to JIT-compile, which runs at less than
    half the speed. Repeating each expression triggers subexpression elimination, so it runs once in its own method.
    """
    return with_columns(
        df, {name: f"greatest({expr}, {expr})" for name, expr in expressions.items()}
    )


def aggregate(
    df: DataFrame, keys: Sequence[str], measures: Mapping[str, str]
) -> DataFrame:
    """Group by ``keys`` and compute named SQL aggregates."""
    return df.groupBy(*keys).agg(
        *(F.expr(f"{measure} AS {quoted(name)}") for name, measure in measures.items())
    )


def melt(
    df: DataFrame, ids: Sequence[str], columns: Sequence[str], dtype: str
) -> DataFrame:
    """Unpivot ``columns`` into ``column_name`` and ``value``, casting values to ``dtype``. Nulls are kept."""
    typed = df.selectExpr(
        *ids,
        *(f"CAST({quoted(name)} AS {dtype}) AS {quoted(name)}" for name in columns),
    )
    return typed.unpivot(list(ids), None, "column_name", "value")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def create_empty_df(spark: SparkSession, schema: Schema) -> DataFrame:
    return spark.range(0).selectExpr(
        *(f"CAST(NULL AS {dtype}) AS {quoted(name)}" for name, dtype in schema.items())
    )


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: Schema
) -> DataFrame:
    """Create a small DataFrame, such as a calendar or run report, from local rows without using a Python worker."""
    columns = list(zip(*rows))
    if not columns:
        return create_empty_df(spark, schema)
    return spark.createDataFrame(
        pa.table(dict(zip(schema, map(list, columns)))), to_ddl(schema)
    )


def fill_missing_snapshots(
    monthly: DataFrame, snapshots: Snapshots, zero_fill_columns: Sequence[str]
) -> DataFrame:
    """Add a row for each snapshot missing from a per-snapshot table, so that empty months are included."""
    calendar = create_literal_df(
        monthly.sparkSession,
        [(snapshot,) for snapshot in snapshots],
        {"snapshot_date": "date"},
    )
    return calendar.join(monthly, "snapshot_date", "left").fillna(
        0, list(zero_fill_columns)
    )


def fill_missing_column_rows(
    report: DataFrame, columns: Sequence[str], zero_fill_columns: Sequence[str]
) -> DataFrame:
    """Add a row for each ``column_name`` that is missing from a per-column report because it had no values."""
    names = create_literal_df(
        report.sparkSession, [(name,) for name in columns], {"column_name": "string"}
    )
    return names.join(report, "column_name", "left").fillna(0, list(zero_fill_columns))
