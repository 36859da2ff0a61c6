"""Data quality checks on raw and bronze feed rows, before any cleaning."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from loanloom.functions.parsing import as_date, parse_as_type, infer_narrowest_type
from loanloom.layers.bronze import empty_text_as_null, exclusion_reason_expr
from loanloom.operators.frames import (
    aggregate,
    with_columns,
    with_columns_wide,
    create_literal_df,
    union_all,
)
from loanloom.schemas import Feed
from loanloom.snapshots import Snapshots, in_snapshots
from loanloom.workspace import run_concurrently

Tables = Mapping[Feed, DataFrame]


def rejected_rows(raw_df: DataFrame, snapshots: Snapshots) -> DataFrame:
    """Return the rows excluded from bronze, with all their columns and a ``reason`` derived from the snapshot date."""
    reason_expr = exclusion_reason_expr("snapshot_date", "parsed_date", snapshots)
    parsed_df = with_columns(
        empty_text_as_null(raw_df), {"parsed_date": as_date("snapshot_date")}
    )
    rejected_df = parsed_df.filter(
        f"({in_snapshots(snapshots, 'parsed_date')}) IS NOT TRUE"
    )
    return with_columns(rejected_df, {"reason": reason_expr}).drop("parsed_date")


def quarantine_rejects(
    raw_tables: Tables, snapshots: Snapshots, output_dir: str
) -> DataFrame:
    """Overwrite ``<output_dir>/rejected_<feed>`` with each feed's rejects and return their IDs, reasons and raw dates."""
    spark = next(iter(raw_tables.values())).sparkSession

    def quarantine_feed(feed: Feed) -> DataFrame:
        rejected_df = rejected_rows(raw_tables[feed], snapshots)
        path = f"{output_dir}/rejected_{feed.name}"
        rejected_df.write.mode("overwrite").parquet(path)
        loan_id_expr = (
            "loan_id" if "loan_id" in feed.types else "string(NULL) AS loan_id"
        )
        report_exprs = (
            f"'{feed.name}' AS source",
            "reason",
            "customer_id",
            loan_id_expr,
            "snapshot_date AS raw_date",
        )
        return (
            spark.read.schema(rejected_df.schema)
            .parquet(path)
            .selectExpr(*report_exprs)
        )

    return union_all(run_concurrently(spark, quarantine_feed, raw_tables))


def _count_column_values(
    feed: Feed,
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    value_expr: str,
) -> DataFrame:
    """Count each distinct result of ``value_expr`` per column and ``keys``, as ``copies``.

    ``value_expr`` is a SQL expression that refers to each cell as ``value``. Columns are grouped by position and only
    named after the aggregation, which is much faster than grouping by name.
    """
    exploded_df = df.selectExpr(
        *keys, f"posexplode(array({', '.join(columns)})) AS (place, value)"
    )
    counts_df = aggregate(
        with_columns(exploded_df, {"value": value_expr}),
        [*keys, "place", "value"],
        {"copies": "count(*)"},
    )
    names_expr = f"array({', '.join(map(repr, columns))})"
    return with_columns(
        counts_df, {"source": f"'{feed.name}'", "column_name": f"{names_expr}[place]"}
    ).drop("place")


def inferred_types(bronze_tables: Tables) -> DataFrame:
    """Return the inferred type of each column per snapshot, with the number of values of each type.

    A column whose inferred type differs between months would cause schema drift without a declared schema.
    """
    type_count_dfs = []
    for feed, df in bronze_tables.items():
        columns = [name for name in feed.types if name != "snapshot_date"]
        type_count_dfs.append(
            _count_column_values(
                feed, df, ["snapshot_date"], columns, infer_narrowest_type("value")
            )
        )

    keys = ["source", "snapshot_date", "column_name"]
    dtypes = ("null", "int", "float", "date", "text")
    count_exprs = {
        f"{dtype}_values": f"sum(IF(value = '{dtype}', copies, 0))" for dtype in dtypes
    }
    inferred_type_expr = """
        CASE WHEN text_values > 0 OR int_values + float_values + date_values = 0 THEN 'string'
             WHEN date_values > 0 THEN IF(int_values + float_values = 0, 'date', 'string')
             WHEN float_values > 0 THEN 'float'
             ELSE 'int' END AS inferred_type"""
    return aggregate(union_all(type_count_dfs), keys, count_exprs).selectExpr(
        *keys, inferred_type_expr, *count_exprs
    )


def cast_failures(bronze_tables: Tables) -> DataFrame:
    """Count the nulls and cast failures in each numeric or date column, and report the most frequent invalid value.

    Valid values are replaced with an empty string before grouping, so only the invalid strings are shuffled.
    """
    keys = ["source", "column_name"]
    declared_columns, value_count_dfs = [], []
    for feed, df in bronze_tables.items():
        declared_columns += [
            (feed.name, name, dtype) for name, dtype in feed.parsed.items()
        ]
        # The empty string is a safe sentinel for valid values, because bronze never contains one.
        invalid_value_exprs = {
            name: f"IF({parse_as_type(name, dtype)} IS NULL, {name}, '')"
            for name, dtype in feed.parsed.items()
        }
        value_count_dfs.append(
            _count_column_values(
                feed,
                with_columns_wide(df, invalid_value_exprs),
                [],
                list(invalid_value_exprs),
                "value",
            )
        )

    totals_df = aggregate(
        union_all(value_count_dfs),
        keys,
        {
            "row_count": "sum(copies)",
            "null_values": "sum(copies) FILTER (WHERE value IS NULL)",
            "unreadable_values": "sum(copies) FILTER (WHERE value != '')",
            "top": "min(struct(-copies AS rarity, value)) FILTER (WHERE value != '')",
        },
    )
    columns_df = create_literal_df(
        totals_df.sparkSession,
        declared_columns,
        dict.fromkeys([*keys, "declared_type"], "string"),
    )
    report_df = with_columns(
        columns_df.join(totals_df, keys, "left"),
        {"top_unreadable": "top.value", "top_count": "-top.rarity"},
    )
    return report_df.drop("top").fillna(0)


def find_duplicate_keys(bronze_tables: Tables) -> DataFrame:
    """Find duplicate loan or customer IDs within a snapshot, distinguishing conflicting rows from exact duplicates."""
    report_dfs = []
    for feed, df in bronze_tables.items():
        variants_df = aggregate(
            df.filter(f"{feed.entity} IS NOT NULL"),
            list(feed.types),
            {"copies": "count(*)"},
        )
        key_counts_df = aggregate(
            variants_df,
            [feed.entity, "snapshot_date"],
            {"row_count": "sum(copies)", "variants": "count(*)"},
        )
        report_dfs.append(
            key_counts_df.filter("row_count > 1").selectExpr(
                f"'{feed.name}' AS source",
                f"{feed.entity} AS entity_id",
                "snapshot_date",
                "row_count",
                "variants",
                "variants > 1 AS is_conflict",
            )
        )
    return union_all(report_dfs)
