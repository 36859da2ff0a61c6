"""Validate landed CSV files before building a store from them, tracing each error to its file and line."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from loanloom.operators.frames import aggregate, with_columns
from loanloom.schemas import LANDED_LINES_SCHEMA, ORIGIN_COLUMN
from loanloom.sources.csv_feed import parse_records, read_headers
from loanloom.sources.csv_grammar import STRICT
from loanloom.sources.text_lines import read_numbered_lines

_LINE_ERROR_EXPR = f"CASE WHEN coalesce(line, '') = '' THEN 'empty' WHEN NOT {STRICT.is_record('line')} THEN 'broken' END"


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read the files under ``folder`` as ``file_name``, ``line_no`` and ``line``."""
    return read_numbered_lines(spark, [folder], recursive=True).select(
        *LANDED_LINES_SCHEMA
    )


def load_lines(
    lines_df: DataFrame, columns: Sequence[str], output_dir: str
) -> DataFrame:
    """Return valid records, and write malformed lines and rejected files to ``<output_dir>/quarantined_lines``."""
    parsed_df = parse_records(lines_df, columns, line_by_line=True).select(
        f"{ORIGIN_COLUMN}.*", *columns
    )
    reason_expr = "IF(fault = 'broken', 'broken_line', 'rejected_file') AS reason"
    bad_lines_df = parsed_df.filter("fault != 'empty'").selectExpr(
        *LANDED_LINES_SCHEMA, reason_expr
    )
    bad_headers_df = read_headers(
        lines_df.filter("line_no = 1"), columns, STRICT
    ).filter("NOT accepted")
    quarantined_df = bad_lines_df.unionByName(
        bad_headers_df.selectExpr(*LANDED_LINES_SCHEMA, "'rejected_file' AS reason")
    )
    quarantined_df.write.mode("overwrite").parquet(f"{output_dir}/quarantined_lines")
    return parsed_df.filter("fault IS NULL").select("file_name", "line_no", *columns)


def validate_files(lines_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per file with its header status, missing columns and line counts by category.

    Lines are pre-aggregated before comparison with the header, so data lines are never shuffled, even for large files.
    """
    classified_df = with_columns(
        lines_df, {"is_header": "line_no = 1", "fault": _LINE_ERROR_EXPR}
    )
    field_count_expr = f"IF(fault IS NULL, size({STRICT.fields('line')}), NULL)"
    line_counts_df = aggregate(
        with_columns(
            classified_df,
            {"width": field_count_expr, "line": "IF(is_header, line, NULL)"},
        ),
        ["file_name", "is_header", "line", "fault", "width"],
        {"lines": "count(*)"},
    )
    conditions = {
        "empty_lines": "fault = 'empty'",
        "broken_lines": "fault = 'broken'",
        "short_lines": "width < size(header)",
        "long_lines": "width > size(header)",
        "good_lines": "width = size(header)",
    }
    return aggregate(
        read_headers(
            with_columns(
                line_counts_df, {"line": "max(line) OVER (PARTITION BY file_name)"}
            ),
            columns,
            STRICT,
        ),
        ["file_name", "accepted", "missing_columns"],
        {
            "body_lines": "sum(IF(is_header, 0, lines))",
            **{
                name: f"sum(IF(accepted AND NOT is_header AND {cond}, lines, 0))"
                for name, cond in conditions.items()
            },
        },
    )
