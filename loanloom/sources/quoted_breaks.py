"""Reassemble CSV records with line breaks in quoted fields, without letting an unclosed quote consume later records.

A sequential parser treats everything after an opening quote as one field and must read the whole file in one task.
This module first classifies each line independently. A line that ends inside quotes is then combined with the lines up
to the next one that cannot continue the quoted field, and the candidate is accepted only if it is a valid record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from loanloom.operators.frames import aggregate, with_columns
from loanloom.operators.joins import lookup_join
from loanloom.sources.csv_grammar import TOLERANT, apparent_field_count
from loanloom.workspace import checkpoint

MAX_RECORD_LINES = 10_000

_LINE_KEY = ["file_name", "line_no"]
_LINE_BUCKET_EXPR = f"(line_no DIV {MAX_RECORD_LINES})"


def merge_multiline_records(
    lines_df: DataFrame, header_widths_df: DataFrame
) -> DataFrame:
    """Merge each multiline record from ``read_numbered_lines`` into one ``line``, keeping its first line number.

    ``header_widths_df`` has each file's header field count as ``width``. Lines are not merged if the result has invalid
    quoting, has the wrong field count or exceeds ``MAX_RECORD_LINES``, or if two of them look like complete records.
    """
    single_lines_df = lines_df.select(*_LINE_KEY, "line")
    stays_in_quotes = TOLERANT.ends_inside_quotes("""concat('"', line)""")
    boundaries_df = lines_df.filter(
        f"""contains(line, '"') AND NOT {stays_in_quotes}"""
    ).selectExpr(*_LINE_KEY, f"{TOLERANT.ends_inside_quotes('line')} AS opens")
    open_quote_buckets_df = checkpoint(
        boundaries_df.filter("opens")
        .selectExpr("file_name", f"{_LINE_BUCKET_EXPR} AS stretch")
        .distinct()
    )
    if open_quote_buckets_df.isEmpty():
        return single_lines_df

    records_df = _filter_valid_records(
        checkpoint(
            _build_candidate_records(lines_df, boundaries_df, open_quote_buckets_df)
        ),
        header_widths_df,
    )
    merged_keys_df = records_df.selectExpr(
        "file_name", "explode(sequence(line_no, last_no)) AS line_no"
    )
    return single_lines_df.join(merged_keys_df, _LINE_KEY, "left_anti").unionByName(
        records_df.drop("last_no")
    )


def _build_candidate_records(
    lines_df: DataFrame, boundaries_df: DataFrame, open_quote_buckets_df: DataFrame
) -> DataFrame:
    """Collect ``parts`` from each opening line to the next boundary, sorting at most two buckets of a file together."""
    bucketed_df = boundaries_df.selectExpr(
        "*", f"explode(array({_LINE_BUCKET_EXPR}, {_LINE_BUCKET_EXPR} - 1)) AS stretch"
    )
    next_boundary_expr = (
        "lead(line_no) OVER (PARTITION BY file_name, stretch ORDER BY line_no)"
    )
    spans_df = with_columns(
        bucketed_df.join(open_quote_buckets_df, ["file_name", "stretch"]),
        {"last_no": next_boundary_expr},
    ).filter(
        f"opens AND stretch = {_LINE_BUCKET_EXPR} AND last_no - line_no < {MAX_RECORD_LINES}"
    )
    span_lines_df = spans_df.selectExpr(
        "file_name",
        "line_no AS first_no",
        "last_no",
        "explode(sequence(line_no, last_no)) AS line_no",
    )
    parts_expr = "sort_array(collect_list(struct(line_no, line, IF(line_no < last_no, ending, '') AS ending)))"
    candidates_df = aggregate(
        span_lines_df.join(lines_df, _LINE_KEY),
        ["file_name", "first_no", "last_no"],
        {"parts": parts_expr},
    )
    return candidates_df.withColumnRenamed("first_no", "line_no")


def _filter_valid_records(
    candidates_df: DataFrame, header_widths_df: DataFrame
) -> DataFrame:
    joined_df = with_columns(
        lookup_join(candidates_df, header_widths_df, ["file_name"], ["line_no"]),
        {
            "line": "array_join(transform(parts, part -> concat(part.line, part.ending)), '')"
        },
    )
    complete_part_count = (
        f"size(filter(parts, part -> {apparent_field_count('part.line')} = width))"
    )
    is_valid = f"{TOLERANT.is_record('line')} AND {apparent_field_count('line')} = width AND {complete_part_count} < 2"
    records_df = checkpoint(
        joined_df.filter(is_valid).select(*_LINE_KEY, "last_no", "line")
    )
    # The line that ends one record cannot begin another.
    return records_df.join(
        records_df.selectExpr("file_name", "last_no AS line_no"), _LINE_KEY, "left_anti"
    )
