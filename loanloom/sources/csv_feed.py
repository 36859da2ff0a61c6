"""Parse the lines of source CSV files into records using each file's own header, accounting for every line.

Error messages never include record contents, which may contain PII.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanloom.functions.cleaning import ascii_lower
from loanloom.operators.frames import MissingColumnsError, aggregate, with_columns
from loanloom.operators.joins import lookup_join
from loanloom.schemas import ORIGIN_COLUMN, quoted
from loanloom.sources.csv_grammar import STRICT, TOLERANT, Quoting
from loanloom.sources.quoted_breaks import merge_multiline_records
from loanloom.sources.text_lines import read_numbered_lines
from loanloom.workspace import checkpoint


class MalformedFileError(ValueError):
    """Raised when a source file cannot be parsed into records."""


def malformed_lines_error(
    count: int, file_name: str, line_no: int
) -> MalformedFileError:
    return MalformedFileError(
        f"{count} lines are no whole records, first line {line_no} of {file_name}"
    )


def parse_files(
    spark: SparkSession,
    paths: Sequence[str],
    declared_columns: Sequence[str],
    line_by_line: bool = False,
) -> DataFrame:
    """Parse the files at ``paths`` with ``parse_records``. With ``line_by_line``, file lookup is recursive."""
    return parse_records(
        read_numbered_lines(spark, paths, recursive=line_by_line),
        declared_columns,
        line_by_line,
        listed=True,
    )


def parse_records(
    lines_df: DataFrame,
    declared_columns: Sequence[str],
    line_by_line: bool = False,
    listed: bool = False,
) -> DataFrame:
    """Parse non-header lines into rows with ``declared_columns`` as strings, any extra columns, and ``ORIGIN_COLUMN``.

    Header matching ignores column order and ASCII case. Empty fields become null. Missing fields also become null and
    surplus fields are dropped, with the origin's ``shape`` set to ``short`` or ``long`` respectively. A line that is
    not a valid record has only null values and a ``fault`` of ``file_rejected``, ``empty`` or ``broken``.

    By default, quoted fields may span lines, a quote inside an unquoted field is literal, undeclared columns are kept,
    and a header with missing or duplicate columns raises. Use ``line_by_line`` for files of unknown quality: lines are
    parsed independently, a stray quote invalidates its line, undeclared columns are ignored, and a file with an
    invalid header is rejected.

    Set ``listed`` if the driver listed the files. One header row per file is then small enough to broadcast, which
    avoids shuffling the lines.
    """
    if line_by_line:
        quoting = STRICT
        headers_df = checkpoint(
            read_headers(lines_df.filter("line_no = 1"), declared_columns, STRICT)
        )
        columns = dict(zip(declared_columns, declared_columns))
    else:
        quoting = TOLERANT
        headers_df = checkpoint(
            read_headers(
                _find_header_lines(lines_df, declared_columns[0]),
                declared_columns,
                TOLERANT,
            )
        )
        _require_unique_header_names(headers_df)
        columns = dict(zip(declared_columns, declared_columns)) | _undeclared_columns(
            headers_df, declared_columns
        )
        lines_df = merge_multiline_records(
            lines_df, headers_df.selectExpr("file_name", "size(header) AS width")
        )

    positions = F.when(
        F.col("accepted"),
        F.array(*(F.array_position("header", name) for name in columns)),
    ).alias("places")
    layouts_df = headers_df.select(
        "file_name",
        F.col("line_no").alias("header_no"),
        F.size("header").alias("width"),
        positions,
    )
    if listed:
        joined_df = lines_df.join(F.broadcast(layouts_df), "file_name", "left")
    else:
        # A table of lines may reference too many files to broadcast, and may be heavily skewed towards one file.
        joined_df = lookup_join(lines_df, layouts_df, ["file_name"], ["line_no"])
    data_lines_df = joined_df.filter("line_no != coalesce(header_no, 1)")
    fault_expr = f"""CASE WHEN places IS NULL THEN 'file_rejected' WHEN coalesce(line, '') = '' THEN 'empty'
                     WHEN NOT {quoting.is_record("line")} THEN 'broken' END"""
    # A generator is evaluated once, whereas a plain column would be inlined into every downstream filter on a field.
    fields_df = with_columns(data_lines_df, {"fault": fault_expr}).selectExpr(
        "*", f"stack(1, IF(fault IS NULL, {quoting.fields('line')}, NULL)) AS fields"
    )
    shape_expr = "CASE WHEN array_size(fields) < width THEN 'short' WHEN array_size(fields) > width THEN 'long' END"
    value_exprs = (
        f"nullif(get(fields, int(places[{index}]) - 1), '') AS {quoted(name)}"
        for index, name in enumerate(columns.values())
    )
    return fields_df.selectExpr(
        *value_exprs,
        f"struct(file_name, line_no, line, fault, {shape_expr} AS shape) AS {ORIGIN_COLUMN}",
    )


def require_valid_records(parsed_df: DataFrame) -> DataFrame:
    """Return only the records, for callers that do not track rejected lines. Raise on a malformed, short or long line."""
    malformed_df = parsed_df.select(f"{ORIGIN_COLUMN}.*").filter(
        "coalesce(fault, shape) IS NOT NULL AND line != ''"
    )
    count, first_location = malformed_df.selectExpr(
        "count(*)", "min(struct(file_name, line_no))"
    ).first()
    if count:
        raise malformed_lines_error(count, *first_location)
    return parsed_df.filter(f"{ORIGIN_COLUMN}.fault IS NULL").drop(ORIGIN_COLUMN)


def read_headers(
    header_lines_df: DataFrame, declared_columns: Sequence[str], quoting: Quoting
) -> DataFrame:
    """Parse each header ``line`` into ``names`` and a lowercase ``header``, and validate it against ``declared_columns``.

    A header is ``accepted`` if it has each declared column exactly once; ``missing_columns`` lists those it lacks.
    """
    names_expr = f"transform({quoting.fields('line')}, (name, place) -> IF(name = '', concat('_c', place), name))"
    declared_expr = f"array({', '.join(map(repr, sorted(declared_columns)))})"
    parsed_df = with_columns(
        header_lines_df,
        {"names": f"IF({quoting.is_record('line')}, {names_expr}, array())"},
    )
    return with_columns(
        with_columns(
            parsed_df, {"header": f"transform(names, name -> {ascii_lower('name')})"}
        ),
        {
            "accepted": f"sort_array(filter(header, name -> array_contains({declared_expr}, name))) = {declared_expr}",
            "missing_columns": f"array_join(array_except({declared_expr}, header), ',')",
        },
    )


def _find_header_lines(lines_df: DataFrame, known_column: str) -> DataFrame:
    """Return each file's first line or, if that is blank, the first line containing ``known_column``."""
    contains_column = F.lower("line").contains(known_column)
    if "_" in known_column:
        # An underscore has no case, so checking for it first avoids lowercasing lines that cannot match.
        contains_column = F.col("line").contains("_") & contains_column
    candidates_df = lines_df.filter(
        F.expr("line_no = 1 AND line != ''") | contains_column
    )
    return aggregate(
        candidates_df, ["file_name"], {"top": "min(struct(line_no, line))"}
    ).select("file_name", "top.*")


def _require_unique_header_names(headers_df: DataFrame) -> None:
    invalid_df = headers_df.filter(
        "NOT accepted OR size(array_distinct(header)) < size(header)"
    )
    first_invalid = (
        invalid_df.select("file_name", "missing_columns").orderBy("file_name").first()
    )
    if first_invalid and first_invalid.missing_columns:
        raise MissingColumnsError(
            f"the header of {first_invalid.file_name} lacks {first_invalid.missing_columns}"
        )
    if first_invalid:
        raise MalformedFileError(
            f"the header of {first_invalid.file_name} names a column twice"
        )


def _undeclared_columns(
    headers_df: DataFrame, declared_columns: Sequence[str]
) -> dict[str, str]:
    """Map the lowercase name of each undeclared column in any file to one of its original spellings."""
    names_df = headers_df.selectExpr(
        "posexplode(arrays_zip(header, names)) AS (place, name)"
    ).select("place", "name.*")
    columns = aggregate(
        names_df, ["header"], {"place": "min(place)", "spelling": "min(names)"}
    ).collect()
    sorted_columns = sorted(columns, key=lambda column: (column.place, column.header))
    return {
        column.header: column.spelling
        for column in sorted_columns
        if column.header not in declared_columns
    }
