"""Read text files as numbered lines, splitting large files into blocks and never shuffling the text."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanloom.operators.frames import aggregate
from loanloom.workspace import checkpoint


def read_numbered_lines(
    spark: SparkSession, paths: Sequence[str], recursive: bool = False
) -> DataFrame:
    """Return ``file_name``, 1-based ``line_no``, ``line`` and ``ending`` (LF, CRLF or CR) for each line.

    Lines are numbered within each block, then offset by the line count of the preceding blocks. A second scan could
    split the files differently, so they are read once and checkpointed. A file with no LF is read by a single task.
    """
    raw_df = spark.read.text(
        list(paths), lineSep="\n", recursiveFileLookup=recursive
    ).selectExpr(
        "_metadata.file_path AS file_name",
        "_metadata.file_block_start AS block",
        r"IF(endswith(value, '\r'), '\r\n', '\n') AS last_ending",
        r"IF(endswith(value, '\r'), left(value, length(value) - 1), value) AS text",
    )
    split_df = raw_df.selectExpr(
        "*", r"IF(contains(text, '\r'), split(text, '\r'), array(text)) AS pieces"
    )
    lines_df = split_df.selectExpr("*", "size(pieces) AS count").selectExpr(
        "*", "posexplode(pieces) AS (place, line)"
    )
    staged_df = checkpoint(
        lines_df.selectExpr(
            "file_name",
            "block",
            "monotonically_increasing_id() AS read_order",
            "line",
            r"IF(place + 1 < count, '\r', last_ending) AS ending",
        )
    )
    block_stats_df = aggregate(
        staged_df,
        ["file_name", "block"],
        {"lines": "count(*)", "last_read": "max(read_order)"},
    )
    offset_expr = (
        "sum(lines) OVER (PARTITION BY file_name ORDER BY block) - last_read AS shift"
    )
    # Safe to broadcast: the driver already held one entry per block to plan the scan.
    offsets_df = F.broadcast(
        checkpoint(block_stats_df.selectExpr("file_name", "block", offset_expr))
    )
    joined_df = staged_df.join(offsets_df, ["file_name", "block"])
    return joined_df.selectExpr(
        "file_name", "read_order + shift AS line_no", "line", "ending"
    )
