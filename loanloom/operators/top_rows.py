"""Deterministic deduplication by key, independent of input order and partitioning."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.schemas import quoted


def top_row_per_key(
    df: DataFrame, keys: Sequence[str], first: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the entire row that sorts highest.

    Rows are compared by the columns in ``first`` and then by the rest from left to right, with nulls lowest and strings
    in code-point order. Partial aggregation reduces a hot key to one row per task before the shuffle.
    """
    sort_columns = [
        *first,
        *(name for name in df.columns if name not in keys and name not in first),
    ]
    top_rows = df.groupBy(*keys).agg(
        F.expr(f"max(struct({', '.join(map(quoted, sort_columns))})) AS _top")
    )
    return top_rows.selectExpr(
        *(
            quoted(name) if name in keys else f"_top.{quoted(name)}"
            for name in df.columns
        )
    )
