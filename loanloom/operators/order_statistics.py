"""Exact quantiles and ranks without sorting a whole group in one task.

Values are assigned to narrow logarithmic buckets. Cumulative counts give each bucket's rank offset, so only the
distinct values within a bucket are sorted together. Duplicate values are pre-aggregated before any shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.operators.frames import aggregate, with_columns


def _bucket(value: str, per_doubling: int) -> str:
    """Build an order-preserving bucket expression for finite values. Adding 1100 keeps log2 of any double positive."""
    return f"IF({value} = 0, 0L, bigint(signum({value})) * ceil((log2(abs({value})) + 1100) * {per_doubling}))"


def _bucket_offsets(
    bucketed: DataFrame, group_keys: Sequence[str], weight: str
) -> DataFrame:
    """Compute each bucket's count (``_rows``), offset within its group (``_before``) and group total (``n``)."""
    window = f"PARTITION BY {', '.join(group_keys)}"
    return with_columns(
        aggregate(bucketed, [*group_keys, "_bucket"], {"_rows": f"sum({weight})"}),
        {
            "_before": f"sum(_rows) OVER ({window} ORDER BY _bucket) - _rows",
            "n": f"sum(_rows) OVER ({window})",
        },
    )


def quantile_rank(numerator: int, denominator: int) -> str:
    """Build a SQL expression for a quantile's rank among ``n`` sorted values, using integer ceiling division."""
    return f"(n * {numerator} + {denominator - 1}) DIV {denominator}"


def values_at_ranks(
    df: DataFrame, group_keys: Sequence[str], ranks: Mapping[str, str]
) -> DataFrame:
    """Return each group's ``value`` at the given ranks in ascending order, ignoring nulls.

    ``ranks`` maps each output column to a 1-based rank, given as a SQL expression over the group's count ``n``. The
    first of two scans finds the buckets containing those ranks, and the second searches only those buckets. One bucket
    per group and rank is broadcast, so use non-null, low-cardinality group keys such as column names and snapshots.
    """
    bucketed = with_columns(
        df.filter("value IS NOT NULL"), {"_bucket": _bucket("value", per_doubling=256)}
    )
    contains_rank = " OR ".join(
        f"{rank} BETWEEN _before + 1 AND _before + _rows" for rank in ranks.values()
    )
    target_buckets = _bucket_offsets(bucketed, group_keys, weight="1").filter(
        contains_rank
    )

    candidates = aggregate(
        bucketed.join(F.broadcast(target_buckets), [*group_keys, "_bucket"]),
        [*group_keys, "_bucket", "_before", "n", "value"],
        {"_copies": "count(*)"},
    )
    bucket_window = f"PARTITION BY {', '.join(group_keys)}, _bucket ORDER BY value"
    ranked = with_columns(
        candidates, {"_through": f"_before + sum(_copies) OVER ({bucket_window})"}
    )
    measures = {
        name: f"min(value) FILTER (WHERE _through >= {rank})"
        for name, rank in ranks.items()
    }
    return aggregate(ranked, group_keys, measures)


def with_cumulative_share(
    df: DataFrame, group_keys: Sequence[str], value: str, weight: str, name: str
) -> DataFrame:
    """Add the cumulative share of each group's ``weight`` at or below each row's ``value``.

    ``df`` must be pre-aggregated, so that even a very frequent value is a single row. Group keys and values must be
    non-null.
    """
    bucketed = with_columns(df, {"_bucket": _bucket(value, per_doubling=8192)})
    with_offsets = bucketed.join(
        _bucket_offsets(bucketed, group_keys, weight), [*group_keys, "_bucket"]
    )
    bucket_window = f"PARTITION BY {', '.join(group_keys)}, _bucket ORDER BY {value}"
    return with_offsets.selectExpr(
        *df.columns, f"(_before + sum({weight}) OVER ({bucket_window})) / n AS {name}"
    )
