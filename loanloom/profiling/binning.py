"""Decile-binned feature metrics: population stability index (PSI) and information value (IV)."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.operators.frames import (
    aggregate,
    fill_missing_column_rows,
    melt,
    with_columns,
)
from loanloom.operators.order_statistics import quantile_rank, values_at_ranks
from loanloom.schemas import NUMERIC_FEATURES, PUBLISHED_NUMERIC_FEATURES
from loanloom.snapshots import date_literal
from loanloom.workspace import checkpoint

_DECILES = {f"decile_{tenths}": quantile_rank(tenths, 10) for tenths in range(1, 10)}


def _bin_counts(
    values_df: DataFrame, baseline_df: DataFrame, group_column: str
) -> DataFrame:
    """Count rows per column, ``group_column`` and ``bin``, and include each column's number of ``bins``.

    The cut points are the distinct exact deciles of ``baseline_df``. There are at most nine per column, so they are
    broadcast. Nulls go to bin 0; any other value's bin is one plus the number of cut points strictly below it.
    """
    deciles_df = values_at_ranks(baseline_df, ["column_name"], _DECILES)
    cut_points_df = deciles_df.selectExpr(
        "column_name", f"array_distinct(array({', '.join(_DECILES)})) AS cuts"
    )
    cuts_below_expr = " + ".join(
        f"IF(get(cuts, {index}) < value, 1, 0)" for index in range(len(_DECILES))
    )
    binned_df = with_columns(
        values_df.join(F.broadcast(cut_points_df), "column_name", "left"),
        {
            "bin": f"IF(value IS NULL, 0, 1 + {cuts_below_expr})",
            "bins": "IF(cuts IS NULL, 0, size(cuts)) + 2",
        },
    )
    return aggregate(
        binned_df,
        ["column_name", group_column, "bins", "bin"],
        {"row_count": "count(*)"},
    )


def _smoothed_share(count_expr: str, total_expr: str) -> str:
    """Return SQL for a bin's share of rows, with additive smoothing of 0.5 per bin to avoid ln(0) for empty bins."""
    return f"(({count_expr} + 0.5D) / ({total_expr} + 0.5D * bins))"


def _divergence(p: str, q: str) -> str:
    return f"({p} - {q}) * ln({p} / {q})"


def drift(
    gold_df: DataFrame,
    monitored_from: date,
    columns: Sequence[str] = PUBLISHED_NUMERIC_FEATURES,
) -> DataFrame:
    """Compute the PSI per column and snapshot from ``monitored_from`` onward, using all earlier rows as the baseline.

    By convention, a PSI below 0.1 is stable and one above 0.25 calls for action.
    """
    period_expr = f"IF(snapshot_date >= {date_literal(monitored_from)}, snapshot_date, NULL) AS period"
    values_df = melt(
        checkpoint(gold_df.selectExpr(period_expr, *columns)),
        ["period"],
        columns,
        "double",
    )
    histograms_df = aggregate(
        _bin_counts(values_df, values_df.filter("period IS NULL"), "period"),
        ["column_name", "period", "bins"],
        {
            "row_count": "sum(row_count)",
            "histogram": "map_from_entries(collect_list(struct(bin, row_count)))",
        },
    )
    baseline_exprs = {
        f"baseline_{name}": f"first(IF(period IS NULL, {name}, NULL), true) OVER (PARTITION BY column_name)"
        for name in ("row_count", "histogram")
    }
    p, q = (
        _smoothed_share(
            f"coalesce(try_element_at({prefix}histogram, bin), 0)",
            f"coalesce({prefix}row_count, 0)",
        )
        for prefix in ("", "baseline_")
    )
    psi_expr = f"aggregate(sequence(0, bins - 1), 0D, (total, bin) -> total + {_divergence(p, q)})"
    monitored_df = with_columns(histograms_df, baseline_exprs).filter(
        "period IS NOT NULL"
    )
    return monitored_df.selectExpr(
        "period AS snapshot_date",
        "column_name",
        "bins",
        "row_count",
        f"{psi_expr} AS psi",
    )


def information_value(
    labelled_df: DataFrame, columns: Sequence[str] = NUMERIC_FEATURES
) -> DataFrame:
    """Compute each column's information value against the ``defaulted`` label, over its non-empty bins.

    By convention, an IV below 0.02 is not predictive and one above 0.3 indicates a strong predictor.
    """
    values_df = melt(
        checkpoint(labelled_df.selectExpr("defaulted", *columns)),
        ["defaulted"],
        columns,
        "double",
    )
    outcomes_df = aggregate(
        _bin_counts(values_df, values_df, "defaulted"),
        ["column_name", "bin"],
        {
            "bad": "sum(IF(defaulted, row_count, 0))",
            "good": "sum(IF(defaulted, 0, row_count))",
        },
    )
    total_exprs = {"bins": "count(*)", "all_bad": "sum(bad)", "all_good": "sum(good)"}
    scores_df = aggregate(
        with_columns(
            outcomes_df,
            {
                name: f"{expr} OVER (PARTITION BY column_name)"
                for name, expr in total_exprs.items()
            },
        ),
        ["column_name"],
        {
            "bins": "int(count(*))",
            "information_value": f"sum({_divergence(_smoothed_share('good', 'all_good'), _smoothed_share('bad', 'all_bad'))})",
        },
    )
    return fill_missing_column_rows(scores_df, columns, ["bins", "information_value"])
