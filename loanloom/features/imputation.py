"""Imputation of published features for models that cannot handle nulls."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.operators.frames import aggregate
from loanloom.schemas import PUBLISHED_FEATURES, PUBLISHED_NUMERIC_FEATURES

_CATEGORICAL_COLUMN = "payment_behaviour"


def impute_features(gold_df: DataFrame) -> DataFrame:
    """Impute nulls with the snapshot mean for numeric features and the snapshot mode for payment behaviour.

    A column that is entirely null in a snapshot stays null. The fill values have one row per snapshot and are broadcast.
    """
    numeric_columns = PUBLISHED_NUMERIC_FEATURES
    category_stats_df = aggregate(
        gold_df,
        ["snapshot_date", _CATEGORICAL_COLUMN],
        {
            "copies": "count(*)",
            **{f"sum_{name}": f"sum(double({name}))" for name in numeric_columns},
            **{f"count_{name}": f"count({name})" for name in numeric_columns},
        },
    )
    mode_expr = f"(min(struct(-copies, {_CATEGORICAL_COLUMN})) FILTER (WHERE {_CATEGORICAL_COLUMN} IS NOT NULL)).{_CATEGORICAL_COLUMN}"
    mean_exprs = {
        f"fill_{name}": f"try_divide(sum(sum_{name}), sum(count_{name}))"
        for name in numeric_columns
    }
    fill_values_df = aggregate(
        category_stats_df,
        ["snapshot_date"],
        {f"fill_{_CATEGORICAL_COLUMN}": mode_expr, **mean_exprs},
    )

    feature_columns = [name for name in PUBLISHED_FEATURES if name != "customer_id"]
    return gold_df.join(F.broadcast(fill_values_df), "snapshot_date").selectExpr(
        "snapshot_date",
        "customer_id",
        *(f"coalesce({name}, fill_{name}) AS {name}" for name in feature_columns),
        " + ".join(
            f"int({name} IS NULL AND fill_{name} IS NOT NULL)"
            for name in feature_columns
        )
        + " AS filled_columns",
    )
