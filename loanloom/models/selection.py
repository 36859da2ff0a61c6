"""Forward feature selection over the whole feature store for default prediction."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame

from loanloom.models.default_risk import BASELINE_FEATURES, DefaultRiskModel
from loanloom.models.encoding import Encoder
from loanloom.operators.frames import create_literal_df
from loanloom.operators.moments import mean_and_covariance
from loanloom.schemas import CATEGORICAL_FEATURES, NUMERIC_FEATURES
from loanloom.workspace import run_concurrently

# Identifiers, names and dates are excluded.
CANDIDATES = (*NUMERIC_FEATURES, *CATEGORICAL_FEATURES, "type_of_loan")

_REPORT_SCHEMA = {
    "selection_rank": "int",
    "column_name": "string",
    "is_hand_picked": "boolean",
    "explained_share": "double",
    "selected_auc": "double",
    "hand_picked_auc": "double",
}


def forward_selection(
    train_df: DataFrame, encoder: Encoder, most: int
) -> dict[str, float]:
    """Return up to ``most`` columns in selection order, each mapped to the cumulative R-squared after adding it.

    Each step adds the column that most lowers the Akaike information criterion (AIC) of a linear fit of ``defaulted``,
    stopping when none does. All candidate fits are solved from one covariance matrix, computed in a single pass.
    """
    terms = encoder.terms()
    encoded = train_df.selectExpr(
        *(f"{term} AS t{i}" for i, (_, term) in enumerate(terms)),
        "double(defaulted) AS y",
    )
    n_rows, _, covariance = mean_and_covariance(encoded, encoded.columns)
    if not covariance[-1, -1]:
        return {}

    def evaluate_subset(columns: Sequence[str]) -> tuple[float, float]:
        indices = [i for i, (name, _) in enumerate(terms) if name in columns]
        weights, _, rank, _ = np.linalg.lstsq(
            covariance[np.ix_(indices, indices)], covariance[indices, -1], rcond=1e-10
        )
        r_squared = float(weights @ covariance[indices, -1] / covariance[-1, -1])
        return n_rows * np.log(max(1 - r_squared, 1e-12)) + 2 * rank, r_squared

    selected: dict[str, float] = {}
    best_aic = 0.0
    remaining = list(dict.fromkeys(name for name, _ in terms))
    while remaining and len(selected) < most:
        (aic, r_squared), name = min(
            (evaluate_subset([*selected, name]), name) for name in remaining
        )
        if aic >= best_aic:
            break
        selected[name], best_aic = r_squared, aic
        remaining.remove(name)
    return selected


def select_features(
    train_df: DataFrame, holdout_df: DataFrame, candidates: Sequence[str] = CANDIDATES
) -> DataFrame:
    """Select at most as many features as the hand-picked baseline and compare both sets on labelled holdout rows.

    Returns one row per selected column. The two ROC AUC values apply to the full feature sets and come from the same
    model type. Holdout rows are not used for selection.
    """
    encoder = Encoder.fit(
        train_df, list(dict.fromkeys([*candidates, *BASELINE_FEATURES]))
    )
    selected = forward_selection(
        train_df, encoder.only(candidates), most=len(BASELINE_FEATURES)
    )

    def compute_auc(columns: Sequence[str]) -> float | None:
        return DefaultRiskModel.fit(train_df, columns, encoder).evaluate(holdout_df)[
            "area_under_roc"
        ]

    aucs = run_concurrently(
        train_df.sparkSession, compute_auc, [list(selected), BASELINE_FEATURES]
    )
    report = [
        (rank, name, name in BASELINE_FEATURES, selected[name], *aucs)
        for rank, name in enumerate(selected, start=1)
    ]
    return create_literal_df(train_df.sparkSession, report, _REPORT_SCHEMA)
