"""Predict a loan's probability of default (write-off) with logistic regression on gold columns."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, SparkSession

from loanloom.models.encoding import Encoder
from loanloom.models.linear import LinearModel
from loanloom.models.registry import load_model, save_model
from loanloom.operators.frames import aggregate, with_columns
from loanloom.schemas import PUBLISHED_FEATURES

BASELINE_FEATURES = tuple(name for name in PUBLISHED_FEATURES if name != "customer_id")

# Ridge penalty strength in pseudo-observations. It stabilises small samples and is negligible for large ones.
_PRIOR_ROWS = 3


@dataclass(frozen=True)
class DefaultRiskModel:
    """Logistic regression that falls back to the training default rate unless both classes are present."""

    default_rate: float
    linear: LinearModel | None

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        columns: Sequence[str] = BASELINE_FEATURES,
        encoder: Encoder | None = None,
    ) -> DefaultRiskModel:
        """Fit on ``train_df``, which needs ``columns`` and a non-null ``defaulted`` and is scanned several times."""
        n_rows, n_defaults = train_df.selectExpr(
            "count(*)", "count_if(defaulted)"
        ).first()
        default_rate = n_defaults / n_rows if n_rows else 0.0
        if n_defaults in (0, n_rows) or not columns:
            return cls(default_rate, None)
        encoder = encoder.only(columns) if encoder else Encoder.fit(train_df, columns)
        # With so few terms, iteratively reweighted least squares needs a few passes where gradient methods need dozens.
        # It scales the penalty by the sum of its weights, each of which is roughly the label variance.
        penalty = _PRIOR_ROWS / (n_rows * default_rate * (1 - default_rate))
        estimator = GeneralizedLinearRegression(
            family="binomial", regParam=penalty, tol=1e-3
        )
        return cls(
            default_rate,
            LinearModel.fit(
                estimator,
                encoder,
                with_columns(train_df, {"label": "double(defaulted)"}),
            ),
        )

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``default_probability``, which is never null."""
        probability = (
            f"1 / (1 + exp(-{self.linear.expression()}))"
            if self.linear
            else f"{self.default_rate!r}D"
        )
        return with_columns(df, {"default_probability": probability})

    def evaluate(self, holdout_df: DataFrame) -> dict:
        """Return ROC AUC and MSE on the labelled rows, plus the baseline MSE from predicting the default rate.

        Scores are grouped into bins of width 0.0001, so the ROC curve is computed from at most ten thousand bins.
        """
        scored = self.score(holdout_df.filter("defaulted IS NOT NULL"))
        agg_exprs = {
            "bad": "count_if(defaulted)",
            "good": "count_if(NOT defaulted)",
            "error": "sum(pow(default_probability - int(defaulted), 2))",
        }
        bins = aggregate(
            with_columns(scored, {"step": "floor(default_probability * 10000)"}),
            ["step"],
            agg_exprs,
        )
        _, n_bad, n_good, squared_errors = (
            np.array(sorted(bins.collect()), dtype=float).reshape(-1, 4).T
        )
        n_rows = n_bad.sum() + n_good.sum()
        n_pairs = n_bad.sum() * n_good.sum()
        baseline_sse = (
            n_bad.sum() * (1 - self.default_rate) ** 2
            + n_good.sum() * self.default_rate**2
        )
        return {
            "labelled_rows": int(n_rows),
            "area_under_roc": (
                float(n_bad @ (np.cumsum(n_good) - n_good / 2) / n_pairs)
                if n_pairs
                else None
            ),
            "mean_squared_error": (
                float(squared_errors.sum() / n_rows) if n_rows else None
            ),
            "mean_squared_error_of_default_rate": (
                float(baseline_sse / n_rows) if n_rows else None
            ),
        }

    def save(self, spark: SparkSession, path: str, metrics: dict | None = None) -> int:
        linear = self.linear.to_saved() if self.linear else None
        return save_model(
            spark, path, {"default_rate": self.default_rate, "linear": linear}, metrics
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> DefaultRiskModel:
        params = load_model(spark, path)["model"]
        return cls(
            params["default_rate"],
            LinearModel.from_saved(params["linear"]) if params["linear"] else None,
        )
