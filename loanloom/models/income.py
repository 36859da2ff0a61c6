"""Impute annual income from the other financial columns for rows where cleaning discards it."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession

from loanloom.layers.silver import STANDARD_RULES
from loanloom.models.encoding import Encoder
from loanloom.models.linear import LinearModel
from loanloom.models.registry import load_model, save_model
from loanloom.operators.frames import with_columns
from loanloom.schemas import FINANCIALS

INCOME_INPUTS = tuple(name for name in FINANCIALS.parsed if name != "annual_income")

# Rows whose absolute log-income residual in the initial fit exceeds this (about 10%) are down-weighted in the refit.
_HUBER_THRESHOLD = 0.1


@dataclass(frozen=True)
class IncomeModel:
    """Linear regression of log income, refitted once with Huber weights to limit the influence of outliers."""

    linear: LinearModel | None

    @classmethod
    def fit(cls, train_df: DataFrame) -> IncomeModel:
        """Fit on silver financials with non-null income. ``train_df`` is scanned several times."""
        if train_df.isEmpty():
            return cls(None)
        encoder = Encoder.fit(train_df, INCOME_INPUTS)
        estimator = LinearRegression(solver="normal", regParam=1e-6, weightCol="weight")
        labelled = with_columns(
            train_df, {"label": "log1p(annual_income)", "weight": "1D"}
        )
        initial_model = LinearModel.fit(estimator, encoder, labelled)
        huber_weight = f"{_HUBER_THRESHOLD} / greatest(abs(label - {initial_model.expression()}), {_HUBER_THRESHOLD})"
        return cls(
            LinearModel.fit(
                estimator, encoder, with_columns(labelled, {"weight": huber_weight})
            )
        )

    def predict(self, financials: DataFrame) -> DataFrame:
        """Add ``predicted_income``, clamped to the range cleaning accepts; null only if the training set was empty."""
        if self.linear is None:
            return with_columns(financials, {"predicted_income": "double(NULL)"})
        income_expr = f"least(greatest(expm1({self.linear.expression()}), 0), {STANDARD_RULES.max_annual_income})"
        return with_columns(financials, {"predicted_income": income_expr})

    def evaluate(self, holdout_df: DataFrame) -> dict:
        """Return the row count and the median and mean absolute error for rows with non-null income."""
        errors = self.predict(holdout_df).selectExpr(
            "abs(predicted_income - annual_income) AS error"
        )
        summary = errors.selectExpr(
            "count(error) AS known_incomes",
            "percentile_approx(error, 0.5) AS median_absolute_error",
            "avg(error) AS mean_absolute_error",
        )
        return summary.first().asDict()

    def save(self, spark: SparkSession, path: str, metrics: dict | None = None) -> int:
        return save_model(
            spark, path, self.linear.to_saved() if self.linear else None, metrics
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> IncomeModel:
        params = load_model(spark, path)["model"]
        return cls(LinearModel.from_saved(params) if params else None)
