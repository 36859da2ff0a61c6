"""Linear models over encoded features, fitted with MLlib and applied as a single SQL expression."""

from __future__ import annotations

from dataclasses import asdict, dataclass

from pyspark.ml import Estimator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.models.encoding import Encoder


@dataclass(frozen=True)
class LinearModel:
    encoder: Encoder
    weights: list[float]
    intercept: float

    @classmethod
    def fit(
        cls, estimator: Estimator, encoder: Encoder, train_df: DataFrame
    ) -> LinearModel:
        """Fit on ``train_df``, which needs the encoder's columns, ``label`` and any others the estimator reads."""
        features = F.expr(f"array({', '.join(term for _, term in encoder.terms())})")
        model = estimator.fit(
            train_df.withColumn("features", array_to_vector(features))
        )
        return cls(
            encoder, model.coefficients.toArray().tolist(), float(model.intercept)
        )

    @classmethod
    def from_saved(cls, params: dict) -> LinearModel:
        return cls(Encoder(**params["encoder"]), params["weights"], params["intercept"])

    def to_saved(self) -> dict:
        return asdict(self)

    def expression(self) -> str:
        weighted = (
            f"{weight!r}D * {term}"
            for weight, (_, term) in zip(self.weights, self.encoder.terms())
            if weight
        )
        return f"({' + '.join([f'{self.intercept!r}D', *weighted])})"
