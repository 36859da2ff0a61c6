"""K-means segmentation and principal component analysis of the twenty anonymous clickstream counters."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanloom.models.registry import load_model, save_model
from loanloom.operators.frames import aggregate, with_columns, create_literal_df
from loanloom.operators.moments import mean_and_covariance
from loanloom.schemas import COUNTER_COLUMNS, CUSTOMER_MONTH_KEY

# MLlib caches about 375 bytes per point, over ten times the Parquet size that determines input splits.
_MAX_POINTS_PER_TASK = 2**17

_LOADINGS_SCHEMA = {
    "component": "int",
    "column_name": "string",
    "loading": "double",
    "component_variance": "double",
    "variance_share": "double",
}


def filter_complete_months(clickstream: DataFrame) -> DataFrame:
    """Return the key and counter columns for customer months with no null counters."""
    return clickstream.filter("total_clicks IS NOT NULL").select(
        *CUSTOMER_MONTH_KEY, *COUNTER_COLUMNS
    )


def _squared_distance(centre: Sequence[str]) -> str:
    return " + ".join(
        f"pow({name} - {coordinate}, 2)"
        for name, coordinate in zip(COUNTER_COLUMNS, centre)
    )


def _repartition_if_oversized(points: DataFrame) -> DataFrame:
    """Repartition if any partition has more than ``_MAX_POINTS_PER_TASK`` rows."""
    n_rows, max_partition_rows = (
        points.groupBy(F.spark_partition_id())
        .count()
        .selectExpr("sum(count)", "max(count)")
        .first()
    )
    if max_partition_rows <= _MAX_POINTS_PER_TASK:
        return points
    parallelism = points.sparkSession.sparkContext.defaultParallelism
    return points.repartition(
        parallelism * math.ceil(n_rows / _MAX_POINTS_PER_TASK / parallelism)
    )


@dataclass(frozen=True)
class SegmentationModel:
    """K-means centres of the unscaled counters, ordered from the least to the most active."""

    centres: list[list[float]]

    @classmethod
    def fit(
        cls, points: DataFrame, n_segments: int = 6, seed: int = 7
    ) -> SegmentationModel:
        """Fit k-means, or return a single segment if there are fewer than the two distinct points MLlib requires."""
        point_expr = f"array({', '.join(COUNTER_COLUMNS)})"
        min_point, max_point = points.selectExpr(
            f"min({point_expr})", f"max({point_expr})"
        ).first()
        if min_point == max_point:
            return cls(
                [[float(value) for value in min_point or [0] * len(COUNTER_COLUMNS)]]
            )
        counters = _repartition_if_oversized(points.select(*COUNTER_COLUMNS))
        vectors = counters.select(
            array_to_vector(F.array(*COUNTER_COLUMNS)).alias("features")
        )
        # Counters are integers, so a convergence tolerance of 0.1 is sufficient.
        model = KMeans(k=n_segments, seed=seed, maxIter=200, tol=0.1).fit(vectors)
        return cls(
            sorted((centre.tolist() for centre in model.clusterCenters()), key=sum)
        )

    def assign(self, points: DataFrame) -> DataFrame:
        """Add a ``segment`` column with the index of the nearest cluster centre."""
        distances = ", ".join(
            _squared_distance([f"{value!r}D" for value in centre])
            for centre in self.centres
        )
        with_distances = with_columns(points, {"distances": f"array({distances})"})
        nearest_segment = "int(array_position(distances, array_min(distances))) - 1"
        return with_columns(with_distances, {"segment": nearest_segment}).drop(
            "distances"
        )

    def save(self, spark: SparkSession, path: str) -> int:
        return save_model(spark, path, self.centres)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> SegmentationModel:
        return cls(load_model(spark, path)["model"])


def PrincipalComponents(segmented: DataFrame) -> DataFrame:
    """Return each point's squared distance to its segment mean. The means, one row per segment, are broadcast."""
    means = {f"mean_{name}": f"avg({name})" for name in COUNTER_COLUMNS}
    return segmented.join(
        F.broadcast(aggregate(segmented, ["segment"], means)), "segment"
    ).selectExpr(
        *CUSTOMER_MONTH_KEY,
        "segment",
        f"{_squared_distance(list(means))} AS squared_distance",
    )


@dataclass(frozen=True)
class Components:
    """Principal components of the centred, unscaled counters. There are none if the total variance is zero."""

    mean: list[float]
    directions: list[list[float]]
    variances: list[float]
    total_variance: float

    @classmethod
    def fit(cls, points: DataFrame, n_components: int = 3) -> Components:
        """Fit PCA from a single-pass 20x20 covariance matrix, making each component's dominant loading positive."""
        _, mean, covariance = mean_and_covariance(points, COUNTER_COLUMNS)
        eigenvalues, eigenvectors = np.linalg.eigh(covariance)
        directions = []
        total_variance = float(np.trace(covariance))
        for direction in eigenvectors.T[::-1][
            : n_components if total_variance > 0 else 0
        ]:
            max_abs_idx = np.argmax(np.abs(direction) > np.abs(direction).max() - 1e-12)
            directions.append((direction * np.sign(direction[max_abs_idx])).tolist())
        return cls(
            mean.tolist(),
            directions,
            np.maximum(eigenvalues[::-1][: len(directions)], 0).tolist(),
            total_variance,
        )

    def scores(self, points: DataFrame) -> DataFrame:
        """Project each customer month onto the components, returning ``score_1``, ``score_2`` and so on."""
        centred = [
            f"({name} - {mean!r}D)" for name, mean in zip(COUNTER_COLUMNS, self.mean)
        ]
        exprs = (
            " + ".join(
                f"{weight!r}D * {term}" for weight, term in zip(direction, centred)
            )
            for direction in self.directions
        )
        return points.selectExpr(
            *CUSTOMER_MONTH_KEY,
            *(f"{expr} AS score_{n}" for n, expr in enumerate(exprs, start=1)),
        )

    def loadings(self, spark: SparkSession) -> DataFrame:
        rows = [
            (component, name, loading, variance, variance / self.total_variance)
            for component, (direction, variance) in enumerate(
                zip(self.directions, self.variances), start=1
            )
            for name, loading in zip(COUNTER_COLUMNS, direction)
        ]
        return create_literal_df(spark, rows, _LOADINGS_SCHEMA)
