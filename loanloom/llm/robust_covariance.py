"""Per-group minimum covariance determinant (MCD) estimation using only DataFrame functions.

Implements the concentration step (C-step) of Rousseeuw and Van Driessen (1999) from two deterministic initial
estimates: the classical estimate and the median ball. Each step is one aggregation. Moments are summed into narrow
distance bins and the nearest bins form the next subset, so a group's rows are never sorted or collected. A fixed
variance is added to each coordinate to keep the covariance invertible when a coordinate is constant across most rows.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanloom.llm.corpus import left_join_lookup
from loanloom.workspace import checkpoint, releasing_checkpoints

log = logging.getLogger(__name__)

_BANDS_PER_DOUBLING = 32
_REWEIGHTING_QUANTILE = 0.975
_CONVERGENCE_TOLERANCE = 0.01


def chi_square_cdf(value: float, dof: int) -> float:
    """Compute the chi-square CDF using the series expansion of the incomplete gamma function."""
    half, shape = value / 2, dof / 2
    return sum(
        math.exp((shape + k) * math.log(half) - half - math.lgamma(shape + k + 1))
        for k in range(400)
    )


def chi_square_quantile(probability: float, dof: int) -> float:
    low, high = 0.0, 300.0
    for _ in range(50):
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if chi_square_cdf(middle, dof) < probability
            else (low, middle)
        )
    return high


@dataclass(frozen=True)
class MinCovDetEstimator:
    """Robust covariance estimator for points with a ``group`` and bounded-cardinality coordinates ``x0``, ``x1``, ...

    ``floors`` are the standard deviations used to regularise each coordinate. ``support`` is the fraction of each group
    used for the estimate; the remainder may be outliers. A model consists of a mean ``m<i>`` and a Cholesky factor
    ``l<i>_<j>``. Fitting iterates until every group converges. ``max_steps`` only guards against cycles, and a warning
    is logged if it is exhausted.
    """

    floors: Sequence[float]
    support: float = 0.75
    max_steps: int = 50

    @property
    def _axes(self) -> range:
        return range(len(self.floors))

    @property
    def _cells(self) -> list[tuple[int, int]]:
        return [(i, j) for i in self._axes for j in range(i + 1)]

    @releasing_checkpoints
    def fit(self, points: DataFrame) -> DataFrame:
        """Return one materialised model per ``group``, with its size in ``rows``. Scans ``points`` once per step."""
        runs = points.withColumn(
            "start", F.explode(F.array(F.lit("mean"), F.lit("median")))
        )
        runs = runs.withColumn("run", F.concat("start", "group")).drop("start", "group")
        models = checkpoint(self._starts(points))
        for _ in range(self.max_steps):
            models = checkpoint(
                self._concentrate(
                    left_join_lookup(runs, models, "run", points.columns[1:])
                )
            )
            if models.filter(F.col("gain") > _CONVERGENCE_TOLERANCE).isEmpty():
                break
        else:
            log.warning(
                "some covariance estimates had not settled after %d steps",
                self.max_steps,
            )

        determinant_rank = F.row_number().over(
            Window.partitionBy("group").orderBy("log_determinant", "run")
        )
        best_models = checkpoint(
            models.withColumn("place", determinant_rank).filter("place = 1")
        )
        scored = self.with_distance(
            left_join_lookup(points, best_models, "group", points.columns[1:])
        )
        inliers = scored.filter(
            F.col("distance")
            <= chi_square_quantile(_REWEIGHTING_QUANTILE, len(self.floors))
        )
        sums = inliers.groupBy("group", "rows").agg(
            *(F.sum(term).alias(name) for name, term in self._moments())
        )
        return self._factored(
            sums, ["group", "rows"], self._consistency(_REWEIGHTING_QUANTILE)
        )

    def shrunk(
        self, models: DataFrame, parents: DataFrame, equal_weight_rows: float
    ) -> DataFrame:
        """Shrink each model towards its ``parent`` model, returning the mean and covariance of their mixture.

        ``parents`` must be materialised. A model's weight increases smoothly with the square of its row count and
        reaches 0.5 at ``equal_weight_rows``.
        """
        parent_lookup = parents.select(
            F.col("group").alias("parent"), F.struct(*parents.columns).alias("up")
        )
        weight = F.col("rows") ** 2 / (F.col("rows") ** 2 + equal_weight_rows**2)

        def covariance_sql(i: int, j: int, prefix: str = "") -> str:
            return " + ".join(
                f"{prefix}l{i}_{k} * {prefix}l{j}_{k}" for k in range(j + 1)
            )

        means = (f"own * m{i} + (1 - own) * up.m{i} AS m{i}" for i in self._axes)
        covariances = (
            f"own * ({covariance_sql(i, j)}) + (1 - own) * ({covariance_sql(i, j, 'up.')})"
            f" + own * (1 - own) * (m{i} - up.m{i}) * (m{j} - up.m{j}) AS c{i}_{j}"
            for i, j in self._cells
        )
        joined = left_join_lookup(
            models, parent_lookup, "parent", ["group"]
        ).withColumn("own", weight)
        return self._cholesky(
            joined.selectExpr("group", "rows", *means, *covariances), ["group", "rows"]
        )

    def with_distance(self, joined: DataFrame) -> DataFrame:
        """Add the squared Mahalanobis ``distance`` to points joined with their model, using forward substitution."""
        whitened: list[str] = []
        for i in self._axes:
            solved_terms = "".join(
                f" - l{i}_{j} * {value}" for j, value in enumerate(whitened)
            )
            whitened.append(f"((x{i} - m{i}{solved_terms}) / l{i}_{i})")
        return joined.withColumn(
            "distance", F.expr(" + ".join(f"{value} * {value}" for value in whitened))
        )

    def _moments(self) -> list[tuple[str, Column]]:
        first_moments = [(f"s{i}", F.col(f"x{i}")) for i in self._axes]
        second_moments = [
            (f"s{i}_{j}", F.col(f"x{i}") * F.col(f"x{j}")) for i, j in self._cells
        ]
        return [("n", F.lit(1.0)), *first_moments, *second_moments]

    def _consistency(self, fraction: float) -> float:
        """Return the consistency correction for a covariance fitted to the central ``fraction`` of a normal sample."""
        return fraction / chi_square_cdf(
            chi_square_quantile(fraction, len(self.floors)), len(self.floors) + 2
        )

    def _factored(
        self, sums: DataFrame, keep_cols: Sequence[str], correction: float
    ) -> DataFrame:
        means = (f"s{i} / n AS m{i}" for i in self._axes)
        covariances = (
            f"(s{i}_{j} / n - s{i} * s{j} / n / n) * {correction}D + {self.floors[i] ** 2 * (i == j)}D AS c{i}_{j}"
            for i, j in self._cells
        )
        return self._cholesky(
            sums.selectExpr(*keep_cols, *means, *covariances), keep_cols
        )

    def _cholesky(self, estimates: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
        entries = []
        for i, j in self._cells:
            residual = f"c{i}_{j}" + "".join(
                f" - l{i}_{k} * l{j}_{k}" for k in range(j)
            )
            entries.append(
                f"sqrt({residual}) AS l{i}_{j}"
                if i == j
                else f"({residual}) / l{j}_{j} AS l{i}_{j}"
            )
        log_determinant = " + ".join(f"2 * ln(l{i}_{i})" for i in self._axes)
        means = (f"m{i}" for i in self._axes)
        return estimates.selectExpr(
            *keep_cols, *means, *entries, f"{log_determinant} AS log_determinant"
        )

    def _starts(self, points: DataFrame) -> DataFrame:
        moments = (F.sum(term).alias(name) for name, term in self._moments())
        medians = (F.median(f"x{i}").alias(f"m{i}") for i in self._axes)
        classical = self._factored(
            points.groupBy("group").agg(*moments), ["group"], 1.0
        )
        ball = points.groupBy("group").agg(*medians)
        ball = ball.withColumns(
            {f"l{i}_{j}": F.lit(self.floors[i] * float(i == j)) for i, j in self._cells}
        )
        initial_models = [
            model.withColumns(
                {
                    "run": F.concat(F.lit(name), "group"),
                    "log_determinant": F.lit(math.inf),
                }
            )
            for name, model in (("mean", classical), ("median", ball))
        ]
        return initial_models[0].unionByName(initial_models[1])

    def _concentrate(self, joined: DataFrame) -> DataFrame:
        """Apply one C-step, refitting each run to its nearest rows. The bin at the cutoff gets a fractional weight."""
        distance_bin = F.floor(
            F.log2(F.col("distance") + 0.01) * _BANDS_PER_DOUBLING
        ).alias("band")
        run_keys = ["run", "group", "before"]
        bins = (
            self.with_distance(joined)
            .withColumnRenamed("log_determinant", "before")
            .groupBy(*run_keys, distance_bin)
            .agg(*(F.sum(term).alias(name) for name, term in self._moments()))
        )
        preceding_rows = F.sum("n").over(
            Window.partitionBy("run").orderBy("band")
        ) - F.col("n")
        bin_stats = bins.withColumns(
            {
                "rows": F.sum("n").over(Window.partitionBy("run")),
                "nearer": preceding_rows,
            }
        )
        weight = F.expr(
            f"greatest(0, least(1, (ceil(rows * {self.support}D) - nearer) / n))"
        )
        sums = bin_stats.groupBy(*run_keys, "rows").agg(
            *(F.sum(weight * F.col(name)).alias(name) for name, _ in self._moments())
        )
        models = self._factored(
            sums, [*run_keys, "rows"], self._consistency(self.support)
        )
        return models.withColumn(
            "gain", F.col("before") - F.col("log_determinant")
        ).drop("before")
