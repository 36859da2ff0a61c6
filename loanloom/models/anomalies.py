"""Multivariate anomaly detection for applications whose values may be plausible individually but not together."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.models.encoding import Encoder
from loanloom.operators.frames import with_columns
from loanloom.operators.moments import mean_and_covariance
from loanloom.operators.order_statistics import values_at_ranks
from loanloom.schemas import COUNTER_COLUMNS, CUSTOMER_MONTH_KEY, FINANCIALS
from loanloom.workspace import checkpoint, releasing_checkpoints

APPLICATION_COLUMNS = ("age", *FINANCIALS.parsed, *COUNTER_COLUMNS)

_SCORE_SCHEMA = "customer_id string, snapshot_date date, anomaly_score double, strangest_column string, surprise double"
# Minimum eigenvalue of the standardised columns' covariance matrix, which keeps the matrix invertible.
_VARIANCE_FLOOR = 0.01


def nullify_imputed_ages(gold: DataFrame, attribute_rows: DataFrame) -> DataFrame:
    """Set ``age`` to null where no attribute row matches it, since an imputed age says nothing about the customer.

    ``attribute_rows`` must be cleaned but not yet imputed.
    """
    reported_ages = attribute_rows.selectExpr(
        *CUSTOMER_MONTH_KEY, "age", "true AS _stated"
    ).distinct()
    joined = gold.join(reported_ages, [*CUSTOMER_MONTH_KEY, "age"], "left")
    return with_columns(joined, {"age": "IF(_stated, age, NULL)"}).drop("_stated")


@releasing_checkpoints
def anomaly_scores(
    gold: DataFrame,
    columns: Sequence[str] = APPLICATION_COLUMNS,
    review_percent: int = 1,
    clip_at: float | None = 4.0,
) -> DataFrame:
    """Score each gold row by its Mahalanobis distance from the mean application, using its non-null columns.

    ``anomaly_score`` is the squared distance per non-null column, about 1 for a typical row. ``strangest_column`` is
    the column that deviates most from the value predicted by the others, and ``surprise`` is its signed standardised
    residual. Values are first clipped at ``clip_at`` robust standard deviations from the median, so a single typo
    ranks below, for example, an income inconsistent with the salary; None disables clipping. ``needs_review`` flags
    the top ``review_percent`` percent of each month, rounded up to a whole row, provided the score exceeds 1.
    """
    applications = checkpoint(gold.select(*CUSTOMER_MONTH_KEY, *columns))
    encoder = Encoder.fit(applications, columns, clip_at=clip_at)
    standardised = with_columns(
        applications, {name: encoder.standardised(name) for name in columns}
    )
    _, mean, covariance = mean_and_covariance(standardised, columns)
    eigenvalues, eigenvectors = np.linalg.eigh(covariance)
    regularised_covariance = (
        eigenvectors * np.maximum(eigenvalues, _VARIANCE_FLOOR)
    ) @ eigenvectors.T
    scored = checkpoint(
        _score_mahalanobis(standardised, columns, mean, regularised_covariance)
    )

    ranks = {"review_from": f"n * {100 - review_percent} DIV 100 + 1"}
    thresholds = values_at_ranks(
        scored.selectExpr("snapshot_date", "anomaly_score AS value"),
        ["snapshot_date"],
        ranks,
    )
    joined = scored.join(F.broadcast(thresholds), "snapshot_date")
    return joined.selectExpr(
        *scored.columns,
        "anomaly_score >= review_from AND anomaly_score > 1 AS needs_review",
    )


def _score_mahalanobis(
    standardised: DataFrame,
    columns: Sequence[str],
    mean: np.ndarray,
    covariance: np.ndarray,
) -> DataFrame:
    names = np.array(columns)
    keys = list(CUSTOMER_MONTH_KEY)

    # Nested so that it is serialised by value and executors do not need this package installed.
    def score_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            deviations = batch[names].to_numpy(dtype=float) - mean
            scores = np.zeros(len(batch))
            top_residuals = np.zeros(len(batch))
            top_columns = np.full(len(batch), None, dtype=object)
            # Rows with the same null pattern share one precision matrix over their non-null columns.
            patterns, pattern_ids = np.unique(
                ~np.isnan(deviations), axis=0, return_inverse=True
            )
            for pattern_id in np.flatnonzero(patterns.any(axis=1)):
                observed = patterns[pattern_id]
                rows = np.flatnonzero(pattern_ids == pattern_id)
                precision = np.linalg.inv(covariance[np.ix_(observed, observed)])
                values = deviations[np.ix_(rows, observed)]
                weighted_deviations = values @ precision
                residuals = weighted_deviations / np.sqrt(np.diag(precision))
                top_idx = np.abs(residuals).argmax(axis=1)
                scores[rows] = (weighted_deviations * values).mean(axis=1)
                top_columns[rows], top_residuals[rows] = (
                    names[observed][top_idx].tolist(),
                    residuals[np.arange(len(rows)), top_idx],
                )
            yield batch[keys].assign(
                anomaly_score=scores,
                strangest_column=top_columns,
                surprise=top_residuals,
            )

    return standardised.mapInPandas(score_batches, _SCORE_SCHEMA)
