"""Single-pass means and covariances for multiple columns."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from loanloom.operators.frames import aggregate, with_columns
from loanloom.schemas import to_ddl

_PARTIAL_SCHEMA = {
    "a": "int",
    "b": "int",
    **dict.fromkeys(
        ("n", "mean_a", "mean_b", "squares_a", "squares_b", "products"), "double"
    ),
}


def pairwise_moments(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute central moments for each pair of column indices ``a <= b``, over rows where neither value is missing.

    Returns ``a``, ``b``, the count ``n``, both means, both sums of squared deviations and the sum of ``products`` of
    deviations. Each task emits one partial aggregate per pair. For numerical stability, deviations are taken from a
    nearby value instead of 0, so outliers cause no precision loss and a constant column's sum of squares is exactly 0.
    """
    num_columns = len(columns)
    output_names = list(_PARTIAL_SCHEMA)

    # Nested functions are serialised by value, so executors do not need this package installed.
    def summarise_batch(values: np.ndarray) -> np.ndarray:
        valid, moments = ~np.isnan(values), []
        for position in range(num_columns):
            both_valid = valid[position] & valid[position:]
            n = both_valid.sum(axis=1)
            first_valid_row = both_valid.argmax(axis=1)[:, None]
            means, deviations = [], []
            for side in (
                np.broadcast_to(values[position], both_valid.shape),
                values[position:],
            ):
                shift = np.nan_to_num(np.take_along_axis(side, first_valid_row, axis=1))
                shifted = np.where(both_valid, side - shift, 0.0)
                shifted_mean = (
                    shifted.sum(axis=1, keepdims=True) / np.maximum(n, 1)[:, None]
                )
                means.append((shift + shifted_mean)[:, 0] * (n > 0))
                deviations.append(np.where(both_valid, shifted - shifted_mean, 0.0))
            x, y = deviations
            moments.append(
                [
                    n,
                    *means,
                    *(np.einsum("ij,ij->i", p, q) for p, q in ((x, x), (y, y), (x, y))),
                ]
            )
        return np.concatenate(moments, axis=1)

    def summarise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        a, b = (index.astype("int32") for index in np.triu_indices(num_columns))
        acc = np.zeros((6, len(a)))
        for batch in batches:
            if batch.num_rows:
                stats = summarise_batch(
                    np.array(
                        [
                            column.to_numpy(zero_copy_only=False)
                            for column in batch.columns
                        ]
                    )
                )
                weight = stats[0] / np.maximum(acc[0] + stats[0], 1)
                diff_a, diff_b = stats[1:3] - acc[1:3]
                acc[3:] += stats[3:] + acc[0] * weight * np.array(
                    [diff_a * diff_a, diff_b * diff_b, diff_a * diff_b]
                )
                acc[1:3] += weight * np.array([diff_a, diff_b])
                acc[0] += stats[0]
        yield pa.RecordBatch.from_arrays(
            [pa.array(column) for column in (a, b, *acc)], names=output_names
        )

    doubles = df.selectExpr(
        *(f"double({name}) AS _{position}" for position, name in enumerate(columns))
    )
    return _merge_partial_moments(
        doubles.mapInArrow(summarise_partition, to_ddl(_PARTIAL_SCHEMA)).filter("n > 0")
    )


def _merge_partial_moments(partials: DataFrame) -> DataFrame:
    """Merge partial moments by adding the within-partition and between-partition sums of squares and products."""
    window = "OVER (PARTITION BY a, b)"
    with_shift = with_columns(
        partials, {f"anchor_{side}": f"min(mean_{side}) {window}" for side in "ab"}
    )
    means = {
        f"centre_{side}": f"anchor_{side} + sum(n * (mean_{side} - anchor_{side})) {window} / sum(n) {window}"
        for side in "ab"
    }
    diffs = with_columns(
        with_columns(with_shift, means),
        {f"gap_{side}": f"mean_{side} - centre_{side}" for side in "ab"},
    )
    return aggregate(
        diffs,
        ["a", "b"],
        {
            "n": "bigint(sum(n))",
            "mean_a": "min(centre_a)",
            "mean_b": "min(centre_b)",
            "squares_a": "sum(squares_a + n * gap_a * gap_a)",
            "squares_b": "sum(squares_b + n * gap_b * gap_b)",
            "products": "sum(products + n * gap_a * gap_b)",
        },
    )


def mean_and_covariance(
    df: DataFrame, columns: Sequence[str]
) -> tuple[int, np.ndarray, np.ndarray]:
    """Return the largest non-missing count of any column, the means and the sample covariance matrix.

    Statistics with too few rows to compute are 0.
    """
    max_count = 0
    mean = np.zeros(len(columns))
    covariance = np.zeros((len(columns), len(columns)))
    for pair in pairwise_moments(df, columns).collect():
        covariance[pair.a, pair.b] = covariance[pair.b, pair.a] = pair.products / max(
            pair.n - 1, 1
        )
        if pair.a == pair.b:
            max_count, mean[pair.a] = max(max_count, pair.n), pair.mean_a
    return max_count, mean, covariance
