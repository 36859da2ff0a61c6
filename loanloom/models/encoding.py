"""Robust scaling and feature hashing, fitted on the training data only."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from loanloom.functions.arithmetic import signed_log
from loanloom.operators.frames import melt, with_columns
from loanloom.operators.order_statistics import quantile_rank, values_at_ranks

# Monetary columns that are log-transformed because they span orders of magnitude.
_LOG_SCALED_COLUMNS = (
    "loan_amt",
    "due_amt",
    "paid_amt",
    "overdue_amt",
    "balance",
    "annual_income",
    "monthly_inhand_salary",
    "outstanding_debt",
    "total_emi_per_month",
    "amount_invested_monthly",
)
# String columns that hold multiple comma-separated categories.
_MULTI_VALUE_COLUMNS = ("type_of_loan",)
# Interdecile range of a normal distribution, in standard deviations.
_NORMAL_INTERDECILE_RANGE = 2.5631


def _numeric_feature_expr(name: str) -> str:
    return signed_log(name) if name in _LOG_SCALED_COLUMNS else f"double({name})"


def _hash_buckets_expr(name: str, buckets: int) -> str:
    """Build a SQL expression for a categorical column's array of hash buckets. Null input gives null."""

    def bucket_pair_expr(category: str) -> str:
        return f"array(pmod(xxhash64({category}), {buckets}), pmod(xxhash64({category}, 1), {buckets}))"

    if name in _MULTI_VALUE_COLUMNS:
        return f"flatten(transform(split({name}, ','), category -> {bucket_pair_expr('trim(category)')}))"
    return f"IF({name} IS NULL, NULL, {bucket_pair_expr(name)})"


@dataclass(frozen=True)
class Encoder:
    """Feature encoder storing each numeric column's median and scale, and each categorical column's observed buckets.

    Each category is hashed into two of ``buckets``, so none is dropped, full collisions are rare, and the term count is
    bounded regardless of cardinality. Standardised values are clipped at ``clip_at`` robust standard deviations so that
    a single outlier cannot dominate; None disables clipping.
    """

    numbers: dict[str, list[float]]
    categories: dict[str, list[int]]
    buckets: int
    clip_at: float | None

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        columns: Sequence[str],
        buckets: int = 256,
        clip_at: float | None = 4.0,
    ) -> Encoder:
        """Fit the encoder using exact deciles, which are robust to outliers and independent of partitioning."""
        dtypes = dict(train_df.dtypes)
        categorical = [name for name in columns if dtypes[name] == "string"]
        numeric = [name for name in columns if name not in categorical]
        scaling = {name: [0.0, 1.0] for name in numeric}
        category_buckets = {name: [] for name in categorical}

        if numeric:
            values = melt(
                with_columns(
                    train_df, {name: _numeric_feature_expr(name) for name in numeric}
                ),
                [],
                numeric,
                "double",
            )
            ranks = {
                "low": quantile_rank(1, 10),
                "median": quantile_rank(1, 2),
                "high": quantile_rank(9, 10),
            }
            for row in values_at_ranks(values, ["column_name"], ranks).collect():
                scaling[row.column_name] = [
                    row.median,
                    (row.high - row.low) / _NORMAL_INTERDECILE_RANGE or 1.0,
                ]
        if categorical:
            hashed = melt(
                with_columns(
                    train_df,
                    {name: _hash_buckets_expr(name, buckets) for name in categorical},
                ),
                [],
                categorical,
                "array<int>",
            )
            for name, bucket in sorted(
                hashed.selectExpr("column_name", "explode(value)").distinct().collect()
            ):
                category_buckets[name].append(bucket)
        return cls(scaling, category_buckets, buckets, clip_at)

    def only(self, columns: Sequence[str]) -> Encoder:
        return replace(
            self,
            numbers={
                name: scaling
                for name, scaling in self.numbers.items()
                if name in columns
            },
            categories={
                name: bucket_ids
                for name, bucket_ids in self.categories.items()
                if name in columns
            },
        )

    def standardised(self, name: str) -> str:
        """Build a SQL expression that median-centres, scales and optionally clips a column, preserving nulls."""
        median, scale = self.numbers[name]
        z_score = f"({_numeric_feature_expr(name)} - {median!r}D) / {scale!r}D"
        if self.clip_at is None:
            return f"({z_score})"
        return f"IF({name} IS NULL, NULL, least(greatest({z_score}, -{self.clip_at!r}D), {self.clip_at!r}D))"

    def terms(self) -> list[tuple[str, str]]:
        """Return linear model inputs as (column, SQL expression) pairs. The expressions never evaluate to null.

        Each column gets a null indicator, plus its standardised value or one indicator per observed hash bucket.
        """
        terms = [
            (name, f"coalesce({self.standardised(name)}, 0D)") for name in self.numbers
        ]
        terms += [
            (name, f"double({name} IS NULL)")
            for name in (*self.numbers, *self.categories)
        ]
        for name, bucket_ids in self.categories.items():
            buckets_expr = _hash_buckets_expr(name, self.buckets)
            terms += [
                (name, f"double(array_contains({buckets_expr}, {bucket}L) IS TRUE)")
                for bucket in bucket_ids
            ]
        return terms
