"""Outcome labels for the loans in the feature store."""

from __future__ import annotations

from pyspark.sql import DataFrame

from loanloom.operators.frames import aggregate
from loanloom.operators.joins import lookup_join
from loanloom.schemas import CUSTOMER_MONTH_KEY

EARLY_ARREARS_MONTHS = 6


def add_default_labels(gold_df: DataFrame, outcomes_df: DataFrame) -> DataFrame:
    """Add ``defaulted`` to each gold row; it is null for unlabelled loans. ``gold_df`` is read twice."""
    return lookup_join(gold_df, outcomes_df, ["loan_id"], spread_by=CUSTOMER_MONTH_KEY)


def label_early_arrears(
    loan_book_df: DataFrame, months: int = EARLY_ARREARS_MONTHS, dpd_threshold: int = 30
) -> DataFrame:
    """Label each loan by whether it reached ``dpd_threshold`` days past due in its first ``months`` on book.

    ``known_on`` is the date the label became available, long before any write-off. A loan is good only if every month
    in the window has a non-null ``dpd``. If months are pending or missing and the loan is not already bad, ``outcome``
    is ``censored``, and ``is_bad`` and ``known_on`` are null. A loan first observed after month 1 can be labelled bad
    but never good, so filter on ``seen_from_start`` to avoid biasing rates and models.
    """
    is_observed = f"mob BETWEEN 1 AND {months} AND dpd IS NOT NULL"
    agg_exprs = {
        "customer_id": "min_by(customer_id, snapshot_date)",
        "months_observed": f"size(collect_set(mob) FILTER (WHERE {is_observed}))",
        "seen_from_start": "min(mob) <= 1",
        "first_bad": f"min(snapshot_date) FILTER (WHERE {is_observed} AND dpd >= {dpd_threshold})",
        "last_observed": f"max(snapshot_date) FILTER (WHERE {is_observed})",
    }
    is_fully_observed = f"months_observed = {months}"
    return aggregate(loan_book_df, ["loan_id"], agg_exprs).selectExpr(
        "loan_id",
        "customer_id",
        "months_observed",
        f"CASE WHEN first_bad IS NOT NULL THEN true WHEN {is_fully_observed} THEN false END AS is_bad",
        f"coalesce(first_bad, IF({is_fully_observed}, last_observed, NULL)) AS known_on",
        "CASE is_bad WHEN true THEN 'bad' WHEN false THEN 'good' ELSE 'censored' END AS outcome",
        "seen_from_start",
    )
