"""Walk-forward backtest of application scoring, retraining each quarter only on data available at its start."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from loanloom.features.labels import EARLY_ARREARS_MONTHS, label_early_arrears
from loanloom.features.point_in_time import join_features_as_of
from loanloom.layers.views import Layers
from loanloom.models.default_risk import DefaultRiskModel
from loanloom.operators.frames import aggregate, with_columns, union_all
from loanloom.schemas import ATTRIBUTES, CLICKSTREAM, COUNTER_COLUMNS, FINANCIALS
from loanloom.snapshots import date_literal
from loanloom.workspace import checkpoint, run_concurrently

# Customer features available at application time. The only loan features are amount and tenure.
CUSTOMER_FEATURES = {
    ATTRIBUTES: ("age",),
    FINANCIALS: (*FINANCIALS.parsed, "credit_mix", "payment_of_min_amount"),
    CLICKSTREAM: COUNTER_COLUMNS,
}
FEATURE_COLUMNS = (
    "loan_amt",
    "tenure",
    *(name for names in CUSTOMER_FEATURES.values() for name in names),
)


def build_applications(layers: Layers) -> DataFrame:
    """Return loans first seen at ``mob`` 0, with point-in-time ``FEATURE_COLUMNS``, ``outcome`` and ``known_on``."""
    loan_book = checkpoint(
        layers.loan_book().select(
            "loan_id",
            "snapshot_date",
            "customer_id",
            "loan_amt",
            "tenure",
            "mob",
            "dpd",
        )
    )
    earliest = aggregate(
        loan_book,
        ["loan_id"],
        {"first": "min(struct(snapshot_date, mob, customer_id, loan_amt, tenure))"},
    )
    outcomes = label_early_arrears(loan_book).select("loan_id", "outcome", "known_on")
    new_loans = checkpoint(
        earliest.filter("first.mob = 0")
        .select("loan_id", "first.*")
        .join(outcomes, "loan_id")
    )
    applications = join_features_as_of(new_loans, layers, CUSTOMER_FEATURES)
    return applications.select(
        "loan_id", "snapshot_date", "outcome", "known_on", *FEATURE_COLUMNS
    )


def backtest(
    applications: DataFrame,
    model_dates: Sequence[date],
    last_snapshot: date,
    model_dir: str,
) -> DataFrame:
    """Score the quarter starting on each model date with a model trained on earlier applications.

    Training uses only applications whose early-arrears window closed before the model date, since only bad outcomes
    would be known for more recent ones. Each model is saved under ``model_dir/<date>`` with its metrics on the
    quarter's uncensored applications whose window has closed by ``last_snapshot``.
    """
    applications = with_columns(
        applications, {"defaulted": "IF(outcome = 'censored', NULL, outcome = 'bad')"}
    )

    def score_quarter(model_date: date) -> DataFrame:
        cutoff = date_literal(model_date)
        train_df = applications.filter(
            f"snapshot_date <= add_months({cutoff}, -{EARLY_ARREARS_MONTHS + 1}) AND known_on < {cutoff}"
        )
        quarter_df = applications.filter(f"trunc(snapshot_date, 'quarter') = {cutoff}")
        holdout_df = quarter_df.filter(
            f"add_months(snapshot_date, {EARLY_ARREARS_MONTHS}) <= {date_literal(last_snapshot)}"
        )
        model = DefaultRiskModel.fit(train_df, FEATURE_COLUMNS)
        model.save(
            applications.sparkSession,
            f"{model_dir}/{model_date}",
            model.evaluate(holdout_df),
        )
        return model.score(quarter_df).selectExpr(
            "loan_id",
            "snapshot_date",
            f"{cutoff} AS model_date",
            f"{train_df.count()}L AS training_rows",
            "outcome",
            "default_probability AS bad_probability",
        )

    return union_all(
        run_concurrently(applications.sparkSession, score_quarter, model_dates)
    )
