"""Entry points for machine learning jobs that read from a feed directory or a store.

Supervised models train on all but the last six snapshots, which are held out for evaluation. Models and auxiliary
tables are saved under ``output_dir``, which defaults to the shared scratch directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanloom.features.labels import add_default_labels
from loanloom.layers.silver import clean_attribute_rows
from loanloom.layers.views import open_layers
from loanloom.models import anomalies, backtest, behaviour, selection
from loanloom.models.default_risk import BASELINE_FEATURES, DefaultRiskModel
from loanloom.models.income import INCOME_INPUTS, IncomeModel
from loanloom.schemas import ATTRIBUTES, CLICKSTREAM, CUSTOMER_MONTH_KEY, FINANCIALS
from loanloom.snapshots import Snapshots, in_snapshots, month_starts
from loanloom.sources.feeds import Feeds
from loanloom.workspace import checkpoint, allocate_scratch_path

HOLDOUT_MONTHS = 6


def _training_months_predicate(snapshots: Snapshots) -> str:
    return in_snapshots(sorted(snapshots)[:-HOLDOUT_MONTHS])


def _split_train_holdout(
    spark: SparkSession,
    data_dir: str,
    snapshots: Snapshots | None,
    columns: tuple[str, ...],
) -> tuple[DataFrame, DataFrame]:
    """Return the labelled gold rows for the training months and all gold rows for the holdout months."""
    layers = open_layers(spark, data_dir, snapshots)
    gold = layers.stored_gold([*CUSTOMER_MONTH_KEY, "loan_id", *columns])
    df = checkpoint(add_default_labels(gold, Feeds(spark, data_dir).outcomes()))
    is_train_month = _training_months_predicate(layers.snapshots)
    return df.filter(f"{is_train_month} AND defaulted IS NOT NULL"), df.filter(
        f"NOT ({is_train_month})"
    )


def _load_clickstream_features(
    spark: SparkSession, data_dir: str, snapshots: Snapshots | None
) -> DataFrame:
    return checkpoint(
        behaviour.filter_complete_months(
            open_layers(spark, data_dir, snapshots).customer_months(CLICKSTREAM)
        )
    )


def default_risk_model(
    spark: SparkSession,
    data_dir: str,
    snapshots: Snapshots | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Train the default risk model on the published features of earlier months and score the holdout months."""
    train_df, holdout_df = _split_train_holdout(
        spark, data_dir, snapshots, BASELINE_FEATURES
    )
    model = DefaultRiskModel.fit(train_df)
    model.save(
        spark,
        output_dir or allocate_scratch_path(spark, "default-risk"),
        model.evaluate(holdout_df),
    )
    return model.score(holdout_df).select(
        *CUSTOMER_MONTH_KEY, "loan_id", "default_probability"
    )


def learned_feature_selection(
    spark: SparkSession, data_dir: str, snapshots: Snapshots | None = None
) -> DataFrame:
    """Select gold columns that predict default and compare them with the baseline features on the holdout months."""
    return selection.select_features(
        *_split_train_holdout(spark, data_dir, snapshots, selection.CANDIDATES)
    )


def income_imputation_model(
    spark: SparkSession,
    data_dir: str,
    snapshots: Snapshots | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Train an annual income model on the other financial columns and score every row outside the training set."""
    layers = open_layers(spark, data_dir, snapshots)
    financials = layers.customer_months(FINANCIALS)
    df = checkpoint(
        financials.select(*CUSTOMER_MONTH_KEY, "annual_income", *INCOME_INPUTS)
    )
    is_train_row = (
        f"{_training_months_predicate(layers.snapshots)} AND annual_income IS NOT NULL"
    )
    model = IncomeModel.fit(df.filter(is_train_row))
    scoring_df = df.filter(f"NOT ({is_train_row})")
    model.save(
        spark,
        output_dir or allocate_scratch_path(spark, "income-model"),
        model.evaluate(scoring_df),
    )
    return model.predict(scoring_df).select(
        *CUSTOMER_MONTH_KEY, "annual_income", "predicted_income"
    )


def clickstream_segments(
    spark: SparkSession,
    data_dir: str,
    snapshots: Snapshots | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Cluster customer months into six clickstream segments and save the centres for scoring later months."""
    points = _load_clickstream_features(spark, data_dir, snapshots)
    model = behaviour.SegmentationModel.fit(points)
    model.save(spark, output_dir or allocate_scratch_path(spark, "segments"))
    return behaviour.PrincipalComponents(model.assign(points))


def clickstream_components(
    spark: SparkSession,
    data_dir: str,
    snapshots: Snapshots | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Return loadings for the top three clickstream principal components and write each customer month's scores."""
    points = _load_clickstream_features(spark, data_dir, snapshots)
    components = behaviour.Components.fit(points)
    components.scores(points).write.mode("overwrite").parquet(
        f"{output_dir or allocate_scratch_path(spark, 'pca')}/scores"
    )
    return components.loadings(spark)


def application_anomaly_scores(
    spark: SparkSession,
    data_dir: str,
    snapshots: Snapshots | None = None,
    clip_at: float | None = 4.0,
) -> DataFrame:
    """Compute a multivariate anomaly score for each application from its attributes, financials and clickstream."""
    layers = open_layers(spark, data_dir, snapshots)
    unimputed_attributes = clean_attribute_rows(
        layers.bronze(ATTRIBUTES), layers.rules()
    )
    return anomalies.anomaly_scores(
        anomalies.nullify_imputed_ages(layers.gold(), unimputed_attributes),
        clip_at=clip_at,
    )


def application_score_backtest(
    spark: SparkSession,
    data_dir: str,
    snapshots: Snapshots | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Score the latest calendar year's new loans with models trained on data available at the start of each quarter."""
    layers = open_layers(spark, data_dir, snapshots)
    last_snapshot = max(layers.snapshots)
    quarter_starts = month_starts(last_snapshot.replace(month=1), last_snapshot)[::3]
    applications = checkpoint(backtest.build_applications(layers))
    return backtest.backtest(
        applications,
        quarter_starts,
        last_snapshot,
        output_dir or allocate_scratch_path(spark, "application-models"),
    )
