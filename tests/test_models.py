"""Tests for the ML jobs, evaluated on holdout data or against NumPy reference results."""

from __future__ import annotations

import math
import os
import random
from datetime import date

import numpy as np
import pytest

from loanloom.features.check_sql import EARLY_ARREARS
from loanloom.layers.check_sql import with_layer_ctes
from loanloom.layers.views import open_layers
from loanloom.models import anomalies, backtest, behaviour, queries, selection
from loanloom.models.default_risk import DefaultRiskModel
from loanloom.models.encoding import Encoder
from loanloom.models.income import IncomeModel
from loanloom.models.registry import load_model
from loanloom.schemas import COUNTER_COLUMNS, FINANCIALS, GOLD_SCHEMA
from loanloom.snapshots import month_starts
from loanloom.workspace import checkpoint
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    make_df,
    rows_of,
    collect_column,
)

JUNE = date(2023, 6, 1)
LABELLED_SCHEMA = {**GOLD_SCHEMA, "defaulted": "boolean"}
APPLICATIONS_SQL = """SELECT loan_id, min(snapshot_date) AS applied FROM book
                  GROUP BY loan_id HAVING arg_min(mob, snapshot_date) = 0"""


def load_counter_vectors(data_dir):
    query = f"SELECT customer_id, snapshot_date, {', '.join(COUNTER_COLUMNS)} FROM top_clickstream WHERE total_clicks >= 0"
    rows = sorted(connect_duckdb(data_dir).sql(with_layer_ctes(query)).fetchall())
    return [row[:2] for row in rows], np.array([row[2:] for row in rows], dtype=float)


def test_default_risk_model_ranks_holdout_loans_and_is_persisted(
    spark, sample_dir, tmp_path
):
    scored = rows_of(
        queries.default_risk_model(spark, sample_dir, output_dir=str(tmp_path))
    )
    labels = dict(connect_duckdb(sample_dir).sql("FROM loan_outcomes").fetchall())
    bad_scores, good_scores = (
        np.array([p for *_, loan_id, p in scored if labels.get(loan_id) is outcome])
        for outcome in (True, False)
    )
    auc = np.mean(
        [
            (score > good_scores).mean() + (score == good_scores).mean() / 2
            for score in bad_scores
        ]
    )
    assert auc >= 0.7
    assert all(
        month >= date(2024, 7, 1) and 0 <= probability <= 1
        for _, month, _, probability in scored
    )

    metrics = load_model(spark, str(tmp_path))["quality"]
    assert metrics["area_under_roc"] == pytest.approx(auc, abs=1e-3)
    assert metrics["mean_squared_error"] < metrics["mean_squared_error_of_default_rate"]
    unseen_df = make_df(
        spark,
        [{}, {"payment_behaviour": "never seen", "annual_income": 3e38}],
        GOLD_SCHEMA,
    )
    reloaded = DefaultRiskModel.load(spark, str(tmp_path))
    assert all(
        0 <= probability <= 1
        for probability in collect_column(
            reloaded.score(unseen_df), "default_probability"
        )
    )


@pytest.mark.parametrize(
    ("outcomes", "chance"), [([], 0.0), ([False] * 3, 0.0), ([True] * 3, 1.0)]
)
def test_default_risk_falls_back_to_base_rate_without_both_classes(
    spark, outcomes, chance
):
    model = DefaultRiskModel.fit(
        make_df(
            spark, [{"defaulted": outcome} for outcome in outcomes], LABELLED_SCHEMA
        )
    )
    assert collect_column(
        model.score(make_df(spark, [{}], GOLD_SCHEMA)), "default_probability"
    ) == [chance]


def test_income_model_outperforms_median_baseline(spark, sample_dir, tmp_path):
    predictions = rows_of(
        queries.income_imputation_model(spark, sample_dir, output_dir=str(tmp_path))
    )
    baseline_sql = "SELECT median(annual_income) FROM top_financials WHERE snapshot_date < DATE '2024-07-01'"
    [(median,)] = (
        connect_duckdb(sample_dir).sql(with_layer_ctes(baseline_sql)).fetchall()
    )
    y_true, y_pred = np.array([row[2:] for row in predictions if row[2] is not None]).T
    assert np.median(abs(y_pred - y_true)) <= np.median(abs(median - y_true)) / 2
    assert all(0 <= prediction <= 1e6 for *_, prediction in predictions)
    all_null_df = make_df(spark, [{}], FINANCIALS.silver)
    assert (
        0
        <= collect_column(
            IncomeModel.load(spark, str(tmp_path)).predict(all_null_df),
            "predicted_income",
        )[0]
        <= 1e6
    )


def test_income_model_handles_empty_and_single_row_training_sets(spark):
    all_null_df = make_df(spark, [{}], FINANCIALS.silver)
    assert collect_column(
        IncomeModel.fit(all_null_df.limit(0)).predict(all_null_df), "predicted_income"
    ) == [None]
    single_row_df = make_df(spark, [{"annual_income": 5e4}], FINANCIALS.silver)
    assert collect_column(
        IncomeModel.fit(single_row_df).predict(all_null_df), "predicted_income"
    ) == [pytest.approx(5e4)]


def test_segmentation_converges_to_compact_clusters(spark, sample_dir, tmp_path):
    keys, points = load_counter_vectors(sample_dir)
    actual = sorted(
        rows_of(
            queries.clickstream_segments(spark, sample_dir, output_dir=str(tmp_path))
        )
    )
    assert [row[:2] for row in actual] == keys
    segments = np.array([row[2] for row in actual])
    distances = np.array(
        [
            ((points - points[segments == s].mean(axis=0)) ** 2).sum(axis=1)
            for s in range(6)
        ]
    ).T
    assigned_distances = distances[np.arange(len(points)), segments]
    assert [row[3] for row in actual] == pytest.approx(assigned_distances.tolist())
    assert (assigned_distances <= distances.min(axis=1)).mean() >= 0.98
    assert (
        assigned_distances.sum() <= 0.65 * ((points - points.mean(axis=0)) ** 2).sum()
    )
    assert len(behaviour.SegmentationModel.load(spark, str(tmp_path)).centres) == 6


def test_segments_are_fitted_on_all_points_in_small_partitions(spark, monkeypatch):
    partition_sizes = []
    original_fit = behaviour.KMeans.fit

    def spy_fit(model, vectors_df):
        partition_sizes.extend(
            collect_column(
                vectors_df.selectExpr("spark_partition_id() AS task")
                .groupBy("task")
                .count(),
                "count",
            )
        )
        return original_fit(model, vectors_df)

    monkeypatch.setattr(behaviour.KMeans, "fit", spy_fit)
    points_df = spark.range(180_000, numPartitions=1).selectExpr(
        *(f"int(id % 6) AS {name}" for name in COUNTER_COLUMNS)
    )
    assert [
        centre[0] for centre in behaviour.SegmentationModel.fit(points_df).centres
    ] == pytest.approx(list(range(6)))
    assert sum(partition_sizes) == 180_000 and max(partition_sizes) < 140_000


def test_identical_points_yield_one_segment_and_no_principal_components(spark):
    points_df = make_df(
        spark,
        [
            {"customer_id": f"CU{n}", **dict.fromkeys(COUNTER_COLUMNS, 7)}
            for n in range(9)
        ],
        GOLD_SCHEMA,
    )
    assert set(
        collect_column(
            behaviour.SegmentationModel.fit(points_df).assign(points_df), "segment"
        )
    ) == {0}
    assert behaviour.Components.fit(points_df).loadings(spark).isEmpty()


def test_pca_matches_numpy(spark, sample_dir, tmp_path):
    keys, points = load_counter_vectors(sample_dir)
    variances, eigenvectors = np.linalg.eigh(np.cov(points.T))
    total_variance = variances.sum()
    components = np.array(
        [
            vector * np.sign(vector[abs(vector).argmax()])
            for vector in eigenvectors.T[:-4:-1]
        ]
    )
    assert rows_of(
        queries.clickstream_components(spark, sample_dir, output_dir=str(tmp_path))
    ) == [
        (
            n + 1,
            name,
            pytest.approx(loading, abs=1e-6),
            pytest.approx(variance),
            pytest.approx(variance / total_variance),
        )
        for n, variance in enumerate(variances[:-4:-1])
        for name, loading in zip(COUNTER_COLUMNS, components[n])
    ]
    scores = sorted(rows_of(spark.read.parquet(str(tmp_path / "scores"))))
    assert [row[:2] for row in scores] == keys
    assert np.allclose(
        [row[2:] for row in scores],
        (points - points.mean(axis=0)) @ components.T,
        atol=1e-4,
    )


def test_feature_selection_finds_informative_columns(spark):
    rng = random.Random(6)

    def make_application():
        row = {
            name: rng.randrange(100)
            for name in ("fe_1", "fe_2", "fe_3", "interest_rate")
        }
        row["credit_mix"] = rng.choice(["Weak", "it's \\ fine", None])
        risk = 0.6 * row["interest_rate"] / 100 + 0.35 * (row["credit_mix"] == "Weak")
        return row | {"defaulted": rng.random() < risk}

    train_df, holdout_df = (
        make_df(spark, [make_application() for _ in range(1500)], LABELLED_SCHEMA)
        for _ in range(2)
    )
    candidates = ["fe_1", "fe_2", "fe_3", "interest_rate", "credit_mix"]
    selected = selection.select_features(train_df, holdout_df, candidates).collect()
    assert {row.column_name for row in selected[:2]} == {"interest_rate", "credit_mix"}
    assert selected[0].selected_auc > 0.7 > selected[0].hand_picked_auc


def test_income_inconsistent_with_salary_is_flagged(spark):
    rng = random.Random(7)
    salaries = [rng.lognormvariate(8, 0.5) for _ in range(300)]
    rows = [
        {"monthly_inhand_salary": s, "annual_income": 12 * s * rng.uniform(0.95, 1.05)}
        for s in salaries
    ]
    rows += [
        {"monthly_inhand_salary": 1500.0, "annual_income": 80_000.0},
        {"annual_income": 80_000.0},
        {},
    ]
    keyed_rows = [
        dict(row, customer_id=f"CU{n}", snapshot_date=JUNE, fe_1=n % 7 or None)
        for n, row in enumerate(rows)
    ]
    scores_df = anomalies.anomaly_scores(
        make_df(spark, keyed_rows, GOLD_SCHEMA),
        ["annual_income", "monthly_inhand_salary", "fe_1"],
    )
    ranked = scores_df.orderBy(scores_df.anomaly_score.desc()).collect()
    assert len(ranked) == len(rows) and sum(
        row.needs_review for row in ranked
    ) == math.ceil(len(rows) / 100)
    assert (
        ranked[0].customer_id == "CU300"
        and ranked[0].needs_review
        and ranked[0].strangest_column != "fe_1"
    )


def test_feature_selection_finds_signal_in_rare_category_or_multivalued_column(spark):
    rng = random.Random(8)
    # "job n" is the nth most frequent of 40 occupations.
    occupations = [f"job {n}" for n in range(1, 41) for _ in range(90 - n)]
    loan_types = [
        ", ".join(rng.sample(["Auto", "Home", "Payday", "Student", "Card"], 2))
        for _ in occupations
    ]
    rows = [
        {"occupation": occupation, "type_of_loan": loan_type, "fe_1": rng.randrange(9)}
        for occupation, loan_type in zip(occupations, loan_types)
    ]
    for column, is_bad in (
        ("occupation", lambda value: value == "job 30"),
        ("type_of_loan", lambda value: "Payday" in value),
    ):
        train_df = make_df(
            spark,
            [row | {"defaulted": is_bad(row[column])} for row in rows],
            LABELLED_SCHEMA,
        )
        selected = selection.forward_selection(
            train_df, Encoder.fit(train_df, list(rows[0])), most=1
        )
        assert selected == {column: pytest.approx(1)}


def test_encoder_respects_bucket_count_and_clip_threshold(spark):
    df = spark.range(5000).selectExpr(
        "string(id) AS occupation", "IF(id = 0, 1e9, id) AS fe_1"
    )
    encoder = Encoder.fit(df, df.columns, buckets=8, clip_at=50.0)
    assert encoder.categories == {"occupation": list(range(8))}
    assert df.selectExpr(f"max({encoder.standardised('fe_1')})").first()[0] == 50


def test_feature_selection_on_full_store_generalises_to_later_months(spark, sample_dir):
    selected = queries.learned_feature_selection(spark, sample_dir).collect()
    assert [row.selection_rank for row in selected] == list(range(1, len(selected) + 1))
    assert {row.column_name for row in selected} <= set(selection.CANDIDATES)
    assert sorted(row.explained_share for row in selected) == [
        row.explained_share for row in selected
    ]
    assert selected[0].selected_auc >= 0.7


def test_outliers_are_preserved_when_clipping_is_disabled(spark):
    def standardise_outlier(clip_at):
        encoder = Encoder({"age": [30.0, 10.0]}, {}, 256, clip_at)
        return spark.sql(
            f"SELECT {encoder.standardised('age')} FROM VALUES (130D) AS wild(age)"
        ).first()[0]

    assert (standardise_outlier(4.0), standardise_outlier(None)) == (4.0, 10.0)


def test_imputed_age_is_never_the_most_anomalous_column(spark, sample_dir):
    scores = queries.application_anomaly_scores(spark, sample_dir).collect()
    ages = (
        connect_duckdb(sample_dir)
        .sql(with_layer_ctes("SELECT customer_id, snapshot_date, age FROM gold"))
        .fetchall()
    )
    imputed_keys = {
        (customer_id, month)
        for customer_id, month, age in ages
        if age is not None and (age > 100 or age % 1)
    }
    age_anomaly_keys = {
        (row.customer_id, row.snapshot_date)
        for row in scores
        if row.strangest_column == "age"
    }
    assert (
        len(scores) == len(ages)
        and imputed_keys
        and age_anomaly_keys
        and not imputed_keys & age_anomaly_keys
    )


def test_backtest_does_not_leak_future_data(spark, sample_dir, tmp_path):
    scored = queries.application_score_backtest(
        spark, sample_dir, output_dir=str(tmp_path / "all")
    ).collect()
    applications_2024 = (
        connect_duckdb(sample_dir)
        .sql(with_layer_ctes(f"FROM ({APPLICATIONS_SQL}) WHERE year(applied) = 2024"))
        .fetchall()
    )
    assert_same_rows(
        [(row.loan_id, row.snapshot_date) for row in scored], applications_2024
    )
    bad_scores, good_scores = (
        np.array([row.bad_probability for row in scored if row.outcome == outcome])
        for outcome in ("bad", "good")
    )
    assert np.mean([(score > good_scores).mean() for score in bad_scores]) >= 0.6
    assert (
        load_model(spark, str(tmp_path / "all" / "2024-01-01"))["quality"][
            "labelled_rows"
        ]
        > 0
    )

    # Excluding all data after January must not change the scores of January's loans.
    january = date(2024, 1, 1)
    truncated_layers = open_layers(
        spark, sample_dir, month_starts("2023-01-01", january)
    )
    rescored_df = backtest.backtest(
        checkpoint(backtest.build_applications(truncated_layers)),
        [january],
        january,
        str(tmp_path / "cut"),
    )
    assert {
        row.loan_id: pytest.approx(row.bad_probability, abs=1e-6)
        for row in rescored_df.collect()
    } == {
        row.loan_id: row.bad_probability
        for row in scored
        if row.snapshot_date == january
    }


def test_backtest_trains_on_all_matured_applications_and_ranks_new_ones(
    spark, sample_dir, tmp_path
):
    data_dir = os.path.join(os.path.dirname(sample_dir), "sf0.1")
    scored = queries.application_score_backtest(
        spark, data_dir, output_dir=str(tmp_path)
    ).collect()
    label_dates_sql = f"""SELECT (applied + INTERVAL 7 MONTH)::DATE, known_on FROM ({with_layer_ctes(APPLICATIONS_SQL)})
                        JOIN ({EARLY_ARREARS}) USING (loan_id) WHERE outcome != 'censored'"""
    label_dates = connect_duckdb(data_dir).sql(label_dates_sql).fetchall()
    assert {(row.model_date, row.training_rows) for row in scored} == {
        (
            model_date,
            sum(
                window_end <= model_date and known_on < model_date
                for window_end, known_on in label_dates
            ),
        )
        for model_date in (date(2024, month, 1) for month in (1, 4, 7, 10))
    }
    matured = [row for row in scored if row.snapshot_date.month <= 6]
    bad_scores, good_scores = (
        np.array([row.bad_probability for row in matured if row.outcome == outcome])
        for outcome in ("bad", "good")
    )
    assert (
        len(bad_scores) + len(good_scores) >= 2000
        and np.mean([(score > good_scores).mean() for score in bad_scores]) >= 0.62
    )
