"""Test quality metrics against a Python reference, and robust estimates against NumPy and injected outliers."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from loanloom.llm.quality import judge_quality
from loanloom.llm.queries import quality_outliers
from loanloom.llm.robust_covariance import MinCovDetEstimator, chi_square_quantile
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    collect_by_doc_id,
    documents,
    generate_text,
    split_words,
)
from tests.support import make_df


def reference_quality_metrics(text):
    words = split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + k
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    failed = len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words)
    symbol_count = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
    )


def test_matches_reference_on_edge_case_corpus(spark, odd_corpus_dir, odd_texts):
    actual = collect_by_doc_id(quality_outliers(spark, odd_corpus_dir))
    assert {doc_id: row[1:7] for doc_id, row in actual.items()} == {
        n: reference_quality_metrics(text) for n, text in odd_texts.items()
    }
    assert all(row.kept != row.base_failed for row in actual.values())


def test_evaluates_quality_on_small_corpus(spark):
    rng = random.Random(2)
    texts = [
        "a b a b a\n\n \na b a b a\nA b\r\nA b",
        "a b c",
        " ".join(f"w{n}#" for n in range(50)),
    ]
    actual = collect_by_doc_id(
        judge_quality(
            documents(spark, texts + [generate_text(rng, 100) for _ in range(6)])
        )
    )
    assert [
        (row.n_dup_lines, row.n_repeat_words, row.distance)
        for row in (actual[0], actual[1])
    ] == [
        (1, 10, None),
        (0, 0, None),
    ]
    assert [row.kept for _, row in sorted(actual.items())] == [False] * 3 + [
        True
    ] * 6 and not actual[2].base_failed


def test_small_group_matches_exact_mcd_and_detects_multivariate_outliers(spark):
    rng = np.random.default_rng(5)
    line = np.linspace(-2, 2, 10)
    # The last two points are multivariate outliers, although each coordinate is well within range.
    points = np.vstack(
        [np.column_stack([line, line + rng.normal(0, 0.1, 10)]), [[1, -1], [-0.5, 1]]]
    ).round(2)
    subsets = (points[list(indices)] for indices in combinations(range(12), 9))
    mcd_subset = min(subsets, key=lambda subset: np.linalg.det(np.cov(subset.T)))

    def squared_mahalanobis(subset, support_fraction):
        """Return squared Mahalanobis distances, correcting the covariance for truncation of a bivariate normal."""
        consistency_factor = (
            1 + (1 - support_fraction) * np.log(1 - support_fraction) / support_fraction
        )
        centred = points - subset.mean(axis=0)
        return (
            centred
            @ np.linalg.inv(np.cov(subset.T, bias=True) / consistency_factor)
            * centred
        ).sum(axis=1)

    expected = squared_mahalanobis(
        points[squared_mahalanobis(mcd_subset, 0.75) <= -2 * np.log(0.025)], 0.975
    )
    rows = [{"group": "g", "x0": x, "x1": y} for x, y in points]
    points_df = make_df(
        spark, rows, {"group": "string", "x0": "double", "x1": "double"}
    )
    estimator = MinCovDetEstimator((1e-4, 1e-4))
    scored_df = estimator.with_distance(
        points_df.join(estimator.fit(points_df), "group")
    )
    actual = {(row.x0, row.x1): row.distance for row in scored_df.collect()}
    assert [actual[x, y] for x, y in points] == pytest.approx(expected, rel=1e-3)
    assert max(expected[:10]) < 10 and min(expected[10:]) > 100


def test_outlier_detection_is_per_group_and_robust_to_duplicated_outliers(spark):
    rng = random.Random(3)

    def generate_table_text():
        return generate_text(rng, 120).replace(" ", " | ")

    duplicated_text = generate_table_text()
    groups = {
        "clean": (
            "web",
            [generate_text(rng, rng.randint(50, 900)) for _ in range(120)],
            True,
        ),
        "junk": (
            "web",
            [generate_table_text() for _ in range(15)] + [duplicated_text] * 200,
            False,
        ),
        "usual for its source": (
            "tables",
            [generate_table_text() for _ in range(32)],
            True,
        ),
        "too few for a group": (
            "tiny",
            [generate_text(rng, 100), generate_text(rng, 200)],
            True,
        ),
        "odd among too few": (
            "tiny",
            [generate_text(rng, 100).replace("a", "a" * 20)],
            False,
        ),
    }
    cases = [
        (source, text, should_keep)
        for source, texts, should_keep in groups.values()
        for text in texts
    ]
    rows = [
        {"doc_id": n, "text": text, "lang": "en", "source": source}
        for n, (source, text, _) in enumerate(cases)
    ]
    actual = collect_by_doc_id(judge_quality(make_df(spark, rows, DOCUMENTS_SCHEMA)))
    assert [actual[n].kept for n in range(len(cases))] == [
        should_keep for *_, should_keep in cases
    ]


def test_estimate_is_robust_to_20_percent_outliers_with_broadcast_disabled(
    spark, monkeypatch
):
    monkeypatch.setattr("loanloom.llm.corpus.BROADCAST_BYTES", -1)
    rng = np.random.default_rng(4)
    inliers = rng.multivariate_normal([1, -2], [[1, 0.8], [0.8, 1]], 2000).round(2)
    points = np.vstack([inliers, rng.normal([6, -8], 0.3, (500, 2)).round(2)])
    points_df = make_df(
        spark,
        [{"group": "g", "x0": x, "x1": y} for x, y in points],
        {"group": "string", "x0": "double", "x1": "double"},
    )
    [model] = MinCovDetEstimator((0.01, 0.01), max_steps=4).fit(points_df).collect()
    cholesky_factor = np.array([[model.l0_0, 0], [model.l1_0, model.l1_1]])
    assert [model.m0, model.m1] == pytest.approx(
        inliers.mean(axis=0), abs=0.05
    ) and model.rows == 2500
    assert cholesky_factor @ cholesky_factor.T == pytest.approx(
        np.cov(inliers.T), abs=0.15
    )


def test_chi_square_quantiles_match_known_values():
    assert [
        chi_square_quantile(0.975, 4),
        chi_square_quantile(0.5, 1),
    ] == pytest.approx([11.1433, 0.4549], abs=1e-4)
