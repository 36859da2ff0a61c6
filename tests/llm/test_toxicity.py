"""Tests for the CNN toxicity classifier on held-out texts. The toxic phrases are synthetic."""

from __future__ import annotations

import os
import random

import numpy as np
import pyarrow as pa
import pytest

from loanloom.llm.corpus import texts as distinct_texts
from loanloom.llm.queries import toxicity_scores
from loanloom.llm.text_cnn import TextCnnConfig, TextCnn, EncodedTexts
from loanloom.llm.toxicity import calibrate_thresholds, sample_training_data
from tests.llm.support import (
    collect_by_doc_id,
    documents,
    odd_corpus,
    generate_text,
    write_corpus,
)
from tests.support import make_df, rows_of

SMALL_ARCHITECTURE = TextCnnConfig(buckets=2**16)


def insert_phrase(rng, text, phrase):
    words = text.split(" ")
    words.insert(rng.randrange(len(words)), phrase)
    return " ".join(words)


def test_detects_single_toxic_word_anywhere_in_long_text():
    rng = random.Random(5)
    labels = np.array([int(n % 5 == 0) for n in range(400)])
    texts = [
        insert_phrase(
            rng,
            generate_text(rng, 80),
            rng.choice(["Zorgling,", "blatherx!"]) if toxic else "ba",
        )
        for toxic in labels
    ]
    model = TextCnn(SMALL_ARCHITECTURE).fit(pa.array(texts[:300]), labels[:300])
    assert ((model.score(pa.array(texts[300:])) >= 0.5) == labels[300:]).mean() >= 0.98
    long_text = generate_text(rng, 40_000)
    clean_score, toxic_score, empty_score = model.score(
        pa.array([long_text, f"{long_text} ZORGLING", ""])
    )
    assert max(clean_score, empty_score) < 0.5 < toxic_score
    assert model.score(pa.array(texts[:9])) == pytest.approx(
        [model.score(pa.array([text]))[0] for text in texts[:9]], abs=1e-5
    )


def test_wide_filters_learn_word_order():
    rng = random.Random(6)
    labels = np.arange(700) % 2
    texts = [
        insert_phrase(rng, generate_text(rng, 6), "you fool" if toxic else "fool you")
        for toxic in labels
    ]
    model = TextCnn(SMALL_ARCHITECTURE).fit(pa.array(texts[:600]), labels[:600])
    assert ((model.score(pa.array(texts[600:])) >= 0.5) == labels[600:]).mean() >= 0.95


def make_random_network():
    model = TextCnn(TextCnnConfig(filters_per_width=2, channels=3, buckets=16), float)
    rng = np.random.default_rng(8)
    for weight in (model.embeddings, *model.dense_weights):
        weight[:] = rng.normal(0, 0.3, weight.shape)
    model.filters *= model.mask
    return model


def reference_score(model, text):
    encoded = EncodedTexts.of(pa.array([text]), model.shape)
    vectors = [
        model.embeddings[encoded.rows[:, word_id]].sum(axis=0)
        for word_id in encoded.numbers
    ]
    padded = np.concatenate([*vectors, np.zeros(15)])
    pooled = [
        max(kernel @ padded[3 * i : 3 * i + 15] for i in range(len(vectors) or 1))
        for kernel in model.filters
    ]
    logit = (
        np.maximum(pooled + model.filter_bias, 0) @ model.output + model.output_bias[0]
    )
    return 1 / (1 + np.exp(-logit))


def test_scores_and_low_temperature_loss_match_reference_forward_pass():
    model = make_random_network()
    texts = ["", "one", "a a a a a a", generate_text(random.Random(9), 50)]
    expected_scores = [reference_score(model, text) for text in texts]
    assert model.score(pa.array(texts)) == pytest.approx(expected_scores)
    grads = model.gradients(
        EncodedTexts.of(pa.array(texts), model.shape), np.ones(4), temperature=1e-9
    )
    assert grads.loss == pytest.approx(-np.log(expected_scores).sum())


def test_gradients_match_finite_differences():
    model = make_random_network()
    labels = np.array([0, 1, 1, 0])
    encoded = EncodedTexts.of(
        pa.array(["", "one", "a b a b a b", generate_text(random.Random(9), 20)]),
        model.shape,
    )
    grads = model.gradients(encoded, labels, 0.3)
    embedding_grad = np.zeros_like(model.embeddings)
    embedding_grad[grads.rows] = grads.embeddings
    for weight, grad in zip(
        [model.embeddings, *model.dense_weights],
        [embedding_grad, *grads.dense],
        strict=True,
    ):
        for index in zip(*np.nonzero(weight), strict=True):
            value, losses = weight[index], []
            for delta in (1e-6, -1e-6, 0):
                weight[index] = value + delta
                losses.append(model.gradients(encoded, labels, 0.3).loss)
            assert grad[index] == pytest.approx(
                (losses[0] - losses[1]) / 2e-6, abs=1e-6
            )


@pytest.mark.parametrize(("labels", "score"), [([], 0), ([0, 0], 0), ([1, 1], 1)])
def test_score_falls_back_to_base_rate_when_a_class_is_missing(labels, score):
    model = TextCnn(SMALL_ARCHITECTURE).fit(
        pa.array(["text"] * len(labels), pa.string()), np.array(labels)
    )
    assert model.score(pa.array(["other", ""])) == pytest.approx([score] * 2, abs=1e-5)


def test_calibrates_threshold_per_language(spark):
    scores = {"low": (0.1, 0.3), "high": (0.7, 0.9)}
    rows = [
        {"language": lang, "score": pair[n % 2], "label": n % 2}
        for lang, pair in scores.items()
        for n in range(600)
    ]
    scored_df = make_df(
        spark, rows, {"language": "string", "score": "double", "label": "int"}
    )
    thresholds = dict(rows_of(calibrate_thresholds(scored_df)))
    assert all(low < thresholds[lang] <= high for lang, (low, high) in scores.items())


@pytest.mark.parametrize(
    ("clean", "toxic", "threshold"),
    [(0.105, 0.905, 0.5), (0.105, 0.305, 0.3), (0.705, 0.9, 0.71)],
)
def test_tie_break_prefers_threshold_closest_to_half(spark, clean, toxic, threshold):
    rows = [
        {"language": "en", "score": score, "label": label}
        for label, score in enumerate((clean, toxic))
    ]
    scored_df = make_df(
        spark, rows, {"language": "string", "score": "double", "label": "int"}
    )
    assert rows_of(calibrate_thresholds(scored_df)) == [("en", threshold)]


def test_training_sample_respects_size_limits(spark):
    docs_df = distinct_texts(
        documents(spark, [f"text {n:04d}" for n in range(200)] * 2)
    )
    labels_df = docs_df.selectExpr("doc_id", "1 AS label")
    assert [
        sample_training_data(docs_df, labels_df, *limits).count()
        for limits in ((7, 999), (999, 45))
    ] == [7, 5]


def test_scores_edge_case_corpus_without_held_out_label_leakage(
    spark, odd_corpus_dir, odd_texts, tmp_path
):
    scores = collect_by_doc_id(toxicity_scores(spark, odd_corpus_dir))
    assert scores.keys() == odd_texts.keys()
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
        for row in scores.values()
    )

    tables = odd_corpus()
    held_out_ids = {doc_id for doc_id, row in scores.items() if row.held_out}
    tables["labels"] = [
        row | {"toxic": 1} if row.get("doc_id") in held_out_ids else row
        for row in tables["labels"]
    ]
    assert (
        held_out_ids
        and collect_by_doc_id(toxicity_scores(spark, write_corpus(tmp_path, **tables)))
        == scores
    )


def test_held_out_f1_on_sample_corpus(spark, sample_dir):
    corpus_dir = os.path.join(os.path.dirname(sample_dir), "sf0.1")
    predictions_df = (
        toxicity_scores(spark, corpus_dir)
        .filter("held_out")
        .join(spark.read.parquet(f"{corpus_dir}/labels.parquet"), "doc_id")
    )
    [(f1,)] = rows_of(
        predictions_df.selectExpr(
            "2 * sum(predicted * toxic) / (sum(predicted) + sum(toxic))"
        )
    )
    assert f1 >= 0.9
