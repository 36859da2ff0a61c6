"""Test the pipeline stages on synthetic cases and every query on empty tables."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import DataFrameWriter

import corpus_pipeline
from loanloom.llm import queries
from loanloom.llm.corpus import read_table
from loanloom.llm.token_files import read_token_files
from loanloom.workspace import checkpoint
from tests.llm.support import (
    apply_random_edits,
    generate_text,
    make_document_rows,
    write_corpus,
)
from tests.support import get_executed_plan, collect_column

JVM_ONLY_QUERIES = [
    queries.benchmark_contamination,
    queries.quality_outliers,
    queries.source_mix,
]
PYTHON_WORKER_QUERIES = [
    queries.toxicity_scores,
    queries.repeated_passages,
    queries.personal_data,
    queries.token_files,
    queries.near_duplicates,
    queries.token_counts,
    queries.benchmark_search,
    queries.leaked_secrets,
]


@pytest.mark.parametrize(
    "job",
    [*PYTHON_WORKER_QUERIES, queries.url_verdicts, corpus_pipeline.run],
    ids=lambda job: job.__name__,
)
def test_empty_input_returns_no_rows(spark, empty_corpus_dir, job):
    assert job(spark, empty_corpus_dir).collect() == []


@pytest.mark.parametrize("job", JVM_ONLY_QUERIES, ids=lambda job: job.__name__)
def test_plans_are_jvm_only_and_empty_input_returns_no_rows(
    spark, empty_corpus_dir, monkeypatch, job
):
    plans, write = [], DataFrameWriter.parquet
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda writer, path: (
            plans.append(get_executed_plan(writer._df)),
            write(writer, path),
        ),
    )
    assert checkpoint(job(spark, empty_corpus_dir)).collect() == []
    assert not any(
        operator in plan
        for plan in plans
        for operator in (
            "Python",
            "Arrow",
            "Pandas",
            "ExistingRDD",
            "Cartesian",
            "NestedLoop",
        )
    )


def test_each_stage_drops_expected_documents(spark, tmp_path):
    rng = random.Random(19)
    clean_texts = [generate_text(rng, 100) for _ in range(80)]
    benchmark_text = generate_text(rng, 20)
    expected_drops = {
        "quality_rules": ["too short", generate_text(rng, 100).replace(" ", "### ")],
        "near_dedup": [clean_texts[3], apply_random_edits(rng, clean_texts[4], 1)],
        "decontamination": [
            f"{generate_text(rng, 50)} {benchmark_text} {generate_text(rng, 50)}"
        ],
    }
    texts = clean_texts + [text for cases in expected_drops.values() for text in cases]
    rows = [
        row | {"source": "small" if row["doc_id"] < 20 else "large"}
        for row in make_document_rows(texts, lang="en")
    ]
    corpus_dir = write_corpus(
        tmp_path, documents=rows, benchmark=[{"item_id": 1, "text": benchmark_text}]
    )

    docs = read_table(spark, corpus_dir, "documents")
    for name, stage in corpus_pipeline.STAGES[:3]:
        filtered_df = checkpoint(stage(spark, docs, corpus_dir))
        assert filtered_df.dtypes == docs.dtypes
        assert {
            texts[n]
            for n in set(collect_column(docs, "doc_id"))
            - set(collect_column(filtered_df, "doc_id"))
        } == set(expected_drops[name])
        docs = filtered_df
    mixed_df = corpus_pipeline.mix_sources(spark, docs, corpus_dir)
    assert mixed_df.dtypes == docs.dtypes and Counter(
        collect_column(mixed_df, "source")
    ) == {"large": 27, "small": 53}


@pytest.mark.parametrize(
    ("stage", "gone"),
    [
        (corpus_pipeline.drop_near_duplicates, {60, 62, 71}),
        (corpus_pipeline.drop_contaminated, {6, 7, 66, 69}),
    ],
)
def test_downstream_filters_keep_null_and_empty_texts_without_duplicating_ids(
    spark, odd_corpus_dir, odd_texts, stage, gone
):
    docs = read_table(spark, odd_corpus_dir, "documents")
    filtered_df = stage(spark, docs, odd_corpus_dir)
    assert filtered_df.dtypes == docs.dtypes and sorted(
        collect_column(filtered_df, "doc_id")
    ) == sorted(odd_texts.keys() - gone)


def test_pipeline_writes_readable_token_files_for_edge_case_corpus(
    spark, odd_corpus_dir, tmp_path
):
    result_df = corpus_pipeline.run(spark, odd_corpus_dir, str(tmp_path))
    copies = Counter(collect_column(result_df, "doc_id"))
    assert copies == Counter(
        collect_column(read_token_files(spark, str(tmp_path)), "doc_id")
    )
    assert max(copies.values()) == 3 and not copies.keys() & {
        None,
        6,
        7,
        60,
        62,
        63,
        64,
        69,
    }
