"""Test ranked search against a brute-force BM25 reference that scores every document for every query."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from loanloom.llm.geometric_blocks import QueryTopK, IndexSegment
from loanloom.llm.lexical_search import Bm25, rank_documents, search, build_term_vectors
from loanloom.llm.queries import benchmark_search
from tests.llm.support import documents, lower_ascii, odd_corpus, generate_text
from tests.support import make_df, rows_of


def tokenize(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower_ascii(text))


def reference_bm25_search(texts, items, k=10, k1=8, b=75):
    vectors = {
        doc_id: Counter(tokenize(text))
        for doc_id, text in texts.items()
        if tokenize(text)
    }
    num_docs = len(vectors)
    total_terms = sum(vector.total() for vector in vectors.values())
    doc_freqs = Counter(term for vector in vectors.values() for term in vector)

    def score(vector, terms):
        length_norm = 100 - b + b * vector.total() * num_docs // total_terms
        idf_weights = (
            math.floor(1000 * math.log((2 * num_docs + 2) / (2 * doc_freqs[term] + 1)))
            for term in terms
        )
        return sum(
            idf * (10**9 * vector[term] // (1000 * vector[term] + k1 * length_norm))
            for idf, term in zip(idf_weights, terms)
        )

    ranked = []
    for item_id, text in items.items():
        top_k = sorted(
            (-score(vector, tokenize(text)), doc_id)
            for doc_id, vector in vectors.items()
        )[:k]
        ranked += [
            (item_id, rank, doc_id, -neg_score)
            for rank, (neg_score, doc_id) in enumerate(top_k, start=1)
            if neg_score
        ]
    return sorted(ranked)


def make_queries_df(spark, items):
    rows = [{"item_id": item_id, "text": text} for item_id, text in items.items()]
    return make_df(spark, rows, {"item_id": "string", "text": "string"})


def test_search_matches_reference_on_edge_cases(spark, odd_corpus_dir, odd_texts):
    items = {
        item["item_id"]: item["text"]
        for item in odd_corpus()["benchmark"]
        if "item_id" in item
    }
    assert sorted(
        rows_of(benchmark_search(spark, odd_corpus_dir))
    ) == reference_bm25_search(odd_texts, items)


def test_search_on_persisted_vectors_handles_ties_across_segments_and_passes(
    spark, setting, monkeypatch, tmp_path
):
    monkeypatch.setattr("loanloom.llm.corpus.BROADCAST_BYTES", -1)
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "70")
    rng = random.Random(21)
    texts = [f"all {generate_text(rng, rng.randint(1, 40))}" for _ in range(500)]
    texts += texts[:1] * 200
    rng.shuffle(texts)
    items = {f"q{n}": f"{text} {text[:20]}" for n, text in enumerate(texts[:12])}
    items |= {
        "weightless": "all",
        "unknown": "nowhere",
        "long": generate_text(rng, 600),
    }

    build_term_vectors(documents(spark, texts).repartition(3)).write.parquet(
        str(tmp_path / "vectors")
    )
    vectors_df = spark.read.parquet(str(tmp_path / "vectors"))
    result_df = search(
        vectors_df,
        make_queries_df(spark, items),
        4,
        Bm25(12, 40),
        block_size=3,
        terms_per_pass=200,
    )
    assert sorted(rows_of(result_df)) == reference_bm25_search(
        dict(enumerate(texts)), items, 4, 12, 40
    )


@pytest.mark.parametrize(
    ("texts", "items"), [([], {"q": "a"}), (["a"], {}), ([None, "", "?!"], {"q": "a"})]
)
def test_empty_corpus_or_queries_return_no_rows(spark, texts, items):
    assert (
        rank_documents(documents(spark, texts), make_queries_df(spark, items)).collect()
        == []
    )


@pytest.fixture
def topics():
    """Topic IDs, term impacts and an index segment for eight topics of twenty terms. Every document contains term 0."""
    rng = np.random.default_rng(22)
    topic_ids = rng.integers(8, size=800)
    term_mask = (np.arange(160) // 20 == topic_ids[:, None]) & (
        rng.random((800, 160)) < 0.7
    )
    impacts = np.column_stack(
        [np.ones(800, int), term_mask * rng.integers(500, 1000, term_mask.shape)]
    )
    docs, terms = np.nonzero(impacts)
    return (
        topic_ids,
        impacts,
        IndexSegment(
            np.arange(800), (docs, terms, impacts[docs, terms]), np.ones(161, int), 8
        ),
    )


def test_blocks_cluster_similar_documents_and_summaries_store_max_impacts(topics):
    topic_ids, impacts, segment = topics
    members, summaries = segment.blocked_list(0)
    blocks = [block[block < len(topic_ids)] for block in members]
    assert sorted(np.concatenate(blocks)) == list(range(len(topic_ids)))
    assert (
        segment.impacts[summaries] == [impacts[block].max(axis=0) for block in blocks]
    ).all()
    assert np.mean([len(set(topic_ids[block])) == 1 for block in blocks]) > 0.95


def test_block_pruning_skips_most_documents_without_changing_top_k(topics):
    _, impacts, segment = topics
    top_k = QueryTopK(np.arange(11), np.ones(11, int), k=5)
    scores = impacts[:, :11].sum(axis=1)
    top_k.offer(np.arange(1000, 1005), np.full(5, 3000))
    assert segment.search([top_k]) < len(impacts) / 5
    assert top_k.doc_ids.tolist() == np.argsort(-scores, kind="stable")[:5].tolist()


def test_length_norm_does_not_overflow_on_large_corpus():
    assert Bm25().length_percent([10**8], 10**11, 10**14).tolist() == [7_500_025]
