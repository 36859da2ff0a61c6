"""Test source mixing: targets against iterative redistribution, samples against targets and inclusion probabilities."""

from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from loanloom.llm.mixing import apply_mix, round_robin_weights, plan_mix
from loanloom.llm.queries import source_mix
from tests.llm.support import DOCUMENTS_SCHEMA, collect_by_doc_id, split_words
from tests.support import make_df, collect_column


def compute_capped_targets(sizes):
    weights = {
        source: 1 + i % 3
        for i, source in enumerate(sorted(sizes, key=lambda name: (name is None, name)))
    }
    capped = {}
    while True:
        words_per_weight = (sum(sizes.values()) - sum(capped.values())) / sum(
            weights[name] for name in sizes if name not in capped
        )
        newly_capped = {
            name: 3 * size
            for name, size in sizes.items()
            if name not in capped and words_per_weight * weights[name] > 3 * size
        }
        if not newly_capped:
            return {
                name: capped.get(name, words_per_weight * weights[name])
                for name in sizes
            }
        capped |= newly_capped


def assert_meets_targets(rows):
    sizes, sampled_sizes = Counter(), Counter()
    for row in rows:
        sizes[row.source] += row.size
        sampled_sizes[row.source] += row.size * row.copies
    for source, target in compute_capped_targets(sizes).items():
        source_rows = [row for row in rows if row.source == source]
        assert all(
            row.source_size == sizes[source] and row.target == pytest.approx(target)
            for row in source_rows
        )
        assert (
            abs(sampled_sizes[source] - target)
            <= max(row.size for row in source_rows) / 2
        )
        assert {
            row.copies - int(target / sizes[source] + 1e-9)
            for row in source_rows
            if row.size
        } <= {0, 1}
    assert max(row.copies for row in rows) <= 3


def corpus(spark, **lengths_by_source):
    cases = [
        (source, length)
        for source, lengths in lengths_by_source.items()
        for length in lengths
    ]
    return make_df(
        spark,
        [
            {"doc_id": n, "text": "w " * length, "source": source}
            for n, (source, length) in enumerate(cases)
        ],
        DOCUMENTS_SCHEMA,
    )


def test_meets_targets_on_edge_case_corpus(spark, odd_corpus_dir, odd_texts):
    actual = collect_by_doc_id(source_mix(spark, odd_corpus_dir))
    assert {doc_id: row.size for doc_id, row in actual.items()} == {
        n: len(split_words(text)) for n, text in odd_texts.items()
    }
    assert_meets_targets(list(actual.values()))


def test_skewed_source_sample_is_independent_of_partitioning_and_join_strategy(
    spark, monkeypatch
):
    docs = corpus(
        spark,
        hot=[n % 90 for n in range(3000)],
        b=[40] * 700,
        c=[7] * 20,
        empty=[0, 0],
        Z=[25] * 900,
    )
    plan = collect_by_doc_id(plan_mix(docs, round_robin_weights(1, 2, 3)))
    assert_meets_targets(list(plan.values()))
    monkeypatch.setattr("loanloom.llm.corpus.BROADCAST_BYTES", -1)
    assert (
        collect_by_doc_id(plan_mix(docs.repartition(7), round_robin_weights(1, 2, 3)))
        == plan
    )


def test_inclusion_probability_is_proportional_to_sampling_weight(spark):
    docs = corpus(spark, kept=[4] * 4000 + [16] * 4000 + [2500], unwanted=[5] * 10)
    plan = plan_mix(docs, F.when(F.col("source") == "kept", 1.0), scale=0.3)
    rates = dict(plan.groupBy("size").avg("copies").collect())
    assert (
        rates[16] / rates[4] == pytest.approx(2, rel=0.15)
        and rates[2500] == 1
        and rates[5] == 0
    )
    assert Counter(collect_column(apply_mix(docs, plan), "doc_id")) == {
        row.doc_id: row.copies for row in plan.collect() if row.copies
    }


def reference_copy_counts(rows, uniforms):
    """Return copy counts for one source, cutting its Pareto ranking at the word count closest to the target."""
    full_epochs, remainder = divmod(rows[0].target, rows[0].source_size)
    weights = {row.doc_id: math.ceil(math.sqrt(row.size) * 1024) for row in rows}
    scale = remainder / sum(weights[row.doc_id] * row.size for row in rows)

    def sort_key(row):
        uniform = uniforms[row.doc_id]
        inclusion_prob = scale * weights[row.doc_id]
        return (
            uniform / (1 - uniform) * (1 - inclusion_prob) / inclusion_prob,
            row.doc_id,
        )

    ranking = sorted(rows, key=sort_key)
    cutoff = min(
        range(len(rows) + 1),
        key=lambda count: abs(sum(row.size for row in ranking[:count]) - remainder),
    )
    return {
        row.doc_id: full_epochs + (rank < cutoff) for rank, row in enumerate(ranking)
    }


@pytest.mark.parametrize("tied", [False, True])
def test_sample_matches_reference_and_breaks_ties_by_lowest_id(
    spark, monkeypatch, tied
):
    if tied:
        monkeypatch.setattr(F, "xxhash64", lambda *columns: F.lit(2**62))
    docs = corpus(
        spark, a=[1 + n % 23 for n in range(400)], b=[5 + n % 7 for n in range(300)]
    )
    hashes = docs.select("doc_id", F.xxhash64("doc_id", F.lit(0))).collect()
    uniforms = {doc_id: value % 2**64 / 2**64 for doc_id, value in hashes}
    plan = plan_mix(docs, round_robin_weights(1, 2, 3)).collect()
    for source in "ab":
        source_rows = [row for row in plan if row.source == source]
        assert {row.doc_id: row.copies for row in source_rows} == reference_copy_counts(
            source_rows, uniforms
        )
