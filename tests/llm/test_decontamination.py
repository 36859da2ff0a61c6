"""Test phrase and proximity search against a brute-force scan of every position."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict
from itertools import product

import pytest

from loanloom.llm.decontamination import (
    extract_benchmark_phrases,
    build_index,
    contamination,
    find_phrases,
)
from loanloom.llm.queries import benchmark_contamination
from tests.llm.support import (
    TABLE_SCHEMAS,
    collect_by_doc_id,
    documents,
    lower_ascii,
    odd_corpus,
)
from tests.support import make_df, rows_of


def tokenize(text):
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text)))


def reference_contamination(text, items, window):
    item_ids_by_phrase = defaultdict(set)
    for item in items:
        terms = tokenize(item["text"])
        for start in range(max(len(terms) - window + 1, 1) if terms else 0):
            item_ids_by_phrase[terms[start : start + window]].add(item.get("item_id"))
    terms = tokenize(text)
    matched_positions = set()
    matched_item_ids = set()
    for length in set(map(len, item_ids_by_phrase)):
        for start in range(len(terms) - length + 1):
            if terms[start : start + length] in item_ids_by_phrase:
                matched_positions.update(range(start, start + length))
                matched_item_ids |= item_ids_by_phrase[terms[start : start + length]]
    return len(terms), len(matched_positions), sorted(matched_item_ids - {None})


def make_benchmark_df(spark, texts):
    return make_df(
        spark,
        [{"item_id": n, "text": text} for n, text in enumerate(texts)],
        TABLE_SCHEMAS["benchmark"],
    )


def test_contamination_matches_reference_on_edge_cases(
    spark, odd_corpus_dir, odd_texts
):
    results = collect_by_doc_id(benchmark_contamination(spark, odd_corpus_dir))
    assert (
        results.keys() == odd_texts.keys()
        and sum(row.contaminated for row in results.values()) == 4
    )
    items = odd_corpus()["benchmark"]
    for doc_id, text in odd_texts.items():
        n_words, n_hit, item_ids = reference_contamination(text, items, 10)
        digest = hashlib.sha256(
            ",".join(sorted(map(str, item_ids))).encode()
        ).hexdigest()
        assert results[doc_id][:6] == (
            doc_id,
            n_words,
            n_hit,
            len(item_ids),
            digest,
            n_hit > 0,
        )
        assert results[doc_id].n_near_hit >= n_hit and results[
            doc_id
        ].n_near_items >= len(item_ids)


def test_small_vocabulary_matches_reference_with_broadcast_disabled(spark, monkeypatch):
    monkeypatch.setattr("loanloom.llm.corpus.BROADCAST_BYTES", -1)
    rng = random.Random(2)
    texts = [
        " ".join(rng.choices(["a", "B", "b,", "é", "É", "a_1"], k=rng.randrange(30)))
        for _ in range(90)
    ]
    items = [{"item_id": n, "text": text[:20]} for n, text in enumerate(texts[:12])]
    results = collect_by_doc_id(
        contamination(
            documents(spark, texts),
            make_df(spark, items, TABLE_SCHEMAS["benchmark"]),
            window=4,
        )
    )
    assert [
        (row.n_words, row.n_hit, row.item_ids) for _, row in sorted(results.items())
    ] == [reference_contamination(text, items, 4) for text in texts]


def test_persisted_index_supports_exact_and_proximity_search(spark, tmp_path):
    texts = [
        "x red fox jumps high",
        "red old fox jumps high",
        "red a b c fox jumps high",
        "red red jumps high",
    ]
    build_index(documents(spark, texts)).write.parquet(str(tmp_path / "index"))
    index_df = spark.read.parquet(str(tmp_path / "index"))
    phrases_df = extract_benchmark_phrases(
        make_benchmark_df(spark, ["Red fox, jumps high!", "never seen"])
    )
    for slop, expected in (
        (0, [(0, [1, 2, 3, 4], 0)]),
        (1, [(0, [1, 2, 3, 4], 0), (1, [0, 2, 3, 4], 1)]),
    ):
        assert (
            sorted(rows_of(find_phrases(index_df, phrases_df, slop).drop("phrase_id")))
            == expected
        )


def reference_proximity_matches(texts, phrase, slop):
    """Yield (doc_id, minimum drift) per match anchored on the phrase's rarest term, trying all shifts of the others."""
    term_counts = Counter(term for text in texts for term in tokenize(text))
    anchor = min(range(len(phrase)), key=lambda offset: term_counts[phrase[offset]])
    for doc_id, text in enumerate(texts):
        terms_by_position = dict(enumerate(tokenize(text)))
        for start in range(-anchor, len(terms_by_position)):
            drifts = []
            for shifts in product(range(-slop, slop + 1), repeat=len(phrase)):
                positions = [
                    start + offset + shift for offset, shift in enumerate(shifts)
                ]
                if (
                    not shifts[anchor]
                    and tuple(map(terms_by_position.get, positions)) == phrase
                    and len(set(positions)) == len(positions)
                ):
                    drifts.append(max(map(abs, shifts)))
            if drifts:
                yield doc_id, min(drifts)


@pytest.mark.parametrize("slop", [1, 2])
def test_proximity_matches_use_distinct_positions(spark, slop):
    rng = random.Random(3)
    texts = ["x no y way"] + [
        " ".join(rng.choices(["no", "no", "way", "x"], k=rng.randrange(12)))
        for _ in range(60)
    ]
    phrases_df = extract_benchmark_phrases(make_benchmark_df(spark, ["no no no way"]))
    matches = find_phrases(
        build_index(documents(spark, texts)), phrases_df, slop
    ).collect()
    expected = sorted(
        reference_proximity_matches(texts, ("no", "no", "no", "way"), slop)
    )
    assert (
        sorted((row.doc_id, row.drift) for row in matches) == expected
        and expected[0][0] > 0
    )
    assert all(len(set(row.positions)) == 4 for row in matches) and slop in {
        row.drift for row in matches
    }


@pytest.mark.parametrize("filter_words", [1, 2**19])
def test_finds_variable_length_phrases_with_shared_rarest_terms(
    spark, monkeypatch, filter_words
):
    monkeypatch.setattr("loanloom.llm.decontamination._FILTER_WORDS", filter_words)
    rng = random.Random(4)
    texts = [
        " ".join(rng.choices("abcde", weights=[1, 2, 4, 8, 8], k=rng.randrange(25)))
        for _ in range(40)
    ]
    query_phrases = sorted(
        {tuple(rng.choices("abcd", k=rng.randrange(1, 5))) for _ in range(50)}
    )
    phrases_df = extract_benchmark_phrases(
        make_benchmark_df(spark, map(" ".join, query_phrases))
    )
    matches_df = find_phrases(
        build_index(documents(spark, texts)), phrases_df, slop=1
    ).join(phrases_df, "phrase_id")
    expected = [
        (n, *match)
        for n, phrase in enumerate(query_phrases)
        for match in reference_proximity_matches(texts, phrase, 1)
    ]
    assert sorted(rows_of(matches_df.select("item_id", "doc_id", "drift"))) == sorted(
        expected
    )


def test_inserted_word_breaks_exact_match_but_not_proximity_match(spark):
    result_df = contamination(
        documents(spark, ["a b new c d"]), make_benchmark_df(spark, ["a b c d"]), slop=1
    )
    assert rows_of(result_df) == [(0, 5, 0, [], False, 4, [0])]


def test_empty_benchmark_reports_no_contamination(spark):
    result_df = contamination(
        documents(spark, ["some text"]), make_benchmark_df(spark, [])
    )
    assert rows_of(result_df) == [(0, 2, 0, [], False, 0, [])]
