"""Test spelling variant grouping against a brute-force pairwise edit distance reference."""

from __future__ import annotations

import random
from collections import Counter
from itertools import product
from os.path import commonprefix

import pytest
from hypothesis import given
from hypothesis import strategies as st

from loanloom.llm.corpus import read_table
from loanloom.llm.position_index import PositionIndex
from loanloom.llm.spelling import _assign_blocking_keys, group_spellings, extract_words
from tests.llm.support import documents, lower_ascii
from tests.support import assert_same_rows, make_df, rows_of, collect_column


def is_one_edit_apart(left, right):
    prefix_len = len(commonprefix([left, right]))
    return left != right and any(
        left[prefix_len + i :] == right[prefix_len + j :]
        for i, j in ((1, 1), (1, 0), (0, 1))
    )


def reference_spelling_corrections(
    counts, min_length=6, min_count=5, min_frequency_ratio=5
):
    counts = {
        word: n
        for word, n in counts.items()
        if word and len(word) >= min_length and n >= min_count
    }
    neighbours = {
        word: [other for other in counts if is_one_edit_apart(word, other)]
        for word in counts
    }
    best_matches = {
        word: min(others, key=lambda other: (-counts[other], other))
        for word, others in neighbours.items()
        if others
    }
    corrections = {
        word: other
        for word, other in best_matches.items()
        if counts[other] >= min_frequency_ratio * counts[word]
    }

    def find_root(word):
        return find_root(corrections[word]) if word in corrections else word

    return [
        (
            w,
            corrections.get(w),
            find_root(w),
            n,
            len(neighbours[w]),
            counts.get(corrections.get(w)),
        )
        for w, n in counts.items()
    ]


def make_occurrences_df(spark, counts):
    rows = [
        {"word": word, "n": "clashes", "cell": "too"}
        for word in Counter(counts).elements()
    ]
    return make_df(spark, rows, dict.fromkeys(("word", "n", "cell"), "string"))


WORD_LISTS = st.lists(st.text("abé😀", max_size=5), max_size=150)


@given(WORD_LISTS, WORD_LISTS)
def test_index_finds_exactly_the_words_at_edit_distance_one(vocabulary, queries):
    pairs = product(enumerate(queries), enumerate(vocabulary))
    expected = [
        (i, j) for (i, query), (j, word) in pairs if is_one_edit_apart(query, word)
    ]
    assert sorted(zip(*PositionIndex(vocabulary).one_edit_from(queries))) == expected


def test_handles_ties_chains_thresholds_and_edge_case_words(spark):
    long_word = "x" * 20_000
    counts = {
        "colour": 125,
        "colours": 25,
        "coloures": 5,
        "colourz": 26,
        "color": 900,
        "colourx": 4,
    }
    counts |= {"banana": 5, "bananz": 25, "banané": 25, "abcdef": 5, "abcdfe": 25}
    counts |= {None: 9, "": 9, long_word: 25, long_word[1:]: 5}
    actual = rows_of(group_spellings(make_occurrences_df(spark, counts)))
    assert_same_rows(actual, reference_spelling_corrections(counts))
    assert {
        ("coloures", "colours", "colour", 5, 1, 25),
        ("colourz", None, "colourz", 26, 2, None),
        ("banana", "bananz", "bananz", 5, 2, 25),
        ("abcdef", None, "abcdef", 5, 0, None),
    } < set(actual)


@pytest.mark.parametrize("tile_words", [2048, 12])
def test_dense_vocabulary_matches_reference_across_tile_sizes(spark, tile_words):
    rng = random.Random(20)
    words = ("".join(rng.choices("abé", k=rng.randint(1, 7))) for _ in range(900))
    counts = {
        rng.choice(["", "sharedstart"]) + word: 2 ** rng.randrange(7) for word in words
    }
    result_df = group_spellings(make_occurrences_df(spark, counts), 1, 1, 2, tile_words)
    assert_same_rows(
        rows_of(result_df), reference_spelling_corrections(counts, 1, 1, 2)
    )


def test_common_prefix_does_not_skew_blocking_keys(spark):
    words = [
        {"word": "prefix" + "".join(suffix), "n": 5}
        for suffix in product("abcd", repeat=6)
    ]
    block_sizes = Counter(
        collect_column(
            _assign_blocking_keys(
                make_df(spark, words, {"word": "string", "n": "bigint"}), 300
            ),
            "cell",
        )
    )
    assert max(block_sizes.values()) <= 300 and block_sizes.total() < 10 * len(words)


def test_matches_reference_on_edge_case_corpus(spark, odd_corpus_dir, odd_texts):
    corpus = lower_ascii(" ".join(odd_texts.values()))
    counts = Counter(
        "".join(
            c if "a" <= c <= "z" or "À" <= c <= "ÿ" else " " for c in corpus
        ).split()
    )
    result_df = group_spellings(
        extract_words(read_table(spark, odd_corpus_dir, "documents")), 4, 11, 1.2
    )
    assert_same_rows(
        rows_of(result_df), reference_spelling_corrections(counts, 4, 11, 1.2)
    )


def test_empty_input_returns_no_rows_and_invalid_dominance_raises(spark):
    words_df = extract_words(documents(spark, []))
    assert group_spellings(words_df).collect() == []
    with pytest.raises(ValueError, match="dominance"):
        group_spellings(words_df, dominance=1)
