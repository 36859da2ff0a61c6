"""Test transducer-based token counts against the tokenizers library."""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from loanloom.llm.batches import load_tokenizer_definition
from loanloom.llm.piece_transducer import compose_prefixes
from loanloom.llm.queries import COUNTING_TOKENIZER, TRAINING_TOKENIZER, token_counts
from loanloom.llm.token_counts import TokenCounter, read_byte_bpe
from tests.llm.support import collect_by_doc_id

TEXT_FRAGMENTS = [
    *"'srelt1!-é漢😀 \n\t\x00\x1c\x85 　",
    "'ll",
    "'ve",
    "  ",
    "the",
    "ing",
    "aaaaaaa",
    "-" * 33,
    "<|",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def library_count():
    tokenizer = Tokenizer.from_str(load_tokenizer_definition(COUNTING_TOKENIZER))
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


@pytest.fixture(scope="module")
def counter():
    return TokenCounter(*read_byte_bpe(load_tokenizer_definition(COUNTING_TOKENIZER)))


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=60).map("".join),
        max_size=6,
    )
)
def test_counts_match_library_on_arbitrary_text(counter, library_count, texts):
    assert counter.count(pa.array(texts, pa.string())).tolist() == list(
        map(library_count, texts)
    )


def test_counts_match_library_after_state_cache_eviction(
    counter, library_count, monkeypatch
):
    monkeypatch.setattr("loanloom.llm.merge_transducer._MAX_STATES", 20)
    text = (
        "".join(np.random.default_rng(16).choice(list("etaoinshr"), 3000))
        + " and a few short words"
    )
    assert [counter.count(pa.array([text]))[0] for _ in range(2)] == [
        library_count(text)
    ] * 2


def test_prefix_scan_matches_sequential_composition():
    transitions = np.array(
        [np.random.default_rng(seed).permutation(8) for seed in range(37)]
    )
    assert compose_prefixes(transitions).tolist() == [
        reduce(lambda acc, transition: transition[acc], transitions[: n + 1]).tolist()
        for n in range(37)
    ]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        read_byte_bpe(load_tokenizer_definition(TRAINING_TOKENIZER))


def test_counts_match_library_on_edge_case_corpus(
    spark, odd_corpus_dir, odd_texts, library_count
):
    counts = {doc_id: library_count(text) for doc_id, text in odd_texts.items()}
    expected = {
        n: (n, len(odd_texts[n].encode()), count, count > 512)
        for n, count in counts.items()
    }
    assert collect_by_doc_id(token_counts(spark, odd_corpus_dir)) == expected
