"""Test span deduplication against a sequential single-pass reference."""

from __future__ import annotations

import random
import re

from hypothesis import given
from hypothesis import strategies as st

from loanloom.llm import repeated_spans
from loanloom.llm.queries import repeated_passages
from loanloom.llm.repeated_spans import remove_repeated_spans, split_sentences
from loanloom.operators import joins
from tests.llm.support import collect_by_doc_id, documents, generate_text


def reference_span_removal(texts, window_size=3):
    """Return the remaining words and removed sentence count per document. Assumes simple punctuation."""
    seen, results = set(), {}
    for doc_id, text in sorted(texts.items()):
        sentences = [
            sentence.split()
            for sentence in re.split(r"(?<=[.!?])\s+|\n\s*", text)
            if sentence
        ]
        removed = set()
        for start in range(len(sentences) - window_size + 1):
            window_key = repr(sentences[start : start + window_size])
            removed.update(
                range(start, start + window_size) if window_key in seen else ()
            )
            seen.add(window_key)
        remaining_words = [
            word
            for i, words in enumerate(sentences)
            if i not in removed
            for word in words
        ]
        results[doc_id] = remaining_words, len(removed)
    return results


def summarize_results(rows_by_id):
    return {
        doc_id: (row.text.split(), row.n_removed_sentences)
        for doc_id, row in rows_by_id.items()
    }


@given(st.text('ab .!\n"。'))
def test_split_sentences_is_lossless(text):
    assert "".join(split_sentences(text)) == text


def test_detects_sentence_boundaries():
    assert split_sentences('Pi is 3.14. "Really?!" Yes\n\n好。好') == [
        "Pi is 3.14. ",
        '"Really?!" ',
        "Yes\n\n",
        "好。",
        "好",
    ]


def test_matches_reference_on_edge_case_corpus(spark, odd_corpus_dir, odd_texts):
    actual = collect_by_doc_id(repeated_passages(spark, odd_corpus_dir))
    assert summarize_results(actual) == reference_span_removal(odd_texts)
    assert all(
        row.text == odd_texts[doc_id]
        for doc_id, row in actual.items()
        if not row.has_repeats
    )
    assert all(
        len(row.text) + row.n_removed_chars == len(odd_texts[doc_id])
        for doc_id, row in actual.items()
    )
    assert actual[60].text == ""


def test_matches_reference_on_random_sentence_sequences(spark):
    rng = random.Random(8)
    texts = [
        "".join(
            rng.choices(
                ["A. ", "Be!\n", "Cee  dee. ", "Cee dee.\t", "E" * 20 + "? "],
                k=rng.randrange(9),
            )
        )
        for _ in range(80)
    ]
    actual = collect_by_doc_id(
        remove_repeated_spans(documents(spark, texts).repartition(5), sentences=2)
    )
    assert summarize_results(actual) == reference_span_removal(
        dict(enumerate(texts)), 2
    )


def test_keeps_only_first_occurrence_of_duplicate_passage(spark):
    rng = random.Random(9)
    passage = f"{generate_text(rng, 60).strip('. ')}.\n"
    texts = [f"Own start {n}. {passage}Own end {n}. Thanks. Bye." for n in range(40)]
    actual = collect_by_doc_id(remove_repeated_spans(documents(spark, texts)))
    assert [row.text for _, row in sorted(actual.items())] == [
        texts[0],
        *(text.replace(f" {passage}", "\n") for text in texts[1:]),
    ]


def test_removes_short_sentence_spans_and_long_single_sentences(spark):
    long_sentence = " ".join(f"word{n}" for n in range(90))
    texts = [
        f"Start {n}. Hi. No spam. Bye. Middle {n}. {long_sentence}. End {n}."
        for n in range(2)
    ]
    actual = collect_by_doc_id(remove_repeated_spans(documents(spark, texts)))
    assert [actual[0].text, actual[1].text] == [texts[0], "Start 1. Middle 1. End 1."]


def test_detects_duplicate_passage_at_any_offset_in_sentence(spark):
    def make_unpunctuated_text(prefix, length):
        return "".join(f"{prefix}{n} " for n in range(length))

    passages = {
        n: make_unpunctuated_text(f"shared{n}_", 50 + n % 3 - 1) for n in range(60)
    }
    texts = [
        f"{make_unpunctuated_text(f'a{n}_', 7)}{passages[n]}tail{n}" for n in passages
    ]
    texts += [
        f"{make_unpunctuated_text(f'b{n}_', n)}{passages[n]}end{n}" for n in passages
    ]
    actual = collect_by_doc_id(
        remove_repeated_spans(documents(spark, texts).repartition(5))
    )
    for n, passage in passages.items():
        is_long = len(passage.split()) >= 50
        assert (actual[n].text, actual[n].n_removed_sentences) == (texts[n], 0)
        assert actual[60 + n].text == (
            texts[60 + n].replace(passage, "") if is_long else texts[60 + n]
        )
        assert actual[60 + n].n_removed_sentences == is_long


def test_passage_removal_matches_sliding_window_reference(spark):
    rng, window_size = random.Random(10), 6
    texts = [
        " ".join(rng.choices(["a", "b", "c", "a."], [9, 9, 4, 2], k=rng.randrange(40)))
        for _ in range(120)
    ]
    seen, expected = set(), {}
    for doc_id, text in enumerate(texts):
        words = text.split()
        windows = {
            i: tuple(words[i : i + window_size])
            for i in range(len(words) - window_size + 1)
        }
        duplicate_windows = [
            set(range(i, i + window_size))
            for i, window in windows.items()
            if window in seen
        ]
        seen.update(windows.values())
        boundaries = [
            0,
            *(i + 1 for i, word in enumerate(words[:-1]) if word.endswith(".")),
            len(words),
        ]
        sentences = [
            set(range(start, end)) for start, end in zip(boundaries, boundaries[1:])
        ]
        removed = set().union(
            *(
                sentence
                for sentence in sentences
                if sentence <= set().union(*duplicate_windows)
            )
        )
        removed = removed.union(
            *(window for window in duplicate_windows if not window & removed)
        )
        remaining_words = [word for i, word in enumerate(words) if i not in removed]
        expected[doc_id] = remaining_words, sum(
            bool(sentence & removed) for sentence in sentences
        )
    actual = collect_by_doc_id(
        remove_repeated_spans(
            documents(spark, texts).repartition(5), sentences=40, words=window_size
        )
    )
    assert summarize_results(actual) == expected


def test_duplicate_passages_do_not_checkpoint_one_row_per_word(spark, monkeypatch):
    row_counts = []
    checkpoint = repeated_spans.checkpoint

    def checkpoint_spy(df):
        df = checkpoint(df)
        row_counts.append(df.count())
        return df

    monkeypatch.setattr(repeated_spans, "checkpoint", checkpoint_spy)
    passage = "".join(f"word{n} " for n in range(2000))
    texts = [f"start{n} {passage}end{n}" for n in range(20)]
    actual = collect_by_doc_id(
        remove_repeated_spans(documents(spark, texts).repartition(5))
    )
    assert [actual[n].text for n in range(20)] == [
        texts[0],
        *(text.replace(passage, "") for text in texts[1:]),
    ]
    assert sum(row_counts) < 20 * 2000 / 4


def test_removes_nested_duplicates_regardless_of_partitioning(spark, monkeypatch):
    # Shrink the filter to force false positives: documents with nothing to remove also pass.
    monkeypatch.setattr(joins, "_FILTER_WORDS", 1)
    passage = "".join(f"la{n} " for n in range(70))
    texts = [f"{passage}break{n % 3} {passage}end{n}" for n in range(40)] + [
        f"Own text {n}." for n in range(40)
    ]
    expected = [texts[0], *(text.replace(passage, "") for text in texts[1:3])]
    expected += [*(f"end{n}" for n in range(3, 40)), *texts[40:]]
    docs = documents(spark, texts)
    for partitioned_df in (
        docs.repartition(7),
        docs.coalesce(1).sortWithinPartitions(docs.doc_id.desc()),
    ):
        actual = collect_by_doc_id(remove_repeated_spans(partitioned_df))
        assert [actual[n].text for n in range(80)] == expected
