"""Deduplicate repeated passages by hashing sliding windows of sentences and matching the hashes across the corpus."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.llm.batches import concat_ranges, slices
from loanloom.llm.corpus import texts
from loanloom.operators.joins import bloom_anti_join, lookup_join, bloom_semi_join
from loanloom.workspace import checkpoint, releasing_checkpoints

# A sentence ends at ".", "!" or "?" followed by whitespace, at a CJK equivalent, or at a newline.
# Trailing whitespace is part of the sentence.
_SENTENCE_END = re.compile(
    r"""[.!?。！？\n](?:(?<=[.!?])["')\]”’»]*\s+|(?<![.!?])\s*)"""
)
_WORD = re.compile(r"\S+")
_HASH_COLUMNS = ["high", "low"]
_HASH_SCHEMA = "doc_id long, high long, low long, first int"
_SPAN_SCHEMA = f"{_HASH_SCHEMA}, leads boolean, again boolean"
_RUN_SCHEMA = f"{_SPAN_SCHEMA}, end int, anchor long"


def split_sentences(text: str) -> list[str]:
    """Split text into sentences that concatenate back to the original."""
    boundaries = (match.end() for match in _SENTENCE_END.finditer(text))
    return [
        text[start:end]
        for start, end in pairwise([0, *boundaries, len(text)])
        if end > start
    ]


def _hash_spans(text: str, width: int) -> list[bytes]:
    sentences = [
        " ".join(sentence.split()).encode() for sentence in split_sentences(text)
    ]
    return [
        xxhash.xxh3_128_digest(b"\n".join(span))
        for span in zip(*(sentences[i:] for i in range(width)))
    ]


def _split_hashes(hashes: Iterable[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(hashes), "<i8").reshape(-1, 2).T


def _find_first_occurrences(
    doc_ids: np.ndarray, high: np.ndarray, low: np.ndarray
) -> np.ndarray:
    """For each row, return the index of the first row with the same hash, ordering by document id."""
    order = np.lexsort((doc_ids, low, high))
    is_new = np.ones(len(order), bool)
    is_new[1:] = np.diff(np.stack([high, low])[:, order]).any(axis=0)
    first_indices = np.empty_like(order)
    first_indices[order] = order[is_new][np.cumsum(is_new) - 1]
    return first_indices


def _hash_span_batches(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each span's hash and the index of its ``first`` sentence.

    ``leads`` flags the first occurrence of a hash within the batch, and ``again`` flags its duplicates.
    """
    for batch in slices(batches, 2**22):
        hashes_per_doc = [
            _hash_spans(text, width) for text in batch["text"].to_pylist()
        ]
        counts = np.array([len(hashes) for hashes in hashes_per_doc])
        doc_ids = np.repeat(batch["doc_id"].to_numpy(), counts)
        high, low = _split_hashes(chain.from_iterable(hashes_per_doc))
        is_first = _find_first_occurrences(doc_ids, high, low) == np.arange(
            len(doc_ids)
        )
        columns = [
            doc_ids,
            high,
            low,
            concat_ranges(0 * counts, counts).astype(np.int32),
            is_first,
            ~is_first,
        ]
        yield pa.record_batch(
            columns, names=["doc_id", *_HASH_COLUMNS, "first", "leads", "again"]
        )


def _tokenize(text: str) -> list[bytes]:
    return list(map(str.encode, text.split()))


def _find_minimizer_runs(tokens: list[bytes], words: int) -> np.ndarray:
    """Return an ``(anchor, first, end)`` row for each run of consecutive passages with the same minimizer.

    A passage's minimizer (``anchor``) is the minimum hash over its half-length windows, so identical passages always
    share a minimizer.
    """
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, [b"", *tokens]), np.uint64)
    if len(hashes) <= words:
        return np.empty((0, 3), np.int64)
    sums, half = np.cumsum(hashes), (words + 1) // 2
    minimizers = (
        sliding_window_view(sums[half:] - sums[:-half], words - half + 1)
        .min(axis=1)
        .view(np.int64)
    )
    boundaries = np.concatenate(
        [[0], np.flatnonzero(np.diff(minimizers)) + 1, [len(minimizers)]]
    )
    return np.column_stack(
        [minimizers[boundaries[:-1]], boundaries[:-1], boundaries[1:]]
    )


def _hash_run_batches(
    words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each minimizer run with a hash of all its words.

    ``again`` flags runs that also occur in an earlier document of the same batch.
    """
    for batch in slices(batches, 2**22):
        runs_per_doc, hashes = [], []
        for tokens in map(_tokenize, batch["text"].to_pylist()):
            runs_per_doc.append(_find_minimizer_runs(tokens, words))
            run_tokens = (
                tokens[first : end - 1 + words]
                for _, first, end in runs_per_doc[-1].tolist()
            )
            hashes += map(xxhash.xxh3_128_digest, map(b" ".join, run_tokens))
        doc_ids = np.repeat(
            batch["doc_id"].to_numpy(), [len(runs) for runs in runs_per_doc]
        )
        high, low = _split_hashes(hashes)
        minimizers, first, end = np.concatenate(runs_per_doc).T
        first_indices = _find_first_occurrences(doc_ids, high, low)
        is_first = first_indices == np.arange(len(doc_ids))
        is_duplicate = doc_ids != doc_ids[first_indices]
        columns = [
            doc_ids,
            high,
            low,
            first.astype(np.int32),
            is_first,
            is_duplicate,
            end.astype(np.int32),
            minimizers,
        ]
        yield pa.record_batch(
            columns,
            names=[
                "doc_id",
                *_HASH_COLUMNS,
                "first",
                "leads",
                "again",
                "end",
                "anchor",
            ],
        )


def _starts(runs: list[dict]) -> list[int]:
    return [first for run in runs for first in range(run["first"], run["end"])]


def _hash_passage_batches(
    words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the hash and ``first`` word index of each passage in a document's ``runs``."""
    for batch in slices(batches, 2**20):
        hashes, offsets, counts = [], [], []
        for text, runs in zip(
            batch["text"].to_pylist(), batch["runs"].to_pylist(), strict=True
        ):
            tokens, starts = _tokenize(text), _starts(runs)
            hashes += (
                xxhash.xxh3_128_digest(b" ".join(tokens[first : first + words]))
                for first in starts
            )
            offsets += starts
            counts.append(len(starts))
        columns = [
            np.repeat(batch["doc_id"].to_numpy(), counts),
            *_split_hashes(hashes),
            np.array(offsets, np.int32),
        ]
        yield pa.record_batch(columns, names=["doc_id", *_HASH_COLUMNS, "first"])


def _remove_repeats_from_batches(
    width: int, words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, 2**22):
        cleaned_texts = []
        sentence_counts = []
        char_counts = []
        for text, repeats, runs in zip(
            *(batch[name].to_pylist() for name in ("text", "repeats", "runs"))
        ):
            to_drop = {
                first + offset for first in repeats or () for offset in range(width)
            }
            if runs:
                cleaned, count = _remove_passages(text, to_drop, _starts(runs), words)
            else:
                cleaned = (
                    _remove_sentences(split_sentences(text), to_drop)
                    if to_drop
                    else text
                )
                count = len(to_drop)
            cleaned_texts.append(cleaned)
            sentence_counts.append(count)
            char_counts.append(len(text) - len(cleaned))
        columns = [
            batch["doc_id"],
            pa.array(cleaned_texts, batch["text"].type),
            sentence_counts,
            char_counts,
        ]
        yield pa.record_batch(
            columns, names=["doc_id", "text", "n_removed_sentences", "n_removed_chars"]
        )


def _remove_passages(
    text: str, drop_indices: set[int], passage_starts: list[int], words: int
) -> tuple[str, int]:
    """Remove duplicate passages and the sentences at ``drop_indices``.

    Return the cleaned text and the number of sentences affected.
    """
    lengths = [len(sentence) for sentence in split_sentences(text)]
    sentence_starts = np.cumsum([0, *lengths[:-1]])
    word_starts = [*(word.start() for word in _WORD.finditer(text)), len(text)]
    char_ranges = [
        slice(word_starts[first], word_starts[first + words])
        for first in passage_starts
    ]

    duplicate_mask = np.zeros(len(text), bool)
    for char_range in char_ranges:
        duplicate_mask[char_range] = True
    is_duplicate_sentence = np.logical_and.reduceat(duplicate_mask, sentence_starts)
    is_duplicate_sentence[list(drop_indices)] = True
    drop_mask = np.repeat(is_duplicate_sentence, lengths)
    for char_range in [
        char_range for char_range in char_ranges if not drop_mask[char_range].any()
    ]:
        drop_mask[char_range] = True

    boundaries = np.union1d(sentence_starts, np.flatnonzero(np.diff(drop_mask)) + 1)
    segments = [text[start:end] for start, end in pairwise([*boundaries, len(text)])]
    is_affected = np.logical_or.reduceat(drop_mask, sentence_starts)
    return _remove_sentences(
        segments, set(np.flatnonzero(drop_mask[boundaries]).tolist())
    ), int(is_affected.sum())


def _remove_sentences(sentences: list[str], drop_indices: set[int]) -> str:
    """Join the sentences not in ``drop_indices``, preserving the line break of any partially removed line."""
    retained: list[str] = []
    for i, sentence in enumerate(sentences):
        if i not in drop_indices:
            retained.append(sentence)
        elif "\n" in sentence and retained and "\n" not in retained[-1]:
            retained[-1] = retained[-1].rstrip(" ") + "\n"
    return "".join(retained)


def _flag_cross_batch_duplicates(hashed: DataFrame) -> DataFrame:
    """Set ``again`` on ``leads`` rows whose hash occurs in an earlier document, then drop the hashes and ``leads``.

    To limit skew, only ``leads`` rows are partitioned by hash alone, so a hot key sends one row per batch to its task.
    All other rows keep the flag computed within their batch.
    """
    min_doc_id = "min(doc_id) OVER (PARTITION BY high, low, IF(leads, NULL, doc_id))"
    return hashed.withColumn("again", F.expr(f"again OR doc_id > {min_doc_id}")).drop(
        *_HASH_COLUMNS, "leads"
    )


def _collect_runs_per_document(runs: DataFrame) -> DataFrame:
    return runs.groupBy("doc_id").agg(
        F.collect_list(F.struct("first", "end")).alias("runs")
    )


def _find_duplicate_passages(docs: DataFrame, words: int) -> DataFrame:
    """Find passages that also occur in an earlier document, as ``runs`` of start offsets per affected document.

    A hash per word would be several times the size of the corpus, whereas there are about a tenth as many minimizer
    runs as words. A run that exactly matches one in an earlier document is flagged immediately, and only its first
    occurrence is processed further. The remaining runs are hashed passage by passage only if their minimizer occurs in
    multiple documents. This pruning introduces no false negatives.
    """
    runs = checkpoint(
        _flag_cross_batch_duplicates(
            docs.mapInArrow(partial(_hash_run_batches, words), _RUN_SCHEMA)
        )
    )
    duplicate_runs = runs.filter("again")
    original_runs = runs.filter("NOT again")
    minimizers = original_runs.groupBy("anchor").agg(
        (F.min("doc_id") < F.max("doc_id")).alias("is_shared")
    )
    shared = checkpoint(minimizers.filter("is_shared").select("anchor"))
    prefiltered = bloom_semi_join(original_runs, shared, ["anchor"])
    candidates = checkpoint(
        _collect_runs_per_document(
            lookup_join(prefiltered, shared, ["anchor"], ["doc_id", "first"], "inner")
        )
    )
    candidate_docs = bloom_semi_join(docs, candidates, ["doc_id"]).join(
        candidates.hint("merge"), "doc_id"
    )

    passages = checkpoint(
        candidate_docs.mapInArrow(partial(_hash_passage_batches, words), _HASH_SCHEMA)
    )
    id_ranges = passages.groupBy(*_HASH_COLUMNS).agg(
        F.min("doc_id").alias("owner"), F.max("doc_id").alias("last")
    )
    matched = lookup_join(
        passages,
        id_ranges.filter("owner < last").drop("last"),
        _HASH_COLUMNS,
        ["doc_id", "first"],
        "inner",
    )
    duplicate_passages = matched.filter("doc_id != owner").selectExpr(
        "doc_id", "first", "first + 1 AS end"
    )
    return _collect_runs_per_document(
        duplicate_runs.select(*duplicate_passages.columns).union(duplicate_passages)
    )


@releasing_checkpoints
def _find_spans_to_remove(docs: DataFrame, sentences: int, words: int) -> DataFrame:
    """Return the start offsets of duplicate spans (``repeats``) and passages (``runs``) per affected document."""
    spans = _flag_cross_batch_duplicates(
        docs.mapInArrow(partial(_hash_span_batches, sentences), _SPAN_SCHEMA)
    )
    repeats = checkpoint(
        spans.filter("again")
        .groupBy("doc_id")
        .agg(F.collect_list("first").alias("repeats"))
    )
    return repeats.join(_find_duplicate_passages(docs, words), "doc_id", "full")


def remove_repeated_spans(
    docs: DataFrame, sentences: int = 3, words: int = 50
) -> DataFrame:
    """Return each document's deduplicated ``text``, with ``n_removed_sentences`` and ``n_removed_chars``.

    A span is a sliding window of ``sentences`` sentences of any length. Spans are compared by 128-bit hash after
    collapsing whitespace. The first occurrence of a span is the earliest one in the document with the smallest id.
    Sentences in every other occurrence are removed, so a later copy of a whole document becomes empty.

    A long duplicate may not contain a complete span, so passages (sliding windows of ``words`` words) are compared in
    the same way. Sentences fully covered by passages from earlier documents are also removed. Any duplicate passage
    still intact after that, as in unpunctuated text, is removed from within its sentences. Those sentences keep their
    other words but are counted as removed.

    Text too short for both a span and a passage is unchanged, null text becomes empty, and empty input returns no rows.
    Each text is split in a single task, using memory a few times its size. Null and duplicate ids are handled as in
    ``deduplicate_documents``.
    """
    docs = texts(docs)
    removals = _find_spans_to_remove(docs, sentences, words)
    # Avoid shuffling documents that have nothing to remove.
    unchanged = bloom_anti_join(docs, removals, ["doc_id"]).selectExpr(
        "*", "0L AS n_removed_sentences", "0L AS n_removed_chars"
    )
    candidates = bloom_semi_join(docs, removals, ["doc_id"]).join(
        removals.hint("merge"), "doc_id", "left"
    )
    schema = "doc_id long, text string, n_removed_sentences long, n_removed_chars long"
    return candidates.mapInArrow(
        partial(_remove_repeats_from_batches, sentences, words), schema
    ).unionByName(unchanged)
