"""Encode batches of texts as token ids with the tokenizers library, caching the result for each distinct word."""

from __future__ import annotations

import os
from collections.abc import Iterable
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from loanloom.llm.batches import (
    hash_strings,
    counts_to_offsets,
    concat_ranges,
    split_by_budget,
    split_words,
)

_REMEMBERED_WORDS = 3_000_000
_WORDS_PER_CALL = 2000
_BYTES_PER_STEP = 2**22
_PROBE_TEXT = "It's one two,\tthree.\n4 5\r\n\x0b\x0c Six  ! ?"

# The concatenated token ids of several texts, and the token count of each text.
Encoded = tuple[np.ndarray, np.ndarray]


def _concat_encoded(parts: Iterable[Encoded]) -> Encoded:
    ids, counts = zip(
        (np.empty(0, np.uint32), np.empty(0, np.int64)), *parts, strict=True
    )
    return np.concatenate(ids), np.concatenate(counts)


class TextEncoder:
    """Produces the same ids as ``Tokenizer.encode`` without added special tokens, truncation or padding.

    A tokenizer that drops whitespace encodes each word independently, so its output is cached by the word's 64-bit
    hash. The cache is cleared when full. Any other tokenizer is called on whole texts.
    """

    def __init__(self, tokenizer_json: str) -> None:
        # Spark already runs one worker per core, so the library's own threads would only add CPU contention.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = np.array_equal(
            self._ask([_PROBE_TEXT])[0], self._ask(_PROBE_TEXT.split())[0]
        )
        self._forget()

    def encode(self, texts: pa.Array) -> Encoded:
        if not self._by_word:
            return _concat_encoded(self._ask([text]) for text in texts.to_pylist())
        batch_ranges = split_by_budget(
            pc.binary_length(texts).to_numpy(), _BYTES_PER_STEP
        )
        return _concat_encoded(
            self._encode_by_word(texts[start:end]) for start, end in batch_ranges
        )

    def _forget(self) -> None:
        # The cache holds sorted word hashes, each with the offset and count of its token ids.
        self._hashes, self._places, self._counts = (
            np.empty(0, np.uint64),
            np.empty(0, np.int64),
            np.empty(0, np.int32),
        )
        self._ids = np.empty(0, np.uint32)

    def _ask(self, texts: list[str]) -> Encoded:
        id_lists = [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]
        return np.fromiter(chain.from_iterable(id_lists), np.uint32), np.fromiter(
            map(len, id_lists), np.int64, len(id_lists)
        )

    def _encode_by_word(self, texts: pa.Array) -> Encoded:
        words, word_counts = split_words(texts)
        encoded = words.dictionary_encode()
        offsets, token_counts = self._look_up(encoded.dictionary)
        word_ids = encoded.indices.to_numpy()
        token_counts = token_counts.take(word_ids)
        return self._ids.take(
            concat_ranges(offsets.take(word_ids), token_counts)
        ), np.diff(counts_to_offsets(token_counts)[counts_to_offsets(word_counts)])

    def _look_up(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the cache offset and token count for each of the distinct ``words``, encoding any cache misses."""
        if len(self._hashes) > _REMEMBERED_WORDS:
            self._forget()
        hashes = hash_strings(words)
        order = np.argsort(hashes)
        hashes = hashes[order]
        positions = np.searchsorted(self._hashes, hashes)
        is_new = (
            self._hashes.take(positions, mode="clip") != hashes
            if len(self._hashes)
            else np.ones(len(positions), bool)
        )

        new_words = words.take(order[is_new]).to_numpy(zero_copy_only=False).tolist()
        ids, counts = _concat_encoded(
            self._ask(new_words[start : start + _WORDS_PER_CALL])
            for start in range(0, len(new_words), _WORDS_PER_CALL)
        )
        self._hashes = np.insert(self._hashes, positions[is_new], hashes[is_new])
        self._places = np.insert(
            self._places,
            positions[is_new],
            len(self._ids) + counts_to_offsets(counts)[:-1],
        )
        self._counts = np.insert(self._counts, positions[is_new], counts)
        self._ids = np.concatenate([self._ids, ids])

        cache_indices = np.empty_like(positions)
        cache_indices[order] = positions + counts_to_offsets(is_new)[:-1]
        return self._places[cache_indices], self._counts[cache_indices]
