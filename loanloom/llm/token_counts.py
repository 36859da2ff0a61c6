"""Compute exact byte-level BPE token counts with two finite-state transducers, without materialising tokens.

``PieceTransducer`` finds the pre-tokenizer's split points with a prefix scan over the state maps of a text's chunks.
``MergeTransducer`` then processes all pieces in lockstep and sums the counts on its transitions.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers.pre_tokenizers import ByteLevel

from loanloom.llm.batches import (
    counts_to_offsets,
    cache_per_worker,
    slices,
    get_utf8_buffers,
    load_tokenizer_definition,
)
from loanloom.llm.corpus import texts
from loanloom.llm.merge_transducer import MergeTransducer
from loanloom.llm.piece_transducer import PieceTransducer


def _build_byte_alphabet() -> dict[str, int]:
    """Map vocabulary characters to bytes. Printable bytes represent themselves; the rest are numbered from U+0100."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    non_printable = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {
        chr(0x100 + i): byte for i, byte in enumerate(non_printable)
    }


def read_byte_bpe(tokenizer_json: str) -> tuple[list[tuple[bytes, bytes]], list[str]]:
    """Return a tokenizer's merges and special tokens. Raise ``ValueError`` if the transducers would miscount it."""
    config = json.loads(tokenizer_json)
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    special_tokens = config["added_tokens"]
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    model_supported = model["type"] == "BPE" and not any(
        model.get(option) for option in unsupported_options
    )
    pre_tokenizer_supported = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer["use_regex"]
        and not pre_tokenizer["add_prefix_space"]
    )
    special_tokens_supported = not any(
        token["single_word"] or token["lstrip"] or token["rstrip"]
        for token in special_tokens
    )
    if config["normalizer"] or not (
        model_supported and pre_tokenizer_supported and special_tokens_supported
    ):
        raise ValueError(
            "only byte-level BPE with the standard split pattern and no normaliser can be compiled"
        )

    alphabet = _build_byte_alphabet()
    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    merges = [
        tuple(bytes(map(alphabet.get, symbol)) for symbol in pair) for pair in pairs
    ]
    return merges, [token["content"] for token in special_tokens]


class TokenCounter:
    def __init__(
        self, merges: list[tuple[bytes, bytes]], special_tokens: list[str]
    ) -> None:
        pre_tokenizer = ByteLevel(add_prefix_space=False)
        self._pieces = PieceTransducer(
            lambda text: len(pre_tokenizer.pre_tokenize_str(text))
        )
        self._merges = MergeTransducer(merges)
        self._specials = sorted(special_tokens, key=len, reverse=True)

    def count(self, strings: pa.Array, special_index: int = 0) -> np.ndarray:
        """Count tokens per string. Each special token counts as one; the segments between are counted separately."""
        if special_index == len(self._specials):
            return self._count_plain(strings)
        segments = pc.split_pattern(strings, self._specials[special_index])
        cumulative_counts = counts_to_offsets(
            self.count(segments.flatten(), special_index + 1) + 1
        )
        return np.diff(cumulative_counts[segments.offsets.to_numpy()]) - 1

    def _count_plain(self, strings: pa.Array) -> np.ndarray:
        data, offsets = get_utf8_buffers(strings)
        if not len(data):
            return np.zeros(len(strings), np.int64)
        code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
        code_point_offsets = np.flatnonzero(data & 0xC0 != 0x80)
        text_starts = np.searchsorted(
            code_point_offsets, offsets[:-1][np.diff(offsets) > 0]
        )
        piece_starts = code_point_offsets[
            self._pieces.piece_starts(code_points, text_starts)
        ]
        return np.diff(
            counts_to_offsets(self._merges.count(data, piece_starts))[
                np.searchsorted(piece_starts, offsets)
            ]
        )


def count_tokens(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Return each document's UTF-8 ``n_bytes`` and ``n_tokens``, matching the tokenizers library on the full text.

    No BOS or EOS token is added. Both counts are 0 for a null or empty text, and empty input returns no rows. A long
    text is counted in a single task, using memory proportional to its length. Null and duplicate ids are handled as in
    ``deduplicate_documents``.
    """
    merges, special_tokens = read_byte_bpe(load_tokenizer_definition(tokenizer_file))
    get_counter = cache_per_worker(
        docs.sparkSession, lambda: TokenCounter(merges, special_tokens)
    )

    def count_batch_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 2**19):
            columns = [
                batch["doc_id"],
                pc.binary_length(batch["text"]).cast(pa.int64()),
                get_counter().count(batch["text"]),
            ]
            yield pa.record_batch(columns, names=["doc_id", "n_bytes", "n_tokens"])

    return texts(docs).mapInArrow(
        count_batch_tokens, "doc_id long, n_bytes long, n_tokens long"
    )
