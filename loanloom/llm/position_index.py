"""A bit-sliced index that finds vocabulary words at edit distance 1 from a query, 64 words per operation."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from loanloom.llm.batches import counts_to_offsets, concat_ranges

_NUM_CODE_POINTS = 0x110000


def _encode_letter_positions(words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return an integer key for each (position, code point) pair in the words, and the word lengths."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    code_points = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
    return (
        concat_ranges(np.zeros_like(lengths), lengths) * _NUM_CODE_POINTS + code_points,
        lengths,
    )


class _Bitsets:
    """Maps each key to a bitset of word ids (``owners``). Unknown keys map to an empty sentinel row at the end."""

    def __init__(self, keys: np.ndarray, owners: np.ndarray, size: int) -> None:
        unique_keys, rows = np.unique(keys, return_inverse=True)
        self._keys = np.append(unique_keys, np.iinfo(np.int64).max)
        self.bits = np.zeros((len(self._keys), -(-size // 64)), "<u8")
        np.bitwise_or.at(
            self.bits,
            (rows, owners // 64),
            np.uint64(1) << (owners % 64).astype(np.uint64),
        )

    def rows_of(self, keys: np.ndarray) -> np.ndarray:
        rows = np.searchsorted(self._keys, keys)
        return np.where(self._keys[rows] == keys, rows, -1)


class PositionIndex:
    """Indexes a vocabulary with one bitset per (position, letter) pair and one per word length."""

    def __init__(self, vocabulary: Sequence[str]) -> None:
        position_keys, lengths = _encode_letter_positions(vocabulary)
        word_ids = np.arange(len(vocabulary))
        self._letters = _Bitsets(
            position_keys, np.repeat(word_ids, lengths), len(vocabulary)
        )
        self._lengths = _Bitsets(lengths, word_ids, len(vocabulary))

    def one_edit_from(self, queries: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return query and word indices of pairs that differ by exactly one inserted, deleted or replaced code point.

        All queries are scanned together, one position at a time. ``exact`` holds the words that match so far, and
        ``edited[shift]`` holds those that match after one edit, which offsets their remaining letters by ``shift``.
        """
        position_keys, lengths = _encode_letter_positions(queries)
        longest_first = np.argsort(-lengths, kind="stable")
        starts = counts_to_offsets(lengths)[longest_first]
        lengths = lengths[longest_first]
        rows_by_shift = {
            shift: self._letters.rows_of(position_keys + shift * _NUM_CODE_POINTS)
            for shift in (-1, 0, 1)
        }

        exact = np.full(
            (len(queries), self._letters.bits.shape[1]), np.iinfo(np.uint64).max, "<u8"
        )
        edited = {-1: np.zeros_like(exact), 0: np.zeros_like(exact), 1: exact.copy()}
        for position, n_active in enumerate(
            np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)))
        ):
            masks = {
                shift: self._letters.bits[rows[starts[:n_active] + position]]
                for shift, rows in rows_by_shift.items()
            }
            exact_before = exact[:n_active]
            exact_after = exact[:n_active] & masks[0]
            for shift, newly_edited in (
                (-1, exact_before),
                (0, exact_before),
                (1, exact_after),
            ):
                edited[shift][:n_active] &= masks[shift]
                edited[shift][:n_active] |= newly_edited
            exact[:n_active] = exact_after

        edited[0] &= ~exact
        matches = np.zeros_like(exact)
        for shift, words in edited.items():
            matches |= (
                words & self._lengths.bits[self._lengths.rows_of(lengths + shift)]
            )
        rows, cols = np.nonzero(matches)
        cells, bits = np.nonzero(
            np.unpackbits(
                matches[rows, cols].view(np.uint8), bitorder="little"
            ).reshape(-1, 64)
        )
        return longest_first[rows[cells]], 64 * cols[cells] + bits
