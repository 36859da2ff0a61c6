"""Compile BPE merges into a deterministic byte-level transducer whose transitions emit token counts.

A state is the pending byte sequence whose tokenisation may still change. Later bytes can only affect it through a token
that starts inside that sequence, so a boundary is final once the encodings before all such starts agree on it. A
transition emits the number of tokens it finalises, and a state's final output is the number of tokens still pending.
The full transducer would be huge, so each transition is compiled lazily on first use and cached in a lookup table.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate, pairwise

import numpy as np

# Each state takes 1 KiB of the transition table. Above this limit, the table is reset before the next batch.
_MAX_STATES = 200_000
# Longer pieces are rare, so they are processed sequentially rather than in vectorised lanes.
_MAX_LANE_LENGTH = 64


class MergeTransducer:
    def __init__(self, merges: Sequence[tuple[bytes, bytes]]) -> None:
        self._ranks = {pair: rank for rank, pair in enumerate(merges)}
        self._beginnings = {
            (left + right)[:end]
            for left, right in merges
            for end in range(1, len(left + right))
        }
        self._reset()

    def _reset(self) -> None:
        self._pending, self._states, self._boundaries = [b""], {b"": 0}, {b"": 1}
        self._finals = np.zeros(1024, np.int32)
        # Indexed by state and byte. Each entry is (next_state << 10 | emitted_count) + 1, or 0 if not yet compiled.
        self._table = np.zeros(1024 * 256, np.int32)

    def _token_boundaries(self, data: bytes) -> int:
        """Return a bitmask of the offsets in ``data`` where a BPE token starts or ends."""
        if data not in self._boundaries:
            tokens = [data[idx : idx + 1] for idx in range(len(data))]
            no_merge_rank = len(self._ranks)
            while len(tokens) > 1:
                ranks = [
                    self._ranks.get(pair, no_merge_rank) for pair in pairwise(tokens)
                ]
                if min(ranks) == no_merge_rank:
                    break
                idx = ranks.index(min(ranks))
                tokens[idx : idx + 2] = [tokens[idx] + tokens[idx + 1]]
            self._boundaries[data] = sum(
                1 << end for end in accumulate(map(len, tokens), initial=0)
            )
        return self._boundaries[data]

    def _state_of(self, pending: bytes) -> int:
        if pending not in self._states:
            state = self._states[pending] = len(self._pending)
            self._pending.append(pending)
            if state == len(self._finals):
                self._finals.resize(state + state // 4, refcheck=False)
                self._table.resize(len(self._finals) * 256, refcheck=False)
            self._finals[state] = self._token_boundaries(pending).bit_count() - 1
        return self._states[pending]

    def _compile(self, table_idx: int) -> int:
        pending = self._pending[table_idx >> 8] + bytes([table_idx & 255])
        stable_boundaries = boundaries = self._token_boundaries(pending)
        for start in range(len(pending)):
            if pending[start:] in self._beginnings:
                stable_boundaries &= self._token_boundaries(pending[:start])
        stable_end = stable_boundaries.bit_length() - 1
        emitted = (boundaries & ((1 << stable_end) - 1)).bit_count()
        if emitted > 1023:
            raise OverflowError(
                "these merges leave more tokens unsettled than a transition can count"
            )
        transition = (self._state_of(pending[stable_end:]) << 10 | emitted) + 1
        self._table[table_idx] = transition
        return transition

    def _count_one(self, piece: bytes) -> int:
        state = count = 0
        for byte in piece:
            table_idx = state << 8 | byte
            state, emitted = divmod(
                (self._table.item(table_idx) or self._compile(table_idx)) - 1, 1024
            )
            count += emitted
            if len(self._pending) > 2 * _MAX_STATES:
                pending = self._pending[state]
                self._reset()
                state = self._state_of(pending)
        return count + self._finals.item(state)

    def count(self, data: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return the token count for each piece of ``data``. Pieces are contiguous and begin at ``starts``."""
        if len(self._pending) > _MAX_STATES:
            self._reset()
        lengths = np.diff(starts, append=len(data))
        lane_lengths = np.where(lengths > _MAX_LANE_LENGTH, 0, lengths).astype(np.uint8)
        # Sort by ascending length so the active lanes always form a suffix.
        order = np.argsort(lane_lengths, kind="stable")
        offsets = starts[order]
        states = np.zeros(len(order), np.int64)
        emitted = np.zeros(len(order), np.int64)
        for step, first_active in enumerate(
            np.cumsum(np.bincount(lane_lengths))[:-1].tolist()
        ):
            table_indices = states[first_active:] << 8 | data.take(
                offsets[first_active:] + step
            )
            transitions = self._table.take(table_indices)
            if not transitions.all():
                for table_idx in np.unique(table_indices[transitions == 0]).tolist():
                    self._compile(table_idx)
                transitions = self._table.take(table_indices)
            transitions -= 1
            states[first_active:] = transitions >> 10
            emitted[first_active:] += transitions & 1023

        counts = np.empty(len(order), np.int64)
        counts[order] = emitted + self._finals.take(states)
        for piece_idx in np.flatnonzero(lengths > _MAX_LANE_LENGTH):
            counts[piece_idx] = self._count_one(
                data[
                    starts[piece_idx] : starts[piece_idx] + lengths[piece_idx]
                ].tobytes()
            )
        return counts
