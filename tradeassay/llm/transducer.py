"""Byte-pair encoding as a finite-state transducer, and streaming decoding.

A token sequence is the byte-pair encoding of its bytes if and only if every adjacent pair is the
encoding of its own bytes (Berglund and van der Merwe, "Formalizing BPE tokenization", 2023). A
transducer can therefore hypothesise token boundaries and validate each against the previous token.
Its deterministic form tracks all active hypotheses at once and emits their common prefix.
"""

from __future__ import annotations

import base64
import struct
from collections.abc import Sequence

# A candidate tokenization: completed tokens not yet emitted, and the partial token's bytes.
Hypothesis = tuple[tuple[bytes, ...], bytes]

MAX_ARCS = 200_000

_NO_MERGE = 2**32
_START_STATE = 0


def read_ranks(content: bytes) -> dict[bytes, int]:
    """Parse a rank file. Each line holds a Base64 token and its rank, which is also its id."""
    pairs = (line.split() for line in content.splitlines() if line.strip())
    return {base64.b64decode(token): int(rank) for token, rank in pairs}


class Transducer:
    """Reads bytes and emits token ids, determinising states lazily as the input reaches them.

    The number of buffered bytes depends on the vocabulary, not on the input length. The state cache
    is reset when it reaches ``max_arcs`` arcs, which bounds memory without affecting results.
    """

    def __init__(self, ranks: dict[bytes, int], max_arcs: int = MAX_ARCS):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary needs a token for every byte")
        self._ranks = ranks
        self._ids = {token: struct.pack("<I", rank) for token, rank in ranks.items()}
        self._prefixes = {
            token[:end]: token[:end]
            for token in ranks
            for end in range(1, len(token) + 1)
        }
        self._max_arcs = max_arcs
        self._arcs: dict[int, tuple[int, bytes]] = {}
        self._forget()

    def encode(self, piece: bytes) -> bytes:
        """Encode one match of the split pattern. A match that is already a token skips merging."""
        if token_id := self._ids.get(piece):
            return token_id
        arcs, state, output = self._arcs, _START_STATE, []
        for byte in piece:
            state, emitted = arcs.get(state << 8 | byte) or self.step(state, byte)
            output.append(emitted)
        output.append(self._final_ids[state])
        return b"".join(output)

    def step(self, state: int, byte: int) -> tuple[int, bytes]:
        """Build the arc for ``byte`` from ``state``; return its target state and emitted ids."""
        hypotheses = self._guesses[state]
        symbol = bytes([byte])
        if len(self._arcs) >= self._max_arcs:
            self._forget()
            state = self._state_of(hypotheses) if hypotheses else _START_STATE
        extended = (
            (completed, self._prefixes.get(partial + symbol))
            for completed, partial in hypotheses
        )
        active = [hypothesis for hypothesis in extended if hypothesis[1]] + [
            (self._finals[state], symbol)
        ]
        prefix_len = 0
        for tokens in zip(*(completed for completed, _ in active)):
            if tokens.count(tokens[0]) < len(tokens):
                break
            prefix_len += 1
        target = self._state_of(
            [(completed[prefix_len:], partial) for completed, partial in active]
        )
        arc = self._arcs[state << 8 | byte] = (
            target,
            self._final_ids[state][: 4 * prefix_len],
        )
        return arc

    def _forget(self) -> None:
        self._arcs.clear()
        self._states = {b"": _START_STATE}
        self._guesses: list[Sequence[Hypothesis]] = [()]
        self._finals: list[tuple[bytes, ...]] = [()]
        self._final_ids = [b""]
        self._stable: dict[tuple[bytes, ...], bool] = {}

    def _state_of(self, hypotheses: Sequence[Hypothesis]) -> int:
        """Get or create the state for ``hypotheses``, keyed by their buffered bytes.

        Exactly one hypothesis is valid if the input ends in this state.
        """
        buffered = b"".join(hypotheses[0][0]) + hypotheses[0][1]
        state = self._states.get(buffered)
        if state is None:
            state = self._states[buffered] = len(self._guesses)
            final_tokens = next(
                (*completed, partial)
                for completed, partial in hypotheses
                if partial in self._ranks
                and self._is_stable((*completed[-1:], partial))
            )
            self._guesses.append(tuple(hypotheses))
            self._finals.append(final_tokens)
            self._final_ids.append(b"".join(map(self._ids.get, final_tokens)))
        return state

    def _is_stable(self, tokens: tuple[bytes, ...]) -> bool:
        """Return whether BPE merges the bytes of one or two tokens back into the same tokens."""
        stable = self._stable.get(tokens)
        if stable is None:
            get_rank = self._ranks.get
            parts = [bytes([byte]) for byte in b"".join(tokens)]
            while len(parts) > 1:
                pair_ranks = [
                    get_rank(left + right, _NO_MERGE)
                    for left, right in zip(parts, parts[1:])
                ]
                if (min_rank := min(pair_ranks)) == _NO_MERGE:
                    break
                idx = pair_ranks.index(min_rank)
                parts[idx : idx + 2] = [parts[idx] + parts[idx + 1]]
            stable = self._stable[tokens] = tuple(parts) == tokens
        return stable


class Utf8StreamDecoder:
    """Decodes UTF-8 incrementally, handling tokens that end in the middle of a character.

    An incomplete character is buffered between calls. Invalid bytes are replaced with U+FFFD.
    """

    def __init__(self) -> None:
        self._unfinished = b""

    def feed(self, data: bytes) -> str:
        """Consume ``data`` and return the characters it completes."""
        data = self._unfinished + data
        n_buffered = n_missing = 0
        # UTF-8 resynchronises at every lead byte, so the last three bytes decide the next state.
        for byte in data[-3:]:
            if n_missing and 0x80 <= byte <= 0xBF:
                n_buffered = n_buffered + 1
                n_missing = n_missing - 1
            elif 0xC2 <= byte <= 0xF4:
                n_buffered = 1
                n_missing = 1 + (byte >= 0xE0) + (byte >= 0xF0)
            else:
                n_buffered = n_missing = 0
        n_complete = len(data) - (n_buffered if n_missing else 0)
        self._unfinished = data[n_complete:]
        return data[:n_complete].decode(errors="replace")

    def finish(self) -> str:
        """Flush the buffer at the end of a text and reset the decoder for the next one."""
        remaining, self._unfinished = self._unfinished, b""
        return remaining.decode(errors="replace")
