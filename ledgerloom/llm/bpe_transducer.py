"""Byte-pair encoding as a lazily determinised finite-state transducer from bytes to tokens.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is the encoding of its own bytes
(Berglund, Martens and van der Merwe, "Constructing a BPE tokenization DFA", 2024). An automaton can therefore propose
token boundaries and validate each candidate against the previous token. Each deterministic state is the set of active
candidates, and its output is the only token that can end at the current position. Outputs are buffered until all
active candidates agree on them, which requires a lookahead bounded by the vocabulary.
"""

import math
from collections.abc import Mapping
from functools import cache, lru_cache
from itertools import pairwise

# A state's candidates as flattened pairs of (previous token, prefix of the next token read so far).
_CandidateTokens = tuple[bytes, ...]
_NO_TOKEN = b""
_BYTES = [bytes([byte]) for byte in range(256)]
# Number of input bytes between flushes of finalised tokens.
_STRIDE = 32


class BpeTransducer:
    """Encodes pre-tokens using ``ranks``. The state cache is cleared whenever it grows beyond ``max_states``.

    A state is an integer that packs its index and output token id. Adding an input byte gives the transition key.
    """

    def __init__(self, ranks: Mapping[bytes, int], max_states: int = 300_000):
        self._ranks = ranks
        self._max_states = max_states
        self._tokens = dict(zip(ranks.values(), ranks))
        self._ids = max(self._tokens) + 1
        # Intern prefixes so that all states share a single copy of each.
        self._prefixes = {
            prefix: prefix
            for prefix in {token[: n + 1] for token in ranks for n in range(len(token))}
        }
        self._merges = cache(self._compile_merges)
        self._may_follow = lru_cache(max_states // 4)(self._survives_merges)
        self._guesses: list[_CandidateTokens] = [(_NO_TOKEN, b"")]
        self._states: dict[_CandidateTokens, int] = {}
        self._arcs: dict[int, int] = {}

    def encode(self, pre_token: bytes) -> list[int]:
        """Return the token ids of one split-pattern match. A match found in the vocabulary is a single token."""
        if pre_token in self._ranks:
            return [self._ranks[pre_token]]
        ids = []
        pending = []
        state = 0
        get_arc = self._arcs.get
        for start in range(0, len(pre_token), _STRIDE):
            if pending:
                ids += self._emit(pending, self._certain_bytes(pending))
            for byte in pre_token[start : start + _STRIDE]:
                pending.append(
                    state := get_arc(state + byte) or self._add_arc(state, byte)
                )
        return ids + self._emit(pending, len(pending))

    def _certain_bytes(self, pending: list[int]) -> int:
        """Return how many pending bytes are safe to emit, by backtracking the active candidates until they converge."""
        positions = {
            len(pending) - len(prefix)
            for prefix in self._guesses[(pending[-1] >> 8) // self._ids][1::2]
        }
        while len(positions) > 1:
            positions.remove(last := max(positions))
            positions.add(
                last - len(self._tokens[(pending[last - 1] >> 8) % self._ids])
            )
        return positions.pop()

    def _emit(self, pending: list[int], end: int) -> list[int]:
        """Return the token ids for the first ``end`` bytes and remove their states from ``pending``."""
        ids, position = [], end
        while position:
            ids.append(rank := (pending[position - 1] >> 8) % self._ids)
            position -= len(self._tokens[rank])
        del pending[:end]
        return ids[::-1]

    def _add_arc(self, state: int, byte: int) -> int:
        """Add a transition by subset construction: extend viable candidates and start one after the state's output."""
        state_index, output_id = divmod(state >> 8, self._ids)
        current, active = self._guesses[state_index], []
        for prev_token, prefix in zip(current[::2], current[1::2]):
            if extended := self._prefixes.get(prefix + _BYTES[byte]):
                active += prev_token, extended
        if state_index:
            active += self._tokens[output_id], _BYTES[byte]
        if (
            len(self._states) > self._max_states
            or len(self._arcs) > 3 * self._max_states
        ):
            del self._guesses[1:]
            self._states.clear()
            self._arcs.clear()
            return self._add_state(tuple(active))
        target = self._arcs[state + byte] = self._states.get(
            candidates := tuple(active)
        ) or self._add_state(candidates)
        return target

    def _add_state(self, candidates: _CandidateTokens) -> int:
        """Register and return a state. Encodings are unique, so exactly one candidate can end its token here."""
        for prev_token, prefix in zip(candidates[::2], candidates[1::2]):
            if prefix in self._ranks and self._may_follow(prev_token, prefix):
                break
        state = self._states[candidates] = (
            len(self._guesses) * self._ids + self._ranks[prefix]
        ) << 8
        self._guesses.append(candidates)
        return state

    def _compile_merges(
        self, token: bytes
    ) -> tuple[tuple[float, bytes, bytes], ...] | None:
        """Return the merge steps that build ``token``, or None if merging cannot produce it.

        Each step holds the merge rank and the token's first and last parts before that merge.
        """
        parts = [bytes([byte]) for byte in token]
        steps = []
        while len(parts) > 1:
            rank, index = min(
                (self._ranks.get(a + b, math.inf), index)
                for index, (a, b) in enumerate(pairwise(parts))
            )
            if rank == math.inf:
                return None
            steps.append((rank, parts[0], parts[-1]))
            parts[index : index + 2] = [parts[index] + parts[index + 1]]
        return (*steps, (math.inf, token, token))

    def _survives_merges(self, left: bytes, right: bytes) -> bool:
        """Return whether both tokens form before any merge crosses their boundary. Rank ties merge leftmost first."""
        if (right_steps := self._merges(right)) is None or left == _NO_TOKEN:
            return right_steps is not None
        left_steps = self._merges(left)
        left_index = 0
        right_index = 0
        while True:
            (left_rank, _, left_tail), (right_rank, right_head, _) = (
                left_steps[left_index],
                right_steps[right_index],
            )
            boundary_rank = self._ranks.get(left_tail + right_head, math.inf)
            if boundary_rank < left_rank and boundary_rank <= right_rank:
                return False
            if left_rank == right_rank == math.inf:
                return True
            if left_rank <= right_rank:
                left_index += 1
            else:
                right_index += 1
