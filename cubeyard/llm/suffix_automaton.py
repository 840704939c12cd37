"""A generalized suffix automaton that accepts exactly the substrings of a set of sequences.

Each state represents the substrings that share the same end positions. These are suffixes of the
state's longest substring, and its suffix link points to the state of the next shorter suffix
(Blumer et al., "The smallest automaton recognizing the subwords of a text", 1985). The automaton's
size is linear in the total length of the sequences.
"""

from itertools import pairwise
from typing import NamedTuple

import numpy as np

ROOT = 0
# Input streams are split into lanes of at most this many symbols for vectorized matching.
LANE_LENGTH = 64


class SuffixAutomaton(NamedTuple):
    """A suffix automaton stored as flat arrays.

    ``edges`` holds the sorted transition keys, ``state * n_symbols + symbol``, and ``targets``
    their destination states. ``links`` and ``depths`` hold each state's suffix link and the length
    of its longest substring.
    """

    n_symbols: int
    edges: np.ndarray
    targets: np.ndarray
    links: np.ndarray
    depths: np.ndarray

    @classmethod
    def of(cls, symbols: np.ndarray, offsets: np.ndarray) -> "SuffixAutomaton":
        """Build from the sequences delimited by ``offsets``. Symbols must be dense ids from 0."""
        builder = _AutomatonBuilder()
        n_symbols = int(symbols.max(initial=-1)) + 1
        for start, stop in pairwise(offsets):
            state = ROOT
            for symbol in symbols[start:stop].tolist():
                state = builder.extend(state, symbol)
        transitions = builder.leaving
        edges = (
            state * n_symbols + symbol
            for state, outgoing in enumerate(transitions)
            for symbol in outgoing
        )
        edges = np.fromiter(edges, np.int64)
        targets = np.fromiter(
            (target for outgoing in transitions for target in outgoing.values()),
            np.int32,
        )
        order = np.argsort(edges)
        state_arrays = (
            np.array(values, np.int32) for values in (builder.links, builder.depths)
        )
        return cls(n_symbols, edges[order], targets[order], *state_arrays)

    def longest_matches(
        self,
        symbols: np.ndarray,
        offsets: np.ndarray,
        max_lengths: np.ndarray | None = None,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the state and length of the longest matching substring ending at each position.

        ``offsets`` delimits the streams, and -1 marks an out-of-vocabulary symbol. ``max_lengths``
        optionally caps the match length per position, and must be constant within each stream.

        Every lane starts at the root state. It continues into the next lane while its match starts
        in its own range, overwriting the results that lane computed without the preceding context.
        """
        states, lengths = np.zeros((2, len(symbols)), np.int64)
        is_known = np.append(symbols >= 0, False)
        is_continuation = is_known & np.roll(is_known, 1)
        is_continuation[offsets] = False
        is_start = is_known & ~is_continuation
        is_start[::LANE_LENGTH] = is_known[::LANE_LENGTH]
        pos = np.flatnonzero(is_start)
        lane_end = pos - pos % LANE_LENGTH + LANE_LENGTH
        state = np.full_like(pos, ROOT)
        length = np.zeros_like(pos)
        while len(pos):
            state, length = self._advance(state, length, symbols[pos])
            if max_lengths is not None:
                length = np.minimum(length, max_lengths[pos])
                suffix_state = self.links[state]
                state = np.where(
                    self.depths[suffix_state] >= length, suffix_state, state
                )
            states[pos], lengths[pos] = state, length
            pos += 1
            active = np.flatnonzero(is_continuation[pos] & (pos - length < lane_end))
            pos = pos[active]
            lane_end = lane_end[active]
            state = state[active]
            length = length[active]
        return states, lengths

    def _advance(self, state: np.ndarray, length: np.ndarray, symbol: np.ndarray):
        """Extend each match by one symbol, following suffix links until a transition exists.

        This terminates because the root has a transition for every symbol.
        """
        target = self._follow(state, symbol)
        unmatched = np.flatnonzero(target < 0)
        while len(unmatched):
            state[unmatched] = suffix_state = self.links[state[unmatched]].astype(
                np.int64
            )
            length[unmatched] = self.depths[suffix_state]
            target[unmatched] = next_state = self._follow(
                suffix_state, symbol[unmatched]
            )
            unmatched = unmatched[next_state < 0]
        return target.astype(np.int64), length + 1

    def _follow(self, state: np.ndarray, symbol: np.ndarray) -> np.ndarray:
        edge_key = state * self.n_symbols + symbol
        edge_idx = np.searchsorted(self.edges[:-1], edge_key)
        return np.where(self.edges[edge_idx] == edge_key, self.targets[edge_idx], -1)


class _AutomatonBuilder:
    """Builds a suffix automaton online, one symbol at a time."""

    def __init__(self):
        self.leaving = [{}]
        self.links = [-1]
        self.depths = [0]

    def extend(self, state: int, symbol: int) -> int:
        """Append ``symbol`` to the prefix at ``state`` and return the extended prefix's state."""
        if symbol in self.leaving[state]:
            return self._split_off(state, symbol)
        new_state = self._add({}, ROOT, self.depths[state] + 1)
        while state >= 0 and symbol not in self.leaving[state]:
            self.leaving[state][symbol] = new_state
            state = self.links[state]
        if state >= 0:
            self.links[new_state] = self._split_off(state, symbol)
        return new_state

    def _split_off(self, state: int, symbol: int) -> int:
        """Return the transition's target, cloning it if it also represents longer substrings."""
        target = self.leaving[state][symbol]
        if self.depths[target] == self.depths[state] + 1:
            return target
        clone = self._add(
            dict(self.leaving[target]), self.links[target], self.depths[state] + 1
        )
        self.links[target] = clone
        while state >= 0 and self.leaving[state].get(symbol) == target:
            self.leaving[state][symbol] = clone
            state = self.links[state]
        return clone

    def _add(self, transitions: dict[int, int], link: int, depth: int) -> int:
        self.leaving.append(transitions)
        self.links.append(link)
        self.depths.append(depth)
        return len(self.links) - 1
