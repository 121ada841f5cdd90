"""Suffix automaton for substring matching against a set of token sequences (Blumer et al., 1985 and 1987)."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple


class Match(NamedTuple):
    """A match of ``length`` tokens, ending at ``end`` in the query and ``source_end`` in ``source`` (exclusive)."""

    end: int
    length: int
    source: int
    source_end: int


class SuffixAutomaton:
    """Generalized suffix automaton that finds matches of at least ``min_length`` tokens.

    Sources shorter than ``min_length`` must match in full.
    """

    def __init__(self, sources: Sequence[Sequence[int]], min_length: int):
        self._sources = [list(source) for source in sources]
        self._needed = [min(min_length, len(source)) for source in sources]
        self._moves: list[dict[int, int]] = [{}]
        self._links = [-1]
        self._lengths = [0]
        for source in sources:
            state = 0
            for token in source:
                state = self._extend(state, token)
        self._occurrences: list[list[tuple[int, int]]] = [[] for _ in self._moves]
        for source_index, source in enumerate(sources):
            for end, (state, _) in enumerate(self.matching_statistics(source), 1):
                while self._lengths[state] >= self._needed[source_index]:
                    self._occurrences[state].append((source_index, end))
                    state = self._links[state]

    def matching_statistics(self, tokens: Iterable[int]) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest substring that ends at each token and occurs in any source."""
        state = length = 0
        for token in tokens:
            while state and token not in self._moves[state]:
                state = self._links[state]
                length = self._lengths[state]
            if token in self._moves[state]:
                state = self._moves[state][token]
                length = length + 1
            yield state, length

    def matches(self, tokens: Sequence[int]) -> Iterator[Match]:
        """Yield all maximal exact matches with any source that meet the minimum length, ordered by end position."""
        for end, (state, max_length) in enumerate(self.matching_statistics(tokens), 1):
            while state:
                for source_index, source_end in self._occurrences[state]:
                    match = Match(
                        end,
                        min(max_length, self._lengths[state]),
                        source_index,
                        source_end,
                    )
                    if match.length >= self._needed[source_index] and self._is_maximal(
                        match, tokens
                    ):
                        yield match
                state = self._links[state]

    def _is_maximal(self, match: Match, tokens: Sequence[int]) -> bool:
        source = self._sources[match.source]
        neighbors = (
            (match.end + offset, match.source_end + offset)
            for offset in (0, -match.length - 1)
        )
        return not any(
            0 <= i < len(tokens) and 0 <= j < len(source) and tokens[i] == source[j]
            for i, j in neighbors
        )

    def _extend(self, state: int, token: int) -> int:
        """Get or create the state for the longest string of ``state`` followed by ``token``."""
        if token in self._moves[state]:
            return self._exact_successor(state, token)
        new_state = self._add_state({}, 0, self._lengths[state] + 1)
        while state >= 0 and token not in self._moves[state]:
            self._moves[state][token] = new_state
            state = self._links[state]
        if state >= 0:
            self._links[new_state] = self._exact_successor(state, token)
        return new_state

    def _exact_successor(self, state: int, token: int) -> int:
        """Return the successor of ``state`` on ``token``, cloning it first if it also represents longer strings."""
        successor = self._moves[state][token]
        if self._lengths[successor] == self._lengths[state] + 1:
            return successor
        clone = self._add_state(
            dict(self._moves[successor]),
            self._links[successor],
            self._lengths[state] + 1,
        )
        self._links[successor] = clone
        while state >= 0 and self._moves[state].get(token) == successor:
            self._moves[state][token] = clone
            state = self._links[state]
        return clone

    def _add_state(
        self, transitions: dict[int, int], suffix_link: int, length: int
    ) -> int:
        self._moves.append(transitions)
        self._links.append(suffix_link)
        self._lengths.append(length)
        return len(self._moves) - 1
