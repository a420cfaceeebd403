"""A word-level generalised suffix automaton (Blumer et al., 1985) that indexes every substring of a set of items."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple


class Match(NamedTuple):
    """A window of `size` words that occurs in `items` and ends at word index `end` (exclusive).

    `longest` is the length of the longest indexed substring ending at the same position.
    """

    end: int
    size: int
    longest: int
    items: list


class SuffixAutomaton:
    """An index of `(name, words)` items that is linear in their total word count.

    `window_size_fn` maps an item's word count to the number of consecutive words required for a match.
    """

    def __init__(
        self,
        items: Sequence[tuple[object, Sequence[bytes]]],
        window_size_fn: Callable[[int], int],
    ) -> None:
        self._moves: list[dict[bytes, int]] = [{}]
        self._link, self._longest = [-1], [0]
        for _, words in items:
            state = 0
            for word in words:
                state = self._extend(state, word)

        self._windows: dict[int, dict[int, list]] = {}
        for name, words in items:
            self._mark_windows(name, words, window_size_fn(len(words)))

        # Precompute the nearest state with windows and the minimum window size along each state's suffix link chain.
        self._nearest, self._shortest = [0] * len(self._link), [sys.maxsize] * len(
            self._link
        )
        for state in sorted(range(1, len(self._link)), key=self._longest.__getitem__):
            state_windows = self._windows.get(state, ())
            link = self._link[state]
            self._nearest[state] = state if state_windows else self._nearest[link]
            self._shortest[state] = min([self._shortest[link], *state_windows])

    def _add_state(
        self, transitions: dict[bytes, int], link: int, max_length: int
    ) -> int:
        self._moves.append(transitions)
        self._link.append(link)
        self._longest.append(max_length)
        return len(self._link) - 1

    def _exact_target(self, state: int, word: bytes) -> int:
        """Return the state whose longest substring is that of `state` plus `word`, cloning the target if needed."""
        target = self._moves[state][word]
        if self._longest[target] == self._longest[state] + 1:
            return target
        clone = self._add_state(
            dict(self._moves[target]), self._link[target], self._longest[state] + 1
        )
        self._link[target] = clone
        while state >= 0 and self._moves[state].get(word) == target:
            self._moves[state][word] = clone
            state = self._link[state]
        return clone

    def _extend(self, state: int, word: bytes) -> int:
        if word in self._moves[state]:
            return self._exact_target(state, word)
        new_state = self._add_state({}, 0, self._longest[state] + 1)
        while state >= 0 and word not in self._moves[state]:
            self._moves[state][word] = new_state
            state = self._link[state]
        if state >= 0:
            self._link[new_state] = self._exact_target(state, word)
        return new_state

    def _mark_windows(
        self, name: object, words: Sequence[bytes], window_size: int
    ) -> None:
        state = 0
        for words_read, word in enumerate(words, start=1):
            state = self._moves[state][word]
            if words_read >= window_size:
                while self._longest[self._link[state]] >= window_size:
                    state = self._link[state]
                self._windows.setdefault(state, {}).setdefault(window_size, []).append(
                    name
                )

    def matches(self, words: Iterable[bytes]) -> Iterator[Match]:
        """Yield the matches in a stream of words, tracking the longest indexed substring ending at each position."""
        transitions = self._moves
        links = self._link
        max_lengths = self._longest
        min_window_sizes = self._shortest
        state = match_length = 0
        for end, word in enumerate(words, start=1):
            while state and word not in transitions[state]:
                state = links[state]
                match_length = max_lengths[state]
            if state := transitions[state].get(word, 0):
                match_length += 1
                if match_length >= min_window_sizes[state]:
                    yield from self._windows_at(state, end, match_length)

    def _windows_at(self, state: int, end: int, match_length: int) -> Iterator[Match]:
        while state := self._nearest[state]:
            for window_size, items in self._windows[state].items():
                if window_size <= match_length:
                    yield Match(end, window_size, match_length, items)
            state = self._link[state]
