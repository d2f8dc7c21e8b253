"""A word-level generalised suffix automaton (Blumer et al., 1985)."""

from __future__ import annotations

from collections.abc import Iterator, Sequence


class SuffixAutomaton:
    """Recognises every word n-gram that occurs in any of the input sequences.

    A state represents the n-grams with the same set of end positions. An end position is a pair of
    sequence index and exclusive end offset in words.
    """

    def __init__(self, sequences: Sequence[Sequence[bytes]]):
        self._moves: list[dict[bytes, int]] = [{}]
        self._link = [-1]
        self._longest = [0]
        prefixes = []
        for sequence_index, words in enumerate(sequences):
            state = 0
            for end, word in enumerate(words, 1):
                state = self._extend(state, word)
                prefixes.append((state, (sequence_index, end)))
        self._ends: list[list[tuple[int, int]]] = [[] for _ in self._moves]
        for state, position in prefixes:
            while state:
                self._ends[state].append(position)
                state = self._link[state]

    def matching_statistics(
        self, words: Sequence[bytes]
    ) -> Iterator[tuple[int, int, int]]:
        """Yield the longest match ending at each word, skipping out-of-vocabulary words.

        Each match is ``(end, length, state)``, where ``end`` is the number of words consumed.
        """
        transitions = self._moves
        suffix_links = self._link
        max_lengths = self._longest
        vocabulary = transitions[0]
        state = length = 0
        for end, word in enumerate(words, 1):
            if word not in vocabulary:
                state = length = 0
                continue
            while word not in transitions[state]:
                state = suffix_links[state]
                length = max_lengths[state]
            state = transitions[state][word]
            length = length + 1
            yield end, length, state

    def places(
        self, state: int, length: int, min_length: int
    ) -> Iterator[tuple[int, int, int]]:
        """Find the occurrences of a match's suffixes that have at least ``min_length`` words.

        Returns ``(sequence_index, end, length)`` for the longest suffix at each end position.
        """
        match_lengths: dict[tuple[int, int], int] = {}
        while state and length >= min_length:
            for position in self._ends[state]:
                match_lengths.setdefault(position, length)
            state = self._link[state]
            length = self._longest[state]
        return ((*position, length) for position, length in match_lengths.items())

    def _extend(self, last: int, word: bytes) -> int:
        if word in self._moves[last]:
            return self._successor(last, word)
        new_state = self._add_state({}, 0, self._longest[last] + 1)
        while last >= 0 and word not in self._moves[last]:
            self._moves[last][word] = new_state
            last = self._link[last]
        if last >= 0:
            self._link[new_state] = self._successor(last, word)
        return new_state

    def _successor(self, state: int, word: bytes) -> int:
        """Return the state whose longest n-gram is ``state``'s plus ``word``, cloning if needed."""
        target = self._moves[state][word]
        length = self._longest[state] + 1
        if self._longest[target] == length:
            return target
        clone = self._add_state(dict(self._moves[target]), self._link[target], length)
        self._link[target] = clone
        while state >= 0 and self._moves[state].get(word) == target:
            self._moves[state][word] = clone
            state = self._link[state]
        return clone

    def _add_state(
        self, transitions: dict[bytes, int], suffix_link: int, max_length: int
    ) -> int:
        self._moves.append(transitions)
        self._link.append(suffix_link)
        self._longest.append(max_length)
        return len(self._moves) - 1
