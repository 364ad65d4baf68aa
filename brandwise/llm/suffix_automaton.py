"""A suffix automaton over the words of one reference shard (Blumer et al., 1985)."""

from __future__ import annotations

from collections.abc import Hashable, Iterable, Iterator, Sequence
from typing import NamedTuple

Words = Sequence[Hashable]


class SuffixAutomaton(NamedTuple):
    """Index of every word-level substring in a set of passages, with the first document that contains it.

    Each state represents the substrings that share the same end positions. State 0 is the empty string.
    """

    moves: list[dict[Hashable, int]]
    fallback: list[int]
    longest: list[int]
    first_doc: list[int]

    @classmethod
    def of(cls, passages: Iterable[tuple[int, Words]]) -> SuffixAutomaton:
        """Build the automaton in linear time from (doc_id, words) pairs, which must be sorted by doc_id."""
        automaton = cls([{}], [-1], [0], [0])
        last_state = 0
        for doc_id, words in passages:
            # Append None as a separator so that matches cannot cross passage boundaries.
            for word in (*words, None):
                last_state = automaton._extend(last_state, word, doc_id)
        return automaton

    def matching_statistics(self, words: Words, before_doc_id: int) -> Iterator[int]:
        """Yield the length of the longest match ending at each word, among documents with id < ``before_doc_id``."""
        transitions, suffix_links, max_lengths, first_doc = self
        state = match_length = 0
        for word in words:
            while True:
                next_state = transitions[state].get(word)
                if next_state is not None and first_doc[next_state] < before_doc_id:
                    state, match_length = next_state, match_length + 1
                    break
                if not state:
                    break
                state = suffix_links[state]
                match_length = max_lengths[state]
            yield match_length

    def maximal_spans(
        self, words: Words, before_doc_id: int, min_words: int
    ) -> Iterator[tuple[int, int]]:
        """Yield (start, stop) for matches of at least ``min_words`` words that cannot be extended left or right."""
        prev_length = 0
        for position, match_length in enumerate(
            (*self.matching_statistics(words, before_doc_id), 0)
        ):
            if prev_length >= min_words and match_length <= prev_length:
                yield position - prev_length, position
            prev_length = match_length

    def _extend(self, last_state: int, word: Hashable, doc_id: int) -> int:
        transitions, suffix_links, max_lengths, first_doc = self
        new_state = self._add_state({}, 0, max_lengths[last_state] + 1, doc_id)
        state = last_state
        while state >= 0 and word not in transitions[state]:
            transitions[state][word] = new_state
            state = suffix_links[state]
        if state < 0:
            return new_state
        target = transitions[state][word]
        if max_lengths[target] == max_lengths[state] + 1:
            suffix_links[new_state] = target
            return new_state
        clone = self._add_state(
            transitions[target].copy(),
            suffix_links[target],
            max_lengths[state] + 1,
            first_doc[target],
        )
        while state >= 0 and transitions[state][word] == target:
            transitions[state][word] = clone
            state = suffix_links[state]
        suffix_links[target] = suffix_links[new_state] = clone
        return new_state

    def _add_state(
        self,
        transitions: dict[Hashable, int],
        suffix_link: int,
        max_length: int,
        doc_id: int,
    ) -> int:
        self.moves.append(transitions)
        self.fallback.append(suffix_link)
        self.longest.append(max_length)
        self.first_doc.append(doc_id)
        return len(self.moves) - 1
