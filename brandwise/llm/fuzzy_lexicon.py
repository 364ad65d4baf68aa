"""Fuzzy matching of words against a lexicon, using Levenshtein automata intersected with a trie of terms."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

NO_TERM = -1
MANNERS = OTHER_LETTERS, SWAPPED_LETTERS, HIDDEN_LETTERS = range(3)

_DEAD, _START, _UNEXPLORED = 0, 1, -1
_MOST_STATES = 150_000
_WORDS_AT_ONCE = 16_384

# In words with at least one letter, a mask is a single-character wildcard and a digit matches its leetspeak letters.
_MASKS = "*@$!"
_LOOK_ALIKES = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "bg",
    "7": "t",
    "8": "b",
    "9": "g",
}
_DISGUISES = "".join(sorted([*_MASKS, *_LOOK_ALIKES]))
# Cost is encoded as twice the edit distance, plus one if any character was obfuscated.
_EDIT, _DISGUISED = 2, 1
_NOTHING = -1

# Maps (trie node, pending symbol needed to complete a transposition) to its minimum cost.
_ActiveStates = dict[tuple[int, int], int]


def allowed_edits(term: str) -> int:
    """Return the maximum edit distance, counting adjacent transpositions: 0 up to length 3, 1 up to 7, otherwise 2."""
    return min(len(term) // 4, 2)


def classify_misspelling(word: str, term: str) -> int:
    """Classify a misspelling of ``term`` as an obfuscation, a transposition or another type of edit."""
    if any(char in _DISGUISES and char not in term for char in word):
        return HIDDEN_LETTERS
    return SWAPPED_LETTERS if sorted(word) == sorted(term) else OTHER_LETTERS


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


class FuzzyLexicon:
    """Matches words against all terms at once.

    A term's Levenshtein automaton has a state for each prefix and edit count. Intersecting with the trie lets terms
    share the states of their common prefixes, and a branch is pruned once it needs more edits than any term in its
    subtree allows. The product automaton is determinized lazily: each transition is computed on first use and then
    cached in a transition table.
    """

    def __init__(self, terms: Sequence[str]) -> None:
        self._alphabet = np.array(
            sorted({ord(char) for term in terms for char in term}), np.uint32
        )
        self._children: list[dict[int, int]] = [{}]
        self._budget = [0]
        self._ends: dict[int, tuple[int, int]] = {}
        for term_id, term in enumerate(terms):
            self._insert(term_id, term)
        self._readings = [{symbol: 0} for symbol in range(len(self._alphabet) + 1)]
        for char in _DISGUISES:
            targets = (
                range(len(self._alphabet))
                if char in _MASKS
                else self._symbols(_LOOK_ALIKES[char]).tolist()
            )
            self._readings.append(
                dict.fromkeys(targets, _DISGUISED) | {self._symbols(char).item(): 0}
            )
        self._forget()

    def nearest(self, words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's nearest term index (NO_TERM if none is within its edit limit) and the edit distance.

        Obfuscated characters do not count as edits, but ties go to unobfuscated matches, then to the earliest term. A
        word that differs only by obfuscation is reported with distance 1, so distance 0 always means an exact match.
        """
        results = np.empty((len(words), 2), np.int32)
        for start in range(0, len(words), _WORDS_AT_ONCE):
            if len(self._places) > _MOST_STATES:
                self._forget()
            states = self._run(words[start : start + _WORDS_AT_ONCE])
            results[start : start + _WORDS_AT_ONCE] = self._accepted[states]
        return results[:, 1], results[:, 0]

    def _insert(self, term_id: int, term: str) -> None:
        path = [0]
        for symbol in self._symbols(term).tolist():
            path.append(
                self._children[path[-1]].setdefault(symbol, len(self._children))
            )
            if path[-1] == len(self._children):
                self._children.append({})
                self._budget.append(0)
        for node in path:
            self._budget[node] = max(
                self._budget[node], _EDIT * allowed_edits(term) + _DISGUISED
            )
        self._ends.setdefault(path[-1], (term_id, allowed_edits(term)))

    def _symbols(self, text: str) -> np.ndarray:
        """Encode each character as its alphabet index. Unknown characters all map to ``len(self._alphabet)``."""
        codes = _code_points(text)
        return np.where(
            np.isin(codes, self._alphabet),
            np.searchsorted(self._alphabet, codes),
            len(self._alphabet),
        )

    def _word_symbols(self, words: Sequence[str]) -> np.ndarray:
        """Encode words as one flat symbol array. Obfuscation symbols are numbered after the regular symbols."""
        text = "".join(words)
        obfuscation_codes = _code_points(_DISGUISES)
        symbols = self._symbols(text)
        codes = _code_points(text)
        has_letter = np.repeat(
            [any(map(str.isalpha, word)) for word in words],
            [len(word) for word in words],
        )
        is_obfuscated = has_letter & np.isin(codes, obfuscation_codes)
        symbols[is_obfuscated] = (
            len(self._alphabet)
            + 1
            + np.searchsorted(obfuscation_codes, codes[is_obfuscated])
        )
        return symbols

    def _forget(self) -> None:
        """Reset the DFA cache. Each state is a packed list of (node, pending symbol, minimum cost) entries."""
        self._places: list[bytes] = []
        self._state_of: dict[bytes, int] = {}
        self._moves = np.full((64, len(self._readings)), _UNEXPLORED, np.int32)
        self._accepted = np.zeros((64, 2), np.int32)
        initial_states: _ActiveStates = {}
        self._reach(initial_states, 0, 0)
        self._state({})
        self._state(initial_states)

    def _run(self, words: Sequence[str]) -> np.ndarray:
        symbols = self._word_symbols(words)
        ends = np.cumsum([len(word) for word in words])
        cursor = np.concatenate([[0], ends[:-1]])
        states = np.full(len(words), _START)
        active = np.arange(len(words))
        while len(
            active := active[
                (cursor[active] < ends[active]) & (states[active] != _DEAD)
            ]
        ):
            sources = states[active]
            inputs = symbols[cursor[active]]
            unexplored = self._moves[sources, inputs] == _UNEXPLORED
            for source, symbol in set(
                zip(sources[unexplored].tolist(), inputs[unexplored].tolist())
            ):
                target = self._state(self._step(source, symbol))
                self._moves[source, symbol] = target
            states[active] = self._moves[sources, inputs]
            cursor[active] += 1
        return states

    def _step(self, state: int, symbol: int) -> _ActiveStates:
        """Return the minimum costs after consuming a symbol as a match, insertion, substitution or transposition."""
        active: _ActiveStates = {}
        match_costs = self._readings[symbol]
        for node, pending, cost in (
            np.frombuffer(self._places[state], np.int32).reshape(-1, 3).tolist()
        ):
            if pending != _NOTHING:
                if pending in match_costs:
                    self._reach(active, node, cost | match_costs[pending])
                continue
            children = self._children[node]
            for matched in children.keys() & match_costs.keys():
                self._reach(active, children[matched], cost | match_costs[matched])
            if cost + _EDIT <= self._budget[node]:
                self._reach(active, node, cost + _EDIT)
                for skipped, child in children.items():
                    self._reach(active, child, cost + _EDIT)
                    for matched in self._children[child].keys() & match_costs.keys():
                        self._reach(
                            active,
                            self._children[child][matched],
                            (cost + _EDIT) | match_costs[matched],
                            skipped,
                        )
        return active

    def _reach(
        self, active: _ActiveStates, node: int, cost: int, pending: int = _NOTHING
    ) -> None:
        """Update a node's minimum cost if within budget, then follow deletions unless a transposition is pending."""
        if cost <= self._budget[node] and cost < active.get((node, pending), cost + 1):
            active[node, pending] = cost
            if pending == _NOTHING and cost + _EDIT <= self._budget[node]:
                for child in self._children[node].values():
                    self._reach(active, child, cost + _EDIT)

    def _state(self, active: _ActiveStates) -> int:
        entries = sorted((*nfa_state, cost) for nfa_state, cost in active.items())
        state_key = np.array(entries, np.int32).tobytes()
        if state_key not in self._state_of:
            state = self._state_of[state_key] = len(self._places)
            self._places.append(state_key)
            if state == len(self._moves):
                self._moves = np.vstack(
                    [self._moves, np.full_like(self._moves, _UNEXPLORED)]
                )
                self._accepted = np.vstack([self._accepted, self._accepted])
            resolved = (
                (node, cost) for node, pending, cost in entries if pending == _NOTHING
            )
            terminals = (
                (cost, *self._ends[node])
                for node, cost in resolved
                if node in self._ends
            )
            matches = (
                (cost, term_id)
                for cost, term_id, max_edits in terminals
                if cost // _EDIT <= max_edits
            )
            cost, term_id = min(matches, default=(0, NO_TERM))
            self._accepted[state] = max(cost // _EDIT, cost & _DISGUISED), term_id
        return self._state_of[state_key]
