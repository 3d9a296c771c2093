"""A lexicon trie that accepts misspellings, compiled to a table.

Terms are words, which end with ``END``, or stems, which any letters may
follow. A Levenshtein automaton per word accepts what is within a few edits of
it, two letters that changed places being one edit. Stems are matched as they
are; their misspellings are found by the whole words given as their forms. Walking all of them along the shared trie at once, and giving each set of
places reached a number, yields one deterministic table: next state by state
and letter. Many words then walk through it side by side as numpy arrays.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache

import numpy as np

END = "$"
NO_TERM = -1
# Letters of a word for each edit that is forgiven.
LETTERS_PER_EDIT = 5
# A node of the trie, with the letter still to come if it changed places with the one after it.
Place = int | tuple[int, str]
DIGITS_AS_LETTERS = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t"}


@cache
def letter_table() -> np.ndarray:
    """Lower-case form of each character that can stand in a word, else 0."""
    table = np.zeros(0x3000, np.uint16)
    for i in range(len(table)):
        c = DIGITS_AS_LETTERS.get(chr(i), chr(i))
        if c.isalpha():
            table[i] = ord(c.lower()[0])
    return table


def word_letters(points: np.ndarray) -> np.ndarray:
    """``letter_table`` for all characters; scripts beyond it count as no letters."""
    return np.where(points < 0x3000, letter_table()[np.minimum(points, 0x2FFF)], 0)


class LexiconAutomaton:
    """Finds for a word the term it spells, and whether it is misspelled."""

    def __init__(self, terms: list[str], forms: Sequence[tuple[str, int]] = ()):
        """``forms`` are whole words with the places of the terms that they stand for."""
        self.terms = terms
        children: list[dict[str, int]] = [{}]
        edits = [0]           # most edits that a term below this node forgives
        final: dict[int, int] = {}
        spelled = [(term, number) for number, term in enumerate(terms)] + [(word + END, number) for word, number in forms]
        for term, number in spelled:
            node, letters = 0, term.removesuffix(END)
            allowed = len(letters) // LETTERS_PER_EDIT if term.endswith(END) else 0
            edits[0] = max(edits[0], allowed)
            for c in term:
                if c not in children[node]:
                    children[node][c] = len(children)
                    children.append({})
                    edits.append(0)
                node = children[node][c]
                edits[node] = max(edits[node], allowed)
            final[node] = number
        self.children, self.edits, self.final = children, edits, final
        letters = sorted({c for term, _ in spelled for c in term.removesuffix(END)})
        self.classes = np.full(0x3000, 1, np.int32)  # 1: letters of no term
        self.classes[0] = 0
        for i, c in enumerate(letters):
            if ord(c) < 0x3000:
                self.classes[ord(c)] = i + 2
        self._compile(letters)

    def _close(self, places: dict[Place, int]) -> frozenset[tuple[Place, int]]:
        """Adds the places reached by leaving out letters of a term; keeps the fewest edits of each."""
        waiting = [(place, used) for place, used in places.items() if isinstance(place, int)]
        while waiting:
            node, used = waiting.pop()
            if places[node] < used:
                continue
            for c, child in self.children[node].items():
                if c != END and used < self.edits[child] and places.get(child, 99) > used + 1:
                    places[child] = used + 1
                    waiting.append((child, used + 1))
        return frozenset(places.items())

    def _next(self, state: frozenset[tuple[Place, int]], letter: str) -> frozenset[tuple[Place, int]]:
        places: dict[Place, int] = {}

        def reach(node: int, used: int, missing: str = "") -> None:
            place = (node, missing) if missing else node
            if used <= self.edits[node] and places.get(place, 99) > used:
                places[place] = used

        for place, used in state:
            if not isinstance(place, int):
                if place[1] == letter:
                    reach(place[0], used)
                continue
            for c, child in self.children[place].items():
                if c != END:
                    reach(child, used + (c != letter))
                    if c != letter and letter in self.children[child]:
                        reach(self.children[child][letter], used + 1, c)
            reach(place, used + 1)
        return self._close(places)

    def _compile(self, letters: list[str]) -> None:
        start = self._close({0: 0})
        states, number = [start], {start: 1}   # 0: no term any more
        rows, ends, misspelled, stems = [], [], [], []
        for state in states:
            reached = [(place, used) for place, used in state if isinstance(place, int)]
            best = min(((used, self.final[child]) for node, used in reached
                        for c, child in self.children[node].items() if c == END and used <= self.edits[child]),
                       default=(0, NO_TERM))
            stem = [self.final[node] for node, used in reached if used == 0 and node in self.final]
            ends.append(best[1])
            misspelled.append(best[0] > 0)
            stems.append(stem[0] if stem else NO_TERM)
            row = [0]
            for letter in ["", *letters]:
                after = self._next(state, letter)
                if after and after not in number:
                    number[after] = len(states) + 1
                    states.append(after)
                row.append(number[after] if after else 0)
            rows.append(row)
        width = len(letters) + 2
        self.table = np.zeros((len(states) + 1, width), np.int32)
        self.table[1:] = rows
        self.ends = np.array([NO_TERM, *ends], np.int32)
        self.misspelled = np.array([False, *misspelled])
        self.stems = np.array([NO_TERM, *stems], np.int32)

    def find(self, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Begin, term and whether misspelled of each word in ``letters`` (0 between words) that is a term."""
        classes = np.append(self.classes[letters], 0)
        at = np.flatnonzero((classes[1:] > 0) & (classes[:-1] == 0)) + 1
        if len(classes) > 1 and classes[0]:
            at = np.r_[0, at]
        begin, state = at, np.ones(len(at), np.int32)
        begins, terms, wrong = [], [], []
        while len(at):
            kind = classes[at]
            over = kind == 0
            after = self.table[state, kind]
            found = np.where(over, self.ends[state], self.stems[after])
            hit = found != NO_TERM
            if hit.any():
                begins.append(begin[hit])
                terms.append(found[hit])
                wrong.append((over & self.misspelled[state])[hit])
            on = ~over & (after > 0) & ~hit
            at, begin, state = at[on] + 1, begin[on], after[on]
        if not begins:
            return np.zeros(0, np.int64), np.zeros(0, np.int32), np.zeros(0, bool)
        order = np.argsort(np.concatenate(begins), kind="stable")
        return (np.concatenate(begins)[order], np.concatenate(terms)[order], np.concatenate(wrong)[order])
