"""Generalised suffix automaton over the word sequences of a set of items."""

from __future__ import annotations


class SuffixAutomaton:
    """Recognises every run of words that occurs inside one of the items.

    ``windows`` are the runs that count as a match: ``size`` consecutive words of
    an item, or the whole of a shorter item. ``shortest`` is the length of the
    shortest window. Words are numbered by ``words``.
    """

    def __init__(self, items: dict[int, list[bytes]], size: int):
        self.size, self.words = size, {}
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        coded = {}
        for item, words in items.items():
            if words:
                coded[item] = [self.words.setdefault(w, len(self.words)) for w in words]
        for codes in coded.values():
            last = 0
            for code in codes:
                last = self._extend(last, code)
        self.shortest = min((min(size, len(c)) for c in coded.values()), default=0)
        #: Items by the state and length of their windows.
        self.windows: dict[int, dict[int, set[int]]] = {}
        for item, codes in coded.items():
            width, state, matched = min(size, len(codes)), 0, 0
            for at, code in enumerate(codes):
                state, matched = self.step(state, matched, code)
                if at + 1 >= width:
                    self.windows.setdefault(self._holding(state, width), {}).setdefault(width, set()).add(item)
        #: The nearest state up the suffix links, itself included, with windows.
        self.nearest = [0] * len(self.next)
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__):
            self.nearest[state] = state if state in self.windows else self.nearest[self.link[state]]

    def _extend(self, last: int, code: int) -> int:
        if code in self.next[last]:
            known = self.next[last][code]
            return known if self.length[known] == self.length[last] + 1 else self._split(last, code, known)
        new = self._state({}, self.length[last] + 1)
        while last != -1 and code not in self.next[last]:
            self.next[last][code] = new
            last = self.link[last]
        if last == -1:
            self.link[new] = 0
        else:
            known = self.next[last][code]
            self.link[new] = known if self.length[known] == self.length[last] + 1 else self._split(last, code, known)
        return new

    def _state(self, after: dict[int, int], length: int) -> int:
        self.next.append(after)
        self.link.append(0)
        self.length.append(length)
        return len(self.next) - 1

    def _split(self, last: int, code: int, known: int) -> int:
        """Gives the shorter runs of ``known`` a state of their own."""
        copy = self._state(dict(self.next[known]), self.length[last] + 1)
        self.link[copy], self.link[known] = self.link[known], copy
        while last != -1 and self.next[last].get(code) == known:
            self.next[last][code] = copy
            last = self.link[last]
        return copy

    def step(self, state: int, matched: int, code: int) -> tuple[int, int]:
        """State and length of the longest match that ends with this word."""
        while state and code not in self.next[state]:
            state = self.link[state]
            matched = self.length[state]
        if code in self.next[state]:
            return self.next[state][code], matched + 1
        return 0, 0

    def _holding(self, state: int, width: int) -> int:
        """The state of the last ``width`` words of a match that ends in ``state``."""
        while self.length[self.link[state]] >= width:
            state = self.link[state]
        return state

    def matches(self, codes: list[int]):
        """Yields (end, width, items) for every window that occurs in ``codes``."""
        state, matched = 0, 0
        for end, code in enumerate(codes, 1):
            state, matched = self.step(state, matched, code)
            at = self.nearest[state] if matched >= self.shortest else 0
            while at:
                for width, items in self.windows[at].items():
                    if width <= matched:
                        yield end, width, items
                at = self.nearest[self.link[at]]
