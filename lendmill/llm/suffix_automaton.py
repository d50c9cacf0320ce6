"""A generalised suffix automaton over the words of benchmark items."""

from collections.abc import Iterable, Iterator, Sequence

ROOT = 0


class SuffixAutomaton:
    """Matches every word n-gram of any item, using space linear in the total length of the items.

    Each state represents the n-grams that share the same set of end positions. ``longest`` is the length of a state's
    longest n-gram, and ``link`` is its suffix link: the state of the longest suffix with more end positions.

    A window is an n-gram of ``window`` words, or an entire item if the item is shorter. Each state contains at most
    one window, so ``items`` maps a state to the items that contain its window.
    """

    def __init__(self, items: Iterable[tuple[str | None, Sequence[str]]], window: int):
        self.window = window
        self.edges: list[dict[int, int]] = [{}]
        self.link = [ROOT]
        self.longest = [0]
        word_ids: dict[str, int] = {}
        encoded = [
            (item_id, [word_ids.setdefault(word, len(word_ids)) for word in words])
            for item_id, words in items
        ]
        self.vocabulary = list(word_ids)
        self.shortest_window = min([window, *(len(tokens) for _, tokens in encoded)])
        for _, tokens in encoded:
            state = ROOT
            for token in tokens:
                state = self._extend(state, token)
        self.items = self._items_by_state(encoded)
        self._nearest_window = [ROOT] * len(self.link)
        for state in sorted(range(len(self.link)), key=self.longest.__getitem__):
            self._nearest_window[state] = (
                state if state in self.items else self._nearest_window[self.link[state]]
            )

    def longest_matches(self, tokens: Iterable[int]) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest match ending at each token. Tokens must be in the vocabulary."""
        edges = self.edges
        link = self.link
        longest = self.longest
        state = length = 0
        for token in tokens:
            while token not in edges[state]:
                state = link[state]
                length = longest[state]
            state = edges[state][token]
            length += 1
            yield state, length

    def windows(self, tokens: Iterable[int]) -> Iterator[tuple[int, int, int]]:
        """Yield ``(start, stop, state)`` for every occurrence of a window in ``tokens``."""
        for stop, (state, length) in enumerate(self.longest_matches(tokens), 1):
            while length >= self.shortest_window and (
                state := self._nearest_window[state]
            ):
                window_size = min(self.longest[state], self.window)
                if window_size <= length:
                    yield stop - window_size, stop, state
                state = self.link[state]

    def _items_by_state(
        self, encoded: list[tuple[str | None, list[int]]]
    ) -> dict[int, list[str | None]]:
        items: dict[int, list[str | None]] = {}
        for item_id, tokens in encoded:
            state = ROOT
            window_size = min(len(tokens), self.window)
            for stop, token in enumerate(tokens, 1):
                state = self.edges[state][token]
                if self.longest[self.link[state]] >= window_size:
                    state = self.link[state]
                if stop >= window_size:
                    items.setdefault(state, []).append(item_id)
        return items

    def _extend(self, last: int, token: int) -> int:
        """Extend the automaton from state ``last`` with ``token`` and return the state of the extended prefix."""
        if token in self.edges[last]:
            return self._split(last, token)
        new_state = self._add_state({}, ROOT, self.longest[last] + 1)
        state = last
        while token not in self.edges[state]:
            self.edges[state][token] = new_state
            if state == ROOT:
                return new_state
            state = self.link[state]
        self.link[new_state] = self._split(state, token)
        return new_state

    def _split(self, state: int, token: int) -> int:
        """Return the state whose longest n-gram is that of ``state`` plus ``token``, cloning the target if needed."""
        target = self.edges[state][token]
        if self.longest[target] == self.longest[state] + 1:
            return target
        clone = self._add_state(
            dict(self.edges[target]), self.link[target], self.longest[state] + 1
        )
        self.link[target] = clone
        while self.edges[state].get(token) == target:
            self.edges[state][token] = clone
            state = self.link[state]
        return clone

    def _add_state(self, edges: dict[int, int], link: int, longest: int) -> int:
        self.edges.append(edges)
        self.link.append(link)
        self.longest.append(longest)
        return len(self.edges) - 1
