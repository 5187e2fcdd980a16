"""A generalised suffix automaton over word ids (Blumer et al., 1987) that indexes its items' n-gram windows."""

from __future__ import annotations

from collections.abc import Hashable, Iterable, Iterator, Sequence


class SuffixAutomaton:
    """Recognises every contiguous word sequence in any item, using at most two states per input word.

    A window is ``ngram_size`` consecutive words of an item, or the whole item if it is shorter. Each state represents
    at most one window, so a state id identifies its window, and ``items[state]`` holds the items that contain it.
    """

    def __init__(
        self, items: Sequence[tuple[Hashable, Sequence[int]]], ngram_size: int
    ) -> None:
        self._edges: list[dict[int, int]] = [{}]
        self._link, self._longest = [-1], [0]
        for _, words in items:
            state = 0
            for word in words:
                state = self._extend(state, word)

        self.items: dict[int, set] = {}
        self.window_size = [0] * len(self._edges)
        for item, words in items:
            self._mark_windows(item, words, min(ngram_size, len(words)))
        self._shorter_window = [0] * len(self._edges)
        for state in sorted(range(1, len(self._edges)), key=self._longest.__getitem__):
            link = self._link[state]
            self._shorter_window[state] = (
                link if self.window_size[link] else self._shorter_window[link]
            )

    def occurrences(self, words: Iterable[int]) -> Iterator[tuple[int, int, int]]:
        """Yield (end position, state, length of the longest match ending there) for each window found in ``words``."""
        edges = self._edges
        link = self._link
        max_length = self._longest
        window_size = self.window_size
        state = match_length = 0
        for end, word in enumerate(words, 1):
            while state and word not in edges[state]:
                state = link[state]
                match_length = max_length[state]
            state = edges[state].get(word, 0)
            match_length = match_length + 1 if state else 0
            window_state = (
                state
                if 0 < window_size[state] <= match_length
                else self._shorter_window[state]
            )
            while window_state:
                yield end, window_state, match_length
                window_state = self._shorter_window[window_state]

    def _extend(self, last_state: int, word: int) -> int:
        if word in self._edges[last_state]:
            return self._exact_successor(last_state, word)
        new_state = self._add_state(self._longest[last_state] + 1, {}, 0)
        state = last_state
        while state >= 0 and word not in self._edges[state]:
            self._edges[state][word] = new_state
            state = self._link[state]
        if state >= 0:
            self._link[new_state] = self._exact_successor(state, word)
        return new_state

    def _exact_successor(self, state: int, word: int) -> int:
        """Return the state whose longest sequence is that of ``state`` plus ``word``, cloning the target if needed."""
        target = self._edges[state][word]
        if self._longest[target] == self._longest[state] + 1:
            return target
        clone = self._add_state(
            self._longest[state] + 1, dict(self._edges[target]), self._link[target]
        )
        self._link[target] = clone
        while state >= 0 and self._edges[state].get(word) == target:
            self._edges[state][word] = clone
            state = self._link[state]
        return clone

    def _add_state(self, max_length: int, edges: dict[int, int], link: int) -> int:
        self._edges.append(edges)
        self._link.append(link)
        self._longest.append(max_length)
        return len(self._edges) - 1

    def _mark_windows(self, item: Hashable, words: Sequence[int], size: int) -> None:
        state = 0
        for end, word in enumerate(words, 1):
            state = self._edges[state][word]
            while self._longest[self._link[state]] >= size:
                state = self._link[state]
            if end >= size:
                self.window_size[state] = size
                self.items.setdefault(state, set()).add(item)
