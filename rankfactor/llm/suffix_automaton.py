"""Generalized suffix automaton for finding matching windows (n-grams) in word sequences."""

from collections.abc import Hashable, Iterable, Iterator, Sequence

_ROOT = 0


class WindowAutomaton:
    """Recognizes every contiguous word sequence in the items (Blumer et al., 1985).

    A *window* is ``window`` consecutive words of an item, or the entire item if it is shorter.
    ``items[state]`` holds the IDs of the items that contain that state's window.
    """

    def __init__(self, items: Sequence[tuple[Hashable, Sequence[int]]], window: int):
        self._moves: list[dict[int, int]] = [{}]
        self._link, self._longest = [-1], [0]
        for _, words in items:
            state = _ROOT
            for word in words:
                state = self._extend(state, word)

        self.items: dict[int, set[Hashable]] = {}
        self._width: dict[int, int] = {}
        for item_id, words in items:
            self._mark_windows(item_id, words, min(window, len(words)))
        self.shortest_window = min(self._width.values(), default=window)

        # For each state, the nearest state with a window on its suffix-link chain, itself included.
        self._next_window = [_ROOT] * len(self._link)
        for state in sorted(range(1, len(self._link)), key=self._longest.__getitem__):
            inherited = self._next_window[self._link[state]]
            self._next_window[state] = state if state in self._width else inherited

    def scan(self, words: Iterable[int]) -> Iterator[tuple[int, int, int, int]]:
        """Yield ``(start, end, state, length)`` for each occurrence of a window.

        ``length`` is the length of the longest match with a single item that also ends at ``end``.
        """
        transitions = self._moves
        link = self._link
        next_window = self._next_window
        state = length = 0
        for end, word in enumerate(words, 1):
            while state and word not in transitions[state]:
                state = link[state]
                length = self._longest[state]
            state = transitions[state].get(word, _ROOT)
            length = length + 1 if state else 0
            match_state = next_window[state]
            while match_state:
                if self._width[match_state] <= length:
                    yield end - self._width[match_state], end, match_state, length
                match_state = next_window[link[match_state]]

    def _mark_windows(
        self, item_id: Hashable, words: Sequence[int], width: int
    ) -> None:
        state = _ROOT
        for end, word in enumerate(words, 1):
            state = self._moves[state][word]
            while self._longest[self._link[state]] >= width:
                state = self._link[state]
            if end >= width:
                self._width[state] = width
                self.items.setdefault(state, set()).add(item_id)

    def _extend(self, last: int, word: int) -> int:
        if word in self._moves[last]:
            return self._exact_target(last, word)
        new_state = self._add_state({}, _ROOT, self._longest[last] + 1)
        while last >= 0 and word not in self._moves[last]:
            self._moves[last][word] = new_state
            last = self._link[last]
        if last >= 0:
            self._link[new_state] = self._exact_target(last, word)
        return new_state

    def _exact_target(self, source: int, word: int) -> int:
        """Return the state whose longest sequence is ``source``'s plus ``word``; clone if needed."""
        target = self._moves[source][word]
        length = self._longest[source] + 1
        if self._longest[target] == length:
            return target
        clone = self._add_state(dict(self._moves[target]), self._link[target], length)
        self._link[target] = clone
        while source >= 0 and self._moves[source].get(word) == target:
            self._moves[source][word] = clone
            source = self._link[source]
        return clone

    def _add_state(
        self, transitions: dict[int, int], link: int, max_length: int
    ) -> int:
        self._moves.append(transitions)
        self._link.append(link)
        self._longest.append(max_length)
        return len(self._link) - 1
