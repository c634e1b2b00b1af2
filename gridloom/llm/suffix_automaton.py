"""A generalised suffix automaton over the words of test items (Blumer et al., 1987).

It accepts exactly the word sequences that occur in some item. Streaming a text through it gives, at each
word, the longest sequence ending there that also occurs in an item.
"""

from array import array
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np

from gridloom.llm.arrays import distinct, sizes_to_offsets


class _AutomatonBuilder:
    """Builds the automaton one token at a time. State 0 represents the empty sequence."""

    def __init__(self):
        self.moves: list[dict[int, int]] = [{}]
        self.links, self.lengths = [-1], [0]

    def extend(self, last_state: int, token: int) -> int:
        """Append `token` to the longest sequence of `last_state` and return the resulting state."""
        if token in self.moves[last_state]:
            return self._exact_successor(last_state, token)
        new_state = self._add(self.lengths[last_state] + 1, 0, {})
        state = last_state
        while state >= 0 and token not in self.moves[state]:
            self.moves[state][token] = new_state
            state = self.links[state]
        if state >= 0:
            self.links[new_state] = self._exact_successor(state, token)
        return new_state

    def _add(self, length: int, suffix_link: int, transitions: dict[int, int]) -> int:
        self.moves.append(transitions)
        self.links.append(suffix_link)
        self.lengths.append(length)
        return len(self.moves) - 1

    def _exact_successor(self, state: int, token: int) -> int:
        """Follow the transition on `token`, cloning the target state if it also represents longer sequences."""
        target = self.moves[state][token]
        if self.lengths[target] == self.lengths[state] + 1:
            return target
        clone = self._add(
            self.lengths[state] + 1, self.links[target], dict(self.moves[target])
        )
        self.links[target] = clone
        while state >= 0 and self.moves[state].get(token) == target:
            self.moves[state][token] = clone
            state = self.links[state]
        return clone


class SuffixAutomaton:
    """A suffix automaton over the given items, stored as flat arrays, with window states marked.

    A window is `window` consecutive tokens of an item, or the entire item if it is shorter.
    """

    def __init__(self, items: list[list[int]], window: int):
        builder, prefix_states = _AutomatonBuilder(), []
        for tokens in items:
            state = 0
            prefix_states.append(
                [state := builder.extend(state, token) for token in tokens]
            )
        self.window = window
        self._links = array("i", builder.links)
        self._lengths = array("i", builder.lengths)
        self._first_move = array(
            "i",
            sizes_to_offsets(
                [len(transitions) for transitions in builder.moves]
            ).tolist(),
        )
        self._tokens = array(
            "i",
            (token for transitions in builder.moves for token in sorted(transitions)),
        )
        self._targets = array(
            "i",
            (
                transitions[token]
                for transitions in builder.moves
                for token in sorted(transitions)
            ),
        )

        states_by_length = np.argsort(self._lengths, kind="stable")[1:].tolist()
        trailing_window = array("i", range(len(self._links)))
        for state in states_by_length:
            if self._lengths[self._links[state]] >= window:
                trailing_window[state] = trailing_window[self._links[state]]
        window_item_keys = [
            trailing_window[state] << 32 | item_idx
            for item_idx, states in enumerate(prefix_states)
            for state in states[min(window, len(states)) - 1 :]
        ]
        self._ownership = distinct(np.array(window_item_keys, np.int64))

        # For each state, the nearest window state on its suffix-link chain (including itself), or 0 if there is none.
        self._nearest_window = array("i", bytes(4 * len(self._links)))
        window_states = set((self._ownership >> 32).tolist())
        for state in states_by_length:
            self._nearest_window[state] = (
                state
                if state in window_states
                else self._nearest_window[self._links[state]]
            )

    def windows_in(self, tokens: list[int]) -> Iterator[tuple[int, int, int, int]]:
        """Yield (end, length, state, length of the longest match ending there) for each window occurrence."""
        links = self._links
        lengths = self._lengths
        transition_offsets = self._first_move
        labels = self._tokens
        state = match_length = 0
        for end, token in enumerate(tokens, 1):
            while True:
                stop = transition_offsets[state + 1]
                transition = bisect_left(labels, token, transition_offsets[state], stop)
                if transition < stop and labels[transition] == token:
                    state = self._targets[transition]
                    match_length = match_length + 1
                    break
                if not state:
                    break
                state = links[state]
                match_length = lengths[state]
            window_state = self._nearest_window[state]
            while window_state:
                length = min(lengths[window_state], self.window)
                if length <= match_length:
                    yield end, length, window_state, match_length
                window_state = self._nearest_window[links[window_state]]

    def items_of(self, states: np.ndarray) -> np.ndarray:
        """Return the indices of the items that contain any window represented by `states`."""
        states = distinct(states.astype(np.int64))
        ranges = zip(
            np.searchsorted(self._ownership, states << 32),
            np.searchsorted(self._ownership, states + 1 << 32),
        )
        return distinct(
            np.concatenate([self._ownership[start:stop] for start, stop in ranges])
            & 0xFFFFFFFF
        )
