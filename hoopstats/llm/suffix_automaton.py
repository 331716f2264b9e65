"""A generalized suffix automaton over sequences of token ids."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np

from hoopstats.llm.arrays import concat_ranges

# Sentinel id for tokens that do not appear in any item.
UNKNOWN = -1
_ROOT = 0
_LANE_TOKENS = 256


class Matches(NamedTuple):
    """The length of the ``longest`` window ending at each token (0 if none), and the matching (text, item) pairs."""

    longest: np.ndarray
    texts: np.ndarray
    items: np.ndarray


class SuffixAutomaton(NamedTuple):
    """Recognizes every substring of a set of items, and finds their windows in a token stream.

    Stored as flat arrays that can be memory-mapped, using about 80 bytes per item token.

    Attributes:
        lengths: Length of the longest string each state recognizes.
        links: Suffix link of each state, pointing to the state of the longest suffix it does not recognize.
        marked_above: Each state's nearest suffix-link ancestor that recognizes a window, or the root if there is none.
        edges: Sorted ``state << 32 | token`` keys of all transitions. ``targets`` holds their target states.
        marks: Sorted ``state << 32 | length`` keys of all windows. ``mark_items`` holds their item indices.
        windows: Window length of each item.
    """

    lengths: np.ndarray
    links: np.ndarray
    marked_above: np.ndarray
    edges: np.ndarray
    targets: np.ndarray
    marks: np.ndarray
    mark_items: np.ndarray
    windows: np.ndarray

    @classmethod
    def of(
        cls, items: Sequence[Sequence[int]], windows: Sequence[int]
    ) -> SuffixAutomaton:
        """Build an automaton that matches any ``windows[i]`` consecutive tokens of ``items[i]``."""
        builder = _AutomatonBuilder()
        for item in items:
            builder.add(item)
        marks = {
            (state, window, item_index)
            for item_index, (item, window) in enumerate(zip(items, windows))
            for state in builder.of_windows(item, window)
        }
        marked_states = {state for state, _, _ in marks}
        marked_ancestors = [_ROOT] * len(builder.links)
        for state in sorted(
            range(1, len(marked_ancestors)), key=builder.lengths.__getitem__
        ):
            link = builder.links[state]
            marked_ancestors[state] = (
                link if link in marked_states else marked_ancestors[link]
            )

        edges = (
            (state, *edge)
            for state, outgoing in enumerate(builder.edges)
            for edge in outgoing.items()
        )
        state_arrays = np.array(
            [builder.lengths, builder.links, marked_ancestors], np.int64
        )
        return cls(
            *state_arrays,
            *_build_sorted_lookup(edges),
            *_build_sorted_lookup(marks),
            np.array(windows, np.int64),
        )

    def matches(self, tokens: np.ndarray, bounds: np.ndarray) -> Matches:
        """Find matching windows in a batch of texts, where text ``i`` is ``tokens[bounds[i] : bounds[i + 1]]``."""
        states, lengths = self._stream(tokens)
        positions = np.flatnonzero(
            lengths >= self.windows[self.windows > 0].min(initial=len(tokens) + 1)
        )
        text_ids = np.searchsorted(bounds, positions, side="right") - 1
        states = states[positions]
        lengths = np.minimum(lengths[positions], positions - bounds[text_ids] + 1)

        # Windows ending at a token are suffixes of its longest match, so follow that state's suffix links.
        longest = np.zeros(len(tokens), np.int64)
        match_ranges = [np.empty((3, 0), np.int64)]
        while len(positions):
            starts = self.marks.searchsorted(states << 32)
            ends = self.marks.searchsorted(states << 32 | lengths, side="right")
            has_match = starts < ends
            np.maximum.at(
                longest,
                positions[has_match],
                self.marks[ends[has_match] - 1] & 0xFFFFFFFF,
            )
            match_ranges.append(
                np.unique(
                    np.stack([text_ids, starts, ends - starts])[:, has_match], axis=1
                )
            )
            states = self.marked_above[states]
            positions, text_ids, states, lengths = np.stack(
                [positions, text_ids, states, lengths]
            )[:, states != _ROOT]
        text_ids, starts, sizes = np.hstack(match_ranges)
        return Matches(
            longest,
            np.repeat(text_ids, sizes),
            self.mark_items[concat_ranges(starts, sizes)],
        )

    def _stream(self, tokens: np.ndarray) -> np.ndarray:
        """Return the state and length of the longest match ending at each token.

        The stream is split into lanes for vectorized processing. Each lane overlaps the previous one by the longest
        window length, so only matches longer than every window can be truncated.
        """
        overlap = int(self.windows.max(initial=0))
        lane_size = max(_LANE_TOKENS, overlap)
        n_lanes = math.ceil(len(tokens) / lane_size)
        padded = np.pad(
            tokens,
            (overlap, n_lanes * lane_size - len(tokens)),
            constant_values=UNKNOWN,
        )
        current = np.zeros((2, n_lanes), np.int64)
        history = np.empty((2, n_lanes, overlap + lane_size), np.int64)
        for step in range(overlap + lane_size):
            self._advance(*current, padded[step::lane_size][:n_lanes])
            history[:, :, step] = current
        return history[:, :, overlap:].reshape(2, n_lanes * lane_size)[:, : len(tokens)]

    def _advance(
        self, states: np.ndarray, lengths: np.ndarray, tokens: np.ndarray
    ) -> None:
        """Advance each lane by one token in place, falling back along suffix links when there is no transition."""
        is_known = tokens != UNKNOWN
        states[~is_known], lengths[~is_known] = _ROOT, 0
        lanes = np.flatnonzero(is_known)
        while len(lanes):
            edge_keys = states[lanes] << 32 | tokens[lanes]
            edge_indices = self.edges.searchsorted(edge_keys)
            has_edge = self.edges[edge_indices] == edge_keys
            states[lanes[has_edge]] = self.targets[edge_indices[has_edge]]
            lengths[lanes[has_edge]] += 1
            lanes = lanes[~has_edge & (states[lanes] != _ROOT)]
            states[lanes] = self.links[states[lanes]]
            lengths[lanes] = self.lengths[states[lanes]]


class _AutomatonBuilder:
    """Online suffix automaton construction (Blumer et al., 1985), restarting from the root for each item."""

    def __init__(self):
        self.edges: list[dict[int, int]] = [{}]
        self.links = [-1]
        self.lengths = [0]

    def add(self, item: Sequence[int]) -> None:
        last = _ROOT
        for token in item:
            last = (
                self._successor(last, token)
                if token in self.edges[last]
                else self._extend(last, token)
            )

    def of_windows(self, item: Sequence[int], window: int) -> Iterator[int]:
        """Yield the state that recognizes each window of ``item``, which must already have been added."""
        state = _ROOT
        for length, token in enumerate(item, 1):
            state = self.edges[state][token]
            while self.lengths[self.links[state]] >= window:
                state = self.links[state]
            if length >= window:
                yield state

    def _new(self, edges: dict[int, int], link: int, length: int) -> int:
        self.edges.append(edges)
        self.links.append(link)
        self.lengths.append(length)
        return len(self.links) - 1

    def _extend(self, state: int, token: int) -> int:
        new_state = self._new({}, _ROOT, self.lengths[state] + 1)
        while state >= 0 and token not in self.edges[state]:
            self.edges[state][token] = new_state
            state = self.links[state]
        if state >= 0:
            self.links[new_state] = self._successor(state, token)
        return new_state

    def _successor(self, state: int, token: int) -> int:
        """Return the state whose longest string is that of ``state`` plus ``token``, cloning the target if needed."""
        target = self.edges[state][token]
        if self.lengths[target] == self.lengths[state] + 1:
            return target
        clone = self._new(
            dict(self.edges[target]), self.links[target], self.lengths[state] + 1
        )
        self.links[target] = clone
        while state >= 0 and self.edges[state].get(token) == target:
            self.edges[state][token] = clone
            state = self.links[state]
        return clone


def _build_sorted_lookup(
    triples: Iterable[tuple[int, int, int]],
) -> tuple[np.ndarray, np.ndarray]:
    """Split (high, low, value) triples into sorted packed keys, ending in a max-int64 sentinel, and their values."""
    high, low, values = np.fromiter(triples, (np.int64, 3)).T
    order = np.lexsort((values, low, high))
    return np.append((high << 32 | low)[order], np.iinfo(np.int64).max), values[order]
