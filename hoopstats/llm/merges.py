"""Byte-pair encoding (BPE) merges, using a segment tree of pair ranks.

Each piece of text has a tree over its byte positions, whose root holds the leftmost pair with the lowest rank. A
merge updates three leaves: the merged token, the deleted right token and the previous active token. A piece of ``n``
bytes therefore takes ``O(n log n)``. Pieces of similar length are batched in NumPy, with one merge per piece per step.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import numpy as np

from hoopstats.llm.arrays import offsets_from_sizes, concat_ranges

# Sentinel for tokens removed by a merge and for padding after a piece. It never matches a merge rule.
_DELETED = -1
_POSITIONS_PER_BATCH = 1 << 16


class Merges:
    """A vocabulary's ``(left id, right id, rank)`` merge rules. A merge of rank ``r`` produces id ``results[r]``."""

    def __init__(self, rules: Iterable[tuple[int, int, int]], results: Sequence[int]):
        left, right, ranks = np.array(list(rules), np.int64).reshape(-1, 3).T
        pairs = (left << 32) | right
        order = np.argsort(pairs, kind="stable")
        self._no_rank = len(results)
        self._pairs = np.append(pairs[order], np.iinfo(np.int64).max)
        self._ranks = np.append(ranks[order], self._no_rank)
        self._results = np.array(results, np.int64)

    def apply(
        self, ids: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge tokens within each piece of ``ids`` until no rule matches. Return the new ids and piece offsets."""
        ids = ids.astype(np.int64)
        sizes = np.diff(offsets)
        # Pad to the smallest power of two greater than the size, leaving room for one end marker.
        widths = 1 << np.frexp(sizes)[1].astype(np.int64)
        for width in np.unique(widths[sizes > 1]).tolist():
            pieces = np.flatnonzero(widths == width)
            for batch in np.array_split(
                pieces,
                min(len(pieces), 1 + len(pieces) * width // _POSITIONS_PER_BATCH),
            ):
                positions = concat_ranges(offsets[batch], sizes[batch])
                mask = np.arange(width) < sizes[batch, None]
                padded_ids = np.full(mask.shape, _DELETED, np.int64)
                padded_ids[mask] = ids[positions]
                self._merge_rows(padded_ids)
                ids[positions] = padded_ids[mask]
        is_active = ids != _DELETED
        return ids[is_active], offsets_from_sizes(is_active)[offsets]

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = (left << 32) | right
        indices = self._pairs.searchsorted(pairs)
        return np.where(
            self._pairs[indices] == pairs, self._ranks[indices], self._no_rank
        )

    def _merge_rows(self, padded_ids: np.ndarray) -> None:
        """Apply merges to each row in place.

        Active positions form a circular doubly linked list, so the end marker also precedes the first token.
        """
        positions = np.arange(padded_ids.size).reshape(padded_ids.shape)
        ids = padded_ids.ravel()
        next_links = np.roll(positions, -1, 1).ravel()
        prev_links = np.roll(positions, 1, 1).ravel()
        trees = _MinSegmentTrees(
            self._rank(ids, ids[next_links]).reshape(padded_ids.shape)
        )
        left_pos = positions[:, 0]
        while True:
            ranks, left_pos = trees.leftmost_minimum(left_pos)
            mergeable = ranks < self._no_rank
            left_pos = left_pos[mergeable]
            merged_ids = self._results[ranks[mergeable]]
            if not len(left_pos):
                return
            prev_pos = prev_links[left_pos]
            right_pos = next_links[left_pos]
            next_pos = next_links[right_pos]
            ids[left_pos], ids[right_pos] = merged_ids, _DELETED
            next_links[left_pos], prev_links[next_pos] = next_pos, left_pos
            trees.update(right_pos, self._no_rank)
            trees.update(left_pos, self._rank(merged_ids, ids[next_pos]))
            trees.update(prev_pos, self._rank(ids[prev_pos], merged_ids))


class _MinSegmentTrees:
    """One binary segment tree per row of ranks. Positions are flat indices, and the row width is a power of two.

    Each node stores ``rank << 32 | position``, so taking the minimum breaks ties by leftmost position. Node 1 is the
    root of each tree.
    """

    def __init__(self, ranks: np.ndarray):
        self._width = ranks.shape[1]
        levels = [(ranks << 32) | np.arange(ranks.size).reshape(ranks.shape)]
        while levels[-1].shape[1] > 1:
            levels.append(np.minimum(levels[-1][:, ::2], levels[-1][:, 1::2]))
        self._nodes = np.hstack([levels[-1], *reversed(levels)]).ravel()
        self._heights = np.arange(len(levels))[:, None]

    def leftmost_minimum(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the minimum rank and its leftmost position for the row containing each of ``positions``."""
        roots = self._nodes[2 * (positions & -self._width) + 1]
        return roots >> 32, roots & 0xFFFFFFFF

    def update(self, positions: np.ndarray, ranks: np.ndarray | int) -> None:
        """Update one leaf per row. Each ancestor becomes the minimum of the new leaf and the siblings on the way up."""
        tree_offsets = 2 * (positions & -self._width)
        path = (self._width + (positions & self._width - 1)) >> self._heights
        values = np.empty_like(path)
        values[0], values[1:] = (ranks << 32) | positions, self._nodes[
            tree_offsets + (path[:-1] ^ 1)
        ]
        self._nodes[tree_offsets + path] = np.minimum.accumulate(values)
