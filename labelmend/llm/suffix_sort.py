"""Sort suffixes with mergesort, comparing them by polynomial prefix hashes.

Each comparison finds the longest common prefix (LCP) of two suffixes by binary search over prefix
hashes and then compares one byte, so it takes logarithmic time however long the LCP is. The final
order is verified against the raw bytes, so a hash collision affects speed but never correctness.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

HASH_BASE = 0x9E3779B97F4A7C15

Extension = Callable[[np.ndarray, np.ndarray], np.ndarray]


def compute_powers(base: int, count: int) -> np.ndarray:
    """Return ``base`` raised to the powers 1 through ``count``, modulo 2 ** 64."""
    return np.cumprod(np.full(count, base, np.uint64))


class Suffixes:
    """The suffixes of ``data`` from ``starts`` up to ``stops``, truncated to ``depth`` bytes."""

    def __init__(
        self, data: np.ndarray, starts: np.ndarray, stops: np.ndarray, depth: int
    ) -> None:
        self._depth = depth
        self._lengths = np.minimum(stops - starts, depth)
        self._bytes = sliding_window_view(np.pad(data, (0, depth + 1)), depth + 1)[
            starts
        ]

    def sort(
        self, groups: np.ndarray, base: int = HASH_BASE
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the suffix array and LCP array within each group. ``groups`` must be ascending.

        Entry ``i`` of the LCP array is the length in bytes of the prefix that the ``i``-th sorted
        suffix shares with the previous one, or -1 at the start of a group.
        """
        hashed_lcp_fn = partial(self._hashed_extension, self._prefix_hashes(base))
        is_same_group = groups[1:] == groups[:-1]
        for lcp_fn in (hashed_lcp_fn, self._exact_extension):
            order = self._mergesort(groups, lcp_fn)
            lcp = self._exact_extension(order[:-1], order[1:])
            if self._in_order(order[:-1], order[1:], lcp)[is_same_group].all():
                break
        return order, np.append(-1, np.where(is_same_group, lcp, -1))

    def _prefix_hashes(self, base: int) -> np.ndarray:
        hashes = np.zeros(self._bytes.shape, np.uint64)
        np.multiply(
            self._bytes[:, :-1], compute_powers(base, self._depth), out=hashes[:, 1:]
        )
        return np.cumsum(hashes, axis=1, out=hashes)

    def _hashed_extension(
        self, hashes: np.ndarray, a: np.ndarray, b: np.ndarray
    ) -> np.ndarray:
        max_lcp = np.minimum(self._lengths[a], self._lengths[b])
        offset_a = a * hashes.shape[1]
        offset_b = b * hashes.shape[1]
        lcp = np.zeros(len(a), np.int64)
        for bit in reversed(range(self._depth.bit_length())):
            candidate = np.minimum(lcp + (1 << bit), max_lcp)
            lcp += (candidate - lcp) * (
                hashes.take(offset_a + candidate) == hashes.take(offset_b + candidate)
            )
        return lcp

    def _exact_extension(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        is_mismatch = self._bytes[a] != self._bytes[b]
        is_mismatch[:, -1] = True
        return np.minimum(
            is_mismatch.argmax(axis=1), np.minimum(self._lengths[a], self._lengths[b])
        )

    def _in_order(self, a: np.ndarray, b: np.ndarray, lcp: np.ndarray) -> np.ndarray:
        """Return whether suffix ``a`` <= suffix ``b`` lexicographically, given their LCP length."""
        is_less = self._bytes[a, lcp] < self._bytes[b, lcp]
        return (lcp == self._lengths[a]) | (is_less & (lcp < self._lengths[b]))

    def _mergesort(self, groups: np.ndarray, lcp_fn: Extension) -> np.ndarray:
        """Sort all groups at once with a bottom-up mergesort.

        To merge two runs, a binary search finds how many suffixes of the right run precede each
        suffix of the left run. The right run then fills the remaining positions.
        """
        positions = np.arange(len(groups))
        index_in_group = positions - groups.searchsorted(groups)
        group_stop = groups.searchsorted(groups, "right")
        order, width = positions, 1
        while width <= index_in_group.max():
            is_left = index_in_group & width == 0
            left = positions[is_left]
            right_start = left - index_in_group[left] % width + width
            low = right_start.copy()
            high = np.minimum(right_start + width, group_stop[left])
            while len(active := np.flatnonzero(low < high)):
                middle = (low[active] + high[active]) >> 1
                a, b = order[left[active]], order[middle]
                is_ordered = self._in_order(a, b, lcp_fn(a, b))
                high[active[is_ordered]] = middle[is_ordered]
                low[active[~is_ordered]] = middle[~is_ordered] + 1
            # Collisions can make ranks inconsistent; the running max still gives a permutation.
            merged = np.full(len(order), -1)
            merged[left + np.maximum.accumulate(low) - right_start] = order[left]
            merged[merged < 0] = order[~is_left]
            order, width = merged, 2 * width
        return order
