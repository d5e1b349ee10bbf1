"""Best-fit decreasing bin packing over a length histogram (Ding et al., "Fewer Truncations Improve
Language Modeling", 2024).

A segment tree over the remaining capacities finds the best-fit open bin in logarithmic time. Items
of equal length are interchangeable, as are bins with the same contents, so each lookup places a
whole run of items. The result matches item-by-item packing, but the size of the plan depends only
on the capacity, not on the number of items.
"""

from collections.abc import Iterator, Mapping
from typing import NamedTuple


class PlacementRun(NamedTuple):
    """An assignment of equal-length items to consecutive bins.

    Item ranks start at ``first_rank`` and bin IDs at ``first_bin``. Each bin receives ``per_bin``
    of the ``items``, placed contiguously from ``first_offset``.
    """

    length: int
    first_rank: int
    items: int
    first_bin: int
    per_bin: int
    first_offset: int


class OpenBins:
    """Bin ID ranges indexed by free space. Each segment tree node stores its subtree's maximum."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._most_room = [0] * (2 * self._leaves)
        self._ranges: list[list[range]] = [[] for _ in range(capacity + 1)]

    def put(self, free_space: int, bins: range) -> None:
        """Add a range of bins that each have ``free_space`` remaining."""
        if bins and free_space:
            self._ranges[free_space].append(bins)
            self._update(free_space)

    def take_tightest(self, length: int) -> tuple[int, range] | None:
        """Pop the best-fit ``(free_space, bins)`` for ``length``, or return None if no bin fits."""
        if self._most_room[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node if self._most_room[2 * node] >= length else 2 * node + 1
        free_space = node - self._leaves
        bins = self._ranges[free_space].pop()
        self._update(free_space)
        return free_space, bins

    def _update(self, free_space: int) -> None:
        node = self._leaves + free_space
        self._most_room[node] = free_space if self._ranges[free_space] else 0
        while node := node // 2:
            self._most_room[node] = max(
                self._most_room[2 * node], self._most_room[2 * node + 1]
            )


def plan_best_fit(counts: Mapping[int, int], capacity: int) -> Iterator[PlacementRun]:
    """Pack ``counts[length]`` items of each length, longest first, into bins numbered from 0.

    Each length adds at most two bin ranges, and a bin holds fewer than sqrt(2 * capacity)
    distinct lengths, so the plan has at most (2 * capacity) ** 1.5 runs.
    """
    open_bins, num_bins = OpenBins(capacity), 0
    for length in sorted(counts, reverse=True):
        rank = 0
        while remaining := counts[length] - rank:
            if best_fit := open_bins.take_tightest(length):
                free_space, bins = best_fit
            else:
                free_space = capacity
                bins = range(num_bins, num_bins - (-remaining // (capacity // length)))
                num_bins = bins.stop
            # Adding an item reduces a bin's free space, so it stays the best fit while items fit.
            per_bin = min(free_space // length, remaining)
            filled = bins[: remaining // per_bin]
            yield PlacementRun(
                length,
                rank,
                len(filled) * per_bin,
                filled.start,
                per_bin,
                capacity - free_space,
            )
            rank += len(filled) * per_bin
            open_bins.put(free_space, bins[len(filled) :])
            open_bins.put(free_space - per_bin * length, filled)
