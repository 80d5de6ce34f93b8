"""Bin packing by swap-based local search, for the items within a single task.

Best-fit decreasing gives the initial packing. Underfull bins then swap items: one for none, one
for one, or two for one in either direction. A swap is accepted only if it increases the sum of
squared bin loads. This concentrates the free space in a few bins until they are empty.
"""

from bisect import bisect_left, bisect_right, insort
from collections import defaultdict
from collections.abc import Sequence
from heapq import heappop, heappush
from itertools import combinations

Bin = list[int]
ItemGroup = tuple[int, ...]


def pack_bins(sizes: Sequence[int], capacity: int) -> list[Bin]:
    """Pack items and return each bin's item indices. Sizes must be between 1 and the capacity."""
    if not all(1 <= size <= capacity for size in sizes):
        raise ValueError(f"every size must lie between 1 and {capacity}")
    return improve_by_swaps(best_fit_decreasing(sizes, capacity), sizes, capacity)


def best_fit_decreasing(sizes: Sequence[int], capacity: int) -> list[Bin]:
    """Put each item, largest first, into the fullest bin that has room for it."""
    bins: list[Bin] = []
    open_bins: list[tuple[int, int]] = []
    for item in sorted(range(len(sizes)), key=sizes.__getitem__, reverse=True):
        best_fit = bisect_left(open_bins, (sizes[item], 0))
        if best_fit == len(open_bins):
            open_bins.append((capacity, len(bins)))
            bins.append([])
        free_space, bin_id = open_bins.pop(best_fit)
        bins[bin_id].append(item)
        if free_space > sizes[item]:
            insort(open_bins, (free_space - sizes[item], bin_id))
    return bins


def improve_by_swaps(
    bins: Sequence[Bin], sizes: Sequence[int], capacity: int
) -> list[Bin]:
    """Swap items until no swap improves the packing or the bin count reaches its lower bound."""
    bins = [list(items) for items in bins]
    min_bins = -(-sum(sizes) // capacity)
    while len(bins) > min_bins and _SwapPass(bins, sizes, capacity).run():
        bins = [items for items in bins if items]
    return bins


class _SwapPass:
    """One pass that applies improving swaps to each underfull bin, fullest first, until none remain.

    Each bin's single items and pairs are swap candidates (offers). They are indexed by total size,
    least loaded bin first, so a bin checks only the few sizes that fit instead of every other bin.
    """

    def __init__(self, bins: list[Bin], sizes: Sequence[int], capacity: int) -> None:
        self._bins = bins
        self._sizes = sizes
        self._capacity = capacity
        self._fills = [sum(sizes[item] for item in items) for items in bins]
        self._versions = [0] * len(bins)
        self._offers: dict[tuple[int, int], list[tuple[int, int, int, ItemGroup]]] = (
            defaultdict(list)
        )
        self._kinds: list[tuple[int, int]] = []

    def run(self) -> bool:
        """Update the bins in place and return whether any swap was made."""
        underfull = [
            bin_id for bin_id, load in enumerate(self._fills) if load < self._capacity
        ]
        for bin_id in underfull:
            self._offer(bin_id)
        for target in sorted(underfull, key=self._fills.__getitem__, reverse=True):
            while swap := self._best_trade(target):
                source, incoming, outgoing = swap
                self._exchange(target, outgoing, incoming)
                self._exchange(source, incoming, outgoing)
        return any(self._versions)

    def _best_trade(self, target: int) -> tuple[int, ItemGroup, ItemGroup] | None:
        load = self._fills[target]
        best_swap = None
        best_gain = 0
        free_space = self._capacity - load
        for (size, n_outgoing), outgoing in {(0, 0): (), **self._parts(target)}.items():
            # Swapping out every item would only move the other bin's items here.
            if size == load:
                continue
            start, stop = (
                bisect_right(self._kinds, (size + extra, 2))
                for extra in (0, free_space)
            )
            for key in self._kinds[start:stop]:
                if key[1] + n_outgoing < 4 and (
                    offer := self._emptiest_offer(key, target)
                ):
                    source_load, source, _, incoming = offer
                    delta = key[0] - size
                    if (gain := delta * (load + delta - source_load)) > best_gain:
                        best_swap = (source, incoming, outgoing)
                        best_gain = gain
        return best_swap

    def _emptiest_offer(self, key: tuple[int, int], target: int) -> tuple | None:
        """Return the offer from the least loaded bin other than the target, dropping stale offers."""
        heap, target_offer = self._offers[key], None
        while heap:
            _, source, version, _ = heap[0]
            if version != self._versions[source]:
                heappop(heap)
            elif source == target:
                target_offer = heappop(heap)
            else:
                break
        best_offer = heap[0] if heap else None
        if target_offer:
            heappush(heap, target_offer)
        return best_offer

    def _exchange(self, bin_id: int, outgoing: ItemGroup, incoming: ItemGroup) -> None:
        items = self._bins[bin_id]
        items[:] = [item for item in items if item not in outgoing] + list(incoming)
        self._fills[bin_id] = sum(self._sizes[item] for item in items)
        self._versions[bin_id] += 1
        self._offer(bin_id)

    def _offer(self, bin_id: int) -> None:
        for key, group in self._parts(bin_id).items():
            if key not in self._offers:
                insort(self._kinds, key)
            offer = (self._fills[bin_id], bin_id, self._versions[bin_id], group)
            heappush(self._offers[key], offer)

    def _parts(self, bin_id: int) -> dict[tuple[int, int], ItemGroup]:
        """Return one item or pair from an underfull bin per (total size, item count) key."""
        if self._fills[bin_id] == self._capacity:
            return {}
        by_size: dict[int, list[int]] = defaultdict(list)
        for item in self._bins[bin_id]:
            by_size[self._sizes[item]].append(item)
        groups = {(size, 1): (items[0],) for size, items in by_size.items()}
        for a, b in combinations(
            [item for items in by_size.values() for item in items[:2]], 2
        ):
            groups[self._sizes[a] + self._sizes[b], 2] = (a, b)
        return groups
