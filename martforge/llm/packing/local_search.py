"""Bin packing for one bounded group of items: best-fit decreasing, then swaps between underfull bins.

A swap moves one or two items from a less full bin in exchange for up to two items of smaller total length.
Moving load to the fuller bin increases the sum of squared loads. Repeated swaps concentrate free space
in the least loaded bins until they are empty. Items are indices into ``lengths``.
"""

import heapq
from collections import defaultdict
from collections.abc import Hashable, Sequence
from itertools import combinations

Bins = list[list[int]]


class _SizeIndex:
    """Entries indexed by integer size, with a bitset of the sizes in use for fast nearest-size lookups."""

    def __init__(self):
        self._things: defaultdict[int, dict[Hashable, None]] = defaultdict(dict)
        self._in_use = 0

    def add(self, size: int, entry: Hashable) -> None:
        self._things[size][entry] = None
        self._in_use |= 1 << size

    def remove(self, size: int, entry: Hashable) -> None:
        del self._things[size][entry]
        if not self._things[size]:
            self._in_use ^= 1 << size

    def latest(self, size: int) -> Hashable:
        return next(reversed(self._things[size]))

    def size_at_least(self, size: int) -> int | None:
        upper_bits = self._in_use >> size
        return (
            size + (upper_bits & -upper_bits).bit_length() - 1 if upper_bits else None
        )

    def size_at_most(self, size: int) -> int:
        return (self._in_use & (2 << size) - 1).bit_length() - 1


def best_fit_decreasing(lengths: Sequence[int], capacity: int) -> Bins:
    """Assign each item, longest first, to the bin where it leaves the least free space."""
    bins, bins_by_free_space = [], _SizeIndex()
    for item in sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True):
        free_space = bins_by_free_space.size_at_least(lengths[item])
        if free_space is None:
            free_space, bin_index = capacity, len(bins)
            bins.append([])
        else:
            bin_index = bins_by_free_space.latest(free_space)
            bins_by_free_space.remove(free_space, bin_index)
        bins[bin_index].append(item)
        bins_by_free_space.add(free_space - lengths[item], bin_index)
    return bins


def improve_by_swaps(bins: Bins, lengths: Sequence[int], capacity: int) -> Bins:
    """Swap items until no swap increases the sum of squared loads or the bin count reaches its lower bound."""
    bins, min_bins = [list(items) for items in bins], -(-sum(lengths) // capacity)
    while len(bins) > min_bins and _run_swap_pass(bins, lengths, capacity):
        bins = [items for items in bins if items]
    return bins


def _run_swap_pass(bins: Bins, lengths: Sequence[int], capacity: int) -> bool:
    """Fill each underfull bin, fullest first, from less loaded bins. Return whether any swap was made."""
    loads = [sum(lengths[item] for item in items) for items in bins]
    heap = sorted((-load, index) for index, load in enumerate(loads) if load < capacity)
    by_size = _SizeIndex()
    candidates_by_bin = {}
    has_swapped = False

    def add_candidates(index: int) -> None:
        candidates_by_bin[index] = _find_swap_candidates(bins[index], lengths)
        for size, items in candidates_by_bin[index]:
            by_size.add(size, (index, items))

    def remove_candidates(index: int) -> None:
        for size, items in candidates_by_bin.pop(index):
            by_size.remove(size, (index, items))

    # Candidates from the least loaded bins are added last so that they are selected first.
    for _, index in heap:
        add_candidates(index)
    while heap:
        negative_load, target = heapq.heappop(heap)
        if loads[target] != -negative_load or target not in candidates_by_bin:
            continue
        remove_candidates(target)
        while slack := capacity - loads[target]:
            choices = [(0, ()), *_find_swap_candidates(bins[target], lengths)]
            gain, freed, outgoing = max(
                (by_size.size_at_most(size + slack) - size, size, ids)
                for size, ids in choices
            )
            if gain <= 0:
                break
            source, incoming = by_size.latest(freed + gain)
            remove_candidates(source)
            bins[target] = [
                *(item for item in bins[target] if item not in outgoing),
                *incoming,
            ]
            bins[source] = [
                *(item for item in bins[source] if item not in incoming),
                *outgoing,
            ]
            loads[target], loads[source], has_swapped = (
                loads[target] + gain,
                loads[source] - gain,
                True,
            )
            add_candidates(source)
            heapq.heappush(heap, (-loads[source], source))
    return has_swapped


def _find_swap_candidates(
    items: list[int], lengths: Sequence[int]
) -> list[tuple[int, tuple[int, ...]]]:
    """Return one ``(total_length, items)`` candidate for each distinct total length of one or two items."""
    first_by_length = {lengths[item]: item for item in reversed(items)}
    last_by_length = {lengths[item]: item for item in items}
    pairs = combinations(
        sorted({*first_by_length.values(), *last_by_length.values()}), 2
    )
    pairs_by_length = {
        lengths[first] + lengths[second]: (first, second) for first, second in pairs
    }
    return list(
        (
            pairs_by_length
            | {length: (item,) for length, item in first_by_length.items()}
        ).items()
    )
