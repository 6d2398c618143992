"""Bin packing over a histogram of item sizes.

Items of the same size are interchangeable, so they are assigned in bulk. Time and memory depend on
the bin capacity, not on the number of items.
"""

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from itertools import chain, islice, repeat
from typing import NamedTuple


class BinGroup(NamedTuple):
    """A group of ``copies`` identical bins, each holding items of the given ``sizes``."""

    sizes: tuple[int, ...]
    copies: int


def plan_bins(counts: Mapping[int, int], capacity: int) -> list[BinGroup]:
    """Pack ``counts[size]`` items of each size by dominance reduction, then best-fit decreasing on the remainder."""
    fixed_bins, remaining = reduce_by_dominance(counts, capacity)
    return fixed_bins + best_fit_decreasing(remaining, capacity)


def reduce_by_dominance(
    counts: Mapping[int, int], capacity: int
) -> tuple[list[BinGroup], Counter]:
    """Return bins of up to three items that belong to some optimal packing, and the remaining item counts.

    This is the reduction procedure of Martello and Toth (1990). Removing items only removes
    alternatives, so a dominant set stays dominant and is packed as often as the item counts allow.
    That can make other sets dominant, so the pass is repeated until nothing changes.
    """
    remaining = +Counter(counts)
    fixed_bins: list[BinGroup] = []
    while True:
        prev_num_groups = len(fixed_bins)
        for size in sorted(remaining, reverse=True):
            while remaining[size] and (
                sizes := find_dominant_set(remaining, size, capacity)
            ):
                counts_per_bin = Counter(sizes)
                num_bins = min(
                    remaining[item_size] // count
                    for item_size, count in counts_per_bin.items()
                )
                fixed_bins.append(BinGroup(sizes, num_bins))
                remaining -= Counter(
                    {
                        item_size: count * num_bins
                        for item_size, count in counts_per_bin.items()
                    }
                )
        if len(fixed_bins) == prev_num_groups:
            return fixed_bins, remaining


def find_dominant_set(
    counts: Mapping[int, int], size: int, capacity: int
) -> tuple[int, ...] | None:
    """Return a dominant set among the feasible sets containing an item of ``size``, or None if none is found.

    A set dominates another if the other's items can be partitioned so that each group fits in the
    space of a distinct item of the dominating set.
    """
    residual = capacity - size
    candidates = {
        s: n - (s == size)
        for s, n in counts.items()
        if s <= residual and n > (s == size)
    }
    sizes = sorted(candidates)
    if not sizes:
        return (size,)

    def can_fit(n: int, above: int = 0) -> bool:
        ascending = chain.from_iterable(
            repeat(s, min(candidates[s], n))
            for s in sizes[bisect_right(sizes, above) :]
        )
        smallest = list(islice(ascending, n))
        return len(smallest) == n and sum(smallest) <= residual

    largest = sizes[-1]
    if largest == residual or not can_fit(2):
        return size, largest
    if can_fit(3):
        return None
    total, first, second = max(_best_fit_pairs(candidates, sizes, residual))
    if total <= largest:
        return size, largest
    if first == largest and not can_fit(2, above=second):
        return size, first, second
    return None


def _best_fit_pairs(
    counts: Mapping[int, int], sizes: list[int], residual: int
) -> Iterator[tuple[int, int, int]]:
    """Yield ``(total, first, second)``, pairing each size with the largest ``second <= first`` that also fits."""
    for first in sizes:
        num_feasible = bisect_right(
            sizes, min(residual - first, first if counts[first] > 1 else first - 1)
        )
        if num_feasible:
            yield first + sizes[num_feasible - 1], first, sizes[num_feasible - 1]


def best_fit_decreasing(counts: Mapping[int, int], capacity: int) -> list[BinGroup]:
    """Pack items largest first, assigning each to the bin where it leaves the least residual capacity."""
    bins_by_residual: list[tuple[int, BinGroup]] = []
    for size in sorted(counts, reverse=True):
        remaining = counts[size]
        while remaining:
            best_idx = bisect_left(bins_by_residual, (size,))
            fits_open_bin = best_idx < len(bins_by_residual)
            residual, group = (
                bins_by_residual.pop(best_idx)
                if fits_open_bin
                else (capacity, BinGroup((), remaining))
            )
            # A bin that receives an item remains the best fit until no more items of that size fit.
            per_bin = min(residual // size, remaining)
            num_bins = min(group.copies, remaining // per_bin)
            insort(
                bins_by_residual,
                (
                    residual - per_bin * size,
                    BinGroup(group.sizes + (size,) * per_bin, num_bins),
                ),
            )
            if fits_open_bin and num_bins < group.copies:
                insort(
                    bins_by_residual,
                    (residual, BinGroup(group.sizes, group.copies - num_bins)),
                )
            remaining -= per_bin * num_bins
    return [group for _, group in bins_by_residual]
