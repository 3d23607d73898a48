"""Bin packing for one group of items, using best-fit decreasing followed by local search."""

from __future__ import annotations

from bisect import bisect_left, insort
from itertools import combinations

import numpy as np

Bin = list[int]


def best_fit_decreasing(sizes: list[int], capacity: int) -> list[Bin]:
    """Assign each item, largest first, to the fullest bin that fits it. Return bins as lists of item indices."""
    bins: list[Bin] = []
    open_bins: list[tuple[int, int]] = []
    for item in sorted(range(len(sizes)), key=sizes.__getitem__, reverse=True):
        best_fit_idx = bisect_left(open_bins, (sizes[item], 0))
        if best_fit_idx == len(open_bins):
            open_bins.append((capacity, len(bins)))
            bins.append([])
        remaining_capacity, bin_idx = open_bins.pop(best_fit_idx)
        bins[bin_idx].append(item)
        if remaining_capacity > sizes[item]:
            insort(open_bins, (remaining_capacity - sizes[item], bin_idx))
    return bins


def _subsets_by_size(items: Bin, sizes: list[int]) -> dict[int, tuple[int, ...]]:
    """Map each total size reachable with up to two of a bin's items to one subset with that total."""
    items_by_size: dict[int, list[int]] = {}
    for item in items:
        items_by_size.setdefault(sizes[item], []).append(item)
    candidates = [item for group in items_by_size.values() for item in group[:2]]
    pairs = {
        sizes[first] + sizes[second]: (first, second)
        for first, second in combinations(candidates, 2)
    }
    return (
        pairs | {size: (group[0],) for size, group in items_by_size.items()} | {0: ()}
    )


def _run_exchange_pass(bins: list[Bin], sizes: list[int], capacity: int) -> bool:
    """Apply the best exchanges for each underfull bin, least loaded first. Return True if any were made.

    A donor swaps one or two items for up to two items with a smaller total size. Moving ``d`` tokens
    increases the sum of squared loads by ``2d * (receiver load + d - donor load)``.
    A modified bin cannot be a receiver again until the next pass, so the precomputed subsets stay valid.
    """
    loads = np.array([sum(sizes[item] for item in items) for items in bins])
    underfull = [
        bin_idx
        for bin_idx in np.argsort(loads, kind="stable").tolist()
        if loads[bin_idx] < capacity
    ]
    subsets_by_bin = {
        bin_idx: _subsets_by_size(bins[bin_idx], sizes) for bin_idx in underfull
    }
    receivers = np.repeat(
        underfull, [len(subsets) for subsets in subsets_by_bin.values()]
    )
    return_sizes = np.array(
        [size for subsets in subsets_by_bin.values() for size in subsets]
    )
    receiver_loads = loads[receivers]
    max_incoming = return_sizes + capacity - receiver_loads
    improved = False
    for donor in underfull:
        is_other_bin = receivers != donor
        while bins[donor]:
            donor_subsets = _subsets_by_size(bins[donor], sizes)
            donor_sizes = np.array(sorted(donor_subsets))
            deltas = np.maximum(
                donor_sizes[np.searchsorted(donor_sizes, max_incoming, "right") - 1]
                - return_sizes,
                0,
            )
            gains = deltas * (receiver_loads + deltas - loads[donor]) * is_other_bin
            best = gains.argmax()
            if gains[best] <= 0:
                break
            receiver = receivers[best]
            sent, returned = (
                donor_subsets[return_sizes[best] + deltas[best]],
                subsets_by_bin[receiver][return_sizes[best]],
            )
            bins[donor] = [item for item in bins[donor] if item not in sent] + list(
                returned
            )
            bins[receiver] = [
                item for item in bins[receiver] if item not in returned
            ] + list(sent)
            loads[donor] -= deltas[best]
            loads[receiver] += deltas[best]
            max_incoming[(receivers == receiver) | ~is_other_bin] = 0
            improved = True
    return improved


def improve_packing(bins: list[Bin], sizes: list[int], capacity: int) -> list[Bin]:
    """Exchange items until the sum of squared loads stops increasing or the bin count reaches its lower bound.

    Increasing this sum concentrates free space in a few bins, which are removed once empty.
    """
    min_bins = max(
        -(-sum(sizes) // capacity), sum(2 * size > capacity for size in sizes)
    )
    bins = list(bins)
    while len(bins) > min_bins and _run_exchange_pass(bins, sizes, capacity):
        bins = [items for items in bins if items]
    return bins
