"""Best-fit-decreasing bin packing within a single task."""

import random
from collections.abc import Sequence
from dataclasses import dataclass


@dataclass(slots=True)
class _Bin:
    """Treap node for an open bin, keyed by free space (``room``) and balanced by random priorities."""

    room: int
    number: int
    priority: float
    tighter: "_Bin | None" = None
    roomier: "_Bin | None" = None


def _split_by_free_space(
    tree: _Bin | None, room: int
) -> tuple[_Bin | None, _Bin | None]:
    """Split the treap into bins with free space below ``room`` and bins with at least that much."""
    if tree is None:
        return None, None
    if tree.room < room:
        tree.roomier, right = _split_by_free_space(tree.roomier, room)
        return tree, right
    left, tree.tighter = _split_by_free_space(tree.tighter, room)
    return left, tree


def _merge(left: _Bin | None, right: _Bin | None) -> _Bin | None:
    if left is None or right is None:
        return left or right
    if left.priority > right.priority:
        left.roomier = _merge(left.roomier, right)
        return left
    right.tighter = _merge(left, right.tighter)
    return right


def _pop_min(tree: _Bin) -> tuple[_Bin, _Bin | None]:
    if tree.tighter is None:
        right, tree.roomier = tree.roomier, None
        return tree, right
    min_bin, tree.tighter = _pop_min(tree.tighter)
    return min_bin, tree


def best_fit(sizes: Sequence[int], capacity: int) -> list[int]:
    """Return each item's bin index, given sizes in descending order. Bins are numbered in creation order.

    Each item goes into the bin with the least free space that fits it, or a new bin if none does. An oversized
    item gets its own bin. Each placement takes logarithmic time.
    """
    rng = random.Random(0)
    tree, n_bins, assignments = None, 0, []
    for size in sizes:
        ineligible, eligible = _split_by_free_space(tree, size)
        if eligible:
            best_bin, eligible = _pop_min(eligible)
        else:
            best_bin = _Bin(capacity, n_bins, rng.random())
            n_bins = n_bins + 1
        best_bin.room -= size
        assignments.append(best_bin.number)
        left, right = _split_by_free_space(_merge(ineligible, eligible), best_bin.room)
        tree = _merge(_merge(left, best_bin), right)
    return assignments


def best_fit_into_n_bins(sizes: Sequence[int], n_bins: int) -> list[int]:
    """Run ``best_fit`` with the smallest capacity found by binary search that needs at most ``n_bins`` bins.

    The search starts from the average load per bin, excluding items above that average and their dedicated bins.
    """
    remaining_size = sum(sizes)
    remaining_bins = n_bins
    for size in sizes:
        if size * remaining_bins <= remaining_size:
            break
        remaining_size = remaining_size - size
        remaining_bins = remaining_bins - 1

    def is_feasible(capacity: int) -> bool:
        return max(best_fit(sizes, capacity), default=0) < n_bins

    low = (remaining_size - 1) // remaining_bins
    step = 1
    while not is_feasible(low + step):
        low, step = low + step, step * 4
    high = low + step
    while high - low > 1:
        mid = (low + high) // 2
        low, high = (low, mid) if is_feasible(mid) else (mid, high)
    return best_fit(sizes, high)
