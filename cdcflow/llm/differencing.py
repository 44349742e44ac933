"""Karmarkar-Karp multiway differencing: partition sizes into a given number of subsets with nearly equal sums.

Each size starts as its own partial partition. The two partitions with the largest imbalance are repeatedly merged,
pairing the most loaded window of one with the least loaded window of the other, until one partition remains.
"""

from __future__ import annotations

from collections.abc import Sequence
from heapq import heapify, heappop, heappush

# A window's load and item indices. A partition stores only its non-empty windows, in a min-heap ordered by load.
Window = tuple[int, list[int]]


def merge(larger: list[Window], smaller: list[Window], count: int) -> int:
    """Merge ``smaller`` into ``larger`` in place and return the maximum load of the paired windows, or 0 if none.

    The most loaded windows of each partition line up with empty windows of the other, so only the least loaded
    need pairing.
    """
    n_pairs = max(len(larger) + len(smaller) - count, 0)
    left, right = (
        [heappop(windows) for _ in range(n_pairs)] for windows in (larger, smaller)
    )
    merged = [
        (load + other_load, items + other_items)
        for (load, items), (other_load, other_items) in zip(left, reversed(right))
    ]
    for window in (*merged, *smaller):
        heappush(larger, window)
    return max(merged)[0] if merged else 0


def balance(sizes: Sequence[int], count: int) -> list[Window]:
    """Partition positive ``sizes`` into at most ``count`` windows of nearly equal load, each with its item indices."""
    partitions = [
        (-size, index, size, [(size, [index])]) for index, size in enumerate(sizes)
    ]
    heapify(partitions)
    while len(partitions) > 1:
        (_, partition_id, max_load, windows), (_, _, other_max_load, other_windows) = (
            heappop(partitions),
            heappop(partitions),
        )
        if len(other_windows) > len(windows):
            windows, other_windows = other_windows, windows
        max_load = max(max_load, other_max_load, merge(windows, other_windows, count))
        min_load = windows[0][0] if len(windows) == count else 0
        heappush(partitions, (min_load - max_load, partition_id, max_load, windows))
    return partitions[0][3] if partitions else []
