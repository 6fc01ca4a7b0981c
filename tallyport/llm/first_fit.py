"""First-fit decreasing bin packing in O(n log n), with a tournament tree (Johnson, 1974)."""

import numpy as np


def first_fit_decreasing(
    sizes: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's bin and offset within it. Items of equal size are placed in input order.

    The leaves of the tree hold each bin's free space, and each internal node holds the maximum of
    its two children. The first bin with enough space is found by descending left whenever possible.
    """
    if len(sizes) and sizes.max() > capacity:
        raise ValueError(
            f"An item of size {sizes.max()} fits no bin of size {capacity}."
        )
    n_leaves = 1 << max(len(sizes) - 1, 0).bit_length()
    free_space = [capacity] * (2 * n_leaves)
    bins, offsets = np.empty((2, len(sizes)), np.int64)
    order = np.argsort(-sizes, kind="stable")
    for item, size in zip(order.tolist(), sizes[order].tolist()):
        node = 1
        while node < n_leaves:
            node = 2 * node + (free_space[2 * node] < size)
        bins[item], offsets[item] = node - n_leaves, capacity - free_space[node]
        free_space[node] -= size
        while node := node // 2:
            free_space[node] = max(free_space[2 * node], free_space[2 * node + 1])
    return bins, offsets
