"""BK-trees over 64-bit values, many trees at a time.

A BK-tree hangs each value below a parent on an edge labelled with their Hamming
distance. By the triangle inequality, a search within radius ``r`` of a value at
distance ``d`` from a node needs only that node's edges from ``d - r`` to
``d + r``. The arrays below hold the trees of a whole batch of shards, and every
step moves all searches down by one level.
"""

from __future__ import annotations

import numpy as np

#: Pairs of searched value and tree node held at a time, at most (a single search may need more).
FRONTIER = 1 << 21
EDGES = 65


def grow(values: np.ndarray, tree: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """``parent`` and ``edge`` of each value, and the values of each level from the roots down.

    ``tree`` numbers the tree of each value and does not decrease. The first
    value of a tree is its root, with parent -1.
    """
    parent, edge = np.full(len(values), -1), np.zeros(len(values), np.int64)
    levels = []
    members, group = np.arange(len(values)), tree
    while len(members):
        first = np.ones(len(members), bool)
        first[1:] = group[1:] != group[:-1]
        levels.append(members[first])
        node = levels[-1][np.cumsum(first) - 1][~first]
        members = members[~first]
        parent[members] = node
        edge[members] = np.bitwise_count(values[members] ^ values[node])
        group = node * EDGES + edge[members]
        order = np.argsort(group, kind="stable")
        members, group = members[order], group[order]
    return parent, edge, levels


def join_within(values: np.ndarray, tree: np.ndarray, radius: int) -> np.ndarray:
    """For each value the index of the first value of its tree that it reaches over steps of at most ``radius``.

    A search leaves out branches whose values all have its own label already:
    they cannot join anything new. So a dense group costs little once joined.
    """
    parent, edge, levels = grow(values, tree)
    slot = parent * EDGES + edge
    child = np.argsort(slot, kind="stable")
    child = child[np.searchsorted(slot[child], 0) :]
    slot = slot[child]
    root = np.flatnonzero(parent < 0)
    size = np.diff(np.append(root, len(values)))
    root, size = np.repeat(root, size), np.repeat(size, size)
    labels = np.arange(len(values))
    chunk = np.cumsum(size) // FRONTIER
    for searched in np.split(np.arange(len(values)), np.flatnonzero(np.diff(chunk)) + 1):
        node = root[searched]
        lowest, highest = _labels_below(labels, parent, levels)
        while len(node):
            new = (lowest[node] != highest[node]) | (lowest[node] != labels[searched])
            searched, node = searched[new], node[new]
            distance = np.bitwise_count(values[searched] ^ values[node]).astype(np.int64)
            near = distance <= radius
            _merge(labels, searched[near], node[near])
            low = np.searchsorted(slot, node * EDGES + np.maximum(distance - radius, 0))
            high = np.searchsorted(slot, node * EDGES + np.minimum(distance + radius, EDGES - 1), side="right")
            width = high - low
            within = np.arange(width.sum()) - np.repeat(np.cumsum(width) - width, width)
            searched, node = np.repeat(searched, width), child[np.repeat(low, width) + within]
    return labels


def _labels_below(labels: np.ndarray, parent: np.ndarray, levels: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The smallest and largest label in the branch of each node."""
    lowest, highest = labels.copy(), labels.copy()
    for nodes in levels[:0:-1]:
        np.minimum.at(lowest, parent[nodes], lowest[nodes])
        np.maximum.at(highest, parent[nodes], highest[nodes])
    return lowest, highest


def _merge(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give the groups of each ``a[i]`` and ``b[i]`` one label, the smallest index in them."""
    while True:
        left, right = labels[a], labels[b]
        apart = left != right
        if not apart.any():
            return
        a, b, left, right = a[apart], b[apart], left[apart], right[apart]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(labels, up := labels[labels]):
            labels[:] = up
