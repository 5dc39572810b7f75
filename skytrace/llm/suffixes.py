"""Suffix arrays in linear time by grouping suffixes on their Lyndon prefixes.

The suffixes of a text are first grouped by their first symbol. Taking the
groups from the highest down, each member points to the nearest position on its
left that lies in a lower group (its previous smaller suffix). The prefix of the
member continues the prefix of that position, which therefore moves to a new
group right above its old one. In the end each group has one Lyndon word, the
longest that its suffixes start with. Going up through the groups, the suffix
that follows this word is always ranked already and orders the members. No part
of the text is ever renamed or sorted again.
"""

from __future__ import annotations

import numpy as np


def suffix_array(text: bytes) -> np.ndarray:
    """The start positions of all suffixes of ``text`` in ascending order."""
    n = len(text)
    group, length, bounds = _lyndon_groups(text)
    rank = [0] * n + [-1]
    order = []
    for start in bounds:
        members, word = group[start], length[start]
        if len(members) > 1:
            of_group = set(members)
            keys = {}
            for i in sorted(members, reverse=True):
                after = i + word
                repeats, rest = keys[after] if after in of_group else (-1, rank[after])
                keys[i] = (repeats + 1, rest)
            members = sorted(members, key=keys.__getitem__)
        for place, i in enumerate(members, start):
            rank[i] = place
        order += members
    return np.array(order, np.int64)


def _lyndon_groups(text: bytes) -> tuple[dict[int, list[int]], dict[int, int], list[int]]:
    """Members and Lyndon word length of each final group, and the groups' first ranks in ascending order."""
    n = len(text)
    symbols = np.frombuffer(text, np.uint8)
    by_symbol = np.argsort(symbols, kind="stable")
    starts = np.flatnonzero(np.diff(symbols[by_symbol], prepend=-1)) if n else np.empty(0, np.int64)
    ends = np.append(starts[1:], n).tolist()
    members = {s: by_symbol[s:e].tolist() for s, e in zip(starts.tolist(), ends)}
    length = dict.fromkeys(members, 1)
    end_of = dict(zip(members, ends))
    start_at = dict(zip(ends, members))
    at = np.repeat(starts, np.diff(np.append(starts, n)))
    first = np.empty(n, np.int64)
    first[by_symbol] = at
    first = first.tolist()
    smaller = [-1] * n
    bounds = []
    end = n
    while end:
        start = start_at[end]
        mine = sorted(i for i in members[start] if first[i] == start)
        members[start] = mine
        bounds.append(start)
        followed: dict[int, int] = {}
        for i in mine:
            left = i - 1
            while left >= 0 and first[left] >= start:
                left = smaller[left]
            smaller[i] = left
            if left >= 0:
                followed[left] = followed.get(left, 0) + 1
        moved: dict[tuple[int, int], list[int]] = {}
        for left, times in followed.items():
            moved.setdefault((first[left], times), []).append(left)
        for (old, times), those in sorted(moved.items(), reverse=True):
            top = end_of[old]
            new = top - len(those)
            if new == old:
                length[old] += times * length[start]
                members[old] = those
                continue
            members[new], length[new] = those, length[old] + times * length[start]
            end_of[new], start_at[top] = top, new
            end_of[old], start_at[new] = new, old
            for left in those:
                first[left] = new
        end = start
    return members, length, bounds[::-1]
