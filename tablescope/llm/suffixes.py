"""Sorting strings with long common prefixes: deep-shallow sorting.

A multikey quicksort splits the strings eight bytes at a time down to a shallow depth, where most
strings already differ.  Groups that still agree there are likely to agree for long; each is
ordered by a blind trie, which stores only the positions at which its strings branch and needs
one full comparison per string.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

SYMBOL, SHALLOW = 8, 32


def common_prefix(a: bytes, b: bytes, start: int = 0) -> int:
    """Length of the longest common prefix, known to be at least ``start``."""
    end = min(len(a), len(b))
    if a[start:end] == b[start:end]:
        return end
    low, high = start, end  # the prefixes agree up to low, and differ somewhere before high
    while high - low > 1:
        middle = (low + high) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle
    return low


class _Branch:
    """An inner node of a blind trie: the strings below agree up to ``depth`` and branch there."""

    __slots__ = ("below", "depth")

    def __init__(self, depth: int) -> None:
        self.depth = depth
        self.below: dict[int, _Branch | list[int]] = {}


def blind_trie_order(strings: Sequence[bytes], members: list[int], known: int) -> list[int]:
    """``members`` in the order of their strings, which agree on their first ``known`` bytes."""

    def at(string: bytes, depth: int) -> int:
        return string[depth] if depth < len(string) else -1

    root: _Branch | list[int] = [members[0]]
    for member in members[1:]:
        string = strings[member]
        node = root
        while isinstance(node, _Branch):  # blindly: look at branching positions only
            node = node.below.get(at(string, node.depth)) or next(iter(node.below.values()))
        other = strings[node[0]]
        depth = common_prefix(string, other, known)
        if depth == len(string) == len(other):
            node.append(member)
            continue
        parent, node = None, root
        while isinstance(node, _Branch) and node.depth < depth:
            parent, node = node, node.below[at(string, node.depth)]
        if isinstance(node, _Branch) and node.depth == depth:
            node.below[at(string, depth)] = [member]
            continue
        split = _Branch(depth)
        split.below[at(other, depth)] = node
        split.below[at(string, depth)] = [member]
        if parent is None:
            root = split
        else:
            parent.below[at(string, parent.depth)] = split
    out: list[int] = []
    waiting = [root]
    while waiting:
        node = waiting.pop()
        if isinstance(node, _Branch):
            waiting.extend(node.below[k] for k in sorted(node.below, reverse=True))
        else:
            out.extend(node)
    return out


def deep_shallow_sort(strings: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """``(order, shared)``: the sorted order, and for every place in it the length of the prefix
    that its string shares with the one before (0 at the first place)."""
    order: list[int] = []
    waiting = [(list(range(len(strings))), 0)]
    while waiting:
        members, depth = waiting.pop()
        if len(members) < 2:
            order.extend(members)
            continue
        if depth >= SHALLOW:
            order.extend(blind_trie_order(strings, members, depth))
            continue
        end = depth + SYMBOL
        pivot = strings[members[len(members) // 2]][depth:end]
        less, same, more = [], [], []
        for member in members:
            symbol = strings[member][depth:end]
            (same if symbol == pivot else less if symbol < pivot else more).append(member)
        waiting.append((more, depth))
        if len(pivot) < SYMBOL:
            waiting.extend(([member], depth) for member in reversed(same))  # equal to their end
        else:
            waiting.append((same, end))
        waiting.append((less, depth))
    shared = [0] * len(order)
    for place in range(1, len(order)):
        shared[place] = common_prefix(strings[order[place - 1]], strings[order[place]])
    return np.array(order, np.int64), np.array(shared, np.int64)
