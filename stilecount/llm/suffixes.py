"""Suffix arrays and common prefixes of many short strings at once, in numpy."""

from __future__ import annotations

import numpy as np


def packed(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on as one big-endian number; zeros follow the end."""
    padded = np.append(data, np.zeros(8, np.uint8)).astype(np.uint64)
    out = np.zeros(len(data), np.uint64)
    for k in range(8):
        out = (out << np.uint64(8)) | padded[k : k + len(data)]
    return out


def suffix_array(data: np.ndarray) -> np.ndarray:
    """Start positions in the order of their suffixes.

    Larsson-Sadakane refinement: ranks by h bytes give ranks by 2h bytes, and only
    groups that are still tied are sorted again.
    """
    n = len(data)
    keys = packed(data)
    order = np.argsort(keys, kind="stable")
    sorted_keys = keys[order]
    fresh = np.ones(n, bool)
    fresh[1:] = sorted_keys[1:] != sorted_keys[:-1]
    heads = np.maximum.accumulate(np.where(fresh, np.arange(n), 0))
    rank = np.zeros(n + 1, np.int64)
    rank[order] = heads + 1
    h = 8
    while True:
        tied = ~fresh
        tied[:-1] |= ~fresh[1:]
        at = np.flatnonzero(tied)
        if not len(at):
            return order
        own = order[at]
        # Beyond the end, the shorter suffix comes first.
        group, after = rank[own], np.where(own + h < n, rank[np.minimum(own + h, n)], n - own - h)
        again = np.argsort(group * (n + h + 1) + after + h, kind="stable")
        own, group, after = own[again], group[again], after[again]
        order[at] = own
        new = np.ones(len(at), bool)
        new[1:] = (group[1:] != group[:-1]) | (after[1:] != after[:-1])
        fresh[at] = new
        rank[own] = np.maximum.accumulate(np.where(new, at, 0)) + 1
        h *= 2


def common_prefixes(data: np.ndarray, order: np.ndarray, starts: np.ndarray, sizes: np.ndarray, most: int) -> np.ndarray:
    """For each position, the length (up to about ``most``) it shares with its predecessor in ``order``.

    Kasai's method: one position further in the text, at most one byte of the common
    prefix is lost. The strings at ``starts`` take these steps side by side.
    """
    n = len(data)
    before = np.full(n, -1, np.int64)
    before[order[1:]] = order[:-1]
    keys = np.append(packed(data), np.zeros(most + 16, np.uint64))
    limits = np.uint64(1) << np.arange(0, 64, 8, dtype=np.uint64)
    lengths = np.zeros(n, np.int64)
    by_size = np.argsort(-sizes, kind="stable")
    starts, sizes = starts[by_size], sizes[by_size]
    shared = np.zeros(len(starts), np.int64)
    for step in range(int(sizes[0]) if len(sizes) else 0):
        here = starts[: np.searchsorted(-sizes, -step, "left")] + step
        other = before[here]
        shared = np.where(other < 0, 0, np.maximum(shared[: len(here)] - 1, 0))
        open_ = np.flatnonzero((other >= 0) & (shared < most))
        while len(open_):
            differ = keys[here[open_] + shared[open_]] ^ keys[other[open_] + shared[open_]]
            shared[open_] += 8 - np.searchsorted(limits, differ, "right")
            open_ = open_[(differ == 0) & (shared[open_] < most)]
        lengths[here] = shared
    return lengths


def repeated(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Which substrings of ``width`` bytes inside the given strings occur more than once.

    Returns two masks over positions: the substring from here occurs again, and this
    is the first of its equals. Substrings that cross two strings are left out.
    """
    inside = np.zeros(len(data) + 1, np.int64)
    long = sizes >= width
    np.add.at(inside, starts[long], 1)
    np.add.at(inside, starts[long] + sizes[long] - width + 1, -1)
    inside = np.cumsum(inside[:-1]) > 0
    order = suffix_array(data)
    lengths = common_prefixes(data, order, starts, sizes, width)
    fresh = lengths[order] < width
    fresh[0] = True
    group = np.cumsum(fresh) - 1
    members = np.bincount(group, weights=inside[order])
    again, first = np.zeros(len(data), bool), np.zeros(len(data), bool)
    again[order] = (members[group] > 1) & inside[order]
    own = order[inside[order]]
    groups = group[inside[order]]
    lead = np.ones(len(own), bool)
    lead[1:] = groups[1:] != groups[:-1]
    first[own[lead]] = True
    return again, first
