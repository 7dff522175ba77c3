"""Suffix arrays in numpy: sorted suffixes and their common prefixes."""

from __future__ import annotations

import numpy as np


def suffix_array(data: np.ndarray) -> np.ndarray:
    """Starts of all suffixes in lexical order.

    Larsson and Sadakane's refinement: suffixes are sorted by their first eight
    bytes; then each round sorts those that still share their rank by the rank
    of what follows, which doubles the compared length. Sorted ones rest.
    """
    n = len(data)
    padded = np.zeros(n + 8, dtype=np.uint8)
    padded[:n] = data
    keys = np.zeros(n, dtype=np.uint64)
    for i in range(8):
        keys = (keys << np.uint64(8)) | padded[i:n + i]
    order = np.argsort(keys).astype(np.int32)
    keys = keys[order]
    rank = np.full(n + 1, 0, dtype=np.int32)  # 0 is the end of the data
    new = np.ones(n, dtype=bool)
    new[1:] = keys[1:] != keys[:-1]
    first = np.flatnonzero(new).astype(np.int32)
    rank[order] = np.repeat(first, np.diff(np.append(first, n))) + 1
    length = 8
    places = np.flatnonzero(~(new & np.append(new[1:], True)))  # places in order that share a rank
    while len(places):
        suffixes = order[places]
        ahead = rank[np.minimum(suffixes.astype(np.int64) + length, n)]
        keys = rank[suffixes].astype(np.int64) << 32 | ahead
        by = np.argsort(keys)
        suffixes, keys = suffixes[by], keys[by]
        order[places] = suffixes
        new = np.ones(len(keys), dtype=bool)
        new[1:] = keys[1:] != keys[:-1]
        first = np.flatnonzero(new)
        rank[suffixes] = np.repeat(places[first], np.diff(np.append(first, len(keys)))) + 1
        places = places[~(new & np.append(new[1:], True))]
        length *= 2
    return order


def common_prefixes(data: np.ndarray, order: np.ndarray, limit: int) -> np.ndarray:
    """Common prefix of each suffix with the one before it in ``order``, up to ``limit``.

    Kasai's bound: the suffix one byte further on shares at most one byte less.
    Positions are taken in halving strides, so that each starts from the bound
    of a neighbour and whole strides are compared at once.
    """
    n = len(data)
    padded = np.zeros(n + limit + 8, dtype=np.uint8)
    padded[:n] = data
    before = np.full(n, -1, dtype=np.int32)
    before[order[1:]] = order[:-1]
    shared = np.zeros(n, dtype=np.int16)
    stride = 1 << (limit - 1).bit_length()
    at = np.arange(0, n, stride)
    known = np.zeros(len(at), dtype=np.int16)
    while True:
        _extend(padded, n, at, before, known, limit)
        shared[at] = known
        if stride == 1:
            break
        stride //= 2
        at = np.arange(stride, n, 2 * stride)
        known = np.maximum(shared[at - stride] - stride, 0).astype(np.int16)
    return shared[order]


def _extend(padded: np.ndarray, n: int, at: np.ndarray, before: np.ndarray, known: np.ndarray, limit: int) -> None:
    """Lengthen the known common prefixes at positions ``at`` byte by byte."""
    pending = np.flatnonzero(before[at] >= 0)
    known[before[at] < 0] = 0
    while len(pending):
        a = at[pending] + known[pending]
        b = before[at[pending]] + known[pending]
        same = (padded[a] == padded[b]) & (np.maximum(a, b) < n) & (known[pending] < limit)
        pending = pending[same]
        known[pending] += 1
