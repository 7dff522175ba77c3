"""Periodic runs: stretches of words that repeat themselves four times or more.

Works on grammar-compressed word ids. Neighbouring symbols are replaced by a
new one, the most frequent pairs first (Re-Pair, with all pairs of a round
that don't touch replaced together), until each stretch of text is one symbol.
Runs that cross the boundary inside a symbol are computed once for each
distinct symbol, then moved to all places where the symbol was derived; of the
intervals with one period, the maximal ones are the runs.

All documents of a slice share the grammar. Only words within a sequence of
three that occurs again in the same document can be part of a run, so ordinary
prose never enters it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from weblake.llm.text import SPACED, Words, add_columns, covered, mix

LEAST_WORDS = 6
LEAST_REPEATS = 4
CANDIDATES = 1 << 20  # (symbol, period) pairs tested at a time
_BASE = 0x9E3779B97F4A7C15


class _Equal:
    """Compares ranges of words by hash, in constant time."""

    def __init__(self, words: np.ndarray):
        powers = np.full(len(words) + 1, _BASE, dtype=np.uint64)
        powers[0] = 1
        powers = np.multiply.accumulate(powers)
        self.words, self.powers = words, powers
        self.sums = np.zeros(len(words) + 1, dtype=np.uint64)
        np.cumsum(mix(words) * powers[:-1], out=self.sums[1:])

    def same(self, a: np.ndarray, b: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Whether the words from ``a`` equal those from ``b``; ``a`` must not be greater."""
        left = (self.sums[a + length] - self.sums[a]) * self.powers[b - a]
        return left == self.sums[b + length] - self.sums[b]

    def ahead(self, a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
        """How many words from ``a`` equal those from ``b``, up to ``most``."""
        return self._longest(most, lambda n: self.same(a, b, n))

    def behind(self, a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
        """How many words before ``a`` equal those before ``b``, up to ``most``."""
        return self._longest(most, lambda n: self.same(a - n, b - n, n))

    @staticmethod
    def _longest(most: np.ndarray, holds) -> np.ndarray:
        low, high = np.zeros_like(most), most.copy()
        while (low < high).any():
            middle = (low + high + 1) >> 1
            good = holds(middle)
            low, high = np.where(good, middle, low), np.where(good, high, middle - 1)
        return low


def _ranges(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(owner, number from 0) for ``counts[i]`` items of each owner i."""
    owner = np.repeat(np.arange(len(counts)), counts)
    return owner, np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)


def repetitive(words: Words) -> np.ndarray:
    """Stretches of at least six words whose triples all occur again in their document; pairs of ends."""
    triples, at = words.grams(3)
    keys = mix(triples + words.doc[at].astype(np.uint64) * np.uint64(_BASE))
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    many = np.zeros(len(words) + 2, dtype=bool)
    many[at[order[1:][same]] + 1] = many[at[order[:-1][same]] + 1] = True
    edges = np.flatnonzero(many[1:] != many[:-1]).reshape(-1, 2)  # triples of two documents never touch
    edges[:, 1] += 2
    return edges[edges[:, 1] - edges[:, 0] >= LEAST_WORDS]


def _chosen(rank: np.ndarray) -> np.ndarray:
    """Pairs to replace: those ranked above both neighbours; of equal ones in a row, every other."""
    starts = np.flatnonzero(np.append(True, rank[1:] != rank[:-1]))
    row = rank[starts]
    top = (row >= 0) & (row > np.append(-1, row[:-1])) & (row > np.append(row[1:], -1))
    owner, number = _ranges(np.diff(np.append(starts, len(rank))))
    return np.flatnonzero(top[owner] & (number % 2 == 0))


def find_runs(ids: np.ndarray, stretches: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and period of all runs within the given stretches of word ids, in order."""
    lengths = stretches[:, 1] - stretches[:, 0]
    group, place = _ranges(lengths)
    # The stretches side by side; positions are mapped back at the end.
    source = stretches[group, 0] + place
    if not len(source):
        return (np.zeros(0, np.int64),) * 3
    equal = _Equal(ids[source])
    symbols = np.unique(equal.words, return_inverse=True)[1]
    starts, ends, total = np.arange(len(source)), np.arange(len(source)) + 1, int(symbols.max()) + 1
    found = []
    while len(symbols) > 1:
        inner = group[1:] == group[:-1]
        if not inner.any():
            break
        pairs, pair, times = np.unique(
            symbols[:-1].astype(np.int64) * total + symbols[1:], return_inverse=True, return_counts=True
        )
        order = np.lexsort((mix(pairs.astype(np.uint64)), times))
        rank = np.empty(len(pairs), dtype=np.int64)
        rank[order] = np.arange(len(pairs))
        at = _chosen(np.where(inner, rank[pair], -1))
        _, first, new = np.unique(pair[at], return_index=True, return_inverse=True)
        found.append(_translated(equal, starts[at], ends[at], ends[at + 1], first, new))
        symbols[at], ends[at] = total + new, ends[at + 1]
        total += len(first)
        left = np.ones(len(symbols), dtype=bool)
        left[at + 1] = False
        symbols, starts, ends, group = symbols[left], starts[left], ends[left], group[left]
    start, end, period = (np.concatenate([x[i] for x in found] or [np.zeros(0, np.int64)]) for i in range(3))
    order = np.lexsort((-end, start, period))
    start, end, period = start[order], end[order], period[order]
    reach = period * (len(source) + 1) + end  # grows from period to period
    before = np.maximum.accumulate(reach)
    maximal = np.append(True, reach[1:] > before[:-1])[:len(start)]
    start, end, period = start[maximal], end[maximal], period[maximal]
    order = np.lexsort((period, start))
    start, end, period = start[order], end[order], period[order]
    return source[start], source[end - 1] + 1, period


def _translated(
    equal: _Equal, starts: np.ndarray, middles: np.ndarray, ends: np.ndarray, first: np.ndarray, symbol: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs across the middle of each new symbol, at all places where it was derived.

    ``first`` is one place of each symbol, ``symbol`` the symbol of each place.
    """
    own, start, end, period = _crossing(equal, starts[first], middles[first], ends[first])
    order = np.argsort(symbol, kind="stable")
    places = np.bincount(symbol, minlength=len(first))
    offset = np.cumsum(places) - places
    run, number = _ranges(places[own])
    moved = starts[order[offset[own[run]] + number]] - starts[first][own[run]]
    return start[run] + moved, end[run] + moved, period[run]


def _crossing(
    equal: _Equal, starts: np.ndarray, middles: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs within [start, end) that reach across the middle: (symbol, start, end, period).

    A run of four periods has two of them in a row on one side of the middle,
    so only periods that fit twice there are tested.
    """
    most = (ends - starts) // LEAST_REPEATS
    counts = np.concatenate([np.minimum((ends - middles) // 2, most), np.minimum((middles - starts) // 2, most)])
    counts[np.tile(ends - starts < LEAST_WORDS, 2)] = 0
    limits = np.cumsum(counts)
    found, begin = [], 0
    while begin < len(counts):
        done = limits[begin - 1] if begin else 0
        stop = max(begin + 1, int(np.searchsorted(limits, done + CANDIDATES, side="right")))
        owner, period = _ranges(counts[begin:stop])
        owner, period, begin = owner + begin, period + 1, stop
        right, owner = owner < len(starts), owner % len(starts)
        anchor = np.where(right, middles[owner], middles[owner] - 2 * period)
        likely = equal.words[anchor] == equal.words[anchor + period]
        owner, period, right, anchor = owner[likely], period[likely], right[likely], anchor[likely]
        likely = equal.same(anchor, anchor + period, period)
        owner, period, anchor = owner[likely], period[likely], anchor[likely]
        end = anchor + period + equal.ahead(anchor, anchor + period, ends[owner] - anchor - period)
        start = anchor - equal.behind(anchor, anchor + period, anchor - starts[owner])
        long = end - start >= np.maximum(LEAST_WORDS, LEAST_REPEATS * period)
        found.append(np.stack([owner, start, end, period])[:, long])
    owner, start, end, period = np.concatenate(found, axis=1) if found else np.zeros((4, 0), np.int64)
    # A multiple of a period gives the same interval; the smallest period counts.
    order = np.lexsort((period, end, start, owner))
    owner, start, end, period = owner[order], start[order], end[order], period[order]
    new = np.ones(len(owner), dtype=bool)
    new[1:] = (owner[1:] != owner[:-1]) | (start[1:] != start[:-1]) | (end[1:] != end[:-1])
    return owner[new], start[new], end[new], period[new]


def _collapsed(words: Words, dropped: np.ndarray) -> pa.Array:
    """The words of each text that are left, joined by one space."""
    kept = np.flatnonzero(~dropped)
    starts, ends, doc = words.starts[kept], words.ends[kept], words.doc[kept]
    # White space follows each word but the last of a text; its first byte becomes the space.
    spaces = ends[:-1][doc[1:] == doc[:-1]]
    change = np.zeros(len(words.data) + 1, dtype=np.int8)
    change[starts] += 1
    change[ends] -= 1
    inside = np.cumsum(change, dtype=np.int8)[:-1].astype(bool)
    inside[spaces] = True
    data = np.where(inside, words.data, 0)
    data[spaces] = 32
    sizes = np.bincount(doc, weights=ends - starts, minlength=len(words.counts)) + np.bincount(
        doc[:-1][doc[1:] == doc[:-1]], minlength=len(words.counts)
    )
    offsets = np.append(0, np.cumsum(sizes.astype(np.int64)))
    return pa.LargeStringArray.from_buffers(len(sizes), pa.py_buffer(offsets), pa.py_buffer(data[inside]))


def collapse_runs(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``n_words``, the periodic ``runs`` of each text, and the text without their repeats.

    A run is a maximal stretch of words with smallest period q, at least six
    words and four periods long; ``runs`` lists (start, length, period) in
    words, by start and period. ``collapsed`` has the words that no run
    contains after its first q words, joined by one space.

    A null or empty text has no words, no runs and an empty ``collapsed``. Texts
    are never cut; one longer than a slice is worked on alone. Other columns
    are passed on; one named like a new column is replaced.
    """
    run_type = T.StructType([T.StructField(x, T.LongType()) for x in ("start", "length", "period")])

    def compute(part: pa.RecordBatch) -> list[pa.Array]:
        words = Words(part[text], SPACED, lower=False)
        start, end, period = find_runs(words.hashes, repetitive(words))
        doc = words.doc[start]
        fields = [pa.array(x.astype(np.int64)) for x in (start - words.first[doc], end - start, period)]
        offsets = np.append(0, np.cumsum(np.bincount(doc, minlength=len(part)))).astype(np.int32)
        runs = pa.ListArray.from_arrays(pa.array(offsets), pa.StructArray.from_arrays(fields, names=["start", "length", "period"]))
        dropped = covered(len(words), start + period, end)
        return [pa.array(words.counts.astype(np.int64)), runs, _collapsed(words, dropped)]

    fields = [
        T.StructField("n_words", T.LongType()), T.StructField("runs", T.ArrayType(run_type)), T.StructField("collapsed", T.StringType()),
    ]
    return add_columns(docs, text, fields, compute)


def longest_run() -> F.Column:
    """The longest of a text's ``runs`` (of several, the first by start and period); null without runs."""
    return F.reduce(
        "runs", F.try_element_at("runs", F.lit(1)), lambda best, x: F.when(x["length"] > best["length"], x).otherwise(best)
    )
