"""Words, hashes and n-grams of whole text columns, computed on Arrow buffers.

Operators hand their text column to ``Words`` in slices of half a megabyte, so
a task's memory is bounded by the slice (or by one longer document). Every
array below covers all texts of a slice at once; no text is cut.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

SLICE_BYTES = 1 << 19

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
# Bytes that belong to words: all but ASCII white space.
SPACED = np.ones(256, dtype=bool)
SPACED[[9, 10, 11, 12, 13, 32]] = False
# Bytes that belong to words: digits, letters and everything beyond ASCII.
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[48:58] = ALPHANUMERIC[97:123] = ALPHANUMERIC[128:] = True

_BASE = 0x9E3779B97F4A7C15
_BYTE_CODES = np.random.default_rng(7).integers(0, 2**64, 256, dtype=np.uint64)
_powers: dict[int, np.ndarray] = {}


def _power(base: int, n: int) -> np.ndarray:
    """``base**i`` modulo 2**64 for i below n (at least), kept between slices."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        steps = np.full(max(n, SLICE_BYTES * 2), base, dtype=np.uint64)
        steps[0] = 1
        known = np.multiply.accumulate(steps, out=steps)
        if n <= SLICE_BYTES * 2:
            _powers[base] = known
    return known[:n]


def release_memory() -> None:
    """Give freed memory back to the system.

    Python workers outlive their tasks; without this, each keeps the most that
    any task took.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # where the C library has it
    if trim:
        trim(0)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the information of 64-bit values over all their bits."""
    x = x ^ (x >> np.uint64(33))  # a copy, changed in place from here on
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


class RangeHash:
    """64-bit hashes of any byte ranges of one buffer, in constant time each."""

    def __init__(self, data: np.ndarray):
        self.n = len(data)
        self.sums = np.zeros(self.n + 1, dtype=np.uint64)
        terms = self.sums[1:]
        np.take(_BYTE_CODES, data, out=terms, mode="clip")
        terms *= _power(_BASE, self.n)
        np.cumsum(terms, out=terms)
        self.inverse = _power(pow(_BASE, -1, 2**64), self.n + 1)

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.inverse[starts])

    def every(self, width: int) -> np.ndarray:
        """Hashes of all ranges of ``width`` bytes."""
        found = self.sums[width:] - self.sums[:-width]
        found *= self.inverse[:len(found)]
        return mix(found)


def buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts together, and the offset of each; null is empty."""
    if pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type):
        kind = np.int64
    else:
        kind = np.int32
    texts = pc.fill_null(texts, b"" if pa.types.is_binary(texts.type) or pa.types.is_large_binary(texts.type) else "")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, places, data = texts.buffers()
    offsets = np.frombuffer(places, kind)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    whole = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return whole[offsets[0]:offsets[-1]], offsets - offsets[0]


class Words:
    """All words of a text column: byte ranges, document numbers and hashes.

    ``alphabet`` tells which bytes belong to words; ``lower`` maps A-Z to a-z
    first. ``first[i]:first[i + 1]`` are the words of text ``i``.
    """

    def __init__(self, texts: pa.Array, alphabet: np.ndarray, lower: bool = True):
        raw, self.offsets = buffers(texts)
        self.data = _LOWER[raw] if lower else raw
        inside = alphabet[self.data]
        before, after = np.zeros_like(inside), np.zeros_like(inside)
        before[1:], after[:-1] = inside[:-1], inside[1:]
        begins = self.offsets[:-1][np.diff(self.offsets) > 0]
        before[begins] = False
        after[begins[1:] - 1] = False
        self.inside = inside
        self.starts = np.flatnonzero(inside & ~before)
        self.ends = np.flatnonzero(inside & ~after) + 1
        self.first = np.searchsorted(self.starts, self.offsets)
        self.counts = np.diff(self.first)
        self.doc = np.repeat(np.arange(len(texts)), self.counts)
        self.ranges = RangeHash(self.data)
        self.hashes = self.ranges(self.starts, self.ends)

    def __len__(self) -> int:
        return len(self.starts)

    def grams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of n words within one text, and their first words."""
        at = self.gram_starts(n)
        return gram_hashes(self.hashes, at, n), at

    def gram_starts(self, n: int) -> np.ndarray:
        last = len(self) - n + 1
        if last <= 0:
            return np.zeros(0, np.int64)
        return np.flatnonzero(self.doc[:last] == self.doc[n - 1:])


def gram_hashes(hashes: np.ndarray, at: np.ndarray, n: int) -> np.ndarray:
    """Hash of the n words from each position of ``at``; the order counts."""
    total = np.zeros(len(at), dtype=np.uint64)
    for i in range(n):
        total = total * np.uint64(_BASE) + hashes[at + i]
    return mix(total + np.uint64(n))


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every run of ``width`` values, in log(width) passes."""
    if len(values) < width:
        return values[:0]
    low, span = values, 1
    while span * 2 <= width:
        low, span = np.minimum(low[:-span], low[span:]), span * 2
    rest = width - span
    return np.minimum(low[:len(low) - rest], low[rest:]) if rest else low


def covered(n: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which of n positions lie in any of the ranges."""
    change = np.bincount(starts, minlength=n + 1) - np.bincount(ends, minlength=n + 1)
    return np.cumsum(change)[:n] > 0


def per_text(words: Words, flags: np.ndarray) -> np.ndarray:
    """How many of each text's words are flagged."""
    sums = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
    return sums[words.first[1:]] - sums[words.first[:-1]]


def slices(batch: pa.RecordBatch, text: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Runs of rows with at most ``size`` bytes of text (or list items), or one longer row."""
    length = pc.list_value_length if pa.types.is_list(batch[text].type) else pc.binary_length
    lengths = pc.fill_null(length(batch[text]), 0).to_numpy(zero_copy_only=False)
    ends, start = np.cumsum(lengths, dtype=np.int64), 0
    while start < len(lengths):
        done = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, done + size, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def add_columns(
    docs: DataFrame, text: str, fields: list[T.StructField], compute: Callable[[pa.RecordBatch], list[pa.Array]]
) -> DataFrame:
    """Append columns that ``compute`` derives from slices of whole rows.

    All other columns pass through; one that has the name of a new column,
    in whatever case, is replaced.
    """
    new = {f.name.lower() for f in fields}
    kept = [f for f in docs.schema.fields if f.name.lower() not in new or f.name == text]
    names = [f.name for f in kept]
    # Numbered names on the way, so that any name (with a dot, say) passes.
    schema = T.StructType([T.StructField(f"c{i}", f.dataType) for i, f in enumerate(kept + fields)])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(pa.RecordBatch.from_arrays(batch.columns, names=names), text):
                columns = [*part.columns, *compute(part)]
                yield pa.RecordBatch.from_arrays(
                    [c.cast(f.type) if c.type != f.type else c for c, f in zip(columns, arrow)], schema=arrow
                )
                del columns
        release_memory()

    return numbered(docs, names).mapInArrow(run, schema).toDF(*names, *[f.name for f in fields])


def quoted(name: str) -> Column:
    """The column of exactly this name, dots and all."""
    return F.col("`" + name.replace("`", "``") + "`")


def numbered(docs: DataFrame, names: list[str], **more: Column) -> DataFrame:
    """The named columns as c0, c1 and so on, and those of ``more``."""
    return docs.select(*[quoted(name).alias(f"c{i}") for i, name in enumerate(names)], *[c.alias(name) for name, c in more.items()])
