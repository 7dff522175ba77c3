"""Benchmark passages in training texts, found by winnowed fingerprints.

Of the hashes of all ``GRAM``-word runs in a window of ``WINDOW`` words only
the smallest is kept. Equal windows keep equal hashes, so a text that shares a
whole window with a benchmark item always shares a fingerprint; windows with a
shared fingerprint are then extended to full length and compared.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from weblake.llm.text import ALPHANUMERIC, Words, add_columns, covered, gram_hashes, sliding_min, slices

WINDOW = 13
GRAM = 5
INDEX_BYTES = 32 << 20  # benchmark text indexed and broadcast at a time


@dataclass
class Fingerprints:
    """Window hashes of benchmark items by window length, with their items."""

    items: np.ndarray  # item ids as text
    minima: np.ndarray  # sorted fingerprints of full windows
    windows: dict[int, tuple[np.ndarray, np.ndarray]]  # length: sorted hashes, item numbers


def fingerprints(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Smallest gram hash of each full window, and the window's first word."""
    at = words.gram_starts(WINDOW)
    if not len(at):
        return np.zeros(0, np.uint64), at
    grams = gram_hashes(words.hashes, np.arange(len(words) - GRAM + 1), GRAM)
    return sliding_min(grams, WINDOW - GRAM + 1)[at], at


def index_items(batches: Iterator[pa.RecordBatch]) -> Fingerprints:
    """Index items given as batches of ``item`` (text) and ``text``."""
    ids, minima, found, base = [], [np.zeros(0, np.uint64)], {}, 0
    for batch in batches:
        for part in slices(batch, "text"):
            words = Words(part["text"], ALPHANUMERIC)
            minima.append(fingerprints(words)[0])
            hashes, at = words.grams(WINDOW)
            found.setdefault(WINDOW, []).append((hashes, words.doc[at] + base))
            for n in np.unique(words.counts[(words.counts > 0) & (words.counts < WINDOW)]):
                short = np.flatnonzero(words.counts == n)
                found.setdefault(int(n), []).append((gram_hashes(words.hashes, words.first[short], int(n)), short + base))
            ids += part["item"].to_pylist()
            base += len(part)
    windows = {}
    for n, parts in found.items():
        hashes, items = (np.concatenate(x) for x in zip(*parts, strict=True))
        if len(hashes):
            order = np.lexsort((items, hashes))
            windows[n] = hashes[order], items[order]
    return Fingerprints(np.array(ids, dtype=object), np.unique(np.concatenate(minima)), windows)


def _among(values: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Positions of values that are in a sorted table; a bit map decides most."""
    if not len(table) or not len(values):
        return np.zeros(0, np.int64)
    bits = np.zeros(1 << 20, dtype=bool)
    bits[table >> np.uint64(44)] = True
    maybe = np.flatnonzero(bits[values >> np.uint64(44)])
    place = np.minimum(np.searchsorted(table, values[maybe]), len(table) - 1)
    return maybe[table[place] == values[maybe]]


def match(words: Words, index: Fingerprints) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """First words and ends of all found windows; texts and item numbers that share one."""
    starts, ends, docs, items = [], [], [], []
    for n, (hashes, owners) in index.windows.items():
        if n == WINDOW:
            minima, at = fingerprints(words)
            at = at[_among(minima, index.minima)]
            found = gram_hashes(words.hashes, at, n)
        else:
            found, at = words.grams(n)
        hit = _among(found, hashes)
        found, at = found[hit], at[hit]
        starts.append(at)
        ends.append(at + n)
        # Each text and window once, then every item with that window.
        pairs = np.unique(np.stack([words.doc[at].astype(np.uint64), found]), axis=1)
        low, high = np.searchsorted(hashes, pairs[1]), np.searchsorted(hashes, pairs[1], side="right")
        times = high - low
        step = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
        docs.append(np.repeat(pairs[0].astype(np.int64), times))
        items.append(owners[np.repeat(low, times) + step])
    if not starts:
        none = np.zeros(0, np.int64)
        return none, none, none, none
    shared = np.unique(np.stack([np.concatenate(docs), np.concatenate(items)]), axis=1)
    return np.concatenate(starts), np.concatenate(ends), shared[0], shared[1]


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id", item_text: str = "text",
    index_bytes: int = INDEX_BYTES,
) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``items`` and ``contaminated`` to every document.

    A word is hit if a window of a benchmark item covers it; ``items`` lists
    the ids (as sorted text) of the items with such windows. A document is
    contaminated if at least one in twenty of its words is hit. Null texts and
    ids, and texts without words, match nothing. A benchmark larger than
    ``index_bytes`` is indexed in several parts, each matched against all rows.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col(item).cast("string").alias("item"), F.col(item_text).alias("text"))
    items = items.where("item is not null and text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = size // index_bytes + 1
    number = F.pmod(F.xxhash64("item", "text"), F.lit(parts))
    hits_so_far, items_so_far, hit_words = (f"{x} {uuid.uuid4().hex}" for x in ("hits", "items", "words"))  # clash with no column
    fields = [
        T.StructField("n_words", T.LongType()), T.StructField("n_hit", T.LongType()),
        T.StructField(hit_words, T.BinaryType()), T.StructField("items", T.ArrayType(T.StringType())),
    ]
    for part in range(parts):
        rows = items.where(number == part).toArrow().to_batches()
        shared = spark.sparkContext.broadcast(index_items(iter(rows)))

        def compute(batch: pa.RecordBatch, shared=shared, more=part > 0, more_to_come=part + 1 < parts) -> list[pa.Array]:
            words, index = Words(batch[text], ALPHANUMERIC), shared.value
            starts, ends, owners, numbers = match(words, index)
            flags = covered(len(words), starts, ends)
            names = np.split(index.items[numbers], np.searchsorted(owners, np.arange(1, len(batch))))
            hits, n_hit = [], []
            for i in range(len(batch)):
                own, before = flags[words.first[i]:words.first[i + 1]], batch[hits_so_far][i].as_py() if more else None
                if before:
                    own = own | np.unpackbits(np.frombuffer(before, np.uint8), count=len(own)).astype(bool)
                n_hit.append(int(own.sum()))
                hits.append(np.packbits(own).tobytes() if more_to_come and n_hit[-1] else b"")
            earlier = batch[items_so_far].to_pylist() if more else [[]] * len(batch)
            listed = [sorted({*x, *y}) for x, y in zip(names, earlier, strict=True)]
            return [
                pa.array(words.counts), pa.array(n_hit, pa.int64()), pa.array(hits, pa.binary()),
                pa.array(listed, pa.list_(pa.string())),
            ]

        docs = add_columns(docs, text, fields, compute)
        if part + 1 < parts:  # the next part adds to these
            docs = docs.drop(hits_so_far, items_so_far)
            docs = docs.withColumnsRenamed({hit_words: hits_so_far, "items": items_so_far}).checkpoint()
    docs = docs.drop(hit_words, hits_so_far, items_so_far)
    return docs.withColumn("contaminated", F.expr("n_hit > 0 and 20 * n_hit >= n_words"))
