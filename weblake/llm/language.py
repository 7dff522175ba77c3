"""Language identification with one Bloom filter for all languages.

Each language is described by its frequent four-byte sequences. The filters of
all languages lie side by side: a cell holds one bit per language, so the AND
of a sequence's cells gives every language that contains it at once. A text's
hits per language, corrected for the filter's false positives, decide.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from weblake.llm.text import add_columns, buffers, mix, slices

UNDETERMINED = "und"
FIT_ROWS = 4000  # labelled texts per language that the filters are fitted on
MIN_SHARE = 2e-5  # a sequence's least share of its language; keeps at most 50,000 each
CELL_BITS = 20
HASHES = 3

# ASCII letters in lower case and all bytes beyond ASCII; the rest is a space.
_LETTERS = np.full(256, 32, dtype=np.uint8)
_LETTERS[97:123] = _LETTERS[65:91] = np.arange(97, 123)
_LETTERS[128:] = np.arange(128, 256)
_BLANK = np.uint32(0x20202020)


@dataclass
class LanguageFilter:
    """Languages by falling number of labelled texts, cells and false-positive rates."""

    languages: list[str]
    cells: np.ndarray  # one row per cell, 64 languages per column
    false_rates: np.ndarray

    def masks(self, grams: np.ndarray) -> np.ndarray:
        found = None
        for cell in _cells(grams):
            bits = self.cells[cell]
            found = bits if found is None else found & bits
        return found


def _cells(grams: np.ndarray) -> list[np.ndarray]:
    code = mix(grams.astype(np.uint64) + np.uint64(1))
    return [(code >> np.uint64(i * CELL_BITS)) & np.uint64((1 << CELL_BITS) - 1) for i in range(HASHES)]


def _grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Four-byte sequences within single texts, and the text of each."""
    padded = pc.binary_join_element_wise("  ", pc.fill_null(texts, ""), "  ", "")
    data, offsets = buffers(padded)
    data = _LETTERS[data]
    codes = data[:-3].astype(np.uint32)
    for i in (1, 2, 3):
        codes |= data[i:len(data) - 3 + i].astype(np.uint32) << np.uint32(8 * i)
    use = codes != _BLANK
    for i in (1, 2, 3):  # sequences that reach into the next text
        use[offsets[1:-1] - i] = False
    at = np.flatnonzero(use)
    return codes[at], np.searchsorted(at, offsets)


def fit_languages(docs: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id") -> LanguageFilter:
    """Fit the filter on labelled texts, ``FIT_ROWS`` per language at most.

    Rows without text or language are left out; which rows are taken depends
    only on a hash of ``key``. Without any labelled row the filter is empty and
    every prediction is ``und``.
    """
    docs = docs.select(F.col(key).alias("id"), F.col(text).alias("text"), F.col(lang).alias("lang"))
    docs = docs.where("text is not null and lang is not null")
    counts = sorted(((n, name) for name, n in docs.groupBy("lang").count().collect()), key=lambda x: (-x[0], x[1]))
    names = [name for _, name in counts]
    if not names:
        return LanguageFilter([], np.zeros((1 << CELL_BITS, 1), np.uint64), np.zeros(0))
    shares = F.create_map(*[F.lit(x) for n, name in counts for x in (name, FIT_ROWS / n)])
    chance = F.pmod(F.xxhash64("id", F.lit("fit")), F.lit(1 << 20)) / F.lit(float(1 << 20))
    number = {name: i for i, name in enumerate(names)}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                grams, first = _grams(part["text"])
                langs = np.array([number[x] for x in part["lang"].to_pylist()], dtype=np.uint64)
                keys = (np.repeat(langs, np.diff(first)) << np.uint64(32)) | grams
                found, times = np.unique(keys, return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found.astype(np.int64)), pa.array(times)], names=["gram", "n"]
                )

    counted = (
        docs.where(chance < shares[F.col("lang")])
        .mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))
    )
    counted = counted.withColumn("lang", F.shiftright("gram", 32))
    totals = counted.groupBy("lang").agg(F.sum("n").alias("total"))
    kept = counted.join(F.broadcast(totals), "lang").where(F.col("n") >= MIN_SHARE * F.col("total"))
    # At most 1 / MIN_SHARE sequences a language reach the driver.
    rows = kept.select("gram").toArrow()["gram"].to_numpy()
    cells = np.zeros((1 << CELL_BITS, (len(names) + 63) // 64), np.uint64)
    langs = rows >> 32
    for i in range(len(names)):
        for cell in _cells((rows[langs == i] & 0xFFFFFFFF).astype(np.uint32)):
            cells[cell, i // 64] |= np.uint64(1 << (i % 64))
    filled = np.array([np.mean((cells[:, i // 64] >> np.uint64(i % 64)) & np.uint64(1)) for i in range(len(names))])
    return LanguageFilter(names, cells, filled**HASHES)


def predict_language(docs: DataFrame, model: LanguageFilter, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score``, the winner's share of all corrected hits.

    Null texts and texts without a letter are ``und`` with score 0. Ties go to
    the language with more labelled texts, also when no sequence is known.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    names = model.languages

    def compute(part: pa.RecordBatch) -> list[pa.Array]:
        known = shared.value
        grams, first = _grams(part[text])
        n = np.diff(first)
        masks = known.masks(grams)
        rates = np.zeros((len(n), len(names)))
        for i, false_rate in enumerate(known.false_rates):
            hits = np.concatenate([[0], np.cumsum((masks[:, i // 64] >> np.uint64(i % 64)) & np.uint64(1), dtype=np.int64)])
            rates[:, i] = np.clip(((hits[first[1:]] - hits[first[:-1]]) / np.maximum(n, 1) - false_rate) / (1 - false_rate), 0, 1)
        best = rates.argmax(axis=1)
        total = rates.sum(axis=1)
        score = np.divide(rates.max(axis=1), total, out=np.zeros(len(n)), where=total > 0)
        return [pa.array(np.array(names, dtype=object)[best], pa.string()), pa.array(score)]

    fields = [T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())]
    if not names:
        return docs.withColumns({"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)})
    out = add_columns(docs, text, fields, compute)
    readable = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))
    return out.withColumns({
        "lang_pred": F.when(readable, F.col("lang_pred")).otherwise(UNDETERMINED),
        "score": F.when(readable, F.col("score")).otherwise(0.0),
    })


def fold(key: str, folds: int) -> Column:
    """Stable fold number of a row: the CRC-32 of its key as text."""
    return F.pmod(F.crc32(F.col(key).cast("string").cast("binary")), F.lit(folds))
