"""Toxic passages: maximum-scoring segments of word log odds, judged by extreme-value statistics.

A word's gain is the log ratio of its stem's frequencies in toxic and other
labelled texts, with a Dirichlet prior in proportion to the stem's overall
frequency; all other words cost a little. One scan finds every maximal segment
with a positive total. Chance alone gives a text of n words K n exp(-L s)
segments that reach s; those that chance explains badly are its toxic passages,
and the sum of their surprise, calibrated on labelled rows kept back, is the
text's probability of being toxic.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from weblake.llm.quality import calibrate, sigmoid
from weblake.llm.text import ALPHANUMERIC, Words, add_columns, mix, slices

TRAIN_ROWS = 12_000  # labelled rows used for fitting, about; chosen by a hash of their id
STEMS = (4, 5, 6, 7, 8)  # bytes from the start of a word that count as a stem, beside the whole word
LEAST_TEXTS = 3  # toxic texts that a telling stem occurs in
LEAST_GAIN = 1.5  # log ratio that makes a stem telling,
LEAST_CERTAINTY = 3.0  # and how many standard errors it must be above 0
PRIOR = 0.03  # size of the prior against the counts
COST = 0.1  # of a word without a telling stem
_FILTER_BITS = 20


@dataclass
class ToxicityModel:
    """Hashes of telling stems in order and their gains; L and log K of chance; slope and shift of the log odds."""

    stems: np.ndarray
    gains: np.ndarray
    decay: float = 1.0
    log_rate: float = 0.0
    slope: float = 0.0
    shift: float = -5.0


def stem_hashes(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each kind of stem, the words that have one and its hashes."""
    yield np.arange(len(words)), words.hashes
    sizes = words.ends - words.starts
    for length in STEMS:
        longer = np.flatnonzero(sizes > length)
        yield longer, words.ranges(words.starts[longer], words.starts[longer] + length)


def word_gains(words: Words, stems: np.ndarray, gains: np.ndarray) -> np.ndarray:
    """Each word's greatest gain; 0 without a telling stem."""
    found = np.zeros(len(words))
    if not len(stems):
        return found
    shift = np.uint64(64 - _FILTER_BITS)
    likely = np.zeros(1 << _FILTER_BITS, dtype=bool)
    likely[stems >> shift] = True
    for at, hashes in stem_hashes(words):
        maybe = np.flatnonzero(likely[hashes >> shift])
        place = np.minimum(np.searchsorted(stems, hashes[maybe]), len(stems) - 1)
        same = stems[place] == hashes[maybe]
        at = at[maybe[same]]
        found[at] = np.maximum(found[at], gains[place[same]])
    return found


def best_segments(places: list[int], gains: list[float], cost: float = COST) -> list[tuple[int, int, float]]:
    """All maximal segments with a positive total, in linear time: (first, end, total).

    ``places`` are the words with a gain; every other word costs ``cost``.
    Segments don't overlap, and no part or extension of one has a greater total.
    """
    kept: list[tuple[int, int, float, float, int]] = []  # first, end, sum before, sum after, last one with a lower sum before
    total, done = 0.0, 0
    for place, gain in zip(places, gains):
        total -= cost * (place - done)
        first, low, total, done = place, total, total + gain, place + 1
        below = len(kept) - 1
        while True:
            while below >= 0 and kept[below][2] >= low:
                below = kept[below][4]
            if below < 0 or kept[below][3] >= total:
                break
            first, low = kept[below][0], kept[below][2]
            del kept[below:]
            below -= 1
        kept.append((first, place + 1, low, total, below))
    return [(first, end, after - before) for first, end, before, after, _ in kept]


def text_segments(words: Words, gains: np.ndarray) -> dict[int, list[tuple[int, int, float]]]:
    """The segments of each text that has any."""
    at = np.flatnonzero(gains)
    doc = words.doc[at]
    cuts = np.flatnonzero(doc[1:] != doc[:-1]) + 1
    found = {}
    for places in np.split(at, cuts) if len(at) else []:
        own = int(words.doc[places[0]])
        found[own] = best_segments((places - words.first[own]).tolist(), gains[places].tolist())
    return found


def _surprise(total: float, n_words: int, model: ToxicityModel) -> float:
    """How little chance explains a segment: -log of the number expected, if below 1."""
    return max(0.0, model.decay * total - model.log_rate - float(np.log(n_words)))


def _telling(texts: pa.ChunkedArray, toxic: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Stems that toxic texts have far more often than others, and their gains."""

    def stems_of(wanted: np.ndarray) -> Iterator[np.ndarray]:
        """Each slice's stems, once for each text."""
        for batch in pa.table({"text": texts.filter(pa.array(wanted))}).to_batches():
            for part in slices(batch, "text"):
                words = Words(part["text"], ALPHANUMERIC)
                found = [(words.doc[at], hashes) for at, hashes in stem_hashes(words)]
                doc, hashes = (np.concatenate([x[i] for x in found]) for i in (0, 1))
                yield hashes[np.unique(mix(hashes) + doc.astype(np.uint64), return_index=True)[1]]

    stems, with_label = np.unique(np.concatenate([np.zeros(0, np.uint64), *stems_of(toxic)]), return_counts=True)
    n_with = with_label.sum()
    stems, with_label = stems[with_label >= LEAST_TEXTS], with_label[with_label >= LEAST_TEXTS]
    without, n_without = np.zeros(len(stems)), 0
    for hashes in stems_of(~toxic):
        n_without += len(hashes)
        if len(stems):
            place = np.minimum(np.searchsorted(stems, hashes), len(stems) - 1)
            without += np.bincount(place[stems[place] == hashes], minlength=len(stems))
    prior, all_prior = PRIOR * (with_label + without), PRIOR * (n_with + n_without)

    def log_odds(times: np.ndarray, n: int) -> np.ndarray:
        # A telling stem is a small part of all, so the rest stays positive.
        return np.log((times + prior) / np.maximum(n + all_prior - times - prior, 1))

    gains = log_odds(with_label, n_with) - log_odds(without, n_without)
    certain = gains / np.sqrt(1 / (with_label + prior) + 1 / (without + prior)) >= LEAST_CERTAINTY
    used = certain & (gains >= LEAST_GAIN)
    return stems[used], gains[used]


def _decay(gains: np.ndarray, n_words: int) -> float:
    """L: the rate at which greater totals get rarer by chance, from the gains of clean words.

    The positive root of mean(exp(L x score)) = 1; one more word with the
    greatest gain is assumed, as none may have been seen.
    """
    low, high = 0.0, 20.0
    for _ in range(50):
        middle = (low + high) / 2
        mean = (np.exp(middle * gains).sum() + (n_words - len(gains) + 1) * np.exp(-middle * COST)) / (n_words + 1)
        low, high = (middle, high) if mean < 1 else (low, middle)
    return max(low, 0.01)


def fit_texts(texts: pa.ChunkedArray, toxic: np.ndarray) -> ToxicityModel:
    """Fit on texts and whether each is toxic; with one kind only, all texts score alike."""
    share = (toxic.sum() + 0.5) / (len(toxic) + 1)
    neutral = ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), shift=float(np.log(share / (1 - share))))
    fitted = np.arange(len(toxic)) % 4 != 3  # the others are for the calibration
    if not toxic[fitted].any() or toxic[fitted].all() or toxic[~fitted].all() or not toxic[~fitted].any():
        return neutral
    stems, gains = _telling(texts.filter(pa.array(fitted)), toxic[fitted])
    if not len(stems):
        return neutral
    counts, segments, by_chance, base = [], {}, [gains.max(keepdims=True)], 0
    for batch in pa.table({"text": texts}).to_batches():
        for part in slices(batch, "text"):
            words = Words(part["text"], ALPHANUMERIC)
            found = word_gains(words, stems, gains)
            segments |= {base + i: x for i, x in text_segments(words, found).items()}
            by_chance.append(found[(found > 0) & ~toxic[base + words.doc]])
            counts.append(words.counts)
            base += len(part)
    counts = np.concatenate(counts)
    clean_words = int(counts[~toxic].sum())
    model = ToxicityModel(stems, gains, _decay(np.concatenate(by_chance), clean_words))
    least = float(gains.min())
    chance = 1 + sum(len(x) for i, x in segments.items() if not toxic[i])
    model.log_rate = float(np.log(chance / (clean_words + 1)) + model.decay * least)
    surprise = np.zeros(len(toxic))
    for i, found in segments.items():
        surprise[i] = sum(_surprise(total, counts[i], model) for _, _, total in found)
    model.slope, model.shift = calibrate(surprise[~fitted], toxic[~fitted].astype(float))
    return model


def fit_toxicity(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", toxic: str = "toxic") -> ToxicityModel:
    """Fit on ``TRAIN_ROWS`` labelled rows at most (about), in a single task.

    Equal texts count once. Rows without a label, text or id are left out; of
    differing labels of one id or text, 1 wins. Without labelled rows, every
    text gets the same low score.
    """
    labels = labels.groupBy(F.col(key).alias("key")).agg(F.max(toxic).alias("toxic")).where("key is not null and toxic is not null")
    share = TRAIN_ROWS / max(1, labels.count())
    chance = F.pmod(F.xxhash64("key", F.lit("toxicity")), F.lit(1 << 20)) / F.lit(float(1 << 20))
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).where("text is not null")
    sample = rows.join(F.broadcast(labels.where(chance < share)), "key")
    sample = sample.groupBy(F.md5(F.col("text").cast("binary")).alias("digest")).agg(
        F.min("text").alias("text"), F.max(F.col("toxic").cast("int")).alias("toxic")
    )

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        read = list(batches)
        if read:
            table = pa.Table.from_batches(read).sort_by("digest")
            model = fit_texts(table["text"], table["toxic"].to_numpy() == 1)
        else:
            model = ToxicityModel(np.zeros(0, np.uint64), np.zeros(0))
        numbers = [model.decay, model.log_rate, model.slope, model.shift]
        yield pa.RecordBatch.from_arrays(
            [pa.array([model.stems.view(np.int64)]), pa.array([model.gains]), pa.array([numbers])], names=["stems", "gains", "numbers"]
        )

    found = sample.coalesce(1).mapInArrow(fit, "stems array<long>, gains array<double>, numbers array<double>").first()
    if found is None:
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0))
    return ToxicityModel(np.array(found["stems"], dtype=np.int64).view(np.uint64), np.array(found["gains"], dtype=float), *found["numbers"])


def find_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """Add ``passages`` and ``toxicity``, the probability of being toxic.

    ``passages`` lists (start, length, surprise) of every passage that chance
    explains badly, in words from 0. A null, empty or neutral text has none,
    and the low probability that such texts have. Texts are never cut. Other
    columns are passed on; one named like a new column is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    passage = T.StructType().add("start", T.LongType()).add("length", T.LongType()).add("surprise", T.DoubleType())

    def compute(part: pa.RecordBatch) -> list[pa.Array]:
        known = shared.value
        words = Words(part[text], ALPHANUMERIC)
        passages, surprise = [[] for _ in range(len(part))], np.zeros(len(part))
        for i, found in text_segments(words, word_gains(words, known.stems, known.gains)).items():
            judged = [(start, end - start, _surprise(total, words.counts[i], known)) for start, end, total in found]
            passages[i] = [dict(zip(("start", "length", "surprise"), x)) for x in judged if x[2] > 0]
            surprise[i] = sum(x[2] for x in judged)
        kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("surprise", pa.float64())]))
        return [pa.array(passages, kind), pa.array(sigmoid(surprise * known.slope + known.shift))]

    fields = [T.StructField("passages", T.ArrayType(passage)), T.StructField("toxicity", T.DoubleType())]
    return add_columns(docs, text, fields, compute)
