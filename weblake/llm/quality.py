"""Quality rules: plain text counts and a trained quality and toxicity verdict.

Two logistic regressions over hashed words and four-byte character sequences
are fitted on labelled rows, calibrated on rows kept back, and applied to every
document against fixed thresholds.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from weblake.llm.text import SPACED, Words, add_columns, covered, per_text, slices, release_memory

TRAIN_ROWS = 6000  # labelled rows used for fitting, about; chosen by a hash of their id
LEAST_QUALITY = 0.5  # a document below this probability of being good is rejected
MOST_TOXICITY = 0.3  # and so is one above this probability of being toxic; missing one is worse than losing one
MIN_WORDS = 50
FEATURE_BITS = 18
MIN_SHARE = 0.002  # a feature must occur in this share of the fitted rows
LEAST_EVIDENCE = 0.5  # features whose log ratio is closer to 0 are left out
STEPS = 60

_SYMBOLS = np.zeros(256, dtype=bool)
_SYMBOLS[list(b"#*$%&|<>")] = True


@dataclass
class QualityModel:
    """Feature numbers in use, their evidence, weights and calibration.

    ``evidence`` and ``weights`` have a column for quality and one for toxicity;
    the last row of ``weights`` is the bias. ``scale`` and ``shift`` turn raw
    scores into log odds.
    """

    features: np.ndarray
    evidence: np.ndarray
    weights: np.ndarray
    scale: np.ndarray
    shift: np.ndarray


def text_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed words and character sequences, as (text, feature) pairs."""
    words = Words(texts, SPACED)
    size = np.uint64(1 << FEATURE_BITS)
    keys = [words.doc.astype(np.uint64) * (size * np.uint64(2)) + (words.hashes >> np.uint64(64 - FEATURE_BITS))]
    data = words.data.astype(np.uint32)
    if len(data) > 3:
        grams = data[:-3] | data[1:-2] << np.uint32(8) | data[2:-1] << np.uint32(16) | data[3:] << np.uint32(24)
        grams = (grams * np.uint32(2654435761)) >> np.uint32(32 - FEATURE_BITS)
        owner = np.repeat(np.arange(len(texts)), np.diff(words.offsets))
        own = owner[:-3] == owner[3:]
        keys.append(owner[:-3][own].astype(np.uint64) * (size * np.uint64(2)) + size + grams[own])
    found = np.unique(np.concatenate(keys))
    return (found >> np.uint64(FEATURE_BITS + 1)).astype(np.int64), (found & (size * np.uint64(2) - np.uint64(1))).astype(np.int64)


def _evidence(times: np.ndarray, with_label: np.ndarray, share: float) -> np.ndarray:
    """Log ratio of a feature's frequencies with and without the label.

    A few neutral occurrences are evidence of nothing: both counts are compared
    with those expected of a neutral feature, each with one added. So a handful
    of telling words outweighs thousands of neutral ones.
    """
    without = times - with_label
    ratio = np.log((with_label + 1) / (times * share + 1)) - np.log((without + 1) / (times * (1 - share) + 1))
    return np.where(np.abs(ratio) < LEAST_EVIDENCE, 0, ratio)


def _sums(keys: np.ndarray, values: np.ndarray, at: np.ndarray, n: int) -> np.ndarray:
    """Sum of ``values[at]`` for each of ``n`` keys; works in blocks, to keep copies small."""
    total = np.zeros(n)
    for i in range(0, len(keys), 1 << 20):
        total += np.bincount(keys[i:i + (1 << 20)], weights=values[at[i:i + (1 << 20)]], minlength=n)
    return total


def _shrink(rows: np.ndarray, found: np.ndarray, evidence: np.ndarray, n: int) -> np.ndarray:
    """Factor for each text that gives its evidence length 5, if it has more than 1."""
    return 5 / np.maximum(np.sqrt(_sums(rows, evidence * evidence, found, n)), 1)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_rows(texts: pa.ChunkedArray, labels: np.ndarray) -> QualityModel:
    """Fit on texts with a column of labels for quality and one for toxicity."""
    pairs, base, times = [], 0, np.zeros(2 << FEATURE_BITS, dtype=np.int64)
    for batch in pa.table({"text": texts}).to_batches():
        for part in slices(batch, "text"):
            rows, found = text_features(part["text"])
            pairs.append(((rows + base).astype(np.int32), found.astype(np.int32)))
            times += np.bincount(found, minlength=len(times))
            base += len(part)
    features = np.flatnonzero(times >= max(2, MIN_SHARE * base))
    place = np.full(len(times), -1, dtype=np.int32)
    place[features] = np.arange(len(features))
    for i, (own, found) in enumerate(pairs):  # frequent features only, before they are joined
        known = place[found] >= 0
        pairs[i] = own[known], place[found[known]]
    rows, found = (np.concatenate([np.zeros(0, np.int32), *(x[i] for x in pairs)]) for i in (0, 1))
    del pairs
    fitted = np.arange(base) % 5 != 4  # the others are for the calibration
    times = np.bincount(found[fitted[rows]], minlength=len(features))
    evidence, weights = np.zeros((len(features), 2)), np.zeros((len(features) + 1, 2))
    scale, shift = np.ones(2), np.zeros(2)
    for k in range(2):
        wanted = labels[:, k].astype(float)
        part = wanted[fitted]
        if not len(part) or part.min() == part.max():  # one class only: always that one
            weights[-1, k] = 20.0 if (part[0] if len(part) else k == 0) else -20.0  # good and clean without labels
            continue
        with_label = np.bincount(found[(fitted & labels[:, k])[rows]], minlength=len(features))
        evidence[:, k] = _evidence(times, with_label, part.mean())
        telling = (evidence[:, k] != 0)[found]
        own, feature = rows[telling], found[telling]
        shrink = _shrink(own, feature, evidence[:, k], base)
        balance = np.where(wanted == 1, 0.5 / part.mean(), 0.5 / (1 - part.mean())) * fitted / len(part)
        speed, peak = np.zeros(len(weights)), 0.0
        for _ in range(STEPS):
            raw = _sums(own, weights[:-1, k] * evidence[:, k], feature, base) * shrink + weights[-1, k]
            error = (sigmoid(raw) - wanted) * balance
            slope = np.append(_sums(feature, error * shrink, own, len(features)) * evidence[:, k], error.sum())
            speed = 0.9 * speed + 0.1 * (slope + 1e-5 * weights[:, k])
            peak = max(0.98 * peak, np.abs(slope).max())
            weights[:, k] -= 0.3 * speed / max(peak, 1e-12)
        raw = _sums(own, weights[:-1, k] * evidence[:, k], feature, base) * shrink + weights[-1, k]
        scale[k], shift[k] = calibrate(raw[~fitted], wanted[~fitted])
    used = evidence.any(axis=1)
    return QualityModel(features[used], evidence[used], weights[np.append(used, True)], scale, shift)


def calibrate(raw: np.ndarray, wanted: np.ndarray) -> tuple[float, float]:
    """Slope and shift that make raw scores log odds (Platt's smoothed targets)."""
    good, bad = wanted.sum(), len(wanted) - wanted.sum()
    target = np.where(wanted == 1, (good + 1) / (good + 2), 1 / (bad + 2))
    x, at = np.stack([raw, np.ones(len(raw))]), np.array([1.0, 0.0])
    for _ in range(50):
        p = sigmoid(at @ x)
        step = np.linalg.solve((x * (p * (1 - p) + 1e-6)) @ x.T + 1e-3 * np.eye(2), x @ (p - target) + 1e-3 * (at - [1, 0]))
        at = at - np.clip(step, -1, 1)
    return float(at[0]), float(at[1])


def fit_quality(
    docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", quality: str = "quality", toxic: str = "toxic"
) -> QualityModel:
    """Fit on ``TRAIN_ROWS`` labelled rows at most (about), in a single task.

    Rows without a quality label, text or id are left out; a missing toxicity
    label counts as not toxic. A label that repeats counts once, and so does an
    id with several texts (the first in order). Without labels, every text is
    taken as good and clean.
    """
    labels = labels.groupBy(F.col(key).alias("key")).agg(F.min(quality).alias("quality"), F.max(toxic).alias("toxic"))
    labels = labels.where("key is not null and quality is not null")
    share = TRAIN_ROWS / max(1, labels.count())
    chance = F.pmod(F.xxhash64("key", F.lit("fit")), F.lit(1 << 20)) / F.lit(float(1 << 20))
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).where("text is not null")
    sample = rows.join(F.broadcast(labels.where(chance < share)), "key")
    # The shuffle keeps the scan parallel: only the chosen rows reach the single task.
    sample = sample.groupBy("key", "quality", "toxic").agg(F.min("text").alias("text"))

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        read = list(batches)
        table = (pa.Table.from_batches(read) if read else schema.empty_table()).sort_by("key")
        wanted = np.stack([table["quality"].to_numpy() == 1, table["toxic"].to_numpy() == 1], axis=1)
        model = fit_rows(table["text"], wanted)
        arrays = (model.features, model.evidence.ravel(), model.weights.ravel(), np.append(model.scale, model.shift))
        yield pa.RecordBatch.from_arrays([pa.array([x.astype(float)]) for x in arrays], names=["a", "b", "c", "d"])
        read = table = None
        release_memory()

    schema = pa.schema([("key", pa.int64()), ("text", pa.string()), ("quality", pa.int32()), ("toxic", pa.int32())])
    sample = sample.selectExpr("cast(xxhash64(key) as long) key", "text", "cast(quality as int) quality", "cast(coalesce(toxic, 0) as int) toxic")
    kinds = ", ".join(f"{x} array<double>" for x in "abcd")
    found = sample.coalesce(1).mapInArrow(fit, kinds).first()
    if found is None:  # no partition, so no row
        return fit_rows(pa.chunked_array([], pa.string()), np.zeros((0, 2), dtype=bool))
    features, evidence, weights, last = (np.array(x) for x in found)
    return QualityModel(features.astype(np.int64), evidence.reshape(-1, 2), weights.reshape(-1, 2), last[:2], last[2:])


def probabilities(texts: pa.Array, model: QualityModel) -> np.ndarray:
    """Probabilities of being good and of being toxic, a row for each text."""
    rows, found = text_features(texts)
    place = np.full(2 << FEATURE_BITS, -1, dtype=np.int64)
    place[model.features] = np.arange(len(model.features))
    known = place[found] >= 0
    rows, found = rows[known], place[found[known]]
    raw = np.zeros((len(texts), 2))
    for k in range(2):
        evidence = model.evidence[:, k]
        raw[:, k] = _sums(rows, model.weights[:-1, k] * evidence, found, len(texts)) * _shrink(rows, found, evidence, len(texts))
    return sigmoid((raw + model.weights[-1]) * model.scale + model.shift)


def count_text(texts: pa.Array) -> list[np.ndarray]:
    """Words, code points in words, symbols, repeated lines and words in repeated triples."""
    words = Words(texts, SPACED, lower=False)
    n = len(texts)
    owner = np.repeat(np.arange(n), np.diff(words.offsets))
    letters = np.bincount(owner, weights=words.inside & (words.data & 0xC0 != 0x80), minlength=n)
    symbols = np.bincount(owner, weights=_SYMBOLS[words.data], minlength=n)
    # Lines: cut after each line feed and at the ends of texts.
    breaks = np.flatnonzero(words.data == 10)
    begins = np.unique(np.concatenate([words.offsets[:-1], breaks + 1]))
    begins = begins[begins < len(words.data)]
    ends = np.append(begins[1:], len(words.data))[:len(begins)]
    ends = ends - (words.data[ends - 1] == 10)
    filled = np.searchsorted(words.starts, ends) > np.searchsorted(words.starts, begins)
    begins, ends = begins[filled], ends[filled]
    lines = np.stack([owner[begins].astype(np.uint64), words.ranges(begins, ends)])
    first = _first_of_each(lines)
    repeats = np.bincount(owner[begins], minlength=n) - np.bincount(owner[begins[first]], minlength=n)
    triples, at = words.grams(3)
    many = _repeated(np.stack([words.doc[at].astype(np.uint64), triples]))
    flags = covered(len(words), at[many], at[many] + 3)
    return [words.counts, letters, symbols, repeats, per_text(words, flags)]


def _groups(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((pairs[0], pairs[1]))
    sorted_pairs = pairs[:, order]
    new = np.ones(len(order), dtype=bool)
    new[1:] = (sorted_pairs[:, 1:] != sorted_pairs[:, :-1]).any(axis=0)
    return order, new


def _first_of_each(pairs: np.ndarray) -> np.ndarray:
    order, new = _groups(pairs)
    return order[new]


def _repeated(pairs: np.ndarray) -> np.ndarray:
    order, new = _groups(pairs)
    alone = new & np.append(new[1:], True)
    return order[~alone]


COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def apply_quality_rules(docs: DataFrame, model: QualityModel, text: str = "text") -> DataFrame:
    """Add the text counts, both probabilities, ``base_failed`` and ``kept``.

    A document fails the base rules with fewer than ``MIN_WORDS`` words or with
    over half of its words in repeated triples. It is kept if it passes them
    and both probabilities keep to their thresholds. A null text has no words.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def compute(part: pa.RecordBatch) -> list[pa.Array]:
        counts = [pa.array(x.astype(np.int64)) for x in count_text(part[text])]
        good = probabilities(part[text], shared.value)
        return counts + [pa.array(good[:, 0]), pa.array(good[:, 1])]

    fields = [T.StructField(x, T.LongType()) for x in COUNTS]
    fields += [T.StructField(x, T.DoubleType()) for x in ("quality_score", "toxicity_score")]
    out = add_columns(docs, text, fields, compute)
    out = out.withColumn("base_failed", F.expr(f"n_words < {MIN_WORDS} or 100 * n_repeat_words > 50 * n_words"))
    return out.withColumn(
        "kept", ~F.col("base_failed") & (F.col("quality_score") >= LEAST_QUALITY) & (F.col("toxicity_score") <= MOST_TOXICITY)
    )
